"""Recompute children's outcome scores from their questionnaire items."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseloom.care import (
    POSITIVELY_SCORED_ITEMS,
    ADULT_MIN_AGE,
    AGE,
    SCORE,
    REVERSE_SCORED_ITEM,
)
from caseloom.functions.literals import literal
from caseloom.functions.numbers import (
    format_decimal,
    integer,
    is_integer,
    is_number,
    number,
)
from caseloom.operators.events import stage_events
from caseloom.operators.facts import Field
from caseloom.operators.values import get_element_values
from caseloom.rules.engine import Derivation
from caseloom.schema import ELEMENT, ENROLLMENT, EVENT, RULE_AUTHOR
from caseloom.sources.tracker import Tracker

SCORING_CODES = (AGE, SCORE, REVERSE_SCORED_ITEM, *POSITIVELY_SCORED_ITEMS)


def compute_item_scores(
    tracker: Tracker, stage: str, items: Sequence[str], run_time: datetime
) -> DataFrame:
    """Sum ``items`` for every event of ``stage``, including deleted ones. A negative or empty sum becomes 0.

    ``lastupdated`` is the latest item timestamp, falling back to ``run_time``.
    """
    totals = _aggregate_per_event(
        tracker, items, total=_item_sum_sql(tracker, items), stamp="max(lastupdated)"
    )
    return (
        stage_events(tracker, stage, include_deleted=True)
        .join(totals, EVENT, "left")
        .selectExpr(
            ENROLLMENT,
            EVENT,
            "coalesce(total, 0) AS score",
            f"coalesce(stamp, {literal(run_time)}) AS lastupdated",
        )
    )


def compute_child_scores(tracker: Tracker, stage: str, run_time: datetime) -> DataFrame:
    """Compute the questionnaire score for each event of ``stage`` with a child's age, including deleted events.

    The reverse-scored item is subtracted, so the score may be negative. ``lastupdated`` is that item's
    timestamp, falling back to ``run_time``. The stored score is included for comparison.
    """
    element_in = tracker.elements.among
    event_aggregates = _aggregate_per_event(
        tracker,
        SCORING_CODES,
        age=f"max(IF({element_in(AGE)}, {integer('value')}, NULL))",
        item_sum=_item_sum_sql(tracker, POSITIVELY_SCORED_ITEMS),
        subtracted=_item_sum_sql(tracker, [REVERSE_SCORED_ITEM]),
        stored_score=f"CAST(max(IF({element_in(SCORE)}, amount, NULL)) AS DECIMAL(18, 6))",
        stamp=f"max(IF({element_in(REVERSE_SCORED_ITEM)}, lastupdated, NULL))",
    )
    return (
        stage_events(tracker, stage, include_deleted=True)
        .join(event_aggregates.filter(f"age < {ADULT_MIN_AGE}"), EVENT)
        .selectExpr(
            ENROLLMENT,
            EVENT,
            "item_sum",
            "subtracted",
            "CAST(item_sum - subtracted AS DECIMAL(18, 6)) AS score",
            "stored_score",
            "NOT stored_score <=> score AS differs",
            f"coalesce(stamp, {literal(run_time)}) AS lastupdated",
        )
    )


def score_corrections(tracker: Tracker, stage: str, run_time: datetime) -> Derivation:
    """Build the upserts that replace each child's stored score with the recomputed one."""
    changes = compute_child_scores(tracker, stage, run_time).selectExpr(
        ENROLLMENT,
        EVENT,
        f"{literal(SCORE)} AS code",
        "'upsert' AS op",
        f"{format_decimal('score')} AS value",
        f"{literal(RULE_AUTHOR)} AS storedby",
        "lastupdated AS created",
        "lastupdated",
    )
    checks = {
        (Field(stage, item), is_number("value"))
        for item in [REVERSE_SCORED_ITEM, *POSITIVELY_SCORED_ITEMS]
    }
    return Derivation(
        changes, frozenset({(Field(stage, AGE), is_integer("value")), *checks})
    )


def _aggregate_per_event(
    tracker: Tracker, codes: Sequence[str], **aggregates: str
) -> DataFrame:
    values = get_element_values(tracker, *codes).selectExpr(
        EVENT, ELEMENT, "value", f"{number('value')} AS amount", "lastupdated"
    )
    return values.groupBy(EVENT).agg(
        *(F.expr(f"{sql} AS {name}") for name, sql in aggregates.items())
    )


def _item_sum_sql(tracker: Tracker, items: Sequence[str]) -> str:
    # Taking the max per item counts duplicate rows once and avoids a deduplication shuffle.
    item_exprs = (
        f"coalesce(max(IF({tracker.elements.among(item)}, amount, NULL)), 0)"
        for item in items
    )
    return f"CAST(greatest({' + '.join(item_exprs)}, 0) AS DECIMAL(18, 6))"
