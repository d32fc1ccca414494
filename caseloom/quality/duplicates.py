"""Detect duplicate visits, which inflate every count that the rules derive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseloom.functions.literals import literal
from caseloom.functions.times import to_date
from caseloom.operators.events import stage_events
from caseloom.runtime.scratch import materialize
from caseloom.runtime.skew import HotKeys
from caseloom.schema import ELEMENT, ENROLLMENT, EVENT, RULE_AUTHOR
from caseloom.sources.tracker import Tracker

_VISIT_DEDUP_KEY = [ENROLLMENT, "visit_date", "content"]
_ELEMENTS_PER_BLOCK = 4096


def find_duplicate_visits(tracker: Tracker, stage: str) -> DataFrame:
    """Return non-deleted events with the same enrollment, date and user-entered values as one with a lower id.

    Events are grouped by a content digest to avoid pairwise comparison.
    """
    visits = materialize(
        stage_events(tracker, stage)
        .filter("executiondate IS NOT NULL")
        .selectExpr(ENROLLMENT, EVENT, f"{to_date('executiondate')} AS visit_date")
        .join(_compute_content_digests(tracker), EVENT)
    )
    duplicate_groups = (
        visits.groupBy(*_VISIT_DEDUP_KEY)
        .agg(
            F.expr(f"min({EVENT}) AS original_event"), F.expr("count(*) AS group_size")
        )
        .filter("group_size > 1")
    )
    return (
        HotKeys.find(visits, _VISIT_DEDUP_KEY)
        .join(visits, duplicate_groups, "inner", spread_by=EVENT)
        .filter(f"{EVENT} <> original_event")
        .select(ENROLLMENT, EVENT, "original_event", "visit_date", "group_size")
    )


def _compute_content_digests(tracker: Tracker) -> DataFrame:
    """Compute a 120-bit digest of each event's distinct user-entered (element, value) pairs.

    Pairs are collected in blocks of element ids, which bounds the size of each set even for an event with many
    unknown elements. The per-block SHA-256 digests are combined with XOR, so the result is order-independent.
    """
    # The length prefix keeps pair boundaries unambiguous and distinguishes null from any string.
    pair_sql = f"concat({ELEMENT}, coalesce(concat('=', octet_length(value), ':', value), '!'))"
    xor_sql = ", ".join(
        f"bit_xor(CAST(conv(substr(digest, {start}, 15), 16, 10) AS BIGINT))"
        for start in (1, 16)
    )
    return (
        tracker.values.filter(f"NOT storedby <=> {literal(RULE_AUTHOR)}")
        .groupBy(EVENT, F.expr(f"{ELEMENT} DIV {_ELEMENTS_PER_BLOCK}"))
        .agg(
            F.expr(
                f"sha2(array_join(sort_array(collect_set({pair_sql})), ';'), 256) AS digest"
            )
        )
        .groupBy(EVENT)
        .agg(F.expr(f"array({xor_sql}) AS content"))
    )
