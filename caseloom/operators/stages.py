"""Compute individual facts about an enrollment's stages as DataFrames. To get several at once, use ``CaseFacts``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from caseloom.functions.literals import literal, named_struct
from caseloom.functions.numbers import integer, number
from caseloom.functions.times import days_between, latest
from caseloom.operators.facts import CaseFacts, Cell, Field
from caseloom.schema import ENROLLMENT
from caseloom.sources.tracker import Tracker


def get_stage_pairs(tracker: Tracker, source: str, target: str) -> DataFrame:
    """Return the first non-deleted event of each stage, for enrollments that have one in both."""
    facts = CaseFacts(tracker)
    return facts.select(
        source_event=facts.first_event(source).id,
        target_event=facts.first_event(target).id,
    ).dropna()


def days_between_stages(
    tracker: Tracker, start_stage: str, end_stage: str
) -> DataFrame:
    """Return the calendar days between two stages' first non-deleted events, and their latest update timestamp.

    Enrollments are included only if both events have a date.
    """
    facts = CaseFacts(tracker)
    start = facts.first_event(start_stage)
    end = facts.first_event(end_stage)
    days = days_between(start.date, end.date)
    return facts.select(
        where=f"{days} IS NOT NULL",
        days=days,
        lastupdated=latest(start.stamp, end.stamp),
    )


def get_single_event_dates(
    tracker: Tracker, stage: str, strict: bool = False
) -> DataFrame:
    """Return every enrollment's ``events`` count and event date in a non-repeatable stage, including deleted events.

    If an enrollment has multiple events, the date is null, or the query fails when ``strict`` is set.
    """
    facts = CaseFacts(tracker)
    error_expr = f"raise_error(concat('enrollment ', {ENROLLMENT}, {literal(f' has several events of {stage}')}))"
    date = facts.over_events([stage], "max(executiondate)", include_deleted=True)
    dates = facts.select(
        events=facts.count(stage, include_deleted=True),
        executiondate=f"IF(events > 1, {error_expr if strict else 'NULL'}, {date})",
    )
    return _join_to_all_enrollments(tracker, dates, zero="events")


def get_first_values(tracker: Tracker, field: Field) -> DataFrame:
    """Return the field's row from each enrollment's first non-deleted event in the stage, if present."""
    facts = CaseFacts(tracker)
    return _select_cell_rows(facts, facts.first(field))


def get_last_values(tracker: Tracker, field: Field) -> DataFrame:
    """Return the field's row from each enrollment's last non-deleted event in the stage, if present."""
    facts = CaseFacts(tracker)
    return _select_cell_rows(facts, facts.last(field))


def count_values_per_enrollment(
    tracker: Tracker, field: Field, equals: str | None = None
) -> DataFrame:
    """Return the field's row count and latest update timestamp for every enrollment.

    If ``equals`` is given, only rows with exactly that text are included.
    """
    facts = CaseFacts(tracker)
    counts = facts.select(
        value_rows=facts.count_rows(field, equals),
        lastupdated=facts.latest_row_stamp(field, equals),
    )
    return _join_to_all_enrollments(tracker, counts, zero="value_rows")


def aggregate_stage_values(
    tracker: Tracker, stage: str, codes: Sequence[str], integers_only: bool = False
) -> DataFrame:
    """Return the count, sum and maximum for every enrollment and code over the non-deleted events of ``stage``."""
    facts = CaseFacts(tracker)
    parse = integer if integers_only else number

    def to_decimal(cell: Cell) -> str:
        return f"CAST({parse(cell.text)} AS DECIMAL(18, 6))"

    def build_stats_struct(field: Field) -> str:
        return named_struct(
            code=literal(field.code),
            value_rows=f"coalesce({facts.count_rows(field)}, 0)",
            numbers=f"coalesce({facts.over_values(field, 'count', to_decimal)}, 0)",
            total=facts.over_values(field, "sum", to_decimal),
            highest=facts.over_values(field, "max", to_decimal),
            lastupdated=facts.latest_row_stamp(field),
        )

    stats_structs = ", ".join(build_stats_struct(Field(stage, code)) for code in codes)
    enrollment_facts = tracker.enrollments.join(facts.frame(), ENROLLMENT, "left")
    return enrollment_facts.selectExpr(ENROLLMENT, f"inline(array({stats_structs}))")


def _select_cell_rows(facts: CaseFacts, cell: Cell) -> DataFrame:
    columns = {
        name: cell.column(name)
        for name in ("value", "storedby", "created", "lastupdated")
    }
    return facts.select(where=cell.present, **columns)


def _join_to_all_enrollments(
    tracker: Tracker, facts: DataFrame, zero: str
) -> DataFrame:
    return (
        tracker.enrollments.select(ENROLLMENT)
        .join(facts, ENROLLMENT, "left")
        .fillna({zero: 0})
    )
