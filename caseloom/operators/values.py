"""Read the long-format value table by stage, event and enrollment. Duplicate rows count once."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseloom.operators.events import NOT_DELETED, VISIT_ORDER, stage_events
from caseloom.runtime.skew import HotKeys
from caseloom.schema import ELEMENT, ENROLLMENT, EVENT, PROGRAM, STAGE
from caseloom.sources.tracker import Tracker


def without_repeats(values: DataFrame) -> DataFrame:
    """Deduplicate value rows before a join with the events, flagging those that had duplicates as ``repeated``.

    The per-event window reuses the shuffle that the join needs anyway. If an event is too large for one task,
    duplicates are removed by map-side aggregation instead, at the cost of an extra shuffle.
    """
    if HotKeys.find(values, [EVENT]):
        return values.groupBy(*values.columns).agg(F.expr("count(*) > 1 AS repeated"))
    window = f"OVER (PARTITION BY {EVENT} ORDER BY {ELEMENT})"
    flagged = values.selectExpr(
        "*",
        f"{ELEMENT} <=> lag({ELEMENT}) {window} AS is_copy",
        f"{ELEMENT} <=> lead({ELEMENT}) {window} AS repeated",
    )
    return flagged.filter("NOT is_copy").drop("is_copy")


def build_observations(tracker: Tracker) -> DataFrame:
    """Join every value to its element, event, stage, enrollment and program.

    ``problem`` names the first unresolved reference, and is null if all resolve.
    """
    programs = tracker.programs.lookup.withColumnRenamed("uid", "program_uid")
    stages = tracker.stages.lookup.withColumnRenamed("uid", "stage_uid")
    events = tracker.events.join(stages, STAGE, "left").selectExpr(
        EVENT,
        ENROLLMENT,
        "stage_uid",
        "executiondate",
        "deleted",
        "lastupdated AS event_lastupdated",
    )
    enriched_events = tracker.join_cases(
        events, tracker.enrollments.join(programs, PROGRAM, "left"), "left"
    )
    problem_expr = f"""CASE WHEN {ENROLLMENT} IS NULL THEN 'unknown_event'
                       WHEN known IS NULL THEN 'unknown_element'
                       WHEN stage_uid IS NULL THEN 'unknown_stage'
                       WHEN {PROGRAM} IS NULL THEN 'unknown_enrollment'
                       WHEN program_uid IS NULL THEN 'unknown_program' END AS problem"""
    return (
        without_repeats(tracker.values.drop("flag"))
        .join(enriched_events, EVENT, "left")
        .join(tracker.elements.lookup.selectExpr("*", "true AS known"), ELEMENT, "left")
        .selectExpr(
            *(
                "program_uid",
                ENROLLMENT,
                "stage_uid",
                EVENT,
                "executiondate",
                "deleted",
                "event_lastupdated",
            ),
            *(
                ELEMENT,
                "code",
                "value",
                "storedby",
                "created",
                "lastupdated",
                problem_expr,
            ),
        )
    )


def get_element_values(tracker: Tracker, *codes: str) -> DataFrame:
    """Return the stored rows for ``codes`` across all events, including duplicates."""
    return tracker.values.filter(tracker.elements.among(*codes))


def stage_values(
    tracker: Tracker,
    stages: Sequence[str],
    codes: Sequence[str],
    include_deleted: bool = False,
    columns: Sequence[str] = ("value", "storedby", "lastupdated"),
) -> DataFrame:
    """Return the stored ``columns`` of the values for ``codes`` on events in ``stages``."""
    # An event's set holds at most one row per code.
    rows_agg = F.expr(f"collect_set(struct({', '.join([ELEMENT, *columns])})) AS rows")
    events = stage_events(tracker, *stages, include_deleted=include_deleted).select(
        EVENT, ENROLLMENT, STAGE, "deleted"
    )
    joined = events.join(
        get_element_values(tracker, *codes).groupBy(EVENT).agg(rows_agg), EVENT
    )
    return joined.selectExpr(*events.columns, "inline(rows)").selectExpr(
        ENROLLMENT,
        EVENT,
        f"{tracker.stages.name_among(*stages)} AS stage_uid",
        f"{tracker.elements.name_among(*codes)} AS code",
        f"{NOT_DELETED} AS live",
        *columns,
    )


def pivot_values(tracker: Tracker, columns: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Pivot the requested values into one row per event that has any of them.

    ``columns`` maps each output column to a code and a SQL expression over that code's value row. An
    event's rows, including duplicates, are aggregated map-side before the shuffle, and the result is
    partitioned for a join with the events.
    """
    aggregates = (
        F.expr(f"max(IF({tracker.elements.among(code)}, {value_expr}, NULL)) AS {name}")
        for name, (code, value_expr) in columns.items()
    )
    return (
        get_element_values(tracker, *(code for code, _ in columns.values()))
        .groupBy(EVENT)
        .agg(*aggregates)
    )


def with_values(
    tracker: Tracker, events: DataFrame, **columns: tuple[str, str]
) -> DataFrame:
    """Add the ``pivot_values`` columns to ``events``; they are null where a value is absent."""
    return events.join(pivot_values(tracker, columns), EVENT, "left")


def nest_values_by_event(
    tracker: Tracker, codes: Sequence[str] | None = None
) -> DataFrame:
    """Return every event with an array of its coded values, sorted by code and optionally filtered to ``codes``.

    Each array has at most one entry per row of the element table.
    """
    values = tracker.values if codes is None else get_element_values(tracker, *codes)
    values_by_event = (
        values.join(tracker.elements.lookup.filter("code IS NOT NULL"), ELEMENT)
        .groupBy(EVENT)
        .agg(
            F.expr(
                "sort_array(collect_set(struct(code, value, lastupdated))) AS data_values"
            )
        )
    )
    return (
        tracker.events.join(values_by_event, EVENT, "left")
        .join(tracker.stages.lookup, STAGE, "left")
        .selectExpr(
            ENROLLMENT,
            EVENT,
            "uid AS stage_uid",
            "executiondate",
            "deleted",
            "coalesce(data_values, array()) AS data_values",
        )
    )


def get_baselines_and_endlines(tracker: Tracker, stage: str) -> DataFrame:
    """Return the values on the first and last non-deleted event of ``stage``, per enrollment and code.

    The two events are selected first, so a missing value is never filled from another event.
    """
    first_last_events = (
        stage_events(tracker, stage)
        .groupBy(ENROLLMENT)
        .agg(
            F.expr(
                f"array(min({VISIT_ORDER}).{EVENT}, max({VISIT_ORDER}).{EVENT}) AS ends"
            )
        )
        .selectExpr(ENROLLMENT, f"posexplode(ends) AS (side, {EVENT})")
    )
    aggregates = (
        F.expr(f"max(IF(side = {side}, {column}, NULL)) AS {name}{suffix}")
        for side, name in enumerate(["baseline", "endline"])
        for column, suffix in [("value", ""), ("lastupdated", "_lastupdated")]
    )
    return (
        tracker.values.join(first_last_events, EVENT)
        .groupBy(ENROLLMENT, ELEMENT)
        .agg(*aggregates)
        .join(tracker.elements.lookup.filter("code IS NOT NULL"), ELEMENT)
        .select(
            ENROLLMENT,
            "code",
            "baseline",
            "baseline_lastupdated",
            "endline",
            "endline_lastupdated",
        )
    )
