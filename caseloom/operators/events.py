"""Filter, rank and count events across all enrollments."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseloom.functions.times import add_milliseconds
from caseloom.operators.ordering import rank_within_key
from caseloom.schema import ENROLLMENT, EVENT, EVENTS, STAGE
from caseloom.sources.tracker import Tracker


def build_visit_sort_key(*extra_columns: str) -> str:
    """Build a SQL struct that sorts events by date (nulls last), then id, with any ``extra_columns`` appended."""
    return f"struct({', '.join(['executiondate IS NULL AS undated', 'executiondate', EVENT, *extra_columns])})"


NOT_DELETED = "deleted <=> false"
# Sort key for selecting the first or last event.
VISIT_ORDER = build_visit_sort_key()
# Sort key for session numbering: date, then creation time, both nulls last. Duplicate entries tie.
SESSION_ORDER = "struct(executiondate IS NULL AS undated, executiondate, created IS NULL AS untimed, created)"


def stage_events(
    tracker: Tracker, *stages: str, include_deleted: bool = False
) -> DataFrame:
    """Return the events in ``stages``, excluding deleted ones unless ``include_deleted`` is set."""
    events = tracker.events.filter(tracker.stages.among(*stages))
    return events if include_deleted else events.filter(NOT_DELETED)


def get_first_events(tracker: Tracker, stage: str) -> DataFrame:
    """Return each enrollment's first non-deleted event in ``stage``."""
    return _get_boundary_events(tracker, stage, "min_by")


def get_last_events(tracker: Tracker, stage: str) -> DataFrame:
    """Return each enrollment's last non-deleted event in ``stage``. Null dates sort last."""
    return _get_boundary_events(tracker, stage, "max_by")


def get_first_and_last_events(tracker: Tracker) -> DataFrame:
    """Return the id and date of the first and last non-deleted event for each enrollment and known stage."""
    return (
        tracker.events.filter(NOT_DELETED)
        .groupBy(ENROLLMENT, STAGE)
        .agg(
            F.expr(f"min({VISIT_ORDER}) AS opening"),
            F.expr(f"max({VISIT_ORDER}) AS ending"),
        )
        .join(tracker.stages.lookup, STAGE)
        .selectExpr(
            ENROLLMENT,
            "uid AS stage_uid",
            f"opening.{EVENT} AS first_event",
            "opening.executiondate AS first_date",
            f"ending.{EVENT} AS last_event",
            "ending.executiondate AS last_date",
        )
    )


def with_latest_stage_timestamp(
    tracker: Tracker, stage: str, include_deleted: bool = False
) -> DataFrame:
    """Return a stage's events with a ``live`` flag and ``stage_lastupdated``.

    ``stage_lastupdated`` is the latest ``lastupdated`` among the enrollment's non-deleted events in the stage.
    """
    timestamps = (
        stage_events(tracker, stage)
        .groupBy(ENROLLMENT)
        .agg(F.expr("max(lastupdated) AS stage_lastupdated"))
    )
    events = stage_events(tracker, stage, include_deleted=include_deleted)
    return tracker.join_cases(events, timestamps, "left").selectExpr(
        ENROLLMENT,
        EVENT,
        "executiondate",
        "created",
        "lastupdated",
        f"{NOT_DELETED} AS live",
        "stage_lastupdated",
    )


def assign_session_numbers(tracker: Tracker, stage: str) -> DataFrame:
    """Return a stage's non-deleted events with their session number (``position``) and a ``numbered_stamp``.

    ``numbered_stamp`` is the enrollment's latest ``lastupdated`` in the stage plus ``position`` milliseconds, which
    keeps the sessions distinct for systems that sort by timestamp.
    """
    aggregates = {"stage_lastupdated": ("max", "lastupdated")}
    ranked = rank_within_key(
        stage_events(tracker, stage),
        tracker.hot_enrollments,
        SESSION_ORDER,
        EVENT,
        extremes=aggregates,
    )
    return ranked.selectExpr(
        "*", f"{add_milliseconds('stage_lastupdated', 'position')} AS numbered_stamp"
    )


def count_events_per_enrollment(tracker: Tracker, stages: Sequence[str]) -> DataFrame:
    """Count the non-deleted and total events in ``stages`` for every enrollment.

    Also returns the latest ``lastupdated`` among the non-deleted events.
    """
    counts = (
        stage_events(tracker, *stages, include_deleted=True)
        .groupBy(ENROLLMENT)
        .agg(
            F.expr(f"count_if({NOT_DELETED}) AS live_events"),
            F.expr("count(*) AS all_events"),
            F.expr(f"max(lastupdated) FILTER (WHERE {NOT_DELETED}) AS lastupdated"),
        )
    )
    return tracker.enrollments.join(counts, ENROLLMENT, "left").selectExpr(
        ENROLLMENT,
        "coalesce(live_events, 0) AS live_events",
        "coalesce(all_events, 0) AS all_events",
        "lastupdated",
    )


def with_enrollment(tracker: Tracker, df: DataFrame) -> DataFrame:
    """Add the enrollment id of each row's event, or null if the event is unknown."""
    return df.join(tracker.events.select(EVENT, ENROLLMENT), EVENT, "left")


def _get_boundary_events(tracker: Tracker, stage: str, agg_func: str) -> DataFrame:
    agg_expr = F.expr(
        f"{agg_func}(struct({', '.join(EVENTS.columns)}), {VISIT_ORDER}) AS event"
    )
    return (
        stage_events(tracker, stage).groupBy(ENROLLMENT).agg(agg_expr).select("event.*")
    )
