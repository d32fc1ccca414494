"""Audits of change detection, which only picks up events with a timestamp later than the last logged run."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseloom.functions.literals import literal
from caseloom.operators.enrollments import DEFAULT_WATERMARK, in_program
from caseloom.operators.feeds import KNOWN_OP, merge_events
from caseloom.operators.periods import join_periods
from caseloom.operators.values import without_repeats
from caseloom.schema import ENROLLMENT, EVENT, VALUE_KEY
from caseloom.sources.tracker import Tracker


def find_stale_event_timestamps(tracker: Tracker) -> DataFrame:
    """Return events whose timestamp is null or older than their latest value's, along with the expected timestamp."""
    events = tracker.events.selectExpr(
        ENROLLMENT, EVENT, "lastupdated AS event_lastupdated"
    )
    return (
        without_repeats(
            tracker.values.select(*VALUE_KEY, "lastupdated").filter(
                "lastupdated IS NOT NULL"
            )
        )
        .join(events, EVENT)
        .filter("event_lastupdated IS NULL OR event_lastupdated < lastupdated")
        .groupBy(*events.columns)
        .agg(
            F.expr("max(lastupdated) AS due_lastupdated"),
            F.expr("count(*) AS values_ahead"),
        )
    )


def find_missed_changes(
    tracker: Tracker,
    event_feed: DataFrame,
    value_feed: DataFrame,
    program: str,
    watermark: datetime,
) -> DataFrame:
    """Return cases changed by the feeds that have no event timestamp later than ``watermark`` after the merge."""
    feed_changes = event_feed.selectExpr(
        EVENT, "changeid", "received", "true AS of_event"
    ).union(
        value_feed.filter(KNOWN_OP).selectExpr(EVENT, "changeid", "received", "false")
    )
    changes_per_event = (
        feed_changes.distinct()
        .groupBy(EVENT)
        .agg(
            F.expr("count_if(of_event) AS event_changes"),
            F.expr("count_if(NOT of_event) AS value_changes"),
            F.expr("max(received) AS last_received"),
        )
    )
    missed_cases = (
        merge_events(tracker.events, event_feed)
        .selectExpr(
            ENROLLMENT,
            EVENT,
            f"coalesce(lastupdated > {literal(watermark)}, false) AS noticed",
        )
        .join(changes_per_event, EVENT, "left")
        .filter("noticed OR last_received IS NOT NULL")
        .groupBy(ENROLLMENT)
        .agg(
            F.expr("sum(event_changes) AS event_changes"),
            F.expr("sum(value_changes) AS value_changes"),
            F.expr("max(last_received) AS last_received"),
            F.expr("any(noticed) AS due"),
        )
        .filter("NOT due")
        .drop("due")
    )
    return in_program(tracker, missed_cases, program)


def compute_workload_per_run(
    tracker: Tracker, run_log: DataFrame, program: str
) -> DataFrame:
    """Count the program's events and enrollments with an event timestamp between each logged run and the previous one."""
    # An unpartitioned window is safe here: the log has one row per run, regardless of table size.
    runs = (
        run_log.selectExpr("executiondate AS run_time")
        .dropna()
        .distinct()
        .selectExpr(
            "run_time",
            f"lag(run_time, 1, {literal(DEFAULT_WATERMARK)}) OVER (ORDER BY run_time) AS previous_run",
        )
    )
    events_with_run = join_periods(
        tracker.events, "lastupdated", runs, "previous_run", "run_time"
    )
    counts_per_case = events_with_run.groupBy(ENROLLMENT, "run_time").count()
    workloads = (
        in_program(tracker, counts_per_case, program)
        .groupBy("run_time")
        .agg(F.expr("sum(count) AS changed_events"), F.expr("count(*) AS enrollments"))
    )
    return runs.join(workloads, "run_time", "left").fillna(
        {"changed_events": 0, "enrollments": 0}
    )
