"""Run each streaming job to completion on a folder's feeds, writing to a new output, and return its results."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from caseloom.care import CONDITION_AT_EXIT, MEAN_GAP
from caseloom.care import INDIVIDUAL_CARE as CARE
from caseloom.functions.literals import is_in
from caseloom.operators.enrollments import get_program_enrollments
from caseloom.operators.feeds import get_changed_keys
from caseloom.rules.individual_care import INDIVIDUAL_CARE_PACK
from caseloom.runtime.keys import KeySet
from caseloom.runtime.scratch import new_scratch_path
from caseloom.schema import ELEMENT, ENROLLMENT, EVENT, VALUE_KEY, VALUES
from caseloom.sources.store import Snapshot
from caseloom.streaming import ingest, monitors, refresh, standing
from caseloom.streaming.runner import StreamSetup


def streaming_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Return the values of all individual care cases after each event has triggered the rules for its case."""
    snapshot = _run_stream_to_completion(refresh.follow_events, spark, folder)
    tracker = snapshot.tracker
    values_df = snapshot.read(VALUES, by_event=True)
    events_df = tracker.join_cases(
        tracker.events.select(ENROLLMENT, EVENT),
        get_program_enrollments(tracker, CARE.program),
    )
    return values_df.join(events_df, EVENT).select(
        ENROLLMENT, EVENT, ELEMENT, "value", "lastupdated"
    )


def stream_ingest_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Return the active derived values after ingesting both feeds, excluding condition at exit and mean gap."""
    snapshot = _run_stream_to_completion(ingest.follow_feeds, spark, folder)
    is_excluded = is_in("code", [CONDITION_AT_EXIT, MEAN_GAP])
    derived_df = snapshot.read(standing.ACTIVE_CHANGES).filter(
        f"op = 'upsert' AND NOT {is_excluded}"
    )
    values_df = snapshot.read(VALUES, KeySet.of(derived_df.select(EVENT)))
    target_values_df = values_df.filter(
        snapshot.tracker.elements.among(*INDIVIDUAL_CARE_PACK.target_codes)
    )
    joined_df = derived_df.select(ENROLLMENT, *VALUE_KEY, "code").join(
        target_values_df, VALUE_KEY
    )
    return joined_df.select(ENROLLMENT, EVENT, "code", "value", "lastupdated")


def stream_merge_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return the changed values that still exist after applying the value feed."""
    snapshot = _run_stream_to_completion(ingest.follow_values, spark, folder)
    return snapshot.read(VALUES, get_changed_keys(snapshot.read(ingest.VALUE_JOURNAL)))


def stream_case_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Return the consultation count and status of each case in the event feed."""
    return _run_stream_to_completion(monitors.follow_case_counters, spark, folder).read(
        monitors.CASE_COUNTERS
    )


def stream_change_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the change volume per one-minute polling interval and the number of changes a cursor would miss."""
    return _run_stream_to_completion(monitors.follow_minute_loads, spark, folder).read(
        monitors.MINUTE_LOADS
    )


def stream_silent_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Return the value changes that arrived without a matching event change."""
    return _run_stream_to_completion(monitors.follow_silent_edits, spark, folder).read(
        monitors.SILENT_EDITS
    )


def _run_stream_to_completion(
    job: Callable[[StreamSetup], StreamingQuery], spark: SparkSession, folder: str
) -> Snapshot:
    setup = StreamSetup(
        spark, source=folder, feeds=folder, output=new_scratch_path(spark)
    )
    job(setup).awaitTermination()
    return setup.current()
