"""Data quality checks for individual care. Each query takes a folder of tracker tables."""

from pyspark.sql import DataFrame, SparkSession

from caseloom.care import POSITIVELY_SCORED_ITEMS, REVERSE_SCORED_ITEM
from caseloom.care import INDIVIDUAL_CARE as CARE
from caseloom.operators.enrollments import read_watermark
from caseloom.quality import change_detection, derived_fields, duplicates, validation
from caseloom.rules.individual_care import INDIVIDUAL_CARE_PACK as PACK
from caseloom.runtime.scratch import new_scratch_path
from caseloom.schema import EVENT_FEED, RUN_LOG, VALUE_FEED, VALUE_KEY
from caseloom.sources.parquet import write_table
from caseloom.sources.store import Snapshot, open_tracker


def resolve_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each program, stage and element referenced by the rules exists, and count its usage."""
    codes = [*PACK.codes, *POSITIVELY_SCORED_ITEMS, REVERSE_SCORED_ITEM]
    return derived_fields.count_name_usage(
        open_tracker(spark, folder), [PACK.program], PACK.stages, codes
    )


def validate_values(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine invalid values and return them with their validation problems."""
    result = validation.validate_and_write_values(
        open_tracker(spark, folder), new_scratch_path(spark)
    )
    return result.quarantined.select(*VALUE_KEY, "problem", "value")


def validate_events(spark: SparkSession, folder: str) -> DataFrame:
    """Write the events that the rules would skip or treat ambiguously, with their validation problems."""
    return write_table(
        validation.find_event_problems(open_tracker(spark, folder)),
        new_scratch_path(spark),
    )


def stamp_invariant_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find events with an older timestamp than their values. Change detection can miss their edits."""
    return change_detection.find_stale_event_timestamps(open_tracker(spark, folder))


def cursor_missed_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Find cases with late-arriving or silent changes that the next scheduled run would miss."""
    snapshot = Snapshot.open(spark, folder)
    watermark = read_watermark(snapshot.read(RUN_LOG))
    return change_detection.find_missed_changes(
        snapshot.tracker,
        snapshot.read(EVENT_FEED),
        snapshot.read(VALUE_FEED),
        CARE.program,
        watermark,
    )


def run_workload(spark: SparkSession, folder: str) -> DataFrame:
    """Report the interval before each logged run and the changes within it, to detect outages and backlogs."""
    snapshot = Snapshot.open(spark, folder)
    return change_detection.compute_workload_per_run(
        snapshot.tracker, snapshot.read(RUN_LOG), CARE.program
    )


def stale_derived_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the drift between the stored and recomputed values of each derived field."""
    return derived_fields.measure_drift(open_tracker(spark, folder))


def double_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate consultations."""
    return duplicates.find_duplicate_visits(
        open_tracker(spark, folder), CARE.consultation
    )
