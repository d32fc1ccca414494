"""Queries that apply the operators to the individual care program. Each takes a folder of tracker tables."""

from pyspark.sql import DataFrame, SparkSession

from caseloom import care as mh
from caseloom.care import INDIVIDUAL_CARE as CARE
from caseloom.functions.literals import literal
from caseloom.operators import edits, enrollments, events, feeds, stages, values
from caseloom.operators.facts import Field
from caseloom.runtime.scratch import new_scratch_path
from caseloom.schema import (
    ENROLLMENT,
    EVENT,
    RUN_LOG,
    TRACKER_TABLES,
    VALUE_FEED,
    VALUES,
)
from caseloom.sources.parquet import write_with_quarantine, write_table
from caseloom.sources.store import Snapshot, open_tracker


def scan_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Write all values as one denormalized long table, quarantining those with unresolved references."""
    snapshot = Snapshot.open(spark, folder)
    snapshot.verify(*TRACKER_TABLES)
    return write_with_quarantine(
        values.build_observations(snapshot.tracker), new_scratch_path(spark)
    ).accepted


def changed_enrollments(spark: SparkSession, folder: str) -> DataFrame:
    """Return the enrollments that the next scheduled run must process."""
    snapshot = Snapshot.open(spark, folder)
    watermark = enrollments.read_watermark(snapshot.read(RUN_LOG))
    changed = enrollments.changed_enrollments(snapshot.tracker, CARE.program, watermark)
    return changed.selectExpr(
        ENROLLMENT,
        f"{literal(watermark)} AS run_cursor",
        "changed_events",
        "latest_change",
    )


def stage_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return all consultations with deletion status and the latest timestamp of their enrollment's non-deleted ones."""
    return events.with_latest_stage_timestamp(
        open_tracker(spark, folder), CARE.consultation, include_deleted=True
    )


def stage_events_all(spark: SparkSession, folder: str) -> DataFrame:
    """Return all closure events as stored, including deleted ones."""
    return events.stage_events(
        open_tracker(spark, folder), CARE.closure, include_deleted=True
    )


def stage_max_stamp(spark: SparkSession, folder: str) -> DataFrame:
    """Return non-deleted consultations with their latest update timestamp per enrollment."""
    consultations = events.with_latest_stage_timestamp(
        open_tracker(spark, folder), CARE.consultation
    )
    return consultations.select(ENROLLMENT, EVENT, "stage_lastupdated")


def first_event(spark: SparkSession, folder: str) -> DataFrame:
    """Return each enrollment's first non-deleted consultation, with all its columns."""
    return events.get_first_events(open_tracker(spark, folder), CARE.consultation)


def last_event(spark: SparkSession, folder: str) -> DataFrame:
    """Return each enrollment's last non-deleted consultation, with all its columns."""
    return events.get_last_events(open_tracker(spark, folder), CARE.consultation)


def first_last_event(spark: SparkSession, folder: str) -> DataFrame:
    """Return each enrollment's first and last non-deleted event in every stage."""
    return events.get_first_and_last_events(open_tracker(spark, folder))


def event_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count every enrollment's first visits and consultations, with and without deleted ones."""
    return events.count_events_per_enrollment(
        open_tracker(spark, folder), [CARE.first_visit, CARE.consultation]
    )


def event_count_all(spark: SparkSession, folder: str) -> DataFrame:
    """Count every enrollment's consultations, including deleted ones."""
    return events.count_events_per_enrollment(
        open_tracker(spark, folder), [CARE.consultation]
    ).select(ENROLLMENT, "all_events")


def event_enrollment(spark: SparkSession, folder: str) -> DataFrame:
    """Return the enrollment of each event that has values, or null if the event is unknown."""
    tracker = open_tracker(spark, folder)
    return events.with_enrollment(tracker, tracker.values.select(EVENT).distinct())


def stage_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the copy rules' source and target events for enrollments with a non-deleted first visit and closure."""
    return stages.get_stage_pairs(
        open_tracker(spark, folder), CARE.first_visit, CARE.closure
    )


def stage_date(spark: SparkSession, folder: str) -> DataFrame:
    """Return every enrollment's admission date, which is null unless it has exactly one first visit."""
    return stages.get_single_event_dates(open_tracker(spark, folder), CARE.first_visit)


def days_between(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of days from each patient's first visit to their first consultation."""
    return stages.days_between_stages(
        open_tracker(spark, folder), CARE.first_visit, CARE.consultation
    )


def stage_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return score, severity and improvement values for all first visits and consultations."""
    codes = [mh.SCORE, mh.SEVERITY, mh.IMPROVEMENT]
    tracker = open_tracker(spark, folder)
    return values.stage_values(
        tracker, [CARE.first_visit, CARE.consultation], codes, include_deleted=True
    )


def stage_values_all(spark: SparkSession, folder: str) -> DataFrame:
    """Return every diagnosis entered at a first visit, including deleted visits."""
    return values.stage_values(
        open_tracker(spark, folder),
        [CARE.first_visit],
        [mh.DIAGNOSIS],
        include_deleted=True,
    )


def first_event_value(spark: SparkSession, folder: str) -> DataFrame:
    """Return the severity at each enrollment's first consultation, where one is recorded."""
    return stages.get_first_values(
        open_tracker(spark, folder), Field(CARE.consultation, mh.SEVERITY)
    )


def last_event_value(spark: SparkSession, folder: str) -> DataFrame:
    """Return the improvement rating at each enrollment's last consultation, where one is recorded."""
    return stages.get_last_values(
        open_tracker(spark, folder), Field(CARE.consultation, mh.IMPROVEMENT)
    )


def first_last_value(spark: SparkSession, folder: str) -> DataFrame:
    """Return every element's values at each enrollment's first and last consultation, side by side."""
    return values.get_baselines_and_endlines(
        open_tracker(spark, folder), CARE.consultation
    )


def event_values(spark: SparkSession, folder: str) -> DataFrame:
    """Write every event as one record with an array of its values."""
    return write_table(
        values.nest_values_by_event(open_tracker(spark, folder)),
        new_scratch_path(spark),
    )


def value_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return count, sum and maximum of score, severity and new beneficiaries over every enrollment's consultations."""
    codes = [mh.SCORE, mh.SEVERITY, mh.NEW_BENEFICIARIES]
    return stages.aggregate_stage_values(
        open_tracker(spark, folder), CARE.consultation, codes
    )


def value_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Sum new beneficiaries over every enrollment's consultations, ignoring non-integer values."""
    tracker = open_tracker(spark, folder)
    totals = stages.aggregate_stage_values(
        tracker, CARE.consultation, [mh.NEW_BENEFICIARIES], integers_only=True
    )
    return totals.selectExpr(
        ENROLLMENT, "CAST(total AS BIGINT) AS total", "lastupdated"
    )


def value_max(spark: SparkSession, folder: str) -> DataFrame:
    """Return every enrollment's highest (worst) outcome score."""
    totals = stages.aggregate_stage_values(
        open_tracker(spark, folder), CARE.consultation, [mh.SCORE]
    )
    return totals.select(ENROLLMENT, "highest")


def value_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count every enrollment's consultations at which the patient was on medication."""
    return stages.count_values_per_enrollment(
        open_tracker(spark, folder),
        Field(CARE.consultation, mh.MEDICATED),
        equals="true",
    )


def upsert_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return the value table after applying only the feed's upserts."""
    snapshot = Snapshot.open(spark, folder)
    return edits.apply_edits(
        snapshot.read(VALUES), feeds.compact_upserts(snapshot.read(VALUE_FEED))
    )


def delete_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return the value table after applying only the feed's deletes."""
    snapshot = Snapshot.open(spark, folder)
    return edits.delete_values(
        snapshot.read(VALUES), snapshot.read(VALUE_FEED).filter("op = 'delete'")
    )


def change_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count the values that the feed inserts, updates and deletes per element."""
    snapshot = Snapshot.open(spark, folder)
    return feeds.count_changes_by_element(
        snapshot.read(VALUES),
        snapshot.read(VALUE_FEED),
        snapshot.tracker.elements.lookup,
    )


def value_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write every version of each value that the feed changes, preserving the audit trail that upserts overwrite."""
    snapshot = Snapshot.open(spark, folder)
    return write_table(
        feeds.build_value_history(snapshot.read(VALUES), snapshot.read(VALUE_FEED)),
        new_scratch_path(spark),
    )
