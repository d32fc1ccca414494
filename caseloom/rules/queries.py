"""Standalone queries that evaluate each individual-care rule against the stored tables for all enrollments.

Each query takes a folder of tracker tables and returns change rows without applying them.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from caseloom import care as mh
from caseloom.care import INDIVIDUAL_CARE as CARE
from caseloom.operators.facts import Field
from caseloom.rules.case import CHANGE_COLUMNS
from caseloom.rules.child_scores import compute_child_scores, compute_item_scores
from caseloom.rules.engine import derive
from caseloom.rules.individual_care import (
    INDIVIDUAL_CARE_PACK,
    INTAKE_FINDINGS,
    OPENING_FINDINGS,
)
from caseloom.rules.single_source import (
    CopyToAll,
    CountToAll,
    DaysToAll,
    SingleSourceResult,
    evaluate_stage_rules,
    subtract_stages,
)
from caseloom.runtime.scratch import new_scratch_path
from caseloom.sources.parquet import write_table
from caseloom.sources.store import open_tracker

# Use a fixed run time instead of the system clock to keep query results reproducible.
RUN_TIME = datetime(2025, 1, 1)


def copy_first(spark: SparkSession, folder: str) -> DataFrame:
    """Copy intake findings to the closure, and first-consultation findings to the first visit."""
    return _derive_changes(spark, folder, *INTAKE_FINDINGS, *OPENING_FINDINGS)


def copy_last(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the final improvement rating to the closure."""
    return _derive_changes(spark, folder, mh.IMPROVEMENT)


def intervention_length(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the days from a case's first visit to its closure."""
    return _derive_changes(spark, folder, mh.LENGTH_OF_CARE)


def first_minus_last(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the decrease in severity and outcome score from the first to the last consultation."""
    return _derive_changes(spark, folder, mh.SEVERITY_CHANGE, mh.SCORE_CHANGE)


def save_event_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count the consultations of each closed case."""
    return _derive_changes(spark, folder, mh.CONSULTATION_COUNT)


def followup_count(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the follow-up count as the stored consultation count minus one."""
    return _derive_changes(spark, folder, mh.FOLLOWUP_COUNT)


def safe_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean days between sessions as the stored length of care divided by the stored follow-up count."""
    return _derive_changes(spark, folder, mh.MEAN_GAP)


def consultations_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Count the face-to-face and the remote consultations of each closed case."""
    return _derive_changes(spark, folder, mh.FACE_TO_FACE_COUNT, mh.REMOTE_COUNT)


def session_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each case as face-to-face, mixed or remote using the two counts stored on the closure."""
    return _derive_changes(spark, folder, mh.SESSION_MODE)


def ever_medicated(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether the patient was on psychotropic treatment at any consultation."""
    return _derive_changes(spark, folder, mh.EVER_MEDICATED)


def ever_referred(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether any consultation has a psychiatric referral entry."""
    return _derive_changes(spark, folder, mh.EVER_REFERRED)


def number_events(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each consultation its sequence number within its case."""
    return _derive_changes(spark, folder, mh.CONSULTATION_NUMBER)


def referred_to_provider(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether the patient was referred to in-house psychiatric care."""
    return _derive_changes(spark, folder, mh.REFERRED_IN_HOUSE)


def total_beneficiaries(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the total number of beneficiaries of each closed case."""
    return _derive_changes(spark, folder, mh.TOTAL_BENEFICIARIES)


def condition_at_exit(spark: SparkSession, folder: str) -> DataFrame:
    """Classify the outcome as not improved, improved or undetermined using the values stored on the closure."""
    return _derive_changes(spark, folder, mh.CONDITION_AT_EXIT)


def item_score(spark: SparkSession, folder: str) -> DataFrame:
    """Sum the positively scored questionnaire items for each consultation."""
    return compute_item_scores(
        open_tracker(spark, folder),
        CARE.consultation,
        mh.POSITIVELY_SCORED_ITEMS,
        RUN_TIME,
    )


def child_score_correction(spark: SparkSession, folder: str) -> DataFrame:
    """Return children's recomputed and stored scores, so the correction can be reviewed before it is applied."""
    return compute_child_scores(
        open_tracker(spark, folder), CARE.consultation, RUN_TIME
    )


def stage_difference(spark: SparkSession, folder: str) -> DataFrame:
    """Compute severity at the first visit minus severity at the closure."""
    minuend = Field(CARE.first_visit, mh.SEVERITY)
    subtrahend = Field(CARE.closure, mh.SEVERITY)
    target = Field(CARE.closure, mh.SEVERITY_CHANGE)
    return _quarantine_ambiguous_enrollments(
        subtract_stages(open_tracker(spark, folder), minuend, subtrahend, target)
    )


def copy_to_all_events(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the diagnosis to every consultation."""
    rule = CopyToAll(
        source=Field(CARE.first_visit, mh.DIAGNOSIS),
        target=Field(CARE.consultation, mh.DIAGNOSIS),
    )
    return _quarantine_ambiguous_enrollments(
        evaluate_stage_rules(open_tracker(spark, folder), [rule])
    )


def count_to_all_events(spark: SparkSession, folder: str) -> DataFrame:
    """Write the count of first visits and consultations, including deleted ones, to every closure."""
    target = Field(CARE.closure, mh.CONSULTATION_COUNT)
    rule = CountToAll(
        stages=(CARE.first_visit, CARE.consultation), target=target, run_time=RUN_TIME
    )
    return evaluate_stage_rules(open_tracker(spark, folder), [rule]).changes


def days_to_all_events(spark: SparkSession, folder: str) -> DataFrame:
    """Write the length of care to every closure, or null if either date is missing."""
    target = Field(CARE.closure, mh.LENGTH_OF_CARE)
    rule = DaysToAll(
        start_stage=CARE.first_visit,
        end_stage=CARE.closure,
        target=target,
        run_time=RUN_TIME,
    )
    return _quarantine_ambiguous_enrollments(
        evaluate_stage_rules(open_tracker(spark, folder), [rule])
    )


def _derive_changes(spark: SparkSession, folder: str, *codes: str) -> DataFrame:
    return derive(
        open_tracker(spark, folder), INDIVIDUAL_CARE_PACK.rules_for(*codes)
    ).changes.select(*CHANGE_COLUMNS)


def _quarantine_ambiguous_enrollments(result: SingleSourceResult) -> DataFrame:
    write_table(result.ambiguous, new_scratch_path(result.ambiguous.sparkSession))
    return result.changes
