"""Report queries for individual care. Each query takes a folder of tracker tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from caseloom.reports import cases, consultations, estimates, outcomes
from caseloom.runtime.scratch import new_scratch_path
from caseloom.sources.parquet import write_table
from caseloom.sources.store import open_tracker


def case_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Write one row per closed case: consultations, length of care, days between sessions and type of care."""
    return write_table(
        cases.summarize_closed_cases(open_tracker(spark, folder)),
        new_scratch_path(spark),
    )


def outcomes_by_diagnosis(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize exit outcomes by diagnosis and age group."""
    return outcomes.summarize_outcomes_by_diagnosis(open_tracker(spark, folder))


def overdue_cases(
    spark: SparkSession,
    folder: str,
    today: date = date(2024, 11, 1),
    limit_days: int = 60,
) -> DataFrame:
    """Find open cases last seen more than ``limit_days`` days ago. They have no outcome until closed."""
    return cases.find_overdue_cases(open_tracker(spark, folder), today, limit_days)


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Count the cases in each monthly admission cohort that started consultations, returned and were closed."""
    return cases.compute_retention(open_tracker(spark, folder))


def monthly_caseload(spark: SparkSession, folder: str) -> DataFrame:
    """Count admissions, closures and still-open cases per month."""
    return cases.compute_monthly_caseload(open_tracker(spark, folder))


def monthly_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate consultations, patients seen, new patients and contact mode by month."""
    return consultations.compute_monthly_activity(open_tracker(spark, folder))


def consultation_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Write a typed table for analysis, with one row per consultation."""
    return write_table(
        consultations.build_typed_consultations(open_tracker(spark, folder)),
        new_scratch_path(spark),
    )


def session_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the days elapsed and severity change between each case's consecutive consultations."""
    return consultations.compute_consultation_gaps(open_tracker(spark, folder))


def score_trajectory(spark: SparkSession, folder: str) -> DataFrame:
    """Report the consultation count and outcome score trend by session number."""
    return consultations.compute_score_trajectory(open_tracker(spark, folder))


def active_cases_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct cases seen per stage, by month, by year and overall."""
    return estimates.estimate_active_cases(open_tracker(spark, folder))


def length_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the p50, p90 and p99 length of care per closure year."""
    return estimates.estimate_length_quantiles(open_tracker(spark, folder))


def element_profile_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each element's size, cardinality and most frequent value, for review before writing rules."""
    return estimates.profile_elements(open_tracker(spark, folder))
