"""Reports on non-deleted consultations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseloom import care as mh
from caseloom.care import INDIVIDUAL_CARE, CareProgram
from caseloom.functions.numbers import boolean, integer, number
from caseloom.functions.times import days_between, month_start
from caseloom.operators.enrollments import in_program
from caseloom.operators.events import (
    SESSION_ORDER,
    VISIT_ORDER,
    stage_events,
    build_visit_sort_key,
)
from caseloom.operators.ordering import rank_within_key
from caseloom.operators.values import with_values
from caseloom.schema import ENROLLMENT, EVENT
from caseloom.sources.tracker import Tracker

_DECIMAL = f"CAST({number('value')} AS DECIMAL(18, 6))"


def build_typed_consultations(
    tracker: Tracker, care: CareProgram = INDIVIDUAL_CARE
) -> DataFrame:
    """Return one row per consultation with a typed column per element. Missing or malformed values are null."""
    columns = {
        "consultation_type": (mh.CONSULTATION_TYPE, "value"),
        "intervention_type": (mh.INTERVENTION_TYPE, "value"),
        "referral": (mh.REFERRAL, "value"),
        "score": (mh.SCORE, _DECIMAL),
        "severity": (mh.SEVERITY, _DECIMAL),
        "improvement": (mh.IMPROVEMENT, _DECIMAL),
        "age": (mh.AGE, integer("value")),
        "new_beneficiaries": (mh.NEW_BENEFICIARIES, integer("value")),
        "medicated": (mh.MEDICATED, boolean("value")),
        "face_to_face": (mh.FACE_TO_FACE, boolean("value")),
    }
    consultations = with_values(
        tracker, stage_events(tracker, care.consultation), **columns
    )
    return consultations.select(ENROLLMENT, EVENT, "executiondate", *columns)


def compute_monthly_activity(
    tracker: Tracker, care: CareProgram = INDIVIDUAL_CARE
) -> DataFrame:
    """Aggregate consultations, patients seen, new patients, contact mode and medicated patients by month."""
    per_case_and_month = (
        with_values(
            tracker,
            _get_dated_consultations(tracker, care),
            in_person=(mh.FACE_TO_FACE, boolean("value")),
            medicated=(mh.MEDICATED, boolean("value")),
        )
        .groupBy(ENROLLMENT, F.expr(f"{month_start('executiondate')} AS month_start"))
        .agg(
            F.expr("count(*) AS consultations"),
            F.expr("count_if(in_person) AS face_to_face"),
            F.expr("count_if(NOT in_person) AS remote"),
            F.expr("any(medicated) AS medicated"),
        )
    )
    # Pre-aggregating to one row per enrollment and month keeps large enrollments from skewing the window.
    return (
        in_program(tracker, per_case_and_month, care.program)
        .selectExpr(
            "*",
            f"month_start = min(month_start) OVER (PARTITION BY {ENROLLMENT}) AS is_new",
        )
        .groupBy("month_start")
        .agg(
            F.expr("sum(consultations) AS consultations"),
            F.expr("count(*) AS cases"),
            F.expr("count_if(is_new) AS new_cases"),
            F.expr("sum(face_to_face) AS face_to_face"),
            F.expr("sum(remote) AS remote"),
            F.expr("count_if(medicated) AS medicated_cases"),
        )
    )


def compute_consultation_gaps(
    tracker: Tracker, care: CareProgram = INDIVIDUAL_CARE
) -> DataFrame:
    """For each dated consultation, compute the days elapsed and severity change since the case's previous one."""
    ranked = rank_within_key(
        with_values(
            tracker,
            _get_dated_consultations(tracker, care),
            severity=(mh.SEVERITY, number("value")),
        ),
        tracker.hot_enrollments,
        VISIT_ORDER,
        EVENT,
        neighbours=[EVENT, "executiondate", "severity"],
        extremes={"first_date": ("min", "executiondate")},
    )
    return ranked.selectExpr(
        ENROLLMENT,
        EVENT,
        f"previous.{EVENT} AS previous_event",
        f"{days_between('previous.executiondate', 'executiondate')} AS gap_days",
        "CAST(severity - previous.severity AS DECIMAL(18, 6)) AS severity_change",
        f"{days_between('first_date', 'executiondate')} AS days_in_care",
    )


def compute_score_trajectory(
    tracker: Tracker, care: CareProgram = INDIVIDUAL_CARE
) -> DataFrame:
    """Compute the consultation count, mean score and mean improvement from baseline per session number."""
    consultations = stage_events(tracker, care.consultation).select(
        ENROLLMENT, EVENT, "executiondate", "created"
    )
    ranked = rank_within_key(
        with_values(tracker, consultations, score=(mh.SCORE, _DECIMAL)),
        tracker.hot_enrollments,
        SESSION_ORDER,
        EVENT,
        extremes={"baseline": ("min", build_visit_sort_key("score"))},
    )
    return ranked.groupBy(F.col("position").alias("session_number")).agg(
        F.expr("count(*) AS consultations"),
        F.expr("count(score) AS scored"),
        F.expr(f"{_exact_mean_sql('score')} AS mean_score"),
        F.expr(f"{_exact_mean_sql('baseline.score - score')} AS mean_gain"),
    )


def _get_dated_consultations(tracker: Tracker, care: CareProgram) -> DataFrame:
    consultations = stage_events(tracker, care.consultation).filter(
        "executiondate IS NOT NULL"
    )
    return consultations.select(ENROLLMENT, EVENT, "executiondate")


def _exact_mean_sql(decimal_sql: str) -> str:
    """Build SQL for a mean, using an exact decimal sum so the result is independent of row order."""
    return f"try_divide(CAST(sum({decimal_sql}) AS DOUBLE), count({decimal_sql}))"
