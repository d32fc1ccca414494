"""Case-level reports."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseloom import care as mh
from caseloom.care import INDIVIDUAL_CARE, CareProgram
from caseloom.functions.clinical import followups
from caseloom.functions.literals import literal
from caseloom.functions.times import to_date, days_between, month_start
from caseloom.operators.enrollments import in_program
from caseloom.operators.facts import CaseFacts, Field
from caseloom.sources.tracker import Tracker


def summarize_closed_cases(
    tracker: Tracker, care: CareProgram = INDIVIDUAL_CARE
) -> DataFrame:
    """Summarize each closed case's consultations, length and type of care, using only user-entered data."""
    facts = CaseFacts(tracker)
    consultation_count = facts.count(care.consultation)

    def count_consultations_with(code: str, value: str | None = None) -> str:
        return facts.count_rows(Field(care.consultation, code), value)

    summary = facts.select(
        where=facts.has(care.closure),
        consultations=consultation_count,
        followups=followups(consultation_count),
        length_days=days_between(
            facts.first_event(care.first_visit).date,
            facts.first_event(care.closure).date,
        ),
        mean_gap_days="CASE WHEN followups > 0 THEN length_days / followups WHEN length_days IS NOT NULL THEN 0 END",
        face_to_face=count_consultations_with(mh.FACE_TO_FACE, "true"),
        remote=count_consultations_with(mh.FACE_TO_FACE, "false"),
        medicated=f"{count_consultations_with(mh.MEDICATED, 'true')} > 0",
        referred=f"{count_consultations_with(mh.REFERRAL)} > 0",
    )
    return in_program(tracker, summary, care.program)


def find_overdue_cases(
    tracker: Tracker, today: date, limit_days: int, care: CareProgram = INDIVIDUAL_CARE
) -> DataFrame:
    """Return open cases whose last contact as of ``today`` was more than ``limit_days`` days ago."""
    facts = CaseFacts(tracker)
    contact_stages = [care.first_visit, care.consultation]
    past_contact_date = f"IF({to_date('executiondate')} <= {literal(today)}, {to_date('executiondate')}, NULL)"
    open_cases = facts.select(
        where=f"{facts.count(care.closure)} = 0",
        last_seen=facts.over_events(contact_stages, f"max({past_contact_date})"),
        days_since=days_between("last_seen", literal(today)),
        contacts=facts.over_events(contact_stages, f"count({past_contact_date})"),
    )
    return in_program(
        tracker, open_cases.filter(f"days_since > {limit_days}"), care.program
    )


def compute_retention(
    tracker: Tracker, care: CareProgram = INDIVIDUAL_CARE
) -> DataFrame:
    """Count the cases in each monthly admission cohort that started consultations, returned and were closed."""
    facts = CaseFacts(tracker)
    admitted_at = facts.over_events([care.first_visit], "min(executiondate)")
    cases = facts.select(
        where=f"{admitted_at} IS NOT NULL",
        cohort=month_start(admitted_at),
        consultations=facts.count(care.consultation),
        has_closure=facts.has(care.closure),
    )
    return (
        in_program(tracker, cases, care.program)
        .groupBy("cohort")
        .agg(
            F.expr("count(*) AS admitted"),
            F.expr("count_if(consultations >= 1) AS started"),
            F.expr("count_if(consultations >= 2) AS returned"),
            F.expr("count_if(has_closure) AS closed"),
            # The exact median needs only one counter per distinct count, not one entry per case.
            F.expr("median(consultations) AS median_consultations"),
        )
    )


def compute_monthly_caseload(
    tracker: Tracker, care: CareProgram = INDIVIDUAL_CARE
) -> DataFrame:
    """Count opened, closed and still-open cases per month. A closure before the opening month is clamped to it."""
    facts = CaseFacts(tracker)
    opened, closed = (
        month_start(facts.over_events([stage], "min(executiondate)"))
        for stage in (care.first_visit, care.closure)
    )
    cases = facts.select(
        where=f"{opened} IS NOT NULL",
        opening=opened,
        closing=f"IF({closed} < {opened}, {opened}, {closed})",
    )
    # The running total's unpartitioned window is safe because it processes only one row per calendar month.
    return (
        in_program(tracker, cases, care.program)
        .selectExpr("stack(2, opening, true, closing, false) AS (month_start, opens)")
        .filter("month_start IS NOT NULL")
        .groupBy("month_start")
        .agg(
            F.expr("count_if(opens) AS opened"), F.expr("count_if(NOT opens) AS closed")
        )
        .selectExpr(
            "*", "sum(opened - closed) OVER (ORDER BY month_start) AS open_at_end"
        )
    )
