"""Reports on the condition at exit."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseloom import care as mh
from caseloom.care import ADULT_MIN_AGE, INDIVIDUAL_CARE, CareProgram
from caseloom.functions.clinical import IMPROVED, NOT_IMPROVED, UNDETERMINED
from caseloom.operators.enrollments import changed_enrollments
from caseloom.operators.facts import CaseFacts, Field
from caseloom.rules.case import Case
from caseloom.rules.individual_care import OUTCOME_CODES, individual_care_pack
from caseloom.schema import ENROLLMENT, EVENT
from caseloom.sources.tracker import Tracker


def summarize_outcomes_by_diagnosis(
    tracker: Tracker, care: CareProgram = INDIVIDUAL_CARE
) -> DataFrame:
    """Summarize exit outcomes by diagnosis and age group after simulating the rules."""
    case = _simulate_rules(tracker, care, [mh.DIAGNOSIS, *OUTCOME_CODES])
    diagnosis, age, outcome = (
        case.first(Field(care.closure, code))
        for code in (mh.DIAGNOSIS, mh.AGE, mh.CONDITION_AT_EXIT)
    )
    closures = case.select(
        where=case.has(care.closure),
        diagnosis=f"coalesce({diagnosis.text}, '(none)')",
        age=case.integer(age),
        age_group=f"CASE WHEN age < {ADULT_MIN_AGE} THEN 'child' WHEN age >= {ADULT_MIN_AGE} THEN 'adult' ELSE 'unknown' END",
        outcome=outcome.text,
    )
    options = {
        "not_improved": NOT_IMPROVED,
        "improved": IMPROVED,
        "undetermined": UNDETERMINED,
    }
    outcome_counts = (
        F.expr(f"count_if(outcome = '{option}') AS {name}")
        for name, option in options.items()
    )
    return (
        closures.join(
            changed_enrollments(tracker, care.program), ENROLLMENT, "left_semi"
        )
        .groupBy("diagnosis", "age_group")
        .agg(F.expr("count(*) AS cases"), *outcome_counts)
        .selectExpr(
            "*", "try_divide(improved, improved + not_improved) AS improved_share"
        )
    )


def compare_corrected_outcomes(
    original: Tracker,
    refreshed: Tracker,
    corrections: DataFrame,
    care: CareProgram = INDIVIDUAL_CARE,
) -> DataFrame:
    """Compare the outcome with and without score ``corrections`` for each affected closed case."""
    outcome_field = Field(care.closure, mh.CONDITION_AT_EXIT)
    before = _simulate_rules(original, care, OUTCOME_CODES)
    after = CaseFacts(refreshed)
    uncorrected = before.select(outcome_uncorrected=before.first(outcome_field).text)
    corrected = after.select(
        where=after.has(care.closure),
        closure=after.first_event(care.closure).id,
        score_change=after.first(Field(care.closure, mh.SCORE_CHANGE)).text,
        outcome=after.first(outcome_field).text,
    )
    return (
        corrections.groupBy(ENROLLMENT)
        .agg(F.expr("count(*) AS corrected"))
        .join(corrected, ENROLLMENT)
        .join(uncorrected, ENROLLMENT)
        .selectExpr(
            ENROLLMENT,
            f"closure AS {EVENT}",
            "corrected",
            "score_change",
            "outcome",
            "outcome_uncorrected",
        )
    )


def _simulate_rules(tracker: Tracker, care: CareProgram, codes: Sequence[str]) -> Case:
    """Return a ``Case`` with the rules for ``codes`` applied, without writing to the tables."""
    case = Case(tracker)
    for rule in individual_care_pack(care).rules_for(*codes):
        rule.apply_to(case)
    return case
