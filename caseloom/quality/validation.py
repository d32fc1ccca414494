"""Find the values and events that rules would misread, skip or treat ambiguously."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from caseloom import care as mh
from caseloom.care import INDIVIDUAL_CARE, CareProgram
from caseloom.functions.literals import literal
from caseloom.functions.numbers import is_integer, is_number
from caseloom.functions.times import to_date
from caseloom.operators.events import NOT_DELETED
from caseloom.operators.facts import CaseFacts
from caseloom.operators.values import without_repeats
from caseloom.schema import ELEMENT, ENROLLMENT, EVENT, STAGE, VALUES
from caseloom.sources.parquet import ValidationResult, write_with_quarantine
from caseloom.sources.tracker import Tracker

# The elements that rules parse as integers, decimals and booleans.
INTEGER_CODES = (mh.AGE, mh.CONSULTATION_COUNT, mh.NEW_BENEFICIARIES)
NUMBER_CODES = (
    *(
        mh.SCORE,
        mh.SEVERITY,
        mh.IMPROVEMENT,
        mh.LENGTH_OF_CARE,
        mh.SCORE_CHANGE,
        mh.FOLLOWUP_COUNT,
    ),
    *(mh.REVERSE_SCORED_ITEM, *mh.POSITIVELY_SCORED_ITEMS),
)
BOOLEAN_CODES = (mh.MEDICATED, mh.FACE_TO_FACE)


def validate_and_write_values(tracker: Tracker, output_path: str) -> ValidationResult:
    """Write the valid values, and a quarantine table with one row per value and problem.

    Duplicate rows are reported, and one copy is accepted if otherwise valid. Null values pass the type checks.
    """
    element_in = tracker.elements.among
    failure_conditions = {
        "unknown_event": "event_known IS NULL",
        "unknown_element": "element_known IS NULL",
        "bad_integer": f"{element_in(*INTEGER_CODES)} AND NOT {is_integer('value')}",
        "bad_number": f"{element_in(*NUMBER_CODES)} AND NOT {is_number('value')}",
        "bad_boolean": f"{element_in(*BOOLEAN_CODES)} AND value NOT IN ('true', 'false')",
    }
    # A null entry in the problems array marks the accepted copy of the row.
    problems_sql = "concat(IF(size(faults) = 0, array(NULL), faults), IF(repeated, array('repeated'), array()))"
    validated = (
        without_repeats(tracker.values)
        .join(tracker.events.selectExpr(EVENT, "true AS event_known"), EVENT, "left")
        .join(
            tracker.elements.lookup.selectExpr(ELEMENT, "true AS element_known"),
            ELEMENT,
            "left",
        )
        .selectExpr("*", f"{_failed_checks_sql(failure_conditions)} AS faults")
        .selectExpr(*VALUES.columns, f"explode({problems_sql}) AS problem")
    )
    return write_with_quarantine(validated, output_path)


def find_event_problems(
    tracker: Tracker, care: CareProgram = INDIVIDUAL_CARE
) -> DataFrame:
    """Return one row per event and problem. Date and order checks apply only to non-deleted events."""
    facts = CaseFacts(tracker)
    intake = facts.first_event(care.first_visit)
    closure = facts.first_event(care.closure)
    bounds = facts.select(
        intake=intake.id,
        opened=to_date(intake.date),
        closure=closure.id,
        closed=to_date(closure.date),
    )
    visit_date = to_date("executiondate")

    def active_in(*stages: str) -> str:
        return f"{NOT_DELETED} AND {tracker.stages.among(*stages)}"

    failure_conditions = {
        "unknown_enrollment": "programid IS NULL",
        "unknown_stage": "uid IS NULL",
        "null_deleted": "deleted IS NULL",
        "no_stamp": "lastupdated IS NULL",
        "undated": f"{NOT_DELETED} AND executiondate IS NULL",
        "extra_event": f"{active_in(care.first_visit)} AND {EVENT} <> intake OR {active_in(care.closure)} AND {EVENT} <> closure",
        "before_first_visit": f"{active_in(care.consultation, care.closure)} AND {visit_date} < opened",
        "after_closure": f"{active_in(care.consultation)} AND {visit_date} > closed",
    }
    return (
        tracker.join_cases(
            tracker.events, bounds.join(tracker.enrollments, ENROLLMENT, "full"), "left"
        )
        .join(tracker.stages.lookup, STAGE, "left")
        .selectExpr(
            ENROLLMENT,
            EVENT,
            f"explode({_failed_checks_sql(failure_conditions)}) AS problem",
        )
    )


def _failed_checks_sql(conditions: Mapping[str, str]) -> str:
    """Build SQL for an array of the names of the checks whose failure condition is true."""
    arrays = (
        f"IF({condition}, array({literal(name)}), array())"
        for name, condition in conditions.items()
    )
    return f"concat({', '.join(arrays)})"
