"""The 23 rules of the individual mental-health care program."""

from functools import partial

from caseloom import care as mh
from caseloom.care import INDIVIDUAL_CARE, CareProgram
from caseloom.operators.facts import Field
from caseloom.rules.clinical import (
    ConditionAtExit,
    FollowupCount,
    SessionMode,
    TotalBeneficiaries,
)
from caseloom.rules.generic import (
    AnyValue,
    CopyFirst,
    CopyLast,
    CountEvents,
    CountValues,
    DaysBetween,
    FirstMinusLast,
    NumberEvents,
    Ratio,
)
from caseloom.rules.pack import RulePack

# Entered at the first visit and copied to the closure.
INTAKE_FINDINGS = (mh.DIAGNOSIS, mh.EVENT_CATEGORY, mh.SYMPTOM_CATEGORY)
# Entered at the first consultation and copied to the first visit.
OPENING_FINDINGS = (
    mh.INTERVENTION_TYPE,
    mh.CONSULTATION_TYPE,
    mh.SEVERITY,
    mh.REFERRAL,
)
# The condition at exit and the derived fields it depends on.
OUTCOME_CODES = (
    mh.IMPROVEMENT,
    mh.SCORE_CHANGE,
    mh.CONSULTATION_COUNT,
    mh.CONDITION_AT_EXIT,
)


def individual_care_pack(care: CareProgram = INDIVIDUAL_CARE) -> RulePack:
    """Build the rule pack, in evaluation order, using an installation's program and stage uids."""
    intake, consult, closure = (
        partial(Field, stage)
        for stage in (care.first_visit, care.consultation, care.closure)
    )
    rules = (
        *(
            CopyFirst(source=intake(code), target=closure(code))
            for code in INTAKE_FINDINGS
        ),
        *(
            CopyFirst(source=consult(code), target=intake(code))
            for code in OPENING_FINDINGS
        ),
        CopyLast(source=consult(mh.IMPROVEMENT), target=closure(mh.IMPROVEMENT)),
        DaysBetween(
            start_stage=care.first_visit,
            end_stage=care.closure,
            target=closure(mh.LENGTH_OF_CARE),
        ),
        FirstMinusLast(
            first=consult(mh.SEVERITY),
            last=consult(mh.SEVERITY),
            target=closure(mh.SEVERITY_CHANGE),
        ),
        FirstMinusLast(
            first=consult(mh.SCORE),
            last=consult(mh.SCORE),
            target=closure(mh.SCORE_CHANGE),
        ),
        CountEvents(stages=(care.consultation,), target=closure(mh.CONSULTATION_COUNT)),
        FollowupCount(
            consultations=closure(mh.CONSULTATION_COUNT),
            target=closure(mh.FOLLOWUP_COUNT),
        ),
        Ratio(
            numerator=closure(mh.LENGTH_OF_CARE),
            denominator=closure(mh.FOLLOWUP_COUNT),
            target=closure(mh.MEAN_GAP),
        ),
        CountValues(
            source=consult(mh.FACE_TO_FACE),
            equals="true",
            target=closure(mh.FACE_TO_FACE_COUNT),
        ),
        CountValues(
            source=consult(mh.FACE_TO_FACE),
            equals="false",
            target=closure(mh.REMOTE_COUNT),
        ),
        SessionMode(
            face_to_face=closure(mh.FACE_TO_FACE_COUNT),
            remote=closure(mh.REMOTE_COUNT),
            target=closure(mh.SESSION_MODE),
        ),
        AnyValue(
            source=consult(mh.MEDICATED),
            equals="true",
            target=closure(mh.EVER_MEDICATED),
        ),
        AnyValue(source=consult(mh.REFERRAL), target=closure(mh.EVER_REFERRED)),
        NumberEvents(target=consult(mh.CONSULTATION_NUMBER)),
        AnyValue(
            source=consult(mh.REFERRAL),
            equals=mh.IN_HOUSE_REFERRAL,
            target=closure(mh.REFERRED_IN_HOUSE),
        ),
        TotalBeneficiaries(
            source=consult(mh.NEW_BENEFICIARIES), target=closure(mh.TOTAL_BENEFICIARIES)
        ),
        ConditionAtExit(
            score=consult(mh.SCORE),
            rating=closure(mh.IMPROVEMENT),
            score_change=closure(mh.SCORE_CHANGE),
            age=closure(mh.AGE),
            consultations=closure(mh.CONSULTATION_COUNT),
            target=closure(mh.CONDITION_AT_EXIT),
        ),
    )
    return RulePack(care.program, rules, strict=False)


INDIVIDUAL_CARE_PACK = individual_care_pack()
