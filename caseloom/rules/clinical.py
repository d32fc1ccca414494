"""Rules specific to mental-health care."""

from dataclasses import dataclass

from caseloom.functions.clinical import exit_outcome, followups, session_mode
from caseloom.functions.times import latest, add_milliseconds
from caseloom.operators.facts import Field
from caseloom.rules.case import Case, CaseRule, Write
from caseloom.rules.generic import SumValues


@dataclass(frozen=True, kw_only=True)
class FollowupCount(CaseRule):
    """Derive the follow-up count: the stored consultation count minus 1, floored at 0. No-op if none is stored."""

    consultations: Field

    def decide(self, case: Case) -> Write:
        count = case.first(self.consultations)
        return Write(followups(case.integer(count)), count.stamp, when=count.present)


@dataclass(frozen=True, kw_only=True)
class SessionMode(CaseRule):
    """Derive face-to-face, mixed or remote from the two stored counts. Delete the target if they show no sessions."""

    face_to_face: Field
    remote: Field

    def decide(self, case: Case) -> Write:
        face_to_face = case.earliest(self.face_to_face)
        remote = case.earliest(self.remote)
        return Write(
            session_mode(face_to_face.text, remote.text),
            latest(face_to_face.stamp, remote.stamp),
        )


@dataclass(frozen=True, kw_only=True)
class TotalBeneficiaries(SumValues):
    """Count the patient plus all new beneficiaries.

    If no consultation records a beneficiary count, ``assumed`` is used instead, so the default total is 2.
    That fallback result is timestamped ``delay_ms`` after the latest consultation timestamp.
    """

    assumed: int = 1
    delay_ms: int = 100

    def decide(self, case: Case) -> Write:
        recorded_sum = super().decide(case)
        fallback_timestamp = add_milliseconds(
            case.latest_stamp(self.source.stage), self.delay_ms
        )
        return Write(
            f"1 + coalesce({recorded_sum.value}, {self.assumed})",
            f"IF({recorded_sum.value} IS NULL, {fallback_timestamp}, {recorded_sum.stamp})",
        )


@dataclass(frozen=True, kw_only=True)
class ConditionAtExit(CaseRule):
    """Classify a case as not improved, improved or undetermined by applying ``exit_outcome`` to the five inputs."""

    score: Field
    rating: Field
    score_change: Field
    age: Field
    consultations: Field

    def decide(self, case: Case) -> Write:
        rating = case.earliest(self.rating)
        score_change = case.earliest(self.score_change)
        outcome = exit_outcome(
            top_score=case.over_values(self.score, "max", case.number),
            rating=case.number(rating),
            score_change=case.number(score_change),
            age=case.integer(case.earliest(self.age)),
            consultations=case.number(case.earliest(self.consultations)),
        )
        return Write(outcome, latest(rating.stamp, score_change.stamp))
