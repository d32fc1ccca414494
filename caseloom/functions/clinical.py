"""SQL expressions for clinical case classification and consultation counts."""

from caseloom.care import ADULT_MIN_AGE

# Option codes for the session mode.
ONLY_FACE_TO_FACE = "1"
MIXED = "2"
ONLY_REMOTE = "3"
# Option codes for the condition at exit.
NOT_IMPROVED = "1"
IMPROVED = "2"
UNDETERMINED = "3"
# Minimum decrease in the outcome score that counts as an improvement.
ADULT_GAIN, CHILD_GAIN = 4, 7
# The improvement rating for "no change". Lower ratings are better, and 0 means "not assessed".
UNCHANGED_RATING = 4


def session_mode(face_to_face_count: str, remote_count: str) -> str:
    """Classify a case as face-to-face, mixed or remote; null if it has no consultations.

    Both counts are strings, and only the exact string ``'0'`` is treated as zero.
    """
    has_face_to_face = f"{face_to_face_count} <> '0'"
    has_remote = f"{remote_count} <> '0'"
    return (
        f"CASE WHEN {has_face_to_face} AND NOT {has_remote} THEN '{ONLY_FACE_TO_FACE}' "
        f"WHEN {has_face_to_face} AND {has_remote} THEN '{MIXED}' "
        f"WHEN NOT {has_face_to_face} AND {has_remote} THEN '{ONLY_REMOTE}' END"
    )


def exit_outcome(
    top_score: str, rating: str, score_change: str, age: str, consultations: str
) -> str:
    """Classify a patient's condition at exit; never null.

    A single consultation cannot show progress, so the outcome is undetermined. A scored patient has improved if
    the score decrease meets the threshold for their age and no rating contradicts it. If every score is 0, only
    the rating is used. A patient who was never scored counts as not improved, regardless of the rating.
    """
    threshold = f"CASE WHEN {age} < {ADULT_MIN_AGE} THEN {CHILD_GAIN} WHEN {age} >= {ADULT_MIN_AGE} THEN {ADULT_GAIN} END"
    rating_allows_improvement = (
        f"coalesce({rating} >= 0 AND {rating} < {UNCHANGED_RATING}, true)"
    )
    improved_by_score = f"{top_score} > 0 AND {score_change} >= {threshold} AND {rating_allows_improvement}"
    improved_by_rating = (
        f"{top_score} = 0 AND {rating} > 0 AND {rating} < {UNCHANGED_RATING}"
    )
    return (
        f"CASE WHEN {consultations} = 1 THEN '{UNDETERMINED}' "
        f"WHEN ({improved_by_score}) OR ({improved_by_rating}) THEN '{IMPROVED}' ELSE '{NOT_IMPROVED}' END"
    )


def followups(consultations: str) -> str:
    """Count the consultations after the first; 0 if the consultation count is null."""
    return f"greatest({consultations} - 1, 0)"
