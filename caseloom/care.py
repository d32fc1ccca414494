"""Constants for the mental-health service: program UIDs, stage UIDs and data element codes."""

from dataclasses import dataclass


@dataclass(frozen=True)
class CareProgram:
    """Installation-specific UIDs of the individual care program and its three stages."""

    program: str = "IndivCare01"
    first_visit: str = "FirstVisit1"
    consultation: str = "IndConsult1"
    closure: str = "IndClosure1"


INDIVIDUAL_CARE = CareProgram()

# Patients below this age are scored with the child questionnaire.
ADULT_MIN_AGE = 15

# Codes of the data elements entered by staff.
SYMPTOM_CATEGORY = "TK_MH1"
DIAGNOSIS = "TK_MH5"
EVENT_CATEGORY = "TK_MH6"
CONSULTATION_TYPE = "TK_MH10"
INTERVENTION_TYPE = "TK_MH11"
SCORE = "TK_MH12"
SEVERITY = "TK_MH13"
IMPROVEMENT = "TK_MH14"
MEDICATED = "TK_MH17"
AGE = "TK_MH36"
FACE_TO_FACE = "TK_MH53"
REFERRAL = "TK_MH61"
NEW_BENEFICIARIES = "TK_MH67"
REVERSE_SCORED_ITEM = "TK_MH95"
POSITIVELY_SCORED_ITEMS = tuple(f"TK_MH{item}" for item in range(87, 101) if item != 95)

# Codes of the data elements derived by rules.
CONDITION_AT_EXIT = "TK_MH21"
MEAN_GAP = "TK_MH23"
LENGTH_OF_CARE = "TK_MH24"
SEVERITY_CHANGE = "TK_MH38"
SCORE_CHANGE = "TK_MH39"
FOLLOWUP_COUNT = "TK_MH52"
SESSION_MODE = "TK_MH54"
CONSULTATION_COUNT = "TK_MH58"
TOTAL_BENEFICIARIES = "TK_MH68"
EVER_MEDICATED = "TK_MH72"
EVER_REFERRED = "TK_MH73"
REMOTE_COUNT = "TK_MH74"
FACE_TO_FACE_COUNT = "TK_MH75"
CONSULTATION_NUMBER = "TK_MH76"
REFERRED_IN_HOUSE = "TK_MH77"

# Option code for a referral to the service's own psychiatric care.
IN_HOUSE_REFERRAL = "2.1"
