"""One-off backfill that corrects children's outcome scores."""

from datetime import datetime

from pyspark.sql import SparkSession

from caseloom.care import INDIVIDUAL_CARE, SCORE, CareProgram
from caseloom.functions.literals import literal
from caseloom.operators.enrollments import (
    DEFAULT_WATERMARK,
    select_due_cases,
    select_cases,
)
from caseloom.plans.writes import (
    RULE_CHANGES,
    apply_changes,
    refresh_cases,
    store_changes,
)
from caseloom.rules.child_scores import SCORING_CODES, score_corrections
from caseloom.rules.individual_care import individual_care_pack
from caseloom.schema import RUN_MARKERS, TRACKER_TABLES
from caseloom.sources.parquet import create_single_row_df
from caseloom.sources.store import Draft, Snapshot

# Marker row recording that the backfill has completed.
MARKER_NAME = "MHOS_correction"
MARKER_VALUE = "Done"

SCORE_CORRECTIONS = RULE_CHANGES.twin("score_corrections")


def backfill_scores(
    spark: SparkSession,
    source: str,
    output: str,
    run_time: datetime,
    refresh: bool = False,
    care: CareProgram = INDIVIDUAL_CARE,
) -> Snapshot:
    """Recompute children's scores from their questionnaire items, unless the completion marker exists.

    With ``refresh``, the corrected cases' derived fields are recomputed as well. The marker is committed
    atomically with all writes, so an interrupted run can be retried and rerunning a completed one is a no-op.
    """
    draft = Draft(spark, source, output, reads=(*TRACKER_TABLES, RUN_MARKERS))
    if (
        not draft.base.read(RUN_MARKERS)
        .filter(f"name = {literal(MARKER_NAME)}")
        .isEmpty()
    ):
        return draft.base
    tracker = draft.base.tracker.prepared()
    pack = individual_care_pack(care)
    tracker.elements.require([SCORE])
    if refresh:
        pack.check(tracker)

    cases = select_due_cases(tracker, care.program, DEFAULT_WATERMARK, SCORING_CODES)
    derivation = score_corrections(cases.tracker, care.consultation, run_time)
    corrections = store_changes(
        draft, cases, derivation, [SCORE], SCORE_CORRECTIONS, include_deleted=True
    )
    apply_changes(draft, cases, corrections, [SCORE])
    if refresh:
        corrected_cases = select_cases(
            draft.preview().tracker.prepared(), corrections, pack.codes
        )
        refresh_cases(draft, corrected_cases, pack)
    draft.own(
        RUN_MARKERS,
        create_single_row_df(spark, RUN_MARKERS, name=MARKER_NAME, value=MARKER_VALUE),
    )
    return draft.commit()
