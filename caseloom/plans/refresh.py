"""Refresh derived fields on demand, on a schedule, or as a dry run."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from caseloom.operators.edits import with_edit_effects
from caseloom.operators.enrollments import (
    DEFAULT_WATERMARK,
    CaseSelection,
    select_due_cases,
    read_watermark,
)
from caseloom.operators.values import get_element_values
from caseloom.plans.reconcile import Intake, merge_export
from caseloom.plans.writes import refresh_cases
from caseloom.rules.engine import resolve_element_ids, derive
from caseloom.rules.individual_care import INDIVIDUAL_CARE_PACK
from caseloom.rules.lineage import direct_sources
from caseloom.rules.pack import RulePack
from caseloom.schema import RUN_LOG, TRACKER_TABLES, VALUES
from caseloom.sources.parquet import create_single_row_df
from caseloom.sources.store import Draft, SourceChangePolicy, Snapshot
from caseloom.sources.tracker import Tracker

# Zero-copy snapshot of the values in the latest scheduled run, taken after any export merge and before the rules ran.
VALUES_BEFORE_RULES = VALUES.twin("values_before_rules")


def run_pack(
    spark: SparkSession,
    source: str,
    output: str,
    since: datetime | None = DEFAULT_WATERMARK,
    pack: RulePack = INDIVIDUAL_CARE_PACK,
    intake: Intake = Intake(),
) -> Snapshot:
    """Refresh the cases changed after ``since``, or all cases in the pack's program if ``since`` is None.

    The run log is not updated. A newer export is merged in the same way as in ``run_incremental``.
    """
    draft = Draft(spark, source, output, TRACKER_TABLES, SourceChangePolicy.TAKE_IN)
    refresh_cases(
        draft, _select_due_cases_with_new_export(draft, pack, since, intake), pack
    )
    return draft.commit()


def preview_pack(
    tracker: Tracker,
    since: datetime | None = DEFAULT_WATERMARK,
    pack: RulePack = INDIVIDUAL_CARE_PACK,
) -> DataFrame:
    """Return the changes that ``run_pack`` would make, each with its effect on the stored values."""
    pack.check(tracker.prepared())
    cases = select_due_cases(tracker, pack.program, since, pack.codes).tracker
    edits = resolve_element_ids(
        cases, derive(cases, pack.rules).changes, pack.target_codes
    )
    return with_edit_effects(get_element_values(cases, *pack.target_codes), edits)


def trace_pack(
    tracker: Tracker,
    since: datetime | None = DEFAULT_WATERMARK,
    pack: RulePack = INDIVIDUAL_CARE_PACK,
) -> DataFrame:
    """Return the lineage of the upserts that ``run_pack`` would make, with one row per upsert and source value."""
    pack.check(tracker.prepared())
    return direct_sources(
        select_due_cases(tracker, pack.program, since, pack.codes).tracker, pack.rules
    )


@dataclass(frozen=True)
class StagedRun:
    """An uncommitted scheduled run: its values and events are written, but it is not yet logged or visible."""

    draft: Draft
    run_time: datetime
    cursor: datetime
    found_work: bool

    def commit(self) -> Snapshot:
        """Commit the tables and the run log atomically, logging the start time only if any case was due."""
        draft, log_entry = self.draft, None
        if self.found_work:
            last_id = draft.base.read(RUN_LOG).selectExpr("max(id)").first()[0] or 0
            log_entry = create_single_row_df(
                draft.spark, RUN_LOG, id=last_id + 1, executiondate=self.run_time
            )
        draft.own(RUN_LOG, log_entry)
        return draft.commit()


def stage_incremental(
    spark: SparkSession,
    source: str,
    output: str,
    run_time: datetime,
    pack: RulePack = INDIVIDUAL_CARE_PACK,
    intake: Intake = Intake(),
) -> StagedRun:
    """Run all steps of ``run_incremental`` except the commit."""
    draft = Draft(
        spark, source, output, (*TRACKER_TABLES, RUN_LOG), SourceChangePolicy.TAKE_IN
    )
    watermark = read_watermark(draft.base.read(RUN_LOG))
    checkpoint_key = f"{pack} at {run_time} with {intake}"
    if draft.adopt(checkpoint_key):
        return StagedRun(draft, run_time, watermark, found_work=True)

    draft.keep_filed()
    cases = _select_due_cases_with_new_export(draft, pack, watermark, intake)
    if cases.enrollments.size:
        draft.link(VALUES_BEFORE_RULES, VALUES)
        refresh_cases(draft, cases, pack)
        draft.park(checkpoint_key)
    return StagedRun(draft, run_time, watermark, found_work=cases.enrollments.size > 0)


def run_incremental(
    spark: SparkSession,
    source: str,
    output: str,
    run_time: datetime,
    pack: RulePack = INDIVIDUAL_CARE_PACK,
    intake: Intake = Intake(),
) -> Snapshot:
    """Run the scheduled job: refresh the cases changed since the last logged run, then log ``run_time``.

    Values, event timestamps and the log entry are committed atomically. A failed run can be retried; with the same
    ``run_time``, tables that were already completely written are not recomputed.

    If ``source`` points to a different export than last time, or its event or value files have changed, its edits are
    merged in the same commit. The output keeps its run log and all earlier results that the export has not edited. If
    both sides changed a row, its case is refreshed too. See ``Intake`` for other options.
    """
    return stage_incremental(spark, source, output, run_time, pack, intake).commit()


def _select_due_cases_with_new_export(
    draft: Draft, pack: RulePack, since: datetime | None, intake: Intake
) -> CaseSelection:
    tracker = draft.preview().tracker.prepared()
    extra_enrollments = None
    pack.check(tracker)
    if draft.unread:
        extra_enrollments = merge_export(draft, intake)
        tracker = draft.preview().tracker.prepared()
    return select_due_cases(
        tracker, pack.program, since, pack.codes, also=extra_enrollments
    )
