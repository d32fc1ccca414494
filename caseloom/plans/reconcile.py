"""Merge a newer export into an output while preserving results written by earlier jobs.

This is a three-way merge. Each event and value has three states: ``old`` from the previous export, ``own`` from the
output, and ``new`` from the current export. A missing row also counts as a state.

    old = new                 keep the output's state; if it differs, it is a *retained* result
    old != new                apply the new state
    all three differ          apply the new state, record a *conflict* and refresh the case

Change detection is content-based, so re-copying or reordering an export changes no rows. The export is scanned to
compute a digest per event, and the three states are loaded only for events whose digest has changed. Shuffle volume
therefore scales with the number of edits, not with the size of the tables or the accumulated results.
"""

import logging
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import DataFrame

from caseloom.operators.differences import find_mismatches_by_key
from caseloom.operators.digests import (
    get_digest_table,
    compute_event_digests,
    find_digest_mismatches,
)
from caseloom.operators.enrollments import get_enrollments_for_events
from caseloom.plans.writes import PROCESSED_ENROLLMENTS
from caseloom.runtime.keys import KeySet
from caseloom.runtime.parallel import run_concurrently
from caseloom.runtime.scratch import materialize
from caseloom.runtime.skew import deduplicate_hot_keys
from caseloom.schema import ELEMENT, ENROLLMENT, EVENT, EVENTS, VALUES, Table
from caseloom.sources.parquet import create_empty_df
from caseloom.sources.store import Draft, Snapshot, UnreadInput, as_exported

# A row with a null element refers to the event itself.
EXPORT_CONFLICTS = Table(
    "export_conflicts",
    {
        EVENT: "bigint",
        ELEMENT: "bigint",
        "old_value": "string",
        "own_value": "string",
        "new_value": "string",
    },
    optional=True,
)
# Results missing from the latest export that were discarded because ``export_wins`` was set.
DISCARDED_RESULTS = EXPORT_CONFLICTS.twin("discarded_results")
CONFLICTING_ENROLLMENTS = PROCESSED_ENROLLMENTS.twin("disputed_enrollments")

_EDITED = "NOT old <=> new"
_CONFLICT = f"{_EDITED} AND NOT own <=> old AND NOT own <=> new"


class IncompleteExportError(ValueError):
    """The new export is missing so much of the previous export's data that it is probably truncated."""


@dataclass(frozen=True)
class Intake:
    """Options for merging a new export.

    ``export_wins`` is for trackers that have already imported the earlier results, where a missing result means an
    intentional deletion. An export containing any edit is then applied as is, conflicts do not trigger a case
    refresh, and results missing from the export are recorded in ``discarded_results``.

    ``refresh_edited`` refreshes every case whose events or values the export changes, regardless of timestamps. This
    catches changes that incremental cursors miss: edits without a timestamp update, hard deletes, late-arriving data
    and the previous case of a reassigned event.

    ``max_loss`` is the maximum fraction of the previous export's events that may be missing or lose all their values.
    Above this threshold the export is rejected, since a partially copied export would look like a mass deletion.
    """

    export_wins: bool = False
    refresh_edited: bool = False
    max_loss: float = 1.0

    def __post_init__(self):
        if not 0 <= self.max_loss <= 1:
            raise ValueError("max_loss is a share from 0 to 1")


def merge_export(draft: Draft, intake: Intake = Intake()) -> DataFrame:
    """Merge the draft's ``unread`` export tables into its output tables and return the enrollments to refresh.

    These are the enrollments that own a conflicting key's event in either export, unless ``intake`` specifies
    otherwise. Only changed rows are written.
    """
    checkpoint_key = f"take in the export with {intake}"
    if not draft.adopt(checkpoint_key):
        _merge(draft, intake)
        draft.park(checkpoint_key)
    return draft.preview().read(CONFLICTING_ENROLLMENTS)


def get_retained_results(outcome: Snapshot) -> DataFrame:
    """Return retained results that were missing from the last merged export, using the ``export_conflicts`` schema.

    This set grows with the cumulative output of all jobs, so it is computed on demand instead of written by each run.
    """
    diff_dfs = [
        outcome.divergence(
            own=_as_last_merged(table), new=_as_last_merged(as_exported(table))
        )
        for table in (EVENTS, VALUES)
    ]
    return _build_conflict_rows(
        [states.selectExpr("*", "new AS old") for states in diff_dfs], "true"
    )


def _merge(draft: Draft, intake: Intake) -> None:
    diff_dfs = run_concurrently(
        draft.spark,
        *(
            partial(_detect_export_edits, draft, table, intake.max_loss)
            for table in draft.unread
        ),
    )
    export_edits = changes_to_apply = [
        (table, states)
        for table, states in zip(draft.unread, diff_dfs)
        if not states.isEmpty()
    ]
    conflicts_df = _build_conflict_rows(diff_dfs, _CONFLICT)
    reports = [(EXPORT_CONFLICTS, conflicts_df)] if export_edits else []
    enrollments_to_refresh = create_empty_df(draft.spark, CONFLICTING_ENROLLMENTS)
    if export_edits and intake.export_wins:
        full_diff_dfs = run_concurrently(
            draft.spark,
            *(
                partial(_add_job_changes, draft, *pair)
                for pair in zip(draft.unread, diff_dfs)
            ),
        )
        changes_to_apply = list(zip(draft.unread, full_diff_dfs))
        if discarded_count := draft.replace(
            DISCARDED_RESULTS, _build_conflict_rows(full_diff_dfs, "old <=> new")
        ).count():
            logging.getLogger(__name__).warning(
                "the export lacks %d earlier results; see discarded_results",
                discarded_count,
            )
    if export_edits and intake.refresh_edited:
        changed_events = KeySet.of(
            _build_conflict_rows(diff_dfs, "NOT own <=> new").select(EVENT)
        )
        enrollments_to_refresh = (
            _get_enrollments_in_either_export(draft, changed_events)
            .union(get_enrollments_for_events(changed_events, draft.base.tracker))
            .distinct()
        )
    elif export_edits and not intake.export_wins:
        enrollments_to_refresh = _get_enrollments_in_either_export(
            draft, KeySet.of(conflicts_df.select(EVENT))
        )
    run_concurrently(
        draft.spark,
        *(
            partial(
                _apply_export_changes, draft, table, states.filter("NOT own <=> new")
            )
            for table, states in changes_to_apply
        ),
        *(
            partial(_apply_export_changes, draft, as_exported(table), states)
            for table, states in export_edits
        ),
        *(
            partial(draft.replace, table, df)
            for table, df in [
                *reports,
                (CONFLICTING_ENROLLMENTS, enrollments_to_refresh),
            ]
        ),
    )
    for table in (EVENTS, VALUES):
        if draft.holds(as_exported(table)):
            for table_version in (table, as_exported(table)):
                draft.link(_as_last_merged(table_version), table_version)


def _detect_export_edits(draft: Draft, table: Table, max_loss: float) -> DataFrame:
    """Return the three-way diff for keys edited in the export, and store its digests for the next comparison."""
    if not draft.base.is_written(as_exported(table)):
        raise UnreadInput(
            f"the output's {table.name} does not come from an export; use a new output"
        )
    draft.source.verify(table)
    digest_table = get_digest_table(table)
    old = (
        draft.base.read(digest_table)
        if draft.holds(digest_table)
        else compute_event_digests(table, _read_previous_export(draft, table))
    )
    new = draft.replace(
        digest_table, compute_event_digests(table, draft.source.read(table))
    )
    candidate_events = KeySet.of(find_digest_mismatches(old, new))
    if max_loss < 1 and candidate_events.size:
        _check_data_loss(table, candidate_events, old, new, max_loss)
    return _compute_three_way_diff(draft, table, candidate_events).filter(_EDITED)


def _check_data_loss(
    table: Table,
    candidate_events: KeySet,
    old: DataFrame,
    new: DataFrame,
    max_loss: float,
) -> None:
    """Enforce ``max_loss`` using only the digests: a candidate event with no ``new`` digest has lost all its rows."""
    missing_count = candidate_events.size - candidate_events.narrow(new).count()
    if missing_count and missing_count / (previous_count := old.count()) > max_loss:
        raise IncompleteExportError(
            f"{table.name} lacks {missing_count} of the {previous_count} events that it had in the last export; "
            f"run again once the export is complete, or allow a loss above {max_loss}"
        )


def _add_job_changes(draft: Draft, table: Table, edits: DataFrame) -> DataFrame:
    """Return the full three-way diff: the export's ``edits`` plus the keys changed only by jobs."""
    job_changes_df = draft.base.divergence(own=table, old=as_exported(table)).join(
        edits, list(table.key), "left_anti"
    )
    return edits.unionByName(materialize(job_changes_df).selectExpr("*", "old AS new"))


def _compute_three_way_diff(draft: Draft, table: Table, events: KeySet) -> DataFrame:
    old = _read_previous_export(draft, table, events)
    own = draft.base.read(table, events)
    new = deduplicate_hot_keys(_read_current_export(draft, table, events), EVENT)
    return materialize(find_mismatches_by_key(table, old=old, own=own, new=new))


def _read_previous_export(
    draft: Draft, table: Table, events: KeySet | None = None
) -> DataFrame:
    """Read the previous export. It shares its first part with ``table``, so it can use that part's partitioning."""
    return draft.base.read(replace(as_exported(table), filed_by=table.filed_by), events)


def _read_current_export(draft: Draft, table: Table, events: KeySet) -> DataFrame:
    return events.spans.narrow(draft.source.read(table, events), EVENT)


def _as_last_merged(table: Table) -> Table:
    """Return a reference to ``table`` as of the last export merge. No rows are copied."""
    return table.twin(f"merged_{table.name}")


def _apply_export_changes(draft: Draft, table: Table, states: DataFrame) -> None:
    upserts_df = states.filter("new IS NOT NULL").select(*table.key, "new.*")
    draft.upsert(table, upserts_df, dropping=states.filter("new IS NULL"))


def _build_conflict_rows(diff_dfs: list[DataFrame], condition: str) -> DataFrame:
    def select_matching_rows(states: DataFrame) -> DataFrame:
        value_exprs = [
            f"{state}.value AS {state}_value" for state in ("old", "own", "new")
        ]
        return states.filter(condition).selectExpr(
            EVENT, *([ELEMENT, *value_exprs] if ELEMENT in states.columns else [])
        )

    union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
    return reduce(
        union_by_name,
        map(select_matching_rows, diff_dfs),
        create_empty_df(diff_dfs[0].sparkSession, EXPORT_CONFLICTS),
    )


def _get_enrollments_in_either_export(draft: Draft, events: KeySet) -> DataFrame:
    event_versions_df = _read_previous_export(draft, EVENTS, events).union(
        _read_current_export(draft, EVENTS, events)
    )
    return event_versions_df.select(ENROLLMENT).distinct()
