"""Refresh cases incrementally, keeping the tables identical to the result of a single full refresh.

Refreshing a partial case history can produce changes that the full history would not, such as on a closure that later
turns out to be the second one. Rules therefore always read the *entered* tables, which contain no rule output, and the
changes from a case's latest refresh replace those from its previous refresh.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from caseloom.operators.differences import find_unmatched_rows
from caseloom.operators.edits import apply_edits, raise_event_stamps
from caseloom.operators.enrollments import (
    CaseSelection,
    enrolled_in,
    in_program,
    select_cases,
)
from caseloom.plans.writes import RULE_CHANGES, apply_changes, store_changes
from caseloom.rules.engine import derive
from caseloom.rules.pack import RulePack
from caseloom.runtime.keys import KeySet, Lookup
from caseloom.runtime.parallel import run_concurrently
from caseloom.runtime.scratch import materialize
from caseloom.schema import ENROLLMENT, EVENT, EVENTS, VALUE_KEY, VALUES, Table
from caseloom.sources.store import Draft
from caseloom.sources.tracker import Tracker

ENTERED_VALUES = VALUES.twin("entered_values")
ENTERED_EVENTS = EVENTS.twin("entered_events")
# The changes from each case's latest refresh.
ACTIVE_CHANGES = RULE_CHANGES.twin("standing_changes", filed_by=(ENROLLMENT, EVENT))
WORKING_TABLES = (ENTERED_VALUES, ENTERED_EVENTS, ACTIVE_CHANGES)


def build_draft_tracker(
    draft: Draft, events_table: Table, values_table: Table
) -> Tracker:
    """Build a tracker that reads events and values from the given tables in the draft's current snapshot."""
    snapshot = draft.preview()
    table_overrides = {EVENTS.name: events_table, VALUES.name: values_table}

    def read(table: Table, keys: Lookup | None = None) -> DataFrame:
        return snapshot.read(table_overrides.get(table.name, table), keys)

    return Tracker(draft.spark, read, look_up=read)


def run_initial_refresh(draft: Draft, touched: DataFrame, pack: RulePack) -> None:
    """Publish the entered tables with the rule changes for the ``touched`` enrollments applied."""
    compute_changes = partial(_derive_changes, draft, touched, pack, in_program)
    (cases, changes), _ = run_concurrently(
        draft.spark, compute_changes, lambda: draft.hold(ENTERED_VALUES)
    )
    draft.link(VALUES, ENTERED_VALUES)
    draft.link(EVENTS, ENTERED_EVENTS)
    run_concurrently(
        draft.spark,
        lambda: apply_changes(draft, cases, changes, pack.target_codes),
        lambda: draft.replace(ACTIVE_CHANGES, changes),
    )


def run_incremental_refresh(
    draft: Draft,
    touched: DataFrame,
    stale_enrollments: DataFrame,
    event_keys: DataFrame,
    value_keys: DataFrame,
    pack: RulePack,
) -> None:
    """Retract the changes for ``stale_enrollments`` and recompute them for the ``touched`` subset.

    Only the resulting differences are written, plus the newly entered rows given by ``event_keys`` and ``value_keys``.
    ``stale_enrollments`` must include both the previous and the current enrollments of those rows.
    """

    def read_active_changes() -> DataFrame:
        return materialize(
            draft.base.read(ACTIVE_CHANGES, KeySet.of(stale_enrollments))
        )

    compute_changes = partial(_derive_changes, draft, touched, pack, enrolled_in)
    (_, changes), previous_changes = run_concurrently(
        draft.spark, compute_changes, read_active_changes
    )
    changed_keys = KeySet.of(
        find_unmatched_rows(ACTIVE_CHANGES, previous_changes, changes).select(
            *VALUE_KEY
        )
    )
    snapshot = draft.preview()

    def publish_values() -> None:
        keys = KeySet.of(changed_keys.rows.union(value_keys.select(*VALUE_KEY)))
        updated_values = apply_edits(
            snapshot.read(ENTERED_VALUES, keys), keys.narrow(changes), may_repeat=False
        )
        draft.upsert(VALUES, updated_values, dropping=keys.rows)

    def publish_events() -> None:
        keys = KeySet.of(changed_keys.rows.select(EVENT).union(event_keys))
        draft.upsert(
            EVENTS,
            raise_event_stamps(
                snapshot.read(ENTERED_EVENTS, keys), keys.narrow(changes)
            ),
        )

    def upsert_active_changes() -> None:
        draft.upsert(
            ACTIVE_CHANGES, changed_keys.narrow(changes), dropping=changed_keys.rows
        )

    run_concurrently(draft.spark, publish_values, publish_events, upsert_active_changes)


def _derive_changes(
    draft: Draft, touched: DataFrame, pack: RulePack, of_program: Callable
) -> tuple[CaseSelection, DataFrame]:
    """Run the rules for the ``touched`` enrollments and return the selected cases and their stored changes.

    ``of_program`` filters the enrollments by program. The first batch copies whole tables anyway, so only later batches
    benefit from a key lookup.
    """
    tracker = build_draft_tracker(draft, ENTERED_EVENTS, ENTERED_VALUES).prepared()
    cases = select_cases(
        tracker, of_program(tracker, touched, pack.program), pack.codes
    )
    return cases, store_changes(
        draft, cases, derive(cases.tracker, pack.rules), pack.target_codes
    )
