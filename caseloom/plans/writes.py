"""Shared job steps for writing edits, event timestamps and quarantined rows to a draft."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from caseloom.operators.edits import (
    apply_edits,
    get_edited_rows,
    raise_event_stamps,
    rewrite_values,
)
from caseloom.operators.enrollments import CaseSelection
from caseloom.operators.values import get_element_values
from caseloom.rules.engine import (
    Derivation,
    resolve_element_ids,
    derive,
    malformed_numbers,
)
from caseloom.rules.pack import RulePack
from caseloom.runtime.parallel import run_concurrently
from caseloom.schema import ELEMENT, ENROLLMENT, EVENT, EVENTS, VALUE_KEY, VALUES, Table
from caseloom.sources.store import Draft

# The changes generated by the latest run, and the enrollments it processed.
RULE_CHANGES = Table(
    "rule_changes",
    {
        ENROLLMENT: "bigint",
        EVENT: "bigint",
        ELEMENT: "bigint",
        "code": "string",
        "op": "string",
        "value": "string",
        "storedby": "string",
        "created": "timestamp_ntz",
        "lastupdated": "timestamp_ntz",
    },
    (EVENT, ELEMENT),
    optional=True,
)
PROCESSED_ENROLLMENTS = Table(
    "processed_enrollments", {ENROLLMENT: "bigint"}, (ENROLLMENT,), optional=True
)
# Values that failed numeric parsing and were read as null. They stay quarantined until a run finds them corrected.
MALFORMED_NUMBERS = Table(
    "malformed_numbers",
    {ENROLLMENT: "bigint", EVENT: "bigint", ELEMENT: "bigint", "value": "string"},
    (EVENT, ELEMENT),
    optional=True,
    filed_by=(ENROLLMENT, EVENT),
)


def refresh_cases(draft: Draft, cases: CaseSelection, pack: RulePack) -> None:
    """Run ``pack`` on the selected cases, record the changes and processed enrollments, then apply the changes."""
    changes, _ = run_concurrently(
        draft.spark,
        lambda: store_changes(
            draft, cases, derive(cases.tracker, pack.rules), pack.target_codes
        ),
        lambda: draft.replace(PROCESSED_ENROLLMENTS, cases.enrollments.rows),
    )
    apply_changes(draft, cases, changes, pack.target_codes)


def store_changes(
    draft: Draft,
    cases: CaseSelection,
    derivation: Derivation,
    codes: Sequence[str],
    table: Table = RULE_CHANGES,
    include_deleted: bool = False,
) -> DataFrame:
    """Write the changes for ``codes`` to ``table``, quarantine malformed inputs and return the changes."""
    changes, _ = run_concurrently(
        draft.spark,
        lambda: draft.replace(
            table, resolve_element_ids(cases.tracker, derivation.changes, codes)
        ),
        lambda: _quarantine_malformed_numbers(
            draft, cases, derivation, include_deleted
        ),
    )
    return changes


def _quarantine_malformed_numbers(
    draft: Draft, cases: CaseSelection, derivation: Derivation, include_deleted: bool
) -> None:
    """Quarantine the cases' malformed numbers and remove entries whose value has since been changed or deleted."""
    tracker = cases.tracker
    codes = {field.code for field, _ in derivation.number_checks}
    quarantined = (
        draft.preview()
        .read(MALFORMED_NUMBERS, cases.events)
        .filter(tracker.elements.among(*sorted(codes)))
    )
    corrected = quarantined.join(tracker.values, [*VALUE_KEY, "value"], "left_anti")
    draft.upsert(
        MALFORMED_NUMBERS,
        malformed_numbers(tracker, derivation.number_checks, include_deleted),
        corrected,
    )


def apply_changes(
    draft: Draft, cases: CaseSelection, changes: DataFrame, codes: Sequence[str]
) -> None:
    """Apply the changes for ``codes`` to the selected cases' values and advance the affected events' timestamps.

    The first write stores a full copy of each table in the output. After that, only changed rows are written.
    """
    snapshot = draft.preview()
    events = cases.tracker.events
    values = get_element_values(cases.tracker, *codes)

    def write_values() -> None:
        if draft.holds(VALUES):
            patch_values(draft, VALUES, get_edited_rows(values, changes), changes)
        else:
            write_initial_values(draft, changes, among=values)

    def write_events() -> None:
        advance_timestamps = partial(
            raise_event_stamps, changes=changes, change_count=changes.count()
        )
        if draft.holds(EVENTS):
            draft.upsert(EVENTS, advance_timestamps(events).filter("advanced"))
        else:
            draft.take_over(
                EVENTS,
                advance_timestamps(snapshot.read(EVENTS)),
                edited=changes,
                among=events,
            )

    run_concurrently(draft.spark, write_values, write_events)


def write_initial_values(
    draft: Draft, edits: DataFrame, among: DataFrame | None = None
) -> None:
    """Write the output's initial full copy of the value table, applying the already materialized ``edits``."""
    snapshot = draft.preview()
    # Clustering shuffles every row by event anyway, and a table with deltas is expensive to read multiple times.
    apply_fn = (
        apply_edits
        if draft.recurring or len(snapshot.parts(VALUES)) > 1
        else rewrite_values
    )
    draft.take_over(
        VALUES,
        apply_fn(snapshot.read(VALUES), edits, edit_count=edits.count()),
        edited=edits,
        among=among,
    )


def patch_values(
    draft: Draft, table: Table, existing_rows: DataFrame, edits: DataFrame
) -> None:
    """Upsert or delete the edited keys in a value table. ``existing_rows`` must contain only those keys' rows."""
    upserts = apply_edits(
        existing_rows, edits, may_repeat=False, edit_count=edits.count()
    )
    draft.upsert(table, upserts, dropping=edits.filter("op = 'delete'"))
