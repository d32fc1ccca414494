"""Apply changes computed from an export to tracker tables that staff may have edited since that export."""

from collections.abc import Callable
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from caseloom.operators.differences import find_unmatched_rows
from caseloom.operators.edits import apply_edits, raise_event_stamps
from caseloom.operators.enrollments import (
    DEFAULT_WATERMARK,
    select_due_cases,
    get_enrollments_for_events,
)
from caseloom.plans.writes import PROCESSED_ENROLLMENTS, RULE_CHANGES
from caseloom.rules.engine import resolve_element_ids, derive
from caseloom.rules.individual_care import INDIVIDUAL_CARE_PACK
from caseloom.rules.pack import RulePack
from caseloom.runtime.keys import KeySet
from caseloom.runtime.parallel import run_concurrently
from caseloom.runtime.scratch import materialize
from caseloom.runtime.skew import deduplicate_hot_keys
from caseloom.schema import (
    ENROLLMENT,
    EVENT,
    EVENTS,
    TRACKER_TABLES,
    VALUE_KEY,
    VALUES,
    Table,
)
from caseloom.sources.naming import Naming
from caseloom.sources.ranges import filing_column
from caseloom.sources.store import Draft, Snapshot

HELD_BACK_ENROLLMENTS = PROCESSED_ENROLLMENTS.twin("held_back_enrollments")
DELIVERED_CHANGES = RULE_CHANGES.twin("delivered_changes")


def deliver_changes(
    spark: SparkSession,
    source: str,
    target: str,
    naming: Naming = Naming(),
    since: datetime | None = DEFAULT_WATERMARK,
    pack: RulePack = INDIVIDUAL_CARE_PACK,
) -> Snapshot:
    """Run ``pack`` on the export ``source``, and commit its changes to the events and values in ``target``.

    An enrollment's changes are stale if any of its events on either side differs between source and target, in the
    event row or its values. Stale changes are skipped, and the enrollment is listed in ``held_back_enrollments`` for
    a later run. The target becomes a job output, so that values and event timestamps are updated atomically. Its
    table names, column names and any extra columns are preserved.
    """
    draft = Draft(spark, target, target)
    export = Snapshot.open(spark, source)
    events = _TargetTable(draft, naming, EVENTS)
    values = _TargetTable(draft, naming, VALUES)
    export.verify(*TRACKER_TABLES)
    source_tracker = export.tracker.prepared()
    pack.check(source_tracker)
    cases = select_due_cases(source_tracker, pack.program, since, pack.codes).tracker

    def find_conflicting_enrollments() -> KeySet:
        event_row_edits = _find_edited_events(
            EVENTS, source_tracker.events, events.rows
        )
        edited_events = KeySet.of(
            event_row_edits.union(
                _find_edited_events(VALUES, source_tracker.values, values.rows)
            )
        )
        return KeySet.of(
            get_enrollments_for_events(
                edited_events,
                source_tracker,
                source_tracker.with_rows(events.rows, values.rows),
            )
        )

    changes, conflicts = run_concurrently(
        spark,
        lambda: materialize(
            resolve_element_ids(
                cases, derive(cases, pack.rules).changes, pack.target_codes
            )
        ),
        find_conflicting_enrollments,
    )
    deferred = draft.replace(
        HELD_BACK_ENROLLMENTS, conflicts.narrow(changes.select(ENROLLMENT).distinct())
    )
    delivered = draft.replace(
        DELIVERED_CHANGES, cases.join_cases(changes, deferred, "left_anti")
    )
    run_concurrently(
        spark,
        lambda: values.write(_apply_target_edits, delivered),
        lambda: events.write(raise_event_stamps, delivered),
    )
    return draft.commit()


class _TargetTable:
    """A target table whose ``rows`` use the library's canonical column names, with extra columns left unchanged."""

    def __init__(self, draft: Draft, naming: Naming, table: Table):
        self._draft = draft
        self._names = naming.columns_of(table)
        self._key = table.key
        self._table = naming.declaration(table)
        draft.base.verify(self._table)
        first_part = draft.base.parts(self._table)[0]
        if filing_column(first_part):
            self._table = table
        else:
            self._table = replace(
                self._table, columns=dict(draft.spark.read.parquet(first_part).dtypes)
            )
        self.rows = self._read()

    def write(
        self,
        merge_func: Callable[[DataFrame, DataFrame], DataFrame],
        changes: DataFrame,
    ) -> None:
        """Apply ``changes``, rewriting the whole table the first time and upserting only affected keys afterwards."""
        if self._draft.holds(self._table):
            keys = KeySet.of(changes.select(*self._key).withColumnsRenamed(self._names))
            updated_rows = merge_func(self._read(keys), changes).withColumnsRenamed(
                self._names
            )
            self._draft.upsert(self._table, updated_rows, dropping=keys.rows)
        else:
            self._draft.replace(
                self._table,
                merge_func(self.rows, changes).withColumnsRenamed(self._names),
            )

    def _read(self, keys: KeySet | None = None) -> DataFrame:
        df = self._draft.base.read(self._table, keys)
        return df.withColumnsRenamed(
            {target_name: name for name, target_name in self._names.items()}
        )


def _find_edited_events(table: Table, *versions: DataFrame) -> DataFrame:
    deduplicated = (
        deduplicate_hot_keys(df.select(*table.columns), EVENT) for df in versions
    )
    return find_unmatched_rows(table, *deduplicated).select(EVENT)


def _apply_target_edits(values: DataFrame, edits: DataFrame) -> DataFrame:
    edited = apply_edits(values, edits)
    extra_columns = [name for name in values.columns if name not in VALUES.columns]
    return (
        edited.join(
            values.select(*VALUE_KEY, *extra_columns).distinct(), VALUE_KEY, "left"
        )
        if extra_columns
        else edited
    )
