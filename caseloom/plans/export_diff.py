"""Diff two full exports, including edits and hard deletes that update timestamps do not capture."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from caseloom.operators.differences import group_changes_by_event, diff_rows
from caseloom.operators.enrollments import get_enrollments_for_events
from caseloom.runtime.keys import KeySet
from caseloom.runtime.parallel import run_concurrently
from caseloom.schema import EVENT, EVENTS, VALUES, Table
from caseloom.sources.parquet import write_table
from caseloom.sources.store import Snapshot


class ExportDiff(NamedTuple):
    """The three output tables, and a report with one row per changed event."""

    events: DataFrame
    values: DataFrame
    enrollments: DataFrame
    by_event: DataFrame


def diff_exports(
    spark: SparkSession, old_path: str, new_path: str, output: str
) -> ExportDiff:
    """Write ``changed_events``, ``changed_values`` and ``affected_enrollments`` under the new folder ``output``.

    An enrollment is affected if it owns a changed event, or one with changed values, in either export.
    """
    before = Snapshot.open(spark, old_path)
    after = Snapshot.open(spark, new_path)
    for export in (before, after):
        export.verify(EVENTS, VALUES)

    def write_changes(table: Table, name: str) -> DataFrame:
        return write_table(
            diff_rows(before.read(table), after.read(table), table), f"{output}/{name}"
        )

    events, values = run_concurrently(
        spark,
        partial(write_changes, EVENTS, "changed_events"),
        partial(write_changes, VALUES, "changed_values"),
    )
    changed_keys = KeySet.of(events.select(EVENT).union(values.select(EVENT)))
    enrollments = write_table(
        get_enrollments_for_events(changed_keys, before.tracker, after.tracker),
        f"{output}/affected_enrollments",
    )
    by_event = group_changes_by_event(
        before.read(EVENTS, changed_keys),
        after.read(EVENTS, changed_keys),
        events,
        values,
    )
    return ExportDiff(events, values, enrollments, by_event)
