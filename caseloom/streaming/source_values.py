"""Read the values of incoming events from a mutable source without a full scan in every batch.

The output tracks each file of the source value table by path, size and modification time, in one of three states:

    copied  Present at the first batch. That batch's clustered copy of the table is valid while all such files remain.
    seen    Newly discovered and scanned in place. A file that is rewritten before every batch stays in this state.
    filed   Unchanged in the next batch, which added its rows, range-partitioned by event, to ``filed_values``.

Each file is therefore scanned at most twice. Once it is deleted or rewritten, its ingested rows are ignored.
"""

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseloom.runtime.keys import KeySet
from caseloom.runtime.scratch import materialize
from caseloom.schema import EVENT, VALUES, Table
from caseloom.sources.parquet import create_empty_df
from caseloom.sources.store import Draft, Snapshot, as_exported
from caseloom.streaming.standing import ENTERED_VALUES

VALUE_FILES = Table(
    "value_files", {"file": "bigint", "state": "string"}, ("file",), optional=True
)
VALUES_BY_FILE = Table(
    "filed_values",
    {**VALUES.columns, "file": "bigint"},
    optional=True,
    filed_by=(EVENT,),
)

_INITIAL_COPY = replace(as_exported(ENTERED_VALUES), filed_by=ENTERED_VALUES.filed_by)
_FILE_ID = "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time) AS file"
_FILE_MODIFIED_TIME = "unix_micros(_metadata.file_modification_time)"


def record_copied_files(draft: Draft) -> None:
    """Mark the source value files as copied.

    Call this before the first batch copies them, so that a file modified during the copy is detected.
    """
    if not draft.base.is_written(VALUES):
        draft.replace(
            VALUE_FILES,
            _list_files(draft.source).selectExpr("file", "'copied' AS state"),
        )


def read_current_values(draft: Draft, event_keys: KeySet) -> DataFrame:
    """Return the source's current distinct values for ``event_keys`` and update the file states in the draft."""
    if draft.source.is_written(VALUES):
        return event_keys.spans.narrow(
            draft.source.read(VALUES, event_keys), EVENT
        ).distinct()

    files = _compute_file_states(draft)
    # Collect only the paths to scan, which Spark would have to list for the scan anyway.
    file_summary = (
        files.groupBy("state", F.expr("IF(state IN ('new', 'seen'), path, NULL)"))
        .max("modified")
        .collect()
    )
    states = {state for state, _, _ in file_summary}
    value_dfs = [create_empty_df(draft.spark, VALUES)]

    def scan_by_state(target_state: str) -> DataFrame:
        paths = [path for state, path, _ in file_summary if state == target_state]
        return _scan_files(
            draft.source,
            paths,
            listed_until=max(modified for _, _, modified in file_summary),
        )

    if "copied" in states:
        value_dfs.append(draft.base.read(_INITIAL_COPY, event_keys))
    if "filed" in states:
        active_file_keys = KeySet.of_stored(
            files.filter("state = 'filed'").select("file")
        )
        value_dfs.append(
            active_file_keys.narrow(draft.base.read(VALUES_BY_FILE, event_keys))
        )
    if "seen" in states:
        write = draft.append if "filed" in states else draft.replace
        value_dfs.append(
            _filter_by_events(write(VALUES_BY_FILE, scan_by_state("seen")), event_keys)
        )
    if "new" in states:
        value_dfs.append(_filter_by_events(scan_by_state("new"), event_keys))
    draft.replace(
        VALUE_FILES, files.replace({"new": "seen", "seen": "filed"}, subset="state")
    )
    return reduce(
        DataFrame.union, (df.select(*VALUES.columns) for df in value_dfs)
    ).distinct()


def _compute_file_states(draft: Draft) -> DataFrame:
    """Return the current source files with their states.

    The initial copy does not track each row's source file, so deleting or rewriting any copied file invalidates it.
    """
    files = materialize(
        _list_files(draft.source).join(draft.base.read(VALUE_FILES), "file", "full")
    )
    if not files.filter("state = 'copied' AND path IS NULL").isEmpty():
        files = files.replace("copied", "seen", "state")
    return files.filter("path IS NOT NULL").fillna("new", "state")


def _list_files(source: Snapshot) -> DataFrame:
    """List the source value files without reading their contents."""
    files = (
        source.spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(source.parts(VALUES))
    )
    return files.selectExpr(
        _FILE_ID, "_metadata.file_path AS path", f"{_FILE_MODIFIED_TIME} AS modified"
    )


def _scan_files(source: Snapshot, paths: list[str], listed_until: int) -> DataFrame:
    """Scan only ``paths`` and any files written since the listing, which may have replaced them."""
    file_filter = F.col("_metadata.file_path").isin(paths) | (
        F.expr(_FILE_MODIFIED_TIME) > listed_until
    )
    values_df = source.spark.read.schema(VALUES.ddl).parquet(*source.parts(VALUES))
    return values_df.filter(file_filter).selectExpr(*VALUES.columns, _FILE_ID)


def _filter_by_events(df: DataFrame, event_keys: KeySet) -> DataFrame:
    return event_keys.narrow(event_keys.spans.narrow(df, EVENT))
