"""Versioned job output: Parquet tables with atomic multi-table commits.

A job writes its tables to a new directory and then commits a small versioned manifest that lists them.
Readers use the latest manifest, so a job that fails before committing has no visible effect and is safe to
rerun. Nothing is overwritten or deleted. Tables that no job has written are read from the export. If the export's
event or value data changes after it was copied to the output, a job either merges the changes or fails.

    <output>/versions/0000000002/manifest.json
    <output>/data/<attempt>/<table>-<part>/

Frequent jobs append only their changed rows as an incremental part instead of rewriting the table. Large parts are
partitioned as described in ``caseloom.sources.ranges``.
"""

import hashlib
import json
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace
from enum import Enum, auto
from functools import cached_property, partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseloom.operators.differences import find_mismatches_by_key, find_unmatched_rows
from caseloom.operators.values import without_repeats
from caseloom.runtime.bitmap import Bitmap
from caseloom.runtime.broadcast import can_broadcast_repeatedly
from caseloom.runtime.files import Folder
from caseloom.runtime.keys import KeySet, Lookup
from caseloom.runtime.parallel import run_concurrently
from caseloom.runtime.scratch import materialize
from caseloom.runtime.skew import deduplicate_hot_keys
from caseloom.schema import (
    ELEMENT,
    ENROLLMENT,
    EVENT,
    EVENTS,
    TRACKER_TABLES,
    VALUES,
    Table,
)
from caseloom.sources.parquet import file_name, create_empty_df, verify_schema
from caseloom.sources.ranges import (
    filing_column,
    compute_range_count,
    read_part,
    write_part,
)
from caseloom.sources.tracker import Tracker

# When a compaction level has more increments than this, they are compacted into one. Each row is therefore
# rewritten only a logarithmic number of times, and a table's base part is never compacted.
MAX_INCREMENTS = 8
_MERGED_SUFFIX = "-merged"
_MUTABLE_TABLES = (EVENTS, VALUES)
_MANIFEST = "manifest.json"


class ConcurrentCommitError(RuntimeError):
    """Another job committed a version after this job read its input."""


class UnreadInput(ValueError):
    """The source has changed since its tables were copied to the output."""


class SourceChangePolicy(Enum):
    """How a job handles a changed source."""

    REFUSE = auto()
    # The job merges the draft's ``unread`` tables into its output.
    TAKE_IN = auto()
    # The job tracks changes to the source files itself.
    FOLLOW = auto()


@dataclass(frozen=True)
class Manifest:
    """Metadata for one version of a job output.

    ``source`` is the input that the output is based on, ``export`` the underlying directory of plain tables,
    ``parts`` the paths of each written table, oldest first, and ``batches`` each stream's last batch id.
    ``editions`` holds fingerprints of the source's event and value files at the time this version read them.
    """

    source: str
    export: str
    version: int = 0
    parts: dict[str, list[str]] = field(default_factory=dict)
    batches: dict[str, int] = field(default_factory=dict)
    editions: dict[str, list[str]] = field(default_factory=dict)

    @classmethod
    def newest(cls, folder: Folder) -> "Manifest | None":
        version = folder.last_number(_version_folder)
        return (
            cls(
                **json.loads(
                    folder.read_text(f"{_version_folder(version)}/{_MANIFEST}")
                )
            )
            if version
            else None
        )


class Snapshot:
    """A read-only view of all tables at one version."""

    def __init__(self, spark: SparkSession, manifest: Manifest):
        self.spark = spark
        self.manifest = manifest

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> "Snapshot":
        """Open the latest version of a job output, or a plain export with one ``<table>.parquet`` per table."""
        folder = Folder(spark, location)
        return cls(
            spark,
            Manifest.newest(folder) or Manifest(source=folder.uri, export=folder.uri),
        )

    @classmethod
    def current(cls, spark: SparkSession, source: str, output: str) -> "Snapshot":
        """Open the latest version of ``output``, falling back to ``source`` if nothing has been committed yet."""
        if latest_manifest := Manifest.newest(Folder(spark, output)):
            return cls(spark, latest_manifest)
        source_manifest = cls.open(spark, source).manifest
        return cls(
            spark,
            Manifest(
                Folder(spark, source).uri,
                source_manifest.export,
                parts=source_manifest.parts,
            ),
        )

    @cached_property
    def tracker(self) -> Tracker:
        return Tracker(self.spark, self.read, look_up=self.read)

    def read(
        self, table: Table, keys: Lookup | None = None, *, by_event: bool = False
    ) -> DataFrame:
        """Read ``table``, optionally filtered by ``keys``. The filter is applied to each part before any shuffle.

        Large increments are merged by shuffling the rows of the affected events. Set ``by_event`` if the result
        will be joined on the event id anyway, so that the merge and the join share one shuffle.
        """
        parts = self.parts(table)
        if not parts:
            return create_empty_df(self.spark, table)
        if len(parts) == 1 or not table.key:
            return _read_parts(self.spark, table, parts, keys)
        read_changes = partial(_read_increments, self.spark, table, parts[1:])
        base_df = _read_parts(self.spark, table, parts[:1], keys)
        changes_df = read_changes(keys)
        is_key_filter = not keys or set(keys.columns) <= set(table.key)
        if not is_key_filter:
            # A row that matches the filter may have been superseded by one that does not.
            changes_df = read_changes(
                KeySet.of(
                    base_df.select(*table.key).union(changes_df.select(*table.key))
                )
            )
        merged_df = (
            (_get_latest_per_key(table, changes_df) if len(parts) > 2 else changes_df)
            .filter("_present")
            .select(*table.columns)
        )
        if ELEMENT not in table.key and not any(map(filing_column, parts)):
            unchanged_df = base_df.join(changes_df, list(table.key), "left_anti")
        elif can_broadcast_repeatedly(self.spark, changes_df.count()):
            unchanged_df = base_df.join(
                F.broadcast(changes_df.select(*table.key)), list(table.key), "left_anti"
            )
        elif (
            by_event
            or (keys and len(table.key) > 1)
            or not (changed_ids := Bitmap.of(changes_df.select(table.key[0])))
        ):
            unchanged_df = base_df.filter("false")
            merged_df = _merge_increments(table, base_df, changes_df)
        elif len(table.key) > 1:
            unchanged_df = changed_ids.drop(base_df)
            merged_df = _merge_increments(table, changed_ids.keep(base_df), changes_df)
        else:
            unchanged_df = changed_ids.drop(base_df)
        return unchanged_df.select(*table.columns).union(
            merged_df if is_key_filter else keys.narrow(merged_df)
        )

    def divergence(self, **tables: Table) -> DataFrame:
        """Compare two tables with the same schema, returning the same result as ``find_mismatches_by_key``.

        Tables that share a base part can differ only on the keys in their increments, so in that case only
        those rows are shuffled.
        """
        (table, _), parts = tables.values(), {
            name: self.parts(side) for name, side in tables.items()
        }
        left_base, right_base = (paths[:1] for paths in parts.values())
        if left_base != right_base:
            return find_mismatches_by_key(
                table, **{name: self.read(side) for name, side in tables.items()}
            )
        increments = [
            _read_increments(self.spark, table, paths[1:]).withColumn(
                "_side", F.lit(name)
            )
            for name, paths in parts.items()
            if paths[1:]
        ]
        if not increments:
            return find_mismatches_by_key(
                table, **dict.fromkeys(tables, create_empty_df(self.spark, table))
            )

        row_expr = f"struct({', '.join(name for name in table.columns if name not in table.key)})"
        latest_expr = f"max_by(struct(IF(_present, {row_expr}, NULL) AS row), struct(_age, _present))"
        side_aggs = (
            F.expr(f"{latest_expr} FILTER (WHERE _side = '{name}') AS {name}")
            for name in tables
        )
        is_mismatch = f"NOT {' <=> '.join(tables)}"
        is_one_sided = " OR ".join(f"{name} IS NULL" for name in tables)
        changes_df = reduce(DataFrame.union, increments).repartition(table.key[0])
        candidates_df = materialize(
            changes_df.groupBy(*table.key).agg(*side_aggs).filter(is_mismatch)
        )
        base_df = _read_parts(
            self.spark,
            table,
            left_base,
            KeySet.of_stored(candidates_df.filter(is_one_sided).select(*table.key)),
        )
        base_df = base_df.groupBy(*table.key).agg(F.expr(f"max({row_expr}) AS _shared"))
        state_exprs = (
            f"IF({name} IS NULL, _shared, {name}.row) AS {name}" for name in tables
        )
        return (
            candidates_df.join(base_df, list(table.key), "left")
            .selectExpr(*table.key, *state_exprs)
            .filter(is_mismatch)
        )

    def is_written(self, table: Table) -> bool:
        """Return whether a job has written ``table``. Only then are its keys guaranteed to be unique."""
        return table.name in self.manifest.parts

    def parts(self, table: Table) -> list[str]:
        """Return the paths of the parts of ``table``, oldest first."""
        if self.is_written(table):
            return self.manifest.parts[table.name]
        if table.optional and not Folder(self.spark, self.manifest.export).exists(
            file_name(table)
        ):
            return []
        return [f"{self.manifest.export}/{file_name(table)}"]

    def verify(self, *tables: Table) -> None:
        """Validate the schemas of exported tables, raising on a missing column or a type mismatch."""
        exported_tables = [table for table in tables if not self.is_written(table)]
        checks = [
            partial(verify_schema, self.spark, path, table)
            for table in exported_tables
            for path in self.parts(table)
        ]
        run_concurrently(self.spark, *checks)

    def edition(self, table: Table) -> list[str]:
        """Return fingerprints that change whenever the files of ``table`` change."""
        return [
            Folder(self.spark, part).listing_digest()
            for part in self.parts(replace(table, optional=True))
        ]


class Draft:
    """A transaction that stages the next version of a job output. Writes are invisible to others until ``commit``.

    It starts from the output's latest version, or from ``source`` if the output is new, and first validates the
    schemas of the tables in ``reads``. ``unread`` lists the tables whose source files have changed since they were
    copied to the output. Different tables may be written from different threads.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        output: str,
        reads: Sequence[Table] = (),
        new_input: SourceChangePolicy = SourceChangePolicy.REFUSE,
    ):
        self.spark = spark
        self._output = Folder(spark, output)
        self._published = Snapshot.current(spark, source, output).manifest
        self._parts = self._published.parts
        self.source = Snapshot.open(spark, source)
        manifest, self.unread = self._continued_from(
            Folder(spark, source).uri, new_input
        )
        self.base = Snapshot(spark, manifest)
        self.base.verify(*reads)
        self._attempt = f"{self._output.uri}/data/{uuid.uuid4().hex}"
        self._parts = dict(self.base.manifest.parts)
        self.recurring = False

    def preview(self) -> Snapshot:
        """Return a snapshot that includes the writes staged so far."""
        return Snapshot(
            self.spark, replace(self.base.manifest, parts=dict(self._parts))
        )

    def holds(self, table: Table) -> bool:
        """Return whether the output has its own full copy of ``table`` to use as a base for increments."""
        return any(
            part.startswith(f"{self._output.uri}/data/")
            for part in self._parts.get(table.name, [])[:1]
        )

    def replace(self, table: Table, rows: DataFrame) -> DataFrame:
        """Replace the table's contents with ``rows`` and return the stored rows."""
        rows = rows.select(*table.columns)
        snapshot = self.preview()
        size = self._size_if_large(table, snapshot.parts(table))
        if size and ENROLLMENT in table.filed_by and ENROLLMENT not in table.columns:
            # This mapping only affects partitioning, so it may be stale, and any id works for an unknown event.
            event_enrollments_df = snapshot.read(replace(EVENTS, optional=True)).select(
                EVENT, ENROLLMENT
            )
            rows = rows.join(event_enrollments_df, EVENT, "left").withColumn(
                ENROLLMENT, F.coalesce(ENROLLMENT, EVENT)
            )
        self._parts[table.name] = [self._write(table, rows, size=size)]
        return self.preview().read(table)

    def take_over(
        self,
        table: Table,
        rows: DataFrame,
        edited: DataFrame,
        among: DataFrame | None = None,
    ) -> None:
        """Write ``rows`` as the output's initial copy of a source table, with changes at the ``edited`` keys.

        The original rows for those keys are saved as an increment; pass ``among`` to look them up in a known subset.
        This lets the ``as_exported`` table outlive the export files without storing a second full copy.
        """
        exported_table = as_exported(table)
        source_df = self.preview().read(table) if among is None else among

        def write_original_rows() -> str:
            keys = KeySet.of(edited.select(*table.key))
            return self._write(
                exported_table,
                _build_increment(
                    exported_table, keys.narrow(source_df).distinct(), keys.rows
                ),
            )

        target_table = table if self.recurring else replace(table, filed_by=())
        _, originals_part = run_concurrently(
            self.spark, lambda: self.replace(target_table, rows), write_original_rows
        )
        self._parts[exported_table.name] = [*self._parts[table.name], originals_part]

    def hold(self, *tables: Table) -> None:
        """Ensure the output has its own copy of each of ``tables``, range-partitioned if large."""

        def copy_table(table: Table) -> None:
            snapshot = self.preview()
            base_part = snapshot.parts(table)[0]
            if not self.holds(table):
                df = snapshot.read(table)
                self.replace(
                    table,
                    without_repeats(df) if ELEMENT in table.key else df.distinct(),
                )
                self.link(as_exported(table), table)
            elif not filing_column(base_part) and self._size_if_large(
                table, [base_part]
            ):
                self.replace(table, snapshot.read(table))

        run_concurrently(self.spark, *(partial(copy_table, table) for table in tables))

    def keep_filed(self) -> None:
        """Partition the output's events and values by case, both existing copies and those ``take_over`` writes.

        This adds a one-time shuffle per table, which only pays off for recurring jobs.
        """
        self.recurring = True
        self.hold(*filter(self.holds, _MUTABLE_TABLES))

    def append(self, table: Table, rows: DataFrame) -> DataFrame:
        """Append ``rows`` to a table without a key and return the stored rows."""
        part = self._write(table, rows.select(*table.columns))
        self._add_increment(table, part)
        return read_part(self.spark, table, part)

    def own(self, table: Table, new_rows: DataFrame | None = None) -> None:
        """Append rows to a small table, storing the whole table in the output so that it outlives the export."""
        if not self.holds(table):
            existing_df = self.preview().read(table)
            self.replace(
                table, existing_df if new_rows is None else existing_df.union(new_rows)
            )
        elif new_rows is not None:
            self.append(table, new_rows)

    def upsert(
        self, table: Table, rows: DataFrame, dropping: DataFrame | None = None
    ) -> None:
        """Delete the keys in ``dropping``, then upsert ``rows``, which must be unique by key."""
        if self.preview().parts(table):
            self._add_increment(
                table, self._write(table, _build_increment(table, rows, dropping))
            )
        else:
            self.replace(table, rows)

    def link(self, table: Table, source_table: Table) -> None:
        """Initialize ``table`` as a shallow clone of the current ``source_table``, without copying data."""
        self._parts[table.name] = self.preview().parts(source_table)

    def park(self, work_id: str) -> None:
        """Checkpoint the staged writes as the result of ``work_id``, so that a restart can skip that work."""
        self._output.claim(
            self._parking_place(work_id), _MANIFEST, json.dumps(self._parts)
        )

    def adopt(self, work_id: str) -> bool:
        """Restore an earlier attempt's checkpoint for the same ``work_id`` and version; return whether one exists."""
        checkpoint_path = f"{self._parking_place(work_id)}/{_MANIFEST}"
        if not self._output.exists(checkpoint_path):
            return False
        self._parts = json.loads(self._output.read_text(checkpoint_path))
        return True

    def commit(self, **batches: int) -> Snapshot:
        """Atomically commit all staged writes, together with the batch ids of the streams that produced them."""
        base = self.base.manifest
        input_unchanged = not base.version or base == self._published
        if input_unchanged and self._parts == base.parts and not batches:
            return self.base
        manifest = replace(
            base,
            version=base.version + 1,
            parts=dict(self._parts),
            batches=base.batches | batches,
        )
        if not self._output.claim(
            _version_folder(manifest.version),
            _MANIFEST,
            json.dumps(asdict(manifest), indent=2),
        ):
            raise ConcurrentCommitError(
                f"{self._output.uri} already has a version {manifest.version}; run again"
            )
        return Snapshot(self.spark, manifest)

    def _continued_from(
        self, source: str, new_input: SourceChangePolicy
    ) -> tuple[Manifest, list[Table]]:
        """Return the latest manifest rebased on the current ``source``, and the copied tables with changes to merge."""
        published = self._published
        source_manifest = self.source.manifest
        if source == self._output.uri:
            return published, []
        source_moved, fingerprints = source != published.source, {
            t.name: self.source.edition(t) for t in _MUTABLE_TABLES
        }
        copied_fingerprints = {
            table.name: published.editions.get(table.name)
            for table in _MUTABLE_TABLES
            if self.holds(table)
        }
        stale_tables = [
            t
            for t in _MUTABLE_TABLES
            if t.name in copied_fingerprints
            and (source_moved or copied_fingerprints[t.name] != fingerprints[t.name])
        ]
        if new_input is SourceChangePolicy.FOLLOW and not source_moved:
            fingerprints |= copied_fingerprints
        elif new_input is not SourceChangePolicy.TAKE_IN or published.batches:
            if source_moved or not all(map(self._has_same_content, stale_tables)):
                raise UnreadInput(
                    f"{self._output.uri} holds tables from an earlier state of {published.source}; to read {source} as "
                    f"it is now, {'' if published.batches else 'let a scheduled run take it in or '}use a new output"
                )
            stale_tables = []
        source_backed = {
            table.name for table in TRACKER_TABLES if not self.holds(table)
        }
        parts = {
            name: paths
            for name, paths in published.parts.items()
            if name not in source_backed
        }
        parts |= {
            name: paths
            for name, paths in source_manifest.parts.items()
            if name in source_backed
        }
        return (
            replace(
                published,
                source=source,
                export=source_manifest.export,
                parts=parts,
                editions=fingerprints,
            ),
            stale_tables,
        )

    def _has_same_content(self, table: Table) -> bool:
        self.source.verify(table)
        copied_df = Snapshot(self.spark, self._published).read(as_exported(table))
        return find_unmatched_rows(
            table, copied_df, deduplicate_hot_keys(self.source.read(table), EVENT)
        ).isEmpty()

    def _size_if_large(self, table: Table, parts: Sequence[str]) -> int | None:
        """Return the row count of ``parts`` if ``table`` would be range-partitioned at that size, else None."""
        row_count = (
            _read_parts(self.spark, table, parts).count()
            if table.filed_by and parts
            else 0
        )
        return row_count if compute_range_count(self.spark, row_count) > 1 else None

    def _parking_place(self, work_id: str) -> str:
        checkpoint_key = json.dumps(
            [asdict(self.base.manifest), work_id], sort_keys=True
        )
        return f"parked/{hashlib.sha256(checkpoint_key.encode()).hexdigest()}"

    def _add_increment(self, table: Table, part: str) -> None:
        base_part, *increments = [*self.preview().parts(table), part]
        level = 0
        while (
            len(
                level_parts := [
                    path for path in increments if _count_merges(path) == level
                ]
            )
            > MAX_INCREMENTS
        ):
            level += 1
            read = _read_increments if table.key else _read_parts
            df = read(self.spark, table, level_parts)
            increments[-len(level_parts) :] = [
                self._write(
                    table, _get_latest_per_key(table, df) if table.key else df, level
                )
            ]
        self._parts[table.name] = [base_part, *increments]

    def _write(
        self, table: Table, rows: DataFrame, level: int = 0, size: int | None = None
    ) -> str:
        return write_part(
            rows,
            table,
            f"{self._attempt}/{table.name}-{uuid.uuid4().hex[:8]}{_MERGED_SUFFIX * level}",
            size,
        )


def as_exported(table: Table) -> Table:
    """Return the table that holds ``table`` as last read from the source, before any job modified it."""
    return table.twin(f"exported_{table.name}", filed_by=())


def open_tracker(spark: SparkSession, location: str) -> Tracker:
    """Open the tracker tables of an export or of a job output's latest version."""
    return Snapshot.open(spark, location).tracker


def _version_folder(version: int) -> str:
    return f"versions/{version:010d}"


def _count_merges(part: str) -> int:
    return part.rpartition("/")[2].count(_MERGED_SUFFIX)


def _build_increment(
    table: Table, rows: DataFrame, dropping: DataFrame | None
) -> DataFrame:
    """Combine upserted rows with tombstones for deleted keys, which have ``_present`` set to false."""
    upserts_df = rows.selectExpr(*table.columns, "true AS _present")
    if dropping is None:
        return upserts_df
    tombstones_df = dropping.selectExpr(*table.key, "false AS _present")
    if table.filed_by and table.filed_by[0] in table.columns.keys() - table.key:
        # Tombstones need a value in the partition column, and any number works.
        tombstones_df = tombstones_df.withColumn(table.filed_by[0], F.col(table.key[0]))
    return upserts_df.unionByName(tombstones_df, allowMissingColumns=True)


def _read_parts(
    spark: SparkSession, table: Table, parts: Sequence[str], keys: Lookup | None = None
) -> DataFrame:
    df = reduce(
        DataFrame.union, (read_part(spark, table, part, keys) for part in parts)
    )
    return keys.narrow(df) if keys else df


def _read_increments(
    spark: SparkSession, table: Table, parts: Sequence[str], keys: Lookup | None = None
) -> DataFrame:
    increment_table = replace(table, columns={**table.columns, "_present": "boolean"})
    part_dfs = (
        read_part(spark, increment_table, part, keys).selectExpr(
            "*", f"{index} AS _age"
        )
        for index, part in enumerate(parts)
    )
    df = reduce(DataFrame.union, part_dfs)
    return keys.narrow(df) if keys else df


def _merge_increments(
    table: Table, first: DataFrame, increments_df: DataFrame
) -> DataFrame:
    """Return the current rows, partitioned by the first key column. Key filters are still pushed down to the scans."""
    versions_df = (
        first.selectExpr("*", "true AS _present", "-1 AS _age")
        .unionByName(increments_df)
        .repartition(table.key[0])
    )
    newer_expr = f"lag(_age) OVER (PARTITION BY {', '.join(table.key)} ORDER BY _age DESC, _present DESC) AS _newer"
    return (
        versions_df.selectExpr("*", newer_expr)
        .filter("_newer IS NULL AND _present")
        .select(*table.columns)
    )


def _get_latest_per_key(table: Table, increments_df: DataFrame) -> DataFrame:
    latest_expr = f"max_by(struct({', '.join(table.columns)}, _present), struct(_age, _present)) AS row"
    return increments_df.groupBy(*table.key).agg(F.expr(latest_expr)).select("row.*")
