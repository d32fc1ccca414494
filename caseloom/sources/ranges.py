"""Range-partitioned Parquet datasets, in which a lookup scans only the partitions that overlap its keys.

    <name>-by-<column>/key_range=7/*.parquet         data files, sorted by the partition key
    <name>-by-<column>/_ranges/bounds.json           the min and max key of each range
    <name>-by-<column>/_directories/<other column>/  secondary index from that column to the key; also range-partitioned

Range boundaries adapt to the data, so ids may be dense, sparse or clustered, and a hot key spans several ranges.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseloom.runtime.files import Folder
from caseloom.runtime.keys import KeySet, Lookup
from caseloom.runtime.parallel import run_concurrently
from caseloom.runtime.scratch import materialize
from caseloom.runtime.spans import Spans, position
from caseloom.schema import Table
from caseloom.sources.parquet import compact_writer

RANGE = "key_range"
RANGED_ROWS_SETTING = "spark.caseloom.rangedRows"
_DEFAULT_RANGED_ROWS = 16_000
_LEAST_RANGES, _MAX_RANGES = 4, 100_000
_PAGE_ROWS = 1_000
_PARTITION_COLUMN_SEPARATOR = "-by-"


def compute_range_count(spark: SparkSession, row_count: int) -> int:
    """Return the number of range partitions for ``row_count`` rows.

    A lookup lists all ranges and scans a few, so both their number and size grow with the square root of the row count.
    """
    min_rows = int(spark.conf.get(RANGED_ROWS_SETTING, str(_DEFAULT_RANGED_ROWS)))
    return (
        min(math.isqrt(_LEAST_RANGES**2 * row_count // min_rows), _MAX_RANGES)
        if row_count >= min_rows
        else 1
    )


def write_part(
    df: DataFrame, table: Table, path: str, row_count: int | None = None
) -> str:
    """Write rows of ``table`` to a new directory prefixed with ``path``, and return its full path.

    Large inputs are range-partitioned by the first ``table.filed_by`` column present, with a secondary index on each
    of the others. Passing an approximate ``row_count`` avoids materializing and counting ``df`` first.
    """
    spark = df.sparkSession
    columns = [name for name in table.filed_by if name in df.columns]
    if columns and row_count is None:
        df = materialize(df)
        row_count = df.count()
    if not columns or (num_ranges := compute_range_count(spark, row_count)) == 1:
        compact_writer(df).parquet(path)
        return path

    range_col, *index_cols = columns
    part = f"{path}{_PARTITION_COLUMN_SEPARATOR}{range_col}"
    # Deduplicate tables without a primary key, since duplicate rows could skew a single range.
    _write_ranges(
        df if table.key else df.distinct(),
        [range_col, *(table.key or df.columns)],
        num_ranges,
        part,
    )
    stored_df = spark.read.schema(df.schema).parquet(part)

    def write_index(column: str) -> None:
        index_df = stored_df.select(column, range_col).dropna()
        index_path = _index_path(part, column)
        if table.key != (column,):
            index_df = index_df.distinct()
        _write_ranges(
            index_df, index_df.columns, num_ranges // _LEAST_RANGES, index_path
        )
        _write_range_bounds(spark, index_path, index_df.schema.toDDL(), column)

    write_bounds = partial(
        _write_range_bounds,
        spark,
        part,
        f"{range_col} {table.columns.get(range_col, 'bigint')}",
        range_col,
    )
    run_concurrently(
        spark, write_bounds, *(partial(write_index, column) for column in index_cols)
    )
    return part


def read_part(
    spark: SparkSession, table: Table, part: str, lookup: Lookup | None = None
) -> DataFrame:
    """Read one directory of ``table``. A ``lookup`` prunes the scan to a superset of the matching rows."""
    range_col = filing_column(part)
    if range_col is None:
        return spark.read.schema(table.ddl).parquet(part)
    dtypes = {**table.columns, range_col: table.columns.get(range_col, "bigint")}

    def open_dataset(
        path: str, columns: Sequence[str], key_col: str
    ) -> _RangePartitionedData:
        return _open_ranges(
            spark,
            path,
            ", ".join(f"{name} {dtypes[name]}" for name in columns),
            key_col,
        )

    dataset = open_dataset(part, list(dtypes), range_col)
    lookup_col = lookup.columns[0] if lookup else None
    if lookup_col == range_col:
        df = dataset.near(lookup.spans)
    elif lookup_col in table.filed_by:
        index_df = open_dataset(
            _index_path(part, lookup_col), [lookup_col, range_col], lookup_col
        ).near(lookup.spans)
        key_count = lookup.size if isinstance(lookup, KeySet) else 0
        df = dataset.near(
            Spans.covering(lookup.leading.narrow(index_df), range_col, key_count)
        )
        if table.key[:1] == (lookup_col,):
            # Rows within a very large enrollment are sorted by primary key, so most of its pages can be skipped too.
            df = lookup.spans.narrow(df, lookup_col)
    else:
        df = dataset.rows
    return df.select(*table.columns)


def filing_column(part: str) -> str | None:
    """Return the range-partitioning column of a directory written by ``write_part``, if any."""
    _, separator, column = part.rpartition("/")[2].rpartition(
        _PARTITION_COLUMN_SEPARATOR
    )
    return column if separator and column.isidentifier() else None


@dataclass(frozen=True)
class _RangePartitionedData:
    rows: DataFrame
    column: str
    bounds: list[tuple[int, int, int]]

    def near(self, spans: Spans) -> DataFrame:
        """Return a superset of the rows in ``spans``, using partition pruning and Parquet page skipping."""
        range_ids = ", ".join(
            str(range_id)
            for range_id, low, high in self.bounds
            if spans.touch(low, high)
        )
        return spans.narrow(
            self.rows.filter(f"{RANGE} IN ({range_ids})" if range_ids else "false"),
            self.column,
        )


@lru_cache(maxsize=256)
def _open_ranges(
    spark: SparkSession, path: str, ddl: str, column: str
) -> _RangePartitionedData:
    """Open a range-partitioned dataset. It is immutable, so caching avoids listing its files in every micro-batch."""
    bounds = json.loads(Folder(spark, path).read_text("_ranges/bounds.json"))
    return _RangePartitionedData(
        spark.read.schema(f"{ddl}, {RANGE} int").parquet(path), column, bounds
    )


def _write_ranges(
    df: DataFrame, sort_cols: Sequence[str], num_ranges: int, path: str
) -> None:
    sort_cols = list(dict.fromkeys(sort_cols))
    partitioned_df = df.repartitionByRange(num_ranges, *sort_cols).withColumn(
        RANGE, F.spark_partition_id()
    )
    writer = compact_writer(
        partitioned_df.sortWithinPartitions(RANGE, *sort_cols), ids=sort_cols[:2]
    )
    writer.option("parquet.page.row.count.limit", _PAGE_ROWS).partitionBy(
        RANGE
    ).parquet(path)


def _write_range_bounds(spark: SparkSession, path: str, ddl: str, column: str) -> None:
    stored_df = spark.read.schema(f"{ddl}, {RANGE} int").parquet(path)
    position_col = F.expr(position(stored_df, column))
    bounds = (
        stored_df.groupBy(RANGE)
        .agg(F.min(position_col), F.max(position_col))
        .dropna()
        .collect()
    )
    Folder(spark, path).claim("_ranges", "bounds.json", json.dumps(sorted(bounds)))


def _index_path(part: str, column: str) -> str:
    return f"{part}/_directories/{column}"
