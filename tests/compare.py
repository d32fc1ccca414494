"""Compare Spark results with each other and with DuckDB."""

from collections import Counter

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from caseloom.sources.parquet import file_name
from tests.records import ALL_TABLES


def run_sql(sql: str, export_dir: str) -> pa.Table:
    """Run DuckDB SQL over an export's tables."""
    with duckdb.connect() as connection:
        for table in ALL_TABLES:
            connection.execute(
                f"CREATE VIEW {table.name} AS FROM '{export_dir}/{file_name(table)}'"
            )
        return pa.table(connection.sql(sql))


def to_row_multiset(result: DataFrame | pa.Table) -> Counter:
    """Return the rows as a multiset of tuples."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return Counter(tuple(map(_to_hashable, row.values())) for row in table.to_pylist())


def assert_same_rows(
    actual: DataFrame, expected: DataFrame | pa.Table | list[tuple]
) -> None:
    actual_rows = to_row_multiset(actual)
    expected_rows = (
        Counter(expected) if isinstance(expected, list) else to_row_multiset(expected)
    )
    unexpected = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert not (
        unexpected or missing
    ), f"surplus {str(unexpected)[:1000]}, missing {str(missing)[:1000]}"


def assert_matches_sql(actual: DataFrame, sql: str, export_dir: str) -> None:
    expected = run_sql(sql, export_dir)
    assert expected.num_rows, "the data gives this statement nothing to check"
    assert actual.columns == expected.column_names
    assert_same_rows(actual, expected)


def _to_hashable(cell):
    return repr(cell) if isinstance(cell, list | dict) else cell
