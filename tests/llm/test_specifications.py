"""Test that queries expressible in plain SQL return the same rows as their SQL specifications."""

import duckdb
import pyarrow as pa
import pytest

from caseloom.llm import queries
from caseloom.specs import specification
from tests.compare import assert_same_rows


@pytest.mark.parametrize(
    ("query", "scale"),
    [
        *(
            (query, "sf0.001")
            for query in (
                queries.near_duplicates,
                queries.suffix_dedup,
                queries.substring_dedup,
            )
        ),
        *(
            (query, "sf0.01")
            for query in (queries.line_dedup, queries.infilling_examples)
        ),
    ],
)
def test_query_matches_its_specification(spark, data_root, query, scale):
    data_dir = str(data_root / scale)
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        expected = pa.table(connection.sql(specification(query.__name__)))
    actual = query(spark, data_dir)
    assert actual.columns == expected.column_names
    assert_same_rows(actual, expected)
