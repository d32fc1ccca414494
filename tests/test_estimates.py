"""Test that sketch-based estimates are within tolerance of the exact results."""

import pytest

from caseloom.reports import queries
from caseloom.schema import VALUES
from caseloom.specs import specification
from tests.compare import run_sql
from tests.records import Records


@pytest.fixture(params=["large", "messy"])
def export(request, data_root, messy_export) -> str:
    return str(data_root / "sf0.1") if request.param == "large" else messy_export


def compute_exact_results(sql: str, export: str) -> dict:
    return {row.pop("key"): row for row in run_sql(sql, export).to_pylist()}


def test_active_cases(spark, export):
    expected = compute_exact_results(
        f"""SELECT stage_uid || period AS key, count(*) AS events, count(DISTINCT programinstanceid) AS cases
            FROM (SELECT *, unnest([strftime(executiondate, '%Y-%m'), strftime(executiondate, '%Y'), 'all']) AS period
                  FROM ({specification("visits")}))
            WHERE live AND stage_uid IS NOT NULL AND executiondate IS NOT NULL
            GROUP BY ALL""",
        export,
    )
    for row in queries.active_cases_approx(spark, export).collect():
        expected_row = expected.pop(row.stage_uid + row.period)
        assert row.event_count == expected_row["events"]
        assert row.cases == pytest.approx(expected_row["cases"], rel=0.03, abs=1)
    assert not expected


def test_length_quantiles(spark, export):
    expected = compute_exact_results(
        f"""SELECT year(executiondate) AS key, list(value::INTEGER) AS lengths
            FROM ({specification("intervention_length")}) JOIN programstageinstance USING (programstageinstanceid)
            GROUP BY ALL""",
        export,
    )
    for row in queries.length_quantiles_approx(spark, export).collect():
        lengths = expected.pop(row.closure_year)["lengths"]
        assert row.cases == len(lengths)
        for quantile, estimate in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            assert estimate in lengths
            assert sum(length < estimate for length in lengths) <= (
                quantile + 0.01
            ) * len(lengths)
            assert sum(length <= estimate for length in lengths) >= (
                quantile - 0.01
            ) * len(lengths)
    assert not expected


def test_element_profiles(spark, export):
    _check_profiles(spark, export)


def test_element_profiles_without_dominant_value(spark, tmp_path):
    unique_texts = [str(number) for number in range(9000)]
    texts_by_element = {
        1: [None] * 9,
        2: [None, None, ""],
        3: unique_texts[:1537],
        4: unique_texts + ["x"] * 200,
    }
    records = Records()
    for element, texts in texts_by_element.items():
        records[VALUES].extend(
            (event, element, text, None, None, None, None)
            for event, text in enumerate(texts)
        )
    _check_profiles(spark, records.export(tmp_path))


def _check_profiles(spark, export: str) -> None:
    expected = compute_exact_results(
        """SELECT dataelementid AS key, code, count(*) AS value_rows, count(*) - count(value) AS null_values,
                  max(length(value)) AS max_length, histogram(value) AS counts
           FROM trackedentitydatavalue LEFT JOIN dataelement USING (dataelementid) GROUP BY ALL""",
        export,
    )
    for row in queries.element_profile_approx(spark, export).collect():
        expected_row = expected.pop(row.dataelementid)
        value_counts = dict(expected_row.pop("counts") or [])
        assert {name: row[name] for name in expected_row} == expected_row
        assert row.distinct_values == pytest.approx(len(value_counts), rel=0.03)
        if value_counts:
            assert (
                value_counts[row.top_value]
                >= max(value_counts.values()) - 0.01 * row.value_rows
            )
        else:
            assert row.top_value is None
    assert not expected
