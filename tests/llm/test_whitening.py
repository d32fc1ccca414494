"""Test whitening against a reference singular value decomposition of the full dataset."""

import math
from dataclasses import astuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from caseloom.llm import queries
from caseloom.llm.whitening import (
    exact_deviation,
    fit_whitening,
    identity_error,
    read_whitening_model,
    whiten,
    write_whitening_model,
)
from tests.llm.corpora import with_conflicting_columns

INVALID_VECTORS = [
    None,
    [1.0, None, 0.0],
    [math.nan, 0.0, 0.0],
    [0.0, -math.inf, 0.0, 0.0, 0.0],
]


def embeddings(spark, vectors):
    return spark.createDataFrame(make_embedding_table(vectors, pa.float64()))


def make_embedding_table(vectors, element_type) -> pa.Table:
    return pa.table(
        {
            "vec_id": np.arange(len(vectors)),
            "embedding": pa.array(list(vectors), pa.list_(element_type)),
        }
    )


def assert_query_matches_reference(spark, input_dir: str) -> None:
    input_rows = pq.read_table(f"{input_dir}/embeddings.parquet").to_pylist()
    valid_rows = [
        row
        for row in input_rows
        if np.isfinite(np.array(row["embedding"], float)).all()
    ]
    quantized = (
        np.floor(64 * np.array([row["embedding"] for row in valid_rows])).astype(
            np.int64
        )
        + 1_000_000
    )
    distinct = np.unique(quantized, axis=0)
    variances, eigenvectors = (
        part[..., ::-1] for part in np.linalg.eigh(np.cov(distinct.T, bias=True))
    )
    num_components = min(16, (variances > 1e-9).sum())
    expected = (
        (quantized - distinct.mean(0))
        @ eigenvectors[:, :num_components]
        / np.sqrt(variances[:num_components])
    )

    table = queries.whitened_embeddings(spark, input_dir).toArrow()
    table = table.sort_by([("vec_id", "ascending"), ("component", "ascending")])
    actual = {
        name: table[name].to_numpy().reshape(len(valid_rows), num_components)
        for name in table.column_names
    }
    assert (actual["vec_id"].T == [row["vec_id"] for row in valid_rows]).all() and (
        actual["n"] == len(distinct)
    ).all()
    assert (actual["component"] == np.arange(1, num_components + 1)).all()
    assert (
        actual["deviation"].T
        == ((len(distinct) * quantized - distinct.sum(0)) ** 2).sum(1)
    ).all()
    assert actual["whitened"] * np.sign(
        (actual["whitened"] * expected).sum(0)
    ) == pytest.approx(expected, abs=1e-8)
    assert np.allclose(
        actual["explained"],
        variances[:num_components] / variances.sum(),
        rtol=1e-10,
        atol=0,
    )
    assert (
        np.ptp(actual["identity_error"]) == 0 and actual["identity_error"].max() < 1e-10
    )


def test_sample_embeddings(spark, sample_export):
    assert_query_matches_reference(spark, sample_export)


def test_query_fits_distinct_vectors_and_drops_invalid_rows_and_zero_variance_components(
    spark, tmp_path
):
    coplanar = (
        np.random.default_rng(1).integers(-50, 50, (40, 2))
        @ [[1, 0, 1], [0, 1, 1]]
        / 64
    )
    vectors = [*coplanar.tolist(), *[coplanar[0].tolist()] * 100, *INVALID_VECTORS]
    pq.write_table(
        make_embedding_table(vectors, pa.float32()), tmp_path / "embeddings.parquet"
    )
    assert_query_matches_reference(spark, str(tmp_path))


def test_recovers_components_of_ill_conditioned_data(spark):
    rng = np.random.default_rng(2)
    singular_values = np.geomspace(1, 1e-12, 7)
    noise = rng.normal(size=(600, 7))
    rotation = np.linalg.qr(rng.normal(size=(7, 7)))[0]
    vectors = np.linalg.qr(noise - noise.mean(0))[0] * singular_values @ rotation
    df = embeddings(spark, vectors).repartition(3)
    model = fit_whitening(df)
    assert np.allclose(
        np.sqrt(model.variances * 600), singular_values, rtol=1e-3, atol=0
    )
    assert np.abs(model.components @ rotation.T) == pytest.approx(np.eye(7), abs=1e-3)
    assert identity_error(df, model) < 1e-3
    # Computed from the covariance matrix, the smallest variance is off by many orders of magnitude.
    assert abs(np.linalg.eigvalsh(np.cov(vectors.T))[0]) > 1000 * model.variances[-1]


def test_handles_ties_duplicates_short_vectors_and_conflicting_columns(spark):
    vectors = [
        [1.0],
        [-1.0, 0.0],
        [0.0, 1.0],
        [0.0, -1.0],
        [],
        [],
        [0.0],
        [0.0, 0.0],
        *INVALID_VECTORS,
    ]
    df = with_conflicting_columns(embeddings(spark, vectors)).selectExpr(
        "* EXCEPT (vec_id)", "NULL AS vec_id"
    )
    model = fit_whitening(df)
    assert (
        model.count == 8
        and model.variances == pytest.approx([0.25, 0.25])
        and identity_error(df, model) < 1e-12
    )
    norms = [
        row.whitened and round(math.hypot(*row.whitened), 9)
        for row in whiten(df, model).collect()
    ]
    assert norms == [2] * 4 + [0] * 4 + [None] * 4
    assert identity_error(embeddings(spark, [[2.0, 0.0], [-2.0, 0.0]]), model) > 1


def test_deviation_is_exact_within_long_range_and_null_on_overflow(spark):
    model = fit_whitening(
        spark.createDataFrame(
            make_embedding_table([[10**12, 1], [10**12 + 1, -2]], pa.int64())
        )
    )
    limit = math.isqrt(2**63) // 2
    vectors = [
        [10**12 + delta, 3]
        for delta in (
            0,
            -7,
            limit - 1,
            limit,
            limit + 1,
            limit + 2,
            2**31 + 1,
            2**32,
            2**62,
        )
    ]
    exact = [
        sum(
            (2 * value - total) ** 2
            for value, total in zip(vector, model.sums.tolist())
        )
        for vector in vectors
    ]
    df = spark.createDataFrame(
        make_embedding_table([*vectors, None, [1, None]], pa.int64())
    )
    actual = [
        deviation
        for (deviation,) in df.select(exact_deviation(df.embedding, model)).collect()
    ]
    assert actual == [
        deviation if deviation < 2**63 else None for deviation in exact
    ] + [None, None]


@pytest.mark.parametrize(
    ("vectors", "kind"),
    [
        ([[1, 5, 2], [3, 1, 1], [9, 4, 0]], pa.int64()),
        ([[0.1, 0.5], [0.3, 0.2]], pa.float32()),
        ([], pa.float64()),
    ],
    ids=["whole", "fractions", "none"],
)
def test_model_write_read_round_trip(spark, output, vectors, kind):
    model = fit_whitening(spark.createDataFrame(make_embedding_table(vectors, kind)))
    write_whitening_model(spark, model, output)
    for stored, original in zip(
        astuple(read_whitening_model(spark, output)), astuple(model)
    ):
        np.testing.assert_array_equal(stored, original, strict=True)


@pytest.mark.parametrize(
    "vectors",
    [[], INVALID_VECTORS, [[]], [[0.1, 0.7]] * 3],
    ids=["none", "unusable", "empty", "equal"],
)
def test_zero_variance_yields_no_components(spark, tmp_path, vectors):
    assert len(fit_whitening(embeddings(spark, vectors)).components) == 0
    pq.write_table(
        make_embedding_table(vectors, pa.float32()), tmp_path / "embeddings.parquet"
    )
    assert queries.whitened_embeddings(spark, str(tmp_path)).collect() == []
