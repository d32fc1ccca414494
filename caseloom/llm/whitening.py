"""Whiten embeddings using shifted CholeskyQR (Fukaya, Kannan, Nakatsukasa, Yamamoto and Yanagisawa, 2020).

Forming a covariance matrix squares the condition number, which destroys the precision of low-variance components.
Instead, each pass solves the centred rows against the triangular factors found so far and aggregates the Gram matrix of
the result, whose Cholesky decomposition gives the next factor. This orthogonalises the data: the product of the factors
is the R of its QR decomposition, and the singular vectors of R are the principal components. The size of the matrices
collected to the driver depends only on the embedding dimension.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseloom.llm.arrays import to_list_array
from caseloom.llm.corpus import limit_arrow_batch_size

_MACHINE_EPSILON = np.finfo(float).eps
# Each shifted pass improves conditioning by about 1e6, so directions still unconverged at this limit are rounding noise.
_MAX_PASSES = 4


@dataclass(frozen=True)
class WhiteningModel:
    """A whitening transform fitted on ``count`` vectors. Their per-dimension ``sums`` are exact for integer input.

    ``components`` are the unit eigenvectors of the covariance matrix in descending order of ``variances``, each signed
    so that its largest-magnitude entry is positive. Zero-variance directions are dropped, and components with equal
    variance are determined only up to rotation.
    """

    count: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        return self.variances / self.total_variance

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return _subtract_mean(self.sums, self.count, vectors) @ (
            self.components.T / np.sqrt(self.variances)
        )


def filter_valid_vectors(rows: DataFrame, column: str = "embedding") -> DataFrame:
    """Drop rows whose vector is null or has a null or non-finite element, and zero-pad the rest to equal length."""
    valid_df = rows.filter(_is_valid_vector(F.col(column)))
    min_dim, max_dim = valid_df.agg(
        F.min(F.size(column)), F.max(F.size(column))
    ).first()
    if min_dim == max_dim:
        return valid_df
    padding = F.array_repeat(F.lit(0), max_dim - F.size(column)).cast(
        rows.schema[column].dataType
    )
    return valid_df.withColumn(column, F.concat(column, padding))


def fit_whitening(
    rows: DataFrame, column: str = "embedding", max_components: int | None = None
) -> WhiteningModel:
    """Fit a whitening model on all valid vectors (see ``filter_valid_vectors``), using population variance (divisor n).

    Each pass rescans ``rows``, so the input should be persisted. Duplicate vectors are all counted, and other columns
    are ignored. The model has no components if the input is empty or its vectors are all equal or empty.
    """
    limit_arrow_batch_size(rows.sparkSession)
    vectors = _select_valid_vectors(rows, column)
    exploded_df = vectors.selectExpr("posexplode_outer(vector) AS (dimension, entry)")
    totals = (
        exploded_df.groupBy("dimension").agg(F.sum("entry"), F.count("*")).collect()
    )
    # Each vector contributes exactly one row with dimension 0, or with a null dimension if it is empty.
    count = sum(
        row_count for dimension, _, row_count in totals if dimension in (0, None)
    )
    sums = np.array(
        [
            total
            for _, total, _ in sorted(
                row for row in totals if row.dimension is not None
            )
        ]
    )
    if not len(sums):
        return WhiteningModel(count, sums, np.zeros((0, 0)), np.zeros(0), 0.0)

    _, singular_values, components = np.linalg.svd(
        _compute_r_factor(vectors, partial(_subtract_mean, sums, count), len(sums))
    )
    # Centring floats introduces rounding error that scales with the mean rather than the standard deviation.
    error_scale = singular_values[0] + np.linalg.norm(sums) / np.sqrt(count) * (
        sums.dtype.kind == "f"
    )
    top_indices = np.flatnonzero(
        singular_values > 4 * len(sums) * _MACHINE_EPSILON * error_scale
    )[:max_components]
    signs = np.sign(components[top_indices, np.abs(components[top_indices]).argmax(1)])
    variances = singular_values**2 / count
    return WhiteningModel(
        count,
        sums,
        components[top_indices] * signs[:, None],
        variances[top_indices],
        float(variances.sum()),
    )


def whiten(
    rows: DataFrame,
    model: WhiteningModel,
    column: str = "embedding",
    output_column: str = "whitened",
) -> DataFrame:
    """Add ``output_column``: the vector centred, projected onto the components and scaled to unit variance.

    The result is null if the vector is null or has a null or non-finite element. Vectors are zero-padded or truncated
    to the model's dimension. Duplicate rows are preserved and other columns pass through; an existing
    ``output_column`` is overwritten. Empty input produces an empty result.
    """
    limit_arrow_batch_size(rows.sparkSession)
    dim, vector = len(model.sums), F.col(column)

    @F.arrow_udf("array<double>")
    def whiten_batch(vectors: pa.Array) -> pa.Array:
        whitened = model.apply(_to_padded_matrix(vectors, dim))
        return to_list_array(
            whitened.ravel(), np.arange(len(whitened) + 1) * whitened.shape[1]
        )

    return rows.withColumn(
        output_column, F.when(_is_valid_vector(vector), whiten_batch(vector))
    )


def identity_error(
    rows: DataFrame, model: WhiteningModel, column: str = "embedding"
) -> float:
    """Return the maximum absolute difference between the covariance of the whitened valid ``rows`` and the identity."""
    num_components = len(model.variances)
    vectors = _select_valid_vectors(rows, column)
    moments = _compute_gram_matrix(
        vectors,
        len(model.sums),
        lambda batch: np.pad(model.apply(batch), ((0, 0), (0, 1)), constant_values=1),
    )
    moments = (
        moments / moments[-1, -1]
        if len(moments)
        else np.zeros((num_components + 1, num_components + 1))
    )
    covariance = moments[:num_components, :num_components] - np.outer(
        moments[num_components, :num_components],
        moments[num_components, :num_components],
    )
    return float(np.abs(covariance - np.eye(num_components)).max(initial=0))


def exact_deviation(vector: Column, model: WhiteningModel) -> Column:
    """Return an integer vector's squared distance from the mean, scaled by ``count**2`` to keep it an exact integer.

    The result is null if the vector is invalid or the value overflows a long.
    """

    @F.arrow_udf("long")
    def deviation(vectors: pa.Array) -> pa.Array:
        points = _to_padded_matrix(vectors, len(model.sums), np.int64)
        # Integer arithmetic wraps modulo 2**64; a floating-point estimate is precise enough to detect the overflow.
        int_distances = np.square(
            model.count * points - model.sums.astype(np.int64)
        ).sum(1)
        float_distances = np.square(
            model.count * _subtract_mean(model.sums, model.count, points.astype(float))
        ).sum(1)
        return pa.array(
            int_distances, mask=np.abs(float_distances - int_distances) > 2.0**62
        )

    return F.when(_is_valid_vector(vector), deviation(vector))


def write_whitening_model(
    spark: SparkSession, model: WhiteningModel, path: str
) -> None:
    """Write ``model`` as two Parquet tables in a new directory, for whitening future vectors into the same space."""
    totals = {
        "count": [model.count],
        "sums": to_list_array(model.sums, np.array([0, len(model.sums)])),
    }
    directions = to_list_array(
        model.components.ravel(), np.arange(len(model.variances) + 1) * len(model.sums)
    )
    components = {
        "component": np.arange(len(directions)) + 1,
        "variance": model.variances,
        "direction": directions,
    }
    for name, columns in (
        ("components", components),
        ("totals", totals | {"variance": [model.total_variance]}),
    ):
        spark.createDataFrame(pa.table(columns)).write.parquet(f"{path}/{name}")


def read_whitening_model(spark: SparkSession, path: str) -> WhiteningModel:
    """Read a model written by ``write_whitening_model``. The round trip is bit-exact."""
    count, sums, total_variance = spark.read.parquet(f"{path}/totals").first()
    table = spark.read.parquet(f"{path}/components").toArrow().sort_by("component")
    components = (
        table["direction"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(table), len(sums))
    )
    return WhiteningModel(
        count, np.array(sums), components, table["variance"].to_numpy(), total_variance
    )


def _compute_r_factor(
    vectors: DataFrame, centred: Callable[[np.ndarray], np.ndarray], dim: int
) -> np.ndarray:
    """Compute R in the QR decomposition of the centred rows. The shift lets Cholesky succeed on near-singular input."""
    factors, identity = [], np.eye(dim)
    for _ in range(_MAX_PASSES):
        gram = _compute_gram_matrix(
            vectors, dim, partial(_orthogonalise, centred, tuple(factors))
        )
        if not gram.any():
            return gram
        converged = bool(factors) and np.linalg.norm(gram - identity) < 0.5
        shift = 0 if converged else 11 * dim * _MACHINE_EPSILON * gram.trace()
        factors.append(np.linalg.cholesky(gram + shift * identity).T)
        if converged:
            break
    return reduce(np.matmul, reversed(factors))


def _orthogonalise(
    centred: Callable, factors: Sequence[np.ndarray], batch: np.ndarray
) -> np.ndarray:
    return reduce(_solve_triangular, factors, centred(batch))


def _solve_triangular(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """Solve ``Q @ factor = rows`` for Q by recursive block substitution, where ``factor`` is upper triangular."""
    if len(factor) == 1:
        return rows / factor
    half = len(factor) // 2
    left = _solve_triangular(rows[:, :half], factor[:half, :half])
    return np.hstack(
        [
            left,
            _solve_triangular(
                rows[:, half:] - left @ factor[:half, half:], factor[half:, half:]
            ),
        ]
    )


def _compute_gram_matrix(
    vectors: DataFrame, dim: int, transform: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Compute the Gram matrix of the transformed vectors, summing per-partition results element-wise in a shuffle."""

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        matrices = (
            transform(_to_padded_matrix(batch["vector"], dim)) for batch in batches
        )
        if np.ndim(partial_gram := sum(matrix.T @ matrix for matrix in matrices)):
            upper_indices = np.triu_indices(len(partial_gram))
            yield pa.record_batch(
                [*upper_indices, partial_gram[upper_indices]],
                ["row", "column", "product"],
            )

    products_df = vectors.mapInArrow(
        compute_partial_gram, "row long, column long, product double"
    )
    rows, columns, sums = map(
        np.array, products_df.groupBy("row", "column").sum("product").toArrow().columns
    )
    gram = np.zeros((rows.max(initial=-1) + 1,) * 2)
    gram[rows, columns] = gram[columns, rows] = sums
    return gram


def _subtract_mean(sums: np.ndarray, count: int, vectors: np.ndarray) -> np.ndarray:
    """Centre the vectors. For integers, the mean's integer part is subtracted first, which is exact at any offset."""
    quotient, remainder = np.divmod(sums, max(count, 1))
    return (
        vectors - quotient - remainder / count
        if sums.dtype.kind == "i"
        else vectors - sums / max(count, 1)
    )


def _to_padded_matrix(
    vectors: pa.ListArray, dim: int, dtype: type = np.float64
) -> np.ndarray:
    """Convert vectors to a matrix with ``dim`` columns, filling missing, null and non-finite elements with zero."""
    values = np.append(vectors.values.fill_null(0), dtype(0))
    starts = vectors.offsets.to_numpy()[:-1, None]
    is_present = (
        np.arange(dim) < vectors.value_lengths().fill_null(0).to_numpy()[:, None]
    )
    matrix = values[np.where(is_present, starts + np.arange(dim), -1)]
    return np.where(np.isfinite(matrix), matrix, 0)


def _select_valid_vectors(rows: DataFrame, column: str) -> DataFrame:
    return rows.select(F.col(column).alias("vector")).filter(
        _is_valid_vector(F.col("vector"))
    )


def _is_valid_vector(vector: Column) -> Column:
    """Check that the vector is not null and has no null or non-finite element.

    ``array_contains`` returns null when there is no match and an element is null. Unlike a higher-order function, it
    supports codegen.
    """
    has_nan, has_pos_inf, has_neg_inf = (
        F.array_contains(vector.cast("array<double>"), value)
        for value in (np.nan, np.inf, -np.inf)
    )
    return (has_nan | has_pos_inf | has_neg_inf).eqNullSafe(False)
