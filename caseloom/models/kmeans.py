"""K-means clustering over numeric columns, with multiple restarts batched into the same Spark jobs.

A single run can converge to a poor local optimum, so all restarts run together, with one Spark aggregation per
iteration. Initialization and every iteration use the full dataset; only the centroids are collected to the driver.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseloom.functions.literals import literal
from caseloom.runtime.scratch import materialize

_RESTARTS = 16
# After this many iterations, each further iteration prunes the half of the restarts with the highest cost.
_WARMUP_STEPS = 4
_MAX_STEPS = 200
# A run has converged once at most this fraction of the rows would be reassigned to another cluster.
_CONVERGENCE_TOLERANCE = 0.002

Centres = list[list[float]]


class ConvergenceError(RuntimeError):
    """Raised when cluster assignments do not converge within the iteration limit."""


class _RunState(NamedTuple):
    """The state of one restart after an iteration.

    ``means`` and ``cost`` result from assigning each row to the nearest of ``centres``. ``moved`` counts the rows
    that had a different assignment under the ``previous`` centroids.
    """

    cost: float
    moved: int
    previous: Centres
    centres: Centres
    means: Centres


def cluster(
    points: DataFrame, columns: Sequence[str], num_clusters: int, seed: int = 0
) -> DataFrame:
    """Add each row's ``cluster`` and its squared ``distance`` to that cluster's mean.

    Clusters are numbered from 0 in order of their centroid's coordinate sum. Identical points always share a cluster,
    so too few distinct points yield fewer than ``num_clusters`` clusters. ``points`` is read twice and should be
    materialized.
    """
    weighted = materialize(points.groupBy(*columns).agg(F.expr("count(*) AS weight")))
    row_count = weighted.selectExpr("sum(weight)").first()[0]
    if not row_count:
        return points.selectExpr("*", "0 AS cluster", "0D AS distance")
    best = _find_best_run(
        weighted,
        columns,
        _init_kmeans_plus_plus(weighted, columns, num_clusters, seed),
        row_count,
    )
    centroids, means = zip(
        *sorted(zip(best.previous, best.centres), key=lambda pair: sum(pair[1]))
    )
    labels = _array_literal([centroids.index(centroid) for centroid in best.previous])
    return points.selectExpr(
        "*",
        f"int({labels}[{_nearest_centre(columns, _array_literal(best.previous), len(centroids))}.index]) AS cluster",
        f"{_squared_distance(columns, f'{_array_literal(means)}[cluster]')} AS distance",
    )


def _init_kmeans_plus_plus(
    points: DataFrame, columns: Sequence[str], num_clusters: int, seed: int
) -> list[Centres]:
    """Choose initial centroids for every restart using k-means++ (Arthur and Vassilvitskii, 2007).

    For weighted sampling, each point draws an exponential variate whose rate is its sampling weight, and the point
    with the smallest draw is selected.
    """
    point_expr = f"CAST(array({', '.join(columns)}) AS ARRAY<DOUBLE>)"
    initial_centroids: list[Centres] = [[] for _ in range(_RESTARTS)]
    for step in range(num_clusters):
        distance = (
            f"{_nearest_centre(columns, 'centres', step)}.distance" if step else "1D"
        )
        uniform = f"(shiftrightunsigned(xxhash64({seed}, {step}, run, {point_expr}), 12) + 0.5D) / {literal(2.0**52)}"
        samples = (
            points.selectExpr(
                "*",
                f"posexplode({_array_literal(initial_centroids)}) AS (run, centres)",
            )
            .selectExpr(
                "run",
                f"{point_expr} AS point",
                f"try_divide(-ln({uniform}), weight * {distance}) AS wait",
            )
            .groupBy("run")
            .agg(
                *(
                    F.expr(f"min_by(point[{axis}], wait)")
                    for axis in range(len(columns))
                )
            )
            .dropna()
            .collect()
        )
        if not samples:
            break
        for run_index, *centroid in samples:
            initial_centroids[run_index].append(centroid)
    return initial_centroids


def _find_best_run(
    points: DataFrame,
    columns: Sequence[str],
    initial_centroids: list[Centres],
    size: int,
) -> _RunState:
    runs = _lloyd_step(points, columns, initial_centroids, initial_centroids)
    for step in range(1, _MAX_STEPS):
        if step >= _WARMUP_STEPS:
            runs = sorted(runs)[: max(len(runs) // 2, 1)]
        runs = _lloyd_step(
            points, columns, [run.centres for run in runs], [run.means for run in runs]
        )
        if all(run.moved <= _CONVERGENCE_TOLERANCE * size for run in runs):
            return min(runs)
    raise ConvergenceError(f"the clusters have not settled after {_MAX_STEPS} steps")


def _lloyd_step(
    points: DataFrame,
    columns: Sequence[str],
    previous: list[Centres],
    centroids: list[Centres],
) -> list[_RunState]:
    old_nearest, new_nearest = (
        _nearest_centre(columns, f"both[{i}]", len(centroids[0])) for i in range(2)
    )
    cluster_stats = (
        points.selectExpr(
            "*",
            f"posexplode({_array_literal(list(zip(previous, centroids)))}) AS (run, both)",
        )
        .selectExpr("*", f"{old_nearest} AS was", f"{new_nearest} AS now")
        .groupBy("run", "now.index")
        .agg(
            F.expr("sum(weight * now.distance)"),
            F.expr("sum(IF(now.index = was.index, 0, weight))"),
            F.expr(
                f"array({', '.join(f'sum(weight * {column}) / sum(weight)' for column in columns)})"
            ),
        )
        .collect()
    )
    runs = [
        _RunState(0.0, 0, prev, current, list(current))
        for prev, current in zip(previous, centroids)
    ]
    for run_index, cluster_index, cost, reassigned_count, mean in sorted(cluster_stats):
        run = runs[run_index]
        run.means[cluster_index] = mean
        runs[run_index] = run._replace(
            cost=run.cost + cost, moved=run.moved + reassigned_count
        )
    return runs


def _nearest_centre(columns: Sequence[str], centroids_expr: str, count: int) -> str:
    """Build SQL for the ``distance`` and ``index`` of the nearest centroid in a SQL array of ``count`` centroids."""
    candidates = (
        f"struct({_squared_distance(columns, f'{centroids_expr}[{index}]')} AS distance, {index} AS index)"
        for index in range(count)
    )
    return f"array_min(array({', '.join(candidates)}))"


def _squared_distance(columns: Sequence[str], centroid_expr: str) -> str:
    return " + ".join(
        f"pow({column} - {centroid_expr}[{axis}], 2)"
        for axis, column in enumerate(columns)
    )


def _array_literal(nested: Sequence | float) -> str:
    return (
        f"array({', '.join(map(_array_literal, nested))})"
        if isinstance(nested, Sequence)
        else literal(nested)
    )
