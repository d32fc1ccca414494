"""Rank, lag and lead within a key, including skewed keys that are too large for one task.

A window puts all rows of a key into one task, so hot keys are range-partitioned into consecutive slices.
Window functions run on each slice separately, and one summary row per slice propagates row counts and
boundary rows between slices.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseloom.runtime.scratch import materialize
from caseloom.runtime.skew import HotKeys

# Output column -> ("min" or "max", SQL expression).
MinMaxAggregates = Mapping[str, tuple[str, str]]


def rank_within_key(
    df: DataFrame,
    hot_keys: HotKeys,
    order_by: str,
    row_id: str,
    neighbours: Sequence[str] = (),
    extremes: MinMaxAggregates | None = None,
) -> DataFrame:
    """Add ``position``, each row's rank within its key by the non-null SQL expression ``order_by``.

    Tied rows share a rank and leave a gap: 1, 1, 3. ``row_id`` names a unique column, used to split large ties
    across partitions. ``extremes`` adds minima and maxima over the whole key. For an ordering without ties,
    ``neighbours`` adds the structs ``previous`` and ``next`` with these columns of the adjacent rows.
    """
    extremes = extremes or {}
    neighbour_struct = f"struct({', '.join(neighbours or [row_id])}) AS _edge"
    prepared = df.selectExpr("*", f"{order_by} AS _order", neighbour_struct)
    columns = [
        *df.columns,
        "position",
        *(["previous", "next"] if neighbours else []),
        *extremes,
    ]
    if not hot_keys:
        return _apply_window_functions(prepared, hot_keys.columns, extremes).select(
            *columns
        )

    non_skewed = _apply_window_functions(
        prepared.filter(f"NOT {hot_keys.condition}"), hot_keys.columns, extremes
    )
    slices = (
        prepared.filter(hot_keys.condition)
        .repartitionByRange(hot_keys.pieces, *hot_keys.columns, "_order", row_id)
        .selectExpr("*", "spark_partition_id() AS _slice")
    )
    # Range bounds come from a sample, so materialize the slices to keep them consistent across both reads.
    slices = materialize(
        _apply_window_functions(slices, [*hot_keys.columns, "_slice"], extremes)
    )
    return non_skewed.select(*columns).union(
        _merge_ranked_slices(slices, hot_keys.columns, extremes).select(*columns)
    )


def _apply_window_functions(
    df: DataFrame, keys: Sequence[str], extremes: MinMaxAggregates
) -> DataFrame:
    key_window = f"PARTITION BY {', '.join(keys)}"
    return df.selectExpr(
        "*",
        f"CAST(rank() OVER ({key_window} ORDER BY _order) AS BIGINT) AS position",
        f"lag(_edge) OVER ({key_window} ORDER BY _order) AS previous",
        f"lead(_edge) OVER ({key_window} ORDER BY _order) AS next",
        *(
            f"{agg_func}({expr}) OVER ({key_window}) AS {name}"
            for name, (agg_func, expr) in extremes.items()
        ),
    )


def _merge_ranked_slices(
    slices: DataFrame, keys: Sequence[str], extremes: MinMaxAggregates
) -> DataFrame:
    # Safe to broadcast: there is one row per slice and hot key, and ``HotKeys`` bounds both counts.
    boundaries = F.broadcast(_compute_slice_boundaries(slices, keys, extremes))
    corrections = {
        "position": "IF(_order <=> _open_tie.sort_key, _open_tie.position, _before + position)",
        "previous": "coalesce(previous, _previous)",
        "next": "coalesce(next, _next)",
        **{name: f"_{name}" for name in extremes},
    }
    return slices.join(boundaries, [*keys, "_slice"]).withColumns(
        {name: F.expr(sql) for name, sql in corrections.items()}
    )


def _compute_slice_boundaries(
    slices: DataFrame, keys: Sequence[str], extremes: MinMaxAggregates
) -> DataFrame:
    """Compute each slice's row offset, adjacent rows, per-key aggregates and rank for ties with the previous slice."""
    key_window = f"PARTITION BY {', '.join(keys)}"
    ordered_window = f"{key_window} ORDER BY _slice"
    aggregates = [
        "count(*) AS size",
        "max(_order) AS last_order",
        "max(position) AS last_position",
        "min_by(_edge, _order) AS head",
        "max_by(_edge, _order) AS tail",
        *(f"{agg_func}({name}) AS {name}" for name, (agg_func, _) in extremes.items()),
    ]
    return (
        slices.groupBy(*keys, "_slice")
        .agg(*map(F.expr, aggregates))
        .selectExpr("*", f"sum(size) OVER ({ordered_window}) - size AS _before")
        .selectExpr(
            "*",
            f"min(_before + last_position) OVER ({key_window}, last_order) AS position",
        )
        .selectExpr(
            *keys,
            "_slice",
            "_before",
            f"lag(struct(last_order AS sort_key, position)) OVER ({ordered_window}) AS _open_tie",
            f"lag(tail) OVER ({ordered_window}) AS _previous",
            f"lead(head) OVER ({ordered_window}) AS _next",
            *(
                f"{agg_func}({name}) OVER ({key_window}) AS _{name}"
                for name, (agg_func, _) in extremes.items()
            ),
        )
    )
