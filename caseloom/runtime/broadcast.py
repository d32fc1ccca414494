"""Broadcast helpers for DataFrames of data-dependent size. Every broadcast is guarded by a row count.

Adaptive query execution would also detect a small join side, but only after the large side has been shuffled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseloom.functions.literals import is_in

BROADCAST_SETTING = "spark.caseloom.broadcastRows"
_DEFAULT_BROADCAST_ROWS = 1_000_000
_MAX_HOT_KINDS = 16
_EXPECTED_USES = 10


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum number of rows to broadcast, assuming a few fixed-width columns per row."""
    return int(spark.conf.get(BROADCAST_SETTING, str(_DEFAULT_BROADCAST_ROWS)))


def can_broadcast(spark: SparkSession, row_count: int) -> bool:
    return row_count <= broadcast_limit(spark)


def can_broadcast_repeatedly(spark: SparkSession, row_count: int) -> bool:
    """Check the broadcast limit for rows used by many query plans, each of which collects and broadcasts them again."""
    return can_broadcast(spark, row_count * _EXPECTED_USES)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` is within the row limit. It should be materialized or cheap to count."""
    return F.broadcast(df) if can_broadcast(df.sparkSession, df.count()) else df


def hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint to a DataFrame whose row count is known to exceed the broadcast limit.

    Without the hint, Spark estimates from file size, so millions of compressed keys can appear small enough to broadcast.
    """
    return df.hint("merge")


def filter_by_keys(df: DataFrame, keys: DataFrame, how: str, kind: str) -> DataFrame:
    """Semi-join or anti-join ``df`` with materialized ``keys``, shuffling as few rows as possible.

    ``kind`` is a non-null key column. Large key sets tend to be skewed towards one or two of its values, such as
    the session number element. Only rows with those hot values are shuffled; the remaining keys are broadcast.
    """
    counts = (
        keys.rollup(kind)
        .count()
        .orderBy(F.desc("count"), F.asc_nulls_first(kind))
        .take(1 + _MAX_HOT_KINDS)
    )
    (_, remaining_count), *top_kinds = counts or [(None, 0)]
    hot_kinds = []
    while not can_broadcast(df.sparkSession, remaining_count):
        if not top_kinds:
            return df.join(hint_shuffle_join(keys), keys.columns, how)
        kind_value, key_count = top_kinds.pop(0)
        hot_kinds.append(kind_value)
        remaining_count -= key_count

    is_hot = is_in(kind, hot_kinds)
    filtered = df.filter(f"NOT {is_hot}").join(
        F.broadcast(keys.filter(f"NOT {is_hot}")), keys.columns, how
    )
    if not hot_kinds:
        return filtered
    return filtered.union(
        df.filter(is_hot).join(
            hint_shuffle_join(keys.filter(is_hot)), keys.columns, how
        )
    )
