"""Materialized DataFrames with known sizes, and skew-aware joins against them."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseloom.runtime.broadcast import can_broadcast
from caseloom.runtime.scratch import materialize
from caseloom.runtime.skew import HotKeys


class MaterializedFrame(NamedTuple):
    rows: DataFrame
    size: int

    @property
    def few(self) -> bool:
        return can_broadcast(self.rows.sparkSession, self.size)

    @property
    def lookup(self) -> DataFrame:
        """The DataFrame to join, with a broadcast hint if small enough. For rows with arrays, ``size`` counts elements."""
        return F.broadcast(self.rows) if self.few else self.rows


def store(df: DataFrame) -> MaterializedFrame:
    """Materialize and count ``df``. Results small enough to broadcast are coalesced to at most one partition per core."""
    materialized = materialize(df)
    coalesced = materialized.coalesce(df.sparkSession.sparkContext.defaultParallelism)
    result = MaterializedFrame(coalesced, coalesced.count())
    return result if result.few else result._replace(rows=materialized)


def skew_aware_join(
    left: DataFrame,
    right: MaterializedFrame,
    join_key: str,
    how: str = "inner",
    spread_by: str = "doc_id",
) -> DataFrame:
    """Join ``left`` to ``right``, which has few rows per key. Broadcast ``right`` if possible; otherwise salt hot keys."""
    if right.few:
        return left.join(right.lookup, join_key, how)
    return HotKeys.find(left, [join_key]).join(left, right.rows, how, spread_by)
