"""Detect changes between event or value table snapshots using small per-event digests, without shuffling full rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseloom.schema import EVENT, Table

_HASH_HALF_EXPRS = {"high": "shiftright(hash, 32)", "low": f"hash & {2**32 - 1}"}


def get_digest_table(table: Table) -> Table:
    """Return the output table that stores the ``compute_event_digests`` result for the last ingested export."""
    return Table(
        f"{table.name}_digests",
        dict.fromkeys([EVENT, *_HASH_HALF_EXPRS], "bigint"),
        (EVENT,),
        optional=True,
    )


def compute_event_digests(table: Table, df: DataFrame) -> DataFrame:
    """Sum the high and low halves of the 64-bit row hashes per event, independent of file layout and row order.

    Spark's hash skips nulls, so each column is hashed with a null indicator. A sum is used because XOR would cancel
    out a pair of duplicate rows, hiding any edit made to both.
    """
    hash_inputs = ", ".join(f"isnull({name}), {name}" for name in table.columns)
    hashed = df.selectExpr(EVENT, f"xxhash64({hash_inputs}) AS hash")
    return hashed.groupBy(EVENT).agg(
        *(
            F.expr(f"try_sum({expr}) AS {name}")
            for name, expr in _HASH_HALF_EXPRS.items()
        )
    )


def find_digest_mismatches(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the events whose digest differs between ``old_df`` and ``new_df``, or is missing from one of them.

    The false negative probability is 1 in 2**64. An event is also returned if only its duplicate counts changed or
    its sum overflows, so confirm changes with a row-level comparison.
    """
    negated = old_df.selectExpr(
        EVENT, *(f"try_subtract(0, {name}) AS {name}" for name in _HASH_HALF_EXPRS)
    )
    is_equal = " AND ".join(
        f"count({name}) = 2 AND try_sum({name}) <=> 0" for name in _HASH_HALF_EXPRS
    )
    return (
        negated.unionByName(new_df)
        .groupBy(EVENT)
        .agg(F.expr(f"{is_equal} AS equal"))
        .filter("NOT equal")
        .select(EVENT)
    )
