"""Diff snapshots of the event and value tables. Comparisons are exact and null-safe, and duplicates count once."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseloom.runtime.skew import deduplicate_hot_keys
from caseloom.schema import ELEMENT, ENROLLMENT, EVENT, Table


def find_unmatched_rows(table: Table, *snapshots: DataFrame) -> DataFrame:
    """Return the distinct rows missing from some snapshot, with a ``holders`` bitmask of those that contain them.

    Partitioning by event makes the shuffle compress well, and sorting makes identical rows adjacent. An export may
    contain any number of duplicates, so pass it through ``deduplicate_hot_keys`` first.
    """
    tagged = (
        df.selectExpr(*table.columns, f"{1 << i} AS holder")
        for i, df in enumerate(snapshots)
    )
    sort_columns = ", ".join(name for name in table.columns if name != table.key[0])
    window = f"PARTITION BY {table.key[0]} ORDER BY {sort_columns} RANGE BETWEEN CURRENT ROW AND CURRENT ROW"
    combined = reduce(DataFrame.union, tagged).selectExpr(
        *table.columns, f"bit_or(holder) OVER ({window}) AS holders"
    )
    return combined.filter(f"bit_count(holders) < {len(snapshots)}").distinct()


def find_mismatches_by_key(table: Table, **snapshots: DataFrame) -> DataFrame:
    """Return each key that differs across ``snapshots``, with its row from each snapshot, or null if missing."""
    row_struct = (
        f"struct({', '.join(name for name in table.columns if name not in table.key)})"
    )
    agg_exprs = (
        f"max(IF(getbit(holders, {i}) = 1, {row_struct}, NULL)) AS {name}"
        for i, name in enumerate(snapshots)
    )
    return (
        find_unmatched_rows(table, *snapshots.values())
        .groupBy(*table.key)
        .agg(*map(F.expr, agg_exprs))
    )


def diff_rows(old_df: DataFrame, new_df: DataFrame, table: Table) -> DataFrame:
    """Return each changed key with its ``old`` and ``new`` row and ``change`` type: inserted, removed or updated."""
    change_expr = "CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'removed' ELSE 'updated' END AS change"
    old_df, new_df = (deduplicate_hot_keys(df, table.key[0]) for df in (old_df, new_df))
    return find_mismatches_by_key(table, old=old_df, new=new_df).selectExpr(
        *table.key, change_expr, "old", "new"
    )


def group_changes_by_event(
    old_df: DataFrame,
    new_df: DataFrame,
    event_changes: DataFrame,
    value_changes: DataFrame,
) -> DataFrame:
    """Combine ``diff_rows`` results into one row per changed event, with its old and new enrollment and timestamp.

    The ``value_changes`` array has at most one entry per element.
    """
    entry_struct = (
        f"struct({ELEMENT}, change, old.value AS old_value, new.value AS new_value)"
    )
    changed = value_changes.groupBy(EVENT).agg(
        F.expr(f"sort_array(collect_list({entry_struct})) AS entries")
    )
    changed = changed.join(event_changes.select(EVENT, "change"), EVENT, "full")
    for side, events in (("old", old_df), ("new", new_df)):
        lookup = events.selectExpr(
            EVENT,
            f"{ENROLLMENT} AS {side}_enrollment",
            f"lastupdated AS {side}_lastupdated",
        )
        changed = changed.join(lookup, EVENT, "left")
    return changed.selectExpr(
        EVENT,
        "coalesce(change, 'none') AS event_change",
        *("old_enrollment", "new_enrollment", "old_lastupdated", "new_lastupdated"),
        "coalesce(entries, array()) AS value_changes",
    )
