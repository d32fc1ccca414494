"""Compact and merge change data capture (CDC) feeds, and build their version history.

Results are equivalent to applying the changes sequentially in ``changeid`` order, regardless of row order or
duplicates. Value changes with an op other than ``upsert`` or ``delete`` have no effect.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseloom.operators.ordering import rank_within_key
from caseloom.runtime.keys import KeySet
from caseloom.runtime.skew import HotKeys
from caseloom.schema import ELEMENT, EVENT, EVENTS, VALUE_KEY

KNOWN_OP = "op IN ('upsert', 'delete')"
_EVENT_DETAILS = [name for name in EVENTS.columns if name != EVENT]


def rejected_changes(value_feed: DataFrame) -> DataFrame:
    """Return the distinct changes with a null or unknown op."""
    return value_feed.filter(f"op IS NULL OR NOT {KNOWN_OP}").distinct()


def get_changed_keys(value_feed: DataFrame) -> KeySet:
    """Return the value keys that the feed upserts or deletes."""
    return KeySet.of(value_feed.filter(KNOWN_OP).select(*VALUE_KEY))


def filter_by_changed_keys(df: DataFrame, value_feed: DataFrame) -> DataFrame:
    """Filter ``df`` to the value keys that the feed upserts or deletes."""
    return get_changed_keys(value_feed).narrow(df)


def get_changed_event_ids(event_feed: DataFrame, value_feed: DataFrame) -> DataFrame:
    """Return the distinct ids of the events changed by either feed."""
    return (
        event_feed.select(EVENT)
        .union(value_feed.filter(KNOWN_OP).select(EVENT))
        .distinct()
    )


def compact_value_feed(value_feed: DataFrame) -> DataFrame:
    """Compact the feed into one edit per key with the net effect of all its changes.

    Changes before a key's last delete are discarded. Of the rest, the first upsert sets the author and creation time
    of a new row, and the last upsert sets the value and ``lastupdated``.
    """
    changes = value_feed.filter(KNOWN_OP)
    last_deletes = (
        changes.filter("op = 'delete'")
        .groupBy(*VALUE_KEY)
        .agg(F.expr("max(changeid) AS last_delete"))
    )
    effective_changes = (
        HotKeys.find(changes, VALUE_KEY)
        .join(changes, last_deletes, "left", spread_by="changeid")
        .filter("last_delete IS NULL OR changeid >= last_delete")
    )
    op_expr = "CASE WHEN newest IS NULL THEN 'delete' WHEN was_deleted THEN 'replace' ELSE 'upsert' END"
    return _compact_changes(effective_changes, op_expr, stamp="newest.lastupdated")


def compact_upserts(value_feed: DataFrame) -> DataFrame:
    """Compact the feed's upserts into one edit per key, ignoring all other ops."""
    return _compact_changes(
        value_feed.filter("op = 'upsert'"), "'upsert'", stamp="newest.lastupdated"
    )


def compact_upserts_keeping_timestamp(value_feed: DataFrame) -> DataFrame:
    """Compact upserts like ``compact_upserts``, but preserve a row's ``lastupdated`` once it exists."""
    return _compact_changes(
        value_feed.filter("op = 'upsert'"), "'amend'", stamp="oldest.lastupdated"
    )


def get_latest_event_versions(event_feed: DataFrame) -> DataFrame:
    """Return the version of each event with the highest ``changeid``, even if it has nulls or older timestamps."""
    latest_version = F.expr(
        f"max_by(struct({', '.join(_EVENT_DETAILS)}), changeid) AS version"
    )
    return event_feed.groupBy(EVENT).agg(latest_version).select(EVENT, "version.*")


def merge_events(events: DataFrame, event_feed: DataFrame) -> DataFrame:
    """Upsert the feed into ``events`` and return the current version of every event."""
    updates = get_latest_event_versions(event_feed)
    return events.join(updates, EVENT, "left_anti").unionByName(updates)


def count_changes_by_element(
    values: DataFrame, value_feed: DataFrame, elements: DataFrame
) -> DataFrame:
    """Count each element's changes by outcome: inserted, updated, removed, missed (a no-op delete) or rejected."""
    changes = value_feed.select(*VALUE_KEY, "changeid", "op")
    ranked = _rank_by_change_id(changes.filter(KNOWN_OP), neighbours=["op"])
    # Only a key's first change depends on the existing table. Pre-aggregate so a hot key joins as just a few rows.
    transitions = ranked.groupBy(
        *VALUE_KEY, "op", F.col("previous.op").alias("previous_op")
    ).count()
    existing = _aggregate_stored_rows(
        values.select(*VALUE_KEY), changes, "true AS stored"
    )
    row_exists = "coalesce(previous_op = 'upsert', stored, false)"
    outcomes = transitions.join(existing, VALUE_KEY, "left").selectExpr(
        ELEMENT,
        f"IF(op = 'upsert', IF({row_exists}, 'updated', 'inserted'), IF({row_exists}, 'removed', 'missed')) AS outcome",
        "count",
    )
    outcome_types = ["inserted", "updated", "removed", "missed", "rejected"]
    return (
        outcomes.union(
            rejected_changes(changes).selectExpr(ELEMENT, "'rejected'", "1L")
        )
        .groupBy(ELEMENT)
        .agg(
            *(
                F.expr(f"sum(IF(outcome = '{outcome}', count, 0)) AS {outcome}")
                for outcome in outcome_types
            )
        )
        .join(elements, ELEMENT, "left")
        .select(ELEMENT, "code", *outcome_types)
    )


def build_value_history(values: DataFrame, value_feed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with every version of each changed value and its validity interval.

    The existing row is version 0, and the changes are numbered from 1.
    """
    changes = value_feed.filter(KNOWN_OP).select(
        *VALUE_KEY, "changeid", "op", "value", "storedby", "received"
    )
    feed_versions = _rank_by_change_id(changes, neighbours=["received"]).selectExpr(
        *VALUE_KEY,
        "position AS version",
        "op",
        "IF(op = 'upsert', value, NULL) AS value",
        "storedby",
        "received AS valid_from",
        "next.received AS valid_to",
    )
    first_change_times = changes.groupBy(*VALUE_KEY).agg(
        F.expr("min_by(received, changeid) AS valid_to")
    )
    initial_versions = (
        _aggregate_stored_rows(
            values, changes, "max(value) AS value", "max(storedby) AS storedby"
        )
        .join(first_change_times, VALUE_KEY)
        .selectExpr(
            *VALUE_KEY,
            "0L AS version",
            "'stored' AS op",
            "value",
            "storedby",
            "valid_to",
        )
    )
    return feed_versions.unionByName(initial_versions, allowMissingColumns=True)


def _compact_changes(changes: DataFrame, op_expr: str, stamp: str) -> DataFrame:
    upsert_order = "IF(op = 'upsert', changeid, NULL)"
    return (
        changes.groupBy(*VALUE_KEY)
        .agg(
            F.expr("any(op = 'delete') AS was_deleted"),
            F.expr(
                f"min_by(struct(storedby, created, lastupdated), {upsert_order}) AS oldest"
            ),
            F.expr(f"max_by(struct(value, lastupdated), {upsert_order}) AS newest"),
        )
        .selectExpr(
            *VALUE_KEY,
            f"{op_expr} AS op",
            "newest.value",
            "oldest.storedby",
            "oldest.created",
            f"{stamp} AS lastupdated",
        )
    )


def _aggregate_stored_rows(
    values: DataFrame, changes: DataFrame, *agg_exprs: str
) -> DataFrame:
    """Return one aggregated row for each changed key that exists in ``values``."""
    return (
        filter_by_changed_keys(values, changes)
        .groupBy(*VALUE_KEY)
        .agg(*map(F.expr, agg_exprs))
    )


def _rank_by_change_id(changes: DataFrame, neighbours: list[str]) -> DataFrame:
    return rank_within_key(
        changes.distinct(),
        HotKeys.find(changes, VALUE_KEY),
        "changeid",
        "changeid",
        neighbours,
    )
