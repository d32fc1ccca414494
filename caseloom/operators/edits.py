"""Apply edits to the value and event tables.

An *edit* has a value key, an ``op`` and the columns ``value``, ``storedby``, ``created`` and
``lastupdated``. An edits DataFrame has at most one row per key. The supported ops are:

- ``upsert``: update an existing row's value and ``lastupdated``, or insert the row with ``flag`` set to false;
- ``amend``: like ``upsert``, but preserve an existing row's ``lastupdated``;
- ``replace``: insert the row, overwriting any existing one;
- ``delete``: remove the row if it exists.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseloom.functions.literals import is_in
from caseloom.runtime.bitmap import Bitmap
from caseloom.runtime.broadcast import filter_by_keys, can_broadcast, hint_shuffle_join
from caseloom.runtime.skew import HotKeys, repartition_for_sort
from caseloom.schema import ELEMENT, EVENT, VALUE_KEY, VALUES

_MAX_LISTED_ELEMENTS = 1_000


def apply_edits(
    values: DataFrame, edits: DataFrame, may_repeat: bool = True, edit_count: int = 0
) -> DataFrame:
    """Merge ``edits`` into the value table and return one row per key.

    A single shuffle by event both matches edits to existing rows and deduplicates. Co-locating an event's rows
    improves compression and avoids another shuffle when joining to events. If ``may_repeat`` is set, ``values`` is
    first sampled for hot keys, which are deduplicated map-side. The shuffle partition count is derived from that
    sample and ``edit_count``, if provided.
    """
    non_key_columns = [name for name in VALUES.columns if name not in VALUE_KEY]
    existing = values.selectExpr(*VALUES.columns, "false AS is_edit")
    incoming = edits.selectExpr(
        *VALUE_KEY,
        "true AS is_edit",
        "struct(op, value, storedby, created, lastupdated) AS new",
    )
    # Sort each key's edit directly after the last duplicate of its existing row.
    window = f"OVER (PARTITION BY {EVENT} ORDER BY {ELEMENT}, new DESC NULLS FIRST, {', '.join(non_key_columns)})"
    window_exprs = [
        f"IF(lag({ELEMENT}) {window} <=> {ELEMENT}, lag(is_edit) {window}, NULL) AS previous_is_edit",
        f"IF(lead({ELEMENT}) {window} <=> {ELEMENT}, lead(is_edit) {window}, NULL) AS next_is_edit",
        *(f"lag({name}) {window} AS old_{name}" for name in non_key_columns),
    ]
    is_insert = "previous_is_edit IS NULL OR new.op = 'replace'"
    merge_exprs = {
        "value": "new.value",
        "flag": f"IF({is_insert}, false, old_flag)",
        "storedby": f"IF({is_insert}, new.storedby, old_storedby)",
        "created": f"IF({is_insert}, new.created, old_created)",
        "lastupdated": f"IF({is_insert} OR new.op = 'upsert', new.lastupdated, old_lastupdated)",
    }
    hot_keys = HotKeys.find(existing, [EVENT]) if may_repeat else HotKeys((EVENT,))
    combined = hot_keys.without_copies(existing).unionByName(
        incoming, allowMissingColumns=True
    )
    return (
        repartition_for_sort(combined, EVENT, hot_keys.estimated_rows + edit_count)
        .selectExpr("*", *window_exprs)
        .filter(
            "IF(is_edit, NOT previous_is_edit <=> true AND NOT new.op <=> 'delete', next_is_edit IS NULL)"
        )
        .selectExpr(
            *VALUE_KEY,
            *(
                f"IF(is_edit, {sql}, {name}) AS {name}"
                for name, sql in merge_exprs.items()
            ),
        )
    )


def rewrite_values(
    values: DataFrame, edits: DataFrame, edit_count: int = 0
) -> DataFrame:
    """Return the same rows as ``apply_edits``, optimized for materialized inputs and a result written directly.

    For a large table, rows are shuffled only if they belong to a heavily edited element, or to an event with another
    edit or a duplicate row. All other rows pass straight from the scan to the writer.
    """
    merge_edits = partial(apply_edits, edits=edits, edit_count=edit_count)
    if can_broadcast(values.sparkSession, values.count()):
        return merge_edits(values)
    must_shuffle = f"({is_in(ELEMENT, _find_heavily_edited_elements(values, edits))} OR {EVENT} IS NULL OR {ELEMENT} IS NULL)"
    remaining = values.filter(f"NOT {must_shuffle}")
    affected_events = Bitmap.of(
        edits.filter(f"NOT {must_shuffle}")
        .select(EVENT)
        .union(_find_events_with_duplicates(remaining))
    )
    if not affected_events:
        return merge_edits(values)
    merged = merge_edits(
        values.filter(must_shuffle).union(affected_events.keep(remaining))
    )
    return affected_events.drop(remaining).select(*VALUES.columns).unionByName(merged)


def _find_heavily_edited_elements(values: DataFrame, edits: DataFrame) -> list[int]:
    """Return the most edited elements that have at least half as many edits as existing rows.

    This only affects which rows are shuffled, never the merge result.
    """
    tagged = (
        values.selectExpr(ELEMENT, "false AS is_edit")
        .union(edits.selectExpr(ELEMENT, "true"))
        .dropna()
    )
    counts = tagged.groupBy(ELEMENT).agg(
        F.expr("count_if(is_edit) AS edits"), F.expr("count_if(NOT is_edit) AS stored")
    )
    return [
        row[0]
        for row in counts.filter("2 * edits >= stored")
        .orderBy(F.desc("edits"))
        .take(_MAX_LISTED_ELEMENTS)
    ]


def _find_events_with_duplicates(values: DataFrame) -> DataFrame:
    """Return the events with more rows than distinct elements.

    Up to 64 consecutive element ids are packed into one bitmask to reduce shuffle size.
    """
    has_duplicates = F.expr(
        f"count(*) > bit_count(bit_or(shiftleft(1L, int({ELEMENT} & 63)))) AS repeats"
    )
    return (
        values.groupBy(EVENT, F.expr(f"shiftright({ELEMENT}, 6)"))
        .agg(has_duplicates)
        .filter("repeats")
        .select(EVENT)
    )


def to_delete_edits(keys: DataFrame) -> DataFrame:
    """Build a delete edit for each value key in ``keys``."""
    null_exprs = (
        f"CAST(NULL AS {dtype}) AS {name}"
        for name, dtype in VALUES.columns.items()
        if name not in VALUE_KEY
    )
    return keys.selectExpr(*VALUE_KEY, "'delete' AS op", *null_exprs)


def delete_values(values: DataFrame, keys: DataFrame) -> DataFrame:
    """Remove ``keys`` from the value table and return one row per remaining key."""
    return apply_edits(values, to_delete_edits(keys))


def get_edited_rows(values: DataFrame, edits: DataFrame) -> DataFrame:
    """Return the rows of ``values`` whose key appears in ``edits``, which should be materialized."""
    return filter_by_keys(values, edits.select(*VALUE_KEY), "left_semi", kind=ELEMENT)


def with_edit_effects(values: DataFrame, edits: DataFrame) -> DataFrame:
    """Annotate each edit with the effect it would have on ``values``.

    ``effect`` is ``insert``, ``update``, ``remove`` or ``none``. ``alters`` is true if the edit inserts a row,
    deletes one or changes its value; timestamps and authors are ignored.
    """
    existing = values.groupBy(*VALUES.key).agg(
        F.expr("struct(max(value) AS value) AS stored")
    )
    return edits.join(existing, VALUE_KEY, "left").selectExpr(
        *edits.columns,
        """CASE WHEN op = 'delete' THEN IF(stored IS NULL, 'none', 'remove')
                ELSE IF(stored IS NULL, 'insert', 'update') END AS effect""",
        "effect IN ('insert', 'remove') OR (effect = 'update' AND NOT value <=> stored.value) AS alters",
    )


def get_latest_upsert_timestamps(changes: DataFrame) -> DataFrame:
    """Return the latest upsert timestamp for each event as ``due``."""
    return (
        changes.filter("op = 'upsert'")
        .groupBy(EVENT)
        .agg(F.expr("max(lastupdated) AS due"))
    )


def raise_event_stamps(
    events: DataFrame, changes: DataFrame, change_count: int = 0
) -> DataFrame:
    """Advance each event's ``lastupdated`` to its latest upsert timestamp so that change detection picks it up.

    Timestamps never decrease, and deletes do not affect them. Adds ``old_lastupdated`` and ``advanced``. A large
    ``change_count``, if provided, prevents the upsert timestamps from being broadcast.
    """
    new_timestamp = "greatest(lastupdated, due)"
    upsert_timestamps = get_latest_upsert_timestamps(changes)
    if not can_broadcast(events.sparkSession, change_count):
        upsert_timestamps = hint_shuffle_join(upsert_timestamps)
    return events.join(upsert_timestamps, EVENT, "left").selectExpr(
        *(
            f"{new_timestamp} AS lastupdated" if name == "lastupdated" else name
            for name in events.columns
        ),
        "lastupdated AS old_lastupdated",
        f"NOT {new_timestamp} <=> lastupdated AS advanced",
    )
