"""Ingest batches of event and value changes into the tracker tables.

``feeds`` is a directory containing ``event_feed.parquet``, ``value_feed.parquet`` or both.
"""

from pyspark.sql import DataFrame, SparkSession

from caseloom.operators.edits import raise_event_stamps
from caseloom.operators.enrollments import (
    enrolled_in,
    get_enrollments_for_events,
    select_cases,
)
from caseloom.operators.feeds import (
    get_latest_event_versions,
    merge_events,
    get_changed_event_ids,
    compact_upserts_keeping_timestamp,
    compact_value_feed,
    rejected_changes,
)
from caseloom.plans.writes import patch_values, refresh_cases, write_initial_values
from caseloom.rules.individual_care import INDIVIDUAL_CARE_PACK
from caseloom.rules.pack import RulePack
from caseloom.runtime.keys import KeySet
from caseloom.runtime.parallel import run_concurrently
from caseloom.runtime.scratch import materialize
from caseloom.schema import (
    EVENT,
    EVENT_FEED,
    EVENTS,
    TRACKER_TABLES,
    VALUE_FEED,
    VALUE_KEY,
    VALUES,
    Table,
)
from caseloom.sources.store import Draft, Snapshot

# Value changes that were not applied because their op is null or unknown.
REJECTED_CHANGES = VALUE_FEED.twin("rejected_changes")


def ingest_values(
    spark: SparkSession, source: str, feeds: str, output: str
) -> Snapshot:
    """Apply a batch of upserts and deletes to the value table without updating event timestamps."""
    draft = Draft(spark, source, output, reads=[VALUES])
    _merge_value_feed(draft, read_feed(spark, feeds, VALUE_FEED))
    return draft.commit()


def ingest_corrections(
    spark: SparkSession, source: str, feeds: str, output: str
) -> Snapshot:
    """Apply a batch's upserts as corrections: existing rows get the new value but keep their author and timestamps."""
    draft = Draft(spark, source, output, reads=[VALUES])
    write_edited_values(
        draft, compact_upserts_keeping_timestamp(read_feed(spark, feeds, VALUE_FEED))
    )
    return draft.commit()


def ingest_events(
    spark: SparkSession, source: str, feeds: str, output: str
) -> Snapshot:
    """Apply a batch of inserts, updates and soft deletes to the event table."""
    draft = Draft(spark, source, output, reads=[EVENTS])
    _merge_event_feed(draft, read_feed(spark, feeds, EVENT_FEED))
    return draft.commit()


def stamp_events(spark: SparkSession, source: str, feeds: str, output: str) -> Snapshot:
    """Advance event timestamps to those of a batch's upserts so the next scheduled run detects the changes."""
    draft = Draft(spark, source, output, reads=[EVENTS])
    upserts = read_feed(spark, feeds, VALUE_FEED).filter("op = 'upsert'")
    if draft.holds(EVENTS):
        affected_events = draft.base.read(EVENTS, KeySet.of(upserts.select(EVENT)))
        draft.upsert(
            EVENTS, raise_event_stamps(affected_events, upserts).filter("advanced")
        )
    else:
        draft.take_over(
            EVENTS, raise_event_stamps(draft.base.read(EVENTS), upserts), edited=upserts
        )
    return draft.commit()


def ingest_feeds(spark: SparkSession, source: str, feeds: str, output: str) -> Snapshot:
    """Apply both feeds in a single commit without running any rules."""
    draft = Draft(spark, source, output, reads=[EVENTS, VALUES])
    _merge_feeds(draft, feeds)
    return draft.commit()


def ingest_with_refresh(
    spark: SparkSession,
    source: str,
    feeds: str,
    output: str,
    pack: RulePack = INDIVIDUAL_CARE_PACK,
) -> Snapshot:
    """Apply both feeds and refresh every affected case in a single commit.

    Cases are selected from the feed records rather than by timestamp, which covers late-arriving changes and changes
    that do not update a timestamp. When an event moves to another case, its previous case is refreshed too.
    """
    draft = Draft(spark, source, output, reads=TRACKER_TABLES)
    draft.keep_filed()
    original_tracker = draft.preview().tracker
    pack.check(original_tracker)
    changed_event_ids = _merge_feeds(draft, feeds)
    merged_tracker = draft.preview().tracker.prepared()
    affected_enrollments = get_enrollments_for_events(
        KeySet.of(changed_event_ids), original_tracker, merged_tracker
    )
    refresh_cases(
        draft,
        select_cases(
            merged_tracker,
            enrolled_in(merged_tracker, affected_enrollments, pack.program),
            pack.codes,
        ),
        pack,
    )
    return draft.commit()


def read_feed(spark: SparkSession, feeds: str, table: Table) -> DataFrame:
    snapshot = Snapshot.open(spark, feeds)
    snapshot.verify(table)
    return snapshot.read(table)


def write_edited_values(draft: Draft, edits: DataFrame) -> None:
    """Apply ``edits`` to the value table, writing the full table the first time and only the edited keys afterwards."""
    snapshot = draft.preview()
    edits = materialize(edits)
    if draft.holds(VALUES):
        patch_values(
            draft,
            VALUES,
            snapshot.read(VALUES, KeySet.of_stored(edits.select(*VALUE_KEY))),
            edits,
        )
    else:
        write_initial_values(draft, edits)


def _merge_feeds(draft: Draft, feeds: str) -> DataFrame:
    """Merge the event and value feeds into their tables and return the IDs of the affected events."""
    event_feed, value_feed = (
        read_feed(draft.spark, feeds, table) for table in (EVENT_FEED, VALUE_FEED)
    )
    run_concurrently(
        draft.spark,
        lambda: _merge_value_feed(draft, value_feed),
        lambda: _merge_event_feed(draft, event_feed),
    )
    return get_changed_event_ids(event_feed, value_feed)


def _merge_value_feed(draft: Draft, feed: DataFrame) -> None:
    run_concurrently(
        draft.spark,
        lambda: write_edited_values(draft, compact_value_feed(feed)),
        lambda: draft.upsert(REJECTED_CHANGES, rejected_changes(feed)),
    )


def _merge_event_feed(draft: Draft, feed: DataFrame) -> None:
    if draft.holds(EVENTS):
        draft.upsert(EVENTS, get_latest_event_versions(feed))
    else:
        draft.take_over(
            EVENTS, merge_events(draft.base.read(EVENTS), feed), edited=feed
        )
