"""Apply the change feeds to the tracker tables.

A late-arriving change may belong between two that were already applied. These jobs therefore keep a snapshot of
the tables from before the first batch, and a journal of all changes. Each batch recomputes only its own keys
from the snapshot and the journal, scanning only the range partitions that contain those keys.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from caseloom.operators.enrollments import get_enrollments_for_events
from caseloom.operators.feeds import (
    KNOWN_OP,
    get_changed_keys,
    get_latest_event_versions,
    get_changed_event_ids,
    compact_value_feed,
    rejected_changes,
)
from caseloom.plans.ingest import REJECTED_CHANGES
from caseloom.plans.writes import patch_values
from caseloom.rules.individual_care import INDIVIDUAL_CARE_PACK
from caseloom.rules.pack import RulePack
from caseloom.runtime.keys import KeySet
from caseloom.runtime.parallel import run_concurrently
from caseloom.runtime.scratch import materialize
from caseloom.schema import EVENT, EVENTS, TRACKER_TABLES, VALUE_FEED, VALUES, Table
from caseloom.sources.store import Draft
from caseloom.sources.tracker import Tracker
from caseloom.streaming.journal import (
    BOTH_FEEDS,
    both_feeds,
    define_journal_table,
    split_feeds,
)
from caseloom.streaming.runner import StreamSetup
from caseloom.streaming.standing import (
    ENTERED_EVENTS,
    ENTERED_VALUES,
    run_initial_refresh,
    run_incremental_refresh,
    build_draft_tracker,
)

INITIAL_VALUES = VALUES.twin("initial_values")
INITIAL_EVENTS = EVENTS.twin("initial_events")
VALUE_JOURNAL = define_journal_table(VALUE_FEED, "value_journal")
FEED_JOURNAL = define_journal_table(BOTH_FEEDS, "feed_journal")


def follow_values(setup: StreamSetup) -> StreamingQuery:
    """Maintain the value table as if all upserts and deletes so far had been applied in ``changeid`` order."""
    setup.current().verify(VALUES)

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        if not draft.base.parts(VALUE_JOURNAL):
            draft.hold(VALUES)
            draft.link(INITIAL_VALUES, VALUES)
        _merge_values(
            draft, VALUES, draft.append(VALUE_JOURNAL, batch_df), VALUE_JOURNAL
        )

    return setup.start("merge_values", setup.arrivals(VALUE_FEED), process_batch)


def follow_feeds(
    setup: StreamSetup, pack: RulePack = INDIVIDUAL_CARE_PACK
) -> StreamingQuery:
    """Merge both feeds into the tracker tables and refresh the affected cases.

    After each micro-batch, the tables match the result of one batch job over all changes so far, including
    timestamps. A value that arrives before its event is included as soon as the event arrives.
    """
    snapshot = setup.current()
    snapshot.verify(*TRACKER_TABLES)
    pack.check(snapshot.tracker)

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        is_first_batch = not draft.base.parts(FEED_JOURNAL)
        if is_first_batch:
            draft.hold(EVENTS, VALUES)
            for events_table, values_table in (
                (INITIAL_EVENTS, INITIAL_VALUES),
                (ENTERED_EVENTS, ENTERED_VALUES),
            ):
                draft.link(events_table, EVENTS)
                draft.link(values_table, VALUES)
        event_changes_df, value_changes_df = split_feeds(
            draft.append(FEED_JOURNAL, batch_df)
        )
        changed_event_ids = KeySet.of(
            get_changed_event_ids(event_changes_df, value_changes_df)
        )
        initial_tracker = build_draft_tracker(draft, INITIAL_EVENTS, INITIAL_VALUES)
        event_versions_df, _ = split_feeds(
            draft.preview().read(FEED_JOURNAL, changed_event_ids)
        )
        run_concurrently(
            draft.spark,
            lambda: _merge_values(
                draft, ENTERED_VALUES, value_changes_df, FEED_JOURNAL
            ),
            lambda: draft.upsert(
                ENTERED_EVENTS, get_latest_event_versions(event_versions_df)
            ),
        )

        entered_tracker = build_draft_tracker(draft, ENTERED_EVENTS, ENTERED_VALUES)
        affected_cases_df = materialize(
            get_enrollments_for_events(
                changed_event_ids, initial_tracker, entered_tracker
            )
        )
        if is_first_batch:
            run_initial_refresh(draft, affected_cases_df, pack)
            return
        intermediate_case_ids = KeySet.of(
            get_enrollments_for_events(changed_event_ids, draft.base.tracker).subtract(
                affected_cases_df
            )
        )
        if intermediate_case_ids.size:
            affected_cases_df = materialize(
                affected_cases_df.union(
                    _find_previously_affected_cases(
                        draft, intermediate_case_ids, initial_tracker, entered_tracker
                    )
                )
            )
        stale_cases_df = affected_cases_df.union(intermediate_case_ids.rows)
        run_incremental_refresh(
            draft,
            affected_cases_df,
            stale_cases_df,
            changed_event_ids.rows,
            value_changes_df.filter(KNOWN_OP),
            pack,
        )

    return setup.start("ingest_refresh", both_feeds(setup), process_batch)


def _merge_values(
    draft: Draft, table: Table, new_changes_df: DataFrame, journal: Table
) -> None:
    def apply_changes() -> None:
        snapshot = draft.preview()
        keys = get_changed_keys(new_changes_df)
        compacted_df = materialize(compact_value_feed(snapshot.read(journal, keys)))
        patch_values(draft, table, snapshot.read(INITIAL_VALUES, keys), compacted_df)

    run_concurrently(
        draft.spark,
        apply_changes,
        lambda: draft.upsert(REJECTED_CHANGES, rejected_changes(new_changes_df)),
    )


def _find_previously_affected_cases(
    draft: Draft, case_ids: KeySet, initial_tracker: Tracker, entered_tracker: Tracker
) -> DataFrame:
    """Return the ``case_ids`` whose initial or current events are referenced by any change so far.

    An enrollment that such an event belonged to only temporarily does not count as affected.
    """
    event_ids = KeySet.of(
        initial_tracker.events_of(case_ids)
        .union(entered_tracker.events_of(case_ids))
        .select(EVENT)
    )
    changed_event_ids = KeySet.of(
        get_changed_event_ids(
            *split_feeds(draft.preview().read(FEED_JOURNAL, event_ids))
        )
    )
    return case_ids.narrow(
        get_enrollments_for_events(changed_event_ids, initial_tracker, entered_tracker)
    )
