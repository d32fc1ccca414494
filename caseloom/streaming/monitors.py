"""Streaming jobs that maintain monitoring tables for cases and change feeds.

Each job appends incoming changes to a journal. A micro-batch reads only the journal rows for its own keys.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from caseloom.care import INDIVIDUAL_CARE, CareProgram
from caseloom.functions.clinical import followups
from caseloom.functions.times import to_ordinal_minutes, minute_start
from caseloom.operators.facts import CaseFacts
from caseloom.operators.feeds import KNOWN_OP, get_latest_event_versions
from caseloom.runtime.keys import KeySet
from caseloom.runtime.scratch import materialize
from caseloom.runtime.skew import HotKeys
from caseloom.schema import (
    ELEMENT,
    ENROLLMENT,
    EVENT,
    EVENT_FEED,
    EVENTS,
    STAGES,
    Table,
)
from caseloom.sources.store import Draft
from caseloom.sources.tracker import Tracker
from caseloom.streaming.journal import both_feeds, define_journal_table
from caseloom.streaming.runner import StreamSetup

EVENT_JOURNAL = define_journal_table(EVENT_FEED, "event_journal")
CURRENT_EVENTS = EVENTS.twin("current_events")
CASE_COUNTERS = Table(
    "case_counters",
    {
        ENROLLMENT: "bigint",
        "consultations": "bigint",
        "followups": "bigint",
        "last_consultation": "timestamp_ntz",
        "closed": "boolean",
    },
    (ENROLLMENT,),
    optional=True,
    filed_by=(ENROLLMENT,),
)
MINUTE_LOADS = Table(
    "minute_loads",
    {
        "minute_start": "timestamp_ntz",
        "changes": "bigint",
        "enrollments": "bigint",
        "behind_cursor": "bigint",
    },
    ("minute_start",),
    optional=True,
)
MINUTE_JOURNAL = Table(
    "minute_journal",
    {
        "minute_start": "timestamp_ntz",
        "changeid": "bigint",
        ENROLLMENT: "bigint",
        "lastupdated": "timestamp_ntz",
    },
    optional=True,
    filed_by=("minute_start",),
)
SILENT_EDITS = Table(
    "silent_edits",
    {
        "changeid": "bigint",
        "received": "timestamp_ntz",
        "op": "string",
        EVENT: "bigint",
        ELEMENT: "bigint",
    },
    (EVENT, "changeid"),
    optional=True,
    filed_by=(EVENT,),
)
ARRIVAL_JOURNAL = Table(
    "arrival_journal",
    {"feed": "string", **SILENT_EDITS.columns},
    optional=True,
    filed_by=(EVENT,),
)


def follow_case_counters(
    setup: StreamSetup, care: CareProgram = INDIVIDUAL_CARE
) -> StreamingQuery:
    """Maintain the consultation count and status of each enrollment in the event feed.

    An update can remove a consultation, so each batch recomputes the counters of the affected cases from the
    latest versions of their events.
    """
    setup.current().verify(STAGES, EVENTS)

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        if not draft.base.parts(CURRENT_EVENTS):
            draft.hold(EVENTS)
            draft.link(CURRENT_EVENTS, EVENTS)
        new_changes_df = draft.append(EVENT_JOURNAL, batch_df)
        changed_event_ids = KeySet.of(new_changes_df.select(EVENT))
        previous_snapshot = draft.preview()
        draft.upsert(
            CURRENT_EVENTS,
            get_latest_event_versions(
                previous_snapshot.read(EVENT_JOURNAL, changed_event_ids)
            ),
        )
        # An update can move an event to another enrollment, so its previous enrollment must be recomputed too.
        previous_counters_df = previous_snapshot.read(
            CASE_COUNTERS,
            KeySet.of(
                previous_snapshot.read(CURRENT_EVENTS, changed_event_ids).select(
                    ENROLLMENT
                )
            ),
        )
        affected_case_ids = KeySet.of(
            new_changes_df.select(ENROLLMENT).union(
                previous_counters_df.select(ENROLLMENT)
            )
        )
        base_tracker = draft.base.tracker
        current_tracker = base_tracker.with_rows(
            draft.preview().read(CURRENT_EVENTS, affected_case_ids), base_tracker.values
        )
        draft.upsert(
            CASE_COUNTERS,
            _compute_case_counters(current_tracker, affected_case_ids.rows, care),
        )

    return setup.start("case_counters", setup.arrivals(EVENT_FEED), process_batch)


def follow_minute_loads(setup: StreamSetup) -> StreamingQuery:
    """Count distinct event changes, enrollments and late changes per minute of arrival.

    A change is ``behind_cursor`` if the cursor of a run at the start of that minute would already be past its timestamp.
    """

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        new_changes_df = draft.append(
            MINUTE_JOURNAL,
            batch_df.selectExpr("*", f"{minute_start('received')} AS minute_start"),
        )
        changes_df = draft.preview().read(
            MINUTE_JOURNAL, KeySet.of(new_changes_df.select("minute_start"))
        )
        counts_df = changes_df.groupBy("minute_start").agg(
            F.expr("count(DISTINCT changeid) AS changes"),
            F.expr(f"count(DISTINCT {ENROLLMENT}) AS enrollments"),
            F.expr(
                "count(DISTINCT IF(lastupdated > minute_start, NULL, changeid)) AS behind_cursor"
            ),
        )
        draft.upsert(MINUTE_LOADS, counts_df)

    return setup.start("minute_loads", setup.arrivals(EVENT_FEED), process_batch)


def follow_silent_edits(setup: StreamSetup) -> StreamingQuery:
    """Track value changes that have no matching event change within one minute before or after their arrival.

    A change is reported immediately and retracted if a matching event change arrives later.
    """
    is_event_change = f"feed = '{EVENT_FEED.name}'"

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        new_changes_df = draft.append(ARRIVAL_JOURNAL, batch_df)
        recheck_df = draft.base.read(
            SILENT_EDITS,
            KeySet.of(new_changes_df.filter(is_event_change).select(EVENT)),
        )
        candidates_df = materialize(
            new_changes_df.filter(KNOWN_OP)
            .select(*SILENT_EDITS.columns)
            .unionByName(recheck_df)
        )
        event_changes_df = (
            draft.preview()
            .read(ARRIVAL_JOURNAL, KeySet.of(candidates_df.select(EVENT)))
            .filter(is_event_change)
        )
        draft.upsert(
            SILENT_EDITS,
            _find_unmatched_value_changes(candidates_df, event_changes_df),
            dropping=recheck_df,
        )

    return setup.start("silent_edits", both_feeds(setup), process_batch)


def _compute_case_counters(
    tracker: Tracker, enrollments_df: DataFrame, care: CareProgram
) -> DataFrame:
    facts = CaseFacts(tracker)
    counters_df = facts.select(
        consultations=facts.count(care.consultation),
        followups=followups("consultations"),
        last_consultation=facts.over_events([care.consultation], "max(executiondate)"),
        closed=facts.has(care.closure),
    )
    return enrollments_df.join(counters_df, ENROLLMENT, "left").fillna(
        {"consultations": 0, "followups": 0, "closed": False}
    )


def _find_unmatched_value_changes(
    value_changes_df: DataFrame, event_changes_df: DataFrame
) -> DataFrame:
    """Return the distinct value changes that have no matching event change within one minute.

    An event change covers its entire minute bucket, the end of the previous bucket and the start of the next.
    Aggregating these bounds to one row per event and minute avoids a many-to-many join between changes.
    """
    coverage_df = (
        event_changes_df.selectExpr(
            EVENT, "received", "explode(array(-1, 0, 1)) AS shift"
        )
        .groupBy(EVENT, F.expr(f"{to_ordinal_minutes('received')} + shift AS minute"))
        .agg(
            F.expr(
                "max(IF(shift >= 0, received + INTERVAL 1 MINUTE, NULL)) AS covered_until"
            ),
            F.expr(
                "min(IF(shift <= 0, received - INTERVAL 1 MINUTE, NULL)) AS covered_from"
            ),
        )
    )
    bucketed_df = value_changes_df.selectExpr(
        "*", f"{to_ordinal_minutes('received')} AS minute"
    )
    return (
        HotKeys.find(bucketed_df, [EVENT, "minute"])
        .join(bucketed_df, coverage_df, "left", spread_by="changeid")
        .filter(
            "NOT coalesce(received <= covered_until OR received >= covered_from, false)"
        )
        .select(*value_changes_df.columns)
        .distinct()
    )
