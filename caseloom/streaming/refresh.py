"""Keep derived fields up to date without polling: each incoming event triggers the rules for its case."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from caseloom.operators.enrollments import get_enrollments_for_events
from caseloom.operators.feeds import get_latest_event_versions
from caseloom.rules.individual_care import INDIVIDUAL_CARE_PACK
from caseloom.rules.pack import RulePack
from caseloom.runtime.keys import KeySet
from caseloom.runtime.parallel import run_concurrently
from caseloom.runtime.scratch import materialize
from caseloom.schema import ENROLLMENT, EVENT, EVENTS, TRACKER_TABLES, VALUES
from caseloom.sources.parquet import create_empty_df
from caseloom.sources.store import Draft, SourceChangePolicy
from caseloom.streaming.runner import StreamSetup
from caseloom.streaming.source_values import record_copied_files, read_current_values
from caseloom.streaming.standing import (
    ENTERED_EVENTS,
    ENTERED_VALUES,
    run_initial_refresh,
    run_incremental_refresh,
)

_ARRIVAL_ORDER = "struct(_metadata.file_modification_time, lastupdated, hash(_metadata.file_path)) AS changeid"


def follow_events(
    setup: StreamSetup, pack: RulePack = INDIVIDUAL_CARE_PACK
) -> StreamingQuery:
    """Upsert each incoming event, regardless of its timestamp, and refresh its enrollment from the full history.

    The last version to arrive wins. If it moves the event to another enrollment, the previous one is refreshed too.
    An event's values are read from the source value table at processing time, so write them before the event.
    Each batch scans only that table's newest files and looks up the rest in the output; see ``source_values``.
    The job never writes to the directory it monitors, so its own writes cannot trigger another batch.
    """
    snapshot = setup.current()
    snapshot.verify(*TRACKER_TABLES)
    pack.check(snapshot.tracker)

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        if draft.base.parts(ENTERED_EVENTS):
            _process_incremental_batch(
                draft, materialize(get_latest_event_versions(batch_df)), pack
            )
        else:
            _process_first_batch(draft, batch_df, pack)

    return setup.start(
        "refresh",
        setup.arrivals(EVENTS).selectExpr("*", _ARRIVAL_ORDER),
        process_batch,
        SourceChangePolicy.FOLLOW,
    )


def _process_first_batch(draft: Draft, batch_df: DataFrame, pack: RulePack) -> None:
    """Merge the first batch into the stored events and run the initial refresh.

    Incoming versions take precedence. A single aggregation finds each event's latest version and previous enrollment.
    """
    latest_versions = materialize(
        draft.base.read(EVENTS)
        .unionByName(batch_df, allowMissingColumns=True)
        .groupBy(EVENT)
        .agg(
            F.expr(
                f"max_by(struct({', '.join(EVENTS.columns)}), struct(changeid, lastupdated)) AS event"
            ),
            F.expr(f"max(IF(changeid IS NULL, {ENROLLMENT}, NULL)) AS former_owner"),
            F.expr("any(changeid IS NOT NULL) AS arrived"),
        )
    )
    entered_events = latest_versions.select("event.*")
    run_concurrently(
        draft.spark,
        lambda: draft.replace(ENTERED_EVENTS, entered_events),
        lambda: record_copied_files(draft),
    )
    draft.link(ENTERED_VALUES, VALUES)
    affected_enrollments = latest_versions.filter("arrived").selectExpr(
        f"explode(array(event.{ENROLLMENT}, former_owner)) AS {ENROLLMENT}"
    )
    run_initial_refresh(draft, affected_enrollments.distinct(), pack)


def _process_incremental_batch(
    draft: Draft, incoming_events: DataFrame, pack: RulePack
) -> None:
    event_keys = KeySet.of_stored(incoming_events.select(EVENT))
    published_tracker = draft.base.tracker
    affected_enrollments = materialize(
        incoming_events.select(ENROLLMENT)
        .union(get_enrollments_for_events(event_keys, published_tracker))
        .distinct()
    )
    draft.upsert(ENTERED_EVENTS, incoming_events)
    affected_values = (
        _sync_source_values(draft, event_keys)
        if VALUES in draft.unread
        else create_empty_df(draft.spark, VALUES)
    )
    run_incremental_refresh(
        draft,
        affected_enrollments,
        affected_enrollments,
        event_keys.rows,
        affected_values,
        pack,
    )


def _sync_source_values(draft: Draft, event_keys: KeySet) -> DataFrame:
    """Sync the given events' values from the source and return both the previous and the current rows."""
    previous_values = materialize(draft.base.read(ENTERED_VALUES, event_keys))
    current_values = materialize(read_current_values(draft, event_keys))
    draft.upsert(ENTERED_VALUES, current_values, dropping=previous_values)
    return previous_values.union(current_values)
