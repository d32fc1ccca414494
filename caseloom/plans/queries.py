"""Queries that run each batch job on a directory of tracker tables, write to a new output and return the result."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from caseloom import care as mh
from caseloom.care import INDIVIDUAL_CARE as CARE
from caseloom.operators import feeds
from caseloom.operators.enrollments import (
    changed_enrollments,
    read_watermark,
    select_cases,
)
from caseloom.operators.events import stage_events
from caseloom.operators.facts import Field
from caseloom.operators.values import get_element_values, stage_values
from caseloom.plans import ingest, maintenance
from caseloom.plans.backfill import SCORE_CORRECTIONS, backfill_scores
from caseloom.plans.catch_up import catch_up
from caseloom.plans.fetch import fetch_case_records, store_tracker
from caseloom.plans.impact import compare_packs
from caseloom.plans.refresh import (
    preview_pack,
    run_incremental,
    run_pack,
    stage_incremental,
    trace_pack,
)
from caseloom.plans.writes import PROCESSED_ENROLLMENTS, RULE_CHANGES
from caseloom.reports.outcomes import compare_corrected_outcomes
from caseloom.rules.case import CHANGE_COLUMNS
from caseloom.rules.individual_care import INDIVIDUAL_CARE_PACK
from caseloom.rules.pack import RulePack
from caseloom.rules.queries import RUN_TIME
from caseloom.runtime.parallel import run_concurrently
from caseloom.runtime.scratch import new_scratch_path
from caseloom.schema import (
    ENROLLMENT,
    EVENT,
    EVENT_FEED,
    EVENTS,
    RUN_LOG,
    VALUE_FEED,
    VALUES,
)
from caseloom.sources.parquet import write_table
from caseloom.sources.store import Snapshot, open_tracker


def derive_all(spark: SparkSession, folder: str) -> DataFrame:
    """Run all individual care rules on demand and return the full value table."""
    return run_pack(spark, folder, new_scratch_path(spark)).read(VALUES)


def rule_pack_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run the rules and write every upsert and delete they would make, along with its effect."""
    changes = preview_pack(open_tracker(spark, folder)).select(
        *CHANGE_COLUMNS, "effect"
    )
    return write_table(changes, new_scratch_path(spark))


def value_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Write the lineage of every upsert the rules would make, with one row per upsert and source value."""
    return write_table(trace_pack(open_tracker(spark, folder)), new_scratch_path(spark))


def rule_change_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Return the derived values that differ when the score change uses the outcome score instead of the rating."""
    new_pack = INDIVIDUAL_CARE_PACK
    rating = Field(CARE.consultation, mh.IMPROVEMENT)
    (score_rule,) = new_pack.rules_for(mh.SCORE_CHANGE)
    old_rules = tuple(
        replace(rule, first=rating, last=rating) if rule is score_rule else rule
        for rule in new_pack.rules
    )
    differences = compare_packs(
        open_tracker(spark, folder), replace(new_pack, rules=old_rules), new_pack
    )
    return write_table(differences, new_scratch_path(spark))


def custom_rule_pack(spark: SparkSession, folder: str) -> DataFrame:
    """Run the JSON-defined group care pack on all cases in its program and return the changes."""
    snapshot = run_pack(
        spark,
        folder,
        new_scratch_path(spark),
        since=None,
        pack=RulePack.bundled("group_care"),
    )
    return snapshot.read(RULE_CHANGES).select(
        ENROLLMENT, EVENT, "code", "op", "value", "lastupdated"
    )


def incremental_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the scheduled job once and return the values of the processed cases."""
    return _get_processed_values(
        run_incremental(spark, folder, new_scratch_path(spark), RUN_TIME)
    )


def incremental_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate a scheduled run that fails before committing, retry it and return the consultation numbers.

    Their timestamps advance on every run, so they would reveal changes that were applied twice.
    """
    output = new_scratch_path(spark)
    stage_incremental(spark, folder, output, RUN_TIME)
    snapshot_before_retry = Snapshot.current(spark, folder, output)
    snapshot = run_incremental(spark, folder, output, RUN_TIME)
    logged_runs = (
        snapshot.read(RUN_LOG).count() - snapshot_before_retry.read(RUN_LOG).count()
    )
    tracker = snapshot.tracker
    consultations = _filter_processed_events(
        snapshot, stage_events(tracker, CARE.consultation)
    )
    return (
        get_element_values(tracker, mh.CONSULTATION_NUMBER)
        .join(consultations, EVENT)
        .selectExpr(
            ENROLLMENT,
            EVENT,
            "value",
            "lastupdated",
            "event_lastupdated",
            f"{logged_runs}L AS logged_runs",
        )
    )


def poll_until_stable(spark: SparkSession, folder: str) -> DataFrame:
    """Repeat the scheduled job with run times one minute apart until no value changes, and return one row per run."""
    return catch_up(spark, folder, new_scratch_path(spark), RUN_TIME)


def backfill_once(spark: SparkSession, folder: str) -> DataFrame:
    """Run the one-off backfill of children's scores and return all outcome scores."""
    snapshot = backfill_scores(spark, folder, new_scratch_path(spark), RUN_TIME)
    scores = get_element_values(snapshot.tracker, mh.SCORE)
    return scores if snapshot.is_written(VALUES) else scores.distinct()


def backfill_then_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill children's scores, refresh their cases and compare exit outcomes with and without the correction."""
    snapshot = backfill_scores(
        spark, folder, new_scratch_path(spark), RUN_TIME, refresh=True
    )
    return compare_corrected_outcomes(
        open_tracker(spark, folder), snapshot.tracker, snapshot.read(SCORE_CORRECTIONS)
    )


def full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh all closures and return their diagnosis, visit counts and length of care."""
    snapshot = maintenance.refresh_all_closures(
        spark, folder, new_scratch_path(spark), RUN_TIME
    )
    codes = [rule.target.code for rule in maintenance.build_closure_rules(RUN_TIME)]
    columns = ["value", "flag", "storedby", "created", "lastupdated"]
    closure_values = stage_values(
        snapshot.tracker, [CARE.closure], codes, include_deleted=True, columns=columns
    )
    return closure_values.select(EVENT, "code", *columns)


def retract_stranded_values(spark: SparkSession, folder: str) -> DataFrame:
    """Remove and return the orphaned derived values of deleted consultations and of deleted or extra closures."""
    return maintenance.retract_orphaned_values(
        spark, folder, new_scratch_path(spark)
    ).read(maintenance.RETRACTED_VALUES)


def merge_values(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the value feed and return the full value table."""
    return ingest.ingest_values(spark, folder, folder, new_scratch_path(spark)).read(
        VALUES
    )


def upsert_value_only(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the feed's upserts, preserving existing authors and timestamps, and return the upserted rows."""
    snapshot = ingest.ingest_corrections(spark, folder, folder, new_scratch_path(spark))
    return feeds.filter_by_changed_keys(
        snapshot.read(VALUES), snapshot.read(VALUE_FEED).filter("op = 'upsert'")
    )


def merge_events(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the event feed and return the full event table, labeling each row as inserted, updated or kept."""
    snapshot = ingest.ingest_events(spark, folder, folder, new_scratch_path(spark))
    existing_events = open_tracker(spark, folder).events.selectExpr(
        EVENT, "true AS was_stored"
    )
    origins = (
        snapshot.read(EVENT_FEED)
        .select(EVENT)
        .distinct()
        .join(existing_events, EVENT, "left")
    )
    origins = origins.selectExpr(
        EVENT, "IF(was_stored, 'updated', 'inserted') AS origin"
    )
    return snapshot.read(EVENTS).join(origins, EVENT, "left").fillna({"origin": "kept"})


def touch_events(spark: SparkSession, folder: str) -> DataFrame:
    """Advance event timestamps to those of the feed's upserts and return every event's old and new timestamp."""
    snapshot = ingest.stamp_events(spark, folder, folder, new_scratch_path(spark))
    old_timestamps = open_tracker(spark, folder).events.selectExpr(
        EVENT, "lastupdated AS old_lastupdated"
    )
    events = snapshot.read(EVENTS).join(old_timestamps, EVENT, "left")
    return events.selectExpr(
        EVENT,
        "old_lastupdated",
        "lastupdated",
        "NOT lastupdated <=> old_lastupdated AS advanced",
    )


def ingest_and_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the feeds, refresh the affected cases and return their values."""
    return _get_processed_values(
        ingest.ingest_with_refresh(spark, folder, folder, new_scratch_path(spark))
    )


def fetch_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Store the tracker, apply the feeds, then fetch the event feed's latest case (``one``) and all ``due`` cases."""
    output = new_scratch_path(spark)
    store_tracker(spark, folder, output)
    snapshot = ingest.ingest_feeds(spark, folder, folder, output)
    latest_enrollment = snapshot.read(EVENT_FEED).selectExpr(
        f"max_by({ENROLLMENT}, changeid) AS {ENROLLMENT}"
    )
    due_enrollments = changed_enrollments(
        snapshot.tracker, CARE.program, read_watermark(snapshot.read(RUN_LOG))
    )

    def fetch_records(request: str, enrollments: DataFrame) -> DataFrame:
        return fetch_case_records(spark, output, enrollments).selectExpr(
            f"'{request}' AS request", "*"
        )

    return DataFrame.union(
        *run_concurrently(
            spark,
            partial(fetch_records, "one", latest_enrollment),
            partial(fetch_records, "due", due_enrollments),
        )
    )


def _get_processed_values(snapshot: Snapshot) -> DataFrame:
    """Return the stored values of the enrollments processed by the latest run, with their event timestamps."""
    tracker = select_cases(
        snapshot.tracker, snapshot.read(PROCESSED_ENROLLMENTS)
    ).tracker
    events = tracker.events.selectExpr(
        ENROLLMENT, EVENT, "lastupdated AS event_lastupdated"
    )
    return tracker.values.join(events, EVENT).select(
        ENROLLMENT, *VALUES.columns, "event_lastupdated"
    )


def _filter_processed_events(snapshot: Snapshot, events: DataFrame) -> DataFrame:
    processed_events = snapshot.tracker.join_cases(
        events, snapshot.read(PROCESSED_ENROLLMENTS), "left_semi"
    )
    return processed_events.selectExpr(
        ENROLLMENT, EVENT, "lastupdated AS event_lastupdated"
    )
