"""Tests that streams match batch results despite out-of-order changes, multiple micro-batches and failures."""

import os
from collections.abc import Callable
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

from caseloom.plans.ingest import REJECTED_CHANGES, ingest_with_refresh
from caseloom.plans.refresh import run_pack
from caseloom.schema import EVENT_FEED, EVENTS, VALUE_FEED, VALUES, Table
from caseloom.sources.parquet import file_name
from caseloom.sources.store import Draft, Snapshot
from caseloom.specs import specification
from caseloom.streaming import ingest, monitors, refresh
from caseloom.streaming.runner import StreamSetup
from tests.compare import assert_matches_sql, assert_same_rows
from tests.messy import generate_messy_records
from tests.records import (
    CLOSURE,
    CONSULTATION,
    Records,
    at,
    make_example_case,
    write_rows,
)

Job = Callable[[StreamSetup], StreamingQuery]
NUM_DELIVERIES = 3


@pytest.fixture
def deliver(tmp_path):
    """Return a function that writes a third of each given table's unordered rows to the stream input directory.

    Later deliveries get older modification times.
    """
    records = generate_messy_records(seed=1)

    def write_delivery(delivery_index: int, *tables: Table) -> None:
        for table in tables:
            path = tmp_path / "feeds" / file_name(table) / f"{delivery_index}.parquet"
            write_rows(path, table, records[table][delivery_index::NUM_DELIVERIES])
            os.utime(path, (0, datetime(2024 - delivery_index, 1, 1).timestamp()))

    return write_delivery


@pytest.fixture
def setup(spark, messy_export, tmp_path, output) -> StreamSetup:
    return StreamSetup(spark, messy_export, str(tmp_path / "feeds"), output)


@pytest.fixture
def follow(setup, deliver, monkeypatch):
    """Return a function that restarts a streaming job for each delivery.

    The second micro-batch fails twice: first just before its commit, then just after it.
    """
    original_commit = Draft.commit

    def fail_before_commit(draft: Draft, **batch_ids: int) -> None:
        raise OSError("stopped")

    def fail_after_commit(draft: Draft, **batch_ids: int) -> None:
        original_commit(draft, **batch_ids)
        raise OSError("stopped")

    def run_with_failures(job: Job, *tables: Table) -> Snapshot:
        for delivery_index in range(NUM_DELIVERIES):
            deliver(delivery_index, *tables)
            for failing_commit in (
                (fail_before_commit, fail_after_commit) if delivery_index == 1 else ()
            ):
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="stopped"
                ):
                    patch.setattr(Draft, "commit", failing_commit)
                    job(setup).awaitTermination()
            job(setup).awaitTermination()
        assert setup.current().manifest.version == NUM_DELIVERIES
        return setup.current()

    return run_with_failures


def test_value_stream_merges_valid_changes_and_rejects_invalid_ones(
    follow, messy_export
):
    stream_result = follow(ingest.follow_values, VALUE_FEED)
    assert_matches_sql(
        stream_result.read(VALUES), specification("merge_values"), messy_export
    )
    rejected_sql = "SELECT DISTINCT * FROM value_feed WHERE op IS NULL OR op = 'UPSERT'"
    assert_matches_sql(stream_result.read(REJECTED_CHANGES), rejected_sql, messy_export)


def test_streaming_both_feeds_matches_batch_ingest(
    spark, follow, messy_export, tmp_path
):
    stream_result = follow(ingest.follow_feeds, EVENT_FEED, VALUE_FEED)
    batch_result = ingest_with_refresh(
        spark, messy_export, messy_export, str(tmp_path / "batch")
    )
    for table in (VALUES, EVENTS, REJECTED_CHANGES):
        assert_same_rows(stream_result.read(table), batch_result.read(table))


def test_event_stream_values_match_batch_refresh(spark, follow, messy_export, tmp_path):
    stream_result = follow(refresh.follow_events, EVENTS)
    batch_result = run_pack(spark, messy_export, str(tmp_path / "batch"), since=None)
    assert_same_rows(
        stream_result.read(VALUES).drop("lastupdated"),
        batch_result.read(VALUES).drop("lastupdated"),
    )


def test_stream_with_late_arriving_source_events_matches_batch_refresh(
    spark, tmp_path, output, messy_export
):
    records = generate_messy_records(seed=1)
    source = records.export(tmp_path, without=(EVENTS,))
    setup = StreamSetup(spark, source, source, output)
    events = records[EVENTS]
    for delivery_index, rows in enumerate([events[::2], events[1::4], events[3::4]]):
        write_rows(
            Path(source, file_name(EVENTS), f"{delivery_index}.parquet"), EVENTS, rows
        )
        refresh.follow_events(setup).awaitTermination()
    batch_result = run_pack(spark, messy_export, str(tmp_path / "batch"), since=None)
    for table in (VALUES, EVENTS):
        assert_same_rows(setup.current().read(table), batch_result.read(table))


def test_recomputes_derived_values_for_edited_deleted_moved_and_new_events(
    spark, tmp_path, output
):
    def add_other_cases(records: Records) -> Records:
        return records.visit(20, CLOSURE, "02-01", case=2).visit(
            30, CLOSURE, "02-01", case=3
        )

    before = add_other_cases(make_example_case()).visit(
        21, CONSULTATION, "01-10", {53: "true"}, case=2
    )
    setup = StreamSetup(spark, before.export(tmp_path), str(tmp_path / "feeds"), output)
    write_rows(
        Path(setup.feeds, file_name(EVENTS), "0.parquet"), EVENTS, before[EVENTS]
    )
    refresh.follow_events(setup).awaitTermination()

    after = add_other_cases(make_example_case()).visit(
        21, CONSULTATION, "01-10", {53: "true"}, case=3
    )
    after.visit(16, CLOSURE, "01-30", {36: "9"})
    after[EVENTS][1] = (
        11,
        1,
        CONSULTATION,
        at("01-22"),
        at("01-05"),
        at("01-04"),
        False,
    )
    after[EVENTS][2] = (*after[EVENTS][2][:-1], True)
    write_rows(Path(setup.source, file_name(VALUES)), VALUES, after[VALUES])
    write_rows(
        Path(setup.feeds, file_name(EVENTS), "1.parquet"),
        EVENTS,
        list({*after[EVENTS]} - {*before[EVENTS]}),
    )
    refresh.follow_events(setup).awaitTermination()

    batch_result = run_pack(
        spark, after.export(tmp_path / "after"), str(tmp_path / "batch"), since=None
    )
    for table in (VALUES, EVENTS):
        assert_same_rows(setup.current().read(table), batch_result.read(table))


@pytest.mark.parametrize(
    ("job", "feeds", "table", "expected"),
    [
        (
            monitors.follow_case_counters,
            [EVENT_FEED],
            monitors.CASE_COUNTERS,
            "stream_case_counters",
        ),
        (
            monitors.follow_minute_loads,
            [EVENT_FEED],
            monitors.MINUTE_LOADS,
            "stream_change_windows",
        ),
        (
            monitors.follow_silent_edits,
            [EVENT_FEED, VALUE_FEED],
            monitors.SILENT_EDITS,
            "stream_silent_edits",
        ),
    ],
    ids=["case_counters", "minute_loads", "silent_edits"],
)
def test_monitor_matches_its_specification(
    follow, messy_export, job, feeds, table, expected
):
    assert_matches_sql(
        follow(job, *feeds).read(table), specification(expected), messy_export
    )


def test_stream_with_processing_time_trigger_picks_up_new_files(
    spark, setup, deliver, messy_export
):
    deliver(0, EVENT_FEED)
    interval_setup = StreamSetup(
        spark,
        setup.source,
        setup.feeds,
        setup.output,
        every_seconds=1,
        files_per_batch=1,
    )
    query = monitors.follow_minute_loads(interval_setup)
    try:
        query.processAllAvailable()
        for delivery_index in range(1, NUM_DELIVERIES):
            deliver(delivery_index, EVENT_FEED)
        query.processAllAvailable()
    finally:
        query.stop()
    stream_result = interval_setup.current()
    assert stream_result.manifest.batches == {"minute_loads": NUM_DELIVERIES - 1}
    assert_matches_sql(
        stream_result.read(monitors.MINUTE_LOADS),
        specification("stream_change_windows"),
        messy_export,
    )


def test_checkpoint_inconsistent_with_output_is_rejected(spark, setup, deliver):
    Draft(spark, setup.source, setup.output).commit(minute_loads=7)
    deliver(0, EVENT_FEED)
    with pytest.raises(StreamingQueryException, match="has batch 7 of minute_loads"):
        monitors.follow_minute_loads(setup).awaitTermination()
    assert not list(Path(setup.output).glob("data/*"))
