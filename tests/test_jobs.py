"""Tests for batch job side outputs, failure recovery and idempotency."""

from datetime import datetime
from pathlib import Path

import pytest

from caseloom.care import CareProgram
from caseloom.plans import ingest, maintenance, queries
from caseloom.plans.backfill import backfill_scores
from caseloom.plans.catch_up import catch_up
from caseloom.plans.refresh import run_incremental, run_pack, stage_incremental
from caseloom.plans.writes import MALFORMED_NUMBERS, PROCESSED_ENROLLMENTS, RULE_CHANGES
from caseloom.rules.individual_care import individual_care_pack
from caseloom.rules.pack import RulePack
from caseloom.rules.single_source import AMBIGUOUS_ENROLLMENTS
from caseloom.schema import (
    ELEMENTS,
    EVENTS,
    PROGRAMS,
    RUN_LOG,
    RUN_MARKERS,
    STAGES,
    VALUE_KEY,
    VALUES,
)
from caseloom.sources.store import Draft, Snapshot, UnreadInput
from caseloom.sources.tracker import UnresolvedName
from caseloom.specs import specification
from tests.compare import assert_matches_sql, assert_same_rows
from tests.records import CLOSURE, CONSULTATION, Records, at, make_example_case

NOW = datetime(2025, 1, 1)
_PACK_CHANGES_CTE = f"changes AS (FROM ({specification('pack_changes')}) SEMI JOIN processed USING (programinstanceid))"


def test_uncommitted_run_is_not_visible_and_retry_writes_all_tables(
    spark, messy_export, output
):
    stage_incremental(spark, messy_export, output, NOW)
    assert Snapshot.current(spark, messy_export, output).manifest.parts == {}

    snapshot = run_incremental(spark, messy_export, output, NOW)
    ctes = f"WITH processed AS ({specification('changed_enrollments')}), {_PACK_CHANGES_CTE}"
    assert_matches_sql(
        snapshot.read(VALUES),
        f"{ctes} FROM ({specification('applied_values')})",
        messy_export,
    )
    assert_matches_sql(
        snapshot.read(EVENTS),
        f"{ctes} FROM ({specification('applied_events')})",
        messy_export,
    )
    processed_sql = (
        f"SELECT programinstanceid FROM ({specification('changed_enrollments')})"
    )
    assert_matches_sql(
        snapshot.read(PROCESSED_ENROLLMENTS), processed_sql, messy_export
    )
    run_log_sql = "FROM rule_executions UNION ALL SELECT max(id) + 1, TIMESTAMP '2025-01-01' FROM rule_executions"
    assert_matches_sql(snapshot.read(RUN_LOG), run_log_sql, messy_export)


def test_restart_reuses_staged_tables_only_for_same_run(spark, tmp_path, output):
    export = make_example_case().export(tmp_path)
    pack = RulePack("IndivCare01", individual_care_pack().rules_for("TK_MH76"))
    initial_parts, retry_parts, later_parts = (
        stage_incremental(spark, export, output, run_time, pack)
        .draft.preview()
        .parts(VALUES)
        for run_time in (NOW, NOW, datetime(2025, 1, 2))
    )
    assert initial_parts == retry_parts != later_parts


def test_rerun_changes_only_timestamps_and_writes_incrementally(
    spark, messy_export, output
):
    first_run, second_run = (run_pack(spark, messy_export, output) for _ in range(2))
    assert_same_rows(
        second_run.read(VALUES).drop("lastupdated"),
        first_run.read(VALUES).drop("lastupdated"),
    )
    joined_df = (
        first_run.read(EVENTS)
        .alias("once")
        .join(second_run.read(EVENTS).alias("twice"), list(EVENTS.key))
    )
    assert joined_df.filter(
        "NOT greatest(once.lastupdated, twice.lastupdated) <=> twice.lastupdated"
    ).isEmpty()
    assert second_run.parts(VALUES)[:-1] == first_run.parts(VALUES)
    assert not second_run.is_written(RUN_LOG)

    compacted = maintenance.compact(spark, output)
    for table in (VALUES, EVENTS):
        (part_path,) = compacted.parts(table)
        assert_same_rows(spark.read.parquet(part_path), second_run.read(table))


def test_first_run_creates_run_log_and_quarantines_malformed_numbers(
    spark, tmp_path, output
):
    export = (
        make_example_case()
        .visit(16, CONSULTATION, "01-21", {67: "two"})
        .export(tmp_path, without=(RUN_LOG,))
    )
    snapshot = run_incremental(spark, export, output, NOW)
    assert_same_rows(snapshot.read(RUN_LOG), [(1, NOW)])
    assert_same_rows(snapshot.read(MALFORMED_NUMBERS), [(1, 16, 67, "two")])
    assert (
        run_incremental(spark, export, output, datetime(2025, 1, 2)).manifest
        == snapshot.manifest
    )


@pytest.mark.parametrize(
    "place", [".", "newer"], ids=["changed_in_place", "another_folder"]
)
def test_incremental_run_ingests_newer_export(spark, tmp_path, output, place):
    older = make_example_case().visit(16, CONSULTATION, "01-21", {67: "two", 13: "?"})
    run_incremental(spark, older.export(tmp_path), output, at("03-01"))
    newer = make_example_case().visit(16, CONSULTATION, "01-21", {67: "2", 13: "?"})
    newer = newer.visit(17, CONSULTATION, "01-03", {12: "21"}, stamp="03-02").export(
        tmp_path / place
    )
    with pytest.raises(UnreadInput):
        maintenance.retract_orphaned_values(spark, newer, output)

    snapshot = run_incremental(spark, newer, output, at("04-01"))
    counts_df = (
        snapshot.read(VALUES)
        .filter("dataelementid IN (58, 76)")
        .select(*VALUE_KEY, "value")
    )
    sequence_numbers = [
        (17, 76, "1"),
        (11, 76, "2"),
        (12, 76, "3"),
        (13, 76, "4"),
        (16, 76, "5"),
    ]
    assert_same_rows(counts_df, [(15, 58, "5"), *sequence_numbers])
    assert_same_rows(snapshot.read(RUN_LOG), [(1, at("03-01")), (2, at("04-01"))])
    assert_same_rows(snapshot.read(MALFORMED_NUMBERS), [(1, 16, 13, "?")])


def test_newer_export_is_ingested_even_if_no_case_is_due(spark, tmp_path, output):
    pack = RulePack("IndivCare01", individual_care_pack().rules_for("TK_MH58"))
    run_incremental(spark, make_example_case().export(tmp_path), output, NOW, pack)
    newer = Records().visit(1, CONSULTATION, "01-01", {12: "3"}, case=2)
    run_incremental(
        spark, newer.export(tmp_path / "newer"), output, datetime(2025, 1, 2), pack
    )
    assert_same_rows(Snapshot.open(spark, output).read(VALUES), newer[VALUES])
    assert_same_rows(Snapshot.open(spark, output).read(RUN_LOG), [(1, NOW)])


def test_case_with_timestamp_equal_to_cursor_is_not_due(spark, tmp_path, output):
    records = make_example_case()
    records[RUN_LOG].extend([(1, at("02-02")), (2, at("01-01")), (3, None)])
    snapshot = run_incremental(spark, records.export(tmp_path), output, NOW)
    assert_same_rows(snapshot.read(RUN_LOG), records[RUN_LOG])
    assert_same_rows(snapshot.read(VALUES), records[VALUES])


@pytest.mark.parametrize("job", [run_incremental, maintenance.refresh_all_closures])
def test_unknown_target_code_fails_before_any_write(spark, tmp_path, output, job):
    records = make_example_case()
    records[ELEMENTS].remove((24, "TK_MH24"))
    with pytest.raises(UnresolvedName, match="TK_MH24"):
        job(spark, records.export(tmp_path), output, NOW)
    assert not Path(output).exists()


def test_pack_supports_custom_program_and_stage_uids(spark, tmp_path, output):
    records = make_example_case()
    records[PROGRAMS][:] = [(1, "care")]
    records[STAGES][:] = [(1, "in"), (2, "talk"), (3, "out")]
    pack = individual_care_pack(CareProgram("care", "in", "talk", "out"))
    assert (
        run_pack(spark, records.export(tmp_path), output, pack=pack)
        .read(RULE_CHANGES)
        .count()
        == 25
    )


def test_catch_up_resumes_after_last_completed_run(spark, tmp_path, output):
    export = make_example_case().export(tmp_path)
    with pytest.raises(RuntimeError, match="still change"):
        catch_up(spark, export, output, NOW, max_runs=1)
    expected_runs = [
        (1, NOW, datetime(2000, 1, 1), 1, 24, True),
        (2, datetime(2025, 1, 1, 0, 1), NOW, 0, 0, False),
    ]
    for _ in range(2):
        assert_same_rows(catch_up(spark, export, output, NOW), expected_runs)
    assert_same_rows(Snapshot.open(spark, output).read(RUN_LOG), [(1, NOW)])


def _make_child_cases() -> Records:
    return (
        Records()
        .visit(1, CONSULTATION, "01-01", {36: "14", 95: "3", 87: "?"})
        .visit(2, CONSULTATION, "01-02", {36: "14", 12: "8"}, deleted=True)
        .visit(3, CONSULTATION, "01-03", {36: "15", 87: "4"})
    )


def test_backfill_is_applied_exactly_once(spark, tmp_path, output, monkeypatch):
    export = _make_child_cases().export(tmp_path, without=(RUN_MARKERS,))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Draft, "commit", lambda _: 1 / 0)
        backfill_scores(spark, export, output, NOW)

    snapshot = backfill_scores(spark, export, output, NOW)
    assert_same_rows(
        snapshot.read(VALUES).filter("dataelementid = 12"),
        [
            (1, 12, "-3", False, "auto-generated", at("01-01"), at("01-01")),
            (2, 12, "0", True, "nurse", at("01-02"), NOW),
        ],
    )
    assert_same_rows(
        snapshot.read(EVENTS).select("lastupdated"),
        [(at("01-01"),), (NOW,), (at("01-03"),)],
    )
    assert_same_rows(snapshot.read(MALFORMED_NUMBERS), [(1, 1, 87, "?")])
    assert_same_rows(snapshot.read(RUN_MARKERS), [("MHOS_correction", "Done")])
    assert (
        backfill_scores(spark, export, output, datetime(2025, 2, 2)).manifest
        == snapshot.manifest
    )


def test_backfill_marker_is_committed_atomically_with_refresh(
    spark, tmp_path, output, monkeypatch
):
    export = _make_child_cases().visit(4, CLOSURE, "02-01").export(tmp_path)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr("caseloom.plans.backfill.refresh_cases", lambda *_: 1 / 0)
        backfill_scores(spark, export, output, NOW, refresh=True)
    assert Snapshot.current(spark, export, output).manifest.parts == {}

    snapshot = backfill_scores(spark, export, output, NOW, refresh=True)
    assert snapshot.manifest.version == 1
    assert all(
        snapshot.is_written(table)
        for table in (VALUES, EVENTS, RULE_CHANGES, RUN_MARKERS)
    )


def test_existing_marker_skips_backfill_regardless_of_value(spark, tmp_path, output):
    records = _make_child_cases()
    records[RUN_MARKERS].append(("MHOS_correction", None))
    assert (
        backfill_scores(
            spark, records.export(tmp_path), output, NOW, refresh=True
        ).manifest.parts
        == {}
    )


def test_full_refresh_quarantines_ambiguous_cases_and_preserves_event_timestamps(
    spark, tmp_path, output
):
    records = make_example_case().visit(16, CLOSURE, "03-01", deleted=True)
    snapshot = maintenance.refresh_all_closures(
        spark, records.export(tmp_path), output, NOW
    )
    assert_same_rows(snapshot.read(AMBIGUOUS_ENROLLMENTS), [(1, "IndClosure1", 2)])
    assert snapshot.read(VALUES).count() == len(records[VALUES]) + 5
    assert not snapshot.is_written(EVENTS)


def test_retraction_removes_exactly_the_orphaned_values(spark, messy_export, output):
    snapshot = maintenance.retract_orphaned_values(spark, messy_export, output)
    remaining = f"""SELECT DISTINCT * FROM trackedentitydatavalue
                    ANTI JOIN ({specification("retract_stranded_values")}) USING ({", ".join(VALUE_KEY)})"""
    assert_matches_sql(snapshot.read(VALUES), remaining, messy_export)
    assert maintenance.find_orphaned_values(snapshot.tracker).isEmpty()
    assert not snapshot.is_written(EVENTS)


def test_retraction_from_existing_output_writes_only_deleted_keys(
    spark, messy_export, output
):
    before = ingest.ingest_values(spark, messy_export, messy_export, output)
    after = maintenance.retract_orphaned_values(spark, messy_export, output)
    *existing_parts, new_part = after.parts(VALUES)
    assert existing_parts == before.parts(VALUES)
    assert (
        spark.read.parquet(new_part).count()
        == after.read(maintenance.RETRACTED_VALUES).count()
        > 0
    )
    assert maintenance.find_orphaned_values(after.tracker).isEmpty()


@pytest.mark.parametrize("query", [queries.merge_events, queries.touch_events])
def test_query_result_reflects_rows_dropped_on_write(
    spark, messy_export, monkeypatch, query
):
    real_replace = Draft.replace
    monkeypatch.setattr(
        Draft,
        "replace",
        lambda draft, table, df: real_replace(draft, table, df.filter("NOT deleted")),
    )
    with pytest.raises(AssertionError, match="missing"):
        assert_matches_sql(
            query(spark, messy_export), specification(query.__name__), messy_export
        )


@pytest.mark.parametrize(
    ("job", "table", "expected"),
    [
        (ingest.ingest_values, VALUES, specification("merge_values")),
        (
            ingest.ingest_events,
            EVENTS,
            f"SELECT * EXCLUDE (origin) FROM ({specification('merge_events')})",
        ),
        (
            ingest.stamp_events,
            EVENTS,
            f"WITH changes AS (FROM value_feed) FROM ({specification('applied_events')})",
        ),
        (
            ingest.ingest_corrections,
            VALUES,
            f"""WITH corrected AS ({specification("upsert_value_only")})
                FROM corrected UNION FROM trackedentitydatavalue ANTI JOIN corrected USING ({", ".join(VALUE_KEY)})""",
        ),
    ],
    ids=["values", "events", "stamps", "corrections"],
)
def test_feed_ingestion_is_idempotent(
    spark, messy_export, output, job, table, expected
):
    for part_count in (1, 2):
        snapshot = job(spark, messy_export, messy_export, output)
        assert len(snapshot.parts(table)) == part_count
        assert_matches_sql(snapshot.read(table), expected, messy_export)


def test_unknown_ops_are_quarantined(spark, messy_export, output):
    rejected_df = ingest.ingest_values(spark, messy_export, messy_export, output).read(
        ingest.REJECTED_CHANGES
    )
    expected = "SELECT DISTINCT * FROM value_feed WHERE op IS NULL OR op = 'UPSERT'"
    assert_matches_sql(rejected_df, expected, messy_export)
