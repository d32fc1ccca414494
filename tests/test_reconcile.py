"""Tests that reconciling a newer export never silently discards previously derived results."""

import os
from pathlib import Path

import pytest

from caseloom.plans import ingest, maintenance, reconcile
from caseloom.plans.catch_up import catch_up
from caseloom.plans.fetch import store_tracker
from caseloom.plans.reconcile import (
    DISCARDED_RESULTS,
    EXPORT_CONFLICTS,
    IncompleteExportError,
    Intake,
    get_retained_results,
)
from caseloom.plans.refresh import run_incremental, stage_incremental
from caseloom.plans.writes import PROCESSED_ENROLLMENTS
from caseloom.rules.individual_care import INDIVIDUAL_CARE_PACK
from caseloom.rules.pack import RulePack
from caseloom.schema import EVENT, EVENTS, RUN_LOG, VALUE_KEY, VALUES
from caseloom.sources.parquet import SchemaError, file_name
from caseloom.sources.store import Snapshot, UnreadInput, as_exported
from tests.compare import assert_same_rows, to_row_multiset
from tests.messy import generate_messy_records
from tests.records import CLOSURE, CONSULTATION, Records, at, write_rows

COUNT_RULE_PACK = RulePack("IndivCare01", INDIVIDUAL_CARE_PACK.rules_for("TK_MH58"))


def make_three_cases(stale_counts: dict[int, str] | None = None) -> Records:
    """Build three cases, where case n has n consultations and a closure with event ID 10 * n.

    ``stale_counts`` maps a case to an outdated consultation count stored on its closure.
    """
    records = Records()
    stale_counts = {3: "9"} if stale_counts is None else stale_counts
    for case in (1, 2, 3):
        records.visit(
            10 * case,
            CLOSURE,
            "01-10",
            {58: stale_counts[case]} if case in stale_counts else {},
            case=case,
        )
        for visit in range(1, case + 1):
            records.visit(
                10 * case + visit,
                CONSULTATION,
                "01-05",
                {12: "5"},
                case=case,
                stamp="01-20",
            )
    return records


def counts(snapshot: Snapshot) -> dict[int, str]:
    return dict(
        snapshot.read(VALUES)
        .filter("dataelementid = 58")
        .select(EVENT, "value")
        .collect()
    )


@pytest.fixture
def run(spark, tmp_path, output):
    """Return a function that runs an incremental refresh on ``records``.

    Each export overwrites the previous one, as a nightly dump would.
    """
    return lambda records, day, **options: run_incremental(
        spark,
        records.export(tmp_path),
        output,
        at(day),
        COUNT_RULE_PACK,
        Intake(**options),
    )


@pytest.mark.parametrize("export_wins", [False, True])
def test_export_mtime_change_preserves_results(
    spark, tmp_path, output, run, export_wins
):
    first = run(make_three_cases(), "02-01")
    os.utime(tmp_path / "export" / file_name(EVENTS), (0, 0))
    second = run_incremental(
        spark,
        str(tmp_path / "export"),
        output,
        at("03-01"),
        COUNT_RULE_PACK,
        Intake(export_wins),
    )
    assert counts(second) == {10: "1", 20: "2", 30: "3"}
    assert all(
        second.parts(table) == first.parts(table) for table in (EVENTS, VALUES, RUN_LOG)
    )


@pytest.mark.usefixtures("as_if_large")
def test_repartitioned_and_reordered_export_changes_no_rows(
    spark, messy_export, tmp_path, output
):
    first = run_incremental(
        spark, messy_export, output, at("12-31").replace(year=2040), COUNT_RULE_PACK
    )
    records = generate_messy_records(seed=1)
    export_copy = records.export(tmp_path, without=(VALUES,))
    for file_index, rows in enumerate(
        [records[VALUES][::-2], records[VALUES][-2::-2], records[VALUES][:50]]
    ):
        write_rows(
            Path(export_copy, file_name(VALUES), f"{file_index}.parquet"), VALUES, rows
        )
    second = run_incremental(
        spark, export_copy, output, at("12-31").replace(year=2041), COUNT_RULE_PACK
    )
    assert all(
        second.parts(table) == first.parts(table) for table in (EVENTS, VALUES, RUN_LOG)
    )
    assert_same_rows(second.read(as_exported(VALUES)), list(set(records[VALUES])))


def test_job_accepts_source_mtime_change_but_rejects_content_change(
    spark, tmp_path, output, run
):
    run(make_three_cases(), "02-01")
    export = make_three_cases().export(tmp_path)
    assert counts(ingest.ingest_values(spark, export, export, output)) == {
        10: "1",
        20: "2",
        30: "3",
    }
    with pytest.raises(UnreadInput):
        ingest.ingest_values(
            spark, make_three_cases({3: "8"}).export(tmp_path), export, output
        )


def test_results_are_retained_across_exports_that_lack_them(spark, output, run):
    run(make_three_cases(), "02-01")
    updated_records = make_three_cases().visit(12, CONSULTATION, "01-06", stamp="02-15")
    second = run(updated_records, "03-01")
    assert counts(second) == {10: "2", 20: "2", 30: "3"}
    assert_same_rows(second.read(PROCESSED_ENROLLMENTS), [(1,)])
    retained_values = [
        (10, 58, None, "1", None),
        (20, 58, None, "2", None),
        (30, 58, "9", "3", "9"),
    ]
    assert_same_rows(
        get_retained_results(second),
        retained_values + [(event, *[None] * 4) for event in (10, 20, 30)],
    )

    maintenance.compact(spark, output)
    updated_records[VALUES].remove(
        (21, 12, "5", True, "nurse", at("01-05"), at("01-20"))
    )
    third = run(
        updated_records.visit(34, CONSULTATION, "01-06", case=3, stamp="03-15"), "04-01"
    )
    assert counts(third) == {10: "2", 20: "2", 30: "4"}
    assert (
        third.read(VALUES).filter(f"{EVENT} = 21").isEmpty()
        and third.read(EXPORT_CONFLICTS).isEmpty()
    )
    assert_same_rows(
        third.read(RUN_LOG), [(1, at("02-01")), (2, at("03-01")), (3, at("04-01"))]
    )
    for table in (EVENTS, VALUES):
        assert_same_rows(third.read(as_exported(table)), updated_records[table])


def test_silently_edited_or_deleted_result_conflicts_and_refreshes_its_case(run):
    run(make_three_cases(), "02-01")
    second = run(make_three_cases({2: "7"}), "03-01")
    assert_same_rows(
        second.read(EXPORT_CONFLICTS),
        [(20, 58, None, "2", "7"), (30, 58, "9", "3", None)],
    )
    assert_same_rows(second.read(PROCESSED_ENROLLMENTS), [(2,), (3,)])
    assert counts(second) == {10: "1", 20: "2", 30: "3"}


def test_conflict_on_moved_event_refreshes_old_and_new_case(run):
    run(make_three_cases(), "02-01")
    updated_records = make_three_cases()
    updated_records[EVENTS][0] = (10, 2, *updated_records[EVENTS][0][2:])
    second = run(updated_records, "03-01")
    assert_same_rows(second.read(EXPORT_CONFLICTS).select(*VALUE_KEY), [(10, None)])
    assert_same_rows(second.read(PROCESSED_ENROLLMENTS), [(1,), (2,)])
    assert counts(second)[10] == "2"


@pytest.mark.parametrize("refresh_edited", [False, True])
def test_export_containing_previous_results_has_no_conflicts(run, refresh_edited):
    first = run(make_three_cases(), "02-01")
    synced_records = make_three_cases()
    for table in (EVENTS, VALUES):
        synced_records[table][:] = to_row_multiset(first.read(table))
    second = run(synced_records, "03-01", refresh_edited=refresh_edited)
    assert (
        second.read(EXPORT_CONFLICTS).isEmpty()
        and get_retained_results(second).isEmpty()
    )
    assert counts(second) == counts(first) and second.read(RUN_LOG).count() == 1


def test_export_wins_policy_reports_discarded_results(run, caplog):
    run(make_three_cases(), "02-01")
    second = run(
        make_three_cases().visit(12, CONSULTATION, "01-06", stamp="02-15"),
        "03-01",
        export_wins=True,
    )
    assert counts(second) == {10: "2", 30: "9"}
    discarded_df = second.read(DISCARDED_RESULTS).select(EVENT, "own_value").dropna()
    assert_same_rows(discarded_df, [(10, "1"), (20, "2"), (30, "3")])
    assert "lacks 6 earlier results" in caplog.text


@pytest.mark.parametrize("export_wins", [False, True])
def test_edit_reverted_in_later_export_is_reverted_in_output(run, export_wins):
    assert get_retained_results(run(make_three_cases(), "02-01")).isEmpty()
    edited_records = make_three_cases()
    edited_records[VALUES][0] = (11, 12, "6", *edited_records[VALUES][0][3:])
    snapshots = [
        run(edited_records, "03-01", export_wins=export_wins),
        run(make_three_cases(), "04-01"),
    ]
    assert [
        snapshot.read(VALUES).filter(f"{EVENT} = 11").first().value
        for snapshot in snapshots
    ] == ["6", "5"]


def test_downstream_output_does_not_reuse_upstream_digests(
    spark, tmp_path, output, run
):
    run(make_three_cases(), "02-01")
    run(make_three_cases().visit(12, CONSULTATION, "01-06", stamp="02-15"), "03-01")
    downstream = str(tmp_path / "downstream")
    store_tracker(spark, output, downstream)
    upstream = run(make_three_cases(), "04-01", export_wins=True)
    assert (
        counts(run_incremental(spark, output, downstream, at("05-01"), COUNT_RULE_PACK))
        == counts(upstream)
        == {30: "9"}
    )


def test_interrupted_run_publishes_nothing_and_retry_skips_merge(
    spark, tmp_path, output, run, monkeypatch
):
    first = run(make_three_cases(), "02-01")
    new_export = make_three_cases({2: "7"}).export(tmp_path / "newer")
    stage_incremental(spark, new_export, output, at("03-01"), COUNT_RULE_PACK)
    assert Snapshot.open(spark, output).manifest == first.manifest

    monkeypatch.setattr(reconcile, "_merge", lambda *_: 1 / 0)
    runs_df = catch_up(
        spark, new_export, output, at("03-02"), pack=COUNT_RULE_PACK
    ).select("run", "enrollments", "values_changed")
    assert_same_rows(runs_df, [(1, 2, 2), (2, 0, 0)])
    assert Snapshot.open(spark, output).read(EXPORT_CONFLICTS).count() == 2


def test_refresh_edited_reprocesses_cases_changed_without_timestamp_update(run):
    def make_six_cases() -> Records:
        records = make_three_cases()
        for case in (4, 5, 6):
            records.visit(10 * case, CLOSURE, "01-10", {36: "30"}, case=case)
        return records

    first = run(make_six_cases(), "02-01")
    updated_records = make_six_cases()
    removed, moved = (
        next(row for row in updated_records[EVENTS] if row[0] == event)
        for event in (21, 31)
    )
    updated_records[EVENTS][:] = [
        *({*updated_records[EVENTS]} - {removed, moved}),
        (31, 4, *moved[2:]),
    ]
    updated_records[VALUES].append((50, 2, "a note", None, None, None, None))
    second = run(
        updated_records.visit(12, CONSULTATION, "01-06"), "03-01", refresh_edited=True
    )
    assert_same_rows(
        second.read(PROCESSED_ENROLLMENTS), [(case,) for case in range(1, 6)]
    )
    assert counts(second) == counts(first) | {10: "2", 20: "1", 30: "2", 40: "1"}


def test_truncated_export_is_rejected_without_changing_output(spark, output, run):
    first = run(make_three_cases(), "02-01")
    for table, expected_loss in [(EVENTS, "6 of the 9"), (VALUES, "4 of the 7")]:
        truncated_records = make_three_cases()
        del truncated_records[table][3:]
        with pytest.raises(
            IncompleteExportError, match=f"{table.name} lacks {expected_loss} events"
        ):
            run(
                truncated_records.visit(12, CONSULTATION, "01-06", {12: "5"}),
                "03-01",
                max_loss=0.5,
            )
    assert Snapshot.open(spark, output).manifest == first.manifest

    records_at_limit = make_three_cases()
    records_at_limit[EVENTS].pop()
    assert counts(
        run(records_at_limit, "03-01", max_loss=1 / 9, refresh_edited=True)
    ) == {10: "1", 20: "2", 30: "2"}


def test_new_export_with_missing_column_is_rejected(spark, tmp_path, output, run):
    first = run(make_three_cases(), "02-01")
    key_only_table = VALUES.twin(
        VALUES.name, columns={name: VALUES.columns[name] for name in VALUE_KEY}
    )
    write_rows(tmp_path / "export" / file_name(VALUES), key_only_table, [])
    with pytest.raises(SchemaError, match="column value is missing"):
        run_incremental(
            spark, str(tmp_path / "export"), output, at("03-01"), COUNT_RULE_PACK
        )
    assert Snapshot.open(spark, output).manifest == first.manifest
