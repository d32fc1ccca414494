"""Tests for shuffle, broadcast and write behavior at high key counts. All records are synthetic."""

import io
import re
from contextlib import redirect_stdout

import pytest

from caseloom.operators.differences import diff_rows
from caseloom.operators.edits import apply_edits, get_edited_rows, rewrite_values
from caseloom.operators.enrollments import select_due_cases
from caseloom.operators.facts import CaseFacts, Field
from caseloom.operators.values import get_element_values
from caseloom.plans.deliver import deliver_changes
from caseloom.plans.fetch import fetch_case_records, store_tracker
from caseloom.plans.ingest import ingest_values
from caseloom.plans.queries import ingest_and_refresh
from caseloom.plans.reconcile import DISCARDED_RESULTS, Intake, get_retained_results
from caseloom.plans.refresh import run_incremental, run_pack, stage_incremental
from caseloom.rules.individual_care import INDIVIDUAL_CARE_PACK
from caseloom.rules.pack import RulePack
from caseloom.runtime.broadcast import BROADCAST_SETTING
from caseloom.runtime.keys import KeySet
from caseloom.runtime.skew import HOT_KEY_SETTING, SORT_ROWS_SETTING
from caseloom.runtime.spans import Spans
from caseloom.schema import ENROLLMENT, EVENT, EVENTS, VALUES, VALUE_FEED
from caseloom.sources.parquet import write_table
from caseloom.sources.ranges import RANGED_ROWS_SETTING, write_part
from caseloom.sources.store import Draft, Snapshot, open_tracker
from caseloom.specs import specification
from caseloom.streaming.queries import streaming_refresh
from tests.compare import assert_matches_sql, assert_same_rows
from tests.records import CLOSURE, CONSULTATION, Records, at
from tests.settings import session_settings

COUNT_RULE_PACK = RulePack("IndivCare01", INDIVIDUAL_CARE_PACK.rules_for("TK_MH58"))
NUM_CASES = 100


def make_closed_cases() -> Records:
    """Build closed cases, where case n has consultation event 2n and closure event 2n + 1."""
    records = Records()
    for case in range(NUM_CASES):
        records.visit(2 * case, CONSULTATION, "01-01", {12: "5", 36: "30"}, case=case)
        records.visit(2 * case + 1, CLOSURE, "01-02", {36: "30"}, case=case)
    return records


def get_query_plan(rows) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        rows.explain("formatted")
    return buffer.getvalue()


def shuffle_keys(rows) -> list[list[str]]:
    """Return the hash partitioning columns of each shuffle in the query plan."""
    return [
        re.findall(r"(\w+)#", keys)
        for keys in re.findall(
            r"Arguments: hashpartitioning\((.*)", get_query_plan(rows)
        )
    ]


@pytest.fixture(autouse=True)
def few_broadcasts(spark):
    with session_settings(
        spark, {BROADCAST_SETTING: "50", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        yield


@pytest.fixture
def whole_reads(monkeypatch) -> list[str]:
    """Capture the names of written tables that are read without a key filter."""
    table_names, original_read = [], Snapshot.read

    def spy_read(self, table, keys=None, **options):
        if keys is None and self.is_written(table):
            table_names.append(table.name)
        return original_read(self, table, keys, **options)

    monkeypatch.setattr(Snapshot, "read", spy_read)
    return table_names


def test_many_sparse_keys_produce_few_range_predicates(spark):
    filtered_df = Spans([(key, key) for key in range(0, 10_000, 10)]).narrow(
        spark.range(10_000), "id"
    )
    assert get_query_plan(filtered_df).count(">=") <= 4
    assert filtered_df.filter("id % 10 = 0").count() == 1000


def test_dense_id_lookup_avoids_shuffle(spark):
    ids = [-(2**63), 2**63 - 1, *range(-600, 600, 3)]
    df = spark.createDataFrame(
        [(n,) for n in [None, *ids[:2], 2**63 - 2, *range(-700, 700)]], "id long"
    )
    matched_df = KeySet.of(df.filter(df.id.isin(ids))).narrow(df)
    assert not shuffle_keys(matched_df)
    assert_same_rows(matched_df, [(key,) for key in ids])


def test_sparse_id_lookup_works_without_bitmap(spark):
    df = spark.range(0, 400_000, 1000)
    keys = KeySet.of(df.filter("id % 2000 = 0"))
    assert keys.bitmap is None
    assert_same_rows(keys.narrow(df), keys.rows)


def test_export_wins_policy_avoids_full_scan_of_stored_values(
    spark, tmp_path, output, whole_reads
):
    run_incremental(
        spark,
        make_closed_cases().export(tmp_path),
        output,
        at("02-01"),
        COUNT_RULE_PACK,
    )
    updated_records = make_closed_cases().visit(-1, CONSULTATION, "01-03", {12: "1"})
    whole_reads.clear()
    result = run_incremental(
        spark,
        updated_records.export(tmp_path),
        output,
        at("03-01"),
        COUNT_RULE_PACK,
        Intake(export_wins=True),
    )
    assert VALUES.name not in whole_reads
    assert_same_rows(result.read(VALUES), updated_records[VALUES])
    discarded_df = result.read(DISCARDED_RESULTS).select(EVENT, "own_value")
    assert_same_rows(discarded_df, [(2 * case + 1, "1") for case in range(NUM_CASES)])


def test_retained_results_are_read_from_increments_only(
    spark, tmp_path, output, whole_reads
):
    run_incremental(
        spark,
        make_closed_cases().export(tmp_path),
        output,
        at("02-01"),
        COUNT_RULE_PACK,
    )
    updated_records = make_closed_cases().visit(-1, CONSULTATION, "01-03", {12: "1"})
    result = run_incremental(
        spark, updated_records.export(tmp_path), output, at("03-01"), COUNT_RULE_PACK
    )
    whole_reads.clear()
    assert_same_rows(
        get_retained_results(result),
        [(2 * case + 1, 58, None, "1", None) for case in range(NUM_CASES)],
    )
    assert not whole_reads


@pytest.mark.parametrize("table", [EVENTS, VALUES], ids=["events", "values"])
def test_large_increments_are_merged_in_one_shuffle_by_event(
    spark, tmp_path, output, table
):
    records = make_closed_cases()
    key_length = len(table.key)
    expected_by_key = {row[:key_length]: row for row in records[table]}
    with session_settings(spark, {RANGED_ROWS_SETTING: "150"}):
        draft = Draft(spark, records.export(tmp_path), output)
        draft.hold(table)
        for step in (3, 4):
            deletes = records[table][: 120 : step + 2]
            upserts = [
                (*row[:5], at(f"0{step}-01"), *row[6:])
                for row in records[table][::step]
            ]
            draft.upsert(
                table,
                *(
                    spark.createDataFrame(rows, table.ddl)
                    for rows in (upserts, deletes)
                ),
            )
            expected_by_key |= {row[:key_length]: None for row in deletes} | {
                row[:key_length]: row for row in upserts
            }
    for by_event in (False, True):
        merged_df = draft.preview().read(table, by_event=by_event)
        assert shuffle_keys(merged_df) == [[EVENT]]
        assert_same_rows(merged_df, list(filter(None, expected_by_key.values())))
    assert shuffle_keys(merged_df.groupBy(EVENT).count()) == [[EVENT]]


@pytest.fixture
def value_writes(monkeypatch) -> list:
    """Capture the DataFrames written to the values table."""
    written_dfs = []

    def spy_write_part(rows, table, *args):
        if table.name == VALUES.name:
            written_dfs.append(rows)
        return write_part(rows, table, *args)

    monkeypatch.setattr("caseloom.sources.store.write_part", spy_write_part)
    return written_dfs


def test_store_tracker_shares_shuffle_between_deduplication_and_enrollment_lookup(
    spark, tmp_path, output, value_writes
):
    records = make_closed_cases()
    records[VALUES].extend(records[VALUES][::7])
    with session_settings(spark, {RANGED_ROWS_SETTING: "250"}):
        result = store_tracker(spark, records.export(tmp_path), output)
    assert shuffle_keys(*value_writes) == [[EVENT], [EVENT]]
    assert_same_rows(result.read(VALUES), make_closed_cases()[VALUES])
    assert {file.suffixes[-2] for file in (tmp_path / "output").rglob("*.parquet")} == {
        ".zstd"
    }


def test_deliver_changes_rewrites_values_in_one_shuffle_by_event(
    spark, tmp_path, value_writes
):
    source, target = (
        make_closed_cases().export(tmp_path / name) for name in ("source", "target")
    )
    result = deliver_changes(spark, source, target, pack=COUNT_RULE_PACK)
    assert shuffle_keys(*value_writes) == [[EVENT]]
    assert result.read(VALUES).count() == 4 * NUM_CASES


@pytest.mark.parametrize("copies", [2, 500])
def test_apply_edits_handles_duplicate_rows_and_edits(spark, copies):
    old_audit = ("nurse", at("01-01"), at("01-02"))
    new_audit = ("doctor", at("02-01"), at("02-02"))
    ops = ["upsert", "amend", "replace", "delete"]
    stored = [
        (1, element, "old", True, *old_audit) for element in (None, 0, 1, 2, 3, 9)
    ]
    edits = [(1, element, op) for element, op in enumerate(ops * 2)]
    with session_settings(spark, {HOT_KEY_SETTING: "100"}):
        edited_df = apply_edits(
            spark.createDataFrame(stored * copies, VALUES.ddl),
            spark.createDataFrame(
                [(0, None, op, *key, "new", *new_audit) for *key, op in edits] * 2,
                VALUE_FEED.ddl,
            ),
        )
    assert len(shuffle_keys(edited_df)) == (2 if copies > 100 else 1)
    updated = [
        (1, 0, "new", True, *old_audit[:2], new_audit[2]),
        (1, 1, "new", True, *old_audit),
    ]
    inserted = [(1, element, "new", False, *new_audit) for element in (2, 4, 5, 6)]
    assert_same_rows(edited_df, [stored[0], stored[-1], *updated, *inserted])


@pytest.fixture
def fed_export(tmp_path) -> str:
    """Export the closed cases with a change feed that updates the score of the first 60."""
    records = make_closed_cases()
    records[VALUE_FEED].extend(
        (n, at("02-01"), "upsert", 2 * n, 12, "6", "x", None, at("02-01"))
        for n in range(60)
    )
    return records.export(tmp_path)


def test_values_of_unprocessed_cases_are_filtered_at_scan(spark, fed_export):
    values_df = ingest_and_refresh(spark, fed_export)
    plan = get_query_plan(values_df)
    assert plan.count("BroadcastHashJoin LeftSemi") == plan.count(") Scan parquet") > 0
    assert shuffle_keys(values_df) == [[EVENT], [EVENT]]
    assert_matches_sql(values_df, specification("ingest_and_refresh"), fed_export)


def test_streaming_refresh_joins_values_to_events_without_shuffle_by_element(
    spark, fed_export
):
    values_df = streaming_refresh(spark, fed_export)
    assert set(map(tuple, shuffle_keys(values_df))) == {(ENROLLMENT,), (EVENT,)}
    assert values_df.filter("dataelementid = 58 AND value = '1'").count() == NUM_CASES


def test_fetching_many_cases_broadcasts_bitmaps_instead_of_ids(
    spark, fed_export, output
):
    store_tracker(spark, fed_export, output)
    with session_settings(spark, {BROADCAST_SETTING: "500"}):
        fetched_df = fetch_case_records(spark, output, range(NUM_CASES))
    assert re.findall(
        r"\) BroadcastExchange\nInput \[\d+\]: \[(\w+)", get_query_plan(fetched_df)
    ) == ["_word"]
    assert_same_rows(
        fetched_df.selectExpr(EVENT, "size(data_values)"),
        [(n, 2 - n % 2) for n in range(2 * NUM_CASES)],
    )


def test_key_set_too_large_for_prefilter_still_filters_by_event_at_scan(spark):
    df = spark.range(8000).selectExpr("id DIV 8 AS event", "id % 8 AS element")
    keys = KeySet.of(df.filter("event % 2 = 0 AND element < 6"))
    matched_df = keys.narrow(df)
    assert keys.sieve is None and "BroadcastHashJoin LeftSemi" in get_query_plan(
        matched_df
    )
    assert_same_rows(matched_df, keys.rows)


def test_first_incremental_run_shares_shuffle_between_edits_and_enrollment_lookup(
    spark, fed_export, output, value_writes
):
    with session_settings(spark, {RANGED_ROWS_SETTING: "250"}):
        result = run_incremental(
            spark, fed_export, output, at("02-01"), COUNT_RULE_PACK
        )
    assert shuffle_keys(*value_writes) == [[EVENT], [EVENT]]
    assert result.read(VALUES).count() == 4 * NUM_CASES


@pytest.mark.parametrize("copies", [1, 500])
def test_diff_rows_uses_one_shuffle_after_deduplicating_hot_keys(spark, copies):
    first_row, *other_rows = make_closed_cases()[VALUES]
    snapshots = [
        [first_row] * copies + other_rows,
        [(0, 12, "6", *first_row[3:]), *other_rows[:-1]],
    ]
    with session_settings(spark, {HOT_KEY_SETTING: "100"}):
        changes_df = diff_rows(
            *(spark.createDataFrame(rows, VALUES.ddl) for rows in snapshots), VALUES
        )
    assert [
        keys for keys in shuffle_keys(changes_df) if set(keys) != set(VALUES.columns)
    ] == [[EVENT]]
    assert len(shuffle_keys(changes_df)) == (2 if copies > 100 else 1)
    assert_same_rows(
        changes_df.select(EVENT, "change"),
        [(0, "updated"), (2 * NUM_CASES - 1, "removed")],
    )


def test_large_key_set_computes_ranges_in_one_pass(spark, monkeypatch):
    keys = KeySet.of(spark.range(2000))
    take_calls = []
    original_take = type(keys.rows).take
    monkeypatch.setattr("caseloom.runtime.spans._MAX_SPANS", 10)
    monkeypatch.setattr(
        type(keys.rows),
        "take",
        lambda rows, count: take_calls.append(count) or original_take(rows, count),
    )
    assert all(keys.spans.touch(key, key) for key in range(2000))
    assert len(take_calls) == 1


def test_on_demand_run_sorts_values_only_after_shuffle(
    spark, fed_export, output, value_writes
):
    result = run_pack(spark, fed_export, output, pack=COUNT_RULE_PACK)
    assert re.findall(
        r"^\(\d+\) (Exchange|Sort)\b", get_query_plan(*value_writes), re.MULTILINE
    ) == ["Exchange", "Sort"]
    assert result.read(VALUES).count() == 4 * NUM_CASES


def test_restart_reuses_staged_values_shuffled_by_event(
    spark, fed_export, output, value_writes
):
    with session_settings(spark, {RANGED_ROWS_SETTING: "250"}):
        stage_incremental(spark, fed_export, output, at("02-01"), COUNT_RULE_PACK)
        result = run_incremental(
            spark, fed_export, output, at("02-01"), COUNT_RULE_PACK
        )
    assert list(map(shuffle_keys, value_writes)) == [[[EVENT], [EVENT]]]
    assert result.read(VALUES).count() == 4 * NUM_CASES


def test_single_element_reads_do_not_broadcast_large_increment(
    spark, fed_export, output
):
    store_tracker(spark, fed_export, output)
    with session_settings(spark, {BROADCAST_SETTING: "500"}):
        scores_df = get_element_values(
            ingest_values(spark, fed_export, fed_export, output).tracker, "TK_MH12"
        )
    plan = get_query_plan(scores_df)
    assert set(re.findall(r"\) BroadcastExchange\nInput \[\d+\]: \[(\w+)", plan)) == {
        "_word"
    }
    assert plan.count("EqualTo(dataelementid,12)") == plan.count(") Scan parquet")
    assert_same_rows(
        scores_df.groupBy("value").count(), [("6", 60), ("5", NUM_CASES - 60)]
    )


def test_initial_load_skips_shuffle_for_unchanged_values(
    spark, tmp_path, output, value_writes
):
    records = make_closed_cases()
    records[VALUES].extend(records[VALUES][::7])
    values_df = run_pack(
        spark, records.export(tmp_path), output, pack=COUNT_RULE_PACK
    ).read(VALUES)
    assert "BroadcastHashJoin LeftAnti" in get_query_plan(*value_writes)
    assert shuffle_keys(*value_writes) == [[EVENT]]
    assert_same_rows(
        values_df.filter("dataelementid <> 58"), make_closed_cases()[VALUES]
    )
    counts_df = values_df.filter("dataelementid = 58").select(EVENT, "value")
    assert_same_rows(counts_df, [(2 * case + 1, "1") for case in range(NUM_CASES)])


@pytest.mark.parametrize("spacing", [3, 10**6], ids=["neighbours", "far_apart"])
def test_rewrite_values_matches_apply_edits_for_dense_and_sparse_ids(spark, spacing):
    old_fields = ("old", True, "nurse", at("01-01"), at("01-02"))
    new_fields = ("new", "doctor", at("02-01"), at("02-02"))
    events = [None, *range(-100 * spacing, 100 * spacing, spacing)]
    ops = ["upsert", "amend", "replace", "delete"]
    stored = [
        (event, element, *old_fields)
        for event in events
        for element in (None, -1, 0, 63, 64, 2**40)
    ]
    keys = [(event, 0) for event in events] + [
        (event, element) for event in events[::3] for element in (None, 63, 7)
    ]
    values_df = spark.createDataFrame(stored + stored[::17], VALUES.ddl)
    edits_df = spark.createDataFrame(
        [(n, None, ops[n % 4], *key, *new_fields) for n, key in enumerate(keys)],
        VALUE_FEED.ddl,
    )
    rewritten_df = rewrite_values(values_df, edits_df)
    assert ("LeftAnti" in get_query_plan(rewritten_df)) == (spacing == 3)
    assert_same_rows(rewritten_df, apply_edits(values_df, edits_df))


def test_case_facts_over_many_events_filter_unrelated_values_at_scan(spark, fed_export):
    facts = CaseFacts(
        select_due_cases(
            open_tracker(spark, fed_export), "IndivCare01", None, ["TK_MH36"]
        ).tracker
    )
    ages_df = facts.select(age=facts.first(Field("IndClosure1", "TK_MH36")).text)
    assert "BroadcastHashJoin LeftSemi" in get_query_plan(ages_df)
    assert_same_rows(ages_df, [(case, "30") for case in range(NUM_CASES)])


def test_bitmap_row_covers_256_consecutive_ids(spark):
    df = spark.range(-25 * 256, 25 * 256)
    keys = KeySet.of(df.filter("id % 7 = 0"))
    assert not shuffle_keys(keys.narrow(df))
    assert_same_rows(keys.narrow(df), keys.rows)


@pytest.mark.parametrize("rows_per_core", [100, 300])
def test_initial_load_sort_partitions_scale_with_row_count(
    spark, tmp_path, output, value_writes, rows_per_core
):
    records = make_closed_cases()
    num_extra_rows = rows_per_core * spark.sparkContext.defaultParallelism
    records[VALUES].extend(
        (-n - 1, *records[VALUES][0][1:]) for n in range(num_extra_rows)
    )
    with session_settings(
        spark,
        {HOT_KEY_SETTING: "100", SORT_ROWS_SETTING: "100", RANGED_ROWS_SETTING: "1000"},
    ):
        result = run_incremental(
            spark, records.export(tmp_path), output, at("02-01"), COUNT_RULE_PACK
        )
    partition_counts = re.findall(
        rf"hashpartitioning\({EVENT}#\w+, (\d+)\)", get_query_plan(*value_writes)
    )
    assert partition_counts == [str((4 * NUM_CASES + num_extra_rows) // 100)] * 2
    assert_same_rows(result.read(VALUES).filter("dataelementid <> 58"), records[VALUES])


AUTO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "10m"}


def get_broadcast_columns(rows) -> list[str]:
    """Return the first input column of each broadcast exchange in the query plan."""
    return re.findall(
        r"\) BroadcastExchange\nInput \[\d+\]: \[(\w+)", get_query_plan(rows)
    )


def test_keys_over_row_limit_are_not_broadcast_despite_small_files(spark, output):
    values_df = spark.range(2000).selectExpr(
        f"id DIV 40 AS {EVENT}", "id % 40 AS dataelementid"
    )
    keys_df = write_table(values_df.filter(f"{EVENT} % 2 = 0"), output)
    with session_settings(spark, AUTO_BROADCAST_CONF):
        for matched_df in (
            get_edited_rows(values_df, keys_df),
            KeySet.of_stored(keys_df).narrow(values_df),
        ):
            assert set(get_broadcast_columns(matched_df)) <= {"_word"}
            assert_same_rows(matched_df, keys_df)


def test_timestamps_of_large_change_set_are_not_broadcast(
    spark, fed_export, output, monkeypatch
):
    broadcasts = []

    def spy_write_part(rows, table, *args):
        if table.name == EVENTS.name:
            broadcasts.append(get_broadcast_columns(rows))
        return write_part(rows, table, *args)

    monkeypatch.setattr("caseloom.sources.store.write_part", spy_write_part)
    with session_settings(spark, AUTO_BROADCAST_CONF):
        result = run_pack(spark, fed_export, output, pack=COUNT_RULE_PACK)
    assert broadcasts == [[]]
    assert_same_rows(result.read(EVENTS), make_closed_cases()[EVENTS])
