"""Tests that range-partitioned outputs let fetches, incremental runs and micro-batches skip most unrelated rows."""

import re
from collections import Counter
from pathlib import Path
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from caseloom.operators.enrollments import enrolled_in
from caseloom.plans import ingest, maintenance
from caseloom.plans.fetch import fetch_case_records, store_tracker
from caseloom.plans.refresh import run_incremental, run_pack
from caseloom.plans.writes import RULE_CHANGES
from caseloom.rules.individual_care import INDIVIDUAL_CARE_PACK
from caseloom.rules.pack import RulePack
from caseloom.runtime import spans as spans_module
from caseloom.runtime.broadcast import BROADCAST_SETTING
from caseloom.runtime.keys import After, KeySet
from caseloom.runtime.spans import Spans
from caseloom.schema import (
    ENROLLMENT,
    EVENT,
    EVENT_FEED,
    EVENTS,
    VALUE_FEED,
    VALUES,
    Table,
)
from caseloom.sources import store
from caseloom.sources.parquet import file_name
from caseloom.sources.ranges import (
    RANGE,
    RANGED_ROWS_SETTING,
    filing_column,
    read_part,
    write_part,
)
from caseloom.sources.store import Draft, as_exported, open_tracker
from caseloom.streaming import ingest as ingest_streams
from caseloom.streaming import monitors, refresh
from caseloom.streaming.runner import StreamSetup
from tests.compare import assert_same_rows
from tests.records import CLOSURE, CONSULTATION, Records, at, write_rows
from tests.settings import session_settings

COUNT_RULE_PACK = RulePack(
    "IndivCare01", INDIVIDUAL_CARE_PACK.rules_for("TK_MH39", "TK_MH58")
)
CASES, WALK_IN = 400, -(2**40)


def clinic() -> Records:
    """Build four-event cases interleaved with the visits of one hot-key case, and copy all rows to the feeds."""
    records = Records()
    for case in range(1, CASES + 1):
        for visit, stage in enumerate([CONSULTATION] * 3 + [CLOSURE]):
            records.visit(
                10 * case + visit,
                stage,
                f"01-0{visit + 1}",
                {12: str(9 - visit), 36: "30"},
                case=case,
            )
        if case % 2:
            records.visit(
                10 * case + 5, CONSULTATION, "01-05", {12: "1", 36: "30"}, case=WALK_IN
            )
    records[EVENT_FEED].extend(
        (seq, at("02-01"), *row) for seq, row in enumerate(records[EVENTS])
    )
    for seq, (*key, value, _, author, created, last_updated) in enumerate(
        records[VALUES]
    ):
        records[VALUE_FEED].append(
            (seq, at("02-02"), "upsert", *key, value, author, created, last_updated)
        )
    return records


def write_small_batch(feed_dir: Path) -> str:
    """Write updates to the oldest and newest cases, so that a single min/max ID filter would prune nothing."""
    events = [
        (10 * case, case, CONSULTATION, at("01-01"), at("01-01"), at("04-01"), False)
        for case in (1, CASES)
    ]
    changes = {
        EVENTS.name: events,
        EVENT_FEED.name: [(10**6 + row[0], at("04-01"), *row) for row in events],
        VALUE_FEED.name: [
            (10**6 + row[0], at("04-01"), "upsert", row[0], 12, "20", "x", None, None)
            for row in events
        ],
    }
    for table in (EVENTS, EVENT_FEED, VALUE_FEED):
        write_rows(
            feed_dir / file_name(table) / "small.parquet", table, changes[table.name]
        )
    return str(feed_dir)


@pytest.fixture(scope="module", autouse=True)
def small_ranges(spark):
    with session_settings(spark, {RANGED_ROWS_SETTING: "200"}):
        yield


@pytest.fixture(scope="module")
def export(tmp_path_factory) -> str:
    return clinic().export(tmp_path_factory.mktemp("clinic"))


@pytest.fixture
def watch_scans(monkeypatch):
    """Return a function that starts scan tracking.

    Once it is called, full scans of large tables fail and the maximum rows scanned by a lookup are recorded per table.
    """
    max_scanned = Counter()

    def tracked_read_part(spark, table, part, lookup=None):
        df = read_part(spark, table, part, lookup)
        if table.filed_by and lookup:
            max_scanned[table.name] = max(max_scanned[table.name], df.count())
        elif table.filed_by and df.count() >= 200:
            return df.filter(f"raise_error('{table.name} was scanned whole') IS NULL")
        return df

    def start_tracking() -> Counter:
        monkeypatch.setattr(store, "read_part", tracked_read_part)
        return max_scanned

    return start_tracking


def keys(spark, column: str, *ids: int) -> KeySet:
    return KeySet.of(spark.createDataFrame([(key,) for key in ids], f"{column} long"))


@given(
    st.lists(st.integers(-20, 20), unique=True, max_size=12),
    st.integers(-25, 25),
    st.integers(0, 6),
)
def test_spans_match_exactly_the_overlapping_ranges(points, low, width):
    bounds = list(zip(sorted(points)[::2], sorted(points)[1::2]))
    assert Spans(bounds).touch(low, low + width) == any(
        start <= low + width and low <= end for start, end in bounds
    )


def test_spans_cover_all_keys_within_span_limit_and_preserve_gaps(spark, monkeypatch):
    monkeypatch.setattr(spans_module, "_MAX_SPANS", 8)
    ids = [-(2**63), -1, *range(1000, 1200), 2**63 - 1]
    df = spark.createDataFrame([(key,) for key in ids], "id long")
    spans = Spans.covering(df, "id")
    assert len(spans.ends) <= 8 and not spans.touch(2000, 2**62)
    assert_same_rows(spans.narrow(df.union(spark.range(5000, 5010)), "id"), df)


def test_lookups_match_filter_for_arbitrary_ids_after_upserts_and_deletes(
    spark, export, output
):
    columns = {"id": "bigint", "owner": "bigint", "stamp": "timestamp_ntz"}
    table = Table(
        "moving", columns, ("id",), optional=True, filed_by=("owner", "id", "stamp")
    )
    rng, rows_by_id = Random(1), {}
    ids = [
        -(2**63),
        2**63 - 1,
        *range(300),
        *(rng.randrange(-(2**63), 2**63) for _ in range(300)),
    ]
    owners = [*[7] * 30, *ids[::10]]
    timestamps = [None, at("01-01"), at("03-01 10:00"), at("03-01 10:01"), at("06-01")]
    draft = Draft(spark, export, output)
    for batch_size in (len(ids), 250, 20):
        rows = [
            (key, rng.choice(owners), rng.choice(timestamps))
            for key in rng.sample(ids, batch_size)
        ]
        deleted_ids = rng.sample(ids, 30)
        draft.upsert(
            table,
            spark.createDataFrame(rows, table.ddl),
            keys(spark, "id", *deleted_ids).rows,
        )
        rows_by_id = {
            key: row for key, row in rows_by_id.items() if key not in deleted_ids
        } | {r[0]: r for r in rows}
    snapshot = draft.commit()
    lookup_ids = [7, *ids[:2], *rng.sample(ids, 80)]
    assert list(map(filing_column, snapshot.parts(table))) == ["owner", "owner", None]
    for index, column in enumerate(["id", "owner"]):
        result_df = snapshot.read(table, keys(spark, column, *lookup_ids))
        assert_same_rows(
            result_df, [row for row in rows_by_id.values() if row[index] in lookup_ids]
        )
    newer_rows = [row for row in rows_by_id.values() if row[2] in timestamps[3:]]
    assert_same_rows(snapshot.read(table, After("stamp", timestamps[2])), newer_rows)
    assert snapshot.read(table, keys(spark, "id")).isEmpty()


@pytest.mark.parametrize("kind", ["int", "bigint"])
def test_key_set_above_broadcast_limit_prefilters_most_rows_before_shuffle(spark, kind):
    df = (
        spark.range(-10_000, 10_000)
        .union(spark.range(2**40, 2**40 + 5))
        .selectExpr("id", "id % 3 AS part")
    )
    matching_df = df.filter("id % 50 = 0")
    with session_settings(spark, {BROADCAST_SETTING: "100"}):
        key_set = KeySet.of(matching_df.selectExpr(f"{kind}(id) AS id", "part"))
        assert not key_set.few and key_set.sieve.words.count() <= 100
        assert key_set.sieve.sift(df).count() < df.count() / 20
        assert_same_rows(key_set.narrow(df.union(df)), matching_df.union(matching_df))
        assert_same_rows(key_set.leading.narrow(df), matching_df)
        assert KeySet.of(df).sieve is None


def test_program_lookup_for_few_cases_avoids_shuffle(spark, export, capsys):
    cases_df = spark.createDataFrame(
        [(1,), (1,), (CASES,), (10**9,), (None,)], f"{ENROLLMENT} long"
    )
    tracker = open_tracker(spark, export)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        enrolled_df = enrolled_in(tracker, cases_df, "IndivCare01")
        enrolled_df.explain("formatted")
    plan = capsys.readouterr().out
    assert f"LessThanOrEqual({ENROLLMENT},1))" in plan
    assert not re.search(r"^\(\d+\) Exchange", plan, re.MULTILINE)
    assert_same_rows(enrolled_df, [(1,), (CASES,)])
    assert enrolled_in(tracker, cases_df, "GroupCare01").isEmpty()


def test_hot_key_is_split_across_range_partitions(spark, tmp_path):
    table = Table(
        "skewed", {"id": "bigint", "owner": "bigint"}, ("id",), filed_by=("owner",)
    )
    part = write_part(
        spark.range(2000).selectExpr("id", "IF(id % 2 = 0, 0, id) AS owner"),
        table,
        f"{tmp_path}/part",
    )
    assert (
        spark.read.parquet(part)
        .groupBy(RANGE)
        .count()
        .selectExpr("max(count)")
        .first()[0]
        < 300
    )


def test_scans_of_values_events_and_journals_have_partition_filters(
    spark, export, output, capsys
):
    store_tracker(spark, export, output)
    ingest_streams.follow_values(
        StreamSetup(spark, export, export, output)
    ).awaitTermination()
    snapshot = ingest.ingest_events(spark, export, export, output)
    event_keys = keys(spark, EVENT, 10, 10 * CASES)
    lookups = [
        (VALUES, event_keys),
        (EVENTS, event_keys),
        (EVENTS, keys(spark, ENROLLMENT, 1, CASES)),
    ]
    for table, lookup in [*lookups, (ingest_streams.VALUE_JOURNAL, event_keys)]:
        snapshot.read(table, lookup).explain("formatted")
        plan = capsys.readouterr().out
        partition_filters = re.findall(
            rf"PartitionFilters: \[.*{RANGE}#\d+ IN \(([\d,]+)\)", plan
        )
        assert (
            len(partition_filters)
            == len(re.findall(r"^\(\d+\) Scan parquet", plan, re.MULTILINE))
            > 0
        )
        assert {len(range_ids.split(",")) for range_ids in partition_filters} == {2}


def test_fetch_scans_only_requested_cases_after_update(
    spark, export, output, tmp_path, watch_scans
):
    store_tracker(spark, export, output)
    ingest.ingest_feeds(spark, export, export, output)
    updates = Records()
    updates[EVENT_FEED].append(
        (1, at("04-01"), 21, 1, CONSULTATION, None, None, None, True)
    )
    updates[VALUE_FEED].extend(
        (n, at("04-01"), "delete", 10, n, None, None, None, None) for n in (12, 36)
    )
    ingest.ingest_feeds(spark, export, updates.export(tmp_path), output)

    max_scanned = watch_scans()
    fetched = fetch_case_records(
        spark, output, [1, CASES, CASES, None, 10**9]
    ).selectExpr(EVENT, "get(data_values, 0).value")
    last_case_rows = [(10 * CASES + visit, str(9 - visit)) for visit in range(4)]
    assert_same_rows(
        fetched,
        [(10, None), (11, "8"), (12, "7"), (13, "6"), (21, "8"), *last_case_rows],
    )
    # The reassigned event is still stored with its original case, but no other rows of that case are scanned.
    assert max_scanned == {EVENTS.name: 2 * 4 + 1, VALUES.name: 2 * 8 + 2}
    assert (
        fetch_case_records(spark, output, [1])
        .filter(f"{EVENT} = 10")
        .first()
        .data_values
        == []
    )
    assert (
        fetch_case_records(spark, output, [2]).count() == 3
        and fetch_case_records(spark, output, []).isEmpty()
    )


def test_values_of_hot_key_case_are_colocated_after_compaction(spark, export, output):
    store_tracker(spark, export, output)
    before = ingest.ingest_feeds(spark, export, export, output)
    compacted = maintenance.compact(spark, output)
    assert_same_rows(compacted.read(VALUES), before.read(VALUES))
    df = spark.read.parquet(*compacted.parts(VALUES))
    hot_key_ranges, total_ranges = df.selectExpr(
        f"count(DISTINCT IF({EVENT} % 10 = 5, {RANGE}, NULL))", f"max({RANGE}) + 1"
    ).first()
    assert hot_key_ranges <= total_ranges / 5


def test_event_lookup_in_hot_key_case_scans_only_requested_events(
    spark, export, output, watch_scans
):
    snapshot = store_tracker(spark, export, output)
    max_scanned = watch_scans()
    first_and_last = keys(spark, EVENT, 15, 10 * CASES - 5)
    assert [
        snapshot.read(table, first_and_last).count() for table in (EVENTS, VALUES)
    ] == [2, 4]
    assert max_scanned == {EVENTS.name: 2, VALUES.name: 4}


def test_incremental_run_scans_only_due_cases(
    spark, export, output, tmp_path, watch_scans
):
    run_incremental(spark, export, output, at("03-01"), COUNT_RULE_PACK)
    max_scanned = watch_scans()
    ingest.ingest_feeds(spark, export, write_small_batch(tmp_path / "feeds"), output)
    changes = run_incremental(spark, export, output, at("05-01"), COUNT_RULE_PACK).read(
        RULE_CHANGES
    )
    assert_same_rows(
        changes.filter("code = 'TK_MH39'").select(ENROLLMENT, "value"),
        [(1, "13"), (CASES, "13")],
    )
    assert max_scanned[VALUES.name] and max(max_scanned.values()) <= 20


def test_newer_export_is_diffed_only_for_changed_events(
    spark, export, output, tmp_path, monkeypatch
):
    run_incremental(spark, export, output, at("03-01"), COUNT_RULE_PACK)
    records, max_scanned = clinic(), Counter()
    records[VALUES].extend(records[VALUES][100:900])
    run_incremental(
        spark, records.export(tmp_path), output, at("04-01"), COUNT_RULE_PACK
    )

    def tracked_read_part(spark, table, part, lookup=None):
        df = read_part(spark, table, part, lookup)
        if filing_column(part):
            max_scanned[table.name] = max(max_scanned[table.name], df.count())
        return df

    monkeypatch.setattr(store, "read_part", tracked_read_part)
    for case in (1, CASES):
        records.visit(
            10 * case + 6, CONSULTATION, "01-09", {12: "2"}, case=case, stamp="04-15"
        )
    records[VALUES][0] = (10, 12, "12", *records[VALUES][0][3:])
    changes = run_incremental(
        spark, records.export(tmp_path), output, at("05-01"), COUNT_RULE_PACK
    ).read(RULE_CHANGES)
    assert_same_rows(
        changes.filter("code = 'TK_MH39'").select(ENROLLMENT, "value"),
        [(1, "10"), (CASES, "7")],
    )
    assert (
        max_scanned[VALUES.name]
        and max_scanned[as_exported(VALUES).name]
        and max(max_scanned.values()) <= 20
    )


def test_one_off_job_defers_partitioning_to_first_scheduled_run(spark, export, output):
    one_off = run_pack(spark, export, output, pack=COUNT_RULE_PACK)
    scheduled = run_incremental(spark, export, output, at("03-01"), COUNT_RULE_PACK)
    for table in (EVENTS, VALUES):
        assert [
            filing_column(snapshot.parts(table)[0]) for snapshot in (one_off, scheduled)
        ] == [None, ENROLLMENT]
        assert_same_rows(scheduled.read(table), one_off.read(table))


@pytest.mark.parametrize(
    "job",
    [
        ingest_streams.follow_values,
        lambda setup: ingest_streams.follow_feeds(setup, COUNT_RULE_PACK),
        lambda setup: refresh.follow_events(setup, COUNT_RULE_PACK),
        monitors.follow_case_counters,
        monitors.follow_minute_loads,
        monitors.follow_silent_edits,
    ],
    ids=["values", "feeds", "events", "case_counters", "minute_loads", "silent_edits"],
)
def test_small_micro_batch_scans_only_affected_keys(
    spark, export, output, tmp_path, watch_scans, job
):
    setup = StreamSetup(spark, export, str(tmp_path / "feeds"), output)
    records = clinic()
    for table in (EVENTS, EVENT_FEED, VALUE_FEED):
        write_rows(
            Path(setup.feeds, file_name(table), "backlog.parquet"),
            table,
            records[table],
        )
    job(setup).awaitTermination()
    write_small_batch(Path(setup.feeds))
    max_scanned = watch_scans()
    job(setup).awaitTermination()
    assert setup.current().manifest.version == 2 and 0 < max(max_scanned.values()) <= 20
