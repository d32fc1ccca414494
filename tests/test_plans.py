"""Tests for the physical plan properties that determine how the jobs scale."""

import re

import pytest
from pyspark.sql import DataFrame

from caseloom.operators import queries as operators
from caseloom.operators.edits import apply_edits, get_edited_rows
from caseloom.operators.enrollments import select_due_cases
from caseloom.operators.facts import Field
from caseloom.plans.ingest import ingest_values
from caseloom.quality import queries as quality
from caseloom.reports import queries as reports
from caseloom.rules import queries as rules
from caseloom.rules.engine import derive, malformed_numbers
from caseloom.rules.generic import CopyFirst, CountValues
from caseloom.rules.individual_care import INDIVIDUAL_CARE_PACK
from caseloom.runtime.broadcast import BROADCAST_SETTING
from caseloom.runtime.keys import KeySet
from caseloom.runtime.skew import HOT_KEY_SETTING
from caseloom.schema import ENROLLMENT, EVENT, VALUE_FEED, VALUES
from caseloom.sources.store import Snapshot, open_tracker
from tests.compare import assert_same_rows
from tests.settings import session_settings


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


@pytest.mark.usefixtures("as_if_large")
def test_shuffle_and_scan_counts_do_not_grow_with_rule_count(
    spark, messy_export, plan_of
):
    def build_plan(field_count: int) -> str:
        rule_list = [
            rule_cls(
                source=Field("IndConsult1", f"TK_MH{number}"),
                target=Field("IndClosure1", f"TK_MH{offset + number}"),
            )
            for number in range(1, field_count + 1)
            for rule_cls, offset in [(CopyFirst, 30), (CountValues, 60)]
        ]
        return plan_of(derive(open_tracker(spark, messy_export), rule_list).changes)

    few_rules_plan = build_plan(1)
    many_rules_plan = build_plan(15)
    assert count_shuffles(many_rules_plan) == count_shuffles(few_rules_plan)
    assert many_rules_plan.count("Scan parquet") == few_rules_plan.count("Scan parquet")


def test_code_and_stage_filters_are_pushed_down_as_ids(spark, messy_export, plan_of):
    plan = plan_of(rules.ever_referred(spark, messy_export))
    assert "EqualTo(dataelementid,61)" in plan
    assert "In(programstageid, [2,3])" in plan
    assert (
        "ReadSchema: struct<programstageinstanceid:bigint,dataelementid:bigint,lastupdated:timestamp_ntz>"
        in plan
    )


def test_apply_edits_shuffles_values_once(spark, messy_export, plan_of):
    snapshot = Snapshot.open(spark, messy_export)
    assert (
        count_shuffles(
            plan_of(apply_edits(snapshot.read(VALUES), snapshot.read(VALUE_FEED)))
        )
        == 1
    )


@pytest.mark.parametrize("route", ["spark", "as_if_large"])
def test_rules_reuse_filtered_values_and_ranking(
    spark, messy_export, plan_of, request, route
):
    request.getfixturevalue(route)
    pack = INDIVIDUAL_CARE_PACK
    tracker = select_due_cases(
        open_tracker(spark, messy_export), pack.program, None, pack.codes
    ).tracker
    assert tracker.values.join(tracker.events, EVENT, "left_anti").isEmpty()
    assert tracker.values.filter(f"NOT {tracker.elements.among(*pack.codes)}").isEmpty()
    derivation = derive(tracker, pack.rules)
    for df in (
        derivation.changes,
        malformed_numbers(tracker, derivation.number_checks),
    ):
        assert not re.findall("Scan parquet|Window", plan_of(df))


def test_broadcast_keys_are_not_salted(spark, messy_export, plan_of):
    tracker = open_tracker(spark, messy_export)
    with session_settings(spark, {HOT_KEY_SETTING: "12"}):
        plan = plan_of(
            tracker.events_of(KeySet.of(tracker.enrollments.select(ENROLLMENT)))
        )
    assert "BroadcastHashJoin LeftSemi" in plan and "_salt" not in plan


def test_lookup_filter_is_pushed_down_to_every_table_part(
    spark, messy_export, output, plan_of
):
    for _ in range(3):
        snapshot = ingest_values(spark, messy_export, messy_export, output)
    keys = KeySet.of(snapshot.read(VALUE_FEED).select(EVENT).filter(f"{EVENT} % 3 = 0"))
    plan = plan_of(snapshot.read(VALUES, keys))
    scan_count = len(re.findall(r"^\(\d+\) Scan parquet", plan, re.MULTILINE))
    assert (
        plan.count("BroadcastHashJoin LeftSemi")
        == plan.count(f"GreaterThanOrEqual({EVENT}")
        == scan_count
    )
    assert_same_rows(
        snapshot.read(VALUES, keys),
        snapshot.read(VALUES).join(keys.rows, EVENT, "left_semi"),
    )


def test_small_selection_filters_values_without_shuffle(spark, messy_export, plan_of):
    plan = plan_of(
        select_due_cases(
            open_tracker(spark, messy_export), "GroupCare01", None
        ).tracker.values
    )
    assert "BroadcastHashJoin LeftSemi" in plan
    assert count_shuffles(plan) == 0


@pytest.mark.usefixtures("as_if_large")
def test_large_selection_is_not_broadcast(spark, messy_export, plan_of):
    assert "Broadcast" not in plan_of(
        select_due_cases(
            open_tracker(spark, messy_export), "GroupCare01", None
        ).tracker.values
    )


@pytest.mark.usefixtures("as_if_large")
def test_few_cases_with_many_events_use_broadcast_join_for_values(
    spark, messy_export, plan_of
):
    rule = CopyFirst(
        source=Field("IndConsult1", "TK_MH13"), target=Field("IndClosure1", "TK_MH13")
    )

    def derive_changes(broadcast_limit: int) -> DataFrame:
        with session_settings(spark, {BROADCAST_SETTING: str(broadcast_limit)}):
            tracker = select_due_cases(
                open_tracker(spark, messy_export), "IndivCare01", None
            ).tracker
            assert tracker.bulky
            return derive(tracker, [rule]).changes

    broadcast_df = derive_changes(100)
    shuffle_df = derive_changes(0)
    assert "BroadcastHashJoin Inner" in plan_of(broadcast_df)
    assert_same_rows(broadcast_df, shuffle_df)


@pytest.mark.usefixtures("as_if_large")
def test_large_edit_batch_shuffles_only_values_of_frequently_edited_elements(
    spark, messy_export, plan_of
):
    values_df = Snapshot.open(spark, messy_export).read(VALUES)
    edited_df = values_df.filter(
        "dataelementid = 76 OR programstageinstanceid % 97 = 0"
    )
    with session_settings(spark, {BROADCAST_SETTING: str(edited_df.count() - 1)}):
        result_df = get_edited_rows(values_df, edited_df)
    assert (
        len(re.findall(r"(BroadcastHash|SortMerge)Join LeftSemi", plan_of(result_df)))
        == 2
    )
    assert count_shuffles(plan_of(result_df)) == 2
    assert_same_rows(result_df, edited_df)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "query",
    [
        *(
            rules.copy_first,
            rules.condition_at_exit,
            rules.count_to_all_events,
            operators.stage_events,
        ),
        *(
            operators.value_totals,
            operators.first_last_value,
            quality.double_entries,
            reports.outcomes_by_diagnosis,
        ),
    ],
)
def test_queries_avoid_single_task_stages_broadcasts_and_python_udfs(
    spark, messy_export, plan_of, monkeypatch, query
):
    # Lower the preload limit so that the metadata is also treated as too large to broadcast.
    monkeypatch.setattr("caseloom.sources.tracker._PRELOADED_NAMES", 50)
    assert not re.findall(
        "Window|SinglePartition|Broadcast|Cartesian|Python",
        plan_of(query(spark, messy_export)),
    )
