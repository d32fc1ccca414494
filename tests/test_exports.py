"""Test export diffs, rule version comparison, and delivery of changes to tables modified since the export."""

from dataclasses import replace

import pytest

from caseloom.plans.deliver import deliver_changes
from caseloom.plans.export_diff import diff_exports
from caseloom.plans.impact import compare_packs
from caseloom.rules.individual_care import INDIVIDUAL_CARE_PACK
from caseloom.rules.pack import RulePack
from caseloom.schema import EVENT, EVENTS, VALUES
from caseloom.sources.store import open_tracker
from tests.compare import assert_same_rows
from tests.records import CLOSURE, CONSULTATION, Records, at, make_example_case

COUNT_RULE_PACK = RulePack(
    "IndivCare01", INDIVIDUAL_CARE_PACK.rules_for("TK_MH58", "TK_MH52")
)


def test_diff_detects_silent_updates_and_hard_deletes(spark, tmp_path, output):
    old = (
        Records()
        .visit(1, CONSULTATION, "01-01", {12: "5", 13: None, 14: "1"})
        .visit(2, CLOSURE, "01-02", case=2)
    )
    new = (
        Records()
        .visit(1, CONSULTATION, "01-01", {12: "5 ", 13: None, 17: None})
        .visit(4, CLOSURE, "01-04", case=4)
    )
    for records in (old, new):
        records.visit(3, CLOSURE, "01-03", {36: "9"}, case=3)
    old[VALUES].append(old[VALUES][-1])
    diff = diff_exports(
        spark, old.export(tmp_path / "old"), new.export(tmp_path / "new"), output
    )
    assert_same_rows(
        diff.by_event.drop("value_changes"),
        [
            (1, "none", 1, 1, at("01-01"), at("01-01")),
            (2, "removed", 2, None, at("01-02"), None),
            (4, "inserted", None, 4, None, at("01-04")),
        ],
    )
    expected_changes = [
        (12, "updated", "5", "5 "),
        (14, "removed", "1", None),
        (17, "inserted", None, None),
    ]
    assert_same_rows(
        diff.by_event.selectExpr("inline(value_changes)"), expected_changes
    )
    assert_same_rows(
        spark.read.parquet(f"{output}/affected_enrollments"), [(1,), (2,), (4,)]
    )


def test_identical_exports_have_empty_diff(spark, messy_export, output):
    assert diff_exports(spark, messy_export, messy_export, output).by_event.isEmpty()


def test_compare_packs_reports_rule_change_and_downstream_effects(spark, tmp_path):
    tracker = open_tracker(spark, make_example_case().export(tmp_path))
    count_rule, followup_rule = COUNT_RULE_PACK.rules
    edited_pack = replace(
        COUNT_RULE_PACK,
        rules=(
            replace(count_rule, stages=("FirstVisit1", "IndConsult1")),
            followup_rule,
        ),
    )
    expected = [
        (1, 15, "TK_MH58", "changed", "3", "4"),
        (1, 15, "TK_MH52", "changed", "2", "3"),
    ]
    assert_same_rows(compare_packs(tracker, COUNT_RULE_PACK, edited_pack), expected)
    expected = [
        (1, 15, "TK_MH58", "changed", "3", "9"),
        (1, 15, "TK_MH52", "added", None, "8"),
    ]
    assert_same_rows(
        compare_packs(
            tracker,
            *(
                replace(COUNT_RULE_PACK, rules=(rule,))
                for rule in COUNT_RULE_PACK.rules
            ),
        ),
        expected,
    )
    assert compare_packs(tracker, COUNT_RULE_PACK, COUNT_RULE_PACK).isEmpty()


def _make_four_cases(age: str = "30", consultation_case: int = 3) -> Records:
    records = (
        Records()
        .visit(11, CONSULTATION, "03-01")
        .visit(31, CONSULTATION, "01-01", case=consultation_case)
    )
    for case in (1, 2, 3, 4):
        records.visit(
            10 * case,
            CLOSURE,
            "02-01",
            {58: "7", 36: age if case == 2 else "30"},
            case=case,
        )
    return records


def test_subsequent_delivery_writes_only_new_rows(spark, tmp_path, as_if_large):
    target = _make_four_cases().export(tmp_path / "live")
    count_pack, followup_pack = (
        replace(COUNT_RULE_PACK, rules=(rule,)) for rule in COUNT_RULE_PACK.rules
    )
    first = deliver_changes(
        spark, _make_four_cases().export(tmp_path), target, pack=count_pack
    )
    second = deliver_changes(spark, target, target, pack=followup_pack)
    assert second.parts(VALUES)[:-1] == first.parts(VALUES)
    added_df = (
        second.read(VALUES)
        .exceptAll(first.read(VALUES))
        .select(EVENT, "dataelementid", "value")
    )
    assert_same_rows(added_df, [(10 * case, 52, "0") for case in (1, 2, 3, 4)])
