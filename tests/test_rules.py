"""Tests for sequential rule evaluation and rule pack validation."""

import json
from dataclasses import dataclass
from datetime import timedelta
from functools import partial, reduce

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from caseloom.operators.edits import apply_edits, raise_event_stamps
from caseloom.operators.facts import Field
from caseloom.operators.stages import get_single_event_dates
from caseloom.rules.case import Case, CaseRule, Write
from caseloom.rules.clinical import SessionMode, TotalBeneficiaries
from caseloom.rules.engine import resolve_element_ids, derive, malformed_numbers
from caseloom.rules.generic import (
    CopyFirst,
    CopyLast,
    CountEvents,
    DaysBetween,
    FirstMinusLast,
    NumberEvents,
    Ratio,
    SumValues,
)
from caseloom.rules.individual_care import INDIVIDUAL_CARE_PACK
from caseloom.rules.pack import InvalidPackError, RulePack
from caseloom.rules.single_source import CopyToAll, evaluate_stage_rules
from caseloom.runtime.scratch import materialize
from caseloom.schema import ELEMENTS, EVENTS
from caseloom.sources.store import open_tracker
from caseloom.sources.tracker import UnresolvedName
from tests.compare import assert_same_rows
from tests.records import CLOSURE, CONSULTATION, INTAKE, Records, at, make_example_case

intake, visit, closure = (
    partial(Field, stage) for stage in ("FirstVisit1", "IndConsult1", "IndClosure1")
)
DELETED = (None, None)


@pytest.fixture
def changes_for(spark, tmp_path):
    """Return a function that evaluates rules on records and maps (event ID, element number) to (value, timestamp)."""

    def evaluate(records: Records, rules=INDIVIDUAL_CARE_PACK.rules) -> dict:
        rows = derive(
            open_tracker(spark, records.export(tmp_path)), rules
        ).changes.collect()
        return {
            (row.programstageinstanceid, int(row.code.removeprefix("TK_MH"))): (
                row.value,
                row.lastupdated,
            )
            for row in rows
        }

    return evaluate


def test_full_case_matches_manually_computed_results(changes_for):
    admitted, first, second, last, closed = map(
        at, ["01-02", "01-05", "01-12", "01-20", "02-02"]
    )
    closure_changes = {
        **{
            5: ("F32", admitted),
            6: ("E1", admitted),
            1: DELETED,
            24: ("31", closed),
            23: ("15.5", closed),
        },
        **{
            14: ("2", last),
            38: ("3", last),
            39: ("8", last),
            58: ("3", last),
            52: ("2", last),
            75: ("2", last),
        },
        **{
            74: ("1", second),
            72: ("true", second),
            73: ("true", second),
            77: ("true", second),
        },
        **{
            54: ("2", last),
            68: ("2", last + timedelta(milliseconds=103)),
            21: ("2", last),
        },
    }
    intake_changes = {11: ("2", first), 10: ("1", first), 13: ("5", first), 61: DELETED}
    assert changes_for(make_example_case()) == {
        **{(15, element): change for element, change in closure_changes.items()},
        **{(10, element): change for element, change in intake_changes.items()},
        **{
            (10 + number, 76): (str(number), last + timedelta(milliseconds=number))
            for number in (1, 2, 3)
        },
    }


def test_later_rules_see_upserts_deletes_and_existing_values(changes_for):
    records = (
        Records()
        # Without a first visit, length of care is not computed, so the ratio uses the stored value.
        .visit(1, CONSULTATION, "01-01")
        .visit(2, CONSULTATION, "01-01")
        .visit(3, CONSULTATION, None)
        .visit(4, CLOSURE, "02-01", {24: "9"})
        # The first closure's rating is deleted, so the outcome falls back to the second closure's rating.
        .visit(5, CONSULTATION, "01-01", {12: "0"}, case=2)
        .visit(6, CONSULTATION, "01-02", case=2)
        .visit(7, CLOSURE, "02-01", {14: "6"}, case=2)
        .visit(8, CLOSURE, "03-01", {14: "2"}, case=2)
        # A copy rule advances the first visit's timestamp, which the length of care then inherits.
        .visit(9, INTAKE, "01-01", case=3)
        .visit(10, CONSULTATION, "01-02", {10: "1"}, case=3, stamp="06-01")
        .visit(11, CLOSURE, "01-03", case=3)
        # A case with only a closure gets zero counts with null timestamps, and no session mode.
        .visit(12, CLOSURE, "01-03", {54: "1", 75: "4"}, case=4)
    )
    changes = changes_for(records)
    assert (4, 24) not in changes
    assert changes[4, 23] == ("4.5", at("02-01"))
    assert [changes[event, 76][0] for event in (1, 2, 3)] == ["1", "1", "3"]
    assert (changes[7, 14], changes[7, 21]) == (DELETED, ("2", at("03-01")))
    assert changes[11, 24] == ("2", at("06-01"))
    assert (changes[12, 58], changes[12, 72], changes[12, 54]) == (
        ("0", None),
        ("false", None),
        DELETED,
    )


def test_rule_chain_matches_applying_rules_sequentially(spark, messy_export):
    rules = [
        NumberEvents(target=visit("TK_MH76")),
        FirstMinusLast(
            first=intake("TK_MH13"), last=visit("TK_MH13"), target=visit("TK_MH38")
        ),
        CopyFirst(source=visit("TK_MH38"), target=closure("TK_MH75")),
        SessionMode(
            face_to_face=closure("TK_MH75"),
            remote=closure("TK_MH74"),
            target=intake("TK_MH54"),
        ),
        DaysBetween(
            start_stage="IndConsult1", end_stage="IndClosure1", target=intake("TK_MH24")
        ),
        CountEvents(stages=("FirstVisit1", "IndConsult1"), target=closure("TK_MH58")),
        Ratio(
            numerator=intake("TK_MH24"),
            denominator=closure("TK_MH58"),
            target=visit("TK_MH67"),
        ),
        SumValues(source=visit("TK_MH67"), target=closure("TK_MH68")),
        CopyLast(source=visit("TK_MH76"), target=closure("TK_MH52")),
        NumberEvents(target=closure("TK_MH76")),
    ]
    initial_tracker = tracker = open_tracker(spark, messy_export)
    changes_per_rule = []
    for rule in rules:
        changes_df = materialize(derive(tracker, [rule]).changes)
        changes_per_rule.append(changes_df)
        tracker = tracker.with_rows(
            materialize(
                raise_event_stamps(tracker.events, changes_df).select(*EVENTS.columns)
            ),
            materialize(
                apply_edits(
                    tracker.values,
                    resolve_element_ids(tracker, changes_df, [rule.target.code]),
                )
            ),
        )
    assert_same_rows(
        derive(initial_tracker, rules).changes,
        reduce(DataFrame.union, changes_per_rule),
    )


def test_supports_custom_rules(changes_for):
    @dataclass(frozen=True, kw_only=True)
    class MinValue(CaseRule):
        source: Field

        def decide(self, case: Case) -> Write:
            return Write(
                case.over_values(self.source, "min", case.integer),
                case.latest_row_stamp(self.source),
            )

    rule = MinValue(source=visit("TK_MH13"), target=closure("TK_MH40"))
    assert changes_for(make_example_case(), [rule]) == {(15, 40): ("2", at("01-20"))}


def test_default_beneficiary_count_is_configurable(changes_for):
    rule = TotalBeneficiaries(
        source=visit("TK_MH67"), target=closure("TK_MH68"), assumed=0, delay_ms=0
    )
    assert changes_for(make_example_case(), [rule]) == {(15, 68): ("1", at("01-20"))}


def test_unknown_source_element_is_treated_as_missing(changes_for):
    records = make_example_case()
    records[ELEMENTS].remove((5, "TK_MH5"))
    records[ELEMENTS].remove((17, "TK_MH17"))
    changes = changes_for(records, INDIVIDUAL_CARE_PACK.rules_for("TK_MH5", "TK_MH72"))
    assert changes == {(15, 5): DELETED, (15, 72): ("false", None)}


def test_only_values_parsed_as_numbers_are_reported_as_malformed(spark, tmp_path):
    records = (
        Records()
        .visit(1, INTAKE, "01-01", {5: "x", 12: "x"})
        .visit(2, CONSULTATION, "01-02", {12: "2.5", 13: "", 67: "2.5", 36: "x"})
        .visit(3, CONSULTATION, "01-03", {12: "x"}, deleted=True)
        .visit(4, CLOSURE, "01-04", {36: "12 y", 24: None})
    )
    tracker = open_tracker(spark, records.export(tmp_path))
    malformed_df = malformed_numbers(
        tracker, derive(tracker, INDIVIDUAL_CARE_PACK.rules).number_checks
    )
    assert_same_rows(
        malformed_df, [(1, 2, 13, ""), (1, 2, 67, "2.5"), (1, 4, 36, "12 y")]
    )


def test_ambiguous_source_is_skipped_and_reported(spark, tmp_path):
    records = make_example_case().visit(16, INTAKE, "01-03", {5: "F41"}, deleted=True)
    tracker = open_tracker(spark, records.export(tmp_path))
    result = evaluate_stage_rules(
        tracker, [CopyToAll(source=intake("TK_MH5"), target=visit("TK_MH5"))]
    )
    assert result.changes.isEmpty()
    assert_same_rows(result.ambiguous, [(1, "FirstVisit1.TK_MH5", 2)])
    with pytest.raises(PySparkException, match="enrollment 1 has several events"):
        get_single_event_dates(tracker, "FirstVisit1", strict=True).collect()


def _make_rule_pack(*rules: dict, **settings) -> RulePack:
    return RulePack.from_json(
        json.dumps({"program": "GroupCare01", "rules": rules, **settings})
    )


_COPY_RULE = {
    "rule": "copy_last",
    "source": "GrpSession1.TK_GR2",
    "target": "GrpClosure1.TK_GR2",
}


@pytest.mark.parametrize(
    ("rules", "complaint"),
    [
        ([], "at least one rule"),
        (
            [_COPY_RULE, _COPY_RULE | {"rule": "copy_first"}],
            "several rules write GrpClosure1.TK_GR2",
        ),
        ([_COPY_RULE | {"rule": "average"}], "must be one of"),
        ([_COPY_RULE | {"source": "TK_GR2"}], "not of the form"),
        ([_COPY_RULE | {"scale": 2}], "scale"),
        ([{"rule": "copy_last", "target": "GrpClosure1.TK_GR2"}], "source"),
        (
            [
                {
                    "rule": "count_events",
                    "stages": "GrpSession1",
                    "target": "GrpClosure1.TK_GR3",
                }
            ],
            "not a list",
        ),
        ([_COPY_RULE | {"rule": "any_value", "equals": True}], "wrong type"),
    ],
)
def test_invalid_packs_are_rejected(rules, complaint):
    with pytest.raises(InvalidPackError, match=complaint):
        _make_rule_pack(*rules)


def test_unknown_names_are_rejected(spark, tmp_path):
    tracker = open_tracker(spark, Records().export(tmp_path))
    _make_rule_pack(_COPY_RULE | {"source": "GrpSession1.TYPO"}, strict=False).check(
        tracker
    )
    for pack in [
        _make_rule_pack(_COPY_RULE | {"source": "GrpSession1.TYPO"}),
        _make_rule_pack(_COPY_RULE | {"source": "TYPO.TK_GR2"}),
        _make_rule_pack(_COPY_RULE, program="TYPO"),
        _make_rule_pack(_COPY_RULE | {"target": "GrpClosure1.TYPO"}, strict=False),
    ]:
        with pytest.raises(UnresolvedName, match="TYPO"):
            pack.check(tracker)
