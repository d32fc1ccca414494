"""Tests for lineage from derived values to their sources, with manually computed expected results."""

from dataclasses import dataclass

from caseloom.operators.facts import Field
from caseloom.plans.refresh import trace_pack
from caseloom.rules.case import Case, CaseRule, Write
from caseloom.rules.generic import CopyLast, NumberEvents, SumValues
from caseloom.rules.lineage import root_sources
from caseloom.rules.pack import RulePack
from caseloom.sources.parquet import write_table
from caseloom.sources.store import open_tracker
from tests.compare import assert_same_rows
from tests.records import CLOSURE, make_example_case

SOURCE_COLUMNS = ["source_event", "source_code", "source_value", "source_origin"]
SCORES = [
    (11, "TK_MH12", "20", "stored"),
    (12, "TK_MH12", "15", "stored"),
    (13, "TK_MH12", "12", "stored"),
]


def test_exit_outcome_is_traced_to_entered_and_stale_values(
    spark, tmp_path, output, as_if_large
):
    records = make_example_case().visit(20, CLOSURE, "02-01", {24: "12"}, case=2)
    records.visit(21, CLOSURE, "02-02", {14: None, 36: "old"}, case=2)
    lineage = write_table(
        trace_pack(open_tracker(spark, records.export(tmp_path))), output
    )

    closure_sources = [(15, "TK_MH36", "30", "stored"), (15, "TK_MH58", "3", "derived")]
    intermediate_sources = [
        (15, "TK_MH14", "2", "derived"),
        (15, "TK_MH39", "8", "derived"),
    ]
    is_outcome = "code = 'TK_MH21' AND programinstanceid = 1"
    assert_same_rows(
        lineage.filter(is_outcome).select(SOURCE_COLUMNS),
        SCORES + closure_sources + intermediate_sources,
    )
    assert_same_rows(
        root_sources(lineage)
        .filter(is_outcome)
        .selectExpr(*SOURCE_COLUMNS, "array_join(via, ' ')"),
        [(*row, "") for row in SCORES + closure_sources]
        + [
            (13, "TK_MH14", "2", "stored", "TK_MH14"),
            (*SCORES[0], "TK_MH39"),
            (*SCORES[2], "TK_MH39"),
        ],
    )
    assert_same_rows(
        lineage.filter("programinstanceid = 2 AND source_origin = 'stored'").select(
            "code", *SOURCE_COLUMNS[:3]
        ),
        [
            ("TK_MH23", 20, "TK_MH24", "12"),
            ("TK_MH21", 21, "TK_MH14", None),
            ("TK_MH21", 21, "TK_MH36", "old"),
        ],
    )


@dataclass(frozen=True, kw_only=True)
class LastOrMatches(CaseRule):
    source: Field
    equals: str | None

    def decide(self, case: Case) -> Write:
        last = case.last(self.source)
        return Write(
            f"{last.text} || '/' || {case.count_rows(self.source, self.equals)}",
            last.stamp,
        )


def test_custom_rule_is_traced_with_deduplicated_sources(spark, tmp_path):
    score = Field("IndConsult1", "TK_MH12")
    rules = tuple(
        LastOrMatches(source=score, equals=equals, target=Field("IndClosure1", code))
        for code, equals in [("TK_MH2", None), ("TK_MH3", "20"), ("TK_MH4", "12")]
    )
    lineage = trace_pack(
        open_tracker(spark, make_example_case().export(tmp_path)),
        pack=RulePack("IndivCare01", rules),
    )
    expected = [
        ("12/3", 11),
        ("12/3", 12),
        ("12/3", 13),
        ("12/1", 11),
        ("12/1", 13),
        ("12/1", 13),
    ]
    assert_same_rows(lineage.select("value", "source_event"), expected)


def test_second_pass_rules_are_traced_to_first_pass_outputs(spark, tmp_path):
    sequence_number = Field("IndConsult1", "TK_MH76")
    rules = (
        NumberEvents(target=sequence_number),
        SumValues(source=sequence_number, target=Field("IndClosure1", "TK_MH2")),
        CopyLast(source=sequence_number, target=Field("IndClosure1", "TK_MH3")),
        CopyLast(
            source=Field("IndConsult1", "TK_MH12"),
            target=Field("IndClosure1", "TK_MH4"),
        ),
    )
    lineage = trace_pack(
        open_tracker(spark, make_example_case().export(tmp_path)),
        pack=RulePack("IndivCare01", rules),
    )
    sum_lineage = [
        ("6", 10 + position, "TK_MH76", str(position), "derived")
        for position in (1, 2, 3)
    ]
    expected = [*sum_lineage, ("3", 13, "TK_MH76", "3", "derived"), ("12", *SCORES[2])]
    assert_same_rows(lineage.select("value", *SOURCE_COLUMNS), expected)
