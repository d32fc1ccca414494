"""Tests that no rows are lost when jobs split a table into accepted and quarantined rows."""

import pytest

from caseloom.operators.values import nest_values_by_event, build_observations
from caseloom.quality.validation import validate_and_write_values
from caseloom.schema import ENROLLMENTS, EVENTS, VALUE_KEY, VALUES
from caseloom.sources.parquet import write_with_quarantine
from caseloom.sources.store import open_tracker
from caseloom.sources.tracker import Tracker
from tests.compare import assert_same_rows
from tests.messy import UNKNOWN_ID
from tests.records import CONSULTATION, UNCODED_ELEMENT, Records


@pytest.fixture
def tracker(spark, tmp_path) -> Tracker:
    records = (
        Records()
        .visit(
            1,
            CONSULTATION,
            "01-01",
            {12: "7", 13: "high", 17: None, UNCODED_ELEMENT: "", UNKNOWN_ID: "1"},
        )
        .visit(2, UNKNOWN_ID, "01-01", {5: "F32"})
    )
    records[VALUES].extend(records[VALUES][:2])
    records[ENROLLMENTS].append((2, UNKNOWN_ID))
    for event, case in [(3, UNKNOWN_ID), (4, 2)]:
        records[EVENTS].append((event, case, CONSULTATION, None, None, None, False))
    records[VALUES].extend(
        (event, 5, "F32", None, None, None, None) for event in (3, 4, UNKNOWN_ID)
    )
    return open_tracker(spark, records.export(tmp_path))


def test_quarantined_observations_identify_unresolved_foreign_key(tracker, output):
    accepted_df, quarantined_df = write_with_quarantine(
        build_observations(tracker), output
    )
    assert_same_rows(
        accepted_df.select(*VALUE_KEY),
        [(1, 12), (1, 13), (1, 17), (1, UNCODED_ELEMENT)],
    )
    assert_same_rows(
        quarantined_df.select("programstageinstanceid", "problem"),
        [
            *(
                (1, "unknown_element"),
                (2, "unknown_stage"),
                (3, "unknown_enrollment"),
                (4, "unknown_program"),
            ),
            (UNKNOWN_ID, "unknown_event"),
        ],
    )


def test_otherwise_valid_duplicate_is_reported_and_accepted_once(tracker, output):
    accepted_df, quarantined_df = validate_and_write_values(tracker, output)
    assert accepted_df.columns == list(VALUES.columns)
    assert_same_rows(
        accepted_df.select(*VALUE_KEY),
        [(1, 12), (1, 17), (1, UNCODED_ELEMENT), (2, 5), (3, 5), (4, 5)],
    )
    assert_same_rows(
        quarantined_df.select(*VALUE_KEY, "problem"),
        [
            *((1, 12, "repeated"), (1, 13, "repeated"), (1, 13, "bad_number")),
            *((1, UNKNOWN_ID, "unknown_element"), (UNKNOWN_ID, 5, "unknown_event")),
        ],
    )


def test_nested_values_can_be_filtered_by_code(tracker):
    nested_df = nest_values_by_event(tracker, ["TK_MH13", "TK_MH12"])
    codes_df = nested_df.selectExpr(
        "programstageinstanceid", "array_join(data_values.code, ' ')"
    )
    assert_same_rows(codes_df, [(1, "TK_MH12 TK_MH13"), (2, ""), (3, ""), (4, "")])
