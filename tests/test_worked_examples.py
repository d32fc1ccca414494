"""Tests for reports, audits, merges and monitors on small datasets with hand-computed expected results."""

from datetime import date, datetime

import pytest

from caseloom.functions import queries as functions
from caseloom.operators import queries as operators
from caseloom.plans import queries as plans
from caseloom.quality import queries as quality
from caseloom.reports import queries as reports
from caseloom.schema import ENROLLMENTS, EVENT_FEED, EVENTS, RUN_LOG, VALUE_FEED, VALUES
from caseloom.streaming import queries as streaming
from tests.compare import assert_same_rows
from tests.records import (
    CLOSURE,
    CONSULTATION,
    GROUP,
    INTAKE,
    Records,
    at,
    make_example_case,
)


@pytest.fixture
def gives(spark, tmp_path):
    return lambda query, records, expected: assert_same_rows(
        query(spark, records.export(tmp_path)), expected
    )


def event_change(
    change_id,
    received,
    event,
    case=1,
    stage=CONSULTATION,
    day="01-01",
    stamp=None,
    deleted=False,
) -> tuple:
    return (
        change_id,
        at(received),
        event,
        case,
        stage,
        at(day),
        at(day),
        at(stamp),
        deleted,
    )


def make_value_change(
    change_id, op, element, value=None, author="clerk", received=None, event=1
) -> tuple:
    """Build a value feed row. Its timestamps default to day `change_id` of November."""
    timestamp = at(received or f"11-{change_id:02}")
    return change_id, timestamp, op, event, element, value, author, timestamp, timestamp


def make_edited_value_records() -> Records:
    records = Records().visit(1, CONSULTATION, "01-01", {12: "a", 13: "b", 14: "c"})
    records[VALUE_FEED].extend(
        [
            make_value_change(3, "upsert", 12, "again", "late"),
            make_value_change(1, "delete", 12),
            make_value_change(2, "upsert", 12, "back"),
            *[make_value_change(4, "upsert", 13, None)] * 2,
            make_value_change(6, "delete", 14),
            make_value_change(5, "upsert", 14, "brief"),
            make_value_change(7, "delete", 17),
            make_value_change(8, "DELETE", 13),
        ]
    )
    return records


def test_upsert_after_delete_inserts_new_row(gives):
    expected = [
        (1, 12, "again", False, "clerk", at("11-02"), at("11-03")),
        (1, 13, None, True, "nurse", at("01-01"), at("11-04")),
    ]
    gives(plans.merge_values, make_edited_value_records(), expected)


def test_change_summary_counts_by_operation_and_prior_row_state(gives):
    expected = [
        (12, "TK_MH12", 1, 1, 1, 0, 0),
        (13, "TK_MH13", 0, 1, 0, 0, 1),
        (14, "TK_MH14", 0, 1, 1, 0, 0),
        (17, "TK_MH17", 0, 0, 0, 1, 0),
    ]
    gives(operators.change_summary, make_edited_value_records(), expected)


def test_value_history_version_is_valid_until_next_change(gives):
    records = Records().visit(1, CONSULTATION, "01-01", {12: "a"})
    records[VALUE_FEED].extend(
        [
            make_value_change(2, "delete", 12, "ignored"),
            make_value_change(1, "upsert", 12, "b"),
        ]
    )
    expected = [
        (1, 12, 0, "stored", "a", "nurse", None, at("11-01")),
        (1, 12, 1, "upsert", "b", "clerk", at("11-01"), at("11-02")),
        (1, 12, 2, "delete", None, "clerk", at("11-02"), None),
    ]
    gives(operators.value_history, records, expected)


def test_edit_exactly_60_seconds_from_event_change_is_not_silent(gives):
    records = Records()
    times = ["11:59:29.999999", "11:59:30", "12:01:30", "12:01:30.000001"]
    records[EVENT_FEED].append(event_change(1, "11-01 12:00:30", 1))
    records[VALUE_FEED].extend(
        make_value_change(n, "upsert", 12, received=f"11-01 {time}")
        for n, time in enumerate(times)
    )
    records[VALUE_FEED].append(
        make_value_change(4, "delete", 12, received="11-01 12:00:30", event=2)
    )
    expected = [
        (0, at("11-01 11:59:29.999999"), "upsert", 1, 12),
        (3, at("11-01 12:01:30.000001"), "upsert", 1, 12),
        (4, at("11-01 12:00:30"), "delete", 2, 12),
    ]
    gives(streaming.stream_silent_edits, records, expected)


def test_timestamp_at_window_start_is_behind_cursor(gives):
    records = Records()
    records[EVENT_FEED].extend(
        [
            *[event_change(1, "11-01 12:00:00", 1, stamp="11-01 12:00:00")] * 2,
            event_change(2, "11-01 12:00:59.999999", 2, stamp="11-01 12:00:00.000001"),
            event_change(3, "11-01 12:01:00", 3, case=2),
        ]
    )
    gives(
        streaming.stream_change_windows,
        records,
        [(at("11-01 12:00"), 2, 1, 1), (at("11-01 12:01"), 1, 1, 1)],
    )


def test_case_counters_use_highest_change_id_per_event(gives):
    records = make_example_case().visit(20, CONSULTATION, "01-01", case=2)
    records[EVENT_FEED].extend(
        [
            event_change(2, "11-01", 13, deleted=True),
            event_change(1, "11-02", 13, day="05-05"),
            event_change(3, "11-03", 30, case=3, stage=INTAKE),
        ]
    )
    gives(
        streaming.stream_case_counters,
        records,
        [(1, 2, 1, at("01-12"), True), (3, 0, 0, None, False)],
    )


def test_run_workload_includes_events_updated_exactly_at_run_time(gives):
    records = Records()
    records[RUN_LOG].extend(
        enumerate(map(at, ["02-01", "01-01", "02-01", None, "02-01 00:00:10"]))
    )
    for event, timestamp in enumerate(
        ["01-01", "01-01 00:00:00.000001", "02-01", "03-01", None]
    ):
        records.visit(event, CONSULTATION, timestamp, deleted=event == 2)
    expected = [
        (at("01-01"), datetime(2000, 1, 1), 1, 1),
        (at("02-01"), at("01-01"), 2, 1),
        (at("02-01 00:00:10"), at("02-01"), 0, 0),
    ]
    gives(quality.run_workload, records, expected)


def test_case_is_overdue_from_day_61(gives):
    records = Records().visit(1, CONSULTATION, "09-02", case=1)
    records.visit(2, INTAKE, "08-01", case=2).visit(
        3, CONSULTATION, "09-01 23:59", case=2
    )
    records.visit(4, CONSULTATION, "11-02", case=2).visit(
        5, CLOSURE, "10-01", case=2, deleted=True
    )
    records.visit(6, INTAKE, "01-01", case=3).visit(7, CLOSURE, None, case=3)
    records.visit(8, INTAKE, "01-01", case=4).visit(
        9, CONSULTATION, "11-01 18:00", case=4
    )
    gives(reports.overdue_cases, records, [(2, date(2024, 9, 1), 61, 2)])


def test_median_of_even_sized_cohort_averages_middle_two_values(gives):
    records = Records().visit(1, CLOSURE, None, case=2)
    for case, num_consultations in enumerate([0, 1, 2, 7], start=1):
        records.visit(100 * case, INTAKE, "01-31", case=case)
        for visit_index in range(num_consultations):
            records.visit(
                100 * case + visit_index + 1, CONSULTATION, "02-02", case=case
            )
    gives(reports.cohort_retention, records, [(date(2024, 1, 1), 4, 3, 2, 1, 1.5)])


def test_monthly_caseload_clamps_closure_to_opening_month(gives):
    records = (
        make_example_case()
        .visit(20, INTAKE, "02-10", case=2)
        .visit(21, CLOSURE, "01-05", case=2)
    )
    records.visit(30, INTAKE, "01-31", case=3)
    gives(
        reports.monthly_caseload,
        records,
        [(date(2024, 1, 1), 2, 0, 2), (date(2024, 2, 1), 1, 2, 1)],
    )


def test_patient_counts_as_new_only_in_first_month(gives):
    expected = [
        (date(2024, 1, 1), 3, 1, 1, 2, 1, 1),
        (date(2024, 2, 1), 1, 1, 0, 0, 0, 0),
    ]
    gives(
        reports.monthly_activity,
        make_example_case().visit(16, CONSULTATION, "02-01", {53: "TRUE"}),
        expected,
    )


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (
            reports.session_gaps,
            [
                (1, 11, None, None, None, 0),
                (1, 12, 11, 7, -1, 7),
                (1, 13, 12, 8, -2, 15),
            ],
        ),
        (
            reports.score_trajectory,
            [(1, 1, 1, 20.0, 0.0), (2, 1, 1, 15.0, 5.0), (3, 1, 1, 12.0, 8.0)],
        ),
        (reports.outcomes_by_diagnosis, [("F32", "adult", 1, 0, 1, 0, 1.0)]),
    ],
)
def test_reports_on_example_case(gives, query, expected):
    gives(query, make_example_case(), expected)


def test_typed_columns_are_null_for_unparseable_values(gives):
    values = {10: " x", 12: " +2.50", 13: "1e2", 36: "7.0", 67: "3", 53: "false"}
    expected = [
        (1, 1, at("01-01"), " x", None, None, 2.5, None, None, None, 3, None, False)
    ]
    gives(
        reports.consultation_wide,
        Records().visit(1, CONSULTATION, "01-01", values),
        expected,
    )


def test_sql_case_functions_include_cases_without_events(gives):
    records = (
        make_example_case()
        .visit(16, CONSULTATION, "01-06", {67: " 2"})
        .visit(17, CONSULTATION, "01-07", {67: "1.0"})
    )
    records[ENROLLMENTS].append((2, GROUP))
    expected = [
        (1, 11, 13, "5", "2", 6, at("01-20"), 2, at("01-07")),
        (2, None, None, None, None, 0, None, None, None),
    ]
    gives(functions.sql_case_functions, records, expected)


def test_duplicate_entries_require_same_day_and_values(gives):
    records = Records()
    for event, (day, value) in enumerate(
        [("01-01", "5"), ("01-01 23:00", "5"), ("01-02", "5"), ("01-01", "5 ")]
    ):
        records.visit(event, CONSULTATION, day, {12: value})
    records.visit(8, CONSULTATION, "01-01").visit(9, CONSULTATION, "01-01")
    records[VALUES].append((1, 76, "2", False, "auto-generated", None, None))
    gives(quality.double_entries, records, [(1, 1, 0, date(2024, 1, 1), 2)])


def test_timestamp_audit_flags_only_values_strictly_newer_than_event(gives):
    records = (
        Records()
        .visit(1, CONSULTATION, "01-01", {12: "5"})
        .visit(2, CONSULTATION, "01-01", {12: "5"})
    )
    records[VALUES].extend([(2, 13, "1", True, "nurse", None, at("01-02"))] * 2)
    gives(quality.stamp_invariant_audit, records, [(1, 2, at("01-01"), at("01-02"), 1)])


def test_change_with_timestamp_equal_to_cursor_is_reported_as_missed(gives):
    records = (
        Records()
        .visit(1, CONSULTATION, "01-01")
        .visit(2, CONSULTATION, "01-01", case=2)
    )
    records[RUN_LOG].append((1, at("10-18")))
    records[EVENT_FEED].append(event_change(1, "11-01", 1, stamp="10-18"))
    records[EVENT_FEED].append(event_change(2, "11-01", 2, case=2, stamp="10-19"))
    records[VALUE_FEED].extend(
        [make_value_change(5, "delete", 12), make_value_change(9, None, 12)]
    )
    gives(quality.cursor_missed_changes, records, [(1, 1, 1, at("11-05"))])


def test_validate_events_compares_by_calendar_day(gives):
    records = (
        make_example_case()
        .visit(16, CONSULTATION, "01-01 08:00")
        .visit(17, CONSULTATION, "02-02")
    )
    records.visit(18, CLOSURE, None, stamp="02-02")
    records[EVENTS].append((19, 99, 99, None, None, None, None))
    orphan_violations = [
        (99, 19, violation)
        for violation in (
            "unknown_enrollment",
            "unknown_stage",
            "null_deleted",
            "no_stamp",
        )
    ]
    expected = [
        (1, 17, "after_closure"),
        (1, 18, "undated"),
        (1, 18, "extra_event"),
        *orphan_violations,
    ]
    gives(quality.validate_events, records, expected)
