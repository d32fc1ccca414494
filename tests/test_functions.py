"""Test scalar expressions and registered SQL functions."""

import math
from datetime import UTC, date, datetime
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from caseloom.functions import numbers, times
from caseloom.functions.literals import literal
from caseloom.functions.registry import (
    register_scalar_functions,
    register_table_functions,
)
from caseloom.sources.store import open_tracker
from tests.compare import assert_same_rows
from tests.messy import EDGE_CASE_TEXTS
from tests.records import make_example_case

_DECIMALS = st.decimals("-999999999.999999", "999999999.999999", places=6)


def evaluate(spark, *expressions: str) -> list:
    return list(spark.sql(f"SELECT {', '.join(expressions)}").first())


def test_string_literals_round_trip(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "it's",
        "' OR true --",
        "${spark.master}",
        "100\\%",
        "\\u0041",
    ]
    assert evaluate(spark, *map(literal, texts)) == texts


def test_rejects_timezone_aware_datetimes():
    with pytest.raises(ValueError, match="no zone"):
        literal(datetime(2024, 1, 1, tzinfo=UTC))


@pytest.mark.parametrize(
    ("text", "decimal", "whole"),
    [
        (" +007 ", "7", 7),
        ("-999999999", "-999999999", -999_999_999),
        ("3.0", "3", None),
        ("-0.000001", "-0.000001", None),
        ("-0", "0", 0),
        ("100", "100", 100),
        *(
            (invalid, None, None)
            for invalid in [
                None,
                "",
                "1234567890",
                "1.1234567",
                "4\n",
                "\t4",
                ".5",
                "5.",
                "1e2",
                "٣",
            ]
        ),
    ],
)
def test_parses_only_plain_numbers(spark, text, decimal, whole):
    expr = f"CAST({literal(text)} AS STRING)"
    assert evaluate(
        spark, numbers.format_decimal(numbers.number(expr)), numbers.integer(expr)
    ) == [decimal, whole]


@pytest.mark.parametrize(
    ("numerator", "denominator", "expected"),
    [
        (10, 3, "3.333333"),
        (1, 128, "0.007813"),
        (-1, 128, "-0.007813"),
        (7, 0, "0"),
        (None, 0, None),
        (1, None, None),
    ],
)
def test_ratio(spark, numerator, denominator, expected):
    assert evaluate(
        spark,
        numbers.format_decimal(numbers.ratio(literal(numerator), literal(denominator))),
    ) == [expected]


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.tuples(_DECIMALS, _DECIMALS.filter(bool)), min_size=20, max_size=20))
def test_ratio_is_exact_over_full_range(spark, pairs):
    quotients = evaluate(
        spark,
        *(
            numbers.ratio(f"{numerator:f}", f"{denominator:f}")
            for numerator, denominator in pairs
        ),
    )
    for (numerator, denominator), quotient in zip(pairs, quotients, strict=True):
        exact = Fraction(numerator) / Fraction(denominator)
        millionths = math.floor(abs(exact) * 10**6 + Fraction(1, 2))
        assert Fraction(quotient) * 10**6 == (millionths if exact > 0 else -millionths)


def test_calendar_arithmetic_ignores_daylight_saving(spark):
    before_gap = literal(datetime(2024, 3, 10, 1, 59, 59, 999_500))
    in_gap = literal(datetime(2024, 3, 10, 2, 30, 5, 1))
    assert evaluate(
        spark,
        times.add_milliseconds(before_gap, 1),
        times.minute_start(in_gap),
        f"{times.to_ordinal_minutes(in_gap)} - {times.to_ordinal_minutes(before_gap)}",
        times.days_between(literal(datetime(2024, 3, 9, 23, 59)), before_gap),
        times.month_start(in_gap),
    ) == [
        datetime(2024, 3, 10, 2, 0, 0, 500),
        datetime(2024, 3, 10, 2, 30),
        31,
        1,
        date(2024, 3, 1),
    ]


@pytest.mark.parametrize(
    ("top_score", "rating", "change", "age", "consultations", "outcome"),
    [
        (9, 2, 9, 30, 1, "3"),
        (9, None, 4, 15, 2, "2"),
        (9, 0, 4, 14, 2, "1"),
        (9, 0, 7, 14, None, "2"),
        (9, None, 9, None, 2, "1"),
        (9, 3, 4, 30, 2, "2"),
        (9, 4, 9, 30, 2, "1"),
        (9, -1, 9, 30, 2, "1"),
        (0, 3, None, None, 2, "2"),
        (0, 0, 9, 30, 2, "1"),
        (None, 2, 9, 30, 2, "1"),
    ],
)
def test_exit_outcome(spark, top_score, rating, change, age, consultations, outcome):
    register_scalar_functions(spark)
    arguments = ", ".join(map(literal, [top_score, rating, change, age, consultations]))
    assert evaluate(spark, f"exit_outcome({arguments})") == [outcome]


def test_session_mode_uses_string_comparison(spark):
    register_scalar_functions(spark)
    modes = {
        ("2", "0"): "1",
        ("2", "1"): "2",
        ("0", "1"): "3",
        ("0", "0"): None,
        ("00", "0"): "1",
        ("1", None): None,
    }
    expressions = (
        f"session_mode({literal(in_person)}, {literal(remote)})"
        for in_person, remote in modes
    )
    assert evaluate(spark, *expressions) == list(modes.values())


def test_table_functions_filter_by_arguments(spark, tmp_path):
    register_table_functions(open_tracker(spark, make_example_case().export(tmp_path)))
    expected = {
        "* FROM changed_enrollments('IndivCare01', TIMESTAMP_NTZ '2024-02-01')": [(1,)],
        "* FROM changed_enrollments('IndivCare01', TIMESTAMP_NTZ '2024-02-02')": [],
        "* FROM changed_enrollments('GroupCare01', TIMESTAMP_NTZ '2024-01-01')": [],
        "programstageinstanceid FROM stage_events('IndConsult1')": [
            (11,),
            (12,),
            (13,),
        ],
        "value FROM stage_values(array('IndConsult1', 'IndClosure1'), 'TK_MH12')": [
            ("20",),
            ("15",),
            ("12",),
        ],
    }
    for query_body, rows in expected.items():
        assert_same_rows(spark.sql(f"SELECT {query_body}"), rows)
