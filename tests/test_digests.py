"""Test that digests identify the events whose rows differ, using a multiset comparison as the reference."""

from collections import Counter
from random import Random

import pytest

from caseloom.operators.digests import (
    get_digest_table,
    compute_event_digests,
    find_digest_mismatches,
)
from caseloom.schema import EVENTS, VALUES
from tests.compare import assert_same_rows
from tests.messy import generate_messy_records
from tests.records import at


def collect_suspect_events(
    spark, table, old: list[tuple], new: list[tuple]
) -> set[int]:
    digests = (
        compute_event_digests(table, spark.createDataFrame(rows, table.ddl))
        for rows in (old, new)
    )
    return {event_id for (event_id,) in find_digest_mismatches(*digests).collect()}


@pytest.mark.parametrize("table", [EVENTS, VALUES], ids=["events", "values"])
def test_detects_changes_in_any_column_and_ignores_row_order(spark, table):
    rng = Random(1)
    old = generate_messy_records(seed=1)[table]
    new = rng.sample(old, len(old) - 5)
    for row_index in range(70):
        col_index = row_index % len(table.columns)
        new[row_index] = (
            *new[row_index][:col_index],
            rng.choice(old)[col_index],
            *new[row_index][col_index + 1 :],
        )
    changed_event_ids = {
        row[0] for row in (Counter(old) - Counter(new)) + (Counter(new) - Counter(old))
    }
    assert collect_suspect_events(spark, table, old, new) == changed_event_ids
    assert (
        collect_suspect_events(spark, table, old, old[::-1])
        == collect_suspect_events(spark, table, [], [])
        == set()
    )


def test_detects_changes_a_naive_digest_would_miss(spark):
    def make_row(event_id, text, element_id=1, author=None, created=None, updated=None):
        return event_id, element_id, text, None, author, at(created), at(updated)

    edits = {
        "a time moves to the next column": (
            [make_row(1, "a", created="01-01")],
            [make_row(1, "a", updated="01-01")],
        ),
        "a text moves past a null": (
            [make_row(2, "a")],
            [make_row(2, None, author="a")],
        ),
        "null becomes empty": ([make_row(3, None)], [make_row(3, "")]),
        "both copies of a row change": ([make_row(4, "a")] * 2, [make_row(4, "b")] * 2),
        "both copies of a row go": ([make_row(5, "a")] * 2, []),
        "two elements swap texts": (
            [make_row(6, "a"), make_row(6, "b", 2)],
            [make_row(6, "b"), make_row(6, "a", 2)],
        ),
    }
    old, new = (sum(side, []) for side in zip(*edits.values()))
    assert collect_suspect_events(spark, VALUES, old, new) == set(
        range(1, len(edits) + 1)
    )


def test_overflowed_digest_never_matches(spark):
    digests = spark.createDataFrame(
        [(1, None, 5), (2, -(2**63), 5), (3, 2**63 - 1, 5)],
        get_digest_table(VALUES).ddl,
    )
    assert_same_rows(find_digest_mismatches(digests, digests), [(1,), (2,)])
