"""Tests that skew handling distributes hot keys across partitions without changing results."""

from collections import Counter
from random import Random

import pytest

from caseloom.operators.ordering import rank_within_key
from caseloom.runtime.broadcast import BROADCAST_SETTING, filter_by_keys
from caseloom.runtime.keys import KeySet
from caseloom.runtime.skew import HOT_KEY_SETTING, HotKeys
from tests.compare import assert_same_rows
from tests.settings import session_settings

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture(scope="module")
def rows(spark):
    """Build a skewed DataFrame with about half of the rows on key 0 and a quarter on key 1.

    About half of all rows share the same sort value.
    """
    rng = Random(3)
    records = [
        (
            row_id,
            rng.choice([0, 0, 1, rng.randrange(2, 90)]),
            rng.choice([5, 5, None, rng.randrange(12)]),
            rng.choice([None, rng.randrange(1000)]),
        )
        for row_id in range(600)
    ]
    return spark.createDataFrame(records, "id bigint, key bigint, sort int, amount int")


def test_only_keys_above_threshold_are_hot(rows):
    hot_keys = HotKeys.find(rows, ["key"])
    assert_same_rows(
        rows.filter(hot_keys.condition).select("key").distinct(), [(0,), (1,)]
    )
    assert not HotKeys.find(rows, ["id"])


def test_hot_keys_are_detected_by_sampling(spark):
    df = spark.range(300_000).selectExpr("IF(id % 3 = 0, -1, id % 500) AS key")
    with session_settings(spark, {HOT_KEY_SETTING: "20000"}):
        hot_keys = HotKeys.find(df, ["key"])
    assert_same_rows(df.filter(hot_keys.condition).select("key").distinct(), [(-1,)])
    assert 4 <= hot_keys.pieces <= 7


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_equals_plain_join(spark, rows, how):
    lookup_df = spark.range(0, 90, 2).selectExpr("id AS key", "id * 10 AS label")
    assert_same_rows(
        HotKeys.find(rows, ["key"]).join(rows, lookup_df, how, "id"),
        rows.join(lookup_df, "key", how),
    )


def test_salted_join_distributes_hot_key_across_partitions(spark, rows):
    joined_df = HotKeys.find(rows, ["key"]).join(
        rows, spark.range(90).toDF("key"), "inner", "id"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        partition_sizes = _get_partition_sizes(joined_df)
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_key_filter_distributes_duplicate_rows_without_aqe(spark):
    df = spark.range(0, 90_000, numPartitions=24).selectExpr(
        "IF(id % 2 = 0, -1, id) AS key"
    )
    no_aqe_settings = {"spark.sql.adaptive.enabled": "false", HOT_KEY_SETTING: "1000"}
    with session_settings(spark, no_aqe_settings):
        partition_sizes = _get_partition_sizes(
            KeySet.of(df.filter("key < 1000")).narrow(df)
        )
    assert sum(partition_sizes) == 45_500
    assert max(partition_sizes) < sum(partition_sizes) / 3


@pytest.mark.parametrize("how", ["left_semi", "left_anti"])
@pytest.mark.parametrize(
    "limit",
    [1000, 150, 80, 0],
    ids=["all_broadcast", "one_busy", "two_busy", "all_shuffled"],
)
def test_filter_by_keys_equals_plain_join_at_any_broadcast_limit(
    spark, rows, how, limit
):
    keys_df = rows.filter("id % 3 = 0").select("id", "key")
    with session_settings(spark, {BROADCAST_SETTING: str(limit)}):
        assert_same_rows(
            filter_by_keys(rows, keys_df, how, kind="key"),
            rows.join(keys_df, ["id", "key"], how),
        )


def test_rank_matches_window_functions_with_hot_keys_and_ties(rows):
    aggregations = {"low": ("min", "amount"), "high": ("max", "amount")}
    ranked_df = rank_within_key(
        rows,
        HotKeys.find(rows, ["key"]),
        "struct(sort IS NULL, sort)",
        "id",
        extremes=aggregations,
    )
    expected_df = rows.selectExpr(
        "*",
        "rank() OVER (PARTITION BY key ORDER BY sort NULLS LAST)",
        "min(amount) OVER (PARTITION BY key)",
        "max(amount) OVER (PARTITION BY key)",
    )
    assert_same_rows(ranked_df, expected_df)


def test_lag_and_lead_match_window_functions_with_hot_keys(rows):
    ranked_df = rank_within_key(
        rows,
        HotKeys.find(rows, ["key"]),
        "struct(sort, id)",
        "id",
        neighbours=["amount"],
    )
    window = "OVER (PARTITION BY key ORDER BY sort, id)"
    assert_same_rows(
        ranked_df.selectExpr(
            "id", "position", "previous.amount AS before", "next.amount AS after"
        ),
        rows.selectExpr(
            "id",
            f"row_number() {window}",
            f"lag(amount) {window}",
            f"lead(amount) {window}",
        ),
    )


def _get_partition_sizes(df) -> list[int]:
    return list(
        Counter(
            df.selectExpr("*", "spark_partition_id() AS task")
            .toArrow()["task"]
            .to_pylist()
        ).values()
    )
