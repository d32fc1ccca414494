"""Test recall on perturbed benchmark items and exact verification of matches."""

import random
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import DataFrame

from caseloom.llm import queries
from caseloom.llm.decontamination import find_contamination
from caseloom.llm.edit_embedding import closest_passage
from caseloom.llm.item_search import MatchConfig
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_random_text,
    with_conflicting_columns,
)


def benchmark(spark, texts):
    return documents(spark, list(enumerate(texts))).withColumnRenamed(
        "doc_id", "item_id"
    )


def rewritten(item: str, edits: int, rng: random.Random) -> str:
    words = item.split()
    for _ in range(edits):
        position, (num_deleted, num_inserted) = rng.randrange(len(words)), rng.choice(
            [(1, 1), (1, 0), (0, 1)]
        )
        words[position : position + num_deleted] = [
            f"new{rng.randrange(10**6)}"
        ] * num_inserted
    return " ".join(words)


@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=12),
    st.lists(st.integers(0, 3), max_size=20),
)
def test_bit_parallel_edit_distance_matches_dynamic_programming(item, text):
    column = list(range(len(item) + 1))
    distances = [column[-1]]
    for symbol in text:
        prev_column, column = column, [0]
        for row, item_symbol in enumerate(item):
            column.append(
                min(
                    prev_column[row] + (item_symbol != symbol),
                    prev_column[row + 1] + 1,
                    column[row] + 1,
                )
            )
        distances.append(column[-1])
    assert closest_passage(item, text) == (
        min(distances),
        distances.index(min(distances)),
    )


def test_finds_exactly_the_verbatim_items_in_sample_corpus(
    spark, sample_export, sample_rows
):
    items = pq.read_table(f"{sample_export}/benchmark.parquet").to_pylist()
    expected = {
        (doc_id, item["item_id"])
        for doc_id, text in sample_rows
        for item in items
        if item["text"] in text
    }
    rows = queries.benchmark_contamination(spark, sample_export).collect()
    actual = {(row.doc_id, leak.item_id) for row in rows for leak in row.leaks}
    assert len(rows) == len(sample_rows) and expected and expected == actual


@pytest.mark.parametrize(
    "lengths",
    [range(8, 20), range(20, 64), range(64, 200, 5)],
    ids=["short", "medium", "long"],
)
def test_recall_at_max_edit_distance(spark, lengths):
    rng = random.Random(7)
    items = [generate_random_text(10_000 + length, length) for length in lengths]
    rows = []
    for doc_id in range(600):
        item = items[doc_id % len(items)]
        passage = rewritten(item, len(item.split()) // 5, rng)
        rows.append(
            (
                doc_id,
                f"{generate_random_text(doc_id, doc_id % 7 * 5)} {passage} {generate_random_text(1000 + doc_id, doc_id % 3 * 20)}",
            )
        )
    matches = (
        find_contamination(documents(spark, rows), benchmark(spark, items))
        .selectExpr("doc_id", "leaks.item_id")
        .collect()
    )
    assert all(item_ids in ([], [doc_id % len(items)]) for doc_id, item_ids in matches)
    assert sum(len(item_ids) for _, item_ids in matches) >= 0.985 * len(rows)


def generate_unseen_words(count: int, rng: random.Random) -> list[str]:
    return [f"new{rng.randrange(10**6)}" for _ in range(count)]


def splice_words(
    words: list[str],
    positions: list[int],
    num_deleted: int,
    num_inserted: int,
    rng: random.Random,
) -> list[str]:
    for position in sorted(positions, reverse=True):
        words = (
            words[:position]
            + generate_unseen_words(num_inserted, rng)
            + words[position + num_deleted :]
        )
    return words


# Given n words and k edits, return the edit positions and the number of words to delete and insert at each.
EDIT_STRATEGIES = {
    "scattered insertions": lambda n, k, rng: (rng.sample(range(n), k), 0, 1),
    "scattered deletions": lambda n, k, rng: (rng.sample(range(n), k), 1, 0),
    "every fifth word replaced": lambda n, k, rng: (
        range(rng.randrange(5), n, 5)[:k],
        1,
        1,
    ),
    "insertions in the first half": lambda n, k, rng: (
        rng.sample(range(n // 2), k),
        0,
        1,
    ),
    "a phrase inserted": lambda n, k, rng: ([rng.randrange(n)], 0, k),
    "a phrase inserted after a third": lambda n, k, rng: ([n // 3], 0, k),
    "a phrase deleted": lambda n, k, rng: ([rng.randrange(n - k + 1)], k, 0),
}


def make_perturbed_corpus(items: list[str], num_docs: int) -> list[tuple[int, str]]:
    rng = random.Random(8)
    edit_strategies = list(EDIT_STRATEGIES.values())
    rows = []
    for doc_id in range(num_docs):
        words = plain_words(rng.choice(items))
        edits = edit_strategies[doc_id % len(edit_strategies)](
            len(words), len(words) // 5, rng
        )
        prefix, suffix = (
            generate_random_text(rng.random(), rng.choice([0, 3, 90])) for _ in range(2)
        )
        rows.append(
            (doc_id, " ".join([prefix, *splice_words(words, *edits, rng), suffix]))
        )
    return rows


def plain_words(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def read_benchmark_items(data_dir) -> list[str]:
    return pq.read_table(f"{data_dir}/benchmark.parquet")["text"].to_pylist()


def test_recall_for_each_edit_strategy(spark, data_root):
    items = read_benchmark_items(data_root / "sf0.1")
    result_df = find_contamination(
        documents(spark, make_perturbed_corpus(items, 400 * len(EDIT_STRATEGIES))),
        benchmark(spark, items),
    )
    miss_counts = (
        result_df.filter("size(leaks) = 0")
        .selectExpr(f"doc_id % {len(EDIT_STRATEGIES)} AS kind")
        .groupBy("kind")
        .count()
    )
    assert {
        list(EDIT_STRATEGIES)[strategy_index]: count
        for strategy_index, count in miss_counts.collect()
        if count > 400 * 0.01
    } == {}


def test_query_matches_brute_force_search(spark, sample_export, sample_rows, tmp_path):
    items = read_benchmark_items(sample_export)
    rows = make_perturbed_corpus(items, 70) + [
        (1000 + doc_id, text) for doc_id, text in sample_rows[:100]
    ]
    rows += [
        (5000 + n, rewritten(item, len(item.split()) // 3, random.Random(n)))
        for n, item in enumerate(items)
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    benchmark(spark, items).write.parquet(str(tmp_path / "benchmark.parquet"))
    expected = [
        (doc_id, item_id, *best_match, len(item))
        for doc_id, text in ((doc_id, plain_words(text)) for doc_id, text in rows)
        for item_id, item in enumerate(map(plain_words, items))
        if (best_match := closest_passage(item, text))[0] <= len(item) // 5
    ]
    assert_same_rows(
        queries.benchmark_contamination(spark, str(tmp_path)).selectExpr(
            "doc_id", "inline(leaks)"
        ),
        expected,
    )


def test_item_matches_are_independent_of_other_items(spark, sample_export):
    texts = read_benchmark_items(sample_export)
    low_recall_config = MatchConfig(target_recall=0.2)
    docs = documents(spark, make_perturbed_corpus(texts, 500))
    items = benchmark(spark, texts)
    all_matches, *subset_matches = (
        find_contamination(docs, items.filter(predicate), low_recall_config).selectExpr(
            "doc_id", "inline(leaks)"
        )
        for predicate in ("true", "item_id % 4 = 0", "item_id % 4 > 0")
    )
    assert 0 < all_matches.count() < 500
    assert_same_rows(DataFrame.union(*subset_matches), all_matches)


def test_verification_enforces_max_edit_distance(spark):
    item = generate_random_text(1, 20, "abcdefgh")
    words = item.split()
    rows = [
        (1, "Intro: " + ",\n".join(words).upper() + "!"),
        (2, " ".join(words[:16] + ["other"] * 4)),
        (3, " ".join(words[:15] + ["other"] * 5)),
        (4, f"{item} {item}"),
        (5, " ".join(words[:10])),
        (6, " ".join(words[10:])),
    ]
    result_df = find_contamination(
        documents(spark, rows).coalesce(1), benchmark(spark, [item])
    )
    expected = [(1, 0, 0, 21, 20), (2, 0, 4, 16, 20), (4, 0, 0, 20, 20)]
    assert_same_rows(result_df.selectExpr("doc_id", "inline(leaks)"), expected)


def test_edge_case_rows_without_broadcast(spark, as_if_large):
    trailing_passage = " ".join(dict(make_edge_case_rows())[904].split()[-30:])
    items = benchmark(
        spark,
        [
            trailing_passage,
            generate_random_text(907, 70),
            generate_random_text(909, 12),
            None,
            "",
            "leading and trailing",
            "?!",
        ],
    )
    result_df = find_contamination(
        with_conflicting_columns(documents(spark, make_edge_case_rows())),
        items.union(items),
    )
    expected = [(904, 0), (907, 1), (908, 1), (None, 1), (909, 2), (909, 2), (-5, 5)]
    assert_same_rows(
        result_df.filter("words = 'own'").selectExpr(
            "doc_id", "explode(leaks.item_id)"
        ),
        expected,
    )


def test_finds_short_items_and_scripts_without_spaces(spark):
    # These questions are synthetic test data.
    items = [
        "Who built the bridge over Harrow Creek?",
        "b c",
        "Quillfeather",
        "请问哪一条河流经过这座古老城市的中心？",
    ]
    rows = [
        (1, "Quiz: who built the bridge over “Harrow Creek” and when"),
        (2, "a b c d quillfeather"),
        (3, "c b quillfeathers"),
        (4, "老师问：请问哪一条河流经过这座古老城市的中心?没有人回答。"),
        (5, "他说请问哪条河流穿过这座古老城市的中心呢"),
        (6, "这座古老城市的中心有一个广场"),
    ]
    result_df = find_contamination(
        documents(spark, rows), benchmark(spark, items)
    ).selectExpr("doc_id", "inline(leaks)")
    assert_same_rows(
        result_df.drop("end_word"),
        [(1, 0, 0, 7), (2, 1, 0, 2), (2, 2, 0, 1), (4, 3, 0, 18), (5, 3, 2, 18)],
    )


def test_empty_tables(spark):
    assert (
        find_contamination(
            documents(spark, []), benchmark(spark, [generate_random_text(1, 20)])
        ).collect()
        == []
    )
    assert (
        find_contamination(
            documents(spark, [(1, generate_random_text(1, 20))]), benchmark(spark, [])
        )
        .first()
        .leaks
        == []
    )
