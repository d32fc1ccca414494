"""Test near-duplicate clustering against a brute-force pairwise comparison."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from caseloom.llm import hyperminhash, linking, queries
from caseloom.llm.components import connected_components
from caseloom.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_random_text,
    with_conflicting_columns,
    split_words,
)


def extract_shingles(text: str | None) -> set[tuple]:
    words = split_words((text or "").encode().lower().decode())
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def find_connected_components(edges) -> dict[int, int]:
    components = {}
    for edge in edges:
        merged = set().union(*(components.get(doc_id, {doc_id}) for doc_id in edge))
        components.update(dict.fromkeys(merged, merged))
    return {doc_id: min(component) for doc_id, component in components.items()}


def compute_expected_duplicate_groups(rows, threshold_pct: int) -> list[tuple]:
    shingles_by_doc = {
        doc_id: extract_shingles(text) for doc_id, text in rows if doc_id is not None
    }
    postings, edges = defaultdict(list), []
    for doc_id, shingles in shingles_by_doc.items():
        for other_id, overlap in Counter(
            other_id for shingle in shingles for other_id in postings[shingle]
        ).items():
            if 100 * overlap >= threshold_pct * (
                len(shingles) + len(shingles_by_doc[other_id]) - overlap
            ):
                edges.append((doc_id, other_id))
        for shingle in shingles:
            postings[shingle].append(doc_id)
    component_ids = find_connected_components(edges)
    return [
        (
            n,
            len(extract_shingles(text)),
            component_ids.get(n, n),
            component_ids.get(n, n) == n,
        )
        for n, text in rows
    ]


def edited(text: str, edits: int, rng: random.Random) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), edits):
        words[index] = f"new{rng.randrange(10**9)}"
    return " ".join(words)


@pytest.mark.parametrize("size", [20, 300, 50_000])
@pytest.mark.parametrize("similarity", [0.0, 0.5, 0.8])
def test_jaccard_estimates_are_unbiased_across_set_sizes(size, similarity):
    rng = np.random.default_rng(1)
    n_exclusive = round(size * (1 - similarity) / 2)
    estimates = []
    for _ in range(60):
        union = rng.integers(1 << 64, size=size, dtype=np.uint64)
        left = hyperminhash.sketch(union[n_exclusive:])
        right = hyperminhash.sketch(union[:-n_exclusive])
        estimates += [
            hyperminhash.estimate_jaccard(
                left, size - n_exclusive, right[None], np.array([size - n_exclusive])
            )
        ]
    assert (
        np.mean(estimates) == pytest.approx(similarity, abs=0.015)
        and np.std(estimates) < 0.04
    )


def test_lsh_bands_meet_target_false_negative_rate():
    band_width, n_bands = hyperminhash.choose_lsh_bands(0.85, 1e-6)
    assert (
        band_width * n_bands <= hyperminhash.BUCKETS
        and (1 - 0.85**band_width) ** n_bands <= 1e-6
    )


def test_connected_components_of_path_and_star_graphs(spark):
    chain = random.Random(1).sample(range(40), 40)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])]
    edges += [(n, 101) for n in range(102, 200)] + [(150, 100)]
    actual = connected_components(
        spark.createDataFrame(edges, "doc_id long, component_id long")
    ).rows
    assert_same_rows(
        actual,
        [
            (doc_id, min_id)
            for doc_id, min_id in find_connected_components(edges).items()
            if doc_id != min_id
        ],
    )


def test_sample_corpus(spark, sample_export, sample_rows):
    assert_same_rows(
        queries.near_duplicates(spark, sample_export),
        compute_expected_duplicate_groups(sample_rows, 85),
    )


def test_threshold_boundary_short_texts_and_edge_case_rows(spark):
    rows = [
        (1, generate_random_text(1, 104)),
        (2, generate_random_text(1, 89)),
        (3, generate_random_text(3, 104)),
        (4, generate_random_text(3, 88)),
    ]
    rows += [
        (5, "Two Words"),
        (6, "two\n\twords "),
        (7, "two words more"),
        (8, "É"),
        (9, "é"),
        *make_edge_case_rows(),
    ]
    actual = find_near_duplicates(
        with_conflicting_columns(documents(spark, rows)), SimilarityConfig(percent=85)
    )
    expected = compute_expected_duplicate_groups(rows, 85)
    assert [row[0] for row in expected if not row[3]] == [2, 6, 908]
    assert_same_rows(actual, expected)


def test_splitting_large_group_into_blocks_preserves_matches(spark, as_if_large):
    rng = random.Random(2)
    base_text = generate_random_text(1, 150)
    variants = [edited(base_text, rng.randint(1, 5), rng) for _ in range(60)]
    texts = (
        [base_text] * 20 + variants + [edited(text, 1, rng) for text in variants[:30]]
    )
    rows = list(enumerate(rng.sample(texts, len(texts))))
    expected = compute_expected_duplicate_groups(rows, 80)
    assert 5 < sum(is_kept for *_, is_kept in expected) < 50
    assert_same_rows(
        find_near_duplicates(
            documents(spark, rows), SimilarityConfig(block_bytes=60_000)
        ),
        expected,
    )


@pytest.fixture
def compared_rows(monkeypatch) -> list[int]:
    """Record the total number of tile rows in each comparison pass."""
    row_counts = []
    original_link_tiles = linking._link_tiles

    def link_tiles_spy(tiles, compare):
        row_counts.append(tiles.count())
        return original_link_tiles(tiles, compare)

    monkeypatch.setattr(linking, "_link_tiles", link_tiles_spy)
    return row_counts


def make_near_duplicate_clusters(
    n_clusters: int, cluster_size: int
) -> list[tuple[int, str]]:
    """Build clusters from template variants that are 82% similar. Each member differs from its variant by one word."""
    rng = random.Random(5)
    template = generate_random_text(0, 300).split()
    variants = [
        template[: 20 * n + 10]
        + generate_random_text(n + 1, 11).split()
        + template[20 * n + 21 :]
        for n in range(n_clusters)
    ]
    return [
        (doc_id, edited(" ".join(variants[doc_id % n_clusters]), 1, rng))
        for doc_id in range(n_clusters * cluster_size)
    ]


def test_comparisons_scale_linearly_for_large_clusters_just_below_threshold(
    spark, compared_rows
):
    row_counts = []
    for rows in (
        make_near_duplicate_clusters(3, 130),
        make_near_duplicate_clusters(3, 260),
    ):
        actual = find_near_duplicates(
            documents(spark, rows), SimilarityConfig(percent=85, block_bytes=200_000)
        )
        assert_same_rows(
            actual.select("doc_id", "component_id"),
            [(doc_id, doc_id % 3) for doc_id, _ in rows],
        )
        row_counts.append(compared_rows[-1])
    # One sketch pass and one text pass per corpus: no cross-cluster text comparison was needed.
    assert (
        len(compared_rows) == 4
        and row_counts[1] <= 2.2 * row_counts[0]
        and row_counts[1] <= 2 * len(rows)
    )


def test_finds_single_edge_between_large_clusters(spark):
    rows = make_near_duplicate_clusters(3, 70)
    template = generate_random_text(0, 300).split()
    # Each bridge document has enough of one variant's words to match only that cluster. A shared suffix links the two.
    for n in (0, 1):
        bridge_words = (
            template[: 20 * n + 10]
            + generate_random_text(n + 1, 11).split()[:7]
            + template[20 * n + 17 :]
        )
        rows.append((300 + n, " ".join([*bridge_words, generate_random_text(9, 12)])))
    expected = compute_expected_duplicate_groups(rows, 85)
    assert {row[2] for row in expected} == {0, 2} and {
        row[2] for row in compute_expected_duplicate_groups(rows[:-1], 85)
    } == {0, 1, 2}
    assert_same_rows(
        find_near_duplicates(
            documents(spark, rows), SimilarityConfig(85, block_bytes=100_000)
        ),
        expected,
    )


def test_sketch_prefilter_applies_to_oversized_buckets(spark, monkeypatch):
    monkeypatch.setattr(hyperminhash, "lowest_estimate", lambda *_: 2.0)
    actual = find_near_duplicates(
        documents(spark, make_near_duplicate_clusters(1, 12)),
        SimilarityConfig(block_bytes=20_000),
    )
    assert actual.filter("NOT kept").isEmpty()


def test_shared_boilerplate_does_not_trigger_all_pairs_comparison(spark, compared_rows):
    rng = random.Random(4)
    texts = [
        f"{generate_random_text(0, 200)} {generate_random_text(n, 22)}"
        for n in range(1, 301)
    ]
    rows = list(enumerate(texts + [f"{text} extra" for text in rng.sample(texts, 20)]))
    actual = find_near_duplicates(
        documents(spark, rows), SimilarityConfig(percent=85, block_bytes=200_000)
    )
    assert_same_rows(actual, compute_expected_duplicate_groups(rows, 85))
    # All sketches are candidates, but only the 20 true pairs are compared across blocks (1 probe and 2 build rows each).
    assert compared_rows[-2] >= len(rows) and 0 < compared_rows[-1] <= 60


def test_empty_table(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
