"""Test byte- and word-level substring deduplication against a brute-force sliding-window reference."""

import hashlib
import random
import tracemalloc
from collections.abc import Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from caseloom.llm import queries, repeats
from caseloom.llm.arrays import sizes_to_offsets
from caseloom.llm.parcels import MessageRouter, unpack_messages
from caseloom.llm.repeats import ShardingConfig
from caseloom.llm.substring_dedup import _FixedBlockStrategy, remove_repeated_words
from caseloom.llm.suffix_dedup import (
    _SuffixBucketStrategy,
    compute_bucket_pointers,
    remove_repeated_bytes,
)
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_random_text,
    with_conflicting_columns,
    split_words,
)

SHARDING_CONFIGS = {
    "usual": ShardingConfig(),
    "small_and_hot": ShardingConfig(shard_bytes=20_000, hot_anchor=3),
    "relayed": ShardingConfig(shard_bytes=40_000, fan_out=4, hot_anchor=3),
}


def compute_expected_removals(rows: list[tuple[int | None, Sequence]], window: int):
    """Yield each row's document ID, unit (byte or word) count, removed spans and retained units."""
    first_doc_ids = {}
    for doc_id, units in sorted(row for row in rows if row[0] is not None):
        for start in range(len(units) - window + 1):
            first_doc_ids.setdefault(units[start : start + window], doc_id)
    for doc_id, units in rows:
        removal_mask, spans, offset = [False] * len(units), [], 0
        for start in range(len(units) - window + 1):
            if (
                doc_id is not None
                and first_doc_ids[units[start : start + window]] < doc_id
            ):
                removal_mask[start : start + window] = [True] * window
        for is_removed, run in groupby(removal_mask):
            start, offset = offset, offset + len(list(run))
            spans += [{"start": start, "end": offset}] * is_removed
        yield doc_id, len(units), spans, [
            unit for unit, is_removed in zip(units, removal_mask) if not is_removed
        ]


def as_bytes(rows):
    return [(doc_id, (text or "").encode()) for doc_id, text in rows]


def as_words(rows):
    return [(doc_id, tuple(split_words(text))) for doc_id, text in rows]


def make_overlapping_excerpts() -> list[tuple]:
    """Build excerpts of one text at varied offsets near the minimum match length, plus periodic and edge-case rows."""
    rng = random.Random(3)
    source = generate_random_text(1, 120)
    rows = []
    for doc_id in rng.sample(range(200), 120):
        starts = [rng.randrange(len(source)) for _ in range(rng.randint(1, 3))]
        excerpts = [source[start : start + rng.randint(40, 130)] for start in starts]
        text = generate_random_text(1000 + doc_id, doc_id % 9).join(excerpts)
        rows.append((doc_id, text.replace(" ", rng.choice([" ", "\n "]), 1)))
    periodic = [
        (300 + n, unit * (10 + 7 * n))
        for n, unit in enumerate(["a ", "a ", "a b ", "b a ", "a ", "\0"] * 2)
    ]
    return [
        *rows,
        *periodic,
        *make_edge_case_rows(),
        (950, dict(make_edge_case_rows())[904][-300:]),
        (951, "short"),
        (952, "short"),
    ]


@given(
    st.lists(st.text("ab", max_size=60).map(str.encode), max_size=5), st.integers(8, 30)
)
def test_bucket_pointers_sort_suffixes_by_prefix(texts, depth):
    texts = [*texts, *(b"a" * 12 + text for text in texts)]
    data = b"".join(texts)
    offsets = sizes_to_offsets(np.array([len(text) for text in texts], np.int64))
    pointers = compute_bucket_pointers(np.frombuffer(data, np.uint8), offsets, depth)
    starts = [
        start
        for low, high in zip(offsets, offsets[1:])
        for start in range(low, high - depth + 1)
    ]
    ranks = [
        pointer
        for _, pointer in sorted(
            {(data[start : start + depth], pointers[start]) for start in starts}
        )
    ]
    assert ranks == sorted(set(ranks)) and len(ranks) == len(
        {data[start : start + depth] for start in starts}
    )


def test_byte_dedup_on_sample_corpus(spark, sample_export, sample_rows):
    expected = [
        (
            doc_id,
            size,
            size - len(retained),
            len(spans),
            hashlib.sha256(bytes(retained)).hexdigest(),
        )
        for doc_id, size, spans, retained in compute_expected_removals(
            as_bytes(sample_rows), 50
        )
    ]
    assert_same_rows(queries.suffix_dedup(spark, sample_export), expected)


def test_word_dedup_on_sample_corpus(spark, sample_export, sample_rows):
    expected = [
        (
            doc_id,
            size,
            size - len(retained),
            hashlib.sha256(" ".join(retained).encode()).hexdigest(),
        )
        for doc_id, size, _, retained in compute_expected_removals(
            as_words(sample_rows), 13
        )
    ]
    assert_same_rows(queries.substring_dedup(spark, sample_export), expected)


@pytest.mark.parametrize(
    ("window", "sharding"), [(50, "usual"), (50, "small_and_hot"), (9, "relayed")]
)
def test_byte_dedup_on_overlapping_excerpts(spark, window, sharding):
    actual = remove_repeated_bytes(
        with_conflicting_columns(documents(spark, make_overlapping_excerpts())),
        window,
        SHARDING_CONFIGS[sharding],
    )
    expected = [
        (doc_id, size, size - len(retained), repr(spans), bytes(retained))
        for doc_id, size, spans, retained in compute_expected_removals(
            as_bytes(make_overlapping_excerpts()), window
        )
    ]
    assert_same_rows(actual, expected)


@pytest.mark.parametrize(
    ("window", "sharding"), [(13, "usual"), (13, "small_and_hot"), (4, "usual")]
)
def test_word_dedup_on_overlapping_excerpts(spark, as_if_large, window, sharding):
    actual = remove_repeated_words(
        with_conflicting_columns(documents(spark, make_overlapping_excerpts())),
        window,
        SHARDING_CONFIGS[sharding],
    )
    expected = [
        (doc_id, size, size - len(retained), repr(spans), " ".join(retained))
        for doc_id, size, spans, retained in compute_expected_removals(
            as_words(make_overlapping_excerpts()), window
        )
    ]
    assert_same_rows(
        actual.selectExpr(
            "* EXCEPT (text)", r"trim(regexp_replace(text, r'\s+', ' '))"
        ),
        expected,
    )


def make_repetitive_docs(n_repeats: int) -> list[tuple]:
    """Build long texts with regular or irregular repetition, plus excerpts of them in earlier and later documents."""
    rng = random.Random(6)
    line = generate_random_text(2, 14) + "\n"
    random_bits = " ".join(rng.choices("01", k=600))
    long_texts = [
        "0 " * 14 * n_repeats,
        line * n_repeats,
        f"{random_bits} {generate_random_text(3, 5)} " * (n_repeats // 50),
    ]
    excerpts = ["0 " * 30, line[20:] + line[:40], random_bits[100:200], (line * 3)[9:]]
    return [*zip([5, 6, 7], long_texts), *zip([1, 2, 3, 9], excerpts)]


@pytest.mark.parametrize("sharding", ["usual", "relayed"])
def test_dedup_on_repetitive_texts(spark, sharding):
    rows = make_repetitive_docs(1500)
    for deduplicate, to_units, window in [
        (remove_repeated_bytes, as_bytes, 50),
        (remove_repeated_words, as_words, 13),
    ]:
        actual = deduplicate(
            documents(spark, rows), window, SHARDING_CONFIGS[sharding]
        ).select("doc_id", "spans")
        assert_same_rows(
            actual,
            [
                (doc_id, repr(spans))
                for doc_id, _, spans, _ in compute_expected_removals(
                    to_units(rows), window
                )
            ],
        )


def get_hot_anchor_contexts(strategy, rows) -> pa.Table:
    """Return the context records a shard emits when every anchor shared by two of its documents is a hot key."""
    (doc_ids, texts), router = zip(*rows), MessageRouter(1, 2)

    def make_shard(messages: pa.Table) -> repeats._Shard:
        messages = messages.append_column(
            "copy_key", pa.nulls(len(messages), pa.int64())
        )
        return repeats._Shard(
            strategy,
            router,
            0,
            pa.table({"doc_id": doc_ids, "row_key": doc_ids, "text": texts}),
            messages,
        )

    occurrences = make_shard(
        pa.table({"payload": pa.array([], pa.binary())})
    ).sightings()
    shared_anchors = router.pack(*repeats._find_shared_anchors(1, occurrences), 0)
    return unpack_messages(
        make_shard(shared_anchors).contexts(), repeats._CONTEXT_SCHEMA
    )[0]


@pytest.mark.parametrize(
    "method",
    [_FixedBlockStrategy(13), _SuffixBucketStrategy(50)],
    ids=["words", "bytes"],
)
def test_record_count_scales_with_distinct_contexts_and_memory_with_text_size(method):
    baseline = get_hot_anchor_contexts(method, make_repetitive_docs(1000))
    tracemalloc.start()
    scaled = get_hot_anchor_contexts(method, make_repetitive_docs(10_000))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (
        len(scaled["context"].drop_null())
        == len(baseline["context"].drop_null())
        < 1000
    )
    assert (
        len(
            get_hot_anchor_contexts(
                method, [row for row in make_repetitive_docs(10_000) if row[0] != 7]
            )
        )
        < 1000
    )
    assert peak_bytes < 100 * sum(len(text) for _, text in make_repetitive_docs(10_000))


def test_combiner_deduplicates_contexts_across_shards():
    passage = generate_random_text(1, 13)
    contexts = pa.concat_tables(
        get_hot_anchor_contexts(
            _FixedBlockStrategy(13), [(n, passage), (100 + n, passage)]
        )
        for n in (4, 2, 9)
    )
    records, local_mask = repeats._combine_duplicate_contexts(contexts)
    assert (
        records.filter(records["context"].is_valid())["doc_id"].to_pylist() == [2]
        and local_mask.sum() == 2
    )


def test_task_processes_multiple_shards(spark, monkeypatch):
    expected = remove_repeated_words(
        documents(spark, make_overlapping_excerpts())
    ).toArrow()
    monkeypatch.setattr("caseloom.llm.corpus._MAX_TASKS", 3)
    assert_same_rows(
        remove_repeated_words(
            documents(spark, make_overlapping_excerpts()),
            sharding=SHARDING_CONFIGS["relayed"],
        ),
        expected,
    )


def test_preserves_whitespace_around_removed_span(spark):
    docs = documents(
        spark,
        [
            (1, generate_random_text(1, 13)),
            (2, f"Title\n\n{generate_random_text(1, 13)}\tend  here"),
        ],
    )
    assert (
        remove_repeated_words(docs).filter("doc_id = 2").first().text
        == "Title\n\n\tend  here"
    )


def test_texts_are_shuffled_once(spark, sample_export, capsys):
    result = queries.substring_dedup(spark, sample_export)
    result.collect()
    result.explain()
    assert (
        capsys.readouterr().out.partition("== Initial Plan ==")[0].count("FileScan")
        == 1
    )


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_words])
def test_empty_table(spark, remove):
    assert remove(documents(spark, [])).collect() == []
