"""Test that minimum-slack and best-fit packing place every token exactly once and choose the expected bins."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from caseloom.llm import queries
from caseloom.llm.pieces import TokenFormat, tokenize_and_chunk, group_for_packing
from caseloom.llm.slack_packing import pack_min_slack_bins, pack_documents
from caseloom.llm.token_matrices import (
    to_matrix,
    pack_best_fit,
    pack_matrices,
    write_matrices,
)
from caseloom.llm.tokenizing import resolve_tokenizer_path
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_random_text,
    with_conflicting_columns,
)

LENGTHS = st.lists(st.integers(1, 20), max_size=10)


@pytest.fixture
def form() -> TokenFormat:
    return TokenFormat(
        resolve_tokenizer_path(queries.BYTE_TOKENIZER),
        queries.BYTE_END_ID,
        sequence_length=128,
    )


def compute_expected_chunks(rows, tokenizer, eos_id, sequence_length) -> list[tuple]:
    encodings = tokenizer.encode_batch_fast(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    return [
        (doc_id, start // sequence_length, tuple(ids[start : start + sequence_length]))
        for (doc_id, _), ids in zip(
            rows, ([*encoding.ids, eos_id] for encoding in encodings)
        )
        for start in range(0, len(ids), sequence_length)
    ]


def count_gapless_sequences(chunks: list[dict], capacity: int) -> int:
    sequences = defaultdict(list)
    for chunk in chunks:
        sequences[chunk["sequence_id"]].append((chunk["offset"], chunk["length"]))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= capacity
    return len(sequences)


@given(LENGTHS)
def test_each_bin_minimizes_slack_given_longest_remaining_chunk(lengths):
    remaining = sorted(lengths)
    for contents in pack_min_slack_bins(lengths, 20):
        longest = remaining.pop()
        sums = {
            longest + sum(subset)
            for size in range(len(remaining) + 1)
            for subset in combinations(remaining, size)
        }
        assert contents[0] == longest and sum(contents) == max(
            total for total in sums if total <= 20
        )
        for length in contents[1:]:
            remaining.remove(length)
    assert not remaining


def test_min_slack_beats_best_fit_when_greedy_is_suboptimal():
    lengths = [5, 4, 4, 3, 2, 2]
    assert list(map(sorted, pack_min_slack_bins(lengths, 10))) == [[2, 3, 5], [2, 4, 4]]
    assert pack_best_fit(lengths, 10).max() == 2


def test_rejects_chunk_exceeding_capacity():
    with pytest.raises(ValueError):
        list(pack_min_slack_bins([11], 10))


@given(st.lists(st.integers(1, 16), max_size=40))
def test_best_fit_selects_tightest_bin(lengths):
    free_space = []
    for length, bin_id in zip(lengths, pack_best_fit(lengths, 16)):
        tightest = min((space for space in free_space if space >= length), default=None)
        if tightest is None:
            assert bin_id == len(free_space)
            free_space.append(16)
        assert free_space[bin_id] == (tightest or 16)
        free_space[bin_id] -= length


def test_slack_packing_on_sample_corpus(
    spark, sample_export, sample_rows, word_tokenizer
):
    packed = queries.slack_packing(spark, sample_export).toArrow()
    expected = [
        (
            doc_id,
            chunk_index,
            4096 * chunk_index,
            len(ids),
            zlib.crc32(np.array(ids, "<u4").tobytes()),
        )
        for doc_id, chunk_index, ids in compute_expected_chunks(
            sample_rows, word_tokenizer, 1, 4096
        )
    ]
    assert_same_rows(
        packed.select(["doc_id", "piece", "start", "length", "ids_crc32"]), expected
    )
    assert (
        count_gapless_sequences(packed.to_pylist(), 4096)
        <= sum(chunk[3] for chunk in expected) / 4096 + 2
    )


def test_slack_packing_on_edge_case_rows_in_multiple_groups(
    spark, form, byte_tokenizer
):
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    chunks = pack_documents(docs, form, group_bytes=100_000).toArrow().to_pylist()
    actual = [
        (row["doc_id"], row["piece"], tuple(np.frombuffer(row["ids"], form.dtype)))
        for row in chunks
    ]
    assert Counter(actual) == Counter(
        compute_expected_chunks(make_edge_case_rows(), byte_tokenizer, form.end_id, 128)
    )
    count_gapless_sequences(chunks, 128)


def test_splits_only_documents_exceeding_sequence_length(spark, form):
    chunks = tokenize_and_chunk(
        documents(spark, [(1, " a" * 127), (2, " a" * 128)]), form
    )
    assert_same_rows(
        chunks.drop("ids"), [(1, 0, 0, 128), (2, 0, 0, 128), (2, 1, 128, 1)]
    )


def test_sample_corpus_matches_reference_best_fit_packing(
    spark, sample_export, sample_rows, byte_tokenizer
):
    chunks = compute_expected_chunks(
        sample_rows, byte_tokenizer, queries.BYTE_END_ID, 4096
    )
    bins = []
    for doc_id, chunk_index, ids in sorted(
        chunks, key=lambda chunk: (-len(chunk[2]), *chunk[:2])
    ):
        # Break ties in favor of the most recently updated bin.
        candidates = (
            candidate for candidate in bins if len(candidate[1]) + len(ids) <= 4096
        )
        best_bin = max(
            candidates, key=lambda candidate: len(candidate[1]), default=None
        )
        chunk_keys, packed_ids = (
            bins.pop(bins.index(best_bin)) if best_bin else ((), ())
        )
        bins.insert(0, ((*chunk_keys, (doc_id, chunk_index)), packed_ids + ids))
    actual = [
        (
            tuple(zip(row.doc_ids, row.pieces)),
            tuple(np.frombuffer(row.input_ids, "<u2")[: row.n_tokens].tolist()),
        )
        for row in queries.token_matrices(spark, sample_export).collect()
    ]
    assert sorted(actual) == sorted(bins)


def test_written_matrices_round_trip(spark, form, byte_tokenizer, output):
    write_matrices(
        with_conflicting_columns(documents(spark, make_edge_case_rows())), form, output
    )
    table, actual = pq.read_table(output), []
    matrices = to_matrix(table["input_ids"], form), to_matrix(
        table["position_ids"], form
    )
    for row, ids, positions in zip(table.to_pylist(), *matrices):
        offsets = row["cu_seqlens"]
        assert (offsets[0], offsets[-1]) == (0, row["n_tokens"])
        assert (ids[offsets[-1] :] == form.end_id).all() and not positions[
            offsets[-1] :
        ].any()
        for doc_id, chunk_index, start, end in zip(
            row["doc_ids"], row["pieces"], offsets[:-1], offsets[1:], strict=True
        ):
            assert positions[start:end].tolist() == list(range(end - start))
            actual.append((doc_id, chunk_index, tuple(ids[start:end].tolist())))
    assert Counter(actual) == Counter(
        compute_expected_chunks(make_edge_case_rows(), byte_tokenizer, form.end_id, 128)
    )
    longest_doc_tokens = [
        token
        for _, _, ids in sorted(chunk for chunk in actual if chunk[0] == 904)
        for token in ids
    ]
    assert (
        byte_tokenizer.decode(longest_doc_tokens[:-1])
        == dict(make_edge_case_rows())[904]
    )


def test_sample_corpus_matrices_have_near_minimal_padding(
    spark, sample_export, sample_rows, byte_tokenizer
):
    sizes = (
        queries.token_matrices(spark, sample_export).toArrow()["n_tokens"].to_pylist()
    )
    assert sum(sizes) == sum(
        len(ids)
        for _, _, ids in compute_expected_chunks(sample_rows, byte_tokenizer, 0, 4096)
    )
    assert len(sizes) <= sum(sizes) / 4096 + 2


@pytest.mark.parametrize("pack", [pack_documents, pack_matrices])
def test_tie_breaking_is_independent_of_row_order(spark, form, pack):
    rows = [(doc_id, generate_random_text(doc_id % 5, 8)) for doc_id in range(60)]
    shuffled = random.Random(1).sample(rows, len(rows))
    assert_same_rows(
        pack(documents(spark, shuffled), form, 5000),
        pack(documents(spark, rows), form, 5000),
    )


def test_duplicates_and_long_documents_do_not_skew_groups(spark, form):
    rows = [(doc_id, "the same text") for doc_id in range(400)] + [(400, " a" * 50_000)]
    group_sizes = (
        group_for_packing(tokenize_and_chunk(documents(spark, rows), form), 8)
        .count()
        .collect()
    )
    assert max(size for _, size in group_sizes) < 150


@pytest.mark.parametrize("pack", [pack_documents, pack_matrices])
def test_empty_table(spark, form, pack):
    assert pack(documents(spark, []), form).collect() == []


def test_rejects_token_ids_that_overflow_dtype(spark, form):
    with pytest.raises(ValueError):
        tokenize_and_chunk(
            documents(spark, []), TokenFormat(form.tokenizer_path, end_id=70_000)
        )
