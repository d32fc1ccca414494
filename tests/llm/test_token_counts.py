"""Test that tokenizing a text in fragments matches the tokenizer library's output for the whole text."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from caseloom.llm import queries, tokenizing
from caseloom.llm.token_counts import count_tokens
from caseloom.llm.tokenizing import (
    CachingEncoder,
    SharedTokenizer,
    resolve_tokenizer_path,
)
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_random_text,
    with_conflicting_columns,
)

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0  　᠎.,!?;:#$%&*'<|>=aZ9éàΣ語̸́",
    "'s",
    "<|endoftext|>",
]


@pytest.mark.parametrize(
    "name", [queries.BYTE_TOKENIZER, queries.WORD_TOKENIZER, "piece_bpe_32k.model"]
)
def test_fragment_encoding_matches_whole_text_encoding(spark, name):
    backend = SharedTokenizer(spark, resolve_tokenizer_path(name)).library()
    encoder = CachingEncoder(backend)

    @settings(max_examples=300, deadline=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join),
            min_size=1,
            max_size=5,
        )
    )
    def assert_encodings_match(texts):
        ((_, ids, offsets),) = encoder.ids(pa.array(texts, pa.large_string()))
        assert [
            ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
        ] == backend.encode(texts)

    assert_encodings_match()


@pytest.mark.parametrize("name", [queries.BYTE_TOKENIZER, queries.WORD_TOKENIZER])
def test_long_text_is_encoded_in_small_batches(spark, name):
    backend = SharedTokenizer(spark, resolve_tokenizer_path(name)).library()
    batch_sizes = []

    def encode_spy(texts):
        batch_sizes.append(sum(len(text.encode()) for text in texts))
        return backend.encode(texts)

    CachingEncoder(backend._replace(encode=encode_spy)).counts(
        pa.array([generate_random_text(1, 20_000)], pa.large_string())
    )
    assert max(batch_sizes) < 5000


def test_counts_are_correct_after_cache_reset(spark, monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 100)
    backend = SharedTokenizer(
        spark, resolve_tokenizer_path(queries.BYTE_TOKENIZER)
    ).library()
    encoder = CachingEncoder(backend)
    for text in (
        generate_random_text(1, 50),
        generate_random_text(2, 50),
        generate_random_text(1, 60),
    ):
        assert encoder.counts(pa.array([text], pa.large_string())).tolist() == [
            len(backend.encode([text])[0])
        ]


def test_sample_corpus(spark, sample_export, sample_rows, byte_tokenizer):
    counts = [
        len(encoding)
        for encoding in byte_tokenizer.encode_batch_fast(
            [text for _, text in sample_rows]
        )
    ]
    expected = [
        (doc_id, len(text.encode()), n, n > 1024)
        for (doc_id, text), n in zip(sample_rows, counts)
    ]
    assert_same_rows(queries.token_counts(spark, sample_export), expected)


def test_edge_case_rows_and_conflicting_columns(spark, byte_tokenizer):
    actual = count_tokens(
        with_conflicting_columns(documents(spark, make_edge_case_rows())),
        resolve_tokenizer_path(queries.BYTE_TOKENIZER),
    )
    expected = [
        (doc_id, len(byte_tokenizer.encode(text or "")), "own")
        for doc_id, text in make_edge_case_rows()
    ]
    assert_same_rows(actual.select("doc_id", "n_tokens", "length"), expected)


def test_sentencepiece_model(spark):
    path = resolve_tokenizer_path("piece_bpe_32k.model")
    rows = [(1, generate_random_text(1, 40)), (2, None), (3, " two  spaces\n")]
    model = SentencePieceProcessor(model_file=path)
    expected = [(doc_id, len(model.encode(text or ""))) for doc_id, text in rows]
    assert_same_rows(count_tokens(documents(spark, rows), path).drop("text"), expected)


def test_empty_table(spark):
    assert (
        count_tokens(
            documents(spark, []), resolve_tokenizer_path(queries.BYTE_TOKENIZER)
        ).collect()
        == []
    )
