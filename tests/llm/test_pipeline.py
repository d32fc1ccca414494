"""Test that the packed sequences reflect the output of every pipeline stage."""

from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from caseloom.sources.parquet import write_table
from tests.compare import assert_same_rows, to_row_multiset
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_random_text,
    with_conflicting_columns,
)

BENCHMARK_ITEM = generate_random_text(500, 30, "abcdefghijklm")
CLEAN_DOCS = [
    (
        doc_id,
        generate_random_text(
            doc_id, 80, "abcdefghijklm" if doc_id % 2 else "nopqrstuvwxyz"
        ),
    )
    for doc_id in range(40)
]
# The password is fake test data.
DIRTY_DOCS = [
    (100, generate_random_text(100, 80, "абвгдежзиклмн")),
    (101, f"{CLEAN_DOCS[1][1]} afterthought"),
    (102, f"{generate_random_text(102, 50, 'abcdefghijklm')} {BENCHMARK_ITEM}"),
    (103, f"{generate_random_text(103, 50, 'abcdefghijklm')} password=hunter22"),
]


def write_corpus(spark, data_dir, rows, langs) -> str:
    docs = documents(spark, rows, lang=langs, source=[None] * len(rows))
    docs = docs.selectExpr("*", "bigint(length(text)) AS n_chars")
    with_conflicting_columns(docs).write.parquet(str(data_dir / "documents.parquet"))
    documents(spark, [(1, BENCHMARK_ITEM)]).toDF("item_id", "text").write.parquet(
        str(data_dir / "benchmark.parquet")
    )
    return str(data_dir)


def test_drops_or_redacts_dirty_docs_and_keeps_clean_docs(
    spark, tmp_path, word_tokenizer
):
    langs = ["late", "early"] * 20 + [None] * len(DIRTY_DOCS)
    chunks = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, CLEAN_DOCS + DIRTY_DOCS, langs)
    ).collect()
    expected = dict(CLEAN_DOCS) | {
        103: f"{generate_random_text(103, 50, 'abcdefghijklm')} [REDACTED]"
    }
    assert {
        chunk.doc_id: np.frombuffer(chunk.ids, "<u2").tolist() for chunk in chunks
    } == {
        doc_id: [*word_tokenizer.encode(text).ids, 1]
        for doc_id, text in expected.items()
    }


@pytest.mark.parametrize(
    ("name", "goes"),
    [
        ("language_id", lambda doc_id, text: not any(map(str.isalpha, text or ""))),
        ("near_duplicates", lambda doc_id, text: doc_id == 908),
        ("decontamination", lambda doc_id, text: text == BENCHMARK_ITEM),
        ("secret_scan", lambda doc_id, text: False),
    ],
)
def test_each_filter_handles_edge_case_rows_and_preserves_schema(
    spark, tmp_path, name, goes
):
    rows = [(1, BENCHMARK_ITEM), *make_edge_case_rows()]
    data_dir = write_corpus(
        spark, tmp_path, rows, ["only", "only"] + [None] * (len(rows) - 2)
    )
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    filtered_docs = write_table(
        dict(corpus_pipeline.STAGES)[name](spark, docs, data_dir), f"{data_dir}/kept"
    )
    assert filtered_docs.dtypes == docs.dtypes
    assert_same_rows(
        filtered_docs,
        [row for row in to_row_multiset(docs).elements() if not goes(*row[:2])],
    )


def test_packing_includes_all_edge_case_rows_and_is_independent_of_row_order(
    spark, word_tokenizer
):
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    chunks = corpus_pipeline.pack_sequences(spark, docs, "").toArrow()
    token_counts = Counter()
    for doc_id, text in make_edge_case_rows():
        token_counts[doc_id] += (
            len(word_tokenizer.encode(text or "", add_special_tokens=False)) + 1
        )
    assert_same_rows(
        chunks.group_by("doc_id").aggregate([("length", "sum")]),
        list(token_counts.items()),
    )
    assert_same_rows(
        corpus_pipeline.pack_sequences(
            spark, documents(spark, make_edge_case_rows()[::-1]), ""
        ),
        chunks,
    )


def test_redaction_updates_n_chars_when_present(spark):
    # The password is fake test data.
    docs = documents(
        spark, [(1, "é password=hunter22 z"), (2, "password=hunter22"), (3, None)]
    )
    docs_with_counts = docs.selectExpr("*", "IF(doc_id = 2, NULL, 21L) AS n_chars")
    expected = [(1, "é [REDACTED] z", 14), (2, "[REDACTED]", None), (3, None, 21)]
    assert_same_rows(
        corpus_pipeline.hide_secrets(spark, docs_with_counts, ""), expected
    )
    assert_same_rows(
        corpus_pipeline.hide_secrets(spark, docs, ""), [row[:2] for row in expected]
    )


def test_empty_table(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )
