"""Held-out accuracy, calibration and rejection of the language model."""

import re
import string
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from caseloom.llm import queries
from caseloom.llm.corpus import read_documents
from caseloom.llm.language import (
    TrainingConfig,
    identify_language,
    train_language_model,
)
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_random_text,
    with_conflicting_columns,
)

HOLDOUT_FILTER = "crc32(string(doc_id)) % 4 = 2"


@pytest.fixture(scope="module")
def model(spark, sample_export):
    return train_language_model(
        read_documents(spark, sample_export).filter(f"NOT {HOLDOUT_FILTER}")
    )


def test_held_out_accuracy(spark, sample_export):
    held_out = queries.language_id(spark, sample_export).filter("held_out")
    predictions = held_out.join(read_documents(spark, sample_export), "doc_id")
    accuracy, rejection_rate = predictions.selectExpr(
        "avg(int(lang_pred = lang))", "avg(int(rejected))"
    ).first()
    assert accuracy >= 0.99 and rejection_rate <= 0.005


def test_held_out_labels_do_not_leak_into_training(spark, sample_export, tmp_path):
    docs = read_documents(spark, sample_export)
    relabelled = docs.selectExpr(
        "doc_id", "text", f"IF({HOLDOUT_FILTER}, 'xx', lang) AS lang"
    ).repartition(3)
    relabelled.write.parquet(str(tmp_path / "documents.parquet"))
    predictions = [
        queries.language_id(spark, data_dir)
        for data_dir in (str(tmp_path), sample_export)
    ]
    assert_same_rows(
        *(df.selectExpr("doc_id", "lang_pred", "round(score, 6)") for df in predictions)
    )


@pytest.mark.parametrize("words", [1, 3])
def test_short_text_scores_are_calibrated(spark, sample_export, model, words):
    docs = (
        read_documents(spark, sample_export)
        .filter(f"{HOLDOUT_FILTER} AND length(text) > 500")
        .collect()
    )
    snippets = [
        (" ".join(doc.text.split()[i : i + words]), doc.lang)
        for doc in docs
        for i in range(20, 50, 3)
    ]
    predicted, scores, _ = model.predict(
        pa.array([text for text, _ in snippets], pa.large_string())
    )
    accuracy = np.mean(
        [
            lang_pred == lang
            for lang_pred, (_, lang) in zip(predicted.to_pylist(), snippets)
        ]
    )
    assert accuracy > 0.75 and scores.mean() == pytest.approx(accuracy, abs=0.07)


def test_unknown_script_is_rejected_but_gets_known_label(spark, model):
    (row,) = identify_language(
        documents(spark, [(1, generate_random_text(1, 300, "абвгдежзиклмнопрст"))]),
        model,
    ).collect()
    assert row.rejected and row.lang_pred in model.languages


def test_mix_of_two_known_languages_is_not_rejected(spark):
    rows = [
        (
            doc_id,
            generate_random_text(
                doc_id, 40, ["abcdef", "ghijkl", "mnopqr", "stuvwx"][doc_id % 4]
            ),
        )
        for doc_id in range(80)
    ]
    trained_model = train_language_model(
        documents(spark, rows, lang=["a", "b", "c", "d"] * 20)
    )
    mixed_rows = [
        (
            n,
            f"{generate_random_text(100, 45 + n, 'abcdef')} {generate_random_text(101, 55 - n, 'ghijkl')}",
        )
        for n in range(0, 11, 2)
    ]
    assert (
        identify_language(documents(spark, mixed_rows), trained_model)
        .filter("rejected OR lang_pred > 'b'")
        .isEmpty()
    )


def test_bilingual_model_accepts_evenly_mixed_texts(spark, sample_export):
    docs = read_documents(spark, sample_export).filter(
        "lang IN ('de', 'fr') AND length(text) > 600"
    )
    excerpts = [
        [row.text[:600] for row in docs.filter(docs.lang == lang).take(60)]
        for lang in ("de", "fr")
    ]
    mixed_docs = documents(spark, list(enumerate(map(" ".join, zip(*excerpts)))))
    assert (
        identify_language(mixed_docs, train_language_model(docs))
        .filter("rejected")
        .isEmpty()
    )


@pytest.mark.parametrize("left_out", ["es", "de"])
def test_unseen_language_in_known_script_is_rejected(spark, sample_export, left_out):
    docs = read_documents(spark, sample_export).selectExpr(
        "*", f"lang = '{left_out}' AS foreign"
    )
    predictions = identify_language(
        docs, train_language_model(docs.filter("NOT foreign"))
    )
    rejection_rates = dict(
        predictions.selectExpr("foreign", "int(rejected)")
        .groupBy("foreign")
        .avg()
        .collect()
    )
    assert rejection_rates[True] >= 0.95 and rejection_rates[False] <= 0.005


def test_scores_match_reference_mean_pooling_and_softmax(model, sample_rows):
    texts = [
        *(text[: 10 + 3 * doc_id % 90] for doc_id, text in sample_rows[:150]),
        sample_rows[0][1],
        "Ünï 日本語, x",
    ]
    texts = [text for text in texts if any(map(str.isalpha, text))]
    for text, language, score, rejected in zip(
        texts, *model.compact().predict(pa.array(texts, pa.large_string()))
    ):
        words = re.findall(
            f"[^{re.escape(string.punctuation + string.digits + string.whitespace)}]+",
            text.lower(),
        )
        padded = [f" {word} ".encode() for word in words]
        subwords = [
            word[i : i + n]
            for word in padded
            for n in range(2, 6)
            for i in range(len(word) - n + 1)
        ]
        buckets = [
            int.from_bytes(subword, "little") * 0x9E3779B97F4A7C15 % 2**64 >> 47
            for subword in subwords
        ]
        logits = model.embeddings[buckets].mean(0) @ model.weights
        odds = np.exp(
            logits * model.scale * len(buckets) / (len(buckets) + model.half_evidence)
        )
        assert (language.as_py(), score) == (
            model.languages[odds.argmax()],
            pytest.approx(max(odds) / sum(odds), 1e-4),
        )
        assert rejected == (
            model.rejection.log_odds(model.familiar[buckets].mean(), len(buckets)) < 0
        )


def test_ties_are_broken_alphabetically(spark, model, sample_rows):
    zero_weight_model = replace(model, weights=np.zeros_like(model.weights))
    actual = identify_language(documents(spark, sample_rows[:1]), zero_weight_model)
    assert_same_rows(
        actual.drop("doc_id", "text"), [(min(model.languages), 0.25, False)]
    )


def test_learns_language_with_mostly_null_or_numeric_texts(spark):
    rows = [
        (
            doc_id,
            generate_random_text(doc_id, 30, "abcdefg" if doc_id >= 5 else "tuvwxyz"),
        )
        for doc_id in range(105)
    ]
    unusable_docs = spark.range(1000, 201_000).selectExpr(
        "id", "IF(id % 2 = 0, NULL, '123')", "'sparse'"
    )
    trained_model = train_language_model(
        documents(spark, rows, lang=["sparse"] * 5 + ["common"] * 100).union(
            unusable_docs
        )
    )
    language, _, rejected = trained_model.predict(
        pa.array([generate_random_text(5000, 30, "tuvwxyz")], pa.large_string())
    )
    assert language.to_pylist() == ["sparse"] and not rejected.any()


def test_edge_case_rows_and_conflicting_columns(spark, model):
    actual = identify_language(
        with_conflicting_columns(documents(spark, make_edge_case_rows())), model
    ).collect()
    assert len(actual) == len(make_edge_case_rows())
    for row in actual:
        assert row.words == "own"
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in model.languages and 0.25 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.rejected) == ("und", 0, True)


def test_learns_rare_language_with_small_sample_limit(spark):
    rows = [
        (
            doc_id,
            generate_random_text(doc_id, 30, "abcdefg" if doc_id >= 4 else "tuvwxyz"),
        )
        for doc_id in range(3000)
    ] + make_edge_case_rows()
    langs = (
        ["rare"] * 4
        + ["common"] * 2996
        + ["blank"] * 3
        + [None] * (len(make_edge_case_rows()) - 3)
    )
    docs = with_conflicting_columns(documents(spark, rows, lang=langs))
    trained_model = train_language_model(docs, TrainingConfig(max_documents=90))
    assert trained_model.languages == ["common", "rare"]
    assert trained_model.predict(
        pa.array([generate_random_text(5000, 30, "tuvwxyz")], pa.large_string())
    )[0].to_pylist() == ["rare"]


def test_empty_training_set(spark):
    untrained_model = train_language_model(documents(spark, [], lang=[]))
    assert_same_rows(
        identify_language(documents(spark, [(1, "word")]), untrained_model),
        [(1, "word", "und", 0.0, False)],
    )


def test_empty_table(spark, model):
    assert identify_language(documents(spark, []), model).collect() == []
