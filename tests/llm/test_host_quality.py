"""Test quality metrics and the shrinkage of host failure rates against pure-Python references."""

import random
import re
import statistics
from collections import Counter

import pytest

from caseloom.llm import queries
from caseloom.llm.host_quality import (
    QualityRules,
    fit_beta_prior,
    evaluate_documents,
    compute_quality_metrics,
)
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_random_text,
    with_conflicting_columns,
    split_words,
)

METRIC_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
    "kept",
]


def compute_expected_metrics(doc_id: int | None, text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    num_repeated_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    failed = len(words) < 50 or 100 * num_repeated_words > 50 * len(words)
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        doc_id,
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
        failed,
        not failed,
    )


def test_sample_corpus_metrics_match_reference(spark, sample_export, sample_rows):
    result_df = queries.host_quality(spark, sample_export).select(METRIC_COLUMNS)
    assert_same_rows(result_df, [compute_expected_metrics(*row) for row in sample_rows])


def test_edge_case_rows_with_null_host(spark):
    half_repeated = f"{generate_random_text(1, 15)} {generate_random_text(2, 30)} {generate_random_text(1, 15)}"
    rows = [
        *make_edge_case_rows(),
        (1, "a a a a"),
        (2, "a b c"),
        (3, "x\n \n \nx\nx\r\n<b>#"),
    ]
    rows += [(4, half_repeated), (5, generate_random_text(5, 49))]
    result_df = evaluate_documents(
        with_conflicting_columns(documents(spark, rows, source=[None] * len(rows)))
    )
    assert_same_rows(
        result_df.select(METRIC_COLUMNS),
        [compute_expected_metrics(*row) for row in rows],
    )


@pytest.mark.parametrize("route", ["spark", "as_if_large"])
def test_blocks_low_quality_host_unless_sample_is_small(spark, request, route):
    request.getfixturevalue(route)
    pass_fail_counts = {f"site{n}.example": (18, 2) for n in range(12)}
    pass_fail_counts |= {
        "spam.example": (10, 70),
        "https://WWW.Spam.example/page": (1, 0),
        "tiny.example": (1, 2),
    }
    outcomes = [
        (source, n < num_passed)
        for source, (num_passed, num_failed) in pass_fail_counts.items()
        for n in range(num_passed + num_failed)
    ]
    rows = [
        (doc_id, generate_random_text(doc_id, 60 if passes else 5))
        for doc_id, (_, passes) in enumerate(outcomes)
    ]
    result_df = evaluate_documents(
        documents(spark, rows, source=[source for source, _ in outcomes])
    )
    kept_counts = result_df.filter("kept").groupBy("host").count()
    assert_same_rows(
        kept_counts,
        [("tiny.example", 1), *((f"site{n}.example", 18) for n in range(12))],
    )


def collect_host_quality(
    spark,
    sizes_and_failures: list[tuple[int, int]],
    rules: QualityRules = QualityRules(),
) -> list:
    outcomes = [
        (host, n < num_failed)
        for host, (size, num_failed) in enumerate(sizes_and_failures)
        for n in range(size)
    ]
    rows = [
        (doc_id, generate_random_text(doc_id, 5 if fails else 60))
        for doc_id, (_, fails) in enumerate(outcomes)
    ]
    result_df = evaluate_documents(
        documents(spark, rows, source=[f"host{host}" for host, _ in outcomes]), rules
    )
    return sorted(
        result_df.groupBy("host", "host_failure_rate", "host_blocked")
        .agg({"kept": "count_if"})
        .collect()
    )


def test_smoothed_failure_rates_and_blocking_match_reference(spark):
    hosts = [(40, 2), (25, 5), (30, 6), (12, 1), (50, 41), (3, 2), (1, 1), (8, 7)]
    rates = [num_failed / size for size, num_failed in hosts]
    mean = statistics.mean(rates)
    mean_inverse_size = statistics.mean(1 / size for size, _ in hosts)
    between_host_variance = (
        statistics.variance(rates) - mean * (1 - mean) * mean_inverse_size
    ) / (1 - mean_inverse_size)
    prior_strength = max(mean * (1 - mean) / between_host_variance - 1, 0.5)
    actual = collect_host_quality(
        spark, hosts, QualityRules(prior_strength=(0.5, 1000))
    )
    for (size, num_failed), (_, rate, blocked, num_kept) in zip(
        hosts, actual, strict=True
    ):
        smoothed_rate = (num_failed + mean * prior_strength) / (size + prior_strength)
        assert (rate, blocked, num_kept) == (
            pytest.approx(smoothed_rate),
            smoothed_rate > 0.6,
            0 if smoothed_rate > 0.6 else size - num_failed,
        )


def test_host_exactly_at_threshold_is_not_blocked(spark):
    actual = collect_host_quality(spark, [(10, 4), (10, 6), (10, 8)])
    assert actual[1][1:] == (0.6, False, 4) and actual[2][2:] == (True, 0)


def test_fit_beta_prior_recovers_true_parameters(spark):
    rng = random.Random(1)
    sizes = [rng.randint(1, 60) for _ in range(4000)]
    hosts = [(size, rng.betavariate(2, 8)) for size in sizes]
    hosts = [
        (size, sum(rng.random() < rate for _ in range(size))) for size, rate in hosts
    ]
    prior = fit_beta_prior(
        spark.createDataFrame(hosts, "n_documents long, n_failed long"), 2, 1000
    )
    assert prior == pytest.approx((2, 8), rel=0.2)


def test_metrics_plan_has_no_python_udf_or_shuffle(spark, sample_export, capsys):
    compute_quality_metrics(
        spark.read.parquet(f"{sample_export}/documents.parquet"),
        QualityRules(),
        "source",
    ).explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)


def test_empty_table(spark):
    assert evaluate_documents(documents(spark, [], source=[])).collect() == []
