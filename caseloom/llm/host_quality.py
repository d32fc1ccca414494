"""Document quality rules and host-level blocking, using only built-in SQL functions.

A host that mostly serves low-quality documents also serves some that no rule catches. Each host's failure rate is
shrunk toward the mean across hosts with an empirical beta prior, so a few bad documents do not block a small host.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseloom.llm.expressions import WHITESPACE, let
from caseloom.llm.joins import skew_aware_join, store
from caseloom.runtime.scratch import materialize


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. Word count and repetition can fail a document; symbols and duplicate lines only affect its host."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbol_percent: int = 10
    max_duplicate_line_percent: int = 50
    max_host_failure_rate: float = 0.6
    # Minimum and maximum prior strength, as an equivalent number of documents.
    prior_strength: tuple[float, float] = (2.0, 1000.0)


def evaluate_documents(
    docs: DataFrame, rules: QualityRules = QualityRules(), source_col: str = "source"
) -> DataFrame:
    """Compute document metrics, evaluate each host, and join the host results back without shuffling text.

    Returns the columns of ``compute_quality_metrics``, then ``host_failure_rate``, ``host_blocked`` and ``kept``. A
    document is kept if it passes the base rules and its host is not blocked; a rate equal to the threshold does not block.

    Null or empty texts have no words and fail, and long texts are not truncated. A document without a ``source_col``
    value has no host and is evaluated on its own. Duplicate rows and rows without an ID are all counted and returned.
    Other columns are ignored, and empty input returns an empty result.
    """
    metrics = materialize(compute_quality_metrics(docs, rules, source_col))
    host_key = F.unhex(F.md5("host")).alias("host_key")
    host_results = store(
        evaluate_hosts(metrics, rules).select(
            host_key, "host_failure_rate", "host_blocked"
        )
    )
    return (
        skew_aware_join(metrics.select("*", host_key), host_results, "host_key", "left")
        .drop("host_key")
        .fillna({"host_blocked": False})
        .withColumn("kept", F.expr("NOT base_failed AND NOT host_blocked"))
    )


def compute_quality_metrics(
    docs: DataFrame, rules: QualityRules, source_col: str
) -> DataFrame:
    """Return each document's ``host``, quality metrics, and ``base_failed`` and ``any_failed`` flags.

    ``source_col`` names a column of URLs or hostnames. ``n_dup_lines`` counts non-blank lines that duplicate an earlier
    line. ``n_repeat_words`` counts words covered by trigrams that occur more than once in the text.
    """
    host_expr = (
        f"lower(trim(coalesce(try_parse_url(`{source_col}`, 'HOST'), `{source_col}`)))"
    )
    tokenized = docs.selectExpr(
        "doc_id",
        f"nullif(regexp_replace({host_expr}, '^www[.]', ''), '') AS host",
        "coalesce(text, '') AS text",
    ).selectExpr(
        "*",
        f"regexp_extract_all(text, r'[^{WHITESPACE}]+', 0) AS words",
        rf"filter(split(text, '\n'), line -> line RLIKE r'[^{WHITESPACE}]') AS lines",
    )
    metrics = tokenized.selectExpr(
        "doc_id",
        "host",
        "bigint(size(words)) AS n_words",
        "bigint(length(array_join(words, ''))) AS word_chars",
        "bigint(regexp_count(text, '[#*$%&|<>]')) AS n_symbols",
        "bigint(size(lines)) AS n_lines",
        "bigint(size(lines) - size(array_distinct(lines))) AS n_dup_lines",
        f"bigint({_repeated_words('words')}) AS n_repeat_words",
    )
    return metrics.selectExpr(
        "*",
        f"n_words < {rules.min_words} OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words AS base_failed",
        f"base_failed OR 100 * n_symbols > {rules.max_symbol_percent} * word_chars"
        f" OR 100 * n_dup_lines > {rules.max_duplicate_line_percent} * n_lines AS any_failed",
    )


def evaluate_hosts(metrics: DataFrame, rules: QualityRules) -> DataFrame:
    """Return ``n_documents``, ``n_failed``, the posterior mean ``host_failure_rate`` and ``host_blocked`` per host."""
    host_counts = materialize(
        metrics.filter("host IS NOT NULL")
        .groupBy("host")
        .agg(
            F.count("*").alias("n_documents"),
            F.count_if("any_failed").alias("n_failed"),
        )
    )
    alpha, beta = fit_beta_prior(host_counts, *rules.prior_strength)
    failure_rate = (F.col("n_failed") + alpha) / (F.col("n_documents") + alpha + beta)
    return host_counts.withColumns(
        {
            "host_failure_rate": failure_rate,
            "host_blocked": failure_rate > rules.max_host_failure_rate,
        }
    )


def fit_beta_prior(
    host_counts: DataFrame, min_strength: float, max_strength: float
) -> tuple[float, float]:
    """Fit a beta prior to the hosts' true failure rates by the method of moments and return (alpha, beta).

    Hosts are weighted equally so the largest does not dominate the prior. Sampling variance is subtracted; if no
    variance remains, the hosts are treated as homogeneous and the prior uses ``max_strength``.
    """
    mean, variance, sampling_noise = host_counts.selectExpr(
        "avg(n_failed / n_documents)",
        "var_samp(n_failed / n_documents)",
        "avg(1 / n_documents)",
    ).first()
    mean, strength = mean or 0.0, max_strength
    if variance and sampling_noise < 1:
        correlation = (variance / (mean * (1 - mean)) - sampling_noise) / (
            1 - sampling_noise
        )
        if correlation > 0:
            strength = min(max(1 / correlation - 1, min_strength), max_strength)
    return round(mean * strength, 9), round((1 - mean) * strength, 9)


def _repeated_words(words: str) -> str:
    """Return SQL that counts words in repeated trigrams. Sorting makes duplicates adjacent and is skipped if there are none."""
    trigrams = f"transform(sequence(2, size({words}) - 1), i -> concat_ws(' ', {words}[i-2], {words}[i-1], {words}[i]))"
    sorted_trigrams = "sort_array(transform(windows, (gram, i) -> named_struct('gram', gram, 'at', i)))"
    repeated_trigrams = "filter(ordered, (w, i) -> w.gram = get(ordered, i - 1).gram OR w.gram = get(ordered, i + 1).gram)"
    covered_count = f"size(array_distinct(flatten(transform({repeated_trigrams}, w -> array(w.at, w.at + 1, w.at + 2)))))"
    count_expr = f"IF(size(array_distinct(windows)) = size(windows), 0, {let('ordered', sorted_trigrams, covered_count)})"
    return f"IF(size({words}) < 4, 0, {let('windows', trigrams, count_expr)})"
