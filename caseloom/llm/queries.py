"""Entry points that run each corpus operator with its production settings. All take ``(spark, folder)``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseloom.functions.literals import literal
from caseloom.llm.corpus import (
    select_id_and_text,
    read_benchmark,
    read_documents,
    read_embeddings,
    estimate_num_partitions,
)
from caseloom.llm.decontamination import find_contamination
from caseloom.llm.expressions import WHITESPACE
from caseloom.llm.fill_in_middle import apply_fim, restore_text
from caseloom.llm.host_quality import evaluate_documents
from caseloom.llm.language import identify_language, train_language_model
from caseloom.llm.line_dedup import remove_repeated_lines
from caseloom.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from caseloom.llm.pieces import GROUP_BYTES, TokenFormat, tokenize_and_chunk
from caseloom.llm.secret_scan import BASE_RULES, find_secrets
from caseloom.llm.slack_packing import pack_chunks
from caseloom.llm.substring_dedup import remove_repeated_words
from caseloom.llm.suffix_dedup import remove_repeated_bytes
from caseloom.llm.token_counts import count_tokens
from caseloom.llm.token_matrices import pack_matrices
from caseloom.llm.tokenizing import resolve_tokenizer_path
from caseloom.llm.whitening import (
    exact_deviation,
    fit_whitening,
    identity_error,
    filter_valid_vectors,
    whiten,
)
from caseloom.runtime.scratch import materialize

BYTE_TOKENIZER = "byte_bpe_50k.json"
BYTE_END_ID = 50256
WORD_TOKENIZER = "word_bpe_49k.json"
WORD_END_ID = 1
CONTEXT_LIMIT = 1024
GRID_STEPS = 64
GRID_OFFSET = 1_000_000
WHITENED_COMPONENTS = 16


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents over the 1,024-token context limit."""
    counts_df = count_tokens(
        select_id_and_text(read_documents(spark, folder)),
        resolve_tokenizer_path(BYTE_TOKENIZER),
    )
    return counts_df.selectExpr(
        "doc_id",
        "bigint(octet_length(text)) AS n_bytes",
        "n_tokens",
        f"n_tokens > {CONTEXT_LIMIT} AS over_limit",
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain benchmark items with at most 20% of their words changed, and list the matches."""
    contamination_df = find_contamination(
        select_id_and_text(read_documents(spark, folder)), read_benchmark(spark, folder)
    )
    return contamination_df.selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "bigint(size(leaks)) AS n_items",
        "leaks",
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents at 85% similarity and flag the one to keep in each cluster."""
    return find_near_duplicates(
        read_documents(spark, folder), SimilarityConfig(percent=85)
    )


def token_matrices(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the corpus into sequences of 4,096 token ids with positions and segment boundaries, ready to be written."""
    token_format = TokenFormat(resolve_tokenizer_path(BYTE_TOKENIZER), BYTE_END_ID)
    return pack_matrices(read_documents(spark, folder), token_format)


def slack_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each chunk a position in a 4,096-token sequence, with a checksum of its token ids."""
    docs = read_documents(spark, folder)
    token_format = TokenFormat(
        resolve_tokenizer_path(WORD_TOKENIZER), WORD_END_ID, id_bytes=4
    )
    chunks = tokenize_and_chunk(docs, token_format).selectExpr(
        "doc_id", "piece", "start", "length", "crc32(ids) AS ids_crc32"
    )
    # Rows are small without their token ids, so packing groups can be larger.
    return pack_chunks(
        chunks,
        token_format.sequence_length,
        estimate_num_partitions(docs, 4 * GROUP_BYTES),
    )


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Scan each document for secrets. Return counts and a digest for the three base rules, and spans for all rules."""

    def format_spans_expr(secrets_expr: str) -> str:
        return f"array_join(transform({secrets_expr}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    return find_secrets(select_id_and_text(read_documents(spark, folder))).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(secrets, s -> s.kind = '{rule.kind}'))) AS n_{rule.kind}"
            for rule in BASE_RULES
        ),
        f"sha2({format_spans_expr(f'filter(secrets, s -> s.rank < {len(BASE_RULES)})')}, 256) AS base_sha256",
        f"{format_spans_expr('secrets')} AS spans",
    )


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, using a model trained with a quarter of the documents held out."""
    held_out_expr = "crc32(string(doc_id)) % 4 = 2 AS held_out"
    docs = read_documents(spark, folder).selectExpr(
        "doc_id", "text", "lang", held_out_expr
    )
    predictions_df = identify_language(
        docs, train_language_model(docs.filter("NOT held_out"))
    )
    return predictions_df.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def suffix_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-byte substrings that occur in an earlier document, and summarize the result per document."""
    return remove_repeated_bytes(read_documents(spark, folder), 50).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def host_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Compute quality metrics per document, and report whether the document and its host pass the quality rules."""
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    quality_df = evaluate_documents(read_documents(spark, folder))
    return quality_df.select(
        "doc_id",
        *metric_columns,
        "base_failed",
        "kept",
        "host",
        "host_failure_rate",
        "host_blocked",
    )


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove word 13-grams that occur in an earlier document, and summarize the result per document."""
    normalized_text_expr = f"trim(regexp_replace(text, r'[{WHITESPACE}]+', ' '))"
    return remove_repeated_words(read_documents(spark, folder), 13).selectExpr(
        "doc_id",
        "n_words",
        "n_removed",
        f"sha2({normalized_text_expr}, 256) AS kept_sha256",
    )


def infilling_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's fill-in-the-middle split, with digests of the transformed and restored text."""
    return apply_fim(read_documents(spark, folder)).select(
        "doc_id",
        F.col("n_units").alias("n"),
        *("form", "prefix_chars", "middle_chars"),
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restore_text(F.col("output"), F.col("form")), 256).alias(
            "restored_sha256"
        ),
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Quantize each embedding and whiten it using the top 16 components of the n distinct quantized vectors.

    Returns one row per embedding and component. ``deviation`` is the squared distance from the mean of the distinct
    vectors, times n squared, or null if that overflows a long.
    """
    quantize_expr = f"transform(embedding, entry -> try_add(floor({GRID_STEPS} * double(entry)), {GRID_OFFSET})) AS embedding"
    quantized_df = filter_valid_vectors(read_embeddings(spark, folder)).selectExpr(
        "vec_id", quantize_expr
    )
    distinct_df = materialize(quantized_df.select("embedding").distinct())
    model = fit_whitening(distinct_df, max_components=WHITENED_COMPONENTS)
    explained_literals = ", ".join(map(literal, model.explained.tolist()))
    return (
        whiten(quantized_df, model)
        .withColumn("deviation", exact_deviation(F.col("embedding"), model))
        .selectExpr(
            "vec_id", "deviation", "posexplode_outer(whitened) AS (place, whitened)"
        )
        .filter("place IS NOT NULL")
        .selectExpr(
            *(
                "vec_id",
                "place + 1 AS component",
                f"{literal(model.count)} AS n",
                "deviation",
                "whitened",
            ),
            f"get(CAST(array({explained_literals}) AS ARRAY<DOUBLE>), place) AS explained",
            f"{literal(identity_error(distinct_df, model))} AS identity_error",
        )
    )


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines that occur in ten or more documents, and summarize the result per document."""
    deduplicated_df = remove_repeated_lines(
        select_id_and_text(read_documents(spark, folder))
    )
    return deduplicated_df.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(text, 256) AS kept_sha256"
    )
