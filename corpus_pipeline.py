"""Transform raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the previous stage's full output. ``sf_dir`` contains the
``documents`` and ``benchmark`` tables. Every stage except the last preserves the columns of ``docs``.

Usage: spark-submit corpus_pipeline.py TABLES_FOLDER OUTPUT_FOLDER
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseloom.llm.corpus import read_benchmark, read_documents, get_unused_column_name
from caseloom.llm.decontamination import find_contamination
from caseloom.llm.language import identify_language, train_language_model
from caseloom.llm.near_duplicates import drop_near_duplicates
from caseloom.llm.pieces import TokenFormat
from caseloom.llm.queries import WORD_END_ID, WORD_TOKENIZER
from caseloom.llm.secret_scan import redact_secrets
from caseloom.llm.slack_packing import pack_documents
from caseloom.llm.tokenizing import resolve_tokenizer_path
from caseloom.runtime.scratch import new_scratch_path
from caseloom.runtime.session import build_session
from caseloom.sources.parquet import write_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identification model on the labelled documents and drop the documents it rejects.

    Texts that are null, empty or contain no letters are also dropped. A null ``lang`` only excludes a row from
    training; if no document is labelled, all are kept. Long texts are scored in full, and texts that tie between
    languages are kept. Duplicate rows are kept or dropped together. Other columns pass through regardless of name, and
    empty input yields empty output.
    """
    nested_df = docs.select("text", F.struct("*").alias("document"))
    return (
        identify_language(nested_df, train_language_model(docs))
        .filter("NOT rejected")
        .select("document.*")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (five-word shingles, at least 80% similarity), keeping the smallest ID in each group.

    Rows with a null ID, null text or no words are never treated as duplicates. Long texts are compared in full.
    Rows that tie on ID, identical or not, are kept or dropped together. Other columns pass through regardless of name,
    and empty input yields empty output.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, however short, with at most 20% of its words edited.

    Null and empty texts are kept, and long texts are searched in full. IDs are ignored, so duplicate rows are kept or
    dropped together. Other columns pass through regardless of name, and empty input yields empty output.
    """
    leaks_col = get_unused_column_name(docs, "leaks")
    return (
        find_contamination(docs, read_benchmark(spark, sf_dir), column=leaks_col)
        .filter(F.size(leaks_col) == 0)
        .drop(leaks_col)
    )


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a redaction marker and adjust ``n_chars``, if present, by the change in length.

    All rows are kept, including duplicates, and nulls are preserved in every column. Long texts are scanned in full,
    and secrets that share a start offset or overlap get a single marker. Other columns pass through regardless of name,
    and empty input yields empty output.
    """
    if "n_chars" not in docs.columns:
        return redact_secrets(docs)
    text_length = F.coalesce(F.length("text"), F.lit(0))
    redacted_df = redact_secrets(
        docs.withColumn("n_chars", F.col("n_chars") - text_length)
    )
    return redacted_df.withColumn("n_chars", F.col("n_chars") + text_length)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token IDs and its position in a 4,096-token sequence.

    A null or empty text yields a chunk with only the end token. Texts longer than a sequence are split without
    truncation. Chunks of equal length are placed in ID order. Duplicate rows and rows with a null ID are each packed.
    Other columns are ignored, and empty input yields empty output.
    """
    return pack_documents(
        docs, TokenFormat(resolve_tokenizer_path(WORD_TOKENIZER), WORD_END_ID)
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and return the final stage's result.

    Each stage's result is written under ``output_dir`` (default: a new directory in shared storage) and read back as
    the next stage's input.
    """
    docs = read_documents(spark, sf_dir)
    output_dir = output_dir or new_scratch_path(spark)
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    run(build_session(), *sys.argv[1:])
