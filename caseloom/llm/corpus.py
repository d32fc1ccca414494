"""Corpus readers and helpers for sizing batches and partitions."""

import math

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

# Per-row overhead on top of the text size, so that empty documents still count towards the partition size.
ROW_BYTES = 256
# Above this many logical partitions, each task processes several sequentially.
_MAX_TASKS = 100_000


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the corpus, with columns ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def read_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Read the evaluation items to exclude from training, with columns ``item_id`` and ``text``."""
    return spark.read.parquet(f"{folder}/benchmark.parquet")


def read_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Read the embeddings, one vector per row, with columns ``vec_id`` and ``embedding``."""
    return spark.read.parquet(f"{folder}/embeddings.parquet")


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to 8 MB, unless the session already sets a limit.

    Spark's default of 64 MB suits short rows. Several copies of each batch are held outside the executor's heap.
    """
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, str(8 << 20))


def select_id_and_text(docs_df: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid collisions with temporary columns. Null text becomes ``''``."""
    return docs_df.selectExpr(
        "CAST(doc_id AS BIGINT) AS doc_id", "coalesce(CAST(text AS STRING), '') AS text"
    )


def estimate_num_partitions(docs_df: DataFrame, partition_bytes: int) -> int:
    """Estimate how many partitions ``docs_df`` needs for each to hold about ``partition_bytes``."""
    total_bytes = (
        select_id_and_text(docs_df)
        .agg(F.sum(F.octet_length("text").cast("long") + ROW_BYTES))
        .first()[0]
    )
    return max(1, math.ceil((total_bytes or 0) / partition_bytes))


def group_by_partition_id(
    df: DataFrame, partition_id_col: str, num_partitions: int
) -> GroupedData:
    """Repartition and group by a column of zero-based IDs of equally sized partitions.

    Hash partitioning would assign several groups to some tasks and none to others.
    """
    return df.repartitionById(
        min(num_partitions, _MAX_TASKS), partition_id_col
    ).groupBy(partition_id_col)


def get_unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not already exist in ``df``."""
    existing_columns = {column.lower() for column in df.columns}
    while name in existing_columns:
        name += "_"
    return name
