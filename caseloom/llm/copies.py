"""Exact deduplication. Runs before any search for repeated content, so that a heavily duplicated text counts once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseloom.llm.joins import MaterializedFrame, skew_aware_join, store


def find_exact_duplicates(df: DataFrame) -> MaterializedFrame:
    """Return rows that share a ``fingerprint`` with a smaller ``doc_id``, with the minimum ID as ``original``.

    ``df`` should already be materialized.
    """
    canonical_ids = store(
        df.groupBy("fingerprint")
        .agg(F.min("doc_id").alias("original"), F.max("doc_id").alias("latest"))
        .filter("original < latest")
        .drop("latest")
    )
    return store(
        skew_aware_join(df, canonical_ids, "fingerprint")
        .filter("original < doc_id")
        .drop("fingerprint")
    )
