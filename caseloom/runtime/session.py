"""Build a Spark session tuned for these jobs. Any other session works too."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The values table is much larger than the tables it joins; if the other side is small, a hash join avoids the sort.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Write the accepted and quarantined partitions without first sorting by the partition column.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # One refresh generates more classes than the default codegen cache holds, and streams refresh every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Streams truncate lineage in every micro-batch; this lets Spark delete unreferenced checkpoint files.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. The master and resource sizing come from ``settings`` or ``spark-submit``."""
    return (
        SparkSession.builder.appName("caseloom")
        .config(map={**_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
