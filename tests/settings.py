"""Context managers that temporarily override Spark session settings."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

from caseloom.runtime.broadcast import BROADCAST_SETTING
from caseloom.runtime.skew import HOT_KEY_SETTING
from caseloom.sources.ranges import RANGED_ROWS_SETTING


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    previous = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def force_large_table_strategies(spark: SparkSession) -> AbstractContextManager[None]:
    """Force large-table code paths on small tables: hot key splitting, no broadcasts and range-partitioned files."""
    no_broadcasts = {
        BROADCAST_SETTING: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    return session_settings(
        spark, {HOT_KEY_SETTING: "12", RANGED_ROWS_SETTING: "300", **no_broadcasts}
    )
