"""Handle data skew by detecting hot keys and salting them across tasks."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from caseloom.functions.literals import is_in

HOT_KEY_SETTING = "spark.caseloom.hotKeyRows"
_DEFAULT_HOT_KEY_ROWS = 200_000
# Expected sample count for a key at the threshold, which gives an estimation error of about 10%.
_SAMPLES_PER_HOT_KEY = 100
# A key outside the top 1,000 holds under 0.1% of the rows and is not treated as hot.
_MAX_HOT_KEYS = 1_000
_MAX_SPLITS = 10_000

SORT_ROWS_SETTING = "spark.caseloom.sortRows"
_DEFAULT_SORT_ROWS = 1_000_000


@dataclass(frozen=True)
class HotKeys:
    """The hashes of the hot keys in ``columns``, and the number of salt buckets to split them into.

    Which keys count as hot affects only how work is distributed, never the result. ``estimated_rows`` is the total row
    count estimated from the sample, or 0 if there are too few rows for any key to be hot.
    """

    columns: tuple[str, ...]
    hashes: tuple[int, ...] = ()
    pieces: int = 1
    estimated_rows: int = 0

    @classmethod
    def find(
        cls, df: DataFrame, columns: Sequence[str], row_count: float = math.inf
    ) -> "HotKeys":
        """Detect hot keys from a sample, collecting at most 1,000 key hashes to the driver.

        Sampling is skipped if ``row_count`` is known and below the hot key threshold.
        """
        threshold = int(
            df.sparkSession.conf.get(HOT_KEY_SETTING, str(_DEFAULT_HOT_KEY_ROWS))
        )
        if row_count < threshold:
            return cls(tuple(columns))
        min_samples = min(_SAMPLES_PER_HOT_KEY, threshold)
        key_counts = dict(
            df.select(*columns)
            .sample(min_samples / threshold, seed=0)
            .selectExpr(f"{_hash_sql(columns)} AS key")
            .rollup("key")
            .count()
            .filter(f"count >= {min_samples}")
            .orderBy("count", ascending=False)
            .take(1 + _MAX_HOT_KEYS)
        )
        estimated_rows = key_counts.pop(None, 0) * threshold // min_samples
        num_buckets = math.ceil(sum(key_counts.values()) / min_samples)
        return cls(
            tuple(columns),
            tuple(key_counts),
            min(max(num_buckets, 1), _MAX_SPLITS),
            estimated_rows,
        )

    def __bool__(self) -> bool:
        return bool(self.hashes)

    @property
    def condition(self) -> str:
        """A SQL predicate that is true for rows with a hot key and false for all others."""
        return is_in(_hash_sql(self.columns), self.hashes)

    def salt(self, spread_by: str) -> str:
        """Return a SQL expression for a row's salt, which is 0 unless its key is hot."""
        return f"IF({self.condition}, pmod(hash({spread_by}), {self.pieces}), 0)"

    @property
    def all_salts(self) -> str:
        """A SQL generator expression that yields every salt value for a row's key."""
        return f"explode(sequence(0, IF({self.condition}, {self.pieces - 1}, 0)))"

    def join(
        self, df: DataFrame, lookup_df: DataFrame, how: str, spread_by: str
    ) -> DataFrame:
        """Join ``df`` to ``lookup_df``, which has one row per key, salting hot keys by the ``spread_by`` column.

        ``how`` must be an inner or left-sided join type, because only ``lookup_df`` is replicated.
        """
        if not self:
            return df.join(lookup_df, list(self.columns), how)
        salted_df = df.selectExpr("*", f"{self.salt(spread_by)} AS _salt")
        replicated_df = lookup_df.selectExpr("*", f"{self.all_salts} AS _salt")
        return salted_df.join(replicated_df, [*self.columns, "_salt"], how).drop(
            "_salt"
        )

    def without_copies(self, df: DataFrame) -> DataFrame:
        """Deduplicate rows with hot keys using map-side aggregation, leaving other rows unchanged."""
        return (
            df.filter(f"NOT {self.condition}").union(
                df.filter(self.condition).distinct()
            )
            if self
            else df
        )


def deduplicate_hot_keys(df: DataFrame, column: str) -> DataFrame:
    """Deduplicate rows with hot keys on the map side, so that duplicates do not skew a shuffle by ``column``."""
    return HotKeys.find(df, [column]).without_copies(df)


def repartition_for_sort(df: DataFrame, column: str, row_count: int) -> DataFrame:
    """Repartition roughly ``row_count`` rows by ``column`` so that each partition can be sorted in memory.

    The session's shuffle partition count does not scale with the data, and adaptive execution only lowers it.
    """
    spark = df.sparkSession
    num_tasks = math.ceil(
        row_count / int(spark.conf.get(SORT_ROWS_SETTING, str(_DEFAULT_SORT_ROWS)))
    )
    return (
        df.repartition(max(num_tasks, spark.sparkContext.defaultParallelism), column)
        if num_tasks > 1
        else df
    )


def _hash_sql(columns: Sequence[str]) -> str:
    return f"xxhash64({', '.join(columns)})"
