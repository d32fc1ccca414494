"""Filter a large table by a set of keys, at a cost that scales with the key count rather than the table size."""

from dataclasses import dataclass, replace
from datetime import date, datetime
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseloom.functions.literals import literal
from caseloom.runtime.bitmap import Bitmap
from caseloom.runtime.broadcast import (
    can_broadcast,
    can_broadcast_repeatedly,
    hint_shuffle_join,
)
from caseloom.runtime.scratch import materialize
from caseloom.runtime.sieve import Sieve
from caseloom.runtime.skew import HotKeys
from caseloom.runtime.spans import LAST_POSITION, Spans


@dataclass(frozen=True)
class KeySet:
    """Distinct, non-null keys: their materialized ``rows``, count, and a SQL range predicate on the first column."""

    rows: DataFrame
    size: int
    in_range: str

    @classmethod
    def of(cls, df: DataFrame) -> "KeySet":
        return cls.of_stored(materialize(df.distinct()))

    @classmethod
    def of_stored(cls, df: DataFrame) -> "KeySet":
        """Build a key set from a DataFrame that is already deduplicated and materialized."""
        first_col = df.columns[0]
        key_count, min_key, max_key = df.selectExpr(
            "count(*)", f"min({first_col})", f"max({first_col})"
        ).first()
        return cls(
            df,
            key_count,
            f"{first_col} BETWEEN {literal(min_key)} AND {literal(max_key)}",
        )

    @property
    def columns(self) -> list[str]:
        return self.rows.columns

    @property
    def few(self) -> bool:
        return can_broadcast(self.rows.sparkSession, self.size)

    @cached_property
    def leading(self) -> "KeySet":
        """This lookup restricted to its first key column."""
        return (
            replace(self, rows=self.rows.select(self.columns[0]))
            if len(self.columns) > 1
            else self
        )

    @cached_property
    def spans(self) -> Spans:
        return Spans.covering(self.rows, self.columns[0], self.size)

    @cached_property
    def bitmap(self) -> Bitmap | None:
        return Bitmap.of(self.rows) if len(self.columns) == 1 else None

    @cached_property
    def sieve(self) -> Sieve | None:
        return Sieve.of(self.rows, self.size)

    def narrow(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` that match one of the keys.

        The range predicate lets Parquet skip files and pages. Small key sets are broadcast directly and large id sets
        as a bitmap, so non-matching rows are dropped at the scan. Otherwise, rows are prefiltered with the Bloom filter
        and the first column's bitmap, then matched in a shuffle join that salts hot keys.
        """
        candidates_df = df.filter(self.in_range)
        columns = self.columns
        if not can_broadcast_repeatedly(df.sparkSession, self.size) and self.bitmap:
            return self.bitmap.keep(candidates_df)
        if self.few:
            return candidates_df.join(
                F.broadcast(self.rows), columns, "left_semi"
            ).select(df.columns)
        # Sample before joining the filters, or they would be collected and broadcast for the sampling pass too.
        hot_keys = HotKeys.find(candidates_df, columns)
        if self.leading.bitmap:
            candidates_df = self.leading.bitmap.keep(candidates_df)
        if self.sieve:
            candidates_df = self.sieve.sift(candidates_df)
        # Include the partition id in the salt, since nothing else distinguishes exact duplicates.
        spread_by = ", ".join([*df.columns, "spark_partition_id()"])
        return hot_keys.join(
            candidates_df, hint_shuffle_join(self.rows), "left_semi", spread_by
        ).select(df.columns)


@dataclass(frozen=True)
class After:
    """A lookup for rows whose timestamp ``column`` is strictly after ``moment``."""

    column: str
    moment: datetime

    @property
    def columns(self) -> list[str]:
        return [self.column]

    @property
    def leading(self) -> "After":
        return self

    @property
    def spans(self) -> Spans:
        return Spans([((self.moment.date() - date(1970, 1, 1)).days, LAST_POSITION)])

    def narrow(self, df: DataFrame) -> DataFrame:
        return df.filter(f"{self.column} > {literal(self.moment)}")


Lookup = KeySet | After
