"""A bitmap for exact id membership tests, stored as a compact table with 256 consecutive ids per row."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseloom.runtime.broadcast import can_broadcast
from caseloom.runtime.scratch import materialize

_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
# Each 256-bit word is stored as four 64-bit columns.
_QUARTERS = range(4)


@dataclass(frozen=True)
class Bitmap:
    """Materialized 256-bit ``words`` within the broadcast limit, and a SQL join condition that tests id membership."""

    words: DataFrame
    condition: str

    @classmethod
    def of(cls, ids: DataFrame) -> "Bitmap | None":
        """Build a bitmap from a single column. Return None if its type is not integral or it is too sparse to broadcast."""
        spark, ((id_col, dtype),) = ids.sparkSession, ids.dtypes
        if dtype not in _INTEGER_TYPES or not can_broadcast(spark, 1):
            return None
        word_index = f"shiftright(bigint({id_col}), 8)"
        quarter_index = f"(shiftright(bigint({id_col}), 6) & 3)"
        mask = f"shiftleft(1L, int({id_col} & 63))"
        agg_exprs = (
            F.expr(f"bit_or(IF({quarter_index} = {n}, {mask}, 0L)) AS _bits_{n}")
            for n in _QUARTERS
        )
        words = materialize(
            ids.groupBy(F.expr(f"{word_index} AS _word")).agg(*agg_exprs)
        )
        bits = f"CASE {quarter_index} {' '.join(f'WHEN {n} THEN _bits_{n}' for n in _QUARTERS)} END"
        return (
            cls(words, f"_word = {word_index} AND {bits} & {mask} <> 0")
            if can_broadcast(spark, words.count())
            else None
        )

    def keep(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose id is in the bitmap."""
        return df.join(F.broadcast(self.words), F.expr(self.condition), "left_semi")

    def drop(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose id is not in the bitmap."""
        return df.join(F.broadcast(self.words), F.expr(self.condition), "left_anti")
