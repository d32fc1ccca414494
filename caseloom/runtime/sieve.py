"""A Bloom filter stored as a small table, used to drop rows at the scan when the key set is too large to broadcast."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseloom.runtime.broadcast import broadcast_limit
from caseloom.runtime.scratch import materialize

# Each key sets two bits in one word. The false positive rate is about 2% at 4 keys per word and about 40% at 32.
_MAX_KEYS_PER_WORD = 32


@dataclass(frozen=True)
class Sieve:
    """A Bloom filter: materialized 64-bit ``words``, capped at the broadcast limit, and a SQL membership predicate."""

    words: DataFrame
    condition: str

    @classmethod
    def of(cls, keys_df: DataFrame, key_count: int) -> "Sieve | None":
        """Build a Bloom filter, or return None if there are no keys or too many for it to be selective."""
        num_words = broadcast_limit(keys_df.sparkSession)
        if not 0 < key_count <= num_words * _MAX_KEYS_PER_WORD:
            return None
        # Cast to the key types, because equal numbers of different types hash differently.
        hash_sql = f"xxhash64({', '.join(f'try_cast({name} AS {dtype})' for name, dtype in keys_df.dtypes)})"
        word_index = f"pmod(shiftright({hash_sql}, 12), {num_words})"
        bitmask = f"(shiftleft(1L, int({hash_sql} & 63)) | shiftleft(1L, int(shiftright({hash_sql}, 6) & 63)))"
        words_df = keys_df.groupBy(F.expr(f"{word_index} AS _word")).agg(
            F.expr(f"bit_or({bitmask}) AS _bits")
        )
        return cls(
            materialize(words_df), f"_word = {word_index} AND {bitmask} & ~_bits = 0"
        )

    def sift(self, df: DataFrame) -> DataFrame:
        """Return all rows of ``df`` that match a key, plus some false positives."""
        return df.join(F.broadcast(self.words), F.expr(self.condition), "left_semi")
