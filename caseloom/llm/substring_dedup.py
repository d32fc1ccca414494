"""Deduplicate word sequences across documents using fixed-block anchors."""

from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from caseloom.llm.arrays import factorize_pairs, concat_ranges
from caseloom.llm.repeats import Anchors, ShardingConfig, remove_duplicate_spans
from caseloom.llm.words import Words, hash_ngrams


def remove_repeated_words(
    docs: DataFrame, min_words: int = 13, sharding: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Remove each word covered by an n-gram of ``min_words`` words that also occurs in a document with a smaller id.

    Returns ``doc_id``, ``n_words``, ``n_removed``, the maximal duplicate ``spans`` (word offsets) and the deduplicated
    ``text`` for each row. Words are split on ASCII whitespace and compared verbatim against the original input.

    Null texts are treated as empty, and long texts are scanned in full. Rows that share an id are all returned and are
    not deduplicated against each other. Rows with a null id are returned but excluded from matching. Other columns are
    ignored. Empty input returns an empty result.
    """
    if not 2 <= min_words < 1 << 16:
        raise ValueError("a repeat has from 2 to 65,535 words")
    return remove_duplicate_spans(
        docs, _FixedBlockStrategy(min_words), sharding
    ).selectExpr(
        "doc_id", "n_units AS n_words", "n_removed", "spans", "string(kept) AS text"
    )


@dataclass(frozen=True)
class _FixedBlockStrategy:
    """Index each text as non-overlapping blocks short enough that every window contains a full block.

    Every n-gram of block length probes the index, so a duplicate window always contains a probe that matches an
    indexed block of the earlier document.
    """

    window: int

    @property
    def block(self) -> int:
        return (self.window + 1) // 2

    def split(self, texts: pa.LargeStringArray) -> Words:
        return Words.split(texts)

    def anchors(self, units: Words) -> Anchors:
        lengths = np.diff(units.text_bounds)
        max_extension = self.window - self.block
        probe_counts = np.where(lengths >= self.window, lengths - self.block + 1, 0)
        starts = concat_ranges(units.text_bounds[:-1], probe_counts)
        word_offsets = concat_ranges(np.zeros_like(probe_counts), probe_counts).astype(
            np.int32
        )
        left_extension = np.minimum(word_offsets, max_extension)
        right_extension = np.minimum(
            np.repeat(probe_counts.astype(np.int32) - 1, probe_counts) - word_offsets,
            max_extension,
        )
        hashes = hash_ngrams(units.hashes(), self.block)[starts]
        return Anchors(
            hashes,
            starts - left_extension,
            left_extension + right_extension - max_extension + 1,
            left_extension,
            word_offsets % self.block == 0,
        )

    def classify(
        self,
        contexts: pa.LargeBinaryArray,
        window_counts: np.ndarray,
        anchor_offsets: np.ndarray,
    ) -> np.ndarray:
        """Assign each window an equivalence class by extending all anchor matches together, one word at a time.

        Matches stay in the same class while their words are equal. Two matches share a window if they agree far enough
        to the left and right, so no pairwise comparison is needed. Windows of adjacent matches overlap and merge into
        maximal duplicate spans.
        """
        words = Words.split(contexts)
        max_extension = self.window - self.block
        codes = words.coded().indices.to_numpy()
        match_positions = words.text_bounds[:-1] + anchor_offsets

        def extend(classes: np.ndarray, offset: int) -> np.ndarray:
            # Reading past a context's boundary only affects windows outside that context, which are never used.
            return factorize_pairs(
                classes, codes.take(match_positions + offset, mode="clip")
            )

        anchor_classes = reduce(extend, range(1, self.block), codes[match_positions])
        left_classes = accumulate(
            range(-1, -max_extension - 1, -1), extend, initial=anchor_classes
        )
        right_classes = list(
            accumulate(range(self.block, self.window), extend, initial=anchor_classes)
        )
        classes_by_offset = np.array(
            [
                factorize_pairs(left, right)
                for left, right in zip(left_classes, reversed(right_classes))
            ]
        )
        match_indices = np.repeat(np.arange(len(match_positions)), window_counts)
        offsets = -concat_ranges(-anchor_offsets, window_counts)
        return classes_by_offset[offsets, match_indices] * (max_extension + 1) + offsets
