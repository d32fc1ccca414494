"""Deduplicate byte substrings across documents using suffix sorting with bucket-pointer refinement."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from caseloom.llm.arrays import (
    HASH_MULTIPLIER,
    get_byte_buffers,
    changes,
    pack_byte_8grams,
    excerpts,
    mix64,
    concat_ranges,
    get_row_indices,
)
from caseloom.llm.repeats import Anchors, ShardingConfig, remove_duplicate_spans

_Q_GRAM_SIZE = 8
_WINDOW_BATCH_SIZE = 1 << 15


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 50, sharding: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Remove every byte covered by a ``min_bytes``-long substring that also occurs in a document with a smaller id.

    Returns one row per input row with ``doc_id``, ``n_bytes``, ``n_removed``, the maximal removed ``spans`` and the
    remaining bytes in ``kept``. ``kept`` is binary because a span boundary may fall inside a multi-byte character.
    Substrings are matched against the original input and never cross document boundaries.

    Null text is treated as empty, and long texts are not truncated. Rows that share an id are all returned and are not
    deduplicated against each other. Rows with a null id are excluded from matching and keep all their bytes. Other
    columns are ignored, and empty input produces an empty result.
    """
    if min_bytes < _Q_GRAM_SIZE:
        raise ValueError(f"a repeat has at least {_Q_GRAM_SIZE} bytes")
    return remove_duplicate_spans(
        docs, _SuffixBucketStrategy(min_bytes), sharding
    ).withColumnRenamed("n_units", "n_bytes")


def compute_bucket_pointers(
    data: np.ndarray, text_offsets: np.ndarray, depth: int
) -> np.ndarray:
    """Sort the suffixes of a batch of texts by their first ``depth`` bytes (Schürmann and Stoye, 2005).

    Returns a pointer to each suffix's bucket in the suffix array. A pointer is valid only if the suffix has at least
    ``depth`` bytes within its own text. Suffixes are first bucketed by q-gram, then each bucket is refined by sorting
    on the pointers a fixed offset ahead. The previous pass already refined those, so the sorted depth doubles.
    """
    suffix_lengths = np.repeat(text_offsets[1:], np.diff(text_offsets)) - np.arange(
        len(data)
    )
    pointers = np.zeros(len(data), np.int64)

    def refine_buckets(
        suffixes: np.ndarray, keys: np.ndarray, sorted_depth: int
    ) -> None:
        order = np.argsort(keys)
        suffixes = suffixes[order]
        is_bucket_start = changes(keys[order])
        # Advance each pointer by the offset of its new bucket within the parent bucket.
        pointers[suffixes] += _last_true_indices(is_bucket_start) - _last_true_indices(
            changes(pointers[suffixes])
        )
        offset = min(sorted_depth, depth - sorted_depth)
        unresolved = suffixes[~(is_bucket_start & np.roll(is_bucket_start, -1))]
        unresolved = unresolved[suffix_lengths[unresolved] >= sorted_depth + offset]
        if offset and len(unresolved):
            refine_buckets(
                unresolved,
                pointers[unresolved] << 32 | pointers[unresolved + offset],
                sorted_depth + offset,
            )

    qgram_starts = np.flatnonzero(suffix_lengths >= _Q_GRAM_SIZE)
    refine_buckets(
        qgram_starts, pack_byte_8grams(data, ">")[qgram_starts], _Q_GRAM_SIZE
    )
    return pointers


def _last_true_indices(mask: np.ndarray) -> np.ndarray:
    return np.maximum.accumulate(np.arange(len(mask)) * mask)


class _ByteUnits(NamedTuple):
    data: np.ndarray
    text_bounds: np.ndarray

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> pa.LargeBinaryArray:
        return excerpts(self.data, starts, ends)

    def source_spans(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return starts, ends


@dataclass(frozen=True)
class _SuffixBucketStrategy:
    """Partitions the corpus suffix array by minimizer, the smallest n-gram hash in a window.

    Suffixes that start with the same window have the same minimizer, so partitions can be sorted independently. About
    ten adjacent suffixes share a minimizer and are shuffled together as a single substring.
    """

    window: int

    def split(self, texts: pa.LargeStringArray) -> _ByteUnits:
        return _ByteUnits(*get_byte_buffers(texts))

    def anchors(self, units: _ByteUnits) -> Anchors:
        data, text_offsets = units
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = is_boundary[
            np.maximum(text_offsets - self.window + 1, 0)
        ] = True
        starts = [np.zeros(0, np.int64)]
        minimizers = [np.zeros(0, np.uint64)]
        for batch_start in range(0, len(data) - self.window + 1, _WINDOW_BATCH_SIZE):
            min_hashes = self._minimizers(
                data[batch_start : batch_start + _WINDOW_BATCH_SIZE + self.window - 1]
            )
            run_starts = np.flatnonzero(
                changes(min_hashes)
                | is_boundary[batch_start : batch_start + len(min_hashes)]
            )
            starts.append(batch_start + run_starts)
            minimizers.append(mix64(min_hashes[run_starts]))
        anchor_starts = np.concatenate(starts)
        window_counts = np.diff(anchor_starts, append=len(data) - self.window + 1)
        zero_leads = np.zeros(len(anchor_starts), np.int16)
        all_indexed = np.ones(len(anchor_starts), bool)
        anchors = Anchors(
            np.concatenate(minimizers),
            anchor_starts,
            window_counts,
            zero_leads,
            all_indexed,
        )
        return anchors.at(
            anchor_starts + self.window
            <= text_offsets[get_row_indices(text_offsets, anchor_starts) + 1]
        )

    def classify(
        self, contexts: pa.LargeBinaryArray, window_counts: np.ndarray, lead: np.ndarray
    ) -> np.ndarray:
        # Many shards emit the same context, so deduplicate before sorting.
        encoded = contexts.dictionary_encode()
        data, offsets = get_byte_buffers(encoded.dictionary)
        return compute_bucket_pointers(data, offsets, self.window)[
            concat_ranges(offsets[encoded.indices.to_numpy()], window_counts)
        ]

    def _minimizers(self, data: np.ndarray) -> np.ndarray:
        ngram_size = 8 * max(1, self.window // 12)
        packed_8grams = pack_byte_8grams(data)
        num_ngrams = len(data) - ngram_size + 1
        hashes = np.zeros(num_ngrams, np.uint64)
        for offset in range(0, ngram_size, 8):
            hashes += packed_8grams[offset : offset + num_ngrams]
            hashes ^= hashes >> 29
            hashes *= HASH_MULTIPLIER
        num_covered = 1
        ngrams_per_window = self.window - ngram_size + 1
        while num_covered < ngrams_per_window:
            step = min(num_covered, ngrams_per_window - num_covered)
            hashes = np.minimum(hashes[:-step], hashes[step:])
            num_covered = num_covered + step
        return hashes
