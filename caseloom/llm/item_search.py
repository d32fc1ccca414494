"""Search parameters and prefilters that let a task look for benchmark items by length without loading the items.

An item's search parameters do not depend on the rest of the benchmark, so adding or removing other items does not
change which texts it matches.
"""

import math
from dataclasses import dataclass
from functools import cache
from itertools import product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseloom.llm.arrays import sizes_to_offsets, concat_ranges, get_row_indices
from caseloom.llm.edit_embedding import WalkHashes

_MAX_WINDOW, _MAX_WALKS, _MIN_STRIDE = 64, 256, 32
_TRIALS_PER_REWRITE = 24
_MAX_PREFILTER_BITS = 24
# (words removed, words added) for each edit operation: substitution, deletion, insertion.
_EDIT_OPERATIONS = [(1, 1), (1, 0), (0, 1)]
# Each strategy maps one uniform random draw per edit to edit positions, as fractions of the item length.
_EDIT_PLACEMENTS = [
    lambda draws: draws,
    lambda draws: draws / 2,
    lambda draws: (np.arange(len(draws)) + draws[:1]) / len(draws),
    lambda draws: np.repeat(draws[:1], len(draws)),
]


def _compute_length_class_bounds() -> np.ndarray:
    bounds = [1]
    while bounds[-1] < 1 << 31:
        bounds.append(max(bounds[-1] + 1, bounds[-1] * 5 // 4))
    return np.array(bounds)


# Items in a length class differ in length by up to 25% and share a window size and hash functions.
_LENGTH_CLASS_BOUNDS = _compute_length_class_bounds()


@dataclass(frozen=True)
class MatchConfig:
    """Fuzzy match settings: a passage matches if its edit distance is at most ``max_edit_percent`` of the item's word count.

    Exact matches are always found. Matches at the edit limit are found with probability ``target_recall``, whether the
    edits are scattered, evenly spaced or contiguous.
    """

    max_edit_percent: int = 20
    target_recall: float = 0.99
    seed: int = 0

    def __post_init__(self):
        if not (0 <= self.max_edit_percent < 100 and 0 < self.target_recall < 1):
            raise ValueError(
                "the edit limit must be below 100 percent, and the recall between 0 and 1"
            )


@dataclass(frozen=True)
class LengthClass:
    """Search parameters for a range of item lengths. ``walks`` hashes windows of ``window`` words.

    A matching passage has at most ``edits`` edits and ``reach`` words. It retains at least ``needed`` of the item's
    n-grams of size ``gram``, since each edit affects at most ``gram`` of them.
    """

    number: int
    window: int
    edits: int
    reach: int
    gram: int
    needed: int
    walks: WalkHashes

    def passages(
        self, hit_positions: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row index, offset and length of each passage with ``needed`` n-gram hits within ``reach`` words.

        Texts are split at a fixed stride and passages overlap by ``reach``, so every match fits entirely in one passage.
        """
        stride = max(self.reach, _MIN_STRIDE)
        last_hits = hit_positions[self.needed - 1 :]
        dense_indices = np.flatnonzero(
            last_hits - hit_positions[: len(last_hits)] < self.reach
        )
        rows = get_row_indices(bounds, hit_positions[dense_indices])
        offsets = (hit_positions[dense_indices] - bounds[rows]) // stride * stride
        fits_previous = (offsets > 0) & (
            last_hits[dense_indices] - bounds[rows] < offsets + self.reach
        )
        packed_keys = rows << 32 | offsets
        rows, offsets = np.divmod(
            np.union1d(packed_keys, packed_keys[fits_previous] - stride), 1 << 32
        )
        return (
            rows,
            offsets,
            np.minimum(stride + self.reach, np.diff(bounds)[rows] - offsets),
        )


@dataclass(frozen=True)
class Sieve:
    """A Bloom filter of at most 32 MB, with a bit per length class. It has false positives but no false negatives."""

    slots: np.ndarray

    @classmethod
    def of(cls, entries: DataFrame, num_entries: int) -> "Sieve":
        """Build the filter from rows of ``hash`` and ``length_class``. Only aggregated slots are collected to the driver."""
        index_bits = min(num_entries.bit_length() + 3, _MAX_PREFILTER_BITS)
        slot_expr = f"explode(array(shiftrightunsigned(hash, {64 - index_bits}), hash & {(1 << index_bits) - 1})) AS slot"
        packed_slots = (
            entries.selectExpr("length_class", slot_expr)
            .groupBy(F.expr("slot DIV 4"))
            .agg(
                F.expr("bit_or(shiftleft(1L, int(slot % 4 * 16 + length_class % 16)))")
            )
        )
        bitset, (indices, values) = (
            np.zeros(1 << index_bits - 2, "<i8"),
            packed_slots.toArrow().columns,
        )
        bitset[indices.to_numpy()] = values.to_numpy()
        return cls(bitset.view("<u2"))

    def pass_through(
        self, hashes: np.ndarray, class_ids: list[int]
    ) -> list[np.ndarray]:
        """Return the indices of the ``hashes`` that pass the filter for each length class."""
        flags = self.slots.take(
            (hashes >> np.uint64(65 - len(self.slots).bit_length())).view(np.int64)
        )
        indices = np.flatnonzero(flags != 0)
        flags = flags[indices] & self.slots.take(
            hashes[indices].view(np.int64) & len(self.slots) - 1
        )
        return [indices[flags & 1 << class_id % 16 != 0] for class_id in class_ids]


def get_length_class_ids(lengths: np.ndarray) -> np.ndarray:
    return get_row_indices(_LENGTH_CLASS_BOUNDS, lengths)


def length_class(class_id: int, matching: MatchConfig) -> LengthClass:
    lengths = np.arange(*_LENGTH_CLASS_BOUNDS[class_id : class_id + 2])
    max_edits = lengths * matching.max_edit_percent // 100
    window = min(int(lengths[0]), _MAX_WINDOW)
    min_shared_ngrams = {
        n: int((lengths - n + 1 - n * max_edits).min()) for n in (1, 2, 3)
    }
    ngram_size = max(n for n, count in min_shared_ngrams.items() if count > 0)
    walks = _calibrate_walks(window, int(min(lengths[-1], 2 * _MAX_WINDOW)), matching)
    return LengthClass(
        class_id,
        window,
        int(max_edits[-1]),
        int(lengths[-1] + max_edits[-1]),
        ngram_size,
        min_shared_ngrams[ngram_size],
        walks,
    )


@cache
def _calibrate_walks(window: int, longest: int, matching: MatchConfig) -> WalkHashes:
    """Return enough walks for the target recall, by simulating each edit pattern on synthetic items at the edit limit.

    The walk count for the worst-case pattern is doubled, since some rewrites are harder than their pattern's average.
    """
    rng, items, edited_items = np.random.default_rng([matching.seed, window]), [], []
    walks = WalkHashes.draw(window, _MAX_WALKS, rng)
    length = max(
        range(window, longest + 1),
        key=lambda num_words: num_words * matching.max_edit_percent // 100 / num_words,
    )
    max_edits = length * matching.max_edit_percent // 100
    for placement, operations, _ in product(
        _EDIT_PLACEMENTS,
        [*zip(_EDIT_OPERATIONS), _EDIT_OPERATIONS],
        range(_TRIALS_PER_REWRITE),
    ):
        items.append(rng.integers(1 << 63, size=length))
        passage = items[-1].tolist()
        for fraction in np.sort(placement(rng.random(max_edits)))[::-1]:
            position, (num_removed, num_added) = (
                min(int(fraction * length), len(passage) - 1),
                operations[rng.integers(len(operations))],
            )
            passage[position : position + num_removed] = rng.integers(
                1 << 63, size=num_added
            )
        edited_items.append(passage)

    items = np.concatenate(items)
    sizes = np.array([len(passage) for passage in edited_items])
    edited_items, starts = np.concatenate(edited_items), sizes_to_offsets(sizes)
    unmatched, attempts = np.arange(len(sizes)), np.zeros(len(sizes))
    for walk in (walks[i : i + 1] for i in range(_MAX_WALKS) if len(unmatched)):
        attempts[unmatched] += 1
        item_words = items.reshape(-1, length)[unmatched].ravel()
        _, item_keys = walk.item_keys(
            item_words, np.arange(len(unmatched) + 1) * length, window
        )
        edited_words = edited_items[concat_ranges(starts[unmatched], sizes[unmatched])]
        window_batches = walk.window_keys(
            edited_words, sizes_to_offsets(sizes[unmatched]), max_edits
        )
        unmatched = np.delete(
            unmatched,
            np.concatenate(
                [rows[np.isin(keys, item_keys).any(0)] for rows, keys in window_batches]
            ),
        )
    miss_prob = 1 - 1 / max(
        attempts.reshape(-1, _TRIALS_PER_REWRITE).mean(1).max(), 1.5
    )
    num_walks = math.ceil(
        2 * math.log(1 - matching.target_recall) / math.log(miss_prob)
    )
    if num_walks > _MAX_WALKS:
        raise ValueError(
            f"a recall of {matching.target_recall} is out of reach at this edit limit"
        )
    return walks[:num_walks]
