"""Locality-sensitive hashing (LSH) and exact computation of word-level edit distance."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from caseloom.llm.arrays import HASH_MULTIPLIER, sizes_to_offsets, concat_ranges

# Symbols are odd 32-bit word hashes. END terminates a walk; OUTSIDE pads the positions before a text.
END, OUTSIDE = 0, 0x9E3779B9
_SAMPLES, _SAMPLINGS_PER_WALK = 3, 8
_WALK_BATCH_SIZE = 1 << 14


@dataclass(frozen=True)
class WalkHashes:
    """Independent CGK embeddings (Chakraborty, Goldenberg and Koucký), each sampled to produce several LSH keys.

    At each step, a walk emits its current symbol and advances based on a random bit for that step and symbol. Two
    walks misaligned by an edit drift randomly until they realign, then stay in sync. This maps a small edit distance
    to a small Hamming distance, for which coordinate sampling is locality-sensitive.
    """

    coins: np.ndarray
    sampled_steps: np.ndarray
    salts: np.ndarray

    @classmethod
    def draw(
        cls, window: int, num_walks: int, rng: np.random.Generator
    ) -> "WalkHashes":
        """Generate walks for ``window`` symbols, which take about twice as many steps. Any step may be sampled."""
        coins = rng.integers(1 << 32, size=(num_walks, 2 * window), dtype=np.uint32) | 1
        sampled_steps = np.sort(
            rng.integers(2 * window, size=(num_walks, _SAMPLINGS_PER_WALK, _SAMPLES))
        )
        # A walk cannot leave its window in the first half of its steps, so every item gets at least this key.
        sampled_steps[0, 0] //= 2
        return cls(
            coins,
            sampled_steps,
            rng.integers(
                1 << 64, size=(num_walks, _SAMPLINGS_PER_WALK), dtype=np.uint64
            ),
        )

    def __getitem__(self, index: slice) -> "WalkHashes":
        return WalkHashes(
            self.coins[index], self.sampled_steps[index], self.salts[index]
        )

    def item_keys(
        self, words: np.ndarray, bounds: np.ndarray, window: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the item index and LSH key of each sample, using enough windows to cover every item.

        Drops samples that run past the end of an item or have fewer distinct words than others from the same window.
        """
        lengths = np.diff(bounds)
        window_counts = -(-lengths // window)
        window_items = np.repeat(np.arange(len(lengths)), window_counts)
        offsets = np.minimum(
            concat_ranges(np.zeros_like(window_counts), window_counts) * window,
            lengths[window_items] - window,
        )
        symbols, starts = _build_padded_symbols(words, bounds, lead=0)
        item_indices, keys = [], []
        for chunk, samples in self._sample(symbols, starts[window_items] + offsets):
            distinct_counts = (1 + (samples[1:] != samples[:-1]).sum(0)) * (
                samples[-1] != END
            )
            keep_mask = distinct_counts == np.maximum(distinct_counts.max(0), 1)
            item_indices.append(window_items[chunk][keep_mask.nonzero()[1]])
            keys.append(self._keys(samples)[keep_mask])
        return np.concatenate(item_indices), np.concatenate(keys)

    def window_keys(
        self, words: np.ndarray, bounds: np.ndarray, lead: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (text indices, keys), with one index and one column of keys per window.

        Windows start at every word and up to ``lead`` positions before a text, in case an item's first words were deleted.
        """
        symbols, starts = _build_padded_symbols(words, bounds, lead)
        sizes = np.diff(bounds) + lead
        text_indices = np.repeat(np.arange(len(sizes)), sizes)
        return (
            (text_indices[chunk], self._keys(samples))
            for chunk, samples in self._sample(symbols, concat_ranges(starts, sizes))
        )

    def _sample(
        self, symbols: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray]]:
        num_walks, num_steps = self.coins.shape
        batch_size = max(1, _WALK_BATCH_SIZE // num_walks)
        for chunk in (
            slice(start, start + batch_size)
            for start in range(0, len(starts), batch_size)
        ):
            positions = np.tile(starts[chunk], (num_walks, 1))
            embedding = np.empty((num_steps, *positions.shape), np.uint32)
            for step_symbols, coins in zip(embedding, self.coins.T):
                symbols.take(positions, out=step_symbols, mode="clip")
                positions += step_symbols * coins[:, None] >> 31
            sampled = embedding[
                np.moveaxis(self.sampled_steps, 2, 0), np.arange(num_walks)[:, None]
            ]
            yield chunk, sampled.reshape(_SAMPLES, self.salts.size, -1)

    def _keys(self, samples: np.ndarray) -> np.ndarray:
        keys = self.salts.reshape(-1, 1)
        for symbols in samples:
            keys = (keys + symbols) * HASH_MULTIPLIER
        return keys


def _build_padded_symbols(
    words: np.ndarray, bounds: np.ndarray, lead: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pad each text with ``lead`` leading OUTSIDE symbols and a trailing END. Return the symbols and padded start offsets."""
    lengths = np.diff(bounds)
    padded_bounds = sizes_to_offsets(lead + lengths + 1)
    symbols = np.full(padded_bounds[-1], OUTSIDE, np.uint32)
    symbols[concat_ranges(padded_bounds[:-1] + lead, lengths)] = (
        words.astype(np.uint32) | 1
    )
    symbols[padded_bounds[1:] - 1] = END
    return symbols, padded_bounds[:-1]


def closest_passage(item: list[int], text: list[int]) -> tuple[int, int]:
    """Return the edit distance and end position of the passage in ``text`` closest to ``item`` (the first, if tied).

    Uses Myers' bit-parallel algorithm: ``vertical_pos`` and ``vertical_neg`` mark the cells in the current column of
    the edit distance table that are one more or one less than the cell above.
    """
    symbol_masks: dict[int, int] = {}
    for position, symbol in enumerate(item):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << position
    column_mask = (1 << len(item)) - 1
    last_bit = len(item) - 1
    vertical_pos = column_mask
    vertical_neg = 0
    distance = len(item)
    best = (distance, 0)
    for end, symbol in enumerate(text, 1):
        match_or_neg = symbol_masks.get(symbol, 0) | vertical_neg
        diagonal_zero = (
            ((match_or_neg & vertical_pos) + vertical_pos) ^ vertical_pos
        ) | match_or_neg
        horizontal_pos = vertical_neg | ~(diagonal_zero | vertical_pos)
        horizontal_neg = vertical_pos & diagonal_zero
        distance += (horizontal_pos >> last_bit & 1) - (horizontal_neg >> last_bit & 1)
        vertical_pos = (
            horizontal_neg << 1 | ~(diagonal_zero | horizontal_pos << 1)
        ) & column_mask
        vertical_neg = horizontal_pos << 1 & diagonal_zero & column_mask
        if distance < best[0]:
            best = (distance, end)
    return best
