"""Split batches of texts into words stored as flat arrays, for use on executors."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from caseloom.llm.arrays import (
    HASH_MULTIPLIER,
    to_binary_array,
    get_byte_buffers,
    excerpts,
    mix64,
    get_row_indices,
)

SPACE = ord(" ")


def make_translation_table(separators: str = "") -> bytes:
    """Build a translation table for ``Words.split`` that treats whitespace and ASCII ``separators`` as delimiters."""
    delimiters = (string.whitespace + separators).encode()
    return bytes.maketrans(delimiters, b" " * len(delimiters))


PRESERVE_CASE = make_translation_table()
ASCII_LOWER_CASE = PRESERVE_CASE.lower()


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, stored in ``data`` with one space after each word.

    ``bounds`` holds the byte offsets of the words, and ``text_bounds`` the word offsets of the texts. ``spaced_ends``
    holds each word's end offset in the original texts, counting one extra space appended to each text.
    """

    data: np.ndarray
    bounds: np.ndarray
    text_bounds: np.ndarray
    spaced_ends: np.ndarray

    @classmethod
    def split(
        cls, texts: pa.Array, translation_table: bytes = PRESERVE_CASE
    ) -> "Words":
        """Apply ``translation_table`` to each byte, then split into words. ``texts`` must not contain nulls."""
        empty, space = pa.array([b"", b" "], pa.large_binary())
        padded, text_offsets = get_byte_buffers(
            pc.binary_join_element_wise(texts.cast(pa.large_binary()), empty, space)
        )
        padded = np.frombuffer(padded.tobytes().translate(translation_table), np.uint8)
        in_word = padded != SPACE
        is_word_end = ~in_word & np.roll(in_word, 1)
        data = padded[in_word | is_word_end]
        word_ends = np.flatnonzero(is_word_end)
        return cls(
            data,
            np.append(0, np.flatnonzero(data == SPACE) + 1),
            np.searchsorted(word_ends, text_offsets),
            word_ends,
        )

    def coded(self) -> pa.DictionaryArray:
        """Dictionary-encode the words. Dictionary values include the trailing space."""
        return to_binary_array(self.data, self.bounds).dictionary_encode()

    def hashes(self) -> np.ndarray:
        encoded = self.coded()
        return hash_values(encoded.dictionary)[encoded.indices.to_numpy()]

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> pa.LargeBinaryArray:
        """Return word ranges as binary values that are equal if and only if their word sequences are equal."""
        return excerpts(self.data, self.bounds[starts], self.bounds[ends])

    def source_spans(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Map word ranges to start and end byte offsets in the original texts."""
        added_spaces = get_row_indices(self.text_bounds, starts)
        first_word_lengths = self.bounds[starts + 1] - self.bounds[starts] - 1
        return (
            self.spaced_ends[starts] - first_word_lengths - added_spaces,
            self.spaced_ends[ends - 1] - added_spaces,
        )


def hash_values(values: pa.LargeBinaryArray) -> np.ndarray:
    return np.fromiter(
        map(xxh3_64_intdigest, values.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(values),
    )


def hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash each sliding window of ``ngram_size`` consecutive values."""
    num_ngrams = max(len(hashes) - ngram_size + 1, 0)
    ngram_hashes = hashes[:num_ngrams].copy()
    for offset in range(1, ngram_size):
        ngram_hashes *= HASH_MULTIPLIER
        ngram_hashes += hashes[offset : offset + num_ngrams]
    return mix64(ngram_hashes)
