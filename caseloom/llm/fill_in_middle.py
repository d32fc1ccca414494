"""Transform documents for fill-in-the-middle (FIM) training and restore the original text.

Split points are sampled in units such as code points or words, but texts are stored as UTF-8 bytes. A Fenwick tree
counts units and code points over fixed-size byte blocks. One descent finds the block containing a split point, and
only that block is scanned.
"""

import string
from collections.abc import Callable
from dataclasses import dataclass
from itertools import permutations, product

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseloom.llm.arrays import (
    to_binary_array,
    slice_by_bytes,
    get_byte_buffers,
    to_text_array,
)
from caseloom.llm.corpus import limit_arrow_batch_size

PLAIN = "plain"
PREFIX_FIRST = "psm"
SUFFIX_FIRST = "spm"
_BLOCK_BYTES = 128
_BATCH_BYTES = 1 << 20
_BLOCK_BATCH_SIZE = 1 << 10
_IS_WHITESPACE = np.isin(np.arange(256), list(string.whitespace.encode()))
# Each predicate checks whether a unit starts at a byte, given the previous byte.
_UNIT_START_PREDICATES: dict[str, Callable[[np.ndarray, np.ndarray], np.ndarray]] = {
    "code_point": lambda prev_byte, byte: byte & 0xC0 != 0x80,
    "word": lambda prev_byte, byte: _IS_WHITESPACE[prev_byte] & ~_IS_WHITESPACE[byte],
    "line": lambda prev_byte, byte: prev_byte == ord("\n"),
}
_RESULT_TYPES = {
    "n_units": "long",
    "prefix_chars": "long",
    "middle_chars": "long",
    "output": "string",
}


@dataclass(frozen=True)
class FimConfig:
    """FIM settings: ``percent`` of documents are transformed, and ``suffix_first_percent`` of those use SPM order.

    Splits fall on ``unit`` boundaries: ``code_point``, ``word`` (including trailing whitespace) or ``line``.
    ``markers`` are the prefix, suffix and middle sentinel tokens. Sampling depends only on ``seed`` and the document ID.
    """

    percent: int = 90
    suffix_first_percent: int = 20
    unit: str = "code_point"
    markers: tuple[str, str, str] = ("<P>", "<S>", "<M>")
    seed: int = 1

    def __post_init__(self):
        if self.unit not in _UNIT_START_PREDICATES:
            raise ValueError(
                f"the unit must be one of {', '.join(_UNIT_START_PREDICATES)}"
            )
        has_nested_marker = any(
            inner in outer for inner, outer in permutations(self.markers, 2)
        )
        pairs = product(self.markers, repeat=2)
        if has_nested_marker or any(
            next_marker.startswith(marker[i:])
            for marker, next_marker in pairs
            for i in range(1, len(marker))
        ):
            raise ValueError(
                "markers that can overlap could not be told from the text around them"
            )


def apply_fim(docs: DataFrame, config: FimConfig = FimConfig()) -> DataFrame:
    """Add ``form``, the FIM ``output``, ``n_units``, and the code point counts ``prefix_chars`` and ``middle_chars``.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` or ``plain``. Plain rows keep their original text and have null
    lengths. A row stays plain if it is not sampled, has no ID, contains a marker, or has null or empty text (both produce
    an empty output). Equal split points produce an empty middle, and long texts are not truncated or chunked.

    Rows are processed independently, so duplicates get identical results. Other columns pass through, including nulls;
    any that share a name with an output column are replaced. Empty input returns an empty result. No shuffle is needed.
    """
    limit_arrow_batch_size(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    digest = F.sha2(
        F.concat(F.lit(f"{config.seed}:"), F.col("doc_id").cast("string")), 256
    )
    draws = [
        F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)
    ]
    should_transform = (text != "") & (draws[2] % 100 < config.percent)
    for marker in config.markers:
        should_transform &= ~text.contains(marker)
    order = F.when(
        draws[3] % 100 < config.suffix_first_percent, SUFFIX_FIRST
    ).otherwise(PREFIX_FIRST)
    form = F.when(should_transform, order).otherwise(PLAIN)

    @F.arrow_udf(", ".join(map(" ".join, _RESULT_TYPES.items())))
    def fim_udf(
        column: pa.Array, forms: pa.Array, first_draws: pa.Array, second_draws: pa.Array
    ) -> pa.Array:
        texts, forms = to_text_array(column), forms.to_numpy(zero_copy_only=False)
        split_draws = np.column_stack(
            [first_draws.fill_null(0), second_draws.fill_null(0)]
        )
        chunks = slice_by_bytes(texts, _BATCH_BYTES)
        return pa.concat_arrays(
            [
                _apply_fim_batch(config, texts[chunk], forms[chunk], split_draws[chunk])
                for chunk in chunks
            ]
        )

    result = fim_udf(text, form, *draws[:2])
    return docs.withColumns(
        {"form": form, **{name: result[name] for name in _RESULT_TYPES}}
    )


def restore_text(
    output: Column, form: Column, config: FimConfig = FimConfig()
) -> Column:
    """Reconstruct the original text from the ``output`` of ``apply_fim``."""
    prefix_marker, suffix_marker, middle_marker = config.markers
    prefix_and_suffix = F.substring_index(output, middle_marker, 1)

    def extract_segment(start_marker: str, end_marker: str) -> Column:
        return F.substring_index(
            F.substring_index(prefix_and_suffix, start_marker, -1), end_marker, 1
        )

    restored = F.concat(
        extract_segment(prefix_marker, suffix_marker),
        F.substring_index(output, middle_marker, -1),
        extract_segment(suffix_marker, prefix_marker),
    )
    return F.when(form == PLAIN, output).otherwise(restored)


class BlockFenwickTree:
    """A Fenwick tree of per-block unit and code point counts over ``data``, a buffer of concatenated texts.

    Every offset in ``bounds``, including the last, starts a unit. Unit positions within a block are not stored; they
    are recomputed for the few blocks that are queried.
    """

    def __init__(self, data: np.ndarray, bounds: np.ndarray, unit: str):
        num_blocks = len(data) // _BLOCK_BYTES + 1
        padded = np.pad(data, (1, num_blocks * _BLOCK_BYTES - len(data)))
        # Include the preceding byte with each block.
        self._unit = unit
        self._bytes = sliding_window_view(padded, _BLOCK_BYTES + 1)[::_BLOCK_BYTES]
        self._bound_bits = np.zeros((num_blocks, _BLOCK_BYTES // 8), np.uint8)
        np.bitwise_or.at(
            self._bound_bits.ravel(), bounds // 8, (128 >> bounds % 8).astype(np.uint8)
        )
        self._tree = np.zeros((2, num_blocks + 1), np.int64)
        for start in range(0, num_blocks, _BLOCK_BATCH_SIZE):
            chunk = slice(start, start + _BLOCK_BATCH_SIZE)
            self._tree[:, 1:][:, chunk] = self._starts(chunk).sum(2, dtype=np.uint8)
        self._steps = [1 << level for level in range(num_blocks.bit_length())]
        for step in self._steps:
            parents = self._tree[:, 2 * step :: 2 * step]
            parents += self._tree[:, step :: 2 * step][:, : parents.shape[1]]

    def before(self, positions: np.ndarray) -> np.ndarray:
        """Count the units and code points that start before each byte position."""
        nodes, offsets = np.divmod(positions, _BLOCK_BYTES)
        counts = self._within(nodes, offsets)
        while nodes.any():
            counts += self._tree[:, nodes]
            nodes = nodes & (nodes - 1)
        return counts

    def locate(self, unit_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the byte and code point offsets at which each unit starts. Indices and offsets are zero-based."""
        blocks = np.zeros_like(unit_indices)
        prefix_counts = np.zeros((2, len(unit_indices)), np.int64)
        num_nodes = self._tree.shape[1]
        for step in reversed(self._steps):
            next_counts = prefix_counts + self._tree.take(
                blocks + step, axis=1, mode="clip"
            )
            can_advance = (blocks + step < num_nodes) & (next_counts[0] <= unit_indices)
            blocks = blocks + step * can_advance
            prefix_counts = np.where(can_advance, next_counts, prefix_counts)
        offsets = (
            self._starts(blocks)[0].cumsum(1, dtype=np.uint8)
            <= (unit_indices - prefix_counts[0])[:, None]
        ).sum(1)
        return (
            blocks * _BLOCK_BYTES + offsets,
            prefix_counts[1] + self._within(blocks, offsets)[1],
        )

    def _within(self, blocks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return (
            self._starts(blocks) & (np.arange(_BLOCK_BYTES) < offsets[:, None])
        ).sum(2)

    def _starts(self, blocks: np.ndarray | slice) -> np.ndarray:
        """Return per-byte masks of unit starts and code point starts for the given blocks."""
        window = self._bytes[blocks]
        is_boundary = np.unpackbits(self._bound_bits[blocks], axis=1).view(bool)
        start_masks = (
            _UNIT_START_PREDICATES[unit](window[:, :-1], window[:, 1:])
            for unit in (self._unit, "code_point")
        )
        return np.stack([mask | is_boundary for mask in start_masks])


def _apply_fim_batch(
    config: FimConfig,
    texts: pa.LargeStringArray,
    forms: np.ndarray,
    split_draws: np.ndarray,
) -> pa.Array:
    """Apply FIM to a batch of texts using one shared Fenwick tree."""
    data, bounds = get_byte_buffers(texts)
    tree = BlockFenwickTree(data, bounds, config.unit)
    is_plain = forms == PLAIN
    unit_offsets, char_offsets = tree.before(bounds)
    n_units = np.diff(unit_offsets)
    unit_splits = np.where(
        is_plain[:, None],
        n_units[:, None],
        np.sort(split_draws % (n_units[:, None] + 1)),
    )
    byte_splits, char_splits = (
        offsets.reshape(-1, 2)
        for offsets in tree.locate((unit_offsets[:-1, None] + unit_splits).ravel())
    )

    output = _concat_fim_parts(
        config,
        to_binary_array(
            data, np.append(np.column_stack([bounds[:-1], byte_splits]), len(data))
        ),
        forms,
    )
    lengths = (
        pa.array(char_counts, mask=is_plain)
        for char_counts in np.diff(char_splits, prepend=char_offsets[:-1, None]).T
    )
    return pa.StructArray.from_arrays([n_units, *lengths, output], list(_RESULT_TYPES))


def _concat_fim_parts(
    config: FimConfig, parts: pa.LargeBinaryArray, forms: np.ndarray
) -> pa.Array:
    """Copy ``parts`` (each text's prefix, middle and suffix) and the markers into output order in a single pass."""
    prefix = np.arange(0, len(parts), 3)
    middle, suffix = prefix + 1, prefix + 2
    prefix_marker, suffix_marker, middle_marker = (
        len(parts) + i * (forms != PLAIN) for i in (1, 2, 3)
    )
    prefix_first = [prefix_marker, prefix, suffix_marker, suffix, middle_marker, middle]
    suffix_first = [suffix_marker, suffix, prefix_marker, prefix, middle_marker, middle]
    segments = pa.concat_arrays(
        [parts, pa.array(["", *config.markers], pa.large_binary())]
    )
    data, bounds = get_byte_buffers(
        segments.take(
            np.where(forms == SUFFIX_FIRST, suffix_first, prefix_first).T.ravel()
        )
    )
    return (
        to_binary_array(data, bounds[:: len(prefix_first)])
        .cast(pa.binary())
        .view(pa.string())
    )
