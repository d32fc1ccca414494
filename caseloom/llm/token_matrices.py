"""Best-fit-decreasing packing of token ids into binary training matrices, with segment offsets and position ids."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from caseloom.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    get_byte_buffers,
    to_list_array,
)
from caseloom.llm.corpus import estimate_num_partitions
from caseloom.llm.pieces import (
    GROUP_BYTES,
    TokenFormat,
    tokenize_and_chunk,
    sort_longest_first,
    group_for_packing,
    make_sequence_ids,
)

SEQUENCE_SCHEMA = (
    "sequence_id long, n_tokens int, input_ids binary, position_ids binary, cu_seqlens array<int>, "
    "doc_ids array<long>, pieces array<int>"
)
_TOKEN_BATCH_SIZE = 1 << 18


def pack_matrices(
    docs: DataFrame, form: TokenFormat, group_bytes: int = GROUP_BYTES
) -> DataFrame:
    """Tokenize ``docs`` and return one row per packed sequence. Token ids are shuffled once.

    ``input_ids`` and ``position_ids`` each hold one matrix row of ``form.sequence_length`` values of ``form.dtype``.
    Positions reset to 0 at each segment. After ``n_tokens``, ids are padded with the EOS id and positions with 0.
    ``cu_seqlens`` holds cumulative segment lengths starting at 0, as variable-length attention expects. ``doc_ids``
    and ``pieces`` identify the segments, so every document can be reconstructed.

    Null or empty text becomes a segment containing only the EOS id. Texts longer than a sequence are chunked without
    truncation. Duplicate rows and rows with a null id are all packed, and length ties are broken by ``doc_id``. Other
    columns are ignored, and empty input produces no sequences.
    """

    def pack_group(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        chunks = sort_longest_first(pa.Table.from_batches(batches))
        sequence_ids = make_sequence_ids(
            key[0],
            pack_best_fit(chunks["length"].to_numpy().tolist(), form.sequence_length),
        )
        batch_ids = sequence_ids // max(_TOKEN_BATCH_SIZE // form.sequence_length, 1)
        for batch_id in np.unique(batch_ids):
            yield _build_sequence_batch(
                chunks.filter(batch_ids == batch_id),
                sequence_ids[batch_ids == batch_id],
                form,
            )

    return group_for_packing(
        tokenize_and_chunk(docs, form), estimate_num_partitions(docs, group_bytes)
    ).applyInArrow(pack_group, SEQUENCE_SCHEMA)


def write_matrices(docs: DataFrame, form: TokenFormat, path: str) -> DataFrame:
    """Write the output of ``pack_matrices`` to a new Parquet directory and return a DataFrame that reads it back."""
    pack_matrices(docs, form).write.option("parquet.enable.dictionary", False).parquet(
        path, compression="zstd"
    )
    return docs.sparkSession.read.schema(SEQUENCE_SCHEMA).parquet(path)


def to_matrix(column: pa.ChunkedArray, form: TokenFormat) -> np.ndarray:
    """Decode a stored ``input_ids`` or ``position_ids`` column into a matrix for a data loader."""
    data, _ = get_byte_buffers(column.cast(pa.large_binary()).combine_chunks())
    return data.view(form.dtype).reshape(-1, form.sequence_length)


class OpenBins:
    """Bins indexed by remaining capacity. A segment tree finds the best fit in logarithmic time."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._largest_room = [0] * (2 * self._leaves)
        self._bins: list[list[int]] = [[] for _ in range(capacity + 1)]

    def put(self, bin_id: int, remaining: int) -> None:
        self._bins[remaining].append(bin_id)
        self._update(remaining)

    def take(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for ``length`` and return its id and remaining capacity, or None if no bin fits."""
        if self._largest_room[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest_room[2 * node] < length)
        remaining = node - self._leaves
        bin_id = self._bins[remaining].pop()
        self._update(remaining)
        return bin_id, remaining

    def _update(self, remaining: int) -> None:
        tree = self._largest_room
        node = self._leaves + remaining
        max_remaining = remaining if self._bins[remaining] else 0
        while node and tree[node] != max_remaining:
            tree[node] = max_remaining
            max_remaining = max(max_remaining, tree[node ^ 1])
            node //= 2


def pack_best_fit(lengths: list[int], capacity: int) -> np.ndarray:
    """Return the bin id of each length, using best-fit bin packing in input order."""
    open_bins = OpenBins(capacity)
    num_bins = 0
    bin_ids = []
    for length in lengths:
        bin_id, remaining = open_bins.take(length) or (num_bins, capacity)
        num_bins = max(num_bins, bin_id + 1)
        open_bins.put(bin_id, remaining - length)
        bin_ids.append(bin_id)
    return np.array(bin_ids, np.int64)


def _build_sequence_batch(
    chunks: pa.Table, sequence_ids: np.ndarray, form: TokenFormat
) -> pa.RecordBatch:
    """Copy each chunk into its assigned sequence and return one row per sequence."""
    sequence_length = form.sequence_length
    lengths = chunks["length"].to_numpy()
    unique_sequence_ids, row_indices = np.unique(sequence_ids, return_inverse=True)
    num_sequences = len(unique_sequence_ids)
    segment_offsets = sizes_to_offsets(np.bincount(row_indices))

    input_ids = np.full((num_sequences, sequence_length), form.end_id, form.dtype)
    position_ids = np.zeros((num_sequences, sequence_length), form.dtype)
    positions = np.arange(sequence_length, dtype=form.dtype)
    token_counts = [0] * num_sequences
    segment_ends = []
    for row, length, token_ids in zip(
        row_indices.tolist(), lengths.tolist(), chunks["ids"]
    ):
        segment = slice(token_counts[row], token_counts[row] + length)
        input_ids[row, segment] = np.frombuffer(token_ids.as_buffer(), form.dtype)
        position_ids[row, segment] = positions[:length]
        token_counts[row] = segment.stop
        segment_ends.append(segment.stop)

    order = np.argsort(row_indices, kind="stable")
    row_offsets = np.arange(num_sequences + 1) * sequence_length
    cu_seqlens = np.insert(
        np.array(segment_ends, np.int32)[order], segment_offsets[:-1], 0
    )
    return pa.record_batch(
        {
            "sequence_id": unique_sequence_ids,
            "n_tokens": np.array(token_counts, np.int32),
            "input_ids": to_binary_array(input_ids.ravel(), row_offsets).cast(
                pa.binary()
            ),
            "position_ids": to_binary_array(position_ids.ravel(), row_offsets).cast(
                pa.binary()
            ),
            "cu_seqlens": to_list_array(
                cu_seqlens, segment_offsets + np.arange(num_sequences + 1)
            ),
            "doc_ids": to_list_array(
                chunks["doc_id"].take(order).combine_chunks(), segment_offsets
            ),
            "pieces": to_list_array(
                chunks["piece"].take(order).combine_chunks(), segment_offsets
            ),
        }
    )
