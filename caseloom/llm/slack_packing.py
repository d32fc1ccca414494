"""Sequence packing by minimum bin slack: fill each sequence as fully as possible from the remaining chunks."""

from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from caseloom.llm.corpus import estimate_num_partitions
from caseloom.llm.pieces import (
    GROUP_COLUMN,
    GROUP_BYTES,
    TokenFormat,
    tokenize_and_chunk,
    sort_longest_first,
    group_for_packing,
    make_sequence_ids,
)


def pack_documents(
    docs: DataFrame, form: TokenFormat, group_bytes: int = GROUP_BYTES
) -> DataFrame:
    """Tokenize ``docs`` and pack their chunks into as few sequences as the heuristic can find.

    Returns the columns of ``tokenize_and_chunk`` plus ``sequence_id`` and ``offset``. A null or empty text is packed
    as a single end-of-document token, and a long text as multiple chunks. Duplicate rows and rows with a null id are
    all packed. Other columns are ignored. Empty input returns an empty result.
    """
    return pack_chunks(
        tokenize_and_chunk(docs, form),
        form.sequence_length,
        estimate_num_partitions(docs, group_bytes),
    )


def pack_chunks(chunks: DataFrame, capacity: int, num_groups: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (contiguous from 0) to chunks with a ``length`` from 1 to ``capacity``.

    Chunks are shuffled once into ``num_groups`` groups that are packed independently. Ties in length are broken by
    ``doc_id`` and ``piece``. Existing ``sequence_id`` and ``offset`` columns are replaced; other columns pass through.
    """
    chunks = chunks.drop("sequence_id", "offset", GROUP_COLUMN)

    def pack_group(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        group = sort_longest_first(group.drop_columns(GROUP_COLUMN))
        lengths, bin_ids, offsets = [], [], []
        for bin_id, chunk_lengths in enumerate(
            pack_min_slack_bins(group["length"].to_numpy().tolist(), capacity)
        ):
            offset = 0
            for length in chunk_lengths:
                lengths.append(length)
                bin_ids.append(bin_id)
                offsets.append(offset)
                offset += length
        order = np.argsort(-np.array(lengths), kind="stable")
        packed = group.append_column(
            "sequence_id", [make_sequence_ids(key[0], np.array(bin_ids)[order])]
        )
        return packed.append_column("offset", [np.array(offsets, np.int64)[order]])

    schema = (
        StructType(list(chunks.schema)).add("sequence_id", "long").add("offset", "long")
    )
    return group_for_packing(chunks, num_groups).applyInArrow(pack_group, schema)


def pack_min_slack_bins(lengths: list[int], capacity: int) -> Iterator[list[int]]:
    """Yield the chunk lengths in each bin. Each bin starts with the longest remaining chunk, the hardest to fit."""
    length_counts = Counter(lengths)
    available = sorted(length_counts)
    if available and not 1 <= available[0] <= available[-1] <= capacity:
        raise ValueError(f"a piece must have from 1 to {capacity} tokens")

    def consume_length(length: int) -> int:
        length_counts[length] -= 1
        if not length_counts[length]:
            del available[bisect_left(available, length)]
        return length

    while available:
        longest = consume_length(available[-1])
        yield [
            longest,
            *map(
                consume_length,
                _solve_subset_sum(available, length_counts, capacity - longest),
            ),
        ]


def _solve_subset_sum(
    available: list[int], length_counts: Counter, capacity: int
) -> list[int]:
    """Return the lengths that best fill ``capacity``, solving bounded subset sum with a bitset.

    Bit ``s`` of ``sums`` is set if a subset of the lengths tried so far adds up to ``s``. Long chunks are tried first
    and the search stops at an exact fit, which saves short chunks for later bins.
    """
    sums = 1
    capacity_mask = (2 << capacity) - 1
    steps = []
    for index in reversed(range(bisect_right(available, capacity))):
        length = available[index]
        for _ in range(min(length_counts[length], capacity // length)):
            steps.append((length, sums))
            sums |= (sums << length) & capacity_mask
        if sums >> capacity:
            break

    subset, remaining = [], sums.bit_length() - 1
    for length, previous_sums in reversed(steps):
        if not remaining:
            break
        if not previous_sums >> remaining & 1:
            subset.append(length)
            remaining -= length
    return subset
