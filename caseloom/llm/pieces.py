"""Tokenize documents into chunks that fit a training sequence, and partition the chunks for packing."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from caseloom.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    concat_ranges,
    to_text_array,
)
from caseloom.llm.corpus import (
    select_id_and_text,
    limit_arrow_batch_size,
    group_by_partition_id,
)
from caseloom.llm.tokenizing import SharedTokenizer

# Bytes of text per packing group. A group wastes about half a sequence out of well over a thousand.
GROUP_BYTES = 16 << 20
GROUP_COLUMN = "packing_group"


@dataclass(frozen=True)
class TokenFormat:
    """Tokenization settings: tokenizer path, end-of-document token id, sequence length and bytes per token id."""

    tokenizer_path: str
    end_id: int
    sequence_length: int = 4096
    id_bytes: int = 2

    def __post_init__(self):
        if self.sequence_length < 1 or self.id_bytes not in (2, 4):
            raise ValueError(
                "a sequence holds at least one id, and an id has 2 or 4 bytes"
            )

    @property
    def dtype(self) -> np.dtype:
        return np.dtype(f"<u{self.id_bytes}")


def tokenize_and_chunk(docs: DataFrame, token_format: TokenFormat) -> DataFrame:
    """Tokenize each text, append the end-of-document token, and split the result if it exceeds the sequence length.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the document), ``length`` and
    ``ids`` (unsigned little-endian). No tokens are dropped. A null or empty text yields one chunk containing only the
    end-of-document token. Rows are chunked independently, including duplicates and rows with a null id. Other columns
    are ignored.
    """
    limit_arrow_batch_size(docs.sparkSession)
    tokenizer = SharedTokenizer(docs.sparkSession, token_format.tokenizer_path)
    if (
        max(
            tokenizer.library().size - 1,
            token_format.end_id,
            token_format.sequence_length - 1,
        )
        > np.iinfo(token_format.dtype).max
    ):
        raise ValueError(
            f"{token_format.id_bytes} bytes are too few for these ids and positions"
        )

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, token_ids, offsets in tokenizer.encoder().ids(
                to_text_array(batch["text"])
            ):
                yield _build_chunk_batch(
                    batch["doc_id"][rows], token_ids, offsets, token_format
                )

    return select_id_and_text(docs).mapInArrow(
        chunk_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def group_for_packing(chunks: DataFrame, num_groups: int) -> GroupedData:
    """Hash-partition chunks into groups, avoiding skew from long documents or heavily duplicated texts."""
    group_id = F.pmod(F.xxhash64("doc_id", "piece", "length"), F.lit(num_groups)).cast(
        "int"
    )
    return group_by_partition_id(
        chunks.withColumn(GROUP_COLUMN, group_id), GROUP_COLUMN, num_groups
    )


def sort_longest_first(chunks: pa.Table) -> pa.Table:
    """Sort by descending length, breaking ties by document and chunk index so task retries are deterministic."""
    return chunks.sort_by(
        [("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")]
    )


def make_sequence_ids(group_id: pa.Scalar, bin_ids: np.ndarray) -> np.ndarray:
    """Combine a group id with its bin ids to produce globally unique sequence ids."""
    return (group_id.as_py() << 32) + bin_ids.astype(np.int64)


def _build_chunk_batch(
    doc_ids: pa.Array,
    token_ids: np.ndarray,
    offsets: np.ndarray,
    token_format: TokenFormat,
) -> pa.RecordBatch:
    token_ids = np.insert(
        token_ids.astype(token_format.dtype), offsets[1:], token_format.end_id
    )
    doc_lengths = np.diff(offsets) + 1
    chunk_counts = -(-doc_lengths // token_format.sequence_length)
    row_indices = np.repeat(np.arange(len(doc_lengths)), chunk_counts)
    chunk_indices = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
    start = chunk_indices * token_format.sequence_length
    length = np.minimum(doc_lengths[row_indices] - start, token_format.sequence_length)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(row_indices),
            "piece": chunk_indices.astype(np.int32),
            "start": start,
            "length": length,
            "ids": to_binary_array(token_ids, sizes_to_offsets(length)).cast(
                pa.binary()
            ),
        }
    )
