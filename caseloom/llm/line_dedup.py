"""Remove boilerplate lines shared by many documents, such as menus and licence notices, without sorting any text.

1. Map each line to a 128-bit hash, document id and position. Range-partition and sort on all three, so that even a
   hot key covering a third of the corpus is evenly distributed, and each line's first occurrence sorts first.
2. Aggregate counts for the first and last line of each partition, as only those can span partitions.
3. Stream each partition once to find the lines to drop, encode them as a sparse bitmap per document, and apply it.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from caseloom.llm.arrays import (
    sizes_to_offsets,
    slice_by_bytes,
    changes,
    to_list_array,
    concat_ranges,
    row_sums,
    get_row_indices,
    to_text_array,
)
from caseloom.llm.corpus import (
    select_id_and_text,
    limit_arrow_batch_size,
    get_unused_column_name,
)
from caseloom.runtime.broadcast import can_broadcast
from caseloom.runtime.scratch import materialize, new_scratch_path
from caseloom.sources.parquet import write_table

_SORT_COLUMNS = ["high", "low", "doc_id", "position", "row_key"]
_OCCURRENCE_SCHEMA = ", ".join(f"{name} long" for name in _SORT_COLUMNS)
_HIGH, _LOW, _DOC, _POSITION, _ROW_KEY = range(len(_SORT_COLUMNS))
_BATCH_BYTES = 1 << 20
_BATCH_LINES = 1 << 16
_MAX_PARTITIONS = 200_000
# Maps the hash of each partition boundary line to (document count, first doc_id, first position).
_BoundaryLines = dict[tuple[int, int], tuple[int, int, int]]


@dataclass(frozen=True)
class BoilerplateRule:
    """Drops lines that have at least ``min_chars`` code points and occur in at least ``min_documents`` documents.

    Lines are compared after ASCII whitespace trimming and ASCII lowercasing. ``keep_first`` retains the earliest
    occurrence in the lowest id. ``partition_lines`` is the target number of lines per sort task and does not affect
    results.
    """

    min_documents: int = 10
    min_chars: int = 1
    keep_first: bool = False
    partition_lines: int = 4_000_000


def remove_repeated_lines(
    docs: DataFrame, rule: BoilerplateRule = BoilerplateRule()
) -> DataFrame:
    """Remove boilerplate from ``text``, adding the original line count ``n_lines`` and the removed count ``n_dropped``.

    Null or empty text counts as one empty line, and nulls stay null. A text with every line removed becomes empty.
    Long texts are not truncated. Rows that share an id count as one document but are all returned. Rows with a null id
    do not count toward document frequency and keep all their lines. Other columns pass through, including nulls, and
    existing columns with an output name are overwritten. Empty input produces empty output.
    """
    return apply_keep_bitmaps(docs, build_keep_bitmaps(docs, rule))


def build_keep_bitmaps(
    docs: DataFrame, rule: BoilerplateRule = BoilerplateRule()
) -> DataFrame:
    """Return a materialized table of ``doc_id``, the text hash ``row_key``, and a ``keep`` bitmap with a bit per line.

    The bitmap is a sparse list of 64-bit words, each stored as a ``word`` index and its ``bits``. All-ones words and
    documents with no dropped lines are omitted. See ``remove_repeated_lines`` for edge cases.
    """
    spark = docs.sparkSession
    limit_arrow_batch_size(spark)
    keyed_docs = (
        select_id_and_text(docs)
        .filter("doc_id IS NOT NULL")
        .selectExpr("*", "xxhash64(text) AS row_key")
    )
    occurrences = write_table(
        keyed_docs.mapInArrow(
            partial(_extract_line_occurrences, rule.min_chars), _OCCURRENCE_SCHEMA
        ),
        new_scratch_path(spark),
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        -(-occurrences.count() // rule.partition_lines),
    )
    partitioned = occurrences.repartitionByRange(
        min(num_partitions, _MAX_PARTITIONS), *_SORT_COLUMNS
    )
    sorted_lines = materialize(partitioned.sortWithinPartitions(*_SORT_COLUMNS))
    dropped_lines = sorted_lines.mapInArrow(
        partial(_find_lines_to_drop, rule, _collect_boundary_lines(sorted_lines)),
        _OCCURRENCE_SCHEMA,
    )
    return materialize(
        dropped_lines.groupBy(
            "doc_id", "row_key", F.expr("int(position DIV 64) AS word")
        )
        .agg(F.expr("~bit_or(shiftleft(1L, int(position % 64))) AS bits"))
        .groupBy("doc_id", "row_key")
        .agg(F.expr("sort_array(collect_list(struct(word, bits))) AS keep"))
    )


def apply_keep_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Filter each text's lines by its keep bitmap. Texts are shuffled only if the bitmaps cannot be broadcast."""
    limit_arrow_batch_size(docs.sparkSession)
    bitmap_col = get_unused_column_name(docs, "bitmap")
    text = F.coalesce("text", F.lit(""))
    bitmap_lookup = bitmaps.select(F.struct("*").alias(bitmap_col))
    if can_broadcast(
        docs.sparkSession, bitmaps.agg(F.sum(F.size("keep"))).first()[0] or 0
    ):
        bitmap_lookup = F.broadcast(bitmap_lookup)
    join_cond = (F.col("doc_id") == F.col(f"{bitmap_col}.doc_id")) & (
        F.xxhash64(text) == F.col(f"{bitmap_col}.row_key")
    )

    @F.arrow_udf("text string, n_lines long, n_dropped long")
    def apply_bitmaps(column: pa.Array, keep: pa.Array) -> pa.Array:
        texts = to_text_array(column)
        return pa.concat_arrays(
            [
                _filter_lines(texts[rows], keep[rows])
                for rows in slice_by_bytes(texts, _BATCH_BYTES)
            ]
        )

    result = apply_bitmaps("text", f"{bitmap_col}.keep")
    counts = {name: result[name] for name in ("n_lines", "n_dropped")}
    cleaned_text = F.when(F.col("text").isNotNull(), result["text"])
    return (
        docs.join(bitmap_lookup, join_cond, "left")
        .withColumns({"text": cleaned_text, **counts})
        .drop(bitmap_col)
    )


def _extract_line_occurrences(
    min_chars: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = to_text_array(batch["text"])
        for rows in slice_by_bytes(texts, _BATCH_BYTES):
            doc_ids, row_keys = (
                batch[name][rows].to_numpy() for name in ("doc_id", "row_key")
            )
            for hashes, row_indices, positions in _hash_lines(min_chars, texts[rows]):
                yield pa.record_batch(
                    [*hashes.T, doc_ids[row_indices], positions, row_keys[row_indices]],
                    _SORT_COLUMNS,
                )


def _hash_lines(
    min_chars: int, texts: pa.LargeStringArray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the hash, row index and position of eligible lines in chunks, as one text may have millions of lines."""
    lines = pc.split_pattern(pc.ascii_lower(texts), "\n")
    offsets = lines.offsets.to_numpy().astype(np.int64)
    for start in range(0, offsets[-1], _BATCH_LINES):
        normalized = pc.ascii_trim(
            lines.values[start : start + _BATCH_LINES], string.whitespace
        )
        eligible = np.flatnonzero(pc.utf8_length(normalized).to_numpy() >= min_chars)
        digests = map(
            xxh3_128_digest,
            normalized.view(pa.large_binary()).to_numpy(zero_copy_only=False)[eligible],
        )
        row_indices = get_row_indices(offsets, start + eligible)
        yield np.frombuffer(b"".join(digests), np.int64).reshape(
            -1, 2
        ), row_indices, start + eligible - offsets[row_indices]


def _collect_boundary_lines(sorted_lines: DataFrame) -> _BoundaryLines:
    """Collect and merge up to two boundary summaries per partition. A document spanning partitions is counted once."""
    schema = "high long, low long, first_doc long, first_position long, last_doc long, documents long"
    totals, last_docs = {}, {}
    for high, low, *first, last_doc, doc_count in sorted(
        sorted_lines.mapInArrow(_summarize_boundary_runs, schema).collect()
    ):
        prev_count, *earliest = totals.get((high, low), (0, *first))
        totals[high, low] = (
            prev_count + doc_count - (last_docs.get((high, low)) == first[0]),
            *earliest,
        )
        last_docs[high, low] = last_doc
    return totals


def _summarize_boundary_runs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the hash, first occurrence, last document and document count of a partition's first and last line."""
    summaries = []
    for rows in map(_to_matrix, batches):
        offsets, doc_counts = _find_line_runs(rows)
        for run in sorted({0, len(doc_counts) - 1}):
            first = rows[offsets[run], :_ROW_KEY].tolist()
            last_doc = rows[offsets[run + 1] - 1, _DOC]
            if summaries and summaries[-1][:_DOC] == first[:_DOC]:
                *prev_first, prev_last_doc, prev_count = summaries[-1]
                summaries[-1] = [
                    *prev_first,
                    last_doc,
                    prev_count + doc_counts[run] - (prev_last_doc == first[_DOC]),
                ]
            else:
                summaries[1:] = [[*first, last_doc, doc_counts[run]]]
    if summaries:
        names = ["high", "low", "first_doc", "first_position", "last_doc", "documents"]
        yield pa.record_batch(list(np.array(summaries, np.int64).T), names)


def _find_lines_to_drop(
    rule: BoilerplateRule, end_lines: _BoundaryLines, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Stream sorted occurrences and yield those to drop. A batch's last line may continue, so it is carried over.

    Its occurrences, which span few documents, are buffered until the outcome is known; after that only its stats are
    needed. Each step reads as many new rows as are buffered, which limits the work on a long run to twice its rows.
    """
    known_stats = dict(end_lines)
    pending = np.zeros((0, len(_SORT_COLUMNS)), np.int64)
    for batch in batches:
        extra_batches = islice(batches, len(pending) // len(batch))
        rows = np.concatenate(
            [pending, _to_matrix(batch), *map(_to_matrix, extra_batches)]
        )
        offsets, doc_counts = _find_line_runs(rows)
        line_stats = np.column_stack([doc_counts, rows[offsets[:-1], _DOC:_ROW_KEY]])
        first_hash, last_hash = (
            tuple(rows[index, :_DOC].tolist()) for index in (0, -1)
        )
        line_stats[0] = known_stats.get(first_hash, line_stats[0])
        line_stats[-1] = known_stats.get(last_hash, line_stats[-1])
        drop_mask = np.repeat(line_stats[:, 0] >= rule.min_documents, np.diff(offsets))
        if drop_mask[-1]:
            known_stats[last_hash] = tuple(line_stats[-1])
        pending = rows[len(rows) if last_hash in known_stats else offsets[-2] :]
        if rule.keep_first:
            drop_mask &= (
                rows[:, _DOC:_ROW_KEY]
                != np.repeat(line_stats[:, 1:], np.diff(offsets), axis=0)
            ).any(1)
        yield pa.record_batch(list(rows[drop_mask].T), _SORT_COLUMNS)


def _find_line_runs(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and distinct document count of each run of equal line hashes in the sorted rows."""
    is_run_start = changes(rows[:, _HIGH]) | changes(rows[:, _LOW])
    offsets = np.append(np.flatnonzero(is_run_start), len(rows))
    return offsets, row_sums(is_run_start | changes(rows[:, _DOC]), offsets)


def _to_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return np.column_stack(batch.columns)


def _filter_lines(texts: pa.LargeStringArray, bitmaps: pa.ListArray) -> pa.StructArray:
    lines = pc.split_pattern(texts, "\n")
    words = bitmaps.flatten()
    offsets = lines.offsets.to_numpy().astype(np.int64)
    starts = (
        np.repeat(offsets[:-1], bitmaps.value_lengths().fill_null(0))
        + 64 * words.field("word").to_numpy()
    )
    bits = np.unpackbits(
        words.field("bits").to_numpy().astype("<i8").view(np.uint8), bitorder="little"
    )
    keep_mask = np.ones(offsets[-1], bool)
    keep_mask[concat_ranges(starts, np.full(len(starts), 64))[bits == 0]] = False
    cleaned_texts = pc.binary_join(
        to_list_array(
            lines.values.filter(keep_mask), sizes_to_offsets(keep_mask)[offsets]
        ),
        pa.scalar("\n", texts.type),
    )
    columns = [
        cleaned_texts.cast(pa.string()),
        np.diff(offsets),
        row_sums(~keep_mask, offsets),
    ]
    return pa.StructArray.from_arrays(columns, ["text", "n_lines", "n_dropped"])
