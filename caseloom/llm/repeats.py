"""Spark job shared by both substring deduplicators: remove every window that also occurs in an earlier document.

Shuffling every window would move many times the corpus size. Instead, a strategy selects *anchors* such that equal
windows always share one. Texts are partitioned once into shards of bounded size, and three cogroups reuse that shuffle:

1. Each shard emits its distinct anchors, at four bytes each, and receives those that occur in multiple documents.
2. It emits the surrounding text (context) of only those anchors. Contexts are grouped by anchor, the strategy compares
   their windows exactly, and the positions of duplicates are sent back.
3. It removes the duplicate windows.

Later exact duplicates of a document skip the first two steps. A shard emits each distinct context only once, and with
many shards, intermediate hops deduplicate contexts again. To limit skew, the contexts of a hot anchor are split into
single windows, which are partitioned by their own content.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseloom.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    get_byte_buffers,
    changes,
    factorize_pairs,
    to_list_array,
    merge_spans,
    concat_ranges,
    row_sums,
    get_row_indices,
    find_run_starts,
    to_text_array,
)
from caseloom.llm.copies import find_exact_duplicates
from caseloom.llm.corpus import ROW_BYTES, select_id_and_text, group_by_partition_id
from caseloom.llm.parcels import MESSAGE_SCHEMA, MessageRouter, unpack_messages
from caseloom.llm.words import hash_values
from caseloom.runtime.scratch import materialize

_RESULT_SCHEMA = "doc_id long, n_units long, n_removed long, spans array<struct<start: long, end: long>>, kept binary"
_ANCHOR_COUNT_SCHEMA = pa.schema(
    {
        "anchor": pa.uint32(),
        "times": pa.uint16(),
        "spread": pa.bool_(),
        "indexed": pa.bool_(),
    }
)
_SHARED_ANCHOR_SCHEMA = pa.schema({"anchor": pa.uint32(), "hot": pa.bool_()})
# Runs of duplicate windows. A nonzero ``echo`` is a back-reference: the windows equal those that many units earlier,
# and are duplicates only if those are.
_RUN_SCHEMA = pa.schema(
    {"first": pa.uint32(), "windows": pa.uint32(), "echo": pa.uint32()}
)
_CONTEXT_SCHEMA = pa.schema(
    [
        *_RUN_SCHEMA,
        ("lead", pa.uint16()),
        ("lane", pa.uint8()),
        ("doc_id", pa.int64()),
        ("context", pa.binary()),
    ]
)
_LANE_BYTES = 1 << 19
_CONTEXT_BATCH_SIZE = 1 << 15


class TextUnits(Protocol):
    """Texts flattened into a single sequence of bytes or words."""

    text_bounds: np.ndarray

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> pa.LargeBinaryArray: ...

    def source_spans(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]: ...


class Anchors(NamedTuple):
    """Anchor occurrences in position order. Each covers ``windows`` windows of one text, starting at ``first``.

    ``lead`` is the anchor's offset in the first window. An anchor is used only if some occurrence is ``indexed``.
    """

    hashes: np.ndarray
    first: np.ndarray
    windows: np.ndarray
    lead: np.ndarray
    indexed: np.ndarray

    def at(self, selection: np.ndarray | slice) -> "Anchors":
        return Anchors(*(values[selection] for values in self))

    def plus(self, other: "Anchors") -> "Anchors":
        return Anchors(*map(np.append, self, other))

    def singly(self) -> "Anchors":
        """Expand to one occurrence per distinct covered window, with zero placeholders for the hashes."""
        starts, ends = merge_spans(self.first, self.first + self.windows)
        first = concat_ranges(starts, ends - starts)
        ones = np.ones(len(first), np.int8)
        return Anchors(
            np.zeros_like(ones), first, ones, np.zeros_like(ones), ones.view(bool)
        )


class DedupStrategy(Protocol):
    window: int

    def split(self, texts: pa.LargeStringArray) -> TextUnits: ...

    def anchors(self, units: TextUnits) -> Anchors: ...

    def classify(
        self,
        contexts: pa.LargeBinaryArray,
        window_counts: np.ndarray,
        anchor_offsets: np.ndarray,
    ) -> np.ndarray:
        """Assign a small class id to each window of each context. Equal windows around equal anchors share an id."""


@dataclass(frozen=True)
class ShardingConfig:
    """Tuning settings for sharding. None of them affects the result.

    A task holds about ``shard_bytes`` of text at a time and sends to at most ``fan_out`` others. An anchor with at
    least ``hot_anchor`` occurrences is treated as a hot key and spread across partitions.
    """

    shard_bytes: int = 8 << 20
    fan_out: int = 8192
    hot_anchor: int = 10_000


def remove_duplicate_spans(
    docs: DataFrame, method: DedupStrategy, sharding: ShardingConfig
) -> DataFrame:
    """Remove every window that also occurs in an earlier document.

    Returns ``doc_id``, ``n_units``, ``n_removed``, the maximal removed ``spans`` and the ``kept`` bytes for each row.
    """
    rows = select_id_and_text(docs).selectExpr("*", "xxhash64(doc_id, text) AS row_key")
    digests = materialize(
        rows.selectExpr(
            "doc_id",
            "row_key",
            "unhex(sha2(text, 256)) AS fingerprint",
            "octet_length(text) AS size",
        )
    )
    total_bytes = (
        digests.agg(F.sum(F.col("size").cast("long") + ROW_BYTES)).first()[0] or 0
    )
    num_shards = max(
        docs.sparkSession.sparkContext.defaultParallelism,
        math.ceil(total_bytes / sharding.shard_bytes),
    )
    router = MessageRouter(num_shards, sharding.fan_out)
    shard_id_expr = f"int(pmod(row_key, {num_shards}))"
    duplicates = find_exact_duplicates(digests.drop("size")).rows.selectExpr(
        f"{shard_id_expr} AS receiver", "row_key AS copy_key", "binary(NULL) AS payload"
    )

    def map_shards(
        step: Callable[[_Shard], pa.Table],
        parcels: DataFrame | None,
        schema: str = MESSAGE_SCHEMA,
    ) -> DataFrame:
        def process_shard(
            key: tuple[pa.Scalar, ...], texts: pa.Table, messages: pa.Table
        ) -> pa.Table:
            return step(_Shard(method, router, key[0].as_py(), texts, messages))

        texts = group_by_partition_id(
            rows.selectExpr("*", f"{shard_id_expr} AS shard"), "shard", num_shards
        )
        messages = (
            duplicates
            if parcels is None
            else duplicates.unionByName(parcels, allowMissingColumns=True)
        )
        return texts.cogroup(
            group_by_partition_id(messages, "receiver", num_shards)
        ).applyInArrow(process_shard, schema)

    def map_buckets(
        step: Callable[[pa.Table], tuple[pa.Table, np.ndarray]], parcels: DataFrame
    ) -> DataFrame:
        def process_bucket(key: tuple[pa.Scalar, ...], messages: pa.Table) -> pa.Table:
            return router.pack(*step(messages), key[0].as_py())

        return group_by_partition_id(parcels, "receiver", num_shards).applyInArrow(
            process_bucket, MESSAGE_SCHEMA
        )

    anchor_counts = router.deliver(
        map_shards(_Shard.sightings, None), _ANCHOR_COUNT_SCHEMA
    )
    shared_anchors = router.deliver(
        map_buckets(partial(_find_shared_anchors, sharding.hot_anchor), anchor_counts),
        _SHARED_ANCHOR_SCHEMA,
    )
    contexts = router.deliver(
        map_shards(_Shard.contexts, shared_anchors),
        _CONTEXT_SCHEMA,
        _combine_duplicate_contexts,
    )
    duplicate_runs = router.deliver(
        map_buckets(partial(_find_duplicate_windows, method), contexts), _RUN_SCHEMA
    )
    return map_shards(_Shard.without_repeats, duplicate_runs, _RESULT_SCHEMA)


class _Shard:
    """A shard's texts and incoming messages. Texts are sorted so that positions are stable across passes."""

    def __init__(
        self,
        method: DedupStrategy,
        router: MessageRouter,
        shard_id: int,
        rows: pa.Table,
        messages: pa.Table,
    ):
        rows = rows.sort_by([("doc_id", "ascending"), ("row_key", "ascending")])
        self._method = method
        self._post = router
        self._number = shard_id
        self._doc_ids = rows["doc_id"]
        self._texts = to_text_array(rows["text"])
        self._units = method.split(self._texts)
        self._is_copy = np.isin(
            rows["row_key"].to_numpy(), messages["copy_key"].drop_null().to_numpy()
        )
        self._parcels = messages.filter(messages["payload"].is_valid())

    def sightings(self) -> pa.Table:
        anchors = self._anchors()
        order = np.argsort(anchors.hashes)
        starts = find_run_starts(anchors.hashes[order])
        doc_ids = self._documents(anchors)[order]
        keys = anchors.hashes[order[starts]]
        columns = [
            keys.astype(np.uint32),
            np.diff(starts, append=len(order)).clip(max=np.iinfo(np.uint16).max),
            np.minimum.reduceat(doc_ids, starts)
            != np.maximum.reduceat(doc_ids, starts),
            np.logical_or.reduceat(anchors.indexed[order], starts),
        ]
        return self._post.pack(
            pa.table(columns, schema=_ANCHOR_COUNT_SCHEMA), keys >> 32, self._number
        )

    def contexts(self) -> pa.Table:
        shared_anchors, buckets = unpack_messages(self._parcels, _SHARED_ANCHOR_SCHEMA)
        shared_keys = buckets << 32 | shared_anchors["anchor"].to_numpy()
        hot_keys = shared_keys[shared_anchors["hot"].to_numpy()]
        anchors = self._anchors()
        anchors, resolved_runs = self._settle(
            anchors.at(_is_in(anchors.hashes, shared_keys))
        )
        is_hot = _is_in(anchors.hashes, hot_keys)
        hot_windows, resolved_hot_runs = self._settle(anchors.at(is_hot).singly())
        hot_windows = hot_windows._replace(
            hashes=self._keys(self._digests(hot_windows))
        )

        outgoing = anchors.at(~is_hot).plus(hot_windows)
        runs = [outgoing.first, outgoing.windows, np.zeros_like(outgoing.first)]
        columns = [
            *runs,
            outgoing.lead,
            outgoing.hashes % 256,
            self._documents(outgoing),
            self._around(outgoing),
        ]
        # Locally resolved windows are only needed in the final pass, so they are sent without their text.
        records = [
            pa.table(columns, schema=_CONTEXT_SCHEMA),
            resolved_runs,
            resolved_hot_runs,
        ]
        receivers = np.append(
            outgoing.hashes >> 32,
            np.full(len(resolved_runs) + len(resolved_hot_runs), self._number),
        )
        return self._post.pack(
            pa.concat_tables(records, promote_options="default"),
            receivers,
            self._number,
        )

    def without_repeats(self) -> pa.Table:
        offsets = self._units.text_bounds
        window = self._method.window
        first, end = _resolve_back_references(
            unpack_messages(self._parcels, _RUN_SCHEMA)[0]
        )
        duplicate_rows = np.flatnonzero(self._is_copy & (np.diff(offsets) >= window))
        starts = np.append(first, offsets[duplicate_rows])
        ends = np.append(end + window - 1, offsets[duplicate_rows + 1])
        # Shift spans by their row index so that spans of adjacent texts are not merged.
        rows = get_row_indices(offsets, starts)
        starts, ends = merge_spans(starts + rows, ends + rows)
        rows = get_row_indices(offsets + np.arange(len(offsets)), starts)
        starts, ends = starts - rows, ends - rows
        span_offsets = sizes_to_offsets(np.bincount(rows, minlength=len(self._texts)))

        data, byte_offsets = get_byte_buffers(self._texts)
        byte_starts, byte_ends = self._units.source_spans(starts, ends)
        segment_lengths = np.diff(
            np.column_stack([byte_starts, byte_ends]).ravel(),
            prepend=0,
            append=len(data),
        )
        retained_bytes = data[
            np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        ]
        spans = pa.StructArray.from_arrays(
            [starts - offsets[rows], ends - offsets[rows]], ["start", "end"]
        )
        return pa.table(
            {
                "doc_id": self._doc_ids,
                "n_units": np.diff(offsets),
                "n_removed": row_sums(ends - starts, span_offsets),
                "spans": to_list_array(spans, span_offsets),
                "kept": to_binary_array(
                    retained_bytes,
                    byte_offsets
                    - sizes_to_offsets(byte_ends - byte_starts)[span_offsets],
                ).cast(pa.binary()),
            }
        )

    def _anchors(self) -> Anchors:
        """Return anchor occurrences with routing keys as their hashes, skipping null ids and exact duplicates."""
        anchors = self._method.anchors(self._units)
        anchors_per_text = np.diff(
            np.searchsorted(anchors.first, self._units.text_bounds)
        )
        anchors = anchors.at(
            np.repeat(
                self._doc_ids.is_valid().to_numpy() & ~self._is_copy, anchors_per_text
            )
        )
        return anchors._replace(hashes=self._keys(anchors.hashes))

    def _settle(self, anchors: Anchors) -> tuple[Anchors, pa.Table]:
        """Deduplicate contexts within the shard.

        Returns the first occurrence of each context, and runs for the rest. Each run is either a duplicate of an
        earlier document or a back-reference within the same document.
        """
        digests = self._digests(anchors) + anchors.lead.astype(np.uint64)
        order = np.argsort(digests, kind="stable")
        pairs = np.flatnonzero(~changes(digests[order]))
        is_equal = np.zeros(len(pairs), bool)
        for batch in _iter_batch_slices(len(pairs)):
            is_equal[batch] = pc.equal(
                *(self._around(anchors.at(order[pairs[batch] - lag])) for lag in (0, 1))
            )
        later = order[pairs[is_equal]]
        earlier = order[pairs[is_equal] - 1]
        doc_ids = self._documents(anchors)
        ref_distances = (anchors.first[later] - anchors.first[earlier]) * (
            doc_ids[later] == doc_ids[earlier]
        )
        packed_positions = ref_distances << 32 | anchors.first[later]
        first, end = merge_spans(
            packed_positions, packed_positions + anchors.windows[later]
        )
        runs = pa.table(
            [first & 0xFFFFFFFF, end - first, first >> 32], schema=_RUN_SCHEMA
        )
        return anchors.at(np.delete(np.arange(len(order)), later)), runs

    def _digests(self, anchors: Anchors) -> np.ndarray:
        digests = np.empty(len(anchors.first), np.uint64)
        for batch in _iter_batch_slices(len(digests)):
            digests[batch] = hash_values(self._around(anchors.at(batch)))
        return digests

    def _around(self, anchors: Anchors) -> pa.LargeBinaryArray:
        return self._units.excerpts(
            anchors.first, anchors.first + anchors.windows + self._method.window - 1
        )

    def _documents(self, anchors: Anchors) -> np.ndarray:
        return self._doc_ids.fill_null(0).to_numpy()[
            get_row_indices(self._units.text_bounds, anchors.first)
        ]

    def _keys(self, hashes: np.ndarray) -> np.ndarray:
        """Build routing keys: the bucket id in the high 32 bits and 32 hash bits in the low.

        A collision only costs an extra comparison.
        """
        buckets = ((hashes >> 32) * self._post.groups) >> 32
        return (buckets << 32 | hashes & 0xFFFFFFFF).view(np.int64)


def _find_shared_anchors(
    hot_anchor: int, parcels: pa.Table
) -> tuple[pa.Table, np.ndarray]:
    """Return the anchors that are indexed somewhere and occur in multiple documents, with their destination shards."""
    anchor_counts, shard_ids = unpack_messages(parcels, _ANCHOR_COUNT_SCHEMA)
    order = np.argsort(anchor_counts["anchor"].to_numpy())
    anchors, counts, multi_doc, indexed = (
        column.to_numpy()[order] for column in anchor_counts.columns
    )
    offsets = np.append(find_run_starts(anchors), len(anchors))
    shard_counts = np.diff(offsets)
    counts, multi_doc, indexed = (
        row_sums(column, offsets) for column in (counts, multi_doc, indexed)
    )
    is_shared = np.repeat(
        (indexed > 0) & ((shard_counts > 1) | (multi_doc > 0)), shard_counts
    )
    shared_anchors = pa.table(
        [anchors[is_shared], np.repeat(counts >= hot_anchor, shard_counts)[is_shared]],
        schema=_SHARED_ANCHOR_SCHEMA,
    )
    return shared_anchors, shard_ids[order[is_shared]]


def _combine_duplicate_contexts(records: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """Null out contexts that also occur in an earlier document in ``records``, and mark them as resolved.

    They are known duplicates, so their text does not need to be forwarded.
    """
    contexts = records["context"].combine_chunks()
    doc_ids = records["doc_id"].fill_null(0).to_numpy()
    codes = contexts.dictionary_encode(null_encoding="encode").indices.to_numpy()
    is_resolved = (
        _min_doc_id_by_class(
            factorize_pairs(codes, records["lead"].fill_null(0).to_numpy()), doc_ids
        )
        < doc_ids
    )
    column_index = records.schema.get_field_index("context")
    return (
        records.set_column(
            column_index,
            "context",
            pc.if_else(is_resolved, pa.scalar(None, pa.binary()), contexts),
        ),
        is_resolved,
    )


def _find_duplicate_windows(
    method: DedupStrategy, parcels: pa.Table
) -> tuple[pa.Table, np.ndarray]:
    """Return runs of windows that occur in an earlier document, with their destination shards.

    Contexts are compared in batches of a few lanes (hash sub-buckets). Runs that are already resolved pass through.
    """
    records, shard_ids = unpack_messages(parcels, _CONTEXT_SCHEMA)
    positions = shard_ids << 32 | records["first"].to_numpy()
    window_counts = records["windows"].to_numpy().astype(np.int64)
    is_resolved = records["context"].is_null().to_numpy()
    duplicates = [positions[:0]]
    batch_ids = (
        records["lane"].fill_null(0).to_numpy().astype(np.int64)
        * (1 + records.nbytes // _LANE_BYTES)
        // 256
    )
    for batch_id in np.unique(batch_ids[~is_resolved]):
        indices = np.flatnonzero(~is_resolved & (batch_ids == batch_id))
        batch = records.take(indices)
        contexts = batch["context"].cast(pa.large_binary()).combine_chunks()
        classes = method.classify(
            contexts, window_counts[indices], batch["lead"].to_numpy().astype(np.int64)
        )
        doc_ids = np.repeat(batch["doc_id"].to_numpy(), window_counts[indices])
        duplicates.append(
            concat_ranges(positions[indices], window_counts[indices])[
                _min_doc_id_by_class(classes, doc_ids) < doc_ids
            ]
        )
    starts = np.concatenate(duplicates)
    first, end = merge_spans(starts, starts + 1)
    duplicate_runs = pa.table(
        [first & 0xFFFFFFFF, end - first, np.zeros_like(first)], schema=_RUN_SCHEMA
    )
    resolved_runs = records.select(_RUN_SCHEMA.names).filter(is_resolved)
    return pa.concat_tables([duplicate_runs, resolved_runs]), np.append(
        first >> 32, shard_ids[is_resolved]
    )


def _resolve_back_references(runs: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the spans of duplicate windows, following chained back-references to their origin by pointer jumping."""
    first, window_counts, distance = (
        column.to_numpy().astype(np.int64) for column in runs.sort_by("first").columns
    )
    starts, ends = merge_spans(
        first[distance == 0], (first + window_counts)[distance == 0]
    )
    first, max_ends, distance = (
        first[distance > 0],
        np.maximum.accumulate((first + window_counts)[distance > 0]),
        distance[distance > 0],
    )
    # Where runs overlap, any of their back-references is valid.
    first[1:] = np.maximum(first[1:], max_ends[:-1])
    ref_positions = concat_ranges(first, max_ends - first)
    origins = np.arange(max_ends.max(initial=0), dtype=np.uint32)
    origins[ref_positions] -= np.repeat(distance.astype(np.uint32), max_ends - first)
    while not np.array_equal(
        next_origins := origins[origins[ref_positions]], origins[ref_positions]
    ):
        origins[ref_positions] = next_origins
    ref_positions = ref_positions[
        get_row_indices(np.column_stack([starts, ends]).ravel(), next_origins) % 2 == 0
    ]
    ref_starts, ref_ends = merge_spans(ref_positions, ref_positions + 1)
    return np.append(starts, ref_starts), np.append(ends, ref_ends)


def _iter_batch_slices(count: int) -> Iterator[slice]:
    """Yield batch slices. Contexts overlap heavily, so they are copied in batches to limit memory use."""
    return (
        slice(start, start + _CONTEXT_BATCH_SIZE)
        for start in range(0, count, _CONTEXT_BATCH_SIZE)
    )


def _min_doc_id_by_class(classes: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Return the minimum document id in each item's equivalence class."""
    min_doc_ids = np.full(classes.max(initial=0) + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, classes, doc_ids)
    return min_doc_ids[classes]


def _is_in(keys: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(keys, pa.array(value_set)).to_numpy(zero_copy_only=False)
