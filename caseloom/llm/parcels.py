"""Shuffle many small records cheaply by batching them into one compressed message per sender and receiver."""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from caseloom.llm.arrays import find_run_starts
from caseloom.llm.corpus import group_by_partition_id

MESSAGE_SCHEMA = "receiver int, payload binary"
_ROUTING_FIELDS = [pa.field("to", pa.int32()), pa.field("from", pa.int32())]
# Takes the records at an intermediate hop. Returns the combined records and a mask of those any receiver can process.
Combiner = Callable[[pa.Table], tuple[pa.Table, np.ndarray]]


@dataclass(frozen=True)
class MessageRouter:
    """Route messages among ``groups`` numbered partitions, each sending to at most ``fan_out`` others.

    With more partitions than that, direct messages would shrink to single records. They are routed over multiple hops
    instead, with each hop resolving one more digit of the receiver's id.
    """

    groups: int
    fan_out: int

    def pack(self, records: pa.Table, receivers: np.ndarray, sender: int) -> pa.Table:
        """Add routing columns to ``records`` and serialize them into messages for the first hop."""
        for field, partition_ids in zip(
            _ROUTING_FIELDS, [receivers, np.full(len(records), sender)]
        ):
            records = records.append_column(field, [partition_ids.astype(np.int32)])
        return self._parcels(records, sender, hop=1)

    def deliver(
        self, messages: DataFrame, schema: pa.Schema, combiner: Combiner | None = None
    ) -> DataFrame:
        """Forward messages of records with this ``schema`` until each is addressed to its final receiver.

        If every partition sends the same record, ``combiner`` limits skew by letting only a few reach its receiver.
        """
        for hop in range(2, self._hops + 1):
            messages = self._relay(messages, schema, hop, combiner)
        return messages

    @property
    def _hops(self) -> int:
        return next(
            hops for hops in count(1) if max(self.fan_out, 2) ** hops >= self.groups
        )

    @property
    def _base(self) -> int:
        return next(
            base
            for base in count(int(self.groups ** (1 / self._hops)))
            if base**self._hops >= self.groups
        )

    def _relay(
        self,
        messages: DataFrame,
        schema: pa.Schema,
        hop: int,
        combiner: Combiner | None,
    ) -> DataFrame:
        def forward(key: tuple[pa.Scalar, ...], incoming: pa.Table) -> pa.Table:
            records = _deserialize_records(incoming, schema)
            partition_id = key[0].as_py()
            if combiner:
                records, is_resolved = combiner(records)
                receivers = np.where(
                    is_resolved, np.int32(partition_id), records["to"].to_numpy()
                )
                records = records.set_column(
                    len(schema), _ROUTING_FIELDS[0], [receivers]
                )
            return self._parcels(records, partition_id, hop)

        return group_by_partition_id(
            messages, "receiver", self._base**self._hops
        ).applyInArrow(forward, MESSAGE_SCHEMA)

    def _parcels(self, records: pa.Table, partition_id: int, hop: int) -> pa.Table:
        modulus = self._base**hop
        receivers = (
            partition_id - partition_id % modulus + records["to"].to_numpy() % modulus
        )
        order = np.argsort(receivers, kind="stable")
        starts = find_run_starts(receivers[order])
        compressor = zstandard.ZstdCompressor(level=3)
        offsets = [*starts.tolist(), len(order)]
        payloads = [
            compressor.compress(batch[start:end].serialize())
            for batch in records.take(order).combine_chunks().to_batches()
            for start, end in zip(offsets, offsets[1:])
        ]
        return pa.table(
            {
                "receiver": receivers[order[starts]],
                "payload": pa.array(payloads, pa.binary()),
            }
        )


def unpack_messages(
    messages: pa.Table, schema: pa.Schema
) -> tuple[pa.Table, np.ndarray]:
    """Deserialize delivered ``messages`` and return their records and each record's sender id."""
    records = _deserialize_records(messages, schema)
    return records.select(schema.names), records["from"].to_numpy().astype(np.int64)


def _deserialize_records(messages: pa.Table, schema: pa.Schema) -> pa.Table:
    routed_schema = pa.schema([*schema, *_ROUTING_FIELDS])
    decompressor = zstandard.ZstdDecompressor()
    batches = [
        pa.ipc.read_record_batch(
            pa.py_buffer(decompressor.decompress(payload)), routed_schema
        )
        for payload in messages["payload"].to_numpy()
    ]
    return pa.Table.from_batches(batches, routed_schema).combine_chunks()
