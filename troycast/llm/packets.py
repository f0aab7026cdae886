"""Shuffle packed counts between the blocks of a corpus and the shards that aggregate them.

The exchange is all-to-all. With n blocks and n shards, one packet per pair produces n * n rows and
shuffle blocks, which shrink to single entries as the corpus grows. For large n, both sides are
therefore split into about sqrt(n) groups, and a *relay* handles each pair of groups: it collects a
packet from each sender in one group and emits one for each receiver in the other. No task then
sends or receives more than sqrt(n) packets, and a relay holds about as much data as a block, at the
cost of one extra shuffle.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from troycast.llm.arrays import run_start_mask
from troycast.llm.partitioning import group_by_shard

# The "lanes" column run-length encodes the (block, shard) pairs of the entries.
PACKET_SCHEMA = "target int, lanes binary, slots binary, counts binary"

# Up to this many blocks, the direct packets of a full block are still a few kilobytes each.
MAX_DIRECT = 4096

Receiver = Literal["block", "shard"]
_LANE_DTYPE = np.dtype([("block", "<i4"), ("shard", "<i4"), ("size", "<i4")])


class SlotCounts(NamedTuple):
    """Counts keyed by the low 32 bits of their slots. Packed counts saturate at 65,535."""

    block: np.ndarray
    shard: np.ndarray
    slots: np.ndarray
    counts: np.ndarray

    @classmethod
    def unpacked(cls, packets: pa.Table) -> SlotCounts:
        """Decode packets and concatenate their entries in order."""
        runs, slots, counts = (
            np.frombuffer(b"".join(packets[name].to_pylist()), dtype)
            for name, dtype in {
                "lanes": _LANE_DTYPE,
                "slots": "<u4",
                "counts": "<u2",
            }.items()
        )
        sizes = runs["size"]
        return cls(
            runs["block"].repeat(sizes), runs["shard"].repeat(sizes), slots, counts
        )

    def packed(self, targets: np.ndarray) -> pa.Table:
        """Encode one packet per run of equal targets, which must not split a (block, shard) run."""
        run_starts = np.flatnonzero(
            run_start_mask(self.block) | run_start_mask(self.shard)
        )
        run_offsets = np.append(run_starts, len(targets))
        runs = np.rec.fromarrays(
            [self.block[run_starts], self.shard[run_starts], np.diff(run_offsets)],
            _LANE_DTYPE,
        )
        packet_starts = np.flatnonzero(run_start_mask(targets[run_starts]))
        packet_offsets = np.append(packet_starts, len(run_starts))
        return pa.table(
            {
                "target": targets[run_starts[packet_starts]].astype(np.int32),
                "lanes": _split_to_binary_array(runs, packet_offsets),
                "slots": _split_to_binary_array(
                    self.slots.astype("<u4"), run_offsets[packet_offsets]
                ),
                "counts": _split_to_binary_array(
                    np.minimum(self.counts, 0xFFFF).astype("<u2"),
                    run_offsets[packet_offsets],
                ),
            }
        )

    def take(self, indexer: np.ndarray) -> SlotCounts:
        """Select entries by index array or boolean mask."""
        return SlotCounts(*(column[indexer] for column in self))

    def sorted_by(self, field: Receiver) -> SlotCounts:
        """Return the entries stably sorted by block or shard."""
        return self.take(np.argsort(getattr(self, field), kind="stable"))


@dataclass(frozen=True)
class PacketRouter:
    """Routes packets between ``count`` blocks and as many shards. Relays do not affect results."""

    count: int
    max_direct: int = MAX_DIRECT

    def send(self, entries: SlotCounts, receiver: Receiver) -> pa.Table:
        """Pack a task's entries for their first hop. Pre-sort by receiver to emit fewer rows."""
        if self.count <= self.max_direct:
            return entries.packed(getattr(entries, receiver))
        group_size = self._group_size
        return entries.packed(
            entries.block // group_size * group_size + entries.shard // group_size
        )

    def deliver(self, packets: DataFrame, receiver: Receiver) -> GroupedData:
        """Shuffle packets to their receivers, with one receiver per task."""

        def relay(incoming: pa.Table) -> pa.Table:
            entries = SlotCounts.unpacked(incoming).sorted_by(receiver)
            return entries.packed(getattr(entries, receiver))

        if self.count > self.max_direct:
            packets = group_by_shard(
                packets, self._group_size**2, "target"
            ).applyInArrow(relay, PACKET_SCHEMA)
        return group_by_shard(packets, self.count, "target")

    @property
    def _group_size(self) -> int:
        return math.isqrt(self.count - 1) + 1


def _split_to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    chunks = [values[start:end].tobytes() for start, end in pairwise(offsets.tolist())]
    return pa.array(chunks, pa.binary())
