"""Count shingle frequencies across a corpus and compute signatures for each distinct text.

One row per shingle would shuffle many times the corpus size. Instead, distinct texts are
hash-partitioned into blocks of bounded size. Each block pre-aggregates its shingle counts and sends
them in ``packets`` to shards, which sum them and return the few shingles that occur more than once.

Shingles are counted by *slot*: their shard plus 32 bits of their hash. The shard count scales with
the corpus, so the slot collision rate stays at about one in a thousand. Collisions can only
overestimate a frequency, which adds a redundant signature but never loses a match.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from troycast.llm.arrays import run_start_mask, slice_text_batches
from troycast.llm.packets import PACKET_SCHEMA, SlotCounts, PacketRouter
from troycast.llm.signatures import (
    SimilaritySettings,
    compute_parity_bitmap,
    compute_prefix_signatures,
    compute_shingle_sets,
)
from troycast.operators.frames import derive

_INDEX_SCHEMA = """
    digest binary, node bigint, size bigint, shared array<bigint>, signatures array<bigint>,
    reaches array<bigint>, bitmap array<bigint>"""
_MAX_SEEN_DIGESTS = 1 << 20


def index_texts(
    texts: DataFrame, router: PacketRouter, similarity: SimilaritySettings
) -> DataFrame:
    """Build an index with one row per distinct text from ``digest`` and ``text`` columns.

    Each row has a unique ``node`` id, the shingle set ``size``, and its ``signatures`` with their
    maximum match sizes (``reaches``). Rows with signatures also store the tokens that may occur in
    other texts, as ``shared`` and as a ``bitmap``. Texts with more frequent shingles get lower ids,
    so the lowest id in a cluster identifies its most representative text.
    """
    num_blocks = router.count

    def count_block(key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
        slots = _compute_slots(
            np.concatenate(_shingle_block(block, similarity)), num_blocks
        )
        slots.sort()
        starts = np.flatnonzero(run_start_mask(slots))
        slots, counts = slots[starts], np.diff(starts, append=len(slots))
        block_ids = np.full(len(slots), key[0].as_py(), np.int32)
        shard_ids = (slots >> 32).astype(np.int32)
        return router.send(SlotCounts(block_ids, shard_ids, slots, counts), "shard")

    def count_shard(partial_counts: pa.Table) -> pa.Table:
        return router.send(
            _count_repeated_slots(SlotCounts.unpacked(partial_counts)), "block"
        )

    def index_block(
        key: tuple[pa.Scalar, ...], block: pa.Table, global_counts: pa.Table
    ) -> pa.Table:
        return _index_block(
            key[0].as_py(),
            block.sort_by("digest"),
            global_counts,
            num_blocks,
            similarity,
        )

    locally_deduped = texts.select("digest", "text").mapInArrow(
        _deduplicate_partition, "digest binary, text string"
    )
    bucketed = derive(
        locally_deduped, block=f"int(pmod(xxhash64(digest), {num_blocks}))"
    )
    texts_by_block = (
        bucketed.repartitionById(num_blocks, "block").distinct().groupBy("block")
    )
    partial_counts = router.deliver(
        texts_by_block.applyInArrow(count_block, PACKET_SCHEMA), "shard"
    )
    global_counts = router.deliver(
        partial_counts.applyInArrow(count_shard, PACKET_SCHEMA), "block"
    )
    return texts_by_block.cogroup(global_counts).applyInArrow(
        index_block, _INDEX_SCHEMA
    )


def _deduplicate_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate within a partition so that a heavily duplicated text does not skew its block."""
    seen: set[bytes] = set()
    for batch in batches:
        row_by_digest = {
            digest: row for row, digest in enumerate(batch["digest"].to_pylist())
        }
        yield batch.take(
            pa.array(
                [row_by_digest[digest] for digest in row_by_digest.keys() - seen],
                pa.int64(),
            )
        )
        if len(seen) < _MAX_SEEN_DIGESTS:
            seen.update(row_by_digest)


def _shingle_block(block: pa.Table, similarity: SimilaritySettings) -> list[np.ndarray]:
    chunks = slice_text_batches(block.to_batches())
    return [
        shingles
        for chunk in chunks
        for shingles in compute_shingle_sets(chunk["text"], similarity.shingle_words)
    ]


def _compute_slots(tokens: np.ndarray, num_shards: int) -> np.ndarray:
    """Replace each token's high 32 bits with the shard id they map to, keeping its low 32 bits."""
    return ((tokens >> 32) * num_shards >> 32 << 32) | (tokens & 0xFFFFFFFF)


def _count_repeated_slots(partial_counts: SlotCounts) -> SlotCounts:
    """Return a shard's entries whose slot occurs more than once, with their corpus-wide counts."""
    slots = partial_counts.slots
    counts = partial_counts.counts
    sorted_keys = np.sort(
        slots.astype(np.uint64) << 32 | np.arange(len(slots), dtype=np.uint64)
    )
    order = sorted_keys.astype(np.uint32)
    starts = np.flatnonzero(run_start_mask(sorted_keys >> 32))
    sums = np.add.reduceat(counts[order], starts, dtype=np.int64)
    totals = np.empty(len(slots), np.int64)
    totals[order] = np.repeat(sums, np.diff(starts, append=len(slots)))
    return partial_counts._replace(counts=totals).take(totals > 1)


def _index_block(
    block_id: int,
    block: pa.Table,
    global_counts: pa.Table,
    num_shards: int,
    similarity: SimilaritySettings,
) -> pa.Table:
    _, shard_ids, low_bits, totals = SlotCounts.unpacked(global_counts).sorted_by(
        "shard"
    )
    repeated_slots = np.append(
        shard_ids.astype(np.uint64) << 32 | low_bits, ~np.uint64(0)
    )
    totals = np.append(totals, 1)
    sizes = []
    rarity_scores = []
    array_columns = {"shared": [], "signatures": [], "reaches": [], "bitmap": []}
    for tokens in _shingle_block(block, similarity):
        slots = _compute_slots(tokens, num_shards)
        indices = np.searchsorted(repeated_slots, slots)
        frequencies = np.where(repeated_slots[indices] == slots, totals[indices], 1)
        signatures, size_bounds = compute_prefix_signatures(
            tokens, frequencies, similarity
        )
        shared = tokens[frequencies > 1] if len(signatures) else tokens[:0]
        bitmap = compute_parity_bitmap(shared) if len(signatures) else shared
        sizes.append(len(tokens))
        rarity_scores.append(
            int(127 * np.sqrt(np.mean(1 / frequencies))) if len(signatures) else 127
        )
        for column, values in zip(
            array_columns.values(), (shared, signatures, size_bounds, bitmap)
        ):
            column.append(values.view(np.int64))
    return pa.table(
        {
            "digest": block["digest"],
            "node": np.array(rarity_scores) << 56
            | block_id << 28
            | np.arange(len(block)),
            "size": pa.array(sizes, pa.int64()),
            **{
                name: pa.array(column, pa.list_(pa.int64()))
                for name, column in array_columns.items()
            },
        }
    )
