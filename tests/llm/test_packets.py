import numpy as np
import pyarrow as pa
import pytest

from troycast.llm.packets import PACKET_SCHEMA, SlotCounts, PacketRouter

COUNT = 14


def make_shard_entries(block):
    """Build three entries per shard for the given block."""
    shards = np.arange(COUNT, dtype=np.int32).repeat(3)
    slots = 1000 * block + np.arange(len(shards))
    return SlotCounts(np.full(len(shards), block, np.int32), shards, slots, slots % 7)


@pytest.mark.parametrize(
    ("max_direct", "packets_per_task"), [(COUNT, COUNT), (COUNT - 1, 4)]
)
def test_entries_are_delivered_exactly_once_and_relays_reduce_packet_count(
    spark, max_direct, packets_per_task
):
    def unpack_with_metadata(key, packets):
        columns = SlotCounts.unpacked(packets)._asdict()
        metadata = {"receiver": key[0].as_py(), "packets": len(packets)}
        columns |= {
            name: np.full(len(columns["slots"]), value)
            for name, value in metadata.items()
        }
        return pa.table(
            {name: column.astype(np.int64) for name, column in columns.items()}
        )

    router = PacketRouter(COUNT, max_direct)
    sent = [router.send(make_shard_entries(block), "shard") for block in range(COUNT)]
    assert set(map(len, sent)) == {packets_per_task}
    packets_df = spark.createDataFrame(pa.concat_tables(sent), PACKET_SCHEMA)
    schema = ", ".join(
        f"{name} bigint" for name in (*SlotCounts._fields, "receiver", "packets")
    )
    rows = (
        router.deliver(packets_df, "shard")
        .applyInArrow(unpack_with_metadata, schema)
        .collect()
    )
    assert all(
        row.receiver == row.shard and row.packets == packets_per_task for row in rows
    )
    expected = [
        entry for block in range(COUNT) for entry in zip(*make_shard_entries(block))
    ]
    assert sorted(row[:4] for row in rows) == expected


def test_empty_input_produces_no_packets_and_counts_saturate():
    entries = make_shard_entries(2)
    router = PacketRouter(COUNT, 1)
    empty_packets = router.send(entries.take(entries.counts < 0), "block")
    assert not len(empty_packets) and not len(SlotCounts.unpacked(empty_packets).slots)
    saturated_packets = router.send(
        entries._replace(counts=entries.counts + 70_000), "shard"
    )
    assert set(SlotCounts.unpacked(saturated_packets).counts) == {0xFFFF}
