"""Test exactly-once results across stream restarts, and retractions caused by late data."""

import os
import shutil
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import make_arrow_table, assert_matches_sql, month
from troycast.sources.tables import SCHEMAS
from troycast.streaming.alerts import stream_panel_alerts
from troycast.streaming.indicators import stream_indicator_months
from troycast.streaming.prices import stream_monthly_prices


def deliver(data_dir, table, rows):
    """Append a Parquet file to an input table's directory."""
    table_dir = Path(data_dir, f"{table}.parquet")
    table_dir.mkdir(exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    pq.write_table(
        make_arrow_table(SCHEMAS[table], rows), table_dir / f"{file_index}.parquet"
    )
    # Backdate each file to a year before the previous one to simulate late arrival.
    mtime = time.time() - file_index * 365 * 86_400
    os.utime(table_dir / f"{file_index}.parquet", (mtime, mtime))


def copy_tables_except(table, source_dir, tmp_path):
    """Copy all input tables except ``table`` and return the new directory."""
    ignored = shutil.ignore_patterns(f"{table}.parquet")
    return str(shutil.copytree(source_dir, tmp_path / "tables", ignore=ignored))


def delete_last_commit(out_dir):
    """Delete the last checkpoint commit to simulate a crash right after the sink write."""
    (commits_dir,) = Path(out_dir).glob("checkpoints/*/commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def test_single_file_spans_multiple_batches_and_is_not_reprocessed(
    spark, odd_dir, out_dir
):
    for _ in range(2):
        stream_panel_alerts(spark, odd_dir, out_dir)
        commits = Path(out_dir).glob("checkpoints/*/commits/[0-9]*")
        assert sorted(path.name for path in commits) == ["0", "1", "2"]


def test_single_file_source_allows_appends_but_rejects_deletes(
    spark, odd_dir, tmp_path, out_dir
):
    feed_path = tmp_path / "price_quotes.parquet"
    quotes = pq.read_table(Path(odd_dir, feed_path.name))
    for rows in (quotes[:500], quotes):
        pq.write_table(rows, feed_path)
        prices_df = stream_monthly_prices(spark, str(tmp_path), out_dir)
    assert_matches_sql(prices_df, "stream_monthly_prices", odd_dir)
    pq.write_table(quotes[1:], feed_path)
    with pytest.raises(ValueError, match="lost rows"):
        stream_monthly_prices(spark, str(tmp_path), out_dir)


def test_local_session_defaults_to_one_rocksdb_partition_per_core(
    spark, tiny_dir, out_dir
):
    session = spark.newSession()
    session.conf.unset("spark.sql.shuffle.partitions")
    stream_monthly_prices(session, tiny_dir, out_dir)
    partitions = list(Path(out_dir).glob("checkpoints/*/state/0/[0-9]*"))
    assert len(partitions) == spark.sparkContext.defaultParallelism
    assert session.conf.get("spark.sql.shuffle.partitions", None) is None
    (offsets_file,) = Path(out_dir).glob("checkpoints/*/offsets/0")
    assert "RocksDBStateStoreProvider" in offsets_file.read_text()
    assert all(list(partition.glob("*.changelog")) for partition in partitions)


def test_late_row_retracts_next_month_alert(spark, tmp_path, out_dir):
    def ingest_and_get_alerts(*rows):
        deliver(tmp_path, "stored_panels", rows)
        alerts_df = stream_panel_alerts(spark, str(tmp_path), out_dir)
        return {tuple(row)[1:] for row in alerts_df.collect()}

    price_drop_rows = [(5, 1, month(0), 100.0), (6, 1, month(1), 25.0)]
    assert ingest_and_get_alerts(*price_drop_rows) == {(month(1), "extreme_drop", -75)}
    assert ingest_and_get_alerts((4, 1, month(0), 0.5)) == {
        (month(0), "below_floor", 0.5),
        (month(0), "repeated_month", 2),
    }


def test_late_null_observation_deletes_month_of_daily_series(
    spark, odd_dir, tmp_path, out_dir
):
    data_dir = copy_tables_except("indicator_obs", odd_dir, tmp_path)

    def ingest_and_get_values(obs_id, value):
        series = enumerate(["cpi", "usd_jpy"], obs_id)
        deliver(
            data_dir,
            "indicator_obs",
            [(i, 1, s, "2020-01-31", value) for i, s in series],
        )
        monthly_df = stream_indicator_months(spark, data_dir, out_dir)
        return {row.series_name: row.monthly_value for row in monthly_df.collect()}

    assert ingest_and_get_values(10, 7.0) == {"cpi": 7, "usd_jpy": 7}
    assert ingest_and_get_values(1, None) == {"cpi": None}
