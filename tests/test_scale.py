"""Tests that query plans scale to large, skewed inputs."""

import re
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, read_table_rows, write_tables
from troycast.jobs import all_jobs, writes_output
from troycast.operators import panel
from troycast.operators.features import feature_table
from troycast.operators.joins import Lookup, salted_join
from troycast.plans import checks, forecasts
from troycast.plans.following import IncrementalDownloadProcessor
from troycast.plans.inputs import Feeds, load_splits
from troycast.sources.outputs import JobOutput
from troycast.sources.tables import read_table

JOBS = all_jobs()
LAZY_JOBS = [name for name, job in JOBS.items() if not writes_output(job)] + [
    "backtest_releases"
]

# Only tree model scoring needs Python workers.
SCORING_JOBS = {
    "approx_error_quantiles",
    "audit_forecast_answers",
    "backtest_table",
    "compounded_forecast_answers",
    "early_stopping_round",
    "evaluate_forecasts",
    "multi_horizon_backtest",
    "recursive_forecast_paths",
    "score_models",
}


@pytest.fixture(scope="module")
def cluster_like(spark):
    """Return a session with automatic broadcast joins and adaptive query execution disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def written_plans(plan_of, monkeypatch):
    """Record job writes and return a function that gets their query plans by table name."""
    written_dfs, original_write = {}, JobOutput.write

    def record_write(output, name, df, *args, **kwargs):
        written_dfs[name] = df
        return original_write(output, name, df, *args, **kwargs)

    monkeypatch.setattr(JobOutput, "write", record_write)
    return lambda: {name: plan_of(df) for name, df in written_dfs.items()}


def parse_plan_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def scanned_tables(plan):
    return sorted(re.findall(r"Location: .*/(\w+)\.parquet", plan))


def test_features_use_one_scan_one_sort_and_one_window(cluster_like, tiny_dir, plan_of):
    plan = plan_of(load_splits(cluster_like, tiny_dir))
    operators = parse_plan_operators(plan)
    assert [
        operators.count(name) for name in ("Scan", "Exchange", "Sort", "Window")
    ] == [1, 2, 1, 1]
    assert "usd_" not in plan and "received_at" not in plan


@pytest.mark.parametrize(
    "name", ["backtest_table", "early_stopping_round", "walk_forward_ridge"]
)
def test_date_bounded_jobs_push_down_month_filter(
    cluster_like, tiny_dir, plan_of, name
):
    plan = plan_of(JOBS[name](cluster_like, tiny_dir))
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(month_start", plan)


def test_panel_scans_each_feed_once_and_never_shuffles_raw_text(
    cluster_like, tiny_dir, plan_of
):
    plan = plan_of(Feeds.read(cluster_like, tiny_dir).panel())
    feeds = [name for name in scanned_tables(plan) if name != "instruments"]
    assert feeds == ["indicator_obs", "price_quotes"]
    market_shuffles = re.findall(
        r"Input (.*)\nArguments: hashpartitioning\(market_id", plan
    )
    assert market_shuffles and not any(
        "instrument_id" in columns for columns in market_shuffles
    )
    assert re.search(r"PushedFilters: .*In\(series_name", plan)
    shuffle_inputs = " ".join(re.findall(r"\) Exchange\nInput .*", plan))
    assert shuffle_inputs and not re.search(
        "quote_date|open_price|observation_date", shuffle_inputs
    )


def test_quality_gate_writes_all_rows_in_one_pass(
    cluster_like, tiny_dir, written_plans
):
    checks.panel_quality_gate(cluster_like, tiny_dir)
    assert sum(map(scanned_tables, written_plans().values()), []) == ["stored_panels"]


def test_salted_join_spreads_hot_key_across_partitions(cluster_like):
    df = cluster_like.range(60_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS k")
    joined = salted_join(
        df, cluster_like.range(60_000).selectExpr("id AS k"), ["k"], "id"
    )
    partition_sizes = [
        row["count"] for row in joined.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 60_000
    assert max(partition_sizes) < 2 * 60_000 / len(partition_sizes)


def test_skewed_market_is_spread_across_partitions(cluster_like, monkeypatch):
    monkeypatch.setattr(panel, "MAX_BROADCAST_ROWS", 0)
    df = cluster_like.range(60_000).selectExpr(
        "id AS instrument_id",
        "if(id % 3 = 0, 0, id) AS market_id",
        "DATE '2020-01-01' month_start",
    )
    indicators = df.drop("instrument_id").distinct().selectExpr("*", "1D AS cpi")
    joined = panel.attach_indicators(df.drop("market_id"), df, indicators)
    partition_sizes = [
        row[1] for row in joined.groupBy(F.spark_partition_id()).sum("cpi").collect()
    ]
    assert sum(partition_sizes) == 60_000
    assert max(partition_sizes) < 2 * 60_000 / len(partition_sizes)


def test_small_market_is_not_replicated_per_instrument(cluster_like, monkeypatch):
    monkeypatch.setattr(panel, "MAX_BROADCAST_ROWS", 0)
    df = cluster_like.range(500).selectExpr(
        "id AS instrument_id", "id % 5 AS market_id", "DATE '2020-01-01' month_start"
    )
    indicators = (
        df.drop("instrument_id").distinct().selectExpr("*", "double(market_id) AS cpi")
    )
    joined = panel.attach_indicators(df.drop("market_id"), df, indicators)
    partition_counts = (
        joined.groupBy("market_id", "cpi", F.spark_partition_id()).count().collect()
    )
    actual = sorted((row.market_id, row.cpi, row["count"]) for row in partition_counts)
    assert actual == [(market, market, 100) for market in range(5)]


def test_salted_panel_matches_broadcast_panel_without_rescanning_quotes(
    spark, tiny_dir, plan_of, monkeypatch
):
    feeds = Feeds.read(spark, tiny_dir)
    broadcast = feeds.panel()
    monkeypatch.setattr(panel, "MAX_BROADCAST_ROWS", 0)
    salted = feeds.panel()
    assert "salt" in plan_of(salted) and not scanned_tables(plan_of(salted))
    assert_same_rows(salted, broadcast)


def test_forecast_service_builds_panel_once(cluster_like, tiny_dir, plan_of):
    requests = forecasts.validate_forecast_requests(cluster_like, tiny_dir)
    plan = plan_of(forecasts.load_live_service(cluster_like, tiny_dir).answer(requests))
    assert len(re.findall(r"Location: .*stored_panels", plan)) == 1


@pytest.mark.parametrize("name", ["build_feature_table", "fit_ridge_per_instrument"])
def test_instrument_result_is_independent_of_other_instruments(
    spark, tiny_dir, tmp_path, name
):
    instrument_rows = [
        row
        for row in read_table_rows(tiny_dir, "stored_panels")
        if row["instrument_id"] == 2
    ]
    isolated_df = JOBS[name](
        spark, write_tables(tmp_path, stored_panels=instrument_rows[::-1])
    )
    assert not isolated_df.isEmpty()
    assert_same_rows(
        isolated_df, JOBS[name](spark, tiny_dir).filter("instrument_id = 2")
    )


def test_download_batch_leaves_no_temporary_panel_copy_on_disk(
    spark, tiny_dir, out_dir
):
    def list_temp_files():
        block_manager = (
            spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
        )
        roots = [
            spark.conf.get("spark.checkpoint.dir"),
            *block_manager.localDirsString(),
        ]
        return {
            path for root in roots for path in Path(root).rglob("*") if path.is_file()
        }

    processor = IncrementalDownloadProcessor(
        JobOutput(spark, "follow_downloads", out_dir), tiny_dir
    )
    all_instruments = Lookup(processor.feeds.instruments.rows.select("instrument_id"))
    files_before = list_temp_files()
    processor._update(all_instruments)
    leftover_bytes = sum(
        path.stat().st_size for path in list_temp_files() - files_before
    )
    assert leftover_bytes < 8 * processor.panel.read().count()


def test_forecast_service_shuffles_stored_history_once(
    cluster_like, tiny_dir, out_dir, plan_of
):
    requests = forecasts.validate_forecast_requests(cluster_like, tiny_dir)
    live_service = forecasts.load_live_service(cluster_like, tiny_dir)
    live_service.history.write.parquet(out_dir)
    stored_service = replace(live_service, history=cluster_like.read.parquet(out_dir))
    responses = stored_service.narrowed_to(requests).answer(requests)
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", plan_of(responses))
    assert (
        sum(
            "month_start#" in columns or "hit#" in columns for columns in shuffle_inputs
        )
        == 1
    )
    select_exprs = (
        "request_id",
        "status",
        "prediction",
        "to_json(fx_rates) AS fx_rates",
    )
    assert_same_rows(
        responses.selectExpr(*select_exprs),
        live_service.answer(requests).selectExpr(*select_exprs),
    )
