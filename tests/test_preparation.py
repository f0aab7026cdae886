"""Tests for building panels, features and splits from raw feeds. All quotes are synthetic."""

from pathlib import Path

import pyarrow.compute as pc
import pytest
from pytest import approx

from tests.support import (
    ARRIVAL_TIMESTAMP,
    assert_same_rows,
    column,
    make_df,
    month,
    to_records,
    read_job_report,
    run_reference_sql,
    read_table_rows,
    write_tables,
)
from troycast.domain import INDICATORS, LABEL, PREDICTORS
from troycast.operators import features, quotes
from troycast.operators.frames import derive
from troycast.plans import exports, gaps
from troycast.plans import features as feature_jobs
from troycast.plans.inputs import load_panel, load_splits
from troycast.sources.folders import read_json
from troycast.sources.outputs import JobOutput
from troycast.sources.tables import SCHEMAS


def make_quote_rows(records):
    """Build feed rows from ``(instrument, date, price, open, high, low)`` tuples.

    Trailing fields may be omitted.
    """
    names = ("instrument_id", "quote_date", *quotes.PRICE_COLUMNS)
    return [dict(zip(names, record), quote_id=i) for i, record in enumerate(records)]


def make_quote_feed_df(spark, records):
    return make_df(spark, SCHEMAS["price_quotes"], make_quote_rows(records))


@pytest.fixture(scope="module")
def three_instruments(spark, tiny_dir, tmp_path_factory):
    """Write feeds where instrument 1 is valid, 2 has a price crash and 3 has no market indicators."""
    prices = {
        1: lambda i: 300 + i,
        2: lambda i: 900 + i if i < 9 else 300 + i,
        3: lambda _: 300,
    }
    records = [
        (instrument, f"{month(i, 1975):%m-%d-%Y}", str(price(i)))
        for instrument, price in prices.items()
        for i in range(1, 612)
    ]
    observations = [
        (name, str(month(i, 1975)), 1.0 + i)
        for name in INDICATORS[:4]
        for i in range(3)
    ]
    observations += [("cpi", "pending", 1.0), ("cpi", "1975-04-01", None)]
    return write_tables(
        tmp_path_factory.mktemp("feeds"),
        price_quotes=make_quote_rows([*records, (1, "Date", "300")]),
        indicator_obs=[
            (i, 1, *row, ARRIVAL_TIMESTAMP) for i, row in enumerate(observations)
        ],
        instruments=[(1, "A", None, 1), (2, "B", None, 1), (3, "C", None, 2)],
        series_catalog=read_table_rows(tiny_dir, "series_catalog"),
    )


def test_price_repair(spark):
    cases = {
        ("1-1-2010", "200"): (200, "kept"),
        ("1-1-2010", "18", "300", "500", "5000"): (400, "fallback"),
        ("1-1-2010", "18", "100", "100", "100"): (None, "unusable"),
        ("1-1-2010", None, "100", "100", "100"): (100, "fallback"),
        ("12-31-1999", "2500"): (None, "unusable"),
        ("1-1-2000", "2500"): (2500, "kept"),
        ("2010-01-01", "300"): (None, "bad_date"),
    }
    feed = make_quote_feed_df(spark, [(1, *record) for record in cases])
    repaired = quotes.with_ounce_price(quotes.with_quote_day(feed)).orderBy("quote_id")
    assert [(row.ounce_price, row.outcome) for row in repaired.collect()] == list(
        cases.values()
    )


def test_dates_are_recovered_only_above_ten_percent_failure_rate(spark):
    records = [
        (bad_count, "2 - 1 - 2020" if i < bad_count else "1-1-2020", "300")
        for bad_count in (1, 2)
        for i in range(10)
    ]
    feed = make_quote_feed_df(spark, records)
    parsed = quotes.with_quote_day(feed).filter("quote_date LIKE '2%'")
    assert {(r.instrument_id, r.recovered, r.quote_day) for r in parsed.collect()} == {
        (1, False, None),
        (2, True, month(1)),
    }
    monthly_counts = quotes.aggregate_quotes_by_month(feed).select(
        "instrument_id", "month_start", "quote_count", "bad_dates"
    )
    assert set(map(tuple, monthly_counts.collect())) == {
        (1, month(0), 9, 0),
        (1, month(1), 0, 1),
        (2, month(0), 8, 0),
        (2, month(1), 2, 0),
    }


def test_stale_price_stays_exactly_constant_regardless_of_quote_count(spark):
    records = [
        (1, f"{month_no}-1-2020", "1482.3")
        for month_no in range(1, 13)
        for _ in range(month_no)
    ]
    prices = quotes.monthly_prices(
        quotes.aggregate_quotes_by_month(make_quote_feed_df(spark, records))
    )
    assert set(column(prices, "price_per_gram")) == {1482.3 / 31.1035}


def test_predictors_have_no_lookahead(spark, tiny_dir):
    panel = load_panel(spark, tiny_dir)
    cutoff_filter = "month_start <= '2015-06-01'"
    expected = features.with_measures(panel).filter(cutoff_filter).drop(LABEL)
    assert_same_rows(
        features.with_measures(panel.filter(cutoff_filter)).drop(LABEL), expected
    )


def test_feature_and_sparse_row_jobs_reconcile_row_counts(spark, odd_dir, out_dir):
    panel_count = run_reference_sql("panel", odd_dir).num_rows
    months = column(
        feature_jobs.build_feature_table(spark, odd_dir, out_dir), "month_start"
    )
    assert read_job_report(out_dir, "build_feature_table")["features"] == {
        "rows": len(months),
        "dropped_as_incomplete": panel_count - len(months),
        "first_month": str(months[0]),
        "last_month": str(months[-1]),
    }
    retained_count = gaps.drop_sparse_rows(spark, odd_dir, out_dir).count()
    assert (
        read_job_report(out_dir, "drop_sparse_rows")["panel"]["dropped"]
        == panel_count - retained_count
    )


def test_each_split_can_be_read_independently(spark, tiny_dir, out_dir):
    feature_jobs.split_by_time(spark, tiny_dir, out_dir)
    val_df = spark.read.parquet(f"{out_dir}/splits/split_name=val")
    assert LABEL in val_df.columns
    assert read_job_report(out_dir, "split_by_time")["splits"]["val"] == {
        "rows": val_df.count(),
        "first_month": "2020-01-01",
        "last_month": "2022-12-01",
    }
    assert read_json(spark, f"{out_dir}/predictors.json") == list(PREDICTORS)


def test_rejects_splits_with_label_leakage(spark, tiny_dir, out_dir):
    leaky_df = derive(
        load_splits(spark, tiny_dir), price_next="price_per_gram * exp(return_next)"
    )
    with pytest.raises(ValueError, match="price_next"):
        feature_jobs.publish_splits(JobOutput(spark, "job", out_dir), leaky_df)
    assert not Path(out_dir).exists()


def test_exported_files_have_headers_ascending_months_and_explicit_nulls(
    spark, odd_dir, out_dir
):
    for _ in range(2):
        exported = exports.export_panel_csv(spark, odd_dir, out_dir)
    expected = run_reference_sql("export_panel_csv", odd_dir)
    assert sorted(map(repr, to_records(exported))) == sorted(
        map(repr, to_records(expected))
    )
    for part in Path(out_dir, "panel_csv").glob("*.csv"):
        header, *lines = part.read_text().splitlines()
        assert header.split(",") == exported.columns
        keys = [(int(line.split(",")[0]), line.split(",")[1]) for line in lines]
        assert keys == sorted(keys)
        assert '""' not in "".join(lines)

    exports.export_panel_json(spark, odd_dir, out_dir)
    text = "".join(
        part.read_text() for part in Path(out_dir, "panel_json").glob("*.json")
    )
    assert '"price":null' in text and '"JPY":null' in text and "NaN" not in text
