"""Each data quality check passes at its threshold and triggers just beyond it."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.support import assert_same_rows, make_df, month, read_table_rows
from troycast.domain import MonthRange
from troycast.operators import quality
from troycast.plans.checks import panel_quality_gate

PANEL_SCHEMA = (
    "instrument_id bigint, month_start date, price_per_gram double, copies bigint"
)
FIVE_MONTHS = MonthRange(month(0), month(4))


def get_check_statuses(spark, check, *price_series):
    """Return the check status of each series, given as a price list or a dict by month index."""
    rows = [
        (instrument, month(month_no), price, 1)
        for instrument, prices in enumerate(price_series)
        for month_no, price in (
            prices.items() if isinstance(prices, dict) else enumerate(prices)
        )
    ]
    results = quality.run_check(make_df(spark, PANEL_SCHEMA, rows), check)
    return [row.status for row in sorted(results.collect())]


def test_extreme_drops_allows_exactly_50_percent(spark):
    statuses = get_check_statuses(
        spark,
        quality.extreme_drops(),
        [100, 50],
        [100, 49],
        [1, 99],
        {0: 100, 2: 1},
        [-4, 1],
    )
    assert statuses == ["pass", "fail", "pass", "pass", "pass"]


def test_price_floor_is_inclusive(spark):
    assert get_check_statuses(
        spark, quality.price_floor(), [1, None], [0.99], [None]
    ) == ["pass", "fail", "pass"]


def test_flat_prices_allows_up_to_60_months(spark):
    statuses = get_check_statuses(
        spark, quality.flat_prices(), [7] * 60, [7] * 61, [7] * 60 + [None]
    )
    assert statuses == ["pass", "fail", "pass"]


def test_exactly_80_percent_distinct_prices_pass(spark):
    check = quality.range_variation({"early 2020": FIVE_MONTHS})
    statuses = get_check_statuses(
        spark, check, [1, 2, 3, 4, 4], [1, 2, 3, 3, None], {9: 1, 10: 1}
    )
    assert statuses == ["pass", "warn", "pass"]


def test_timeline_warns_on_interior_gaps_and_fails_on_truncated_series(spark):
    statuses = get_check_statuses(
        spark, quality.timeline(FIVE_MONTHS), [1] * 5, {-1: 1, 7: 1}, [1] * 4
    )
    assert statuses == ["pass", "warn", "fail"]


def test_unique_months_counts_all_rows_of_duplicated_month(spark):
    panel = make_df(spark, PANEL_SCHEMA, [(1, month(0), 1.0, 3), (1, month(1), 1.0, 1)])
    assert tuple(
        quality.run_check(panel, quality.unique_months(), keys=[]).first()
    ) == (4, 1, 3, "fail")


positions = st.one_of(
    st.integers(-(2**63), 2**63 - 1),
    *(
        st.integers(boundary - 4, boundary + 4)
        for boundary in (0, 2**13, 2**14, 2**30, 2**47, -(2**47))
    ),
)


@given(
    st.dictionaries(
        positions, st.tuples(st.integers(1, 3), st.integers(0, 5)), min_size=60
    )
)
def test_out_of_order_count_is_exact_across_block_boundaries(spark, rows):
    expected = []
    for instrument in {instrument for instrument, _ in rows.values()}:
        sorted_rows = sorted(
            (row_id, month_no)
            for row_id, (key, month_no) in rows.items()
            if key == instrument
        )
        out_of_order_ids = [
            row_id
            for (_, prev_month_no), (row_id, month_no) in zip(
                sorted_rows, sorted_rows[1:]
            )
            if month_no < prev_month_no
        ]
        expected.append(
            dict(
                instrument_id=instrument,
                backward_steps=len(out_of_order_ids),
                first_row_id=min(out_of_order_ids, default=None),
            )
        )
    stored_rows = [
        (row_id, instrument, month(month_no))
        for row_id, (instrument, month_no) in rows.items()
    ]
    df = make_df(
        spark, "row_id bigint, instrument_id bigint, month_start date", stored_rows
    )
    assert_same_rows(quality.count_out_of_order_rows(df), expected)


def test_quality_gate_routes_each_row_to_exactly_one_table(spark, small_dir, out_dir):
    results = panel_quality_gate(spark, small_dir, out_dir).collect()
    failed_ids = {row.instrument_id for row in results if row.status == "fail"}
    assert 0 < len(failed_ids) < len(results)
    rows = read_table_rows(small_dir, "stored_panels")
    for name, is_quarantine in (("published", False), ("quarantined", True)):
        written = spark.read.parquet(f"{out_dir}/gated/outcome={name}").toArrow()
        expected = [
            row["row_id"]
            for row in rows
            if (row["instrument_id"] in failed_ids) == is_quarantine
        ]
        assert sorted(written["row_id"].to_pylist()) == sorted(expected)

    published = spark.read.parquet(f"{out_dir}/gated/outcome=published").toPandas()
    assert published.groupby("instrument_id").month_start.is_monotonic_increasing.all()
    findings = spark.read.parquet(f"{out_dir}/findings").collect()
    assert len(findings) == 7 * len(results)
    floor_failures = [
        row
        for row in findings
        if (row.check_name, row.status) == ("check_price_floor", "fail")
    ]
    assert floor_failures and all(
        row.observed < row.threshold == 1 for row in floor_failures
    )


def test_rejects_forbidden_columns(spark):
    with pytest.raises(ValueError, match="date"):
        quality.validate_columns_absent(make_df(spark, "date string", []), ["date"])
