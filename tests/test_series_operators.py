"""Tests for generic monthly time series operators, using examples and brute-force references."""

import math
import statistics
from datetime import date

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pytest import approx

from tests.support import assert_same_rows, column, make_df, month, to_records
from troycast.domain import MonthRange
from troycast.functions import series
from troycast.operators import calendar, columns, fill
from troycast.operators.frames import collect_bounded, derive
from troycast.operators.joins import Lookup, asof_join, salted_join
from troycast.operators.offsets import MonthOffsets, monthly_series
from troycast.operators.resample import deduplicate_keep_first, resample_monthly

SERIES_SCHEMA = "k int, month_start date, x double"
VALUES_WITH_GAPS = [None, 10.0, None, None, 40.0, None]
FIRST_SIX_MONTHS = MonthRange(month(0), month(5))

# Generates a list of series, each mapping a month index to a value or null.
multi_series_strategy = st.lists(
    st.dictionaries(
        st.integers(-4, 20), st.none() | st.floats(1, 100), min_size=1, max_size=20
    ),
    min_size=15,
    max_size=25,
)


def make_series_df(spark, values, months=None):
    rows = [
        (1, month(month_no), x)
        for month_no, x in zip(months or range(len(values)), values)
    ]
    return make_df(spark, SERIES_SCHEMA, rows[::-1])


def make_multi_series_df(spark, all_series):
    rows = [
        (k, month(month_no), x)
        for k, points in enumerate(all_series)
        for month_no, x in points.items()
    ]
    return make_df(spark, SERIES_SCHEMA, rows)


@pytest.mark.parametrize("keys", [["k"], []])
@pytest.mark.parametrize(
    ("rule", "expected"),
    [
        (fill.last_known, [None, 10, 10, 10, 40, 40]),
        (fill.forward_then_backward, [10, 10, 10, 10, 40, 40]),
        (fill.backward_then_forward, [10, 10, 40, 40, 40, 40]),
    ],
)
def test_fill_nulls_applies_rule_and_is_idempotent(spark, rule, expected, keys):
    filled = fill.fill_nulls(make_series_df(spark, VALUES_WITH_GAPS), keys, {"x": rule})
    assert column(filled, "x") == expected
    assert column(fill.fill_nulls(filled, keys, {"x": rule}), "x") == expected


def test_interpolation_uses_row_position_not_time(spark):
    filled = fill.interpolate(
        make_series_df(spark, [10.0, None, 40.0], [0, 1, 5]), [], "x"
    )
    assert column(filled, "x") == [10, 25, 40]
    assert column(filled, "imputed") == [False, True, False]


@given(multi_series_strategy)
def test_interpolation_matches_numpy(spark, all_series):
    expected = []
    for k, points in enumerate(all_series):
        months = sorted(points)
        observed = [
            (i, points[month_no])
            for i, month_no in enumerate(months)
            if points[month_no] is not None
        ]
        for i, month_no in enumerate(months):
            x = float(np.interp(i, *zip(*observed))) if observed else None
            imputed = bool(observed) and points[month_no] is None
            expected.append(
                {"k": k, "month_start": month(month_no), "x": x, "imputed": imputed}
            )
    assert_same_rows(
        fill.interpolate(make_multi_series_df(spark, all_series), ["k"], "x"), expected
    )


@given(multi_series_strategy)
def test_calendar_operators_match_brute_force(spark, all_series):
    completed, missing, forward_filled = [], [], []
    for k, points in enumerate(all_series):
        for month_no in range(FIRST_SIX_MONTHS.months):
            key = {"k": k, "month_start": month(month_no)}
            completed.append(
                key | {"x": points.get(month_no), "added": month_no not in points}
            )
            if month_no not in points:
                kind = (
                    "before"
                    if month_no < min(points)
                    else "after" if month_no > max(points) else "inside"
                )
                missing.append(key | {"gap_kind": kind})
            if month_no >= min(points):
                latest = max(candidate for candidate in points if candidate <= month_no)
                forward_filled.append(
                    key | {"x": points[latest], "source_month": month(latest)}
                )
    df = make_multi_series_df(spark, all_series)
    assert_same_rows(
        calendar.complete_months(df, ["k"], ["x"], FIRST_SIX_MONTHS), completed
    )
    assert_same_rows(calendar.find_missing_months(df, ["k"], FIRST_SIX_MONTHS), missing)
    assert_same_rows(
        calendar.carry_forward(df, ["k"], FIRST_SIX_MONTHS), forward_filled
    )


@given(multi_series_strategy)
def test_offsets_use_calendar_months(spark, all_series):
    def log_ratio(points, later, earlier):
        a, b = points.get(later), points.get(earlier)
        return math.log(a / b) if a and b else None

    expected = []
    for k, points in enumerate(all_series):
        for month_no, x in points.items():
            log_ratios = (
                log_ratio(points, month_no - lag, month_no - lag - 1)
                for lag in range(4)
            )
            returns = [value for value in log_ratios if value is not None]
            window_values = [
                points[month_no - lag] for lag in range(2) if points.get(month_no - lag)
            ]
            expected.append(
                {
                    "k": k,
                    "month_start": month(month_no),
                    "x": x,
                    "back": log_ratio(points, month_no, month_no - 5),
                    "ahead": log_ratio(points, month_no + 2, month_no),
                    "mean": statistics.mean(window_values) if window_values else None,
                    "spread": statistics.stdev(returns) if len(returns) > 1 else None,
                }
            )
    offsets = MonthOffsets(["k"])
    x = offsets.series("x")
    derived = offsets.derive(
        make_multi_series_df(spark, all_series),
        back=series.log_return(x, 5),
        ahead=series.forward_return(x, 2),
        mean=series.moving_average(x, 2),
        spread=series.volatility(x, 4),
    )
    assert_same_rows(derived, expected)


@pytest.mark.parametrize("strict", [False, True])
@given(multi_series_strategy)
def test_asof_join_returns_latest_row_including_nulls(spark, strict, all_series):
    queries = [
        (k, month_no)
        for k in [None, -1, *range(len(all_series))]
        for month_no in range(-5, 22, 3)
    ]
    expected = []
    for k, month_no in queries:
        history = dict(enumerate(all_series)).get(k, {})
        latest = max(
            (candidate for candidate in history if candidate <= month_no - strict),
            default=None,
        )
        matched_row = {
            "month_start": None if latest is None else month(latest),
            "x": history.get(latest),
        }
        expected.append({"k": k, "asked": month(month_no)} | matched_row)
    queries_df = make_df(
        spark, "k int, asked date", [(k, month(month_no)) for k, month_no in queries]
    )
    history = make_multi_series_df(spark, all_series)
    joined = asof_join(
        queries_df, history, ["k"], "asked", "month_start", strict=strict
    )
    assert_same_rows(joined, expected)


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_and_lookup_joins_match_plain_join(spark, how):
    df = spark.range(3000).selectExpr(
        "id", "CASE WHEN id % 3 = 0 THEN 1 WHEN id > 9 THEN id % 50 END k"
    )
    lookup_df = spark.range(40).selectExpr("id AS k", "id * 2 AS doubled")
    expected = to_records(df.join(lookup_df, "k", how))
    assert_same_rows(salted_join(df, lookup_df, ["k"], "id", how), expected)
    for limit, is_small in ((40, True), (39, False)):
        lookup = Lookup(lookup_df, ["k"], max_broadcast_rows=limit)
        assert lookup.is_small == is_small
        assert_same_rows(lookup.attach(df, "id", how), expected)


def test_table_without_keys_is_treated_as_single_series(spark):
    history = make_series_df(spark, [1.0, 3.0], [0, 2]).drop("k")
    completed = calendar.complete_months(
        history, [], ["x"], MonthRange(month(0), month(3))
    )
    assert column(completed, "x") == [1, None, 3, None]
    march_df = make_df(spark, "asked date", [(month(2),)])
    for strict, x in ((False, 3), (True, 1)):
        assert (
            asof_join(march_df, history, [], "asked", "month_start", strict=strict)
            .first()
            .x
            == x
        )


def test_deduplicate_keeps_first_row_even_if_value_is_null(spark):
    df = make_df(
        spark,
        "k int, position bigint, x double",
        [(1, 9, 5.0), (1, -3, None), (2, 4, 6.0)],
    )
    deduplicated = deduplicate_keep_first(df, ["k"], "position", ["x"])
    assert sorted(map(tuple, deduplicated.collect())) == [
        (1, -3, None, 2),
        (2, 4, 6.0, 1),
    ]


def test_resampling_skips_nulls_but_keeps_all_null_month(spark):
    days = [date(2020, 1, 2), date(2020, 1, 3), date(2020, 1, 9), date(2020, 2, 7)]
    df = make_df(spark, "day date, x double", list(zip(days, [None, 4.0, 8.0, None])))
    assert sorted(map(tuple, resample_monthly(df, [], "day", "x").collect())) == [
        (month(0), 6.0, 2, days[0], days[1], 4.0),
        (month(1), None, 0, days[3], None, None),
    ]


def test_normalize_columns_uses_first_existing_candidate(spark):
    raw_df = make_df(spark, "`Vol.` int, NEW int, OLD int", [(1, 2, 3)])
    normalized = columns.normalize_columns(
        raw_df, {"volume": ["Vol."], "value": ["GONE", "OLD", "NEW"]}
    )
    assert to_records(normalized) == [{"volume": 1, "value": 3}]
    with pytest.raises(ValueError, match="no column for value"):
        columns.normalize_columns(raw_df, {"value": ["GONE"]})


def test_existing_columns_are_not_recomputed(spark):
    derived = columns.derive_if_absent(
        make_df(spark, "a int", [(1,)]), a="99", b="a + 1", c="b + 1"
    )
    assert to_records(derived) == [{"a": 1, "b": 2, "c": 3}]


def test_drop_sparse_rounds_threshold_up_for_odd_column_count(spark):
    df = make_df(
        spark, "a int, b int, c int", [(1, None, None), (2, 0, None), (3, 0, 0)]
    )
    assert column(columns.drop_sparse(df, "abc"), "a", order="a") == [2, 3]
    assert column(columns.drop_incomplete(df, "abc"), "a", order="a") == [3]


def test_operators_work_on_any_keys_and_columns(spark):
    rows = [
        ("north", month(0), 10.0),
        ("north", month(12), None),
        ("north", month(24), 30.0),
    ]
    sales = make_df(spark, "shop string, month_start date, revenue double", rows)
    filled = fill.interpolate(sales, keys=["shop"], column="revenue")
    growth = derive(
        filled, growth=series.log_return(monthly_series("revenue", ["shop"]), 12)
    )
    assert column(growth, "growth") == approx([None, math.log(2), math.log(1.5)])


def test_collect_bounded_rejects_table_over_row_limit(spark):
    assert len(collect_bounded(spark.range(3), 3, "ids")) == 3
    with pytest.raises(ValueError, match="more than the 3 rows"):
        collect_bounded(spark.range(4), 3, "ids")
