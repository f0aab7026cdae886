"""Test jobs against hand-computed results for synthetic rows with ties, nulls and boundaries."""

import math
from datetime import date

import pytest

from tests.support import (
    NAN,
    assert_same_rows,
    make_df,
    month,
    read_job_report,
    read_table_rows,
    write_tables,
)
from troycast.domain import PREDICTORS, TREE_MODELS
from troycast.plans import checks, evaluation, features, forecasts
from troycast.sources.outputs import JobOutput

TROY_OUNCES_PER_GRAM = 1 / 31.1035


def assert_rows(df, *expected_rows):
    assert_same_rows(
        df, [dict(zip(df.columns, row, strict=True)) for row in expected_rows]
    )


def card(instrument_id, run_no, model_name, **metrics):
    return {
        "instrument_id": instrument_id,
        "run_no": run_no,
        "model_name": model_name,
    } | metrics


def make_stumps(model_id, *splits):
    """Yield the nodes of one stump per (predictor number, gain) pair, with all leaf values zero."""
    for tree_no, (predictor_no, gain) in enumerate(splits, 1):
        yield model_id, tree_no, 0, False, predictor_no, 0.0, 1, 2, 0.0, gain
        yield from (
            (model_id, tree_no, node_no, True, -1, 0.0, -1, -1, 0.0, 0.0)
            for node_no in (1, 2)
        )


@pytest.fixture(scope="module")
def tables(spark, tiny_dir, tmp_path_factory):
    # The price of instrument 1 rises by 1 each month, from 100 in 2018-01 to 162 in 2023-03.
    base_row = {"instrument_id": 1, "cpi": 50.0, "policy_rate": 1.0, "yield_10y": 2.0}
    rising_panel = [
        base_row
        | {"row_id": i, "month_start": month(i, 2018), "price_per_gram": 100.0 + i}
        for i in range(63)
    ]
    rising_panel[24] |= {"usd_inr": 70.0}
    rising_panel[-1] |= {"usd_inr": 82.0}
    sparse_panel = [(100 + i, 2, month(14 - 2 * i), float(i)) for i in range(8)]
    predictor_names = ["return_3m", "return_1m", "yield_spread", "ma3_ratio"]
    return write_tables(
        tmp_path_factory.mktemp("by_hand"),
        series_catalog=read_table_rows(tiny_dir, "series_catalog"),
        stored_panels=[*rising_panel, *sparse_panel, (99, 2, month(0), NAN, 7.0)],
        instruments=[(1, "A", None, 5)],
        price_quotes=[
            (1, 1, "09-01-2025", "300"),
            (2, 1, "10-01-2025", "junk"),
            (3, 1, "11-01-2025", "500"),
            (4, 2, "12-01-2019", "500"),
            (5, 2, "01-01-2020", "600"),
            (6, 2, "02-01-2020", "300"),
            (7, 2, "03-01-2020", "700"),
            (8, 2, "05-01-2020", "900"),
        ],
        indicator_obs=[
            (1, 5, "cpi", "2025-08-01", 10.0),
            (2, 5, "cpi", "01-08-2025", 99.0),
            (3, 5, "cpi", "2025/10/01", NAN),
            (4, 5, "cpi", "31-02-2025", -99.0),
            (5, 5, "cpi", " 2025-12-01", 30.0),
            (6, 5, "CPI", None, 1.0),
        ],
        indicator_files=[
            (
                1,
                5,
                "usd_inr",
                "",
                None,
                'FXMRUP,observation_date,FXMINR\n1,2020-1-2,3\n\n"\n,x',
            ),
            (2, 5, "cpi", "", None, "observation_date,conspx\n2020-1-2,3"),
            (3, 5, "cpi", "", None, "DATE,CONSPX"),
            (4, 5, "CPI", "", None, "observation_date,CONSPX"),
            (5, 5, "CPI", "", None, None),
        ],
        model_scorecards=[
            card(1, 1, "forest", val_mae=1.0),
            card(1, 2, "ensemble", val_mae=3.0),
            *[
                card(
                    1,
                    2,
                    "forest",
                    train_mae=5.0,
                    val_mae=3.0,
                    val_rmse=NAN,
                    val_r2=-0.5,
                )
            ]
            * 2,
            card(1, 2, "boost_leafwise", val_mae=4.0),
            card(1, 2, "boost_depthwise", train_mae=1.0, val_mae=NAN),
            card(1, 2, "naive", val_mae=4.0),
            card(2, 1, "ensemble", val_mae=1.0),
            card(2, 1, "naive", val_mae=0.0),
            card(2, 2, "ridge", train_mae=0.25, val_mae=0.5),
        ],
        forecast_requests=[
            *[(1, 1, "2020-01")] * 2,
            (2, 1, "2020-01"),
            (3, 1, "2020-11"),
            (4, 1, "2030-06"),
            (5, 1, "2018-01"),
            (6, 1, "2018-03"),
            (7, 2, "2020-02"),
            (8, 2, "2021-04"),
            (9, 3, "2020-02"),
            (10, 1, "soon"),
        ],
        model_registry=[
            *(
                (i, 2, name, True, 0.0, predictor_names)
                for i, name in enumerate(TREE_MODELS)
            ),
            (3, 1, "forest", False, 0.0, ["gone", "return_next", "Date", "date"]),
            (4, 1, "boost_leafwise", False, 0.0, [*PREDICTORS, "gone"]),
        ],
        model_nodes=[
            node
            for i in range(5)
            for node in make_stumps(i, (0, 1.0), (0, 3.0), (1, 6.0))
        ],
    )


def test_best_model_is_selected_from_latest_run_only(spark, tables):
    assert_rows(
        evaluation.select_best_model(spark, tables),
        (1, 2, "forest", 3.0, None, -0.5, 0.0),
    )


def test_ranking_breaks_ties_by_model_order_and_marks_baseline_ties_as_worse(
    spark, tables
):
    assert_rows(
        evaluation.rank_models(spark, tables),
        (1, 1, "forest", 1.0, 1, None, None),
        (1, 2, "forest", 3.0, 1, 25.0, "IMPROVES"),
        (1, 2, "ensemble", 3.0, 2, 25.0, "IMPROVES"),
        (1, 2, "boost_leafwise", 4.0, 3, 0.0, "WORSE"),
        (2, 1, "ensemble", 1.0, 1, None, None),
    )


def test_overfit_gaps_may_be_negative_or_null(spark, tables):
    assert_rows(
        evaluation.overfit_gap(spark, tables).drop("train_mae", "val_mae"),
        (1, 1, "forest", None),
        (1, 2, "forest", -2.0),
        (1, 2, "boost_leafwise", None),
        (1, 2, "boost_depthwise", None),
        (2, 2, "ridge", 0.25),
    )


def test_manifest_check_prioritizes_leakage_over_unknown_predictors(spark, tables):
    assert_rows(
        checks.check_model_manifests(spark, tables).filter("model_id >= 2"),
        (2, [], [], "pass"),
        (3, ["return_next", "date"], ["gone", "Date"], "fail"),
        (4, [], ["gone"], "warn"),
    )


def test_unscorable_models_are_reported_with_reason(spark, tables, out_dir):
    evaluation.backtest_releases(spark, tables, out_dir)
    assert read_job_report(out_dir, "backtest_releases")["cannot_score"] == {
        "models": 2
    }
    report_rows = spark.read.parquet(f"{out_dir}/cannot_score").collect()
    reasons = {
        (x["release_no"], x["model_name"]): x["unknown_predictors"] for x in report_rows
    }
    assert reasons.keys() == {(1, "forest"), (1, "boost_leafwise")}
    assert reasons[1, "boost_leafwise"] == ["gone"]


def test_splits_exclude_first_thirteen_months_and_last_month(spark, tables):
    assert_rows(
        features.split_summary(spark, tables),
        (1, "train", 11, date(2019, 2, 1), date(2019, 12, 1), 113.0, 123.0),
        (1, "val", 36, date(2020, 1, 1), date(2022, 12, 1), 124.0, 159.0),
        (1, "test", 2, date(2023, 1, 1), date(2023, 2, 1), 160.0, 161.0),
    )


def test_flat_forecast_error_equals_price_increase_at_each_horizon(spark, tables):
    errors_df = forecasts.multi_horizon_backtest(spark, tables)
    assert_rows(errors_df, (1, 1, 2, 1.0, 1.0, 1.0), (1, 2, 1, 2.0, 2.0, 2.0))


def test_baseline_pairs_only_adjacent_months_and_splits_by_earlier_month(spark, tables):
    assert_rows(
        evaluation.naive_baseline_from_quotes(spark, tables),
        (1, "test", 2, 100 * TROY_OUNCES_PER_GRAM, 100 * TROY_OUNCES_PER_GRAM),
        (2, "train", 1, 100 * TROY_OUNCES_PER_GRAM, 100 * TROY_OUNCES_PER_GRAM),
        (
            2,
            "val",
            2,
            500 / math.sqrt(2) * TROY_OUNCES_PER_GRAM,
            350 * TROY_OUNCES_PER_GRAM,
        ),
    )


def test_backfill_fills_each_cell_independently_and_is_idempotent(spark, out_dir):
    schema = """
        instrument_id bigint, month_start date, price_per_gram double, cpi double,
        policy_rate double, yield_10y double"""
    old_rows = [
        (1, month(0), 1.0, 100.0, None, None),
        (1, month(12), None, 110.0, None, 5.0),
    ]
    new_rows = [
        (1, month(0), 9.0, 50.0),
        (1, month(12), 1.0, 110.0, 3.0, 5.0),
        (1, month(13)),
    ]
    output = JobOutput(spark, "backfill", out_dir)
    for rows in (old_rows, new_rows, new_rows):
        result_df = features.backfill_derived(output, make_df(spark, schema, rows))
    assert_rows(
        result_df,
        (1, month(0), 0.0, None, None, None, []),
        (
            1,
            month(12),
            0.0,
            10.0,
            -7.0,
            2.0,
            ["log_price", "real_rate", "yield_spread"],
        ),
        (1, month(13), None, None, None, None, []),
    )


def test_anchor_is_latest_row_strictly_before_target_even_with_null_price(
    spark, tables
):
    assert_rows(
        forecasts.anchor_price_before(spark, tables).filter("request_id NOT IN (2, 3)"),
        (1, month(-1), 123.0, False),
        (4, month(2, 2023), 162.0, False),
        (5, None, 70.0, True),
        (6, month(1, 2018), 101.0, False),
        (7, month(0), None, False),
        (8, month(14), 0.0, False),
        (9, None, 70.0, True),
    )


def test_fx_rates_use_latest_row_as_of_target_month_without_forward_fill(spark, tables):
    rates_df = forecasts.fx_rates_as_of(spark, tables).filter(
        "request_id IN (1, 3, 4, 9, 10)"
    )
    assert_rows(
        rates_df.select("request_id", "rates_month", "usd_inr"),
        (1, month(0), 70.0),
        (3, month(10), None),
        (4, month(2, 2023), 82.0),
        (9, None, None),
    )


def test_price_history_contains_valid_prices_from_last_thirteen_rows(spark, tables):
    assert_rows(
        forecasts.trailing_price_history(spark, tables).filter(
            "request_id IN (1, 5, 6, 7, 8)"
        ),
        (1, [111.0 + i for i in range(13)], month(-1)),
        (5, [], None),
        (6, [100.0, 101.0], month(1, 2018)),
        (7, [], None),
        (8, [6.0, 5.0, 4.0, 3.0, 2.0, 1.0], month(12)),
    )


def test_start_state_requires_feature_row_and_may_include_later_prices(spark, tables):
    states_df = forecasts.request_start_state(spark, tables).filter("request_id >= 3")
    constant_features = (1.0, 1.0, 1.0, 0.0, 1.0)
    assert_rows(
        states_df.drop("instrument_id", "target_month"),
        (3, month(9), month(9), [121.0 + i for i in range(13)], *constant_features),
        (
            4,
            month(1, 2023),
            month(2, 2023),
            [150.0 + i for i in range(13)],
            *constant_features,
        ),
    )


def test_audit_deduplicates_requests_and_scores_only_forecasts_with_actuals(
    spark, tables
):
    # All leaf values are zero, so each forecast is the last price, one dollar below the actual.
    expected_accuracy = 100 * (2 * (1 - 1 / 123) + (1 - 1 / 133)) / 3
    assert_rows(
        forecasts.audit_forecast_answers(spark, tables),
        (1, 2020, 3, 3, 1.0, 1.0, 1.0, None, expected_accuracy),
        (1, 2030, 1, 0, None, None, None, None, None),
    )
