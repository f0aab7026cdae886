"""Data-quality alerts from a stream of panel rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from troycast.domain import INSTRUMENT_MONTH_KEY, PRICE
from troycast.functions.numbers import nan_to_null
from troycast.functions.sql import literal, map_expr
from troycast.operators.frames import project, summarize
from troycast.operators.quality import EXTREME_DROP_PERCENT, PRICE_FLOOR, price_change
from troycast.sources.folders import checkpoint
from troycast.sources.keyed_table import KeyedTable
from troycast.sources.outputs import JobOutput
from troycast.streaming.running import (
    run_available_now,
    build_foreach_batch_writer,
    stream_table,
)

_KEY = (*INSTRUMENT_MONTH_KEY, "alert")
_SCHEMA = "instrument_id bigint, month_start date, alert string, observed double"


def stream_panel_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain open alerts for price drops, low prices and duplicate months as rows stream in."""
    output = JobOutput(spark, "stream_panel_alerts", out_dir)
    run_available_now(
        spark,
        build_alert_writer(stream_table(output, data_dir, "stored_panels"), output),
    )
    return alert_table(output).read()


def alert_table(output: JobOutput) -> KeyedTable:
    """Return the table of open alerts."""
    return KeyedTable(output.spark, output.path("open_alerts"), _KEY, _SCHEMA)


def build_alert_writer(panel_df: DataFrame, output: JobOutput) -> DataStreamWriter:
    """Build a writer that upserts open alerts and deletes resolved ones after each batch.

    Each row contributes to its own month and, as the previous price, to the next month. A month's
    aggregation state therefore holds everything its alerts depend on, and a late row updates only
    the two months it can affect.
    """
    exploded_df = project(
        panel_df.selectExpr("*", "explode(array(0, 1)) AS months_back"),
        "instrument_id",
        "row_id",
        "months_back",
        month_start="add_months(month_start, months_back)",
        price=nan_to_null(PRICE),
    )

    def first_price_expr(months_back: int) -> str:
        return f"min_by(price, if(months_back = {months_back}, row_id, NULL))"

    monthly_df = summarize(
        exploded_df,
        INSTRUMENT_MONTH_KEY,
        price=first_price_expr(0),
        change=price_change(first_price_expr),
        copies="count_if(months_back = 0)",
    )
    alert_exprs = {
        "extreme_drop": f"if(change < {literal(EXTREME_DROP_PERCENT)}, change, NULL)",
        "below_floor": f"if(price < {literal(PRICE_FLOOR)}, price, NULL)",
        "repeated_month": "if(copies > 1, double(copies), NULL)",
    }
    table = alert_table(output)

    def update_alerts(batch_df: DataFrame, _: int) -> None:
        # The batch is read twice, so checkpoint it to avoid rerunning the stateful aggregation.
        changed_months_df = checkpoint(batch_df)
        check_results_df = project(
            changed_months_df,
            *INSTRUMENT_MONTH_KEY,
            f"explode({map_expr(alert_exprs)}) AS (alert, observed)",
        )
        open_alerts_df = project(
            table.read(about=changed_months_df), *_KEY, before="observed"
        )
        joined_df = check_results_df.join(open_alerts_df, list(_KEY), "left")
        changed_alerts_df = joined_df.filter("observed IS DISTINCT FROM before")
        table.merge(changed_alerts_df, delete_when="isnull(observed)")

    return build_foreach_batch_writer(monthly_df, output, update_alerts)
