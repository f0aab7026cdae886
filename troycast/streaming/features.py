"""Each instrument's latest prices and price predictors from a stream of panel rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from troycast.domain import (
    HISTORY_MONTHS,
    INSTRUMENT_KEY,
    INSTRUMENT_MONTH_KEY,
    PRICE,
    PRICE_PREDICTORS,
)
from troycast.functions.numbers import nan_to_null
from troycast.functions.series import history_predictors
from troycast.functions.sql import over
from troycast.operators.frames import derive, project, summarize
from troycast.operators.resample import deduplicate_keep_first
from troycast.sources.keyed_table import KeyedTable
from troycast.sources.outputs import JobOutput
from troycast.sources.tables import double_fields
from troycast.streaming.running import (
    run_available_now,
    build_foreach_batch_writer,
    stream_table,
)

_ENTRY_FIELDS = ("month_start", "row_id", PRICE)
_SCHEMA = f"""
    instrument_id bigint, price_month date, prices array<double>, {double_fields(*PRICE_PREDICTORS)},
    recent array<struct<month_start date, row_id bigint, {PRICE} double>>"""


def stream_latest_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update each instrument's last 13 prices and price predictors as rows stream in."""
    output = JobOutput(spark, "stream_latest_features", out_dir)
    run_available_now(
        spark,
        build_latest_features_writer(
            stream_table(output, data_dir, "stored_panels"), output
        ),
    )
    return (
        latest_features_table(output)
        .read()
        .filter("isnotnull(price_month)")
        .drop("recent")
    )


def latest_features_table(output: JobOutput) -> KeyedTable:
    """Return the per-instrument table. ``price_month`` is null if no recent price is valid."""
    return KeyedTable(
        output.spark, output.path("latest_features"), INSTRUMENT_KEY, _SCHEMA
    )


def build_latest_features_writer(
    panel_df: DataFrame, output: JobOutput
) -> DataStreamWriter:
    """Build a writer that upserts the features of the instruments in each batch.

    The only state is the ``recent`` column, which holds the first row of each of the latest 13
    months; an evicted month can never re-enter that window. The merge is idempotent, so a batch
    can safely be retried after a restart.
    """
    table = latest_features_table(output)

    def upsert_features(batch_df: DataFrame, _: int) -> None:
        batch_keys_df = batch_df.select(*INSTRUMENT_KEY).distinct()
        existing_df = table.read(about=batch_df).join(
            batch_keys_df, "instrument_id", "left_semi"
        )
        history_df = project(existing_df, *INSTRUMENT_KEY, "inline(recent)")
        table.merge(_compute_latest_features(batch_df.unionByName(history_df)))

    return build_foreach_batch_writer(
        panel_df.select(*INSTRUMENT_KEY, *_ENTRY_FIELDS), output, upsert_features
    )


def _compute_latest_features(panel_df: DataFrame) -> DataFrame:
    ranked_months_df = derive(
        deduplicate_keep_first(panel_df, INSTRUMENT_MONTH_KEY, "row_id", [PRICE]),
        **{PRICE: nan_to_null(PRICE)},
        recency=f"row_number() {over(INSTRUMENT_KEY, 'month_start DESC')}",
    )
    instruments_df = summarize(
        ranked_months_df.filter(f"recency <= {HISTORY_MONTHS}"),
        INSTRUMENT_KEY,
        recent=f"sort_array(collect_list(struct({', '.join(_ENTRY_FIELDS)})))",
        price_month=f"max(if({PRICE} > 0, month_start, NULL))",
    )
    history_df = derive(
        instruments_df, prices=f"filter(recent.{PRICE}, price -> price > 0)"
    )
    return derive(history_df, **history_predictors("prices"))
