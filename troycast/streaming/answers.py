"""Answers to a stream of forecast requests."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from troycast.domain import INSTRUMENT_MONTH_KEY
from troycast.forecasting.requests import read_months
from troycast.forecasting.service import ForecastService
from troycast.operators.frames import derive, summarize
from troycast.plans.forecasts import load_live_service
from troycast.sources.folders import checkpoint
from troycast.sources.keyed_table import KeyedTable
from troycast.sources.outputs import (
    JobOutput,
    list_complete_folders,
    read_folder,
    write_folder,
)
from troycast.streaming.running import (
    run_available_now,
    build_foreach_batch_writer,
    stream_table,
)

_SCHEMA = """
    request_id bigint, status string, best_model string, prediction double, confidence double"""


def stream_forecast_answers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Answer forecast requests as they arrive, with exactly-once semantics."""
    output = JobOutput(spark, "stream_forecast_answers", out_dir)
    requests_df = stream_table(output, data_dir, "forecast_requests")
    run_available_now(
        spark,
        build_answer_writer(requests_df, load_live_service(spark, data_dir), output),
    )
    return read_answers(output)


def read_answers(output: JobOutput) -> DataFrame:
    """Read the status, model, predicted price and confidence from all completed batches."""
    batch_paths = list_complete_folders(output.spark, output.path("streamed_answers"))
    return read_folder(output.spark, batch_paths, _SCHEMA, "json")


def build_answer_writer(
    requests_df: DataFrame, service: ForecastService, output: JobOutput
) -> DataStreamWriter:
    """Build a writer that appends the answers to each batch's new requests as JSON records.

    The panels are prepared once at startup, and each batch reads only the buckets it needs.
    Previously seen requests are tracked in streaming state, and each batch writes to its own
    folder, which is overwritten on retry, so no answer is duplicated.
    """
    schema = service.history.schema
    history_table = KeyedTable(
        output.spark, output.path("forecast_history"), INSTRUMENT_MONTH_KEY, schema
    )
    history_table.replace(service.history)

    def write_answers(batch_df: DataFrame, batch_id: int) -> None:
        # The batch is read several times; checkpoint it to avoid rerunning the stateful aggregation.
        new_requests_df = checkpoint(batch_df)
        batch_service = replace(
            service, history=history_table.read(about=new_requests_df)
        )
        answers_df = batch_service.narrowed_to(new_requests_df).answer(new_requests_df)
        write_folder(
            answers_df, output.path(f"streamed_answers/batch-{batch_id}"), "json"
        )

    return build_foreach_batch_writer(
        _deduplicate_stream(read_months(requests_df)), output, write_answers
    )


def _deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first batch that contains it.

    Unlike ``dropDuplicates``, an aggregation combines duplicates before the shuffle, so a heavily
    duplicated request does not cause skew. In a streaming query, ``current_timestamp`` is the
    batch timestamp and stays the same when the batch is retried.
    """
    timestamped_df = derive(df, batch_time="current_timestamp()")
    flagged_df = summarize(
        timestamped_df, df.columns, is_new="min(batch_time) = max(batch_time)"
    )
    return flagged_df.filter("is_new").drop("is_new")
