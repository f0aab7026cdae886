"""Helpers for reading input tables as streams and running streaming queries."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from troycast.session import SHUFFLE_PARTITIONS, overridden, get_parallelism
from troycast.sources.folders import fingerprint, is_folder
from troycast.sources.outputs import JobOutput, is_complete, read_folder, write_folder
from troycast.sources.tables import SCHEMAS, table_path

MIN_BATCHES = 3

# State is never evicted, so it must be stored on disk and checkpointed incrementally.
ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the row count would cost an extra lookup for every key written.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# State is merged several times in one stage. For wide state, whole-stage codegen would produce
# methods that are too large for the JVM to compile.
_CODEGEN_LIMIT_CONF = {"spark.sql.codegen.maxFields": "50"}


def stream_table(output: JobOutput, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table as a stream, in several micro-batches of bounded size.

    A table stored as a folder is streamed in place, so files delivered later are picked up too.
    A stream cannot split a file across batches, so a single-file table is first staged as smaller
    files in the job's ``inbox``.
    """
    spark = output.spark
    schema = SCHEMAS[table_name]
    source_path = table_path(data_dir, table_name)
    if not is_folder(spark, source_path):
        source_path = _stage_new_rows(output, source_path, table_name)
    file_count = len(read_folder(spark, source_path, schema).inputFiles())
    files_per_batch = min(max(file_count // MIN_BATCHES, 1), 4 * get_parallelism(spark))
    # With the default maxFileAge, Spark would skip late files over a week older than the newest.
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    return reader.schema(schema).parquet(source_path)


def build_foreach_batch_writer(
    stream_df: DataFrame,
    output: JobOutput,
    process_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Build a checkpointed writer that passes new and updated rows to ``process_batch``."""
    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
    return writer.option("checkpointLocation", output.path(f"checkpoints/{output.job}"))


def start(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a streaming query with the RocksDB state store, regardless of session config.

    Spark never coalesces state partitions, and each one writes files in every batch, so the shuffle
    partition count defaults to the session's parallelism unless it is set explicitly.
    """
    num_partitions = spark.conf.get(SHUFFLE_PARTITIONS, None) or str(
        get_parallelism(spark)
    )
    with overridden(
        spark,
        ROCKSDB_STATE_STORE_CONF
        | _CODEGEN_LIMIT_CONF
        | {SHUFFLE_PARTITIONS: num_partitions},
    ):
        return writer.start()


def run_available_now(spark: SparkSession, writer: DataStreamWriter) -> None:
    """Process all currently available data, then stop."""
    query = start(spark, writer.trigger(availableNow=True))
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _stage_new_rows(output: JobOutput, source_path: str, table_name: str) -> str:
    """Stage rows added to the source file since the last run. Raise if any rows were removed."""
    spark = output.spark
    staging_path = output.path(f"inbox/{table_name}")
    source_fingerprint = fingerprint(spark, source_path)
    source_df = read_folder(spark, source_path, SCHEMAS[table_name])
    if output.recall(table_name) == source_fingerprint:
        return staging_path
    rows_per_file = math.ceil(
        source_df.count() / (MIN_BATCHES * spark.sparkContext.defaultParallelism)
    )
    if is_complete(spark, staging_path):
        staged_df = read_folder(spark, staging_path, SCHEMAS[table_name])
        if not staged_df.exceptAll(source_df).isEmpty():
            raise ValueError(
                f"{source_path} lost rows that were already streamed; use a new out_dir"
            )
        source_df.exceptAll(staged_df).write.option(
            "maxRecordsPerFile", rows_per_file
        ).parquet(staging_path, "append")
    else:
        write_folder(source_df, staging_path, rows_per_file=rows_per_file)
    output.remember(table_name, source_fingerprint)
    return staging_path
