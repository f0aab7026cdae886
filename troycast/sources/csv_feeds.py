"""Parallel reader that loads folders of CSV history files, of any size, as numbered lines.

Partition directories supply each file's key: ``quotes/instrument_id=7/`` or
``indicators/market_id=1/series_name=cpi/``. Every file has its own header. As with
``downloads``, invalid files and unparseable lines become rows with a
``reject_reason``.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from troycast.functions.sql import CUMULATIVE_FRAME, over
from troycast.operators.frames import project, summarize
from troycast.operators.joins import Lookup
from troycast.session import overridden, get_parallelism
from troycast.sources import folders
from troycast.sources.outputs import read_folder, write_folder

QUOTE_KEY_SCHEMA = "instrument_id bigint"
INDICATOR_KEY_SCHEMA = "market_id bigint, series_name string"

MAX_BROADCAST_BLOCKS = 20_000

_BLOCK_KEY = ("file_path", "block_start")
# Spark's default open cost of 4 MB per file would limit each task to about 30 small files.
_SMALL_FILES_CONF = {"spark.sql.files.openCostInBytes": "128k"}
_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)


def scan_lines(
    spark: SparkSession,
    path: str,
    partition_schema: str,
    parse_headers: Callable[[DataFrame], DataFrame],
    work_dir: str | None = None,
) -> DataFrame:
    """Read every line of the files under ``path``, with its ``line_no`` and its file's layout.

    ``parse_headers`` receives one row per file with its ``header_text``, which can be arbitrarily
    long, and adds a few compact layout columns to join onto the lines. ``line_id`` numbers all
    lines, ordered by file path and line number. Spark splits large files into blocks, so lines are
    numbered within each block, and only the per-block counts are shuffled to a single task. The
    result is read from a new staging table under ``work_dir``, which defaults to the shared folder.
    """
    schema = f"value string, {partition_schema}"
    partition_cols = [field.split()[0] for field in partition_schema.split(",")]
    staging_path = f"{work_dir or folders.get_shared_folder(spark)}/{folders.make_unique_name('lines')}"
    with overridden(
        spark,
        _SMALL_FILES_CONF | {_LISTING_PARALLELISM_SETTING: str(get_parallelism(spark))},
    ):
        reader = spark.read.schema(schema)
        text_df = (
            reader.text(path)
            if folders.has_data_files(spark, path)
            else reader.parquet()
        )
        raw_lines_df = project(
            text_df,
            *partition_cols,
            line_text="make_valid_utf8(value)",
            file_path="_metadata.file_path",
            block_start="_metadata.file_block_start",
            position="monotonically_increasing_id()",
        )
        # Positions depend on read order, so materialize them before any downstream use.
        write_folder(raw_lines_df, staging_path)
    lines_df = read_folder(spark, staging_path, raw_lines_df.schema)
    blocks_df = summarize(
        lines_df,
        [*_BLOCK_KEY, *partition_cols],
        first_position="min(position)",
        line_count="count(*)",
        header_text="min_by(if(block_start = 0, line_text, NULL), position)",
    )
    headers_df = blocks_df.filter("block_start = 0").select(
        "file_path", *partition_cols, "header_text"
    )
    layouts_df = parse_headers(headers_df).drop(*partition_cols, "header_text")
    file_window = over(["file_path"], "block_start", CUMULATIVE_FRAME)
    global_window = over([], "file_path, block_start", CUMULATIVE_FRAME)
    offsets_df = project(
        blocks_df,
        *_BLOCK_KEY,
        to_line_no=f"sum(line_count) {file_window} - line_count - first_position + 1",
        to_line_id=f"sum(line_count) {global_window} - line_count - first_position + 1",
    )
    block_lookup = Lookup(
        offsets_df.join(layouts_df, "file_path"), _BLOCK_KEY, MAX_BROADCAST_BLOCKS
    )
    # Each block was read by a single task, so no join key is large enough to need salting.
    block_metadata_df = block_lookup.table.hint(
        "broadcast" if block_lookup.is_small else "shuffle_hash"
    )
    numbered_df = project(
        lines_df.join(block_metadata_df, list(_BLOCK_KEY)),
        *partition_cols,
        *layouts_df.columns,
        "line_text",
        line_no="position + to_line_no",
        line_id="position + to_line_id",
    )
    file_paths = folders.input_files(text_df)
    if len(file_paths) == block_lookup.table.select("file_path").distinct().count():
        return numbered_df
    return numbered_df.unionByName(
        _empty_file_placeholders(file_paths, block_lookup.table),
        allowMissingColumns=True,
    )


def _empty_file_placeholders(file_paths: list[str], blocks_df: DataFrame) -> DataFrame:
    """Return a placeholder line for each empty file, so it is rejected, not silently skipped."""
    paths_table = pa.table({"file_path": pa.array(file_paths, pa.string())})
    listed_df = blocks_df.sparkSession.createDataFrame(paths_table).alias("listed")
    # The two sides format local URIs differently (file:/// vs. file:/).
    join_condition = " = ".join(
        f"replace({side}.file_path, ':///', ':/')" for side in ("listed", "read")
    )
    empty_files_df = listed_df.join(
        blocks_df.alias("read"), F.expr(join_condition), "left_anti"
    )
    return project(
        empty_files_df, "file_path", status="'no_header'", line_text="''", line_no="1L"
    )
