"""Reading and writing the tables and report in a job's output folder."""

from __future__ import annotations

import json
import logging
import re
from collections.abc import Callable, Sequence
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from troycast.functions.sql import struct_expr
from troycast.sources import folders

log = logging.getLogger(__name__)

# Options each format needs for a lossless write/read round trip.
FORMAT_OPTIONS = {
    "parquet": {},
    "csv": {"header": "true"},
    "json": {"ignoreNullFields": "false"},
}

# Always overwrite the whole table and write a _SUCCESS marker, regardless of session config.
_WRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}

# Matches data files, markers, checksums and partition folders.
_TABLE_ENTRY_PATTERN = re.compile(r"part-|[_.]|\w+=")


def write_folder(
    df: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
    rows_per_file: int | None = None,
) -> None:
    """Write a DataFrame to a folder, overwriting any previous version."""
    writer = create_overwrite_writer(df, path, file_format).partitionBy(*partition_by)
    if rows_per_file:
        writer = writer.option("maxRecordsPerFile", rows_per_file)
    writer.save(path)


def create_overwrite_writer(
    df: DataFrame, path: str, file_format: str = "parquet"
) -> DataFrameWriter:
    """Create a writer that overwrites the table at ``path``.

    If the path contains anything other than table files, raise and leave it untouched.
    """
    names = folders.list_names(df.sparkSession, path)
    if unexpected_names := [
        name for name in names if not _TABLE_ENTRY_PATTERN.match(name)
    ]:
        raise FileExistsError(
            f"{path} is not a table written by a job: it holds {unexpected_names[:3]}"
        )
    writer = df.write.format(file_format).mode("overwrite")
    return writer.options(**_WRITE_OPTIONS, **FORMAT_OPTIONS[file_format])


def read_folder(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType | str,
    file_format: str = "parquet",
) -> DataFrame:
    """Read a table written by ``write_folder``, failing on records that do not match the schema."""
    reader = spark.read.format(file_format).schema(schema)
    return reader.options(mode="FAILFAST", **FORMAT_OPTIONS[file_format]).load(path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the folder has the ``_SUCCESS`` marker of a completed write."""
    return folders.exists(spark, f"{path}/_SUCCESS")


def list_complete_folders(spark: SparkSession, parent: str) -> list[str]:
    """Return the paths of the fully written folders under ``parent``."""
    paths = (f"{parent}/{name}" for name in folders.list_names(spark, parent))
    return [path for path in paths if is_complete(spark, path)]


class JobOutput:
    """Manages the outputs of a single job run.

    Outputs are written to ``out_dir``, where a rerun overwrites them, or by default to a new
    folder under the cluster's shared folder.
    """

    def __init__(
        self, spark: SparkSession, job: str, out_dir: str | None = None
    ) -> None:
        self.spark = spark
        self.job = job
        self.root = (
            out_dir.rstrip("/") if out_dir else folders.make_unique_path(spark, job)
        )
        self._watched: dict[str, Callable[[], str]] = {}
        self._report: dict[str, Any] = {}

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.root}/{name}"

    def write(
        self,
        name: str,
        df: DataFrame,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Write a table and return a DataFrame that reads the written files."""
        write_folder(df, self.path(name), file_format, partition_by)
        written_df = read_folder(self.spark, self.path(name), df.schema, file_format)
        return written_df.selectExpr(*df.columns) if partition_by else written_df

    def remember(self, name: str, value: Any) -> None:
        """Save a small state value for later runs that use the same output folder."""
        folders.write_next_version(
            self.spark, self.path(f"state/{self.job}/{name}"), value
        )

    def recall(self, name: str) -> Any:
        """Return the latest state value saved under ``name``, or None if there is none."""
        return folders.read_latest_version(
            self.spark, self.path(f"state/{self.job}/{name}")
        )

    def watch(self, df: DataFrame, section: str, /, **aggregates: str) -> DataFrame:
        """Observe metrics on ``df`` for the report, without an extra pass over the data.

        The returned DataFrame must feed a write before ``report`` is called. The metrics are for
        monitoring only: Spark double-counts a stage that is retried after executor loss.
        """
        observation = Observation()
        metrics_expr = f"to_json({struct_expr(**aggregates)}, map('ignoreNullFields', 'false')) AS figures"

        def get_metrics() -> str:
            try:
                return observation.get["figures"]
            except (KeyError, Py4JJavaError):
                # Spark drops the observed metrics of a pruned plan branch, so recompute them.
                return df.selectExpr(metrics_expr).first().figures

        self._watched[section] = get_metrics
        return df.observe(observation, F.expr(metrics_expr))

    def report(self, **metrics: Any) -> dict[str, Any]:
        """Add observed and given metrics to ``reports/<job>.json`` and return the full report."""
        metrics |= {
            section: json.loads(get_metrics())
            for section, get_metrics in self._watched.items()
        }
        self._watched.clear()
        self._report |= metrics
        folders.write_json(
            self.spark, self.path(f"reports/{self.job}.json"), self._report
        )
        log.info("%s in %s: %.1000s", self.job, self.root, metrics)
        return self._report
