"""Stage intermediate results as Parquet tables in shared storage so they survive executor loss."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from troycast.session import SHUFFLE_CLEANUP_CONF, overridden
from troycast.sources.folders import make_unique_path, scratch_folder

Stage = Callable[[DataFrame], DataFrame]

# Writer options for tables that store entire matrices per row, where only a few rows fit in memory.
LARGE_ROW_WRITE_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}


def write_table(
    df: DataFrame, path: str, mode: str = "errorifexists", **options: int
) -> DataFrame:
    """Write a DataFrame to ``path`` as Parquet and read it back, truncating its lineage."""
    spark = df.sparkSession
    with overridden(spark, SHUFFLE_CLEANUP_CONF):
        df.write.options(**options).parquet(path, mode=mode, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Eagerly write a DataFrame to shared storage and return the stored table for later reads."""
    return write_table(df, make_unique_path(df.sparkSession, purpose))


@contextmanager
def staging(spark: SparkSession, purpose: str) -> Iterator[Stage]:
    """Yield a function that writes DataFrames to temporary tables, which are deleted on exit."""
    table_ids = count()
    with scratch_folder(spark, purpose) as folder:
        yield lambda df: write_table(df, f"{folder}/{next(table_ids)}")
