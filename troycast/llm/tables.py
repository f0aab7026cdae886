"""Read the corpus tables: documents, labels, benchmark, embeddings and pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from troycast.sources.tables import table_path


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a corpus table with all of its columns."""
    return spark.read.parquet(table_path(data_dir, table_name))
