"""Storage for a vector index: its settings and one Parquet table per load.

Loads are atomic and idempotent by name, so a search never sees a partial load and an interrupted
job can safely be rerun. Withdrawing a load is a soft delete: it frees the name for a corrected load
and leaves the files in place for running searches. Concurrent writers are not supported.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from troycast.sources import folders

INITIAL_LOAD = "first"


class IndexFolder:
    """An index folder at ``path``, previously initialised by ``create``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path
        self.settings = folders.read_latest_version(spark, f"{path}/settings")
        if self.settings is None:
            raise FileNotFoundError(f"no index has been built in {path}")

    @staticmethod
    def create(spark: SparkSession, path: str, **settings: int) -> None:
        """Write the settings shared by all loads. Raise if the index already has loads."""
        if folders.read_latest_version(spark, f"{path}/loads") is not None:
            raise FileExistsError(
                f"{path} already holds an index; open it and add to it"
            )
        folders.write_next_version(spark, f"{path}/settings", settings)

    def add(self, load_name: str, write_fn: Callable[[str], object]) -> None:
        """Call ``write_fn`` with a new path and commit the load, unless it is already active."""
        if load_name not in self._tables():
            table = folders.make_unique_name("table")
            write_fn(f"{self.path}/{table}")
            folders.write_next_version(
                self.spark, f"{self.path}/loads", [load_name, table]
            )

    def withdraw(self, load_name: str) -> None:
        """Soft-delete a load. Idempotent, but raises ``KeyError`` if the name was never used."""
        if load_name not in (history := self._history()):
            raise KeyError(f"{self.path} has never held a load named {load_name}")
        if history[load_name]:
            folders.write_next_version(
                self.spark, f"{self.path}/loads", [load_name, None]
            )

    def read(self, schema: str) -> DataFrame:
        """Read the rows of all active loads."""
        paths = (f"{self.path}/{table}" for table in self._tables().values())
        return self.spark.read.schema(schema).parquet(*paths)

    def _tables(self) -> dict[str, str]:
        return {
            load_name: table for load_name, table in self._history().items() if table
        }

    def _history(self) -> dict[str, str | None]:
        return dict(folders.read_all_versions(self.spark, f"{self.path}/loads"))
