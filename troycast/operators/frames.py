"""Small DataFrame helpers shared by the other operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from troycast.session import get_parallelism


def derive(frame: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns, each given as a SQL expression over the existing ones."""
    return frame.withColumns({name: F.expr(sql) for name, sql in expressions.items()})


def project(frame: DataFrame, /, *kept: str, **expressions: str) -> DataFrame:
    """Select the ``kept`` columns, followed by named SQL expressions."""
    return frame.selectExpr(
        *kept, *(f"{sql} AS {name}" for name, sql in expressions.items())
    )


def summarize(frame: DataFrame, keys: Sequence[str], /, **aggregates: str) -> DataFrame:
    """Group by ``keys`` and compute the named SQL aggregates."""
    columns = (F.expr(f"{sql} AS {name}") for name, sql in aggregates.items())
    return frame.groupBy(*keys).agg(*columns)


def transform_columns(
    frame: DataFrame, columns: Sequence[str], build_expr: Callable[[str], str]
) -> DataFrame:
    """Replace each of ``columns`` with the SQL expression that ``build_expr`` returns for it."""
    return derive(frame, **{column: build_expr(column) for column in columns})


def filter_without_pushdown(frame: DataFrame, condition: str) -> DataFrame:
    """Filter on expensive derived columns while preventing predicate pushdown.

    Spark would push an ordinary filter below the projection and inline the expressions. They would
    be evaluated twice, in generated code that can grow too large for the JVM to compile. Exploding
    a single-element or null array filters the same rows and is not pushed down.
    """
    return derive(frame, _kept=f"explode(if({condition}, array(true), NULL))").drop(
        "_kept"
    )


def collect_bounded(
    frame: DataFrame, max_rows: int, description: str
) -> list[dict[str, Any]]:
    """Collect a small table to the driver. Raise, rather than truncate, above ``max_rows``."""
    rows = frame.take(max_rows + 1)
    if len(rows) > max_rows:
        raise ValueError(f"{description} has more than the {max_rows} rows it may have")
    return [row.asDict() for row in rows]


def spread(frame: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys`` across all cores for a step that is CPU-heavy for its data size.

    The partition count differs from the session's. Otherwise Spark would skip this shuffle for a
    DataFrame that is already partitioned by the keys, and then coalesce its partitions.
    """
    return frame.repartition(2 * get_parallelism(frame.sparkSession), *keys)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame within the block. Lost partitions are recomputed from lineage."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently to make use of idle cores."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
