"""Partition work evenly, even when keys are skewed."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData, SparkSession

from troycast.operators.frames import derive, summarize
from troycast.session import get_parallelism


def estimate_shard_count(spark: SparkSession, total: int | None, per_shard: int) -> int:
    """Return the shard count for about ``per_shard`` units of work each, at least one per core."""
    return max(math.ceil((total or 0) / per_shard), get_parallelism(spark))


def group_by_shard(
    df: DataFrame, num_shards: int, column: str = "shard"
) -> GroupedData:
    """Group by an integer column from 0 to ``num_shards - 1``, with exactly one shard per task."""
    return df.repartitionById(num_shards, column).groupBy(column)


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    row_id: str,
    having: str = "true",
    /,
    **aggregates: str,
) -> DataFrame:
    """Add group aggregates to each row, keeping only the groups that satisfy ``having``.

    A window function would send a whole group to one task. Instead, aggregates are combined before
    the shuffle and joined back with a 64-way salt on ``row_id``; adaptive query execution splits
    any remaining skewed partitions. Totals are replicated only for the salts present in each group.
    Rows with a null key are dropped.
    """
    salted = derive(df, salt=f"int(pmod(xxhash64({row_id}), 64))")
    totals = summarize(salted, keys, salts="bit_or(shiftleft(1L, salt))", **aggregates)
    used_salts = "explode(filter(sequence(0, 63), bit -> getbit(salts, bit) = 1))"
    replicated_totals = derive(totals.filter(having), salt=used_salts).drop("salts")
    return salted.join(replicated_totals, [*keys, "salt"]).drop("salt")
