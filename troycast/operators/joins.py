"""As-of joins, which Spark lacks, and lookup joins that tolerate skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from troycast.domain import INSTRUMENT_KEY
from troycast.functions.sql import CUMULATIVE_FRAME, over
from troycast.operators.frames import derive, project
from troycast.session import get_parallelism
from troycast.sources.folders import checkpoint

# Lookups have a few fixed-width columns, so this limit keeps a broadcast to tens of megabytes.
MAX_BROADCAST_ROWS = 1_000_000


class Lookup:
    """A narrow lookup table, unique on ``keys``, for joins to much larger, possibly skewed tables.

    The table is eagerly materialized and counted. A small table is broadcast to avoid shuffling
    the large side; otherwise the join uses ``salted_join``.
    """

    def __init__(
        self,
        table: DataFrame,
        keys: Sequence[str] = INSTRUMENT_KEY,
        max_broadcast_rows: int = MAX_BROADCAST_ROWS,
    ) -> None:
        self.table = checkpoint(table)
        self.keys = list(keys)
        self.row_count = self.table.count()
        self.is_small = self.row_count <= max_broadcast_rows

    def attach(self, df: DataFrame, row_id: str, how: str = "left") -> DataFrame:
        """Join the lookup's columns to ``df``; ``row_id`` distinguishes rows with the same key."""
        if self.is_small:
            return df.join(F.broadcast(self.table), self.keys or None, how)
        return salted_join(df, self.table, self.keys, row_id, how)

    def restrict(self, df: DataFrame, row_id: str) -> DataFrame:
        """Like ``attach``, but keep only the rows whose key is in the lookup."""
        return self.attach(df, row_id, "inner")


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    row_id: str,
    how: str = "left",
) -> DataFrame:
    """Join a lookup of any size, unique on ``keys``, salting each key to spread it across tasks.

    The salt is a hash of ``row_id``, so it is deterministic across task retries. Lookup rows are
    replicated only for the salts that occur with their key, so rare keys add no overhead.
    """
    salted_df = derive(
        df, salt=f"pmod(xxhash64({row_id}), {4 * get_parallelism(df.sparkSession)})"
    )
    replicated_df = (
        salted_df.select(*keys, "salt").distinct().join(lookup_df, list(keys))
    )
    return salted_df.join(replicated_df, [*keys, "salt"], how).drop("salt")


def asof_join(
    points: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    point_time: str,
    history_time: str,
    *,
    strict: bool = False,
    current: Sequence[str] = (),
) -> DataFrame:
    """Join each point to its key's latest history row at or before its time (before if ``strict``).

    Nulls in the matched row are not filled from older rows. Unmatched points get null history
    columns. Both sides are unioned and sorted once, which is O(n log n) per key, whereas an
    inequality join is quadratic. Each side should be unique on key and time because each key is
    sorted in a single task; use ``long_series.ranged_asof_join`` for raw, skewed data.

    Even in a strict join, ``current`` columns come from the exact time match when there is one.
    """
    point_columns = [name for name in points.columns if name not in keys]
    history_columns = [name for name in history.columns if name not in keys]
    left_df = project(points, *keys, *point_columns, at=point_time, is_point="true")
    history_struct = f"struct({', '.join(history_columns)})"
    right_df = project(
        history, *keys, at=history_time, is_point="false", hit=history_struct
    )
    window = over(keys, f"at, is_point {'DESC' if strict else 'ASC'}", CUMULATIVE_FRAME)
    union_df = left_df.unionByName(
        right_df.filter("isnotnull(at)"), allowMissingColumns=True
    )
    match_exprs = {"hit": f"last(hit) IGNORE NULLS {window}"}
    output_exprs = {name: f"hit.{name}" for name in history_columns}
    if strict and current:
        lead_window = over(keys, "at, is_point DESC")
        match_exprs["tied"] = (
            f"if(lead(at) {lead_window} = at, lead(hit) {lead_window}, NULL)"
        )
        output_exprs |= {name: f"coalesce(tied, hit).{name}" for name in current}
    return project(
        derive(union_df, **match_exprs).filter("is_point"),
        *keys,
        *point_columns,
        **output_exprs,
    )
