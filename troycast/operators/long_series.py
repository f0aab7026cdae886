"""Row numbering, null filling and as-of joins for series of any length, with or without a key.

A window function processes a whole series in one task. This module instead range-partitions and
sorts the rows once into *ranges* of roughly equal size, regardless of series boundaries. Each step
then runs within the ranges. When a series spans ranges, one value is carried across the boundary:
a count, a maximum or its nearest few rows. Only the first and last series of a range can cross a
boundary, so the carried state is at most two rows per range.

The ranges are written to buckets. This keeps them stable even if an executor is lost, and lets any
number of steps run without another shuffle. Internal columns start with an underscore, so input
columns should not.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from troycast.functions.series import Series
from troycast.functions.sql import CUMULATIVE_FRAME, over, struct_expr
from troycast.operators.frames import derive, project, summarize
from troycast.sources.bucketed import Layout, read_bucketed, write_bucketed
from troycast.sources.folders import checkpoint, make_unique_path

# Ranges are hashed to buckets, so several per bucket are needed to balance bucket sizes.
_RANGES_PER_BUCKET = 8
_MIN_RANGE_ROWS, _BUCKET_ROWS = 1 << 11, 1 << 22
_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


class Scan(NamedTuple):
    """A prefix scan in three SQL stages; the last two are templates taking the previous output.

    ``summary`` aggregates a series' rows in one range, ``carry`` is a window over that series'
    summaries, and ``result`` combines the carried value with a window over the range's rows.
    """

    summary: str
    carry: str
    result: str


@dataclass(frozen=True)
class LongSeries:
    """Range-partitioned rows with a ``_range_no``. ``order`` must be unique within each series.

    ``keys`` identifies a series. ``outer`` holds the rows of the first and last series of each
    range. Summaries read only these boundary rows, so each step's windows process the others once.
    """

    ranged: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    outer: DataFrame

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        folder: str | None = None,
        num_ranges: int | None = None,
    ) -> LongSeries:
        """Range-partition ``df``, write it to ``folder`` and return a series backed by that data.

        ``folder`` defaults to a new shared path; the default ``num_ranges`` scales with row count.
        """
        spark, df = df.sparkSession, checkpoint(df)
        row_count = df.count()
        folder = folder or make_unique_path(spark, "long-series")
        layout = Layout.by(
            spark, ["_range_no"], [*keys, *order], at_least=row_count // _BUCKET_ROWS
        )
        num_ranges = num_ranges or min(
            _RANGES_PER_BUCKET * layout.buckets, 1 + row_count // _MIN_RANGE_ROWS
        )
        partitioned_df = df.repartitionByRange(num_ranges, *layout.order)
        numbered_df = derive(partitioned_df, _range_no="spark_partition_id()")
        write_bucketed(numbered_df, folder, layout)
        ranged_df = read_bucketed(spark, folder, numbered_df.schema)
        return cls(
            ranged_df, tuple(keys), tuple(order), _select_boundary_rows(ranged_df, keys)
        )

    def rows(self) -> DataFrame:
        """Return the result of the steps applied so far, without ``_range_no``."""
        return self.ranged.drop("_range_no")

    def numbered(self) -> LongSeries:
        """Add ``position_no``, the 1-based row number within each series."""
        row_offset = f"sum({{}}) {self._across(_PRECEDING_ROWS_FRAME)}"
        row_number = f"coalesce({{}}, 0) + row_number() {self._in_range()}"
        return self._scan(position_no=Scan("count(*)", row_offset, row_number))

    def first_rows(self, count: int) -> DataFrame:
        """Return the first ``count`` rows of each series, with their ``position_no``."""
        return self.numbered().rows().filter(f"position_no <= {count}")

    def filled(
        self, columns: Sequence[str], *, backward_first: bool = False
    ) -> LongSeries:
        """Forward-fill and then backward-fill nulls, or the reverse if ``backward_first``."""
        scans = {f"_last_{name}": self._last_known(name) for name in columns}
        scans |= {f"_next_{name}": self._next_known(name) for name in columns}
        primary, fallback = ("_next", "_last") if backward_first else ("_last", "_next")
        output_exprs = {
            name: f"coalesce({primary}_{name}, {fallback}_{name})" for name in columns
        }
        return self._scan(**scans)._derive(output_exprs, *scans)

    def interpolated(self, column: str) -> LongSeries:
        """Linearly interpolate nulls along ``position_no`` and flag them as ``imputed``.

        Leading and trailing nulls take the nearest non-null value.
        """
        known_point = (
            f"if(isnull({column}), NULL, {struct_expr(no='position_no', value=column)})"
        )
        scans = {
            "_behind": self._last_known(known_point),
            "_ahead": self._next_known(known_point),
        }
        numerator = "(_ahead.value - _behind.value) * (position_no - _behind.no)"
        interpolation = (
            f"_behind.value + try_divide({numerator}, _ahead.no - _behind.no)"
        )
        output_exprs = {
            column: f"coalesce({column}, {interpolation}, _behind.value, _ahead.value)",
            "imputed": f"isnull({column}) AND isnotnull(coalesce(_behind, _ahead))",
        }
        return self.numbered()._scan(**scans)._derive(output_exprs, *scans)

    def with_prior(self, column: str, name: str) -> LongSeries:
        """Add ``name``: ``column`` from the last row with a strictly lower first ``order`` value."""
        time_col = self.order[0]
        row_struct = struct_expr(time=time_col, value=column)

        def null_if_same_time(previous_row: str, current_time: str) -> str:
            return f"if(({previous_row}).time <=> {current_time}, NULL, {previous_row})"

        prior_at_time_change = null_if_same_time(
            f"lag({row_struct}) {self._in_range()}", time_col
        )
        prior_in_range = f"last({prior_at_time_change}) IGNORE NULLS {self._in_range(CUMULATIVE_FRAME)}"
        # One timestamp may span many ranges, so carry the row preceding it as well as the last row.
        last_row = f"lag({{0}}.cell) {self._across()}"
        prior_at_boundary = (
            f"coalesce({{0}}.closing, {null_if_same_time(last_row, '{0}.cell.time')})"
        )
        prior_scan = Scan(
            f"max_by({struct_expr(cell=row_struct, closing='_closing')}, struct({', '.join(self.order)}))",
            struct_expr(
                cell=last_row,
                closing=f"last({prior_at_boundary}) IGNORE NULLS {self._across(_PRECEDING_ROWS_FRAME)}",
            ),
            f"coalesce(_closing, {null_if_same_time('{0}.cell', time_col)}, {{0}}.closing).value",
        )
        scanned = self._derive({"_closing": prior_in_range})._scan(_prior=prior_scan)
        return scanned._derive({name: "_prior"}, "_prior", "_closing")

    def with_last_known(self, column: str) -> LongSeries:
        """Forward-fill nulls in ``column``. This step never looks ahead."""
        return self._scan(**{column: self._last_known(column)})

    def with_running_max(self, column: str) -> LongSeries:
        """Replace ``column`` with its running maximum, ignoring nulls."""
        carry = f"max({{}}) {self._across(_PRECEDING_ROWS_FRAME)}"
        running_max = (
            f"greatest(max({column}) {self._in_range(CUMULATIVE_FRAME)}, {{}})"
        )
        return self._scan(**{column: Scan(f"max({column})", carry, running_max)})

    def with_neighbours(self, column: str, max_offset: int) -> LongSeries:
        """Add ``<column>_before`` and ``_after``: arrays of ``max_offset`` values, nearest first.

        The arrays are shorter near the ends of a series and preserve null positions. Use
        ``neighbour_series`` to pass them to formulas for lags, returns and rolling statistics.
        """
        if max_offset < 1:
            raise ValueError("the reach must be at least one row")
        value_struct = struct_expr(value=column)
        sort_key = f"struct({', '.join(self.order)})"
        sides = {
            "_before": (
                "max_by",
                "reverse",
                f"ROWS BETWEEN {max_offset} PRECEDING AND 1 PRECEDING",
            ),
            "_after": (
                "min_by",
                "",
                f"ROWS BETWEEN 1 FOLLOWING AND {max_offset} FOLLOWING",
            ),
        }
        in_range_exprs, scans = {}, {}
        for side, (boundary_agg, order_func, frame) in sides.items():
            in_range_exprs[side] = (
                f"{order_func}(collect_list({value_struct}) {self._in_range(frame)})"
            )
            # A series may have only one row per range, so the frame must span max_offset ranges.
            range_summaries = f"{order_func}(collect_list({{}}) {self._across(frame)})"
            scans[side] = Scan(
                f"{boundary_agg}(array_prepend({side}, {value_struct}), {sort_key})",
                f"slice(flatten({range_summaries}), 1, {max_offset})",
                f"slice(concat({side}, coalesce({{}}, array())), 1, {max_offset})",
            )
        output_exprs = {f"{column}{side}": f"{side}.value" for side in sides}
        return self._derive(in_range_exprs)._scan(**scans)._derive(output_exprs, *sides)

    def _last_known(self, value: str) -> Scan:
        return Scan(
            f"max_by({value}, {self._place_if_known(value)})",
            f"last({{}}) IGNORE NULLS {self._across(_PRECEDING_ROWS_FRAME)}",
            f"coalesce(last({value}) IGNORE NULLS {self._in_range(CUMULATIVE_FRAME)}, {{}})",
        )

    def _next_known(self, value: str) -> Scan:
        return Scan(
            f"min_by({value}, {self._place_if_known(value)})",
            f"lead({{}}) IGNORE NULLS {self._across()}",
            f"coalesce({value}, lead({value}) IGNORE NULLS {self._in_range()}, {{}})",
        )

    def _scan(self, **scans: Scan) -> LongSeries:
        """Add scan columns in two passes: summarize the boundary rows, then process all rows."""
        group_keys = ["_range_no", *self.keys]
        summary_df = summarize(
            self.outer, group_keys, **{name: s.summary for name, s in scans.items()}
        )
        carry = struct_expr(
            **{name: scan.carry.format(name) for name, scan in scans.items()}
        )
        boundary_df = checkpoint(
            project(
                summary_df, _edge=f"struct({', '.join(group_keys)})", _carried=carry
            )
        )
        joined = self._apply(
            lambda df: _join_boundaries(df, boundary_df, group_keys, "left")
        )
        output_exprs = {
            name: scan.result.format(f"_carried.{name}") for name, scan in scans.items()
        }
        return joined._derive(output_exprs, "_edge", "_carried")

    def _derive(self, columns: dict[str, str], *drop_columns: str) -> LongSeries:
        return self._apply(lambda df: derive(df, **columns).drop(*drop_columns))

    def _apply(self, transform: Callable[[DataFrame], DataFrame]) -> LongSeries:
        return replace(self, ranged=transform(self.ranged), outer=transform(self.outer))

    def _in_range(self, frame: str = "") -> str:
        return over(["_range_no", *self.keys], ", ".join(self.order), frame)

    def _across(self, frame: str = "") -> str:
        return over(self.keys, "_range_no", frame)

    def _place_if_known(self, value: str) -> str:
        return f"if(isnull({value}), NULL, struct({', '.join(self.order)}))"


def neighbour_series(column: str) -> Series:
    """Return a ``Series`` backed by ``with_neighbours`` arrays; out-of-bounds offsets give null."""

    def value_at(lag: int) -> str:
        side = "before" if lag > 0 else "after"
        return f"try_element_at({column}_{side}, {abs(lag)})" if lag else column

    return value_at


class AsofJoinSide(NamedTuple):
    """One side of an as-of join: its rows, time expression and integer tiebreaker."""

    rows: DataFrame
    time: str
    row_id: str = "0"


def ranged_asof_join(
    points: AsofJoinSide,
    history: AsofJoinSide,
    keys: Sequence[str],
    folder: str | None = None,
    *,
    strict: bool = False,
    rank_by: Sequence[str] = (),
    ranges: int | None = None,
) -> DataFrame:
    """Like ``joins.asof_join``, but for raw rows that may be skewed on a key or a timestamp.

    Both sides are unioned into the ranges of a ``LongSeries`` in ``folder``. The ranges act as time
    buckets that are narrower where data is dense, and each receives the latest preceding history
    row. Ties on history time resolve to the highest row id. Null times never match.

    With ``rank_by``, a point matches the history row up to its time that ranks highest on those
    columns, rather than the latest. When joining on arrival time, this prevents a late-arriving
    row for an old date from overriding a newer one.
    """
    point_columns = [name for name in points.rows.columns if name not in keys]
    history_columns = [name for name in history.rows.columns if name not in keys]

    def build_sort_keys(side: AsofJoinSide, side_order: int) -> dict[str, str]:
        return {
            "asof_time": side.time,
            "asof_turn": str(side_order),
            "asof_id": f"bigint({side.row_id})",
        }

    left_df = project(
        points.rows,
        *keys,
        *point_columns,
        **build_sort_keys(points, -1 if strict else 1),
    )
    history_struct = f"struct({', '.join(dict.fromkeys([*rank_by, *history_columns]))})"
    right_df = project(
        history.rows, *keys, asof_hit=history_struct, **build_sort_keys(history, 0)
    )
    union_df = left_df.unionByName(
        right_df.filter("isnotnull(asof_time)"), allowMissingColumns=True
    )
    series = LongSeries.of(
        union_df, keys, list(build_sort_keys(points, 0)), folder, ranges
    )
    propagate = series.with_running_max if rank_by else series.with_last_known
    matched_df = propagate("asof_hit").rows().filter("asof_turn <> 0")
    return matched_df.select(
        *keys, *point_columns, *(f"asof_hit.{name}" for name in history_columns)
    )


def _select_boundary_rows(ranged_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    if not keys:
        return ranged_df
    group_keys = ["_range_no", *keys]
    window = over(["_range_no"], ", ".join(group_keys))
    is_boundary = f"isnull(lag(_range_no) {window}) OR isnull(lead(_range_no) {window})"
    boundary_keys_df = derive(
        ranged_df.select(*group_keys).distinct(), _is_outer=is_boundary
    ).filter("_is_outer")
    boundary_df = checkpoint(
        project(boundary_keys_df, _edge=f"struct({', '.join(group_keys)})")
    )
    return _join_boundaries(ranged_df, boundary_df, group_keys, "left_semi")


def _join_boundaries(
    df: DataFrame, boundary_df: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    join_condition = F.expr(
        " AND ".join(f"{name} <=> _edge.{name}" for name in join_keys)
    )
    return df.join(F.broadcast(boundary_df), join_condition, how)
