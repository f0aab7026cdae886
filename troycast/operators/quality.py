"""Quality checks of monthly price series.

A check never raises. It gives each series a status of ``pass``, ``warn`` or ``fail``, so one bad
series does not stop the others. Checks are plain descriptions, and any number of them is measured
in one aggregation over a panel with one row per series and month.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from troycast.domain import INSTRUMENT_KEY, PRICE, STUDY_RANGE, MonthRange
from troycast.functions import series
from troycast.functions.dates import in_range, month_number
from troycast.functions.series import Series
from troycast.functions.sql import array_expr, case_when, literal, over, struct_expr
from troycast.operators.frames import derive, project, summarize
from troycast.operators.offsets import MonthOffsets

PRICE_FLOOR = 1.0
EXTREME_DROP_PERCENT = -50.0
MIN_DISTINCT_PERCENT = 80
MONITORED_RANGES = {
    f"{first}-{last}": MonthRange.of_years(first, last)
    for first, last in ((2017, 2019), (2020, 2022), (2023, 2025))
}

# How many low bits of a 64-bit position are dropped at each level of ``measure_stored_order``.
_POSITION_LEVELS = (13, 30, 47)


@dataclass(frozen=True)
class Check:
    """A check: aggregates over the months of a series, and a verdict on them.

    ``observed``, which is compared with ``threshold``, and ``status`` are expressions over the
    named ``measures``.
    """

    name: str
    measures: Mapping[str, str]
    observed: str
    threshold: float
    status: str


def unique_months() -> Check:
    """Fails a series that holds a month more than once. Needs ``copies`` from ``keep_first``."""
    measures = {
        "row_count": "sum(copies)",
        "repeated_months": "count_if(copies > 1)",
        "repeated_rows": "sum(if(copies > 1, copies, 0))",
    }
    status = _status_sql(fail="repeated_rows > 0")
    return Check("check_unique_months", measures, "repeated_rows", 0, status)


def flat_prices(max_flat_years: int = 5, min_move: float = 0.001) -> Check:
    """Fails a series with too many years of a single price. Flat months are only counted."""
    measures = {
        "flat_months": f"count_if(abs(price_move) < {literal(min_move)})",
        "flat_years": "count_if(opens_flat_year)",
    }
    status = _status_sql(fail=f"flat_years > {max_flat_years}")
    return Check("check_flat_prices", measures, "flat_years", max_flat_years, status)


def extreme_drops(percent: float = EXTREME_DROP_PERCENT) -> Check:
    """Fails a series whose price changes by less than ``percent`` in a month."""
    worst_first = "if(isnull(price_change), NULL, struct(price_change, month_start))"
    measures = {
        "drop_count": f"count_if(price_change < {literal(percent)})",
        "worst_change": "min(price_change)",
        "worst_month": f"min_by(month_start, {worst_first})",
    }
    status = _status_sql(fail="drop_count > 0")
    return Check("check_extreme_drops", measures, "worst_change", percent, status)


def price_floor(floor: float = PRICE_FLOOR) -> Check:
    """Fails a series with a price below ``floor``, the usual sign of a wrong unit."""
    too_low = f"{PRICE} < {literal(floor)}"
    measures = {
        "below_floor": f"count_if({too_low})",
        "first_month_below": f"min(if({too_low}, month_start, NULL))",
        "min_price": f"min({PRICE})",
    }
    return Check(
        "check_price_floor",
        measures,
        "min_price",
        floor,
        _status_sql(fail="below_floor > 0"),
    )


def range_variation(
    ranges: Mapping[str, MonthRange] = MONITORED_RANGES,
    min_percent: int = MIN_DISTINCT_PERCENT,
) -> Check:
    """Warns if a named range has few distinct prices for its rows. Empty ranges are skipped."""

    def measure(name: str, span: MonthRange) -> str:
        inside = in_range("month_start", span)
        rows = f"count_if({inside})"
        # Adding zero turns -0.0 into 0.0, which a set would keep apart.
        distinct = f"bigint(size(collect_set(if({inside}, {PRICE} + 0, NULL))))"
        status = _status_sql(warn=f"100 * {distinct} < {min_percent} * {rows}")
        return struct_expr(
            range_name=literal(name),
            row_count=rows,
            distinct_prices=distinct,
            status=status,
        )

    measured = array_expr(measure(name, span) for name, span in ranges.items())
    return Check(
        "check_range_variation",
        {"ranges": f"filter({measured}, r -> r.row_count > 0)"},
        "array_min(transform(ranges, r -> 100 * r.distinct_prices / r.row_count))",
        min_percent,
        _status_sql(warn="array_contains(ranges.status, 'warn')"),
    )


def timeline(span: MonthRange = STUDY_RANGE) -> Check:
    """Fails a series that does not reach both ends of ``span``, and warns of gaps within it."""
    present = f"count_if({in_range('month_start', span)})"
    measures = {
        "first_month": "min(month_start)",
        "last_month": "max(month_start)",
        "months_present": present,
        "months_missing": f"{span.months} - {present}",
    }
    status = _status_sql(
        fail=f"first_month > {literal(span.first)} OR last_month < {literal(span.last)}",
        warn="months_missing > 0",
    )
    return Check("check_timeline", measures, "months_missing", 0, status)


def no_gaps() -> Check:
    """Fails a series that lacks a month between its own first and last."""
    number = month_number("month_start")
    measures = {"inner_gaps": f"max({number}) - min({number}) + 1 - count(*)"}
    return Check(
        "check_no_gaps", measures, "inner_gaps", 0, _status_sql(fail="inner_gaps > 0")
    )


def stored_order() -> Check:
    """Warns if months were not stored in ascending order. See ``measure_stored_order``."""
    return Check(
        "check_stored_order",
        {},
        "backward_steps",
        0,
        _status_sql(warn="backward_steps > 0"),
    )


def _status_sql(**conditions: str) -> str:
    return case_when(conditions, "pass")


PRICE_CHECKS = (extreme_drops(), flat_prices(), price_floor())
STRUCTURE_CHECKS = (timeline(), unique_months())
PANEL_CHECKS = (*PRICE_CHECKS, range_variation(), *STRUCTURE_CHECKS)


def price_change(prices: Series) -> str:
    """The percent change from the previous month, if that had a positive price."""
    return f"if({prices(1)} > 0, {series.percent_change(prices)}, NULL)"


def compute_check_measures(
    panel: DataFrame, checks: Sequence[Check], keys: Sequence[str] = INSTRUMENT_KEY
) -> DataFrame:
    """One row per series with the measures of all the checks."""
    return summarize(
        _with_month_context(panel, keys), keys, **_merge_check_measures(checks)
    )


def run_check(
    panel: DataFrame, check: Check, keys: Sequence[str] = INSTRUMENT_KEY
) -> DataFrame:
    """One row per series with the measures and the ``status`` of one check."""
    return derive(compute_check_measures(panel, [check], keys), status=check.status)


def check_names_with_status(checks: Sequence[Check], status: str) -> str:
    """The sorted names of the checks that give a measured series this status."""
    ordered = sorted(checks, key=lambda check: check.name)
    names = (
        f"if({c.status} = {literal(status)}, {literal(c.name)}, '')" for c in ordered
    )
    return f"array_remove({array_expr(names)}, '')"


def findings(
    measured: DataFrame, checks: Sequence[Check], keys: Sequence[str] = INSTRUMENT_KEY
) -> DataFrame:
    """One row per measured series and check, with the observed value, threshold and status."""
    rows = (
        struct_expr(
            check_name=literal(check.name),
            observed=f"double({check.observed})",
            threshold=literal(float(check.threshold)),
            status=check.status,
        )
        for check in checks
    )
    return project(measured, *keys, f"inline({array_expr(rows)})")


def with_failed_checks(
    panel: DataFrame, checks: Sequence[Check], keys: Sequence[str] = INSTRUMENT_KEY
) -> DataFrame:
    """Add to every row the ``failed_checks`` of its series, by windows instead of a join.

    Each measure of the checks must be a single aggregate, as those of ``PRICE_CHECKS`` are. They
    stay on the row in ``measures``, for ``already_measured``.
    """
    windows = {
        name: f"{text} {over(keys)}"
        for name, text in _merge_check_measures(checks).items()
    }
    measured = derive(_with_month_context(panel, keys), **windows)
    return project(
        measured,
        *panel.columns,
        failed_checks=check_names_with_status(checks, "fail"),
        measures=f"struct({', '.join(windows)})",
    )


def use_precomputed_measures(check: Check) -> Check:
    """The check for rows that each carry their series' measures as columns."""
    return replace(check, measures={name: f"first({name})" for name in check.measures})


def count_out_of_order_rows(
    rows: DataFrame, keys: Sequence[str] = INSTRUMENT_KEY, position: str = "row_id"
) -> DataFrame:
    """Count the rows whose month is earlier than that of the series' preceding stored row.

    This needs every raw row in order, and one series may own most of them. So rows are compared
    within blocks of neighbouring positions, then the blocks at their seams, and so on upwards.
    However the unique positions are spread, no window holds more than 2**17 rows.
    """
    runs = project(
        rows,
        *keys,
        starts_at=f"bigint({position})",
        opening_month="month_start",
        closing_month="month_start",
        backward_steps="0L",
        first_row_id="bigint(NULL)",
    )
    for bits in _POSITION_LEVELS:
        runs = _merge_runs(
            derive(runs, block=f"shiftright(starts_at, {bits})"), [*keys, "block"]
        )
    return _merge_runs(runs, keys).select(*keys, "backward_steps", "first_row_id")


def validate_columns_absent(frame: DataFrame, forbidden: Sequence[str]) -> None:
    """Raise if the frame has one of the columns, such as a raw date that should be gone by now."""
    found = [name for name in frame.columns if name in forbidden]
    if found:
        raise ValueError(f"columns that must not be in this table: {found}")


def _merge_check_measures(checks: Sequence[Check]) -> dict[str, str]:
    return {name: text for check in checks for name, text in check.measures.items()}


def _with_month_context(panel: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add what the checks need to know about a month's surroundings; unused facts are pruned."""
    months = MonthOffsets(keys)
    prices = months.series(PRICE)
    moves = months.derive(
        panel,
        price_move=series.change(prices),
        price_change=price_change(prices),
        year_no="year(month_start)",
    )
    year = over([*keys, "year_no"])
    is_flat = f"min({PRICE}) {year} = max({PRICE}) {year}"
    return derive(
        moves, opens_flat_year=f"{is_flat} AND month_start = min(month_start) {year}"
    )


def _merge_runs(runs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join consecutive runs of rows into one per key, counting the backward steps at the seams."""
    seams = derive(
        runs, steps_back=f"opening_month < lag(closing_month) {over(keys, 'starts_at')}"
    )
    return summarize(
        seams,
        keys,
        opening_month="min_by(opening_month, starts_at)",
        closing_month="max_by(closing_month, starts_at)",
        backward_steps="sum(backward_steps) + count_if(steps_back)",
        first_row_id="min(if(steps_back, starts_at, first_row_id))",
        starts_at="min(starts_at)",
    )
