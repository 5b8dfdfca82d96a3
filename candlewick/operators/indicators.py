"""Compute the five technical indicators with a single shuffle and sort.

All windows are row-based rather than date-based. Arithmetic uses exact cents, so equal moves compare equal, flat
prices give exact zeros and results do not depend on partitioning. All indicators are always added to the plan;
Spark's column pruning removes those the caller does not select, along with their unused source columns.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame

from candlewick.functions.formulas import (
    DAILY_SERIES,
    SeriesSpec,
    with_columns,
    explode_structs,
    named_struct,
    aggregate_by,
)
from candlewick.functions.numbers import to_cents, hundredths
from candlewick.operators.skew import (
    apply_windows_in_blocks,
    get_last_n_rows,
    repeat_rows,
)
from candlewick.schemas import BAR_KEY, INDICATORS, MODEL_VALUES, WIDE_COLUMNS

AVERAGE_ROWS = 7
INDICATOR_ROWS = 14

# Number of preceding rows that a row's indicators depend on: the rest of its window plus the row before the window.
LOOKBACK_ROWS = INDICATOR_ROWS

# Window aggregates for the moving average (_CLOSE_TOTALS) and the other four indicators (_MOVE_TOTALS).
_CLOSE_TOTALS = {
    "closes": "count(close)",
    "close_sum": "sum(coalesce(close_cents, 0D))",
}
_MOVE_TOTALS = {
    "gains": "sum(gain_cents)",
    "losses": "sum(loss_cents)",
    "highest_high": "max(high)",
    "lowest_low": "min(low)",
    "ranges": "count(range_cents)",
    "range_sum": "sum(coalesce(range_cents, 0D))",
    "plus": "sum(plus_cents)",
    "minus": "sum(minus_cents)",
}


def with_indicators(bars: DataFrame, series: SeriesSpec = DAILY_SERIES) -> DataFrame:
    """Add all five indicators. Bars must have high, low and close, and a unique sort key within each series.

    - ``ma_7_day``: mean of 7 closes; null unless all 7 are non-null.
    - ``rsi``: gains as a percentage of all close-to-close movement over 14 rows; 100 if no losses; null before row 14.
    - ``stochastic_oscillator``: position of the close between ``lowest_low`` and ``highest_high`` over up to 14 rows.
    - ``atr``: unrounded mean of the non-null true ranges over up to 14 rows.
    - ``adx``: directional movement index over 14 rows, without further smoothing; null before row 14.
    """
    indicators = _with_indicator_values(
        _with_window_totals(bars, series), AVERAGE_ROWS, INDICATOR_ROWS
    )
    return indicators.selectExpr(*bars.columns, *MODEL_VALUES)


def with_indicators_in_blocks(
    bars: DataFrame, series: SeriesSpec, long: str
) -> DataFrame:
    """Add indicators to intraday series, splitting those too large for one task (matching ``long``) into blocks."""
    return apply_windows_in_blocks(bars, series, LOOKBACK_ROWS, with_indicators, long)


def compute_daily_indicators(prices: DataFrame) -> DataFrame:
    """Return one row per daily bar with its date, symbol, close and the columns of all five models."""
    return with_indicators(prices).selectExpr(*WIDE_COLUMNS)


def compute_indicators_from_raw(prices: DataFrame) -> DataFrame:
    """Compute daily indicators for a source that may have null or duplicate keys, returning one row per source row.

    Rows with the same key are aggregated into one bar and share its values, so duplicates cannot skew a window.
    """
    bars = aggregate_by(
        prices,
        BAR_KEY,
        high="max(high)",
        low="min(low)",
        close="max(close)",
        source_rows="count(*)",
    )
    return repeat_rows(
        with_indicators(bars).selectExpr(*WIDE_COLUMNS, "source_rows"), "source_rows"
    )


def compute_indicators_since(prices: DataFrame, start_col: str) -> DataFrame:
    """Compute indicators for bars dated on or after their ``start_col`` value, using only the required lookback."""
    with_lead_date = with_columns(
        prices, reaches=f"lead(date, {LOOKBACK_ROWS}) {DAILY_SERIES.over()}"
    )
    required_bars = with_lead_date.filter(
        f"reaches IS NULL OR reaches >= {start_col}"
    ).drop("reaches")
    return with_indicators(required_bars).filter(f"date >= {start_col}")


def compute_indicators_between(
    prices: DataFrame, start: dt.date, end: dt.date
) -> DataFrame:
    """Compute indicators from ``start`` to ``end``, inclusive.

    Both date filters are pushed down to the scan, and each task trims the earlier bars to the lookback.
    """
    date_filter = f"date BETWEEN DATE '{start}' AND DATE '{end}'"
    lookback = get_last_n_rows(
        prices.filter(f"date < DATE '{start}'"), DAILY_SERIES, LOOKBACK_ROWS
    )
    return with_indicators(prices.filter(date_filter).unionByName(lookback)).filter(
        date_filter
    )


def compute_affected_indicators(prices: DataFrame, changed_col: str) -> DataFrame:
    """Compute indicators for all bars a change can affect: those flagged by ``changed_col`` and the 14 after each."""
    near_change = f"bool_or({changed_col}) {DAILY_SERIES.around(LOOKBACK_ROWS)}"
    bars = with_columns(
        prices,
        near=near_change,
        affected=f"bool_or({changed_col}) {DAILY_SERIES.over(LOOKBACK_ROWS + 1)}",
    )
    return (
        with_indicators(bars.filter("near")).filter("affected").drop("near", "affected")
    )


def compute_forecast_indicators(prices: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Append later-dated forecasts to each price history and return their indicators, numbered by ``step``."""
    columns = (*BAR_KEY, "high", "low", "close")
    lookback = get_last_n_rows(prices, DAILY_SERIES, LOOKBACK_ROWS).selectExpr(
        *columns, "false AS is_forecast"
    )
    combined = lookback.unionByName(
        forecasts.selectExpr(*columns, "true AS is_forecast")
    )
    combined = with_columns(
        combined, last_bar="max(if(is_forecast, NULL, date)) OVER (PARTITION BY symbol)"
    )
    extended = with_columns(
        combined.filter("NOT is_forecast OR date > last_bar"),
        step=f"count_if(is_forecast) {DAILY_SERIES.so_far()}",
    )
    forecast_indicators = with_indicators(extended).filter("is_forecast")
    return forecast_indicators.selectExpr(
        "date", "symbol", "int(step) AS step", "close", *INDICATORS
    )


def sweep_window_lengths(prices: DataFrame, window_lengths: Sequence[int]) -> DataFrame:
    """Compute all five indicators for each window length, returning one row per bar and length.

    Spark re-aggregates a sliding window for every row. To reduce that cost, a long window is built from pre-aggregated
    14-row subwindows plus a short remainder, so a 200-row window takes 18 steps instead of 200.
    """
    lengths = sorted(set(window_lengths))
    if not lengths or lengths[0] < 1:
        raise ValueError("give at least one window length, and only positive ones")
    aggregates = _CLOSE_TOTALS | _MOVE_TOTALS
    subwindow_exprs = {
        f"{name}_{length}": f"{aggregate} {DAILY_SERIES.over(length)}"
        for length in (INDICATOR_ROWS, *map(_last_subwindow_length, lengths))
        for name, aggregate in aggregates.items()
    }
    window_structs = {
        f"window_{length}": named_struct(
            {"window_rows": length}
            | {name: _combine_subwindows(name, length) for name in aggregates}
        )
        for length in lengths
    }
    bars = with_columns(
        with_columns(with_price_moves(prices), **subwindow_exprs), **window_structs
    )
    window_totals = bars.selectExpr(
        "date", "symbol", "bar_no", "close_cents", explode_structs(window_structs)
    )
    indicators = _with_indicator_values(
        window_totals, "window_rows", "window_rows"
    ).select("date", "symbol", "window_rows", *INDICATORS)
    return indicators.withColumnRenamed("ma_7_day", "moving_average")


def compute_true_ranges(prices: DataFrame) -> DataFrame:
    """Return each bar's true range and its three components. The range is their maximum, or null if any is null."""
    return with_price_moves(prices).selectExpr(
        "date",
        "symbol",
        "previous_cents / 100 AS prev_close",
        "high_low_cents / 100 AS high_low",
        "high_close_cents / 100 AS high_close",
        "low_close_cents / 100 AS low_close",
        "range_cents / 100 AS true_range",
    )


def compute_gains_and_losses(prices: DataFrame) -> DataFrame:
    """Return each bar's close-to-close change, split into gain and loss, and their means over full 14-row windows."""
    return _with_window_totals(prices, DAILY_SERIES).selectExpr(
        "date",
        "symbol",
        "(close_cents - previous_cents) / 100 AS price_change",
        "gain_cents / 100 AS gain",
        "loss_cents / 100 AS loss",
        f"{_full_window_mean('gains')} / 100 AS avg_gain",
        f"{_full_window_mean('losses')} / 100 AS avg_loss",
    )


def compute_directional_movements(prices: DataFrame) -> DataFrame:
    """Return each bar's directional movements (+DM, -DM) and their 14-row means as percentages of ATR (+DI, -DI)."""
    return _with_window_totals(prices, DAILY_SERIES).selectExpr(
        "date",
        "symbol",
        "plus_cents / 100 AS plus_dm",
        "minus_cents / 100 AS minus_dm",
        f"100 * {_full_window_mean('plus')} * try_divide(ranges, range_sum) AS plus_di",
        f"100 * {_full_window_mean('minus')} * try_divide(ranges, range_sum) AS minus_di",
    )


def with_price_moves(bars: DataFrame, series: SeriesSpec = DAILY_SERIES) -> DataFrame:
    """Add ``bar_no`` and each bar's price movements relative to the previous bar, in cents.

    A null change counts as zero gain and loss, and null or equal up and down moves count as zero directional
    movement. The true range is null if any of its components is null.
    """
    lag_exprs = {
        f"{name}_before": f"lag({name}) {series.over()}"
        for name in ("high", "low", "close")
    }
    bars = with_columns(
        with_columns(bars, bar_no=f"row_number() {series.over()}", **lag_exprs),
        close_cents=to_cents("close"),
        high_cents=to_cents("high"),
        low_cents=to_cents("low"),
        previous_cents=to_cents("close_before"),
        up_cents=f"{to_cents('high')} - {to_cents('high_before')}",
        down_cents=f"{to_cents('low_before')} - {to_cents('low')}",
    )
    bars = with_columns(
        bars,
        gain_cents="greatest(close_cents - previous_cents, 0D)",
        loss_cents="greatest(previous_cents - close_cents, 0D)",
        plus_cents="if(up_cents > down_cents AND up_cents > 0, up_cents, 0D)",
        minus_cents="if(down_cents > up_cents AND down_cents > 0, down_cents, 0D)",
        high_low_cents="abs(high_cents - low_cents)",
        high_close_cents="abs(high_cents - previous_cents)",
        low_close_cents="abs(low_cents - previous_cents)",
    )
    # The largest of the three distances is the sum of the other two. Unlike greatest(), a sum propagates nulls.
    return with_columns(
        bars, range_cents="(high_low_cents + high_close_cents + low_close_cents) / 2"
    )


def _with_window_totals(bars: DataFrame, series: SeriesSpec) -> DataFrame:
    close_exprs = {
        name: f"{aggregate} {series.over(AVERAGE_ROWS)}"
        for name, aggregate in _CLOSE_TOTALS.items()
    }
    move_exprs = {
        name: f"{aggregate} {series.over(INDICATOR_ROWS)}"
        for name, aggregate in _MOVE_TOTALS.items()
    }
    return with_columns(with_price_moves(bars, series), **close_exprs, **move_exprs)


def _last_subwindow_length(rows: int) -> int:
    """Return the length of a window's most recent subwindow; all others have 14 rows."""
    return (rows - 1) % INDICATOR_ROWS + 1


def _combine_subwindows(total_name: str, rows: int) -> str:
    extremum_func = {"highest_high": "greatest", "lowest_low": "least"}.get(total_name)
    default = "NULL" if extremum_func else "0"
    offsets = range(_last_subwindow_length(rows), rows, INDICATOR_ROWS)
    terms = [
        f"lag({total_name}_{INDICATOR_ROWS}, {offset}, {default}) {DAILY_SERIES.over()}"
        for offset in offsets
    ]
    terms += [f"{total_name}_{_last_subwindow_length(rows)}", default]
    return (
        f"{extremum_func}({', '.join(terms)})" if extremum_func else " + ".join(terms)
    )


def _full_window_mean(total_col: str) -> str:
    return f"if(bar_no >= {INDICATOR_ROWS}, {total_col} / {INDICATOR_ROWS}, NULL)"


def _with_indicator_values(
    totals: DataFrame, average_rows: int | str, rows: int | str
) -> DataFrame:
    """Derive the indicators from window totals. Each rounded value uses one division of exact terms, in hundredths."""
    highest_cents = to_cents("highest_high")
    lowest_cents = to_cents("lowest_low")
    unrounded_exprs = {
        "ma_7_day": f"if(closes = {average_rows}, close_sum / closes, NULL)",
        "rsi": f"if(bar_no >= {rows}, if(losses = 0, 10000D, 10000 * gains / (gains + losses)), NULL)",
        "stochastic_oscillator": f"try_divide(10000 * (close_cents - {lowest_cents}), {highest_cents} - {lowest_cents})",
        "adx": f"if(bar_no >= {rows} AND range_sum > 0, try_divide(10000 * abs(plus - minus), plus + minus), NULL)",
    }
    rounded_exprs = {name: hundredths(name) for name in unrounded_exprs}
    return with_columns(
        with_columns(totals, **unrounded_exprs),
        **rounded_exprs,
        atr="try_divide(range_sum, 100 * ranges)",
    )
