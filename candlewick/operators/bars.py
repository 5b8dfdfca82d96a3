"""Aggregate trades into OHLCV bars and resample bars to longer timeframes.

All bars use map-side partial aggregation, so a hot symbol or date produces one partial bar per task and its rows
are never collected into a single partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from candlewick.functions.calendar import monday_of, utc_date, utc_floor
from candlewick.functions.formulas import (
    SeriesSpec,
    with_columns,
    aggregate_by,
    union_all,
)
from candlewick.operators.indicators import with_indicators_in_blocks
from candlewick.operators.skew import build_hot_key_condition
from candlewick.runtime import checkpoint
from candlewick.schemas import BAR_KEY, INDICATORS, MEASURES

TRADE_SERIES = SeriesSpec(("symbol",), ("traded_at", "trade_id"))
INTRADAY_SERIES = SeriesSpec(("symbol", "timeframe"), ("bar_start",))

_TRADE_SORT_KEY = "struct(traded_at, trade_id)"
_TRADE_BAR_AGGREGATES = {
    "open": f"min_by(price, {_TRADE_SORT_KEY})",
    "high": "max(price)",
    "low": "min(price)",
    "close": f"max_by(price, {_TRADE_SORT_KEY})",
    "volume": "coalesce(sum(shares), 0)",
    "trades": "count(*)",
}


def clean_trades(ticks: DataFrame) -> DataFrame:
    """Deduplicate trades and drop those with a null symbol, timestamp or price. Zero and outlier prices are kept."""
    return ticks.filter(
        "symbol IS NOT NULL AND traded_at IS NOT NULL AND price IS NOT NULL"
    ).distinct()


def with_trade_date(trades: DataFrame) -> DataFrame:
    """Add ``date``, the UTC date of execution."""
    return with_columns(trades, date=utc_date("traded_at"))


def daily_bars(trades: DataFrame) -> DataFrame:
    """Build one bar per symbol and UTC date. ``first_trade`` and ``last_trade`` support incremental merges."""
    trade_bounds = {
        "first_trade": f"min({_TRADE_SORT_KEY})",
        "last_trade": f"max({_TRADE_SORT_KEY})",
    }
    return aggregate_by(
        with_trade_date(trades), BAR_KEY, **_TRADE_BAR_AGGREGATES, **trade_bounds
    )


def merge_daily_bars(*parts: DataFrame) -> DataFrame:
    """Merge partial daily bars, built from disjoint sets of trades, into one bar per symbol and date."""
    trade_bounds = {"first_trade": "min(first_trade)", "last_trade": "max(last_trade)"}
    return aggregate_by(
        union_all(parts),
        BAR_KEY,
        **_bar_rollup_aggregates(*trade_bounds),
        trades="sum(trades)",
        **trade_bounds,
    )


def minute_bars(trades: DataFrame) -> DataFrame:
    """Build one bar per symbol and UTC minute that has trades."""
    bucketed = with_columns(trades, bar_start=utc_floor("traded_at", "minute"))
    return aggregate_by(bucketed, ["symbol", "bar_start"], **_TRADE_BAR_AGGREGATES)


def resample_bars(bars: DataFrame, unit: str) -> DataFrame:
    """Roll intraday bars up to UTC hours or days."""
    bucketed = with_columns(
        bars, part_start="bar_start", bar_start=utc_floor("bar_start", unit)
    )
    return aggregate_by(
        bucketed,
        ["symbol", "bar_start"],
        **_bar_rollup_aggregates("part_start", "part_start"),
    )


def build_weekly_bars(prices: DataFrame) -> DataFrame:
    """Roll daily bars up to Monday-to-Sunday weeks, skipping null measures."""
    bucketed = with_columns(prices, week_start=monday_of("date"))
    return aggregate_by(
        bucketed,
        ["symbol", "week_start"],
        bars="count(*)",
        **_bar_rollup_aggregates("date", "date"),
    )


def compute_timeframe_indicators(trades: DataFrame) -> DataFrame:
    """Build minute bars, roll them up to hours and then days, and compute the five indicators per timeframe."""
    minute_df = checkpoint(minute_bars(trades).drop("trades"))
    hour_df = resample_bars(minute_df, "hour")
    bars_by_timeframe = {
        "minute": minute_df,
        "hour": hour_df,
        "day": resample_bars(hour_df, "day"),
    }
    bars = union_all(
        with_columns(df, timeframe=f"'{timeframe}'")
        for timeframe, df in bars_by_timeframe.items()
    )
    indicators = with_indicators_in_blocks(
        bars, INTRADAY_SERIES, long=build_hot_key_condition(minute_df, ["symbol"])
    )
    return indicators.selectExpr(
        "timeframe", "symbol", "bar_start", *MEASURES, *INDICATORS
    )


def compute_trade_indicators(ticks: DataFrame) -> DataFrame:
    """Compute the moving average and RSI after each valid trade, treating the trade as a single-price bar."""
    columns = ("trade_id", "symbol", "traded_at")
    trades = clean_trades(ticks.select(*columns, "price"))
    bars = trades.selectExpr(
        *columns, "price AS close", "price AS high", "price AS low"
    )
    # Detect hot keys on the raw ticks, duplicates included: this scans one column and shuffles very little.
    indicators = with_indicators_in_blocks(
        bars, TRADE_SERIES, long=build_hot_key_condition(ticks, ["symbol"])
    )
    return indicators.selectExpr(*columns, "close AS price", "ma_7_day AS ma_7", "rsi")


def _bar_rollup_aggregates(open_order_by: str, close_order_by: str) -> dict[str, str]:
    return {
        "open": f"min_by(open, if(open IS NULL, NULL, {open_order_by}))",
        "high": "max(high)",
        "low": "min(low)",
        "close": f"max_by(close, if(close IS NULL, NULL, {close_order_by}))",
        "volume": "sum(volume)",
    }
