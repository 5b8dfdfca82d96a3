"""Derive trading signals from the indicators and evaluate their performance."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from candlewick.functions.formulas import (
    DAILY_SERIES,
    SeriesSpec,
    with_columns,
    first_matching_condition,
    explode_structs,
    explode_matching_conditions,
    aggregate_by,
)
from candlewick.functions.numbers import exceeds


@dataclass(frozen=True)
class Thresholds:
    """Thresholds for classifying indicator values as low or high."""

    rsi_low: float = 30
    rsi_high: float = 70
    strong_adx: float = 25
    high_oscillator: float = 80
    high_atr_share: float = 0.02


DEFAULT_THRESHOLDS = Thresholds()


def with_previous_values(indicators: DataFrame) -> DataFrame:
    """Add ``previous_<name>`` for the three indicators whose direction is used in signals."""
    columns = ("adx", "atr", "stochastic_oscillator")
    return with_columns(
        indicators,
        **{
            f"previous_{name}": f"lag({name}) {DAILY_SERIES.over()}" for name in columns
        },
    )


def label_bars(
    indicators: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return one row per bar and matching signal, with the signal name in ``label``."""
    return explode_matching_conditions(
        with_previous_values(indicators), "label", _build_signal_conditions(thresholds)
    )


def find_signal_episodes(
    indicators: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Group each symbol's consecutive bars with the same signal into episodes."""
    labeled = label_bars(
        with_columns(indicators, bar_no=f"row_number() {DAILY_SERIES.over()}"),
        thresholds,
    )
    # Gaps and islands: the number of earlier bars without the label is constant within an episode and identifies it.
    episode_bars = with_columns(
        labeled,
        episode=f"bar_no - row_number() {SeriesSpec(('symbol', 'label'), ('date',)).over()}",
    )
    return aggregate_by(
        episode_bars,
        ["symbol", "label", "episode"],
        start_date="min(date)",
        end_date="max(date)",
        bars="count(*)",
        start_close="min_by(close, date)",
        end_close="max_by(close, date)",
    ).drop("episode")


def compute_forward_returns(
    indicators: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS, horizon: int = 7
) -> DataFrame:
    """Summarize close-to-close returns 1 to ``horizon`` bars after each signal and after any bar (label 'all')."""
    steps = range(1, horizon + 1)
    bars = with_columns(
        with_previous_values(indicators), base="if(close > 0, close, NULL)"
    )
    bars = with_columns(
        bars,
        **{
            f"later_{step}": f"lead(base, {step}) {DAILY_SERIES.over()}"
            for step in steps
        },
    )
    labeled = explode_matching_conditions(
        bars, "label", {**_build_signal_conditions(thresholds), "all": "true"}
    )
    stats_exprs = {f"outcome_{step}": f"""struct(
            {step} AS horizon,
            count(later_{step} / base) AS cases,
            avg(later_{step} / base - 1) AS mean_return,
            avg(double(later_{step} > base)) AS share_up
        )""" for step in steps}
    return (
        aggregate_by(labeled, ["label"], **stats_exprs)
        .selectExpr("label", explode_structs(stats_exprs))
        .filter("cases > 0")
    )


def find_crossovers(indicators: DataFrame) -> DataFrame:
    """Return the bars whose close crosses the moving average, ignoring bars where the two are equal or either is null."""
    direction_expr = first_matching_condition(
        {"up": "close > ma_7_day", "down": "close < ma_7_day"}
    )
    with_direction = with_columns(indicators, direction=direction_expr).filter(
        "direction IS NOT NULL"
    )
    crossovers = with_columns(
        with_direction, before=f"lag(direction) {DAILY_SERIES.over()}"
    ).filter("direction != before")
    return crossovers.selectExpr(
        "date",
        "symbol",
        "direction",
        "close",
        "ma_7_day",
        f"lag(date) {DAILY_SERIES.over()} AS previous_cross",
    )


def find_zone_changes(
    indicators: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return the bars whose RSI ``zone`` differs from the previous bar's. A null ``rsi`` has no zone."""
    zone_conditions = {
        "low": f"rsi < {thresholds.rsi_low}",
        "high": f"rsi > {thresholds.rsi_high}",
        "middle": "rsi IS NOT NULL",
    }
    with_zone = with_columns(indicators, zone=first_matching_condition(zone_conditions))
    return with_columns(
        with_zone, previous_zone=f"lag(zone) {DAILY_SERIES.over()}"
    ).filter("zone != previous_zone")


def backtest_positions(
    bars: DataFrame,
    entry_label: str,
    exit_label: str,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Backtest buying at the first positive open after an entry signal and selling at the first after an exit signal.

    The latest signal before a bar applies, and a bar with both signals counts as an exit. Each position includes its
    return before costs (null while open) and its maximum drawdown over the entry price, positive closes and exit price.
    """
    conditions = _build_signal_conditions(thresholds)
    if entry_label == exit_label or not {entry_label, exit_label} <= conditions.keys():
        raise ValueError(f"choose two different labels among {', '.join(conditions)}")
    signal_expr = f"CASE WHEN {conditions[exit_label]} THEN false WHEN {conditions[entry_label]} THEN true END"
    df = with_columns(
        with_columns(with_previous_values(bars), advice=signal_expr),
        advised=f"lag(advice) IGNORE NULLS {DAILY_SERIES.over()}",
    )
    df = with_columns(
        df,
        holds=f"coalesce(last(if(open > 0, advised, NULL)) IGNORE NULLS {DAILY_SERIES.so_far()}, false)",
    )
    df = with_columns(df, held=f"lag(holds, 1, false) {DAILY_SERIES.over()}").filter(
        "holds OR held"
    )
    df = with_columns(
        df,
        entry_date=f"max(if(held, NULL, date)) {DAILY_SERIES.so_far()}",
        bought_at="if(held, NULL, open)",
        worth="if(holds, if(close > 0, close, NULL), open)",
    )
    position_series = SeriesSpec(("symbol", "entry_date"), ("date",))
    return aggregate_by(
        with_columns(
            df, peak=f"max(greatest(bought_at, worth)) {position_series.so_far()}"
        ),
        position_series.keys,
        entry_price="max(bought_at)",
        exit_date="max(if(holds, NULL, date))",
        exit_price="max(if(holds, NULL, open))",
        bars_held="count_if(holds)",
        trade_return="max(if(holds, NULL, open)) / max(bought_at) - 1",
        max_drawdown="coalesce(max((peak - worth) / peak), 0D)",
    )


def rank_rsi_extremes(bars: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank the symbols with the highest and lowest ``rsi`` per date, breaking ties by higher volume, then symbol.

    Spark keeps only the ``top_n`` rows of each ranking in every task before the shuffle.
    """
    exploded = with_columns(
        bars.filter("rsi IS NOT NULL"), sign="explode(array(-1, 1))"
    )
    ranking = SeriesSpec(
        ("date", "sign"), ("sign * rsi", "volume DESC NULLS LAST", "symbol")
    )
    top_ranked = with_columns(exploded, place=f"row_number() {ranking.over()}").filter(
        f"place <= {top_n}"
    )
    return top_ranked.selectExpr(
        "date", "if(sign < 0, 'high', 'low') AS side", "place", "symbol", "close", "rsi"
    )


def _build_signal_conditions(thresholds: Thresholds) -> dict[str, str]:
    low_rsi = exceeds(thresholds.rsi_low, "rsi")
    high_rsi = exceeds("rsi", thresholds.rsi_high)
    weak_trend = exceeds(thresholds.strong_adx, "adx")
    high_oscillator = exceeds("stochastic_oscillator", thresholds.high_oscillator)
    high_volatility = exceeds("atr", f"{thresholds.high_atr_share} * close")
    falling_oscillator = exceeds(
        "previous_stochastic_oscillator", "stochastic_oscillator"
    )
    return {
        "oversold": f"{low_rsi} AND {weak_trend}",
        "overbought": f"{high_rsi} AND NOT {weak_trend}",
        "trend_continuity": f"NOT {low_rsi} AND NOT {high_rsi} AND {exceeds('adx', 'previous_adx')}",
        "volatile_momentum": f"{high_oscillator} AND {high_volatility}",
        "buy": f"{exceeds('previous_atr', 'atr')} AND {falling_oscillator}",
    }
