"""Build the datasets for the report charts.

In the report model, date is the only join key between the five indicator tables. Joining them directly would fan out
rows and inflate every sum, so each side is first reduced to one row per date. Its size is then bounded by the number
of dates, regardless of the number of symbols, so it is safe to broadcast.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, broadcast, col, inline, lit, struct

from candlewick.functions.formulas import with_columns, aggregate_by
from candlewick.operators.signals import Thresholds
from candlewick.operators.skew import get_latest_per_key
from candlewick.schemas import MODEL_VALUES


def build_market_strength_report(
    adx: DataFrame, rsi: DataFrame, symbol: str | None = None
) -> DataFrame:
    """Join a symbol's ``adx`` to the market-wide maximum ``rsi`` for each date. Defaults to all symbols."""
    max_rsi = broadcast(aggregate_by(rsi, ["date"], rsi="max(rsi)"))
    symbol_adx = _filter_by_symbol(adx, symbol).select("symbol", "date", "adx")
    return symbol_adx.join(max_rsi, "date", "left").select(
        "symbol", "date", "adx", "rsi"
    )


def join_volatility_and_momentum(
    atr: DataFrame,
    soc: DataFrame,
    symbol: str | None = None,
    soc_symbol: str | None = None,
) -> DataFrame:
    """Inner join a symbol's ``atr`` by date to its own stochastic oscillator, or to ``soc_symbol``'s if given."""
    symbol_atr = _filter_by_symbol(atr, symbol).select("symbol", "date", "atr")
    if soc_symbol is None:
        return symbol_atr.join(
            _filter_by_symbol(soc, symbol).select(
                "symbol", "date", "stochastic_oscillator"
            ),
            ["symbol", "date"],
        )
    reference_soc = broadcast(
        _filter_by_symbol(soc, soc_symbol).select("date", "stochastic_oscillator")
    )
    return symbol_atr.join(reference_soc, "date").select(
        "symbol", "date", "atr", "stochastic_oscillator"
    )


def build_volatility_momentum_report(
    indicators: DataFrame, atr_symbol: str | None, soc_symbol: str
) -> DataFrame:
    """Pair one symbol's ``atr`` with another's stochastic oscillator on their common dates.

    If ``atr_symbol`` is None, every symbol is paired with both ``soc_symbol`` and itself.
    """
    soc_struct = "struct(symbol AS soc_symbol, stochastic_oscillator)"
    reference_soc = broadcast(
        _filter_by_symbol(indicators, soc_symbol).selectExpr(
            "date", f"{soc_struct} AS chosen"
        )
    )
    joined = _filter_by_symbol(indicators, atr_symbol).join(
        reference_soc, "date", "left"
    )
    own_soc_expr = (
        f"if(symbol <=> chosen.soc_symbol, NULL, {soc_struct})"
        if atr_symbol is None
        else "NULL"
    )
    pairs = with_columns(joined, soc=f"explode(array(chosen, {own_soc_expr}))").filter(
        "soc IS NOT NULL"
    )
    return pairs.selectExpr(
        "symbol AS atr_symbol",
        "soc.soc_symbol",
        "date",
        "atr",
        "soc.stochastic_oscillator",
    )


def build_trend_report(indicators: DataFrame, symbol: str | None = None) -> DataFrame:
    """Return a symbol's non-null moving averages. Defaults to all symbols."""
    return (
        _filter_by_symbol(indicators, symbol)
        .filter("ma_7_day IS NOT NULL")
        .select("symbol", "date", "ma_7_day")
    )


def unpivot_measures(indicators: DataFrame, captions: Mapping[str, str]) -> DataFrame:
    """Unpivot the columns in ``captions`` to one row per bar and non-null value, labeled with the column's caption."""
    measure_structs = (
        struct(lit(caption).alias("measure"), col(name).alias("value"))
        for name, caption in captions.items()
    )
    return indicators.select("date", "symbol", inline(array(*measure_structs))).filter(
        "value IS NOT NULL"
    )


def aggregate_market_by_date(indicators: DataFrame) -> DataFrame:
    """Compute maxima and sums across all symbols for each date."""
    max_exprs = {f"max_{name}": f"max({name})" for name in ("close", "adx", "rsi")}
    sum_exprs = {
        f"sum_{name}": f"sum({name})"
        for name in ("adx", "rsi", "atr", "stochastic_oscillator")
    }
    return aggregate_by(
        indicators, ["date"], symbols="count(*)", **max_exprs, **sum_exprs
    )


def aggregate_by_year(indicators: DataFrame) -> DataFrame:
    """Sum each measure and count non-null symbol values per calendar year."""
    sum_exprs = {f"sum_{name}": f"sum({name})" for name in ("close", *MODEL_VALUES)}
    return aggregate_by(
        with_columns(indicators, year="year(date)"),
        ["year"],
        symbol_count="count(symbol)",
        **sum_exprs,
    )


def compute_sector_breadth(
    indicators: DataFrame, watchlist: DataFrame, thresholds: Thresholds
) -> DataFrame:
    """Aggregate trend and momentum of watchlist symbols by date and sector, using each symbol's latest entry."""
    sectors = get_latest_per_key(
        watchlist.select("symbol", "entry_id", "sector"), ["symbol"], ["entry_id"]
    )
    return aggregate_by(
        indicators.join(
            with_columns(sectors, sector="coalesce(sector, 'unknown')"), "symbol"
        ),
        ["date", "sector"],
        symbols="count(*)",
        above_average="count_if(close > ma_7_day)",
        rsi_low=f"count_if(rsi < {thresholds.rsi_low})",
        rsi_high=f"count_if(rsi > {thresholds.rsi_high})",
        mean_rsi="avg(rsi)",
    )


def _filter_by_symbol(df: DataFrame, symbol: str | None) -> DataFrame:
    return df if symbol is None else df.filter(col("symbol") == symbol)
