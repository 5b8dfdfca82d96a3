"""Read-only jobs on a store: the three reports and the table audit."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from candlewick.operators import drift, reports
from candlewick.operators.indicators import compute_daily_indicators
from candlewick.sources.store import TableStore

REPORTS = ("adx_rsi", "atr_soc", "dma")


def read_report(
    store: TableStore,
    report: str,
    symbol: str | None = None,
    soc_symbol: str | None = None,
    start: dt.date = dt.date.min,
    end: dt.date = dt.date.max,
) -> DataFrame:
    """Build one of the ``REPORTS`` from the stored indicator tables, pruning partitions outside the date range.

    All symbols are included if ``symbol`` is omitted. ``soc_symbol`` selects another symbol's oscillator in ``atr_soc``.
    """

    def read_model(model: str) -> DataFrame:
        return store.indicators[model].read_between(start, end)

    if report == "adx_rsi":
        return reports.build_market_strength_report(
            read_model("adx"), read_model("rsi"), symbol
        )
    if report == "atr_soc":
        return reports.join_volatility_and_momentum(
            read_model("atr"), read_model("soc"), symbol, soc_symbol
        )
    if report == "dma":
        return reports.build_trend_report(read_model("dma"), symbol)
    raise ValueError(f"report must be one of {', '.join(REPORTS)}, not {report!r}")


def audit(store: TableStore) -> DataFrame:
    """Return values in the five indicator tables and their snapshots that differ when recomputed from stored prices."""
    tables = {
        name: table.read()
        for name, table in store.daily_tables().items()
        if name not in ("prices", "forecasts")
    }
    return drift.find_discrepancies(
        compute_daily_indicators(store.prices.read()), tables
    )
