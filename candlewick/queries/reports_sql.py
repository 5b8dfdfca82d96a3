"""DuckDB reference SQL for the report queries, using their default parameters."""

from candlewick.queries.common_sql import (
    PRICES_AFTER_LATEST_RUN,
    STORED_INDICATORS,
    WIDE_COLUMNS,
    expand_template,
    refreshed_indicators_sql,
)

REPORT_ADX_RSI = f"""
SELECT symbol, date, adx, max(rsi) OVER (PARTITION BY date) AS rsi
FROM {STORED_INDICATORS} WHERE date BETWEEN DATE '2024-09-05' AND DATE '2024-11-12'
"""

REPORT_ATR_SOC = f"""
WITH bars AS {STORED_INDICATORS},
pairs AS (SELECT DISTINCT symbol AS atr_symbol, unnest([symbol, 'QAZORA']) AS soc_symbol FROM daily_prices)
SELECT atr_symbol, soc_symbol, a.date, a.atr, s.stochastic_oscillator
FROM pairs JOIN bars a ON a.symbol = atr_symbol JOIN bars s ON s.symbol = soc_symbol AND s.date = a.date
"""

REPORT_DMA = f"SELECT DISTINCT symbol, date, ma_7_day FROM {STORED_INDICATORS} WHERE ma_7_day IS NOT NULL"

REPORTS_FROM_STORED_TABLES = f"""
WITH stored AS {refreshed_indicators_sql(PRICES_AFTER_LATEST_RUN)}
SELECT 'adx_rsi' AS report, symbol, date, adx, max(rsi) OVER (PARTITION BY date) AS rsi
FROM stored WHERE date BETWEEN DATE '2024-09-05' AND DATE '2024-11-12'
UNION ALL BY NAME SELECT 'atr_soc' AS report, symbol, date, atr, stochastic_oscillator FROM stored
UNION ALL BY NAME SELECT 'dma' AS report, symbol, date, ma_7_day FROM stored WHERE ma_7_day IS NOT NULL
"""

REPORT_MEASURES_LONG = f"""
SELECT * FROM (
    SELECT date, symbol, unnest(['ADX', 'RSI', 'ATR', 'Stochastic Oscillator']) AS measure,
        unnest([adx, rsi, atr, stochastic_oscillator]) AS value
    FROM {STORED_INDICATORS}
) WHERE value IS NOT NULL
"""

REPORT_MARKET_BY_DATE = f"""
SELECT date, count(*) AS symbols, {expand_template("max(#) AS max_#", "close, adx, rsi")},
    {expand_template("sum(#) AS sum_#", "adx, rsi, atr, stochastic_oscillator")}
FROM {STORED_INDICATORS} GROUP BY date
"""

REPORT_YEARLY_ROLLUP = f"""
SELECT year(date)::INT AS year, count(*) AS symbol_count, {expand_template("sum(#) AS sum_#", WIDE_COLUMNS.removeprefix("date, symbol, "))}
FROM {STORED_INDICATORS} GROUP BY 1
"""

SECTOR_BREADTH = f"""
WITH newest AS (SELECT * FROM watchlist QUALIFY entry_id = max(entry_id) OVER (PARTITION BY symbol))
SELECT date, coalesce(sector, 'unknown') AS sector, count(*) AS symbols,
    count(*) FILTER (close > ma_7_day) AS above_average, count(*) FILTER (rsi < 30) AS rsi_low,
    count(*) FILTER (rsi > 70) AS rsi_high, avg(rsi) AS mean_rsi
FROM {STORED_INDICATORS} JOIN newest USING (symbol) GROUP BY 1, 2
"""
