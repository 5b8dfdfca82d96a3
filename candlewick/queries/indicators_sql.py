"""DuckDB reference SQL for the indicator queries."""

from candlewick.queries.common_sql import (
    INDICATOR_COLUMNS,
    FORECASTS,
    LATEST_PER_KEY,
    MEASURES,
    STORED_INDICATORS,
    WIDE_COLUMNS,
    indicators,
)

BUILD_INDICATOR_TABLES = f"SELECT {WIDE_COLUMNS} FROM {STORED_INDICATORS}"
DMA_MODEL = f"SELECT date, symbol, close, ma_7_day FROM {STORED_INDICATORS}"
RSI_MODEL = f"SELECT date, symbol, close, rsi FROM {STORED_INDICATORS}"
SOC_MODEL = f"SELECT date, symbol, close, highest_high, lowest_low, stochastic_oscillator FROM {STORED_INDICATORS}"
ATR_MODEL = f"SELECT date, symbol, close, atr FROM {STORED_INDICATORS}"
ADX_MODEL = f"SELECT date, symbol, close, adx FROM {STORED_INDICATORS}"

TRUE_RANGE = f"""
SELECT date, symbol, pc / 100 AS prev_close, abs(h - l) / 100 AS high_low, abs(h - pc) / 100 AS high_close,
    abs(l - pc) / 100 AS low_close, span / 100 AS true_range
FROM {STORED_INDICATORS}
"""

GAIN_LOSS = f"""
SELECT date, symbol, (c - pc) / 100 AS price_change, rise / 100 AS gain, fall / 100 AS loss,
    if(n > 13, rises / 1400, NULL) AS avg_gain, if(n > 13, falls / 1400, NULL) AS avg_loss
FROM {STORED_INDICATORS}
"""

DIRECTIONAL_MOVEMENT = f"""
SELECT date, symbol, plus / 100 AS plus_dm, minus / 100 AS minus_dm,
    if(n > 13 AND atr > 0, p / 14 / atr, NULL) AS plus_di, if(n > 13 AND atr > 0, m / 14 / atr, NULL) AS minus_di
FROM {STORED_INDICATORS}
"""

INDICATOR_PERIOD_SWEEP = " UNION ALL ".join(
    f"""SELECT date, symbol, {period} AS window_rows, ma_7_day AS moving_average, rsi, stochastic_oscillator, atr, adx
    FROM {indicators("daily_prices", average=period, rows=period)}"""
    for period in (7, 14, 50, 200)
)

_WEEKLY_BARS = """(
    SELECT symbol, date_trunc('week', date)::DATE AS week_start, count(*) AS bars,
        first(open ORDER BY date) FILTER (open IS NOT NULL) AS open, max(high) AS high, min(low) AS low,
        last(close ORDER BY date) FILTER (close IS NOT NULL) AS close, sum(volume)::BIGINT AS volume
    FROM daily_prices GROUP BY ALL)"""

WEEKLY_INDICATORS = f"SELECT symbol, week_start, bars, {MEASURES}, {INDICATOR_COLUMNS} FROM {indicators(_WEEKLY_BARS, order='week_start')}"

_PRICES_WITH_FORECASTS = f"""(
    SELECT date, symbol, high, low, close, NULL AS step FROM daily_prices
    UNION ALL
    SELECT date, symbol, high, low, close, (row_number() OVER (PARTITION BY symbol ORDER BY date))::INT
    FROM (SELECT * FROM {FORECASTS} {LATEST_PER_KEY}) f
    WHERE date > (SELECT max(date) FROM daily_prices p WHERE p.symbol = f.symbol))"""

INDICATORS_OVER_FORECASTS = f"SELECT date, symbol, step, close, {INDICATOR_COLUMNS} FROM {indicators(_PRICES_WITH_FORECASTS)} WHERE step > 0"

INDICATOR_SORTED_EXPORT = f"""
SELECT row_number() OVER (ORDER BY date DESC, encode(symbol)) AS row_no, {WIDE_COLUMNS} FROM {STORED_INDICATORS}
"""
