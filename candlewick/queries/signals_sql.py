"""DuckDB reference SQL for the signal queries, using the default thresholds."""

from candlewick.queries.common_sql import INDICATOR_COLUMNS, STORED_INDICATORS

_LABELLED = f"""(
    SELECT date, symbol, close, n, unnest([label FOR label IN labels IF label IS NOT NULL]) AS label
    FROM (
        SELECT *, [
            if(rsi < 30 AND adx < 25, 'oversold', NULL),
            if(rsi > 70 AND adx >= 25, 'overbought', NULL),
            if(rsi BETWEEN 30 AND 70 AND adx > lag(adx) OVER s, 'trend_continuity', NULL),
            if(stochastic_oscillator > 80 AND atr > close / 50 + 1e-6, 'volatile_momentum', NULL),
            if(atr < lag(atr) OVER s - 1e-6 AND stochastic_oscillator < lag(stochastic_oscillator) OVER s, 'buy', NULL)
        ] AS labels
        FROM {STORED_INDICATORS} WINDOW s AS (PARTITION BY symbol ORDER BY date)
    ))"""

SIGNAL_LABELS = f"SELECT date, symbol, label, close FROM {_LABELLED}"

SIGNAL_EPISODES = f"""
WITH marked AS (
    SELECT *, lag(n) OVER s IS DISTINCT FROM n - 1 AS opens, lead(n) OVER s IS DISTINCT FROM n + 1 AS closes
    FROM {_LABELLED} WINDOW s AS (PARTITION BY symbol, label ORDER BY date)
)
SELECT a.symbol, a.label, a.date AS start_date, z.date AS end_date, z.n - a.n + 1 AS bars,
    a.close AS start_close, z.close AS end_close
FROM (FROM marked WHERE opens) a
ASOF JOIN (FROM marked WHERE closes) z ON a.symbol = z.symbol AND a.label = z.label AND a.n <= z.n
"""

SIGNAL_FORWARD_RETURNS = f"""
WITH bars AS (SELECT symbol, close, row_number() OVER (PARTITION BY symbol ORDER BY date) AS n FROM daily_prices),
cases AS (
    SELECT *, unnest(range(1, 8))::INT AS horizon
    FROM (SELECT symbol, close, n, label FROM {_LABELLED} UNION ALL SELECT *, 'all' FROM bars)
)
SELECT label, horizon, count(*) AS cases, avg(later.close / c.close - 1) AS mean_return,
    count(*) FILTER (later.close > c.close) / count(*) AS share_up
FROM cases c JOIN bars later ON later.symbol = c.symbol AND later.n = c.n + horizon
WHERE c.close > 0 AND later.close > 0 GROUP BY ALL
"""

SIGNAL_TRADE_BACKTEST = f"""
WITH advice AS (
    SELECT symbol, date, bool_and(label = 'buy') AS buys FROM {_LABELLED}
    WHERE label IN ('buy', 'overbought') GROUP BY symbol, date
), turns AS (
    SELECT p.symbol, p.date, p.open, buys
    FROM (FROM daily_prices WHERE open > 0) p ASOF JOIN advice a ON p.symbol = a.symbol AND p.date > a.date
    QUALIFY buys <> lag(buys, 1, false) OVER (PARTITION BY p.symbol ORDER BY p.date)
), held AS (
    SELECT symbol, date AS entry_date, open AS entry_price,
        lead(date) OVER s AS exit_date, lead(open) OVER s AS exit_price
    FROM turns WINDOW s AS (PARTITION BY symbol ORDER BY date) QUALIFY buys
), paths AS (
    SELECT h.symbol, entry_date, entry_price, exit_date, exit_price, count(*) AS bars_held,
        list_concat([entry_price], coalesce(list(close ORDER BY date) FILTER (close > 0), []), [exit_price]) AS path
    FROM held h JOIN daily_prices p ON p.symbol = h.symbol AND date >= entry_date AND coalesce(date < exit_date, true)
    GROUP BY h.symbol, entry_date, entry_price, exit_date, exit_price
)
SELECT * EXCLUDE (path), exit_price / entry_price - 1 AS trade_return,
    list_max([1 - path[i] / list_max(path[:i]) FOR i IN range(1, len(path) + 1)]) AS max_drawdown
FROM paths
"""

DMA_CROSSOVERS = f"""
WITH turns AS (
    SELECT date, symbol, if(close > ma_7_day, 'up', 'down') AS direction, close, ma_7_day
    FROM {STORED_INDICATORS} WHERE close <> ma_7_day
    QUALIFY direction <> lag(direction) OVER (PARTITION BY symbol ORDER BY date)
)
SELECT *, lag(date) OVER (PARTITION BY symbol ORDER BY date) AS previous_cross FROM turns
"""

DAILY_RSI_EXTREMES = " UNION ALL ".join(
    f"""SELECT date, '{side}' AS side,
        (row_number() OVER (PARTITION BY date ORDER BY {order}, volume DESC NULLS LAST, encode(symbol)))::INT AS place,
        symbol, close, rsi
    FROM {STORED_INDICATORS} WHERE rsi IS NOT NULL QUALIFY place <= 10"""
    for side, order in {"high": "rsi DESC", "low": "rsi"}.items()
)

NOTES_WITH_INDICATORS = f"""
WITH notes AS (SELECT DISTINCT *, make_timestamp(epoch_us(pinned_at))::DATE AS day FROM chart_notes),
placed AS (
    SELECT *, (SELECT max(date) FROM daily_prices p WHERE p.symbol = notes.symbol AND p.date <= day) AS date FROM notes
)
SELECT note_id, symbol, sheet, label, remark, date, close, {INDICATOR_COLUMNS}
FROM placed LEFT JOIN {STORED_INDICATORS} USING (date, symbol)
"""
