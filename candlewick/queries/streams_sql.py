"""DuckDB reference SQL for the expected output of the streaming jobs once all input is processed."""

from candlewick.queries.common_sql import (
    LOADED_PRICES,
    LOADED_INDICATORS,
    STORED_INDICATORS,
    WIDE_COLUMNS,
)
from candlewick.queries.history_sql import PRICE_VERSIONS
from candlewick.queries.loads_sql import FILE_LINES
from candlewick.queries.trades_sql import DAILY_BARS_FROM_TRADES, TRADES, trade_bars_sql

STREAM_PRICE_UPSERT = f"SELECT * FROM {LOADED_PRICES}"

STREAM_INDICATOR_REFRESH = f"SELECT {WIDE_COLUMNS} FROM {LOADED_INDICATORS}"

STREAM_PRICE_VERSIONS = f"SELECT * EXCLUDE (scd_id) FROM ({PRICE_VERSIONS})"

STREAM_FEED_CHECKS = """
WITH numbered AS (SELECT *, row_number() OVER (PARTITION BY run_date, date, symbol) AS occurrence FROM price_feed)
SELECT run_date, count(*) AS row_count, count(*) - count(date) AS null_dates, count(*) - count(symbol) AS null_symbols,
    count(*) FILTER (occurrence = 2) AS duplicate_keys, null_dates + null_symbols + duplicate_keys = 0 AS passed
FROM numbered GROUP BY run_date
"""

STREAM_FILE_INGEST = f"""
SELECT file_id, files.symbol, count(line_no) - count(reason) AS good_lines, count(reason) AS rejected_lines,
    min(date) FILTER (reason IS NULL) AS first_date, max(date) FILTER (reason IS NULL) AS last_date
FROM (SELECT DISTINCT file_id, symbol FROM price_files) files LEFT JOIN {FILE_LINES} USING (file_id)
GROUP BY 1, 2
"""

STREAM_DAILY_BARS = DAILY_BARS_FROM_TRADES

_ON_TIME_TRADES = f"{TRADES} WHERE received_at <= traded_at + INTERVAL 10 MINUTE"

STREAM_MINUTE_BARS = f"SELECT * FROM {trade_bars_sql('minute', _ON_TIME_TRADES)}"

STREAM_RSI_ALERTS = f"""
SELECT *, lag(zone) OVER (PARTITION BY symbol ORDER BY date) AS previous_zone
FROM (
    SELECT date, symbol, rsi, if(rsi < 30, 'low', if(rsi > 70, 'high', 'middle')) AS zone
    FROM {STORED_INDICATORS} WHERE rsi IS NOT NULL
)
QUALIFY zone <> previous_zone
"""
