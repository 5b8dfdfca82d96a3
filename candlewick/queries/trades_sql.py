"""DuckDB reference SQL for the trade queries."""

from candlewick.queries.common_sql import INDICATOR_COLUMNS, MEASURES, indicators

TRADES = """(
    SELECT DISTINCT *, make_timestamp(epoch_us(traded_at)) AS utc_time FROM trade_ticks
    WHERE symbol IS NOT NULL AND traded_at IS NOT NULL AND price IS NOT NULL)"""


def trade_bars_sql(timeframe: str, trades: str = TRADES) -> str:
    """Build a subquery that aggregates trades into one bar per symbol and UTC minute, hour or day."""
    return f"""(
    SELECT symbol, date_trunc('{timeframe}', utc_time)::TIMESTAMP AS bar_start,
        first(price ORDER BY traded_at, trade_id) AS open, max(price) AS high, min(price) AS low,
        last(price ORDER BY traded_at, trade_id) AS close, coalesce(sum(shares), 0)::BIGINT AS volume,
        count(*) AS trades
    FROM {trades} GROUP BY 1, 2)"""


DAILY_BARS_FROM_TRADES = f"SELECT bar_start::DATE AS date, symbol, {MEASURES}, trades FROM {trade_bars_sql('day')}"

TRADE_BAR_INDICATORS = " UNION ALL ".join(
    f"""SELECT '{timeframe}' AS timeframe, symbol, bar_start, {MEASURES}, {INDICATOR_COLUMNS}
    FROM {indicators(trade_bars_sql(timeframe), order="bar_start")}"""
    for timeframe in ("minute", "hour", "day")
)

_TRADES_AS_BARS = (
    f"(SELECT *, price AS high, price AS low, price AS close FROM {TRADES})"
)

TRADE_LEVEL_INDICATORS = f"""
SELECT trade_id, symbol, utc_time AS traded_at, price, ma_7_day AS ma_7, rsi
FROM {indicators(_TRADES_AS_BARS, order="traded_at, trade_id")}
"""

TRADES_AGAINST_STORED_BARS = f"""
SELECT utc_time::DATE AS date, t.symbol, count(*) AS trades,
    if(high IS NULL, NULL, count(*) FILTER (price > high)) AS above_high,
    if(low IS NULL, NULL, count(*) FILTER (price < low)) AS below_low,
    CASE WHEN p.date IS NULL THEN 'no_bar'
        WHEN high IS NULL OR low IS NULL THEN 'no_range'
        WHEN bool_or(price > high OR price < low) THEN 'outside'
        ELSE 'ok'
    END AS status
FROM {TRADES} t LEFT JOIN daily_prices p ON p.symbol = t.symbol AND p.date = utc_time::DATE
GROUP BY 1, 2, p.date, high, low
"""
