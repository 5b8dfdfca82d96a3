"""DuckDB SQL fragments shared by the reference queries.

They use the simplest approach (integer cents, full rebuilds, standard window functions) and share no formulas with
the Spark code, so that they verify it independently.
"""

MEASURES = "open, high, low, close, volume"
INDICATOR_COLUMNS = "ma_7_day, rsi, stochastic_oscillator, atr, adx"
WIDE_COLUMNS = "date, symbol, close, ma_7_day, rsi, highest_high, lowest_low, stochastic_oscillator, atr, adx"
INDICATOR_BY_MODEL = {
    "dma": "ma_7_day",
    "rsi": "rsi",
    "soc": "stochastic_oscillator",
    "atr": "atr",
    "adx": "adx",
}


def expand_template(template: str, names: str = MEASURES, separator: str = ", ") -> str:
    """Repeat a template for each comma-separated name, replacing ``#`` with the name."""
    return separator.join(template.replace("#", name) for name in names.split(", "))


def rounded_ratio(dividend: str, divisor: str) -> str:
    """Return SQL that rounds a quotient to an integer (half away from zero), then divides by 100; null if divisor is 0."""
    return f"(sign({dividend}) * sign({divisor}) * ((2 * abs({dividend}) + abs({divisor})) // nullif(2 * abs({divisor}), 0))) / 100"


def values_differ(left: str, right: str) -> str:
    """Return a predicate that is true if two values differ by more than 1e-6 or exactly one is null."""
    return f"(({left} IS NULL) <> ({right} IS NULL) OR coalesce(abs({left} - {right}) > 1e-6, false))"


def indicators(
    source: str,
    keys: str = "symbol",
    order: str = "date",
    average: int = 7,
    rows: int = 14,
) -> str:
    """Return a subquery with all columns of ``source``, the five indicators and their intermediate values in cents."""
    return f"""(
    WITH in_cents AS (
        SELECT *, round(close * 100)::HUGEINT AS c, round(high * 100)::HUGEINT AS h, round(low * 100)::HUGEINT AS l
        FROM {source}
    ), neighbours AS (
        SELECT *, row_number() OVER s AS n, lag(c) OVER s AS pc, h - lag(h) OVER s AS up, lag(l) OVER s - l AS down
        FROM in_cents WINDOW s AS (PARTITION BY {keys} ORDER BY {order})
    ), moves AS (
        SELECT *, if(c > pc, c - pc, 0) AS rise, if(c < pc, pc - c, 0) AS fall,
            if(up > down AND up > 0, up, 0) AS plus, if(down > up AND down > 0, down, 0) AS minus,
            if(h + l + pc IS NULL, NULL, greatest(h, l, pc) - least(h, l, pc)) AS span
        FROM neighbours
    ), totals AS (
        SELECT *, count(c) OVER a AS known, sum(c) OVER a AS total, sum(rise) OVER w AS rises,
            sum(fall) OVER w AS falls, sum(plus) OVER w AS p, sum(minus) OVER w AS m,
            max(h) OVER w AS hh, min(l) OVER w AS ll, sum(span) OVER w / nullif(100 * count(span) OVER w, 0) AS atr
        FROM moves
        WINDOW a AS (PARTITION BY {keys} ORDER BY {order} ROWS {average - 1} PRECEDING),
            w AS (PARTITION BY {keys} ORDER BY {order} ROWS {rows - 1} PRECEDING)
    )
    SELECT *, if(known = {average}, {rounded_ratio("total", "known")}, NULL) AS ma_7_day,
        if(n < {rows}, NULL, if(falls = 0, 100, {rounded_ratio("10000 * rises", "rises + falls")})) AS rsi,
        hh / 100 AS highest_high, ll / 100 AS lowest_low,
        {rounded_ratio("10000 * (c - ll)", "hh - ll")} AS stochastic_oscillator,
        if(n >= {rows} AND atr > 0, {rounded_ratio("10000 * abs(p - m)", "p + m")}, NULL) AS adx
    FROM totals)"""


def round_measures(source: str) -> str:
    """Return a subquery with the measures of ``source`` rounded for storage."""
    price_exprs = expand_template(
        "if(isfinite(#), printf('%.2f', #)::DOUBLE, NULL) AS #",
        "open, high, low, close",
    )
    return f"(SELECT * REPLACE ({price_exprs}, try_cast(printf('%.0f', volume) AS BIGINT) AS volume) FROM {source})"


HAS_INVALID_MEASURE = f"""coalesce({expand_template("isinf(#)", separator=" OR ")}
    OR (isfinite(volume) AND try_cast(printf('%.0f', volume) AS BIGINT) IS NULL), false)"""

VALID_FEED = round_measures(
    f"price_feed WHERE date IS NOT NULL AND symbol IS NOT NULL AND NOT {HAS_INVALID_MEASURE}"
)

LATEST_PER_KEY = "QUALIFY row_number() OVER (PARTITION BY date, symbol ORDER BY run_date DESC, row_id DESC) = 1"
LATEST_PER_KEY_AND_RUN = "QUALIFY row_number() OVER (PARTITION BY date, symbol, run_date ORDER BY row_id DESC) = 1"


def loaded(feed: str = VALID_FEED) -> str:
    """Return a subquery of the prices after upserting ``feed``, with each bar's source ``run_date`` and ``row_id``."""
    return f"""(
    WITH winners AS (SELECT date, symbol, {MEASURES}, run_date, row_id FROM {feed} {LATEST_PER_KEY})
    SELECT * FROM winners UNION ALL BY NAME SELECT * FROM daily_prices ANTI JOIN winners USING (date, symbol))"""


LOADED_PRICES = loaded()
STORED_INDICATORS = indicators("daily_prices")
LOADED_INDICATORS = indicators(LOADED_PRICES)

FORECASTS = f"""(
    SELECT * REPLACE ({expand_template("if(isfinite(#), #, NULL) AS #")})
    FROM forecast_feed WHERE date IS NOT NULL AND symbol IS NOT NULL)"""


def refreshed_indicators_sql(prices: str) -> str:
    """Return a subquery of the stored indicators, extended past their high-water mark from a newer price table."""
    return f"""(
    SELECT {WIDE_COLUMNS} FROM {STORED_INDICATORS}
    UNION ALL
    SELECT {WIDE_COLUMNS} FROM {indicators(prices)} WHERE coalesce(date > (SELECT max(date) FROM daily_prices), true))"""


REFRESHED_INDICATORS = refreshed_indicators_sql(LOADED_PRICES)

EXTRACTED = f"""(
    SELECT * FROM {VALID_FEED}
    WHERE symbol IN (SELECT symbol FROM watchlist) AND date >= run_date - 90 AND date < run_date)"""

PRICES_AFTER_LATEST_RUN = loaded(
    f"(FROM {EXTRACTED} WHERE run_date = (SELECT max(run_date) FROM price_feed))"
)


def point_in_time_sql(feed: str = VALID_FEED) -> str:
    """Return a subquery with the full price table and its indicators as of each run date (``known_at``)."""
    prices = f"""(
    SELECT runs.known_at, bars.*
    FROM (SELECT DISTINCT run_date AS known_at FROM price_feed) runs
    JOIN (SELECT * FROM {feed} UNION ALL BY NAME SELECT *, DATE '-infinity' AS run_date FROM daily_prices) bars
        ON bars.run_date <= runs.known_at
    QUALIFY row_number() OVER (PARTITION BY known_at, date, symbol ORDER BY run_date DESC, row_id DESC) = 1)"""
    return indicators(prices, keys="known_at, symbol")
