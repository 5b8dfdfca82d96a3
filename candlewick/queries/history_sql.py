"""DuckDB reference SQL for the history queries."""

from candlewick.queries.common_sql import (
    INDICATOR_COLUMNS,
    FORECASTS,
    INDICATOR_BY_MODEL,
    LATEST_PER_KEY_AND_RUN,
    LOADED_INDICATORS,
    MEASURES,
    STORED_INDICATORS,
    VALID_FEED,
    WIDE_COLUMNS,
    values_differ,
    expand_template,
    point_in_time_sql,
)

_SNAPSHOT_COLUMNS = {
    model: f"{name}, NULL, NULL" for model, name in INDICATOR_BY_MODEL.items()
} | {"soc": "NULL, highest_high, lowest_low"}
_PER_MODEL = " UNION ALL ".join(
    f"SELECT '{model}', date, symbol, close, {columns} FROM first_seen"
    for model, columns in _SNAPSHOT_COLUMNS.items()
)

SNAPSHOT_INDICATOR_TABLES = f"""
WITH first_seen AS (
    SELECT {WIDE_COLUMNS} FROM {STORED_INDICATORS}
    UNION ALL SELECT {WIDE_COLUMNS} FROM {LOADED_INDICATORS} ANTI JOIN daily_prices USING (date, symbol)
)
SELECT *, date AS updated_at, date AS valid_from, NULL::DATE AS valid_to,
    md5(concat(date, symbol, '|', date)) AS scd_id
FROM ({_PER_MODEL}) AS kept(model, date, symbol, close, indicator, highest_high, lowest_low)
"""

PRICE_VERSIONS = f"""
SELECT date, symbol, {MEASURES}, run_date AS valid_from,
    lead(run_date) OVER (PARTITION BY date, symbol ORDER BY run_date) AS valid_to,
    md5(concat(date, symbol, '|', run_date)) AS scd_id
FROM (SELECT * FROM {VALID_FEED} {LATEST_PER_KEY_AND_RUN})
"""

INDICATOR_VERSIONS = f"""
WITH opened AS (
    SELECT * FROM {point_in_time_sql()}
    WINDOW runs AS (PARTITION BY date, symbol ORDER BY known_at)
    QUALIFY row_number() OVER runs = 1 OR {expand_template(values_differ("#", "lag(#) OVER runs"), f"close, {INDICATOR_COLUMNS}", " OR ")}
)
SELECT date, symbol, close, {INDICATOR_COLUMNS}, known_at AS valid_from,
    lead(known_at) OVER (PARTITION BY date, symbol ORDER BY known_at) AS valid_to
FROM opened
"""

INDICATORS_AS_KNOWN_AT_RUNS = f"""
SELECT known_at AS run_date, symbol, date, n AS bars, close, {INDICATOR_COLUMNS}
FROM {point_in_time_sql()} QUALIFY date = max(date) OVER (PARTITION BY known_at, symbol)
"""

FORECAST_REVISIONS = f"""
SELECT date, symbol, run_date, (row_number() OVER runs)::INT AS version, close,
    round(close - lag(close) OVER runs, 2) AS revision, lead(run_date) OVER runs AS superseded_on
FROM (SELECT * FROM {FORECASTS} {LATEST_PER_KEY_AND_RUN}) WINDOW runs AS (PARTITION BY date, symbol ORDER BY run_date)
"""
