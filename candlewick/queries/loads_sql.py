"""DuckDB reference SQL for the load queries."""

from candlewick.queries.common_sql import (
    HAS_INVALID_MEASURE,
    FORECASTS,
    LATEST_PER_KEY,
    LATEST_PER_KEY_AND_RUN,
    LOADED_PRICES,
    MEASURES,
    VALID_FEED,
    WIDE_COLUMNS,
    round_measures,
    expand_template,
    indicators,
    loaded,
)

EXTRACT_TRAILING_90_DAYS = f"""
SELECT DISTINCT row_id, run_date, date, symbol, {expand_template("if(isnan(#), NULL, #) AS #")}
FROM price_feed
WHERE symbol IN (SELECT symbol FROM watchlist) AND date >= run_date - 90 AND date < run_date
    AND NOT coalesce({expand_template("isinf(#)", separator=" OR ")}, false)
"""

LOAD_PRICES = f"SELECT date, symbol, {MEASURES} FROM {LOADED_PRICES}"

_INVALID_ROWS = (
    f"(SELECT * FROM price_feed WHERE date IS NULL OR {HAS_INVALID_MEASURE})"
)

LOAD_FETCHES_WITH_ROLLBACK = f"""
SELECT date, symbol, {MEASURES}, run_date AS loaded_on
FROM {loaded(f"{VALID_FEED} ANTI JOIN {_INVALID_ROWS} USING (run_date, symbol)")}
"""

QUARANTINED_PRICE_ROWS = f"""
SELECT DISTINCT row_id, run_date, date, symbol,
    CASE WHEN date IS NULL THEN 'null_date'
        WHEN symbol IS NULL THEN 'null_symbol'
        WHEN {expand_template("isinf(#)", separator=" OR ")} THEN 'infinite_measure'
        ELSE 'volume_overflow'
    END AS reason
FROM price_feed ANTI JOIN {VALID_FEED} USING (row_id)
"""

REFUSED_FETCHES = f"""
SELECT symbol, run_date, reason, row_id FROM ({QUARANTINED_PRICE_ROWS})
WHERE symbol IS NOT NULL QUALIFY row_id = min(row_id) OVER (PARTITION BY symbol, run_date)
"""

LOAD_CHANGE_COUNTS = f"""
WITH winners AS (SELECT * FROM {VALID_FEED} {LATEST_PER_KEY_AND_RUN}),
earlier AS (SELECT * FROM winners UNION ALL BY NAME SELECT *, DATE '0001-01-01' AS run_date FROM daily_prices),
compared AS (
    SELECT w.run_date, w.symbol, w.date, e.date IS NULL AS absent,
        {expand_template("w.# IS NOT DISTINCT FROM e.#", separator=" AND ")} AS same
    FROM winners w ASOF LEFT JOIN earlier e ON w.date = e.date AND w.symbol = e.symbol AND w.run_date > e.run_date
)
SELECT run_date, symbol, count(*) FILTER (absent) AS inserted, count(*) FILTER (NOT absent AND NOT same) AS changed,
    count(*) FILTER (NOT absent AND same) AS unchanged, min(date) FILTER (NOT absent AND NOT same) AS first_changed_date
FROM compared GROUP BY ALL
"""

LOAD_FORECASTS = f"SELECT date, symbol, {MEASURES} FROM {FORECASTS} {LATEST_PER_KEY}"

FILE_LINES = r"""(
    WITH numbered AS (
        SELECT file_id, symbol, fetched_at, generate_subscripts(lines, 1)::INT AS line_no,
            regexp_replace(unnest(lines), '\r$', '') AS raw_line
        FROM (SELECT DISTINCT *, string_split(content, chr(10)) AS lines FROM price_files)
    ), split AS (
        SELECT *, string_split(raw_line, ',') AS fields,
            try_cast(regexp_extract(raw_line, '^\d{4}-\d\d-\d\d') AS DATE) AS date
        FROM numbered WHERE raw_line <> '' AND raw_line NOT LIKE 'Date,%'
    )
    SELECT *, [nullif(try_cast(field AS DOUBLE), 'NaN') FOR field IN fields] AS numbers,
        CASE WHEN symbol IS NULL THEN 'no_symbol'
            WHEN len(fields) <> 8 THEN 'field_count'
            WHEN date IS NULL OR year(date) < 1 THEN 'bad_date'
            WHEN NOT list_bool_and([regexp_full_match(field, '|NaN|-?\d+(\.\d+)?') FOR field IN fields[2:6]])
                THEN 'bad_number'
        END AS reason
    FROM split)"""

_VALID_LINES = f"""(
    SELECT *, numbers[2] AS open, numbers[3] AS high, numbers[4] AS low, numbers[5] AS close, numbers[6] AS volume
    FROM {FILE_LINES} WHERE reason IS NULL)"""

INGEST_PRICE_FILES = (
    f"SELECT file_id, line_no, date, symbol, {MEASURES} FROM {_VALID_LINES}"
)

REJECTED_FILE_LINES = f"SELECT file_id, line_no, symbol, reason, raw_line FROM {FILE_LINES} WHERE reason IS NOT NULL"

_BACKFILLED = f"""(
    WITH winners AS (
        SELECT * FROM {round_measures(_VALID_LINES)}
        QUALIFY row_number() OVER (PARTITION BY date, symbol ORDER BY fetched_at DESC, file_id DESC, line_no DESC) = 1
    )
    SELECT date, symbol, {MEASURES} FROM winners
    UNION ALL BY NAME SELECT * FROM daily_prices ANTI JOIN winners USING (date, symbol))"""

BACKFILL_FROM_FILES = f"SELECT {WIDE_COLUMNS} FROM {indicators(_BACKFILLED)}"

SPLIT_ADJUSTED_HISTORY = f"""
WITH reported AS (SELECT * FROM price_feed {LATEST_PER_KEY}),
factors AS (
    SELECT symbol, product(stock_splits) AS product
    FROM reported r
    WHERE isfinite(stock_splits) AND stock_splits > 0
        AND date > (SELECT max(date) FROM daily_prices p WHERE p.symbol = r.symbol)
    GROUP BY symbol
)
SELECT date, symbol, coalesce(product, 1) AS factor, {expand_template("# / factor AS #", "open, high, low, close")},
    volume * factor AS volume
FROM daily_prices LEFT JOIN factors USING (symbol)
"""
