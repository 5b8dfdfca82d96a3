"""DuckDB reference SQL for the data quality queries."""

from candlewick.queries.common_sql import INDICATOR_BY_MODEL, expand_template
from candlewick.queries.quality import INPUT_CHECKS


def key_failures_sql(table: str) -> str:
    """Build a subquery that counts the failures of each of the three key checks on a table."""
    return f"""(
    SELECT 'not_null_date' AS check_name, count(*) - count(date) AS failures FROM {table}
    UNION ALL SELECT 'not_null_symbol', count(*) - count(symbol) FROM {table}
    UNION ALL SELECT 'unique_date_symbol', count(*)
        FROM (SELECT 1 FROM {table} GROUP BY date, symbol HAVING count(*) > 1))"""


CHECK_INDICATOR_TABLES = " UNION ALL ".join(
    f"""SELECT '{source}' AS source_name, unnest({list(INDICATOR_BY_MODEL)}) AS model, check_name, failures,
        failures = 0 AS passed
    FROM {key_failures_sql(table)}"""
    for source, table in {"stored": "daily_prices", "unmerged": "price_feed"}.items()
)

FAILING_CHECK_KEYS = f"""
WITH counted AS (SELECT date, symbol, count(*) AS row_count FROM price_feed GROUP BY ALL)
SELECT unnest({list(INDICATOR_BY_MODEL)}) AS model, *
FROM (
    SELECT 'not_null_date' AS check_name, * FROM counted WHERE date IS NULL
    UNION ALL SELECT 'not_null_symbol', * FROM counted WHERE symbol IS NULL
    UNION ALL SELECT 'unique_date_symbol', * FROM counted WHERE row_count > 1
)
"""

DUPLICATE_KEY_REPORT = """
SELECT run_date, date, symbol, count(*) AS row_count, count(DISTINCT row_id) AS deliveries, max(row_id) AS last_row_id
FROM price_feed GROUP BY ALL HAVING count(*) > 1
"""

_RULES = {
    "missing_measure": expand_template("# IS NULL", separator=" OR "),
    "non_positive_price": expand_template("# <= 0", "open, high, low, close", " OR "),
    "high_below_low": "high < low",
    "outside_range": expand_template("# > high OR # < low", "open, close", " OR "),
    "negative_volume": "volume < 0",
}

IMPLAUSIBLE_BARS = " UNION ALL ".join(
    f"SELECT date, symbol, '{name}' AS rule_name FROM daily_prices WHERE {predicate}"
    for name, predicate in _RULES.items()
)

MISSING_WEEKDAY_GAPS = """
WITH pairs AS (
    SELECT symbol, date AS date_before, lead(date) OVER (PARTITION BY symbol ORDER BY date) AS date_after
    FROM daily_prices
), skipped AS (SELECT *, date_before + unnest(range(1, date_after - date_before))::INT AS day FROM pairs)
SELECT symbol, date_before, date_after, count(*)::INT AS missing_weekdays
FROM skipped WHERE isodow(day) <= 5 GROUP BY ALL
"""

_FAILING_GROUPS = {
    "not_null": "SELECT 1 AS n FROM {table} WHERE {columns} IS NULL",
    "unique": "SELECT count(*) AS n FROM {table} GROUP BY {columns} HAVING n > 1",
}

DECLARED_COLUMN_CHECKS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{check}' AS check_name, '{",".join(columns)}' AS column_names,
        (SELECT count(*) FROM {table}) AS checked_rows, count(*) AS failures,
        coalesce(sum(n), 0)::BIGINT AS failing_rows, count(*) = 0 AS passed
    FROM ({_FAILING_GROUPS[check].format(table=table, columns=", ".join(columns))})"""
    for table, check, columns in INPUT_CHECKS
)
