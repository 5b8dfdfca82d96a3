"""DuckDB reference SQL for the refresh queries."""

from candlewick.queries.common_sql import (
    INDICATOR_BY_MODEL,
    LOADED_PRICES,
    LOADED_INDICATORS,
    PRICES_AFTER_LATEST_RUN,
    REFRESHED_INDICATORS,
    STORED_INDICATORS,
    WIDE_COLUMNS,
    values_differ,
    expand_template,
    indicators,
    refreshed_indicators_sql,
)

REFRESH_INDICATOR_TABLES = f"SELECT * FROM {REFRESHED_INDICATORS}"

REFRESH_PER_SYMBOL_MARK = f"""
SELECT {WIDE_COLUMNS} FROM {STORED_INDICATORS}
UNION ALL
SELECT {WIDE_COLUMNS} FROM {LOADED_INDICATORS} fresh
WHERE coalesce(date > (SELECT max(date) FROM daily_prices p WHERE p.symbol = fresh.symbol), true)
"""

_VALUE_COLUMNS = WIDE_COLUMNS.removeprefix("date, symbol, ")

REFRESH_CHANGED_ROWS = f"""
SELECT date, symbol, if(kept.n IS NULL, 'insert', 'update') AS action, {expand_template("fresh.#", _VALUE_COLUMNS)}
FROM {LOADED_INDICATORS} fresh LEFT JOIN {STORED_INDICATORS} kept USING (date, symbol)
WHERE kept.n IS NULL OR {expand_template(values_differ("fresh.#", "kept.#"), _VALUE_COLUMNS, " OR ")}
"""

HIGH_WATER_MARKS = f"""
WITH marked AS (
    SELECT l.symbol, l.date, p.date AS stored_date, (SELECT max(date) FROM daily_prices) AS global_mark
    FROM {LOADED_PRICES} l LEFT JOIN daily_prices p USING (date, symbol)
)
SELECT symbol, global_mark, max(stored_date) AS stored_mark, max(date) AS loaded_mark,
    count(*) FILTER (stored_date IS NULL AND coalesce(date > global_mark, true)) AS rows_due,
    count(*) FILTER (stored_date IS NULL AND date <= global_mark) AS rows_skipped
FROM marked GROUP BY symbol, global_mark
"""

_DRIFT_PER_MODEL = " UNION ALL ".join(
    f"""SELECT '{model}' AS model, symbol, date, kept.date IS NULL AS missing,
        {values_differ(f"fresh.{column}", f"kept.{column}")} AS other
    FROM fresh LEFT JOIN kept USING (date, symbol)"""
    for model, column in INDICATOR_BY_MODEL.items()
)

REFRESH_DRIFT_AUDIT = f"""
WITH fresh AS {LOADED_INDICATORS}, kept AS {REFRESHED_INDICATORS}
SELECT model, symbol, count(*) AS expected_rows, count(*) FILTER (missing) AS missing_rows,
    count(*) FILTER (other AND NOT missing) AS stale_rows, min(date) FILTER (missing OR other) AS first_drift_date
FROM ({_DRIFT_PER_MODEL}) GROUP BY ALL
"""

_RANGE_COLUMNS = ["highest_high", "lowest_low"]
_AUDITED_COLUMNS = {
    f"{model}{suffix}": [column]
    for model, column in INDICATOR_BY_MODEL.items()
    for suffix in ("", "_snapshot")
}
_AUDITED_COLUMNS |= {
    "soc": [*_RANGE_COLUMNS, "stochastic_oscillator"],
    "soc_snapshot": _RANGE_COLUMNS,
}

_FINDINGS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, date, symbol, '{column}' AS column_name,
        if(kept.date IS NULL, 'missing', 'stale') AS finding,
        kept.{column} AS stored_value, fresh.{column} AS expected_value
    FROM fresh LEFT JOIN kept USING (date, symbol)
    WHERE kept.date IS NULL OR {values_differ(f"fresh.{column}", f"kept.{column}")}"""
    for table, columns in _AUDITED_COLUMNS.items()
    for column in ("close", *columns)
)

AUDIT_STORED_TABLES = f"""
WITH fresh AS {indicators(PRICES_AFTER_LATEST_RUN)}, kept AS {refreshed_indicators_sql(PRICES_AFTER_LATEST_RUN)} {_FINDINGS}
"""
