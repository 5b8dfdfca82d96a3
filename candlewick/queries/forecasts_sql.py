"""DuckDB reference SQL for the forecast queries that do not need a solver."""

from candlewick.queries.common_sql import (
    FORECASTS,
    LATEST_PER_KEY_AND_RUN,
    LOADED_PRICES,
    expand_template,
)

_MEASURE_NAMES = expand_template("'#'")

_EQUATIONS = f"""(
    WITH long AS (
        SELECT symbol, date, unnest([{_MEASURE_NAMES}]) AS measure, unnest([100, 100, 100, 100, 1]) AS units,
            unnest([{expand_template("round(# * 100)::HUGEINT", "open, high, low, close")}, volume]) AS value
        FROM daily_prices
    ), steps AS (
        SELECT *, value - lag(value) OVER (PARTITION BY symbol, measure ORDER BY date) AS step
        FROM long WHERE value IS NOT NULL QUALIFY step IS NOT NULL
    )
    SELECT *, list_reverse(list(step) OVER (PARTITION BY symbol, measure ORDER BY date ROWS 5 PRECEDING)) AS lags
    FROM steps QUALIFY len(lags) = 6)"""

AR_DESIGN_ROWS = f"""
SELECT symbol, measure, date, lags[1] / units AS y, {expand_template("lags[# + 1] / units AS x#", "1, 2, 3, 4, 5")}
FROM {_EQUATIONS}
"""

AR_CROSS_PRODUCTS = f"""
SELECT symbol, measure, lag_a, lag_b, count(*) AS equations,
    sum(lags[lag_a + 1] * lags[lag_b + 1]) / (units * units) AS product_sum
FROM (SELECT *, unnest(range(lag_a, 6))::INT AS lag_b FROM (SELECT *, unnest(range(6))::INT AS lag_a FROM {_EQUATIONS}))
GROUP BY symbol, measure, lag_a, lag_b, units
"""

FORECAST_ACCURACY = f"""
WITH pairs AS (
    SELECT f.run_date, unnest([{_MEASURE_NAMES}]) AS measure,
        len([1 FOR ahead IN generate_series(1, date - f.run_date) IF isodow(f.run_date + ahead::INT) <= 5]) AS step,
        unnest([{expand_template("f.#")}]) AS forecast, unnest([{expand_template("a.#")}]) AS actual
    FROM (SELECT * FROM {FORECASTS} {LATEST_PER_KEY_AND_RUN}) f JOIN {LOADED_PRICES} a USING (date, symbol)
    WHERE date > f.run_date
)
SELECT run_date, measure, step::INT AS step, count(*) AS pairs, avg(abs(forecast - actual)) AS mae,
    sqrt(avg((forecast - actual) ** 2)) AS rmse, avg(100 * abs((forecast - actual) / nullif(actual, 0))) AS mape
FROM pairs WHERE forecast IS NOT NULL AND actual IS NOT NULL GROUP BY 1, 2, 3
"""
