"""An autoregressive forecast model fitted on the full history of each series.

The model regresses each first difference on the previous five, with no intercept. Spark aggregates a series of any
length into one row of cross products, and only that row is passed to the Python solver.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from candlewick.functions.fitting import LAGS, fit_products, rss_per_order
from candlewick.functions.formulas import (
    DAILY_SERIES,
    SeriesSpec,
    with_columns,
    explode_structs,
    named_struct,
    aggregate_by,
)
from candlewick.functions.numbers import TOLERANCE, exceeds
from candlewick.operators.skew import estimate_num_partitions
from candlewick.schemas import MEASURES

HORIZON = 7

# Minimum observations needed to have as many equations as coefficients.
MIN_VALUES = 2 * LAGS + 1
# Minimum observations needed for a meaningful estimate of the model's error.
MIN_VALUES_FOR_ERRORS = 30

# Standard normal critical value for a two-sided 95% interval.
Z_95 = 1.96

# Scale series to integer units (cents or shares) so that their differences and products are exact.
_UNIT_SCALE_EXPR = "if(measure = 'volume', 1, 100)"
_MEASURE_SERIES = SeriesSpec(("symbol", "measure"), ("date",))


def forecast_expr(coefficients: str, recent_values: str, steps: int = HORIZON) -> str:
    """Build SQL for a series' forecast array, given arrays of its coefficients and last six values (newest first)."""
    diff_expr = " + ".join(
        f"{coefficients}[{lag}] * (known[{lag}] - known[{lag + 1}])"
        for lag in range(LAGS)
    )
    merge_expr = f"(known, step) -> concat(array(known[0] + ({diff_expr})), known)"
    return f"reverse(slice(aggregate(sequence(1, {steps}), CAST({recent_values} AS ARRAY<DOUBLE>), {merge_expr}), 1, {steps}))"


def build_design_matrix(prices: DataFrame) -> DataFrame:
    """Return the first difference ``y`` and its lags ``x1`` to ``x5``, starting at each series' seventh value."""
    names = ["y", *(f"x{lag}" for lag in range(1, LAGS + 1))]
    columns = (
        f"difference_{lag} / {_UNIT_SCALE_EXPR} AS {name}"
        for lag, name in enumerate(names)
    )
    return _build_equations(prices, MEASURES, LAGS).selectExpr(
        "symbol", "measure", "date", *columns
    )


def compute_cross_products(prices: DataFrame) -> DataFrame:
    """Sum the products of lagged differences over all equations, for each series and pair of lags."""
    structs = (
        f"struct({a} AS lag_a, {b} AS lag_b, equations, sum_{a}_{b} AS product_sum)"
        for a, b in _lag_pairs(LAGS)
    )
    return _sum_products(_build_equations(prices, MEASURES, LAGS), LAGS).selectExpr(
        "symbol", "measure", explode_structs(structs)
    )


def fit_models(prices: DataFrame) -> DataFrame:
    """Estimate least-squares coefficients and residual variance for every series with at least 11 values."""
    return _as_model_table(
        _sum_products(_build_equations(prices, MEASURES, LAGS), LAGS)
    )


def refit_models(cross_products: DataFrame) -> DataFrame:
    """Fit models from stored ``compute_cross_products`` output, summing each series' rows across sets of equations."""
    sum_exprs = {
        f"sum_{a}_{b}": f"sum(if(lag_a = {a} AND lag_b = {b}, product_sum, 0))"
        for a, b in _lag_pairs(LAGS)
    }
    count_expr = "sum(if(lag_b = 0, equations, 0))"
    return _as_model_table(
        aggregate_by(
            cross_products, _MEASURE_SERIES.keys, equations=count_expr, **sum_exprs
        )
    )


def forecast_close_intervals(prices: DataFrame, z: float = Z_95) -> DataFrame:
    """Forecast the next seven closes per symbol, with prediction intervals of plus or minus ``z`` standard errors."""
    # Forecasting from a unit step gives the impulse response: the effect of a unit shock on later values.
    unit_step = f"array(1{', 0' * LAGS})"
    paths = with_columns(
        _fit_close_models(_build_equations(prices, ["close"], LAGS)),
        path=forecast_expr("coefficients", "recent"),
        response=f"concat(array(1D), {forecast_expr('coefficients', unit_step, HORIZON - 1)})",
    )
    variance_factor = "aggregate(slice(response, 1, step), 0D, (total, effect) -> total + effect * effect)"
    forecasts = with_columns(paths, step=f"explode(sequence(1, {HORIZON}))")
    forecasts = with_columns(
        forecasts,
        forecast="path[step - 1]",
        margin=f"{z} * sqrt(residual_variance * {variance_factor})",
    )
    return forecasts.selectExpr(
        "symbol",
        "step",
        "forecast",
        "forecast - margin AS lower_bound",
        "forecast + margin AS upper_bound",
    )


def compute_interval_coverage(
    prices: DataFrame, holdout_prices: DataFrame, z: float = Z_95
) -> DataFrame:
    """Compute prediction interval coverage per forecast step, using closes after each symbol's last training close."""
    cutoff_dates = aggregate_by(
        prices.filter("close IS NOT NULL"), ["symbol"], known_until="max(date)"
    )
    actuals = holdout_prices.join(cutoff_dates, "symbol").filter(
        "close IS NOT NULL AND date > known_until"
    )
    actuals = actuals.selectExpr(
        "symbol", f"row_number() {DAILY_SERIES.over()} AS step", "close"
    )
    counts_by_step = aggregate_by(
        forecast_close_intervals(prices, z).join(actuals, ["symbol", "step"]),
        ["step"],
        closes="count(*)",
        below_band=f"count_if({exceeds('lower_bound', 'close')})",
        above_band=f"count_if({exceeds('close', 'upper_bound')})",
    )
    return with_columns(
        counts_by_step, coverage="1 - (below_band + above_band) / closes"
    )


def find_close_outliers(
    prices: DataFrame, z_threshold: float = 4, min_variance: float = 1e-9
) -> DataFrame:
    """Return closes more than ``z_threshold`` standard errors from the value fitted by their symbol's model."""
    equations = _build_equations(prices, ["close"], LAGS)
    models = _fit_close_models(equations).select(
        "symbol", "coefficients", "residual_variance"
    )
    diff_expr = " + ".join(
        f"coefficients[{lag}] * difference_{lag + 1}" for lag in range(LAGS)
    )
    closes = with_columns(
        equations.join(models, "symbol"),
        close=f"value_0 / {_UNIT_SCALE_EXPR}",
        expected=f"(value_1 + ({diff_expr})) / {_UNIT_SCALE_EXPR}",
    )
    score_expr = f"if(residual_variance >= {min_variance}, try_divide(close - expected, sqrt(residual_variance)), NULL)"
    scored = with_columns(closes, score=score_expr)
    return scored.filter(f"abs(score) > {z_threshold}").select(
        "date", "symbol", "close", "expected", "score"
    )


def compare_orders(prices: DataFrame, max_lags: int = 7) -> DataFrame:
    """Fit each symbol's close with 0 to ``max_lags`` lags on the same equations, and select the order by AIC."""
    sums = _sum_products(_build_equations(prices, ["close"], max_lags), max_lags)
    sums = sums.filter(_has_min_values(MIN_VALUES_FOR_ERRORS, max_lags))
    fits = sums.select(
        "symbol", "equations", rss_per_order(_gram_matrix(max_lags)).alias("all_rss")
    )
    fits = with_columns(
        fits,
        all_aic="transform(all_rss, (rss, lags) -> equations * ln(rss / equations) + 2 * lags)",
    )
    is_min_aic = f"transform(all_aic, aic -> aic - array_min(all_aic) <= {TOLERANCE})"
    fits = with_columns(fits, best=f"array_position({is_min_aic}, true) - 1")
    # Drop perfect fits inside the explode. A separate filter would make Spark solve every series twice.
    orders_expr = f"explode(if(all_rss[{max_lags}] >= {TOLERANCE}, sequence(0, {max_lags}), NULL))"
    return with_columns(fits, lags=orders_expr).selectExpr(
        "symbol",
        "lags",
        "equations",
        "all_rss[lags] AS rss",
        "all_aic[lags] AS aic",
        "lags = best AS chosen",
    )


def _build_equations(
    prices: DataFrame, measures: Sequence[str], lags: int
) -> DataFrame:
    """Return regression rows with a full lag history. ``value_k`` and ``difference_k`` are at lag k, skipping nulls."""
    # Repartition before unpivoting the measures so that each bar is shuffled once rather than once per measure.
    num_partitions = estimate_num_partitions(
        prices.sparkSession, prices.count() * len(measures)
    )
    bars = prices.select("symbol", "date", *measures).repartition(
        num_partitions, "symbol"
    )
    structs = (
        named_struct({"measure": f"'{measure}'", "value": f"double({measure})"})
        for measure in measures
    )
    values = bars.selectExpr("symbol", "date", explode_structs(structs)).filter(
        "value IS NOT NULL"
    )
    values = with_columns(values, value_0=f"rint(value * {_UNIT_SCALE_EXPR})")
    values = with_columns(
        values,
        **{
            f"value_{k}": f"lag(value_0, {k}) {_MEASURE_SERIES.over()}"
            for k in range(1, lags + 2)
        },
    )
    complete_rows = values.filter(f"value_{lags + 1} IS NOT NULL")
    return with_columns(
        complete_rows,
        **{f"difference_{k}": f"value_{k} - value_{k + 1}" for k in range(lags + 1)},
    )


def _lag_pairs(lags: int) -> list[tuple[int, int]]:
    return list(combinations_with_replacement(range(lags + 1), 2))


def _sum_products(equations: DataFrame, lags: int) -> DataFrame:
    """Aggregate each series into one row of cross products and latest values, rescaled to the original units."""
    sum_exprs = {
        f"sum_{a}_{b}": f"sum(difference_{a} * difference_{b}) / pow({_UNIT_SCALE_EXPR}, 2)"
        for a, b in _lag_pairs(lags)
    }
    recent_values = ", ".join(
        f"max_by(value_{k}, date) / {_UNIT_SCALE_EXPR}" for k in range(lags + 1)
    )
    return aggregate_by(
        equations,
        _MEASURE_SERIES.keys,
        equations="count(*)",
        recent=f"array({recent_values})",
        **sum_exprs,
    )


def _has_min_values(min_values: int, lags: int = LAGS) -> str:
    return f"equations + {lags + 1} >= {min_values}"


def _gram_matrix(lags: int) -> Column:
    entries = (
        f"sum_{min(pair)}_{max(pair)}" for pair in product(range(lags + 1), repeat=2)
    )
    return expr(f"array({', '.join(entries)})")


def _solve_least_squares(sums: DataFrame) -> DataFrame:
    fits = sums.withColumn("fit", fit_products(_gram_matrix(LAGS)))
    return with_columns(
        fits, coefficients="fit.coefficients", residual_variance="fit.rss / equations"
    )


def _fit_close_models(equations: DataFrame) -> DataFrame:
    return _solve_least_squares(
        _sum_products(equations, LAGS).filter(_has_min_values(MIN_VALUES_FOR_ERRORS))
    )


def _as_model_table(sums: DataFrame) -> DataFrame:
    coefficient_exprs = (f"coefficients[{lag}] AS phi_{lag + 1}" for lag in range(LAGS))
    models = _solve_least_squares(sums.filter(_has_min_values(MIN_VALUES)))
    return models.selectExpr(
        "symbol", "measure", "equations", *coefficient_exprs, "residual_variance"
    )
