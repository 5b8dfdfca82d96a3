"""Generate forecasts from a 90-day lookback window and evaluate their accuracy.

A 90-day window has at most 90 bars, so it can be collected into a small array regardless of data volume.
Series this short are often ill-conditioned; fitting directly on the values preserves precision that cross products
would lose.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, struct

from candlewick.functions.calendar import add_weekdays, weekdays_between
from candlewick.functions.fitting import LAGS, fit_exact_likelihood, fit_values
from candlewick.functions.formulas import (
    SeriesSpec,
    with_columns,
    explode_structs,
    named_struct,
    aggregate_by,
)
from candlewick.functions.numbers import (
    to_cents,
    exceeds,
    is_finite,
    nearest_cent,
    round_up,
)
from candlewick.operators.autoregression import (
    HORIZON,
    MIN_VALUES,
    MIN_VALUES_FOR_ERRORS,
    forecast_expr,
)
from candlewick.operators.deliveries import (
    FETCH_DAYS,
    HAS_KEY,
    IN_FETCH_RANGE,
    get_latest_per_run,
    get_valid_forecasts,
    deduplicate_hot_symbols,
)
from candlewick.schemas import BAR_KEY, DELIVERY_ORDER, MEASURES, PRICES

# Fit function for each estimator. Least squares has a closed-form solution, so it always converges.
ESTIMATORS = {
    "least_squares": lambda values: struct(
        fit_values(values).alias("coefficients"), lit(True).alias("converged")
    ),
    "max_likelihood": fit_exact_likelihood,
}


def forecast_fetches(feed: DataFrame, estimator: str = "least_squares") -> DataFrame:
    """Forecast all five measures for the seven weekdays after the run, for each fetch with at least 11 dates.

    Each measure is fitted separately and is null if it has fewer than 11 finite values. Prices are rounded to cents
    and volume up to whole shares; nothing is clamped. ``converged`` is false if the fit of any non-constant measure
    failed to converge.
    """
    fit = ESTIMATORS[estimator]
    fitted = _build_series_per_fetch(feed).withColumns(
        {f"{measure}_model": fit(measure) for measure in MEASURES}
    )
    forecast_exprs = {
        m: f"if(size({m}) >= {MIN_VALUES}, {_forecast_from_series(m, f'{m}_model.coefficients')}, NULL)"
        for m in MEASURES
    }
    converged_exprs = (
        f"({m}_model.converged OR size({m}) < {MIN_VALUES} OR array_min({m}) = array_max({m}))"
        for m in MEASURES
    )
    steps = with_columns(
        with_columns(fitted, **forecast_exprs, converged=" AND ".join(converged_exprs)),
        step=f"explode(sequence(1, {HORIZON}))",
    )
    steps = with_columns(
        steps, **{measure: f"{measure}[step - 1]" for measure in MEASURES}
    )
    return steps.selectExpr(
        "run_date",
        "symbol",
        f"{add_weekdays('run_date', 'step')} AS date",
        *(f"{nearest_cent(price)} AS {price}" for price in PRICES),
        f"{round_up('volume')} AS volume",
        "converged",
    )


def fit_likelihood_models(feed: DataFrame) -> DataFrame:
    """Fit an exact maximum-likelihood model per fetch and measure, and include its unrounded seven-step forecast."""
    series = _build_series_per_fetch(feed).unpivot(
        ["run_date", "symbol"], list(MEASURES), "measure", "series"
    )
    fitted = series.filter(f"size(series) >= {MIN_VALUES}").withColumn(
        "fit", fit_exact_likelihood("series")
    )
    return fitted.selectExpr(
        "run_date",
        "symbol",
        "measure",
        "bigint(size(series)) AS observations",
        "fit.*",
        f"{_forecast_from_series('series', 'fit.coefficients')} AS forecasts",
    )


def backtest_closes(prices: DataFrame) -> DataFrame:
    """Backtest close forecasts against a naive no-change baseline, training on the 90 days before each month start."""
    splits = _build_backtest_splits(
        prices, {"close": 100}, MIN_VALUES_FOR_ERRORS
    ).withColumn("model", fit_values("train"))
    error_exprs = (
        f"{_mean_error(_forecast_from_series('train', 'model'))} AS mae",
        "naive_mae",
    )
    return splits.selectExpr(
        "symbol", "origin", "train_rows", "test_rows", *error_exprs
    )


def compare_estimators(prices: DataFrame) -> DataFrame:
    """Compute the MAE of both estimators and the naive no-change baseline for each month start and measure."""
    splits = _build_backtest_splits(
        prices, dict.fromkeys(PRICES, 100) | {"volume": 1}, MIN_VALUES
    )
    return splits.withColumns(
        {"model": fit_values("train"), "fit": fit_exact_likelihood("train")}
    ).selectExpr(
        "symbol",
        "measure",
        "origin",
        "train_rows",
        "test_rows",
        f"{_mean_error(_forecast_from_series('train', 'model'))} AS ls_mae",
        f"{_mean_error(_forecast_from_series('train', 'fit.coefficients'))} AS ml_mae",
        "naive_mae",
        "fit.coefficients AS ml_coefficients",
        "fit.converged AS converged",
    )


def score_estimators(comparison: DataFrame) -> DataFrame:
    """Compute mean error, approximate median error and outright wins per measure and estimator, on the same cases."""
    error_columns = {
        "least_squares": "ls_mae",
        "max_likelihood": "ml_mae",
        "no_change": "naive_mae",
    }
    error_array = f"array({', '.join(error_columns.values())})"
    estimator_structs = (
        named_struct(
            {
                "estimator": f"'{name}'",
                "error": column,
                "runner_up": f"sort_array({error_array})[1]",
            }
        )
        for name, column in error_columns.items()
    )
    return aggregate_by(
        comparison.filter(
            " AND ".join(map(is_finite, error_columns.values()))
        ).selectExpr("measure", explode_structs(estimator_structs)),
        ["measure", "estimator"],
        cases="count(*)",
        mean_error="avg(error)",
        median_error="approx_percentile(error, 0.5)",
        wins=f"count_if({exceeds('runner_up', 'error')})",
    )


def score_forecasts(feed: DataFrame, actuals: DataFrame) -> DataFrame:
    """Compute forecast error metrics against actual bars, by run, measure and horizon in weekdays."""
    forecasts = get_latest_per_run(get_valid_forecasts(feed).filter("date > run_date"))
    actual_values = actuals.selectExpr(
        *BAR_KEY, *(f"double({measure}) AS actual_{measure}" for measure in MEASURES)
    )
    errors = with_columns(
        forecasts.join(actual_values, list(BAR_KEY)),
        step=weekdays_between("run_date", "date"),
        **{
            f"error_{measure}": f"abs({measure} - actual_{measure})"
            for measure in MEASURES
        },
    )
    metric_exprs = {measure: f"""struct(
            count(error_{measure}) AS pairs,
            avg(error_{measure}) AS mae,
            sqrt(avg(error_{measure} * error_{measure})) AS rmse,
            avg(try_divide(100 * error_{measure}, abs(actual_{measure}))) AS mape
        )""" for measure in MEASURES}
    group_keys = ["run_date", "step"]
    by_measure = aggregate_by(errors, group_keys, **metric_exprs).unpivot(
        group_keys, list(MEASURES), "measure", "score"
    )
    return by_measure.selectExpr("run_date", "measure", "step", "score.*").filter(
        "pairs > 0"
    )


def compute_close_revisions(feed: DataFrame) -> DataFrame:
    """Return each run's close forecast per date and symbol, with its version and the change from the previous run."""
    over_clause = SeriesSpec(BAR_KEY, ("run_date",)).over()
    forecasts = get_latest_per_run(
        get_valid_forecasts(feed).select(*BAR_KEY, "close", *DELIVERY_ORDER)
    )
    return forecasts.selectExpr(
        "date",
        "symbol",
        "run_date",
        f"row_number() {over_clause} AS version",
        "close",
        f"({to_cents('close')} - lag({to_cents('close')}) {over_clause}) / 100 AS revision",
        f"lead(run_date) {over_clause} AS superseded_on",
    )


def _build_series_per_fetch(feed: DataFrame) -> DataFrame:
    """Collect each measure's finite values into a date-ordered array, for each fetch with at least 11 dates."""
    delivered = feed.filter(f"{HAS_KEY} AND {IN_FETCH_RANGE}").select(
        *BAR_KEY, *MEASURES, *DELIVERY_ORDER
    )
    bars_expr = f"sort_array(collect_list(struct(date, {', '.join(MEASURES)})))"
    # Deduplication and the per-fetch aggregation share one shuffle by symbol.
    deduplicated = get_latest_per_run(
        deduplicate_hot_symbols(delivered).repartition("symbol")
    )
    fetches = aggregate_by(deduplicated, ["symbol", "run_date"], bars=bars_expr)
    series_exprs = (
        f"filter(bars.{measure}, value -> {is_finite('value')}) AS {measure}"
        for measure in MEASURES
    )
    return fetches.filter(f"size(bars) >= {MIN_VALUES}").selectExpr(
        "run_date", "symbol", *series_exprs
    )


def _build_backtest_splits(
    prices: DataFrame, scales: Mapping[str, int], min_train_rows: int
) -> DataFrame:
    """Split each series at each month start into ``train`` (prior 90 days) and ``test`` (the month's first seven values).

    ``scales`` converts each measure to whole cents or shares so that differencing is exact.
    """
    bars = with_columns(
        prices.select(*BAR_KEY, *scales).repartition("symbol"),
        origin="trunc(date, 'month')",
    )
    scaled_measures = ", ".join(
        f"rint(double({measure}) * {scale}) AS {measure}"
        for measure, scale in scales.items()
    )
    months = aggregate_by(
        bars,
        ["symbol", "origin"],
        bars=f"sort_array(collect_list(struct(date, {scaled_measures})))",
    )
    # A 90-day lookback spans at most the four previous months.
    over_clause = SeriesSpec(("symbol",), ("origin",)).over()
    lagged_bars = ", ".join(
        f"lag(bars, {offset}, array()) {over_clause}" for offset in (4, 3, 2, 1)
    )
    months = with_columns(months, earlier=f"concat({lagged_bars})")
    months = with_columns(
        months,
        earlier=f"filter(earlier, bar -> datediff(origin, bar.date) <= {FETCH_DAYS})",
    )
    split_structs = (
        f"""struct('{measure}' AS measure, {scale} AS unit, array_compact(earlier.{measure}) AS train,
            slice(array_compact(bars.{measure}), 1, {HORIZON}) AS test)"""
        for measure, scale in scales.items()
    )
    splits = months.selectExpr("symbol", "origin", explode_structs(split_structs))
    splits = with_columns(
        splits, train_rows="bigint(size(train))", test_rows="bigint(size(test))"
    )
    splits = splits.filter(f"train_rows >= {min_train_rows} AND test_rows > 0")
    return with_columns(
        splits, naive_mae=_mean_error(f"array_repeat(element_at(train, -1), {HORIZON})")
    )


def _mean_error(forecast_array: str) -> str:
    abs_errors = f"zip_with(test, slice({forecast_array}, 1, size(test)), (actual, forecast) -> abs(forecast - actual))"
    return f"aggregate({abs_errors}, 0D, (total, error) -> total + error) / size(test) / unit"


def _forecast_from_series(series: str, coefficients: str) -> str:
    return forecast_expr(
        coefficients, f"reverse(slice({series}, {-LAGS - 1}, {LAGS + 1}))"
    )
