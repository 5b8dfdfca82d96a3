"""Queries that fit the autoregressive model, generate forecasts and evaluate them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlewick.operators import autoregression, forecasts, restatements
from candlewick.queries.common import (
    compute_loaded_prices,
    read_feed,
    read_prices,
    create_unpartitioned_store,
)
from candlewick.runtime import checkpoint
from candlewick.sources.inputs import read_input


def forecast_next_7_days(
    spark: SparkSession, data_dir: str, estimator: str = "least_squares"
) -> DataFrame:
    """Forecast each fetched symbol's five measures for the seven weekdays after each run; store them for the loader."""
    return _generate_and_store_forecasts(spark, data_dir, estimator).drop("converged")


def forecast_next_7_days_by_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``forecast_next_7_days``, but use exact maximum likelihood and flag fits that did not converge."""
    return _generate_and_store_forecasts(spark, data_dir, "max_likelihood")


def forecast_max_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model per fetch and measure by exact maximum likelihood and return it with a seven-step forecast."""
    return forecasts.fit_likelihood_models(read_feed(spark, data_dir))


def ar_design_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model's design matrix of lagged differences for each symbol and measure."""
    return autoregression.build_design_matrix(read_prices(spark, data_dir))


def ar_cross_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the cross products of lagged differences, so that models can be refitted without rereading history."""
    return autoregression.compute_cross_products(read_prices(spark, data_dir))


def ar_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and store a model for each symbol and measure, using its full history."""
    table = create_unpartitioned_store(spark).forecast_models
    table.replace(autoregression.fit_models(read_prices(spark, data_dir)))
    return table.read()


def forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return seven-step close forecasts with 95% prediction intervals."""
    return autoregression.forecast_close_intervals(read_prices(spark, data_dir))


def forecast_band_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute prediction interval coverage of the feed's later closes, with split and dividend adjustments undone."""
    prices_df = read_prices(spark, data_dir)
    return autoregression.compute_interval_coverage(
        prices_df, restatements.unadjust_closes(prices_df, read_feed(spark, data_dir))
    )


def forecast_order_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best lag order for each symbol's close, to evaluate the fixed order of five."""
    return autoregression.compare_orders(read_prices(spark, data_dir))


def forecast_residual_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find closes with outlying residuals under their symbol's model, which indicate price shocks or data errors."""
    return autoregression.find_close_outliers(read_prices(spark, data_dir))


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the 90-day close forecast at each month start against a naive no-change baseline."""
    return forecasts.backtest_closes(read_prices(spark, data_dir))


def forecast_estimator_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare least-squares and maximum-likelihood errors at each month start, and store the estimator scores."""
    comparison_df = checkpoint(
        forecasts.compare_estimators(read_prices(spark, data_dir))
    )
    create_unpartitioned_store(spark).estimator_scores.replace(
        forecasts.score_estimators(comparison_df)
    )
    return comparison_df


def forecast_estimator_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each estimator's mean error, median error and win count per measure, to choose one for the daily run."""
    return forecasts.score_estimators(
        checkpoint(forecasts.compare_estimators(read_prices(spark, data_dir)))
    )


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score issued forecasts against actual prices by run, measure and horizon in weekdays."""
    actuals_df = compute_loaded_prices(
        read_prices(spark, data_dir), read_feed(spark, data_dir)
    )
    return forecasts.score_forecasts(
        read_input(spark, data_dir, "forecast_feed"), actuals_df
    )


def _generate_and_store_forecasts(
    spark: SparkSession, data_dir: str, estimator: str
) -> DataFrame:
    table = create_unpartitioned_store(spark).issued_forecasts
    table.replace(forecasts.forecast_fetches(read_feed(spark, data_dir), estimator))
    return table.read()
