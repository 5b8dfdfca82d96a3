"""Tests for the forecast queries against per-series reference implementations."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest

from candlewick.operators.autoregression import (
    compute_cross_products,
    fit_models,
    refit_models,
)
from candlewick.operators.forecasts import (
    forecast_fetches,
    fit_likelihood_models,
    score_estimators,
)
from candlewick.queries import forecasts, streams
from candlewick.queries.common import read_prices
from candlewick.queries.loads_sql import LOAD_PRICES
from candlewick.schemas import MEASURES
from tests import brute_force
from tests.brute_force import (
    group_bars_by_symbol,
    forecast_values,
    fit_autoregression,
    whole_cent_differences,
)
from tests.comparison import assert_same_rows, collect_sorted_rows, run_sql
from tests.markets import make_feed_rows, make_input_df, read_rows, series


def long_close_series(data_dir):
    for symbol, bars in group_bars_by_symbol(
        read_rows(data_dir, "daily_prices"), "close"
    ).items():
        if len(bars) >= 30:
            closes = [bar["close"] for bar in bars]
            yield symbol, bars, closes, whole_cent_differences(closes)


def assert_rounded(actual, unrounded):
    """Assert that prices are rounded to cents and volume is rounded up; boundary values may round either way."""
    for measure, value, exact in zip(MEASURES, actual, unrounded, strict=True):
        if exact is None:
            assert value is None
            continue
        tolerance = 1e-6 + 1e-9 * abs(exact)
        round_fn = math.ceil if measure == "volume" else lambda price: round(price, 2)
        assert round_fn(exact - tolerance) <= value <= round_fn(exact + tolerance)
        assert value == round_fn(value)


def test_every_fetch_is_forecast_for_seven_weekdays(spark, data_dir):
    expected = brute_force.unrounded_forecasts(read_rows(data_dir, "price_feed"))
    actual = collect_sorted_rows(forecasts.forecast_next_7_days(spark, data_dir))
    assert sorted(row[:3] for row in actual) == sorted(expected)
    for row in actual:
        assert_rounded(row[3:], expected[row[:3]])


def test_streamed_forecasts_keep_the_latest_run(spark, data_dir):
    expected = brute_force.unrounded_forecasts(read_rows(data_dir, "price_feed"))
    latest_run = {
        (date, symbol): run_date for run_date, symbol, date in sorted(expected)
    }
    actual = collect_sorted_rows(streams.stream_forecast_refresh(spark, data_dir))
    assert sorted((row[:2], row[-1]) for row in actual) == sorted(latest_run.items())
    for date, symbol, *measures, run_date in actual:
        assert_rounded(measures, expected[run_date, symbol, date])


def test_full_history_ar_models_match_reference(spark, data_dir):
    prices = read_rows(data_dir, "daily_prices")
    actual = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(forecasts.ar_coefficients(spark, data_dir))
    }
    for measure in MEASURES:
        for symbol, bars in group_bars_by_symbol(prices, measure).items():
            if len(bars) >= 11:
                differences = whole_cent_differences(
                    [float(bar[measure]) for bar in bars]
                )
                coefficients, residuals = fit_autoregression(differences)
                num_equations, *phis, variance = actual.pop((symbol, measure))
                assert num_equations == len(bars) - 6
                assert phis == pytest.approx(coefficients, rel=1e-7, abs=1e-7)
                assert variance == pytest.approx(
                    np.mean(residuals**2), abs=1e-9 * np.mean(np.square(differences))
                )
    assert not actual


def test_refit_from_cross_products_matches_direct_fit(spark, awkward_dir):
    prices_df = read_prices(spark, awkward_dir)
    assert_same_rows(
        refit_models(compute_cross_products(prices_df)), fit_models(prices_df)
    )


def expected_prediction_intervals(closes, differences):
    coefficients, residuals = fit_autoregression(differences)
    weights = [1.0]
    for step, forecast in enumerate(forecast_values(closes, coefficients), start=1):
        margin = 1.96 * math.sqrt(np.mean(residuals**2) * sum(np.cumsum(weights) ** 2))
        yield step, forecast, forecast - margin, forecast + margin
        weights.append(
            sum(phi * weight for phi, weight in zip(coefficients, reversed(weights)))
        )


def test_prediction_intervals_match_reference(spark, data_dir):
    expected = [
        (symbol, *interval)
        for symbol, _, *history in long_close_series(data_dir)
        for interval in expected_prediction_intervals(*history)
    ]
    assert_same_rows(forecasts.forecast_intervals(spark, data_dir), expected)


def test_interval_coverage_counts_out_of_sample_closes(spark, data_dir):
    loaded_bars = group_bars_by_symbol(
        run_sql(data_dir, LOAD_PRICES).to_pylist(), "close"
    )
    breach_signs_by_step = defaultdict(list)
    factors = brute_force.restatement_factors(
        read_rows(data_dir, "daily_prices"), read_rows(data_dir, "price_feed")
    )
    for symbol, bars, *history in long_close_series(data_dir):
        split_factor, dividend_factor = factors[symbol]
        later_closes = [
            bar["close"] * split_factor / dividend_factor
            for bar in loaded_bars[symbol]
            if bar["date"] > bars[-1]["date"]
        ]
        for (step, _, lower, upper), close in zip(
            expected_prediction_intervals(*history), later_closes
        ):
            breach_signs_by_step[step].append(
                (close > upper + 1e-6) - (close < lower - 1e-6)
            )
    expected = [
        (step, len(signs), signs.count(-1), signs.count(1), signs.count(0) / len(signs))
        for step, signs in breach_signs_by_step.items()
    ]
    assert_same_rows(forecasts.forecast_band_coverage(spark, data_dir), expected)


def test_order_selection(spark, data_dir):
    expected = []
    for symbol, _, _, differences in long_close_series(data_dir):
        count = len(differences) - 7
        rss = [
            float(sum(fit_autoregression(differences, lags, skip=7)[1] ** 2))
            for lags in range(8)
        ]
        if rss[7] >= 1e-6:
            aic = [count * math.log(rss[lags] / count) + 2 * lags for lags in range(8)]
            best_order = next(lags for lags in range(8) if aic[lags] <= min(aic) + 1e-6)
            expected += [
                (symbol, lags, count, rss[lags], aic[lags], lags == best_order)
                for lags in range(8)
            ]
    assert_same_rows(forecasts.forecast_order_selection(spark, data_dir), expected)


def test_detects_residual_outliers(spark, data_dir):
    expected = []
    for symbol, bars, _, differences in long_close_series(data_dir):
        residuals = fit_autoregression(differences)[1]
        residual_std = math.sqrt(np.mean(residuals**2))
        for bar, residual in zip(bars[6:], residuals.tolist()):
            if residual_std**2 >= 1e-9 and abs(residual) > 4 * residual_std:
                expected.append(
                    (
                        bar["date"],
                        symbol,
                        bar["close"],
                        bar["close"] - residual,
                        residual / residual_std,
                    )
                )
    assert expected
    assert_same_rows(forecasts.forecast_residual_outliers(spark, data_dir), expected)


def test_backtest_uses_only_the_ninety_days_before_each_month(spark, data_dir):
    expected = []
    for symbol, bars, _, _ in long_close_series(data_dir):
        for origin in {bar["date"].replace(day=1) for bar in bars}:
            train = [
                bar["close"] for bar in bars if 1 <= (origin - bar["date"]).days <= 90
            ]
            test = np.array(
                [bar["close"] for bar in bars if bar["date"].replace(day=1) == origin][
                    :7
                ]
            )
            if len(train) >= 30:
                predictions = forecast_values(
                    train, fit_autoregression(whole_cent_differences(train))[0]
                )[: len(test)]
                errors = (
                    float(np.abs(test - forecast).mean())
                    for forecast in (predictions, train[-1])
                )
                expected.append((symbol, origin, len(train), len(test), *errors))
    assert_same_rows(
        forecasts.forecast_backtest(spark, data_dir),
        expected,
        relative=1e-7,
        absolute=1e-7,
    )


def test_mle_fits_are_local_maxima_of_exact_likelihood(spark, data_dir):
    fetches = brute_force.group_feed_series(read_rows(data_dir, "price_feed"))
    fits = forecasts.forecast_max_likelihood(spark, data_dir).collect()
    assert len(fits) == sum(
        len(values) >= 11
        for measures in fetches.values()
        for values in measures.values()
    )

    rng = np.random.default_rng(0)
    converged_flags = []
    for fit in fits:
        values = fetches[fit.run_date, fit.symbol][fit.measure]
        differences = np.diff(values)
        assert fit.observations == len(values)
        assert fit.forecasts == pytest.approx(
            forecast_values(values, fit.coefficients), rel=1e-9
        )
        if not differences.any():
            assert fit[4:8] == ([0.0] * 5, 0.0, None, False)
            continue
        log_likelihood = brute_force.exact_log_likelihood(
            differences, fit.coefficients, fit.noise_variance
        )
        assert fit.log_likelihood == pytest.approx(log_likelihood, abs=1e-4)
        if len(values) >= 30:
            converged_flags.append(fit.converged)
        for *coefficient_deltas, variance_delta in rng.normal(
            0, 0.003, (6 if fit.converged else 0, 6)
        ):
            perturbed_params = np.add(
                fit.coefficients, coefficient_deltas
            ), fit.noise_variance * (1 + variance_delta)
            assert (
                brute_force.exact_log_likelihood(differences, *perturbed_params)
                < log_likelihood
            )
    assert np.mean(converged_flags) >= 0.99


def test_series_without_likelihood_maximum_do_not_fail_job(spark):
    closes = {
        "RAMP": [float(step) for step in range(40)],
        "HUGE": [1e308, -1e308] * 20,
        "FLAT": [3.0] * 40,
    }
    feed_df = make_input_df(
        spark,
        "price_feed",
        make_feed_rows(
            40, [row for symbol in closes for row in series(symbol, closes[symbol])]
        ),
    )
    fits = {
        fit.symbol: fit
        for fit in fit_likelihood_models(feed_df).filter("measure = 'close'").collect()
    }
    assert not any(fit.converged for fit in fits.values())
    assert fits["RAMP"].forecasts == pytest.approx(range(40, 47), abs=0.01)
    assert fits["FLAT"].forecasts == [3.0] * 7
    convergence_df = (
        forecast_fetches(feed_df, "max_likelihood")
        .select("symbol", "converged")
        .distinct()
    )
    assert collect_sorted_rows(convergence_df) == [
        ("FLAT", True),
        ("HUGE", False),
        ("RAMP", False),
    ]


def test_mle_forecast_rows_match_rounded_model_predictions(spark, data_dir):
    predictions = {
        fit[:3]: fit.forecasts
        for fit in forecasts.forecast_max_likelihood(spark, data_dir).collect()
    }
    actual = collect_sorted_rows(
        forecasts.forecast_next_7_days_by_likelihood(spark, data_dir)
    )
    assert len(actual) == 7 * len(
        brute_force.group_feed_series(read_rows(data_dir, "price_feed"))
    )
    for run_date, symbol, date, *values, _ in actual:
        step = brute_force.next_weekdays(run_date).index(date)
        assert_rounded(
            values,
            [
                predictions.get((run_date, symbol, measure), [None] * 7)[step]
                for measure in MEASURES
            ],
        )


def test_both_estimators_are_backtested_for_every_measure_and_month(spark, data_dir):
    actual = {
        row[:3]: row
        for row in forecasts.forecast_estimator_comparison(spark, data_dir).collect()
    }
    prices = read_rows(data_dir, "daily_prices")
    converged_flags = []
    for measure in MEASURES:
        for symbol, bars in group_bars_by_symbol(prices, measure).items():
            for origin in {bar["date"].replace(day=1) for bar in bars}:
                train = [
                    float(bar[measure])
                    for bar in bars
                    if 1 <= (origin - bar["date"]).days <= 90
                ]
                test = np.array(
                    [
                        bar[measure]
                        for bar in bars
                        if bar["date"].replace(day=1) == origin
                    ][:7]
                )
                if len(train) >= 11:
                    row = actual.pop((symbol, measure, origin))
                    coefficients, residuals = fit_autoregression(
                        whole_cent_differences(train)
                    )
                    models = coefficients, row.ml_coefficients, [0] * 5
                    errors = [
                        np.abs(test - forecast_values(train, model)[: len(test)]).mean()
                        for model in models
                    ]
                    assert row[3:8] == pytest.approx(
                        [len(train), len(test), *errors], rel=1e-7, abs=1e-7
                    )
                    # Exclude series the model fits exactly (e.g. a linear trend): their likelihood has no maximum.
                    converged_flags += [row.converged] * bool(
                        len(train) >= 30 and np.abs(residuals).max() > 1e-9
                    )
    assert not actual and np.mean(converged_flags) >= 0.99


def test_estimator_scores_match_hand_computed_values(spark):
    cases = [(1.0, 2.0, 3.0), (2.0, 2.0, 3.0), (9.0, 2.0, 0.0), (math.nan, 1.0, 1.0)]
    errors_df = spark.createDataFrame(
        cases, "ls_mae double, ml_mae double, naive_mae double"
    )
    scores_df = score_estimators(errors_df.selectExpr("'close' AS measure", "*"))
    assert collect_sorted_rows(scores_df.drop("measure")) == [
        ("least_squares", 3, 4.0, 2.0, 1),
        ("max_likelihood", 3, 2.0, 2.0, 0),
        ("no_change", 3, 2.0, 3.0, 1),
    ]
