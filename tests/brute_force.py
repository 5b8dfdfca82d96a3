"""Brute-force reference implementations for results that SQL cannot express, computed sequentially per series."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict
from collections.abc import Sequence

import numpy as np

from candlewick.schemas import MEASURES


def group_bars_by_symbol(
    prices: Sequence[dict], *required: str
) -> dict[str, list[dict]]:
    """Group bars by symbol in date order, dropping bars with a null in any required measure."""
    by_symbol = defaultdict(list)
    for row in sorted(prices, key=lambda row: row["date"]):
        if all(row[measure] is not None for measure in required):
            by_symbol[row["symbol"]].append(row)
    return by_symbol


def group_feed_series(feed: Sequence[dict]) -> dict[tuple, dict[str, list[float]]]:
    """Return each measure's finite values in date order, per (run date, symbol) with at least 11 dates."""
    bars = defaultdict(dict)
    for row in sorted(feed, key=lambda row: row["row_id"]):
        if (
            row["symbol"] is not None
            and row["date"]
            and 1 <= (row["run_date"] - row["date"]).days <= 90
        ):
            bars[row["run_date"], row["symbol"]][row["date"]] = row

    def get_finite_values(by_date: dict, measure: str) -> list[float]:
        values = (by_date[date][measure] for date in sorted(by_date))
        return [value for value in values if value is not None and math.isfinite(value)]

    return {
        key: {name: get_finite_values(dates, name) for name in MEASURES}
        for key, dates in bars.items()
        if len(dates) >= 11
    }


def fit_autoregression(
    differences: Sequence[float], lags: int = 5, skip: int = 5
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an AR(``lags``) model to the differences after the first ``skip``; return coefficients and residuals."""
    target = np.array(differences[skip:], dtype=float)
    design = np.array(
        [
            [differences[i - lag] for lag in range(1, lags + 1)]
            for i in range(skip, len(differences))
        ]
    )
    coefficients = np.linalg.lstsq(design.astype(float), target, rcond=1e-11)[0]
    return coefficients, target - design @ coefficients


def whole_cent_differences(values: Sequence[float]) -> list[float]:
    return [
        round(current - previous, 2) for previous, current in zip(values, values[1:])
    ]


def forecast_values(
    values: Sequence[float], coefficients: Sequence[float]
) -> list[float]:
    differences = list(np.diff(values))
    level = values[-1]
    levels = []
    for _ in range(7):
        differences.append(
            sum(
                phi * lagged for phi, lagged in zip(coefficients, reversed(differences))
            )
        )
        level += differences[-1]
        levels.append(float(level))
    return levels


def next_weekdays(after: dt.date) -> list[dt.date]:
    candidate_dates = (after + dt.timedelta(days=offset) for offset in range(1, 15))
    return [date for date in candidate_dates if date.weekday() < 5][:7]


def unrounded_forecasts(feed: Sequence[dict]) -> dict[tuple, list[float | None]]:
    """Return forecasts of the five measures, keyed by (run date, symbol, forecast date)."""
    forecasts = {}
    for (run_date, symbol), measures in group_feed_series(feed).items():
        measure_forecasts = [
            (
                forecast_values(values, fit_autoregression(np.diff(values))[0])
                if len(values) >= 11
                else [None] * 7
            )
            for values in measures.values()
        ]
        for date, *values in zip(next_weekdays(run_date), *measure_forecasts):
            forecasts[run_date, symbol, date] = values
    return forecasts


def exact_log_likelihood(
    differences: np.ndarray, coefficients: Sequence[float], noise_variance: float
) -> float:
    """Return the Gaussian log-likelihood using the full covariance matrix, or -inf if the model is non-stationary."""
    if np.abs(np.roots([1, *(-phi for phi in coefficients)])).max() >= 1:
        return -math.inf
    yule_walker_matrix = np.eye(6)
    for row in range(6):
        for lag, phi in enumerate(coefficients, start=1):
            yule_walker_matrix[row, abs(row - lag)] -= phi
    autocovariances = list(
        np.linalg.solve(yule_walker_matrix, [noise_variance, 0, 0, 0, 0, 0])
    )
    while len(autocovariances) < len(differences):
        autocovariances.append(np.dot(coefficients, autocovariances[:-6:-1]))
    positions = np.arange(len(differences))
    cov_matrix = np.array(autocovariances)[np.abs(positions[:, None] - positions)]
    mahalanobis_sq = differences @ np.linalg.solve(cov_matrix, differences)
    return (
        -(
            len(differences) * math.log(2 * math.pi)
            + np.linalg.slogdet(cov_matrix)[1]
            + mahalanobis_sq
        )
        / 2
    )


def wilder_smooth(values: Sequence[float]) -> list[float]:
    """Apply 14-period Wilder smoothing; the output starts at the 14th value."""
    smoothed = [sum(values[:14]) / 14] if len(values) >= 14 else []
    for value in values[14:]:
        smoothed.append((13 * smoothed[-1] + value) / 14)
    return smoothed


def exponential_moving_average(values: Sequence[float], span: int) -> list[float]:
    """Return the EMA, starting with the simple average of the first ``span`` values."""
    smoothed = [sum(values[:span]) / span] if len(values) >= span else []
    for value in values[span:]:
        smoothed.append(smoothed[-1] + (value - smoothed[-1]) * 2 / (span + 1))
    return smoothed


def restatement_factors(
    prices: Sequence[dict], feed: Sequence[dict]
) -> dict[str, tuple[float, float]]:
    """Return each stored symbol's split ratio (new shares per old) and price adjustment factor for new dividends."""

    def positive_or_default(value: float | None, default: float = 0.0) -> float:
        return value if value is not None and 0 < value < math.inf else default

    sorted_feed = sorted(
        (row for row in feed if row["date"]),
        key=lambda row: (row["run_date"], row["row_id"]),
    )
    latest_feed = group_bars_by_symbol(
        list({(row["symbol"], row["date"]): row for row in sorted_feed}.values())
    )
    factors = {}
    for symbol, bars in group_bars_by_symbol(prices).items():
        last_stored = [bar for bar in bars if positive_or_default(bar["close"])][-1:]
        start_date = last_stored[0]["date"] if last_stored else dt.date.min
        priced_rows = [
            row
            for row in latest_feed[symbol]
            if positive_or_default(row["close"]) and row["date"] >= start_date
        ]
        new_rows = [
            row for row in latest_feed[symbol] if row["date"] > bars[-1]["date"]
        ]
        split_ratios, dividend_factors = {
            row["date"]: positive_or_default(row["stock_splits"], 1.0)
            for row in new_rows
        }, {}
        for event in reversed(new_rows):
            for prev_row in [row for row in priced_rows if row["date"] < event["date"]][
                -1:
            ]:
                applied_dates = [
                    date for date in dividend_factors if date <= prev_row["run_date"]
                ]
                close = prev_row["close"] * math.prod(
                    split_ratios[date] / dividend_factors[date]
                    for date in applied_dates
                )
                dividend_factors[event["date"]] = close / (
                    close + positive_or_default(event["dividends"])
                )
        close = last_stored[0]["close"] if last_stored else 0.0
        for event in [row for row in new_rows if row["date"] not in dividend_factors]:
            close /= split_ratios[event["date"]]
            if close > positive_or_default(event["dividends"]):
                dividend_factors[event["date"]] = (
                    1 - positive_or_default(event["dividends"]) / close
                )
                close -= positive_or_default(event["dividends"])
        factors[symbol] = math.prod(split_ratios.values(), start=1.0), math.prod(
            dividend_factors.values(), start=1.0
        )
    return factors
