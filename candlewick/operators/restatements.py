"""Adjust stored price histories for splits and dividends.

The provider restates only the 90 days it delivers, which leaves older stored bars on a different scale. A corporate
action is applied only if it took effect after the symbol's last stored bar, using the values from its latest delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from candlewick.functions.formulas import DAILY_SERIES, with_columns, aggregate_by
from candlewick.functions.numbers import is_finite
from candlewick.operators.deliveries import HAS_KEY, newest, get_valid_prices
from candlewick.operators.skew import broadcast_if_small
from candlewick.schemas import BAR_KEY, DELIVERY_ORDER, PRICES

# Dividend factor for events with a prior close in the feed, processed newest first. That close is already adjusted for
# the event and any later ones known at its run. With those reversed, the factor is close / (close + dividend).
_DIVIDENDS_FROM_FEED_SQL = """aggregate(
    reverse(filter(events, event -> event.before IS NOT NULL)),
    CAST(array() AS ARRAY<STRUCT<date: DATE, split: DOUBLE, remains: DOUBLE>>),
    (later, event) -> array_append(later, named_struct('date', event.date, 'split', event.split, 'remains',
        event.before.close / (event.before.close + aggregate(later, event.dividend,
            (paid, next) -> if(next.date <= event.before.run_date, paid * next.remains / next.split, paid))))),
    undone -> aggregate(undone, 1D, (part, event) -> part * event.remains))"""

# Dividend factor for events with no prior close in the feed, processed oldest first. Each dividend is subtracted from
# the last stored close.
_DIVIDENDS_FROM_STORED_SQL = """aggregate(
    filter(events, event -> event.before IS NULL),
    named_struct('worth', stored.close, 'shares', 1D),
    (held, event) -> named_struct(
        'worth', if(held.worth > held.shares * event.split * event.dividend,
            held.worth - held.shares * event.split * event.dividend, held.worth),
        'shares', held.shares * event.split),
    held -> coalesce(held.worth / stored.close, 1D))"""


def adjust_for_splits(prices: DataFrame, feed: DataFrame) -> DataFrame:
    """Divide prices and multiply volume by ``factor``, the cumulative ratio (new shares per old) of all new splits."""
    bars = with_columns(
        _with_adjustment_factors(prices, prices, feed), factor="split_factor"
    )
    adjusted_exprs = (f"try_divide({column}, factor) AS {column}" for column in PRICES)
    return bars.selectExpr(
        "date", "symbol", "factor", *adjusted_exprs, "volume * factor AS volume"
    )


def adjust_for_dividends(prices: DataFrame, feed: DataFrame) -> DataFrame:
    """Multiply prices by ``factor``, the fraction of share value remaining after all new dividends.

    Each dividend is measured against the latest positive close before it, taken from the feed or else from stored
    history. It is skipped if there is no such close or if it would reduce the stored close to zero or below.
    """
    bars = with_columns(
        _with_adjustment_factors(prices, prices, feed), factor="dividend_factor"
    )
    return bars.selectExpr(
        "date",
        "symbol",
        "factor",
        *(f"{column} * factor AS {column}" for column in PRICES),
        "volume",
    )


def unadjust_closes(prices: DataFrame, feed: DataFrame) -> DataFrame:
    """Reverse all new split and dividend adjustments on the feed's closes to match the scale of the stored history."""
    feed_bars = _with_adjustment_factors(newest(get_valid_prices(feed)), prices, feed)
    return feed_bars.selectExpr(
        *BAR_KEY, "try_divide(close * split_factor, dividend_factor) AS close"
    )


def _with_adjustment_factors(
    bars: DataFrame, prices: DataFrame, feed: DataFrame
) -> DataFrame:
    """Add each symbol's ``split_factor`` and ``dividend_factor``, defaulting to 1 if it has no new events."""
    latest_records = newest(
        feed.filter(HAS_KEY).select(
            *BAR_KEY, "close", "dividends", "stock_splits", *DELIVERY_ORDER
        )
    )
    events = with_columns(
        latest_records,
        split=f"if({_is_positive('stock_splits')}, stock_splits, 1D)",
        dividend=f"if({_is_positive('dividends')}, dividends, 0D)",
        before=f"lag(if({_is_positive('close')}, struct(date, close, run_date), NULL)) IGNORE NULLS {DAILY_SERIES.over()}",
    )
    last_close_expr = "max(if(close > 0, struct(date, close), NULL))"
    latest_stored = aggregate_by(
        prices, ["symbol"], last_stored="max(date)", stored=last_close_expr
    )
    new_events = (
        events.filter("split != 1 OR dividend > 0")
        .join(latest_stored, "symbol")
        .filter("date > last_stored")
    )
    new_events = with_columns(
        new_events, before="if(before.date < stored.date, NULL, before)"
    )
    sorted_events_expr = (
        "sort_array(collect_list(struct(date, split, dividend, before)))"
    )
    events_by_symbol = aggregate_by(
        new_events, ["symbol", "stored"], events=sorted_events_expr
    )
    factors = events_by_symbol.selectExpr(
        "symbol",
        "aggregate(events, 1D, (shares, event) -> shares * event.split) AS split_factor",
        f"{_DIVIDENDS_FROM_FEED_SQL} * {_DIVIDENDS_FROM_STORED_SQL} AS dividend_factor",
    )
    joined = bars.join(broadcast_if_small(factors), "symbol", "left")
    return with_columns(
        joined,
        split_factor="coalesce(split_factor, 1D)",
        dividend_factor="coalesce(dividend_factor, 1D)",
    )


def _is_positive(column: str) -> str:
    return f"{is_finite(column)} AND {column} > 0"
