"""Validation, cleaning, deduplication and upsert rules for delivered rows.

A *fetch* is the set of rows that the provider delivered for one symbol in one run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from candlewick.functions.formulas import (
    SeriesSpec,
    with_columns,
    first_matching_condition,
    aggregate_by,
    union_all,
)
from candlewick.functions.numbers import (
    finite_or_null,
    fits_bigint,
    is_finite,
    is_infinite,
    nearest_cent,
)
from candlewick.operators.skew import (
    build_hot_key_condition,
    get_latest_per_key,
    salted_join,
)
from candlewick.schemas import BAR_KEY, DELIVERY_ORDER, EXTRACT, MEASURES, PRICES

FETCH_DAYS = 90

HAS_KEY = "date IS NOT NULL AND symbol IS NOT NULL"
IN_FETCH_RANGE = f"datediff(run_date, date) BETWEEN 1 AND {FETCH_DAYS}"

_KEY_REJECT_RULES = {"null_date": "date IS NULL", "null_symbol": "symbol IS NULL"}
_PRICE_REJECT_RULES = {
    **_KEY_REJECT_RULES,
    "infinite_measure": " OR ".join(map(is_infinite, MEASURES)),
    "volume_overflow": f"{is_finite('volume')} AND NOT {fits_bigint('volume')}",
}


def extract(feed: DataFrame, symbols: DataFrame) -> DataFrame:
    """Return the symbols' distinct bars from the 90 days before each run, dropping infinite bars and nulling NaN."""
    valid = feed.filter(
        f"{HAS_KEY} AND {IN_FETCH_RANGE} AND NOT ({_PRICE_REJECT_RULES['infinite_measure']})"
    )
    valid = with_columns(
        valid, **{measure: finite_or_null(measure) for measure in MEASURES}
    )
    deduplicated = valid.selectExpr(*EXTRACT.names).distinct()
    distinct_symbols = symbols.select("symbol").distinct()
    symbol_counts = feed.groupBy("symbol").count()
    return salted_join(
        deduplicated,
        distinct_symbols,
        ["symbol"],
        "semi",
        spread_by="row_id",
        sizes=symbol_counts,
    )


def get_rejected_prices(feed: DataFrame) -> DataFrame:
    """Return the distinct invalid feed rows, each with the first matching rejection ``reason``."""
    return _select_rejected_rows(feed, _PRICE_REJECT_RULES)


def clean_measures(bars: DataFrame) -> DataFrame:
    """Round prices to cents and volume to an integer, half to even. Non-finite or overflowing values become null."""
    price_exprs = {
        price: f"if({is_finite(price)}, {nearest_cent(price)}, NULL)"
        for price in PRICES
    }
    return with_columns(
        bars,
        **price_exprs,
        volume=f"if({fits_bigint('volume')}, bigint(rint(volume)), NULL)",
    )


def get_valid_prices(feed: DataFrame) -> DataFrame:
    """Return the valid feed rows with cleaned measures. Keys are not deduplicated."""
    valid = feed.filter(f"({first_matching_condition(_PRICE_REJECT_RULES)}) IS NULL")
    return clean_measures(valid.selectExpr(*BAR_KEY, *MEASURES, *DELIVERY_ORDER))


def get_rejected_forecasts(feed: DataFrame) -> DataFrame:
    """Return the distinct forecast rows with a null date or symbol, each with a rejection ``reason``."""
    return _select_rejected_rows(feed, _KEY_REJECT_RULES)


def get_valid_forecasts(feed: DataFrame) -> DataFrame:
    """Return forecast rows with a non-null key. NaN and infinite measures become null; other values are unchanged."""
    return with_columns(
        feed.filter(HAS_KEY),
        **{measure: finite_or_null(measure) for measure in MEASURES},
    )


def with_empty_delivery_metadata(bars: DataFrame) -> DataFrame:
    """Set ``run_date`` and ``row_id`` to null so that any delivery supersedes these bars."""
    return with_columns(bars, run_date="date(NULL)", row_id="bigint(NULL)")


def newest(*parts: DataFrame) -> DataFrame:
    """Return the latest row per date and symbol, by ``run_date`` and then ``row_id``.

    The result does not depend on how deliveries are batched, ordered or duplicated.
    """
    return get_latest_per_key(union_all(parts), BAR_KEY, DELIVERY_ORDER)


def take_newer(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """Upsert deliveries into a table with unique keys. A delivery replaces the stored row if it is at least as recent."""
    merged_columns = (
        f"if(wins, new.{column}, old.{column}) AS {column}"
        for column in (*MEASURES, *DELIVERY_ORDER)
    )
    return _align_with_stored(stored, delivered, MEASURES).selectExpr(
        *BAR_KEY, *merged_columns
    )


def changed_bars(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """Return the keys for which ``take_newer`` would insert a row or change an indicator input (high, low or close)."""
    indicator_inputs = ("high", "low", "close")
    has_changed = " OR ".join(
        f"NOT new.{price} <=> old.{price}" for price in indicator_inputs
    )
    return (
        _align_with_stored(stored, delivered, indicator_inputs)
        .filter(f"wins AND (old IS NULL OR {has_changed})")
        .select(*BAR_KEY)
    )


def get_latest_per_run(deliveries: DataFrame) -> DataFrame:
    """Return the last row received for each run, date and symbol."""
    return get_latest_per_key(deliveries, [*BAR_KEY, "run_date"], ["row_id"])


def deduplicate_hot_symbols(
    deliveries: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Eagerly detect hot symbols and apply ``get_latest_per_run`` to them, limiting skew when partitioning by symbol.

    ``num_partitions`` is the downstream partition count and defaults to the session's setting.
    """
    is_hot = build_hot_key_condition(deliveries, ["symbol"], num_partitions)
    return deliveries.filter(f"NOT ({is_hot})").unionByName(
        get_latest_per_run(deliveries.filter(is_hot))
    )


def refused_fetches(feed: DataFrame) -> DataFrame:
    """Return the fetches that contain invalid rows, with the ``row_id`` and ``reason`` of the first such row."""
    invalid = with_columns(
        feed, reason=first_matching_condition(_PRICE_REJECT_RULES)
    ).filter("symbol IS NOT NULL AND reason IS NOT NULL")
    return aggregate_by(
        invalid,
        ["symbol", "run_date"],
        reason="min_by(reason, row_id)",
        row_id="min(row_id)",
    )


def get_accepted_prices(feed: DataFrame, rejected_fetches: DataFrame) -> DataFrame:
    """Return the cleaned, deduplicated rows of all fetches that were not rejected."""
    # After deduplication, a fetch has one row per date, so the join keys are not skewed.
    return get_latest_per_run(get_valid_prices(feed)).join(
        rejected_fetches, ["symbol", "run_date"], "anti"
    )


def count_changes(stored: DataFrame, feed: DataFrame) -> DataFrame:
    """Count the inserted, changed and unchanged bars per fetch when runs are loaded in order.

    Before each run, the table holds each key's previous delivery, so a single window avoids replaying the loads.
    """
    versions = union_all([stored, get_latest_per_run(get_valid_prices(feed))])
    bar_struct = f"struct({', '.join(MEASURES)})"
    versions = with_columns(
        versions,
        before=f"lag({bar_struct}) {SeriesSpec(BAR_KEY, ('run_date NULLS FIRST',)).over()}",
    )
    change_type = first_matching_condition(
        {
            "inserted": "before IS NULL",
            "unchanged": f"before <=> {bar_struct}",
            "changed": "true",
        }
    )
    return aggregate_by(
        with_columns(versions.filter("run_date IS NOT NULL"), outcome=change_type),
        ["run_date", "symbol"],
        **{
            name: f"count_if(outcome = '{name}')"
            for name in ("inserted", "changed", "unchanged")
        },
        first_changed_date="min(if(outcome = 'changed', date, NULL))",
    )


def _align_with_stored(
    stored: DataFrame, delivered: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Pair each key's latest delivery (``new``) with its stored row (``old``) using one shuffle by symbol."""
    columns = (*DELIVERY_ORDER, *measures)
    sources = {
        "true": stored,
        "false": deduplicate_hot_symbols(delivered.select(*BAR_KEY, *columns)),
    }
    combined = union_all(
        df.selectExpr(*BAR_KEY, *columns, f"{is_stored} AS held")
        for is_stored, df in sources.items()
    )
    row_struct = f"struct({', '.join(columns)})"
    latest_delivery_first = SeriesSpec(
        BAR_KEY, ("held", *(f"{column} DESC" for column in columns))
    )
    combined = with_columns(
        combined.repartition("symbol"),
        new=f"first(if(held, NULL, {row_struct})) {latest_delivery_first.so_far()}",
        is_last=f"lead(held) {latest_delivery_first.over()} IS NULL",
    )
    pairs = with_columns(
        combined.filter("held OR is_last"), old=f"if(held, {row_struct}, NULL)"
    )
    is_same_or_newer = (
        "struct(new.run_date, new.row_id) >= struct(old.run_date, old.row_id)"
    )
    return with_columns(pairs, wins=f"new IS NOT NULL AND {is_same_or_newer}")


def _select_rejected_rows(feed: DataFrame, reject_rules: dict[str, str]) -> DataFrame:
    return (
        with_columns(feed, reason=first_matching_condition(reject_rules))
        .filter("reason IS NOT NULL")
        .distinct()
    )
