"""Data quality checks: the three key checks, and audits of the prices used to compute indicators."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from candlewick.functions.calendar import date_block_id, weekdays_between
from candlewick.functions.formulas import (
    DAILY_SERIES,
    with_columns,
    first_matching_condition,
    explode_matching_conditions,
    aggregate_by,
    union_all,
)
from candlewick.operators.bars import clean_trades, with_trade_date
from candlewick.operators.key_filter import KeyBloomFilter
from candlewick.operators.skew import salted_join
from candlewick.schemas import BAR_KEY, MEASURES, PRICES

# Failure condition for each check, evaluated on a table's per-key row counts.
KEY_CHECKS = {
    "not_null_date": "date IS NULL",
    "not_null_symbol": "symbol IS NULL",
    "unique_date_symbol": "row_count > 1",
}

# Violation condition for each bar validation rule.
BAR_RULES = {
    "missing_measure": " OR ".join(f"{measure} IS NULL" for measure in MEASURES),
    "non_positive_price": f"least({', '.join(PRICES)}) <= 0",
    "high_below_low": "high < low",
    "outside_range": "greatest(open, close) > high OR least(open, close) < low",
    "negative_volume": "volume < 0",
}

_RUN_KEY = ("run_date", "date", "symbol")


def all_keys_valid(tables: Mapping[str, DataFrame]) -> bool:
    """Return whether every table's keys are non-null and unique. The result is exact and avoids shuffling the keys.

    Each symbol's dates are encoded as 64-day bitmaps. Fewer set bits than rows indicates a null or duplicate.
    """
    return _find_failing_blocks(tables).count() == 0


def failing_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table, key and failed check, with the key's row count."""
    candidates = KeyBloomFilter(
        _find_failing_blocks(tables), ["model", "symbol", "block"]
    ).candidates(_encode_key_bits(tables))
    key_counts = aggregate_by(candidates, ["model", *BAR_KEY], row_count="count(*)")
    return explode_matching_conditions(key_counts, "check_name", KEY_CHECKS)


def find_missing_keys(
    replicas: Mapping[str, DataFrame], tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return keys present in a table but missing from its replica of the same name. Only bitmaps are shuffled."""
    keys = union_all(
        [
            with_columns(_encode_key_bits(tables), held="bit"),
            with_columns(_encode_key_bits(replicas), copied="bit"),
        ]
    )
    missing_masks = (
        f"(bit_or(if(model = '{model}', nvl(held, 0), 0)) & ~bit_or(if(model = '{model}', nvl(copied, 0), 0)))"
        for model in tables
    )
    blocks = aggregate_by(
        keys, ["symbol", "block"], missing=" | ".join(missing_masks)
    ).filter("missing != 0")
    missing_days = with_columns(blocks, place="explode(sequence(0, 63))").filter(
        "getbit(missing, place) = 1"
    )
    return missing_days.selectExpr(
        "symbol", "date_from_unix_date(64 * block + place) AS date"
    )


def summarise_checks(failures: DataFrame, models: Iterable[str]) -> DataFrame:
    """Return the result of each check per model. Null checks count rows; the uniqueness check counts keys."""
    values_sql = ", ".join(
        f"('{model}', '{check}', 0L)" for model in models for check in KEY_CHECKS
    )
    all_checks = failures.sparkSession.sql(
        f"VALUES {values_sql} AS declared(model, check_name, failures)"
    )
    failure_counts = failures.selectExpr(
        "model",
        "check_name",
        "if(check_name = 'unique_date_symbol', 1, row_count) AS failures",
    )
    totals = aggregate_by(
        all_checks.unionByName(failure_counts),
        ["model", "check_name"],
        failures="sum(failures)",
    )
    return with_columns(totals, passed="failures = 0")


def find_duplicate_deliveries(feed: DataFrame) -> DataFrame:
    """Return keys received more than once in a run. ``deliveries`` is 1 if the duplicates share a ``row_id``."""
    deliveries = aggregate_by(feed, [*_RUN_KEY, "row_id"], copies="count(*)")
    key_counts = aggregate_by(
        deliveries,
        _RUN_KEY,
        row_count="sum(copies)",
        deliveries="count(*)",
        last_row_id="max(row_id)",
    )
    return key_counts.filter("row_count > 1")


def count_feed_keys(feed: DataFrame) -> DataFrame:
    """Count feed rows per run and key."""
    return aggregate_by(feed, _RUN_KEY, row_count="count(*)")


def add_key_counts(*parts: DataFrame) -> DataFrame:
    """Sum the key counts from multiple batches of a feed."""
    return aggregate_by(union_all(parts), _RUN_KEY, row_count="sum(row_count)")


def count_failures_per_run(key_counts: DataFrame) -> DataFrame:
    """Evaluate the three key checks for each run from its key counts."""
    run_totals = aggregate_by(
        key_counts.withColumnRenamed("row_count", "key_rows"),
        ["run_date"],
        row_count="sum(key_rows)",
        null_dates="sum(if(date IS NULL, key_rows, 0))",
        null_symbols="sum(if(symbol IS NULL, key_rows, 0))",
        duplicate_keys="count_if(key_rows > 1)",
    )
    return with_columns(
        run_totals, passed="null_dates + null_symbols + duplicate_keys = 0"
    )


def find_rule_violations(prices: DataFrame) -> DataFrame:
    """Return one row per bar and violated validation rule."""
    return explode_matching_conditions(prices, "rule_name", BAR_RULES).selectExpr(
        "date", "symbol", "rule_name"
    )


def find_weekday_gaps(prices: DataFrame) -> DataFrame:
    """Return pairs of consecutive bars with weekdays missing between them. Holidays count as missing."""
    pairs = prices.selectExpr(
        "symbol",
        f"lag(date) {DAILY_SERIES.over()} AS date_before",
        "date AS date_after",
    )
    gaps = with_columns(
        pairs,
        missing_weekdays=weekdays_between("date_before", "date_sub(date_after, 1)"),
    )
    return gaps.filter("missing_weekdays > 0")


def reconcile_trades(ticks: DataFrame, prices: DataFrame) -> DataFrame:
    """Count trades priced outside the stored bar's range, for each symbol and date with valid trades."""
    bars = prices.selectExpr(*BAR_KEY, "high", "low", "true AS has_bar")
    trades = with_trade_date(
        clean_trades(ticks.select("trade_id", "symbol", "traded_at", "price"))
    )
    key_counts = with_trade_date(ticks).groupBy(*BAR_KEY).count()
    daily_counts = aggregate_by(
        salted_join(
            trades, bars, BAR_KEY, "left", spread_by="trade_id", sizes=key_counts
        ),
        ["date", "symbol"],
        trades="count(*)",
        above_high="sum(int(price > high))",
        below_low="sum(int(price < low))",
        has_bar="max(has_bar)",
    )
    status_conditions = {
        "no_bar": "has_bar IS NULL",
        "no_range": "above_high IS NULL OR below_low IS NULL",
        "outside": "above_high + below_low > 0",
        "ok": "true",
    }
    return with_columns(
        daily_counts, status=first_matching_condition(status_conditions)
    ).drop("has_bar")


def _find_failing_blocks(tables: Mapping[str, DataFrame]) -> DataFrame:
    excess_rows_expr = "count(*) - bit_count(bit_or(coalesce(bit, 0)))"
    blocks = aggregate_by(
        _encode_key_bits(tables), ["model", "symbol", "block"], surplus=excess_rows_expr
    )
    return blocks.filter("symbol IS NULL OR surplus > 0")


def _encode_key_bits(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union all keys, tagged by model, and encode each date as a ``bit`` within a 64-day ``block``."""
    keys = union_all(
        df.selectExpr(f"'{model}' AS model", *BAR_KEY) for model, df in tables.items()
    )
    return with_columns(
        keys, block=date_block_id("date"), bit="shiftleft(1L, unix_date(date) & 63)"
    )
