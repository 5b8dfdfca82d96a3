"""Data quality queries: key checks and price audits."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from candlewick.functions.formulas import union_all
from candlewick.operators import checks, sketches
from candlewick.operators.column_checks import Check, run_declared_checks
from candlewick.operators.indicators import compute_indicators_from_raw
from candlewick.plans import indicator_tables, publishing
from candlewick.queries.common import (
    read_feed,
    read_indicators,
    read_prices,
    create_unpartitioned_store,
)
from candlewick.runtime import run_in_parallel
from candlewick.schemas import INPUTS
from candlewick.sources.inputs import read_input

# Expected unique key of each input table.
_INPUT_KEYS = {
    "daily_prices": ("date", "symbol"),
    "price_feed": ("run_date", "date", "symbol"),
    "forecast_feed": ("run_date", "date", "symbol"),
    "trade_ticks": ("trade_id",),
    "watchlist": ("symbol",),
}
INPUT_CHECKS = (
    *(
        Check(table, "not_null", (column,))
        for table in _INPUT_KEYS
        for column in INPUTS[table].names
    ),
    *(Check(table, "unique", key) for table, key in _INPUT_KEYS.items()),
)


def check_indicator_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the 15 key checks on indicator tables built from the stored prices and, separately, from the raw feed."""
    sources = {
        "stored": read_indicators(spark, data_dir),
        "unmerged": _compute_raw_feed_indicators(spark, data_dir),
    }
    results = run_in_parallel(
        spark,
        (partial(_build_and_check, indicators) for indicators in sources.values()),
    )
    summaries = (
        result.summary.selectExpr(f"'{name}' AS source_name", "*")
        for name, result in zip(sources, results)
    )
    return union_all(summaries)


def failing_check_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failing keys and their row counts for indicator tables built from the raw feed."""
    return _build_and_check(_compute_raw_feed_indicators(spark, data_dir)).failing_keys


def declared_column_checks(
    spark: SparkSession, data_dir: str, column_checks: Sequence[Check] = INPUT_CHECKS
) -> DataFrame:
    """Run column checks on the input tables. Defaults to not-null checks on all columns and unique key checks."""
    table_names = INPUTS.keys() & {table for table, _, _ in column_checks}
    return run_declared_checks(
        {name: read_input(spark, data_dir, name) for name in table_names}, column_checks
    ).summary


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys that are duplicated within a feed run."""
    return checks.find_duplicate_deliveries(read_feed(spark, data_dir))


def implausible_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored bars whose values would distort indicators and forecasts, one row per rule violation."""
    return checks.find_rule_violations(read_prices(spark, data_dir))


def missing_weekday_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find weekday gaps in each symbol's price history, which row-based windows would silently span."""
    return checks.find_weekday_gaps(read_prices(spark, data_dir))


def feed_distinct_keys_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct symbol and key counts, per run and cumulatively, for low-cost feed monitoring."""
    return sketches.estimate_distinct_keys_per_run(read_feed(spark, data_dir))


def _compute_raw_feed_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    return compute_indicators_from_raw(read_feed(spark, data_dir))


def _build_and_check(indicators: DataFrame) -> publishing.CheckResult:
    store = create_unpartitioned_store(indicators.sparkSession)
    indicator_tables.replace_all(store, indicators)
    return publishing.run_checks(store)
