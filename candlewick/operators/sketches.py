"""Approximate aggregations whose memory use is constant or grows slowly with group size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from candlewick.functions.formulas import explode_structs, aggregate_by
from candlewick.operators.bars import with_trade_date
from candlewick.operators.deliveries import HAS_KEY
from candlewick.schemas import BAR_KEY, INDICATORS

# Limits a percentile's rank error to 0.1% of the group size.
PERCENTILE_ACCURACY = 1_000

# 2**14 registers give distinct counts a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def estimate_indicator_percentiles(
    indicators: DataFrame, percentiles: Sequence[int] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Estimate market-wide percentiles of each indicator per calendar month."""
    summary_exprs = {
        name: f"struct('{name}' AS indicator, count({name}) AS value_count, {_approx_percentile_expr(name, percentiles)} AS found)"
        for name in INDICATORS
    }
    monthly_stats = aggregate_by(
        indicators.selectExpr("*", "trunc(date, 'month') AS month_start"),
        ["month_start"],
        **summary_exprs,
    )
    unpivoted = monthly_stats.selectExpr(
        "month_start", explode_structs(INDICATORS)
    ).filter("value_count > 0")
    return unpivoted.selectExpr(
        "month_start",
        "indicator",
        "value_count",
        *_percentile_column_exprs(percentiles),
    )


def estimate_price_percentiles(
    trades: DataFrame, percentiles: Sequence[int] = (5, 50, 95)
) -> DataFrame:
    """Estimate trade price percentiles per symbol and UTC date, giving a daily range that is robust to outliers."""
    daily_stats = aggregate_by(
        with_trade_date(trades),
        BAR_KEY,
        trades="count(*)",
        found=_approx_percentile_expr("price", percentiles),
    )
    return daily_stats.selectExpr(
        "date", "symbol", "trades", *_percentile_column_exprs(percentiles)
    )


def estimate_distinct_keys_per_run(feed: DataFrame) -> DataFrame:
    """Estimate distinct symbols and keys per run, and cumulative distinct keys, without shuffling the feed's rows."""
    run_sketches = aggregate_by(
        feed.filter(HAS_KEY),
        ["run_date"],
        row_count="count(*)",
        symbols=f"hll_sketch_agg(xxhash64(symbol), {HLL_LG_CONFIG_K})",
        keys=f"hll_sketch_agg(xxhash64(date, symbol), {HLL_LG_CONFIG_K})",
    )
    return run_sketches.selectExpr(
        "run_date",
        "row_count",
        f"{_hll_estimate_expr('symbols')} AS approx_symbols",
        f"{_hll_estimate_expr('keys')} AS approx_keys",
        # This unpartitioned window processes only one sketch per run date, regardless of feed size.
        f"{_hll_estimate_expr('hll_union_agg(keys) OVER (ORDER BY run_date ROWS UNBOUNDED PRECEDING)')} AS approx_keys_so_far",
    )


def _approx_percentile_expr(column: str, percentiles: Sequence[int]) -> str:
    fractions = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    return f"approx_percentile({column}, array({fractions}), {PERCENTILE_ACCURACY})"


def _percentile_column_exprs(percentiles: Sequence[int]) -> list[str]:
    return [
        f"found[{index}] AS p{percentile:02d}"
        for index, percentile in enumerate(percentiles)
    ]


def _hll_estimate_expr(sketch: str) -> str:
    # Union the sketch with itself for a deterministic result: an unmerged sketch's estimate depends on input order,
    # while a merged one uses only its registers.
    return f"hll_sketch_estimate(hll_union({sketch}, {sketch}))"
