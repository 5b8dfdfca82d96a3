"""Compute point-in-time indicators for each run without rebuilding the whole table per run.

Each bar is stored as a sequence of versions, each valid for a range of runs. A symbol is recomputed only for runs
that change one of its bars, and only from the lookback preceding the first bar of interest.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame

from candlewick.functions.formulas import (
    SeriesSpec,
    with_columns,
    aggregate_by,
    union_all,
)
from candlewick.functions.numbers import differs
from candlewick.operators.deliveries import (
    get_latest_per_run,
    get_valid_prices,
    deduplicate_hot_symbols,
)
from candlewick.operators.indicators import LOOKBACK_ROWS, with_indicators
from candlewick.operators.skew import estimate_num_partitions
from candlewick.runtime import checkpoint
from candlewick.schemas import BAR_KEY, INDICATORS

_VALUE_COLUMNS = ("close", *INDICATORS)
_RUNS_BY_BAR = SeriesSpec(BAR_KEY, ("run_date",))
_BARS_BY_RUN = SeriesSpec(("symbol", "run_date"), ("date",))
_RUNS_BY_SYMBOL = SeriesSpec(("symbol",), ("run_date",))

# Each run looks up its bars in chunks of this many positions, which turns a range join into an equi-join.
_CHUNK_SIZE = 16


def get_run_dates(feed: DataFrame) -> list[dt.date]:
    """Return the feed's distinct run dates in ascending order. Collects at most one value per calendar day."""
    return sorted(
        run_date for (run_date,) in feed.select("run_date").distinct().collect()
    )


def indicator_history(stored: DataFrame, feed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per bar and range of runs with an unchanged close and indicators."""
    bar_versions = _build_bar_versions(stored, feed, get_run_dates(feed))
    indicators = _recompute_indicators(bar_versions, first="earliest")

    lag_exprs = {
        f"{column}_before": f"lag({column}) {_RUNS_BY_BAR.over()}"
        for column in _VALUE_COLUMNS
    }
    indicators = with_columns(
        indicators, is_new=f"row_number() {_RUNS_BY_BAR.over()} = 1", **lag_exprs
    )
    changes = indicators.filter(
        " OR ".join(
            [
                "is_new",
                *(differs(column, f"{column}_before") for column in _VALUE_COLUMNS),
            ]
        )
    )
    return changes.selectExpr(
        "date",
        "symbol",
        *_VALUE_COLUMNS,
        "run_date AS valid_from",
        f"lead(run_date) {_RUNS_BY_BAR.over()} AS valid_to",
    )


def newest_known_indicators(stored: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the latest bar's indicators and the bar count for every symbol known as of each run."""
    run_dates = get_run_dates(feed)
    bar_versions = _build_bar_versions(stored, feed, run_dates)
    indicators = _recompute_indicators(bar_versions, first="newest")

    # Forward-fill each symbol's values until the next run that changes its bars.
    indicators = with_columns(
        indicators, next_change=f"lead(run_date) {_RUNS_BY_SYMBOL.over()}"
    )
    valid_runs_expr = f"filter({_date_array(run_dates)}, run -> run >= run_date AND (next_change IS NULL OR run < next_change))"
    return with_columns(indicators, known_at=f"explode({valid_runs_expr})").selectExpr(
        "known_at AS run_date", "symbol", "date", "bars", *_VALUE_COLUMNS
    )


def _build_bar_versions(
    stored: DataFrame, feed: DataFrame, run_dates: Sequence[dt.date]
) -> DataFrame:
    """Return each bar's successive distinct versions, each valid from ``run_date`` until ``replaced_on``.

    ``place`` is the bar's position among the symbol's bars across all runs. From run ``full_on`` onward, all 14
    preceding positions are populated. For earlier runs, ``sure_place`` is a safe start for the lookback, because
    bars from the first run are never removed.
    """
    first_run = f"array_min({_date_array(run_dates)})"
    columns = (*BAR_KEY, "high", "low", "close")
    initial_bars = stored.selectExpr(*columns, f"{first_run} AS run_date").filter(
        "run_date IS NOT NULL"
    )
    num_partitions = estimate_num_partitions(
        stored.sparkSession, stored.count() + feed.count()
    )
    feed_bars = deduplicate_hot_symbols(
        get_valid_prices(feed).selectExpr(*columns, "run_date", "row_id"),
        num_partitions,
    )
    # Repartition first to keep the sort small. Stored bars have no row_id, so the first run's rows take precedence.
    bars = get_latest_per_run(
        union_all([initial_bars, feed_bars]).repartition(num_partitions, "symbol")
    )

    bar_window = _RUNS_BY_BAR.over()
    bars = with_columns(
        bars, before=f"lag(struct(high, low, close)) {bar_window}"
    ).filter("NOT before <=> struct(high, low, close)")
    symbol_series = SeriesSpec(("symbol",), ("date", "run_date"))
    bars = with_columns(
        bars, is_first="before IS NULL", replaced_on=f"lead(run_date) {bar_window}"
    )
    lookback_window = f"OVER (PARTITION BY symbol ORDER BY place RANGE BETWEEN {LOOKBACK_ROWS} PRECEDING AND 1 PRECEDING)"
    bar_versions = with_columns(
        bars, place=f"count_if(is_first) {symbol_series.so_far()}"
    ).selectExpr(
        *columns,
        "run_date",
        "is_first",
        "replaced_on",
        "place",
        f"max(if(is_first, run_date, NULL)) {lookback_window} AS full_on",
        f"lag(if(run_date = {first_run}, place, NULL), {LOOKBACK_ROWS + 1}) IGNORE NULLS {symbol_series.over()} AS sure_place",
    )
    return checkpoint(bar_versions)


def _summarize_run_changes(bar_versions: DataFrame) -> DataFrame:
    """Return the ``earliest`` changed bar, ``newest`` known bar and bar count per symbol and run that changes it."""
    bar_struct = "struct(date, place, full_on, sure_place)"
    boundary_exprs = {"earliest": f"min({bar_struct})", "newest": f"max({bar_struct})"}
    runs = aggregate_by(
        bar_versions,
        ["symbol", "run_date"],
        **boundary_exprs,
        bars="count_if(is_first)",
    )
    return with_columns(
        runs,
        newest=f"max(newest) {_RUNS_BY_SYMBOL.so_far()}",
        bars=f"sum(bars) {_RUNS_BY_SYMBOL.so_far()}",
    )


def _recompute_indicators(bar_versions: DataFrame, first: str) -> DataFrame:
    """Recompute indicators as of each run that changes a symbol, starting at the bar in the column named by ``first``."""
    spark = bar_versions.sparkSession
    version_count = bar_versions.count()
    runs = with_columns(
        _summarize_run_changes(
            bar_versions.repartition(
                estimate_num_partitions(spark, version_count), "symbol"
            )
        ),
        first=first,
    )
    lookback_start = f"greatest(if(first.full_on <= run_date, first.place - {LOOKBACK_ROWS}, first.sure_place), 1)"
    run_chunks = with_columns(runs, lowest=lookback_start).selectExpr(
        "symbol",
        "run_date",
        "bars",
        "lowest",
        "first.date AS first_date",
        f"explode(sequence(lowest DIV {_CHUNK_SIZE}, newest.place DIV {_CHUNK_SIZE})) AS stretch",
    )
    run_chunks = checkpoint(run_chunks)
    chunk_count = run_chunks.count()
    chunked_versions = with_columns(
        bar_versions.withColumnRenamed("run_date", "known_on"),
        stretch=f"place DIV {_CHUNK_SIZE}",
    )
    as_of_filter = "place >= lowest AND known_on <= run_date AND (replaced_on IS NULL OR run_date < replaced_on)"
    num_partitions = estimate_num_partitions(spark, version_count + chunk_count)
    join_keys = ["symbol", "stretch"]
    bars = (
        chunked_versions.repartition(num_partitions, *join_keys)
        .join(run_chunks.repartition(num_partitions, *join_keys), join_keys)
        .filter(as_of_filter)
    )
    # A version can match many runs, so the chunk count is what bounds the number of bars to recompute.
    bars = bars.repartition(
        estimate_num_partitions(spark, chunk_count * _CHUNK_SIZE), "symbol"
    )
    return with_indicators(bars, _BARS_BY_RUN).filter("date >= first_date")


def _date_array(dates: Sequence[dt.date]) -> str:
    return f"CAST(array({', '.join(repr(date.isoformat()) for date in dates)}) AS ARRAY<DATE>)"
