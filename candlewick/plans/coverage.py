"""Small summary tables used for partition pruning during a refresh.

Each summary tracks the versions of its source tables and is updated incrementally from the partitions changed since.
It therefore stays correct regardless of which job writes those tables or where a job fails.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from candlewick.functions.formulas import (
    SeriesSpec,
    with_columns,
    aggregate_by,
    union_all,
)
from candlewick.operators.skew import broadcast_if_small
from candlewick.runtime import checkpoint
from candlewick.sources.store import TableStore
from candlewick.sources.table import WriterTransaction

_MONTHS_BY_SYMBOL = SeriesSpec(("symbol",), ("part",))


def price_coverage(store: TableStore) -> DataFrame:
    """Update and return the bar count (``bars``) and date range per symbol and price table partition (``part``)."""
    prices = store.prices
    coverage = store.price_coverage
    txn = WriterTransaction("prices", prices.version().number)
    if changed_partitions := prices.partitions_changed_since(
        coverage.version().progress.get(txn.writer, 0)
    ):
        bars = with_columns(
            prices.read(changed_partitions), part=prices.partition_formula()
        )
        updates = aggregate_by(
            bars,
            ["symbol", "part"],
            bars="count(*)",
            first_date="min(date)",
            last_date="max(date)",
        )
        is_stale = col("part").isin(changed_partitions)
        coverage.merge(
            checkpoint(updates),
            lambda existing, new: existing.filter(~is_stale).unionByName(new),
            txn,
        )
    return coverage.read().filter(col("part").isin(prices.partitions()))


def read_prices_with_context(
    store: TableStore, coverage: DataFrame, condition: str, before: int, after: int = 0
) -> DataFrame:
    """Read bars whose coverage rows match ``condition``, plus at least ``before`` earlier and ``after`` later bars.

    Only partitions that some symbol needs are read, so a new symbol adds none and a lagging one adds a month or two.
    """
    months = with_columns(coverage, through=f"sum(bars) {_MONTHS_BY_SYMBOL.so_far()}")
    months = with_columns(
        months,
        bars_since=f"through - bars - max(if({condition}, through, NULL)) {_MONTHS_BY_SYMBOL.so_far()}",
        bars_until=f"min(if({condition}, through - bars, NULL)) {_MONTHS_BY_SYMBOL.newest_first().so_far()} - through",
    )
    required_months = broadcast_if_small(
        months.filter(f"bars_until < {before} OR bars_since < {after}").select(
            "symbol", "part"
        )
    )
    bars = store.prices.read(
        [
            partition
            for (partition,) in required_months.select("part").distinct().collect()
        ]
    )
    return (
        with_columns(bars, part=store.prices.partition_formula())
        .join(required_months, ["symbol", "part"], "semi")
        .drop("part")
    )


def symbol_marks(store: TableStore) -> DataFrame:
    """Update and return each symbol's high-water mark (latest date) per indicator table, as ``<model>_mark``."""
    processed_versions = store.symbol_marks.version().progress
    date_dfs = []
    for model, table in store.indicators.items():
        changed_partitions = table.partitions_changed_since(
            processed_versions.get(model, 0)
        )
        is_unchanged = expr(table.partition_formula()).isin(
            sorted(set(table.partitions()).difference(changed_partitions))
        )
        marks = (
            store.symbol_marks.read()
            .selectExpr("symbol", f"{model}_mark AS date")
            .filter(is_unchanged)
        )
        date_dfs += [
            df.selectExpr("symbol", f"date AS {model}")
            for df in (marks, table.read(changed_partitions))
        ]
    return record_high_water_marks(
        store, union_all(date_dfs), {model: model for model in store.indicators}
    )


def record_high_water_marks(
    store: TableStore, df: DataFrame, date_columns: dict[str, str]
) -> DataFrame:
    """Save and return each symbol's latest dates as the high-water marks for the current indicator table versions."""
    marks = aggregate_by(
        df,
        ["symbol"],
        **{f"{model}_mark": f"max({column})" for model, column in date_columns.items()},
    )
    versions = {
        model: table.version().number for model, table in store.indicators.items()
    }
    store.symbol_marks.replace(marks, progress=versions)
    return store.symbol_marks.read()
