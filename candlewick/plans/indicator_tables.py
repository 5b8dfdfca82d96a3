"""Jobs that keep the indicator tables in sync with the price table.

Each job computes its indicators once and writes the tables in parallel. Incremental jobs use the summaries in
``coverage`` to read only the monthly partitions that their symbols need.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame

from candlewick.functions.calendar import date_block_id
from candlewick.functions.formulas import (
    with_columns,
    explode_structs,
    named_struct,
    aggregate_by,
    union_all,
)
from candlewick.operators.deliveries import with_empty_delivery_metadata
from candlewick.operators.drift import find_required_upserts
from candlewick.operators.indicators import (
    LOOKBACK_ROWS,
    compute_daily_indicators,
    compute_affected_indicators,
    compute_indicators_since,
    with_indicators,
)
from candlewick.operators.key_filter import KeyBloomFilter
from candlewick.operators.smoothing import compute_macd_bollinger_obv
from candlewick.plans import coverage, publishing
from candlewick.runtime import checkpoint, run_in_parallel
from candlewick.schemas import BAR_KEY, MEASURES, MODELS, WIDE_COLUMNS
from candlewick.sources.store import TableStore
from candlewick.sources.table import FILES_PER_TASK, Table

# A full build coalesces partitions until output files average at least this many rows.
_MIN_ROWS_PER_FILE = 20_000


def read_joined(
    store: TableStore, tables: Mapping[str, Table] | None = None
) -> DataFrame:
    """Return the inner join of the indicator tables (by default the five core tables) on date and symbol.

    Each symbol's rows are shuffled as 64-day arrays, so rows don't each carry the key and the other tables' columns.
    """
    tables = tables or store.indicators
    model_columns = {
        model: [name for name in table.schema.names if name != "symbol"]
        for model, table in tables.items()
    }
    df = union_all(
        with_columns(
            tables[model].read(),
            block=date_block_id("date"),
            **{f"in_{model}": f"struct({', '.join(names)})"},
        )
        for model, names in model_columns.items()
    )
    collect_exprs = {
        f"in_{model}": f"collect_list(in_{model})" for model in model_columns
    }
    blocks = aggregate_by(df, ["symbol", "block"], **collect_exprs)
    df = blocks.selectExpr(
        "symbol", "block", f"inline(arrays_zip({', '.join(collect_exprs)}))"
    )
    null_defaults = {name: "NULL" for names in model_columns.values() for name in names}
    model_structs = (
        named_struct(
            null_defaults
            | {name: f"in_{model}.{name}" for name in names}
            | {"held": f"in_{model} IS NOT NULL"}
        )
        for model, names in model_columns.items()
    )
    df = df.selectExpr("symbol", "block", explode_structs(model_structs)).filter("held")
    value_exprs = {
        column: f"max({column})" for column in null_defaults if column != "date"
    }
    joined = aggregate_by(
        df, ["date", "symbol", "block"], held_by="count(*)", **value_exprs
    )
    return joined.filter(f"held_by >= {len(tables)}").drop("held_by", "block")


def replace_all(store: TableStore, indicators: DataFrame) -> DataFrame:
    """Overwrite the five indicator tables with precomputed rows and return those rows."""
    return _overwrite_tables(store.indicators, indicators)


def rebuild(store: TableStore, prices: DataFrame | None = None) -> None:
    """Fully refresh the five indicator tables from ``prices``, or from the entire price table by default."""
    indicators = replace_all(
        store,
        compute_daily_indicators(store.prices.read() if prices is None else prices),
    )
    coverage.record_high_water_marks(store, indicators, dict.fromkeys(MODELS, "date"))
    if prices is None:
        coverage.price_coverage(store)


def seed_and_build(store: TableStore, bars: DataFrame) -> None:
    """Overwrite the price table and the five indicator tables from clean bars, using a single shuffle."""
    tables = {**store.indicators, "prices": store.prices}
    indicators = _overwrite_tables(
        tables,
        with_empty_delivery_metadata(with_indicators(bars.select(*BAR_KEY, *MEASURES))),
    )
    coverage.record_high_water_marks(
        store, coverage.price_coverage(store), dict.fromkeys(MODELS, "last_date")
    )


def rebuild_further(store: TableStore, prices: DataFrame | None = None) -> None:
    """Rebuild the MACD, Bollinger Band and OBV tables, then raise ``KeyCheckError`` if a key check fails."""
    indicators = compute_macd_bollinger_obv(
        store.prices.read() if prices is None else prices
    )
    _overwrite_tables(store.further_indicators, indicators)
    written_dfs = {
        model: table.read() for model, table in store.further_indicators.items()
    }
    if not publishing.run_checks(store, written_dfs).passed:
        raise publishing.KeyCheckError(store)


def refresh(store: TableStore) -> None:
    """Append indicators for bars after each table's high-water mark. A missing or empty table is built in full.

    Existing rows are never updated, and late-arriving bars dated on or before the mark are skipped. Rows after
    the mark cannot match an existing key, so they can be appended without a rewrite.
    """
    start_dates = run_in_parallel(
        store.spark,
        (
            partial(_get_refresh_start_date, table)
            for table in store.indicators.values()
        ),
    )
    start_exprs = {
        f"{model}_from": f"DATE '{start}'"
        for model, start in zip(store.indicators, start_dates)
    }
    bars = coverage.read_prices_with_context(
        store,
        coverage.price_coverage(store),
        f"last_date >= DATE '{min(start_dates)}'",
        LOOKBACK_ROWS,
    )
    _append_indicators(store, with_columns(bars, **start_exprs))


def refresh_per_symbol(store: TableStore) -> None:
    """Like ``refresh``, but with a high-water mark per symbol, so lagging and new symbols catch up."""
    marks = coverage.symbol_marks(store)
    start_exprs = {
        f"{model}_from": f"coalesce(date_add({model}_mark, 1), DATE '{dt.date.min}')"
        for model in MODELS
    }
    months = with_columns(
        coverage.price_coverage(store).join(marks, "symbol", "left"), **start_exprs
    )
    bars = coverage.read_prices_with_context(
        store, months, f"last_date >= least({', '.join(start_exprs)})", LOOKBACK_ROWS
    )
    _append_indicators(
        store, with_columns(bars.join(marks, "symbol", "left"), **start_exprs)
    )


def recompute_affected_rows(store: TableStore, changed: DataFrame) -> DataFrame:
    """Recompute indicators for each bar whose date and symbol are in ``changed``, and for the 14 bars after it."""
    changed = checkpoint(changed.selectExpr(*BAR_KEY, "true AS changed").distinct())
    changed_months = changed.selectExpr(
        "symbol", f"{store.prices.partition_formula()} AS part", "changed"
    ).distinct()
    months = coverage.price_coverage(store).join(
        changed_months, ["symbol", "part"], "left"
    )
    bars = coverage.read_prices_with_context(
        store, months, "changed", before=LOOKBACK_ROWS, after=LOOKBACK_ROWS
    )
    return compute_affected_indicators(
        bars.join(changed, list(BAR_KEY), "left"), "changed"
    ).selectExpr(*WIDE_COLUMNS)


def repair(store: TableStore, changed: DataFrame) -> DataFrame:
    """Upsert rows from ``recompute_affected_rows`` that differ from stored rows; return them with their ``action``."""
    recomputed = checkpoint(recompute_affected_rows(store, changed))
    partitions = store.indicators["dma"].partitions_of(recomputed)
    key_filter = KeyBloomFilter(recomputed, BAR_KEY)
    existing_dfs = {
        model: key_filter.candidates(table.read(partitions))
        for model, table in store.indicators.items()
    }
    return _write_tables(
        store.indicators,
        find_required_upserts(recomputed, existing_dfs),
        lambda _, table, df: table.upsert(df, key_filter),
    )


def _append_indicators(store: TableStore, bars: DataFrame) -> None:
    """Append indicators to each table for the bars dated on or after their ``<model>_from`` date."""
    start_columns = [f"{model}_from" for model in MODELS]
    indicators = compute_indicators_since(
        bars, f"least({', '.join(start_columns)})"
    ).selectExpr(*WIDE_COLUMNS, *start_columns)
    _write_tables(
        store.indicators,
        indicators,
        lambda model, table, df: table.append(df.filter(f"date >= {model}_from")),
    )


def _overwrite_tables(tables: Mapping[str, Table], indicators: DataFrame) -> DataFrame:
    """Materialize the rows once, overwrite each table, and return the rows. Only long histories are repartitioned."""
    first_table = next(iter(tables.values()))
    sorted_df = with_columns(
        indicators, period=first_table.partition_formula()
    ).sortWithinPartitions("period", *first_table.keys)
    df = checkpoint(sorted_df.drop("period"))
    partition_sizes = dict(
        with_columns(df, period=first_table.partition_formula())
        .groupBy("period")
        .count()
        .collect()
    )
    if len(partition_sizes) > FILES_PER_TASK:
        output_df = checkpoint(first_table.gather(df))
    else:
        output_df = df.coalesce(
            max(
                sum(partition_sizes.values())
                // (max(len(partition_sizes), 1) * _MIN_ROWS_PER_FILE),
                1,
            )
        )
    run_in_parallel(
        df.sparkSession,
        (partial(table.replace, output_df, gathered=True) for table in tables.values()),
    )
    return df


def _write_tables(
    tables: Mapping[str, Table],
    indicators: DataFrame,
    write: Callable[[str, Table, DataFrame], None],
) -> DataFrame:
    """Repartition and materialize the rows once, ``write`` them to identically partitioned tables, and return them."""
    df = checkpoint(next(iter(tables.values())).gather(indicators))
    run_in_parallel(
        df.sparkSession,
        (partial(write, model, table, df) for model, table in tables.items()),
    )
    return df


def _get_refresh_start_date(table: Table) -> dt.date:
    return (
        table.read(table.partitions()[-1:])
        .selectExpr("date_add(max(date), 1)")
        .first()[0]
        or dt.date.min
    )
