"""Maintain a store of daily prices, indicators and forecasts, or run a single query."""

from __future__ import annotations

import argparse
import datetime as dt
import importlib
import json
import sys
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from candlewick import schemas
from candlewick.operators.column_checks import run_declared_checks
from candlewick.operators.forecasts import ESTIMATORS
from candlewick.plans import daily, indicator_tables, loading, publishing, reporting
from candlewick.sources import export, price_files
from candlewick.sources.inputs import read_input, stream_input
from candlewick.sources.store import TableStore
from candlewick.sources.table import PERIODS, Table
from candlewick.streaming import alerts, feed, files, trades

REFRESH_STRATEGIES = {
    "common-mark": indicator_tables.refresh,
    "symbol-marks": indicator_tables.refresh_per_symbol,
    "repair": lambda store: indicator_tables.repair(store, store.prices.read()),
    "full": indicator_tables.rebuild,
    "further": indicator_tables.rebuild_further,
}

# Maps each job name to its streaming function and the expected schema of its landing files.
STREAMING_JOBS = {
    "prices": (feed.keep_prices, schemas.PRICE_FEED),
    "indicators": (feed.keep_indicators, schemas.PRICE_FEED),
    "price-history": (feed.keep_price_history, schemas.PRICE_FEED),
    "feed-checks": (feed.keep_feed_checks, schemas.PRICE_FEED),
    "forecasts": (feed.keep_forecasts, schemas.PRICE_FEED),
    "files": (files.keep_ingesting, schemas.PRICE_FILES),
    "daily-bars": (trades.keep_daily_bars, schemas.TRADE_TICKS),
    "minute-bars": (trades.keep_minute_bars, schemas.TRADE_TICKS),
    "rsi-alerts": (alerts.keep_rsi_alerts, schemas.DAILY_PRICES),
}

_SESSION_SETTINGS = {
    "spark.ui.enabled": False,
    # Without this, a long-running stream would accumulate checkpoint files from every micro-batch.
    "spark.cleaner.referenceTracking.cleanCheckpoints": True,
}

_OPTIONS = {
    "--inputs": {
        "default": ".",
        "help": "folder with the input tables, as <name>.parquet",
    },
    "--downloads": {
        "help": "folder with history files named <symbol>.csv, instead of the price_files table"
    },
    "--store": {"required": True, "help": "root folder of the stored tables"},
    "--period": {
        "choices": PERIODS,
        "default": "month",
        "help": "how tables that do not exist yet are split",
    },
    "--run-date": {
        "required": True,
        "type": dt.date.fromisoformat,
        "help": "day of the run, as YYYY-MM-DD",
    },
    "--symbols": {
        "nargs": "+",
        "help": "symbols to extract, instead of those on the watchlist",
    },
    "--estimator": {
        "choices": ESTIMATORS,
        "default": "least_squares",
        "help": "how forecast models are fitted",
    },
    "--whole-fetches": {
        "action": "store_true",
        "help": "let one unusable row refuse its symbol's whole fetch",
    },
    "--mode": {
        "choices": REFRESH_STRATEGIES,
        "default": "common-mark",
        "help": "which rows are computed",
    },
    "--to": {"required": True, "help": "new folder for the result"},
    "--landing": {
        "required": True,
        "help": "folder in which the stream's Parquet files land",
    },
    "--every": {
        "help": "trigger interval, such as '1 minute'; without it the job ends when it has caught up"
    },
    "--symbol": {"help": "the symbol to show, instead of all"},
    "--soc-symbol": {
        "help": "whose oscillator to show beside the true range, instead of the symbol's own"
    },
    "--start": {
        "type": dt.date.fromisoformat,
        "default": dt.date.min,
        "help": "first day to show, as YYYY-MM-DD",
    },
    "--end": {
        "type": dt.date.fromisoformat,
        "default": dt.date.max,
        "help": "last day to show, as YYYY-MM-DD",
    },
    "report": {"choices": reporting.REPORTS},
    "declarations": {
        "type": Path,
        "help": 'JSON file with a list of checks such as ["prices", "not_null", ["close"]]',
    },
    "job": {"choices": STREAMING_JOBS},
    "name": {
        "help": "module and function in candlewick.queries, such as reports.report_dma"
    },
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if a check fails."""
    options = _build_parser().parse_args(argv)
    spark = (
        SparkSession.builder.appName("candlewick")
        .config(map=_SESSION_SETTINGS)
        .getOrCreate()
    )
    try:
        options.command(
            (
                TableStore(spark, options.store, options.period)
                if "store" in options
                else spark
            ),
            options,
        )
    except publishing.KeyCheckError as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="candlewick", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, command: Callable, *flags: str) -> None:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for flag in flags:
            subparser.add_argument(flag, **_OPTIONS[flag])

    store_flags = ("--store", "--period")
    add_command("init", _initialise_store, *store_flags, "--inputs")
    add_command(
        "run",
        _run_pipeline,
        *store_flags,
        "--inputs",
        "--run-date",
        "--symbols",
        "--estimator",
        "--whole-fetches",
    )
    add_command(
        "catch-up",
        _catch_up,
        *store_flags,
        "--inputs",
        "--symbols",
        "--estimator",
        "--whole-fetches",
    )
    add_command("backfill", _backfill, *store_flags, "--inputs", "--downloads")
    add_command("refresh", _refresh, *store_flags, "--mode")
    add_command("check", _check_keys, *store_flags)
    add_command(
        "check-columns", _check_columns, "declarations", *store_flags, "--inputs"
    )
    add_command("audit", _audit, *store_flags, "--to")
    add_command(
        "report",
        _write_report,
        "report",
        *store_flags,
        "--to",
        "--symbol",
        "--soc-symbol",
        "--start",
        "--end",
    )
    add_command("export", _export, *store_flags, "--to")
    add_command("stream", _run_stream, "job", *store_flags, "--landing", "--every")
    add_command("close-minutes", _flush_minute_bars, *store_flags)
    add_command("query", _run_query, "name", "--inputs", "--to")
    return parser


def _initialise_store(store: TableStore, options: argparse.Namespace) -> None:
    """Create a store from daily prices and historical forecasts."""
    if daily.get_last_completed_run(store):
        raise SystemExit(
            f"{store.root} already holds completed runs; choose another folder"
        )
    input_dfs = (
        read_input(store.spark, options.inputs, name)
        for name in ("daily_prices", "forecast_feed")
    )
    daily.initialise(store, *input_dfs)


def _run_pipeline(store: TableStore, options: argparse.Namespace) -> None:
    """Perform one scheduled run: extract, load, forecast, refresh, check, snapshot."""
    price_feed = read_input(store.spark, options.inputs, "price_feed")
    daily.DailyRun(
        store,
        options.run_date,
        price_feed,
        _read_watchlist(store, options),
        **_get_run_options(options),
    ).perform()


def _catch_up(store: TableStore, options: argparse.Namespace) -> None:
    """Process all pending runs in the feed, oldest first."""
    price_feed = read_input(store.spark, options.inputs, "price_feed")
    for run_date in daily.catch_up(
        store, price_feed, _read_watchlist(store, options), **_get_run_options(options)
    ):
        print(f"completed the run of {run_date}")


def _backfill(store: TableStore, options: argparse.Namespace) -> None:
    """Upsert the CSV history files into the prices table and rebuild the indicator tables."""
    if options.downloads:
        loading.backfill_prices(
            store, price_files.read_downloads(store.spark, options.downloads)
        )
    else:
        loading.backfill_prices(
            store, read_input(store.spark, options.inputs, "price_files")
        )
    indicator_tables.rebuild(store)


def _refresh(store: TableStore, options: argparse.Namespace) -> None:
    """Refresh the indicator tables from the stored prices, then validate and snapshot them."""
    _require_tables(store.prices)
    REFRESH_STRATEGIES[options.mode](store)
    publishing.publish(store)


def _check_keys(store: TableStore, _: argparse.Namespace) -> None:
    """Run the 15 key checks on the full indicator tables."""
    _require_tables(*store.indicators.values())
    result = publishing.run_checks(store)
    result.summary.orderBy("model", "check_name").show(truncate=False)
    if not result.passed:
        raise publishing.KeyCheckError(store)


def _check_columns(store: TableStore, options: argparse.Namespace) -> None:
    """Run declared not-null and uniqueness checks on stored tables and input tables."""
    declarations = json.loads(options.declarations.read_text())
    table_names = {table for table, _, _ in declarations}
    stored_tables = {
        name: table
        for name, table in store.daily_tables().items()
        if name in table_names
    }
    _require_tables(*stored_tables.values())
    input_dfs = {
        name: read_input(store.spark, options.inputs, name)
        for name in table_names & schemas.INPUTS.keys()
    }
    report = run_declared_checks(
        input_dfs | {name: table.read() for name, table in stored_tables.items()},
        declarations,
    )
    report.summary.orderBy("table_name", "check_name", "column_names").show(
        len(declarations), truncate=False
    )
    if not report.passed:
        raise SystemExit("declared checks failed")


def _audit(store: TableStore, options: argparse.Namespace) -> None:
    """Reconcile stored indicators and snapshots against the stored prices and write mismatches as Parquet."""
    _require_tables(store.prices)
    reporting.audit(store).write.parquet(options.to)


def _write_report(store: TableStore, options: argparse.Namespace) -> None:
    """Build a report from the stored indicator tables and write it as Parquet."""
    _require_tables(*store.indicators.values())
    filters = options.symbol, options.soc_symbol, options.start, options.end
    reporting.read_report(store, options.report, *filters).write.parquet(options.to)


def _export(store: TableStore, options: argparse.Namespace) -> None:
    """Export the indicator tables as one sorted CSV dataset."""
    _require_tables(*store.indicators.values())
    export.write_indicator_export(indicator_tables.read_joined(store), options.to)


def _run_stream(store: TableStore, options: argparse.Namespace) -> None:
    """Run a streaming job on the files in a landing folder."""
    job, schema = STREAMING_JOBS[options.job]
    job(
        store, stream_input(store.spark, options.landing, schema), options.every
    ).awaitTermination()


def _flush_minute_bars(store: TableStore, _: argparse.Namespace) -> None:
    """Flush the remaining open minute bars after their stream has stopped."""
    _require_tables(store.held_trades)
    trades.close_minute_bars(store)


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a predefined query and write the result as Parquet."""
    module_name, _, function_name = options.name.partition(".")
    try:
        query = getattr(
            importlib.import_module(f"candlewick.queries.{module_name}"), function_name
        )
    except (ModuleNotFoundError, AttributeError) as error:
        raise SystemExit(f"there is no query {options.name}") from error
    query(spark, options.inputs).write.parquet(options.to)


def _require_tables(*tables: Table) -> None:
    """Exit if any table is missing. Missing tables read as empty, which would hide a mistyped store path."""
    for table in tables:
        if not table.exists():
            raise SystemExit(f"there is no table at {table.path}")


def _get_run_options(options: argparse.Namespace) -> dict[str, str | bool]:
    return {"estimator": options.estimator, "whole_fetches": options.whole_fetches}


def _read_watchlist(store: TableStore, options: argparse.Namespace) -> DataFrame:
    if options.symbols:
        return store.spark.createDataFrame(
            [(symbol,) for symbol in options.symbols], "symbol string"
        )
    return read_input(store.spark, options.inputs, "watchlist")
