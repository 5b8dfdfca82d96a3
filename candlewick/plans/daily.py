"""The scheduled daily pipeline: extract, load, forecast, refresh, validate, snapshot.

Every stage reads from the stored tables and is idempotent, and a run is marked complete only after its last stage
finishes. A run that fails at any point can therefore be retried from the start.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from candlewick.functions.formulas import (
    with_columns,
    first_matching_condition,
    aggregate_by,
    union_all,
)
from candlewick.operators.revisions import get_run_dates
from candlewick.plans import forecasting, indicator_tables, loading, publishing
from candlewick.runtime import run_in_parallel
from candlewick.schemas import MODEL_INDICATOR, RUN_METRICS, SNAPSHOT_VALUES
from candlewick.sources.filesystem import Folder
from candlewick.sources.store import TableStore


@dataclass(frozen=True)
class DailyRun:
    """A pipeline run that processes the price feed rows for ``run_date`` and the symbols in ``symbols.symbol``.

    With ``whole_fetches``, one invalid row rejects its symbol's entire fetch, so none of it is loaded or forecast.
    """

    store: TableStore
    run_date: dt.date
    feed: DataFrame
    symbols: DataFrame
    estimator: str = "least_squares"
    whole_fetches: bool = False

    def perform(self) -> None:
        """Run all stages. If a key check fails, raise ``KeyCheckError`` and leave the snapshots unchanged."""
        last_run_date = get_last_completed_run(self.store)
        if last_run_date is not None and self.run_date < last_run_date:
            raise ValueError(
                f"the run of {self.run_date} would overwrite the newer forecasts of {last_run_date}"
            )
        self.load_prices()
        run_in_parallel(
            self.store.spark,
            [self.forecast, lambda: indicator_tables.refresh(self.store)],
        )
        publishing.publish(self.store)
        if self.run_date != last_run_date:
            _get_run_log(self.store).publish_text(self.run_date.isoformat(), "")

    def load_prices(self) -> None:
        """Extract the run's bars, upsert them into the price table, and quarantine invalid rows."""
        run_feed = self.feed.filter(col("run_date") == self.run_date)

        def extract_and_upsert() -> None:
            symbols = self.symbols
            if self.whole_fetches:
                symbols = symbols.join(
                    loading.reject_invalid_fetches(self.store, run_feed),
                    "symbol",
                    "anti",
                )
            loading.store_extract(self.store, run_feed, symbols)
            loading.upsert_prices(self.store, self._extract())

        run_in_parallel(
            self.store.spark,
            [
                extract_and_upsert,
                lambda: loading.quarantine_prices(self.store, run_feed),
            ],
        )

    def forecast(self) -> None:
        """Generate forecasts from the run's extract and upsert them into the forecast table."""
        forecasting.refresh_forecasts(self.store, self._extract(), self.estimator)

    def figures(self) -> DataFrame:
        """Return run metrics per listed symbol: its fetch status and current control totals from four tables."""
        store = self.store
        sources = {
            "listed": (self.symbols.filter("symbol IS NOT NULL"), "NULL"),
            "refused": (
                store.refused_fetches.read_between(self.run_date, self.run_date),
                "NULL",
            ),
            "extracted": (self._extract(), "NULL"),
            "price": (store.prices.read(), "close"),
            "forecast": (store.forecasts.read(), "close"),
            "rsi": (store.indicators["rsi"].read(), "rsi"),
            "rsi_snapshot": (store.snapshots["rsi"].read(), "NULL"),
        }
        source_totals = union_all(
            aggregate_by(
                df,
                ["symbol"],
                source=f"'{name}'",
                held="count(*)",
                value=f"sum(double({value_expr}))",
            )
            for name, (df, value_expr) in sources.items()
        )
        counts = {
            f"{name}_rows": f"sum(if(source = '{name}', held, 0))" for name in sources
        }
        sum_sources = {
            "close_sum": "price",
            "forecast_close_sum": "forecast",
            "rsi_sum": "rsi",
        }
        sums = {
            metric: f"sum(if(source = '{name}', value, NULL))"
            for metric, name in sum_sources.items()
        }
        status = first_matching_condition(
            {
                "refused": "refused_rows > 0",
                "empty": "extracted_rows = 0",
                "loaded": "true",
            }
        )
        symbol_totals = aggregate_by(
            source_totals, ["symbol"], **counts, **sums
        ).filter("listed_rows > 0")
        metrics = with_columns(
            symbol_totals, run_date=f"DATE '{self.run_date}'", status=status
        )
        return metrics.select(*RUN_METRICS.names)

    def _extract(self) -> DataFrame:
        return self.store.extracts.read(
            [self.store.extracts.partition_of(self.run_date)]
        )


def initialise(
    store: TableStore, bars: DataFrame, forecast_feed: DataFrame | None = None
) -> None:
    """Bootstrap a store from a price history: prices, indicator tables, initial snapshots and any past forecasts."""

    def build_and_publish() -> None:
        indicator_tables.seed_and_build(store, bars)
        publishing.publish(store)

    jobs = [build_and_publish]
    if forecast_feed is not None:
        jobs.append(lambda: loading.load_forecast_feed(store, forecast_feed))
    run_in_parallel(store.spark, jobs)


def get_last_completed_run(store: TableStore) -> dt.date | None:
    """Return the date of the latest completed run, or ``None`` if there is none."""
    return max(map(dt.date.fromisoformat, _get_run_log(store).names()), default=None)


def get_pending_runs(
    store: TableStore, feed: DataFrame, symbols: DataFrame, **choices: str | bool
) -> list[DailyRun]:
    """Return the feed's runs after the last completed one, oldest first. ``choices`` are passed to ``DailyRun``."""
    last_run_date = get_last_completed_run(store)
    pending_dates = get_run_dates(
        feed if last_run_date is None else feed.filter(col("run_date") > last_run_date)
    )
    return [
        DailyRun(store, run_date, feed, symbols, **choices)
        for run_date in pending_dates
    ]


def catch_up(
    store: TableStore, feed: DataFrame, symbols: DataFrame, **choices: str | bool
) -> list[dt.date]:
    """Execute the runs from ``get_pending_runs`` and return their dates."""
    runs = get_pending_runs(store, feed, symbols, **choices)
    for run in runs:
        run.perform()
    return [run.run_date for run in runs]


def summarize_tables(store: TableStore) -> DataFrame:
    """Return the row count, latest date and control total of the main value column per daily table and symbol."""
    value_columns = {"prices": "close", "forecasts": "close", **MODEL_INDICATOR}
    value_columns |= {
        f"{model}_snapshot": columns[0] for model, columns in SNAPSHOT_VALUES.items()
    }
    combined = union_all(
        table.read().selectExpr(
            f"'{name}' AS table_name",
            "symbol",
            "date",
            f"{value_columns[name]} AS value",
        )
        for name, table in store.daily_tables().items()
    )
    aggregations = {
        "row_count": "count(*)",
        "last_date": "max(date)",
        "value_sum": "sum(value)",
    }
    return aggregate_by(combined, ["table_name", "symbol"], **aggregations)


def _get_run_log(store: TableStore) -> Folder:
    return Folder(store.spark, f"{store.root}/completed_runs")
