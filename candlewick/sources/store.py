"""The table catalog of one market data deployment, stored under a single root directory."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from candlewick import schemas
from candlewick.schemas import BAR_KEY
from candlewick.sources.history import HistoryTable
from candlewick.sources.table import Table


def _lazy_table(
    name: str,
    schema: StructType,
    keys: Sequence[str] = BAR_KEY,
    **partitioning: str | None,
) -> cached_property:
    return cached_property(
        lambda store: store.table(name, schema, keys, **partitioning)
    )


class TableStore:
    """A catalog of lazily opened tables. Each table is created on its first write."""

    prices = _lazy_table("prices", schemas.STORED_PRICES)
    extracts = _lazy_table(
        "extracts", schemas.EXTRACT, ["row_id"], date_column="run_date", period="day"
    )
    price_quarantine = _lazy_table(
        "price_quarantine", schemas.PRICE_QUARANTINE, ["row_id"], date_column="run_date"
    )
    refused_fetches = _lazy_table(
        "refused_fetches",
        schemas.REJECTED_FETCHES,
        ["symbol", "run_date"],
        date_column="run_date",
    )
    price_coverage = _lazy_table(
        "price_coverage",
        schemas.PRICE_COVERAGE,
        ["symbol", "part"],
        date_column="first_date",
        period="year",
    )
    changed_bars = _lazy_table("changed_bars", schemas.BAR_KEYS, date_column=None)
    symbol_marks = _lazy_table(
        "symbol_marks", schemas.SYMBOL_HIGH_WATER_MARKS, ["symbol"], date_column=None
    )
    indicator_history = _lazy_table(
        "indicator_history", schemas.INDICATOR_HISTORY, [*BAR_KEY, "valid_from"]
    )

    forecasts = _lazy_table("forecasts", schemas.STORED_FORECASTS)
    issued_forecasts = _lazy_table(
        "issued_forecasts",
        schemas.ISSUED_FORECASTS,
        [*BAR_KEY, "run_date"],
        date_column="run_date",
        period="day",
    )
    forecast_quarantine = _lazy_table(
        "forecast_quarantine",
        schemas.FORECAST_QUARANTINE,
        ["row_id"],
        date_column="run_date",
    )
    forecast_models = _lazy_table(
        "forecast_models",
        schemas.FORECAST_MODELS,
        ["symbol", "measure"],
        date_column=None,
    )
    estimator_scores = _lazy_table(
        "estimator_scores",
        schemas.ESTIMATOR_SCORES,
        ["measure", "estimator"],
        date_column=None,
    )

    failing_keys = _lazy_table(
        "failing_keys",
        schemas.FAILING_KEYS,
        ["model", "check_name", *BAR_KEY],
        date_column=None,
    )
    feed_key_counts = _lazy_table(
        "feed_key_counts",
        schemas.FEED_KEY_COUNTS,
        [*BAR_KEY, "run_date"],
        date_column="run_date",
        period="day",
    )
    feed_checks = _lazy_table(
        "feed_checks", schemas.FEED_CHECKS, ["run_date"], date_column=None
    )

    file_bars = _lazy_table("file_bars", schemas.FILE_BARS, ["file_id", "line_no"])
    rejected_lines = _lazy_table(
        "rejected_lines",
        schemas.REJECTED_LINES,
        ["file_id", "line_no"],
        date_column=None,
    )
    file_manifest = _lazy_table(
        "file_manifest", schemas.FILE_MANIFEST, ["file_id"], date_column=None
    )

    trade_bars = _lazy_table("trade_bars", schemas.TRADE_BARS)
    live_bars = _lazy_table("live_bars", schemas.LIVE_BARS, period="day")
    counted_trades = _lazy_table(
        "counted_trades", schemas.PROCESSED_TRADES, ["trade_id"], period="day"
    )
    minute_bars = _lazy_table(
        "minute_bars", schemas.MINUTE_BARS, ["symbol", "bar_start"]
    )
    held_trades = _lazy_table(
        "held_trades", schemas.TRADE_TICKS, ["trade_id"], date_column=None
    )
    late_trades = _lazy_table(
        "late_trades", schemas.TRADE_TICKS, ["trade_id"], date_column=None
    )

    recent_closes = _lazy_table("recent_closes", schemas.CLOSES, date_column=None)
    rsi_alerts = _lazy_table("rsi_alerts", schemas.RSI_ALERTS)
    classifier_scores = _lazy_table(
        "classifier_scores", schemas.CLASSIFIER_SCORES, ["model_path"], date_column=None
    )

    def __init__(self, spark: SparkSession, root: str, period: str = "month") -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.period = period

    @cached_property
    def indicators(self) -> dict[str, Table]:
        """The five indicator tables, keyed by model."""
        return {
            model: self.table(model, schema)
            for model, schema in schemas.INDICATOR_TABLES.items()
        }

    @cached_property
    def snapshots(self) -> dict[str, Table]:
        """The five indicator snapshot tables, keyed by model."""
        return {
            model: self.table(f"{model}_snapshot", schema)
            for model, schema in schemas.SNAPSHOTS.items()
        }

    @cached_property
    def further_indicators(self) -> dict[str, Table]:
        """The MACD, Bollinger Bands and on-balance volume tables, keyed by model."""
        return {
            model: self.table(model, schema)
            for model, schema in schemas.ADDITIONAL_TABLES.items()
        }

    @cached_property
    def price_history(self) -> HistoryTable:
        """The SCD Type 2 history of every delivered bar."""
        keys = [*BAR_KEY, "valid_from"]
        return HistoryTable(
            self.spark,
            f"{self.root}/price_history",
            schemas.PRICE_HISTORY,
            keys,
            period=self.period,
        )

    def daily_tables(self) -> dict[str, Table]:
        """Return the twelve tables maintained by the daily run, keyed by name."""
        snapshots = {
            f"{model}_snapshot": table for model, table in self.snapshots.items()
        }
        return {
            "prices": self.prices,
            "forecasts": self.forecasts,
            **self.indicators,
            **snapshots,
        }

    def create_views(self) -> None:
        """Register the current version of each daily table as a temporary view of the same name."""
        for name, table in self.daily_tables().items():
            table.read().createOrReplaceTempView(name)

    def table(
        self,
        name: str,
        schema: StructType,
        keys: Sequence[str] = BAR_KEY,
        date_column: str | None = "date",
        period: str | None = None,
    ) -> Table:
        """Open a table under the root, using the store's partition granularity unless ``period`` overrides it."""
        return Table(
            self.spark,
            f"{self.root}/{name}",
            schema,
            keys,
            date_column,
            period or self.period,
        )
