"""Streaming alerts on changes in a symbol's RSI zone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from candlewick.functions.formulas import DAILY_SERIES, with_columns, union_all
from candlewick.operators.indicators import LOOKBACK_ROWS, with_indicators
from candlewick.operators.signals import (
    DEFAULT_THRESHOLDS,
    Thresholds,
    find_zone_changes,
)
from candlewick.operators.skew import get_last_n_rows
from candlewick.schemas import CLOSES
from candlewick.sources.store import TableStore
from candlewick.sources.table import WriterTransaction
from candlewick.streaming.batches import for_each_batch


def keep_rsi_alerts(
    store: TableStore,
    bars: DataFrame,
    every: str | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> StreamingQuery:
    """Append each RSI alert to the store exactly once. A symbol's bars must arrive in date order.

    Each symbol's last 15 closes are retained indefinitely as state, enough to recompute the RSI of its latest bar.
    """

    def process_batch(batch_df: DataFrame, txn: WriterTransaction) -> None:
        closes_df = union_all(
            [
                store.recent_closes.read(),
                batch_df.selectExpr(*CLOSES.names, "true AS arrived"),
            ]
        )
        alerts_df = find_zone_changes(
            with_indicators(with_columns(closes_df, high="close", low="close")),
            thresholds,
        ).filter("arrived")
        store.rsi_alerts.append(store.rsi_alerts.gather(alerts_df), txn)
        store.recent_closes.replace(
            get_last_n_rows(closes_df, DAILY_SERIES, LOOKBACK_ROWS + 1), txn
        )

    return for_each_batch(store, "rsi_alerts", bars, process_batch, every)
