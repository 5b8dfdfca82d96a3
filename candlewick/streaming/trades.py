"""Streaming jobs that aggregate trades into bars.

State is kept in tables rather than in Spark's state store: streaming deduplication shuffles all duplicates of a trade
to one task, and an event-time watermark would let one future-dated trade close the open windows of every symbol.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from candlewick.functions.calendar import MICROS_PER_UNIT, utc_date, utc_floor
from candlewick.functions.formulas import with_columns, aggregate_by
from candlewick.operators import bars
from candlewick.operators.skew import broadcast_if_small
from candlewick.runtime import checkpoint, run_in_parallel
from candlewick.schemas import BAR_KEY
from candlewick.sources.store import TableStore
from candlewick.sources.table import WriterTransaction
from candlewick.streaming.batches import for_each_batch

ALLOWED_DELAY_MINUTES = 10

# Timestamps are compared in microseconds. A trade that arrives at or after its minute window's deadline is late.
_ALLOWED_DELAY_MICROS = ALLOWED_DELAY_MINUTES * MICROS_PER_UNIT["minute"]
_ARRIVAL_MICROS = "unix_micros(received_at)"
_DEADLINE_MICROS = f"(unix_micros({utc_floor('traded_at', 'minute')}) + {MICROS_PER_UNIT['minute'] + _ALLOWED_DELAY_MICROS})"

# Progress key under which held_trades stores the watermark: the arrival time up to which bars have been emitted.
_WATERMARK_KEY = "clock"
_MIN_WATERMARK = -(2**62)


def keep_daily_bars(
    store: TableStore, ticks: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Deduplicate trades and merge them into their daily bars, with no limit on lateness."""

    def process_batch(batch_df: DataFrame, txn: WriterTransaction) -> None:
        trades_df = bars.with_trade_date(batch_df.drop("received_at"))
        new_df = checkpoint(
            bars.clean_trades(trades_df).join(
                _get_duplicate_candidates(store, trades_df), "trade_id", "anti"
            )
        )
        store.live_bars.merge(bars.daily_bars(new_df), bars.merge_daily_bars, txn)
        store.counted_trades.append(store.counted_trades.gather(new_df), txn)

    return for_each_batch(store, "daily_bars", ticks, process_batch, every)


def keep_minute_bars(
    store: TableStore, ticks: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append each minute bar exactly once, when the watermark reaches its deadline. Late trades go to a side table.

    Trades must arrive in ``received_at`` order. A trade that arrives after its bar was emitted is treated as late.
    """

    def process_batch(batch_df: DataFrame, txn: WriterTransaction) -> None:
        _advance_watermark_and_flush(
            store,
            bars.clean_trades(store.held_trades.read().unionByName(batch_df)),
            _ARRIVAL_MICROS,
            txn,
        )

    return for_each_batch(store, "minute_bars", ticks, process_batch, every)


def close_minute_bars(store: TableStore) -> None:
    """Flush the minute windows that are still open after the stream has ended."""
    txn = WriterTransaction("close_minute_bars", store.held_trades.version().number)
    _advance_watermark_and_flush(
        store,
        store.held_trades.read(),
        f"greatest({_DEADLINE_MICROS}, {_ARRIVAL_MICROS} + 1)",
        txn,
    )


def _get_duplicate_candidates(store: TableStore, trades_df: DataFrame) -> DataFrame:
    """Return already processed trades that match ``trades_df`` on symbol and date and fall within its trade ID range."""
    id_bounds_df = broadcast_if_small(
        aggregate_by(
            trades_df, BAR_KEY, lowest="min(trade_id)", highest="max(trade_id)"
        )
    )
    in_id_range = col("trade_id").between(
        *id_bounds_df.selectExpr("min(lowest)", "max(highest)").first()
    )
    return (
        store.counted_trades.read_around(id_bounds_df)
        .filter(in_id_range)
        .join(id_bounds_df, list(BAR_KEY), "semi")
    )


def _advance_watermark_and_flush(
    store: TableStore, trades_df: DataFrame, time_expr: str, txn: WriterTransaction
) -> None:
    """Advance the watermark to the maximum ``time_expr``, emit finalized bars and late trades, and buffer the rest."""
    prev_watermark = store.held_trades.version().progress.get(
        _WATERMARK_KEY, _MIN_WATERMARK
    )
    trades_df = checkpoint(trades_df)
    (watermark,) = trades_df.selectExpr(
        f"greatest(max({time_expr}), {prev_watermark})"
    ).first()
    flagged_df = with_columns(
        trades_df,
        late=f"{_ARRIVAL_MICROS} - unix_micros(traded_at) > {_ALLOWED_DELAY_MICROS} OR {_DEADLINE_MICROS} <= {prev_watermark}",
    )
    # Buffer a late trade while a duplicate, which has the same arrival time, can still appear in a later batch.
    flagged_df = with_columns(
        flagged_df,
        settled=f"if(late, {_ARRIVAL_MICROS} < {watermark}, {_DEADLINE_MICROS} <= {watermark})",
    )
    finalized_bars_df = with_columns(
        bars.minute_bars(flagged_df.filter("settled AND NOT late")),
        date=utc_date("bar_start"),
    )
    run_in_parallel(
        store.spark,
        [
            lambda: store.minute_bars.append(finalized_bars_df, txn),
            lambda: store.late_trades.append(
                flagged_df.filter("settled AND late"), txn
            ),
        ],
    )
    store.held_trades.replace(
        flagged_df.filter("NOT settled"), txn, {_WATERMARK_KEY: watermark}
    )
