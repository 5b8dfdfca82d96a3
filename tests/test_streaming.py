"""Test streaming job recovery from a failure between a batch's writes, and the timing of minute bars and alerts."""

from __future__ import annotations

import shutil

import pyarrow.parquet as pq
import pytest

from candlewick.cli import main
from candlewick.plans import daily, indicator_tables, loading
from candlewick.queries import loads_sql, streams_sql, trades_sql
from candlewick.queries.common import read_prices
from candlewick.schemas import INPUTS
from candlewick.sources.inputs import read_input, stream_input
from candlewick.sources.replay import Replay, assign_batches_by_range
from candlewick.sources.store import TableStore
from candlewick.streaming import alerts, feed, files, trades
from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
)
from tests.failures import stopping_at, unreadable
from tests.markets import (
    HEADER,
    as_arrow,
    bar,
    day,
    make_feed_rows,
    make_input_df,
    timestamp_at,
    read_rows,
    series,
    make_trade,
    random_walk,
)


@pytest.fixture
def deliver(store, tmp_path):
    """Return a function that writes any given rows to the landing directory and runs a job on the available input."""
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def write_and_run(job, input_name, rows=None):
        if rows is not None:
            pq.write_table(
                as_arrow(input_name, rows),
                landing_dir / f"{len(list(landing_dir.iterdir()))}.parquet",
            )
        job(
            store, stream_input(store.spark, str(landing_dir), INPUTS[input_name])
        ).awaitTermination()

    return write_and_run


@pytest.fixture
def deliver_with_stop(deliver, awkward_dir):
    """Return a function that delivers a table in two batches with duplicates across them, failing the second once."""

    def run(job, input_name, fail_at, order_by=None):
        rows = read_rows(awkward_dir, input_name)
        rows = sorted(rows, key=lambda row: row[order_by]) if order_by else rows
        deliver(job, input_name, rows[: len(rows) // 2])
        with stopping_at(fail_at):
            deliver(job, input_name, rows[len(rows) // 2 :])
        deliver(job, input_name)

    return run


def assert_table_matches_sql(table, data_dir, sql):
    expected = run_sql(data_dir, sql)
    assert_same_rows(table.read().select(expected.column_names), expected)


def test_prices_indicators_and_snapshots_recover_from_failure(
    spark, store, deliver_with_stop, awkward_dir
):
    daily.initialise(store, read_prices(spark, awkward_dir))
    deliver_with_stop(feed.keep_indicators, "price_feed", fail_at="atr")
    assert_table_matches_sql(store.prices, awkward_dir, streams_sql.STREAM_PRICE_UPSERT)
    assert_matches_sql(
        indicator_tables.read_joined(store),
        awkward_dir,
        streams_sql.STREAM_INDICATOR_REFRESH,
    )
    for snapshot in store.snapshots.values():
        assert_table_matches_sql(
            snapshot,
            awkward_dir,
            f"SELECT date, symbol FROM ({streams_sql.STREAM_PRICE_UPSERT})",
        )


def test_price_history_recovers_from_failure(store, deliver_with_stop, awkward_dir):
    deliver_with_stop(feed.keep_price_history, "price_feed", fail_at="price_history")
    assert_table_matches_sql(
        store.price_history, awkward_dir, streams_sql.STREAM_PRICE_VERSIONS
    )


def test_feed_checks_count_retried_batch_once(store, deliver_with_stop, awkward_dir):
    deliver_with_stop(feed.keep_feed_checks, "price_feed", fail_at="feed_checks")
    assert_table_matches_sql(
        store.feed_checks, awkward_dir, streams_sql.STREAM_FEED_CHECKS
    )


def test_file_lines_are_ingested_exactly_once(store, deliver_with_stop, awkward_dir):
    deliver_with_stop(files.keep_ingesting, "price_files", fail_at="file_manifest")
    assert_table_matches_sql(
        store.file_manifest, awkward_dir, streams_sql.STREAM_FILE_INGEST
    )
    assert_table_matches_sql(store.file_bars, awkward_dir, loads_sql.INGEST_PRICE_FILES)
    assert_table_matches_sql(
        store.rejected_lines, awkward_dir, loads_sql.REJECTED_FILE_LINES
    )


def test_daily_bars_count_each_trade_once(store, deliver_with_stop, awkward_dir):
    deliver_with_stop(trades.keep_daily_bars, "trade_ticks", fail_at="counted_trades")
    assert_table_matches_sql(
        store.live_bars, awkward_dir, streams_sql.STREAM_DAILY_BARS
    )


def test_minute_bars_and_late_trades_are_written_exactly_once(
    store, deliver_with_stop, awkward_dir
):
    deliver_with_stop(
        trades.keep_minute_bars,
        "trade_ticks",
        fail_at="held_trades",
        order_by="received_at",
    )
    with stopping_at("held_trades"):
        trades.close_minute_bars(store)
    trades.close_minute_bars(store)
    assert_table_matches_sql(
        store.minute_bars, awkward_dir, streams_sql.STREAM_MINUTE_BARS
    )
    late_trades_sql = f"SELECT trade_id FROM {trades_sql.TRADES} WHERE received_at > traded_at + INTERVAL 10 MINUTE"
    assert_table_matches_sql(store.late_trades, awkward_dir, late_trades_sql)


def test_minute_bar_is_published_after_allowed_lateness_expires(store, deliver):
    def deliver_and_collect(*ticks):
        deliver(trades.keep_minute_bars, "trade_ticks", ticks)
        return collect_sorted_rows(
            store.minute_bars.read().select("bar_start", "open", "close", "trades")
        )

    future_dated_trade = make_trade(2, 90_000, 7.0, delay=-89_990)
    last_on_time_trade = make_trade(3, 59.999999, 2.0, delay=600)
    assert (
        deliver_and_collect(
            make_trade(1, 0, 1.0), future_dated_trade, last_on_time_trade
        )
        == []
    )
    expected_bars = [(timestamp_at(0).replace(tzinfo=None), 1.0, 2.0, 2)]
    assert (
        deliver_and_collect(last_on_time_trade, make_trade(4, 660, 3.0))
        == expected_bars
    )

    out_of_order_trade = make_trade(5, 30, 9.0)
    assert deliver_and_collect(out_of_order_trade) == expected_bars
    assert collect_sorted_rows(store.late_trades.read().select("trade_id")) == [(5,)]


def test_alert_is_emitted_in_same_batch_as_bar_after_long_gap(store, deliver):
    deliver(
        alerts.keep_rsi_alerts,
        "daily_prices",
        series("AAA", [float(close) for close in range(100, 114)]),
    )
    assert store.rsi_alerts.read().isEmpty()
    deliver(alerts.keep_rsi_alerts, "daily_prices", series("BBB", [1.0], first=500))
    deliver(alerts.keep_rsi_alerts, "daily_prices", series("AAA", [100.0], first=1000))
    assert collect_sorted_rows(store.rsi_alerts.read()) == [
        (day(1000), "AAA", 50.0, "middle", "high")
    ]


def test_alerts_do_not_depend_on_batch_boundaries(spark, store, awkward_dir, tmp_path):
    replay = Replay(
        assign_batches_by_range(
            read_input(spark, awkward_dir, "daily_prices"), "unix_date(date)", 8
        ),
        str(tmp_path),
    )
    for _ in replay:
        alerts.keep_rsi_alerts(
            store, stream_input(spark, replay.landing, replay.schema)
        ).awaitTermination()
    assert_matches_sql(
        store.rsi_alerts.read(), awkward_dir, streams_sql.STREAM_RSI_ALERTS
    )


def test_alerts_are_written_exactly_once(store, deliver_with_stop, awkward_dir):
    deliver_with_stop(
        alerts.keep_rsi_alerts, "daily_prices", fail_at="recent_closes", order_by="date"
    )
    assert_table_matches_sql(
        store.rsi_alerts, awkward_dir, streams_sql.STREAM_RSI_ALERTS
    )


def make_price_file(file_id):
    """Build a synthetic price history file containing one bar."""
    content = f"{HEADER}\n{day(file_id)},1,2,1,1,7,0,0"
    return [
        {
            "file_id": file_id,
            "symbol": "AAA",
            "fetched_at": timestamp_at(0),
            "content": content,
        }
    ]


def test_new_checkpoint_fails_instead_of_skipping_batches(
    spark, store, deliver, tmp_path
):
    deliver(files.keep_ingesting, "price_files", make_price_file(1))
    copied_root = shutil.copytree(
        store.root, tmp_path / "copy", ignore=shutil.ignore_patterns("checkpoints")
    )
    stream_df = stream_input(spark, str(tmp_path / "landing"), INPUTS["price_files"])
    with pytest.raises(Exception, match="new checkpoint"):
        files.keep_ingesting(
            TableStore(spark, str(copied_root)), stream_df
        ).awaitTermination()


def test_redelivered_backfill_file_is_ingested_once(spark, store, deliver):
    loading.backfill_prices(
        store, make_input_df(spark, "price_files", make_price_file(1))
    )
    deliver(
        files.keep_ingesting, "price_files", make_price_file(1) + make_price_file(2)
    )
    assert collect_sorted_rows(store.file_bars.read().select("file_id")) == [(1,), (2,)]


def test_stale_fetch_does_not_overwrite_newer_forecasts_after_failure(store, deliver):
    with stopping_at("forecasts"):
        deliver(
            feed.keep_forecasts,
            "price_feed",
            make_feed_rows(22, series("AAA", [2.0] * 20)),
        )
    deliver(
        feed.keep_forecasts, "price_feed", make_feed_rows(21, series("AAA", [1.0] * 20))
    )
    newer_forecasts = [(day(offset), 2.0) for offset in (23, 24, 25, 28, 29, 30, 31)]
    assert collect_sorted_rows(store.forecasts.read().select("date", "close")) == [
        (day(22), 1.0),
        *newer_forecasts,
    ]


def test_cli_close_minutes_flushes_pending_bars(store, deliver):
    deliver(trades.keep_minute_bars, "trade_ticks", [make_trade(1, 0, 4.0)])
    assert store.minute_bars.read().isEmpty()
    assert main(["close-minutes", "--store", store.root]) == 0
    assert collect_sorted_rows(store.minute_bars.read().select("close")) == [(4.0,)]


def test_redelivery_with_unchanged_prices_does_not_rewrite_indicator_files(
    spark, store, deliver
):
    bars = series("AAA", random_walk(40, seed=1))
    daily.initialise(store, make_input_df(spark, "daily_prices", bars))
    files_before = [table.read().inputFiles() for table in store.indicators.values()]
    deliver(
        feed.keep_indicators,
        "price_feed",
        make_feed_rows(41, [row | {"volume": 5} for row in bars]),
    )
    assert collect_sorted_rows(store.prices.read().select("volume").distinct()) == [
        (5,)
    ]
    assert [
        table.read().inputFiles() for table in store.indicators.values()
    ] == files_before


def test_daily_bars_read_only_affected_date_partitions(store, deliver):
    deliver(trades.keep_daily_bars, "trade_ticks", [make_trade(2, 0, 1.0)])
    with unreadable(store.root, "*", f"{day(100):%Y%m%d}"):
        deliver(
            trades.keep_daily_bars,
            "trade_ticks",
            [make_trade(1, 86_400, 2.0), make_trade(3, 86_401, 3.0)],
        )
    assert collect_sorted_rows(store.live_bars.read().select("date", "trades")) == [
        (day(100), 1),
        (day(101), 2),
    ]


def test_feed_checks_read_only_affected_run_partitions(store, deliver):
    deliver(
        feed.keep_feed_checks, "price_feed", make_feed_rows(1, [bar("AAA", 0, 1.0)] * 2)
    )
    with unreadable(store.root, "feed_key_counts", f"{day(1):%Y%m%d}"):
        deliver(
            feed.keep_feed_checks, "price_feed", make_feed_rows(2, [bar("AAA", 0, 1.0)])
        )
    assert collect_sorted_rows(
        store.feed_checks.read().select("run_date", "passed")
    ) == [(day(1), False), (day(2), True)]


def test_closed_versions_are_read_only_when_delivery_is_out_of_order(store, deliver):
    def deliver_run(run_day, *symbols):
        deliver(
            feed.keep_price_history,
            "price_feed",
            make_feed_rows(run_day, [bar(symbol, 0, 1.0) for symbol in symbols]),
        )

    deliver_run(1, "AAA", "BBB")
    deliver_run(3, "AAA")
    closed_partitions = store.price_history.closed_after(day(2))
    files_before = store.price_history.read(closed_partitions).inputFiles()
    with unreadable(store.root, "price_history", *closed_partitions):
        deliver_run(5, "BBB")
    deliver_run(2, "BBB")
    assert store.price_history.read(closed_partitions).inputFiles() == files_before
    intervals = [
        ("AAA", 1, 3),
        ("AAA", 3, None),
        ("BBB", 1, 2),
        ("BBB", 2, 5),
        ("BBB", 5, None),
    ]
    actual_df = store.price_history.read().select("symbol", "valid_from", "valid_to")
    assert collect_sorted_rows(actual_df) == [
        (symbol, day(start), end and day(end)) for symbol, start, end in intervals
    ]
