"""Tests for loader idempotency and auxiliary outputs such as quarantine tables."""

from __future__ import annotations

from candlewick.plans import loading
from tests.comparison import collect_sorted_rows
from tests.markets import (
    HEADER,
    INF,
    NAN,
    bar,
    day,
    make_feed_rows,
    make_input_df,
    timestamp_at,
)

INVALID_BARS = [
    bar("AAA", None, 1.0),
    bar(None, 0, 1.0),
    bar("BBB", 0, 1.0, low=-INF),
    bar("CCC", 0, 1.0, volume=2.0**63),
]


def closes(table):
    return collect_sorted_rows(table.read().select("symbol", "date", "close"))


def test_invalid_rows_are_quarantined_once_with_reason(spark, store):
    feed_df = make_input_df(
        spark, "price_feed", make_feed_rows(1, [*INVALID_BARS, bar("DDD", 0, NAN)]) * 2
    )
    for _ in range(2):
        loading.load_price_feed(store, feed_df)
        reasons = [
            row.reason
            for row in store.price_quarantine.read().orderBy("row_id").collect()
        ]
        assert reasons == [
            "null_date",
            "null_symbol",
            "infinite_measure",
            "volume_overflow",
        ]
        assert closes(store.prices) == [("DDD", day(0), None)]


def test_late_arriving_run_does_not_overwrite_newer_run(spark, store):
    loading.seed_prices(
        store,
        make_input_df(spark, "daily_prices", [bar("AAA", 0, 1.0), bar("AAA", 1, 1.0)]),
    )
    loading.upsert_prices(
        store,
        make_input_df(spark, "price_feed", make_feed_rows(3, [bar("AAA", 0, 3.0)])),
    )
    loading.upsert_prices(
        store,
        make_input_df(
            spark,
            "price_feed",
            make_feed_rows(2, [bar("AAA", 0, 2.0), bar("AAA", 1, 2.0)]),
        ),
    )
    assert closes(store.prices) == [("AAA", day(0), 3.0), ("AAA", day(1), 2.0)]


def test_atomic_load_rejects_only_fetches_with_invalid_rows(spark, store):
    valid_bars = [bar(symbol, -1, 5.0) for symbol in ("AAA", "BBB", "CCC", "DDD")]
    feed_rows = make_feed_rows(1, valid_bars + INVALID_BARS) + make_feed_rows(
        2, [bar("AAA", 1, 6.0)]
    )
    loading.load_fetches_atomically(
        store, make_input_df(spark, "price_feed", feed_rows)
    )
    assert closes(store.prices) == [("AAA", day(1), 6.0), ("DDD", day(-1), 5.0)]
    assert collect_sorted_rows(
        store.refused_fetches.read().select("symbol", "run_date", "reason")
    ) == [
        ("AAA", day(1), "null_date"),
        ("BBB", day(1), "infinite_measure"),
        ("CCC", day(1), "volume_overflow"),
    ]


def test_forecasts_with_null_keys_are_quarantined(spark, store):
    feed_df = make_input_df(spark, "forecast_feed", make_feed_rows(1, INVALID_BARS))
    for _ in range(2):
        loading.load_forecast_feed(store, feed_df)
        assert collect_sorted_rows(
            store.forecast_quarantine.read().select("reason")
        ) == [("null_date",), ("null_symbol",)]
        assert collect_sorted_rows(store.forecasts.read().select("symbol", "low")) == [
            ("BBB", None),
            ("CCC", 0.0),
        ]


def test_extracts_cover_trailing_ninety_days_and_are_partitioned_by_run(spark, store):
    bars = [bar("AAA", offset, 1.0) for offset in (9, 10, 11, 99, 100, 101)]
    watchlist_df = make_input_df(spark, "watchlist", [{"entry_id": 1, "symbol": "AAA"}])
    for run_day in (100, 101, 100):
        loading.store_extract(
            store,
            make_input_df(spark, "price_feed", make_feed_rows(run_day, bars)),
            watchlist_df,
        )
    for run_day, offsets in {100: (10, 11, 99), 101: (11, 99, 100)}.items():
        partition_df = store.extracts.read([store.extracts.partition_of(day(run_day))])
        assert collect_sorted_rows(partition_df.select("run_date", "date")) == [
            (day(run_day), day(offset)) for offset in offsets
        ]


def test_backfill_quarantines_invalid_lines_and_is_idempotent(spark, store):
    # Synthetic CSV download with one deliberately invalid date.
    content = f"{HEADER}\n{day(0)},1,2,1,1.125,7,0,0\n2024-02-30,1,2,1,1,7,0,0\n"
    files_df = make_input_df(
        spark,
        "price_files",
        [
            {
                "file_id": 1,
                "symbol": "AAA",
                "fetched_at": timestamp_at(0),
                "content": content,
            }
        ],
    )
    loading.seed_prices(
        store,
        make_input_df(spark, "daily_prices", [bar("AAA", 0, 9.0), bar("AAA", 1, 9.0)]),
    )
    for _ in range(2):
        loading.backfill_prices(store, files_df)
        assert closes(store.prices) == [("AAA", day(0), 1.12), ("AAA", day(1), 9.0)]
        assert collect_sorted_rows(
            store.rejected_lines.read().select("line_no", "reason")
        ) == [(3, "bad_date")]
