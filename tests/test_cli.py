"""End-to-end CLI tests, from store initialization to export."""

from __future__ import annotations

import json

import pyarrow.parquet as pq
import pytest

from candlewick.cli import main
from candlewick.sources.export import read_indicator_export
from tests.comparison import collect_sorted_rows
from tests.markets import (
    INF,
    as_arrow,
    bar,
    day,
    make_feed_rows,
    series,
    random_walk,
    write_inputs,
)


def test_run_and_export_for_selected_symbols(spark, store, tmp_path):
    fetched_bars = [
        row
        for symbol in ("AAA", "BBB")
        for row in series(symbol, random_walk(25, seed=1))
    ]
    input_dir = write_inputs(
        tmp_path,
        daily_prices=series("AAA", random_walk(20, seed=1)),
        price_feed=make_feed_rows(25, fetched_bars),
    )
    store_args = ["--store", store.root]

    assert main(["init", *store_args, "--inputs", input_dir]) == 0
    assert (
        main(
            [
                "run",
                *store_args,
                "--inputs",
                input_dir,
                "--run-date",
                str(day(25)),
                "--symbols",
                "AAA",
            ]
        )
        == 0
    )
    assert main(["check", *store_args]) == 0
    assert main(["export", *store_args, "--to", f"{tmp_path}/export"]) == 0
    assert collect_sorted_rows(
        read_indicator_export(spark, f"{tmp_path}/export").groupBy("symbol").count()
    ) == [("AAA", 25)]
    filter_args = ["--symbol", "AAA", "--start", str(day(22)), "--end", str(day(40))]
    for report in ("adx_rsi", "atr_soc", "dma"):
        assert (
            main(
                [
                    "report",
                    report,
                    *store_args,
                    *filter_args,
                    "--to",
                    f"{tmp_path}/{report}",
                ]
            )
            == 0
        )
        dates_df = spark.read.parquet(f"{tmp_path}/{report}").select("date")
        assert collect_sorted_rows(dates_df) == [(day(22),), (day(23),), (day(24),)]
    assert main(["audit", *store_args, "--to", f"{tmp_path}/audit"]) == 0
    assert spark.read.parquet(f"{tmp_path}/audit").isEmpty()
    checks_path = tmp_path / "checks.json"
    checks_path.write_text(
        json.dumps([["rsi", "unique", ["date"]], ["price_feed", "not_null", ["close"]]])
    )
    assert (
        main(["check-columns", str(checks_path), *store_args, "--inputs", input_dir])
        == 0
    )
    store.create_views()
    assert collect_sorted_rows(
        spark.sql("SELECT symbol, count(*) FROM forecasts GROUP BY symbol")
    ) == [("AAA", 7)]

    store.indicators["rsi"].append(store.indicators["rsi"].read())
    assert main(["check", *store_args]) == 1
    with pytest.raises(SystemExit, match="declared checks failed"):
        main(["check-columns", str(checks_path), *store_args, "--inputs", input_dir])
    assert main(["refresh", *store_args, "--mode", "full"]) == 0
    with pytest.raises(SystemExit, match="already holds completed runs"):
        main(["init", *store_args, "--inputs", input_dir])


def test_catch_up_with_whole_fetches_rejects_fetch_containing_invalid_row(
    store, tmp_path
):
    feed = make_feed_rows(
        3, [bar("AAA", 0, 1.0), bar("BBB", 0, 1.0), bar("BBB", -200, INF)]
    )
    input_dir = write_inputs(tmp_path, price_feed=feed)
    options = ["--inputs", input_dir, "--whole-fetches", "--symbols", "AAA", "BBB"]
    assert main(["catch-up", "--store", store.root, *options]) == 0
    assert collect_sorted_rows(store.prices.read().select("symbol")) == [("AAA",)]
    assert collect_sorted_rows(
        store.refused_fetches.read().select("symbol", "reason")
    ) == [("BBB", "infinite_measure")]


@pytest.mark.parametrize("command", ["check", "refresh"])
def test_rejects_nonexistent_store(store, command):
    with pytest.raises(SystemExit, match="there is no table"):
        main([command, "--store", store.root])


def test_stream_ingests_available_files_from_landing_directory(store, tmp_path):
    (tmp_path / "landing").mkdir()
    pq.write_table(
        as_arrow("price_feed", make_feed_rows(1, series("AAA", [7.0]))),
        tmp_path / "landing" / "first.parquet",
    )
    assert (
        main(
            [
                "stream",
                "prices",
                "--store",
                store.root,
                "--landing",
                f"{tmp_path}/landing",
            ]
        )
        == 0
    )
    assert collect_sorted_rows(
        store.prices.read().select("symbol", "date", "close")
    ) == [("AAA", day(0), 7.0)]


def test_runs_query_by_name(spark, tmp_path):
    input_dir = write_inputs(tmp_path, daily_prices=series("AAA", [7.0] * 7))
    assert (
        main(
            [
                "query",
                "reports.report_dma",
                "--inputs",
                input_dir,
                "--to",
                f"{tmp_path}/result",
            ]
        )
        == 0
    )
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/result")) == [
        ("AAA", day(6), 7.0)
    ]
