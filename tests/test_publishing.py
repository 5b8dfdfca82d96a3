"""Tests for key validation before publishing, and SCD Type 2 snapshots with custom key and version columns."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql.types import StructType

from candlewick.operators.checks import all_keys_valid
from candlewick.operators.indicators import compute_indicators_from_raw
from candlewick.plans import indicator_tables, publishing
from tests.comparison import collect_sorted_rows
from tests.failures import stopping_at
from tests.markets import bar, day, make_input_df, series


def build_indicator_tables(store, bars):
    indicator_tables.replace_all(
        store,
        compute_indicators_from_raw(make_input_df(store.spark, "daily_prices", bars)),
    )


def snapshot_closes(store):
    return [
        collect_sorted_rows(table.read().select("date", "close"))
        for table in store.snapshots.values()
    ]


@pytest.mark.parametrize(
    ("extra", "passes"),
    [
        (("AAA ", 0), True),
        (("AAA", -64), True),
        (("AAA", 129), False),
        (("BBB", None), False),
        ((None, 0), False),
    ],
)
def test_single_null_or_duplicate_key_fails_validation(spark, extra, passes):
    pre_epoch_bars = series("AAA", [1.0] * 130, first=-20_000)
    valid_bars = series("AAA", [1.0] * 130) + pre_epoch_bars
    tables = {"dma": valid_bars, "rsi": [*valid_bars, bar(*extra, 1.0)]}
    assert (
        all_keys_valid(
            {
                model: make_input_df(spark, "daily_prices", rows)
                for model, rows in tables.items()
            }
        )
        == passes
    )


def test_failed_checks_block_all_snapshots_until_tables_are_valid(store):
    build_indicator_tables(store, [bar("AAA", 0, 1.0)])
    publishing.publish(store)

    build_indicator_tables(
        store,
        [
            bar("AAA", 40, 2.0),
            bar("", 0, 2.0),
            *[bar("AAA", 0, 2.0)] * 3,
            *[bar(None, None, 2.0)] * 2,
        ],
    )
    for _ in range(2):
        with pytest.raises(publishing.KeyCheckError):
            publishing.publish(store)
    assert snapshot_closes(store) == [[(day(0), 1.0)]] * 5
    result = publishing.get_last_check_result(store)
    assert not result.passed
    assert (
        collect_sorted_rows(result.summary.select("failures", "passed"))
        == [(2, False)] * 15
    )
    assert set(
        collect_sorted_rows(result.failing_keys.filter("model = 'adx'").drop("model"))
    ) == {
        ("not_null_date", None, None, 2),
        ("not_null_symbol", None, None, 2),
        ("unique_date_symbol", None, None, 2),
        ("unique_date_symbol", day(0), "AAA", 3),
    }

    build_indicator_tables(store, [bar("AAA", 0, 3.0), bar("AAA", 40, 3.0)])
    with stopping_at("atr_snapshot"):
        publishing.publish(store)
    publishing.publish(store)
    assert publishing.run_checks(store).passed
    assert snapshot_closes(store) == [[(day(0), 1.0), (day(40), 3.0)]] * 5


def test_snapshot_with_version_column_tracks_scd2_history(spark, store):
    columns = "name string, sector string"
    schema = StructType.fromDDL(
        f"{columns}, valid_from int, valid_to int, scd_id string"
    )
    history_table = store.table(
        "sectors", schema, ["name", "valid_from"], date_column=None
    )
    initial_rows = [("AAA", "energy", 1), ("BBB", "metals", 1)]
    newer_rows = [("AAA", "retail", 5), ("CCC", None, 2)]
    stale_rows = [("AAA", "same clock", 5), ("CCC", "earlier clock", 1)]
    for rows in (initial_rows, newer_rows, stale_rows, initial_rows):
        publishing.take_snapshot(
            history_table,
            spark.createDataFrame(rows, f"{columns}, edition int"),
            ["name"],
            "edition",
        )

    versions = [
        ("AAA", "energy", 1, 5),
        ("AAA", "retail", 5, None),
        ("BBB", "metals", 1, None),
        ("CCC", None, 2, None),
    ]
    expected = [
        (*row, hashlib.md5(f"{row[0]}|{row[2]}".encode()).hexdigest())
        for row in versions
    ]
    assert collect_sorted_rows(history_table.read()) == expected
