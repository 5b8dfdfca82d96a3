"""Test stored tables: upserts, atomic writes and idempotent transactions."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException

from candlewick.functions.formulas import with_columns
from candlewick.schemas import DAILY_PRICES, SchemaMismatchError
from candlewick.sources.table import WriterTransaction
from tests.comparison import collect_sorted_rows
from tests.markets import bar, day, make_input_df


@pytest.fixture
def table(store):
    return store.table("bars", DAILY_PRICES)


@pytest.fixture
def bars(spark):
    return lambda closes: make_input_df(
        spark, "daily_prices", [bar("AAA", *item) for item in closes.items()]
    )


def collect_closes_by_day(df):
    return {
        date and (date - day(0)).days: close
        for date, close in collect_sorted_rows(df.select("date", "close"))
    }


def test_missing_table_differs_from_empty_table(table, bars):
    assert not table.exists()
    assert (table.read().schema, table.read().count()) == (DAILY_PRICES, 0)
    table.replace(bars({}))
    assert table.exists()
    assert (table.partitions(), table.read().count()) == ([], 0)


def test_upsert_rewrites_only_affected_partitions(table, bars):
    table.replace(bars({0: 1.0, 40: 2.0, 41: 3.0}))
    july_files = table.read([202407]).inputFiles()
    before_df = table.read()
    table.upsert(bars({40: None, 70: 4.0}))
    assert collect_closes_by_day(table.read()) == {0: 1.0, 40: None, 41: 3.0, 70: 4.0}
    assert table.read([202407]).inputFiles() == july_files
    assert sorted(table.partitions_changed_since(1)) == [202408, 202409]
    assert collect_closes_by_day(before_df) == {0: 1.0, 40: 2.0, 41: 3.0}
    assert [folder.rpartition("/")[2] for folder in table.unused_folders()] == [
        "period=202408"
    ]


@pytest.mark.parametrize("write", ["replace", "replace_partitions", "append", "upsert"])
def test_failed_write_leaves_table_unchanged(table, bars, write):
    table.replace(bars({0: 1.0}))
    failing_df = with_columns(
        bars({0: 2.0, 40: 3.0}).repartition(2),
        close="if(close = 3, raise_error('disk full'), close)",
    )
    with pytest.raises(PySparkException, match="disk full"):
        getattr(table, write)(failing_df)
    assert collect_closes_by_day(table.read()) == {0: 1.0}


def test_writer_transactions_are_idempotent(table, bars):
    for offset, txn in enumerate(
        [
            WriterTransaction("one", 0),
            WriterTransaction("one", 0),
            WriterTransaction("other", 0),
            WriterTransaction("one", 1),
            WriterTransaction("one", 0),
        ]
    ):
        table.append(bars({offset: 1.0}), txn)
    assert sorted(collect_closes_by_day(table.read())) == [0, 2, 3]


def test_conflicting_merge_fails_and_preserves_concurrent_write(table, bars):
    def merge_with_concurrent_append(existing_df, updates_df):
        table.append(bars({1: 2.0}))
        return existing_df.unionByName(updates_df)

    with pytest.raises(FileExistsError):
        table.merge(bars({0: 1.0}), merge_with_concurrent_append)
    assert collect_closes_by_day(table.read()) == {1: 2.0}


def test_rows_with_null_date_are_preserved(table, bars):
    table.replace(bars({None: 1.0, 0: 2.0}))
    assert (table.partitions(), collect_closes_by_day(table.read())) == (
        [0, 202407],
        {None: 1.0, 0: 2.0},
    )


def test_reopened_table_keeps_original_partition_granularity(store, bars):
    store.table("bars", DAILY_PRICES, period="year").replace(bars({0: 1.0}))
    reopened = store.table("bars", DAILY_PRICES, period="day")
    reopened.upsert(bars({0: 2.0}))
    assert (reopened.partitions(), collect_closes_by_day(reopened.read())) == (
        [2024],
        {0: 2.0},
    )


def test_write_enforces_declared_schema(table, bars):
    expected_message = (
        "low should be double but is missing; volume should be bigint but is string"
    )
    with pytest.raises(SchemaMismatchError, match=expected_message):
        table.replace(with_columns(bars({0: 1.0}), volume="'many'").drop("low"))


def test_merge_writes_one_file_per_small_partition_regardless_of_input_partitioning(
    table, bars
):
    table.upsert(bars(dict.fromkeys(range(62), 1.0)).repartition(8))
    assert len(table.read().inputFiles()) == 2


def test_transaction_from_different_checkpoint_is_rejected(table, bars):
    table.append(bars({0: 1.0}), WriterTransaction("one", 0, "first"))
    with pytest.raises(RuntimeError, match="new checkpoint"):
        table.append(bars({1: 1.0}), WriterTransaction("one", 0, "second"))
