"""Test that skew-handling operators match their standard equivalents and spread hot keys across partitions."""

from __future__ import annotations

import pytest

from candlewick.functions.formulas import SeriesSpec, with_columns
from candlewick.operators import skew
from candlewick.queries import signals
from candlewick.runtime import SHUFFLE_PARTITIONS_KEY
from tests.comparison import collect_sorted_rows


@pytest.fixture
def shuffling(spark):
    """Yield the session with auto-broadcast and partition coalescing off, so small data is planned like large data."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    original_settings = {
        name: spark.conf.get(name) for name in (*settings, SHUFFLE_PARTITIONS_KEY)
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield spark
    for name, value in original_settings.items():
        spark.conf.set(name, value)


def largest_partition_fraction(df):
    sizes = [
        size
        for _, size in with_columns(df, task="spark_partition_id()")
        .groupBy("task")
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize(
    ("tasks", "long"),
    [(1, "true"), (4, "true"), (70, "true"), (9, "name = 'hot'"), (4, "false")],
)
def test_blockwise_windows_match_full_series_windows(shuffling, tasks, long):
    shuffling.conf.set(SHUFFLE_PARTITIONS_KEY, tasks)
    df = with_columns(
        shuffling.range(200),
        name="if(id < 150, 'hot', string(id DIV 9))",
        moment="id DIV 60",
        id="-id",
    )

    def apply_window(input_df, spec):
        return with_columns(input_df, recent=f"collect_list(id) {spec.over(6)}")

    spec = SeriesSpec(("name",), ("moment", "id"))
    assert collect_sorted_rows(
        skew.apply_windows_in_blocks(df, spec, 5, apply_window, long)
    ) == collect_sorted_rows(apply_window(df, spec))


def test_hot_key_with_single_timestamp_is_split_across_partitions(shuffling):
    df = with_columns(
        shuffling.range(9000),
        name="if(id < 8000, 'hot', string(id DIV 100))",
        moment="0",
    )
    is_hot_key = skew.build_hot_key_condition(df, ["name"])
    assert collect_sorted_rows(df.filter(is_hot_key).groupBy("name").count()) == [
        ("hot", 8000)
    ]

    def add_row_number(input_df, spec):
        return with_columns(input_df, seen=f"row_number() {spec.over()}")

    numbered_df = skew.apply_windows_in_blocks(
        df, SeriesSpec(("name",), ("moment", "id")), 14, add_row_number, is_hot_key
    )
    assert numbered_df.selectExpr("count(*) = 9000 AND max(seen) < 1500").first()[0]
    assert largest_partition_fraction(numbered_df) < 0.25


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(shuffling, how):
    facts_df = with_columns(
        shuffling.range(3000),
        key="CASE WHEN id < 1000 THEN 0 WHEN id < 2000 THEN id DIV 10 END",
    )
    lookup_df = shuffling.range(150).selectExpr("id AS key", "-id AS value")
    salted_df = skew.salted_join(
        facts_df, lookup_df, ["key"], how, spread_by="id", rows_per_salt=20
    )
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        facts_df.join(lookup_df, "key", how)
    )
    assert largest_partition_fraction(salted_df) < 0.25


def test_salted_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="full"):
        skew.salted_join(spark.range(1), spark.range(1), ["id"], "full", spread_by="id")


def test_repeat_rows_spreads_large_count_across_partitions(shuffling):
    counts_df = shuffling.createDataFrame(
        [("hot", 10_001), ("cold", 1)], "name string, times long"
    )
    repeated_df = skew.repeat_rows(counts_df, "times", rows_per_task=100)
    assert collect_sorted_rows(repeated_df.groupBy("name").count()) == [
        ("cold", 1),
        ("hot", 10_001),
    ]
    assert largest_partition_fraction(repeated_df) < 0.25


@pytest.mark.parametrize(
    ("rows", "strategy"),
    [(0, "LocalTableScan"), (10, "BroadcastHashJoin"), (11, "SortMergeJoin")],
)
def test_join_side_is_broadcast_only_within_row_limit(
    shuffling, capsys, rows, strategy
):
    joined_df = shuffling.range(100).join(
        skew.broadcast_if_small(shuffling.range(rows), max_rows=10), "id"
    )
    joined_df.explain()
    assert strategy in capsys.readouterr().out
    assert joined_df.count() == rows


def test_daily_screens_apply_partial_limit_before_date_shuffle(
    spark, sample_dir, capsys
):
    signals.daily_rsi_extremes(spark, sample_dir).explain()
    assert "row_number(), 10, Partial" in capsys.readouterr().out
