"""Test input schemas, the CSV export, replays and the shared directory."""

from __future__ import annotations

import csv
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from candlewick import runtime
from candlewick.queries.common import read_feed, read_indicators
from candlewick.schemas import INDICATOR_EXPORT, SchemaMismatchError
from candlewick.sources import export, price_files, replay
from tests.comparison import collect_sorted_rows
from tests.markets import HEADER, as_arrow, bar, day, make_feed_rows


def test_missing_or_mistyped_input_column_raises_schema_mismatch(spark, tmp_path):
    feed = as_arrow("price_feed", make_feed_rows(1, [bar("AAA", 0, 1.0)])).drop_columns(
        ["close", "volume"]
    )
    pq.write_table(
        feed.append_column("volume", pa.array(["100"])), tmp_path / "price_feed.parquet"
    )
    expected_message = (
        "close should be double but is missing; volume should be double but is string"
    )
    with pytest.raises(SchemaMismatchError, match=expected_message):
        read_feed(spark, str(tmp_path))


def test_downloaded_files_are_tagged_with_symbol_from_filename(spark, tmp_path):
    # Synthetic downloads; one deliberately contains an invalid byte.
    (tmp_path / "older").mkdir()
    (tmp_path / "older" / "A B.QX .csv").write_text(
        f"{HEADER}\r\n{day(0)},1,2,1,1.5,7,0,0\r\n"
    )
    (tmp_path / "BBB.csv").write_bytes(b"\xff")
    (tmp_path / "notes.txt").write_text("not a download")
    lines_df = price_files.parse_lines(price_files.read_downloads(spark, str(tmp_path)))
    assert collect_sorted_rows(
        price_files.good_lines(lines_df).select("symbol", "date", "close")
    ) == [("A B.QX ", day(0), 1.5)]
    assert collect_sorted_rows(
        price_files.rejected_lines(lines_df).select("symbol", "raw_line")
    ) == [("BBB", "\ufffd")]


def test_export_is_globally_sorted_across_files(spark, awkward_dir, tmp_path):
    indicators_df = read_indicators(spark, awkward_dir)
    export_dir = tmp_path / "export"
    export.write_indicator_export(indicators_df, str(export_dir), files=12)

    files, rows = sorted(export_dir.glob("*.csv")), []
    for path in files:
        with path.open(newline="", encoding="utf-8") as csv_file:
            header, *lines = csv.reader(csv_file)
        assert header == INDICATOR_EXPORT.names
        rows += lines
    sorted_by_symbol = sorted(rows, key=lambda row: row[2].encode())
    assert len(files) == 12
    assert rows == sorted(sorted_by_symbol, key=lambda row: row[1], reverse=True)
    assert [int(row[0]) for row in rows] == list(range(1, indicators_df.count() + 1))
    assert collect_sorted_rows(
        export.read_indicator_export(spark, str(export_dir)).drop("row_no")
    ) == collect_sorted_rows(indicators_df)


def test_ordered_replay_delivers_each_row_once_and_keeps_ties_in_one_batch(
    spark, tmp_path
):
    df = spark.range(120).selectExpr("id", "id DIV 10 AS clock")
    batch_replay = replay.Replay(
        replay.assign_batches_by_range(df, "clock", portions=3), str(tmp_path)
    )
    cumulative_ids = [
        sorted(
            row.id for row in spark.read.parquet(f"{batch_replay.landing}/*").collect()
        )
        for _ in batch_replay
    ]
    assert [
        ids == list(range(len(ids))) and len(ids) % 10 == 0 for ids in cumulative_ids
    ] == [True] * 3
    assert len(cumulative_ids[-1]) == 120


def test_scratch_path_is_under_configured_checkpoint_dir(spark):
    assert runtime.new_scratch_path(spark).startswith(
        spark.conf.get(runtime.CHECKPOINT_DIR_KEY)
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=runtime.CHECKPOINT_DIR_KEY):
        runtime.get_shared_dir(session)
