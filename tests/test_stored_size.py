"""Test the on-disk size of stored tables."""

from __future__ import annotations

from pathlib import Path

from candlewick.plans import daily
from tests.costs import NUM_BARS, make_market_df


def test_snapshot_row_on_disk_is_smaller_than_uncompressed_scd_id(spark, store):
    daily.initialise(store, make_market_df(spark))
    for snapshot in store.snapshots.values():
        files = list(Path(snapshot.path).glob("data/*/*/*.parquet"))
        assert (
            spark.read.parquet(*map(str, files)).filter("length(scd_id) = 32").count()
            == NUM_BARS
        )
        assert sum(file.stat().st_size for file in files) < 26 * NUM_BARS
