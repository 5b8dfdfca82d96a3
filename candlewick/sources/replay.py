"""Replay an archived table into a landing directory so that a streaming job can rebuild its tables from it."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame

from candlewick.functions.formulas import with_columns
from candlewick.sources.filesystem import Folder

NUM_BATCHES = 3


def assign_batches_by_range(
    df: DataFrame, order_expr: str, portions: int = NUM_BATCHES
) -> DataFrame:
    """Assign rows to similarly sized batches by quantiles of an integer SQL expression. Ties share a batch."""
    quantiles = ", ".join(f"{i / portions}D" for i in range(1, portions + 1))
    (upper_bounds,) = df.selectExpr(
        f"approx_percentile({order_expr}, array({quantiles}), 100)"
    ).first()
    return with_columns(
        df,
        portion=" + ".join(
            f"int({order_expr} > {bound})" for bound in upper_bounds or ()
        )
        or "0",
    )


def assign_batches_by_hash(
    df: DataFrame, column: str, portions: int = NUM_BATCHES
) -> DataFrame:
    """Assign rows to batches by hashing a column, for jobs that do not depend on arrival order."""
    return with_columns(df, portion=f"pmod(xxhash64({column}), {portions})")


class Replay:
    """Stages rows partitioned by their ``portion`` column, then moves them into ``landing`` one batch at a time."""

    def __init__(self, batched_df: DataFrame, path: str) -> None:
        self._folder = Folder(batched_df.sparkSession, path)
        self.schema = batched_df.drop("portion").schema
        self.landing = f"{self._folder.path}/landing"
        batched_df.write.partitionBy("portion").parquet(f"{self._folder.path}/waiting")
        self._folder.make("landing")

    def __iter__(self) -> Iterator[int]:
        """Move each batch into the landing directory in turn and yield its ID."""
        for batch_id in sorted(
            int(name.removeprefix("portion=")) for name in self._folder.names("waiting")
        ):
            self._folder.move(f"waiting/portion={batch_id}", f"landing/{batch_id}")
            yield batch_id
