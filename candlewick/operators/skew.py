"""Helpers for skewed data, where a single key may account for a large fraction of all rows."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, desc, expr, xxhash64

from candlewick.functions.formulas import SeriesSpec, with_columns, union_all
from candlewick.runtime import SHUFFLE_PARTITIONS_KEY, checkpoint

# A key is hot if it exceeds this fraction of the average rows per task, so there are fewer than 4 * tasks hot keys.
HOT_KEY_TASK_FRACTION = 0.25
ROWS_PER_SALT = 10_000
MAX_SALTS = 65_536

# This many narrow rows (a key and a few numeric columns) take up tens of megabytes.
MAX_BROADCAST_ROWS = 500_000

# The maximum keeps a task's sort or aggregation within a few hundred megabytes. Below the minimum, overhead dominates.
MOST_ROWS_PER_TASK = 500_000
MIN_ROWS_PER_TASK = 20_000


def get_latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``order`` values. Nulls sort lowest.

    Uses an aggregation, so each key is reduced to one row per task before the shuffle.
    """
    value_columns = [column for column in rows.columns if column not in (*keys, *order)]
    latest = expr(f"max(struct({', '.join([*order, *value_columns])})) AS newest")
    return rows.groupBy(*keys).agg(latest).selectExpr(*keys, "newest.*")


def build_hot_key_condition(
    rows: DataFrame, keys: Sequence[str], num_partitions: int | None = None
) -> str:
    """Eagerly count rows per key and return a SQL predicate that matches only the hot keys.

    ``num_partitions`` is the target partition count and defaults to the session's shuffle partition setting.
    """
    hashes = ", ".join(
        f"{row.hot_key}L"
        for row in _find_hot_keys(
            rows, keys, num_partitions or get_shuffle_partitions(rows)
        ).collect()
    )
    return f"xxhash64({', '.join(keys)}) IN ({hashes})" if hashes else "false"


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    spread_by: str,
    rows_per_salt: int = ROWS_PER_SALT,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Join facts to a lookup table with few rows per key, salting hot join keys to spread them across tasks.

    Key counts are computed eagerly, once. A hot key gets one salt per ``rows_per_salt`` fact rows, and its lookup rows
    are replicated for each salt. Other keys are not split. ``spread_by`` is a column that varies within a key.
    Pass ``sizes`` (the key columns and a ``count``) when counting the fact rows would be expensive.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"a {how} join would return the repeated lookup rows")
    sizes = facts.groupBy(*keys).count() if sizes is None else sizes
    large_keys = (
        sizes.filter(col("count") > rows_per_salt)
        .select(xxhash64(*keys), "count")
        .orderBy(desc("count"))
    )
    hot_key_counts = dict(
        large_keys.take(int(get_shuffle_partitions(facts) / HOT_KEY_TASK_FRACTION))
    )
    if not hot_key_counts:
        return facts.join(lookup, list(keys), how)
    values_sql = ", ".join(
        f"({key}L, {min(math.ceil(count / rows_per_salt), MAX_SALTS)}L)"
        for key, count in hot_key_counts.items()
    )
    salt_counts = broadcast(
        facts.sparkSession.sql(
            f"SELECT * FROM VALUES {values_sql} AS hot(hot_key, salts)"
        )
    )

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        joined = df.withColumn("hot_key", xxhash64(*keys)).join(
            salt_counts, "hot_key", "left"
        )
        return with_columns(joined, salt=salt_expr).drop("hot_key", "salts")

    facts = add_salt(facts, f"pmod(xxhash64({spread_by}), coalesce(salts, 1))")
    lookup = add_salt(lookup, "explode(sequence(0L, coalesce(salts, 1) - 1))")
    return facts.join(lookup, [*keys, "salt"], how).drop("salt")


def broadcast_if_small(
    rows: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Materialize a narrow join input and add a broadcast hint if it has at most ``max_rows`` rows.

    Knowing the size up front avoids shuffling the other side if this one is small, or scanning it if this one is empty.
    """
    rows = checkpoint(rows)
    count = rows.count()
    if count == 0:
        return rows.filter("false")
    return broadcast(rows) if count <= max_rows else rows


def repeat_rows(
    rows: DataFrame, count_column: str, rows_per_task: int = 100_000
) -> DataFrame:
    """Replicate each row by the value in ``count_column``. Only rows with large counts are split and shuffled."""
    is_large = f"{count_column} > {rows_per_task}"
    chunks = with_columns(
        rows.filter(is_large),
        done=f"explode(sequence(0L, {count_column} - 1, {rows_per_task}))",
    )
    chunks = chunks.repartition(xxhash64(*chunks.columns)).unionByName(
        with_columns(rows.filter(f"NOT {is_large}"), done="0L")
    )
    copies = with_columns(
        chunks,
        copy=f"explode(sequence(1L, least({count_column} - done, {rows_per_task})))",
    )
    return copies.drop(count_column, "done", "copy")


def get_last_n_rows(rows: DataFrame, series: SeriesSpec, count: int) -> DataFrame:
    """Return the latest ``count`` rows of each series. Spark drops older rows in each task before the shuffle."""
    return (
        with_columns(rows, age=f"row_number() {series.newest_first().over()}")
        .filter(f"age <= {count}")
        .drop("age")
    )


def apply_windows_in_blocks(
    rows: DataFrame,
    series: SeriesSpec,
    lookback: int,
    transform: Callable[[DataFrame, SeriesSpec], DataFrame],
    long: str = "true",
) -> DataFrame:
    """Apply window functions over at most ``lookback`` preceding rows, splitting series too large for one task.

    Series whose keys match the predicate ``long`` are range-partitioned into blocks of similar size, with arbitrary
    boundaries. Each block is padded with the preceding ``lookback`` rows and processed by ``transform`` as a separate
    series, then the overlap is dropped. Other series form one block each. The result equals ``transform(rows, series)``.
    """
    unsplit = with_columns(
        rows.filter(f"NOT ({long})"),
        block=f"hash({', '.join(series.keys)})",
        borrowed="false",
    )
    range_partitioned = rows.filter(long).repartitionByRange(
        *series.keys, *series.order
    )
    # Range boundaries are sampled, so checkpoint to make sure both downstream branches see the same blocks.
    blocks = checkpoint(
        with_columns(range_partitioned, block="spark_partition_id()", borrowed="false")
    )
    block_series = SeriesSpec((*series.keys, "block"), series.order)

    # Only a block's tail rows can be needed later, each by exactly the blocks of the next `lookback` tail rows.
    tail_rows = get_last_n_rows(blocks, block_series, lookback)
    tail_rows = with_columns(
        tail_rows,
        needed_by=f"array_remove(collect_set(block) {series.ahead(lookback)}, block)",
    )
    overlap_rows = with_columns(
        tail_rows, block="explode(needed_by)", borrowed="true"
    ).drop("needed_by")

    # Partition by block ID rather than by hash so that no two range blocks land in the same task.
    padded = union_all([unsplit, blocks, overlap_rows]).repartitionById(
        get_shuffle_partitions(rows), "block"
    )
    return (
        transform(padded, block_series).filter("NOT borrowed").drop("block", "borrowed")
    )


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get(SHUFFLE_PARTITIONS_KEY))


def estimate_num_partitions(spark: SparkSession, row_count: int) -> int:
    """Estimate the number of partitions needed to sort or aggregate ``row_count`` rows in bounded memory.

    Spark sizes partitions by compressed bytes, a poor proxy for the memory use of narrow rows, and never creates more
    partitions than the session's setting.
    """
    parallelism = min(
        spark.sparkContext.defaultParallelism, row_count // MIN_ROWS_PER_TASK
    )
    return max(math.ceil(row_count / MOST_ROWS_PER_TASK), parallelism, 1)


def _find_hot_keys(
    rows: DataFrame, keys: Sequence[str], num_partitions: int
) -> DataFrame:
    """Return the hash and row count of each hot key. Keys are hashed so that skew on null keys is detected too."""
    key_counts = rows.groupBy(xxhash64(*keys).alias("hot_key")).count()
    threshold = key_counts.selectExpr(
        f"sum(count) / {num_partitions} * {HOT_KEY_TASK_FRACTION}"
    )
    return key_counts.filter(col("count") > threshold.scalar())
