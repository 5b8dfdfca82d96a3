"""Versioned Parquet tables with atomic writes.

Plain Parquet has no MERGE, and a failed overwrite loses the existing data. Each write therefore goes to a new
directory and is committed by a small version file that lists the directories making up the table::

    prices/data/<write_id>/period=202411/part-*.parquet
    prices/versions/0000000007.json

Tables are partitioned by calendar period, and a change rewrites only the affected partitions. Nothing is deleted:
``unused_folders`` lists what a retention job may remove, and version files must be retained. Each table supports
one writer at a time.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from candlewick.functions.formulas import with_columns, empty_dataframe
from candlewick.operators.key_filter import KeyBloomFilter
from candlewick.schemas import require_columns
from candlewick.sources.filesystem import Folder

# Maximum number of partitions a task may write to without rebalancing. More would produce small files.
FILES_PER_TASK = 48

# Divisors that turn a YYYYMMDD integer into a partition ID. Rows with a null date go to partition 0.
PERIODS = {"day": 1, "month": 100, "year": 10_000, "all": None}

# Spark's default codec (Snappy) only compresses repeated sequences, which hex version IDs lack; zstd halves their size.
_COMPRESSION = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}


class WriterTransaction(NamedTuple):
    """An idempotency key for a writer's unit of work, such as a micro-batch. A table commits each at most once.

    ``origin`` identifies the source of the sequence numbers, such as a streaming checkpoint. Numbers from different
    origins are not comparable.
    """

    writer: str
    number: int
    origin: str = ""


@dataclass(frozen=True)
class TableVersion:
    """Metadata for one table version: the write IDs of each partition and the progress of each writer."""

    period: str
    number: int = 0
    writes: dict[int, list[str]] = field(default_factory=dict)
    progress: dict[str, int] = field(default_factory=dict)
    origins: dict[str, str] = field(default_factory=dict)

    def has_taken(self, txn: WriterTransaction | None) -> bool:
        if txn is not None and self.origins.get(txn.writer, txn.origin) != txn.origin:
            raise RuntimeError(
                f"the job {txn.writer} has a new checkpoint; restore the old one or use a new store"
            )
        return txn is not None and txn.number <= self.progress.get(txn.writer, -1)


class Table:
    """A keyed table with a declared schema. ``period`` sets the partition granularity at creation time only."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        date_column: str | None = "date",
        period: str = "month",
    ) -> None:
        if period not in PERIODS:
            raise ValueError(
                f"period must be one of {', '.join(PERIODS)}, not {period!r}"
            )
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = list(keys)
        self._date_column = date_column
        self._last_seen = TableVersion(period if date_column else "all")
        self._data = Folder(spark, f"{path}/data")
        self._versions = Folder(spark, f"{path}/versions")

    def version(self) -> TableVersion:
        """Return the current version. Version 0 is the table before its first write."""
        # Version numbers are contiguous, so an exponential search finds the latest without listing the directory.
        cached = self._last_seen
        version_number, stride = cached.number, 1
        while stride:
            if self._versions.exists(_version_filename(version_number + stride)):
                version_number = version_number + stride
                stride = 2 * stride
            else:
                stride //= 2
        self._last_seen = current = (
            cached if version_number == cached.number else self._load(version_number)
        )
        return current

    def exists(self) -> bool:
        """Return whether the table has a committed version, even an empty one."""
        return self.version().number > 0

    def partitions(self) -> list[int]:
        """Return the IDs of the non-empty partitions in ascending order."""
        return sorted(self.version().writes)

    def partition_of(self, date: dt.date) -> int:
        """Return the partition ID for a date."""
        divisor = PERIODS[self.version().period]
        return (
            (date.year * 10_000 + date.month * 100 + date.day) // divisor
            if divisor
            else 0
        )

    def partition_formula(self) -> str:
        """Return the SQL expression for a row's partition ID."""
        return partition_id_expr(self._date_column, self.version().period)

    def partitions_of(self, df: DataFrame) -> list[int]:
        """Collect the distinct partition IDs of ``df``, at most one per calendar period."""
        expr = self.partition_formula()
        return (
            [0]
            if expr == "0"
            else [
                partition for (partition,) in df.selectExpr(expr).distinct().collect()
            ]
        )

    def partitions_changed_since(self, version_number: int) -> list[int]:
        """Return the IDs of the partitions written to after the given version."""
        previous_writes = self._load(version_number).writes if version_number else {}
        return [
            partition
            for partition, ids in self.version().writes.items()
            if ids != previous_writes.get(partition)
        ]

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the current snapshot, isolated from later writes. A missing table reads as empty."""
        return self._read(self.version(), partitions)

    def read_around(self, df: DataFrame) -> DataFrame:
        """Read only the partitions that cover the dates in ``df``."""
        return self.read(self.partitions_of(df))

    def read_between(
        self, start: dt.date = dt.date.min, end: dt.date = dt.date.max
    ) -> DataFrame:
        """Read the rows dated from ``start`` to ``end`` inclusive, with partition pruning."""
        df = self.read(range(self.partition_of(start), self.partition_of(end) + 1))
        return df.filter(f"{self._date_column} BETWEEN DATE '{start}' AND DATE '{end}'")

    def gather(self, df: DataFrame) -> DataFrame:
        """Rebalance rows by table partition, coalescing small partitions and splitting large ones across tasks."""
        if self.version().period == "all":
            return df
        return (
            with_columns(df, period=self.partition_formula())
            .hint("rebalance", "period")
            .drop("period")
        )

    def replace(
        self,
        df: DataFrame,
        txn: WriterTransaction | None = None,
        progress: Mapping[str, int] | None = None,
        gathered: bool = False,
    ) -> None:
        """Overwrite the whole table with ``df``, recording ``progress`` in the same commit."""
        base = self.version()
        if not base.has_taken(txn):
            self._commit(
                base,
                self._write(base, df if gathered else self.gather(df)),
                txn,
                progress,
            )

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df``, which should be few."""
        base = self.version()
        self._commit(base, base.writes | self._write(base, df))

    def append(self, df: DataFrame, txn: WriterTransaction | None = None) -> None:
        """Append rows whose keys are known to be new. They should span few partitions or be rebalanced with ``gather``."""
        base = self.version()
        if not base.has_taken(txn):
            self._commit(base, _append_writes(base.writes, self._write(base, df)), txn)

    def merge(
        self,
        source_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        txn: WriterTransaction | None = None,
        also: Collection[int] = (),
        among: KeyBloomFilter | None = None,
        shuffles: bool = False,
    ) -> None:
        """Rewrite the partitions present in ``source_df`` or listed in ``also`` as ``merge_fn(target_df, source_df)``.

        Result rows that belong to other partitions are appended there. ``among`` is an optional Bloom filter that
        must contain every source key: only matching target rows are merged, and the rest are copied without a
        shuffle. Set ``shuffles`` if ``merge_fn`` already shuffles its output into well-sized tasks; the rebalance is
        then skipped when few partitions are affected.
        """
        base = self.version()
        if base.has_taken(txn):
            return
        affected_partitions = {*self.partitions_of(source_df), *also}
        target_df = self._read(base, affected_partitions)
        new_writes = {}
        if affected_partitions:
            merged_df = merge_fn(
                among.candidates(target_df) if among else target_df, source_df
            )
            merged_df = (
                merged_df
                if shuffles and len(affected_partitions) <= FILES_PER_TASK
                else self.gather(merged_df)
            )
            new_writes = self._write(
                base,
                merged_df.unionByName(among.others(target_df)) if among else merged_df,
            )
        unchanged_writes = {
            partition: ids
            for partition, ids in base.writes.items()
            if partition not in affected_partitions
        }
        self._commit(base, _append_writes(unchanged_writes, new_writes), txn)

    def upsert(self, df: DataFrame, among: KeyBloomFilter | None = None) -> None:
        """Update rows with matching keys and insert the rest. Keys must be unique and non-null.

        ``df`` is evaluated more than once, so checkpoint it first if it is expensive. For ``among``, see ``merge``.
        """
        df = self._conform(df)
        self.merge(
            df,
            lambda target, source: target.join(source, self.keys, "anti").unionByName(
                source
            ),
            among=among,
        )

    def unused_folders(self) -> list[str]:
        """List directories left by earlier versions or failed writes. Call only while no job is writing."""
        write_ids = self._data.names()
        paths = {
            f"{self._data.path}/{write_id}/{name}"
            for write_id in write_ids
            for name in self._data.names(write_id)
        }
        return sorted(paths.difference(self._folders(self.version())))

    def _load(self, version_number: int) -> TableVersion:
        metadata = json.loads(
            self._versions.read_text(_version_filename(version_number))
        )
        return TableVersion(
            **metadata
            | {
                "writes": {
                    int(partition): ids for partition, ids in metadata["writes"].items()
                }
            }
        )

    def _folders(
        self, version: TableVersion, partitions: Collection[int] | None = None
    ) -> list[str]:
        return [
            f"{self._data.path}/{write_id}/period={partition}"
            for partition, ids in version.writes.items()
            if partitions is None or partition in partitions
            for write_id in ids
        ]

    def _read(
        self, version: TableVersion, partitions: Collection[int] | None
    ) -> DataFrame:
        paths = self._folders(version, partitions)
        return (
            self.spark.read.schema(self.schema).parquet(*paths)
            if paths
            else empty_dataframe(self.spark, self.schema)
        )

    def _conform(self, df: DataFrame) -> DataFrame:
        require_columns(df.schema, self.schema, self.path)
        return df.selectExpr(*self.schema.names)

    def _write(self, base: TableVersion, df: DataFrame) -> dict[int, list[str]]:
        write_id = uuid.uuid4().hex
        df = with_columns(self._conform(df), period=self.partition_formula())
        if base.period != "all":
            # Spark already sorts by partition on write; also sorting by key lets readers skip row groups.
            df = df.sortWithinPartitions("period", *self.keys)
        df.write.options(**_COMPRESSION).partitionBy("period").parquet(
            f"{self._data.path}/{write_id}"
        )
        return {
            int(name.removeprefix("period=")): [write_id]
            for name in self._data.names(write_id)
        }

    def _commit(
        self,
        base: TableVersion,
        writes: dict[int, list[str]],
        txn: WriterTransaction | None = None,
        progress: Mapping[str, int] | None = None,
    ) -> None:
        """Commit the next version, failing if another writer has committed since ``base``."""
        progress = {
            **base.progress,
            **(progress or {}),
            **({txn.writer: txn.number} if txn else {}),
        }
        origins = base.origins | ({txn.writer: txn.origin} if txn else {})
        version = TableVersion(base.period, base.number + 1, writes, progress, origins)
        self._versions.publish_text(
            _version_filename(version.number), json.dumps(asdict(version))
        )


def partition_id_expr(date_column: str | None, period: str) -> str:
    """Return the SQL expression that maps a date column to the partition ID of its calendar period."""
    if period == "all":
        return "0"
    return f"coalesce(int((year({date_column}) * 10000L + month({date_column}) * 100 + day({date_column})) DIV {PERIODS[period]}), 0)"


def _append_writes(
    writes: dict[int, list[str]], new_writes: dict[int, list[str]]
) -> dict[int, list[str]]:
    return writes | {
        partition: writes.get(partition, []) + ids
        for partition, ids in new_writes.items()
    }


def _version_filename(version_number: int) -> str:
    return f"{version_number:010d}.json"
