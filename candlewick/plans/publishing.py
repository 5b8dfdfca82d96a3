"""Jobs that validate the indicator tables and record them, or any other table, in SCD Type 2 snapshots."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from candlewick.functions.formulas import with_columns, empty_dataframe, aggregate_by
from candlewick.operators import checks, snapshots
from candlewick.operators.key_filter import KeyBloomFilter
from candlewick.runtime import run_in_parallel
from candlewick.sources.history import HistoryTable
from candlewick.sources.store import TableStore
from candlewick.sources.table import WriterTransaction, Table

SNAPSHOT_KEY = ("date", "symbol")

# Progress key under which a snapshot records the last processed version of its indicator table.
_SOURCE_VERSION = "source_version"


class KeyCheckError(RuntimeError):
    """Raised when an indicator table has null or duplicate keys."""

    def __init__(self, store: TableStore) -> None:
        super().__init__(
            f"key checks failed; the keys are listed in {store.failing_keys.path}"
        )


@dataclass(frozen=True)
class CheckResult:
    """The overall pass/fail status, one summary row per model and check, and the failing keys."""

    passed: bool
    summary: DataFrame
    failing_keys: DataFrame


def run_checks(
    store: TableStore, tables: Mapping[str, DataFrame] | None = None
) -> CheckResult:
    """Run the three key checks on each table (default: the five indicator tables) and store the failing keys."""
    tables = tables or {
        model: table.read() for model, table in store.indicators.items()
    }
    if not checks.all_keys_valid(tables):
        store.failing_keys.replace(checks.failing_keys(tables))
    elif store.failing_keys.partitions():
        store.failing_keys.replace(
            empty_dataframe(store.spark, store.failing_keys.schema)
        )
    return get_last_check_result(store)


def get_last_check_result(store: TableStore) -> CheckResult:
    """Return the result of the most recent checks, derived from the stored failing keys."""
    failing_df = store.failing_keys.read()
    return CheckResult(
        not store.failing_keys.partitions(),
        checks.summarise_checks(failing_df, store.indicators),
        failing_df,
    )


def take_snapshot(
    history: Table, df: DataFrame, keys: Sequence[str], clock: str
) -> None:
    """Merge rows into an SCD Type 2 table: a new key opens a version, and a later ``clock`` supersedes the open one.

    Open versions must be partitioned by a key column or unpartitioned. A ``HistoryTable`` never rewrites closed ones.
    """
    history.merge(
        snapshots.to_scd_versions(df, keys, clock),
        partial(snapshots.advance, keys=keys),
    )


def merge_into_history(
    history: HistoryTable,
    df: DataFrame,
    keys: Sequence[str],
    clock: str,
    order: Sequence[str],
) -> None:
    """Like ``take_snapshot``, but accept out-of-order rows. Closed versions are read only for late-arriving rows."""
    incoming_df = snapshots.to_scd_versions(df, keys, clock)
    affected_partitions = history.closed_after(
        df.selectExpr(f"min({clock})").first()[0] or dt.date.max
    )
    if affected_partitions:
        closed_df = history.read(affected_partitions).join(
            aggregate_by(df, keys, arrived=f"min({clock})"), list(keys)
        )
        affected_partitions = history.partitions_of(
            closed_df.filter("arrived < valid_to")
        )
    history.merge(
        incoming_df,
        partial(snapshots.slot_in, keys=keys, order=order),
        also=affected_partitions,
    )


def publish(store: TableStore) -> None:
    """Validate the five indicator tables and, only if all 15 checks pass, append their new keys to the snapshots.

    Each key belongs to one partition, so partitions unchanged since they last passed skip both steps. Snapshots are
    versioned by the key's own date, which never changes, so existing keys are never updated and nothing is rewritten.
    Partitions missing from a snapshot are copied as is. In the others, only potentially new rows are shuffled.
    """
    new_dfs = {}
    updated_dfs = {}
    snapshot_dfs = {}
    transactions = {}
    for model, table in store.indicators.items():
        snapshot = store.snapshots[model]
        transactions[model] = WriterTransaction(_SOURCE_VERSION, table.version().number)
        changed_partitions = set(
            table.partitions_changed_since(
                snapshot.version().progress.get(_SOURCE_VERSION, 0)
            )
        )
        same_partitioning = snapshot.version().period == table.version().period
        overlapping = (
            changed_partitions.intersection(snapshot.partitions())
            if same_partitioning
            else changed_partitions
        )
        new_dfs[model], updated_dfs[model] = table.read(
            changed_partitions - overlapping
        ), table.read(overlapping)
        if overlapping:
            snapshot_dfs[model] = snapshot.read(
                overlapping if same_partitioning else None
            )

    if not run_checks(
        store,
        {model: df.unionByName(updated_dfs[model]) for model, df in new_dfs.items()},
    ).passed:
        raise KeyCheckError(store)
    key_filter = (
        KeyBloomFilter(
            checks.find_missing_keys(snapshot_dfs, updated_dfs), SNAPSHOT_KEY
        )
        if snapshot_dfs
        else None
    )

    def append_new_keys(model: str, snapshot: Table) -> None:
        new_df = new_dfs[model]
        if model in snapshot_dfs:
            inserts_df = key_filter.candidates(updated_dfs[model]).join(
                key_filter.candidates(snapshot_dfs[model]), [*SNAPSHOT_KEY], "anti"
            )
            new_df = new_df.unionByName(snapshot.gather(inserts_df))
        snapshot.append(
            snapshots.to_scd_versions(
                with_columns(new_df, updated_at="date"), SNAPSHOT_KEY, "date"
            ),
            transactions[model],
        )

    run_in_parallel(
        store.spark,
        (partial(append_new_keys, *item) for item in store.snapshots.items()),
    )
