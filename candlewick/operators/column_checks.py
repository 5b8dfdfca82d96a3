"""User-defined not-null and uniqueness checks on arbitrary tables and columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, struct

from candlewick.functions.formulas import (
    with_columns,
    explode_structs,
    aggregate_by,
    union_all,
)
from candlewick.operators.skew import (
    build_hot_key_condition,
    salted_join,
    estimate_num_partitions,
)
from candlewick.runtime import checkpoint

CHECK_NAMES = ("not_null", "unique")

# Approximate sample size for hot key detection. Sampling only affects partitioning; every row is still counted.
_PROBE_ROWS = 100_000


class Check(NamedTuple):
    """A column check: ``not_null`` fails rows with a null in any checked column, ``unique`` rows with duplicate values.

    NaN and blank strings are not null. Nulls compare equal, and strings must match exactly.
    """

    table: str
    name: str
    columns: Sequence[str]


@dataclass(frozen=True)
class CheckReport:
    """The overall pass/fail result and a ``summary`` with one row per check, including passing checks."""

    passed: bool
    summary: DataFrame
    tables: Mapping[str, DataFrame]

    def failing_rows(self, check: Check) -> DataFrame:
        """Return the rows that fail the check, including duplicates."""
        df = self.tables[check.table]
        if check.name == "not_null":
            return df.filter(_has_null(check))
        keyed = df.select(_key_struct(check), struct("*").alias("whole"))
        duplicate_keys = checkpoint(_find_duplicate_keys(df, check))
        # Exact duplicates have no distinguishing column, so salt by input partition ID.
        keyed = with_columns(keyed, origin="spark_partition_id()")
        return salted_join(
            keyed,
            duplicate_keys,
            ["key"],
            "semi",
            spread_by="origin",
            sizes=duplicate_keys,
        ).select("whole.*")


def run_declared_checks(
    tables: Mapping[str, DataFrame], declarations: Iterable[Sequence]
) -> CheckReport:
    """Run every check, given as (table, name, columns), without stopping at the first failure.

    ``failures`` counts rows for ``not_null`` and duplicate keys for ``unique``; ``failing_rows`` always counts rows.
    All null checks on a table share one scan. A declaration with an unknown table, column or check raises
    ``ValueError`` before any data is read.
    """
    checks = list(
        dict.fromkeys(
            _validate_check(Check(*declaration), tables) for declaration in declarations
        )
    )
    if not checks:
        raise ValueError("declare at least one check")
    counts = []
    for table in dict.fromkeys(check.table for check in checks):
        table_checks = {
            check_id: check
            for check_id, check in enumerate(checks)
            if check.table == table
        }
        null_counts = {
            f"nulls_{check_id}": f"count_if({_has_null(check) if check.name == 'not_null' else 'false'})"
            for check_id, check in table_checks.items()
        }
        result_structs = (
            f"struct({i} AS number, checked_rows, nulls_{i} AS failures, nulls_{i} AS failing_rows)"
            for i in table_checks
        )
        counts.append(
            aggregate_by(
                tables[table], [], checked_rows="count(*)", **null_counts
            ).selectExpr(explode_structs(result_structs))
        )
        counts += [
            _find_duplicate_keys(tables[table], check).selectExpr(
                f"{check_id} AS number", "1L AS failures", "count AS failing_rows"
            )
            for check_id, check in table_checks.items()
            if check.name == "unique"
        ]

    sums = {
        name: f"sum({name})" for name in ("checked_rows", "failures", "failing_rows")
    }
    check_metadata = lit(
        [[check.table, check.name, ",".join(check.columns)] for check in checks]
    )[col("number")]
    metadata_columns = (
        check_metadata[i].alias(name)
        for i, name in enumerate(("table_name", "check_name", "column_names"))
    )
    totals = aggregate_by(union_all(counts), ["number"], **sums)
    summary = checkpoint(
        totals.select(*metadata_columns, *sums, expr("failures = 0 AS passed"))
    )
    return CheckReport(summary.filter("NOT passed").isEmpty(), summary, tables)


def _validate_check(check: Check, tables: Mapping[str, DataFrame]) -> Check:
    columns = (
        (check.columns,) if isinstance(check.columns, str) else tuple(check.columns)
    )
    if check.table not in tables:
        raise ValueError(f"unknown table {check.table!r}")
    if check.name not in CHECK_NAMES:
        raise ValueError(
            f"unknown check {check.name!r}; there are {' and '.join(CHECK_NAMES)}"
        )
    if not columns or not set(columns) <= set(tables[check.table].columns):
        raise ValueError(
            f"unknown column among {list(columns)}; {check.table} has {tables[check.table].columns}"
        )
    return check._replace(columns=columns)


def _quote_columns(check: Check) -> list[str]:
    return ["`" + column.replace("`", "``") + "`" for column in check.columns]


def _has_null(check: Check) -> str:
    return " OR ".join(f"{column} IS NULL" for column in _quote_columns(check))


def _key_struct(check: Check) -> Column:
    return struct(*_quote_columns(check)).alias("key")


def _find_duplicate_keys(df: DataFrame, check: Check) -> DataFrame:
    """Return duplicate keys with counts. Hot keys are aggregated map-side, the rest in partitions of bounded size."""
    keys = df.select(_key_struct(check))
    row_count = df.count()
    is_hot = (
        build_hot_key_condition(keys.sample(_PROBE_ROWS / row_count, seed=0), ["key"])
        if row_count > _PROBE_ROWS
        else "false"
    )
    non_hot_keys = keys.filter(f"NOT ({is_hot})").repartition(
        estimate_num_partitions(df.sparkSession, row_count), "key"
    )
    return union_all(
        part.groupBy("key").count() for part in (keys.filter(is_hot), non_hot_keys)
    ).filter("count > 1")
