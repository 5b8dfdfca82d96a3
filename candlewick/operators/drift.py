"""Detect drift between stored indicator tables and values recomputed from the current prices."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from candlewick.functions.calendar import date_block_id
from candlewick.functions.formulas import (
    with_columns,
    first_matching_condition,
    explode_structs,
    aggregate_by,
    union_all,
)
from candlewick.functions.numbers import differs, is_finite
from candlewick.operators.key_filter import KeyBloomFilter
from candlewick.schemas import (
    BAR_KEY,
    INDICATORS,
    MODEL_INDICATOR,
    MODEL_VALUES,
    MODELS,
)

# An audit first compares each symbol's rows in 32-day blocks.
_DATE_BLOCK = date_block_id("date", bits=5)


def compute_watermarks_and_backlog(
    stored: DataFrame, delivered: DataFrame
) -> DataFrame:
    """Return each symbol's watermarks and the number of new keys that the global watermark would load or skip."""
    keys = union_all(
        [
            stored.selectExpr(*BAR_KEY, "true AS known"),
            delivered.selectExpr(*BAR_KEY, "false AS known"),
        ]
    )
    keys = _with_global_watermark(
        aggregate_by(keys, BAR_KEY, known="max(known)"), stored
    )
    return aggregate_by(
        with_columns(keys, due="mark IS NULL OR date > mark"),
        ["symbol"],
        global_mark="max(mark)",
        stored_mark="max(if(known, date, NULL))",
        loaded_mark="max(date)",
        rows_due="count_if(NOT known AND due)",
        rows_skipped="count_if(NOT known AND NOT due)",
    )


def filter_after_global_watermark(df: DataFrame, stored: DataFrame) -> DataFrame:
    """Return rows after the latest date in ``stored``, or all rows if ``stored`` is empty."""
    return (
        _with_global_watermark(df, stored)
        .filter("mark IS NULL OR date > mark")
        .drop("mark")
    )


def find_required_upserts(
    expected: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return expected rows that are missing or stale in any table, with an 'insert' or 'update' action."""
    joined, update_conditions = expected, []
    for model, df in tables.items():
        columns = ("close", *MODELS[model])
        stored = df.selectExpr(*BAR_KEY, f"struct({', '.join(columns)}) AS in_{model}")
        joined = joined.join(stored, list(BAR_KEY), "left")
        update_conditions += [
            f"in_{model} IS NULL",
            *(differs(column, f"in_{model}.{column}") for column in columns),
        ]
    actions = {
        "insert": " AND ".join(f"in_{model} IS NULL" for model in tables),
        "update": " OR ".join(update_conditions),
    }
    changes = joined.selectExpr(
        "date",
        "symbol",
        f"{first_matching_condition(actions)} AS action",
        "close",
        *MODEL_VALUES,
    )
    return changes.filter("action IS NOT NULL")


def audit_drift(stored: DataFrame, expected: DataFrame) -> DataFrame:
    """Count the expected rows that are missing or stale in the stored indicators, per model and symbol."""
    stored_indicators = stored.selectExpr(
        *BAR_KEY, f"struct({', '.join(INDICATORS)}) AS kept"
    )
    audit_exprs = {f"{model}_audit": f"""struct(
            count(*) AS expected_rows,
            count_if(kept IS NULL) AS missing_rows,
            count_if(kept IS NOT NULL AND {differs(column, f"kept.{column}")}) AS stale_rows,
            min(if(kept IS NULL OR {differs(column, f"kept.{column}")}, date, NULL)) AS first_drift_date
        )""" for model, column in MODEL_INDICATOR.items()}
    by_symbol = aggregate_by(
        expected.join(stored_indicators, list(BAR_KEY), "left"),
        ["symbol"],
        **audit_exprs,
    )
    by_model = by_symbol.toDF("symbol", *MODELS).unpivot(
        "symbol", list(MODELS), "model", "audit"
    )
    return by_model.selectExpr("model", "symbol", "audit.*")


def find_discrepancies(
    expected: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return 'missing', 'orphan' and 'stale' findings per table, key and column, with stored and expected values.

    Each table is compared on the value columns it shares with ``expected``. Checksums are computed eagerly over all
    rows to find the date blocks where any table differs, so only rows from those blocks need to be shuffled.
    """
    value_columns = ["close", *MODEL_VALUES]
    columns_by_table = {
        name: [column for column in value_columns if column in df.columns]
        for name, df in tables.items()
    }
    sources = {"expected": (expected, value_columns)} | {
        name: (tables[name], columns_by_table[name]) for name in tables
    }
    mismatch_filter = KeyBloomFilter(
        _find_mismatched_blocks(expected, tables, columns_by_table),
        ["symbol", _DATE_BLOCK],
    )
    candidates = union_all(
        mismatch_filter.candidates(df).selectExpr(
            *BAR_KEY, f"{source_id} AS side", f"array({', '.join(columns)}) AS held"
        )
        for source_id, (df, columns) in enumerate(sources.values())
    )
    pivot_exprs = {}
    for source_id, (name, (_, columns)) in enumerate(sources.items()):
        pivot_exprs[f"in_{name}"] = f"bool_or(side = {source_id})"
        for index, column in enumerate(columns):
            pivot_exprs[f"{name}_{column}"] = (
                f"max(if(side = {source_id}, get(held, {index}), NULL))"
            )
    comparison_structs = (
        f"""struct('{name}' AS table_name, '{column}' AS column_name, in_{name} AS in_table,
            {name}_{column} AS stored_value, expected_{column} AS expected_value)"""
        for name, columns in columns_by_table.items()
        for column in columns
    )
    pivoted = aggregate_by(candidates.repartition(*BAR_KEY), BAR_KEY, **pivot_exprs)
    presence_rules = {
        "missing": "in_expected AND NOT in_table",
        "orphan": "in_table AND NOT in_expected",
    }
    finding = first_matching_condition(
        presence_rules | {"stale": differs("stored_value", "expected_value")}
    )
    classified = with_columns(
        pivoted.selectExpr(
            *BAR_KEY, "in_expected", explode_structs(comparison_structs)
        ),
        finding=finding,
    )
    columns = (
        "table_name",
        "date",
        "symbol",
        "column_name",
        "finding",
        "stored_value",
        "expected_value",
    )
    return classified.filter("finding IS NOT NULL").select(*columns)


def _find_mismatched_blocks(
    expected: DataFrame,
    tables: Mapping[str, DataFrame],
    columns_by_table: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Return a symbol and date for each block whose stored and expected rows differ in either of two checksums."""

    def checksum_expr(name: str, seed: int) -> str:
        # xxhash64 skips nulls, so hash a null flag per column too. Truncate to 48 bits to leave headroom for the sums.
        hash_inputs = ", ".join(
            f"{column} IS NULL, {column}"
            for column in ("date", *columns_by_table[name])
        )
        return f"shiftright(xxhash64({seed}, '{name}', {hash_inputs}), 16)"

    def compute_signed_checksums(
        df: DataFrame, table_names: Sequence[str], sign: int
    ) -> DataFrame:
        sums = (
            f"{sign} * ({' + '.join(checksum_expr(name, seed) for name in table_names)}) AS sum_{seed}"
            for seed in (0, 1)
        )
        # NaN and infinite values always count as mismatches, even against themselves.
        all_finite = " AND ".join(
            dict.fromkeys(
                is_finite(column)
                for name in table_names
                for column in columns_by_table[name]
            )
        )
        return df.selectExpr(
            *BAR_KEY,
            f"{_DATE_BLOCK} AS stretch",
            *sums,
            f"NOT ({all_finite or 'true'}) AS odd",
        )

    checksums = union_all(
        [
            compute_signed_checksums(expected, list(tables), -1),
            *(compute_signed_checksums(tables[name], [name], 1) for name in tables),
        ]
    )
    is_mismatched = (
        "bool_or(odd) OR NOT (try_sum(sum_0) <=> 0 AND try_sum(sum_1) <=> 0)"
    )
    return aggregate_by(
        checksums, ["symbol", "stretch"], date="min(date)", unequal=is_mismatched
    ).filter("unequal")


def _with_global_watermark(df: DataFrame, stored: DataFrame) -> DataFrame:
    return df.withColumn("mark", stored.selectExpr("max(date)").scalar())
