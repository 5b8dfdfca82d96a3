"""Helpers for building SQL expressions and window clauses and applying them to DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class SeriesSpec:
    """The partition keys that identify a time series and the columns that uniquely order its rows."""

    keys: tuple[str, ...]
    order: tuple[str, ...]

    def over(self, rows: int | None = None) -> str:
        """Return an ordered window, optionally limited to the current row and up to ``rows - 1`` preceding rows."""
        return self._window("" if rows is None else f"ROWS {rows - 1} PRECEDING")

    def so_far(self) -> str:
        """Return a cumulative window over the current row and all preceding rows."""
        return self._window("ROWS UNBOUNDED PRECEDING")

    def ahead(self, rows: int) -> str:
        """Return a window over up to ``rows`` following rows, excluding the current row."""
        return self._window(f"ROWS BETWEEN 1 FOLLOWING AND {rows} FOLLOWING")

    def around(self, rows: int) -> str:
        """Return a window centred on the current row, with up to ``rows`` rows on either side."""
        return self._window(f"ROWS BETWEEN {rows} PRECEDING AND {rows} FOLLOWING")

    def newest_first(self) -> SeriesSpec:
        """Return a copy of this spec with descending sort order."""
        return SeriesSpec(self.keys, tuple(f"{column} DESC" for column in self.order))

    def _window(self, frame: str) -> str:
        return f"OVER (PARTITION BY {', '.join(self.keys)} ORDER BY {', '.join(self.order)} {frame})"


# Each symbol has one bar per day, so window partition size is bounded by the date range, not the table size.
DAILY_SERIES = SeriesSpec(("symbol",), ("date",))


def with_columns(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns using SQL expressions over the existing columns."""
    return rows.withColumns({name: F.expr(expr) for name, expr in expressions.items()})


def named_struct(fields: Mapping[str, str | int]) -> str:
    """Build a struct from a mapping of field names to SQL expressions."""
    return f"struct({', '.join(f'{expr} AS {name}' for name, expr in fields.items())})"


def explode_structs(structs: Iterable[str]) -> str:
    """Explode structs with the same schema into one row each, with their fields as columns."""
    return f"inline(array({', '.join(structs)}))"


def first_matching_condition(conditions: Mapping[str, str]) -> str:
    """Build a CASE expression that returns the name of the first true condition, or null."""
    cases = " ".join(
        f"WHEN {condition} THEN '{name}'" for name, condition in conditions.items()
    )
    return f"CASE {cases} END"


def explode_matching_conditions(
    rows: DataFrame, output_column: str, conditions: Mapping[str, str]
) -> DataFrame:
    """Emit each row once per matching condition, with the condition's name in ``output_column``."""
    name_exprs = ", ".join(
        f"if({condition}, '{name}', NULL)" for name, condition in conditions.items()
    )
    return rows.selectExpr(
        "*", f"explode(array({name_exprs})) AS {output_column}"
    ).filter(f"{output_column} IS NOT NULL")


def aggregate_by(
    rows: DataFrame, keys: Sequence[str], /, **aggregates: str
) -> DataFrame:
    """Compute SQL aggregate expressions grouped by ``keys``, or globally if ``keys`` is empty."""
    return rows.groupBy(*keys).agg(
        *(F.expr(f"{expr} AS {name}") for name, expr in aggregates.items())
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can eliminate joins and unions with it."""
    null_columns = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    )
    return spark.sql(f"SELECT {', '.join(null_columns)} WHERE false")
