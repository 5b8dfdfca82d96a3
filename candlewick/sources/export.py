"""Export the indicators in parallel as a globally sorted, row-numbered CSV dataset for reporting tools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, desc

from candlewick.functions.formulas import with_columns
from candlewick.runtime import checkpoint
from candlewick.schemas import INDICATOR_EXPORT, WIDE_COLUMNS

# Spark pads part file numbers to five digits; beyond that, file names no longer sort in order.
MAX_FILES = 100_000

# The lower 33 bits of monotonically_increasing_id() are the row index within the partition.
_ROW_IN_PARTITION = f"monotonically_increasing_id() & {2**33 - 1}"

# RFC 4180 quoting, with whitespace preserved.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_indicator_export(df: DataFrame, path: str, files: int | None = None) -> None:
    """Write CSV files to a new directory, sorted by date descending, then symbol, and numbered by ``row_no``.

    The output is range-partitioned, so the sort order and row numbers continue across files in file name order.
    Spark chooses the number of files unless ``files`` is given.
    """
    sort_cols = (desc("date"), asc("symbol"))
    # Range partitioning makes an extra pass to sample the input; checkpoint to avoid recomputing it.
    df = checkpoint(df)
    partitioned_df = (
        df.repartitionByRange(files, *sort_cols)
        if files
        else df.repartitionByRange(*sort_cols)
    )
    indexed_df = with_columns(
        partitioned_df.sortWithinPartitions(*sort_cols),
        file_no="spark_partition_id()",
        place=_ROW_IN_PARTITION,
    )
    # Range boundaries are sampled, so checkpoint to make the count and the write see the same partitions.
    indexed_df = checkpoint(indexed_df)

    row_counts = dict(indexed_df.groupBy("file_no").count().collect())
    if max(row_counts, default=0) >= MAX_FILES:
        raise ValueError(f"an export holds at most {MAX_FILES} files; ask for fewer")
    row_offsets = [1]
    for file_no in range(max(row_counts, default=0)):
        row_offsets.append(row_offsets[-1] + row_counts.get(file_no, 0))

    row_no_expr = f"array({', '.join(f'{offset}L' for offset in row_offsets)})[file_no] + place AS row_no"
    indexed_df.selectExpr(row_no_expr, *WIDE_COLUMNS).write.options(
        **_CSV_OPTIONS, maxRecordsPerFile=0
    ).csv(path)


def read_indicator_export(spark: SparkSession, path: str) -> DataFrame:
    """Read an indicator export, failing on a header mismatch or a malformed row."""
    strict_options = {"multiLine": True, "enforceSchema": False, "mode": "FAILFAST"}
    df = (
        spark.read.schema(INDICATOR_EXPORT)
        .options(**_CSV_OPTIONS, **strict_options)
        .csv(path)
    )
    # The CSV reader parses empty strings as null. Symbols are never null, so restore the empty string.
    return df.fillna({"symbol": ""})
