"""Parse downloaded CSV price history files, where each input row holds one file's content.

Spark's CSV reader accepts input that must be rejected here (quotes, padding, exponents, missing fields) and loses
line numbers, so lines are split and validated against the declared layout with built-in string functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlewick.functions.formulas import (
    with_columns,
    first_matching_condition,
    aggregate_by,
)
from candlewick.schemas import FILE_BARS, MEASURES, REJECTED_LINES

# Canonical field names, in CSV column order.
FIELDS = ("date", "open", "high", "low", "close", "volume", "dividends", "stock_splits")
HEADER_START = "Date,"

_DATE_START = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_NUMBER_OR_MISSING = r"\A(-?[0-9]+(\.[0-9]+)?|NaN|)\z"


def read_downloads(spark: SparkSession, download_dir: str) -> DataFrame:
    """Recursively read the ``<symbol>.csv`` files in a directory as rows of the ``price_files`` table.

    The modification time is used as the download time, so a rewritten file gets a new ``file_id``.
    """
    files_df = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter="*.csv", recursiveFileLookup=True)
        .load(download_dir)
    )
    return files_df.selectExpr(
        "xxhash64(path, modificationTime) AS file_id",
        r"regexp_extract(path, r'([^/]*)\.csv\z') AS symbol",
        "modificationTime AS fetched_at",
        "make_valid_utf8(string(content)) AS content",
    )


def parse_lines(files_df: DataFrame) -> DataFrame:
    """Deduplicate files and parse them into one row per line. Null or empty content yields one empty line.

    ``is_data`` is false for empty lines and headers. A data line has either a rejection ``reason`` or typed
    values. Its date is the local date as written; any trailing time and UTC offset are ignored.
    """
    lines_df = files_df.dropDuplicates(["file_id"]).selectExpr(
        "file_id",
        "symbol",
        "fetched_at",
        r"posexplode(split(coalesce(content, ''), '\n')) AS (position, line)",
    )
    lines_df = with_columns(
        lines_df,
        line_no="position + 1",
        raw_line=r"if(endswith(line, '\r'), left(line, len(line) - 1), line)",
    )
    lines_df = with_columns(
        lines_df,
        fields="split(raw_line, ',')",
        is_data=f"raw_line != '' AND NOT startswith(raw_line, '{HEADER_START}')",
    )
    lines_df = with_columns(
        lines_df,
        date=f"if({_field('date')} RLIKE r'{_DATE_START}', try_cast(left({_field('date')}, 10) AS DATE), NULL)",
        **{
            name: f"if({_field(name)} IN ('', 'NaN'), NULL, try_cast({_field(name)} AS DOUBLE))"
            for name in MEASURES
        },
    )
    rejection_rules = {
        "no_symbol": "symbol IS NULL",
        "field_count": f"size(fields) != {len(FIELDS)}",
        "bad_date": "date IS NULL",
        "bad_number": " OR ".join(
            f"{_field(name)} NOT RLIKE r'{_NUMBER_OR_MISSING}'" for name in MEASURES
        ),
    }
    return with_columns(
        lines_df, reason=first_matching_condition(rejection_rules)
    ).drop("position", "line", "fields")


def good_lines(lines_df: DataFrame) -> DataFrame:
    """Return the valid data lines as typed, unrounded bars with their download timestamp."""
    return lines_df.filter("is_data AND reason IS NULL").selectExpr(
        *FILE_BARS.names, "fetched_at"
    )


def rejected_lines(lines_df: DataFrame) -> DataFrame:
    """Return the invalid data lines with their location, rejection reason and raw text."""
    return lines_df.filter("is_data AND reason IS NOT NULL").selectExpr(
        *REJECTED_LINES.names
    )


def manifest(lines_df: DataFrame) -> DataFrame:
    """Return the valid and rejected line counts and the date range of each file, including empty files."""
    return aggregate_by(
        with_columns(lines_df, good_date="if(is_data AND reason IS NULL, date, NULL)"),
        ["file_id", "symbol"],
        good_lines="count(good_date)",
        rejected_lines="count_if(is_data AND reason IS NOT NULL)",
        first_date="min(good_date)",
        last_date="max(good_date)",
    )


def _field(name: str) -> str:
    return f"get(fields, {FIELDS.index(name)})"
