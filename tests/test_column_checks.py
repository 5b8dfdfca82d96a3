"""Tests for declarative data quality checks on tables and columns."""

from __future__ import annotations

import pytest

from candlewick.operators.column_checks import Check, run_declared_checks
from tests.comparison import collect_sorted_rows
from tests.markets import NAN


@pytest.fixture(scope="module")
def tables(spark):
    rows = [
        (1, "a", NAN),
        (2, "a ", 1.0),
        (3, "A", None),
        (4, "", 1.0),
        (5, None, 1.0),
        (6, None, 1.0),
        (7, None, 2.0),
    ]
    quotes_df = spark.createDataFrame(
        rows, "count int, `the.name` string, price double"
    )
    return {"quotes": quotes_df, "empty": quotes_df.filter("false")}


def test_reports_counts_and_failing_rows_per_check(tables):
    not_null_check = Check("quotes", "not_null", ["price"])
    unique_check = Check("quotes", "unique", ["the.name", "price"])
    other_checks = [
        ("quotes", "not_null", "the.name"),
        ("quotes", "unique", ["count"]),
        ("empty", "unique", ["price"]),
    ]
    report = run_declared_checks(
        tables, [not_null_check, unique_check, *other_checks, not_null_check]
    )
    assert not report.passed
    assert collect_sorted_rows(report.summary) == [
        ("empty", "unique", "price", 0, 0, 0, True),
        ("quotes", "not_null", "price", 7, 1, 1, False),
        ("quotes", "not_null", "the.name", 7, 3, 3, False),
        ("quotes", "unique", "count", 7, 0, 0, True),
        ("quotes", "unique", "the.name,price", 7, 1, 2, False),
    ]
    assert collect_sorted_rows(report.failing_rows(not_null_check)) == [(3, "A", None)]
    assert collect_sorted_rows(report.failing_rows(unique_check)) == [
        (5, None, 1.0),
        (6, None, 1.0),
    ]
    assert run_declared_checks(tables, other_checks[1:]).passed


@pytest.mark.parametrize(
    ("declaration", "unknown"),
    [
        (("other", "unique", ["price"]), "table"),
        (("quotes", "odd", ["price"]), "check"),
        (("quotes", "unique", ["cost"]), "column"),
    ],
)
def test_rejects_invalid_check_declaration(tables, declaration, unknown):
    with pytest.raises(ValueError, match=f"unknown {unknown}"):
        run_declared_checks(tables, [declaration])
