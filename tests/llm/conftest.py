"""Shared fixtures for the corpus tests."""

from __future__ import annotations

import re

import pytest


@pytest.fixture
def sql_only(spark, monkeypatch):
    """Return a function asserting that a result's plan and all checkpointed plans have no Python UDFs or keyless joins."""
    dataframe_cls, plans = type(spark.range(0)), []
    original_checkpoint = dataframe_cls.checkpoint

    def record_plan(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return df

    def assert_sql_only(result_df):
        record_plan(result_df)
        assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", "".join(plans))
        return result_df

    monkeypatch.setattr(
        dataframe_cls, "checkpoint", lambda df: original_checkpoint(record_plan(df))
    )
    return assert_sql_only
