"""SCD Type 2 history: each version of a key is valid from its effective time until the next version's."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from candlewick.functions.formulas import SeriesSpec, with_columns, union_all
from candlewick.operators.skew import get_latest_per_key


def to_scd_versions(df: DataFrame, keys: Sequence[str], time_column: str) -> DataFrame:
    """Convert rows to open SCD versions. ``scd_id`` is the MD5 of the keys (in order), '|' and ``time_column``."""
    key_exprs = ", ".join(f"string({key})" for key in keys)
    return with_columns(
        df,
        valid_from=time_column,
        valid_to=f"CAST(NULL AS {df.schema[time_column].dataType.simpleString()})",
        scd_id=f"md5(concat({key_exprs}, '|', string({time_column})))",
    )


def advance(history: DataFrame, arrivals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Append incoming versions newer than their key's latest stored version, and close the versions they supersede.

    Other incoming versions are ignored, so replays are idempotent. Keys with no incoming version stay open.
    """
    combined = union_all([with_columns(history, stored_from="valid_from"), arrivals])
    combined = with_columns(
        combined, open_since=f"max(stored_from) OVER (PARTITION BY {', '.join(keys)})"
    )
    versions = combined.filter(
        "stored_from IS NOT NULL OR open_since IS NULL OR valid_from > open_since"
    )
    return _close_superseded(versions.drop("stored_from", "open_since"), keys)


def slot_in(
    history: DataFrame, arrivals: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Merge incoming versions, including late ones, keeping the highest ``order`` per key and ``valid_from``."""
    return _close_superseded(
        get_latest_per_key(
            union_all([history, arrivals]), [*keys, "valid_from"], order
        ),
        keys,
    )


def _close_superseded(versions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Set ``valid_to`` to the next version's ``valid_from``, leaving it unchanged if the input has no next version."""
    next_valid_from = (
        f"lead(valid_from) {SeriesSpec(tuple(keys), ('valid_from',)).over()}"
    )
    return with_columns(versions, valid_to=f"coalesce({next_valid_from}, valid_to)")
