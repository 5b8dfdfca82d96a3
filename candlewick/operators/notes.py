"""As-of join of analysts' chart notes to price bars."""

from __future__ import annotations

from pyspark.sql import DataFrame

from candlewick.functions.calendar import utc_date
from candlewick.functions.formulas import SeriesSpec, with_columns, union_all
from candlewick.operators.skew import salted_join


def join_bars_as_of(notes: DataFrame, bars: DataFrame) -> DataFrame:
    """Deduplicate notes and join each to its symbol's latest bar on or before the UTC date of ``pinned_at``.

    Unmatched notes are kept with null bar columns. Note dates are unioned with the bars and forward-filled,
    which avoids joining each note to its symbol's full history.
    """
    bar_columns = [column for column in bars.columns if column != "symbol"]
    notes = with_columns(notes, day=utc_date("pinned_at"))
    note_keys = notes.selectExpr("symbol", "day", "true AS asked").dropna().distinct()
    bar_structs = bars.selectExpr(
        "symbol",
        "date AS day",
        "false AS asked",
        f"struct({', '.join(bar_columns)}) AS bar",
    )

    series = SeriesSpec(("symbol",), ("day", "asked"))
    bar_lookup = with_columns(
        union_all([bar_structs, note_keys]),
        bar=f"last(bar) IGNORE NULLS {series.so_far()}",
    ).filter("asked")
    unique_notes = notes.dropDuplicates(["note_id"])
    key_counts = notes.groupBy("symbol", "day").count()
    joined = salted_join(
        unique_notes,
        bar_lookup.drop("asked"),
        ["symbol", "day"],
        "left",
        spread_by="note_id",
        sizes=key_counts,
    )
    return joined.selectExpr("*", "bar.*").drop("day", "bar")
