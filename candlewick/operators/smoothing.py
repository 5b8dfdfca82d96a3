"""Exponentially smoothed indicators, which depend on the full price history.

The recurrence ``s = k * s + (1 - k) * x`` is a running sum of values weighted by powers of ``k``, which a window
function computes in one pass. The powers would overflow on a long history, so the exponent resets in each chunk of
rows, and each chunk carries over the decayed result of the preceding chunks.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from candlewick.functions.formulas import DAILY_SERIES, SeriesSpec, with_columns
from candlewick.operators.indicators import INDICATOR_ROWS, with_price_moves

BOLLINGER_WINDOW_ROWS = 20

# Over one chunk, a value decays by a factor of 1e-132 to 1e-34, depending on the EMA. Contributions from more than
# three chunks back are negligible.
CHUNK_ROWS = 4096
_SHORT_CHUNK_ROWS = 1024
_CHUNK_LAGS = (1, 2, 3)

# Both window specs require the same sort order, so Spark only sorts once.
_WITHIN_CHUNK = SeriesSpec(("symbol", "stretch"), ("place",))
_ACROSS_CHUNKS = SeriesSpec(("symbol",), ("stretch", "place"))


class _EmaSpec(NamedTuple):
    """Exponential moving average with smoothing factor ``step``, seeded with the mean of the first ``rows`` values."""

    rows: int
    step: float
    stretch_rows: int


_WILDER_EMA = _EmaSpec(INDICATOR_ROWS, 1 / INDICATOR_ROWS, CHUNK_ROWS)
_FAST, _SLOW, _SIGNAL = (
    _EmaSpec(period, 2 / (period + 1), _SHORT_CHUNK_ROWS) for period in (12, 26, 9)
)


def compute_wilder_rsi_atr(prices: DataFrame) -> DataFrame:
    """Compute Wilder's RSI and ATR (from row 15) for bars with a non-null high, low and close."""
    moves = _assign_chunks(
        prices.filter("high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL"),
        _WILDER_EMA,
    )
    return _smooth(
        moves,
        _WILDER_EMA,
        2,
        gains="gain_cents",
        losses="loss_cents",
        ranges="range_cents",
    ).selectExpr(
        "date",
        "symbol",
        "if(losses = 0, 100D, 100 * (gains / (gains + losses))) AS wilder_rsi",
        "ranges / 100 AS wilder_atr",
    )


def compute_wilder_adx(prices: DataFrame) -> DataFrame:
    """Compute Wilder's DX (from row 15) and ADX (from row 28) for bars with a non-null high and low."""
    moves = _assign_chunks(
        prices.filter("high IS NOT NULL AND low IS NOT NULL"), _WILDER_EMA
    )
    moves = _smooth(moves, _WILDER_EMA, 2, plus="plus_cents", minus="minus_cents")
    directional_index = with_columns(
        moves, dx="if(plus + minus = 0, 0D, 100 * (abs(plus - minus) / (plus + minus)))"
    )
    return _smooth(
        directional_index, _WILDER_EMA, INDICATOR_ROWS + 1, wilder_adx="dx"
    ).select("date", "symbol", "dx", "wilder_adx")


def compute_macd_bollinger_obv(prices: DataFrame) -> DataFrame:
    """Compute unrounded MACD, Bollinger Bands and on-balance volume for bars with a non-null close.

    - ``macd``: the 12-row EMA of the close minus the 26-row EMA, from row 26. ``macd_signal`` is the 9-row EMA of
      ``macd``, from row 34.
    - ``band_lower`` and ``band_upper``: the 20-row moving average of the close, minus and plus two standard deviations.
    - ``obv``: cumulative volume on up days minus cumulative volume on down days.
    """
    bars = with_columns(
        _assign_chunks(prices.filter("close IS NOT NULL"), _SLOW),
        middle=f"if(bar_no >= {BOLLINGER_WINDOW_ROWS}, avg(close_cents) {DAILY_SERIES.over(BOLLINGER_WINDOW_ROWS)}, NULL)",
        deviation=f"stddev_pop(close_cents) {DAILY_SERIES.over(BOLLINGER_WINDOW_ROWS)}",
        obv=f"sum(coalesce(signum(close_cents - previous_cents) * volume, 0D)) {DAILY_SERIES.so_far()}",
    )
    smoothed = _smooth(_smooth(bars, _FAST, 1, fast="close"), _SLOW, 1, slow="close")
    return _smooth(
        with_columns(smoothed, macd="fast - slow"),
        _SIGNAL,
        _SLOW.rows,
        macd_signal="macd",
    ).selectExpr(
        "date",
        "symbol",
        "close",
        "macd",
        "macd_signal",
        "(middle - 2 * deviation) / 100 AS band_lower",
        "(middle + 2 * deviation) / 100 AS band_upper",
        "obv",
    )


def _assign_chunks(prices: DataFrame, ema: _EmaSpec) -> DataFrame:
    chunk_size = ema.stretch_rows
    return with_columns(
        with_price_moves(prices),
        stretch=f"bar_no DIV {chunk_size}",
        place=f"pmod(bar_no, {chunk_size})",
    )


def _smooth(df: DataFrame, ema: _EmaSpec, first_row: int, **columns: str) -> DataFrame:
    """Add an EMA column for each ``output=input`` pair in ``columns``. Input values start at ``first_row``."""
    seed_row = first_row + ema.rows - 1
    decay_factor = f"{1 - ema.step}D"
    chunk_size = ema.stretch_rows
    # Values in the initial mean are weighted as if they all occurred on the seed row.
    input_weight = f"if(bar_no > {seed_row}, {ema.step}D, pow({decay_factor}, bar_no - {seed_row}) / {ema.rows})"
    df = with_columns(df, decay=f"pow({decay_factor}, place + 1)")
    df = with_columns(
        df, weight=f"if(bar_no < {first_row}, 0D, {input_weight} / decay)"
    )
    chunk_sums = {
        name: f"decay * sum({column} * weight) {_WITHIN_CHUNK.so_far()}"
        for name, column in columns.items()
    }

    def build_carryover_expr(name: str) -> str:
        chunk_end = f"if(place = {chunk_size - 1}, {name}, NULL)"
        previous_ends = (
            f"lag({chunk_end}, {offset}, 0D) IGNORE NULLS {_ACROSS_CHUNKS.over()}"
            for offset in _CHUNK_LAGS
        )
        return " + ".join(
            f"{end} * pow({decay_factor}, {i * chunk_size})"
            for i, end in enumerate(previous_ends)
        )

    ema_exprs = {
        name: f"if(bar_no < {seed_row}, NULL, {name} + decay * ({build_carryover_expr(name)}))"
        for name in columns
    }
    return with_columns(with_columns(df, **chunk_sums), **ema_exprs)
