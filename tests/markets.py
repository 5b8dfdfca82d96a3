"""Market test data builders. All symbols, prices, files and notes, including the corrupted ones, are synthetic."""

from __future__ import annotations

import datetime as dt
import random
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from candlewick.schemas import INPUTS, MEASURES, PRICES

NAN, INF = float("nan"), float("inf")
HEADER = "Date,Open,High,Low,Close,Volume,Dividends,Stock Splits"
EDGE_CASE_SYMBOLS = (
    "aaa",
    "AAA ",
    " AAA",
    "",
    "ÅÄ",
    "\U0001f4c8",
    "Ａ",
    'Q,"x"\\',
    "two\r\nlines",
    "#1",
)


def day(number: int) -> dt.date:
    """Return the date ``number`` days after Monday 2024-07-01."""
    return dt.date(2024, 7, 1) + dt.timedelta(days=number)


def timestamp_at(seconds: float) -> dt.datetime:
    """Return the timestamp ``seconds`` after 00:00 UTC on day 100."""
    return dt.datetime.combine(day(100), dt.time(), dt.timezone.utc) + dt.timedelta(
        seconds=seconds
    )


def bar(
    symbol: str | None, number: int | None, close: float | None, **overrides
) -> dict:
    """Build an OHLCV bar for day ``number``, with a high of ``close + 1`` and a low of ``close - 1``."""
    high, low = (
        (None, None) if close is None else (round(close + 1, 2), round(close - 1, 2))
    )
    date = None if number is None else day(number)
    measures = {"open": close, "high": high, "low": low, "close": close, "volume": 100}
    return {"symbol": symbol, "date": date} | measures | overrides


def series(
    symbol: str, closes: Sequence[float | None], first: int = 0, step_days: int = 1
) -> list[dict]:
    return [
        bar(symbol, first + index * step_days, close)
        for index, close in enumerate(closes)
    ]


def random_walk(
    count: int, seed: int, start: int = 10_000, max_change: int = 150
) -> list[float]:
    """Generate closing prices that move by up to ``max_change`` cents per step, starting from ``start`` cents."""
    rng = random.Random(seed)
    price_cents = start
    closes = []
    for _ in range(count):
        price_cents += rng.randint(-max_change, max_change)
        closes.append(price_cents / 100)
    return closes


def make_feed_rows(run_day: int, bars: Sequence[dict], first_id: int = 0) -> list[dict]:
    """Add the run date for ``run_day`` and a sequential row ID to each bar, in input order."""
    return [
        row | {"run_date": day(run_day), "row_id": run_day * 100_000 + first_id + index}
        for index, row in enumerate(bars)
    ]


def make_trade(
    trade_id: int,
    offset_seconds: float,
    price: float | None,
    delay: float = 0,
    **overrides,
) -> dict:
    timestamps = {
        "traded_at": timestamp_at(offset_seconds),
        "received_at": timestamp_at(offset_seconds + delay),
    }
    return (
        {"trade_id": trade_id, "symbol": "AAA", "price": price, "shares": 10}
        | timestamps
        | overrides
    )


def as_arrow(table_name: str, rows: Sequence[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(INPUTS[table_name]))


def make_input_df(
    spark: SparkSession, table_name: str, rows: Sequence[dict]
) -> DataFrame:
    """Create a DataFrame with the schema of input table ``table_name``. Missing columns are null."""
    return spark.createDataFrame(as_arrow(table_name, rows), INPUTS[table_name])


def write_inputs(data_dir: Path, **tables: Sequence[dict]) -> str:
    """Write all input tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for table_name in INPUTS:
        pq.write_table(
            as_arrow(table_name, tables.get(table_name, [])),
            data_dir / f"{table_name}.parquet",
        )
    return str(data_dir)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def make_edge_case_inputs(seed: int = 7) -> dict[str, list[dict]]:
    """Generate all seven input tables with the edge cases their data contracts allow."""
    rng = random.Random(seed)
    stored_prices = _make_edge_case_prices(rng)
    symbols = sorted({row["symbol"] for row in stored_prices}) + ["NEW"]
    sectors = ("energy", "Energy", "unknown", None)
    watchlist = [*symbols[2:], *rng.sample(symbols, 5), None, "UNPRICED"]
    return {
        "daily_prices": stored_prices,
        "price_feed": _with_duplicates(
            rng, _make_edge_case_feed(rng, stored_prices, symbols)
        ),
        "forecast_feed": _with_duplicates(rng, _make_edge_case_forecasts(rng, symbols)),
        "trade_ticks": _with_duplicates(rng, _make_edge_case_trades(rng)),
        "price_files": _with_duplicates(rng, _make_edge_case_files(rng)),
        "watchlist": [
            {"entry_id": i, "symbol": symbol, "sector": rng.choice(sectors)}
            for i, symbol in enumerate(watchlist)
        ],
        "chart_notes": _with_duplicates(rng, _make_edge_case_notes(rng, symbols)),
    }


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    """Add random duplicates, and skew the data by repeating one row until it is about a third of the table."""
    rows = rows + rng.choices(rows, k=len(rows) // 10) + [rows[0]] * (len(rows) // 2)
    rng.shuffle(rows)
    return rows


def _corrupt_row(
    rng: random.Random, row: dict, probability: float, **dirty_values: Sequence
) -> dict:
    return row | {
        column: rng.choice(values)
        for column, values in dirty_values.items()
        if rng.random() < probability
    }


def _make_edge_case_prices(rng: random.Random) -> list[dict]:
    def make_bars(
        symbol: str, count: int, first: int, step_days=1, start=10_000, max_change=150
    ) -> list[dict]:
        rows = series(
            symbol,
            random_walk(count, rng.randrange(10**6), start, max_change),
            first,
            step_days,
        )
        for row in rows:
            row["high"] = round(row["close"] + rng.randint(0, max_change) / 100, 2)
            row["low"] = round(row["close"] - rng.randint(0, max_change) / 100, 2)
            row["volume"] = rng.randrange(9 * 10**9)
        return rows

    dirty_values = {
        **dict.fromkeys(PRICES, (None, None, 0.0, -3.5, 12_345.67)),
        "volume": (None, 0, -1),
    }
    rows = (
        make_bars("AAA", 140, -39)
        + make_bars("QAZORA", 45, 12, step_days=2)
        + make_bars("PENNY", 80, 21, start=20, max_change=1)
    )
    rows += (
        make_bars("SPARSE", 25, -380, step_days=20)
        + make_bars("GONE", 40, -200)
        + make_bars("LAGGING", 30, 60)
    )
    rows += [
        _corrupt_row(rng, row, 0.1, **dirty_values)
        for row in make_bars("DIRTY", 90, 11)
    ]
    rows += [
        bar("FLAT", day_number, 5.0, high=5.0, low=5.0) for day_number in range(55, 101)
    ]
    rows += series("RAMP", [(1000 + 10 * step) / 100 for step in range(70)], first=31)
    rows += series("SEESAW", [10.0, 11.0] * 20, first=61) + series(
        "BLANK", [None] * 20, first=81
    )
    for symbol, count in zip(EDGE_CASE_SYMBOLS, (1, 6, 7, 10, 11, 13, 14, 15, 28, 30)):
        rows += make_bars(symbol, count, 101 - count)
    rng.shuffle(rows)
    return rows


def _make_edge_case_feed(
    rng: random.Random, stored_prices: list[dict], symbols: list[str]
) -> list[dict]:
    bars_by_key = {(row["symbol"], row["date"]): row for row in stored_prices}
    dirty_values = {
        **dict.fromkeys(
            PRICES, (None, NAN, INF, -INF, 100.125, 100.375, 102.675, 101.005, -0.001)
        ),
        "volume": (None, NAN, INF, 0.5, 1.5, -2.5),
        "stock_splits": (2.0, 0.125, 0.0, -1.0, NAN, INF),
        "dividends": (0.5, 1.25, 0.0, -1.0, NAN, INF),
        "date": (None, day(-300), day(130)),
        "symbol": (None,),
    }
    rows = []
    for run_day in (102, 103, 107):
        bars = []
        for symbol in rng.sample(symbols, len(symbols) - 4):
            day_numbers = list(
                range(run_day - rng.choice((3, 10, 16, 30, 92)), run_day + 1)
            )
            for day_number in day_numbers + rng.sample(day_numbers, 2):
                new_bar = bar(
                    symbol, day_number, rng.uniform(95, 105), volume=rng.uniform(0, 1e6)
                )
                existing_bar = bars_by_key.setdefault(
                    (symbol, day(day_number)), new_bar
                )
                bars.append(
                    _corrupt_row(
                        rng,
                        new_bar if rng.random() < 0.03 else existing_bar,
                        0.02,
                        **dirty_values,
                    )
                )
        extreme_volumes = (2.0**63, -(2.0**63), 1e30)
        rows += make_feed_rows(
            run_day,
            bars
            + [
                bar(f"BIG{i}", 101, 1.0, volume=volume)
                for i, volume in enumerate(extreme_volumes)
            ],
        )
    # Row IDs are not guaranteed to increase across runs, and a run may contain no valid rows.
    return [row | {"row_id": -row["row_id"]} for row in rows] + make_feed_rows(
        105, [bar(None, None, 1.0)]
    )


def _make_edge_case_forecasts(rng: random.Random, symbols: list[str]) -> list[dict]:
    dirty_values = {
        **dict.fromkeys(MEASURES, (None, NAN, INF, -7.0)),
        "date": (None,),
        "symbol": (None,),
    }
    rows = []
    for run_day in (88, 95, 96, 101):
        keys = [
            (symbol, run_day + horizon)
            for symbol in rng.sample(symbols, 15)
            for horizon in (0, 1, 2, 2, 3, 5, 6, 9)
        ]
        bars = [
            _corrupt_row(
                rng, bar(*key, rng.randint(9000, 11000) / 100), 0.04, **dirty_values
            )
            for key in keys
        ]
        rows += make_feed_rows(run_day, bars)
    return rows


def _make_edge_case_trades(rng: random.Random) -> list[dict]:
    dirty_values = {
        "symbol": (None, "", "aaa"),
        "traded_at": (None,),
        "price": (None, 0.0, 99_999.99),
        "shares": (None, 0),
    }
    # Many trades share a timestamp, and some are a microsecond from a window boundary or the ten-minute lateness limit.
    boundary_offsets = (0, -0.000001, 59.999999, 60, 3600, 3600, 3600)
    delays = (0, 0, 0, 0.2, -1, -90_000, 599.999999, 600, 600.000001, 200_000)
    rows = []
    for trade_id in rng.sample(range(-500, 5000), 1500):
        offset = (
            rng.choice(boundary_offsets)
            if rng.random() < 0.4
            else rng.randint(-90, 200) * rng.choice((7, 1800))
        )
        symbol = rng.choice(("AAA", "AAA", "DIRTY", "BLANK", "ELSEWHERE"))
        valid_trade = make_trade(
            trade_id,
            offset,
            rng.randint(9500, 10500) / 100,
            rng.choice(delays),
            symbol=symbol,
        )
        rows.append(_corrupt_row(rng, valid_trade, 0.03 if rows else 0, **dirty_values))
    return rows


def _make_edge_case_files(rng: random.Random) -> list[dict]:
    closes = (
        "",
        "NaN",
        "nan",
        "inf",
        "1e3",
        "+1",
        " 1",
        "1.",
        ".5",
        "-0.125",
        "١٢",
        '"1"',
        "1\r",
        "1d",
        "9" * 400,
    )
    dates = (
        "2024-02-30",
        "2023-02-29",
        "2024-02-29",
        "2024-7-1",
        "0000-01-01",
        " 2024-07-01",
        "2024-07-015",
        "",
    )
    edge_case_lines = [
        f"{day(i)},1,2,0.5,{close},{'9' * 20},0,0" for i, close in enumerate(closes)
    ]
    edge_case_lines += [f"{date},1,2,0.5,1.5,7.5,x," for date in dates]
    edge_case_lines += [
        "",
        " ",
        "\r\r",
        HEADER,
        "Date",
        "date,open",
        "2024-07-01,1,2",
        "2024-07-01,1,2,3,4,1,204,300,0,0",
    ]

    def make_history_csv(line_end: str) -> str:
        days = map(day, [*range(-60, -30), -40])
        lines = (
            f"{date} 00:00:00+09:00,1,110,90,{rng.uniform(90, 110)},2.5,0,0"
            for date in days
        )
        return line_end.join([HEADER, *lines, ""])

    contents = [
        ("AAA", make_history_csv("\n")),
        ("AAA", make_history_csv("\r\n")),
        ("AAA", make_history_csv("\n")),
        ("OLD", make_history_csv("\n")),
    ]
    contents += [
        ("DIRTY", "\n".join(edge_case_lines)),
        (None, make_history_csv("\n")),
        ("", "\r\n".join(edge_case_lines)),
    ]
    contents += [
        ("AAA", None),
        ("AAA", ""),
        ("AAA", HEADER),
        ("AAA", "Too many requests"),
    ]
    return [
        {
            "file_id": file_id,
            "symbol": symbol,
            "fetched_at": timestamp_at(-(file_id // 2)),
            "content": content,
        }
        for file_id, (symbol, content) in enumerate(contents)
    ]


def _make_edge_case_notes(rng: random.Random, symbols: list[str]) -> list[dict]:
    return [
        {
            "note_id": note_id,
            "symbol": rng.choice([*symbols, None, *["AAA"] * 20]),
            "pinned_at": (
                timestamp_at(rng.randint(-150, 9) * 86_400 - rng.randint(0, 1))
                if note_id != 5
                else None
            ),
            "sheet": rng.choice(("adx_rsi", "atr_soc", "dma")),
            "label": rng.choice(("buy", "Buy", "oversold", None)),
            "remark": rng.choice((None, "", "first line\nsecond, with Å")),
        }
        for note_id in range(200)
    ]
