"""Schema definitions for all input and stored tables."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_BIGINT = LongType()
_BOOLEAN = BooleanType()
_DATE = DateType()
_DOUBLE = DoubleType()
_INT = IntegerType()
_STRING = StringType()
_TIMESTAMP = TimestampType()


class SchemaMismatchError(ValueError):
    """Raised when a required column is missing or has the wrong data type."""


def require_columns(actual: StructType, expected: StructType, source: str) -> None:
    """Raise unless ``actual`` contains every ``expected`` column with a matching type. Extra columns are allowed."""
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in expected
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatchError(f"{source}: {'; '.join(mismatches)}")


def _build_schema(base: StructType | None = None, /, **columns: DataType) -> StructType:
    return StructType(
        [
            *(base or ()),
            *(StructField(name, data_type) for name, data_type in columns.items()),
        ]
    )


def _double_columns(*names: str) -> dict[str, DataType]:
    return dict.fromkeys(names, _DOUBLE)


BAR_KEY = ("symbol", "date")
PRICES = ("open", "high", "low", "close")
MEASURES = (*PRICES, "volume")

# Sort key for deliveries of the same bar. The delivery with the highest key is the latest.
DELIVERY_ORDER = ("run_date", "row_id")

# Columns that each of the five indicator models adds to date, symbol and close. The last column is the indicator.
MODELS = {
    "dma": ("ma_7_day",),
    "rsi": ("rsi",),
    "soc": ("highest_high", "lowest_low", "stochastic_oscillator"),
    "atr": ("atr",),
    "adx": ("adx",),
}
MODEL_INDICATOR = {model: columns[-1] for model, columns in MODELS.items()}
INDICATORS = tuple(MODEL_INDICATOR.values())
MODEL_VALUES = tuple(column for columns in MODELS.values() for column in columns)
WIDE_COLUMNS = ("date", "symbol", "close", *MODEL_VALUES)

# The stochastic oscillator snapshot stores the high-low range, from which the oscillator can be derived.
SNAPSHOT_VALUES = {**MODELS, "soc": ("highest_high", "lowest_low")}

# These three models depend on a symbol's entire history, so they always require a full rebuild.
ADDITIONAL_MODELS = {
    "macd": ("macd", "macd_signal"),
    "bollinger": ("band_lower", "band_upper"),
    "obv": ("obv",),
}

# Input tables

DAILY_PRICES = _build_schema(
    date=_DATE, **_double_columns(*PRICES), volume=_BIGINT, symbol=_STRING
)
PRICE_FEED = _build_schema(
    row_id=_BIGINT,
    run_date=_DATE,
    date=_DATE,
    **_double_columns(*MEASURES, "dividends", "stock_splits"),
    symbol=_STRING,
)
FORECAST_FEED = _build_schema(
    row_id=_BIGINT,
    run_date=_DATE,
    date=_DATE,
    **_double_columns(*MEASURES),
    symbol=_STRING,
)
TRADE_TICKS = _build_schema(
    trade_id=_BIGINT,
    symbol=_STRING,
    traded_at=_TIMESTAMP,
    received_at=_TIMESTAMP,
    price=_DOUBLE,
    shares=_BIGINT,
)
PRICE_FILES = _build_schema(
    file_id=_BIGINT, symbol=_STRING, fetched_at=_TIMESTAMP, content=_STRING
)
WATCHLIST = _build_schema(
    entry_id=_BIGINT, symbol=_STRING, company=_STRING, sector=_STRING
)
CHART_NOTES = _build_schema(
    note_id=_BIGINT,
    symbol=_STRING,
    pinned_at=_TIMESTAMP,
    sheet=_STRING,
    label=_STRING,
    remark=_STRING,
)

INPUTS = {
    "daily_prices": DAILY_PRICES,
    "price_feed": PRICE_FEED,
    "forecast_feed": FORECAST_FEED,
    "trade_ticks": TRADE_TICKS,
    "price_files": PRICE_FILES,
    "watchlist": WATCHLIST,
    "chart_notes": CHART_NOTES,
}

# Stored tables

BAR_KEYS = _build_schema(date=_DATE, symbol=_STRING)
CLOSES = _build_schema(BAR_KEYS, close=_DOUBLE)
BARS = _build_schema(BAR_KEYS, **_double_columns(*PRICES), volume=_BIGINT)
STORED_PRICES = _build_schema(BARS, run_date=_DATE, row_id=_BIGINT)
PRICE_COVERAGE = _build_schema(
    symbol=_STRING, part=_INT, bars=_BIGINT, first_date=_DATE, last_date=_DATE
)
EXTRACT = _build_schema(
    row_id=_BIGINT,
    run_date=_DATE,
    date=_DATE,
    symbol=_STRING,
    **_double_columns(*MEASURES),
)
PRICE_QUARANTINE = _build_schema(PRICE_FEED, reason=_STRING)
REJECTED_FETCHES = _build_schema(
    run_date=_DATE, symbol=_STRING, reason=_STRING, row_id=_BIGINT
)
RUN_METRICS = _build_schema(
    run_date=_DATE,
    symbol=_STRING,
    status=_STRING,
    **dict.fromkeys(
        ("price_rows", "forecast_rows", "rsi_rows", "rsi_snapshot_rows"), _BIGINT
    ),
    **_double_columns("close_sum", "forecast_close_sum", "rsi_sum"),
)

ISSUED_FORECASTS = _build_schema(
    run_date=_DATE,
    symbol=_STRING,
    date=_DATE,
    **_double_columns(*MEASURES),
    converged=_BOOLEAN,
)
STORED_FORECASTS = _build_schema(
    date=_DATE,
    symbol=_STRING,
    **_double_columns(*MEASURES),
    run_date=_DATE,
    row_id=_BIGINT,
)
FORECAST_QUARANTINE = _build_schema(FORECAST_FEED, reason=_STRING)
FORECAST_MODELS = _build_schema(
    symbol=_STRING,
    measure=_STRING,
    equations=_BIGINT,
    **_double_columns("phi_1", "phi_2", "phi_3", "phi_4", "phi_5", "residual_variance"),
)
ESTIMATOR_SCORES = _build_schema(
    measure=_STRING,
    estimator=_STRING,
    cases=_BIGINT,
    **_double_columns("mean_error", "median_error"),
    wins=_BIGINT,
)

INDICATOR_TABLES = {
    model: _build_schema(CLOSES, **_double_columns(*columns))
    for model, columns in MODELS.items()
}
ADDITIONAL_TABLES = {
    model: _build_schema(CLOSES, **_double_columns(*columns))
    for model, columns in ADDITIONAL_MODELS.items()
}
SYMBOL_HIGH_WATER_MARKS = _build_schema(
    symbol=_STRING, **{f"{model}_mark": _DATE for model in MODELS}
)
INDICATOR_EXPORT = _build_schema(
    row_no=_BIGINT,
    date=_DATE,
    symbol=_STRING,
    **_double_columns("close", *MODEL_VALUES),
)
_SCD_COLUMNS = {"valid_from": _DATE, "valid_to": _DATE, "scd_id": _STRING}
SNAPSHOTS = {
    model: _build_schema(
        date=_DATE,
        symbol=_STRING,
        **_double_columns("close", *columns),
        updated_at=_DATE,
        **_SCD_COLUMNS,
    )
    for model, columns in SNAPSHOT_VALUES.items()
}
PRICE_HISTORY = _build_schema(BARS, row_id=_BIGINT, **_SCD_COLUMNS)
INDICATOR_HISTORY = _build_schema(
    date=_DATE,
    symbol=_STRING,
    **_double_columns("close", *INDICATORS),
    valid_from=_DATE,
    valid_to=_DATE,
)

FAILING_KEYS = _build_schema(
    model=_STRING, check_name=_STRING, date=_DATE, symbol=_STRING, row_count=_BIGINT
)
FEED_KEY_COUNTS = _build_schema(
    run_date=_DATE, date=_DATE, symbol=_STRING, row_count=_BIGINT
)
FEED_CHECKS = _build_schema(
    run_date=_DATE,
    row_count=_BIGINT,
    null_dates=_BIGINT,
    null_symbols=_BIGINT,
    duplicate_keys=_BIGINT,
    passed=_BOOLEAN,
)

FILE_BARS = _build_schema(
    file_id=_BIGINT,
    line_no=_INT,
    date=_DATE,
    symbol=_STRING,
    **_double_columns(*MEASURES),
)
REJECTED_LINES = _build_schema(
    file_id=_BIGINT, line_no=_INT, symbol=_STRING, reason=_STRING, raw_line=_STRING
)
FILE_MANIFEST = _build_schema(
    file_id=_BIGINT,
    symbol=_STRING,
    good_lines=_BIGINT,
    rejected_lines=_BIGINT,
    first_date=_DATE,
    last_date=_DATE,
)

TRADE_BARS = _build_schema(BARS, trades=_BIGINT)
_TRADE_ORDER_KEY = _build_schema(traded_at=_TIMESTAMP, trade_id=_BIGINT)
LIVE_BARS = _build_schema(
    TRADE_BARS, first_trade=_TRADE_ORDER_KEY, last_trade=_TRADE_ORDER_KEY
)
MINUTE_BARS = _build_schema(TRADE_BARS, bar_start=_TIMESTAMP)
PROCESSED_TRADES = _build_schema(BAR_KEYS, trade_id=_BIGINT)

RSI_ALERTS = _build_schema(
    date=_DATE, symbol=_STRING, rsi=_DOUBLE, zone=_STRING, previous_zone=_STRING
)
CLASSIFIER_SCORES = _build_schema(
    model_path=_STRING,
    training_examples=_BIGINT,
    held_out_examples=_BIGINT,
    accuracy=_DOUBLE,
    baseline=_DOUBLE,
)
