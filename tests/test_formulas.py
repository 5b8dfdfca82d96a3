"""Tests for the rounding and calendar SQL expressions against their Python equivalents."""

from __future__ import annotations

import datetime as dt
import math
import random

from candlewick.functions import calendar, numbers
from tests.brute_force import next_weekdays
from tests.comparison import collect_sorted_rows
from tests.markets import INF, NAN, day


def evaluate(spark, formula, values, data_type="double"):
    rows = (
        spark.createDataFrame(list(enumerate(values)), f"at int, x {data_type}")
        .selectExpr("at", formula)
        .collect()
    )
    return [result for _, result in sorted(rows)]


def test_nearest_cent_rounds_exact_binary_value(spark):
    rng = random.Random(1)
    limits = [10**digits for digits in range(1, 16)] * 99
    near_ties = [rng.randrange(-limit, limit) / 100 + 0.005 for limit in limits]
    values = [0.125, 0.375, -0.125, 2.675, 1.005, 1e300, -1e300, 1.7e308, *near_ties]
    values += [
        math.nextafter(value, direction)
        for value in (0.125, 14.375)
        for direction in (0, INF)
    ]
    assert evaluate(spark, numbers.nearest_cent("x"), values) == [
        round(value, 2) for value in values
    ]


def test_rounding_does_not_return_negative_zero(spark):
    for formula in (numbers.nearest_cent, numbers.hundredths, numbers.round_up):
        assert str(evaluate(spark, formula("x"), [-0.001])) == "[0.0]"


def test_hundredths_rounds_half_away_from_zero(spark):
    values = [0.5, 1.5, 2.5, -0.5, -2.5, 2.4999, 0.49999999999999994, None]
    assert evaluate(spark, numbers.hundredths("x"), values) == [
        0.01,
        0.02,
        0.03,
        -0.01,
        -0.03,
        0.02,
        0.0,
        None,
    ]


def test_round_up_handles_values_beyond_bigint_range(spark):
    assert evaluate(spark, numbers.round_up("x"), [2.0, 2.1, 2.5, -2.5, 1e30]) == [
        2.0,
        3.0,
        3.0,
        -2.0,
        1e30,
    ]


def test_fits_bigint_at_range_boundaries(spark):
    values = [
        2.0**63,
        math.nextafter(2.0**63, 0),
        -(2.0**63),
        math.nextafter(-(2.0**63), -INF),
        NAN,
        INF,
    ]
    assert evaluate(spark, numbers.fits_bigint("x"), values) == [
        False,
        True,
        True,
        False,
        False,
        False,
    ]


def test_weekday_arithmetic_from_every_day_of_the_week(spark):
    days = [day(offset) for offset in range(7)] + [
        dt.date(1969, 12, 26),
        dt.date(2024, 12, 27),
    ]
    add_weekdays_expr = (
        f"transform(sequence(1, 7), n -> {calendar.add_weekdays('x', 'n')})"
    )
    assert evaluate(spark, add_weekdays_expr, days, "date") == [
        next_weekdays(start) for start in days
    ]

    weekdays_between_expr = f"transform(sequence(0, 19), n -> {calendar.weekdays_between('x', 'date_add(x, n)')})"
    expected = [
        [
            sum((start.weekday() + step) % 7 < 5 for step in range(1, n + 1))
            for n in range(20)
        ]
        for start in days
    ]
    assert evaluate(spark, weekdays_between_expr, days, "date") == expected


def test_utc_periods_ignore_the_session_time_zone_and_work_before_1970(spark):
    timestamps_df = spark.sql(
        "SELECT timestamp_micros(micros) AS x FROM VALUES (-1L), (86399999999L) AS t(micros)"
    )
    assert collect_sorted_rows(
        timestamps_df.selectExpr(
            calendar.utc_date("x"), calendar.utc_floor("x", "hour")
        )
    ) == [
        (dt.date(1969, 12, 31), dt.datetime(1969, 12, 31, 23)),
        (dt.date(1970, 1, 1), dt.datetime(1970, 1, 1, 23)),
    ]
