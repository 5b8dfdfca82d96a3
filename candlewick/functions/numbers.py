"""Exact cent arithmetic and rounding on doubles.

A double represents integers exactly up to 2**53, so sums and comparisons of cents are exact for any realistic price,
and an extreme price loses precision instead of overflowing and failing the job. Spark's ``round`` and ``bround``
convert every value through a decimal string; these expressions stay in floating point.
"""

from __future__ import annotations

# Absolute tolerance for treating two indicator values as equal.
TOLERANCE = 1e-6

# At or above this magnitude, adjacent doubles are more than a cent apart, so rounding is skipped.
_CENT_PRECISION_LIMIT = 2.0**46


def to_cents(price: str) -> str:
    """Convert a whole-cent price to an exact number of cents."""
    return f"rint({price} * 100)"


def hundredths(value: str) -> str:
    """Round ``value`` to an integer, with ties away from zero, then divide by 100."""
    return f"((if({_is_rounding_tie(value)}, {value} + signum({value}) / 2, rint({value})) + 0D) / 100)"


def nearest_cent(price: str) -> str:
    """Round to the nearest cent, applying half-even rounding only to exact ties such as 0.125.

    Multiplying by 100 can produce a false tie (2.675 is stored as 2.67499...). Decomposing 100 into powers
    of two recovers the exact rounding error of the product, and its sign breaks the tie.
    """
    scaled = f"({price} * 100)"
    rounding_error = f"({price} * 64 - {scaled} + {price} * 32 + {price} * 4)"
    cents = f"rint({scaled} + if({_is_rounding_tie(scaled)}, signum({rounding_error}) / 2, 0D))"
    return f"if(abs({price}) < {_CENT_PRECISION_LIMIT}D, ({cents} + 0D) / 100, {price})"


def round_up(value: str) -> str:
    """Return the ceiling as a double, since Spark's ``ceil`` is limited to 64-bit integers."""
    return f"(rint({value}) + if(rint({value}) < {value}, 1D, 0D))"


def is_finite(value: str) -> str:
    """Check that ``value`` is neither NaN nor infinite, returning null for null. Spark orders NaN above infinity."""
    return f"(abs({value}) < double('inf'))"


def is_infinite(value: str) -> str:
    """Check whether ``value`` is positive or negative infinity, returning false for null."""
    return f"(abs({value}) <=> double('inf'))"


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"if({is_finite(value)}, {value}, NULL)"


def fits_bigint(value: str) -> str:
    """Check whether a double is within the signed 64-bit integer range."""
    return f"({value} >= {-(2**63)}D AND {value} < {2**63}D)"


def exceeds(left: str | float, right: str | float) -> str:
    """Check whether ``left`` exceeds ``right`` by more than the tolerance."""
    return f"(({left}) - ({right}) > {TOLERANCE})"


def differs(left: str, right: str) -> str:
    """Check whether two values differ by more than the tolerance, or exactly one is null."""
    return f"coalesce(abs({left} - {right}) > {TOLERANCE}, ({left} IS NULL) != ({right} IS NULL))"


def _is_rounding_tie(value: str) -> str:
    return f"abs({value} - rint({value})) = 0.5D"
