"""Strict numeric parsing and the two rounding modes used in reports.

Spark's casts also accept padding, `NaN`, `Infinity`, hexadecimal and suffixes such as `1d`, so the format is
validated before casting. The parsers never raise on invalid input.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from supplymart.functions.text import strip

_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_NUMBER_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_DECIMAL_UNDERFLOW_THRESHOLD = 1e-40


def parse_integer(text: Column, integer_type: str = "int") -> Column:
    """Parse an optionally signed integer. Return null on invalid input or overflow."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(integer_type))


def parse_number(text: Column) -> Column:
    """Parse a finite double with optional sign, decimal point and exponent. Return null for anything else."""
    value = text.try_cast("double")
    return F.when(text.rlike(_NUMBER_PATTERN) & (F.abs(value) < float("inf")), value)


def parse_decimal(text: Column, decimal_type: str) -> Column:
    """Parse an exact decimal, rounding half away from zero. Return null on invalid input or overflow."""
    # An extreme exponent, as in 0e99 or 1e-999999999, would fail the decimal cast even though the value rounds to zero.
    has_exponent = text.contains("e") | text.contains("E")
    rounds_to_zero = has_exponent & (
        F.abs(text.try_cast("double")) < _DECIMAL_UNDERFLOW_THRESHOLD
    )
    return F.when(
        text.rlike(_NUMBER_PATTERN),
        F.when(rounds_to_zero, "0").otherwise(text).try_cast(decimal_type),
    )


def number_or_zero(text: Column) -> Column:
    """Parse a number, defaulting to 0 for null or invalid input."""
    return F.coalesce(parse_number(text), F.lit(0.0))


def normalize_decimal_separator(text: Column) -> Column:
    """Strip whitespace and replace decimal commas with decimal points."""
    return F.replace(strip(text), F.lit(","), F.lit("."))


def parse_coordinate(text: Column) -> Column:
    """Parse decimal degrees written with a decimal point or comma. Return null on invalid input."""
    return parse_decimal(normalize_decimal_separator(text), "decimal(12,8)")


def to_hundredths(value: Column) -> Column:
    """Round a double to two decimal places, half to even, using floating-point arithmetic.

    This matches NumPy. Spark's `bround` uses the decimal representation instead and returns 1.02 for 1.015, whose
    nearest double is just below the midpoint.
    """
    return F.rint(value * 100) / 100


def exact_ratio(numerator: Column, denominator: Column, decimal_type: str) -> Column:
    """Divide two integers as decimals, rounding half away from zero. Return null if the denominator is zero."""
    return F.try_divide(
        numerator.cast("decimal(19,0)"), denominator.cast("decimal(19,0)")
    ).cast(decimal_type)
