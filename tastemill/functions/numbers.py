"""Number parsing and formatting that behaves the same with ANSI mode on or off."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit, substring_index, when

_DECIMAL = r"\A *+[+-]?[0-9]++(?:[.][0-9]++)? *+\z"
_INTEGER = r"\A *+[+-]?[0-9]++ *+\z"
_DIGITS = r"\A[0-9]++\z"

# Upper bound on the decimal places in the shortest representation of a double.
_MAX_DECIMAL_PLACES = 340


def parse_lenient_integer(text: Column, dtype: str = "bigint") -> Column:
    """Parse a plain decimal (``9.0``, ``-8.7``) as an integer, truncating toward zero.

    Returns null for invalid input or on overflow.
    """
    return when(text.rlike(_DECIMAL), substring_index(text, ".", 1).try_cast(dtype))


def strict_integer(text: Column, dtype: str = "bigint") -> Column:
    """Parse an integer with optional sign and space padding; null if invalid or on overflow."""
    return when(text.rlike(_INTEGER), text.try_cast(dtype))


def digits_id(text: Column) -> Column:
    """Parse an id consisting only of ASCII digits; null if invalid or on bigint overflow."""
    return when(text.rlike(_DIGITS), text.try_cast("bigint"))


def plain_decimal(number: Column, min_places: int = 0) -> Column:
    """Format a number without scientific notation or trailing zeros beyond ``min_places``."""
    pattern = "0." + "0" * min_places + "#" * (_MAX_DECIMAL_PLACES - min_places)
    return call_function("format_number", number, lit(pattern))


def rounded_ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """Divide two integers and round half-up, using decimals to avoid floating-point error."""
    ratio = numerator.cast("decimal(19,0)") / denominator.cast("decimal(19,0)")
    return F.round(ratio, scale).cast("double")
