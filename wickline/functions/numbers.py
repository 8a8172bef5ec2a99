"""Safe numeric parsing, comparison and arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit, rint, substring, try_divide, when

# A cast alone also accepts hexadecimal, type suffixes such as "12.5d" and control characters.
_DECIMAL_CHARS_PATTERN = r"\A[0-9.eE+\-\s]++\z"


def is_finite(value: Column) -> Column:
    """Check for a finite value. Spark orders NaN above infinity, so one test excludes both."""
    return F.abs(value) < float("inf")


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), value)


def parse_decimal(text: Column) -> Column:
    """Parse an ASCII decimal string as a double, allowing a sign, padding and an exponent."""
    # Fast path: almost every value passes these cheap checks, which exclude the same inputs
    # as the regex.
    is_unpadded = (text >= "+") & substring(text, -1, 1).between("0", "9")
    is_plain_decimal = is_unpadded & ~text.contains("x") & ~text.contains("X")
    return when(
        is_plain_decimal | text.rlike(_DECIMAL_CHARS_PATTERN), text.try_cast("double")
    )


def percent_change(new: Column, old: Column) -> Column:
    """Return the percent change from `old` to `new`, or null if `old` is null or zero."""
    return try_divide(100 * (new - old), old)


def addition_error(a: Column, b: Column) -> Column:
    """Return the exact rounding error from adding two doubles (Knuth's two-sum)."""
    total = a + b
    b_virtual = total - a
    return (a - (total - b_virtual)) + (b - b_virtual)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division that is exact for every 64-bit value."""
    return call_function("div", dividend, lit(divisor))


def try_cast_integer(value: Column, data_type: str) -> Column:
    """Cast a double to an integer type, returning null if it is fractional or overflows."""
    return when(value == rint(value), value.try_cast(data_type))
