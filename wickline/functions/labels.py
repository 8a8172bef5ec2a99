"""Display formatting for the market board.

The JVM rounds a number's shortest decimal representation, with ties going away from zero, so
2.675 is formatted as 2.68, as a reader of the feed would expect.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, format_string, regexp_replace, when

from wickline.functions.numbers import is_finite

MISSING_VALUE_LABEL = "-"
UP_ARROW = "▲"
DOWN_ARROW = "▼"


def price_label(price: Column) -> Column:
    """Format a dollar price with two decimals, or up to eight if it is below one dollar."""
    standard_label = format_string("$%,.2f", F.abs(price))
    precise_label = regexp_replace(
        format_string("$%,.8f", F.abs(price)), r"0{1,6}\z", ""
    )
    sign = when(price < 0, "-").otherwise("")
    label = concat(sign, when(price >= 1, standard_label).otherwise(precise_label))
    return when(is_finite(price), label).otherwise(MISSING_VALUE_LABEL)


def change_label(change_pct: Column) -> Column:
    """Format a percent change as an arrow and its magnitude. Zero uses the up arrow."""
    arrow = when(change_pct >= 0, UP_ARROW).otherwise(DOWN_ARROW)
    label = format_string("%s %.2f%%", arrow, F.abs(change_pct))
    return when(is_finite(change_pct), label).otherwise(MISSING_VALUE_LABEL)


def change_class(change_pct: Column) -> Column:
    """Return the style class for a `change_label`. Null or non-finite changes are `negative`."""
    return when(is_finite(change_pct) & (change_pct >= 0), "positive").otherwise(
        "negative"
    )
