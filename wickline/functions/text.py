"""String normalization and matching for coin names and search queries."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, coalesce, lit, lower

# The characters with the Unicode White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005"
    "\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)


def null_to_empty(text: Column) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def normalize_coin_name(name: Column | str) -> Column:
    """Lowercase a name for case-insensitive matching. Whitespace is not trimmed."""
    return lower(name)


def normalize_search_query(raw_query: Column) -> Column:
    """Trim and lowercase a user's search query, treating null as empty."""
    return lower(btrim(null_to_empty(raw_query), lit(WHITESPACE)))


def matches_query(query: Column, name: Column, symbol: Column) -> Column:
    """Check whether a coin's name or ticker contains `query` as a case-insensitive substring.

    `query` must already be normalized with `normalize_search_query`.
    """
    return lower(null_to_empty(name)).contains(query) | lower(
        null_to_empty(symbol)
    ).contains(query)
