"""Parse raw source strings into typed values without raising on malformed input.

Each function takes a column name. Values are validated with a regex before casting, because
Spark's casts accept input that the source formats disallow (tabs, exponents, ``Infinity``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "Unknown"

# Strings that represent missing values in master data.
NULL_MARKERS = ("", "NA", "N/A", "NaN", "NULL", "null")

_QUANTITY_PATTERN = r"\A *[+-]?[0-9]{1,9} *\z"
_DIGITS_PATTERN = r"\A[0-9]{1,9}\z"
_PLAIN_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)\z"


def coalesce_empty(column: str) -> Column:
    """Replace nulls in a feed column with the empty string."""
    return F.expr(f"coalesce({column}, '')")


def fill_unknown(column: str, null_markers: Sequence[str] = NULL_MARKERS) -> Column:
    """Replace nulls and null markers in a master data column with ``Unknown``."""
    text = F.col(column)
    return F.when(~text.isin(*null_markers), text).otherwise(UNKNOWN)


def is_quantity(column: str) -> Column:
    """Check whether the string is one to nine digits, optionally signed and space-padded. Never returns null."""
    return F.expr(f"({column} RLIKE r'{_QUANTITY_PATTERN}') IS TRUE")


def quantity(column: str) -> Column:
    """Parse an integer quantity, or return null if the string is not a valid quantity."""
    return F.when(is_quantity(column), F.expr(f"try_cast({column} AS int)"))


def parse_status_code(column: str) -> Column:
    """Parse a status code of one to nine digits without trimming. Return 0 for any other input."""
    return F.expr(
        f"IF({column} RLIKE r'{_DIGITS_PATTERN}', try_cast({column} AS int), 0)"
    )


def parse_numeric_id(column: str) -> Column:
    """Parse a numeric ID. ``22``, ``022`` and ``22.7`` all become 22; invalid or out-of-range values become 0."""
    text = f"trim({column})"
    integer_part = f"try_cast(substring_index({text}, '.', 1) AS bigint)"
    return F.expr(
        f"coalesce(IF({text} RLIKE r'{_PLAIN_DECIMAL_PATTERN}', {integer_part}, NULL), 0)"
    )


def price(column: str, decimal_type: str) -> Column:
    """Parse a price, stripping ``$`` and padding. Return 0 if it is not a plain decimal, or null on overflow."""
    text = f"trim(replace({column}, '$', ''))"
    return F.expr(
        f"try_cast(IF({text} RLIKE r'{_PLAIN_DECIMAL_PATTERN}', {text}, '0') AS {decimal_type})"
    )
