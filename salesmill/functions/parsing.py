"""Strict parsers for prices, integers and timestamps. Malformed input becomes null.

Spark's casts alone are too lenient: they skip tabs and line breaks, accept non-ASCII digits and
complete partial dates. Values are therefore validated against a regex before casting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from salesmill.schemas import MONEY, INTEGER

_DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_PLAIN_NUMBER = rf"^ *{_DECIMAL} *\z"
_SCIENTIFIC_NUMBER = rf"^ *{_DECIMAL}[eE][+-]?[0-9]++ *\z"
_WHOLE_NUMBER = r"^ *[+-]?[0-9]++ *\z"
_TIME = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?: [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"


def money(column: str) -> Column:
    """Parse an amount, rounding half away from zero to cents. Return null on malformed input or overflow."""
    text = col(column)
    amount = text.try_cast(MONEY)
    # Short-circuit extreme exponents by magnitude, since exact decimal rescaling could take minutes.
    magnitude = F.abs(text.try_cast("double"))
    scaled = when(magnitude < 1e-3, lit(0).cast(MONEY)).when(magnitude < 1e9, amount)
    return when(text.rlike(_PLAIN_NUMBER), amount).when(
        text.rlike(_SCIENTIFIC_NUMBER), scaled
    )


def whole_number(column: str, integer_type: str = INTEGER) -> Column:
    """Parse an optionally signed integer that fits ``integer_type``. Decimals such as ``12.0`` become null."""
    text = col(column)
    return when(text.rlike(_WHOLE_NUMBER), text.try_cast(integer_type))


def valid_time(column: str) -> Column:
    """Parse a valid ``yyyy-MM-dd`` or ``yyyy-MM-dd HH:mm:ss`` string as a timezone-naive timestamp."""
    text = col(column)
    return when(text.rlike(_TIME), text.try_cast("timestamp_ntz"))
