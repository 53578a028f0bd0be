"""How feed cells are read: null tokens, dates and rates.

All helpers return built-in Spark expressions, so parsing stays inside
whole-stage codegen; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fxspark.schemas import RATE_TYPE

# Cell texts that stand for a missing value. They are matched exactly:
# case-sensitive and untrimmed. These are the default missing-value markers of
# the common CSV readers that produced the feed.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# An ISO date, optionally followed by a time of day that is validated and
# then dropped.
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?\z"

# Decimal text: optional sign, digits with an optional point, optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"

# Decimal text for zero, whatever its exponent.
ZERO_TEXT = r"^[+-]?[0.]*0[0.]*([eE][+-]?[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def present(c: Column | str) -> Column:
    """The cell's text, or null when it is null or a null token."""
    c = _col(c)
    return F.when(~c.isin(*NULL_TOKENS), c)


def parse_feed_date(c: Column | str) -> Column:
    """Parse ``YYYY-MM-DD`` (optionally with `` HH:MM:SS``) to a date.

    Returns null for anything else, including impossible days such as
    2024-02-30 and month 13.
    """
    c = _col(c)
    parsed = F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd")
    return F.when(c.rlike(DATE_TEXT) & (F.year(parsed) >= 1), parsed)


def is_decimal_text(c: Column | str) -> Column:
    """True when the text is a decimal number (sign, point, exponent allowed)."""
    return _col(c).rlike(DECIMAL_TEXT)


def parse_feed_rate(c: Column | str) -> Column:
    """Round decimal text half away from zero to 6 places.

    The cast reads the full text exactly before rounding, so there is no
    binary-float step. Null when the text is not decimal text or when the
    rounded value is 10^12 or more in absolute value.
    """
    c = _col(c)
    zero = F.when(c.rlike(ZERO_TEXT), F.lit(0).cast(RATE_TYPE))
    return F.when(is_decimal_text(c), F.coalesce(zero, c.try_cast(RATE_TYPE)))
