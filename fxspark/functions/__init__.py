"""Column expressions shared by the readers, rule checks and loads."""

from fxspark.functions.cells import (
    NULL_TOKENS,
    is_decimal_text,
    parse_feed_date,
    parse_feed_rate,
    present,
)

__all__ = ["NULL_TOKENS", "is_decimal_text", "parse_feed_date", "parse_feed_rate", "present"]
