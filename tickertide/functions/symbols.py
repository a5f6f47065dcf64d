"""Ticker validation and normalization rules."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel value for mentions with no plausible ticker.
NOT_A_SYMBOL = "NOT_A_SYMBOL"

# One to four ASCII letters. Unlike $, \z rejects a trailing newline.
_SHORT_TICKER_PATTERN = r"\A[a-zA-Z]{1,4}\z"


def is_short_ticker(symbol: Column) -> Column:
    """Check whether a symbol matches the short ticker pattern, so it needs no dictionary entry."""
    return symbol.rlike(_SHORT_TICKER_PATTERN)


def normalize_symbol(raw_symbol: Column, matched_token: Column) -> Column:
    """Return the matched dictionary token, falling back to an unmodified short ticker, then ``NOT_A_SYMBOL``."""
    return F.coalesce(
        matched_token,
        F.when(is_short_ticker(raw_symbol), raw_symbol),
        F.lit(NOT_A_SYMBOL),
    )
