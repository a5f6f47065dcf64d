"""Key expressions for the price tables."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Source prefix and timestamp format for listing ids. The format has microseconds but omits seconds.
LISTING_SOURCE = "CMC"
_LABEL_FORMAT = "yyyy-MM-dd'T'HH:mm.SSSSSS'Z'"


def format_update_label(timestamp: Column) -> Column:
    """Format the timestamp part of a listing id, e.g. 12:34:56.789 UTC as ``12:34.789000Z``."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return F.date_format(
        F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), epoch), _LABEL_FORMAT
    )


def listing_id(symbol: Column, label: Column) -> Column:
    """Build a listing key. Keys collide for coins with the same ticker and label."""
    return F.concat(F.lit(f"{LISTING_SOURCE}-"), symbol, F.lit("-"), label)


def quote_id(hour_start: Column, coin: Column) -> Column:
    """Build the key of a coin's hourly quote. ``hour_start`` is in epoch seconds."""
    return F.concat(hour_start.cast("string"), F.lit("-"), coin)
