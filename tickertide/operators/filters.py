"""Row filters for tables with ``timestamp``, ``symbol`` and ``count`` columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertide.functions.symbols import NOT_A_SYMBOL
from tickertide.functions.times import DAY


def filter_time_range(df: DataFrame, start: int, end: int) -> DataFrame:
    """Keep rows with a timestamp between ``start`` and ``end`` inclusive, in epoch seconds."""
    return df.filter(F.col("timestamp").between(start, end))


def filter_recent(df: DataFrame, end: int, lookback_seconds: int = DAY) -> DataFrame:
    """Keep rows with a timestamp after ``end - lookback_seconds``."""
    return df.filter(F.col("timestamp") > end - lookback_seconds)


def drop_null_timestamps(df: DataFrame) -> DataFrame:
    """Drop rows with a null timestamp."""
    return df.filter(F.col("timestamp").isNotNull())


def filter_valid_symbols(df: DataFrame) -> DataFrame:
    """Keep rows whose symbol passed cleaning."""
    return df.filter(F.col("symbol") != NOT_A_SYMBOL)


def filter_by_count(
    df: DataFrame, threshold: float, inclusive: bool = True
) -> DataFrame:
    """Keep rows whose count is above ``threshold``, or equal to it if ``inclusive``."""
    count = F.col("count")
    return df.filter(
        (count >= threshold if inclusive else count > threshold) & ~F.isnan(count)
    )


def get_timestamp_bounds(df: DataFrame, column: str = "timestamp") -> tuple[int, int]:
    """Return the minimum and maximum epoch seconds in a column, or ``(0, 0)`` if it has no values."""
    min_ts, max_ts = df.agg(F.min(column), F.max(column)).first()
    return min_ts or 0, max_ts or 0


def max_timestamp(df: DataFrame) -> DataFrame:
    """Return a single row with the maximum ``timestamp``, which is null for an empty table."""
    return df.agg(F.max("timestamp").alias("timestamp"))


def get_latest_snapshot(df: DataFrame) -> DataFrame:
    """Return the rows at the latest timestamp across the whole table, not per symbol."""
    # Unlike a subquery, a literal can be pushed down so that the scan skips older row groups.
    max_ts = max_timestamp(df).first()["timestamp"]
    return df.filter(F.col("timestamp") == F.lit(max_ts))
