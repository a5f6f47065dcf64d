"""Hourly and daily mention totals per symbol.

Sums are partially aggregated in each task before the shuffle. The output has at most one row per
symbol per hour regardless of mention volume, so windows partitioned by symbol are safe from skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertide.functions.times import epoch_day, epoch_hour


def total_mentions() -> Column:
    """Sum the cleaned counts in a group, treating nulls as 0."""
    return F.sum(F.zeroifnull("count")).alias("mentions")


def hourly_mentions(mentions: DataFrame, *aggregates: Column) -> DataFrame:
    """Compute total mentions and any extra ``aggregates`` per ``symbol`` and ``hour``. Empty hours are omitted."""
    return mentions.groupBy("symbol", epoch_hour(F.col("timestamp")).alias("hour")).agg(
        total_mentions(), *aggregates
    )


def daily_mentions(mentions: DataFrame, *aggregates: Column) -> DataFrame:
    """Compute total mentions and any extra ``aggregates`` per ``symbol`` and ``day``. Empty days are omitted."""
    return mentions.groupBy("symbol", epoch_day(F.col("timestamp")).alias("day")).agg(
        total_mentions(), *aggregates
    )


def clip_negative_counts(mentions: DataFrame) -> DataFrame:
    """Replace null and negative counts with 0."""
    return mentions.withColumn("count", F.greatest("count", F.lit(0.0)))
