"""Compact summaries of the mention table: distinct symbol counts, quantiles and heavy hitters."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertide.functions.numbers import finite
from tickertide.functions.times import epoch_day_to_date, epoch_day
from tickertide.operators.joins import lookup_join
from tickertide.plans.totals import daily_mentions, total_mentions

# 2**14 HyperLogLog buckets give a standard error of about 0.8%.
_SKETCH_BITS = 14

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000

HEAVY_HITTER_MIN_SHARE = 0.001


def daily_symbol_sketches(raw_df: DataFrame) -> DataFrame:
    """Compute each day's row count and a mergeable HyperLogLog sketch of its raw symbols."""
    # Hash the symbol because the sketch ignores empty strings, which count as symbols here.
    return (
        raw_df.dropna(subset=["timestamp", "symbol"])
        .groupBy(epoch_day_to_date(epoch_day(F.col("timestamp"))).alias("day"))
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg(F.xxhash64("symbol"), _SKETCH_BITS).alias("sketch"),
        )
    )


def distinct_symbol_estimates(sketches: DataFrame) -> DataFrame:
    """Estimate distinct symbols per day and trailing week using only the daily sketches."""
    window_end_day = F.explode(F.sequence("day", F.date_add("day", 6))).alias("day")
    weekly_estimates = (
        sketches.select(window_end_day, "sketch")
        .groupBy("day")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("week_symbols"))
    )
    return sketches.select(
        "day", "row_count", F.hll_sketch_estimate("sketch").alias("day_symbols")
    ).join(weekly_estimates, "day")


def count_quantiles(valid_df: DataFrame) -> DataFrame:
    """Compute approximate quantiles and the maximum of ``count`` per symbol, to tune index and leaderboard thresholds."""
    estimates = F.percentile_approx(
        "count", list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        valid_df.filter("count IS NOT NULL")
        .groupBy("symbol")
        .agg(
            F.count("*").alias("row_count"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
            F.max("count").alias("max_count"),
        )
    )


def find_heavy_hitters(
    raw_df: DataFrame, min_share: float = HEAVY_HITTER_MIN_SHARE
) -> DataFrame:
    """Return raw symbols with at least ``min_share`` of a day's mentions, along with their exact totals."""
    filtered_df = raw_df.dropna(subset=["timestamp", "symbol"]).filter(
        finite(F.col("count")) > 0
    )
    daily_totals = filtered_df.groupBy(epoch_day(F.col("timestamp")).alias("day")).agg(
        total_mentions().alias("day_mentions")
    )
    return (
        lookup_join(daily_mentions(filtered_df), daily_totals, ["day"])
        .filter(F.col("mentions") / F.col("day_mentions") >= min_share)
        .select(
            epoch_day_to_date(F.col("day")).alias("day"),
            F.col("symbol").alias("raw_symbol"),
            "mentions",
            "day_mentions",
        )
    )
