"""Mention spike detection and grouping of symbols with co-occurring spikes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickertide.functions.times import hour_start
from tickertide.operators.coincidence import find_cooccurrence_links
from tickertide.operators.components import with_component_id
from tickertide.operators.joins import lookup_join
from tickertide.plans.serving import BOARD_MIN_COUNT
from tickertide.plans.totals import hourly_mentions
from tickertide.sources.scratch import stage, stage_and_measure

# A spike has a z-score above 4 against the trailing week, which must have at least 24 hours of data.
SPIKE_Z_SCORE = 4
BASELINE_HOURS = 168
MIN_BASELINE_HOURS = 24

# An hour is a market-wide event if it involves more than this fraction of all symbols with spikes.
_MARKET_WIDE_SHARE = 0.05


def spike_hours(hourly_df: DataFrame) -> DataFrame:
    """Filter ``hourly_mentions`` output to spikes, adding baseline statistics and ``z_score``."""
    symbol_window = Window.partitionBy("symbol")
    baseline_window = symbol_window.orderBy("hour").rangeBetween(-BASELINE_HOURS, -1)
    # Most symbols never reach the minimum count, so filter them out before the sliding window.
    candidates = hourly_df.withColumn(
        "busiest", F.max("mentions").over(symbol_window)
    ).filter(F.col("busiest") >= BOARD_MIN_COUNT)
    return (
        candidates.withColumns(
            {
                "baseline_hours": F.count("*").over(baseline_window),
                "baseline_mean": F.avg("mentions").over(baseline_window),
                "baseline_sd": F.stddev_samp("mentions").over(baseline_window),
            }
        )
        .withColumn(
            "z_score",
            F.try_divide(F.col("mentions") - F.col("baseline_mean"), "baseline_sd"),
        )
        .filter(
            (F.col("mentions") >= BOARD_MIN_COUNT)
            & (F.col("baseline_hours") >= MIN_BASELINE_HOURS)
        )
        .filter(F.col("z_score") > SPIKE_Z_SCORE)
        .drop("busiest", "baseline_hours")
    )


def mention_spikes(valid_df: DataFrame) -> DataFrame:
    """Detect hours in which a symbol's mentions spike above its trailing-week baseline."""
    return spike_hours(hourly_mentions(valid_df)).select(
        "symbol",
        hour_start(F.col("hour")).alias("hour_start"),
        "mentions",
        "baseline_mean",
        "baseline_sd",
        "z_score",
    )


def co_spike_groups(valid_df: DataFrame) -> DataFrame:
    """Find connected components of symbols linked by same-hour spikes on at least three distinct days."""
    spikes, symbol_count = stage_and_measure(
        spike_hours(hourly_mentions(valid_df)).select(
            F.col("symbol").alias("item"), "hour"
        ),
        F.approx_count_distinct("item"),
    )
    link_counts, edges = find_cooccurrence_links(
        spikes, crowd=int(symbol_count * _MARKET_WIDE_SHARE)
    )
    symbol_stats = (
        spikes.groupBy("item")
        .agg(F.count("*").alias("spikes"))
        .join(link_counts, "item", "left")
        .fillna(0)
    )
    components = stage(with_component_id(symbol_stats, "item", edges, "group_symbol"))
    group_sizes = components.groupBy("group_symbol").agg(
        F.count("*").alias("group_size")
    )
    return lookup_join(components, group_sizes, ["group_symbol"]).select(
        F.col("item").alias("symbol"), "spikes", "links", "group_symbol", "group_size"
    )
