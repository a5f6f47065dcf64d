"""Mention volume and sentiment analytics per symbol.

Every report takes the output of ``cleaning.valid_mentions``.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickertide.functions.numbers import floor_div
from tickertide.functions.times import (
    epoch_day_to_date,
    day_of_hour,
    epoch_day,
    epoch_hour,
    hour_of_day,
    hour_start,
    monday,
    weekday,
)
from tickertide.operators.filters import filter_by_count
from tickertide.operators.gaps import fill_gaps
from tickertide.operators.joins import lookup_join
from tickertide.operators.rolling import Frame, with_moments
from tickertide.operators.series import (
    Series,
    split_series,
    with_previous_total,
    with_previous_value,
)
from tickertide.plans.metrics import SENTIMENT_1D, SENTIMENT_7D, compute_symbol_moments
from tickertide.plans.serving import INDEX_MIN_COUNT
from tickertide.plans.totals import daily_mentions, hourly_mentions, total_mentions
from tickertide.sources.scratch import stage, stage_and_measure

# Weight of the latest hour in the exponential moving average: 2 / (span + 1) for a 24-hour span.
SMOOTHING_FACTOR = 0.08

# The two sentiment averages must differ by more than this to signal a direction.
SENTIMENT_MARGIN = 0.050001

_WEEK_HOURS = 168


def weighted_sentiment() -> Column:
    """Return an aggregate expression for mean sentiment, weighted by positive mention counts."""
    weight = F.when(
        (F.col("count") > 0) & F.col("sentiment").isNotNull(), F.col("count")
    )
    return (F.sum(weight * F.col("sentiment")) / F.sum(weight)).alias("sentiment")


def symbol_hour_rollup(mentions: DataFrame) -> DataFrame:
    """Aggregate a ticker's spellings and flushes into one row per hour, with mention-weighted sentiment."""
    hourly = hourly_mentions(
        mentions,
        F.count("*").alias("row_count"),
        F.count_distinct("raw_symbol").alias("spellings"),
        weighted_sentiment(),
    )
    return hourly.select(
        "symbol", _hour_start(), "row_count", "spellings", "mentions", "sentiment"
    )


def clock_window_metrics(mentions: DataFrame) -> DataFrame:
    """Compute day-over-day growth and volatility over rolling time windows, filling missing hours with 0."""
    day_frame = Frame("mentions", 24)
    week_frame = Frame("mentions", _WEEK_HOURS)
    hourly_series = Series(
        fill_gaps(hourly_mentions(mentions), "symbol", "hour"), ["symbol"], ["hour"]
    )
    previous_mean = F.lag(day_frame.mean(), day_frame.rows).over(hourly_series.window)
    return (
        with_moments(hourly_series, [day_frame, week_frame])
        .rows.withColumns({"mean_24h": day_frame.mean(), "previous_24h": previous_mean})
        .select(
            "symbol",
            _hour_start(),
            "mentions",
            "mean_24h",
            "previous_24h",
            (F.try_divide("mean_24h", "previous_24h") - 1).alias("growth"),
            F.zeroifnull(week_frame.rsd()).alias("rsd_168h"),
        )
    )


def smoothed_attention(
    mentions: DataFrame, smoothing: float = SMOOTHING_FACTOR
) -> DataFrame:
    """Compute an exponentially weighted moving average of hourly mentions, treating missing hours as 0.

    Dividing each hour's contribution by its decay factor turns the recurrence into a running sum.
    The scaled values would overflow over years of data, so the scale resets in each time segment,
    and each segment's final value is decayed and added to all later segments.
    """
    if not 0 < smoothing < 1:
        raise ValueError("smoothing must lie between 0 and 1")
    hour = F.col("hour")
    segment_hours = math.ceil(math.log(1e-60, 1 - smoothing))
    segment = floor_div(hour, segment_hours)
    symbol_window = Window.partitionBy("symbol").orderBy("hour")

    def decay(hours: Column) -> Column:
        return F.pow(F.lit(1 - smoothing), hours)

    scale = decay(F.pmod(hour, F.lit(segment_hours)))
    segment_ewma = (
        F.sum(F.col("gain") / scale).over(
            Window.partitionBy("symbol", segment).orderBy("hour")
        )
        * scale
    )
    segment_ends = F.collect_list(
        F.when(F.col("closes"), F.struct("hour", "in_stretch"))
    )
    carryover = F.aggregate(
        "closings",
        F.lit(0.0),
        lambda acc, end: acc + end.in_stretch * decay(hour - end.hour),
    )
    return (
        hourly_mentions(mentions)
        .withColumns(
            {
                "gain": F.col("mentions")
                * F.when(F.row_number().over(symbol_window) == 1, 1.0).otherwise(
                    smoothing
                ),
                "closes": F.lead(segment).over(symbol_window) != segment,
            }
        )
        .withColumn("in_stretch", segment_ewma)
        .withColumn(
            "closings",
            segment_ends.over(symbol_window.rowsBetween(Window.unboundedPreceding, -1)),
        )
        .select(
            "symbol",
            _hour_start(),
            "mentions",
            (F.col("in_stretch") + carryover).alias("smoothed"),
        )
    )


def share_of_voice(mentions: DataFrame) -> DataFrame:
    """Compute each symbol's share of daily mentions, its daily rank and its previous day's rank."""
    daily = stage(daily_mentions(mentions))
    # Rank distinct totals instead of symbols to reduce the long tail of ties to a few rows.
    distinct_totals = daily.groupBy("day", "mentions").agg(
        F.count("*").alias("symbols")
    )
    descending_series = split_series(
        distinct_totals.withColumn("depth", -F.col("mentions")), ["day"], ["depth"]
    )
    cumulative_counts = with_previous_total(descending_series, "symbols", "above").rows
    ranks = cumulative_counts.selectExpr("day", "mentions", "above + 1 AS day_rank")
    day_totals = daily.groupBy("day").agg(F.sum("mentions").alias("day_total"))

    previous_day_window = (
        Window.partitionBy("symbol").orderBy("day").rangeBetween(-1, -1)
    )
    return lookup_join(
        lookup_join(daily, day_totals, ["day"]), ranks, ["day", "mentions"]
    ).select(
        epoch_day_to_date(F.col("day")).alias("day"),
        "symbol",
        "mentions",
        F.try_divide("mentions", "day_total").alias("share"),
        "day_rank",
        F.max("day_rank").over(previous_day_window).alias("previous_rank"),
    )


def weekly_seasonality(mentions: DataFrame) -> DataFrame:
    """Compute each symbol's mean mentions per hour of the week and the ratio to its overall mean."""
    symbol_window = Window.partitionBy("symbol")
    slot = F.col("slot")
    first = F.min("first").over(symbol_window)
    last = F.max("last").over(symbol_window)
    span_hours = floor_div(last - slot, _WEEK_HOURS) - floor_div(
        first - 1 - slot, _WEEK_HOURS
    )
    hour = epoch_hour(F.col("timestamp"))
    return (
        mentions.groupBy("symbol", F.pmod(hour, F.lit(_WEEK_HOURS)).alias("slot"))
        .agg(total_mentions(), F.min(hour).alias("first"), F.max(hour).alias("last"))
        .withColumns(
            {
                "span_hours": span_hours,
                "overall": F.sum("mentions").over(symbol_window) / (last - first + 1),
            }
        )
        .withColumn("mean_mentions", F.col("mentions") / F.col("span_hours"))
        .select(
            "symbol",
            weekday(day_of_hour(slot)).alias("weekday"),
            hour_of_day(slot).alias("hour_of_day"),
            "span_hours",
            "mean_mentions",
            F.try_divide("mean_mentions", "overall").alias("lift"),
        )
    )


def symbol_cohort_retention(mentions: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts of symbols grouped by their first active week."""
    week = monday(epoch_day(F.col("timestamp"))).alias("week")
    active_weeks = (
        filter_by_count(mentions, INDEX_MIN_COUNT, inclusive=False)
        .select("symbol", week)
        .distinct()
    )
    cohorts = active_weeks.withColumn(
        "cohort", F.min("week").over(Window.partitionBy("symbol"))
    )
    counts, last_week = stage_and_measure(
        cohorts.groupBy("cohort", "week").agg(F.count("*").alias("active_symbols")),
        F.max("week"),
    )

    def weeks_since_cohort(day: Column) -> Column:
        return floor_div(day - F.col("cohort"), 7).cast("int")

    observed = counts.select(
        "cohort",
        weeks_since_cohort(F.col("week")).alias("weeks_since"),
        "active_symbols",
    )
    cohort_size = F.first("active_symbols").over(
        Window.partitionBy("cohort").orderBy("weeks_since")
    )
    return fill_gaps(
        observed, "cohort", "weeks_since", through=weeks_since_cohort(F.lit(last_week))
    ).select(
        epoch_day_to_date(F.col("cohort")).alias("cohort_week"),
        "weeks_since",
        cohort_size.alias("cohort_size"),
        "active_symbols",
        (F.col("active_symbols") / cohort_size).alias("retention"),
    )


def sentiment_reversals(
    mentions: DataFrame, margin: float = SENTIMENT_MARGIN
) -> DataFrame:
    """Return rows where a symbol's daily mean sentiment crosses its weekly mean by more than ``margin``."""
    series = compute_symbol_moments(
        mentions.select("id", "symbol", "timestamp", "date", "sentiment"),
        SENTIMENT_1D,
        SENTIMENT_7D,
    )
    short_sma = SENTIMENT_1D.mean()
    long_sma = SENTIMENT_7D.mean()
    direction = F.when(short_sma - long_sma > margin, "up").when(
        long_sma - short_sma > margin, "down"
    )
    signals = series.rows.withColumns(
        {
            "direction": direction,
            "sentiment_sma1": short_sma,
            "sentiment_sma7": long_sma,
        }
    )
    return (
        with_previous_value(
            series.having(signals.filter("direction IS NOT NULL")),
            "direction",
            "previous",
        )
        .rows.filter("direction != previous")
        .select(
            "id", "symbol", "timestamp", "direction", "sentiment_sma1", "sentiment_sma7"
        )
    )


def _hour_start() -> Column:
    return hour_start(F.col("hour")).alias("hour_start")
