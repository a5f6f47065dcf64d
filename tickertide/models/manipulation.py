"""Detect likely manipulation of token mentions. Alerts are leads for an analyst, not proof.

``pump_and_dump``
    Mentions spike, the price jumps within hours, and at least half the gain is retraced a day later.
``hollow_buzz``
    Mentions spike and sentiment rises, but neither the price nor the trading volume responds.
``scripted_posting``
    Hourly counts have far lower variance than independent posting would produce.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickertide.analytics.attention import weighted_sentiment
from tickertide.analytics.spikes import BASELINE_HOURS, spike_hours
from tickertide.functions.times import day_of_hour, hour_start
from tickertide.operators.columns import conform_schema
from tickertide.plans.market import hourly_closes, with_ticker_as_of
from tickertide.plans.totals import hourly_mentions
from tickertide.schemas import TIMESTAMP, TEXT, doubles, struct
from tickertide.sources.scratch import stage

ALERTS_SCHEMA = struct(
    struct(
        kind=TEXT, symbol=TEXT, coin=TEXT, first_hour=TIMESTAMP, last_hour=TIMESTAMP
    ),
    doubles(
        "mentions",
        "z_score",
        "sentiment_shift",
        "price_gain",
        "retraced",
        "volume_ratio",
        "dispersion",
    ),
)

# Window lengths for the market response to a burst and for the price retracement that follows.
_RESPONSE_HOURS = 6
_RETRACE_HOURS = 24


@dataclass(frozen=True)
class Thresholds:
    """Alert thresholds for each manipulation signal."""

    pump_gain: float = 0.15
    dump_share: float = 0.5
    flat_gain: float = 0.03
    flat_volume: float = 1.2
    tone_shift: float = 0.1
    # Independent posts are at least as dispersed as a Poisson process, whose variance equals its mean.
    steady_dispersion: float = 0.2
    steady_min_hours: int = 12
    steady_min_mean: float = 5.0


def detect_manipulation(
    mentions_df: DataFrame,
    listing_pages: DataFrame,
    quote_pages: DataFrame,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Return one alert per suspicious episode, or per episode and coin for price-based alerts."""
    hourly_df = stage(hourly_mentions(mentions_df, weighted_sentiment()))
    responses_df = with_ticker_as_of(
        _compute_market_responses(quote_pages),
        listing_pages,
        hour_start(F.col("first")),
    )

    gain = F.col("price_gain")
    is_pump_and_dump = (gain >= thresholds.pump_gain) & (
        F.col("retraced") >= thresholds.dump_share
    )
    is_market_flat = (F.abs(gain) < thresholds.flat_gain) & (
        F.col("volume_ratio") < thresholds.flat_volume
    )
    is_sentiment_up = F.col("sentiment_shift") >= thresholds.tone_shift
    kind = F.when(is_pump_and_dump, "pump_and_dump").when(
        is_market_flat & is_sentiment_up, "hollow_buzz"
    )
    bursts_df = (
        _find_bursts(hourly_df)
        .join(responses_df, ["symbol", "first"])
        .withColumn("kind", kind)
        .filter("kind IS NOT NULL")
    )

    alerts_df = bursts_df.unionByName(
        _detect_scripted_posting(hourly_df, thresholds), allowMissingColumns=True
    )
    bounds = {f"{name}_hour": hour_start(F.col(name)) for name in ("first", "last")}
    return conform_schema(alerts_df.withColumns(bounds), ALERTS_SCHEMA)


def _find_bursts(hourly_df: DataFrame) -> DataFrame:
    """Sessionize each symbol's spikes into bursts, splitting on gaps longer than ``_RESPONSE_HOURS``."""
    symbol_window = Window.partitionBy("symbol").orderBy("hour")
    baseline_sentiment = F.avg("sentiment").over(
        symbol_window.rangeBetween(-BASELINE_HOURS, -1)
    )
    return (
        spike_hours(
            hourly_df.withColumn("shift", F.col("sentiment") - baseline_sentiment)
        )
        .withColumn(
            "opens", F.col("hour") - F.lag("hour").over(symbol_window) > _RESPONSE_HOURS
        )
        .withColumn("burst", F.count_if("opens").over(symbol_window))
        .groupBy("symbol", "burst")
        .agg(
            F.min("hour").alias("first"),
            F.max("hour").alias("last"),
            F.sum("mentions").alias("mentions"),
            F.max("z_score").alias("z_score"),
            F.avg("shift").alias("sentiment_shift"),
        )
    )


def _compute_market_responses(quote_pages: DataFrame) -> DataFrame:
    """Compute each coin's price gain, retracement and volume ratio for every start hour ``first``."""
    coin_window = Window.partitionBy("coin").orderBy("hour")
    # A burst can begin in an hour that has no quote, as long as one came shortly before it.
    gap_hours = F.least(
        F.lead("hour").over(coin_window) - F.col("hour") - 1, F.lit(_RESPONSE_HOURS)
    )
    quote_cols = [
        F.when(F.col("later") == 0, F.col(name)).alias(name)
        for name in ("close_usd", "usd_24h_vol")
    ]
    hourly_df = (
        hourly_closes(quote_pages)
        .withColumn("unquoted", gap_hours)
        .withColumn("later", F.explode(F.sequence(F.lit(0), "unquoted")))
        .select("coin", (F.col("hour") + F.col("later")).alias("hour"), *quote_cols)
    )
    frame = coin_window.rangeBetween
    baseline = F.avg("close_usd").over(frame(-_RESPONSE_HOURS, -1))
    peak = F.max("close_usd").over(frame(0, _RESPONSE_HOURS))
    trough = F.min("close_usd").over(
        frame(_RESPONSE_HOURS + 1, _RESPONSE_HOURS + _RETRACE_HOURS)
    )
    volume = F.avg("usd_24h_vol")
    return hourly_df.select(
        "coin",
        F.col("hour").alias("first"),
        (peak / baseline - 1).alias("price_gain"),
        F.when(peak > baseline, (peak - trough) / (peak - baseline)).alias("retraced"),
        F.try_divide(
            volume.over(frame(0, _RESPONSE_HOURS)), volume.over(frame(-24, -1))
        ).alias("volume_ratio"),
    )


def _detect_scripted_posting(hourly_df: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Find runs of consecutive days on which a symbol's hourly mentions have unusually low dispersion."""
    low_dispersion_df = (
        hourly_df.filter("mentions > 0")
        .groupBy("symbol", day_of_hour(F.col("hour")).alias("day"))
        .agg(
            F.count("*").alias("hours"),
            F.min("hour").alias("first"),
            F.max("hour").alias("last"),
            F.sum("mentions").alias("mentions"),
            (F.var_samp("mentions") / F.avg("mentions")).alias("dispersion"),
        )
        .filter(F.col("hours") >= thresholds.steady_min_hours)
        .filter(F.col("mentions") >= F.col("hours") * thresholds.steady_min_mean)
        .filter(F.col("dispersion") < thresholds.steady_dispersion)
    )
    run_id = F.col("day") - F.row_number().over(
        Window.partitionBy("symbol").orderBy("day")
    )
    return (
        low_dispersion_df.withColumn("run", run_id)
        .groupBy("symbol", "run")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("mentions").alias("mentions"),
            F.avg("dispersion").alias("dispersion"),
        )
        .withColumn("kind", F.lit("scripted_posting"))
    )
