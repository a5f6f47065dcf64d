"""Price history of each coin, from the quote feed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickertide.functions.times import epoch_day_to_date, epoch_day, hour_start
from tickertide.operators.ordering import first_by_key
from tickertide.operators.rolling import Frame, with_moments
from tickertide.operators.series import Series
from tickertide.plans.market import hourly_closes, priced_quotes
from tickertide.plans.prices import FEED_ORDER


def price_candles(pages: DataFrame) -> DataFrame:
    """Compute daily OHLC prices and returns per coin, deduplicating quotes by coin and update time."""
    previous_day_window = Window.partitionBy("coin").orderBy("day").rangeBetween(-1, -1)
    return (
        first_by_key(priced_quotes(pages), ["coin", "last_updated_at"], FEED_ORDER)
        .groupBy("coin", epoch_day(F.col("last_updated_at")).alias("day"))
        .agg(
            F.min_by("usd", "last_updated_at").alias("open_usd"),
            F.max("usd").alias("high_usd"),
            F.min("usd").alias("low_usd"),
            F.max_by("usd", "last_updated_at").alias("close_usd"),
            F.count("*").alias("quotes"),
        )
        .withColumn(
            "day_return",
            F.col("close_usd") / F.max("close_usd").over(previous_day_window) - 1,
        )
        .withColumn("day", epoch_day_to_date(F.col("day")))
    )


def price_volatility(pages: DataFrame) -> DataFrame:
    """Compute the moving average, relative standard deviation and drawdown of each coin's hourly closes."""
    day_frame = Frame("scaled", 24)
    week_frame = Frame("scaled", 168)
    close = F.col("close_usd")
    coin_window = Window.partitionBy("coin")
    # Squares of very small prices would underflow. Scaling by a power of two loses no precision.
    scale = F.pow(F.lit(2.0), F.floor(F.log2(F.max(close).over(coin_window))))
    closes = (
        hourly_closes(pages)
        .withColumns(
            {"unit": scale, "peak": F.max(close).over(coin_window.orderBy("hour"))}
        )
        .withColumn("scaled", close / F.col("unit"))
    )
    return with_moments(
        Series(closes, ["coin"], ["hour"]), [day_frame, week_frame]
    ).rows.select(
        "coin",
        hour_start(F.col("hour")).alias("hour_start"),
        close,
        (day_frame.mean() * F.col("unit")).alias("sma1"),
        day_frame.rsd().alias("rsd_1"),
        week_frame.rsd().alias("rsd_7"),
        (1 - close / F.col("peak")).alias("drawdown"),
    )
