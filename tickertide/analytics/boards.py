"""Historical rankings, streaks and forward returns for the three leaderboards."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickertide.functions.numbers import finite_or_zero
from tickertide.functions.times import DAY, HOUR, MICROS_PER_SECOND
from tickertide.operators.asof import asof_join
from tickertide.plans.metrics import (
    COUNT_1D,
    COUNT_2D,
    COUNT_7D,
    momentum,
    compute_symbol_moments,
)
from tickertide.plans.serving import hourly_boards
from tickertide.sources.scratch import stage


def board_history(mentions: DataFrame) -> DataFrame:
    """Compute the rankings of all three leaderboards at each hour boundary."""
    counts = mentions.select("id", "symbol", "timestamp", "date", "count")
    moments = compute_symbol_moments(counts, COUNT_1D, COUNT_2D, COUNT_7D).rows
    scores = {
        "sma1_dif": finite_or_zero(momentum(COUNT_1D, COUNT_2D)),
        "rsd_7": finite_or_zero(COUNT_7D.rsd()),
    }
    return hourly_boards(moments.withColumns(scores))


def board_streaks(history: DataFrame) -> DataFrame:
    """Return each streak of consecutive hours that a symbol spent on a leaderboard."""
    # Gaps and islands: the timestamp minus its rank in hours is constant within a streak, so it is the group key.
    ordinal = (
        F.dense_rank()
        .over(Window.partitionBy("board", "symbol").orderBy("timestamp"))
        .cast("long")
    )
    return (
        history.withColumn("ordinal", ordinal)
        .groupBy(
            "board",
            "symbol",
            (F.col("timestamp") - F.col("ordinal") * HOUR).alias("run"),
        )
        .agg(
            F.min("timestamp").alias("first_timestamp"),
            F.max("timestamp").alias("last_timestamp"),
            (F.max("ordinal") - F.min("ordinal") + 1).alias("hours"),
            F.min("place").alias("best_place"),
        )
        .drop("run")
    )


def board_forward_returns(
    history: DataFrame, listings: DataFrame, horizon: int = DAY
) -> DataFrame:
    """Compute each entry's return from its last known price to the first price at least ``horizon`` seconds later.

    The exit price is joined on slug, so the coin still matches if its ticker changes in between.
    """
    prices = stage(
        listings.filter("price > 0").select("symbol", "slug", "price", "last_updated")
    )
    updated_micros = F.unix_micros("last_updated")
    with_entry_price = asof_join(
        stage(history.select("timestamp", "board", "place", "symbol")),
        prices,
        "symbol",
        left_time=F.col("timestamp") * MICROS_PER_SECOND,
        right_time=updated_micros,
        values=["slug", F.col("price").alias("entry_price")],
        prefer=[F.desc("price"), "slug"],
    )
    with_exit_price = asof_join(
        stage(with_entry_price),
        prices,
        "slug",
        left_time=(F.col("timestamp") + horizon) * MICROS_PER_SECOND,
        right_time=updated_micros,
        values=[F.col("price").alias("exit_price")],
        prefer=[F.desc("price")],
        forward=True,
    )
    return with_exit_price.withColumn(
        "forward_return", F.col("exit_price") / F.col("entry_price") - 1
    )


def board_scorecard(returns: DataFrame) -> DataFrame:
    """Aggregate ``board_forward_returns`` by leaderboard and rank to compare signal quality across ranks."""
    return returns.groupBy("board", "place").agg(
        F.count("*").alias("entries"),
        F.count("forward_return").alias("priced_entries"),
        F.avg("forward_return").alias("mean_return"),
        F.stddev_samp("forward_return").alias("return_sd"),
        F.avg((F.col("forward_return") > 0).cast("double")).alias("hit_rate"),
    )
