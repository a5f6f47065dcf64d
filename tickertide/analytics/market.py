"""Analytics that relate mentions to prices and market capitalization."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickertide.functions.numbers import floor_div
from tickertide.functions.times import MICROS_PER_SECOND, epoch_day_to_date, epoch_day
from tickertide.operators.asof import asof_join
from tickertide.operators.columns import fill_zero
from tickertide.operators.joins import filter_by_keys, lookup_join, semi_join
from tickertide.plans.market import (
    coin_listings,
    get_current_tickers,
    daily_closes,
    hourly_closes,
)
from tickertide.plans.totals import daily_mentions, hourly_mentions
from tickertide.sources.scratch import stage

MAX_LAG_HOURS = 6
MIN_RETURNS = 24
INDEX_BASE = 100

# Two regressors count as collinear if one minus their squared correlation is below this.
_COLLINEARITY_TOLERANCE = 1e-12

# Attention levels are grouped into buckets of this many hours so one join covers all lags of a return.
_BUCKET_HOURS = 24


def mentions_asof_price(mentions: DataFrame, listing_pages: DataFrame) -> DataFrame:
    """As-of join each mention to its ticker's last known price, with no staleness limit."""
    price_columns = ("price", "percent_change_24h")
    joined = asof_join(
        mentions.select("id", "timestamp", "symbol"),
        fill_zero(coin_listings(listing_pages), price_columns),
        "symbol",
        left_time=F.col("timestamp") * MICROS_PER_SECOND,
        right_time=F.unix_micros("last_updated"),
        values=[*price_columns, F.col("last_updated").alias("price_at")],
        prefer=[F.desc(name) for name in price_columns],
    )
    return fill_zero(joined, price_columns)


def market_overview(mentions: DataFrame, listing_pages: DataFrame) -> DataFrame:
    """Compute daily market totals: market cap, volume, gainers and losers, a price index and mentions.

    ``growth`` is the mean price ratio of coins with a close on the previous day, weighted by that day's
    market cap, so listings and delistings do not move the index. A shared ticker's mentions count once.
    """
    closes = stage(daily_closes(listing_pages))
    previous_close = F.lag(F.struct("day", "price", "market_cap")).over(
        Window.partitionBy("slug").orderBy("day")
    )
    price, previous_day = F.col("price"), F.col("eve")
    growth = F.sum(price / previous_day["price"] * previous_day["market_cap"]) / F.sum(
        previous_day["market_cap"]
    )
    daily_stats = (
        closes.withColumn(
            "eve", F.when(previous_close["day"] == F.col("day") - 1, previous_close)
        )
        .groupBy("day")
        .agg(
            F.count("*").alias("coins"),
            F.sum("market_cap").alias("market_cap"),
            F.sum("volume_24h").alias("volume_24h"),
            F.count_if(price > previous_day["price"]).alias("risers"),
            F.count_if(price < previous_day["price"]).alias("fallers"),
            F.coalesce(growth, F.lit(1.0)).alias("growth"),
        )
        # Only one row per day remains, so an unpartitioned window is safe for the cumulative product.
        .withColumn(
            "index_level", INDEX_BASE * F.product("growth").over(Window.orderBy("day"))
        )
    )
    listed_mentions = semi_join(daily_mentions(mentions), closes, ["symbol", "day"])
    overview = daily_stats.join(
        listed_mentions.groupBy("day").agg(F.sum("mentions").alias("mentions")),
        "day",
        "left",
    )
    return overview.withColumns(
        {"day": epoch_day_to_date(F.col("day")), "mentions": F.zeroifnull("mentions")}
    )


def attention_vs_market_cap(mentions: DataFrame, listing_pages: DataFrame) -> DataFrame:
    """Compute the daily ratio of mention share to market cap share for each listed ticker."""
    market_caps = (
        coin_listings(listing_pages)
        .groupBy("symbol", epoch_day(F.unix_seconds("last_updated")).alias("day"))
        .agg(F.max("market_cap").alias("market_cap"))
    )
    joined = stage(
        daily_mentions(mentions)
        .join(market_caps, ["symbol", "day"])
        .filter("mentions > 0 AND market_cap > 0")
    )
    totals = joined.groupBy("day").agg(
        F.sum("mentions").alias("all_mentions"), F.sum("market_cap").alias("all_caps")
    )
    mention_share = F.col("mentions") / F.col("all_mentions")
    cap_share = F.col("market_cap") / F.col("all_caps")
    return lookup_join(joined, totals, ["day"]).select(
        epoch_day_to_date(F.col("day")).alias("day"),
        "symbol",
        "mentions",
        "market_cap",
        mention_share.alias("mention_share"),
        cap_share.alias("cap_share"),
        F.try_divide(mention_share, cap_share).alias("hype"),
    )


def hourly_returns(listing_pages: DataFrame, quote_pages: DataFrame) -> DataFrame:
    """Compute log returns between consecutive hours for listed coins with at least ``MIN_RETURNS`` returns."""
    coin_window = Window.partitionBy("coin")
    previous_close = F.max("close_usd").over(
        coin_window.orderBy("hour").rangeBetween(-1, -1)
    )
    return (
        hourly_closes(quote_pages)
        .select(
            "coin",
            "hour",
            F.log(F.col("close_usd") / previous_close).alias("log_return"),
        )
        .filter("log_return IS NOT NULL")
        .withColumn("pairs", F.count("*").over(coin_window))
        .filter(F.col("pairs") >= MIN_RETURNS)
        .join(get_current_tickers(listing_pages).select("coin", "symbol"), "coin")
    )


def attention_price_lead_lag(mentions: DataFrame, returns: DataFrame) -> DataFrame:
    """Correlate returns with earlier (positive lag) or later attention changes, per coin and lag."""
    lags = range(-MAX_LAG_HOURS, MAX_LAG_HOURS + 1)
    denominator = F.sqrt(
        _sum_squared_deviations("log_return") * _sum_squared_deviations("change")
    )
    return (
        _with_attention_changes(returns, mentions, lags)
        .select(
            "coin",
            "symbol",
            "pairs",
            "log_return",
            F.posexplode("changes").alias("index", "change"),
        )
        .groupBy(
            "coin", "symbol", (F.col("index") + lags.start).alias("lag_hours"), "pairs"
        )
        .agg(
            F.try_divide(F.regr_sxy("log_return", "change"), denominator).alias(
                "correlation"
            )
        )
    )


def attention_return_regression(mentions: DataFrame, returns: DataFrame) -> DataFrame:
    """Fit an OLS regression per coin of returns on the attention changes of the previous two hours.

    The normal equations are solved from centered sums, so each model is a single aggregated row.
    """
    sums = (
        _with_attention_changes(returns, mentions, (1, 2))
        .selectExpr(
            "coin",
            "symbol",
            "pairs",
            "log_return AS y",
            "changes[0] AS a",
            "changes[1] AS b",
        )
        .groupBy("coin", "symbol", "pairs")
        .agg(
            *(F.avg(name).alias(f"mean_{name}") for name in ("a", "b", "y")),
            *(
                _sum_squared_deviations(name).alias(name * 2)
                for name in ("a", "b", "y")
            ),
            *(
                F.regr_sxy(left, right).alias(left + right)
                for left, right in ("ab", "ay", "by")
            ),
        )
    )
    determinant = F.expr("aa * bb - ab * ab")
    denominator = F.when(
        determinant > F.expr("aa * bb") * _COLLINEARITY_TOLERANCE, determinant
    )
    slopes = {
        "beta_1": F.expr("bb * ay - ab * by") / denominator,
        "beta_2": F.expr("aa * by - ab * ay") / denominator,
    }
    residual_ss = F.expr("yy - beta_1 * ay - beta_2 * by")
    return sums.withColumns(slopes).select(
        "coin",
        "symbol",
        "pairs",
        F.expr("mean_y - beta_1 * mean_a - beta_2 * mean_b").alias("intercept"),
        "beta_1",
        "beta_2",
        F.sqrt(
            F.when(residual_ss < 0, 0.0).otherwise(residual_ss) / F.col("pairs")
        ).alias("rmse"),
    )


def _sum_squared_deviations(column: str) -> Column:
    """Return a column's sum of squared deviations, which is exactly 0 for a constant column."""
    return F.regr_sxx(column, column)


def _with_attention_changes(
    returns: DataFrame, mentions: DataFrame, lags: Sequence[int]
) -> DataFrame:
    """Add a ``changes`` array with the hourly difference in ``ln(1 + mentions)`` at each lag (in hours)."""
    returns = stage(returns)
    hour = F.col("hour")
    lookback = max(lags) + 1
    lookahead = -min(lags)
    # Replicate each attention level to every bucket that needs it for one of the lags.
    buckets = F.sequence(
        floor_div(hour - lookahead, _BUCKET_HOURS),
        floor_div(hour + lookback, _BUCKET_HOURS),
    )
    levels = (
        hourly_mentions(filter_by_keys(mentions, returns.select("symbol")))
        .filter("mentions > 0")
        .withColumn("stretch", F.explode(buckets))
        .groupBy("symbol", "stretch")
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct(hour, F.log1p("mentions")))
            ).alias("levels")
        )
    )

    def get_level(lag_hours: int) -> Column:
        return F.expr(f"coalesce(try_element_at(levels, hour - ({lag_hours})), 0d)")

    joined = lookup_join(
        returns.withColumn("stretch", floor_div(hour, _BUCKET_HOURS)),
        levels,
        ["symbol", "stretch"],
    )
    return joined.withColumn(
        "changes", F.array(*(get_level(lag) - get_level(lag + 1) for lag in lags))
    )
