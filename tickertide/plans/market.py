"""Per-coin views of the two price feeds, shared by the reports.

A coin is identified by its listing ``slug``, which is also its quote key. Unlike a ticker, this
identifier is unique and stable.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickertide.functions.times import epoch_day, epoch_hour
from tickertide.operators.columns import fill_zero
from tickertide.operators.ordering import first_by_key
from tickertide.plans.prices import FEED_ORDER, is_valid_listing
from tickertide.sources.feeds import listing_rows, unpivot_quotes


def is_coin_listing() -> Column:
    """Check that a listing record has a slug as well as a ticker and a timestamp."""
    return is_valid_listing() & F.col("slug").isNotNull()


def coin_listings(pages: DataFrame) -> DataFrame:
    """Return the listing records that have a slug, a ticker and a timestamp."""
    return listing_rows(pages).filter(is_coin_listing())


def listings_per_load(pages: DataFrame) -> DataFrame:
    """Deduplicate listings by load and coin, keeping the first in feed order."""
    return first_by_key(coin_listings(pages), ["load_at", "slug"], FEED_ORDER)


def get_current_tickers(pages: DataFrame) -> DataFrame:
    """Return each ``coin`` with its ``symbol`` and ``market_cap`` from the latest load that listed it."""
    latest_listings = first_by_key(
        coin_listings(pages), ["slug"], [F.desc("load_at"), *FEED_ORDER]
    )
    return latest_listings.select(F.col("slug").alias("coin"), "symbol", "market_cap")


def daily_closes(pages: DataFrame) -> DataFrame:
    """Return the latest listing with a positive price and market cap per ``slug`` and ``day``.

    Ties are broken by feed order.
    """
    numeric_cols = ("price", "market_cap", "volume_24h")
    priced_df = fill_zero(coin_listings(pages), numeric_cols).filter(
        "price > 0 AND market_cap > 0"
    )
    dated_df = priced_df.withColumn("day", epoch_day(F.unix_seconds("last_updated")))
    closes = first_by_key(
        dated_df, ["slug", "day"], [F.desc("last_updated"), *FEED_ORDER]
    )
    return closes.select("slug", "day", "symbol", *numeric_cols)


def with_ticker_as_of(df: DataFrame, pages: DataFrame, as_of: Column) -> DataFrame:
    """Add the ``symbol`` of each ``coin`` from its latest load at or before ``as_of``.

    Rows that predate a coin's first load get its earliest symbol. Rows of unlisted coins are dropped.
    """
    coin_window = Window.partitionBy("slug").orderBy("load_at")
    symbol_history = (
        listings_per_load(pages)
        .withColumn("previous", F.lag("symbol").over(coin_window))
        .filter("NOT symbol <=> previous")
        .select(
            F.col("slug").alias("coin"),
            "symbol",
            F.when(F.col("previous").isNotNull(), F.col("load_at")).alias("_since"),
            F.lead("load_at").over(coin_window).alias("_until"),
        )
    )
    has_started = F.col("_since").isNull() | (F.col("_since") <= as_of)
    not_expired = F.col("_until").isNull() | (as_of < F.col("_until"))
    return (
        df.join(symbol_history, "coin")
        .filter(has_started & not_expired)
        .drop("_since", "_until")
    )


def priced_quotes(pages: DataFrame) -> DataFrame:
    """Return the quotes that have a positive price and a timestamp."""
    return unpivot_quotes(pages).filter("usd > 0 AND last_updated_at IS NOT NULL")


def hourly_closes(pages: DataFrame) -> DataFrame:
    """Return the latest quote's price and volume per coin and hour, breaking ties by highest price."""
    return (
        priced_quotes(pages)
        .groupBy("coin", epoch_hour(F.col("last_updated_at")).alias("hour"))
        .agg(
            F.max(
                F.struct(
                    "last_updated_at", F.col("usd").alias("close_usd"), "usd_24h_vol"
                )
            ).alias("last")
        )
        .select("coin", "hour", "last.*")
        .drop("last_updated_at")
    )
