"""Coin-to-ticker mappings over time. Tickers can be shared, dropped or reused; slugs are stable and unique."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickertide.operators.columns import fill_zero
from tickertide.operators.components import with_component_id
from tickertide.operators.joins import lookup_join
from tickertide.operators.ordering import with_global_index
from tickertide.plans.market import (
    coin_listings,
    get_current_tickers,
    listings_per_load,
)
from tickertide.plans.prices import FEED_ORDER
from tickertide.plans.serving import INDEX_MIN_COUNT
from tickertide.plans.totals import total_mentions
from tickertide.sources.scratch import stage


def ticker_collisions(pages: DataFrame) -> DataFrame:
    """Find shared tickers per load, flagging those whose highest-priced coin is not the largest by market cap."""

    def top_coin_by(column: str) -> Column:
        return F.min_by(
            F.struct("slug", "price"), F.struct(-F.col(column), *FEED_ORDER)
        )

    numeric_columns = ("price", "market_cap")
    return (
        fill_zero(listings_per_load(pages), numeric_columns)
        .groupBy("load_at", "symbol")
        .agg(
            F.count("*").alias("coins"),
            top_coin_by("market_cap").alias("largest"),
            top_coin_by("price").alias("dearest"),
        )
        .filter("coins > 1")
        .selectExpr(
            "load_at",
            "symbol",
            "coins",
            "largest.slug AS largest_slug",
            "largest.price AS largest_price",
            "dearest.slug AS dearest_slug",
            "dearest.price AS dearest_price",
            "largest.slug != dearest.slug AS mismatch",
        )
    )


def listing_changes(pages: DataFrame) -> DataFrame:
    """Return the coins added, removed or renamed in each load relative to the previous load."""
    listings = stage(listings_per_load(pages).select("load_at", "slug", "symbol"))
    loads = with_global_index(
        listings.select("load_at").distinct(), ["load_at"], "load"
    )
    indexed_listings = lookup_join(listings, loads, ["load_at"])

    previous = indexed_listings.selectExpr(
        "load + 1 AS load", "slug", "symbol AS old_symbol"
    )
    current = indexed_listings.selectExpr(
        "load", "slug", "symbol AS new_symbol"
    ).filter("load > 0")
    differences = previous.join(current, ["load", "slug"], "full").filter(
        "old_symbol IS DISTINCT FROM new_symbol"
    )
    change_type = (
        F.when(F.isnull("old_symbol"), "added")
        .when(F.isnull("new_symbol"), "removed")
        .otherwise("renamed")
    )
    return (
        lookup_join(differences, loads, ["load"])
        .filter("load_at IS NOT NULL")
        .select(
            "load_at", "slug", change_type.alias("change"), "old_symbol", "new_symbol"
        )
    )


def ticker_periods(pages: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each coin's ticker. The current period has a null ``valid_to``."""
    coin_window = Window.partitionBy("slug").orderBy("load_at")
    next_start = F.coalesce(F.lead("ordinal").over(coin_window), F.col("listed") + 1)
    return (
        listings_per_load(pages)
        .withColumns(
            {
                "previous": F.lag("symbol").over(coin_window),
                "ordinal": F.row_number().over(coin_window),
                "listed": F.count("*").over(Window.partitionBy("slug")),
            }
        )
        .filter("symbol IS DISTINCT FROM previous")
        .select(
            "slug",
            "symbol",
            F.col("load_at").alias("valid_from"),
            F.lead("load_at").over(coin_window).alias("valid_to"),
            (next_start - F.col("ordinal")).alias("loads"),
        )
    )


def token_directory(mentions: DataFrame, pages: DataFrame) -> DataFrame:
    """Build the token index with each symbol's activity and the largest coin whose latest ticker matches it."""
    activity = mentions.groupBy("symbol").agg(
        total_mentions(),
        F.max("count").alias("peak_count"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
    )
    largest_coin = F.min_by("coin", F.struct(-F.zeroifnull("market_cap"), "coin"))
    coins_by_symbol = get_current_tickers(pages).groupBy("symbol")
    coin_stats = coins_by_symbol.agg(
        F.count("*").alias("coins"), largest_coin.alias("largest_coin")
    )
    return (
        activity.filter(F.col("peak_count") > INDEX_MIN_COUNT)
        .join(coin_stats, "symbol", "left")
        .fillna(0, ["coins"])
    )


def ticker_identity_groups(pages: DataFrame) -> DataFrame:
    """Group coins into connected components, linking any that have ever used the same ticker."""
    coin_tickers = stage(coin_listings(pages).select("slug", "symbol").distinct())
    # Linking each coin to one representative per ticker gives the same components as linking all pairs.
    representatives = coin_tickers.groupBy("symbol").agg(F.min("slug").alias("owner"))
    edges = lookup_join(coin_tickers, representatives, ["symbol"]).select(
        "slug", "owner"
    )

    coins = edges.groupBy("slug").agg(
        F.count_if(F.col("slug") == F.col("owner")).alias("owned")
    )
    components = stage(with_component_id(coins, "slug", edges, "group_slug"))
    sizes = components.groupBy("group_slug").agg(
        F.count("*").alias("group_coins"), F.sum("owned").alias("group_tickers")
    )
    return lookup_join(components, sizes, ["group_slug"]).select(
        "slug", "group_slug", "group_coins", "group_tickers"
    )
