"""Completeness, freshness and consistency checks for the listing and quote feeds."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertide.functions.times import HOUR, epoch_hour, hour_start, parse_iso_timestamp
from tickertide.plans.market import coin_listings, hourly_closes
from tickertide.sources.feeds import (
    json_string,
    parse_listing_pages,
    parse_quote_pages,
    unpivot_quotes,
)

# The feeds agree if the ratio of quote price to listing price is within these bounds.
AGREEMENT_RATIO_BOUNDS = (0.95, 1.05)


def listing_page_report(pages: DataFrame) -> DataFrame:
    """Report each listing response's status and count its copies, records and records missing a symbol or timestamp."""

    def is_invalid(record: Column) -> Column:
        return (
            json_string(record["symbol"]).isNull()
            | parse_iso_timestamp(record["quote"]["USD"]["last_updated"]).isNull()
        )

    return _build_page_report(parse_listing_pages(pages), is_invalid)


def quote_page_report(pages: DataFrame) -> DataFrame:
    """Report each quote response's status and count its copies, entries and entries missing a timestamp."""
    return _build_page_report(
        parse_quote_pages(pages),
        lambda entry: entry["value"]["last_updated_at"].isNull(),
    )


def feed_page_report(listing_pages: DataFrame, quote_pages: DataFrame) -> DataFrame:
    """Union the page reports of both feeds. ``body`` is populated for pages with a non-OK status."""
    listing_report = listing_page_report(listing_pages).withColumn(
        "feed", F.lit("listings")
    )
    quote_report = quote_page_report(quote_pages).withColumn("feed", F.lit("quotes"))
    return listing_report.unionByName(quote_report).select(
        "feed", "page_id", "copies", "status", "records", "bad_records", "body"
    )


def quote_coverage(requests: DataFrame, quote_pages: DataFrame) -> DataFrame:
    """Count requests and total, priced and stale responses for each requested or returned coin."""
    coin = F.translate("coin", string.ascii_uppercase, string.ascii_lowercase).alias(
        "coin"
    )
    age_seconds = F.col("fetched_at").cast("double") - F.col("last_updated_at")
    request_counts = requests.groupBy(coin).agg(F.count("*").alias("requests"))
    response_stats = (
        unpivot_quotes(quote_pages)
        .select(
            "page_id", "pos", "load_at", "fetched_at", "coin", "usd", "last_updated_at"
        )
        .distinct()
        .groupBy(coin)
        .agg(
            F.count_distinct("load_at").alias("loads_answered"),
            F.count("*").alias("answers"),
            F.count_if(F.col("usd") > 0).alias("priced_answers"),
            F.count_if(age_seconds > HOUR).alias("stale_answers"),
            F.max("last_updated_at").alias("last_updated_at"),
        )
    )
    count_columns = [
        "requests",
        "loads_answered",
        "answers",
        "priced_answers",
        "stale_answers",
    ]
    return request_counts.join(response_stats, "coin", "full").fillna(0, count_columns)


def feed_price_disagreement(
    listing_pages: DataFrame, quote_pages: DataFrame
) -> DataFrame:
    """Return each feed's closing price and their ratio for every coin and hour present in both feeds."""
    listing_closes = (
        coin_listings(listing_pages)
        .filter("price > 0")
        .groupBy(
            F.col("slug").alias("coin"),
            epoch_hour(F.unix_seconds("last_updated")).alias("hour"),
        )
        .agg(F.max(F.struct("last_updated", "price"))["price"].alias("listing_price"))
    )
    ratio = F.col("close_usd") / F.col("listing_price")
    return listing_closes.join(hourly_closes(quote_pages), ["coin", "hour"]).select(
        "coin",
        hour_start(F.col("hour")).alias("hour_start"),
        "listing_price",
        F.col("close_usd").alias("quote_price"),
        ratio.alias("ratio"),
        (~ratio.between(*AGREEMENT_RATIO_BOUNDS)).alias("disagrees"),
    )


def _build_page_report(
    parsed_pages: DataFrame, is_invalid: Callable[[Column], Column]
) -> DataFrame:
    def count_items(items: Column) -> Column:
        return F.zeroifnull(F.array_size(items)).cast("long")

    count_columns = count_items(F.col("items")).alias("records"), count_items(
        F.filter("items", is_invalid)
    ).alias("bad_records")
    pages = parsed_pages.select(
        "page_id", "load_at", "page", "status", "body", *count_columns
    )
    return pages.groupBy(*pages.columns).agg(F.count("*").alias("copies"))
