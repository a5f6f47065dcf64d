"""Build keyed price tables from the listing and quote feeds.

Functions that take ``records`` or ``entries`` expect the output of ``feeds.listing_rows`` or
``feeds.parse_quote_rows``, so that a job can parse its pages once for both prices and rejects.
"""

from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickertide.functions.ids import listing_id, quote_id, format_update_label
from tickertide.functions.numbers import truncate_to_long
from tickertide.functions.times import minute_epoch, quote_hour
from tickertide.operators.columns import conform_schema, fill_zero
from tickertide.operators.ordering import first_by_key
from tickertide.schemas import (
    MARKET_FIELDS,
    PRICES_SCHEMA,
    QUOTES_SCHEMA,
    SUPPLY_FIELDS,
)
from tickertide.sources.feeds import STATUS_OK, QUOTE_FIELDS, listing_rows
from tickertide.sources.scratch import stage_and_measure

FEED_ORDER = ("page_id", "pos")

# Sentinel position used when an entire page is quarantined.
WHOLE_PAGE_POS = -1


def is_valid_listing() -> Column:
    """Check that a listing record has the symbol and update time required to build its id."""
    return F.col("symbol").isNotNull() & F.col("last_updated").isNotNull()


def get_latest_load(pages: DataFrame) -> tuple[DataFrame, bool]:
    """Return the staged records of the latest load with a valid listing, and whether such a load exists.

    Later failed loads are included so they can be quarantined. If the most recent load failed, the
    search doubles the number of loads it scans on each iteration to limit unnecessary parsing.
    """
    load_micros = F.unix_micros("load_at")

    def is_loaded_since(micros: int | None) -> Column:
        return (
            F.lit(True)
            if micros is None
            else F.col("load_at") >= F.timestamp_micros(F.lit(micros))
        )

    num_loads = 1
    cutoff_micros = pages.agg(F.max(load_micros)).first()[0]
    while True:
        parsed = listing_rows(pages.filter(is_loaded_since(cutoff_micros)))
        valid_stats = F.struct(
            F.count_if(is_valid_listing()),
            F.max(F.when(is_valid_listing(), load_micros)),
        )
        records, (valid_count, latest_valid_micros) = stage_and_measure(
            parsed, valid_stats
        )
        if valid_count or cutoff_micros is None:
            return records.filter(is_loaded_since(latest_valid_micros)), valid_count > 0
        num_loads *= 2
        load_times = (
            pages.select(load_micros.alias("micros"))
            .distinct()
            .orderBy(F.desc("micros"))
        )
        (cutoff_micros,) = load_times.offset(num_loads - 1).first() or (None,)


def batch_timestamp(records: DataFrame) -> Column:
    """Return the update minute of the last record in feed order, as a scalar subquery."""
    return records.agg(
        minute_epoch(F.max_by("last_updated", F.struct(*FEED_ORDER)))
    ).scalar()


def listing_prices(
    records: DataFrame, timestamp_mode: Literal["batch", "row"]
) -> DataFrame:
    """Deduplicate valid listings by id, keeping the first record in feed order (larger coins come first).

    ``timestamp_mode`` sets ``timestamp`` to the update minute of either the batch or the individual row.
    """
    if timestamp_mode not in ("batch", "row"):
        raise ValueError(f"stamp must be 'batch' or 'row', not {timestamp_mode!r}")
    valid_records = records.filter(is_valid_listing())
    last_updated = F.col("last_updated")
    keyed_records = valid_records.withColumn(
        "id", listing_id(F.col("symbol"), format_update_label(last_updated))
    )
    timestamp = (
        batch_timestamp(valid_records)
        if timestamp_mode == "batch"
        else minute_epoch(last_updated)
    )
    deduplicated = first_by_key(keyed_records, ["id"], FEED_ORDER).withColumn(
        "timestamp", timestamp
    )
    return fill_zero(
        conform_schema(deduplicated, PRICES_SCHEMA), SUPPLY_FIELDS + MARKET_FIELDS
    )


def listings_snapshot(pages: DataFrame) -> DataFrame:
    """Build the leaderboard price table from the latest valid load, using a single batch timestamp."""
    records, _ = get_latest_load(pages)
    return listing_prices(records, "batch")


def get_latest_prices(prices: DataFrame, keep_ties: bool = False) -> DataFrame:
    """Return the latest price row per symbol, breaking ties by highest price, then highest 24-hour change."""
    window = Window.partitionBy("symbol").orderBy(
        F.desc("timestamp"), F.desc("price"), F.desc("percent_change_24h")
    )
    rank = F.rank() if keep_ties else F.row_number()
    return (
        prices.withColumn("_place", rank.over(window))
        .filter("_place = 1")
        .drop("_place")
    )


def enrich_with_prices(rows: DataFrame, latest_prices: DataFrame) -> DataFrame:
    """Left join ``price`` and ``percent_change_24h`` on symbol, defaulting both to 0 for unlisted symbols."""
    price_columns = ("price", "percent_change_24h")
    joined = rows.join(latest_prices.select("symbol", *price_columns), "symbol", "left")
    return fill_zero(joined.select(*rows.columns, *price_columns), price_columns)


def quotes_history(entries: DataFrame) -> DataFrame:
    """Deduplicate quotes by coin and hour, keeping the first in feed order. ``symbol`` holds the coin."""
    hour = _quote_hour_bucket()
    keyed_entries = entries.filter(
        F.col("pos").isNotNull() & hour.isNotNull()
    ).withColumns(
        {
            "id": quote_id(hour, F.col("coin")),
            "symbol": F.col("coin"),
            "last_updated_at": hour,
            "usd_market_cap": truncate_to_long(F.col("usd_market_cap")),
            "usd_24h_vol": truncate_to_long(F.col("usd_24h_vol")),
        }
    )
    return fill_zero(
        conform_schema(first_by_key(keyed_entries, ["id"], FEED_ORDER), QUOTES_SCHEMA),
        ("usd", "usd_24h_change"),
    )


def listing_rejects(records: DataFrame) -> DataFrame:
    """Return rejected listing pages and records with their rejection reason and content."""
    reason = F.when(F.col("symbol").isNull(), "missing_symbol").when(
        F.col("last_updated").isNull(), "missing_time"
    )
    return _build_rejects(
        records,
        reason,
        F.struct("symbol", "slug", *SUPPLY_FIELDS, *MARKET_FIELDS, "last_updated"),
    )


def quote_rejects(entries: DataFrame) -> DataFrame:
    """Return rejected quote pages and entries with their rejection reason and content."""
    return _build_rejects(
        entries,
        F.when(_quote_hour_bucket().isNull(), "missing_time"),
        F.struct("coin", *QUOTE_FIELDS),
    )


def _quote_hour_bucket() -> Column:
    return quote_hour(F.col("last_updated_at"), F.col("fetched_at"))


def _build_rejects(rows: DataFrame, item_reason: Column, item: Column) -> DataFrame:
    is_invalid_page = F.col("status") != STATUS_OK
    return rows.select(
        "page_id",
        F.coalesce("pos", F.lit(WHOLE_PAGE_POS)).alias("pos"),
        "load_at",
        F.when(is_invalid_page, F.col("status"))
        .when(F.col("pos").isNotNull(), item_reason)
        .alias("reason"),
        F.when(is_invalid_page, F.col("body"))
        .otherwise(F.to_json(item, {"timeZone": "UTC"}))
        .alias("content"),
    ).filter("reason IS NOT NULL")
