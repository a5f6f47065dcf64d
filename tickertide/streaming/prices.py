"""Streaming jobs over listing pages. Each keeps the latest price by event time, so arrival order does not matter."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType

from tickertide.functions.times import epoch_day_to_date, epoch_day
from tickertide.jobs.prices import quarantine_listings
from tickertide.jobs.store import Store
from tickertide.operators.columns import fill_zero
from tickertide.operators.ordering import first_by_key
from tickertide.plans.cleaning import valid_mentions
from tickertide.plans.market import coin_listings, is_coin_listing
from tickertide.plans.totals import daily_mentions
from tickertide.schemas import DOUBLE, TIMESTAMP, INT, LONG, TEXT, doubles, struct
from tickertide.session import run_concurrently
from tickertide.sources.feeds import listing_rows
from tickertide.sources.scratch import stage, stage_and_measure
from tickertide.sources.tables import Table
from tickertide.streaming.batches import Run, merge_batch

_NUMERIC_COLUMNS = ("price", "percent_change_24h", "market_cap")


def get_coin_prices_table(store: Store) -> Table:
    """Return the table maintained by ``stream_latest_prices``."""
    schema = struct(
        struct(slug=TEXT, symbol=TEXT),
        doubles(*_NUMERIC_COLUMNS),
        last_updated=TIMESTAMP,
        page_id=LONG,
        pos=INT,
    )
    return store.table("coin_prices", schema, ("slug",))


def read_daily_mention_prices(store: Store) -> DataFrame:
    """Read the current output of ``stream_mention_prices``, excluding rows with null mentions."""
    return _get_symbol_days_table(store).read().filter("mentions IS NOT NULL")


def stream_latest_prices(pages: DataFrame, store: Store, run: Run) -> StreamingQuery:
    """Upsert each coin's latest ticker and price. An older listing never overwrites a newer one."""
    target = get_coin_prices_table(store)

    def get_latest_listings(df: DataFrame) -> DataFrame:
        return first_by_key(
            df, ["slug"], [F.desc("last_updated"), F.desc("page_id"), F.desc("pos")]
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = stage(listing_rows(batch_df))
        listings_df = fill_zero(
            parsed_df.filter(is_coin_listing()).select(*target.schema.names),
            _NUMERIC_COLUMNS,
        )
        run_concurrently(
            batch_df.sparkSession,
            lambda: quarantine_listings(parsed_df, store.listing_rejects),
            lambda: merge_batch(target, batch_id, listings_df, get_latest_listings),
        )

    return run.each_batch(pages, process_batch)


def stream_mention_prices(
    mentions: DataFrame, pages: DataFrame, dictionary: DataFrame, store: Store, run: Run
) -> StreamingQuery:
    """Join each symbol's daily mentions with its last price of the day, regardless of which arrives first.

    Both streams are unioned into one query, so the table has a single writer. A price is stored with
    null mentions until they arrive; ``read_daily_mention_prices`` filters out those rows.
    """

    def aggregate_symbol_days(df: DataFrame) -> DataFrame:
        latest_price = F.max(F.struct("price_at", "price"))
        return df.groupBy("symbol", "day").agg(
            F.sum("mentions").alias("mentions"),
            latest_price["price"].alias("price"),
            latest_price["price_at"].alias("price_at"),
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        valid_df = valid_mentions(batch_df.filter("page_id IS NULL"), dictionary)
        daily_mentions_df = daily_mentions(valid_df).withColumn(
            "day", epoch_day_to_date(F.col("day"))
        )
        listings_df = coin_listings(batch_df.filter("page_id IS NOT NULL")).filter(
            "price > 0"
        )
        prices_df = listings_df.select(
            "symbol",
            epoch_day_to_date(epoch_day(F.unix_seconds("last_updated"))).alias("day"),
            "price",
            F.col("last_updated").alias("price_at"),
        )
        symbol_days_df = aggregate_symbol_days(
            daily_mentions_df.unionByName(prices_df, allowMissingColumns=True)
        )
        updates_df, affected_days = stage_and_measure(
            symbol_days_df, F.collect_set(F.unix_date("day"))
        )
        merge_batch(
            _get_symbol_days_table(store),
            batch_id,
            updates_df,
            aggregate_symbol_days,
            affected_days,
        )

    return run.each_batch(
        mentions.unionByName(pages, allowMissingColumns=True), process_batch
    )


def _get_symbol_days_table(store: Store) -> Table:
    schema = struct(
        symbol=TEXT, day=DateType(), mentions=DOUBLE, price=DOUBLE, price_at=TIMESTAMP
    )
    return store.table("symbol_days", schema, ("symbol", "day"), "day")
