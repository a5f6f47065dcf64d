"""Entry points that run each batch job once against a fresh store.

Each function takes a SparkSession and the directory of input tables, and returns the job's output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickertide import schemas
from tickertide.functions.times import HOUR
from tickertide.jobs import dictionary, ingest, restatement
from tickertide.jobs.store import Store
from tickertide.operators.columns import union_pages
from tickertide.operators.filters import filter_time_range, get_timestamp_bounds
from tickertide.plans import cleaning, metrics, prices, serving
from tickertide.session import run_concurrently
from tickertide.sources import feeds, sinks
from tickertide.sources.inputs import Inputs
from tickertide.sources.scratch import stage


def clean_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully rebuild the cleaned mention log from the raw hourly table."""
    cleaned_table = Store.scratch(spark).cleaned
    cleaned_table.replace(_load_cleaned_mentions(Inputs(spark, data_dir)))
    return cleaned_table.read()


def clean_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally ingest unprocessed rows into the analysis and progress tables."""
    inputs = Inputs(spark, data_dir)
    store = Store.scratch(spark)
    ingest.ingest(
        inputs.mentions,
        inputs.dictionary,
        store.cleaned,
        store.progress,
        inputs.copied_ids,
    )
    return store.cleaned.read()


def ingest_backlog_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest unprocessed rows in numbered batches, oldest first."""
    inputs = Inputs(spark, data_dir)
    cleaned_table = Store.scratch(spark).table(
        "cleaned", ingest.BATCHED_MENTIONS, time_column="timestamp"
    )
    ingest.ingest_backlog(
        inputs.mentions, inputs.copied_ids, inputs.dictionary, cleaned_table
    )
    return cleaned_table.read()


def insert_ignore_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge deliveries into the mention table by id with first-write-wins semantics."""
    inputs = Inputs(spark, data_dir)
    store = Store.scratch(spark)
    mentions_table = store.table("mentions", ingest.DELIVERED_MENTIONS)
    mentions_table.replace(inputs.mentions)
    ingest.merge_deliveries(inputs.deliveries, mentions_table, store.delivery_rejects)
    return mentions_table.read()


def upsert_mention_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest delivery of each id into the mention table, recording each row's outcome."""
    inputs = Inputs(spark, data_dir)
    store = Store.scratch(spark)
    mentions_table = store.table(
        "mentions", ingest.REVISED_MENTIONS, time_column="timestamp"
    )
    mentions_table.replace(inputs.mentions.withColumn("outcome", F.lit("kept")))
    ingest.upsert_revisions(inputs.deliveries, mentions_table, store.delivery_rejects)
    return mentions_table.read()


def bulk_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append four columns of every delivery to the mention table, with no conflict handling."""
    inputs = Inputs(spark, data_dir)
    mentions_table = Store.scratch(spark).table("mentions", schemas.MENTIONS_SCHEMA)
    mentions_table.replace(inputs.mentions)
    sinks.bulk_append(
        inputs.deliveries, mentions_table, ["symbol", "count", "timestamp", "id"]
    )
    return mentions_table.read()


def reclean_after_dictionary_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add all listed tickers to the dictionary, renormalize the cleaned log, and return the changes."""
    inputs = Inputs(spark, data_dir)
    store = Store.scratch(spark)
    dictionary_table = store.table(
        "dictionary", schemas.TICKER_DICTIONARY_SCHEMA, ("priority",)
    )
    listings = feeds.listing_rows(inputs.listing_pages)
    run_concurrently(
        spark,
        lambda: store.cleaned.replace(_load_cleaned_mentions(inputs)),
        lambda: dictionary_table.replace(
            dictionary.extend_dictionary(inputs.dictionary, listings)
        ),
    )
    return dictionary.renormalize_symbols(
        inputs.mentions,
        dictionary_table.read(),
        store.cleaned,
        previous=inputs.dictionary,
    )


def metrics_full_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics for every row, without the 15-day and one-day cutoffs."""
    return metrics.metrics_full_history(_load_cleaned_mentions(Inputs(spark, data_dir)))


def restate_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate the full-history metrics after applying deliveries and return the recorded corrections."""
    inputs = Inputs(spark, data_dir)
    store = Store.scratch(spark)
    mentions_table = store.revised_mentions
    metrics_table = store.restated_metrics
    corrections_table = store.metric_corrections
    restatement.seed_history(
        inputs.mentions, inputs.dictionary, mentions_table, metrics_table
    )
    restatement.restate_metrics(
        mentions_table,
        metrics_table,
        inputs.deliveries,
        inputs.dictionary,
        corrections_table,
        store.delivery_rejects,
    )
    return corrections_table.read().select("change", *schemas.METRICS_SCHEMA.names)


def rolling_stddev_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling standard deviation of each symbol's counts over 1,344 and 2,688 rows."""
    return metrics.rolling_stddev_long(_load_cleaned_mentions(Inputs(spark, data_dir)))


def flatten_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten listing pages and write one typed row per record, preserving duplicates."""
    records = feeds.flatten_listings(Inputs(spark, data_dir).listing_pages)
    return _publish(records, "listing_records")


def latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's latest price from the full price log, including ties."""
    records = feeds.listing_rows(Inputs(spark, data_dir).listing_pages)
    latest_df = prices.get_latest_prices(
        prices.listing_prices(records, "row"), keep_ties=True
    )
    # Tied rows share a ticker and minute, so the id format caps each window partition at a million rows.
    tie_count = F.count("*").over(Window.partitionBy("symbol")).alias("tied_rows")
    return latest_df.select(
        "id", "symbol", "slug", "timestamp", "price", "percent_change_24h", tie_count
    )


def unpivot_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot quote pages and write one typed row per entry, preserving duplicates."""
    return _publish(
        feeds.unpivot_quotes(Inputs(spark, data_dir).quote_pages), "quote_entries"
    )


def board_trending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the latest hour's top ten rows by mention growth, with prices."""
    return _publish_board(Inputs(spark, data_dir), "trending")


def board_volatile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the latest hour's top ten rows by weekly mention volatility, with prices."""
    return _publish_board(Inputs(spark, data_dir), "volatile")


def board_decreasing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the latest hour's top ten rows by mention decline, with prices."""
    return _publish_board(Inputs(spark, data_dir), "decreasing")


def boards_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the three leaderboards with all metric columns and no prices."""
    stats = stage(
        _compute_latest_metrics(Inputs(spark, data_dir), serving.BOARD_MIN_COUNT)
    )
    write_tasks = [
        partial(_publish, serving.leaderboard_wide(stats, name), name)
        for name in serving.BOARDS
    ]
    return serving.union_ranked_boards(
        dict(zip(serving.BOARDS, run_concurrently(spark, *write_tasks)))
    )


def token_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the full metrics of every valid symbol in the latest hour."""
    return _publish(_compute_latest_metrics(Inputs(spark, data_dir)), "token_stats")


def daily_mention_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish daily mention totals across valid symbols over the full history."""
    return _publish(
        serving.tweet_trend(cleaning.read_valid_mentions(spark, data_dir)),
        "tweet_trend",
    )


def token_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index valid symbols with a mention count above ten in at least one row."""
    index_table = Store.scratch(spark).token_index
    sinks.insert_ignore(
        serving.token_index(cleaning.read_valid_mentions(spark, data_dir)), index_table
    )
    return index_table.read()


def _load_cleaned_mentions(inputs: Inputs) -> DataFrame:
    return cleaning.clean_mentions(inputs.mentions, inputs.dictionary)


def _compute_latest_metrics(
    inputs: Inputs, min_count: float | None = None
) -> DataFrame:
    _, end = get_timestamp_bounds(inputs.mentions)
    recent_df = filter_time_range(inputs.mentions, end - metrics.LOOKBACK, end)
    return metrics.metrics_at(
        cleaning.clean_mentions(recent_df, inputs.dictionary), end, min_count
    )


def _publish_board(inputs: Inputs, name: str) -> DataFrame:
    stats, price_snapshot = run_concurrently(
        inputs.spark,
        lambda: stage(_compute_latest_metrics(inputs, serving.BOARD_MIN_COUNT)),
        lambda: stage(prices.listings_snapshot(inputs.listing_pages)),
    )
    return _publish(serving.leaderboard(stats, price_snapshot, name), name)


def _publish(rows: DataFrame, name: str) -> DataFrame:
    return sinks.overwrite_snapshot(rows, Store.scratch(rows.sparkSession).path(name))
