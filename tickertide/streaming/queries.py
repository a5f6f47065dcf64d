"""Replay input tables through each streaming job in several batches, restarting the job between them.

Every function takes a Spark session and the input directory, and returns the job's final output.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tickertide.jobs.store import Store
from tickertide.plans.cleaning import read_cleaned_history
from tickertide.plans.metrics import LOOKBACK, rolling_metrics
from tickertide.schemas import MENTIONS_SCHEMA
from tickertide.session import run_concurrently
from tickertide.sources.inputs import Inputs
from tickertide.sources.scratch import stage
from tickertide.streaming import logs, prices, totals
from tickertide.streaming.metrics import MetricsStream
from tickertide.streaming.replay import replay


def stream_clean_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and store incoming mention rows, deduplicated by id."""
    inputs = Inputs(spark, data_dir)
    store = Store.scratch(spark)
    job = partial(logs.stream_clean_ingest, dictionary=inputs.dictionary, store=store)
    replay(job, (inputs.deliveries, F.col("delivery_id")))
    return store.cleaned.read()


def stream_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append rolling metrics once per ``landed_at`` day, without updating existing rows."""
    inputs = Inputs(spark, data_dir)
    stream = MetricsStream(Store.scratch(spark))
    mentions_df = inputs.mentions.select(*MENTIONS_SCHEMA.names, "landed_at")
    replay(
        partial(stream.start, dictionary=inputs.dictionary),
        (mentions_df, F.col("landed_at")),
    )
    stream.settle_open_period()
    return stream.store.metrics.read()


def stream_quotes_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append hourly quotes to the price log as quote pages arrive."""
    inputs = Inputs(spark, data_dir)
    store = Store.scratch(spark)
    replay(
        partial(logs.stream_quotes_history, store=store),
        (inputs.quote_pages, F.col("page_id")),
    )
    return store.quote_log.read()


def stream_latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each coin's latest ticker and price from listing pages that arrive out of order."""
    inputs = Inputs(spark, data_dir)
    store = Store.scratch(spark)
    replay(
        partial(prices.stream_latest_prices, store=store),
        (inputs.listing_pages, F.xxhash64("page_id")),
    )
    return prices.get_coin_prices_table(store).read().drop("pos")


def stream_mention_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the mention and listing streams into each symbol's daily mentions and last price."""
    inputs = Inputs(spark, data_dir)
    store = Store.scratch(spark)
    job = partial(
        prices.stream_mention_prices, dictionary=inputs.dictionary, store=store
    )
    replay(
        job,
        _get_counts_with_arrival_time(inputs),
        (inputs.listing_pages, F.col("fetched_at")),
    )
    return prices.read_daily_mention_prices(store)


def stream_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily mention totals from an at-least-once stream, deduplicated by id."""
    inputs = Inputs(spark, data_dir)
    store = Store.scratch(spark)
    job = partial(totals.stream_daily_trend, dictionary=inputs.dictionary, store=store)
    replay(job, (inputs.deliveries, F.col("delivery_id")))
    return totals.get_daily_totals_table(store).read()


def stream_sliding_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each symbol's mentions over 24-hour windows with a one-hour slide."""
    inputs = Inputs(spark, data_dir)
    store = Store.scratch(spark)
    replay(
        partial(
            totals.stream_sliding_volume, dictionary=inputs.dictionary, store=store
        ),
        _get_counts_with_arrival_time(inputs),
    )
    return totals.read_window_volumes(store)


def stream_buzz_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track sessions in which a symbol's mention count stays at or above the board threshold."""
    inputs = Inputs(spark, data_dir)
    store = Store.scratch(spark)
    replay(
        partial(totals.stream_buzz_sessions, dictionary=inputs.dictionary, store=store),
        _get_counts_with_arrival_time(inputs),
    )
    return totals.buzz_sessions(store).read()


def _get_counts_with_arrival_time(inputs: Inputs) -> tuple[DataFrame, Column]:
    return inputs.mentions.select("timestamp", "symbol", "count", "landed_at"), F.col(
        "landed_at"
    )
