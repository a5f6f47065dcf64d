"""Streaming jobs that maintain running mention totals per day, per sliding window and per session."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickertide.functions.times import HOUR, epoch_hour, hour_start, truncate_to_day
from tickertide.jobs.store import Store
from tickertide.operators.filters import filter_by_count, filter_valid_symbols
from tickertide.plans.cleaning import clean_rows, valid_mentions
from tickertide.plans.serving import BOARD_MIN_COUNT
from tickertide.plans.totals import hourly_mentions
from tickertide.schemas import DOUBLE, TIMESTAMP, LONG, TEXT, struct
from tickertide.session import estimate_num_partitions
from tickertide.sources.scratch import stage, stage_and_measure
from tickertide.sources.tables import Table
from tickertide.streaming.batches import Run, merge_batch
from tickertide.streaming.deliveries import foreach_deduplicated_batch

WINDOW_HOURS = 24

# Maximum gap, in seconds, between consecutive rows of the same session.
SESSION_GAP = HOUR

_VOLUME_SCHEMA = struct(row_count=LONG, mentions=DOUBLE, peak_count=DOUBLE)


def get_daily_totals_table(store: Store) -> Table:
    """Return the table maintained by ``stream_daily_trend``."""
    return store.table(
        "daily_totals", struct(date=TIMESTAMP, row_count=LONG, tweets=DOUBLE), ("date",)
    )


def read_window_volumes(store: Store) -> DataFrame:
    """Return the volume per symbol and window from the partial aggregates ``stream_sliding_volume`` has written so far."""
    partials_df = get_window_partials_table(store).read()
    group_keys = ("symbol", "window_start")
    # Repartition first: partial aggregates compress so well that one scan task would otherwise group many millions of rows.
    return (
        partials_df.repartition(
            estimate_num_partitions(store.spark, partials_df.count()), "symbol"
        )
        .groupBy(*group_keys)
        .agg(*_build_volume_merge_exprs())
    )


def get_window_partials_table(store: Store) -> Table:
    """Return the table maintained by ``stream_sliding_volume``. A window can have partial aggregates from several batches."""
    schema = struct(struct(symbol=TEXT, window_start=TIMESTAMP), _VOLUME_SCHEMA)
    return store.table(
        "window_parts", schema, ("symbol", "window_start"), "window_start"
    )


def buzz_sessions(store: Store) -> Table:
    """Return the table maintained by ``stream_buzz_sessions``, partitioned by session end date."""
    schema = struct(
        struct(symbol=TEXT, first_timestamp=LONG, last_timestamp=LONG), _VOLUME_SCHEMA
    )
    return store.table(
        "buzz_sessions", schema, ("symbol", "first_timestamp"), "last_timestamp"
    )


def stream_daily_trend(
    deliveries: DataFrame, dictionary: DataFrame, store: Store, run: Run
) -> StreamingQuery:
    """Maintain daily totals, counting each id only in the first batch that contains it."""

    def aggregate_daily_totals(df: DataFrame) -> DataFrame:
        return df.groupBy("date").agg(
            F.sum("row_count").alias("row_count"), F.sum("tweets").alias("tweets")
        )

    def process_batch(_: DataFrame, deduplicated_df: DataFrame, batch_id: int) -> None:
        valid_df = filter_valid_symbols(clean_rows(deduplicated_df, dictionary)).dropna(
            subset=["timestamp", "date"]
        )
        updates_df = valid_df.select(
            truncate_to_day(F.col("date")).alias("date"),
            F.lit(1).alias("row_count"),
            F.zeroifnull("count").alias("tweets"),
        )
        merge_batch(
            get_daily_totals_table(store), batch_id, updates_df, aggregate_daily_totals
        )

    return foreach_deduplicated_batch(run, deliveries, process_batch)


def stream_sliding_volume(
    mentions: DataFrame,
    dictionary: DataFrame,
    store: Store,
    run: Run,
    max_parts: int = 24,
) -> StreamingQuery:
    """Maintain each symbol's volume over 24-hour windows with a one-hour slide.

    Each batch appends only its own partial aggregates. A day partition is compacted once it has data from ``max_parts`` batches.
    """
    target = get_window_partials_table(store)

    def aggregate_windows(df: DataFrame) -> DataFrame:
        # A stored row belongs to one window, while a new hourly row belongs to all 24 that contain it.
        # Explode after repartitioning so the expanded rows are never shuffled.
        last_start = F.coalesce("hour", epoch_hour(F.unix_seconds("window_start")))
        first_start = F.coalesce("first_start", last_start)
        exploded_row_count = df.agg(
            F.zeroifnull(F.sum(last_start - first_start + 1))
        ).first()[0]
        return (
            df.repartition(
                estimate_num_partitions(df.sparkSession, exploded_row_count), "symbol"
            )
            .withColumn("start", F.explode(F.sequence(first_start, last_start)))
            .groupBy("symbol", hour_start(F.col("start")).alias("window_start"))
            .agg(*_build_volume_merge_exprs())
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        hourly_df = stage(
            _aggregate_hourly_volume(valid_mentions(batch_df, dictionary)).select(
                "symbol", "hour", *_VOLUME_SCHEMA.names
            )
        )
        updates_df = hourly_df.withColumn(
            "first_start", F.col("hour") - WINDOW_HOURS + 1
        )
        merge_batch(
            target,
            batch_id,
            updates_df,
            aggregate_windows,
            target.scattered_days(max_parts),
        )

    return run.each_batch(mentions, process_batch)


def stream_buzz_sessions(
    mentions: DataFrame, dictionary: DataFrame, store: Store, run: Run
) -> StreamingQuery:
    """Track sessions in which a symbol's mention count stays at or above the board threshold."""
    target = buzz_sessions(store)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        high_volume_df = filter_by_count(
            valid_mentions(batch_df, dictionary), BOARD_MIN_COUNT
        )
        # Pre-aggregating by hour is safe because rows in the same clock hour are always within the session gap.
        partial_sessions_df, min_timestamp = stage_and_measure(
            _aggregate_hourly_volume(high_volume_df), F.min("first_timestamp")
        )
        candidate_days = (
            ()
            if min_timestamp is None
            else target.days(start=min_timestamp - SESSION_GAP)
        )
        merge_batch(
            target, batch_id, partial_sessions_df, merge_sessions, candidate_days
        )

    return run.each_batch(mentions, process_batch)


def merge_sessions(pieces: DataFrame) -> DataFrame:
    """Merge each symbol's partial sessions that overlap or are at most ``SESSION_GAP`` seconds apart."""
    symbol_window = Window.partitionBy("symbol").orderBy("first_timestamp")
    max_previous_end = F.max("last_timestamp").over(
        symbol_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        pieces.withColumn(
            "opens", F.col("first_timestamp") > max_previous_end + SESSION_GAP
        )
        .withColumn("session", F.count_if("opens").over(symbol_window))
        .groupBy("symbol", "session")
        .agg(
            F.min("first_timestamp").alias("first_timestamp"),
            F.max("last_timestamp").alias("last_timestamp"),
            *_build_volume_merge_exprs(),
        )
        .drop("session")
    )


def _aggregate_hourly_volume(valid_df: DataFrame) -> DataFrame:
    return hourly_mentions(
        valid_df,
        F.count("*").alias("row_count"),
        F.max(F.zeroifnull("count")).alias("peak_count"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
    )


def _build_volume_merge_exprs() -> list[Column]:
    return [
        F.sum("row_count").alias("row_count"),
        F.sum("mentions").alias("mentions"),
        F.max("peak_count").alias("peak_count"),
    ]
