"""Data quality checks for the scanner's mentions table: invalid rows, lost batches, late arrivals and missing hours."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tickertide.functions.numbers import finite, finite_or_zero
from tickertide.functions.times import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    epoch_day_to_date,
    epoch_day,
    epoch_hour,
    hour_start,
)
from tickertide.operators.filters import drop_null_timestamps
from tickertide.operators.joins import lookup_join
from tickertide.operators.ordering import with_global_index
from tickertide.schemas import MENTION_HOURS_SCHEMA, MENTIONS_SCHEMA, TEXT, struct
from tickertide.session import run_concurrently
from tickertide.sources.scratch import stage
from tickertide.sources.tables import Table

QUARANTINED_MENTIONS_SCHEMA = struct(MENTION_HOURS_SCHEMA, problems=ArrayType(TEXT))


def with_validation_problems(raw_mentions: DataFrame) -> DataFrame:
    """Add a ``problems`` array of failed validation rules, which is empty for valid rows."""
    symbol, timestamp, date, count = map(
        F.col, ("symbol", "timestamp", "date", "count")
    )
    timestamp_micros = F.try_multiply(timestamp, F.lit(MICROS_PER_SECOND))
    rules = {
        "missing_symbol": symbol.isNull() | (symbol == ""),
        "missing_time": timestamp.isNull() | date.isNull(),
        "off_hour": epoch_hour(timestamp) * HOUR != timestamp,
        "time_mismatch": timestamp.isNotNull()
        & date.isNotNull()
        & ~F.unix_micros(date).eqNullSafe(timestamp_micros),
        "bad_count": finite(count).isNull() | (count < 0),
        "bad_sentiment": finite(F.col("sentiment")).isNull(),
    }
    return raw_mentions.withColumn(
        "problems",
        F.array_compact(F.array(*(F.when(rule, name) for name, rule in rules.items()))),
    )


def validate_mentions(
    raw_mentions: DataFrame, accepted_table: Table, quarantine_table: Table
) -> None:
    """Overwrite ``accepted_table`` with valid rows and ``quarantine_table`` with the rest, keeping rows intact."""
    validated = with_validation_problems(raw_mentions)
    is_valid = F.size("problems") == 0
    run_concurrently(
        raw_mentions.sparkSession,
        lambda: accepted_table.replace(validated.filter(is_valid)),
        lambda: quarantine_table.replace(validated.filter(~is_valid)),
    )


def ledger_reconciliation(raw_mentions: DataFrame, copied_ids: DataFrame) -> DataFrame:
    """Return the ids present in either the source or the progress table, but not both.

    An ``orphan`` is no longer in the source. A ``skipped`` row had arrived by the time of the latest
    copy, which indicates a lost batch. A ``pending`` row arrived after the latest copy.
    """
    last_copied_at = copied_ids.agg(F.max("copied_at")).scalar()
    landed_at = F.col("landed_at")
    status = (
        F.when(landed_at.isNull(), "orphan")
        .when(landed_at <= last_copied_at, "skipped")
        .otherwise("pending")
    )
    return (
        raw_mentions.join(copied_ids, "id", "full")
        .filter("landed_at IS NULL OR copied_at IS NULL")
        .select(
            "id",
            status.alias("status"),
            F.coalesce("landed_at", "copied_at").alias("seen_at"),
        )
    )


def late_arrivals(raw_mentions: DataFrame) -> DataFrame:
    """Count, per day, the rows at least an hour late and those at least a day late (too late for metrics)."""
    delay = F.unix_seconds("landed_at") - F.col("timestamp")
    is_too_late = delay >= DAY
    return (
        drop_null_timestamps(raw_mentions)
        .groupBy(epoch_day_to_date(epoch_day(F.col("timestamp"))).alias("day"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(delay >= HOUR).alias("late_rows"),
            F.count_if(is_too_late).alias("missed_rows"),
            F.sum(finite_or_zero(F.when(is_too_late, F.col("count")))).alias(
                "missed_mentions"
            ),
            F.max(delay).alias("max_delay"),
        )
    )


def delivery_audit(deliveries: DataFrame) -> DataFrame:
    """Count new, duplicate, revised and null-id messages per delivery hour.

    ``revised_mentions`` is the net change in count between each id's first and last delivery, attributed
    to the hour of the last. It measures the error in a table with first-write-wins semantics.
    """
    content = F.struct(*MENTIONS_SCHEMA.names[1:]).alias("content")
    messages = stage(
        deliveries.groupBy("delivery_id", "delivered_at", "id", content).agg(
            F.count("*").alias("copies")
        )
    )
    delivery_summary = messages.groupBy("id").agg(
        F.min("delivery_id").alias("first_id"),
        F.max("delivery_id").alias("last_id"),
        F.min_by("content", "delivery_id").alias("original"),
    )
    is_redelivery = F.col("delivery_id") > F.col("first_id")
    is_changed = F.col("content") != F.col("original")
    count_delta = finite_or_zero(F.col("content.count")) - finite_or_zero(
        F.col("original.count")
    )
    return (
        lookup_join(messages, delivery_summary, ["id"])
        .groupBy(
            hour_start(epoch_hour(F.unix_seconds("delivered_at"))).alias("hour_start")
        )
        .agg(
            F.sum("copies").alias("row_count"),
            F.count("*").alias("messages"),
            F.count_if(F.col("delivery_id") == F.col("first_id")).alias(
                "first_deliveries"
            ),
            F.count_if(is_redelivery & ~is_changed).alias("repeats"),
            F.count_if(is_redelivery & is_changed).alias("revisions"),
            F.count_if(F.col("id").isNull()).alias("without_id"),
            F.sum(
                F.when(F.col("delivery_id") == F.col("last_id"), count_delta).otherwise(
                    0.0
                )
            ).alias("revised_mentions"),
        )
    )


def series_gaps(raw_mentions: DataFrame, valid_mentions: DataFrame) -> DataFrame:
    """Find gaps in each symbol's hourly series and count their outage hours (no rows for any symbol).

    Indexing the hours in which the scanner was active lets outage hours be computed by subtraction.
    """
    hour = epoch_hour(F.col("timestamp")).alias("hour")
    active_hours = with_global_index(
        drop_null_timestamps(raw_mentions).select(hour).distinct(), ["hour"], "alive"
    )
    symbol_hours = lookup_join(
        valid_mentions.select("symbol", hour), active_hours, ["hour"]
    ).distinct()
    window = Window.partitionBy("symbol").orderBy("hour")

    def get_gap_size(column: str) -> Column:
        return F.lead(column).over(window) - F.col(column) - 1

    return symbol_hours.select(
        "symbol",
        hour_start(F.col("hour") + 1).alias("gap_start"),
        get_gap_size("hour").alias("missing_hours"),
        (get_gap_size("hour") - get_gap_size("alive")).alias("outage_hours"),
    ).filter("missing_hours > 0")
