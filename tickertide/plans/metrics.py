"""Moving averages, momentum and volatility of each symbol's mentions.

Windows are row-based and assume one row per symbol per hour, so a "day" is the last 24 rows. Missing
hours lengthen that span and duplicate hours shorten it; see ``analytics.attention`` for a time-based version.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tickertide.functions.numbers import (
    ceil_div,
    floor_div,
    relative_change,
    relative_deviation,
)
from tickertide.functions.times import DAY, HOUR, MICROS_PER_SECOND, MINUTE, epoch_day
from tickertide.operators.columns import fill_zero
from tickertide.operators.filters import (
    filter_recent,
    filter_time_range,
    filter_valid_symbols,
    drop_null_timestamps,
)
from tickertide.operators.joins import lookup_join
from tickertide.operators.point_in_time import with_point_in_time_moments
from tickertide.operators.rolling import Frame, with_moments
from tickertide.operators.series import Series, split_series
from tickertide.schemas import MENTIONS_SCHEMA, METRICS_SCHEMA
from tickertide.sources.scratch import stage_and_measure

# How much history each run reads, and how long after the hour it starts.
LOOKBACK = 15 * DAY
RUN_DELAY = 5 * MINUTE

SERIES_KEY = ("symbol",)
SERIES_ORDER = ("date", "id")

COUNT_1D = Frame("count", 24)
COUNT_2D = Frame("count", 48)
COUNT_7D = Frame("count", 168)
COUNT_14D = Frame("count", 336)
COUNT_56D = Frame("count", 1_344)
COUNT_112D = Frame("count", 2_688)
SENTIMENT_1D = Frame("sentiment", 24)
SENTIMENT_7D = Frame("sentiment", 168)

_METRIC_FRAMES = (COUNT_1D, COUNT_2D, COUNT_7D, COUNT_14D, SENTIMENT_1D, SENTIMENT_7D)

# Number of preceding rows needed to compute a row's metrics.
_LOOKBACK_ROWS = max(frame.rows for frame in _METRIC_FRAMES) - 1


def compute_symbol_moments(mentions: DataFrame, *frames: Frame) -> Series:
    """Compute rolling moments over the given window frames for each symbol, ordered by date."""
    return with_moments(split_series(mentions, SERIES_KEY, SERIES_ORDER), frames)


def baseline(frame: Frame) -> Column:
    """Return the mean of a double-length frame, including the current period, once it is at least half full."""
    return frame.mean(min_values=frame.rows // 2)


def momentum(recent_frame: Frame, baseline_frame: Frame) -> Column:
    """Return the relative change of the recent mean from its baseline."""
    return relative_change(recent_frame.mean(), baseline(baseline_frame))


def metrics_full_history(mentions: DataFrame) -> DataFrame:
    """Compute metrics for all rows with a non-null timestamp in a single pass."""
    return _derive_metrics(
        compute_symbol_moments(
            drop_null_timestamps(mentions).select(*MENTIONS_SCHEMA.names),
            *_METRIC_FRAMES,
        ).rows
    )


def rolling_metrics(mentions: DataFrame, start: int, end: int) -> DataFrame:
    """Compute metrics for the 24 hours ending at ``end``, using history from ``start`` onward."""
    history = prune_history(
        filter_time_range(mentions, start, end), wanted=F.col("timestamp") > end - DAY
    )
    return filter_recent(metrics_full_history(history), end)


def metrics_at(
    mentions: DataFrame, end: int, min_count: float | None = None
) -> DataFrame:
    """Compute ``rolling_metrics`` for valid symbols at exactly ``end``, optionally filtered by ``min_count``."""
    is_target = F.col("timestamp") == end
    if min_count is not None:
        is_target &= F.zeroifnull("count") >= min_count
    return _compute_target_metrics(
        prune_history(
            filter_valid_symbols(filter_time_range(mentions, end - LOOKBACK, end)),
            is_target,
        ),
        is_target,
    )


def metrics_affected_by(mentions: DataFrame, changes: DataFrame) -> DataFrame:
    """Recompute ``metrics_full_history`` for each symbol and day that ``changes`` may have affected.

    ``changes`` holds the ``symbol`` and ``date`` of each inserted, updated or deleted row. Days outside
    the window frames of the affected rows are pruned before any shuffle.
    """
    day_keys = [*SERIES_KEY, "day"]
    dated_mentions = drop_null_timestamps(mentions).withColumn("day", _series_day())
    changed_days = changes.select(
        *SERIES_KEY, _series_day().alias("day"), F.lit(True).alias("is_edit")
    )
    symbol_window = Window.partitionBy(*SERIES_KEY)
    asc_window = symbol_window.orderBy("day")
    desc_window = symbol_window.orderBy(F.desc("day"))
    # Each day covers row offsets [start_offset, end_offset) within its series.
    start_offset = F.col("end") - F.col("rows")
    end_offset = F.col("end")
    required_days = (
        changed_days.union(dated_mentions.select(*day_keys, F.lit(False)))
        .groupBy(*day_keys)
        .agg(
            F.count_if(~F.col("is_edit")).alias("rows"),
            F.bool_or("is_edit").alias("is_edited"),
        )
        .withColumn("end", F.sum("rows").over(asc_window))
        .withColumn(
            "is_affected",
            start_offset
            - F.max(F.when(F.col("is_edited"), end_offset)).over(asc_window)
            < _LOOKBACK_ROWS,
        )
        .withColumn(
            "is_reached",
            F.min(F.when(F.col("is_affected"), start_offset)).over(desc_window)
            - end_offset
            < _LOOKBACK_ROWS,
        )
        .filter("is_reached")
        .select(*day_keys, "is_affected", "is_reached")
    )
    return _compute_target_metrics(
        lookup_join(dated_mentions, required_days, day_keys).filter("is_reached"),
        F.col("is_affected"),
    )


def prune_history(mentions: DataFrame, wanted: Column) -> DataFrame:
    """Drop each symbol's days that precede the window frames of all ``wanted`` rows, before any shuffle.

    An inactive symbol needs no history, and a high-volume symbol needs only about its last day.
    """
    day = _series_day()
    symbol_window = Window.partitionBy(*SERIES_KEY)
    later_days_window = symbol_window.orderBy(F.desc("day")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    rows_between = F.sum(F.when(~F.col("is_wanted"), F.col("rows"))).over(
        later_days_window
    )
    first_required_days = (
        mentions.groupBy(*SERIES_KEY, day.alias("day"))
        .agg(F.count("*").alias("rows"), (F.count_if(wanted) > 0).alias("is_wanted"))
        .withColumn(
            "first_wanted",
            F.min(F.when(F.col("is_wanted"), F.col("day"))).over(symbol_window),
        )
        .filter("day <= first_wanted")
        .withColumn("is_reached", F.zeroifnull(rows_between) < _LOOKBACK_ROWS)
        .filter("is_reached")
        .groupBy(*SERIES_KEY)
        .agg(F.min("day").alias("first_day"))
    )
    return (
        lookup_join(mentions, first_required_days, SERIES_KEY)
        .filter(day >= F.col("first_day"))
        .select(*mentions.columns)
    )


def backfill_metrics(mentions: DataFrame, start: int, end: int) -> DataFrame:
    """Backfill metrics as if ``rolling_metrics`` ran over a 15-day window sliding by one day.

    Results differ from a full-history pass because frames are truncated at the start of each window.
    """
    elapsed_seconds = F.col("timestamp") - start
    return point_in_time_metrics(
        filter_time_range(mentions, start, end),
        first_run=F.greatest(ceil_div(elapsed_seconds - LOOKBACK, DAY), F.lit(0)),
        last_run=floor_div(elapsed_seconds, DAY),
        emitted=F.col("timestamp") > min(start + LOOKBACK, end) - DAY,
    )


def first_run_after(landed_at: Column) -> Column:
    """Return the time, in epoch seconds, of the first hourly run at or after ``landed_at``."""
    return (
        ceil_div(
            F.unix_micros(landed_at) - RUN_DELAY * MICROS_PER_SECOND,
            HOUR * MICROS_PER_SECOND,
        )
        * HOUR
        + RUN_DELAY
    )


def metrics_hourly_replay(mentions: DataFrame) -> DataFrame:
    """Replay the hourly metric runs, limiting each to the rows available by then according to ``landed_at``."""
    return _compute_run_metrics(
        mentions.withColumn("run_at", first_run_after(F.col("landed_at")))
    )


def metrics_without_delays(mentions: DataFrame) -> DataFrame:
    """Replay the hourly metric runs as if every row had arrived at its event time."""
    return _compute_run_metrics(mentions.withColumn("run_at", _on_time_run_at()))


def metrics_with_and_without_delays(mentions: DataFrame) -> DataFrame:
    """Return ``metrics_without_delays`` with the matching ``metrics_hourly_replay`` row, or null, in ``stored``.

    Both are computed from a single shuffle of the mentions, which avoids joining the much wider metric rows.
    """
    stored_visibility = {
        f"stored_{name}": value
        for name, value in _run_visibility_columns(F.col("run_at")).items()
    }
    mention_runs = drop_null_timestamps(mentions).select(
        *MENTIONS_SCHEMA.names, first_run_after(F.col("landed_at")).alias("run_at")
    )
    mention_runs = mention_runs.withColumns(
        _run_visibility_columns(_on_time_run_at()) | stored_visibility
    )
    combined = with_point_in_time_moments(
        mention_runs, SERIES_KEY, SERIES_ORDER, _METRIC_FRAMES, views=("", "stored_")
    )

    moment_columns = [name for frame in _METRIC_FRAMES for name in frame.moments]
    combined = combined.withColumns(
        {
            "punctual": F.struct(*moment_columns),
            **{name: F.col(f"stored_{name}") for name in moment_columns},
        }
    )
    stored_metrics = F.when(
        F.col(moment_columns[0]).isNotNull(), F.struct(*METRICS_SCHEMA.names, "run_at")
    ).alias("stored")
    measures = F.struct("count", "sentiment").alias("measures")
    combined = _derive_metrics(
        combined.select("*", measures),
        keep=("run_at", "punctual", "measures", moment_columns[0]),
    )
    on_time_moments = combined.select(
        "id",
        "timezone",
        "timestamp",
        "date",
        "symbol",
        "measures.*",
        "punctual.*",
        stored_metrics,
    )
    return _derive_metrics(
        on_time_moments.withColumn("run_at", _on_time_run_at()),
        keep=("run_at", "stored"),
    )


def too_late_for_metrics(mentions: DataFrame) -> DataFrame:
    """Return the rows that were at least a day old at the first run after their arrival."""
    mention_runs = mentions.select(
        "id",
        "timestamp",
        "landed_at",
        first_run_after(F.col("landed_at")).alias("run_at"),
    )
    return mention_runs.filter(F.col("timestamp") <= F.col("run_at") - DAY)


def point_in_time_metrics(
    mentions: DataFrame,
    *,
    first_run: Column,
    last_run: Column,
    emitted: Column,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Compute metrics for each ``emitted`` row as of the first run in which it was visible."""
    mention_runs = mentions.select(
        *MENTIONS_SCHEMA.names,
        *keep,
        first_run.alias("first_run"),
        last_run.alias("last_run"),
        emitted.alias("emitted"),
    )
    return _derive_metrics(
        with_point_in_time_moments(
            mention_runs, SERIES_KEY, SERIES_ORDER, _METRIC_FRAMES
        ),
        keep,
    )


def rolling_stddev_long(mentions: DataFrame) -> DataFrame:
    """Compute the rolling standard deviation of each symbol's counts over 8 and 16 weeks of rows."""
    counts = drop_null_timestamps(mentions).select(
        "id", "symbol", "timestamp", "date", "count"
    )
    return compute_symbol_moments(counts, COUNT_56D, COUNT_112D).rows.select(
        "id",
        "symbol",
        "timestamp",
        COUNT_56D.stddev().alias("std56"),
        COUNT_112D.stddev().alias("std112"),
    )


def _series_day() -> Column:
    """Return the epoch day of ``date``. Null dates map to infinity because they sort last in a series."""
    return F.coalesce(epoch_day(F.unix_seconds("date")), F.lit(math.inf))


def _compute_target_metrics(history: DataFrame, wanted: Column) -> DataFrame:
    """Compute metrics for the ``wanted`` rows from history already pruned to their window frames."""
    # The pruned history is small, so materializing it is cheaper than recomputing it on each later pass.
    history, row_count = stage_and_measure(
        history.select(*MENTIONS_SCHEMA.names, wanted.alias("is_wanted")), F.count("*")
    )
    series = split_series(history, SERIES_KEY, SERIES_ORDER, row_count)
    return _derive_metrics(
        with_moments(series, _METRIC_FRAMES).rows.filter("is_wanted")
    )


def _compute_run_metrics(mention_runs: DataFrame) -> DataFrame:
    """Compute each row's metrics as of ``run_at``, the first hourly run in which it is visible."""
    return point_in_time_metrics(
        drop_null_timestamps(mention_runs),
        **_run_visibility_columns(F.col("run_at")),
        keep=("run_at",),
    )


def _on_time_run_at() -> Column:
    return ceil_div(F.col("timestamp") - RUN_DELAY, HOUR) * HOUR + RUN_DELAY


def _run_visibility_columns(run_at: Column) -> dict[str, Column]:
    """Return the first and last hourly runs that read a row available by ``run_at``, and whether the first emits it."""
    timestamp = F.col("timestamp")
    return {
        "first_run": ceil_div(F.greatest(run_at, timestamp) - RUN_DELAY, HOUR),
        "last_run": floor_div(timestamp + (LOOKBACK - RUN_DELAY), HOUR),
        "emitted": (timestamp > run_at - DAY) & (timestamp <= run_at),
    }


def _derive_metrics(moments: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Derive metrics from moments. Zero-filling runs last, so symbols with too little history show no change."""
    metrics = moments.withColumns(
        {
            "symbol_sma1": COUNT_1D.mean(),
            "symbol_sma1_previous": baseline(COUNT_2D),
            "symbol_sma7": COUNT_7D.mean(),
            "symbol_sma7_previous": baseline(COUNT_14D),
            "symbol_sma14": COUNT_14D.mean(),
            "sma1_dif": momentum(COUNT_1D, COUNT_2D),
            "sma7_dif": momentum(COUNT_7D, COUNT_14D),
            "sma14_dif": relative_deviation(F.col("count"), COUNT_14D.mean()),
            "sentiment_sma1": SENTIMENT_1D.mean(),
            "sentiment_sma7": SENTIMENT_7D.mean(),
            "rsd_1": COUNT_1D.rsd(),
            "rsd_7": COUNT_7D.rsd(),
            "rsd_14": COUNT_14D.rsd(),
        }
    )
    double_columns = [
        field.name for field in METRICS_SCHEMA if isinstance(field.dataType, DoubleType)
    ]
    return fill_zero(metrics.select(*METRICS_SCHEMA.names, *keep), double_columns)
