"""Measure the impact of late-arriving data on the append-only metrics log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertide.functions.numbers import diff_beyond_tolerance
from tickertide.functions.times import epoch_day_to_date, epoch_day
from tickertide.operators.filters import filter_valid_symbols
from tickertide.plans.metrics import RUN_DELAY, metrics_with_and_without_delays
from tickertide.plans.serving import hourly_boards
from tickertide.schemas import MENTIONS_SCHEMA, METRICS_SCHEMA
from tickertide.sources.scratch import stage

_DERIVED_COLUMNS = [
    name for name in METRICS_SCHEMA.names if name not in MENTIONS_SCHEMA.names
]
_SCORE_COLUMNS = ("sma1_dif", "rsd_7")


def late_data_impact(mentions: DataFrame) -> DataFrame:
    """Report, per day, how the hourly metrics and leaderboards differ from a baseline with no late data.

    ``mentions`` holds cleaned rows with ``landed_at``. A row is missing if no run stored it, and changed
    if any metric differs beyond rounding tolerance. A leaderboard rank is changed if that hour's run
    assigned it to another id or left it empty; an entry is missed if that run omitted it from the leaderboard.
    """
    day = epoch_day_to_date(epoch_day(F.col("timestamp"))).alias("day")
    comparison = stage(_compare_metrics(mentions))
    metric_impact = comparison.groupBy(day).agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col("stored_run_at").isNull()).alias("missing_rows"),
        F.count_if("is_changed").alias("changed_rows"),
        *(
            F.max(diff_beyond_tolerance(F.col(f"stored_{name}"), F.col(name))).alias(
                f"max_{name}_gap"
            )
            for name in _SCORE_COLUMNS
        ),
    )
    board_impact = (
        _compare_boards(filter_valid_symbols(comparison))
        .groupBy(day)
        .agg(
            F.count("*").alias("board_places"),
            F.count_if(~F.col("place").eqNullSafe(F.col("stored_place"))).alias(
                "changed_places"
            ),
            F.count_if(F.col("stored_place").isNull()).alias("missed_entries"),
        )
    )
    return metric_impact.join(board_impact, "day", "left").fillna(0)


def _compare_metrics(mentions: DataFrame) -> DataFrame:
    """Return each row's baseline and stored leaderboard scores, flagging rows where any metric differs."""
    stored_columns = {
        f"stored_{name}": F.col("stored")[name]
        for name in (*_DERIVED_COLUMNS, "run_at")
    }
    combined = metrics_with_and_without_delays(mentions).withColumns(stored_columns)
    max_diff = F.greatest(
        *(
            diff_beyond_tolerance(F.col(f"stored_{name}"), F.col(name))
            for name in _DERIVED_COLUMNS
        )
    )
    output_columns = [
        "id",
        "timestamp",
        "symbol",
        "count",
        *_SCORE_COLUMNS,
        *(f"stored_{name}" for name in (*_SCORE_COLUMNS, "run_at")),
    ]
    return combined.select(*output_columns, (max_diff > 0).alias("is_changed"))


def _compare_boards(comparison: DataFrame) -> DataFrame:
    """Left join each baseline leaderboard entry to its ``stored_place``, which is null if unmatched."""
    on_time_rows = comparison.filter(
        F.col("stored_run_at") == F.col("timestamp") + RUN_DELAY
    )
    stored_boards = hourly_boards(
        on_time_rows.withColumns(
            {name: F.col(f"stored_{name}") for name in _SCORE_COLUMNS}
        )
    )
    join_keys = ["timestamp", "board", "id"]
    return hourly_boards(comparison).join(
        stored_boards.select(*join_keys, F.col("place").alias("stored_place")),
        join_keys,
        "left",
    )
