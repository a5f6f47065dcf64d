"""Rolling metrics for a stream of incoming mentions.

Stored metrics are never updated, so computing them per micro-batch would make them depend on batch
boundaries. Instead, they are finalized once per ``landed_at`` period, when a row from a later
period closes it.
"""

from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickertide.functions.numbers import floor_div
from tickertide.functions.times import DAY
from tickertide.jobs.store import Store
from tickertide.plans.cleaning import clean_rows
from tickertide.plans.metrics import LOOKBACK, point_in_time_metrics
from tickertide.schemas import LONG, MENTIONS_SCHEMA, struct
from tickertide.sources.sinks import insert_ignore_unstaged, insert_ignore
from tickertide.sources.tables import Table
from tickertide.sources.versions import read_bookmark, write_bookmark
from tickertide.streaming.batches import Run

_LANDED_MENTIONS_SCHEMA = struct(MENTIONS_SCHEMA, period=LONG)


@dataclass(frozen=True)
class MetricsStream:
    """Streaming job that appends to ``store.metrics``. Rows must arrive in ``landed_at`` order."""

    store: Store
    period_seconds: int = DAY

    @property
    def history(self) -> Table:
        """Table of all cleaned rows, including late arrivals, with their landing period."""
        return self.store.log("landed_mentions", _LANDED_MENTIONS_SCHEMA)

    def start(
        self, mentions: DataFrame, dictionary: DataFrame, run: Run
    ) -> StreamingQuery:
        """Append each micro-batch to the history table and finalize the periods it closes."""
        period = floor_div(F.unix_seconds("landed_at"), self.period_seconds)

        def process_batch(batch_df: DataFrame, _: int) -> None:
            insert_ignore(
                clean_rows(batch_df, dictionary).withColumn("period", period),
                self.history,
            )
            self._settle(
                batch_df.groupBy(period).agg(F.max("timestamp")).collect(),
                include_open=False,
            )

        return run.each_batch(mentions, process_batch)

    def settle_open_period(self) -> None:
        """Write the open period's metrics at the end of a feed, when no later row will close it."""
        self._settle([], include_open=True)

    def _settle(self, batch_max_timestamps: list[Row], include_open: bool) -> None:
        """Write metrics for all due periods in one pass, given the batch's maximum timestamp per period."""
        bookmark_location = self.store.location("settled_period")
        bookmark = read_bookmark(bookmark_location)
        timestamps = defaultdict(list)
        for period, timestamp in [*bookmark.get("open", []), *batch_max_timestamps]:
            if not bookmark or period >= bookmark["open"][0][0]:
                timestamps[period] += [] if timestamp is None else [timestamp]
        max_timestamps = [
            (period, max(timestamps[period], default=None))
            for period in sorted(timestamps)
        ]

        closed_watermarks = _compute_period_high_watermarks(
            max_timestamps[:-1], bookmark.get("end")
        )
        due_watermarks = (
            _compute_period_high_watermarks(max_timestamps, bookmark.get("end"))
            if include_open
            else closed_watermarks
        )
        if due_watermarks:
            self._store_metrics(list(due_watermarks), list(due_watermarks.values()))
        if batch_max_timestamps:
            write_bookmark(
                bookmark_location,
                open=max_timestamps[-1:],
                end=max(closed_watermarks.values(), default=bookmark.get("end")),
            )

    def _store_metrics(self, periods: list[int], high_watermarks: list[int]) -> None:
        period = F.col("period")
        timestamp = F.col("timestamp")
        history_df = self.history.read(
            high_watermarks[0] - LOOKBACK, high_watermarks[-1]
        ).filter(period <= periods[-1])
        first_run = _count_below(periods, period)
        last_run = _count_below(high_watermarks, timestamp + LOOKBACK + 1) - 1
        should_emit = (period >= periods[0]) & (
            timestamp > F.get(F.lit(high_watermarks), first_run) - DAY
        )
        metrics_df = point_in_time_metrics(
            history_df, first_run=first_run, last_run=last_run, emitted=should_emit
        )
        insert_ignore_unstaged(
            metrics_df, history_df.filter(should_emit), self.store.metrics
        )


def _compute_period_high_watermarks(
    max_timestamps: list[tuple[int, int | None]], high_watermark: int | None
) -> dict[int, int]:
    """Map each period with a non-null timestamp to the maximum timestamp seen by the end of that period."""
    period_watermarks = {}
    for period, timestamp in max_timestamps:
        if timestamp is not None:
            high_watermark = period_watermarks[period] = (
                timestamp if high_watermark is None else max(high_watermark, timestamp)
            )
    return period_watermarks


def _count_below(sorted_values: list[int], value: Column) -> Column:
    """Count the ``sorted_values`` less than ``value``, using a binary search built from nested ``when`` expressions."""

    def build_search_expr(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        middle = (low + high) // 2
        return F.when(
            value > sorted_values[middle], build_search_expr(middle + 1, high)
        ).otherwise(build_search_expr(low, middle))

    return build_search_expr(0, len(sorted_values))
