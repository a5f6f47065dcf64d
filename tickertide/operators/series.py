"""Window operations over ordered series of any length.

A plain Spark window sorts all rows of a key in one task. ``split_series`` splits oversized series
into consecutive blocks. Operators process each block independently and carry forward only the state
that the next block needs: lookback rows, a running total or the last value.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tickertide.functions.numbers import floor_div
from tickertide.operators.joins import broadcast_if_small
from tickertide.operators.ordering import with_global_index
from tickertide.session import (
    SERIES_ROWS_KEY,
    get_shuffle_partitions,
    estimate_num_partitions,
)
from tickertide.sources.scratch import stage_and_measure

BLOCK_COL = "_block"
POSITION_COL = "_position"

# Sentinel block id for a series that was not split.
_UNSPLIT_BLOCK = -1

# A series is split once it exceeds the average row count per task, clamped to these bounds.
_MIN_SERIES_ROWS = 65_536
_MAX_SERIES_ROWS = 1_000_000

# Block size is the row limit divided by this factor, so that blocks distribute evenly across tasks.
_BLOCKS_PER_TASK = 4

# Minimum number of rows that justifies a separate task.
_MIN_TASK_ROWS = 8_192


@dataclass(frozen=True)
class Series:
    """Rows partitioned by ``key`` and sorted by ``order``, ascending with nulls last.

    Construct one directly only if the series length is bounded, for example by one row per hour.
    """

    rows: DataFrame
    key: Sequence[str]
    order: Sequence[str]
    block_rows: int | None = None
    tasks: int | None = None

    @property
    def is_split(self) -> bool:
        return self.block_rows is not None

    @property
    def block_key(self) -> list[str]:
        """The partition columns that identify a block small enough for one task."""
        return [*self.key, BLOCK_COL] if self.is_split else list(self.key)

    @property
    def sort_order(self) -> list[Column]:
        return [F.asc_nulls_last(name) for name in self.order]

    @property
    def window(self) -> WindowSpec:
        return Window.partitionBy(*self.block_key).orderBy(*self.sort_order)

    @property
    def cut_rows(self) -> DataFrame:
        """The rows belonging to series that were split into blocks."""
        return self.rows.filter(F.col(BLOCK_COL) != _UNSPLIT_BLOCK)

    def spread(self) -> DataFrame:
        """Repartition by block if ``tasks`` is set. Spark would size partitions by bytes, not by per-row cost."""
        return (
            self.rows.repartition(self.tasks, *self.block_key)
            if self.tasks
            else self.rows
        )

    def having(self, df: DataFrame) -> "Series":
        """Return a copy of this series backed by ``df``, which must be derived from its rows."""
        return replace(self, rows=df)

    def to_frame(self) -> DataFrame:
        """Return the rows without the block metadata columns."""
        return self.rows.drop(BLOCK_COL, POSITION_COL)


def split_series(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    total_rows: int | None = None,
) -> Series:
    """Count rows per key and split oversized series into blocks. ``order`` must be unique within a series.

    ``df`` is read more than once, so stage it first if it is expensive to compute. The count is
    skipped if ``total_rows`` is given and too small for any series to exceed the limit.
    """
    spark, max_length = df.sparkSession, total_rows
    if total_rows is None or total_rows > _get_series_row_limit(spark, total_rows):
        key_counts, (total_rows, max_length) = stage_and_measure(
            df.groupBy(*key).agg(F.count("*").alias("_rows")),
            F.struct(F.sum("_rows"), F.max("_rows")),
        )
    if not total_rows:
        return Series(df, key, order)
    row_limit = _get_series_row_limit(spark, total_rows)
    series = Series(
        df,
        key,
        order,
        tasks=min(
            total_rows // _MIN_TASK_ROWS + 1, estimate_num_partitions(spark, total_rows)
        ),
    )
    if max_length <= row_limit:
        return series

    hot_keys = broadcast_if_small(
        key_counts.filter(F.col("_rows") > row_limit).select(
            F.struct(*key).alias("_long")
        )
    )
    is_hot_key = F.struct(*key) == F.col("_long")
    hot_series = _split_into_blocks(
        series.having(df.join(hot_keys, is_hot_key, "left_semi")), row_limit
    )
    unsplit_df = df.join(hot_keys, is_hot_key, "left_anti").withColumn(
        BLOCK_COL, F.lit(_UNSPLIT_BLOCK)
    )
    return hot_series.having(
        hot_series.rows.unionByName(unsplit_df, allowMissingColumns=True)
    )


def with_lookback_rows(series: Series, lookback: int, flag_col: str) -> Series:
    """Copy the preceding ``lookback`` rows into each block, and mark the copies in ``flag_col``."""
    block = F.col(BLOCK_COL)
    last_target_block = F.coalesce(
        floor_div(F.col(POSITION_COL) + lookback, series.block_rows), block
    )
    replicated_df = series.rows.withColumn(
        "_reader", F.explode(F.sequence(block, last_target_block))
    )
    target_block = F.col("_reader")
    return series.having(
        replicated_df.withColumns(
            {flag_col: target_block != block, BLOCK_COL: target_block}
        ).drop("_reader")
    )


def with_previous_value(series: Series, column: str, output_col: str) -> Series:
    """Add the last non-null value of ``column`` over all preceding rows."""
    value = F.col(column)
    return _aggregate_preceding_rows(
        series,
        column,
        output_col,
        running=lambda source: F.last(source, ignorenulls=True),
        summary=F.max_by(value, F.when(value.isNotNull(), F.col(POSITION_COL))),
        combine=F.coalesce,
    )


def with_previous_total(series: Series, column: str, output_col: str) -> Series:
    """Add the cumulative sum of ``column`` over all preceding rows, which is 0 for the first row."""
    return _aggregate_preceding_rows(
        series,
        column,
        output_col,
        running=F.sum,
        summary=F.sum(column),
        combine=lambda block_sum, prior_sum: F.zeroifnull(block_sum)
        + F.zeroifnull(prior_sum),
    )


def _aggregate_preceding_rows(
    series: Series,
    column: str,
    output_col: str,
    running: Callable[[str], Column],
    summary: Column,
    combine: Callable[[Column, Column], Column],
) -> Series:
    """Combine a running aggregate of the block's preceding rows with one of the preceding blocks' summaries."""
    block_agg = running(column).over(
        series.window.rowsBetween(Window.unboundedPreceding, -1)
    )
    if not series.is_split:
        return series.having(
            series.rows.withColumn(output_col, combine(block_agg, F.lit(None)))
        )

    preceding_blocks = (
        Window.partitionBy(*series.key)
        .orderBy(BLOCK_COL)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Wrap the key in a struct to make the join null-safe.
    join_key = F.struct(*series.block_key)
    prior_aggs = (
        series.cut_rows.groupBy(*series.block_key)
        .agg(summary.alias("_summary"))
        .select(
            join_key.alias("_into"),
            running("_summary").over(preceding_blocks).alias("_carried"),
        )
    )
    df = series.rows.join(
        broadcast_if_small(prior_aggs), join_key == F.col("_into"), "left"
    )
    return series.having(
        df.withColumn(output_col, combine(block_agg, F.col("_carried"))).drop(
            "_into", "_carried"
        )
    )


def _split_into_blocks(series: Series, row_limit: int) -> Series:
    block_rows = max(row_limit // _BLOCKS_PER_TASK, 1)
    indexed_df = with_global_index(
        series.rows, [*series.key, *series.sort_order], POSITION_COL
    )
    blocks = indexed_df.withColumn(
        BLOCK_COL, floor_div(F.col(POSITION_COL), block_rows)
    )
    return replace(series, rows=blocks, block_rows=block_rows)


def _get_series_row_limit(spark: SparkSession, total_rows: int) -> int:
    rows_per_task = total_rows // get_shuffle_partitions(spark)
    return int(
        spark.conf.get(
            SERIES_ROWS_KEY,
            str(min(max(rows_per_task, _MIN_SERIES_ROWS), _MAX_SERIES_ROWS)),
        )
    )
