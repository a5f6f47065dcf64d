"""Sorting, ranking and numbering rows."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickertide.sources.scratch import stage

# Number of low bits in which monotonically_increasing_id stores a row's index within its partition.
_INDEX_BITS = 33


def first_by_key(
    df: DataFrame, key: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row in ``order``. Each task drops its duplicates before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def ranking(metric: str, descending: bool = False) -> list[Column]:
    """Return a total sort order on ``metric``, treating null as greatest and breaking ties by ascending id."""
    return [
        F.desc_nulls_first(metric) if descending else F.asc_nulls_last(metric),
        F.asc("id"),
    ]


def sort_rows(df: DataFrame, metric: str, descending: bool = False) -> DataFrame:
    """Sort rows in ``ranking`` order."""
    return df.orderBy(*ranking(metric, descending))


def top_k(df: DataFrame, metric: str, descending: bool, k: int) -> DataFrame:
    """Return the first ``k`` rows in ``ranking`` order without a full sort."""
    return sort_rows(df, metric, descending).limit(k)


def limit_batch(df: DataFrame, batch_size: int | None) -> DataFrame:
    """Return the oldest ``batch_size`` rows, or all rows if it is None."""
    return df if batch_size is None else top_k(df, "timestamp", False, batch_size)


def with_global_index(
    df: DataFrame, order: Sequence[Column | str], output_col: str = "position"
) -> DataFrame:
    """Add a zero-based global row index in the given order, without shuffling to a single partition.

    Each range partition is indexed independently, then offset by the row count of the preceding
    partitions. Spark samples range boundaries randomly, so the partitions are staged before counting.
    """
    partitioned_df = stage(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                output_col: F.monotonically_increasing_id().bitwiseAND(
                    2**_INDEX_BITS - 1
                ),
            }
        )
    )
    row_counts = dict(partitioned_df.groupBy("_range").count().collect())
    offsets = accumulate(
        (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
        initial=0,
    )
    offset = F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})[_range]")
    return partitioned_df.withColumn(output_col, offset + F.col(output_col)).drop(
        "_range"
    )
