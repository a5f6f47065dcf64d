"""Tiled partitioning that distributes the hot keys of a many-to-many join across tasks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertide.functions.numbers import ceil_div
from tickertide.operators.joins import lookup_join
from tickertide.session import get_shuffle_partitions

TILE_COLS = ("_left_strip", "_right_strip")
IS_LEFT_COL = "_is_left"


def partition_into_tiles(
    left: DataFrame, right: DataFrame, key: Sequence[str], salt: str, side_rows: int
) -> DataFrame:
    """Union both sides, tagged with ``IS_LEFT_COL``, and repartition by ``key`` and ``TILE_COLS``.

    Each side of a key is hashed on ``salt`` into buckets of about ``side_rows`` rows, and each row
    is replicated once per bucket of the other side. Every pair of left and right rows with the same
    key then shares exactly one tile.
    """
    df = left.withColumn(IS_LEFT_COL, F.lit(True)).unionByName(
        right.withColumn(IS_LEFT_COL, F.lit(False))
    )
    is_left = F.col(IS_LEFT_COL)
    hot_keys = (
        df.groupBy(*key)
        .agg(
            ceil_div(F.count_if(is_left), side_rows).alias("_left_strips"),
            ceil_div(F.count_if(~is_left), side_rows).alias("_right_strips"),
        )
        .filter("_left_strips * _right_strips > 1")
    )

    def assign_buckets(num_buckets: Column, is_own_side: Column) -> Column:
        hashed_bucket = F.array(F.pmod(F.xxhash64(salt), num_buckets))
        all_buckets = F.sequence(F.lit(0), num_buckets - 1)
        return F.explode(F.when(is_own_side, hashed_bucket).otherwise(all_buckets))

    return (
        lookup_join(df, hot_keys, key)
        .fillna(1, ["_left_strips", "_right_strips"])
        .withColumn(TILE_COLS[0], assign_buckets(F.col("_left_strips"), is_left))
        .withColumn(TILE_COLS[1], assign_buckets(F.col("_right_strips"), ~is_left))
        .select(*df.columns, *TILE_COLS)
        .repartition(get_shuffle_partitions(df.sparkSession), *key, *TILE_COLS)
    )
