"""Deterministic samples of bounded size, for fitting small models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickertide.operators.joins import lookup_join

_HASH_BUCKETS = 2**62


def bounded_sample(
    df: DataFrame, max_rows: int, key_col: str, strata: Sequence[str] = ()
) -> DataFrame:
    """Sample at most ``max_rows`` distinct rows per stratum, selected by the hash of ``key_col``.

    Each stratum is downsampled to a small multiple of ``max_rows`` before the shuffle, so the cost
    of its task does not grow with the size of the stratum.
    """
    df = df.withColumn("_stratum", F.xxhash64(F.lit(0), *strata))
    stratum_sizes = df.groupBy("_stratum").agg(
        F.approx_count_distinct(key_col, 0.1).alias("_rows")
    )
    with_sizes = lookup_join(df, stratum_sizes, ["_stratum"])
    key_hash = F.pmod(F.xxhash64(key_col), _HASH_BUCKETS)
    downsampled = with_sizes.filter(
        key_hash / _HASH_BUCKETS * F.col("_rows") <= 3 * max_rows
    ).distinct()
    rank = F.row_number().over(
        Window.partitionBy("_stratum").orderBy(key_hash, key_col)
    )
    return (
        downsampled.withColumn("_place", rank)
        .filter(F.col("_place") <= max_rows)
        .drop("_stratum", "_rows", "_place")
    )
