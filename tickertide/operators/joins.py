"""Equi-joins that measure a table's size before broadcasting it."""

from collections.abc import Sequence
from functools import reduce
from operator import add, and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StringType

from tickertide.session import get_broadcast_limit, get_shuffle_partitions
from tickertide.sources.scratch import stage, stage_and_measure

# A key is hot if it holds more than 1 / _MAX_HOT_KEYS of all rows, which bounds the number of hot keys.
_MAX_HOT_KEYS = 10_000

# Bloom filter sizing: approximate keys per 64-bit word, and bytes per word when broadcast.
_KEYS_PER_WORD = 4
_WORD_BYTES = 24


def anti_join(
    df: DataFrame, keys_df: DataFrame, key_cols: Sequence[str] = ("id",)
) -> DataFrame:
    """Return the rows of ``df`` whose key is not in ``keys_df``, which is broadcast only if explicitly hinted."""
    # Keys compress so well that Spark's file-size estimate would otherwise broadcast many millions of them.
    return df.hint("merge").join(keys_df.select(*key_cols), list(key_cols), "left_anti")


def semi_join(
    df: DataFrame, keys_df: DataFrame, key_cols: Sequence[str] = ("id",)
) -> DataFrame:
    """Return the rows of ``df`` whose key is in ``keys_df``, the complement of ``anti_join``."""
    return df.hint("merge").join(keys_df.select(*key_cols), list(key_cols), "left_semi")


def split_by_keys(
    df: DataFrame, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split a large table by key membership in ``keys_df``, shuffling little more than the matching rows.

    Returns the ``semi_join`` result, then the ``anti_join`` result in two parts: the unshuffled
    majority and a shuffled remainder. If ``keys_df`` is too large to broadcast, rows are prefiltered
    with a Bloom filter and only the candidates that pass are joined to it.
    """
    key_cols, spark = keys_df.columns, df.sparkSession
    keys_df, can_broadcast = _stage_and_check_broadcastable(keys_df)
    if can_broadcast:
        return (
            semi_join(df, F.broadcast(keys_df), key_cols),
            anti_join(df, F.broadcast(keys_df), key_cols),
            df.limit(0),
        )
    num_words = (
        min(
            keys_df.count() // _KEYS_PER_WORD, get_broadcast_limit(spark) // _WORD_BYTES
        )
        + 1
    )
    key_hash = F.xxhash64(*key_cols)
    word_index = F.pmod(F.shiftright(key_hash, 18), num_words)
    bit_positions = [
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    ]
    bit1, bit2, bit3 = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in bit_positions
    )
    mask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
    bloom_df = F.broadcast(
        stage(
            keys_df.groupBy(word_index.alias("_word")).agg(
                F.bit_or(mask).alias("_bits")
            )
        )
    )
    might_contain = (word_index == F.col("_word")) & (
        mask.bitwiseAND(F.col("_bits")) == mask
    )
    candidates_df = df.join(bloom_df, might_contain, "left_semi")
    return (
        semi_join(candidates_df, keys_df, key_cols),
        df.join(bloom_df, might_contain, "left_anti"),
        anti_join(candidates_df, keys_df, key_cols),
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Stage ``df`` and add a broadcast hint only if its measured size is within the broadcast limit."""
    staged_df, can_broadcast = _stage_and_check_broadcastable(df)
    return F.broadcast(staged_df) if can_broadcast else staged_df


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Left-join a possibly skewed DataFrame to a lookup table with at most one row per key.

    A small lookup is broadcast. For a large one, only the hot-key entries are broadcast and the
    long tail is shuffled. If even those entries are too large, the join is salted. Both fallbacks
    scan ``df`` up to three times, so stage it first if it is expensive to compute.
    """
    key_cols = list(key_cols)
    lookup_df, can_broadcast = _stage_and_check_broadcastable(lookup_df)
    if can_broadcast:
        return df.join(F.broadcast(lookup_df), key_cols, "left")
    key_counts_df, total_rows = stage_and_measure(
        df.groupBy(*key_cols).agg(F.count("*").alias("_rows")), F.sum("_rows")
    )
    return skewed_join(
        df, lookup_df, find_hot_keys(key_counts_df, key_cols, "_rows", total_rows)
    )


def find_hot_keys(
    key_counts_df: DataFrame, key_cols: Sequence[str], count_col: str, total: int | None
) -> DataFrame:
    """Return the keys whose ``count_col`` exceeds both 1 and ``total // _MAX_HOT_KEYS``."""
    return key_counts_df.filter(
        F.col(count_col) > max((total or 0) // _MAX_HOT_KEYS, 1)
    ).select(*key_cols)


def skewed_join(
    df: DataFrame, lookup_df: DataFrame, hot_keys_df: DataFrame
) -> DataFrame:
    """Left-join ``df`` to a large lookup on the columns of ``hot_keys_df``, broadcasting or salting hot keys."""
    key_cols = hot_keys_df.columns
    aliases = {name: f"_hot_{name}" for name in key_cols}
    hot_lookup_df, can_broadcast = _stage_and_check_broadcastable(
        hot_keys_df.join(lookup_df, key_cols, "left").withColumnsRenamed(aliases)
    )
    if not can_broadcast:
        indexed_df = stage(df.withColumn("_row", F.monotonically_increasing_id()))
        return salted_join(indexed_df, lookup_df, key_cols, ["_row"]).drop("_row")

    hot_lookup_df = F.broadcast(hot_lookup_df)
    is_hot = reduce(
        and_, [F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()]
    )
    long_tail_df = df.join(hot_lookup_df, is_hot, "left_anti").join(
        lookup_df.hint("merge"), key_cols, "left"
    )
    return long_tail_df.unionByName(
        df.join(hot_lookup_df, is_hot).drop(*aliases.values())
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key_cols: Sequence[str],
    salt_cols: Sequence[str],
) -> DataFrame:
    """Left-join a skewed DataFrame to a lookup of any size, using salting instead of a broadcast.

    Each key's rows are distributed across shuffle partitions by the hash of ``salt_cols``, and its
    lookup entry is replicated only for the salt values that occur.
    """
    salted_df = df.withColumn(
        "_salt", F.pmod(F.xxhash64(*salt_cols), get_shuffle_partitions(df.sparkSession))
    )
    replicated_df = lookup_df.hint("merge").join(
        salted_df.select(*key_cols, "_salt").distinct(), list(key_cols)
    )
    return salted_df.join(
        replicated_df.hint("merge"), [*key_cols, "_salt"], "left"
    ).drop("_salt")


def filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join a possibly skewed DataFrame to ``keys_df`` on all columns of ``keys_df``."""
    lookup_df = keys_df.distinct().withColumn("_kept", F.lit(True))
    return (
        lookup_join(df, lookup_df, keys_df.columns).filter("_kept").select(*df.columns)
    )


def _stage_and_check_broadcastable(df: DataFrame) -> tuple[DataFrame, bool]:
    """Stage ``df`` and check whether its uncompressed size is within the broadcast limit."""
    byte_widths = [F.lit(8 * (len(df.columns) + 1))]
    for field in df.schema:
        if isinstance(field.dataType, StringType) or not isinstance(
            field.dataType, AtomicType
        ):
            byte_widths.append(
                F.zeroifnull(F.octet_length(F.col(field.name).cast("string")))
            )
    staged_df, size_bytes = stage_and_measure(df, F.sum(reduce(add, byte_widths)))
    return staged_df, (size_bytes or 0) <= get_broadcast_limit(df.sparkSession)
