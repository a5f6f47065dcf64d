"""Approximate nearest neighbour search over unit vectors by inner product.

Vectors are compared only within small groups, which avoids an all-pairs comparison. Initial groups
are random-hyperplane LSH buckets. Later iterations also group vectors that share a neighbour, since
those are likely to be neighbours too (NN-descent, Dong et al., 2011). The per-vector cost of an
iteration is roughly independent of table size. The search stops once it reaches the target recall
on a fixed-size sample whose exact neighbours are known.
"""

import itertools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickertide.functions.numbers import ceil_div
from tickertide.operators.joins import lookup_join
from tickertide.session import ship_package, get_shuffle_partitions
from tickertide.sources.scratch import stage, stage_and_measure

# Number of vectors sampled to estimate recall. Independent of table size, as every task receives them.
_RECALL_SAMPLE_SIZE = 400

# Groups assigned to each vector per iteration, and candidates retained per vector as a multiple of k.
_HASH_TABLES_PER_PASS = 12
_MEMORY = 8

# Target group size. It doubles, up to the maximum, after an iteration that barely improves recall.
_GROUP_ROWS = 128
_MAX_GROUP_ROWS = 2_048

_PAIR_SCHEMA = "item string, neighbour string, score double"


@dataclass(frozen=True)
class Neighbours:
    """Search result: rows of ``item``, ``neighbour``, ``place`` and exact ``score``, and the number of pairs scored."""

    rows: DataFrame
    scored_pairs: int


def find_nearest_neighbours(
    vectors: DataFrame, k: int, recall: float, tolerance: float
) -> Neighbours:
    """Find ``k`` approximate nearest neighbours per ``(item, vector)``, or all other items if there are fewer.

    ``recall`` is the target fraction of returned scores that are no more than ``tolerance`` below
    their item's exact ``k``-th best score.
    """
    ship_package()
    vectors, num_vectors = stage_and_measure(
        vectors.select("item", "vector"), F.count("*")
    )
    neighbours = _best(
        vectors.limit(0).selectExpr("item", "item AS neighbour", "0D AS score"), k
    )
    k = min(k, num_vectors - 1)
    if k < 1:
        return Neighbours(neighbours, 0)

    kth_scores = _sample_exact_kth_scores(vectors, k)
    sample_rows = F.when(
        F.col("item").isin(list(kth_scores)) & (F.col("place") <= k),
        F.struct("item", "score"),
    )
    progress = F.struct(F.count_if(F.col("place") == k), F.collect_list(sample_rows))
    group_rows = _GROUP_ROWS
    previous_recall = 0.0
    scored_pairs = 0
    for iteration in itertools.count():
        num_planes = max(num_vectors // group_rows, 1).bit_length() - 1
        groups, num_pairs = _collect_groups(
            _assign_groups(vectors, neighbours, k * _MEMORY, num_planes, iteration),
            2 * group_rows,
        )
        candidates = _compare_within_groups(groups, k * _MEMORY).union(
            neighbours.drop("place")
        )
        neighbours, (num_complete, sample_scores) = stage_and_measure(
            _best(candidates, k * _MEMORY), progress
        )
        scored_pairs += num_pairs
        sample_recall = sum(
            score >= kth_scores[item] - tolerance - 1e-12
            for item, score in sample_scores
        ) / (k * len(kth_scores))
        if num_complete == num_vectors and sample_recall >= min(recall, 1):
            return Neighbours(neighbours.filter(F.col("place") <= k), scored_pairs)
        if sample_recall < previous_recall + 0.01:
            group_rows = min(2 * group_rows, _MAX_GROUP_ROWS)
        previous_recall = sample_recall


def _sample_exact_kth_scores(vectors: DataFrame, k: int) -> dict[str, float]:
    """Return the exact ``k``-th best score for each item in a deterministic sample."""
    sample = (
        vectors.orderBy(F.xxhash64("item"), "item")
        .limit(_RECALL_SAMPLE_SIZE)
        .toArrow()
        .combine_chunks()
        .to_batches()[0]
    )
    pairs = vectors.mapInArrow(
        lambda batches: (_top_pairs(sample, batch, k) for batch in batches),
        _PAIR_SCHEMA,
    )
    return dict(
        _best(pairs, k).filter(F.col("place") == k).select("item", "score").collect()
    )


def _assign_groups(
    vectors: DataFrame,
    neighbours: DataFrame,
    max_candidates: int,
    num_planes: int,
    iteration: int,
) -> DataFrame:
    """Add each vector's ``groups`` for this iteration and ``bar``, the score a new neighbour must exceed."""
    # Hash neighbours with a shared seed so that items with similar neighbour lists land in the same groups.
    neighbour_hashes = F.sort_array(
        F.collect_list(F.xxhash64("neighbour", F.lit(iteration)))
    )
    signatures = neighbours.groupBy("item").agg(
        F.slice(neighbour_hashes, 1, _HASH_TABLES_PER_PASS - 1).alias("drawn"),
        F.when(F.count("*") == max_candidates, F.min("score")).alias("bar"),
    )
    buckets = _lsh_buckets(
        num_planes,
        tables=_HASH_TABLES_PER_PASS if iteration == 0 and num_planes else 1,
        seed=iteration,
    )
    groups = F.concat(buckets, F.coalesce("drawn", F.array())).alias("groups")
    return stage(
        vectors.join(signatures, "item", "left")
        .select("item", "vector", "bar", groups)
        .fillna(-2.0, ["bar"])
    )


def _lsh_buckets(num_planes: int, tables: int, seed: int) -> Column:
    """Return the random-hyperplane LSH bucket ids of ``vector``, one per hash table."""

    def hash_vectors(vectors: pa.Array) -> pa.Array:
        matrix = _to_matrix(vectors)
        normals = np.random.default_rng(seed).standard_normal(
            (matrix.shape[1], tables * num_planes)
        )
        sign_bits = (matrix @ normals > 0).reshape(len(matrix), tables, num_planes)
        bucket_ids = sign_bits @ (1 << np.arange(num_planes)) * tables + np.arange(
            tables
        )
        return pa.ListArray.from_arrays(
            np.arange(len(matrix) + 1) * tables, bucket_ids.ravel()
        )

    return F.arrow_udf(hash_vectors, "array<long>")("vector")


def _collect_groups(memberships: DataFrame, max_rows: int) -> tuple[DataFrame, int]:
    """Return one row of ``members`` per group and the total pair count. Oversized groups are split by hash."""
    members = memberships.withColumn("group", F.explode("groups"))
    sizes = members.groupBy("group").agg(
        F.count("*").alias("size"), ceil_div(F.count("*"), max_rows).alias("pieces")
    )
    sizes, num_pairs = stage_and_measure(sizes, F.expr("sum(size * size div pieces)"))
    groups = (
        lookup_join(members, sizes.filter("pieces > 1"), ["group"])
        .withColumn(
            "piece",
            F.pmod(
                F.xxhash64("item", "groups", "group"), F.coalesce("pieces", F.lit(1))
            ),
        )
        .repartition(get_shuffle_partitions(members.sparkSession), "group", "piece")
        .groupBy("group", "piece")
        .agg(F.collect_list(F.struct("item", "vector", "bar")).alias("members"))
    )
    return groups.filter("size(members) > 1"), num_pairs


def _compare_within_groups(groups: DataFrame, max_candidates: int) -> DataFrame:
    def score_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in itertools.chain.from_iterable(
            batch["members"] for batch in batches
        ):
            members = pa.RecordBatch.from_struct_array(group.values)
            yield _top_pairs(
                members, members, max_candidates, members["bar"].to_numpy()[:, None]
            )

    return groups.mapInArrow(score_groups, _PAIR_SCHEMA)


def _top_pairs(
    left: pa.RecordBatch,
    right: pa.RecordBatch,
    k: int,
    threshold: np.ndarray | int = -2,
) -> pa.RecordBatch:
    """Return each left item's top ``k + 1`` matches above ``threshold``. The extra one allows for a self-match."""
    k = min(k + 1, len(right))
    scores = (_to_matrix(left["vector"]) @ _to_matrix(right["vector"]).T).clip(-1, 1)
    top_indices = np.argpartition(scores, -k, axis=1)[:, -k:]
    left_indices, positions = np.nonzero(
        np.take_along_axis(scores, top_indices, axis=1) > threshold
    )
    right_indices = top_indices[left_indices, positions]
    pairs = [
        left["item"].take(left_indices),
        right["item"].take(right_indices),
        scores[left_indices, right_indices],
    ]
    return pa.record_batch(pairs, ["item", "neighbour", "score"])


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def _best(pairs: DataFrame, k: int) -> DataFrame:
    unique_pairs = (
        pairs.filter("item != neighbour")
        .groupBy("item", "neighbour")
        .agg(F.max("score").alias("score"))
    )
    rank = F.row_number().over(
        Window.partitionBy("item").orderBy(F.desc("score"), "neighbour")
    )
    return unique_pairs.select(
        "item", "neighbour", rank.alias("place"), "score"
    ).filter(F.col("place") <= k)
