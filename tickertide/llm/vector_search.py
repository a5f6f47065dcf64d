"""Approximate maximum inner product search using learned partitions.

Each vector is assigned to the partition the router ranks highest. A query probes several of its
top-ranked partitions, and their vectors are ranked by exact inner product.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickertide.llm.batches import sizes_to_offsets
from tickertide.llm.routing import Router
from tickertide.llm.sampling import bounded_sample
from tickertide.operators.ordering import first_by_key
from tickertide.operators.tiles import IS_LEFT_COL, TILE_COLS, partition_into_tiles
from tickertide.session import ship_package
from tickertide.sources.scratch import stage

_SAMPLE_ROWS_PER_PART = 8
_RESULT_SCHEMA = "query_id long, vec_id long, score double, part int"


@dataclass(frozen=True)
class VectorIndex:
    """A partitioned vector index, with the size of each partition.

    Vectors and queries are tables of ``vec_id`` and ``embedding``; other columns are not read. A row
    is ignored if its id or vector is null, or if the vector is zero, has a null or non-finite component,
    or does not have the most common dimension. Rows are deduplicated by id, keeping the vector that sorts first.
    """

    vectors: DataFrame
    dimension: int
    router: Router
    sizes: np.ndarray
    tile_rows: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        levels: int = 7,
        sample_rows: int = 10_000,
        tile_rows: int = 1024,
    ) -> "VectorIndex":
        """Index the vectors into up to ``2 ** levels`` partitions, learned from a sample of ``sample_rows``.

        A task scores about ``tile_rows`` queries against as many vectors at a time, so a skewed
        partition is spread over many tasks.
        """
        valid_vectors = _filter_valid_vectors(vectors)
        most_common = (
            valid_vectors.groupBy(F.size("embedding").alias("size"))
            .count()
            .orderBy(F.desc("count"), "size")
            .first()
        )
        dimension = most_common["size"] if most_common else 1
        valid_vectors = stage(_deduplicate_vectors(valid_vectors, dimension))
        sample = bounded_sample(valid_vectors, sample_rows, "vec_id").toArrow()[
            "embedding"
        ]
        sample = (
            np.unique(_to_matrix(sample, dimension), axis=0)
            if len(sample)
            else np.ones((1, dimension))
        )
        router = Router.fit(
            sample,
            min(levels, max(len(sample) // _SAMPLE_ROWS_PER_PART, 1).bit_length() - 1),
        )

        def assign_partition(embeddings: pa.Array) -> pa.Array:
            return pa.array(
                router.ranking(_to_matrix(embeddings, dimension))[:, 0].astype(np.int32)
            )

        ship_package()
        indexed = stage(
            valid_vectors.withColumn(
                "part", F.arrow_udf(assign_partition, "int")("embedding")
            )
        )
        sizes = dict(indexed.groupBy("part").count().collect())
        return cls(
            indexed,
            dimension,
            router,
            np.array([sizes.get(part, 0) for part in range(router.parts)]),
            tile_rows,
        )

    def probes_for(
        self, queries: DataFrame, k: int, recall: float = 0.95, sample_rows: int = 256
    ) -> int:
        """Estimate the minimum number of partitions to probe to reach the given ``recall`` at ``k``.

        The ground truth is computed by brute force, with ``sample_rows`` queries against all vectors.
        """
        sample = stage(
            bounded_sample(
                _deduplicate_vectors(_filter_valid_vectors(queries), self.dimension),
                sample_rows,
                "vec_id",
            )
        )
        ground_truth = (
            self._nearest(sample, k, self.router.parts)
            .select("query_id", "part")
            .toArrow()
        )
        if not len(ground_truth):
            return 1
        sample = sample.toArrow()
        rankings = self.router.ranking(_to_matrix(sample["embedding"], self.dimension))
        query_indices = pc.index_in(
            ground_truth["query_id"], sample["vec_id"]
        ).to_numpy()
        probe_depths = np.argsort(rankings, axis=1)[
            query_indices, ground_truth["part"].to_numpy()
        ]
        return int(np.quantile(probe_depths, recall, method="higher")) + 1

    def search(self, queries: DataFrame, k: int, probes: int) -> DataFrame:
        """Return each query's top ``k`` from ``probes`` partitions: ``query_id``, ``rank``, ``vec_id`` and ``score``.

        More partitions are probed if those hold too few vectors, so only an index with fewer than ``k``
        candidates returns fewer rows. A query never matches its own id, and ties go to the smaller id.
        """
        neighbours = self._nearest(
            _deduplicate_vectors(_filter_valid_vectors(queries), self.dimension),
            k,
            probes,
        )
        return neighbours.select("query_id", "rank", "vec_id", "score")

    def _nearest(self, queries: DataFrame, k: int, probes: int) -> DataFrame:
        router = self.router
        sizes = self.sizes
        dimension = self.dimension

        def route(embeddings: pa.Array) -> pa.Array:
            ranking = router.ranking(_to_matrix(embeddings, dimension))
            preceding_counts = np.cumsum(sizes[ranking], axis=1) - sizes[ranking]
            is_probed = (np.arange(router.parts) < probes) | (preceding_counts <= k)
            return pa.ListArray.from_arrays(
                sizes_to_offsets(is_probed.sum(axis=1)),
                ranking[is_probed].astype(np.int32),
            )

        routed = stage(
            queries.withColumn("part", F.arrow_udf(route, "array<int>")("embedding"))
        )
        tiles = partition_into_tiles(
            routed.withColumn("part", F.explode("part")),
            self.vectors,
            ["part"],
            "vec_id",
            self.tile_rows,
        )
        candidates = tiles.groupBy("part", *TILE_COLS).applyInArrow(
            lambda tile: _search_tile(tile, dimension, k), _RESULT_SCHEMA
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        return candidates.withColumn("rank", rank).filter(F.col("rank") <= k)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    vectors = vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    is_finite = F.forall("embedding", lambda component: F.abs(component) < float("inf"))
    return vectors.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda component: component != 0)
    )


def _deduplicate_vectors(vectors: DataFrame, dimension: int) -> DataFrame:
    return first_by_key(
        vectors.filter(F.size("embedding") == dimension), ["vec_id"], ["embedding"]
    )


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    return np.asarray(pc.list_flatten(embeddings)).reshape(-1, dimension)


def _search_tile(tile: pa.Table, dimension: int, k: int) -> pa.Table:
    """Return each query's ``k`` nearest neighbours within one tile."""
    queries = tile.filter(tile[IS_LEFT_COL])
    vectors = tile.filter(pc.invert(tile[IS_LEFT_COL]))
    query_ids = queries["vec_id"].to_numpy()
    vec_ids = vectors["vec_id"].to_numpy()
    query_matrix = _to_matrix(queries["embedding"], dimension)
    vector_matrix = _to_matrix(vectors["embedding"], dimension)
    is_candidate = query_ids[:, None] != vec_ids
    if len(vec_ids) > k:
        products = np.where(is_candidate, query_matrix @ vector_matrix.T, -np.inf)
        tolerance = (
            1e-12 * np.abs(query_matrix).sum(axis=1) * np.abs(vector_matrix).max()
        )
        is_candidate &= (
            products >= (np.partition(products, -k, axis=1)[:, -k] - tolerance)[:, None]
        )
    rows, columns = np.nonzero(is_candidate)
    # Rounding in a matrix product depends on position. Sum in a fixed order so equal vectors score the same in any tile.
    scores = np.zeros(len(rows))
    for query_component, vector_component in zip(
        query_matrix.T.copy(), vector_matrix.T.copy()
    ):
        scores += query_component[rows] * vector_component[columns]
    order = np.lexsort((vec_ids[columns], -scores, rows))
    top_k = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
    rows = rows[top_k]
    columns = columns[top_k]
    scores = scores[top_k]
    partition_ids = vectors["part"].to_numpy()[columns]
    return pa.table(
        {
            "query_id": query_ids[rows],
            "vec_id": vec_ids[columns],
            "score": scores,
            "part": partition_ids,
        }
    )
