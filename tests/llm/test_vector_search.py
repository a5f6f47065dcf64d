import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.building import make_df, values
from tickertide.llm import queries
from tickertide.llm.routing import balanced_partition, build_knn_graph
from tickertide.llm.vector_search import VectorIndex

VECTORS_SCHEMA = "vec_id long, embedding array<float>, part string"


def compute_recall(results, ids, matrix, k):
    """Return recall@k against a brute-force search, asserting that scores and ranks are exact."""
    hits = 0
    for query_id in ids[ids % 20 == 0]:
        scores = dict(
            zip(ids.tolist(), (matrix * matrix[ids == query_id]).sum(axis=1).tolist())
        )
        rows = sorted(
            (row for row in results if row.query_id == query_id),
            key=lambda row: (-row.score, row.vec_id),
        )
        assert [row.rank for row in rows] == list(range(1, k + 1))
        assert all(
            row.score == pytest.approx(scores[row.vec_id], abs=1e-12) for row in rows
        )
        nearest = sorted(
            set(scores) - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:k]
        hits += len(set(nearest) & {row.vec_id for row in rows})
    return hits / len(results)


def generate_clustered_vectors(count, rng):
    centroids = rng.standard_normal((32, 16))
    return (
        centroids[np.arange(count) % 32] + 0.15 * rng.standard_normal((count, 16))
    ).astype(np.float32)


def test_sample_recall_is_at_least_90_percent(spark, data_dir):
    table = pq.read_table(f"{data_dir}/embeddings.parquet")
    result_df = queries.nearest_embeddings(spark, data_dir)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert (
        compute_recall(
            result_df.collect(),
            table["vec_id"].to_numpy(),
            np.array(table["embedding"].to_pylist()),
            20,
        )
        >= 0.9
    )


def test_clustered_vectors_need_few_probes_despite_varying_norms_and_duplicates(spark):
    rng = np.random.default_rng(0)
    matrix = generate_clustered_vectors(3000, rng) * rng.uniform(
        0.7, 1.4, (3000, 1)
    ).astype(np.float32)
    matrix[::3] = matrix[0]
    vectors_df = make_df(spark, enumerate(matrix.tolist()), VECTORS_SCHEMA)
    index = VectorIndex.build(vectors_df, levels=5, sample_rows=1500, tile_rows=200)
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    probes = index.probes_for(queries_df, 10)
    assert probes <= 8 and index.sizes.sum() == 3000
    assert (
        compute_recall(
            index.search(queries_df, 10, probes).collect(),
            np.arange(3000),
            matrix.astype(float),
            10,
        )
        >= 0.9
    )


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (0, [1, 0]),
        (3, [2, 5]),
        (2, [2, 7]),
        (2, [2, 7]),
        (1, [-1, 0]),
        (1, [9, 9]),
    ]
    invalid_vectors = [
        None,
        [],
        [0, -0.0],
        [1, None],
        [float("nan"), 1],
        [float("inf"), 1],
        [1, 2, 3],
    ]
    vectors_df = make_df(
        spark,
        [*valid_rows, (None, [5, 5]), *enumerate(invalid_vectors, 10)],
        VECTORS_SCHEMA,
    )
    result_df = VectorIndex.build(vectors_df).search(
        vectors_df.filter("vec_id = 0 or vec_id >= 10"), k=20, probes=1
    )
    assert values(result_df, *result_df.columns) == [
        (0, 1, 2, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, 1, -1.0),
    ]


def test_empty_table_returns_no_rows(spark):
    vectors_df = make_df(spark, [], VECTORS_SCHEMA)
    index = VectorIndex.build(vectors_df)
    assert index.search(vectors_df, 20, index.probes_for(vectors_df, 20)).count() == 0


def test_graph_partitions_are_balanced_and_preserve_clusters():
    rng = np.random.default_rng(1)
    matrix = generate_clustered_vectors(2048, rng)
    graph = build_knn_graph(matrix / np.linalg.norm(matrix, axis=1, keepdims=True))
    partition_ids = balanced_partition(graph, 3, rng)
    assert np.abs(np.bincount(partition_ids) - 256).max() <= 26
    assert (partition_ids[graph] == partition_ids[:, None]).mean() >= 0.9
