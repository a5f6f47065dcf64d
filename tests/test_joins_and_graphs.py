"""Tests for the join, ordering, graph and nearest-neighbour operators against brute-force results."""

from collections import Counter
from itertools import permutations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.building import make_df, values
from tickertide.operators import neighbours
from tickertide.operators.coincidence import find_cooccurrence_links
from tickertide.operators.components import find_component_roots
from tickertide.operators.joins import lookup_join
from tickertide.operators.ordering import top_k, with_global_index
from tickertide.session import BROADCAST_BYTES_KEY, configured


def reference_connected_components(edges):
    """Map each non-root node to its root, the smallest node in its connected component."""
    roots = {node: node for edge in edges for node in edge}
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return {node: root for node, root in roots.items() if node != root}


@pytest.mark.parametrize(
    "limit", [10**6, 200, 0], ids=["broadcast", "hot keys broadcast", "salted"]
)
def test_lookup_join_preserves_rows_with_hot_null_or_unmatched_keys(spark, limit):
    keys = ["hot"] * 50 + [None] * 20 + ["absent"] * 10 + ["cold", "lonely"]
    lookup_df = make_df(
        spark,
        [("hot", 1), ("cold", 2), ("unused" * 50, 3), (None, 4)],
        "key string, found int",
    )
    with configured(spark, {BROADCAST_BYTES_KEY: limit}):
        joined_df = lookup_join(
            make_df(spark, enumerate(keys), "n long, key string"), lookup_df, ["key"]
        )
    expected = [(n, key, {"hot": 1, "cold": 2}.get(key)) for n, key in enumerate(keys)]
    assert values(joined_df, "n", "key", "found") == expected


def test_global_index_is_contiguous_across_partitions(spark):
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        indexed_df = with_global_index(spark.range(1_000), [F.desc("id")])
    assert values(indexed_df, "position", "id") == [(n, 999 - n) for n in range(1_000)]


def test_top_k_breaks_ties_by_id_and_treats_null_as_greatest(spark):
    df = make_df(
        spark, [("c", 1.0), ("b", 1.0), ("a", None), ("d", 2.0)], "id string, x double"
    )
    assert [row.id for row in top_k(df, "x", True, 3).collect()] == ["a", "d", "b"]
    assert [row.id for row in top_k(df, "x", False, 3).collect()] == ["b", "c", "d"]


def test_connected_components_handle_chains_stars_and_cycles(spark):
    chain = Random(1).sample(range(100), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(200, 260)),
        (700, 701),
        (701, 702),
        (702, 700),
    ]
    roots_df = find_component_roots(
        make_df(spark, [*edges, *edges[:5], (900, 900)], "a long, b long")
    )
    assert values(roots_df, "node", "root") == sorted(
        reference_connected_components(edges).items()
    )


@pytest.mark.parametrize("crowd", [0, 12, 1_000])
def test_cooccurrence_links_are_exact_for_any_hot_hour_threshold(
    spark, crowd, monkeypatch
):
    monkeypatch.setattr("tickertide.operators.coincidence._TILE_ROWS", 3)
    rng = Random(3)
    hot_hours = [5, 6, 30, 60, 90]
    hours = {
        item: {*rng.sample(range(0, 120, 4), 5), *rng.sample(hot_hours, item % 5)}
        for item in range(60)
    }
    hours |= {item: {200, 230, 260} for item in (70, 71, 72)} | {
        item: {300, 301, 330} for item in (80, 81)
    }
    expected_pairs = [
        (a, b)
        for a, b in permutations(hours, 2)
        if len({hour // 24 for hour in hours[a] & hours[b]}) >= 3
    ]

    events_df = make_df(
        spark,
        [(item, hour) for item in hours for hour in hours[item]],
        "item long, hour long",
    )
    links_df, edges_df = find_cooccurrence_links(events_df, crowd)
    assert dict(links_df.where("links > 0").collect()) == Counter(
        item for item, _ in expected_pairs
    )
    assert reference_connected_components(
        edges_df.collect()
    ) == reference_connected_components(expected_pairs)


def test_hot_hours_link_all_items_without_materializing_all_pairs(spark):
    num_items = 20_000
    events_df = spark.range(num_items).selectExpr(
        "id AS item", "explode(array(0L, 24L, 48L, 100 + id div 2)) AS hour"
    )
    links_df, edges_df = find_cooccurrence_links(events_df, crowd=1_000)
    assert values(links_df.groupBy("links").count(), "links", "count") == [
        (num_items - 1, num_items)
    ]
    assert edges_df.count() < 3 * num_items


def make_vectors_df(spark, vectors):
    return make_df(
        spark,
        [(str(n), v) for n, v in enumerate(vectors.tolist())],
        "item string, vector array<double>",
    )


def test_scored_pairs_per_vector_grow_slowly_with_table_size(spark):
    def measure_pairs_per_vector(count):
        vectors = np.random.default_rng(count).normal(size=(count, 16))
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        return (
            neighbours.find_nearest_neighbours(
                make_vectors_df(spark, vectors), 5, 0.94, 0.02
            ).scored_pairs
            / count
        )

    assert measure_pairs_per_vector(20_000) < 1.3 * measure_pairs_per_vector(5_000)


def test_nearest_neighbours_have_high_recall_and_exact_scores(spark):
    vectors = np.random.default_rng(0).normal(size=(3_000, 12))
    vectors[:1_000] = vectors[0]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    result = neighbours.find_nearest_neighbours(
        make_vectors_df(spark, vectors), k=5, recall=0.97, tolerance=0.0
    ).rows.toPandas()

    exact_scores = vectors @ vectors.T
    np.fill_diagonal(exact_scores, -np.inf)
    item_ids = result["item"].astype(int)
    neighbour_ids = result["neighbour"].astype(int)
    assert (
        len(result)
        == len(result.drop_duplicates(["item", "neighbour"]))
        == 5 * len(vectors)
    )
    np.testing.assert_allclose(
        result["score"], exact_scores[item_ids, neighbour_ids], atol=1e-12
    )
    assert (
        np.mean(result["score"] >= np.sort(exact_scores)[item_ids, -5] - 1e-12) > 0.93
    )


@pytest.mark.parametrize("count", [0, 1, 3])
def test_nearest_neighbours_return_all_pairs_with_fewer_than_k_vectors(spark, count):
    df = make_df(
        spark,
        [(str(n), [np.cos(n), np.sin(n)]) for n in range(count)],
        "item string, vector array<double>",
    )
    result_df = neighbours.find_nearest_neighbours(
        df, k=5, recall=0.9, tolerance=0.0
    ).rows
    assert result_df.count() == count * max(count - 1, 0)
