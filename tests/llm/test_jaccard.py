import random
from itertools import combinations

import numpy as np
import pytest

from tests.building import values
from tests.comparing import assert_same_rows, run_reference_query
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_words, make_texts_df, split_words
from tickertide.llm import queries
from tickertide.llm.jaccard import JaccardJoin
from tickertide.llm.partenum import PartEnum


def build_shingle_set(text):
    words = split_words(text)
    return frozenset(
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, 1))
        if words
    )


def apply_random_edits(words, seed, edit_count):
    words, rng = list(words), random.Random(seed)
    for replacement in generate_words(f"edit {seed}", edit_count):
        words[rng.randrange(len(words))] = replacement
    return words


def generate_edge_case_texts():
    """Generate pairs on both sides of the Jaccard threshold, a long transitive chain, and a near-duplicate cluster with outliers."""
    texts = [
        generate_words(size, size + 4 + extra_words)
        for size in (4, 8, 20, 40, 100)
        for extra_words in (0, size // 4)
    ]
    texts += [
        generate_words(-size, size + 4 + extra_words)
        for size in (3, 8, 20, 40, 100)
        for extra_words in (0, size // 4 + 1)
    ]
    texts += [
        generate_words("chain", 400)[start : start + 104] for start in range(0, 200, 10)
    ]
    texts += [
        apply_random_edits(generate_words("crowd", 150), seed, seed % 6)
        for seed in range(120)
    ]
    texts += [
        generate_words("footer", 60) + generate_words(f"page {seed}", seed)
        for seed in range(30)
    ]
    texts = (
        [" ".join(words) for words in texts]
        + EDGE_CASE_TEXTS * 2
        + ["Two  WORDS\n", "two words", "É a", "é a"]
    )
    random.Random(0).shuffle(texts)
    return texts


def test_sample_matches_reference_sql(spark, data_dir):
    result_df = queries.near_duplicate_components(spark, data_dir)
    assert_same_rows(
        result_df, run_reference_query(data_dir, "near_duplicate_components")
    )


def test_tiled_join_components_and_links_match_brute_force(spark):
    texts = generate_edge_case_texts()
    shingle_sets = [build_shingle_set(text) for text in texts]
    class_ids = [
        shingle_sets.index(shingles) if shingles else doc_id
        for doc_id, shingles in enumerate(shingle_sets)
    ]
    pairs = [
        (left, right)
        for left, right in combinations(range(len(shingle_sets)), 2)
        if shingle_sets[left]
    ]
    edges = [
        (a, b)
        for a, b in pairs
        if 100 * len(shingle_sets[a] & shingle_sets[b])
        >= 80 * len(shingle_sets[a] | shingle_sets[b])
    ]
    roots = list(range(len(shingle_sets)))
    while any(roots[left] != roots[right] for left, right in edges):
        for left, right in edges:
            roots[left] = roots[right] = min(roots[left], roots[right])

    join = JaccardJoin(make_texts_df(spark, enumerate(texts)), tile_shingles=4000)
    expected = [
        (doc_id, len(shingle_sets[doc_id]), root, roots.count(root))
        for doc_id, root in enumerate(roots)
    ]
    assert (
        values(
            join.components(), "doc_id", "n_shingles", "component_id", "component_size"
        )
        == expected
    )
    assert values(join.classes(), "doc_id", "class_id") == list(enumerate(class_ids))
    assert values(join.links(), "class_id", "other_id", "jaccard") == [
        (
            a,
            b,
            len(shingle_sets[a] & shingle_sets[b])
            / len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in edges
        if class_ids[a] == a and class_ids[b] == b
    ]


def test_keeps_exactly_one_row_per_duplicate_group(spark):
    text_a, text_b, text_c = (" ".join(generate_words(seed, 60)) for seed in "abc")
    rows = [
        (1, text_a),
        (1, text_a),
        (2, text_a + " more"),
        (None, text_b),
        (3, text_b),
        (3, text_c),
        (4, None),
        (5, None),
        (6, ""),
    ]
    docs = make_texts_df(spark, rows, "key", "doc", "size")
    deduplicated_df = JaccardJoin(docs).survivors()
    assert deduplicated_df.columns == docs.columns
    assert set(values(deduplicated_df, "doc_id", "text")) == {
        (1, text_a),
        (3, text_b),
        (3, text_c),
        (4, None),
        (5, None),
        (6, ""),
    }
    assert deduplicated_df.count() == 6


def test_empty_input_has_no_components(spark):
    assert JaccardJoin(make_texts_df(spark, [])).components().count() == 0


@pytest.mark.parametrize("percent", [50, 80, 95, 100])
def test_similar_sets_share_guaranteed_number_of_signatures(percent):
    scheme = PartEnum(percent)
    rng = np.random.default_rng(percent)
    for union_size in [*range(1, 120), 500, 3000] * 3:
        elements = rng.integers(2**64, size=union_size, dtype=np.uint64)
        difference_size = union_size * (100 - percent) // 100
        offset = int(rng.integers(difference_size + 1))
        left, right = (
            elements[offset:],
            elements[: union_size - difference_size + offset],
        )
        assert any(
            len(
                np.intersect1d(
                    scheme.signatures(left, band), scheme.signatures(right, band)
                )
            )
            >= max(
                scheme.shared_signatures(len(left), band),
                scheme.shared_signatures(len(right), band),
                1,
            )
            for band in scheme.bands(len(left)) & scheme.bands(len(right))
            if band == min(scheme.bands(max(len(left), len(right))))
        )
