import random
from itertools import combinations, pairwise, product
from unittest.mock import Mock

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_words,
    load_sample_texts,
    make_texts_df,
    split_words,
)
from tickertide.llm import chaining, queries
from tickertide.llm.chaining import (
    Match,
    align_chain,
    find_collinear_chains,
    edit_distance,
)
from tickertide.llm.passages import drop_repeated_passages
from tickertide.llm.screening import ranges_sharing_pairs
from tickertide.llm.shared_runs import _first_occurrence_indices
from tickertide.operators.joins import lookup_join, salted_join


def reference_edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_word in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_word in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_word != right_word),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def generate_near_duplicate_pairs(trials):
    """Yield synthetic passages of 50 to 100 words, each with a copy in which 5% to 20% of the inner words are edited."""
    for length, percent, trial in product(
        (50, 60, 80, 100), (5, 10, 15, 20), range(trials)
    ):
        seed = f"{length} {percent} {trial}"
        rng, source = random.Random(f"edits {seed}"), generate_words(seed, length)
        copy = [[word] for word in source]
        for pos in rng.sample(range(1, length - 1), length * percent // 100):
            copy[pos] = (
                rng.choice([["changed"], [], ["added", source[pos]]])
                if trial % 2
                else ["changed"]
            )
        yield source, sum(copy, [])


def find_passages_in_copies(spark, pairs):
    """Return the passages detected in each copy, after padding every text with 30 unrelated words on each side."""
    bodies = enumerate(body for pair in pairs for body in pair)
    rows = [
        (
            n,
            " ".join(
                generate_words(f"head {n}", 30) + body + generate_words(f"tail {n}", 30)
            ),
        )
        for n, body in bodies
    ]
    return [
        row.passages
        for row in sorted(drop_repeated_passages(make_texts_df(spark, rows)).collect())[
            1::2
        ]
    ]


def meets_passage_thresholds(source, copy):
    return len(copy) >= 50 and 5 * reference_edit_distance(source, copy) <= max(
        len(source), len(copy)
    )


def test_near_duplicate_detection_matches_reference_edit_distance(spark):
    pairs = list(generate_near_duplicate_pairs(20))
    for period in (4, 5):
        source = generate_words(period, 50)
        pairs.append(
            (
                source,
                [
                    "changed" if pos % period == 2 else word
                    for pos, word in enumerate(source)
                ],
            )
        )
    detected = find_passages_in_copies(spark, pairs)
    assert [bool(passages) for passages in detected] == [
        meets_passage_thresholds(*pair) for pair in pairs
    ]
    for pair_index, ((source, copy), passages) in enumerate(zip(pairs, detected)):
        for start, end, source_id, source_start, source_end, _ in passages:
            assert source_id == 2 * pair_index
            assert meets_passage_thresholds(
                source[source_start - 30 : source_end - 30], copy[start - 30 : end - 30]
            )


def test_removes_all_fifty_word_duplicates_from_sample_without_false_positives(
    spark, data_dir
):
    texts = load_sample_texts(data_dir)
    words_by_doc = {doc_id: split_words(text) for doc_id, text in texts.items()}
    seen = set()
    for row in sorted(
        queries.documents_without_repeated_passages(spark, data_dir).collect()
    ):
        words = words_by_doc[row.doc_id]
        removed = {
            pos for passage in row.passages for pos in range(passage.start, passage.end)
        }
        window_hashes = [
            hash(tuple(words[start : start + 50])) for start in range(len(words) - 49)
        ]
        duplicate_spans = [
            range(start, start + 50)
            for start, window_hash in enumerate(window_hashes)
            if window_hash in seen
        ]
        assert all(removed.issuperset(span) for span in duplicate_spans)
        seen.update(window_hashes)
        assert split_words(row.text) == [
            word for pos, word in enumerate(words) if pos not in removed
        ]
        assert row.removed_words == len(removed) and (
            removed or row.text == texts[row.doc_id]
        )
        for start, end, source_id, source_start, source_end, identity in row.passages:
            assert source_id < row.doc_id and end - start >= 50 and identity >= 0.8
            copy = words[start:end]
            source = words_by_doc[source_id][source_start:source_end]
            if len(copy) < 250:
                assert (
                    1
                    - reference_edit_distance(copy, source)
                    / max(len(copy), len(source))
                    >= identity - 1e-9
                )
    assert len(words_by_doc) == row.doc_id + 1


def test_removes_edited_and_reordered_passages_but_keeps_short_ones(spark, any_join):
    first = generate_words("first", 120)
    second = generate_words("second", 70)
    edited = (
        first[:25]
        + ["changed"]
        + first[26:55]
        + ["two", "more"]
        + first[55:85]
        + first[88:]
    )
    bodies = {
        1: first + second,
        2: edited,
        3: second + generate_words("between", 30) + [word.upper() for word in first],
        4: first[10:59],
        5: second[5:55],
    }
    rows = [
        (
            n,
            " ".join(
                generate_words(f"head {n}", 20) + body + generate_words(f"tail {n}", 20)
            ),
        )
        for n, body in bodies.items()
    ]
    result = {
        row.doc_id: row
        for row in drop_repeated_passages(make_texts_df(spark, rows)).collect()
    }
    assert {
        n: [tuple(passage)[:5] for passage in row.passages] for n, row in result.items()
    } == {
        1: [],
        2: [(20, 139, 1, 20, 140)],
        3: [(20, 90, 1, 140, 210), (120, 240, 1, 20, 140)],
        4: [],
        5: [(20, 70, 1, 145, 195)],
    }
    assert result[2].passages[0].identity == pytest.approx(1 - 6 / 120)
    assert result[3].text.split(" ") == generate_words("head 3", 20) + generate_words(
        "between", 30
    ) + generate_words("tail 3", 20)


def test_detects_passage_despite_short_partial_matches_in_earlier_documents(spark):
    passage = generate_words("hidden", 55)
    rows = [
        (1, passage[:45]),
        (2, passage[10:]),
        (3, passage),
        (4, generate_words("own", 9) + passage),
    ]
    rows += [(5, ["la"] * 40), (6, ["la"] * 70), (7, ["la"] * 300)]
    result = drop_repeated_passages(
        make_texts_df(spark, [(n, " ".join(words)) for n, words in rows])
    ).collect()
    assert {row.doc_id: row.removed_words for row in result if row.passages} == {
        4: 55,
        7: 300,
    }


def test_sources_that_share_only_a_phrase_are_not_fetched(spark, monkeypatch):
    def salted_join_spy(candidates_df, *args):
        fetched_ids.update(row.source_id for row in candidates_df.collect())
        return salted_join(candidates_df, *args)

    fetched_ids = set()
    sources = [generate_words(f"source {n}", 1_200) for n in range(30)]
    shared_phrases = [word for source in sources for word in source[1_020:1_026]]
    texts = [*sources, shared_phrases + sources[7][1_085:1_145]]
    monkeypatch.setattr("tickertide.llm.passages.salted_join", salted_join_spy)
    result = drop_repeated_passages(
        make_texts_df(spark, list(enumerate(map(" ".join, texts))))
    ).collect()
    assert [tuple(passage) for row in result for passage in row.passages] == [
        (180, 240, 7, 1_085, 1_145, 1.0)
    ]
    assert fetched_ids == {7}


def test_matches_with_sufficient_overlap_skip_screening(spark, monkeypatch):
    def screening_spy(texts_df, ranges_df, *args, **kwargs):
        screened_ids.update(row.source_id for row in ranges_df.collect())
        return ranges_sharing_pairs(texts_df, ranges_df, *args, **kwargs)

    screened_ids = set()
    quoted = generate_words("quoted", 200)
    copied = generate_words("copied", 200)
    texts = [quoted, copied, quoted[20:26] + copied[100:160]]
    monkeypatch.setattr("tickertide.llm.passages.ranges_sharing_pairs", screening_spy)
    result = drop_repeated_passages(
        make_texts_df(spark, list(enumerate(map(" ".join, texts))))
    ).collect()
    assert [tuple(passage) for row in result for passage in row.passages] == [
        (6, 66, 1, 100, 160, 1.0)
    ]
    assert screened_ids == {0}


def test_texts_with_only_spurious_matches_skip_alignment(spark, monkeypatch):
    def lookup_join_spy(docs_df, lookup_df, key):
        reread_ids.update(row.doc_id for row in lookup_df.collect())
        return lookup_join(docs_df, lookup_df, key)

    reread_ids = set()
    sources = [generate_words(f"source {n}", 100) for n in range(10)]
    shared_phrases = [word for source in sources for word in [*source[20:26], "and"]]
    texts = [*sources, shared_phrases, sources[3]]
    monkeypatch.setattr("tickertide.llm.passages.lookup_join", lookup_join_spy)
    result = drop_repeated_passages(
        make_texts_df(spark, list(enumerate(map(" ".join, texts))))
    ).collect()
    assert {row.doc_id: row.removed_words for row in result if row.passages} == {
        11: 100
    }
    assert reread_ids == {3, 11}


@pytest.mark.parametrize(
    "hashes", [[7], [5, 0, 5, 9, 0, 5], [1, 2**63 + 1, 1, 2**63 + 1]]
)
def test_first_occurrence_indices_compares_all_hash_bits(hashes):
    assert _first_occurrence_indices(np.array(hashes, np.uint64)).tolist() == [
        hashes.index(value) for value in hashes
    ]


def test_skips_wavefront_search_when_no_matching_word_is_in_range(monkeypatch):
    wavefronts_spy = Mock(wraps=chaining._wavefronts)
    monkeypatch.setattr(chaining, "_wavefronts", wavefronts_spy)
    words = np.repeat([1, 0, 2], [70, 200, 70])
    source = np.repeat([3, 0, 4], [70, 45, 70])
    for start in range(70, 267):
        assert not list(align_chain(words, source, [Match(start, 70, 4)], 50, 0.8, 66))
    assert wavefronts_spy.call_count == 0


@pytest.mark.parametrize("min_identity", [0.0, 0.6, 0.8, 1.0])
def test_early_termination_matches_full_search(monkeypatch, min_identity):
    def random_padding():
        return np.repeat(rng.integers(0, 6, 8), rng.integers(0, 16, 8))

    def align_cases():
        return [list(align_chain(*case, 50, min_identity, 66)) for case in cases]

    rng, cases = np.random.default_rng(0), []
    for length in rng.integers(4, 60, 300).tolist():
        target = random_padding()
        source = random_padding()
        shared = np.zeros(length, int)
        cases.append(
            (
                np.r_[target, shared, random_padding()],
                np.r_[source, shared, random_padding()],
                [Match(len(target), len(source), 4)],
            )
        )
    for target_gap, source_gap in product(range(15), repeat=2):
        target = np.repeat([0, 1, 3], [49, target_gap, 9])
        source = np.repeat([0, 2, 3], [49, source_gap, 9])
        cases.append((target, source, [Match(0, 0, 4)]))
    actual = align_cases()
    monkeypatch.setattr(chaining, "_dead_end", lambda *args: None)
    assert any(actual) and actual == align_cases()


def test_handles_edge_case_rows_and_empty_input(spark):
    text = " ".join(generate_words("text", 80))
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, text),
        (20, text),
        (None, text),
        (21, text),
        (21, text),
        (22, EDGE_CASE_TEXTS[-1]),
    ]
    docs_df = make_texts_df(spark, rows, "seed", "passages", "blocks")
    result = [
        (row.doc_id, row.text) for row in drop_repeated_passages(docs_df).collect()
    ]
    assert sorted(result, key=str) == sorted(
        [*rows[:-3], (21, ""), (21, ""), (22, "")], key=str
    )
    assert drop_repeated_passages(docs_df.limit(0)).count() == 0


@pytest.mark.parametrize("seed", range(30))
def test_first_chain_has_highest_score_of_all_ordered_subsets(seed):
    def score(chain):
        gaps = [
            (curr.start - prev.end, curr.source_start - prev.source_end)
            for prev, curr in pairwise(chain)
        ]
        if any(min(gap) < 0 for gap in gaps):
            return 0
        return sum(match.length for match in chain) - sum(map(sum, gaps)) / 16

    rng = random.Random(seed)
    matches = sorted(
        Match(*rng.choices(range(200), k=2), rng.randint(1, 20)) for _ in range(9)
    )
    chains = find_collinear_chains(matches)
    assert sorted(match for chain in chains for match in chain) == matches
    assert score(chains[0]) == max(
        score(subset) for size in range(1, 10) for subset in combinations(matches, size)
    )


def test_edit_distance_matches_reference_up_to_limit():
    rng = random.Random(0)
    for _ in range(500):
        left, right = (rng.choices(range(3), k=rng.randrange(12)) for _ in range(2))
        assert edit_distance(left, right, limit=5) == min(
            reference_edit_distance(left, right), 6
        )
