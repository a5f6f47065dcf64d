import base64
import hashlib
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from tests.building import values
from tests.llm.corpus import EDGE_CASE_TEXTS, load_sample_texts, make_texts_df
from tickertide.llm import queries
from tickertide.llm.byte_bpe import SPLIT_PATTERN, BytePairCodec
from tickertide.llm.chunks import ChunkEncoder
from tickertide.llm.tokenizing import vocabulary_path


@pytest.fixture(scope="module")
def ranks():
    lines = (
        Path(vocabulary_path("byte_bpe_multi_50k.tiktoken")).read_bytes().splitlines()
    )
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


def expected_ids(ranks, texts):
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return [
        np.array(encoding.encode_ordinary(text or ""), "<u4").tobytes()
        for text in texts
    ]


def test_sample_matches_tiktoken_and_round_trips(spark, data_dir, ranks):
    texts = load_sample_texts(data_dir)
    expected = [
        (
            doc_id,
            len(ids) // 4,
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for (doc_id, text), ids in zip(
            texts.items(), expected_ids(ranks, texts.values())
        )
    ]
    result_df = queries.byte_pair_round_trip(spark, data_dir)
    assert sorted(map(tuple, result_df.collect())) == sorted(expected)


def test_edge_case_texts_round_trip(spark, ranks):
    codec = BytePairCodec(ranks)
    texts = EDGE_CASE_TEXTS * 2
    docs = make_texts_df(spark, enumerate(texts), "ids").withColumn(
        "ids", codec.encode("text")
    )
    rows = values(
        docs.withColumn("decoded", codec.decode("ids")), "doc_id", "ids", "decoded"
    )
    assert [row[1] for row in rows] == expected_ids(ranks, texts)
    assert [row[2].decode() for row in rows] == [text or "" for text in texts]
    assert docs.limit(0).collect() == []


def test_chunking_and_cache_eviction_preserve_token_ids(ranks, monkeypatch):
    monkeypatch.setattr("tickertide.llm.chunks._REMEMBERED_BYTES", 100_000)
    rng = random.Random(1)
    encode = ChunkEncoder(BytePairCodec(ranks).encode_strings)
    for _ in range(4):
        texts = [
            "".join(rng.choices("  \n\t ast'.,é1語", k=rng.randrange(14)))
            for _ in range(3000)
        ]
        assert encode(pa.array(texts)).to_pylist() == expected_ids(ranks, texts)
    for texts in ([None], [""], ["a"], [" ", " "]):
        assert encode(pa.array(texts, pa.string())).to_pylist() == expected_ids(
            ranks, texts
        )


@pytest.mark.parametrize("seed", range(20))
def test_merges_match_tiktoken_with_overlapping_pairs_and_shuffled_ranks(seed):
    rng = random.Random(seed)
    tokens = sorted({bytes(rng.choices(b"ab", k=rng.randint(2, 6))) for _ in range(40)})
    rng.shuffle(tokens)
    ranks = {
        token: rank
        for rank, token in enumerate(
            [bytes([byte_value]) for byte_value in range(256)] + tokens
        )
    }
    words = ["".join(rng.choices("aab", k=rng.randint(1, 40))) for _ in range(300)]
    assert BytePairCodec(ranks).encode_strings(words).to_pylist() == expected_ids(
        ranks, words
    )


def test_unicode_character_classes_match_tiktoken(ranks):
    # An apostrophe starts a new token only after a letter, a digit or whitespace.
    code_points = [*range(0xD800), *range(0xE000, 0x40000)]
    texts = [f"{chr(code_point)}'s" for code_point in code_points]
    encoded = BytePairCodec(ranks).encode_strings(texts).to_pylist()
    assert (
        sum(
            actual != expected
            for actual, expected in zip(
                encoded, expected_ids(ranks, texts), strict=True
            )
        )
        == 0
    )


def test_decoding_unknown_token_id_raises(ranks):
    with pytest.raises(IndexError):
        BytePairCodec(ranks).decode_block(
            pa.array([np.array([10**6], "<u4").tobytes()])
        )
