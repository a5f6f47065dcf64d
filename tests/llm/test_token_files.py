import math
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    encode_with_tokenizers,
    load_sample_texts,
    make_texts_df,
)
from tickertide.llm import queries
from tickertide.llm.elias_fano import EliasFano
from tickertide.llm.token_files import TokenShard, read_token_files, write_token_files
from tickertide.llm.tokenizing import DocumentTokenizer, vocabulary_path

VOCABULARY_FILE = "byte_bpe_50k.json"


def test_sample_round_trip_matches_reference_token_ids(spark, data_dir):
    texts = dict(sorted(load_sample_texts(data_dir).items()))
    ids = encode_with_tokenizers(VOCABULARY_FILE, texts.values(), 0)
    expected = list(
        zip(
            texts,
            accumulate(map(len, ids), initial=0),
            map(len, ids),
            map(zlib.crc32, ids),
        )
    )
    assert (
        sorted(map(tuple, queries.token_file_round_trip(spark, data_dir).collect()))
        == expected
    )


@pytest.mark.parametrize("end_id", [0, 70_000])
def test_edge_case_rows_are_stored_in_order_and_orphan_files_are_ignored(
    spark, tmp_path, end_id
):
    rows = [
        (None, "no id"),
        (-(2**63), "least"),
        *enumerate(EDGE_CASE_TEXTS),
        (40, "big " * 1_200_000),
    ]
    rows += [(50, "twice"), (50, "twice"), (2**63 - 1, "greatest")]
    output_dir = tmp_path / "token files"
    tokenizer = DocumentTokenizer.from_file(vocabulary_path(VOCABULARY_FILE), end_id)
    write_token_files(
        make_texts_df(spark, reversed(rows), "start", "ids"),
        str(output_dir),
        tokenizer,
        shard_ids=1000,
    )
    expected = encode_with_tokenizers(
        VOCABULARY_FILE, [text for _, text in rows], end_id
    )
    paths = sorted(output_dir.glob("*.tokens"))
    shards = [TokenShard(pa.memory_map(str(path))) for path in paths]
    assert len(shards) > 1
    assert [shard[n].tolist() for shard in shards for n in range(len(shard))] == [
        ids.tolist() for ids in expected
    ]

    # Simulate a partial file left by a task whose executor was lost.
    (output_dir / "000000-0000-lost.tokens").write_bytes(paths[0].read_bytes()[:100])
    stored = sorted(
        read_token_files(spark, str(output_dir)).collect(), key=lambda row: row.start
    )
    assert [(row.doc_id, row.ids) for row in stored] == [
        (row[0], ids.tobytes()) for row, ids in zip(rows, expected)
    ]
    assert [row.start for row in stored] == list(
        accumulate(map(len, expected[:-1]), initial=0)
    )
    with pytest.raises(ValueError, match="not a complete"):
        TokenShard(pa.memory_map(str(output_dir / "000000-0000-lost.tokens")))
    with pytest.raises(FileExistsError):
        write_token_files(make_texts_df(spark, []), str(output_dir), tokenizer)


def test_empty_table_produces_empty_corpus(spark, tmp_path):
    tokenizer = DocumentTokenizer.from_file(vocabulary_path(VOCABULARY_FILE), 0)
    write_token_files(make_texts_df(spark, []), str(tmp_path), tokenizer)
    assert read_token_files(spark, str(tmp_path)).count() == 0


@pytest.mark.parametrize("count", [0, 1, 255, 256, 257, 5000])
@pytest.mark.parametrize("greatest", [1, 3000, 10**9, 2**64 - 1])
def test_elias_fano_decodes_any_range_and_uses_near_optimal_space(count, greatest):
    rng = np.random.default_rng(count)
    numbers = np.sort(
        rng.integers(greatest, size=count, dtype=np.uint64, endpoint=True)
    )
    serialized = EliasFano.encode(numbers).to_bytes()
    sequence = EliasFano.from_bytes(serialized)
    for start, stop in [
        (0, count),
        *np.sort(rng.integers(count + 1, size=(30, 2))).tolist(),
    ]:
        assert sequence.values(start, stop).tolist() == numbers[start:stop].tolist()
    assert (
        8 * len(serialized)
        <= count * (2.2 + max(math.log2(greatest / max(count, 1)), 0)) + 128
    )
    with pytest.raises(IndexError):
        sequence.values(0, count + 1)
