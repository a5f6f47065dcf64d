import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from tests.building import make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    encode_with_tokenizers,
    load_sample_texts,
    make_texts_df,
)
from tickertide.llm import queries
from tickertide.llm.best_fit import best_fit_decreasing
from tickertide.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from tickertide.llm.tokenizing import DocumentTokenizer, vocabulary_path


def reference_best_fit_fills(lengths, capacity):
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        candidate_loads = [load for load in bin_loads if load + length <= capacity]
        if candidate_loads:
            bin_loads.remove(max(candidate_loads))
        bin_loads.append(max(candidate_loads, default=0) + length)
    return sorted(bin_loads)


def get_validated_fills(pieces):
    bin_loads = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == bin_loads[piece.sequence_id]
        bin_loads[piece.sequence_id] += piece.length
    assert sorted(bin_loads) == list(range(len(bin_loads)))
    return sorted(bin_loads.values())


def test_sample_packing_matches_reference_best_fit_decreasing(spark, data_dir):
    texts = load_sample_texts(data_dir)
    pieces = queries.packed_pieces(spark, data_dir).collect()
    expected = [
        (
            doc_id,
            start,
            len(ids[start : start + 4096]),
            zlib.crc32(ids[start : start + 4096]),
            len(ids),
        )
        for doc_id, ids in zip(
            texts, encode_with_tokenizers("word_bpe_49k.json", texts.values(), 2)
        )
        for start in range(0, len(ids), 4096)
    ]
    assert sorted(tuple(piece)[:5] for piece in pieces) == sorted(expected)
    assert get_validated_fills(pieces) == reference_best_fit_fills(
        [piece.length for piece in pieces], 4096
    )


def test_edge_case_documents_round_trip_through_padded_sequences(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (30, "twice"), (30, "twice")]
    expected = dict(
        zip(
            [row[0] for row in rows],
            encode_with_tokenizers("word_bpe_49k.json", [row[1] for row in rows], 2),
        )
    )
    pieces_df = split_into_pieces(
        make_texts_df(spark, rows, "ids", "length"), queries.get_packing_tokenizer(), 96
    )
    packed_df = pack_pieces(
        pieces_df.withColumns(
            {name: F.lit(name) for name in ("offset", "position", "piece")}
        ),
        96,
    )
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, 49_407, 96).collect()
    }
    packed_pieces = packed_df.collect()
    assert sum(get_validated_fills(packed_pieces)) == sum(
        len(expected[doc_id]) for doc_id, _ in rows
    )
    for piece in packed_pieces:
        stored_ids = np.frombuffer(sequences[piece.sequence_id].ids, "<u4")[
            piece.offset :
        ][: piece.length]
        assert (
            stored_ids.tolist()
            == expected[piece.doc_id][piece.start :][: piece.length].tolist()
        )
        assert (piece.position, piece.piece) == ("position", "piece")


def test_pads_only_sequences_with_non_power_of_two_length(spark):
    pieces_df = make_df(
        spark, [(7, b"\1\0\0\0" * 7), (4, b"\1\0\0\0" * 4)], "length long, ids binary"
    )
    sequences = sorted(assemble_sequences(pack_pieces(pieces_df, 10), 9, 10).collect())
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in sequences] == [
        [1] * 7 + [9] * 3,
        [1] * 4,
    ]
    assert pack_pieces(pieces_df.limit(0)).count() == 0
    with pytest.raises(ValueError, match="cannot be placed"):
        pack_pieces(pieces_df, 6)


@pytest.mark.parametrize("seed", range(30))
def test_batched_placement_matches_per_piece_placement(seed):
    rng = random.Random(seed)
    capacity = rng.choice([1, 7, 16, 50])
    lengths = sorted(
        rng.choices(range(1, rng.randint(1, capacity) + 1), k=300), reverse=True
    )
    placements = list(best_fit_decreasing(Counter(lengths), capacity))
    bin_loads = Counter()
    for position, length in enumerate(lengths):
        run = max(
            placement for placement in placements if placement.first_piece <= position
        )
        window, slot = divmod(position - run.first_piece, run.per_window)
        assert bin_loads[run.first_window + window] == run.offset + slot * length
        bin_loads[run.first_window + window] += length
    assert sorted(bin_loads.values()) == reference_best_fit_fills(lengths, capacity)


def test_packing_plan_size_does_not_grow_with_piece_count():
    assert (
        len(
            list(
                best_fit_decreasing(
                    {length: 10**12 // length for length in range(1, 4097)}, 4096
                )
            )
        )
        < 50_000
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_word_encoding_matches_tokenizers_library(name):
    rng = random.Random(2)
    encode = DocumentTokenizer.from_file(vocabulary_path(name), 0).start()
    for _ in range(3):
        texts = [
            "".join(rng.choices("  \n\t aSt'.,é́1Σ", k=rng.randrange(14)))
            for _ in range(2000)
        ]
        assert encode(pa.array(texts)).to_pylist() == [
            ids.tobytes() for ids in encode_with_tokenizers(name, texts, 0)
        ]


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding():
    tokenizer = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    (ids,) = (
        DocumentTokenizer(tokenizer.to_str(), 0)
        .start()(pa.array(["One, two.\nThree"]))
        .to_pylist()
    )
    assert np.frombuffer(ids, "<u4").tolist() == [
        *tokenizer.encode("One, two.\nThree").ids,
        0,
    ]
