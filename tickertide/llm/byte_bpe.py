"""Byte-level BPE encoding and decoding using a token rank file.

Each task deduplicates the words in its partition of the corpus and applies the merges to them in
bulk. Neither text nor tokens are shuffled.
"""

import base64
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from tokenizers import Regex, pre_tokenizers

from tickertide.llm.batches import (
    BATCH_BYTES,
    to_binary_array,
    make_block_udf,
    concatenate_runs,
    flatten_to_bytes,
)
from tickertide.llm.chunks import ID_TYPE, ChunkEncoder, create_worker_cache
from tickertide.llm.merge_replay import MergeTable, replay_merges

# The pre-tokenization pattern used to build the rank files. Tokens never span two matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


class BytePairCodec:
    """A BPE codec defined by ``ranks``, which maps tokens to ids and must include every single-byte token.

    Ids are packed in a binary value as little-endian unsigned 32-bit integers. Encoding and decoding
    are column functions, so each row is processed in full, independently of other rows.
    """

    def __init__(self, ranks: Mapping[bytes, int]):
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [tokens_by_id.get(rank) for rank in range(max(tokens_by_id) + 1)],
            pa.binary(),
        )
        self._merges = MergeTable(ranks)

    @classmethod
    def from_file(cls, path: str) -> "BytePairCodec":
        """Load a codec from a file with one base64-encoded token and its rank per line."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def encode(self, text: Column | str) -> Column:
        """Encode text as packed token ids, without special tokens. Null or empty text produces no ids."""
        cache = create_worker_cache()
        # Replay has a fixed overhead per merge, so process a whole batch at once to amortize it.
        return make_block_udf(
            lambda: ChunkEncoder(self.encode_strings, cache.value),
            "binary",
            BATCH_BYTES,
        )(text)

    def decode(self, ids: Column | str) -> Column:
        """Decode packed token ids to bytes. Null decodes to empty bytes, and an unknown id raises an error."""
        return make_block_udf(lambda: self.decode_block, "binary")(ids)

    def encode_strings(self, strings: list[str]) -> pa.Array:
        """Encode each string as packed token ids."""
        pretokenized = pa.array(
            _pretokenize(strings), pa.list_(pa.string()), size=len(strings)
        )
        words = pretokenized.flatten().cast(pa.binary()).dictionary_encode()
        ids, bounds = replay_merges(self._merges, *flatten_to_bytes(words.dictionary))
        # A word in the vocabulary maps directly to its token id, even if no merge sequence produces it.
        vocab_ids = pc.index_in(words.dictionary, self._tokens)
        packed_vocab_ids = to_binary_array(
            vocab_ids.fill_null(0).to_numpy().astype(ID_TYPE),
            np.arange(len(vocab_ids) + 1),
        )
        ids_by_word = pc.if_else(
            vocab_ids.is_valid(),
            packed_vocab_ids,
            to_binary_array(ids.astype(ID_TYPE), bounds),
        )
        return concatenate_runs(
            ids_by_word.take(words.indices), pretokenized.offsets.to_numpy()
        )

    def decode_block(self, ids: pa.Array) -> pa.Array:
        """Decode each packed id sequence in the array to bytes."""
        data, offsets = flatten_to_bytes(ids)
        tokens = self._tokens.take(data.view(ID_TYPE))
        if tokens.null_count:
            raise IndexError("an id is not in the vocabulary")
        return concatenate_runs(tokens, offsets // ID_TYPE.itemsize)


def _pretokenize(strings: list[str]) -> Iterator[list[str]]:
    """Split each string into words using ``SPLIT_PATTERN``.

    ``regex`` is faster, but may recognize Unicode letters that are too new for the tokenizer libraries.
    Python treats those as unprintable, so strings that may contain one fall back to the ``tokenizers`` engine.
    """
    fast_pattern = regex.compile(SPLIT_PATTERN)
    exact_splitter = pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated")
    for string in strings:
        if string.isascii() or string.isprintable():
            yield fast_pattern.findall(string)
        else:
            yield [word for word, _ in exact_splitter.pre_tokenize_str(string)]
