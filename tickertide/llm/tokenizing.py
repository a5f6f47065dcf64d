"""Tokenize text using a vocabulary file from the ``tokenizers`` library."""

import os
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from tokenizers import Tokenizer

from tickertide.llm.batches import (
    BLOCK_BYTES,
    to_binary_array,
    make_block_udf,
    sizes_to_offsets,
)
from tickertide.llm.chunks import ID_TYPE, ChunkEncoder, create_worker_cache

# Covers every kind of boundary that ``split_into_chunks`` splits on.
_PROBE_TEXT = "It's one,two.Three  four\n\n five. 12 345 é x\nend.\n (a) "
# The library's encoding objects use far more memory than their ids, so encode in small batches.
_STRINGS_PER_CALL = 256


def vocabulary_path(name: str) -> str:
    """Return the path of ``name`` in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class DocumentTokenizer:
    """Encodes a text as token ids followed by ``end_id``.

    No other special token is added, and special token strings in the input are treated as plain text.
    The definition is serialised with the tasks, so executors do not need the vocabulary file.
    """

    definition: str = field(repr=False)
    end_id: int

    @classmethod
    def from_file(cls, path: str, end_id: int) -> "DocumentTokenizer":
        return cls(Path(path).read_text(encoding="utf-8"), end_id)

    def greatest_id(self) -> int:
        return max(
            self.end_id, *Tokenizer.from_str(self.definition).get_vocab().values()
        )

    def ids(self, text: Column | str) -> Column:
        """Return the packed token ids of the full text. A null or empty text yields only ``end_id``."""
        cache = create_worker_cache()
        return make_block_udf(
            lambda: self.start(cache.value), "binary", BLOCK_BYTES // 2
        )(text)

    def start(self, cache: dict | None = None) -> Callable[[pa.Array], pa.Array]:
        """Create a per-task function that encodes a block of texts as packed token ids.

        Most tokenizers never let a token span two words, so each distinct word is encoded only
        once. Falls back to encoding whole texts if chunking changes the result for a probe text.
        """
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        chunk_encoder = ChunkEncoder(partial(_encode_each, tokenizer), cache)
        splits_at_words = chunk_encoder(pa.array([_PROBE_TEXT])) == _encode_each(
            tokenizer, [_PROBE_TEXT]
        )
        end_bytes = np.array([self.end_id], ID_TYPE).tobytes()

        def encode(texts: pa.Array) -> pa.Array:
            ids = (
                chunk_encoder(texts)
                if splits_at_words
                else _encode_each(tokenizer, texts.fill_null("").to_pylist())
            )
            return pc.binary_join_element_wise(ids, end_bytes, b"")

        return encode


def _encode_each(tokenizer: Tokenizer, strings: list[str]) -> pa.Array:
    """Encode each string independently and return its packed token ids."""
    ids, sizes = [np.empty(0, ID_TYPE)], []
    for start in range(0, len(strings), _STRINGS_PER_CALL):
        batch = strings[start : start + _STRINGS_PER_CALL]
        encoding = tokenizer.encode(
            batch, is_pretokenized=True, add_special_tokens=False
        )
        ids.append(np.array(encoding.ids, ID_TYPE))
        sizes.append(
            np.bincount(
                np.array(encoding.word_ids, np.int64), minlength=len(batch)
            ).tolist()
        )
    return to_binary_array(
        np.concatenate(ids), sizes_to_offsets(list(chain.from_iterable(sizes)))
    )
