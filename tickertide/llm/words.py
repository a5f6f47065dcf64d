"""Hash functions for words and word n-grams.

A word is a sequence of characters other than ASCII whitespace, with A to Z lowercased.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tickertide.llm.batches import sizes_to_offsets

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The odd multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST_MIX = 0xBF58476D1CE4E5B9
_SECOND_MIX = 0x94D049BB133111EB


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of the 64-bit hashes of all words, and the offsets of each text within it."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    words = word_lists.flatten().cast(pa.large_binary()).dictionary_encode()
    distinct_words = words.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64, len(distinct_words)
    )
    indices = words.indices.to_numpy()
    # Leading or trailing whitespace produces an empty string when splitting.
    is_word = indices != pc.index(words.dictionary, b"").as_py()
    return (
        hashes[indices[is_word]],
        sizes_to_offsets(is_word)[word_lists.offsets.to_numpy()],
    )


def hash_ngrams(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return the hash of each n-gram of ``ngram_size`` words, indexed by start position."""
    num_ngrams = max(len(word_hashes) - ngram_size + 1, 0)
    hashes = np.full(num_ngrams, ngram_size, np.uint64)
    for offset in range(ngram_size):
        hashes *= _GOLDEN
        hashes += word_hashes[offset : offset + num_ngrams]
    return mix64(hashes)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which every output bit depends on every input bit."""
    values = (values ^ values >> 30) * _FIRST_MIX
    values = (values ^ values >> 27) * _SECOND_MIX
    return values ^ values >> 31
