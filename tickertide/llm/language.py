"""Compression-based language identification.

Each language has a Zstandard raw-content dictionary built from its most frequent words. A text is
compressed block by block with each dictionary, and is assigned the language that gives the smallest
total compressed size.
"""

from collections.abc import Callable, Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickertide.llm.batches import make_block_udf
from tickertide.llm.sampling import bounded_sample
from tickertide.session import get_broadcast_limit
from tickertide.sources.scratch import stage_and_measure

UNDETERMINED = "und"

# Scripts without spaces yield long runs of letters, which are split into multiple dictionary entries.
_WORD_PATTERN = r"[\p{L}\p{M}]{1,32}"
# The lowest compression level that searches a dictionary thoroughly, and a slower one affordable for short texts.
_LEVEL, _SHORT_TEXT_LEVEL = 5, 9
_SHORT_TEXT_BYTES = 512
# A dictionary only helps near the start of a frame, so each block of up to this size gets its own frame.
_FRAME_BYTES = 4096
# Maps every non-letter ASCII character to a space.
_LETTERS_ONLY_TABLE = bytes(
    code if code > 127 or chr(code).isalpha() else 32 for code in range(256)
)


def train_dictionaries(
    labelled_docs: DataFrame,
    sample_documents: int = 2000,
    dictionary_bytes: int = 128 * 1024,
) -> dict[str, bytes]:
    """Train one dictionary per ``lang`` value, each from at most ``sample_documents`` full texts.

    Words are ranked by the number of distinct texts that contain them. The most frequent come last,
    where back-references to them are shortest. Rows with a null ``lang`` or ``text`` are ignored,
    and the result is empty if no rows remain. Raises ``ValueError`` if the combined size of the
    dictionaries exceeds the session's broadcast limit.
    """
    sample = bounded_sample(
        labelled_docs.select("lang", "text").dropna(),
        sample_documents,
        "text",
        ["lang"],
    )
    words = F.array_distinct(
        F.regexp_extract_all(F.lower("text"), F.lit(_WORD_PATTERN), 0)
    )
    counts = (
        sample.select("lang", F.explode(words).alias("word"))
        .groupBy("lang", "word")
        .count()
    )
    frequency_window = Window.partitionBy("lang").orderBy(
        F.desc("count"), F.xxhash64("word"), "word"
    )
    top_words, total_bytes = stage_and_measure(
        counts.withColumn(
            "filled", F.sum(F.octet_length("word") + 1).over(frequency_window)
        )
        .filter(F.col("filled") <= dictionary_bytes)
        .groupBy("lang")
        .agg(
            F.array_join(
                F.sort_array(F.collect_list(F.struct("filled", "word")), False)["word"],
                " ",
            ).alias("words")
        ),
        F.sum(F.octet_length("words")),
    )
    if (total_bytes or 0) > max(
        get_broadcast_limit(labelled_docs.sparkSession), dictionary_bytes
    ):
        raise ValueError(
            f"the dictionaries take {total_bytes} bytes; use fewer languages or smaller dictionaries"
        )
    return {lang: f" {words} ".encode() for lang, words in top_words.collect()}


def identify_language(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.01
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``rejected`` columns, based only on the full ``text``.

    ``score`` is the margin, from 0 to 1: the fraction of the runner-up's compressed size that the best
    dictionary saves. With a single language, the baseline is compression without a dictionary. A text
    is ``rejected`` if its margin is below ``min_margin``, but still gets a prediction; ties are broken
    alphabetically. A text that is null or has no letters is ``und``, scores 0 and is rejected, as is
    every text if there are no dictionaries. Rows are classified independently, and existing columns
    with those three names are replaced.
    """
    classify_udf = make_block_udf(
        partial(_make_classifier, dict(dictionaries)),
        "struct<lang string, margin double>",
    )
    # Mark the UDF nondeterministic to prevent filter pushdown, which would compress every text twice.
    prediction = classify_udf.asNondeterministic()(
        F.when(F.col("text").rlike(r"\p{L}"), F.col("text"))
    )
    best_lang = F.col("verdict.lang")
    margin = F.col("verdict.margin")
    doc = (
        F.col("doc")
        .withField("lang_pred", F.coalesce(best_lang, F.lit(UNDETERMINED)))
        .withField("score", margin)
        .withField("rejected", best_lang.isNull() | (margin < min_margin))
    )
    return (
        docs.select(F.struct("*").alias("doc"), prediction.alias("verdict"))
        .select(doc.alias("doc"))
        .select("doc.*")
    )


def _make_classifier(dictionaries: dict[str, bytes]) -> Callable[[pa.Array], pa.Array]:
    languages = sorted(dictionaries)
    contents = [dictionaries[language] for language in languages] + [None] * (
        len(languages) == 1
    )
    plain = [_make_compressor(content, _LEVEL) for content in contents]
    wide = [
        _make_compressor(content and _widen_bytes(content), _SHORT_TEXT_LEVEL)
        for content in contents
    ]

    def classify(texts: pa.Array) -> pa.Array:
        predictions = [None] * len(texts)
        margins = np.zeros(len(texts))
        for row, text in enumerate(
            pc.utf8_lower(texts).cast(pa.large_binary()).to_pylist()
        ):
            if text is not None and languages:
                words = b" %s " % b" ".join(text.translate(_LETTERS_ONLY_TABLE).split())
                compressors, words = (
                    (wide, _widen_bytes(words))
                    if len(words) <= _SHORT_TEXT_BYTES
                    else (plain, words)
                )
                sizes = [
                    sum(map(len, map(compressor.compress, _split_into_blocks(words))))
                    for compressor in compressors
                ]
                best_index = sizes.index(min(sizes[: len(languages)]))
                predictions[row], margins[row] = languages[best_index], max(
                    0.0, 1 - sizes.pop(best_index) / min(sizes)
                )
        return pa.StructArray.from_arrays(
            [pa.array(predictions, pa.string()), pa.array(margins)], ["lang", "margin"]
        )

    return classify


def _split_into_blocks(text: bytes) -> Iterator[bytes]:
    """Split the text into consecutive, evenly sized blocks to avoid a tiny final block."""
    n_blocks = -(-len(text) // _FRAME_BYTES)
    return (
        text[len(text) * i // n_blocks : len(text) * (i + 1) // n_blocks]
        for i in range(n_blocks)
    )


def _widen_bytes(text: bytes) -> bytes:
    """Expand each byte to two so that even short words are worth a back-reference, which short texts rely on."""
    return (
        np.frombuffer(text, np.uint8)[:, None] + np.array([0, 64], np.uint8)
    ).tobytes()


def _make_compressor(content: bytes | None, level: int) -> zstandard.ZstdCompressor:
    """Create a compressor with the smallest frame header that the format allows."""
    params = zstandard.ZstdCompressionParameters.from_level(
        level,
        dict_size=len(content or b""),
        source_size=_FRAME_BYTES,
        min_match=4,
        write_content_size=False,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
    )
    if content is None:
        return zstandard.ZstdCompressor(compression_params=params)
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)
