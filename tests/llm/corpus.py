"""Builders for small test corpora. All words and texts are synthetic."""

import random
import re
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from tests.building import make_df, write_rows
from tickertide.llm.tables import DOCUMENTS_SCHEMA
from tickertide.llm.tokenizing import vocabulary_path

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "ends in two spaces  ",
    "x",
    "\n\n \t tabs\r\nand\x0bfeeds\x0c \x1c\x85",
    "It's John's; they've SAID 'tis so, don't.\n'll",
    "no   break  é  è 　\n x é ΟΔΟΣ. İstanbul",
    "数据处理。 😀😀 emoji\x00nul 12,345.678 ٣٤",
    "a" * 301 + " " + "ab" * 150 + " " + "=" * 99 + " " * 40,
    "before <|endoftext|> after",
    "A very long text. " * 9000,
]


def generate_words(seed: object, count: int) -> list[str]:
    """Generate ``count`` random words that are unlikely to overlap with those of another seed."""
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(count)
    ]


def generate_text(lang: str, word_count: int, seed: object = 0) -> str:
    """Generate text from the 2,000-word vocabulary of a synthetic language, at seven bytes per word."""
    return " ".join(
        random.Random(str(seed)).choices(generate_words(lang, 2000), k=word_count)
    )


def split_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def encode_with_tokenizers(
    vocabulary: str, texts: Iterable[str | None], end_id: int
) -> list[np.ndarray]:
    """Encode each full text with the ``tokenizers`` library and append ``end_id``."""
    tokenizer = Tokenizer.from_file(vocabulary_path(vocabulary))
    tokenizer.encode_special_tokens = True
    encodings = tokenizer.encode_batch_fast(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [np.array([*encoding.ids, end_id], "<u4") for encoding in encodings]


def make_texts_df(
    spark: SparkSession, rows: Iterable[tuple], *extra_columns: str
) -> DataFrame:
    """Create a multi-partition DataFrame of ``doc_id`` and ``text``. Each extra column holds its name as a literal."""
    docs = make_df(spark, rows, "doc_id long, text string").repartition(3)
    return docs.withColumns({name: F.lit(name) for name in extra_columns})


def write_documents(path: Path, rows: Iterable[dict]) -> None:
    write_rows(path, rows, StructType.fromDDL(DOCUMENTS_SCHEMA))


def load_sample_texts(data_dir: str) -> dict[int, str]:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
