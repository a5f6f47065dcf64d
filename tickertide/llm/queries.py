"""Queries that run each corpus operator with production settings, given a Spark session and a data directory."""

import hashlib
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertide.llm.batches import make_block_udf
from tickertide.llm.boilerplate import drop_boilerplate
from tickertide.llm.byte_bpe import BytePairCodec
from tickertide.llm.chunks import ID_TYPE
from tickertide.llm.exact_dedup import ExactDedup
from tickertide.llm.jaccard import JaccardJoin
from tickertide.llm.language import identify_language, train_dictionaries
from tickertide.llm.packing import split_into_pieces, pack_pieces
from tickertide.llm.passages import drop_repeated_passages
from tickertide.llm.pseudonyms import pseudonymize
from tickertide.llm.tables import documents_path, read_documents, read_embeddings
from tickertide.llm.token_files import read_token_files, write_token_files
from tickertide.llm.tokenizing import DocumentTokenizer, vocabulary_path
from tickertide.llm.vector_search import VectorIndex
from tickertide.sources.scratch import scratch_path

PSEUDONYM_SECRET_KEY = "spark.tickertide.pseudonymSecret"

# Anyone can reverse pseudonyms made with this secret, so set the PSEUDONYM_SECRET_KEY Spark config for real data.
_EXAMPLE_SECRET = "public example secret"


def get_pseudonym_secret(spark: SparkSession) -> str:
    """Return the session's pseudonymization secret, defaulting to the public example secret."""
    return spark.conf.get(PSEUDONYM_SECRET_KEY, _EXAMPLE_SECRET)


def get_packing_tokenizer() -> DocumentTokenizer:
    """Load the tokenizer used to build training sequences."""
    return DocumentTokenizer.from_file(vocabulary_path("word_bpe_49k.json"), end_id=2)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from dictionary training."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 4
    docs = read_documents(spark, data_dir).withColumn("held_out", fold.eqNullSafe(2))
    predictions_df = identify_language(
        docs, train_dictionaries(docs.filter(~F.col("held_out")))
    )
    return predictions_df.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by pseudonyms."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return pseudonymize(docs, get_pseudonym_secret(spark))


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded bytes."""
    codec = BytePairCodec.from_file(vocabulary_path("byte_bpe_multi_50k.tiktoken"))
    summary_schema = "struct<n_tokens long, ids_sha256 string, decoded_sha256 string>"
    summary_udf = make_block_udf(lambda: partial(_summarise_ids, codec), summary_schema)
    docs = read_documents(spark, data_dir)
    return docs.select(
        "doc_id", summary_udf(codec.encode("text")).alias("summary")
    ).select("doc_id", "summary.*")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, return the retained document and the size of its exact-duplicate group."""
    dedup = ExactDedup(spark, documents_path(data_dir), scratch_path(spark, "dedup"))
    dedup.start().awaitTermination()
    return dedup.decisions().withColumnRenamed("digest", "text_sha256")


def documents_without_repeated_passages(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Remove passages duplicated from earlier documents, returning the remaining text and the removed passages."""
    return drop_repeated_passages(read_documents(spark, data_dir))


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines that repeat across documents from the same source."""
    docs = read_documents(spark, data_dir).select("doc_id", "source", "text")
    return drop_boilerplate(docs, "source")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 other embeddings by inner product for each embedding whose id is divisible by 20."""
    embeddings_df = read_embeddings(spark, data_dir)
    index = VectorIndex.build(embeddings_df)
    queries_df = embeddings_df.filter(F.col("vec_id") % 20 == 0)
    return index.search(queries_df, k=20, probes=index.probes_for(queries_df, k=20))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed training sequences and a checksum of its token ids."""
    pieces_df = split_into_pieces(
        read_documents(spark, data_dir), get_packing_tokenizer()
    )
    return pack_pieces(
        pieces_df.select(
            "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to token files, read them back, and return each document's offset and checksum."""
    output_dir = scratch_path(spark, "tokens")
    tokenizer = DocumentTokenizer.from_file(
        vocabulary_path("byte_bpe_50k.json"), end_id=0
    )
    write_token_files(read_documents(spark, data_dir), output_dir, tokenizer)
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using the Jaccard similarity of five-word shingles."""
    return JaccardJoin(read_documents(spark, data_dir)).components()


def _summarise_ids(codec: BytePairCodec, ids: pa.Array) -> pa.Array:
    summaries = [
        {
            "n_tokens": len(packed_ids) // ID_TYPE.itemsize,
            "ids_sha256": hashlib.sha256(packed_ids).hexdigest(),
            "decoded_sha256": hashlib.sha256(decoded_bytes).hexdigest(),
        }
        for packed_ids, decoded_bytes in zip(
            ids.to_pylist(), codec.decode_block(ids).to_pylist()
        )
    ]
    return pa.array(summaries)
