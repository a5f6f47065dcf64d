"""Schemas and readers for the corpus tables."""

from pyspark.sql import DataFrame, SparkSession

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def documents_path(data_dir: str) -> str:
    """Return the path of the Parquet file or directory that holds the documents."""
    return f"{data_dir}/documents.parquet"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: one document per row, with its language label and source site."""
    return spark.read.schema(DOCUMENTS_SCHEMA).parquet(documents_path(data_dir))


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings: one vector per row, as ``vec_id`` and ``embedding``."""
    return spark.read.parquet(f"{data_dir}/embeddings.parquet").select(
        "vec_id", "embedding"
    )
