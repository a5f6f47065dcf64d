"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the output of the previous stage, and the input table directory.
All stages except the last return the ``documents`` schema. When run as a script, the pipeline writes
the padded sequences.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertide.llm.boilerplate import drop_boilerplate
from tickertide.llm.jaccard import JaccardJoin
from tickertide.llm.language import identify_language, train_dictionaries
from tickertide.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from tickertide.llm.pseudonyms import pseudonymize
from tickertide.llm.queries import get_packing_tokenizer, get_pseudonym_secret
from tickertide.llm.tables import read_documents
from tickertide.session import build_session
from tickertide.sources.scratch import scratch_space, stage


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose language cannot be identified, and fill null ``lang`` with the prediction.

    The classifier is trained on the labelled documents, so the result is empty if there are none.
    """
    identified_df = identify_language(docs, train_dictionaries(docs)).filter(
        ~F.col("rejected")
    )
    return _as_documents(
        identified_df.withColumn("lang", F.coalesce("lang", "lang_pred"))
    )


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines repeated across many pages of the same source. No documents are dropped."""
    return _as_documents(drop_boilerplate(docs, "source"))


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group."""
    return _as_documents(JaccardJoin(docs).survivors())


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with pseudonyms. No documents are dropped."""
    return _as_documents(pseudonymize(docs, get_pseudonym_secret(spark)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and its position in the training sequences."""
    return pack_pieces(split_into_pieces(docs, get_packing_tokenizer()))


STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", remove_boilerplate),
    ("near_duplicates", keep_one_of_near_copies),
    ("pii", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, apply_stage in STAGES:
        docs = stage(apply_stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Write the training sequences for a corpus and clean up the intermediate files."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("inputs", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args()
    spark = build_session()
    with scratch_space(spark):
        assemble_sequences(
            run(spark, args.inputs), pad_id=get_packing_tokenizer().end_id
        ).write.parquet(args.output)


def _as_documents(docs: DataFrame) -> DataFrame:
    return docs.select(
        "doc_id",
        "text",
        "lang",
        "source",
        F.length("text").cast("long").alias("n_chars"),
    )


if __name__ == "__main__":
    main()
