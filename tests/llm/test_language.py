import zlib

import pyarrow.parquet as pq
import pytest

from tests.building import make_df, values
from tests.llm.corpus import (
    generate_words,
    generate_text,
    make_texts_df,
    write_documents,
)
from tickertide.llm import queries
from tickertide.llm.language import identify_language, train_dictionaries
from tickertide.llm.sampling import bounded_sample

ENGLISH = (
    "the weather would change before their children walked through another village"
)
GERMAN = "das wetter würde sich ändern bevor ihre kinder durch ein anderes dorf gingen"


def test_predicts_language_of_held_out_documents(spark, data_dir):
    labels = {
        row["doc_id"]: row["lang"]
        for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    }
    rows = queries.document_languages(spark, data_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2)
        and 0 <= row.score <= 1
        for row in rows
    )
    held_out = [row for row in rows if row.held_out]
    assert sum(row.lang_pred == labels[row.doc_id] for row in held_out) >= 0.97 * len(
        held_out
    )
    assert sum(row.rejected for row in held_out) <= 0.02 * len(held_out)


def test_training_excludes_held_out_and_unlabelled_rows(spark, tmp_path):
    def get_label(doc_id):
        return (
            "leaked"
            if zlib.crc32(b"%d" % doc_id) % 4 == 2
            else ["en", "de", None][doc_id % 3]
        )

    rows = [
        {"doc_id": n, "text": GERMAN if n % 3 == 1 else ENGLISH, "lang": get_label(n)}
        for n in range(30)
    ]
    write_documents(tmp_path / "documents.parquet", rows)
    predictions = values(
        queries.document_languages(spark, str(tmp_path)), "doc_id", "lang_pred"
    )
    assert predictions == [(n, "de" if n % 3 == 1 else "en") for n in range(30)]


def test_rejects_edge_case_texts_and_low_margin_predictions(spark):
    dictionaries = {"en": ENGLISH.encode(), "de": GERMAN.encode()}
    texts = [ENGLISH.upper(), GERMAN * 3000, None, "", "12 345 !?", "q", "数据处理"]
    predictions_df = identify_language(
        make_texts_df(spark, enumerate(texts), "score", "margin"), dictionaries
    )
    assert predictions_df.columns == [
        "doc_id",
        "text",
        "score",
        "margin",
        "lang_pred",
        "rejected",
    ]
    predictions = [
        row[1:] for row in values(predictions_df, "doc_id", "lang_pred", "rejected")
    ]
    assert (
        predictions
        == [("en", False), ("de", False)] + [("und", True)] * 3 + [("de", True)] * 2
    )


def test_identifies_short_texts_and_single_language_must_beat_no_dictionary_baseline(
    spark,
):
    docs = make_texts_df(spark, enumerate(["The children.", "Das Dorf."]))
    predictions_df = identify_language(
        docs, {"en": ENGLISH.encode(), "de": GERMAN.encode()}
    )
    assert values(predictions_df, "doc_id", "lang_pred", "rejected") == [
        (0, "en", False),
        (1, "de", False),
    ]
    assert values(
        identify_language(docs, {"en": ENGLISH.encode()}), "doc_id", "rejected"
    ) == [(0, False), (1, True)]


def test_long_texts_are_scored_in_full_without_score_decay(spark):
    dictionaries = {
        lang: " ".join(generate_words(lang, 2000)).encode() for lang in ("xx", "yy")
    }
    minority_text = generate_text("xx", 45_000)
    majority_text = generate_text("yy", 300_000)
    docs = make_texts_df(
        spark,
        enumerate(
            [
                f"{minority_text} {majority_text}",
                f"{majority_text} {minority_text}",
                majority_text,
                generate_text("yy", 5000),
            ]
        ),
    )
    rows = sorted(identify_language(docs, dictionaries).drop("text").collect())
    assert [(row.lang_pred, row.rejected) for row in rows] == [("yy", False)] * 4
    assert rows[0].score == pytest.approx(rows[1].score, abs=0.01)
    assert rows[2].score == pytest.approx(rows[3].score, abs=0.01)


def test_language_is_undetermined_without_labels(spark):
    unlabelled_df = make_df(
        spark, [(None, ENGLISH), ("en", None)], "lang string, text string"
    )
    assert (
        train_dictionaries(unlabelled_df)
        == train_dictionaries(unlabelled_df.limit(0))
        == {}
    )
    assert (
        values(identify_language(unlabelled_df, {}), "lang_pred", "score", "rejected")
        == [("und", 0.0, True)] * 2
    )


def test_bounded_sample_limits_rows_per_stratum(spark):
    df = spark.range(5000).selectExpr(
        "id", "case when id < 3 then null when id < 9 then 'few' else 'many' end kind"
    )
    counts_df = bounded_sample(df, 20, "id", ["kind"]).groupBy("kind").count()
    assert values(counts_df, "kind", "count") == [(None, 3), ("few", 6), ("many", 20)]
