"""All texts and PII in these tests are synthetic."""

import random

import corpus_pipeline
from tests.llm.corpus import (
    encode_with_tokenizers,
    generate_words,
    generate_text,
    write_documents,
)
from tickertide.llm.tables import read_documents
from tickertide.sources.scratch import stage


def generate_sentence(lang, seed):
    return " ".join(random.Random(seed).choices(generate_words(lang, 200), k=80))


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    footer = " ".join(generate_words("xx", 6))
    card = "4111111111111111"
    bodies = {
        doc_id: generate_sentence("xx" if doc_id % 2 else "yy", doc_id)
        for doc_id in range(12)
    }
    bodies[3] += f" {card}"
    rows = [
        {
            "doc_id": doc_id,
            "text": f"{body}\n{footer}",
            "lang": "xx" if doc_id % 2 else "yy",
            "source": "site",
        }
        for doc_id, body in bodies.items()
    ]
    rows[5]["lang"] = None
    rows += [
        {"doc_id": 20, "text": bodies[1] + " more"},
        {"doc_id": 21, "text": "12345"},
        {"doc_id": 22},
        rows[2],
        {},
    ]
    write_documents(tmp_path / "documents.parquet", rows)

    docs_df = read_documents(spark, str(tmp_path))
    results = []
    for _, apply_stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == read_documents(spark, str(tmp_path)).dtypes
        docs_df = stage(apply_stage(spark, docs_df, str(tmp_path)))
        results.append(docs_df.orderBy("doc_id").collect())
    identified, trimmed, deduplicated, deidentified, tokenized = results
    assert [row.doc_id for row in identified] == sorted(
        [*bodies, 2, 20]
    ) and identified[6].lang == "xx"
    assert len(trimmed) == len(identified) and not any(
        footer in row.text for row in trimmed
    )
    assert [(row.doc_id, row.text, row.n_chars) for row in deduplicated] == [
        (n, b, len(b)) for n, b in bodies.items()
    ]
    assert [row.doc_id for row in deidentified if row.text != bodies[row.doc_id]] == [
        3
    ] and card not in deidentified[3].text
    expected = encode_with_tokenizers(
        "word_bpe_49k.json", [row.text for row in deidentified], 2
    )
    assert [row.ids for row in tokenized] == [ids.tobytes() for ids in expected]


def test_language_filter_keeps_clean_one_megabyte_document(spark, tmp_path):
    rows = [
        {"doc_id": n, "text": generate_text(lang, 500, n), "lang": lang}
        for n, lang in enumerate(["xx", "yy"] * 2)
    ]
    rows.append({"doc_id": 4, "text": generate_text("yy", 150_000)})
    write_documents(tmp_path / "documents.parquet", rows)
    identified_df = corpus_pipeline.keep_identified_languages(
        spark, read_documents(spark, str(tmp_path)), str(tmp_path)
    )
    assert [
        (row.lang, row.n_chars) for row in identified_df.filter("doc_id = 4").collect()
    ] == [("yy", len(rows[4]["text"]))]


def test_empty_corpus_produces_no_sequences(spark, tmp_path, monkeypatch):
    write_documents(tmp_path / "documents.parquet", [])
    monkeypatch.setattr(
        "sys.argv", ["corpus_pipeline.py", str(tmp_path), str(tmp_path / "sequences")]
    )
    monkeypatch.setattr(corpus_pipeline, "build_session", lambda: spark)
    corpus_pipeline.main()
    assert spark.read.parquet(str(tmp_path / "sequences")).count() == 0
