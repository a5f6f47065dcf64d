from pyspark.sql import functions as F

from tests.building import make_df, values
from tests.comparing import assert_same_rows, run_reference_query
from tickertide.llm import queries
from tickertide.llm.boilerplate import drop_boilerplate, extract_host

PAGES_SCHEMA = "doc_id long, source string, text string"


def test_sample_matches_reference_sql(spark, data_dir):
    expected = run_reference_query(data_dir, "documents_without_boilerplate")
    assert sum(expected["lines_removed"].to_pylist()) > 0
    assert_same_rows(queries.documents_without_boilerplate(spark, data_dir), expected)


def test_removes_lines_by_page_frequency_per_host(spark, any_join):
    texts_by_host = {
        "a": [
            "menu\none\n\nhalf",
            " menu\r\ntwo\n\nhalf\nmenu",
            "menu",
            "own\nown\nown\nown\n",
        ],
        "b": ["menu\nthree", "menu\nfour", "five", None, ""],
        None: ["footer\nsix", "footer\nsix", "seven\nfooter", "long\n" * 30_000],
    }
    rows = [
        (host, text)
        for host, host_texts in texts_by_host.items()
        for text in host_texts
    ]
    pages_df = make_df(
        spark, [(doc_id, *row) for doc_id, row in enumerate(rows)], PAGES_SCHEMA
    )
    pages_df = pages_df.withColumns(
        {name: F.lit(name) for name in ("page", "host", "lines", "lines_removed")}
    )
    cleaned_df = drop_boilerplate(pages_df, max_ratio=0.5, min_pages=2)
    assert cleaned_df.columns == pages_df.columns
    assert [
        row[1:] for row in values(cleaned_df, "doc_id", "text", "lines_removed")
    ] == [
        ("one\n\nhalf", 1),
        ("two\n\nhalf", 2),
        ("", 1),
        *[(text, 0) for text in [texts_by_host["a"][3], *texts_by_host["b"]]],
        ("six", 1),
        ("six", 1),
        ("seven", 1),
        (texts_by_host[None][3], 0),
    ]
    assert set(values(cleaned_df, "page", "host", "lines")) == {
        ("page", "host", "lines")
    }


def test_extracts_hosts_from_urls_and_skips_hosts_with_few_pages(spark):
    rows = [(n, f"https://Big.example.org/{n}", f"menu\nbody {n}") for n in range(5)]
    pages_df = make_df(
        spark,
        [*rows, (5, "http://small.example.org", "menu"), (6, "not a url", "menu")],
        PAGES_SCHEMA,
    )
    assert (
        values(drop_boilerplate(pages_df, extract_host("source")), "text")
        == [f"body {n}" for n in range(5)] + ["menu"] * 2
    )
    assert drop_boilerplate(pages_df.limit(0)).count() == 0
