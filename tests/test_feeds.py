"""Tests for parsing and loading the price feeds. The malformed response bodies are synthetic."""

import json

import pytest
from pyspark.sql import functions as F

from tests.building import at, make_listing, make_page, make_pages_df, values
from tickertide.plans import prices as price_plans
from tickertide.sources import feeds

VALID_BODY = json.dumps({"data": [make_listing("AAA", "a", price=1)]})


def get_parse_statuses(spark, parse, bodies):
    parsed_df = parse(
        make_pages_df(
            spark, *(make_page(page_id, body) for page_id, body in enumerate(bodies))
        )
    )
    return dict(
        zip(bodies, (status for _, status in values(parsed_df, "page_id", "status")))
    )


def test_listing_pages_are_classified(spark):
    expected = {
        **dict.fromkeys([None, ""], "empty"),
        **dict.fromkeys(
            [
                " ",
                "<html>",
                VALID_BODY[:-1],
                VALID_BODY + "x",
                VALID_BODY + "]",
                VALID_BODY + VALID_BODY,
                f"{VALID_BODY},{VALID_BODY}",
            ],
            "not_json",
        ),
        **dict.fromkeys(
            ["{'data': []}", '{"data": [], "x": NaN}', '{"data": [1,]}'], "not_json"
        ),
        **dict.fromkeys(
            [
                "null",
                "3",
                '"data"',
                f"[{VALID_BODY}]",
                "{}",
                '{"data": null}',
                '{"data": {}}',
            ],
            "wrong_shape",
        ),
        **dict.fromkeys(
            [VALID_BODY, f" {VALID_BODY}\n", '{"data": []}', '{"data": [1, null, []]}'],
            "ok",
        ),
    }
    assert get_parse_statuses(spark, feeds.parse_listing_pages, expected) == expected


def test_body_cannot_escape_json_envelope(spark):
    suffixes = [
        '],"x":[1',
        '],"values":[{}',
        '],"closed":true}',
        "]}",
        ",{}]}",
        ',{"data":[{"slug":"x"}]}]}',
    ]
    for parse, valid_body in (
        (feeds.parse_listing_pages, VALID_BODY),
        (feeds.parse_quote_pages, '{"a":{"usd":1}}'),
    ):
        assert set(
            get_parse_statuses(
                spark, parse, [valid_body + suffix for suffix in suffixes]
            ).values()
        ) == {"not_json"}


def test_non_object_records_and_non_string_names_become_null(spark):
    listings = [
        make_listing({"x": 1}, False),
        make_listing(7, ["a"]),
        make_listing("7", "false", "2025-01-06T12:30Z"),
    ]
    listing_json = json.dumps(make_listing("AAA", "a"))
    escaped_body = json.dumps({"data": [listing_json]}).replace('"{', '"\\u007b')
    records_df = feeds.flatten_listings(
        make_pages_df(
            spark,
            make_page(1, listings),
            make_page(2, [listing_json, *listings]),
            make_page(3, escaped_body),
        )
    )
    records_df = records_df.withColumn("updated", F.unix_seconds("last_updated"))
    expected = [(None, None, at(12))] * 2 + [("7", "false", at(12.5))]
    null_rows = [(None, None, None)]
    actual = [
        row[2:]
        for row in values(records_df, "page_id", "pos", "symbol", "slug", "updated")
    ]
    assert actual == expected + null_rows + expected + null_rows


def test_failed_recent_loads_do_not_trigger_full_archive_parse(spark, monkeypatch):
    def parse_spy(pages_df):
        parsed_ids.update(values(pages_df, "page_id"))
        return feeds.listing_rows(pages_df)

    parsed_ids = set()
    monkeypatch.setattr(price_plans, "listing_rows", parse_spy)
    records_df, is_usable = price_plans.get_latest_load(
        make_pages_df(
            spark, *(make_page(n, VALID_BODY if n < 38 else "", n) for n in range(40))
        )
    )
    assert (
        is_usable
        and values(records_df, "page_id") == [37, 38, 39]
        and parsed_ids == {36, 37, 38, 39}
    )


def test_quote_pages_are_classified(spark):
    expected = {
        **dict.fromkeys(['{"a": {}', '{"a": {}} x'], "not_json"),
        **dict.fromkeys(
            ["[]", '{"error": "slow"}', '{"error": "{}"}', '{"a": {}, "b": null}'],
            "wrong_shape",
        ),
        **dict.fromkeys(
            ['{"a": {}, "b": [{}]}', '{"a": 1, "b": {}}', '{"a": ""}', "null"],
            "wrong_shape",
        ),
        **dict.fromkeys(
            ["{}", '{"a": {}}', '{"a": {"usd": "n/a"}, "b": {"usd": {"x": [1]}}}'], "ok"
        ),
    }
    assert get_parse_statuses(spark, feeds.parse_quote_pages, expected) == expected


@pytest.mark.parametrize("feed", ["listings", "quotes"])
def test_parsing_truncated_and_corrupt_bodies_matches_strict_json_parser(spark, feed):
    def reference_parse(body):
        try:
            document = json.loads(body)
        except ValueError:
            return "not_json", None
        if isinstance(document, dict):
            if feed == "listings" and isinstance(document.get("data"), list):
                return "ok", len(document["data"])
            if feed == "quotes" and all(
                isinstance(entry, dict) for entry in document.values()
            ):
                return "ok", len(document)
        return "wrong_shape", None

    parse, valid_body = {
        "listings": (
            feeds.parse_listing_pages,
            json.dumps({"data": [make_listing("A", "a", "", price=1.5), {"x": [1]}]}),
        ),
        "quotes": (
            feeds.parse_quote_pages,
            json.dumps({"a": {"usd": 1.5, "x": [1]}, "bb": {}, "cc": {"usd": None}}),
        ),
    }[feed]
    fragments = ["", *"{}[]\",:\\ 0-e'", "{}", "[]", '""', "null"]
    bodies = [valid_body[:offset] for offset in range(1, len(valid_body))]
    for offset in range(len(valid_body)):
        bodies += [
            valid_body[:offset] + fragment + valid_body[offset + num_deleted :]
            for fragment in fragments
            for num_deleted in range(4)
        ]

    parsed_df = parse(
        make_pages_df(
            spark, *(make_page(page_id, body) for page_id, body in enumerate(bodies))
        )
    )
    actual = values(
        parsed_df.selectExpr("page_id", "status", "array_size(items) AS items"),
        "page_id",
        "status",
        "items",
    )
    assert {bodies[row[0]]: row[1:] for row in actual} == {
        body: reference_parse(body) for body in bodies
    }


def test_large_page_is_fully_parsed(spark):
    records = [make_listing("A", str(i), price=i) for i in range(100_000)]
    flattened_df = feeds.flatten_listings(make_pages_df(spark, make_page(0, records)))
    assert flattened_df.filter("price = pos").count() == len(records)


def test_unparseable_value_becomes_null_without_affecting_other_values(spark):
    records = [
        make_listing("A", "a", price="n/a", market_cap=3),
        7,
        make_listing("B", None, "soon", price=1.2e-300),
    ]
    records.append({"quote": 1})
    flattened_df = feeds.flatten_listings(
        make_pages_df(spark, make_page(0, records))
    ).selectExpr("*", "isnotnull(last_updated) AS timed")
    assert values(flattened_df, "pos", "symbol", "price", "market_cap", "timed") == [
        (0, "A", None, 3, True),
        (1, None, None, None, False),
        (2, "B", 1.2e-300, None, False),
        (3, None, None, None, False),
    ]


def test_duplicate_coin_keys_produce_one_row_per_occurrence(spark):
    bodies = [
        '{"a": {"usd": 1}, "a": {"usd": 2}}',
        '{"a": {"usd": "n/a"}, "a": {"usd": 4}}',
    ]
    quotes_df = feeds.unpivot_quotes(
        make_pages_df(
            spark, *(make_page(page_id, body) for page_id, body in enumerate(bodies))
        )
    )
    assert values(quotes_df, "page_id", "pos", "usd") == [
        (0, 0, 1),
        (0, 1, 2),
        (1, 0, None),
        (1, 1, 4),
    ]
