"""Parsers for the raw JSON responses of the listings and quote feeds.

Every page gets a status: ``empty``, ``not_json``, ``wrong_shape`` or ``ok``. A page that is not
``ok`` yields no records, even if it was truncated after some complete ones. On a valid page, a
value of the wrong type becomes null without affecting other fields or records.
"""

import json
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

from tickertide.functions.ids import LISTING_SOURCE
from tickertide.functions.numbers import finite
from tickertide.functions.times import parse_iso_timestamp
from tickertide.schemas import (
    LISTING_RECORDS_SCHEMA,
    MARKET_FIELDS,
    SUPPLY_FIELDS,
    TEXT,
    doubles,
    struct,
)

STATUS_OK = "ok"

# Numeric fields of a quote entry, excluding its timestamp.
QUOTE_FIELDS = ("usd", "usd_24h_change", "usd_market_cap", "usd_24h_vol")

_USD_SCHEMA = struct(doubles(*MARKET_FIELDS), last_updated=TEXT)
# StringType accepts any JSON value, whereas a variant preserves whether the value was a JSON string.
_RAW_LISTING_SCHEMA = struct(
    doubles(*SUPPLY_FIELDS),
    symbol=VariantType(),
    slug=VariantType(),
    quote=struct(USD=_USD_SCHEMA),
)
_RAW_QUOTE_SCHEMA = doubles(*QUOTE_FIELDS, "last_updated_at")

_PAGE_COLUMNS = ("page_id", "load_at", "page", "fetched_at")

# The key is random so that a response body cannot spoof the end of the envelope it is parsed in.
_ENVELOPE_KEY = f"seal_{uuid4().hex}"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "mismatch",
}


def parse_listing_pages(pages: DataFrame) -> DataFrame:
    """Parse each page into a ``status`` and an ``items`` array with one element per record."""

    def extract_raw_records(body: Column) -> Column:
        return F.from_json(body, struct(data=ArrayType(TEXT)), _STRICT_JSON_OPTIONS)[
            "data"
        ]

    # Distinguish objects from JSON-encoded strings: a space added after each opening brace survives only in strings.
    fallback_items = F.zip_with(
        extract_raw_records(F.col("body")),
        extract_raw_records(F.regexp_replace("body", r"\{|\\u007[bB]", "$0 ")),
        lambda raw_json, padded_json: F.from_json(
            F.when(padded_json.rlike(r"\A\{[^ ]"), raw_json),
            _RAW_LISTING_SCHEMA,
            _STRICT_JSON_OPTIONS,
        ),
    )
    parsed_df = _with_document(pages, struct(data=ArrayType(_RAW_LISTING_SCHEMA)))
    return _classify_pages(parsed_df, F.col("document.data"), fallback_items)


def parse_quote_pages(pages: DataFrame) -> DataFrame:
    """Parse each page into a ``status`` and an ``items`` array of coin ``key`` and quote ``value`` pairs."""

    def all_values_are_objects(quotes: Column) -> Column:
        return F.forall(F.map_values(quotes), lambda value: value.isNotNull())

    # StringType accepts any JSON value, so this schema checks only that the body is a map of objects.
    untyped_quotes = _extract_document(_parse_envelope(MapType(TEXT, struct(usd=TEXT))))
    raw_quotes = F.from_json("body", MapType(TEXT, TEXT), _STRICT_JSON_OPTIONS)
    fallback_quotes = F.transform_values(
        raw_quotes,
        lambda _, raw_json: F.from_json(
            raw_json, _RAW_QUOTE_SCHEMA, _STRICT_JSON_OPTIONS
        ),
    )
    return _classify_pages(
        _with_document(pages, MapType(TEXT, _RAW_QUOTE_SCHEMA)),
        F.when(all_values_are_objects(F.col("document")), F.map_entries("document")),
        F.when(all_values_are_objects(untyped_quotes), F.map_entries(fallback_quotes)),
    )


def listing_rows(pages: DataFrame) -> DataFrame:
    """Return one row per listing record, plus a row with a null ``pos`` for each page without records."""
    return _explode_items(
        parse_listing_pages(pages),
        F.lit(LISTING_SOURCE).alias("source"),
        json_string(F.col("item.symbol")).alias("symbol"),
        json_string(F.col("item.slug")).alias("slug"),
        *(finite(F.col(f"item.{name}")).alias(name) for name in SUPPLY_FIELDS),
        *(
            finite(F.col(f"item.quote.USD.{name}")).alias(name)
            for name in MARKET_FIELDS
        ),
        parse_iso_timestamp(F.col("item.quote.USD.last_updated")).alias("last_updated"),
    )


def parse_quote_rows(pages: DataFrame) -> DataFrame:
    """Return one row per quote entry, plus a row with a null ``pos`` for each page without entries."""
    return _explode_items(
        parse_quote_pages(pages),
        F.col("item.key").alias("coin"),
        *(finite(F.col(f"item.value.{name}")).alias(name) for name in QUOTE_FIELDS),
        F.col("item.value.last_updated_at").try_cast("long").alias("last_updated_at"),
    )


def flatten_listings(pages: DataFrame) -> DataFrame:
    """Return one typed row per listing record, including duplicates. Feed order is ``(page_id, pos)``."""
    return (
        listing_rows(pages)
        .filter("pos IS NOT NULL")
        .select(*LISTING_RECORDS_SCHEMA.names)
    )


def unpivot_quotes(pages: DataFrame) -> DataFrame:
    """Return one typed row per quote entry, including duplicates. Feed order is ``(page_id, pos)``."""
    return parse_quote_rows(pages).filter("pos IS NOT NULL").drop("status", "body")


def json_string(value: Column) -> Column:
    """Cast a variant to a string if it holds a JSON string; otherwise return null."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def _parse_envelope(schema: DataType) -> Column:
    """Parse the body in an envelope, followed by a sentinel, because ``from_json`` ignores trailing text."""
    sentinel = (
        {"data": [{"slug": _ENVELOPE_KEY}]}
        if isinstance(schema, StructType)
        else {_ENVELOPE_KEY: {}}
    )
    wrapped_body = F.concat(
        F.lit(f'{{"{_ENVELOPE_KEY}":['),
        F.col("body"),
        F.lit(f",{json.dumps(sentinel)}]}}"),
    )
    return F.from_json(
        wrapped_body,
        struct(**{_ENVELOPE_KEY: ArrayType(schema)}, mismatch=TEXT),
        _STRICT_JSON_OPTIONS,
    )


def _is_well_formed(envelope: Column) -> Column:
    """Check whether the body was exactly one JSON value matching the expected schema."""
    return envelope["mismatch"].isNull() & F.get(envelope[_ENVELOPE_KEY], 1).cast(
        "string"
    ).contains(_ENVELOPE_KEY)


def _extract_document(envelope: Column) -> Column:
    return F.when(_is_well_formed(envelope), F.get(envelope[_ENVELOPE_KEY], 0))


def _with_document(pages: DataFrame, schema: DataType) -> DataFrame:
    # Spark sizes scan partitions by compressed bytes, which can leave too few tasks to parse the JSON.
    parallelism = pages.sparkSession.sparkContext.defaultParallelism
    if pages.rdd.getNumPartitions() * 2 < parallelism:
        pages = pages.repartition(parallelism)
    # Use explode so the parse runs once; the optimizer would inline a plain column expression into filters.
    parsed_df = pages.withColumn(
        "envelope", F.explode(F.array(_parse_envelope(schema)))
    )
    return parsed_df.withColumn("document", _extract_document(F.col("envelope")))


def _classify_pages(
    pages: DataFrame, items: Column, fallback_items: Column
) -> DataFrame:
    """Assign page statuses, using ``items`` if the whole page matches the schema and per-item parsing otherwise."""
    is_json = _is_well_formed(_parse_envelope(TEXT))
    parsed_df = pages.withColumn(
        "items", F.coalesce(items, F.when(is_json, fallback_items))
    )
    status = (
        F.when(F.col("items").isNotNull(), STATUS_OK)
        .when(F.col("body").isNull() | (F.col("body") == ""), "empty")
        .when(is_json, "wrong_shape")
        .otherwise("not_json")
    )
    invalid_body = F.when(F.col("items").isNull(), F.col("body"))
    return parsed_df.select(
        *_PAGE_COLUMNS, status.alias("status"), invalid_body.alias("body"), "items"
    )


def _explode_items(parsed_df: DataFrame, *fields: Column) -> DataFrame:
    page_columns = (*_PAGE_COLUMNS, "status", "body")
    return parsed_df.select(
        *page_columns, F.posexplode_outer("items").alias("pos", "item")
    ).select(*page_columns, "pos", *fields)
