"""Explicit schemas for the input tables and the tables maintained by the core jobs."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TIMESTAMP = TimestampType()


def struct(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by the named ``fields``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


def doubles(*names: str) -> StructType:
    """Build a schema in which every column is a double."""
    return struct(**dict.fromkeys(names, DOUBLE))


def select_fields(schema: StructType, *names: str) -> StructType:
    """Return a schema with only the named fields, in the given order."""
    return StructType([schema[name] for name in names])


_MENTION_BASE_SCHEMA = struct(
    id=TEXT, timezone=TEXT, timestamp=LONG, date=TIMESTAMP, symbol=TEXT, count=DOUBLE
)

MENTIONS_SCHEMA = struct(_MENTION_BASE_SCHEMA, sentiment=DOUBLE)

MENTION_HOURS_SCHEMA = struct(
    _MENTION_BASE_SCHEMA,
    doubles("sma24", "sma168", "sentiment", "savg24", "savg168"),
    landed_at=TIMESTAMP,
)

MENTION_DELIVERIES_SCHEMA = struct(
    struct(delivery_id=LONG, delivered_at=TIMESTAMP), MENTIONS_SCHEMA
)

COPIED_IDS_SCHEMA = struct(id=TEXT, copied_at=TIMESTAMP)

TICKER_DICTIONARY_SCHEMA = struct(priority=LONG, token=TEXT)

FEED_PAGES_SCHEMA = struct(
    page_id=LONG, load_at=TIMESTAMP, page=INT, fetched_at=TIMESTAMP, body=TEXT
)

COIN_REQUESTS_SCHEMA = struct(request_no=LONG, coin=TEXT)

METRICS_SCHEMA = struct(
    _MENTION_BASE_SCHEMA,
    doubles(
        "symbol_sma1",
        "symbol_sma1_previous",
        "symbol_sma7",
        "symbol_sma7_previous",
        "symbol_sma14",
    ),
    doubles("sma1_dif", "sma7_dif", "sma14_dif"),
    doubles("sentiment", "sentiment_sma1", "sentiment_sma7"),
    doubles("rsd_1", "rsd_7", "rsd_14"),
)

METRIC_CORRECTIONS_SCHEMA = struct(
    struct(change=TEXT), METRICS_SCHEMA, previous=METRICS_SCHEMA, log_version=LONG
)

# Numeric fields of a listing record: supply fields are top-level, market fields are nested under quote.USD.
SUPPLY_FIELDS = ("max_supply", "circulating_supply", "total_supply")
MARKET_FIELDS = (
    "price",
    "volume_24h",
    "volume_change_24h",
    "percent_change_1h",
    "percent_change_24h",
    "percent_change_7d",
    "market_cap",
    "market_cap_dominance",
    "fully_diluted_market_cap",
)

_LISTING_BASE_SCHEMA = struct(
    struct(source=TEXT, symbol=TEXT, slug=TEXT),
    doubles(*SUPPLY_FIELDS, *MARKET_FIELDS),
    last_updated=TIMESTAMP,
)

LISTING_RECORDS_SCHEMA = struct(
    struct(page_id=LONG, load_at=TIMESTAMP, page=INT, pos=INT), _LISTING_BASE_SCHEMA
)

PRICES_SCHEMA = struct(struct(id=TEXT), _LISTING_BASE_SCHEMA, timestamp=LONG)

QUOTES_SCHEMA = struct(
    id=TEXT,
    symbol=TEXT,
    last_updated_at=LONG,
    usd=DOUBLE,
    usd_24h_change=DOUBLE,
    usd_market_cap=LONG,
    usd_24h_vol=LONG,
)

FEED_REJECTS_SCHEMA = struct(
    page_id=LONG, pos=INT, load_at=TIMESTAMP, reason=TEXT, content=TEXT
)

BOARD_SCHEMA = struct(
    select_fields(METRICS_SCHEMA, "id", "timestamp", "date", "symbol", "count"),
    select_fields(
        METRICS_SCHEMA,
        "symbol_sma1",
        "sma1_dif",
        "symbol_sma7",
        "sma7_dif",
        "sentiment",
        "rsd_1",
        "rsd_7",
    ),
    doubles("price", "percent_change_24h"),
)

DAILY_TREND_SCHEMA = struct(date=TIMESTAMP, tweets=DOUBLE)

TOKEN_INDEX_SCHEMA = struct(symbol=TEXT, name=TEXT)
