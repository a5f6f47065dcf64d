"""Builders for small input tables. All tickers, coins and prices are synthetic."""

import json
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickertide import schemas
from tickertide.functions.times import HOUR

# Monday, 2025-01-06 00:00 UTC.
START_EPOCH_SECONDS = 1_736_121_600


def to_utc_datetime(epoch_seconds: float) -> datetime:
    return datetime.fromtimestamp(epoch_seconds, UTC)


def at(hour: float) -> int:
    """Return the time ``hour`` hours after ``START_EPOCH_SECONDS``, in epoch seconds."""
    return START_EPOCH_SECONDS + int(hour * HOUR)


def make_mention(
    hour: float, symbol: str | None = "AAA", count: float | None = 1.0, **overrides
) -> dict:
    """Build a valid raw mention row that landed one minute after ``hour``, with optional column overrides."""
    row = {
        "id": f"{symbol}-{hour:08.2f}",
        "timezone": "0",
        "timestamp": at(hour),
        "date": to_utc_datetime(at(hour)),
    }
    return (
        row
        | {
            "symbol": symbol,
            "count": count,
            "sentiment": 0.5,
            "landed_at": to_utc_datetime(at(hour) + 60),
        }
        | overrides
    )


def make_delivery(delivery_id: int, row: dict) -> dict:
    return row | {
        "delivery_id": delivery_id,
        "delivered_at": to_utc_datetime(START_EPOCH_SECONDS + delivery_id),
    }


def make_listing(
    symbol: str | None,
    slug: str | None,
    last_updated: str | None = "2025-01-06T12:00:00Z",
    **usd_fields,
) -> dict:
    return {
        "symbol": symbol,
        "slug": slug,
        "quote": {"USD": {"last_updated": last_updated, **usd_fields}},
    }


def make_page(page_id: int, body: object, hour: float = 0, **overrides) -> dict:
    """Build a feed response row. A list becomes a listings body, a dict is serialized to JSON, and text is used as is."""
    if isinstance(body, list | dict):
        body = json.dumps({"data": body} if isinstance(body, list) else body)
    timestamps = {
        "load_at": to_utc_datetime(at(int(hour))),
        "fetched_at": to_utc_datetime(at(hour)),
    }
    return {"page_id": page_id, "page": page_id, "body": body} | timestamps | overrides


def make_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def write_rows(path: Path, rows: Iterable[dict], schema: StructType) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)


def make_df(
    spark: SparkSession, rows: Iterable[dict | tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = (
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    )
    return spark.createDataFrame(make_arrow_table(records, schema), schema)


def mentions(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return make_df(spark, rows, schemas.MENTION_HOURS_SCHEMA)


def make_pages_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, rows, schemas.FEED_PAGES_SCHEMA)


def dictionary(spark: SparkSession, *tokens: str) -> DataFrame:
    return make_df(spark, enumerate(tokens), schemas.TICKER_DICTIONARY_SCHEMA)


def values(rows: DataFrame, *columns: str) -> list:
    """Collect a sorted list of values for one column, or of tuples for multiple columns."""
    sorted_rows = rows.select(*columns).orderBy(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in sorted_rows]


def list_files(directory: str) -> set[Path]:
    return {path for path in Path(directory).rglob("*") if path.is_file()}
