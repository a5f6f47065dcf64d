"""Generators for small input tables that cover the edge cases the schemas allow.

All data is synthetic, including the deliberately corrupted feed bodies.
"""

import json
import math
from datetime import timedelta, timezone
from pathlib import Path
from random import Random

from tests.building import (
    at,
    make_delivery,
    to_utc_datetime,
    make_listing,
    make_mention,
    make_page,
    write_rows,
)
from tickertide import schemas
from tickertide.functions.times import DAY, HOUR

TOTAL_HOURS = 19 * 24

TOKENS = [
    "HOTTER",
    "MOONCAT",
    "MOON",
    "MOON",
    "Z.B",
    "HOT",
    "MO",
    "MOLE",
    "%",
    "Ünï",
    "😀",
    "L" * 40,
    "UNUSED",
]
COMMON_SYMBOLS = ["HOT", "HOT", "HOTUSD", "MOON", "MOLE", "abc", "Z.B2", "$junk"]
EDGE_CASE_SYMBOLS = [
    None,
    "",
    " ",
    "abc\n",
    "ABC",
    " $abc ",
    "%x",
    "Ünïx",
    "😀😀",
    "�",
    "L" * 39,
    "L" * 900,
    "ZXB",
    'a,"b',
]
COINS = {
    "hot-coin": "HOT",
    "hot-copy": "HOT",
    "Moon": "MOON",
    "moon": "abc",
    "😀": "MO",
    "�": "MOO",
    "HOT": "QQQ",
}

MALFORMED_BODIES = [
    None,
    "",
    " ",
    "<html>",
    "null",
    "[]",
    '{"error": "slow"}',
    '{"data": 3}',
    '{"a": null}',
    "{'data': []}",
]


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> None:
    rng = Random(seed)
    mention_rows = _generate_mentions(rng)
    copied_ids = [
        row["id"]
        for row in mention_rows[: len(mention_rows) // 2]
        if rng.random() < 0.9
    ] + ["gone"]
    requested_coins = ["HOT-coin", "hot-coin", "moon", " moon", "Ünï", "never answered"]
    tables = {
        "mention_hours": (mention_rows, schemas.MENTION_HOURS_SCHEMA),
        "mention_deliveries": (
            _generate_deliveries(rng, mention_rows),
            schemas.MENTION_DELIVERIES_SCHEMA,
        ),
        "copied_ids": (
            [
                {"id": key, "copied_at": to_utc_datetime(at(TOTAL_HOURS // 2))}
                for key in copied_ids
            ],
            schemas.COPIED_IDS_SCHEMA,
        ),
        "ticker_dictionary": (
            [{"priority": n, "token": t} for n, t in enumerate(TOKENS)],
            schemas.TICKER_DICTIONARY_SCHEMA,
        ),
        "listing_pages": (
            _generate_pages_with_faults(rng, _generate_listing_bodies(rng)),
            schemas.FEED_PAGES_SCHEMA,
        ),
        "quote_pages": (
            _generate_pages_with_faults(rng, _generate_quote_bodies(rng)),
            schemas.FEED_PAGES_SCHEMA,
        ),
        "coin_requests": (
            [{"request_no": n, "coin": c} for n, c in enumerate(requested_coins)],
            schemas.COIN_REQUESTS_SCHEMA,
        ),
    }
    for name, (table_rows, schema) in tables.items():
        write_rows(output_dir / f"{name}.parquet", table_rows, schema)


def _maybe_edge_case(
    rng: Random, default: object, *edge_cases: object, rate: float = 0.08
) -> object:
    return rng.choice(edge_cases) if rng.random() < rate else default


def _generate_mentions(rng: Random) -> list[dict]:
    rows = []
    for hour in (hour for hour in range(TOTAL_HOURS) if hour % 97 != 50):
        spike_factor = 30 if (TOTAL_HOURS - 1 - hour) % 61 == 0 else 1
        for symbol in [
            name for name in COMMON_SYMBOLS if rng.random() < 0.85
        ] + rng.sample(EDGE_CASE_SYMBOLS, 1):
            epoch_seconds = at(hour)
            delay = _maybe_edge_case(
                rng, 60, 300, 300.000001, -2 * HOUR, 5 * HOUR, DAY - 1, DAY, 16 * DAY
            )
            count = rng.randrange(600) / 4 * rng.choice([spike_factor, spike_factor, 1])
            sentiment = rng.randrange(-32, 32) / 64 + (
                0.25 if hour // 40 % 2 else -0.25
            )
            row = make_mention(
                hour,
                symbol,
                _maybe_edge_case(
                    rng,
                    count,
                    None,
                    math.nan,
                    math.inf,
                    -math.inf,
                    0.0,
                    -1.0,
                    10.0,
                    100.0,
                ),
                id=f"{rng.choice('aZ9é😀')}{len(rows)}",
                timezone=_maybe_edge_case(rng, "0", None, "-5"),
                timestamp=_maybe_edge_case(
                    rng, epoch_seconds, None, epoch_seconds - 1, epoch_seconds - 1799
                ),
                date=_maybe_edge_case(
                    rng,
                    to_utc_datetime(epoch_seconds),
                    None,
                    to_utc_datetime(epoch_seconds - 5 * HOUR),
                    to_utc_datetime(epoch_seconds + 9 * DAY),
                ),
                sentiment=_maybe_edge_case(rng, sentiment, None, math.nan, math.inf),
                landed_at=to_utc_datetime(epoch_seconds + delay),
            )
            rows.append(row)
    return rows


def _generate_deliveries(rng: Random, mention_rows: list[dict]) -> list[dict]:
    deliveries = []
    for index in range(400):
        row = rng.choice(mention_rows[-150:] + mention_rows[:5])
        overrides = _maybe_edge_case(
            rng,
            {},
            {"count": 7.0},
            {"symbol": None},
            {"id": None},
            {"id": "new"},
            rate=0.5,
        )
        deliveries += [make_delivery(index * 3, row | overrides)] * rng.choice(
            [1, 1, 2]
        )
    rng.shuffle(deliveries)
    return deliveries


def _generate_price(rng: Random) -> object:
    return _maybe_edge_case(
        rng,
        rng.randrange(90, 110) / 8,
        None,
        "n/a",
        "12",
        True,
        [1],
        {"usd": 1},
        0,
        -1,
        1.2e-20,
    )


def _generate_listing_bodies(rng: Random) -> list[tuple[float, int, str]]:
    bodies = []
    for hour in range(0, TOTAL_HOURS, 12):
        records = []
        for slug, symbol in [*COINS.items(), ("hot-coin", "HOT")]:
            updated_at = to_utc_datetime(
                at(hour) + rng.choice([0, 0, 5, 55, 0.789, -DAY])
            )
            iso_with_offset = updated_at.astimezone(
                timezone(timedelta(hours=2))
            ).isoformat()
            record = make_listing(
                _maybe_edge_case(rng, symbol, None, "", "HOTU", "abc", rate=0.05),
                _maybe_edge_case(rng, slug, None, "newcomer", rate=0.05),
                _maybe_edge_case(
                    rng,
                    updated_at.isoformat().replace("+00:00", "Z"),
                    iso_with_offset,
                    iso_with_offset,
                    None,
                    "pending",
                    "2025-01-06",
                ),
                price=_generate_price(rng),
                market_cap=_maybe_edge_case(
                    rng, rng.randrange(1, 4) * 1e6, None, "big"
                ),
                percent_change_24h=_maybe_edge_case(rng, rng.randrange(-2, 2), None),
            )
            records.append(
                _maybe_edge_case(
                    rng,
                    record | {"max_supply": 2.1e25},
                    None,
                    7,
                    {},
                    {"quote": []},
                    rate=0.03,
                )
            )
        bodies += [
            (hour + 0.1, page_number, json.dumps({"data": records[page_number::2]}))
            for page_number in (0, 1)
        ]
    return [*bodies, (TOTAL_HOURS - 1, 0, '{"data": []}'), (TOTAL_HOURS, 0, "<html>")]


def _generate_quote_bodies(rng: Random) -> list[tuple[float, int, str]]:
    bodies = []
    for hour in range(TOTAL_HOURS - 200, TOTAL_HOURS):
        entries = []
        for coin in [*COINS, "unlisted", "moon"]:
            entry = {
                "usd": _generate_price(rng),
                "usd_market_cap": _maybe_edge_case(
                    rng, 12.9, -12.9, None, 1e19, 2.0**63
                ),
                "usd_24h_vol": rng.randrange(1000) / 8,
                "last_updated_at": _maybe_edge_case(
                    rng, at(hour) + rng.choice([5, 5, 900]), None, "soon", at(hour - 30)
                ),
            }
            entries.append(
                f"{json.dumps(coin)}: {json.dumps(_maybe_edge_case(rng, entry, {}, rate=0.03))}"
            )
        bodies.append(
            (
                hour + rng.choice([0.3, 43.9 / 60, 44.1 / 60]),
                0,
                f"{{{', '.join(entries)}}}",
            )
        )
    return [*bodies, (TOTAL_HOURS, 0, "{}")]


def _generate_pages_with_faults(
    rng: Random, bodies: list[tuple[float, int, str]]
) -> list[dict]:
    """Build feed pages from the response bodies, injecting failures, retries and duplicate rows."""
    rows = []
    for hour, page_number, body in bodies:
        malformed_body = rng.choice(
            [
                *MALFORMED_BODIES,
                body[:-1],
                body[: len(body) // 2],
                f"{body} trailing",
                f"{body},{body}",
            ]
        )
        for attempt_body in _maybe_edge_case(
            rng,
            [body],
            [malformed_body],
            [malformed_body, body],
            [body, body],
            rate=0.25,
        ):
            rows += [
                make_page(len(rows), attempt_body, hour, page=page_number)
            ] * _maybe_edge_case(rng, 1, 2)
    rng.shuffle(rows)
    return rows
