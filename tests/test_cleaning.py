import math

from hypothesis import given
from hypothesis import strategies as st

from tests.building import dictionary, make_df, make_mention, mentions, values
from tickertide.operators.prefixes import longest_prefix_match
from tickertide.plans.cleaning import clean_ingest, clean_mentions

NORMALIZATION_CASES = [
    ("MOONCATS", "MOONCAT"),
    ("MOONUSD", "MOON"),
    ("MOONUSD", "MOON"),
    ("MOP", "MO"),
    ("Q123456", "Q"),
    ("Z.B2", "Z.B"),
    ("ZXB", "ZXB"),
    ("moon", "moon"),
    ("W" * 50 + "X" * 5_000, "W" * 50),
    ("W" * 49 + "X", "NOT_A_SYMBOL"),
    *(
        (raw_symbol, "NOT_A_SYMBOL")
        for raw_symbol in ("moons", "$MOON", " MOON", "X1", "ab\n", "", None, None)
    ),
]


def test_normalizes_raw_symbols(spark, any_join):
    raw_df = mentions(
        spark,
        [
            make_mention(hour, raw_symbol)
            for hour, (raw_symbol, _) in enumerate(NORMALIZATION_CASES)
        ],
    )
    cleaned_df = clean_mentions(
        raw_df, dictionary(spark, "W" * 50, "MOONCAT", "MOON", "Z.B", "MO", "MO", "Q")
    )
    assert [symbol for _, symbol in values(cleaned_df, "timestamp", "symbol")] == [
        symbol for _, symbol in NORMALIZATION_CASES
    ]


@given(
    tokens=st.lists(st.text("aA%é😀", max_size=3), min_size=8),
    texts=st.lists(st.text("aA%é😀"), min_size=30),
)
def test_prefix_match_returns_first_matching_token(spark, tokens, texts):
    matched_df = longest_prefix_match(
        make_df(spark, enumerate(texts), "n long, symbol string"),
        dictionary(spark, *tokens),
    )
    expected = [
        next((token for token in tokens if text.startswith(token)), None)
        for text in texts
    ]
    assert values(matched_df, "n", "token") == list(enumerate(expected))


def test_only_non_finite_measures_become_null(spark):
    rows = [
        make_mention(0, count=math.nan),
        make_mention(1, count=-1.0, sentiment=math.inf),
    ]
    cleaned_df = clean_mentions(mentions(spark, rows), dictionary(spark))
    assert values(cleaned_df, "count", "sentiment") == [(None, 0.5), (-1.0, None)]


def test_ingest_limit_selects_oldest_unprocessed_rows(spark):
    rows = [
        make_mention(0, id="untimed", timestamp=None),
        *(make_mention(hour, id=str(hour)) for hour in (3, 2, 1, 0)),
    ]
    batch_df = clean_ingest(
        mentions(spark, rows),
        make_df(spark, [("0",)], "id string"),
        dictionary(spark),
        limit=2,
    )
    assert values(batch_df, "id") == ["1", "2"]
