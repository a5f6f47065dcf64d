import math

from pyspark.sql import functions as F

from tests.building import START_EPOCH_SECONDS, at, make_df, to_utc_datetime
from tickertide.functions import ids, numbers, symbols, times


def evaluate(spark, data_type, cases, column_fn):
    """Apply a column function to each test case and return the results in input order."""
    df = make_df(spark, [(case,) for case in cases], f"x {data_type}")
    return [row[0] for row in df.select(column_fn(F.col("x"))).collect()]


def test_non_finite_numbers_become_null_or_zero(spark):
    cases = [1.5, -2.0, None, math.nan, math.inf, -math.inf]
    assert evaluate(spark, "double", cases, numbers.finite) == [
        1.5,
        -2.0,
        None,
        None,
        None,
        None,
    ]
    assert evaluate(spark, "double", cases, numbers.finite_or_zero) == [
        1.5,
        -2.0,
        0,
        0,
        0,
        0,
    ]


def test_integer_division_is_exact_for_positive_and_negative_values(spark):
    cases = [-7, -6, 0, 6, 7, 2**62 + 1]
    assert evaluate(spark, "long", cases, lambda x: numbers.floor_div(x, 3)) == [
        n // 3 for n in cases
    ]
    assert evaluate(spark, "long", cases, lambda x: numbers.ceil_div(x, 3)) == [
        -(-n // 3) for n in cases
    ]


def test_relative_change_divides_by_baseline_and_deviation_by_value(spark):
    assert evaluate(
        spark, "double", [4.0, 0.0], lambda x: numbers.relative_change(F.lit(5), x)
    ) == [0.25, None]
    assert evaluate(
        spark, "double", [5.0, 0.0], lambda x: numbers.relative_deviation(x, F.lit(4))
    ) == [0.2, None]


def test_truncation_rounds_toward_zero_and_returns_null_on_overflow(spark):
    cases = [12.9, -12.9, None, 2.0**63, -(2.0**63), -1e19]
    assert evaluate(spark, "double", cases, numbers.truncate_to_long) == [
        12,
        -12,
        0,
        None,
        -(2**63),
        None,
    ]


def test_short_tickers_are_one_to_four_ascii_letters(spark):
    cases = ["a", "AbCd", "ABCDE", "", "AB1", "AB\n", " AB", "É"]
    assert (
        evaluate(spark, "string", cases, symbols.is_short_ticker)
        == [True, True] + [False] * 6
    )


def test_parses_only_iso_timestamps_with_utc_offset(spark):
    valid = [
        "2025-01-06T00:00:00Z",
        "2025-01-06T02:00:00.000+02:00",
        "2025-01-05T19:00:00-0500",
    ]
    invalid = [
        "2025-01-06",
        "2025-01-06T00:00:00",
        "2025-02-30T00:00:00Z",
        "pending",
        "now",
        "1736121600",
        None,
    ]
    parsed = evaluate(
        spark,
        "string",
        valid + invalid,
        lambda x: F.unix_seconds(times.parse_iso_timestamp(x)),
    )
    assert parsed == [START_EPOCH_SECONDS] * len(valid) + [None] * len(invalid)


def test_listing_id_drops_whole_seconds_but_keeps_fractional_seconds(spark):
    timestamps = [to_utc_datetime(at(12) + 34 * 60 + 56.789)]
    listing_ids = evaluate(
        spark,
        "timestamp",
        timestamps,
        lambda x: ids.listing_id(F.lit("AAA"), ids.format_update_label(x)),
    )
    assert listing_ids == ["CMC-AAA-2025-01-06T12:34.789000Z"]
    assert evaluate(spark, "timestamp", timestamps, times.minute_epoch) == [
        at(12) + 34 * 60
    ]


def test_quote_fetched_at_or_after_minute_44_is_assigned_to_fetch_hour(spark):
    fetch_times = [
        to_utc_datetime(at(10) + 44 * 60 - 1),
        to_utc_datetime(at(10) + 44 * 60),
    ]
    quote_id_col = ids.quote_id(
        times.quote_hour(F.lit(at(10) - 60), F.col("x")), F.lit("c")
    )
    assert evaluate(spark, "timestamp", fetch_times, lambda _: quote_id_col) == [
        f"{at(9)}-c",
        f"{at(10)}-c",
    ]


def test_weeks_start_on_monday(spark):
    start_day = START_EPOCH_SECONDS // times.DAY
    assert evaluate(spark, "long", [start_day, start_day + 6, -1], times.weekday) == [
        1,
        7,
        3,
    ]
    assert evaluate(
        spark, "long", [start_day, start_day + 6, start_day + 7], times.monday
    ) == [start_day, start_day, start_day + 7]
