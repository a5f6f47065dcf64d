"""Compare ordered-series operators with brute-force results, with and without block splitting."""

import math
import statistics
from random import Random

import pytest

from tests.building import make_df, values
from tickertide.operators import point_in_time
from tickertide.operators.asof import asof_join
from tickertide.operators.gaps import fill_gaps
from tickertide.operators.rolling import Frame, with_moments
from tickertide.operators.series import (
    Series,
    split_series,
    with_previous_total,
    with_previous_value,
)
from tickertide.session import SERIES_ROWS_KEY, configured

SCHEMA = "key string, time long, id long, x double, first_run long, last_run long, emitted boolean"
ORDER_COLUMNS = ["time", "id"]


@pytest.fixture(
    params=[1_000_000, 160, 12],
    ids=["whole", "long-blocks", "blocks-shorter-than-frames"],
)
def any_cut(spark, request):
    with configured(spark, {SERIES_ROWS_KEY: request.param}):
        yield


def generate_random_rows(size=600):
    """Generate rows in series order with a hot key, tied and null times, and late arrivals."""
    rng = Random(size)
    rows = []
    for row_id in range(size):
        time = rng.randrange(100)
        first_run = time + rng.choice([0, 0, 0, 2, 30])
        rows.append(
            {
                "key": rng.choice(
                    ["hot"] * 6 + ["warm", "warm", None, f"cold{row_id % 20}"]
                ),
                "time": rng.choice([time] * 9 + [None]),
                "id": row_id,
                "x": rng.choice([rng.uniform(-5, 50)] * 5 + [None]),
                "first_run": first_run,
                "last_run": time + 25,
                "emitted": first_run - time < 10 and rng.random() < 0.8,
            }
        )
    return sorted(rows, key=lambda row: (row["time"] is None, row["time"], row["id"]))


def iter_expanding_windows(rows):
    """Pair each row with all rows of the same key up to and including that row."""
    return [
        (row, [other for other in rows[: n + 1] if other["key"] == row["key"]])
        for n, row in enumerate(rows)
    ]


def expected_statistics(history, frames):
    result = []
    for size in (frame.rows for frame in frames):
        sample = [row["x"] for row in history[-size:] if row["x"] is not None]
        result += [
            statistics.fmean(sample) if sample else math.nan,
            statistics.stdev(sample) if len(sample) > 1 else 0,
        ]
    return pytest.approx(result, rel=1e-10, nan_ok=True)


def actual_statistics(df, frames):
    columns = [column for frame in frames for column in (frame.mean(), frame.stddev())]
    return sorted(
        (row[0], row[1:])
        for row in df.select("id", *columns).toPandas().to_numpy().tolist()
    )


def test_trailing_frames_match_brute_force(spark, any_cut):
    rows = generate_random_rows()
    frames = [Frame("x", size) for size in (1, 5, 24, 31, 200)]
    result = with_moments(
        split_series(make_df(spark, rows, SCHEMA), ["key"], ORDER_COLUMNS), frames
    )
    expected = sorted(
        (row["id"], expected_statistics(history, frames))
        for row, history in iter_expanding_windows(rows)
    )
    assert actual_statistics(result.rows, frames) == expected


def test_point_in_time_frames_match_per_run_recomputation(spark, any_cut, monkeypatch):
    monkeypatch.setattr(point_in_time, "_ROWS_PER_STEP", 50)
    monkeypatch.setattr(point_in_time, "_FRAMES_PER_STEP", 2)
    rows = generate_random_rows()
    frames = [Frame("x", 3), Frame("x", 20)]
    expected = []
    for row, history in iter_expanding_windows(rows):
        visible_rows = [
            other
            for other in history
            if other["first_run"] <= row["first_run"] <= other["last_run"]
        ]
        if row["emitted"]:
            expected.append((row["id"], expected_statistics(visible_rows, frames)))
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 16}):
        result = point_in_time.with_point_in_time_moments(
            make_df(spark, rows, SCHEMA), ["key"], ORDER_COLUMNS, frames
        )
        assert actual_statistics(result, frames) == sorted(expected)


def test_previous_values_and_totals_propagate_across_blocks(spark, any_cut):
    rows = [
        row | {"x": float(row["id"]) if row["id"] % 15 == 0 else None}
        for row in generate_random_rows()
    ]
    series = split_series(make_df(spark, rows, SCHEMA), ["key"], ORDER_COLUMNS)
    result = with_previous_total(with_previous_value(series, "x", "last"), "x", "total")
    prior_by_id = {
        row["id"]: [r["x"] for r in history[:-1] if r["x"] is not None]
        for row, history in iter_expanding_windows(rows)
    }
    expected = [
        (row_id, prior[-1] if prior else None, sum(prior))
        for row_id, prior in sorted(prior_by_id.items())
    ]
    assert values(result.rows, "id", "last", "total") == expected


def test_hot_key_is_split_even_with_identical_timestamps(spark):
    df = spark.range(3_000).selectExpr(
        "if(id % 3 = 0, -1, id) AS key", "0 AS time", "id"
    )
    with configured(spark, {SERIES_ROWS_KEY: 200}):
        series = split_series(df, ["key"], ORDER_COLUMNS)
    block_sizes = values(series.rows.groupBy(*series.block_key).count(), "count")
    assert sum(block_sizes) == 3_000 and max(block_sizes) <= 200


@pytest.mark.parametrize("forward", [False, True])
def test_asof_join_matches_brute_force(spark, any_cut, forward):
    left = generate_random_rows(300)
    right = [row for row in generate_random_rows(60) if row["x"] is not None]
    sign = -1 if forward else 1

    def find_match(row):
        same_key = [
            r
            for r in right
            if None not in (r["key"], r["time"], row["time"]) and r["key"] == row["key"]
        ]
        candidates = [
            (sign * r["time"], r["x"])
            for r in same_key
            if sign * r["time"] <= sign * row["time"]
        ]
        return max(candidates)[1] if candidates else None

    left_df = make_df(spark, left, "key string, time long, id long")
    right_df = make_df(spark, right, SCHEMA)
    time_columns = {"left_time": left_df.time, "right_time": right_df.time}
    joined = asof_join(
        left_df,
        right_df,
        "key",
        **time_columns,
        values=["x"],
        prefer=[-right_df.x],
        forward=forward,
    )
    assert values(joined, "id", "x") == sorted(
        (row["id"], find_match(row)) for row in left
    )


@pytest.mark.parametrize("as_seen", [False, True])
def test_stddev_is_stable_with_large_offset_and_zero_for_constant(spark, as_seen):
    df = spark.range(3_000).selectExpr(
        "'k' AS key", "id", "double(id % 7) AS x", "x + 1e9 AS y", "0.1d AS flat"
    )
    frames = [Frame(name, 2_688) for name in ("x", "y", "flat")]
    if as_seen:
        single_run_df = df.selectExpr(
            "*", "0 AS first_run", "0 AS last_run", "true AS emitted"
        )
        result = point_in_time.with_point_in_time_moments(
            single_run_df, ["key"], ["id"], frames
        )
    else:
        result = with_moments(Series(df, ["key"], ["id"]), frames).rows
    baseline, shifted, constant = zip(
        *result.select(*(frame.stddev() for frame in frames)).collect()
    )
    assert shifted == pytest.approx(baseline, rel=1e-7)
    assert set(constant) == {0}


def test_gaps_are_filled_within_each_series(spark):
    df = make_df(
        spark,
        [("a", 1, 5.0), ("a", 4, 6.0), ("b", 9, 7.0)],
        "key string, step long, x double",
    )
    expected = [("a", 1, 5), ("a", 2, 0), ("a", 3, 0), ("a", 4, 6), ("b", 9, 7)]
    assert values(fill_gaps(df, "key", "step"), "key", "step", "x") == expected
