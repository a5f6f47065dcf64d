"""Tests for approximate aggregates and models using exact results, held-out days and synthetic patterns."""

import math
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.building import (
    at,
    make_listing,
    make_mention,
    mentions,
    make_page,
    make_pages_df,
    values,
)
from tests.comparing import assert_same_rows, run_reference_query, run_sql
from tickertide.analytics import attention, prices, sketches
from tickertide.analytics import queries as reports
from tickertide.models import manipulation, next_day, queries, rhythms
from tickertide.plans.cleaning import read_valid_mentions
from tickertide.sources.scratch import stage


@pytest.fixture(scope="module")
def valid(spark, data_dir):
    return stage(read_valid_mentions(spark, data_dir))


@pytest.fixture(scope="module")
def truth(data_dir):
    """Return valid mentions from the reference SQL, with ``positive`` set to the count if above 0, else 0."""
    reference = run_reference_query(data_dir, "valid_mentions").to_pandas()
    return reference.assign(positive=reference["count"].clip(lower=0).fillna(0))


def pivot_expected_by_day(reference, aggfunc):
    return reference.pivot_table("positive", "symbol", "day_no", aggfunc, fill_value=0)


def pivot_result_by_day(result, column):
    return result.pivot(index="symbol", columns="day", values=column)


def test_forecast_outperforms_naive_previous_day_baseline(
    spark, data_dir, truth, tmp_path, monkeypatch
):
    monkeypatch.setattr(queries, "scratch_path", lambda *_: str(tmp_path))
    result = queries.forecast_daily_mentions(spark, data_dir).toPandas()
    daily_totals = pivot_expected_by_day(truth, "sum")
    daily_totals = daily_totals[
        (daily_totals.iloc[:, :-8] > 0).sum(axis=1) >= 14
    ].to_numpy()
    np.testing.assert_array_equal(
        pivot_result_by_day(result, "mentions"), daily_totals[:, -8:-1]
    )

    def compute_rmsle(forecast):
        return np.sqrt(
            np.mean((np.log1p(forecast) - np.log1p(daily_totals[:, -8:-1])) ** 2)
        )

    (saved_errors,) = spark.read.parquet(f"{tmp_path}/errors/v1-*").collect()
    expected_errors = compute_rmsle(
        pivot_result_by_day(result, "forecast").to_numpy()
    ), compute_rmsle(daily_totals[:, -9:-2])
    assert (saved_errors.rmse, saved_errors.naive_rmse) == pytest.approx(
        expected_errors
    )
    assert saved_errors.rmse < saved_errors.naive_rmse and result["forecast"].min() >= 0


def test_eligibility_model_halves_brier_score_of_constant_baseline(
    spark, data_dir, truth
):
    result = queries.predict_board_eligibility(spark, data_dir).toPandas()
    has_history = truth.groupby("symbol")["day_no"].min() < truth["day_no"].max() - 7
    np.testing.assert_array_equal(
        pivot_result_by_day(result, "eligible"),
        pivot_expected_by_day(truth, "max")[has_history].iloc[:, -8:-1] >= 100,
    )
    assert (
        np.mean((result["probability"] - result["eligible"]) ** 2)
        <= np.var(result["eligible"]) / 2
    )


@pytest.mark.parametrize(
    "model", [next_day.forecast_daily_mentions, next_day.predict_board_eligibility]
)
def test_predictions_have_no_leakage_from_same_or_future_days(spark, tmp_path, model):
    def predict_first_test_day(multiplier):
        rng = Random(0)
        counts = {
            (day, symbol): rng.uniform(20, 180)
            for day in range(26)
            for symbol in "ABCDE"
        }
        rows = [
            make_mention(day * 24, symbol, n * (multiplier if day >= 18 else 1))
            for (day, symbol), n in counts.items()
        ]
        result_df = model(mentions(spark, rows), str(tmp_path / str(multiplier)))
        return (
            result_df.where("day = '2025-01-24'").drop("mentions", "eligible").toArrow()
        )

    baseline = predict_first_test_day(1)
    assert len(baseline) == 5
    assert_same_rows(predict_first_test_day(50), baseline)


@pytest.mark.parametrize("counts", [(5.0, 5.0), (500.0, 500.0), (5.0, 500.0)])
def test_predictions_match_constant_series(spark, tmp_path, counts):
    mentions_df = mentions(
        spark,
        [
            make_mention(day * 24, symbol, n)
            for day in range(26)
            for symbol, n in zip("AB", counts)
        ],
    )
    forecast = next_day.forecast_daily_mentions(
        mentions_df, str(tmp_path / "forecast")
    ).toPandas()
    eligibility = next_day.predict_board_eligibility(
        mentions_df, str(tmp_path / "chances")
    ).toPandas()
    assert len(forecast) == len(eligibility) == 14
    np.testing.assert_allclose(forecast["forecast"], forecast["mentions"], rtol=0.01)
    np.testing.assert_allclose(
        eligibility["probability"], eligibility["eligible"], atol=0.1
    )


def test_forecast_includes_long_inactive_symbols(spark, tmp_path):
    rows = [make_mention(day * 24, "LIVE", 50.0) for day in range(26)]
    rows += [make_mention((day - 20_000) * 24, "GONE", 50.0) for day in range(14)]
    forecast_df = next_day.forecast_daily_mentions(
        mentions(spark, rows), str(tmp_path)
    ).where("symbol = 'GONE'")
    assert values(forecast_df, "mentions") == [0] * 7
    assert max(values(forecast_df, "forecast")) < 1


def test_similar_symbols_approximate_top_correlations(spark, data_dir, truth):
    daily_totals = pivot_expected_by_day(truth, "sum")
    series = np.log1p(
        daily_totals[
            ((daily_totals > 0).sum(axis=1) >= 14) & (daily_totals.nunique(axis=1) > 1)
        ]
    )
    exact_corr = series.T.corr().mask(np.eye(len(series), dtype=bool))
    result = (
        queries.similar_symbols(spark, data_dir)
        .toPandas()
        .sort_values(["symbol", "place"])
    )

    assert result["symbol"].tolist() == list(np.repeat(series.index, 5))
    assert (result.groupby("symbol")["correlation"].diff().dropna() <= 0).all()
    np.testing.assert_allclose(
        result["correlation"],
        [exact_corr.at[a, b] for a, b in zip(result.symbol, result.neighbour)],
    )
    fifth_best = exact_corr.apply(lambda column: column.nlargest(5).min())
    assert (
        np.mean(result["correlation"] >= result["symbol"].map(fifth_best) - 0.02) >= 0.9
    )


def test_rhythm_clusters_converge_with_exact_centroid_distances(spark, data_dir, truth):
    totals = truth.assign(hour=truth["hour_no"] % 24).pivot_table(
        "positive", "symbol", "hour", "sum", fill_value=0
    )
    totals = totals[totals.sum(axis=1) >= 100]
    profiles = totals.div(totals.sum(axis=1), axis=0)
    result = (
        queries.cluster_daily_rhythms(spark, data_dir)
        .toPandas()
        .set_index("symbol")
        .sort_index()
    )
    centroids = profiles.groupby(result["cluster"]).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )

    assert centroids.index.tolist() == [0, 1, 2, 3]
    assert result["peak_hour"].to_dict() == totals.idxmax(axis=1).to_dict()
    np.testing.assert_allclose(
        result["distance"],
        distances[np.arange(len(result)), result["cluster"]],
        atol=1e-12,
    )
    assert np.mean(distances.argmin(axis=1) == result["cluster"]) >= 0.95


@pytest.mark.parametrize("distinct", [1, 2, 4])
def test_clustering_assigns_one_cluster_per_distinct_profile(spark, tmp_path, distinct):
    rows = [make_mention(min(i, distinct - 1), f"s{i}", 100.0 + i) for i in range(200)]
    result_df = rhythms.cluster_daily_rhythms(mentions(spark, rows), str(tmp_path))
    assert values(
        result_df.select("peak_hour", "cluster").distinct(), "cluster"
    ) == list(range(distinct))


def test_detects_each_manipulation_type_and_ignores_organic_news(spark):
    rng, spike_hour = Random(0), 100
    post_spike_prices = {
        "PUMP": lambda hours: 1.4 if hours < 4 else 1.0,
        "HYPE": lambda _: 1.0,
        "NEWS": lambda _: 1.4,
    }
    rows = [make_mention(hour, "BOT", 12.0) for hour in range(48)]
    quotes = []
    for hour in range(140):
        count, sentiment = (
            (2_000.0, 0.8) if hour == spike_hour else (rng.uniform(20, 80), 0.0)
        )
        rows += [
            make_mention(hour, symbol, count, sentiment=sentiment)
            for symbol in post_spike_prices
        ]
        usd = {
            symbol: price_fn(hour - spike_hour) if hour > spike_hour else 1.0
            for symbol, price_fn in post_spike_prices.items()
        }
        entries = {
            coin: {"usd": usd[coin], "usd_24h_vol": 50, "last_updated_at": at(hour)}
            for coin in usd
        }
        quotes.append(make_page(hour, entries, hour))
    # After the spike, the pumped coin is renamed and another coin takes over its ticker.
    listings_df = make_pages_df(
        spark,
        make_page(0, [make_listing(symbol, symbol) for symbol in post_spike_prices]),
        make_page(
            1,
            [make_listing("SAFE", "PUMP"), make_listing("PUMP", "HYPE")],
            hour=spike_hour + 20,
        ),
    )

    alerts_df = manipulation.detect_manipulation(
        mentions(spark, rows), listings_df, make_pages_df(spark, *quotes)
    )
    assert values(
        alerts_df.withColumn("first", F.unix_seconds("first_hour")),
        "symbol",
        "coin",
        "kind",
        "first",
    ) == [
        ("BOT", None, "scripted_posting", at(0)),
        ("HYPE", "HYPE", "hollow_buzz", at(spike_hour)),
        ("PUMP", "PUMP", "pump_and_dump", at(spike_hour)),
    ]


def test_model_input_includes_every_complete_day_of_long_history(spark):
    symbol_days = next_day.build_symbol_days(
        mentions(spark, [make_mention(24 * day, count=10.0) for day in range(401)])
    )
    assert tuple(
        symbol_days.rows.agg(
            F.count("*"), F.sum("mentions"), F.count_if(symbol_days.is_test)
        ).first()
    ) == (400, 4000, 7)


def test_sample_alerts_start_in_hours_with_symbol_mentions(spark, data_dir, truth):
    alerts_df = queries.detect_manipulation(spark, data_dir)
    starts = values(
        alerts_df.withColumn("hour", F.expr("unix_seconds(first_hour) div 3600")),
        "symbol",
        "hour",
    )
    assert alerts_df.columns == manipulation.ALERTS_SCHEMA.names and set(starts) <= set(
        zip(truth["symbol"], truth["hour_no"])
    )


def test_sample_daily_distinct_symbol_estimates_are_within_five_percent(
    spark, data_dir
):
    query = "SELECT count(DISTINCT symbol) FROM mention_hours WHERE timestamp IS NOT NULL GROUP BY timestamp // 86400"
    expected = sorted(run_sql(data_dir, query)[0].to_pylist())
    np.testing.assert_allclose(
        values(reports.approx_distinct_symbols(spark, data_dir), "day_symbols"),
        expected,
        0.05,
    )


def test_distinct_symbol_estimates_are_within_five_percent(spark):
    # Each day has 20,000 distinct symbols, each appearing twice; half are new. Day 9 has only an empty string.
    df = spark.range(9 * 40_000).selectExpr(
        "id div 40000 AS day", "string(day * 10000 + id % 20000) AS symbol"
    )
    df = df.union(spark.sql("SELECT 9, ''")).selectExpr(
        "day * 86400 AS timestamp", "symbol"
    )
    sketches_df = stage(sketches.daily_symbol_sketches(df))
    estimates = (
        sketches.distinct_symbol_estimates(sketches_df).orderBy("day").toPandas()
    )
    assert estimates["row_count"].tolist() == [40_000] * 9 + [1]
    np.testing.assert_allclose(estimates["day_symbols"], [20_000] * 9 + [1], rtol=0.05)
    expected_weekly = [20_000 + 10_000 * min(day, 6) for day in range(9)] + [70_001]
    np.testing.assert_allclose(estimates["week_symbols"], expected_weekly, rtol=0.05)


def test_approx_quantiles_are_observed_counts_within_rank_tolerance(
    spark, data_dir, truth
):
    counts = {
        symbol: np.sort(group)
        for symbol, group in truth.dropna(subset="count").groupby("symbol")["count"]
    }
    result = reports.approx_count_quantiles(spark, data_dir).collect()
    assert sorted(row.symbol for row in result) == sorted(counts)
    for row in result:
        assert (row.row_count, row.max_count) == (
            len(counts[row.symbol]),
            counts[row.symbol][-1],
        )
        for name, quantile in sketches.QUANTILES.items():
            low = math.floor((quantile - 0.005) * row.row_count)
            high = math.ceil((quantile + 0.005) * row.row_count)
            assert row[name] in counts[row.symbol][max(low - 1, 0) : high]


def test_exponential_smoothing_matches_recurrence_across_years_and_long_gaps(spark):
    counts = {
        hour: float(hour % 17 + 1)
        for hour in [*range(0, 9_000, 13), 12_500, *range(20_000, 20_050)]
    }
    counts[12_500] = 0.0
    level, expected = counts[0], []
    for hour in range(max(counts) + 1):
        level = 0.08 * counts.get(hour, 0) + 0.92 * level
        expected += [level] * (hour in counts)
    smoothed_df = attention.smoothed_attention(
        mentions(spark, [make_mention(hour, count=n) for hour, n in counts.items()])
    )
    np.testing.assert_allclose(
        [value for _, value in values(smoothed_df, "hour_start", "smoothed")],
        expected,
        rtol=1e-9,
    )


def test_price_ratios_are_scale_invariant(spark):
    def make_quotes(hour):
        scales = {"plain": 1, "tiny": 1e-250}
        return {
            coin: {"usd": (hour % 5 + 1) * scale, "last_updated_at": at(hour)}
            for coin, scale in scales.items()
        }

    result_df = prices.price_volatility(
        make_pages_df(
            spark, *(make_page(hour, make_quotes(hour), hour) for hour in range(30))
        )
    )
    ratios_df = stage(result_df).drop("close_usd", "sma1")
    assert_same_rows(
        ratios_df.where("coin = 'tiny'").drop("coin"),
        ratios_df.where("coin = 'plain'").drop("coin"),
    )
