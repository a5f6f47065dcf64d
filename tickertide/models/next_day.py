"""One-day-ahead models of symbol mentions, evaluated on the last full week.

Each model is shared by all symbols and trained on all days before the test week. Features use
only data from days before the one being predicted.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickertide.functions.times import epoch_day_to_date, weekday
from tickertide.operators.gaps import fill_gaps
from tickertide.plans.serving import BOARD_MIN_COUNT
from tickertide.plans.totals import daily_mentions, clip_negative_counts
from tickertide.sources.files import Location
from tickertide.sources.scratch import stage, stage_and_measure
from tickertide.sources.sinks import overwrite_snapshot
from tickertide.sources.versions import next_version

TEST_DAYS = 7

# Only forecast symbols that were mentioned on at least this many days before the test week.
MIN_ACTIVE_DAYS = 14

_MEASURES = ("mentions", "peak", "board_rows")

# Light regularization keeps the fits well defined when features are collinear or classes separable.
_REG_PARAM = 1e-4

# Cap on log-scale predictions so that exponentiating them does not overflow.
_MAX_LOG = 709.0


@dataclass(frozen=True)
class SymbolDays:
    """One row per symbol and day, from the symbol's first mention through the last complete day."""

    rows: DataFrame
    is_test: Column


def build_symbol_days(mentions_df: DataFrame) -> SymbolDays:
    """Aggregate daily ``mentions``, ``peak`` count and ``board_rows``, excluding the latest day as incomplete."""
    count = F.col("count")
    aggregates = F.max(count).alias("peak"), F.count_if(count >= BOARD_MIN_COUNT).alias(
        "board_rows"
    )
    daily_df, max_day = stage_and_measure(
        daily_mentions(clip_negative_counts(mentions_df), *aggregates), F.max("day")
    )
    last_complete_day = F.lit(max_day).cast("long") - 1
    day = F.col("day")
    complete_days_df = daily_df.filter(day <= last_complete_day).select(
        "symbol", "day", *_MEASURES
    )
    filled_df = fill_gaps(complete_days_df, "symbol", "day", through=last_complete_day)
    return SymbolDays(filled_df, day > last_complete_day - TEST_DAYS)


def forecast_daily_mentions(mentions_df: DataFrame, output_dir: str) -> DataFrame:
    """Forecast the test week's mentions; save the model, its RMSE and a naive baseline RMSE to ``output_dir``."""
    symbol_days = build_symbol_days(mentions_df)
    log_mentions = F.log1p("mentions")
    avg_28d = F.avg(log_mentions).over(_trailing_window(28))
    features = [
        avg_28d,
        F.avg(log_mentions).over(_trailing_window(7)),
        F.percentile(log_mentions, 0.5).over(_trailing_window(7)),
        *(
            F.coalesce(F.lag(log_mentions, offset).over(_symbol_window()), avg_28d)
            for offset in (1, 2, 3, 7)
        ),
        *(weekday(F.col("day")) == day_of_week for day_of_week in range(1, 7)),
    ]
    active_days = F.count_if(~symbol_days.is_test & (F.col("mentions") > 0)).over(
        Window.partitionBy("symbol")
    )
    examples_df = _build_examples(
        symbol_days,
        features,
        label=log_mentions,
        wanted=(active_days >= MIN_ACTIVE_DAYS) & avg_28d.isNotNull(),
        keep=["mentions", F.lag(log_mentions).over(_symbol_window()).alias("naive")],
    )
    scored_df = _fit_and_score(
        LinearRegression(regParam=_REG_PARAM), examples_df, output_dir
    )
    clipped = F.least(F.greatest("prediction", F.lit(0.0)), F.lit(_MAX_LOG))
    _save_errors(
        scored_df,
        output_dir,
        rmse=F.sqrt(_mean_squared_error(clipped)),
        naive_rmse=F.sqrt(_mean_squared_error(F.col("naive"))),
    )
    return scored_df.select(
        "symbol", "day", "mentions", F.expm1(clipped).alias("forecast")
    )


def predict_board_eligibility(mentions_df: DataFrame, output_dir: str) -> DataFrame:
    """Predict the probability of reaching the board threshold; save the model and its metrics to ``output_dir``."""
    symbol_days = build_symbol_days(mentions_df)
    eligible = (F.col("board_rows") > 0).cast("double")
    # Proximity is near 0 far below the threshold and rises steeply close to it.
    proximity = F.pow(F.least(F.col("peak") / BOARD_MIN_COUNT, F.lit(1.0)), 2)
    signals = [
        eligible,
        F.log1p("board_rows"),
        F.log1p("mentions"),
        F.log1p("peak"),
        proximity,
    ]
    features = [
        *(
            F.avg(signal).over(_trailing_window(num_days))
            for signal in signals
            for num_days in (1, 7)
        ),
        F.avg(eligible).over(_trailing_window(28)),
        weekday(F.col("day")) >= 6,
    ]
    has_training_data = F.bool_or(~symbol_days.is_test).over(
        Window.partitionBy("symbol")
    )
    examples_df = _build_examples(
        symbol_days, features, label=eligible, wanted=has_training_data
    )
    scored_df = _fit_and_score(
        GeneralizedLinearRegression(family="binomial", regParam=_REG_PARAM),
        examples_df,
        output_dir,
    )
    _save_errors(
        scored_df,
        output_dir,
        brier=_mean_squared_error(F.col("prediction")),
        best_constant_brier=F.var_pop("label"),
    )
    return scored_df.selectExpr(
        "symbol", "day", "label = 1 AS eligible", "prediction AS probability"
    )


def _symbol_window() -> WindowSpec:
    return Window.partitionBy("symbol").orderBy("day")


def _trailing_window(num_days: int) -> WindowSpec:
    return _symbol_window().rowsBetween(-num_days, -1)


def _build_examples(
    symbol_days: SymbolDays,
    features: Sequence[Column],
    label: Column,
    wanted: Column,
    keep: Sequence[Column | str] = (),
) -> DataFrame:
    feature_array = F.array(
        *(F.zeroifnull(feature.cast("double")) for feature in features)
    )
    examples_df = symbol_days.rows.select(
        "symbol",
        epoch_day_to_date(F.col("day")).alias("day"),
        symbol_days.is_test.alias("is_test"),
        feature_array.alias("values"),
        label.alias("label"),
        wanted.alias("wanted"),
        *keep,
    )
    return stage(examples_df.filter("wanted")).withColumn(
        "features", array_to_vector(F.col("values"))
    )


def _fit_and_score(
    estimator: Estimator, examples_df: DataFrame, output_dir: str
) -> DataFrame:
    """Fit and save a model, then reload it to add a ``prediction`` column to the test set."""
    train_df = examples_df.filter("NOT is_test")
    test_df = examples_df.filter("is_test")
    if train_df.isEmpty():
        return test_df.withColumn("prediction", F.lit(0.0))
    model: Model = estimator.fit(train_df)
    with next_version(
        Location(examples_df.sparkSession, output_dir) / "model"
    ) as model_location:
        model.save(model_location.path)
    return type(model).load(model_location.path).transform(test_df)


def _mean_squared_error(prediction: Column) -> Column:
    return F.avg(F.pow(prediction - F.col("label"), 2))


def _save_errors(scored_df: DataFrame, output_dir: str, **metrics: Column) -> None:
    metrics_df = scored_df.agg(
        F.count("*").alias("test_rows"),
        *(expr.alias(name) for name, expr in metrics.items()),
    )
    overwrite_snapshot(metrics_df, f"{output_dir}/errors")
