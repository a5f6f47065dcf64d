"""Find symbols with correlated daily mentions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertide.functions.vectors import array_sum, l2_norm
from tickertide.operators.neighbours import find_nearest_neighbours
from tickertide.plans.totals import daily_mentions, clip_negative_counts
from tickertide.sources.scratch import stage_and_measure

NUM_NEIGHBOURS = 5
MIN_ACTIVE_DAYS = 14

# Target fraction of returned neighbours that score within TOLERANCE of the exact top k.
TARGET_RECALL = 0.94
TOLERANCE = 0.02


def build_attention_vectors(mentions_df: DataFrame) -> DataFrame:
    """Build a mean-centred, L2-normalized vector of daily ``ln(1 + mentions)`` per regularly mentioned symbol.

    The dot product of two such vectors is the Pearson correlation of the two series.
    """
    daily_df, days = stage_and_measure(
        daily_mentions(clip_negative_counts(mentions_df)), F.collect_set("day")
    )
    all_days = F.lit(sorted(days)).cast("array<long>")
    return (
        daily_df.filter("mentions > 0")
        .groupBy(F.col("symbol").alias("item"))
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct("day", F.log1p("mentions")))
            ).alias("levels")
        )
        .filter(F.size("levels") >= MIN_ACTIVE_DAYS)
        .withColumn(
            "series",
            F.transform(
                all_days, lambda day: F.zeroifnull(F.try_element_at("levels", day))
            ),
        )
        .filter(F.array_min("series") < F.array_max("series"))
        .withColumn("mean", array_sum(F.col("series")) / F.size("series"))
        .withColumn("centred", F.transform("series", lambda x: x - F.col("mean")))
        .withColumn("length", l2_norm(F.col("centred")))
        .select(
            "item",
            F.transform("centred", lambda x: x / F.col("length")).alias("vector"),
        )
    )


def find_similar_symbols(mentions_df: DataFrame, k: int = NUM_NEIGHBOURS) -> DataFrame:
    """Find each regularly mentioned symbol's ``k`` approximate nearest neighbours, with exact correlations."""
    neighbours_df = find_nearest_neighbours(
        build_attention_vectors(mentions_df), k, TARGET_RECALL, TOLERANCE
    ).rows
    return neighbours_df.withColumnsRenamed({"item": "symbol", "score": "correlation"})
