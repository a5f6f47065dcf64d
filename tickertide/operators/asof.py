"""As-of join: match each row to the nearest earlier or later row of another table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertide.operators.ordering import first_by_key
from tickertide.operators.series import split_series, with_previous_value
from tickertide.sources.scratch import stage


def asof_join(
    left_df: DataFrame,
    right_df: DataFrame,
    key: str,
    *,
    left_time: Column,
    right_time: Column,
    values: Sequence[Column | str],
    prefer: Sequence[Column | str],
    forward: bool = False,
) -> DataFrame:
    """Join each left row to the ``values`` of the latest right row with the same key at or before its time.

    With ``forward``, match the earliest right row at or after it. Times must be numeric and in the same unit.
    ``prefer`` breaks ties between right rows with the same time. Unmatched rows get nulls.

    Both sides are unioned into one timeline per key, which avoids generating row pairs.
    """
    sign = -1 if forward else 1
    valid_right_df = right_df.withColumn("_time", right_time * sign).dropna(
        subset=[key, "_time"]
    )
    right_events_df = first_by_key(valid_right_df, [key, "_time"], prefer).select(
        key, "_time", F.lit(False).alias("_asks"), F.struct(*values).alias("_offer")
    )
    # The hash is a tiebreaker that lets a long timeline be split even between rows with the same time.
    left_events_df = left_df.withColumns(
        {
            "_time": left_time * sign,
            "_asks": F.lit(True),
            "_tie": F.xxhash64(*left_df.columns),
        }
    )
    timeline_df = left_events_df.unionByName(
        stage(right_events_df), allowMissingColumns=True
    )

    matched_series = with_previous_value(
        split_series(timeline_df, [key], ["_time", "_asks", "_tie"]), "_offer", "_match"
    )
    return (
        matched_series.rows.filter("_asks")
        .withColumn("_match", F.when(F.col("_time").isNotNull(), F.col("_match")))
        .select(*left_df.columns, "_match.*")
    )
