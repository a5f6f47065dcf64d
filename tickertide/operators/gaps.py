"""Gap filling for time series with at most one row per hour or day."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fill_gaps(
    df: DataFrame, key_col: str, time_col: str, through: Column | None = None
) -> DataFrame:
    """Add a zero-filled row for each missing value of the integer column ``time_col``.

    Each key's series spans its first to last time step, extended to ``through`` if given.
    All other columns must be numeric.
    """
    current_step = F.col(time_col)
    next_step = F.lead(time_col).over(Window.partitionBy(key_col).orderBy(time_col))
    fill_end = F.coalesce(
        next_step - 1,
        current_step if through is None else F.greatest(current_step, through),
    )
    exploded_df = df.withColumn("_last", fill_end).withColumn(
        "_step", F.explode(F.sequence(current_step, F.col("_last")))
    )
    is_original = F.col("_step") == current_step
    value_cols = [name for name in df.columns if name not in (key_col, time_col)]
    filled_cols = [
        F.when(is_original, F.col(name)).otherwise(0).alias(name) for name in value_cols
    ]
    return exploded_df.select(key_col, F.col("_step").alias(time_col), *filled_cols)
