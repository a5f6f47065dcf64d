"""Helpers for conforming DataFrames to a schema."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickertide.functions.numbers import finite_or_zero


def conform_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, order and cast columns by name to match ``schema``. Missing columns are filled with nulls."""
    source_types = {field.name: field.dataType for field in df.schema}

    def conform_column(field):
        if source_types.get(field.name) == field.dataType:
            return field.name
        source_col = F.col(field.name) if field.name in source_types else F.lit(None)
        return source_col.cast(field.dataType).alias(field.name)

    return df.select(*map(conform_column, schema))


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer knows is empty."""
    return conform_schema(spark.range(0).select(), schema).limit(0)


def fill_zero(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace null, NaN and infinite values in the given columns with 0."""
    return df.withColumns({name: finite_or_zero(F.col(name)) for name in columns})


def union_pages(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right), dfs)
