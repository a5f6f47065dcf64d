"""Vector operations on short arrays of doubles."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_sum(values: Column) -> Column:
    """Sum the elements of an array."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def l2_norm(vector: Column) -> Column:
    """Compute the Euclidean (L2) norm of a vector."""
    return F.sqrt(array_sum(F.transform(vector, lambda x: x * x)))


def euclidean_distance(left: Column, right: Column) -> Column:
    """Compute the Euclidean distance between two vectors of the same size."""
    return l2_norm(F.zip_with(left, right, lambda x, y: x - y))
