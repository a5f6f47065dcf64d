"""Connected components of a graph represented as an edge table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertide.operators.joins import lookup_join
from tickertide.sources.scratch import stage_and_measure


def with_component_id(
    df: DataFrame, node_col: str, edges_df: DataFrame, output_col: str
) -> DataFrame:
    """Add a component ID, the minimum node in each connected component, to a table with one row per node."""
    roots_df = find_component_roots(edges_df).toDF(node_col, output_col)
    return df.join(roots_df, node_col, "left").withColumn(
        output_col, F.coalesce(output_col, node_col)
    )


def find_component_roots(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge table to the ``root`` (minimum node) of its component.

    Root nodes have no row of their own. Uses the large-star/small-star algorithm (Kiveris
    et al., 2014): a chain converges in a logarithmic number of iterations, the edge count never
    grows, and no node's adjacency list is collected in a single task.
    """
    src_col, dst_col = edges_df.columns
    oriented_df = edges_df.select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("root"),
    )
    current_df, num_changed = stage_and_measure(
        oriented_df.filter("node != root").distinct(), F.count("*")
    )
    while num_changed:
        updated_df = _small_star(_large_star(current_df.select("node", "root")))
        deduplicated_df = updated_df.groupBy("node", "root").agg(
            F.max("moved").alias("moved")
        )
        current_df, num_changed = stage_and_measure(
            deduplicated_df, F.count_if("moved")
        )
    return current_df.select("node", "root")


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if it is smaller still."""
    min_neighbours_df = (
        edges_df.groupBy("node")
        .agg(F.min("root").alias("least"))
        .withColumnRenamed("node", "root")
    )
    return lookup_join(edges_df, min_neighbours_df, ["root"]).select(
        "node",
        F.coalesce("least", "root").alias("root"),
        F.col("least").isNotNull().alias("moved"),
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Keep each node's edge to its minimum neighbour and reconnect its other smaller neighbours to that minimum."""
    min_neighbours_df = edges_df.groupBy("node").agg(F.min("root").alias("least"))
    needs_relink = F.col("root") != F.col("least")
    return lookup_join(edges_df, min_neighbours_df, ["node"]).select(
        F.when(needs_relink, F.col("root")).otherwise(F.col("node")).alias("node"),
        F.col("least").alias("root"),
        (F.col("moved") | needs_relink).alias("moved"),
    )
