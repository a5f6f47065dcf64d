"""Exact co-occurrence search for items that share an hour on at least three distinct days.

A self-join on hour would be quadratic during a market-wide event. Three optimizations avoid this:

* Items with identical hours are collapsed into one weighted equivalence class.
* Links supported by crowded (high-frequency) hours alone are counted between the few classes
  that those hours form, never between their members.
* Two classes are matched only on their rarest common hour, and only if two more hours could follow it.
  This is the prefix filter used in set-similarity joins (Chaudhuri et al., 2006).

Classes are compared using one bitmap of hours per day, so pairs are never materialized as rows.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertide.functions.times import day_of_hour
from tickertide.operators.joins import lookup_join
from tickertide.operators.tiles import IS_LEFT_COL, TILE_COLS, partition_into_tiles
from tickertide.session import ship_package
from tickertide.sources.scratch import stage

_MIN_DAYS = 3

# Approximate number of rows per side of a tile when comparing classes that share an hour.
_TILE_ROWS = 2_000


def find_cooccurrence_links(
    events_df: DataFrame, crowd: int
) -> tuple[DataFrame, DataFrame]:
    """Return each linked item's ``links`` count and an edge table, given distinct ``(item, hour)`` rows.

    The edges form the same connected components as the links, but can be far fewer. Hours with more than
    ``crowd`` items are treated as crowded; this threshold affects only performance.
    """
    members_df = _build_class_members(events_df, crowd)
    class_key = ["crowded_only", "hours", "openers"]
    classes_df = stage(
        members_df.groupBy(*class_key).agg(
            F.min("item").alias("leader"), F.count("*").alias("weight")
        )
    )
    matches_df = stage(_match_classes(classes_df))

    class_links_df = matches_df.groupBy("crowded_only", "leader").agg(
        F.sum("links").alias("links")
    )
    link_counts_df = classes_df.join(class_links_df, ["crowded_only", "leader"]).drop(
        "weight"
    )
    linked_df = lookup_join(members_df, link_counts_df, class_key).filter(
        "links IS NOT NULL"
    )
    edges_df = linked_df.select("item", "leader").union(
        matches_df.select("leader", "partner")
    )
    return linked_df.groupBy("item").agg(F.sum("links").alias("links")), edges_df


def _spans_enough_days(hours: Column) -> Column:
    return F.size(F.array_distinct(F.transform(hours, day_of_hour))) >= _MIN_DAYS


def _build_class_members(events_df: DataFrame, crowd: int) -> DataFrame:
    """Return up to two rows per item: one with its crowded hours and one with all its shared hours, rarest first.

    ``openers`` is the length of the prefix in which a match must start. The second row's prefix
    excludes the crowded hours, because the first row already covers links based on those alone.
    """
    hour_counts_df = events_df.groupBy("hour").agg(F.count("*").alias("size"))
    items_df = (
        lookup_join(events_df, hour_counts_df, ["hour"])
        .filter("size > 1")
        .groupBy("item")
        .agg(
            F.sort_array(F.collect_list(F.struct("size", "hour")))["hour"].alias(
                "shared"
            ),
            F.count_if(F.col("size") <= crowd).cast("int").alias("rare"),
        )
    )
    crowded_hours = _drop_first(F.col("shared"), F.col("rare"))

    def build_key(crowded_only: bool, hours: Column, prefix_length: Column) -> Column:
        return F.struct(
            F.lit(crowded_only).alias("crowded_only"),
            hours.alias("hours"),
            prefix_length.alias("openers"),
        )

    class_keys = F.array(
        build_key(True, crowded_hours, F.size(crowded_hours)),
        build_key(False, F.col("shared"), F.col("rare")),
    )
    return items_df.select("item", F.inline(class_keys)).filter(
        (F.col("openers") > 0) & _spans_enough_days(F.col("hours"))
    )


def _match_classes(classes_df: DataFrame) -> DataFrame:
    """Return the ``links`` count and a ``partner`` in the same component for each matched class in each tile."""
    prefix = F.slice("hours", 1, F.least("openers", F.size("hours") - _MIN_DAYS + 1))
    exploded_df = classes_df.withColumn("first", F.explode(prefix))
    blocking_key = ["crowded_only", "first"]
    tiled_df = partition_into_tiles(
        exploded_df, exploded_df, blocking_key, salt="leader", side_rows=_TILE_ROWS
    )
    schema = classes_df.selectExpr(
        "crowded_only", "leader", "weight AS links", "leader AS partner"
    ).schema.toNullable()
    ship_package()
    return tiled_df.groupBy(*blocking_key, *TILE_COLS).applyInArrow(_match_tile, schema)


def _match_tile(tile: pa.Table) -> pa.Table:
    is_left = tile[IS_LEFT_COL].to_numpy()
    hours = pc.list_flatten(tile["hours"]).to_numpy()
    row_indices = pc.list_parent_indices(tile["hours"]).to_numpy()
    positions = np.arange(len(hours)) - np.searchsorted(row_indices, row_indices)

    def count_shared_days(hour_mask: np.ndarray) -> np.ndarray:
        """Count the days on which each pair of left and right classes shares an hour in ``hour_mask``."""
        days, day_indices = np.unique(hours[hour_mask] // 24, return_inverse=True)
        bitmaps = np.zeros((len(days), len(tile)), np.int32)
        np.add.at(
            bitmaps,
            (day_indices, row_indices[hour_mask]),
            1 << (hours[hour_mask] % 24).astype(np.int32),
        )
        day_counts = np.zeros((is_left.sum(), (~is_left).sum()), np.int32)
        for left_bits, right_bits in zip(bitmaps[:, is_left], bitmaps[:, ~is_left]):
            (active,) = left_bits.nonzero()
            day_counts[active] += left_bits[active, None] & right_bits != 0
        return day_counts

    is_rarer = positions < positions[hours == tile["first"][0].as_py()][row_indices]
    is_crowded = positions >= tile["openers"].to_numpy()[row_indices]
    counted_elsewhere = (count_shared_days(is_rarer) > 0) | (
        count_shared_days(is_crowded) >= _MIN_DAYS
    )
    adjacency = (count_shared_days(~is_rarer) >= _MIN_DAYS) & ~counted_elsewhere

    left = np.flatnonzero(is_left)
    right = np.flatnonzero(~is_left)
    class_ids = tile["leader"].combine_chunks().dictionary_encode().indices.to_numpy()
    link_counts = np.zeros(len(tile), np.int64)
    link_counts[left] = (
        adjacency
        * (
            tile["weight"].to_numpy()[right]
            - (class_ids[left, None] == class_ids[right])
        )
    ).sum(axis=1)
    labels, prev_labels = np.arange(len(tile)), None
    while not np.array_equal(labels, prev_labels):
        prev_labels = labels.copy()
        for side, other_side, matrix in (
            (left, right, adjacency),
            (right, left, adjacency.T),
        ):
            min_neighbour_labels = np.where(matrix, labels[other_side], len(tile)).min(
                axis=1, initial=len(tile)
            )
            labels[side] = np.minimum(labels[side], min_neighbour_labels)
        labels = labels[labels]
    matches = tile.select(["crowded_only", "leader"]).append_column(
        "links", [link_counts]
    )
    matches = matches.append_column("partner", tile["leader"].take(labels))
    return matches.take(
        np.append(left[adjacency.any(axis=1)], right[adjacency.any(axis=0)])
    )


def _drop_first(values: Column, n: Column) -> Column:
    return F.slice(values, n + 1, F.size(values))
