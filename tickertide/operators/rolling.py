"""Rolling means and standard deviations over a series.

Spark recomputes a sliding window frame for every row, so a frame of 2,688 rows would cost 2,688
steps per row. Only short frames are computed that way here. A long one is merged from a few
shorter, lagged frames using the pairwise variance update of Chan, Golub and LeVeque (1983).
This needs one sort and, unlike running sums of squares, is numerically stable.
"""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertide.operators.series import Series, with_lookback_rows

# Frames of up to 6 rows are aggregated directly. Longer ones are split into tiles of these sizes.
_TILE_SIZES = (6, 24, 168, 1_344, 10_752, 86_016)

# A standard deviation this small relative to the mean is floating-point noise from summing equal values.
_ROUNDING_TOLERANCE = 1e-14


@dataclass(frozen=True, order=True)
class Frame:
    """A window frame over the non-null values of ``column`` in the current and ``rows - 1`` preceding rows.

    Its statistics can be selected once ``with_moments`` has added the frame's moment columns.
    """

    column: str
    rows: int

    @property
    def moments(self) -> tuple[str, str, str]:
        """Column names for the count, sum and sum of squared deviations."""
        prefix = f"_{self.column}_{self.rows}"
        return f"{prefix}_n", f"{prefix}_sum", f"{prefix}_m2"

    def mean(self, min_values: int = 1) -> Column:
        """Return the mean, or null if the frame has fewer than ``min_values`` values."""
        n, total, _ = self.moments
        return F.expr(f"if({n} >= {max(min_values, 1)}, {total} / {n}, null)")

    def stddev(self) -> Column:
        """Return the sample standard deviation, or 0 if the frame has fewer than two values."""
        n, total, m2 = self.moments
        stddev_sql = f"sqrt({m2} / greatest({n} - 1, 1))"
        return F.expr(
            f"if({stddev_sql} * {n} > {_ROUNDING_TOLERANCE} * abs({total}), {stddev_sql}, 0d)"
        )

    def rsd(self) -> Column:
        """Return the relative standard deviation, or null if the mean is 0 or undefined."""
        return F.try_divide(self.stddev(), self.mean())


def with_moments(series: Series, frames: Sequence[Frame]) -> Series:
    """Add the moments of all frames with one shuffle and one sort. Values must be finite or null."""
    if series.is_split:
        series = with_lookback_rows(
            series, max(frame.rows for frame in frames) - 1, "_lead_in"
        )

    order = ", ".join(f"`{name}` NULLS LAST" for name in series.order)
    window = f"PARTITION BY {', '.join(f'`{name}`' for name in series.block_key)} ORDER BY {order}"
    base_frames, *merge_levels = _dependency_levels(frames)
    df = _aggregate_moments(series.spread(), base_frames, window)
    for level in merge_levels:
        df = _merge_moments(df, level, window)

    df = df.select(
        *series.rows.columns,
        *(name for frame in sorted(set(frames)) for name in frame.moments),
    )
    return series.having(
        df.filter("NOT _lead_in").drop("_lead_in") if series.is_split else df
    )


def _split_into_tiles(frame: Frame) -> list[tuple[Frame, int]]:
    """Split a long frame into shorter ones that cover it, each paired with its lag offset in rows."""
    tile_size = max((size for size in _TILE_SIZES if size < frame.rows), default=None)
    if tile_size is None:
        return []
    return [
        (Frame(frame.column, min(tile_size, frame.rows - offset)), offset)
        for offset in range(0, frame.rows, tile_size)
    ]


def _dependency_levels(frames: Iterable[Frame]) -> list[list[Frame]]:
    """Group the frames and all their tiles into levels that each depend only on earlier levels."""
    levels = defaultdict(set)
    pending = list(frames)
    while pending:
        frame = pending.pop()
        levels[sum(tile < frame.rows for tile in _TILE_SIZES)].add(frame)
        pending.extend({tile for tile, _ in _split_into_tiles(frame)})
    return [sorted(levels[level]) for level in sorted(levels)]


def _aggregate_moments(
    df: DataFrame, frames: Sequence[Frame], window: str
) -> DataFrame:
    columns = []
    for frame in frames:
        n, total, m2 = frame.moments
        over = f"(`{frame.column}`) OVER ({window} ROWS {frame.rows - 1} PRECEDING)"
        columns += [
            f"count{over} AS {n}",
            f"coalesce(sum{over}, 0d) AS {total}",
            f"coalesce(var_pop{over} * count{over}, 0d) AS {m2}",
        ]
    return df.selectExpr("*", *columns)


def _merge_moments(df: DataFrame, frames: Sequence[Frame], window: str) -> DataFrame:
    lag_exprs, merge_exprs = {}, []
    for frame in frames:
        tile_moments = []
        for tile, offset in _split_into_tiles(frame):
            names = [
                f"{name}_back{offset}" if offset else name for name in tile.moments
            ]
            tile_moments.append(names)
            if offset:
                lag_exprs |= {
                    alias: f"lag({source}, {offset}, 0) OVER ({window})"
                    for alias, source in zip(names, tile.moments)
                }
        count = " + ".join(n for n, _, _ in tile_moments)
        total = " + ".join(total for _, total, _ in tile_moments)
        mean = f"({total}) / greatest({count}, 1)"
        merged_m2 = " + ".join(
            f"{m2} + {n} * pow({s} / greatest({n}, 1) - {mean}, 2)"
            for n, s, m2 in tile_moments
        )
        merge_exprs += [
            f"{value} AS {name}"
            for value, name in zip((count, total, merged_m2), frame.moments)
        ]
    return df.selectExpr(
        "*", *(f"{lag} AS {name}" for name, lag in lag_exprs.items())
    ).selectExpr("*", *merge_exprs)
