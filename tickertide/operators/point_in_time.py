"""Point-in-time rolling window statistics across many historical runs.

Backfills and replays repeat one calculation over overlapping snapshots of a table. Replicating each
row for every run it is visible to would multiply the shuffle by the overlap, which is 360 for hourly
runs over 15 days. Instead, each row is shuffled once with its visibility interval, and each task
iterates over the runs for its blocks of a series.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickertide import schemas
from tickertide.operators.rolling import Frame
from tickertide.operators.series import BLOCK_COL, POSITION_COL, Series, split_series
from tickertide.session import ship_package
from tickertide.sources.scratch import stage

# Maximum number of new rows a task processes at a time, regardless of block size.
_ROWS_PER_STEP = 65_536

# Number of frames evaluated at a time, chosen to keep their values in the CPU cache.
_FRAMES_PER_STEP = 256

# Rows are prefiltered once for this many runs, to avoid scanning a long history for every run.
_RUNS_PER_STEP = 64

# Schedule columns, with the values that make a row invisible to every run.
_INVISIBLE_DEFAULTS = {"first_run": 1, "last_run": 0, "emitted": False}


def with_point_in_time_moments(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    frames: Sequence[Frame],
    views: Sequence[str] = ("",),
) -> DataFrame:
    """Return the rows where ``emitted`` is true, with frame moments as of each row's first run.

    Runs are numbered consecutively, and a row is visible from ``first_run`` through ``last_run``
    inclusive. The result has the same moment columns that ``with_moments`` adds.

    Multiple run schedules can share one shuffle. Each entry in ``views`` is the prefix of a schedule's
    three columns and of its moment columns, which are null in rows emitted only by other schedules.
    """
    series = split_series(
        rows.filter(
            " OR ".join(f"{view}first_run <= {view}last_run" for view in views)
        ),
        key,
        order,
    )
    if series.is_split:
        dfs = [
            series.rows,
            *(_lookback_for_view(view, views, series, frames) for view in views),
        ]
        series = series.having(
            reduce(
                lambda left, right: left.unionByName(right, allowMissingColumns=True),
                dfs,
            )
        )

    passthrough_schema = rows.drop(
        *(view + name for view in views for name in _INVISIBLE_DEFAULTS)
    ).schema.toNullable()
    moment_cols = [name for frame in frames for name in frame.moments]
    moments_schema = schemas.doubles(
        *(view + name for view in views for name in moment_cols)
    )

    def append_moments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_with_lookback(
            batches, max(frame.rows for frame in frames) - 1, views
        ):
            result = table.select(passthrough_schema.names)
            emitted_masks = [_emitted_mask(table, view) for view in views]
            for view, is_emitted in zip(views, emitted_masks):
                for name, values in zip(
                    moment_cols, _compute_moments(table, frames, view)
                ):
                    result = result.append_column(
                        view + name, pa.array(values, mask=~is_emitted)
                    )
            yield from result.filter(np.any(emitted_masks, axis=0)).to_batches()

    ship_package()
    return (
        series.spread()
        .withColumn("_earlier", F.row_number().over(series.window) - 1)
        .sortWithinPartitions(*series.block_key, *series.sort_order)
        .select(*rows.columns, "_earlier")
        .mapInArrow(append_moments, schemas.struct(passthrough_schema, moments_schema))
    )


def _lookback_for_view(
    view: str, views: Sequence[str], series: Series, frames: Sequence[Frame]
) -> DataFrame:
    """Return the ``_lead_in`` lookback rows for one view, marked invisible to the other views."""
    visible_df = series.rows.withColumns(
        {name: F.col(view + name) for name in _INVISIBLE_DEFAULTS}
    ).filter("first_run <= last_run")
    other_view_cols = {
        other + name: F.lit(value)
        for other in views
        if other != view
        for name, value in _INVISIBLE_DEFAULTS.items()
    }
    lookback_df = _lead_in(series.having(visible_df), frames)
    return lookback_df.withColumnsRenamed(
        {name: view + name for name in _INVISIBLE_DEFAULTS}
    ).withColumns(other_view_cols)


def _lead_in(series: Series, frames: Sequence[Frame]) -> DataFrame:
    """Return copies of the lookback rows that each block needs to evaluate frames for its runs.

    Candidates are pruned first by block, then by cell (the rows of a block that share a visibility
    interval), and finally by row.
    """
    reach = max(frame.rows for frame in frames) - 1
    # Wrap the key in a struct to make joins null-safe.
    keyed_df = series.cut_rows.withColumn("_key", F.struct(*series.key))
    cell_key = ["_key", BLOCK_COL, "first_run", "last_run"]
    target_window = Window.partitionBy("_key", "_reader", "_run")

    def take_last_rows(candidates: DataFrame, window: WindowSpec) -> DataFrame:
        reverse_rank = F.row_number().over(window.orderBy(F.desc(POSITION_COL)))
        return (
            candidates.withColumn("_back", reverse_rank)
            .filter(F.col("_back") <= reach)
            .drop("_back")
        )

    cell_stats = stage(
        keyed_df.groupBy(*cell_key).agg(
            F.count("*").alias("_rows"),
            F.max("emitted").alias("emitted"),
            F.min(POSITION_COL).alias("_from"),
            F.max(POSITION_COL).alias("_to"),
        )
    )
    later_row_count = F.sum("_rows").over(
        target_window.orderBy(F.desc("_from"))
    ) - F.col("_rows")
    required_cells = (
        cell_stats.join(_find_lookback_blocks(cell_stats, reach), ["_key", BLOCK_COL])
        .filter("_run BETWEEN first_run AND last_run")
        .withColumn("_needed_from", F.when(later_row_count < reach, F.col("_from")))
        .withColumn("_needed_from", F.min("_needed_from").over(target_window))
        .filter("_to >= _needed_from")
        .select(*cell_key, "_reader", "_run")
    )
    columns = dict.fromkeys(
        [*cell_key, *series.order, *(frame.column for frame in frames), POSITION_COL]
    )
    cell_tails = take_last_rows(
        keyed_df.select(*columns), Window.partitionBy(*cell_key)
    )
    return (
        take_last_rows(cell_tails.join(required_cells, cell_key), target_window)
        .withColumns({BLOCK_COL: F.col("_reader"), "emitted": F.lit(False)})
        .select("_key.*", "*")
        .drop("_key", "_reader", "_run")
        .distinct()
    )


def _find_lookback_blocks(cell_stats: DataFrame, reach: int) -> DataFrame:
    """Find the blocks holding the last ``reach`` rows visible to each ``_run`` before each ``_reader`` block."""
    block_counts = (
        cell_stats.withColumn("_run", F.explode(F.sequence("first_run", "last_run")))
        .groupBy("_key", BLOCK_COL, "_run")
        .agg(
            F.sum("_rows").alias("_rows"),
            F.expr("max(emitted AND _run = first_run)").alias("_emits"),
        )
    )
    run_window = Window.partitionBy("_key", "_run").orderBy(BLOCK_COL)
    # Every block here has at least one row visible to the run, so ``reach`` blocks are always enough.
    preceding_blocks = F.collect_list(F.struct(BLOCK_COL, "_through")).over(
        run_window.rowsBetween(-max(reach, 1), -1)
    )
    return (
        block_counts.withColumn("_through", F.sum("_rows").over(run_window))
        .withColumn("_earlier", preceding_blocks)
        .filter("_emits")
        .withColumn("_supplier", F.explode("_earlier"))
        .filter(F.expr("_through - _rows - _supplier._through") < reach)
        .select(
            "_key",
            "_run",
            F.col(BLOCK_COL).alias("_reader"),
            F.col("_supplier")[BLOCK_COL].alias(BLOCK_COL),
        )
    )


def _rebatch_with_lookback(
    batches: Iterable[pa.RecordBatch], reach: int, views: Sequence[str] = ("",)
) -> Iterator[pa.Table]:
    """Regroup a task's sorted batches into tables, each prefixed with the lookback rows its frames need."""
    buffer, num_rows = [], 0
    for batch in batches:
        for offset in range(0, len(batch), _ROWS_PER_STEP):
            chunk = batch.slice(offset, _ROWS_PER_STEP)
            if num_rows + len(chunk) > _ROWS_PER_STEP:
                table = pa.Table.from_batches(buffer)
                yield table
                buffer = _carried(table, reach, views).to_batches()
                num_rows = 0
            buffer.append(chunk)
            num_rows += len(chunk)
    if num_rows:
        yield pa.Table.from_batches(buffer)


def _carried(table: pa.Table, reach: int, views: Sequence[str]) -> pa.Table:
    """Return the final block's rows that are among the last ``reach`` of any run, with ``emitted`` cleared."""
    block = table.slice(_block_starts(table)[-1])
    is_lookback = np.zeros(len(block), bool)
    for view in views:
        first_run, last_run = _runs(block, view)
        # The set of visible rows changes only at the boundaries of visibility intervals.
        for visible_indices in _iter_visible_rows(
            np.union1d(first_run, last_run + 1), first_run, last_run
        ):
            is_lookback[visible_indices[::-1][:reach]] = True
        field_index = block.schema.get_field_index(f"{view}emitted")
        block = block.set_column(
            field_index, block.field(field_index), pa.array(np.zeros(len(block), bool))
        )
    return block.filter(is_lookback)


def _runs(table: pa.Table, view: str) -> tuple[np.ndarray, np.ndarray]:
    return table[f"{view}first_run"].to_numpy(), table[f"{view}last_run"].to_numpy()


def _emitted_mask(table: pa.Table, view: str) -> np.ndarray:
    first_run, last_run = _runs(table, view)
    return table[f"{view}emitted"].fill_null(False).to_numpy() & (first_run <= last_run)


def _block_starts(table: pa.Table) -> np.ndarray:
    """Return, for each row, the index in ``table`` at which its block starts."""
    return np.maximum.accumulate(
        np.where(table["_earlier"].to_numpy() == 0, np.arange(len(table)), 0)
    )


def _compute_moments(
    table: pa.Table, frames: Sequence[Frame], view: str = ""
) -> np.ndarray:
    """Compute three arrays per frame, in ``Frame.moments`` order, populated only for emitted rows."""
    # Append a NaN sentinel so that the padding index -1 reads as a missing value.
    padded = {
        frame.column: np.append(table[frame.column].to_numpy(), np.nan)
        for frame in frames
    }
    window_sizes = {
        name: max(frame.rows for frame in frames if frame.column == name)
        for name in padded
    }
    result = np.zeros((len(frames), 3, len(table)))
    for target_indices, frame_indices in _iter_frame_indices(
        table, max(window_sizes.values()), view
    ):
        gathered = {}
        for name, column in padded.items():
            values = column[frame_indices[:, -window_sizes[name] :]]
            is_missing = np.isnan(values)
            values[is_missing] = 0.0
            gathered[name] = values, ~is_missing
        for moments, frame in zip(result, frames):
            values, is_present = (
                array[:, -frame.rows :] for array in gathered[frame.column]
            )
            count = np.count_nonzero(is_present, axis=1)
            total = values.sum(axis=1)
            deviations = (values - (total / np.maximum(count, 1))[:, None]) * is_present
            moments[:, target_indices] = (
                count,
                total,
                np.einsum("ij,ij->i", deviations, deviations),
            )
    return result.reshape(-1, len(table))


def _iter_frame_indices(
    table: pa.Table, window_size: int, view: str
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield indices of emitted rows and of the last ``window_size`` rows visible at each, padded with -1."""
    first_run, last_run = _runs(table, view)
    block_start = _block_starts(table)
    emitted_indices = np.flatnonzero(_emitted_mask(table, view))
    emitted_indices = emitted_indices[
        np.argsort(first_run[emitted_indices], kind="stable")
    ]
    runs, run_starts = np.unique(first_run[emitted_indices], return_index=True)
    padding = np.full(window_size - 1, -1)

    for visible_indices, run_targets in zip(
        _iter_visible_rows(runs, first_run, last_run),
        np.split(emitted_indices, run_starts[1:]),
    ):
        windows = sliding_window_view(
            np.concatenate([padding, visible_indices]), window_size
        )
        for offset in range(0, len(run_targets), _FRAMES_PER_STEP):
            target_indices = run_targets[offset : offset + _FRAMES_PER_STEP]
            frame_indices = windows[np.searchsorted(visible_indices, target_indices)]
            frame_indices[frame_indices < block_start[target_indices, None]] = -1
            yield target_indices, frame_indices


def _iter_visible_rows(
    runs: np.ndarray, first_run: np.ndarray, last_run: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the indices of the rows visible to each run. ``runs`` must be in ascending order."""
    for offset in range(0, len(runs), _RUNS_PER_STEP):
        run_batch = runs[offset : offset + _RUNS_PER_STEP]
        candidates = np.flatnonzero(
            (first_run <= run_batch[-1]) & (last_run >= run_batch[0])
        )
        candidate_first_run = first_run[candidates]
        candidate_last_run = last_run[candidates]
        for run in run_batch:
            yield candidates[(candidate_first_run <= run) & (candidate_last_run >= run)]
