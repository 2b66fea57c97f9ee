"""Stateful ordered scans, where each result depends on the previous one and window functions cannot be used.

The scans are vectorized: NumPy computes each row's successor for an entire Arrow batch, and the resulting chains
are traversed with pointer doubling.
"""

import sys
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from vitalstream.functions.instants import MICROS_PER_SECOND
from vitalstream.functions.sql import named_columns
from vitalstream.sources.folders import materialize

# Pickle this module by value so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ScanFunction = Callable[[pa.RecordBatch, object], tuple[np.ndarray, object]]


def scan_in_order(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    scan_fn: ScanFunction,
    output_col: str,
) -> DataFrame:
    """Add the bigint ``output_col`` by running ``scan_fn`` over each key's rows, sorted by the ``order_by`` expression.

    ``scan_fn(batch, state)`` returns the batch's output values and the state for the next batch. ``_opens_key`` is
    true on the first row of each key. Rows are streamed in constant memory, but each key is processed by a single
    task, so callers must bound the number of rows per key.
    """

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = None
        for batch in filter(len, batches):
            values, state = scan_fn(batch, state)
            yield batch.drop_columns("_opens_key").append_column(
                output_col, pa.array(values, pa.int64())
            )

    is_first_row = (
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY _turn) = 1"
    )
    flagged = df.withColumn("_turn", F.expr(order_by)).select(
        "*", *named_columns(_opens_key=is_first_row)
    )
    schema = StructType([*df.schema.fields, StructField(output_col, LongType())])
    return (
        flagged.sortWithinPartitions(*keys, "_turn")
        .drop("_turn")
        .mapInArrow(scan_partition, schema)
    )


def mark_reachable(start_indices: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Return a mask of the elements reachable from ``start_indices``. A chain's last element is its own successor."""
    reachable = np.zeros(len(successors), bool)
    reachable[start_indices] = True
    for _ in range(len(successors).bit_length()):
        reachable[successors[reachable]] = True
        successors = successors[successors]
    return reachable


def apply_cooldown(
    events: DataFrame, keys: Sequence[str], order_cols: Sequence[str], seconds: int
) -> DataFrame:
    """Throttle events per key: keep the first, then each event at least ``seconds`` after the last one kept.

    ``order_cols`` holds the timestamp and tiebreaker columns. To avoid sending all of a key's events to one task,
    events are bucketed into one-second cells, each with at most a million distinct timestamps. Cells that are equal
    modulo ``seconds`` form a lane. A cooldown always expires in the next cell of the same lane, so kept events form
    a run along that lane until a cell has no event at or after the expiry. The next run then starts at the *first*
    event of a later cell. This takes three scans, of which only the second covers a whole key, at one row per cell:

    1. Scan each lane backward to compute the end time of a run starting in each cell.
    2. Scan each key's cells to find those where a run actually starts.
    3. Scan each lane forward to select the events kept by those runs.
    """
    timestamp_col, tiebreak_col = order_cols
    deduplicated = events.groupBy(*keys, timestamp_col).agg(
        *named_columns(
            _event=f"min_by(struct({', '.join(events.columns)}), {tiebreak_col})"
        )
    )
    sorted_events_expr = f"sort_array(collect_list(struct(pmod(unix_micros({timestamp_col}), {MICROS_PER_SECOND}) AS offset, _event)))"
    cells = materialize(
        deduplicated.groupBy(
            *keys, *named_columns(cell=f"unix_seconds({timestamp_col})")
        )
        .agg(*named_columns(held=sorted_events_expr))
        .selectExpr(
            *keys,
            "cell",
            f"pmod(cell, {seconds}) AS lane",
            "held.offset AS offsets",
            "held._event AS events",
        )
    )
    lane_keys = [*keys, "lane"]
    runs = scan_in_order(
        cells.drop("events"),
        lane_keys,
        "-cell",
        partial(_scan_run_ends, seconds),
        "end",
    )
    runs = runs.selectExpr(
        *keys, "cell", f"cell * {MICROS_PER_SECOND} + offsets[0] AS start", "end"
    )
    run_starts = (
        scan_in_order(runs, keys, "cell", _scan_run_starts, "opens")
        .where("opens = 1")
        .drop("start", "end")
    )
    flagged_cells = cells.join(run_starts, [*keys, "cell"], "left").fillna({"opens": 0})
    scanned_cells = scan_in_order(
        flagged_cells, lane_keys, "cell", partial(_scan_kept_positions, seconds), "kept"
    )
    return scanned_cells.where("kept >= 0").selectExpr("inline(array(events[kept]))")


def _compute_successors(
    cells: pa.RecordBatch, seconds: int, direction: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the flattened event timestamps, each cell's start index, and each event's successor index in its run."""
    offsets = cells["offsets"].flatten().to_numpy()
    lengths = cells["offsets"].value_lengths().to_numpy()
    row_indices = np.repeat(np.arange(len(cells)), lengths)
    cell_seconds = cells["cell"].to_numpy()
    lane_ids = np.cumsum(np.asarray(cells["_opens_key"]))[row_indices]
    timestamps = cell_seconds[row_indices] * MICROS_PER_SECOND + offsets
    sort_keys = row_indices * MICROS_PER_SECOND + offsets
    candidates = np.minimum(
        np.searchsorted(sort_keys, sort_keys + direction * MICROS_PER_SECOND),
        len(sort_keys) - 1,
    )
    in_next_cell = (lane_ids[candidates] == lane_ids) & (
        cell_seconds[row_indices[candidates]] == cell_seconds[row_indices] + seconds
    )
    successors = np.where(
        in_next_cell & (offsets[candidates] >= offsets),
        candidates,
        np.arange(len(sort_keys)),
    )
    return timestamps, np.cumsum(lengths) - lengths, successors


def _prepend_previous_cell(
    batch: pa.RecordBatch, state: tuple | None
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return ``batch`` with the previous batch's last cell prepended, along with that cell's scan results."""
    previous_cell, previous_results = state or (batch[:0], np.empty(0, np.int64))
    return pa.concat_batches([previous_cell, batch]), previous_results


def _scan_run_ends(
    seconds: int, batch: pa.RecordBatch, state: tuple | None
) -> tuple[np.ndarray, tuple]:
    cells, previous_ends = _prepend_previous_cell(batch, state)
    timestamps, first_indices, successors = _compute_successors(cells, seconds, -1)
    for _ in range(len(cells).bit_length()):
        successors = successors[successors]
    ends = np.append(
        previous_ends, timestamps[len(previous_ends) :] + seconds * MICROS_PER_SECOND
    )[successors]
    return ends[first_indices[-len(batch) :]], (batch[-1:], ends[first_indices[-1] :])


def _scan_run_starts(
    batch: pa.RecordBatch, busy_until: int | None
) -> tuple[np.ndarray, int | None]:
    starts, ends, is_first_row = (
        np.asarray(batch[name]) for name in ("start", "end", "_opens_key")
    )
    key_ids = np.cumsum(is_first_row)
    sorted_starts = np.sort(starts)
    start_ranks, end_ranks = (
        key_ids * (len(batch) + 1) + np.searchsorted(sorted_starts, timestamps)
        for timestamps in (starts, ends)
    )
    first_index = (
        0 if is_first_row[0] else np.searchsorted(starts[key_ids == 0], busy_until)
    )
    is_run_start = mark_reachable(
        first_index, np.append(np.searchsorted(start_ranks, end_ranks), len(batch))
    )[:-1]
    return is_run_start.astype(np.int64), (
        ends[is_run_start][-1] if is_run_start.any() else busy_until
    )


def _scan_kept_positions(
    seconds: int, batch: pa.RecordBatch, state: tuple | None
) -> tuple[np.ndarray, tuple]:
    """Return the position of the kept event within each cell (-1 if none) and the state for the next batch."""
    cells, previous_positions = _prepend_previous_cell(batch, state)
    _, first_indices, successors = _compute_successors(cells, seconds, 1)
    start_indices = np.append(
        previous_positions[previous_positions >= 0],
        first_indices[cells["opens"].to_numpy() == 1],
    )
    kept_indices = np.flatnonzero(mark_reachable(start_indices, successors))
    row_indices = np.searchsorted(first_indices, kept_indices, "right") - 1
    kept_positions = np.full(len(cells), -1)
    kept_positions[row_indices] = kept_indices - first_indices[row_indices]
    return kept_positions[-len(batch) :], (batch[-1:], kept_positions[-1:])
