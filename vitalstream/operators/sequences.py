"""Window functions that stay parallel under key skew.

A regular window sends all rows of a key to one task. Here a small sample identifies the hot keys, and the
sampled rows split each of them into consecutive slices, each a fraction of an average partition. Windows run
per slice and are then corrected across slice boundaries. Other keys are not split and cost the same as a
regular window. The sample affects only load balancing, never the result.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalstream.functions.instants import add_seconds
from vitalstream.functions.sql import explode_structs, named_columns, record
from vitalstream.sources.folders import materialize

# Number of sampled rows per shuffle partition. With these values, a key is hot once it holds a quarter of an
# average partition's rows, and a slice holds a sixteenth.
SAMPLES_PER_TASK = 256
HOT_KEY_SAMPLES = 64
SAMPLES_PER_SLICE = 16
MAX_SAMPLES = 262_144

_MERGE_TEMPLATES = {
    "sum": "coalesce({}, 0) + coalesce({}, 0)",
    "max": "greatest({}, {})",
    "min": "least({}, {})",
}


@dataclass(frozen=True)
class RunningAggregate:
    """A running ``sum``, ``max`` or ``min`` of ``value``.

    The frame covers the current row, its ties and all preceding rows; ``exclusive`` omits the current row
    and ``backwards`` reverses the sort order.
    """

    function: str
    value: str
    exclusive: bool = False
    backwards: bool = False

    def over(self, keys: Sequence[str], order_by: Sequence[str]) -> str:
        """Return the aggregate as a SQL window expression."""
        return f"{self.function}({self.value}) {_window_clause(keys, order_by, self.backwards, self.exclusive)}"


def _null_aware_hash(columns: Sequence[str]) -> str:
    """Return SQL that hashes the columns along with their null flags, because Spark's hash skips nulls."""
    return f"xxhash64({', '.join(f'{column}, isnull({column})' for column in columns) or 0})"


def _window_clause(
    keys: Sequence[str],
    order_by: Sequence[str],
    descending: bool = False,
    exclusive: bool = False,
) -> str:
    """Build an OVER clause. It partitions by a hash first, which sorts faster than IDs with a common prefix."""
    partition = (
        f"PARTITION BY {', '.join([_null_aware_hash(keys), *keys])}" if keys else ""
    )
    direction = " DESC" if descending else ""
    frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING" if exclusive else ""
    return f"OVER ({partition} ORDER BY {', '.join(column + direction for column in order_by)} {frame})"


def _with_windows(
    df: DataFrame,
    keys: Sequence[str],
    window_exprs: dict[str, str],
    num_partitions: int | None,
) -> DataFrame:
    """Add window columns, repartitioning by the keys without their hash so a later groupBy needs no extra shuffle.

    Repartitioning is skipped for floating-point keys: windows normalise them first and could not reuse the shuffle.
    """
    if keys and all(dtype != "double" for name, dtype in df.dtypes if name in keys):
        df = (
            df.repartition(num_partitions, *keys)
            if num_partitions
            else df.repartition(*keys)
        )
    return df.select("*", *named_columns(**window_exprs))


class Sequences:
    """Skew-tolerant window operations over the ordered rows of each key.

    ``order_by`` names non-null timestamp or integer columns. The constructor scans the key and order columns of
    ``reference_df`` once. The methods accept ``reference_df`` or any DataFrame with the same values in those columns.

    Spark coalesces shuffle partitions by their compressed size. ``unmerged`` prevents that, for data that compresses
    so well that a task would get too many rows.
    """

    def __init__(
        self,
        reference_df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        unmerged: bool = False,
    ):
        self._keys = list(keys)
        self._order = list(order_by)
        num_partitions = int(
            reference_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        self._tasks = num_partitions if unmerged else None
        self._urns = min(SAMPLES_PER_TASK * num_partitions, MAX_SAMPLES)
        dtypes = dict(reference_df.dtypes)
        self._place = {
            f"part{index}": (
                f"unix_micros({column})"
                if dtypes[column] == "timestamp"
                else f"bigint({column})"
            )
            for index, column in enumerate(order_by)
        }
        self._hot = self._draw_hot_keys(reference_df)
        self._groups = self._keys if self._hot is None else [*keys, "_slice"]

    def previous(self, df: DataFrame, value: str, *output_cols: str) -> DataFrame:
        """Add ``value`` lagged by one row as the first output column, by two rows as the second, and
        so on; null where the key has no such row.

        Each slice also gets a copy of the end of the previous slice. The overlap starts far enough
        back that its sampled rows alone cover the largest lag.
        """
        max_lag = len(output_cols)
        lag_exprs = {
            name: f"lag({value}, {offset}) {_window_clause(self._groups, self._order)}"
            for offset, name in enumerate(output_cols, 1)
        }
        if self._hot is None:
            return _with_windows(df, self._groups, lag_exprs, self._tasks)

        # Boundaries come in pairs, the start of an overlap and the end of its slice; _passed is odd between them.
        stride = max(SAMPLES_PER_SLICE, 4 * max_lag)
        boundary_condition = (
            f"draw_no > 0 AND draw_no % {stride} IN ({stride - max_lag}, 0)"
        )
        replicated_df = self._with_marks_passed(df, boundary_condition, "left").select(
            "*",
            *named_columns(
                _is_copy="explode(if(_passed % 2 = 1, array(false, true), array(false)))"
            ),
        )
        sliced_df = replicated_df.select(
            "*", *named_columns(_slice="_passed div 2 + int(_is_copy)")
        )
        windowed_df = _with_windows(sliced_df, self._groups, lag_exprs, self._tasks)
        return windowed_df.where("NOT _is_copy").drop("_passed", "_is_copy", "_slice")

    def following(self, df: DataFrame, value: str, output_col: str) -> DataFrame:
        """Add the next row's ``value`` as ``output_col``; null in a key's last row.

        This mirrors :meth:`previous`: each slice also gets a copy of the start of the next slice.
        """
        lead_exprs = {
            output_col: f"lead({value}) {_window_clause(self._groups, self._order)}"
        }
        if self._hot is None:
            return _with_windows(df, self._groups, lead_exprs, self._tasks)

        boundary_condition = f"draw_no > 0 AND draw_no % {SAMPLES_PER_SLICE} IN ({SAMPLES_PER_SLICE - 1}, 0)"
        replicated_df = self._with_marks_passed(df, boundary_condition, "left").select(
            "*",
            *named_columns(
                _is_copy="explode(if(_passed % 2 = 1, array(false, true), array(false)))"
            ),
        )
        sliced_df = replicated_df.select(
            "*", *named_columns(_slice="(_passed + 1) div 2 - int(_is_copy)")
        )
        windowed_df = _with_windows(sliced_df, self._groups, lead_exprs, self._tasks)
        return windowed_df.where("NOT _is_copy").drop("_passed", "_is_copy", "_slice")

    def has_hot_ties(self, df: DataFrame) -> bool:
        """Return whether enough rows tie on key and order to make a key hot. Ties share a hash bucket and cannot be sliced."""
        bucket_counts = df.groupBy(
            *named_columns(
                urn=f"pmod({_null_aware_hash([*self._keys, *self._order])}, {self._urns})"
            )
        ).count()
        return bool(
            bucket_counts.selectExpr(
                f"max(count) >= {HOT_KEY_SAMPLES} * sum(count) / {self._urns}"
            ).first()[0]
        )

    def running(self, df: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        """Add one running aggregate column per keyword argument.

        Each slice needs only one summary row from every other slice, so the summaries are broadcast and joined back.
        """
        window_exprs = {
            name: agg.over(self._groups, self._order)
            for name, agg in aggregates.items()
        }
        if self._hot is None:
            return _with_windows(df, self._groups, window_exprs, self._tasks)

        def assign_slices(join_type: str) -> DataFrame:
            boundary_condition = f"draw_no % {SAMPLES_PER_SLICE} = 0"
            return self._with_marks_passed(
                df, boundary_condition, join_type
            ).withColumnRenamed("_passed", "_slice")

        slice_aggs = {
            name: f"{agg.function}({agg.value})" for name, agg in aggregates.items()
        }
        carryover_exprs = {
            f"_{name}": replace(agg, value=name, exclusive=True).over(
                self._keys, ["_slice"]
            )
            for name, agg in aggregates.items()
        }
        merge_exprs = {
            name: _MERGE_TEMPLATES[agg.function].format(name, f"_{name}")
            for name, agg in aggregates.items()
        }
        slice_summaries = (
            assign_slices("inner")
            .groupBy(self._groups)
            .agg(*named_columns(**slice_aggs))
            .select(
                *named_columns(_key=_null_aware_hash(self._keys)),
                "_slice",
                *named_columns(**carryover_exprs),
            )
        )
        return (
            _with_windows(
                assign_slices("left"),
                self._groups,
                window_exprs | {"_key": _null_aware_hash(self._keys)},
                self._tasks,
            )
            .join(F.broadcast(slice_summaries), ["_key", "_slice"], "left")
            .select(*df.columns, *named_columns(**merge_exprs))
        )

    def _draw_hot_keys(self, df: DataFrame) -> DataFrame | None:
        """Return each hot key's hash and the sorted order values of its sampled rows, or None if no key is hot.

        Rows are hashed into at most ``MAX_SAMPLES`` buckets and the row with the lowest hash in each is sampled.
        This needs no row count, and it bounds the sample lists, the number of slices and so every broadcast in this class.
        """
        sample_exprs = {"_key": _null_aware_hash(self._keys), **self._place}
        hot_keys = materialize(
            df.select(*named_columns(**sample_exprs))
            .select("*", *named_columns(ticket=f"xxhash64({', '.join(sample_exprs)})"))
            .groupBy(*named_columns(urn=f"pmod(ticket, {self._urns})"))
            .agg(
                *named_columns(
                    **{name: f"min_by({name}, ticket)" for name in sample_exprs}
                )
            )
            .groupBy("_key")
            .agg(
                *named_columns(
                    _draws=f"sort_array(collect_list(struct({', '.join(self._place)})))"
                )
            )
            .where(f"size(_draws) >= {HOT_KEY_SAMPLES}")
        )
        return None if hot_keys.isEmpty() else hot_keys

    def _with_marks_passed(
        self, df: DataFrame, boundary_condition: str, join_type: str
    ) -> DataFrame:
        """Add ``_passed``, the number of the key's boundaries at or before the row, found by binary search.

        Boundaries are the samples whose index ``draw_no`` satisfies ``boundary_condition``. An inner join keeps only hot keys.
        """
        boundaries = self._hot.select(
            "_key",
            *named_columns(
                _marks=f"filter(_draws, (draw, draw_no) -> {boundary_condition})"
            ),
        )
        search_df = df.select(
            "*", *named_columns(_key=_null_aware_hash(self._keys), _passed=0)
        )
        if self._keys:
            search_df = search_df.join(F.broadcast(boundaries), "_key", join_type)
        else:
            search_df = search_df.withColumn(
                "_marks", boundaries.select("_marks").scalar()
            )
        max_boundaries = 2 * self._urns // SAMPLES_PER_SLICE
        for bit in reversed(range(max_boundaries.bit_length())):
            boundary_reached = (
                f"get(_marks, _passed + {(1 << bit) - 1}) <= {record(**self._place)}"
            )
            search_df = search_df.withColumn(
                "_passed", F.expr(f"_passed + if({boundary_reached}, {1 << bit}, 0)")
            )
        return search_df.drop("_key", "_marks")


def with_trailing_count(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], window_sec: int
) -> DataFrame:
    """Add ``trailing_count``, the number of the key's rows so far that are less than ``window_sec`` old, and
    ``trailing_since``, the earliest timestamp among them. The first ``order_by`` column is the timestamp.

    A range frame would be rescanned for every row. Instead each row adds 1 to a running sum at its
    timestamp and subtracts 1 ``window_sec`` later, so the oldest row counted is the next to expire.
    """
    time_col, *tiebreakers = order_by
    boundary_events = df.select(
        "*",
        explode_structs(
            [
                record(_at=time_col, _change=1),
                record(_at=add_seconds(time_col, window_sec), _change=-1),
            ]
        ),
    )
    counted_df = Sequences(
        boundary_events, keys, ["_at", "_change", *tiebreakers]
    ).running(
        boundary_events,
        trailing_count=RunningAggregate("sum", "_change"),
        trailing_since=RunningAggregate(
            "min", f"if(_change < 0, {time_col}, NULL)", backwards=True
        ),
    )
    return counted_df.where("_change > 0").drop("_at", "_change")


def with_span_start(
    intervals: DataFrame, keys: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Add ``span_start``, the start of the group of overlapping or adjacent intervals that each row belongs to.

    Ties on the start time are broken by a hash, so that tied intervals can still be split into slices.
    """
    df = intervals.select(
        "*", *named_columns(_tiebreak=_null_aware_hash(intervals.columns))
    )
    sequences = Sequences(df, keys, [start_col, "_tiebreak"])
    max_end_df = sequences.running(
        df, _reach=RunningAggregate("max", end_col, exclusive=True)
    )
    new_span_start = f"if(_reach IS NULL OR {start_col} > _reach, {start_col}, NULL)"
    return sequences.running(
        max_end_df, span_start=RunningAggregate("max", new_span_start)
    ).drop("_reach", "_tiebreak")


def assign_row_numbers(
    df: DataFrame, order_by: Sequence[str], output_col: str, start: int
) -> tuple[DataFrame, int]:
    """Return ``df`` with consecutive row numbers from ``start`` in ``output_col``, and the next unused number.

    Each task numbers its own range partition of ``order_by``, and only one count per partition is collected.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df = materialize(
        sorted_df.selectExpr(
            "*", "spark_partition_id() _task", "monotonically_increasing_id() _id"
        )
    )
    partition_counts = dict(indexed_df.groupBy("_task").count().collect())
    offsets = list(
        accumulate(
            (
                partition_counts.get(partition_id, 0)
                for partition_id in range(max(partition_counts, default=0) + 1)
            ),
            initial=start,
        )
    )
    row_number = f"array({', '.join(f'{offset}L' for offset in offsets)})[_task] + _id - shiftleft(bigint(_task), 33)"
    return (
        indexed_df.withColumn(output_col, F.expr(row_number)).drop("_task", "_id"),
        offsets[-1],
    )
