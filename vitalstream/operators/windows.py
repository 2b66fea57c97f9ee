"""Reference times, trailing-window filters and sliding-window aggregations."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalstream.functions.instants import (
    MICROS_PER_SECOND,
    SECONDS_PER_MINUTE,
    ceil_to_interval,
    instant_at,
    timestamp_literal,
    add_seconds,
    utc_date,
)
from vitalstream.functions.sql import any_of, explode_structs, named_columns, record

RATE_WINDOW_SEC = 5 * SECONDS_PER_MINUTE
WINDOWS_PER_BLOCK = 10
BLOCKS_PER_STRETCH = 50


def filter_as_of(rows: DataFrame, at: str, as_of: datetime | None) -> DataFrame:
    """Return the rows at or before ``as_of``, or all rows if it is None."""
    return rows if as_of is None else rows.where(f"{at} <= {timestamp_literal(as_of)}")


def reference_time(
    rows: DataFrame, at: str, as_of: datetime | None, seconds_ago: int = 0
) -> Column:
    """Return the reference time minus ``seconds_ago`` as a column.

    The reference time is ``as_of``, or by default the table's latest ``at``, so runs over historical data are
    reproducible. The offset is subtracted inside the subquery, because only then is a filter pushed down to the scan.
    """
    if as_of is None:
        return rows.selectExpr(add_seconds(f"max({at})", -seconds_ago)).scalar()
    return F.expr(add_seconds(timestamp_literal(as_of), -seconds_ago))


def latest(rows: DataFrame, at: str) -> str:
    """Return the latest ``at`` as a SQL literal, which unlike a subquery is computed once however often it is used."""
    return instant_at(rows.selectExpr(f"unix_micros(max({at}))").first()[0])


def filter_trailing_window(
    rows: DataFrame, at: str, seconds: int, as_of: datetime | None = None
) -> DataFrame:
    """Return the rows from ``seconds`` before the reference time up to that time, inclusive."""
    recent_df = (
        filter_as_of(rows, at, as_of)
        .withColumn("_since", reference_time(rows, at, as_of, seconds))
        .where(f"{at} >= _since")
    )
    # Readings tables written by this library are partitioned by day, so older partitions can be pruned.
    if at == "reading_ts" and "day" in rows.columns:
        recent_df = recent_df.where(f"day >= {utc_date('_since')}")
    return recent_df.drop("_since")


def filter_older_than(
    rows: DataFrame, at: str, seconds: int, as_of: datetime | None = None
) -> DataFrame:
    """Return the rows that precede the window of :func:`filter_trailing_window`."""
    return rows.where(F.col(at) < reference_time(rows, at, as_of, seconds))


def aggregate_sliding_windows(
    rows: DataFrame,
    keys: Sequence[str],
    at: str,
    window_sec: int | str = RATE_WINDOW_SEC,
    step_sec: int = SECONDS_PER_MINUTE,
    **aggregates: str,
) -> DataFrame:
    """Aggregate each key's rows over windows that end on every multiple of ``step_sec``.

    A window covers ``(window_end - window_sec, window_end]``, where ``window_sec`` is a number or a column.
    Each aggregate must be a single call that returns null on empty input, such as ``sum`` or ``max_by``;
    windows in which all aggregates are null are dropped.

    Exploding a row into each of its windows would multiply the work by their overlap. Instead consecutive
    windows form a block, are aggregated as separate columns and then unpivoted, so a row is copied once per block.
    """
    block_size = WINDOWS_PER_BLOCK
    step_micros = f"{step_sec * MICROS_PER_SECOND}L"
    exploded_df = rows.select(
        "*",
        *named_columns(
            _first=f"unix_micros({ceil_to_interval(at, step_sec)}) div {step_micros}",
            _last=f"unix_micros({ceil_to_interval(add_seconds(at, window_sec), step_sec)}) div {step_micros} - 1",
        ),
    ).select(
        "*",
        *named_columns(
            _block=f"explode(sequence(_first - pmod(_first, {block_size}), greatest(_first, _last), {block_size}))"
        ),
    )
    slot_aggs = {
        f"{name}_{slot}": f"{aggregate} FILTER (WHERE _first <= _block + {slot} AND _block + {slot} <= _last)"
        for name, aggregate in aggregates.items()
        for slot in range(block_size)
    }
    stack_args = (
        ", ".join([str(slot), *(f"{name}_{slot}" for name in aggregates)])
        for slot in range(block_size)
    )
    return (
        exploded_df.groupBy(*keys, "_block")
        .agg(*named_columns(**slot_aggs))
        .selectExpr(
            *keys,
            "_block",
            f"stack({block_size}, {', '.join(stack_args)}) AS (_slot, {', '.join(aggregates)})",
        )
        .where(any_of(f"{name} IS NOT NULL" for name in aggregates))
        .selectExpr(
            *keys,
            f"timestamp_micros((_block + _slot) * {step_micros}) AS window_end",
            *aggregates,
        )
    )


def aggregate_long_sliding_windows(
    rows: DataFrame,
    keys: Sequence[str],
    at: str,
    window_sec: str,
    step_sec: int,
    **aggregates: str,
) -> DataFrame:
    """Like :func:`aggregate_sliding_windows`, at a cost independent of the window length, which must be one of the ``keys``.

    Each aggregate must be able to merge its own partial results, as ``total="sum(total)"`` does. Time is split into
    blocks of one window length, so every window is a suffix of one block plus a prefix of the next. Both are running
    aggregates over one or two rows per step, and no subtraction is needed.

    Rows of one block that fall in the same windows are pre-aggregated into a pane, identified by its last timestamp.
    One shuffle of the panes, by key and chunk of blocks (``_stretch``), serves both the running aggregates and their merge.
    Each chunk also gets a copy of the preceding block, in which its first windows start.
    """
    step_micros = f"{step_sec * MICROS_PER_SECOND}L"
    window_micros = f"({window_sec} * {MICROS_PER_SECOND}L)"
    bounds = named_columns(
        _block_end=f"unix_micros({at}) + pmod(-unix_micros({at}), {window_micros})",
        _first=f"unix_micros({ceil_to_interval(at, step_sec)})",
        _last=f"unix_micros({ceil_to_interval(add_seconds(at, window_sec), step_sec)}) - {step_micros}",
    )
    pane_end = f"timestamp_micros(least(_block_end, _first, _last + {step_micros} - {window_micros}))"
    chunk_micros = f"({BLOCKS_PER_STRETCH} * {window_micros})"

    def ceil_to_chunk(micros: str) -> str:
        return f"{micros} + pmod(-({micros}), {chunk_micros})"

    chunk_ends = f"sequence({ceil_to_chunk('_block_end')}, {ceil_to_chunk(f'_block_end + {window_micros}')}, {chunk_micros})"
    # Windows normalise floating-point keys first, so they could not reuse a shuffle on such a key.
    partition_keys = [
        name for name, dtype in rows.dtypes if name in keys and dtype != "double"
    ]
    # A task holds its sorted panes and their windows at the same time, so use twice the usual number of partitions.
    num_partitions = 2 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    panes = (
        rows.where(f"{window_sec} > 0")
        .select("*", *bounds)
        .groupBy(*keys, *named_columns(**{at: pane_end}))
        .agg(*named_columns(**aggregates))
        .select("*", *bounds)
        .select(
            *keys, at, *aggregates, *named_columns(_stretch=f"explode({chunk_ends})")
        )
        .repartition(num_partitions, *partition_keys, "_stretch")
    )
    block_window = f"PARTITION BY {', '.join(keys)}, _stretch, _block_end ORDER BY {at}"
    last_step_in_block = f"_block_end - pmod(_block_end, {step_micros})"
    prefix_struct = record(
        _from="_first",
        _to=f"least(lead(_first) OVER ({block_window}) - {step_micros}, {last_step_in_block})",
        **{
            name: f"{aggregate} OVER ({block_window})"
            for name, aggregate in aggregates.items()
        },
    )
    suffix_struct = record(
        _from=f"greatest(lag(_last) OVER ({block_window}), {last_step_in_block}) + {step_micros}",
        _to="_last",
        **{
            name: f"{aggregate} OVER ({block_window} DESC)"
            for name, aggregate in aggregates.items()
        },
    )
    return (
        panes.select("*", *bounds)
        .select(
            *keys,
            "_stretch",
            *named_columns(_beginning=prefix_struct, _ending=suffix_struct),
        )
        .select(*keys, "_stretch", explode_structs(["_beginning", "_ending"]))
        .select(
            "*",
            *named_columns(
                _end=f"explode(if(_from <= _to, sequence(_from, _to, {step_micros}), NULL))"
            ),
        )
        .where(f"{ceil_to_chunk('_end')} = _stretch")
        .groupBy(*keys, "_stretch", *named_columns(window_end="timestamp_micros(_end)"))
        .agg(*named_columns(**aggregates))
        .drop("_stretch")
    )
