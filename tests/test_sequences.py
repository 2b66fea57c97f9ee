"""Verify that window operations that split hot keys into slices match a sequential per-key reference."""

from collections import Counter
from datetime import timedelta
from itertools import groupby
from random import Random

import pytest

from tests.support import at, frame, collect_rows, values_of
from vitalstream.operators.sequences import (
    RunningAggregate,
    Sequences,
    with_span_start,
    with_trailing_count,
)

SCHEMA = "key string, at timestamp, id bigint, value int"
ORDER = ["at", "id"]

pytestmark = pytest.mark.usefixtures("without_broadcasts")


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Return sorted, skewed rows: a null hot key, a hot key with a constant timestamp, and many rare keys."""
    rng = Random(2)
    keys = [
        rng.choice([None, "stuck", f"rare {rng.randrange(300)}"]) for _ in range(3000)
    ]
    unsorted_rows = [
        (
            key,
            at(0 if key == "stuck" else rng.randrange(900)),
            row_id,
            rng.randrange(99),
        )
        for row_id, key in enumerate(keys)
    ]
    return sorted(unsorted_rows, key=lambda row: (row[0] or "", *row[1:]))


def iter_rows_with_partition(rows):
    """Yield each row's ID, its position in its window partition, and the rows of that partition."""
    for _, group in groupby(rows, key=lambda row: row[0]):
        partition = list(group)
        for position, row in enumerate(partition):
            yield row[2], position, partition


@pytest.mark.parametrize("depth", [1, 4, 20])
def test_lag_crosses_slice_boundaries(spark, rows, depth):
    df = frame(spark, SCHEMA, rows)
    lag_columns = [f"back_{offset}" for offset in range(1, depth + 1)]
    expected = [
        (
            row_id,
            *(
                partition[position - offset][3] if offset <= position else None
                for offset in range(1, depth + 1)
            ),
        )
        for row_id, position, partition in iter_rows_with_partition(rows)
    ]
    result_df = Sequences(df, ["key"], ORDER).previous(df, "value", *lag_columns)
    assert values_of(result_df, "id", *lag_columns) == sorted(expected)
    assert result_df.columns == [*df.columns, *lag_columns]


def test_lead_crosses_slice_boundaries(spark, rows):
    df = frame(spark, SCHEMA, rows)
    expected = [
        (row_id, partition[position + 1][3] if position + 1 < len(partition) else None)
        for row_id, position, partition in iter_rows_with_partition(rows)
    ]
    result_df = Sequences(df, ["key"], ORDER).following(df, "value", "next")
    assert values_of(result_df, "id", "next") == sorted(expected)
    assert result_df.columns == [*df.columns, "next"]


def test_has_hot_ties_detects_only_large_tie_groups(spark, rows):
    df = frame(spark, SCHEMA, rows)
    by_time = Sequences(df, ["key"], ["at"])
    assert by_time.has_hot_ties(df)
    assert not by_time.has_hot_ties(df.where("key IS DISTINCT FROM 'stuck'"))
    assert not by_time.has_hot_ties(df.limit(0))


def test_running_aggregates_carry_over_between_slices(spark, rows):
    df = frame(spark, SCHEMA, rows)
    result_df = Sequences(df, ["key"], ORDER).running(
        df,
        total=RunningAggregate("sum", "value"),
        record=RunningAggregate("max", "value", exclusive=True),
        lowest_ahead=RunningAggregate("min", "value", backwards=True),
    )
    expected = []
    for row_id, position, partition in iter_rows_with_partition(rows):
        values = [row[3] for row in partition]
        preceding = values[:position]
        remaining = values[position:]
        expected.append(
            (
                row_id,
                sum(preceding) + remaining[0],
                max(preceding, default=None),
                min(remaining),
            )
        )
    assert values_of(result_df, "id", "total", "record", "lowest_ahead") == sorted(
        expected
    )


def test_empty_partition_keys_use_global_window(spark, rows):
    df = frame(spark, SCHEMA, rows)
    numbered_df = Sequences(df, [], ORDER).running(
        df, position=RunningAggregate("sum", "1")
    )
    assert [row["position"] for row in collect_rows(numbered_df, *ORDER)] == list(
        range(1, len(rows) + 1)
    )


def test_hot_key_is_distributed_across_tasks(spark, configure, rows):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = frame(spark, SCHEMA, rows)
    sequences = Sequences(df, ["key"], ORDER)
    for result_df in (
        sequences.previous(df, "value", "before"),
        sequences.running(df, n=RunningAggregate("sum", "1")),
    ):
        task_assignments = values_of(
            result_df.selectExpr("*", "spark_partition_id() AS task"), "key", "task"
        )
        rows_per_task = Counter(
            task for key, task in task_assignments if key == "stuck"
        )
        assert max(rows_per_task.values()) < rows_per_task.total() / 3


def test_trailing_count_excludes_window_lower_bound(spark, rows):
    expected = []
    for row_id, position, partition in iter_rows_with_partition(rows):
        in_window = [
            row[1]
            for row in partition[: position + 1]
            if partition[position][1] - row[1] < timedelta(seconds=60)
        ]
        expected.append((row_id, len(in_window), in_window[0]))
    result_df = with_trailing_count(frame(spark, SCHEMA, rows), ["key"], ORDER, 60)
    assert values_of(result_df, "id", "trailing_count", "trailing_since") == sorted(
        expected
    )


def test_overlapping_or_adjacent_intervals_merge_into_one_span(spark):
    rng = Random(3)
    starts = sorted(rng.randrange(9000) for _ in range(1500))
    intervals = [
        (n, "hot", start, start + rng.choice([0, 1, 3, 3, 9, 150 * (n % 97 == 0)]))
        for n, start in enumerate(starts)
    ]
    expected, max_end = [], -1
    for n, _, start, end in intervals:
        expected.append((n, start if start > max_end else expected[-1][1]))
        max_end = max(max_end, end)
    result_df = with_span_start(
        frame(spark, "id int, key string, a bigint, b bigint", intervals),
        ["key"],
        "a",
        "b",
    )
    assert values_of(result_df, "id", "span_start") == expected
