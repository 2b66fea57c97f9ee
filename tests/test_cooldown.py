"""Tests that the cooldown matches a sequential per-key reference, even though it splits keys across tasks."""

from datetime import timedelta
from random import Random

import pytest

from tests.support import at, frame, values_of
from vitalstream.operators.cooldown import apply_cooldown

SCHEMA = "key string, at timestamp, id bigint"


def get_retained_ids(spark, events, seconds: int) -> list[int]:
    retained_df = apply_cooldown(
        frame(spark, SCHEMA, events), ["key"], ["at", "id"], seconds
    )
    return [event_id for (event_id,) in values_of(retained_df, "id")]


def reference_retained_ids(events, seconds: int) -> list[int]:
    last_retained_at, retained_ids = {}, []
    for key, event_time, event_id in sorted(events):
        if key not in last_retained_at or event_time - last_retained_at[
            key
        ] >= timedelta(seconds=seconds):
            last_retained_at[key] = event_time
            retained_ids.append(event_id)
    return sorted(retained_ids)


def test_suppressed_events_do_not_extend_the_cooldown(spark):
    events = [("a", at(second), second) for second in (0, 10, 299, 300, 400, 600, 901)]
    assert get_retained_ids(spark, events, 300) == [0, 300, 600, 901]


@pytest.mark.parametrize(
    ("seconds", "batch_rows"), [(1, 50), (3, 1), (7, 7), (300, 50), (3, 10_000)]
)
def test_split_keys_match_sequential_reference(spark, configure, seconds, batch_rows):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch_rows))
    rng = Random(seconds)
    pre_epoch_offset = (
        -(at(0) - at(0).replace(year=1970, day=1, hour=0)).total_seconds() - 20
    )
    offsets_by_key = {
        "dense": [rng.uniform(0, 90) for _ in range(5000)],
        "on a grid, with ties": [rng.randrange(600) / 4 for _ in range(1500)],
        "bursts": [rng.randrange(40) * 30 + rng.random() for _ in range(900)],
        "around the epoch": [pre_epoch_offset + rng.uniform(0, 40) for _ in range(300)],
        "lone": [5],
    }
    events = [
        (key, at(second))
        for key, offsets in offsets_by_key.items()
        for second in offsets
    ]
    events_with_ids = [
        (*event, event_id)
        for event, event_id in zip(events, rng.sample(range(10**6), len(events)))
    ]
    assert get_retained_ids(spark, events_with_ids, seconds) == reference_retained_ids(
        events_with_ids, seconds
    )
