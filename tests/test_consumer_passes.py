"""Tests that the consumer avoids redundant scans of a micro-batch. All messages are synthetic."""

import json

from tests import awkward
from tests.support import (
    add_file,
    at,
    with_row_counter,
    get_physical_plan,
    read_output,
    values_of,
)
from vitalstream.sources.folders import materialize
from vitalstream.streaming import arrivals, live_quality
from vitalstream.streaming.consumer import ingest_readings_stream
from vitalstream.streaming.runner import run_batches


def message(
    offset: int, second: int | None, customer_id: str | None = awkward.HOT_CUSTOMER_ID
) -> tuple:
    payload = {
        "customer_id": customer_id,
        "heart_rate": 70,
        "timestamp": at(0).isoformat(),
    }
    return (
        offset,
        0,
        None,
        json.dumps(payload).encode(),
        None if second is None else at(second),
    )


def test_scans_batch_twice_and_processes_duplicate_or_malformed_records_once(
    spark, data_dir, out_dir, monkeypatch
):
    rows_read = spark.sparkContext.accumulator(0)
    scoring_plans = []

    def run_batches_with_counter(stream_df, handler, *options) -> None:
        run_batches(
            stream_df,
            lambda batch_df, batch_id: handler(
                with_row_counter(batch_df, rows_read), batch_id
            ),
            *options
        )

    monkeypatch.setattr(arrivals, "run_batches", run_batches_with_counter)
    monkeypatch.setattr(
        live_quality,
        "materialize",
        lambda df: scoring_plans.append(get_physical_plan(df)) or materialize(df),
    )
    files = [
        [
            message(0, 0),
            message(1, 10, None),
            message(1, 10, None),
            (2, 0, None, None, at(5)),
        ],
        [message(1, 10, None), message(3, 20), message(4, None)],
        # Only redeliveries of an already processed offset, one of them with a later timestamp.
        [message(3, 20), message(3, 30)],
    ]
    add_file(data_dir, "customer_profiles", awkward.TABLES["customer_profiles"])
    for messages in files:
        add_file(data_dir, "reading_messages", messages)
        outcomes_df = ingest_readings_stream(spark, data_dir, out_dir)

    expected_routes = [
        "stored",
        "dq_validation",
        "deserialization_error",
        "stored",
        "stored",
    ]
    assert values_of(outcomes_df, "msg_offset", "route") == list(
        enumerate(expected_routes)
    )
    assert values_of(read_output(spark, out_dir, "stored_readings"), "msg_offset") == [
        (0,),
        (3,),
        (4,),
    ]
    history = values_of(
        read_output(spark, out_dir, "quality_history"),
        "batch_size",
        "customer_failures",
    )
    assert history == [(4, [{"customer_id": None, "failures": 1}])]
    assert rows_read.value == 2 * sum(map(len, files))
    assert {plan.count(") Scan ExistingRDD") for plan in scoring_plans} == {2}
