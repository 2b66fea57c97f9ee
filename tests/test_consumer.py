"""Tests for the consumer's exactly-once processing across micro-batch boundaries and failures."""

import json
import threading

import pytest
from pyspark.errors import StreamingQueryException

from tests import awkward
from tests.support import (
    add_file,
    assert_same_rows,
    at,
    remove_last_commit,
    get_physical_plan,
    read_output,
    collect_rows,
    run_sql,
    values_of,
)
from vitalstream import Settings
from vitalstream.operators.quality import extract_snapshot_scores
from vitalstream.operators.quality_rules import BatchRule, build_standard_suite
from vitalstream.plans import dead_letters, drills, metrics, readings
from vitalstream.sources.inputs import read_table, stream_table
from vitalstream.sources.outputs import AppendTable
from vitalstream.sources.workspace import Workspace
from vitalstream.streaming.consumer import (
    Consumer,
    ingest_readings_stream,
    record_stage_timings,
)
from vitalstream.streaming.consumer_sql import INGEST_READINGS_STREAM
from vitalstream.streaming.live_quality import live_quality_history_stream
from vitalstream.streaming.live_quality_sql import LIVE_QUALITY_HISTORY_STREAM
from vitalstream.streaming.runner import Pace

MESSAGES = awkward.TABLES["reading_messages"]
OFFSET_COLUMNS = ("partition_no", "msg_offset")


@pytest.fixture(scope="module")
def expected(awkward_tables) -> list[dict]:
    return collect_rows(run_sql(INGEST_READINGS_STREAM, awkward_tables))


@pytest.fixture
def topic_in_two_files(data_dir) -> str:
    """Write the topic as two files that interleave in time, with redelivered records split between them."""
    add_file(data_dir, "customer_profiles", awkward.TABLES["customer_profiles"])
    add_file(data_dir, "reading_messages", MESSAGES[1::2])
    add_file(data_dir, "reading_messages", MESSAGES[::2])
    return data_dir


def make_consumer(spark, data_dir: str, out_dir: str, **options) -> Consumer:
    return Consumer(
        Workspace(spark, out_dir),
        lambda: read_table(spark, data_dir, "customer_profiles"),
        **options,
    )


def assert_output_tables_match(spark, out_dir: str, expected: list[dict]) -> None:
    reading_columns = (
        *OFFSET_COLUMNS,
        "customer_id",
        "heart_rate",
        "reading_ts",
        "anomaly_type",
    )
    stored_rows = collect_rows(read_output(spark, out_dir, "stored_readings"))
    assert values_of(stored_rows, *reading_columns) == values_of(
        [row for row in expected if row["route"] == "stored"], *reading_columns
    )
    assert len({row["reading_id"] for row in stored_rows}) == len(stored_rows)

    logged_anomalies = values_of(
        read_output(spark, out_dir, "anomaly_log"), "reading_id", "anomaly_type"
    )
    assert logged_anomalies == values_of(
        [row for row in stored_rows if row["is_anomaly"]], "reading_id", "anomaly_type"
    )

    rejected_offsets = values_of(
        [row for row in expected if row["route"] != "stored"], *OFFSET_COLUMNS
    )
    assert (
        values_of(read_output(spark, out_dir, "dead_letters"), *OFFSET_COLUMNS)
        == rejected_offsets
    )

    routes = [row["route"] for row in expected]
    snapshot_totals = (
        read_output(spark, out_dir, "quality_history")
        .groupBy()
        .sum("batch_size", "rows_failed")
        .first()
    )
    assert tuple(snapshot_totals) == (
        len(routes) - routes.count("deserialization_error"),
        routes.count("dq_validation"),
    )


def test_output_is_independent_of_batch_boundaries_and_order(
    spark, topic_in_two_files, out_dir, expected
):
    assert_same_rows(
        ingest_readings_stream(
            spark, topic_in_two_files, out_dir, pace=Pace(files_per_batch=1)
        ),
        expected,
    )
    assert_output_tables_match(spark, out_dir, expected)
    full_batches, remainder = divmod(
        sum(row["route"] != "deserialization_error" for row in expected), 50
    )
    batch_sizes = values_of(
        read_output(spark, out_dir, "quality_history"), "snapshot_id", "batch_size"
    )
    assert batch_sizes == list(enumerate([50] * full_batches + [remainder], 1))


def message(offset: int, heart_rate: int, second: float) -> tuple:
    payload = {
        "customer_id": awkward.HOT_CUSTOMER_ID,
        "heart_rate": heart_rate,
        "timestamp": at(second).isoformat(),
    }
    return offset, 0, None, json.dumps(payload).encode(), at(second)


@pytest.mark.parametrize(
    "job",
    [ingest_readings_stream, live_quality_history_stream],
    ids=lambda job: job.__name__,
)
def test_invalid_burst_trips_circuit_breaker_across_batch_boundaries(
    spark, data_dir, out_dir, job
):
    messages = [message(n, 999 if 100 <= n < 130 else 70, n) for n in range(215)]
    add_file(data_dir, "customer_profiles", awkward.TABLES["customer_profiles"])
    for chunk in (messages[:110], messages[105:]):
        remove_last_commit(out_dir)
        add_file(data_dir, "reading_messages", chunk[40:])
        add_file(data_dir, "reading_messages", chunk[:40])
        job(spark, data_dir, out_dir, pace=Pace(rows_per_step=60))
    history_df = read_output(spark, out_dir, "quality_history")
    snapshots_df = extract_snapshot_scores(
        history_df, "batch_no", "rule_failures", "customer_failures"
    )
    assert_same_rows(snapshots_df, run_sql(LIVE_QUALITY_HISTORY_STREAM, data_dir))
    tripped_batches = values_of(
        snapshots_df.where("breaker_tripped"), "batch_no", "customer_failures"
    )
    assert tripped_batches == [
        (3, [{"customer_id": awkward.HOT_CUSTOMER_ID, "failures": 30}])
    ]


def test_out_of_range_offsets_get_unique_reading_ids(spark, data_dir, out_dir):
    add_file(data_dir, "customer_profiles", awkward.TABLES["customer_profiles"])
    add_file(
        data_dir,
        "reading_messages",
        [message(offset, 170, 0) for offset in (5, 5 + 2**48, 5 - 2**48)],
    )
    counts_df = drills.ingest_resume_after_stop(spark, data_dir, out_dir)
    assert values_of(counts_df, "stored", "anomalies_logged") == [(3, 3)]
    assert (
        read_output(spark, out_dir, "stored_readings")
        .select("reading_id")
        .distinct()
        .count()
        == 3
    )


def test_latency_jobs_read_consumer_stage_timings(spark, topic_in_two_files, out_dir):
    record_stage_timings(
        spark, topic_in_two_files, out_dir, pace=Pace(files_per_batch=1)
    )
    means_df = metrics.mean_latency(spark, out_dir).where(
        "observations = 2 AND mean_sec > 0"
    )
    assert set(values_of(means_df, "timer_name")) == {
        ("insert_seconds",),
        ("validation_seconds",),
    }
    assert not metrics.latency_quantiles(spark, out_dir).isEmpty()


@pytest.mark.parametrize(
    "table", ["consumer_journal", "stored_readings", "dead_letters", "quality_history"]
)
def test_restart_completes_batch_after_write_failure(
    spark, awkward_tables, out_dir, expected, monkeypatch, table
):
    original_append = AppendTable.append

    def failing_append(self, df, load):
        if self.folder.path.endswith(f"{table}.parquet"):
            raise OSError("the storage is away")
        original_append(self, df, load)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="the storage is away"
    ):
        patch.setattr(AppendTable, "append", failing_append)
        ingest_readings_stream(spark, awkward_tables, out_dir)
    ingest_readings_stream(spark, awkward_tables, out_dir)
    assert_output_tables_match(spark, out_dir, expected)


def test_max_messages_defers_remainder_to_next_run(
    spark, awkward_tables, out_dir, expected
):
    assert (
        ingest_readings_stream(spark, awkward_tables, out_dir, max_messages=50).count()
        == 50
    )
    ingest_readings_stream(spark, awkward_tables, out_dir)
    assert_output_tables_match(spark, out_dir, expected)


def test_graceful_stop_completes_in_flight_batch(
    spark, topic_in_two_files, out_dir, expected
):
    stop_event = threading.Event()

    def request_stop_and_load_customers():
        stop_event.set()
        return read_table(spark, topic_in_two_files, "customer_profiles")

    consumer = Consumer(Workspace(spark, out_dir), request_stop_and_load_customers)
    consumer.run(
        stream_table(spark, topic_in_two_files, "reading_messages", 1),
        Pace(interval_sec=0.1, stop=stop_event),
    )
    processed_offsets = set(values_of(consumer.outcomes(), *OFFSET_COLUMNS))
    assert 0 < len(processed_offsets) < len(expected)
    assert_output_tables_match(
        spark,
        out_dir,
        [
            row
            for row in expected
            if (row["partition_no"], row["msg_offset"]) in processed_offsets
        ],
    )


def test_quality_check_error_is_recorded_and_fails_open(spark, awkward_tables, out_dir):
    unchecked_df = ingest_readings_stream(
        spark, awkward_tables, settings=Settings(quality_enabled=False)
    )
    fail_open_df = drills.ingest_fail_open(spark, awkward_tables, out_dir)
    assert values_of(fail_open_df, *OFFSET_COLUMNS, "route", "reading_ts") == values_of(
        unchecked_df, *OFFSET_COLUMNS, "route", "reading_ts"
    )
    (error,) = collect_rows(read_output(spark, out_dir, "quality_errors"))
    assert "the quality check is down" in error["error"]


def test_batch_rule_error_skips_only_the_snapshot(
    spark, awkward_tables, out_dir, expected
):
    suite = build_standard_suite().plus(
        BatchRule("typo", "statistical", "info", "avg(pulse)", highest=90)
    )
    consumer = make_consumer(spark, awkward_tables, out_dir, suite=suite)
    consumer.run(stream_table(spark, awkward_tables, "reading_messages"))
    assert_same_rows(consumer.outcomes(), expected)
    assert (
        consumer.quality_errors.read().count(),
        consumer.history.snapshots.read().count(),
    ) == (1, 0)


def test_output_dir_is_valid_input_for_downstream_jobs(
    spark, awkward_tables, out_dir, expected
):
    ingest_readings_stream(spark, awkward_tables, out_dir)
    payloads = {
        (partition, offset): value for offset, partition, _, value, _ in MESSAGES
    }
    routes = {
        (row["partition_no"], row["msg_offset"]): row["route"]
        for row in expected
        if row["route"] != "stored"
    }
    dlq_records = collect_rows(dead_letters.dlq_inspect(spark, out_dir))
    assert len(dlq_records) == len(routes)
    for record in dlq_records:
        partition_offset = record["original_partition"], record["original_offset"]
        payload = payloads[partition_offset]
        accepted_values = (
            [None]
            if payload is None
            else [payload.decode(errors="surrogateescape"), payload.hex()]
        )
        assert record["original_value"] in accepted_values
        assert record["failure_reason"].startswith(routes[partition_offset] + ": ")
        assert bool(record["failed_rules"]) == (
            routes[partition_offset] == "dq_validation"
        )

    last_hour_df = readings.last_hour_overview(spark, out_dir, as_of=at(3600))
    expected_rows = [
        row
        for row in expected
        if row["route"] == "stored" and at(0) <= row["reading_ts"] <= at(3600)
    ]
    assert values_of(last_hour_df, "readings") == [(len(expected_rows),)]
    assert "PartitionFilters: [isnotnull(day" in get_physical_plan(last_hour_df)


def test_new_customer_is_picked_up_without_restart(spark, data_dir, out_dir):
    payload = json.dumps(
        {"customer_id": "CUST-777", "heart_rate": 70, "timestamp": at(0).isoformat()}
    ).encode()
    add_file(data_dir, "customer_profiles", [])
    add_file(
        data_dir,
        "reading_messages",
        [(offset, 0, None, payload, at(offset)) for offset in (0, 1)],
    )
    messages_df = read_table(spark, data_dir, "reading_messages")
    consumer = make_consumer(spark, data_dir, out_dir)
    consumer.handle(messages_df.where("msg_offset = 0"), 0)
    add_file(data_dir, "customer_profiles", [("CUST-777", "Eve", 40, at(0))])
    consumer.handle(messages_df, 1)
    assert values_of(consumer.outcomes(), "msg_offset", "route") == [
        (0, "db_persist_error"),
        (1, "stored"),
    ]
