"""Tests for building, parsing and retrying dead-letter envelopes. All payloads are synthetic."""

import json
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from tests import awkward
from tests.support import add_file, at, frame, read_output, collect_rows, values_of
from vitalstream.operators.dead_letters import parse_envelopes
from vitalstream.plans import dead_letters, ingestion
from vitalstream.sources.inputs import read_table
from vitalstream.sources.workspace import Workspace


def envelope(customer_id: str, retry_count: int = 0, heart_rate: int = 170) -> dict:
    reading = {
        "customer_id": customer_id,
        "heart_rate": heart_rate,
        "timestamp": "2026-01-05T11:00:00Z",
    }
    return {
        "original_value": json.dumps(reading),
        "failure_reason": "db_persist_error: no free connection",
        "failed_at": "2026-01-05T12:00:00.000000+00:00",
        "original_topic": "readings",
        "original_partition": 2,
        "original_offset": 2**40,
        "retry_count": retry_count,
        "metadata": {"note": ["kept", 1]},
    }


def add_dead_letters(data_dir: str, envelopes: dict[int, dict]) -> None:
    records = [
        (offset, 0, b"key", json.dumps(fields).encode(), at(offset))
        for offset, fields in envelopes.items()
    ]
    add_file(data_dir, "dead_letters", records)


@pytest.fixture
def queue(data_dir) -> str:
    """Write DLQ records that succeed, fail and exhaust their retries, in that order, plus a malformed one."""
    add_file(data_dir, "customer_profiles", [("CUST-001", "Ada", 36, None)])
    add_dead_letters(
        data_dir,
        {
            1: envelope("CUST-001", 3),
            2: envelope("CUST-002"),
            3: envelope("CUST-001", 2, 300),
        },
    )
    add_file(data_dir, "dead_letters", [(4, 0, None, b"{", at(4))])
    return data_dir


def test_retry_stores_requeues_or_exhausts_records(spark, queue, out_dir):
    attempts_df = dead_letters.dlq_retry(spark, queue, out_dir)
    assert values_of(attempts_df, "msg_offset", "outcome") == [
        (1, "success"),
        (2, "failed"),
        (3, "exhausted"),
    ]
    stored_rows = values_of(
        read_output(spark, out_dir, "stored_readings"),
        "reading_id",
        "heart_rate",
        "anomaly_type",
    )
    assert stored_rows == values_of(
        read_output(spark, out_dir, "anomaly_log"),
        "reading_id",
        "heart_rate",
        "anomaly_type",
    )
    assert [row[1:] for row in stored_rows] == [(170, "HIGH")]
    (requeued,) = collect_rows(read_output(spark, out_dir, "requeued_letters"))
    assert (requeued["msg_key"], json.loads(requeued["msg_value"])) == (
        b"key",
        envelope("CUST-002", 1),
    )
    assert values_of(read_output(spark, out_dir, "exhausted_letters"), "problem") == [
        ("heart_rate_check",)
    ]


def test_next_run_retries_only_requeued_and_new_records(spark, queue, out_dir):
    dead_letters.dlq_retry(spark, queue, out_dir)
    add_file(queue, "customer_profiles", [("CUST-002", "Bo", 50, None)])
    add_dead_letters(queue, {1: envelope("CUST-001", 3), 5: envelope("CUST-001")})
    attempts_df = dead_letters.dlq_retry(spark, queue, out_dir)
    assert values_of(attempts_df, "msg_offset", "outcome") == [
        (2, "success"),
        (5, "success"),
    ]
    assert dead_letters.dlq_retry(spark, queue, out_dir).count() == 0
    assert values_of(read_output(spark, out_dir, "stored_readings"), "msg_offset") == [
        (1,),
        (2,),
        (5,),
    ]


def test_retry_respects_backoff(spark, queue, out_dir):
    assert values_of(
        dead_letters.dlq_retry(spark, queue, out_dir, as_of=at(4)), "msg_offset"
    ) == [(2,), (3,)]
    after_backoff_df = dead_letters.dlq_retry(spark, queue, out_dir, as_of=at(8))
    assert values_of(after_backoff_df, "msg_offset", "outcome", "next_retry_count") == [
        (1, "success", None),
        (2, "failed", 2),
    ]


def test_repair_hook_runs_before_retry(spark, queue, out_dir):
    def replace_customer_id(df):
        return df.withColumn(
            "original_value", F.regexp_replace("original_value", "CUST-002", "CUST-001")
        )

    customers_df = read_table(spark, queue, "customer_profiles")
    retrier = dead_letters.DeadLetterRetrier(
        Workspace(spark, out_dir), customers_df, repair=replace_customer_id
    )
    attempts_df = retrier.run(read_table(spark, queue, "dead_letters"))
    assert values_of(attempts_df.where("outcome = 'success'"), "msg_offset") == [
        (1,),
        (2,),
    ]


def test_inspect_logs_malformed_record_count(spark, queue, caplog):
    assert dead_letters.dlq_inspect(spark, queue).count() == 3
    assert "1 records of the dead-letter topic are not envelopes" in caplog.text


def test_only_invalid_json_is_marked_unreadable(spark):
    expected_by_payload = {
        '{"retry_count": 1, "retry_count": 2, "metadata": {"a": 1, "a": 2}}': (True, 2),
        '{"retry_count": 1e3, "_seal": [1]}': (True, 0),
        '{"failure_reason": "cut\n, "retry_count": 1}': (False, 0),
        '{"retry_count": 1}, {"retry_count": 1}': (False, 0),
    }
    records_df = frame(
        spark,
        "dead_letters",
        [
            (n, 0, None, payload.encode(), at(0))
            for n, payload in enumerate(expected_by_payload)
        ],
    )
    parsed_rows = values_of(
        parse_envelopes(records_df), "msg_offset", "readable", "retry_count"
    )
    assert [row[1:] for row in parsed_rows] == list(expected_by_payload.values())


def test_undecodable_message_is_wrapped_with_original_key(
    spark, awkward_tables, out_dir
):
    for record in collect_rows(
        ingestion.dead_letter_envelopes(spark, awkward_tables, out_dir)
    ):
        fields = json.loads(record.pop("envelope"))
        assert datetime.fromisoformat(fields.pop("failed_at")) == record.pop(
            "failed_at"
        ).replace(tzinfo=UTC)
        assert fields | {"key_hex": record["key_hex"]} == record | {
            "original_topic": "readings",
            "metadata": {},
        }
    source_keys = {
        (partition, offset, key)
        for offset, partition, key, *_ in awkward.TABLES["reading_messages"]
    }
    written_keys = values_of(
        spark.read.parquet(f"{out_dir}/undecodable_letters"),
        "partition_no",
        "msg_offset",
        "msg_key",
    )
    assert written_keys and set(written_keys) <= source_keys
