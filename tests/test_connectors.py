"""Test the Kafka and JDBC adapters against fake data sources with the real connectors' schemas and options.

The addresses are placeholders; no connections are made to them.
"""

import json
from datetime import UTC
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    DataSourceWriter,
    InputPartition,
    WriterCommitMessage,
)

from tests.support import add_file, at, values_of
from vitalstream import cli
from vitalstream.plans.dead_letters import dlq_retry
from vitalstream.plans.ingestion import publish_readings
from vitalstream.sources.connectors import Database, KafkaConnector
from vitalstream.streaming.consumer import ingest_readings_stream
from vitalstream.streaming.relay import forward_table
from vitalstream.streaming.runner import Pace

KAFKA_SCHEMA = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
BROKER = KafkaConnector("broker.invalid:9092", connector="StandIn")
DATABASE_URL = "jdbc:postgresql://db.invalid/vitals"
READING_JSON = json.dumps(
    {"customer_id": "CUST-001", "heart_rate": 170, "timestamp": at(0).isoformat()}
)


@pytest.fixture
def stand_in(spark, tmp_path):
    """Provide a factory that registers a fake source of the given rows and returns its log of options and writes."""
    log_path = tmp_path / "calls.jsonl"

    def log_call(options, rows=()) -> None:
        with open(log_path, "a") as file:
            file.write(
                json.dumps(
                    {**options, "rows": list(rows)}, default=lambda raw: raw.decode()
                )
                + "\n"
            )

    def register(source_schema: str, rows: list[tuple]) -> Path:
        def is_bounds_query(options) -> bool:
            return "lowest" in options.get("dbtable", "")

        class Reader(DataSourceReader):
            def __init__(self, options):
                log_call(options)
                self.rows = [(3, 9)] if is_bounds_query(options) else rows

            def read(self, partition):
                return iter(self.rows)

        class StreamReader(Reader, DataSourceStreamReader):
            def initialOffset(self):
                return {"served": 0}

            def latestOffset(self):
                return {"served": len(rows)}

            def partitions(self, start, end):
                return [InputPartition(0)]

        class Writer(DataSourceWriter):
            def __init__(self, options):
                self.options = dict(options)

            def write(self, iterator):
                log_call(self.options, (row.asDict() for row in iterator))
                return WriterCommitMessage()

        class StandIn(DataSource):
            def schema(self):
                return (
                    "lowest int, highest int"
                    if is_bounds_query(self.options)
                    else source_schema
                )

            def reader(self, schema):
                return Reader(self.options)

            def streamReader(self, schema):
                return StreamReader(self.options)

            def writer(self, schema, overwrite):
                return Writer(self.options)

        spark.dataSource.register(StandIn)
        return log_path

    return register


def read_logged_calls(log_path: Path) -> list[dict]:
    return [json.loads(line) for line in log_path.read_text().splitlines()]


def test_consumer_reads_from_kafka_topic(spark, stand_in, awkward_tables):
    log_path = stand_in(
        KAFKA_SCHEMA,
        [
            (
                b"CUST-001",
                READING_JSON.encode(),
                "readings",
                2,
                2**40,
                at(1).replace(tzinfo=UTC),
            )
        ],
    )
    outcomes_df = ingest_readings_stream(spark, awkward_tables, kafka=BROKER)
    assert values_of(
        outcomes_df, "partition_no", "msg_offset", "route", "anomaly_type"
    ) == [(2, 2**40, "stored", "HIGH")]
    expected_options = {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "subscribe": "readings",
        "startingoffsets": "earliest",
    }
    assert read_logged_calls(log_path)[0].items() >= expected_options.items()


def test_producer_publishes_each_message_once_keyed_by_customer(
    spark, stand_in, data_dir, out_dir
):
    log_path = stand_in(KAFKA_SCHEMA, [])
    for arrival_id in (1, 2):
        reading = {
            "arrival_id": arrival_id,
            "customer_id": f"CUST-00{arrival_id}",
            "received_at": at(0),
        }
        add_file(data_dir, "incoming_readings", [reading])
        publish_readings(spark, data_dir, out_dir, kafka=BROKER)
    published = [
        (call["topic"], row["key"], json.loads(row["value"])["customer_id"])
        for call in read_logged_calls(log_path)
        for row in call["rows"]
    ]
    assert published == [
        ("readings", "CUST-001", "CUST-001"),
        ("readings", "CUST-002", "CUST-002"),
    ]


def test_relay_preserves_message_order_per_key(spark, stand_in, data_dir, out_dir):
    log_path = stand_in(KAFKA_SCHEMA, [])
    for start_offset in (2, 0, 1):
        offsets = reversed(range(start_offset, 300, 3))
        add_file(
            data_dir,
            "reading_messages",
            [(n, 0, b"%d" % (n % 7), b"%d" % n, at(0)) for n in offsets],
        )
    forward_table(
        spark,
        data_dir,
        "reading_messages",
        BROKER,
        "readings",
        out_dir,
        Pace(1, rows_per_step=200),
    )
    published = [
        int(row["value"])
        for call in read_logged_calls(log_path)
        for row in call["rows"]
    ]
    assert sorted(published, key=lambda n: n % 7) == sorted(
        range(300), key=lambda n: n % 7
    )


@pytest.mark.parametrize(
    ("job", "value", "retry_count"),
    [(ingest_readings_stream, b"{", 0), (dlq_retry, b'{"original_value": "{"}', 1)],
    ids=["diverted", "requeued"],
)
def test_failed_messages_are_published_to_dead_letter_topic_once(
    spark, stand_in, awkward_tables, out_dir, job, value, retry_count
):
    log_path = stand_in(
        KAFKA_SCHEMA, [(None, value, "any", 0, 7, at(1).replace(tzinfo=UTC))]
    )
    for _ in range(2):
        job(spark, awkward_tables, out_dir, kafka=BROKER)
    ((topic, dead_letter),) = [
        (call["topic"], json.loads(row["value"]))
        for call in read_logged_calls(log_path)
        for row in call["rows"]
    ]
    assert (topic, dead_letter["original_value"], dead_letter["retry_count"]) == (
        "readings-dead-letters",
        "{",
        retry_count,
    )


def test_jdbc_read_is_range_partitioned_and_applies_declared_schema(spark, stand_in):
    log_path = stand_in(
        "id int, age smallint, customer_name string, customer_id string",
        [(3, 36, "Ada", "CUST-001")],
    )
    database = Database(DATABASE_URL, connections=4, connector="StandIn")
    profiles_df = database.read(spark, "customers", "customer_profiles", split_by="id")
    assert values_of(profiles_df, *profiles_df.columns) == [
        ("CUST-001", "Ada", 36, None)
    ]
    expected_options = {
        "partitioncolumn": "id",
        "lowerbound": "3",
        "upperbound": "9",
        "numpartitions": "4",
    }
    assert (
        read_logged_calls(log_path)[-1].items()
        >= {"dbtable": "customers", **expected_options}.items()
    )


def test_retries_dead_letters_from_kafka_topic(spark, stand_in, awkward_tables):
    dead_letter = json.dumps({"original_value": READING_JSON}).encode()
    log_path = stand_in(
        KAFKA_SCHEMA,
        [(None, dead_letter, "readings-dead-letters", 0, 7, at(1).replace(tzinfo=UTC))],
    )
    retries_df = dlq_retry(spark, awkward_tables, kafka=BROKER)
    assert values_of(retries_df, "msg_offset", "outcome") == [(7, "success")]
    assert read_logged_calls(log_path)[0]["subscribe"] == "readings-dead-letters"


def test_cli_import_and_relay_are_idempotent(
    stand_in, configure, monkeypatch, data_dir, out_dir
):
    configure("spark.sql.session.timeZone", "UTC")
    monkeypatch.setattr(cli, "Database", partial(Database, connector="StandIn"))
    log_path = stand_in(
        "customer_id string, customer_name string, age int", [("CUST-001", "Ada", 36)]
    )
    common_args = ["customer_profiles", "--data", data_dir, "--jdbc", DATABASE_URL]
    for _ in range(2):
        cli.main(["import", *common_args, "--source", "customers"])
        cli.main(
            [
                "relay",
                *common_args,
                "--to",
                "mirror",
                "--progress",
                out_dir,
                "--option",
                "batchsize=5",
            ]
        )
    written_rows = [
        (call["dbtable"], call["batchsize"], row["age"])
        for call in read_logged_calls(log_path)
        for row in call["rows"]
    ]
    assert written_rows == [("mirror", "5", 36)]
