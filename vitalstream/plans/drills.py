"""Failure drills that run the production consumer on real messages with injected faults.

Run them against a new cluster or file system before using it for the live topic.
"""

from pyspark.sql import DataFrame, SparkSession

from vitalstream.functions.instants import utc_date
from vitalstream.functions.sql import named_columns
from vitalstream.operators.codec import MESSAGE_KEY
from vitalstream.operators.quality_rules import RowRule, build_standard_suite
from vitalstream.settings import DEFAULTS, Settings
from vitalstream.sources.inputs import read_table, stream_table
from vitalstream.sources.workspace import Workspace
from vitalstream.streaming.consumer import Consumer
from vitalstream.streaming.runner import (
    AVAILABLE_NOW,
    STEPS_PER_BATCH,
    Pace,
    StopStream,
)

BROKEN_RULE = RowRule(
    "drill_outage",
    "validity",
    "critical",
    "boolean(raise_error('the quality check is down'))",
    "never reported",
)


class CrashingConsumer(Consumer):
    """Simulates the worst-case crash: after a batch is written but before its progress is checkpointed."""

    def __init__(self, crash_after: int, *args):
        super().__init__(*args)
        self.crash_after = crash_after

    def handle(self, messages_df: DataFrame, batch_id: int, *span: int | None) -> None:
        super().handle(messages_df, batch_id, *span)
        if batch_id == self.crash_after * STEPS_PER_BATCH:
            raise StopStream("the drill's planned crash")


def ingest_fail_open(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Consume the topic while the quality check raises an error on every batch.

    Ingestion continues with structural validation only, exactly as with ``quality_enabled`` off, and each
    error is recorded in the ``quality_errors`` table. Returns the outcome of each message.
    """
    consumer = Consumer(
        Workspace(spark, out_dir),
        lambda: read_table(spark, data_dir, "customer_profiles"),
        settings,
        build_standard_suite(settings).plus(BROKEN_RULE),
    )
    consumer.run(
        stream_table(spark, data_dir, "reading_messages", pace.files_per_batch), pace
    )
    return consumer.outcomes().select(
        *MESSAGE_KEY, "route", "error", "reading_ts", "anomaly_type"
    )


def count_written_rows(consumer: Consumer) -> DataFrame:
    """Count the rows in a consumer's output tables per topic partition and received date."""
    tables = {
        "stored": consumer.store.readings.read().withColumnRenamed(
            "ingested_at", "received_at"
        ),
        "anomalies_logged": consumer.store.anomalies.read().withColumnRenamed(
            "detected_at", "received_at"
        ),
        "dead_lettered": consumer.dead_letters.read().withColumnRenamed(
            "logged_at", "received_at"
        ),
    }
    stored_df, anomalies_df, dead_letters_df = (
        df.selectExpr(*MESSAGE_KEY, "received_at", f"'{name}' AS written_to")
        for name, df in tables.items()
    )
    return (
        stored_df.unionByName(anomalies_df)
        .unionByName(dead_letters_df)
        .groupBy("partition_no", *named_columns(received_day=utc_date("received_at")))
        .agg(
            *named_columns(
                **{name: f"count_if(written_to = '{name}')" for name in tables},
                first_offset="min(msg_offset)",
                last_offset="max(msg_offset)",
            )
        )
    )


def ingest_resume_after_stop(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    batches: int = 3,
    crash_after: int = 1,
) -> DataFrame:
    """Crash the consumer mid-stream, restart it twice, and count the rows in its output tables.

    The topic is copied into time-ordered files so that it spans several micro-batches. The first restart
    replays the uncommitted batch and finishes; the second finds no new data. Every message must be written
    exactly once, to either the readings table or the dead-letter queue.
    """
    workspace = Workspace(spark, out_dir)
    replay_workspace = Workspace(spark, (workspace.folder / "replay").path)
    messages_df = read_table(spark, data_dir, "reading_messages")
    files_per_batch = max(messages_df.rdd.getNumPartitions() // batches, 1)
    replay_workspace.appended("reading_messages").append(
        messages_df.repartitionByRange(
            batches * files_per_batch, "received_at", *MESSAGE_KEY
        ),
        "copy",
    )

    stream_df = stream_table(
        spark, replay_workspace.folder.path, "reading_messages", files_per_batch
    )
    consumer_args = (
        workspace,
        lambda: read_table(spark, data_dir, "customer_profiles"),
        settings,
    )
    CrashingConsumer(crash_after, *consumer_args).run(stream_df)
    Consumer(*consumer_args).run(stream_df)
    idle_consumer = Consumer(*consumer_args)
    idle_consumer.run(stream_df)
    return count_written_rows(idle_consumer)
