"""Publish to and audit the readings topic, and run the end-to-end pipeline from producer to tables."""

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalstream.functions.sql import named_columns
from vitalstream.operators import codec, dead_letters, routing
from vitalstream.operators.codec import MESSAGE_KEY
from vitalstream.schemas import READING_FIELDS
from vitalstream.settings import DEFAULTS, Settings
from vitalstream.sources.connectors import KafkaConnector
from vitalstream.sources.inputs import read_table, stream_table
from vitalstream.sources.journal import ProcessedRecordLog
from vitalstream.sources.workspace import Workspace
from vitalstream.streaming.consumer import Consumer
from vitalstream.streaming.relay import forward_table
from vitalstream.streaming.runner import AVAILABLE_NOW, Pace

log = logging.getLogger(__name__)


def routed_topic(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Apply the consumer's routing logic to every message without writing any output."""
    return routing.route_messages(
        read_table(spark, data_dir, "reading_messages"),
        read_table(spark, data_dir, "customer_profiles"),
        routing.get_active_suite(settings),
        settings,
    )


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message in the topic into a typed reading, flagging those that cannot be decoded."""
    decoded_df = codec.decode_messages(read_table(spark, data_dir, "reading_messages"))
    return decoded_df.select(*MESSAGE_KEY, "decoded", *READING_FIELDS)


def dead_letter_envelopes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write a dead-letter record for each message that cannot be decoded, preserving its original key."""
    decoded_df = codec.decode_messages(read_table(spark, data_dir, "reading_messages"))
    dead_letters_df = dead_letters.undecodable_letters(decoded_df, settings)
    topic_columns = dead_letters.build_topic_columns(
        **dead_letters.ORIGINAL_KEY_COLUMNS, msg_key="unhex(key_hex)"
    )
    return (
        Workspace(spark, out_dir)
        .save("undecodable_letters", dead_letters_df.select(*topic_columns, "*"))
        .select(dead_letters_df.columns)
    )


def rejections_by_reason(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the messages rejected during ingestion, by stage and reason."""
    return routing.rejections_by_reason(routed_topic(spark, data_dir, settings))


def stage_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count produced, consumed and persisted messages per customer to show where readings are dropped."""
    return routing.stage_counts(routed_topic(spark, data_dir, settings))


class PublishResult(NamedTuple):
    """The full topic after publishing, the input row count (``offered``) and the topic's row count (``published``)."""

    topic: DataFrame
    offered: Column
    published: Column


def publish_arrivals(
    workspace: Workspace, arrivals_df: DataFrame, settings: Settings = DEFAULTS
) -> PublishResult:
    """Append arrivals to the workspace's topic, skipping those already published."""
    record_log = ProcessedRecordLog(
        workspace.appended("reading_messages"),
        "producer",
        ["msg_offset"],
        "received_at",
    )
    is_new_topic = not record_log.table.loads_ever()
    publishable_df = arrivals_df.where("customer_id IS NOT NULL").selectExpr(
        "*", "arrival_id AS msg_offset"
    )
    sent_at_expr = "if(customer_id IS NOT NULL, unix_seconds(received_at), NULL)"
    stats_df = arrivals_df.selectExpr(
        "count(*)", "count(customer_id)", f"min({sent_at_expr})", f"max({sent_at_expr})"
    )
    input_count, delivered_count, min_sent_at, max_sent_at = stats_df.first()
    record_log.process(
        publishable_df,
        lambda new_df: codec.encode_messages(new_df, settings),
        span=(min_sent_at, max_sent_at),
    )
    log.info(
        "%d readings are delivered; %d have no customer id and cannot be sent",
        delivered_count,
        input_count - delivered_count,
    )
    topic_df = record_log.read()
    # Loads are written atomically, so a new topic contains exactly the delivered readings.
    published_count = (
        F.lit(delivered_count).cast("bigint")
        if is_new_topic
        else topic_df.selectExpr("count(*)").scalar()
    )
    return PublishResult(topic_df, F.lit(input_count).cast("bigint"), published_count)


def publish_readings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    kafka: KafkaConnector | None = None,
) -> DataFrame:
    """Publish the incoming readings as JSON messages keyed by customer, and read them back.

    Messages are written to ``reading_messages`` in the output directory, then forwarded to ``kafka`` if provided.
    """
    workspace = Workspace(spark, out_dir)
    topic_df = publish_arrivals(
        workspace, read_table(spark, data_dir, "incoming_readings"), settings
    ).topic
    if kafka:
        checkpoint = workspace.progress("kafka")
        forward_table(
            spark,
            workspace.folder.path,
            "reading_messages",
            kafka,
            settings.topic,
            checkpoint,
        )
    payload_schema = (
        "heart_rate double, timestamp string, is_anomaly boolean, anomaly_type string"
    )
    return (
        topic_df.select(
            *named_columns(
                arrival_id="msg_offset",
                partition_no="partition_no",
                msg_key="string(msg_key)",
                msg_value="string(msg_value)",
                sent=f"from_json(string(msg_value), '{payload_schema}')",
            )
        )
        .select("arrival_id", "partition_no", "msg_key", "msg_value", "sent.*")
        .withColumnRenamed("timestamp", "reading_time")
    )


def publish_and_ingest_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Publish the incoming readings, consume the topic into the tables, and return summary counts."""
    workspace = Workspace(spark, out_dir)
    arrivals_df = read_table(spark, data_dir, "incoming_readings")
    publish_result = publish_arrivals(workspace, arrivals_df, settings)
    consumer = Consumer(
        workspace, lambda: read_table(spark, data_dir, "customer_profiles"), settings
    )
    message_stream = stream_table(
        spark,
        workspace.folder.path,
        "reading_messages",
        pace.files_per_batch,
        whole_backlog=True,
    )
    consumer.run(message_stream, pace)
    route_counts_df = consumer.outcomes().agg(
        *named_columns(
            consumed="count_if(route <> 'deserialization_error')",
            undecodable="count_if(route = 'deserialization_error')",
            quality_failed="count_if(route IN ('dq_validation', 'validation_error'))",
            persist_failed="count_if(route = 'db_persist_error')",
            stored="count_if(route = 'stored')",
            anomalies="count_if(is_anomaly)",
        )
    )
    return route_counts_df.select(
        publish_result.offered.alias("offered"),
        publish_result.published.alias("published"),
        "*",
    )
