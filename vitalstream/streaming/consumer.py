"""Readings topic consumer: decode, validate and flag each message, then store or dead-letter it."""

import logging
import time
from collections import Counter
from collections.abc import Callable

from py4j.protocol import Py4JError
from pyspark.errors import UnknownException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalstream.functions.sql import named_columns
from vitalstream.operators import metric_export
from vitalstream.operators.codec import MESSAGE_KEY, deduplicate_records
from vitalstream.operators.quality_rules import RuleSuite
from vitalstream.operators.routing import (
    EMPTY_SUITE,
    get_active_suite,
    build_dead_letters,
    route_messages,
)
from vitalstream.settings import DEFAULTS, Settings
from vitalstream.sources.connectors import KafkaConnector
from vitalstream.sources.inputs import read_table, stream_table
from vitalstream.sources.journal import ProcessedRecordLog, LoadId
from vitalstream.sources.reading_store import (
    READINGS_TOPIC,
    ReadingStore,
    build_reading_id_expr,
)
from vitalstream.sources.workspace import Workspace
from vitalstream.streaming.arrivals import run_in_arrival_order
from vitalstream.streaming.live_quality import StreamingQualityHistory
from vitalstream.streaming.monitor import DeviceMonitor
from vitalstream.streaming.runner import AVAILABLE_NOW, Pace, StopStream

log = logging.getLogger(__name__)

# Fields journaled for each routed message. The other tables are derived from the journal.
_ROUTING_FIELDS = {
    "partition_no": "int",
    "msg_offset": "bigint",
    "received_at": "timestamp",
    "route": "string",
    "reason": "string",
    "failed_rules": "array<string>",
    "customer_id": "string",
    "heart_rate": "bigint",
    "reading_time": "string",
    "parsed_time": "timestamp",
    "claimed_anomaly": "boolean",
    "claimed_type": "string",
    "is_anomaly": "boolean",
    "anomaly_type": "string",
}
_DEAD_LETTER_FIELDS = {"msg_key": "binary", "msg_value": "binary"}
_TIMING_SCHEMA = "batch_id bigint, finished_at timestamp, validation_seconds double, insert_seconds double"


class Consumer:
    """Processes each topic record exactly once, regardless of record order or batch boundaries.

    ``customers`` is called on every batch to reload the customer table, so registrations take effect
    without a restart. The run stops after ``max_messages`` new messages, leaving the rest for the next run.
    If given, ``monitor`` receives every decoded reading as sent, before validation. With ``kafka``, dead letters are
    also published to the dead-letter topic with at-least-once delivery.
    """

    def __init__(
        self,
        workspace: Workspace,
        customers: Callable[[], DataFrame],
        settings: Settings = DEFAULTS,
        suite: RuleSuite | None = None,
        max_messages: int | None = None,
        monitor: DeviceMonitor | None = None,
        kafka: KafkaConnector | None = None,
    ):
        self.workspace = workspace
        self.customers = customers
        self.settings = settings
        self.suite = get_active_suite(settings, suite)
        self.allowance = max_messages
        self.monitor = monitor
        self.kafka = kafka
        schema = ", ".join(
            f"{name} {data_type}"
            for name, data_type in (_ROUTING_FIELDS | _DEAD_LETTER_FIELDS).items()
        )
        self.journal = ProcessedRecordLog(
            workspace.appended("consumer_journal", schema),
            "consumer",
            MESSAGE_KEY,
            "received_at",
        )
        self.store = ReadingStore(workspace)
        self.dead_letters = workspace.appended("dead_letters")
        self.history = StreamingQualityHistory(workspace, settings)
        self.quality_errors = workspace.appended(
            "quality_errors", "batch_id bigint, failed_at timestamp, error string"
        )
        self.timings = workspace.appended("stage_timings", _TIMING_SCHEMA)
        self._seconds = Counter()

    def run(
        self,
        messages_df: DataFrame,
        pace: Pace = AVAILABLE_NOW,
        progress_dir: str | None = None,
    ) -> None:
        """Consume a stream of topic records, first recovering any batch left partially written by a crash."""
        self.journal.settle(self._distribute)
        progress_dir = progress_dir or self.workspace.progress("consumer")
        run_in_arrival_order(
            messages_df, self.handle, progress_dir, pace, self.journal.span_figures
        )

    def handle(
        self, messages_df: DataFrame, batch_id: int, *time_range: int | None
    ) -> None:
        """Route unprocessed messages, commit the results to the journal and write the output tables from it.

        ``time_range`` is the messages' minimum and maximum time in seconds, if already computed.
        """
        unprocessed = self.journal.unseen(messages_df, time_range or None)
        if unprocessed is None:
            return
        messages_df, load = unprocessed
        if self.allowance is not None:
            sorted_df = deduplicate_records(messages_df, "received_at").orderBy(
                "received_at", *MESSAGE_KEY
            )
            messages_df = sorted_df.limit(self.allowance).repartition(*MESSAGE_KEY)
        customers_df = self.customers()

        def route_and_commit(suite: RuleSuite) -> None:
            routed_df = route_messages(messages_df, customers_df, suite, self.settings)
            payload_exprs = (
                f"if(route = 'stored', NULL, {name}) AS {name}"
                for name in _DEAD_LETTER_FIELDS
            )
            self.journal.record(
                routed_df.selectExpr(*_ROUTING_FIELDS, *payload_exprs), load
            )

        if not self._with_quality_check(load, route_and_commit):
            route_and_commit(EMPTY_SUITE)
        self.journal.settle(self._distribute)
        log.info("batch %d is written as load %s", batch_id, load.name)
        if self.allowance is not None:
            self.allowance -= self.journal.read(load).count()
            if self.allowance <= 0:
                raise StopStream("the message limit is reached")

    def outcomes(self) -> DataFrame:
        """Return the route of every processed message, with the reading columns populated for stored messages."""
        reading_exprs = {
            "customer_id": "customer_id",
            "heart_rate": "int(heart_rate)",
            "reading_ts": "parsed_time",
            "is_anomaly": "is_anomaly",
            "anomaly_type": "anomaly_type",
        }
        return self.journal.read().select(
            *MESSAGE_KEY,
            "route",
            *named_columns(error="if(route = 'validation_error', reason, NULL)"),
            *named_columns(
                **{
                    name: f"if(route = 'stored', {expr}, NULL)"
                    for name, expr in reading_exprs.items()
                }
            ),
        )

    def _with_quality_check(
        self, load: LoadId, step: Callable[[RuleSuite], None]
    ) -> bool:
        """Run a step that applies the quality rules. Return False if they are disabled or have raised on this load.

        A broken rule must not block ingestion, so its error is recorded and the batch continues without the check.
        Infrastructure errors (lost executors, unreachable storage, cancelled jobs) are re-raised: they fail the
        batch, which is then replayed with the check.
        """
        if not self.suite.rules or self.quality_errors.has(load.name):
            return False
        try:
            self._timed("validation_seconds", lambda: step(self.suite))
        except (Py4JError, UnknownException, OSError):
            raise
        except Exception as error:
            log.warning(
                "the quality check failed on load %s, which goes on without it: %s",
                load.name,
                error,
            )
            error_cols = [
                *named_columns(batch_id=f"{load.number}L", failed_at="now()"),
                F.lit(str(error)).alias("error"),
            ]
            self.quality_errors.append(
                self.workspace.spark.range(1, numPartitions=1).select(error_cols),
                load.name,
            )
            return False
        return True

    def _timed(self, stage: str, step: Callable[[], object]) -> None:
        start_time = time.perf_counter()
        step()
        self._seconds[stage] += time.perf_counter() - start_time

    def _distribute(self, load: LoadId) -> None:
        routed_df = self.journal.read(load).select(
            "*", *named_columns(reading_id=build_reading_id_expr(READINGS_TOPIC))
        )
        readings_df = routed_df.where("route = 'stored'").select(
            "*", *named_columns(reading_ts="parsed_time", ingested_at="received_at")
        )
        decoded_df = routed_df.where("route <> 'deserialization_error'").selectExpr(
            *MESSAGE_KEY,
            "reading_id AS arrival_id",
            "customer_id",
            "heart_rate",
            "reading_time",
            "received_at",
            "claimed_anomaly AS is_anomaly",
            "claimed_type AS anomaly_type",
        )

        inserts = self.store.appends(readings_df, load.name)
        writes = [
            lambda: self._with_quality_check(
                load, lambda suite: self.history.record(decoded_df, suite, load)
            ),
            lambda: self._timed(
                "insert_seconds", lambda: self.workspace.together(*inserts)
            ),
            lambda: self.dead_letters.append(
                build_dead_letters(routed_df, self.suite, self.settings), load.name
            ),
        ]
        if self.monitor:
            writes.append(lambda: self.monitor.handle(decoded_df, load.number))
        self.workspace.together(*writes)
        if self.kafka:
            self.kafka.write(
                self.dead_letters.read(load.name), self.settings.dead_letter_topic
            )
        duration_exprs = {
            stage: f"double({self._seconds.pop(stage, 'NULL')})"
            for stage in metric_export.TIMED_STAGES
        }
        timing_cols = named_columns(
            batch_id=f"{load.number}L", finished_at="now()", **duration_exprs
        )
        self.timings.append(
            self.workspace.spark.range(1, numPartitions=1).select(timing_cols),
            load.name,
        )


def _read_topic_stream(
    spark: SparkSession,
    data_dir: str,
    settings: Settings,
    pace: Pace,
    kafka: KafkaConnector | None,
) -> DataFrame:
    if kafka:
        return kafka.stream(spark, settings.topic)
    return stream_table(
        spark, data_dir, "reading_messages", pace.files_per_batch, whole_backlog=True
    )


def ingest_readings_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    pace: Pace = AVAILABLE_NOW,
    progress_dir: str | None = None,
    max_messages: int | None = None,
    kafka: KafkaConnector | None = None,
) -> DataFrame:
    """Consume the readings topic into the readings table, anomaly log, dead letters and quality history.

    Reads ``reading_messages`` in ``data_dir`` unless ``kafka`` is given, in which case it reads from Kafka and also
    publishes dead letters there. Returns the outcome of each message.
    """
    consumer = Consumer(
        Workspace(spark, out_dir),
        lambda: read_table(spark, data_dir, "customer_profiles"),
        settings,
        max_messages=max_messages,
        kafka=kafka,
    )
    consumer.run(
        _read_topic_stream(spark, data_dir, settings, pace, kafka), pace, progress_dir
    )
    return consumer.outcomes().drop("error")


def monitored_ingest_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    pace: Pace = AVAILABLE_NOW,
    kafka: KafkaConnector | None = None,
) -> DataFrame:
    """Run topic ingestion and device monitoring in a single stream, and return the alerts."""
    workspace = Workspace(spark, out_dir)
    monitor = DeviceMonitor(workspace, settings)
    consumer = Consumer(
        workspace,
        lambda: read_table(spark, data_dir, "customer_profiles"),
        settings,
        monitor=monitor,
        kafka=kafka,
    )
    consumer.run(_read_topic_stream(spark, data_dir, settings, pace, kafka), pace)
    monitor.close()
    return monitor.alerts()


def record_stage_timings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Consume the topic and write histograms of per-batch validation and insert latency.

    They are upserted into ``metric_samples`` in the output directory, for use by the latency jobs and alert rules.
    """
    workspace = Workspace(spark, out_dir)
    consumer = Consumer(
        workspace, lambda: read_table(spark, data_dir, "customer_profiles"), settings
    )
    consumer.run(_read_topic_stream(spark, data_dir, settings, pace, None), pace)
    samples_df = metric_export.union_samples(
        metric_export.build_stage_histograms(consumer.timings.read())
    )
    return workspace.save("metric_samples", samples_df, keys=["metric_name"])
