"""Jobs that inspect and retry the dead-letter queue (DLQ)."""

import logging
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from vitalstream.functions.sql import named_columns, is_in
from vitalstream.operators import dead_letters
from vitalstream.operators.codec import MESSAGE_KEY, decode_payloads
from vitalstream.operators.sequences import assign_row_numbers
from vitalstream.plans.customers import register
from vitalstream.schemas import TABLE_SCHEMAS
from vitalstream.settings import DEFAULTS, Settings
from vitalstream.sources.connectors import KafkaConnector
from vitalstream.sources.folders import materialize
from vitalstream.sources.inputs import read_table
from vitalstream.sources.journal import ProcessedRecordLog, LoadId
from vitalstream.sources.reading_store import (
    DEAD_LETTER_TOPIC,
    MAX_PARTITION_NO,
    ReadingStore,
    build_reading_id_expr,
)
from vitalstream.sources.workspace import Workspace
from vitalstream.streaming.consumer import ingest_readings_stream

log = logging.getLogger(__name__)


class DeadLetterRetrier:
    """Retries dead letters in passes. Each pass covers new topic records and those requeued by the previous pass.

    ``repair`` optionally transforms the records before the retry, e.g. to fix a known defect in ``original_value``.
    If ``due_by`` is set, records whose backoff has not expired by then are deferred to a later pass.
    ``requeue(records_df, load_name)`` republishes records to the topic, where a later run reads them as new records.
    """

    def __init__(
        self,
        workspace: Workspace,
        customers: DataFrame,
        settings: Settings = DEFAULTS,
        repair: Callable[[DataFrame], DataFrame] | None = None,
        due_by: datetime | None = None,
        requeue: Callable[[DataFrame, str], None] | None = None,
    ):
        self.workspace = workspace
        self.customers = customers
        self.settings = settings
        self.repair = repair
        self.due_by = due_by
        self.requeue = requeue
        self.journal = ProcessedRecordLog(
            workspace.appended("retry_journal"), "retry", MESSAGE_KEY, "logged_at"
        )
        self.store = ReadingStore(workspace)
        self.requeued = workspace.appended(
            "requeued_letters", TABLE_SCHEMAS["dead_letters"]
        )
        self.exhausted = workspace.appended("exhausted_letters")

    def run(self, records_df: DataFrame, drain: bool = False) -> DataFrame:
        """Run one retry pass, or with ``drain`` repeat until no record fails. Return this run's attempts."""
        self.journal.settle(self._distribute)
        unprocessed_df, load_id = self.journal.unseen(records_df) or (
            records_df.limit(0),
            self.journal.next_load(),
        )
        pending_df = unprocessed_df.select(
            *MESSAGE_KEY, "msg_key", "msg_value", "logged_at"
        )
        if self.journal.loads and not self.requeue:
            pending_df = self._last_requeued().unionByName(pending_df)

        load_ids = [load_id]
        failed_count = self._make_pass(pending_df, load_id)
        while drain and failed_count:
            load_ids.append(self.journal.next_load())
            failed_count = self._make_pass(self._last_requeued(), load_ids[-1])
        return self.journal.read(*load_ids).where(
            is_in("outcome", dead_letters.OUTCOMES)
        )

    def work_off(self, read_topic: Callable[[], DataFrame]) -> None:
        """Run retry passes over a topic that also receives the requeued records, until all are processed."""
        self.journal.settle(self._distribute)
        while unprocessed_batch := self.journal.unseen(read_topic()):
            self._make_pass(*unprocessed_batch)

    def _last_requeued(self) -> DataFrame:
        return self.requeued.read(self.journal.loads[-1].name)

    def _make_pass(self, records_df: DataFrame, load_id: LoadId) -> int:
        """Retry the records once and return the number that failed."""
        envelopes_df = dead_letters.parse_envelopes(records_df)
        if self.repair:
            envelopes_df = self.repair(envelopes_df)
        attempts_df = dead_letters.retry(
            envelopes_df, self.customers, self.settings, self.due_by
        )
        observation = Observation()
        observed_df = attempts_df.observe(
            observation, *named_columns(**dead_letters.outcome_counts())
        )
        self.journal.record(
            observed_df.select("*", *named_columns(pass_no=load_id.number)), load_id
        )
        self.journal.settle(self._distribute)
        log.info(
            "pass %d: %s",
            load_id.number,
            ", ".join(f"{count} {name}" for name, count in observation.get.items()),
        )
        return observation.get["failed"]

    def _distribute(self, load_id: LoadId) -> None:
        attempts_df = self.journal.read(load_id)
        recovered_df = attempts_df.where("outcome = 'success'").select(
            "*",
            *named_columns(
                reading_id=build_reading_id_expr(DEAD_LETTER_TOPIC),
                ingested_at="next_attempt_at",
            ),
        )
        requeued_df = attempts_df.where("next_envelope IS NOT NULL").select(
            dead_letters.build_topic_columns(
                msg_value="binary(next_envelope)", logged_at="logged_at"
            )
        )
        exhausted_df = attempts_df.where("outcome = 'exhausted'").select(
            *MESSAGE_KEY,
            "logged_at",
            "retry_count",
            "failure_reason",
            "problem",
            "original_value",
        )
        self.workspace.together(
            *self.store.appends(recovered_df, load_id.name),
            lambda: self.requeued.append(requeued_df, load_id.name),
            lambda: self.exhausted.append(exhausted_df, load_id.name),
        )
        if self.requeue:
            self.requeue(self.requeued.read(load_id.name), load_id.name)


def _read_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dead_letters")


def _read_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "customer_profiles")


def dry_run(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the outcome of one retry pass for every dead letter, without writing anything."""
    envelopes_df = dead_letters.get_readable_dead_letters(
        _read_dead_letters(spark, data_dir)
    )
    return dead_letters.retry(envelopes_df, _read_customers(spark, data_dir), settings)


def dlq_inspect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the DLQ envelopes as typed rows for review, and log the number of unreadable records."""
    parsed_df = dead_letters.parse_envelopes(_read_dead_letters(spark, data_dir))
    records_df = materialize(
        parsed_df.select(*dead_letters.ENVELOPE_COLUMNS, "readable")
    )
    unreadable_count = records_df.where("NOT readable").count()
    level = logging.WARNING if unreadable_count else logging.INFO
    log.log(
        level,
        "%d records of the dead-letter topic are not envelopes and were skipped",
        unreadable_count,
    )
    return records_df.where("readable").drop("readable")


def dlq_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dead letters by failure reason to identify the main causes."""
    return dead_letters.count_by_reason(
        dead_letters.get_readable_dead_letters(_read_dead_letters(spark, data_dir))
    )


def dlq_backoff_schedule(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each dead letter's next retry time and whether it is due as of the latest DLQ record."""
    records_df = _read_dead_letters(spark, data_dir)
    schedule_df = dead_letters.with_backoff(
        dead_letters.get_readable_dead_letters(records_df), settings
    )
    is_due = (
        schedule_df.next_attempt_at <= records_df.selectExpr("max(logged_at)").scalar()
    )
    return schedule_df.select(
        *MESSAGE_KEY,
        "retry_count",
        "backoff_sec",
        "next_attempt_at",
        is_due.alias("is_due"),
    )


def dlq_depth(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the hourly DLQ backlog that one retry pass would leave, flagging hours above the threshold."""
    return dead_letters.depth(dry_run(spark, data_dir, settings), settings)


def dlq_retry_success_rates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return dry-run outcome counts and success rates per failure class, to show which are worth retrying."""
    return dead_letters.compute_retry_statistics(dry_run(spark, data_dir, settings))


def dlq_retry(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    as_of: datetime | None = None,
    kafka: KafkaConnector | None = None,
) -> DataFrame:
    """Retry each pending dead letter once, storing successes and requeuing the rest or marking them exhausted.

    Reads ``dead_letters`` from ``data_dir``. If ``kafka`` is given, reads from and requeues to Kafka instead.
    If ``as_of`` is set, only records that are due by then are retried.
    """
    records_df = (
        kafka.read(spark, settings.dead_letter_topic, "logged_at")
        if kafka
        else _read_dead_letters(spark, data_dir)
    )
    requeue = (
        (lambda df, load_name: kafka.write(df, settings.dead_letter_topic))
        if kafka
        else None
    )
    retrier = DeadLetterRetrier(
        Workspace(spark, out_dir),
        _read_customers(spark, data_dir),
        settings,
        due_by=as_of,
        requeue=requeue,
    )
    return retrier.run(records_df).select(
        *MESSAGE_KEY,
        "outcome",
        "next_retry_count",
        "customer_id",
        "heart_rate",
        "reading_ts",
        "anomaly_type",
    )


def dlq_drain(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Retry the DLQ and its requeued records until none remain, and return a summary of each pass."""
    retrier = DeadLetterRetrier(
        Workspace(spark, out_dir), _read_customers(spark, data_dir), settings
    )
    return (
        retrier.run(_read_dead_letters(spark, data_dir), drain=True)
        .groupBy("pass_no")
        .agg(
            *named_columns(
                **dead_letters.outcome_counts(), backoff_sec="sum(backoff_sec)"
            )
        )
    )


def dead_letter_round_trip(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Consume the readings topic, then retry and requeue on the dead-letter topic until all records are processed.

    Returns dead-letter and outcome counts per failure class, customer and retry count.
    """
    workspace = Workspace(spark, out_dir)
    ingest_readings_stream(spark, data_dir, workspace.folder.path, settings)
    dlq_table = workspace.appended("dead_letters")

    def requeue(requeued_df: DataFrame, load_name: str) -> None:
        """Append to a dedicated partition, since the consumer's dead letters keep their source partition and offset."""
        (max_offset,) = (
            dlq_table.read()
            .where(f"partition_no = {MAX_PARTITION_NO}")
            .selectExpr("max(msg_offset)")
            .first()
        )
        records_df, _ = assign_row_numbers(
            requeued_df,
            MESSAGE_KEY,
            "msg_offset",
            0 if max_offset is None else max_offset + 1,
        )
        dlq_table.append(
            records_df.withColumn("partition_no", F.lit(MAX_PARTITION_NO)), load_name
        )

    retrier = DeadLetterRetrier(
        workspace, _read_customers(spark, data_dir), settings, requeue=requeue
    )
    retrier.work_off(dlq_table.read)
    decoded_df = decode_payloads(
        dead_letters.get_readable_dead_letters(dlq_table.read()), "original_value"
    )
    return (
        decoded_df.join(
            retrier.journal.read().select(*MESSAGE_KEY, "outcome"), MESSAGE_KEY, "left"
        )
        .groupBy(
            *named_columns(
                reason_class=dead_letters.REASON_CLASS,
                customer_id="coalesce(customer_id, '')",
            ),
            "retry_count",
        )
        .agg(*named_columns(**dead_letters.outcome_counts()))
        .withColumnRenamed("attempted", "letters")
    )


def register_then_recover(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Register pending customers, retry the DLQ, and return recovered reading counts per customer."""
    workspace = Workspace(spark, out_dir)
    customers_df = register(workspace, data_dir)
    recovered_counts_df = (
        DeadLetterRetrier(workspace, customers_df, settings)
        .run(_read_dead_letters(spark, data_dir))
        .where("outcome = 'success'")
        .groupBy("customer_id")
        .agg(
            *named_columns(
                recovered="count(*)",
                distinct_readings="count(DISTINCT reading_ts, heart_rate)",
                anomalies="count_if(is_anomaly)",
            )
        )
    )
    return customers_df.selectExpr(
        "customer_id", "customer_name", "inserted AS newly_registered"
    ).join(recovered_counts_df, "customer_id")
