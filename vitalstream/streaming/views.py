"""Materialized views maintained incrementally from out-of-order streams.

Devices can upload days late and late readings must not be dropped, so no Spark watermark is used. Each batch
writes only its partial aggregates (see :mod:`vitalstream.sources.live_table`).
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from vitalstream.functions.instants import (
    SECONDS_PER_DAY,
    HOUR,
    floor_to_interval,
    instant_at,
    add_seconds,
    utc_date,
)
from vitalstream.functions.sql import named_columns
from vitalstream.operators import dead_letters, devices, readings
from vitalstream.operators.codec import MESSAGE_KEY
from vitalstream.schemas import TABLE_SCHEMAS
from vitalstream.settings import DEFAULTS, Settings
from vitalstream.sources.inputs import read_table, stream_table
from vitalstream.sources.journal import ProcessedRecordLog, LoadId
from vitalstream.sources.live_table import MergeOnReadTable
from vitalstream.sources.outputs import VersionedTable, partition_by_day
from vitalstream.sources.workspace import Workspace
from vitalstream.streaming.arrivals import load_name
from vitalstream.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    write_append_stream,
    run_batches,
)

_HOURLY_SCHEMA = """customer_id string, hour_start timestamp, rate_sum bigint, min_heart_rate int,
    max_heart_rate int, reading_count bigint, anomaly_count bigint"""
_CLOSED_HOURS_SCHEMA = _HOURLY_SCHEMA.replace(
    "rate_sum bigint", "avg_heart_rate double"
)
_LATEST_READING_SCHEMA = """customer_id string, reading_id bigint, heart_rate int, reading_ts timestamp,
    is_anomaly boolean, anomaly_type string"""
_SESSION_SCHEMA = """customer_id string, session_start timestamp, session_end timestamp, readings bigint,
    anomalies bigint, rate_sum bigint"""
_COUNTED_DEAD_LETTERS_SCHEMA = (
    "partition_no int, msg_offset bigint, logged_at timestamp, reason_class string"
)
_DEAD_LETTER_WINDOW_SCHEMA = (
    "reason_class string, window_end timestamp, messages_1h bigint, messages_10m bigint"
)


def _read_readings_stream(
    spark: SparkSession, data_dir: str, pace: Pace, *extra_columns: str
) -> DataFrame:
    """Stream the stored readings, selecting columns up front because a batch handler cannot prune the source scan."""
    stream_df = stream_table(spark, data_dir, "stored_readings", pace.files_per_batch)
    return stream_df.select(
        "customer_id", "reading_ts", "heart_rate", "is_anomaly", *extra_columns
    )


def hourly_table(workspace: Workspace) -> MergeOnReadTable:
    """Return the table of totals per customer and hour."""
    base_table = workspace.versioned(
        "hourly_heart_rate", _HOURLY_SCHEMA, partition_by_day("hour_start")
    )
    return MergeOnReadTable(base_table, readings.merge_hourly_totals)


def open_hours_table(workspace: Workspace) -> MergeOnReadTable:
    """Return the table of totals for hours not yet emitted by the closed-hours stream."""
    return MergeOnReadTable(
        workspace.versioned("open_hours", _HOURLY_SCHEMA), readings.merge_hourly_totals
    )


def latest_table(workspace: Workspace) -> MergeOnReadTable:
    """Return the table of each customer's latest reading."""
    return MergeOnReadTable(
        workspace.versioned("latest_readings", _LATEST_READING_SCHEMA),
        readings.latest_per_customer,
    )


def sessions_table(
    workspace: Workspace, settings: Settings = DEFAULTS
) -> MergeOnReadTable:
    """Return the table of device sessions."""
    base_table = workspace.versioned(
        "device_sessions", _SESSION_SCHEMA, partition_by_day("session_end")
    )
    merge_fn = partial(devices.merge_sessions, settings=settings)
    return MergeOnReadTable(
        base_table,
        merge_fn,
        partial(_get_days_to_rewrite, gap_sec=settings.failure_sec),
    )


def hourly_heart_rate_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain hourly statistics per customer, including arbitrarily late readings."""
    workspace = Workspace(spark, out_dir)
    table = hourly_table(workspace)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.add(readings.compute_hourly_totals(batch_df), batch_id)

    run_batches(
        _read_readings_stream(spark, data_dir, pace),
        process_batch,
        workspace.progress("hourly_heart_rate"),
        pace,
    )
    return readings.compute_hourly_statistics(table.read())


def closed_hours_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Append each customer's hourly statistics once, after the allowed lateness for that hour has passed.

    This feed is for consumers that cannot handle updates. An hour closes when a reading is ingested ``max_upload_sec``
    after its end. The cutoff uses the server-side ``ingested_at``, so device clock skew cannot close an hour early.
    Every reading is counted in a closed hour or in ``open_hours``, or goes to ``late_readings`` if its hour has closed.
    """
    workspace = Workspace(spark, out_dir)
    open_hours = open_hours_table(workspace)
    cutoff_table = workspace.versioned("closed_hours_clock", "closed_before timestamp")
    closed_hours = workspace.appended("closed_hours", _CLOSED_HOURS_SCHEMA)
    late_readings = workspace.appended(
        "late_readings", TABLE_SCHEMAS["stored_readings"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_cutoff_expr = floor_to_interval(
            add_seconds("max(ingested_at)", -settings.max_upload_sec), HOUR
        )
        timestamps_df = cutoff_table.read(batch_id).unionByName(
            batch_df.select("ingested_at"), allowMissingColumns=True
        )
        cutoff_exprs = (
            "max(closed_before)",
            f"greatest(max(closed_before), {batch_cutoff_expr})",
        )
        previous_cutoff, new_cutoff = map(
            instant_at,
            timestamps_df.selectExpr(
                *(f"unix_micros({expr})" for expr in cutoff_exprs)
            ).first(),
        )
        late_readings.append(
            batch_df.where(f"reading_ts < {previous_cutoff}"), load_name(batch_id)
        )
        totals_df = readings.compute_hourly_totals(
            batch_df.where(f"(reading_ts < {previous_cutoff}) IS NOT TRUE")
        )
        if new_cutoff == previous_cutoff:
            open_hours.add(totals_df, batch_id)
            return
        newly_closed_df = (
            open_hours.read_uncombined(batch_id)
            .unionByName(totals_df)
            .where(f"hour_start < {new_cutoff}")
        )
        closed_hours.append(
            readings.compute_hourly_statistics(open_hours.combine(newly_closed_df)),
            load_name(batch_id),
        )
        open_hours.fold(totals_df, batch_id, keep=f"hour_start >= {new_cutoff}")
        cutoff_table.replace(
            spark.range(1, numPartitions=1).select(
                *named_columns(closed_before=new_cutoff)
            ),
            batch_id,
        )

    stream_df = stream_table(spark, data_dir, "stored_readings", pace.files_per_batch)
    run_batches(stream_df, process_batch, workspace.progress("closed_hours"), pace)
    return closed_hours.read()


def latest_reading_upsert_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert each customer's latest reading. A late-arriving older reading never overwrites a newer one."""
    workspace = Workspace(spark, out_dir)
    table = latest_table(workspace)
    stream_df = _read_readings_stream(
        spark, data_dir, pace, "reading_id", "anomaly_type"
    )
    run_batches(stream_df, table.add, workspace.progress("latest_readings"), pace)
    return table.read()


def anomaly_feed_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Append every streamed anomaly to a log, enriched with the customer's name and age."""
    stream_df = _read_readings_stream(
        spark, data_dir, pace, "reading_id", "anomaly_type", "ingested_at"
    )
    anomalies_df = readings.enrich_anomalies(
        stream_df, read_table(spark, data_dir, "customer_profiles")
    ).select(
        "reading_id",
        "customer_id",
        "customer_name",
        "age",
        "heart_rate",
        *named_columns(
            anomaly_type=readings.ANOMALY_LABEL,
            reading_ts="reading_ts",
            detected_at="ingested_at",
        ),
    )
    return write_append_stream(
        anomalies_df, Workspace(spark, out_dir), "anomaly_feed", pace
    )


def _get_days_to_rewrite(
    sessions: VersionedTable, pieces: DataFrame, version: int, gap_sec: int
) -> set[str]:
    """Return the day partitions affected by the new partial sessions in ``pieces``.

    These are their start and end days, plus the end day of any stored session within ``gap_sec`` of those days.
    """
    endpoints_df = pieces.selectExpr(
        "explode(array(session_start, session_end)) AS session_end"
    )
    affected_days = sessions.partitions_of(endpoints_df)
    if not affected_days:
        return affected_days
    min_day_ordinal = (
        date.fromisoformat(min(affected_days)).toordinal()
        - 1
        - gap_sec // SECONDS_PER_DAY
    )
    start_date_expr = utc_date(add_seconds("session_start", -gap_sec))
    end_date_expr = utc_date(add_seconds("session_end", gap_sec))
    date_literals = ", ".join(f"DATE '{day}'" for day in sorted(affected_days))
    overlapping_df = sessions.read(
        version, lambda day: date.fromisoformat(day).toordinal() >= min_day_ordinal
    ).where(
        f"exists(array({date_literals}), touched -> touched BETWEEN {start_date_expr} AND {end_date_expr})"
    )
    return affected_days | sessions.partitions_of(overlapping_df)


def device_sessions_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Sessionize readings into periods of continuous device activity. A late reading can merge two sessions."""
    workspace = Workspace(spark, out_dir)
    table = sessions_table(workspace, settings)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.add(devices.build_partial_sessions(batch_df, settings), batch_id)

    run_batches(
        _read_readings_stream(spark, data_dir, pace),
        process_batch,
        workspace.progress("device_sessions"),
        pace,
    )
    return (
        table.read()
        .select("*", *named_columns(avg_heart_rate="rate_sum / readings"))
        .drop("rate_sum")
    )


def dlq_accumulation_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Count dead letters per reason class over a sliding one-hour window and flag counts above the hourly limit."""
    workspace = Workspace(spark, out_dir)
    processed_log = ProcessedRecordLog(
        workspace.appended("counted_letters", _COUNTED_DEAD_LETTERS_SCHEMA),
        "count",
        MESSAGE_KEY,
        "logged_at",
    )
    windows_table = workspace.versioned(
        "dead_letter_windows",
        _DEAD_LETTER_WINDOW_SCHEMA,
        partition_by_day("window_end"),
    )

    def sum_counts(counts_df: DataFrame) -> DataFrame:
        return counts_df.groupBy("reason_class", "window_end").agg(
            *named_columns(
                messages_1h="sum(messages_1h)", messages_10m="sum(messages_10m)"
            )
        )

    def update_window_counts(load_id: LoadId) -> None:
        windows_table.merge(
            dead_letters.compute_dead_letter_accumulation(processed_log.read(load_id)),
            sum_counts,
            load_id.number,
        )

    def classify_dead_letters(records_df: DataFrame) -> DataFrame:
        dead_letters_df = dead_letters.get_readable_dead_letters(records_df)
        return dead_letters_df.select(
            *MESSAGE_KEY,
            "logged_at",
            *named_columns(reason_class=dead_letters.REASON_CLASS),
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        processed_log.process(batch_df, classify_dead_letters, update_window_counts)

    stream_df = stream_table(spark, data_dir, "dead_letters", pace.files_per_batch)
    run_batches(
        stream_df, process_batch, workspace.progress("dead_letter_windows"), pace
    )
    return windows_table.read().select(
        "*", *named_columns(accumulating=f"messages_1h > {settings.dlq_hourly_limit}")
    )
