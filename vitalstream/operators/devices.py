"""Device status tracking, gap detection and sessionization."""

from datetime import datetime

from pyspark.sql import DataFrame

from vitalstream.functions.instants import (
    MICROS_PER_SECOND,
    floor_to_interval,
    next_microsecond,
    micros_between,
    seconds_between,
    add_seconds,
    tick_count,
)
from vitalstream.functions.numbers import ThresholdBands
from vitalstream.functions.sql import explode_structs, named_columns, quoted, record
from vitalstream.operators.windows import filter_as_of, reference_time
from vitalstream.settings import DEFAULTS, Settings

_LAST_SEEN_WINDOW = "OVER (PARTITION BY customer_id ORDER BY last_seen)"


def status_for_gap(gap_sec: str, settings: Settings = DEFAULTS) -> str:
    """Return a SQL expression for a device's status after ``gap_sec`` seconds of inactivity."""
    return ThresholdBands(
        {"ACTIVE": settings.delay_sec, "DELAYED": settings.failure_sec}, "FAILED"
    ).of(gap_sec)


def find_gaps(
    df: DataFrame, ts_col: str, min_gap_sec: int, **bucket_aggs: str
) -> DataFrame:
    """Find each customer's gaps of at least ``min_gap_sec``, plus the open-ended gap after their last row.

    A gap runs from ``last_seen`` to ``next_seen``, which is null for the open-ended gap; ``first_seen`` is
    the customer's earliest timestamp. ``bucket_aggs`` are evaluated on the last time bucket before the gap.

    No qualifying gap fits inside a bucket of ``min_gap_sec``, so rows are pre-aggregated to each bucket's
    min and max timestamp. Each customer's window partition then holds at most one row per bucket,
    regardless of how many readings the customer sends.
    """
    buckets = df.groupBy(
        "customer_id", *named_columns(cell=floor_to_interval(ts_col, min_gap_sec))
    ).agg(
        *named_columns(
            earliest=f"min({ts_col})", last_seen=f"max({ts_col})", **bucket_aggs
        )
    )
    return buckets.select(
        "customer_id",
        "last_seen",
        *bucket_aggs,
        *named_columns(
            next_seen=f"lead(earliest) {_LAST_SEEN_WINDOW}",
            first_seen=f"min(earliest) {_LAST_SEEN_WINDOW}",
        ),
    ).where(
        f"next_seen IS NULL OR {micros_between('last_seen', 'next_seen')} >= {min_gap_sec * MICROS_PER_SECOND}"
    )


def _find_reading_gaps(
    readings: DataFrame, min_gap_sec: int, as_of: datetime | None
) -> DataFrame:
    readings_as_of = filter_as_of(readings, "reading_ts", as_of)
    return find_gaps(readings_as_of, "reading_ts", min_gap_sec).withColumn(
        "now", reference_time(readings, "reading_ts", as_of)
    )


def get_current_status(
    readings: DataFrame, settings: Settings = DEFAULTS, as_of: datetime | None = None
) -> DataFrame:
    """Return each device's last-seen time and status: active, delayed or failed."""
    return (
        filter_as_of(readings, "reading_ts", as_of)
        .groupBy("customer_id")
        .agg(*named_columns(last_seen="max(reading_ts)"))
        .withColumn("now", reference_time(readings, "reading_ts", as_of))
        .select(
            "customer_id",
            "last_seen",
            *named_columns(silent_sec=seconds_between("last_seen", "now")),
        )
        .select("*", *named_columns(status=status_for_gap("silent_sec", settings)))
    )


def find_failure_episodes(
    readings: DataFrame, settings: Settings = DEFAULTS, as_of: datetime | None = None
) -> DataFrame:
    """Return each gap that reaches the failure threshold, with its recovery time if the device recovered."""
    gap_sec = seconds_between("last_seen", "coalesce(next_seen, now)")
    return (
        _find_reading_gaps(readings, settings.failure_sec, as_of)
        .where(f"{gap_sec} >= {settings.failure_sec}")
        .select(
            "customer_id",
            "last_seen",
            *named_columns(
                failure_no=f"bigint(row_number() {_LAST_SEEN_WINDOW})",
                failed_at=add_seconds("last_seen", settings.failure_sec),
                recovered_at="next_seen",
                silent_sec=gap_sec,
            ),
        )
    )


def count_delay_checks(
    readings: DataFrame, settings: Settings = DEFAULTS, as_of: datetime | None = None
) -> DataFrame:
    """Count the periodic health checks that found each device delayed or failed.

    Checks within a gap are counted arithmetically, which avoids generating a row per check.
    """
    interval_sec = settings.check_interval_sec
    gaps = _find_reading_gaps(readings, settings.delay_sec, as_of).select(
        "customer_id",
        "first_seen",
        *named_columns(
            delayed_from=add_seconds("last_seen", settings.delay_sec),
            failed_from=add_seconds("last_seen", settings.failure_sec),
            pause_end=f"coalesce(next_seen, {next_microsecond('now')})",
        ),
    )
    return gaps.groupBy("customer_id").agg(
        *named_columns(
            checks=tick_count("min(first_seen)", "max(pause_end)", interval_sec),
            delayed_checks=f"sum({tick_count('delayed_from', 'least(failed_from, pause_end)', interval_sec)})",
            failed_checks=f"sum({tick_count('failed_from', 'pause_end', interval_sec)})",
        )
    )


def build_status_timeline(
    readings: DataFrame, settings: Settings = DEFAULTS, as_of: datetime | None = None
) -> DataFrame:
    """Build each device's history as maximal same-status intervals, from its first reading to the reference time."""
    delayed_from = add_seconds("last_seen", settings.delay_sec)
    failed_from = add_seconds("last_seen", settings.failure_sec)
    gaps = (
        _find_reading_gaps(readings, settings.delay_sec, as_of)
        .where(f"next_seen IS NULL OR next_seen > {delayed_from}")
        .select(
            "customer_id",
            "last_seen",
            *named_columns(
                active_from=f"coalesce(lag(next_seen) {_LAST_SEEN_WINDOW}, first_seen)",
                pause_end="coalesce(next_seen, now)",
            ),
        )
    )
    status_bounds = {
        "ACTIVE": ("active_from", f"least({delayed_from}, pause_end)"),
        "DELAYED": (delayed_from, f"least({failed_from}, pause_end)"),
        "FAILED": (failed_from, "pause_end"),
    }
    intervals = (
        record(from_ts=start, to_ts=end, status=quoted(status))
        for status, (start, end) in status_bounds.items()
    )
    return gaps.select("customer_id", explode_structs(intervals)).where(
        "from_ts < to_ts"
    )


def build_partial_sessions(
    readings: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Pre-aggregate readings into partial sessions, one per customer and time bucket too short for a session gap."""
    return (
        readings.groupBy(
            "customer_id",
            *named_columns(cell=floor_to_interval("reading_ts", settings.failure_sec)),
        )
        .agg(
            *named_columns(
                session_start="min(reading_ts)",
                session_end="max(reading_ts)",
                readings="count(*)",
                anomalies="count_if(is_anomaly)",
                rate_sum="sum(heart_rate)",
            )
        )
        .drop("cell")
    )


def merge_sessions(pieces: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Merge partial or complete sessions separated by less than the failure threshold.

    The number of time buckets bounds the size of each customer's window partition.
    """
    window_spec = "PARTITION BY customer_id ORDER BY session_start"
    previous_max_end = f"max(session_end) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        pieces.select(
            "*",
            *named_columns(
                continues=f"session_start < {add_seconds(previous_max_end, settings.failure_sec)}"
            ),
        )
        .select(
            "*",
            *named_columns(
                session_no=f"count_if(continues IS NOT TRUE) OVER ({window_spec})"
            ),
        )
        .groupBy("customer_id", "session_no")
        .agg(
            *named_columns(
                session_start="min(session_start)",
                session_end="max(session_end)",
                readings="sum(readings)",
                anomalies="sum(anomalies)",
                rate_sum="sum(rate_sum)",
            )
        )
        .drop("session_no")
    )
