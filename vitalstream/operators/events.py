"""Detect alert events: spikes, sustained anomalies, and delayed or failed devices.

Stored readings are ordered by event time. The live monitor processes unvalidated arrivals, whose
device timestamps cannot be trusted, so it orders them by arrival time.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from vitalstream.functions.instants import (
    SECONDS_PER_MINUTE,
    ceil_to_interval,
    next_microsecond,
    seconds_between,
    add_seconds,
    tick_sequence,
)
from vitalstream.functions.sql import named_columns, is_in, quoted
from vitalstream.operators.devices import find_gaps
from vitalstream.operators.sequences import Sequences, with_trailing_count
from vitalstream.operators.windows import RATE_WINDOW_SEC, aggregate_sliding_windows
from vitalstream.settings import DEFAULTS, Settings

EVENT_TIME_ORDER = ("reading_ts", "reading_id")
ARRIVAL_ORDER = ("received_at", "arrival_id")

CRITICAL_EVENTS = ("sustained", "failure")
EVENT_SEVERITY = f"if({is_in('event_type', CRITICAL_EVENTS)}, 'critical', 'warning')"
HAS_DEVICE = "customer_id <> ''"
HAS_RATE = "heart_rate IS NOT NULL AND NOT isnan(heart_rate)"


def spikes(
    readings: DataFrame,
    settings: Settings = DEFAULTS,
    order_by: Sequence[str] = EVENT_TIME_ORDER,
) -> DataFrame:
    """Return readings whose heart rate differs from the customer's previous rate by at least the spike threshold."""
    ts_col, id_col = order_by
    with_rate = readings.where(HAS_RATE).select(
        id_col, "customer_id", ts_col, "heart_rate"
    )
    return (
        Sequences(with_rate, ["customer_id"], order_by)
        .previous(with_rate, "heart_rate", "previous_rate")
        .selectExpr(
            id_col,
            "customer_id",
            ts_col,
            "previous_rate",
            "heart_rate",
            "heart_rate - previous_rate AS delta",
        )
        .where(f"abs(delta) >= {settings.spike_delta} AND NOT isnan(delta)")
        .select("*", *named_columns(direction="if(delta > 0, 'up', 'down')"))
    )


def detect_spike_storms(
    readings: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count spikes per device and direction in 5-minute sliding windows, flagging those over the storm threshold."""
    spike_counts = aggregate_sliding_windows(
        spikes(readings, settings),
        ["customer_id", "direction"],
        "reading_ts",
        spikes="sum(1)",
    )
    return spike_counts.select(
        "*",
        *named_columns(
            per_minute=f"spikes / {RATE_WINDOW_SEC // SECONDS_PER_MINUTE}",
            is_storm=f"spikes > {settings.storm_spikes}",
        ),
    )


def detect_sustained_anomalies(
    readings: DataFrame,
    settings: Settings = DEFAULTS,
    order_by: Sequence[str] = EVENT_TIME_ORDER,
) -> DataFrame:
    """Return anomalies where the customer's trailing-window anomaly count is at least the sustained threshold."""
    ts_col, id_col = order_by
    anomalies = readings.where("is_anomaly").select(id_col, "customer_id", ts_col)
    return (
        with_trailing_count(
            anomalies, ["customer_id"], order_by, settings.sustained_window_sec
        )
        .withColumnsRenamed(
            {"trailing_count": "anomaly_count", "trailing_since": "first_anomaly_ts"}
        )
        .where(f"anomaly_count >= {settings.sustained_count}")
    )


def detect_silence_events(
    arrivals: DataFrame, now: Column, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the events raised by periodic health checks up to ``now``. A gap emits a delay event at each
    check until it reaches the failure threshold, then a single failure event."""
    interval_sec = settings.check_interval_sec
    failure_check_at = ceil_to_interval(
        add_seconds("last_seen", settings.failure_sec), interval_sec
    )
    end = f"least(next_seen, {next_microsecond(f'least(now, {failure_check_at})')})"
    check_times = tick_sequence(
        add_seconds("last_seen", settings.delay_sec), end, interval_sec
    )
    gap_sec = seconds_between("last_seen", "timestamp_micros(check_at)")
    last_arrival_id = "max(struct(received_at, arrival_id)).arrival_id"
    return (
        find_gaps(
            arrivals, "received_at", settings.delay_sec, arrival_id=last_arrival_id
        )
        .withColumn("now", now)
        .select("*", *named_columns(check_at=f"explode({check_times})"))
        .select(
            "arrival_id",
            *named_columns(
                event_type=f"if({gap_sec} < {settings.failure_sec}, 'delay', 'failure')",
                event_at="timestamp_micros(check_at)",
                customer_id="customer_id",
                amount=gap_sec,
                previous_rate="double(NULL)",
                heart_rate="double(NULL)",
            ),
        )
    )


def detect_reading_events(
    arrivals: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Detect spikes and sustained anomalies in arrivals. Spike events include the previous and current rate."""

    def to_events(
        df: DataFrame, event_type: str, amount_col: str, *extra_cols: str
    ) -> DataFrame:
        event_cols = named_columns(
            event_type=quoted(event_type), event_at="received_at"
        )
        return df.select(
            "arrival_id",
            *event_cols,
            "customer_id",
            *named_columns(amount=f"double({amount_col})"),
            *extra_cols,
        )

    spike_events = to_events(
        spikes(arrivals, settings, ARRIVAL_ORDER),
        "spike",
        "delta",
        "previous_rate",
        "heart_rate",
    )
    sustained_events = to_events(
        detect_sustained_anomalies(arrivals, settings, ARRIVAL_ORDER),
        "sustained",
        "anomaly_count",
    )
    return spike_events.unionByName(sustained_events, allowMissingColumns=True)


def edge_events(arrivals: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return all events the live monitor detects in ``arrivals``, before any cooldown is applied."""
    now = arrivals.selectExpr("max(received_at)").scalar()
    device_arrivals = arrivals.where(HAS_DEVICE)
    return (
        detect_reading_events(device_arrivals, settings)
        .unionByName(detect_silence_events(device_arrivals, now, settings))
        .drop("previous_rate", "heart_rate")
        .select("*", *named_columns(severity=EVENT_SEVERITY))
    )
