"""Batch jobs for device health and heart-rate events. ``as_of`` defaults to the latest reading's timestamp."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from vitalstream.operators import devices, events
from vitalstream.settings import DEFAULTS, Settings
from vitalstream.sources.inputs import read_table
from vitalstream.sources.workspace import Workspace


def device_status(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    as_of: datetime | None = None,
) -> DataFrame:
    """Return each device's last-seen time and status (active, delayed or failed)."""
    return devices.get_current_status(
        read_table(spark, data_dir, "stored_readings"), settings, as_of
    )


def device_failure_episodes(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    as_of: datetime | None = None,
) -> DataFrame:
    """Return every past or ongoing device failure with its duration and recovery time."""
    return devices.find_failure_episodes(
        read_table(spark, data_dir, "stored_readings"), settings, as_of
    )


def device_delay_checks(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    as_of: datetime | None = None,
) -> DataFrame:
    """Count the periodic health checks that would have reported each device as delayed or failed."""
    return devices.count_delay_checks(
        read_table(spark, data_dir, "stored_readings"), settings, as_of
    )


def device_status_timeline(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    as_of: datetime | None = None,
) -> DataFrame:
    """Return each device's status history as active, delayed and failed intervals."""
    return devices.build_status_timeline(
        read_table(spark, data_dir, "stored_readings"), settings, as_of
    )


def heart_rate_spikes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Detect sudden heart-rate changes between a customer's consecutive readings."""
    return events.spikes(read_table(spark, data_dir, "stored_readings"), settings)


def spike_storms(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each device's spike rate over a five-minute sliding window and flag spike storms."""
    return events.detect_spike_storms(
        read_table(spark, data_dir, "stored_readings"), settings
    )


def sustained_anomalies(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the readings at which a customer's rolling anomaly count meets the sustained-anomaly threshold."""
    return events.detect_sustained_anomalies(
        read_table(spark, data_dir, "stored_readings"), settings
    )


def edge_event_log(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write all spikes, sustained anomalies, delays and failures to one event log, with no cooldown applied."""
    events_df = events.edge_events(
        read_table(spark, data_dir, "incoming_readings"), settings
    )
    return Workspace(spark, out_dir).save("edge_events", events_df)
