"""Shared helpers for streams over incoming readings. These streams expect rows in arrival order.

State is kept in tables rather than Spark's state store, which would send all readings of a hot device
through one task. Each micro-batch runs the same skew-safe operators as the batch jobs over its new rows plus
the few earlier rows that are still relevant. The stream clock is the maximum ``received_at`` across devices,
so traffic from other devices reveals an inactive one, and replays are deterministic. To detect a
fleet-wide outage, set ``watchdog_sec``.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from vitalstream.functions.instants import MICROS_PER_SECOND, instant_at, add_seconds
from vitalstream.functions.sql import named_columns
from vitalstream.settings import Settings
from vitalstream.sources.inputs import stream_table
from vitalstream.streaming.runner import (
    BatchHandler,
    Pace,
    make_chunked_handler,
    run_batches,
)

log = logging.getLogger(__name__)

ARRIVAL = ["received_at", "arrival_id", "heart_rate", "is_anomaly"]

# Sentinel id that sorts a row restored from state before any real arrival with the same timestamp.
BEFORE_ANY_ARRIVAL = f"{-(2**63)}L"


def load_name(batch_id: int) -> str:
    """Return a deterministic load name for a batch, which makes its appends idempotent on replay."""
    return f"batch_{batch_id:015d}"


def read_arrival_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream incoming readings with all pending files in one batch, for :func:`run_in_arrival_order` to chunk by time."""
    return stream_table(spark, data_dir, "incoming_readings", whole_backlog=True)


def run_in_arrival_order(
    rows: DataFrame,
    handler: BatchHandler,
    progress_dir: str,
    pace: Pace,
    agg_exprs: Sequence[str] = (),
) -> None:
    """Run a stream, processing any backlog in bounded chunks from oldest to newest."""
    chunked_handler = make_chunked_handler(
        handler, "unix_micros(received_at)", progress_dir, pace, agg_exprs
    )
    run_batches(rows, chunked_handler, progress_dir, pace)


def read_device_stream(
    spark: SparkSession, data_dir: str, settings: Settings, pace: Pace
) -> DataFrame:
    """Stream device arrivals. With the watchdog enabled, add tick rows with no device to advance the stream clock."""
    arrivals_df = read_arrival_stream(spark, data_dir).select("customer_id", *ARRIVAL)
    if not settings.watchdog_sec or pace.interval_sec is None:
        return arrivals_df
    ticks_df = spark.readStream.load(format="rate").select(
        *named_columns(
            received_at=add_seconds("timestamp", -settings.watchdog_sec),
            arrival_id=BEFORE_ANY_ARRIVAL,
        )
    )
    return arrivals_df.unionByName(ticks_df, allowMissingColumns=True)


def get_clock_bounds(prev_times_df: DataFrame, batch_df: DataFrame) -> tuple[str, str]:
    """Return the stream clock before and after a batch as SQL literals. The clock is null until the first row."""
    prev_clock, batch_min, batch_max = (
        prev_times_df.toDF("earlier")
        .unionByName(batch_df.select("received_at"), allowMissingColumns=True)
        .selectExpr(
            "unix_micros(max(earlier))",
            "unix_micros(min(received_at))",
            "unix_micros(max(received_at))",
        )
        .first()
    )
    if None not in (prev_clock, batch_min) and batch_min < prev_clock:
        log.warning(
            "arrivals are out of order by up to %.0f seconds; results may be off",
            (prev_clock - batch_min) / MICROS_PER_SECOND,
        )
    new_clock = max(
        (micros for micros in (prev_clock, batch_max) if micros is not None),
        default=None,
    )
    return instant_at(prev_clock), instant_at(new_clock)
