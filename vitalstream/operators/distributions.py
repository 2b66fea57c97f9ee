"""Histograms, quantiles and distinct counts of the stored readings."""

from pyspark.sql import Column, DataFrame

from vitalstream.functions.instants import (
    SECONDS_PER_DAY,
    HOUR,
    SECONDS_PER_MINUTE,
    floor_to_interval,
    seconds_between,
    add_seconds,
    utc_date,
)
from vitalstream.functions.numbers import ThresholdBands, rounded_ratio
from vitalstream.functions.sql import explode_structs, named_columns, quoted, record
from vitalstream.settings import DEFAULTS, Settings

RATE_RANGES = ThresholdBands(
    {
        "Very Low (<50)": 50,
        "Low (50-59)": 60,
        "Normal (60-100)": 101,
        "Elevated (101-150)": 151,
    },
    "Very High (>150)",
)
# Upper bucket edges of the heart-rate histogram, in beats per minute.
RATE_EDGES = (30, 40, 50, 60, 70, 80, 90, 100, 110, 120, 130, 150, 180, 200, 250)

# 2^14 hashes per sketch: exact up to that many customers, with a standard error of 0.8% beyond.
_SKETCH_BITS = 14
# The Unix epoch fell on a Thursday (Monday = 0).
_EPOCH_WEEKDAY = 3


def compute_range_shares(readings: DataFrame) -> DataFrame:
    """Compute the count and percentage of readings in each of the five heart-rate ranges."""
    return (
        readings.groupBy(*named_columns(heart_rate_range=RATE_RANGES.of("heart_rate")))
        .agg(*named_columns(reading_count="count(*)"))
        .select(
            "*",
            *named_columns(
                percentage=rounded_ratio(
                    "100 * reading_count", "sum(reading_count) OVER ()", 2
                )
            ),
        )
    )


def compute_rate_buckets(readings: DataFrame, *group_cols: str | Column) -> DataFrame:
    """Compute a heart-rate histogram per group, with cumulative and per-bucket counts for each upper edge."""
    count_exprs = {
        f"upto_{edge}": f"count_if(heart_rate <= {edge})" for edge in RATE_EDGES
    } | {"total": "count(*)"}
    wide_counts = readings.groupBy(*group_cols).agg(*named_columns(**count_exprs))
    buckets = (
        record(
            upper_edge=quoted(str(edge)),
            cumulative_count=count,
            bucket_count=f"{count} - {previous_count}",
        )
        for edge, count, previous_count in zip(
            [*RATE_EDGES, "+Inf"], count_exprs, ["0", *count_exprs]
        )
    )
    return wide_counts.select(
        *wide_counts.columns[: len(group_cols)], explode_structs(buckets)
    )


def build_heatmap(
    readings: DataFrame, window_sec: int = 10 * SECONDS_PER_MINUTE
) -> DataFrame:
    """Build a heart-rate histogram across all devices for each tumbling window."""
    return compute_rate_buckets(
        readings,
        *named_columns(window_start=floor_to_interval("reading_ts", window_sec)),
    )


def compute_rate_percentiles(readings: DataFrame) -> DataFrame:
    """Compute each customer's 5th, 50th and 95th percentile heart rate.

    Heart rate has only a few hundred distinct values, so frequency counts are exact and cheaper than a sketch.
    """
    return (
        readings.groupBy("customer_id", "heart_rate")
        .agg(*named_columns(times="count(*)"))
        .groupBy("customer_id")
        .agg(
            *named_columns(
                readings="sum(times)",
                found="percentile(heart_rate, array(0.05, 0.5, 0.95), times)",
            )
        )
        .select(
            "customer_id",
            "readings",
            *named_columns(p05="found[0]", p50="found[1]", p95="found[2]"),
        )
    )


def compute_delay_percentiles(
    readings: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute approximate p50, p95 and p99 ingestion latency per ingestion day, within 0.01% rank error."""
    limit_sec = settings.latency_limit_sec
    return (
        readings.where("ingested_at IS NOT NULL")
        .select(
            *named_columns(
                ingest_day=utc_date("ingested_at"),
                delay=seconds_between("reading_ts", "ingested_at"),
            )
        )
        .groupBy("ingest_day")
        .agg(
            *named_columns(
                readings="count(*)",
                **{f"over_{limit_sec}_sec": f"count_if(delay > {limit_sec})"},
                found="percentile_approx(delay, array(0.5, 0.95, 0.99), 10000)",
            )
        )
        .select(
            "*",
            *named_columns(p50_sec="found[0]", p95_sec="found[1]", p99_sec="found[2]"),
        )
        .drop("found")
    )


def active_customers(readings: DataFrame) -> DataFrame:
    """Estimate the number of distinct customers per hour, day and week.

    Sketches are built once per hour, then unioned into days and weeks. A theta sketch keeps the
    lowest hashes, so estimates are unaffected by duplicates or row order.
    """
    hourly_sketches = readings.groupBy(
        *named_columns(hour=floor_to_interval("reading_ts", HOUR))
    ).agg(
        *named_columns(
            readings="count(*)",
            sketch=f"theta_sketch_agg(xxhash64(customer_id), {_SKETCH_BITS})",
        )
    )
    week_offset_sec = _EPOCH_WEEKDAY * SECONDS_PER_DAY
    period_starts = {
        "hour": "hour",
        "day": floor_to_interval("hour", SECONDS_PER_DAY),
        "week": add_seconds(
            floor_to_interval(
                add_seconds("hour", week_offset_sec), 7 * SECONDS_PER_DAY
            ),
            -week_offset_sec,
        ),
    }
    periods = explode_structs(
        record(grain=quoted(grain), period_start=start)
        for grain, start in period_starts.items()
    )
    return (
        hourly_sketches.select("readings", "sketch", periods)
        .groupBy("grain", "period_start")
        .agg(
            *named_columns(
                readings="sum(readings)",
                active_customers=f"theta_sketch_estimate(theta_union_agg(sketch, {_SKETCH_BITS}))",
            )
        )
    )
