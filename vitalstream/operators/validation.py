"""Structural validation, anomaly flags and constraint checks for the readings table."""

from pyspark.sql import DataFrame

from vitalstream.functions.instants import HOUR, interval_end, parse_iso_timestamp
from vitalstream.functions.numbers import percent, rounded_ratio
from vitalstream.functions.planning import filter_without_pushdown
from vitalstream.functions.sql import (
    all_matching_labels,
    any_of,
    explode_structs,
    first_matching_label,
    named_columns,
    quoted,
    record,
)
from vitalstream.operators.events import ARRIVAL_ORDER, HAS_DEVICE
from vitalstream.operators.sequences import RunningAggregate, Sequences
from vitalstream.settings import DEFAULTS, Settings

# Column constraints of the readings and customer tables.
IS_STORABLE_RATE = "heart_rate > 0 AND heart_rate < 300"
MAX_ID_LENGTH = 50
MAX_TYPE_LENGTH = 20

IS_RATE_MISSING = "(heart_rate IS NULL OR isnan(heart_rate))"


def with_parsed_time(readings: DataFrame) -> DataFrame:
    """Parse ``reading_time`` into the timestamp column ``parsed_time``, unless that column already exists."""
    if "parsed_time" in readings.columns:
        return readings
    return readings.select(
        "*", *named_columns(parsed_time=parse_iso_timestamp("reading_time"))
    )


def classify_anomaly(rate: str, settings: Settings = DEFAULTS) -> str:
    """Return SQL that classifies a rate as LOW, HIGH or null. A rate equal to a threshold is normal."""
    return first_matching_label(
        {
            "LOW": f"{rate} < {settings.low_rate}",
            "HIGH": f"{rate} > {settings.high_rate}",
        }
    )


def validate(readings: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add each reading's first structural ``error`` and its ``offending_value``, and flag anomalies in valid rows.

    Valid rows get ``reading_ts`` and recomputed ``is_anomaly`` and ``anomaly_type``; these are null for
    rejected rows. The sender's original values are renamed to ``claimed_anomaly`` and ``claimed_type``.
    """
    error_conditions = {
        "Missing customer_id": "coalesce(customer_id, '') = ''",
        "Invalid customer_id format": "NOT startswith(customer_id, 'CUST-')",
        "heart_rate must be integer": f"{IS_RATE_MISSING} OR heart_rate <> rint(heart_rate)",
        "heart_rate below absolute minimum": f"heart_rate < {settings.min_rate}",
        "heart_rate above absolute maximum": f"heart_rate > {settings.max_rate}",
        "Missing timestamp": "coalesce(reading_time, '') = ''",
        "Invalid timestamp format": "parsed_time IS NULL",
    }
    anomaly_type = classify_anomaly("heart_rate", settings)
    return (
        with_parsed_time(readings)
        .withColumnsRenamed(
            {"is_anomaly": "claimed_anomaly", "anomaly_type": "claimed_type"}
        )
        .select("*", *named_columns(error=first_matching_label(error_conditions)))
        .select(
            "*",
            *named_columns(
                offending_value="""CASE
                    WHEN contains(error, 'customer_id') THEN customer_id
                    WHEN contains(error, 'heart_rate') THEN string(heart_rate)
                    WHEN contains(error, 'timestamp') THEN reading_time END""",
                reading_ts="if(error IS NULL, parsed_time, NULL)",
                is_anomaly=f"if(error IS NULL, {anomaly_type} IS NOT NULL, NULL)",
                anomaly_type=f"if(error IS NULL, {anomaly_type}, NULL)",
            ),
        )
    )


def compute_validation_totals(validated_df: DataFrame) -> DataFrame:
    """Return a single row with the counts and rates of accepted, rejected and anomalous readings."""
    return validated_df.agg(
        *named_columns(
            total_processed="count(*)",
            validated="count(*) - count(error)",
            rejected="count(error)",
            anomalies_detected="count_if(is_anomaly)",
            claimed="count_if(claimed_anomaly)",
        )
    ).select(
        "total_processed",
        "validated",
        "rejected",
        "anomalies_detected",
        *named_columns(
            rejection_rate=f"coalesce({rounded_ratio('100 * rejected', 'total_processed', 2)}, 0D)",
            anomaly_rate=f"coalesce({rounded_ratio('100 * anomalies_detected', 'validated', 2)}, 0D)",
            validity_score=percent("validated", "total_processed", if_empty=100),
            sender_flag_rate=percent("claimed", "total_processed", if_empty=0),
        ),
    )


def with_registration(readings: DataFrame, customers: DataFrame) -> DataFrame:
    """Add ``registered``: whether the reading's customer exists in the customer table.

    The customer table grows with the number of devices, so Spark decides by its size whether to broadcast
    it; in a shuffle join, adaptive query execution splits skewed partitions.
    """
    registered_df = customers.select("customer_id", *named_columns(registered="true"))
    return readings.join(registered_df, "customer_id", "left").fillna(
        False, ["registered"]
    )


def constraint_violations(readings: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the readings that would violate a table constraint if inserted as is, with all their ``violations``."""
    violation_conditions = {
        "customer_null": "customer_id IS NULL",
        "unknown_customer": "customer_id IS NOT NULL AND NOT registered",
        "heart_rate_null": IS_RATE_MISSING,
        "heart_rate_check": f"NOT {IS_RATE_MISSING} AND NOT ({IS_STORABLE_RATE})",
        "timestamp_unusable": "parsed_time IS NULL",
        "text_too_long": f"length(customer_id) > {MAX_ID_LENGTH} OR length(anomaly_type) > {MAX_TYPE_LENGTH}",
    }
    enriched_df = with_registration(with_parsed_time(readings), customers)
    return filter_without_pushdown(
        enriched_df, any_of(violation_conditions.values())
    ).select("*", *named_columns(violations=all_matching_labels(violation_conditions)))


def with_constraint_violation(
    validated_df: DataFrame, customers: DataFrame
) -> DataFrame:
    """Add ``refusal``: the first table constraint that a structurally valid reading violates, if any."""
    violation = first_matching_label(
        {
            "heart_rate_check": f"NOT ({IS_STORABLE_RATE})",
            "unknown_customer": "NOT registered",
        }
    )
    return with_registration(validated_df, customers).select(
        "*", *named_columns(refusal=f"if(error IS NULL, {violation}, NULL)")
    )


def compute_error_streaks(
    arrivals: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each device's longest and current streak of rejected readings.

    Errors in one streak have the same number of preceding valid readings, which serves as the streak ID
    (gaps and islands).
    """
    flagged_df = validate(arrivals.where(HAS_DEVICE), settings).select(
        "customer_id", *ARRIVAL_ORDER, *named_columns(is_error="error IS NOT NULL")
    )
    streaks = (
        Sequences(flagged_df, ["customer_id"], ARRIVAL_ORDER)
        .running(flagged_df, valid_so_far=RunningAggregate("sum", "int(NOT is_error)"))
        .groupBy("customer_id", *named_columns(run="if(is_error, valid_so_far, NULL)"))
        .agg(*named_columns(length="count(*)"))
    )
    streak_length = "if(run IS NULL, 0, length)"
    return streaks.groupBy("customer_id").agg(
        *named_columns(
            readings="sum(length)",
            errors=f"sum({streak_length})",
            longest_streak=f"max({streak_length})",
            current_streak=f"if(max(run) = sum(length) - sum({streak_length}), max_by(length, run), 0)",
        )
    )


def run_metrics(arrivals: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return hourly validation metrics in long format, each with its running total.

    Both windows run over hourly aggregates, partitioned by batch or by metric, and never over raw readings.
    """
    count_exprs = {
        "readings_consumed": "count(*)",
        "readings_valid": "count(*) - count(error)",
        "readings_rejected": "count(error)",
        "anomalies_detected": "count_if(is_anomaly)",
    }
    hourly_df = (
        validate(arrivals, settings)
        .groupBy(
            "batch_id", *named_columns(recorded_at=interval_end("received_at", HOUR))
        )
        .agg(*named_columns(**count_exprs))
        .select(
            "*",
            *named_columns(
                closes="recorded_at = max(recorded_at) OVER (PARTITION BY batch_id)"
            ),
        )
        .groupBy("recorded_at")
        .agg(
            *named_columns(
                **{name: f"sum({name})" for name in count_exprs},
                batches_closed="count_if(closes)",
            )
        )
    )
    metric_structs = (
        record(
            metric_name=quoted(name),
            recorded_at="recorded_at",
            metric_value=f"double({name})",
        )
        for name in [*count_exprs, "batches_closed"]
    )
    return hourly_df.select(explode_structs(metric_structs)).select(
        "*",
        *named_columns(
            running_total="sum(metric_value) OVER (PARTITION BY metric_name ORDER BY recorded_at)"
        ),
    )
