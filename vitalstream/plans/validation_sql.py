"""Structural validation queries in DuckDB SQL."""

from vitalstream.plans.common_sql import (
    ARRIVALS,
    IS_REGISTERED,
    parse_iso_timestamp,
    rounded_ratio_sql,
    count_where,
    validated,
)

_VALIDATED = f"{ARRIVALS}, {validated('arrivals')}"
_VALID_COUNT = count_where("error IS NULL")

VALIDATE_READINGS = f"WITH {_VALIDATED} SELECT arrival_id, error, reading_ts, is_anomaly, anomaly_type FROM validated"

VALIDATOR_STATS = f"""WITH {_VALIDATED}
SELECT count(*) AS total_processed, {_VALID_COUNT} AS validated, count(error) AS rejected,
    {count_where("is_anomaly")} AS anomalies_detected,
    coalesce({rounded_ratio_sql("100 * count(error)", "count(*)", 2)}, 0) AS rejection_rate,
    coalesce({rounded_ratio_sql(f"100 * {count_where('is_anomaly')}", _VALID_COUNT, 2)}, 0) AS anomaly_rate,
    coalesce(100 * {_VALID_COUNT} / nullif(count(*), 0), 100) AS validity_score,
    coalesce(100 * {count_where("claimed_anomaly")} / nullif(count(*), 0), 0) AS sender_flag_rate
FROM validated"""

CONSTRAINT_VIOLATIONS = f"""WITH {ARRIVALS},
checked AS (
    SELECT arrival_id, customer_id, [
        if(customer_id IS NULL, 'customer_null', NULL),
        if(customer_id IS NOT NULL AND NOT {IS_REGISTERED}, 'unknown_customer', NULL),
        if(heart_rate IS NULL, 'heart_rate_null', NULL),
        if(heart_rate <= 0 OR heart_rate >= 300, 'heart_rate_check', NULL),
        if({parse_iso_timestamp("reading_time")} IS NULL, 'timestamp_unusable', NULL),
        if(length(customer_id) > 50 OR length(anomaly_type) > 20, 'text_too_long', NULL)] AS found
    FROM arrivals)
SELECT arrival_id, customer_id, [name FOR name IN found IF name IS NOT NULL] AS violations
FROM checked WHERE len(violations) > 0"""

CONSECUTIVE_ERRORS = f"""WITH {_VALIDATED},
numbered AS (
    SELECT customer_id, error, row_number() OVER (PARTITION BY customer_id ORDER BY received_at, arrival_id) AS place
    FROM validated WHERE customer_id <> ''),
streaks AS (
    SELECT *, place - max(if(error IS NULL, place, 0)) OVER (PARTITION BY customer_id ORDER BY place) AS streak
    FROM numbered)
SELECT customer_id, count(*) AS readings, count(error) AS errors, max(streak) AS longest_streak,
    arg_max(streak, place) AS current_streak
FROM streaks GROUP BY customer_id"""

RECORD_RUN_METRICS = f"""WITH {_VALIDATED},
hours AS (
    SELECT date_trunc('hour', received_at) + INTERVAL 1 HOUR AS recorded_at, count(*) AS readings_consumed,
        {_VALID_COUNT} AS readings_valid, count(error) AS readings_rejected, {count_where("is_anomaly")} AS anomalies_detected,
        count(DISTINCT batch_id) FILTER (received_at = closed_at) AS batches_closed
    FROM (SELECT *, max(received_at) OVER (PARTITION BY batch_id) AS closed_at FROM validated) GROUP BY recorded_at)
SELECT metric_name, recorded_at, figure::DOUBLE AS metric_value,
    (sum(figure) OVER (PARTITION BY metric_name ORDER BY recorded_at))::DOUBLE AS running_total
FROM (UNPIVOT hours ON COLUMNS(* EXCLUDE (recorded_at)) INTO NAME metric_name VALUE figure)"""

# The job's output, excluding the generated reading IDs, which are arbitrary.
APPENDED_READINGS = f"""WITH {_VALIDATED}
SELECT arrival_id, customer_id, heart_rate::INT AS heart_rate, reading_ts, is_anomaly, anomaly_type,
    received_at AS ingested_at, is_anomaly::BIGINT AS log_entries
FROM validated WHERE error IS NULL AND heart_rate < 300 AND {IS_REGISTERED}"""
