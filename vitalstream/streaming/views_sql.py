"""DuckDB SQL for the expected final contents of the streaming materialized views."""

from vitalstream.plans.common_sql import READINGS, count_where, generate_window_ends
from vitalstream.plans.dead_letters_sql import ENVELOPES, REASON_CLASS
from vitalstream.plans.readings_sql import (
    HOURLY_HEART_RATE,
    LATEST_READING_PER_CUSTOMER,
)

HOURLY_HEART_RATE_STREAM = HOURLY_HEART_RATE
LATEST_READING_UPSERT_STREAM = LATEST_READING_PER_CUSTOMER

ANOMALY_FEED_STREAM = f"""WITH {READINGS}
SELECT reading_id, customer_id, customer_name, age, heart_rate,
    if(anomaly_type <> '', anomaly_type, 'UNKNOWN') AS anomaly_type, reading_ts, ingested_at AS detected_at
FROM readings JOIN customer_profiles USING (customer_id) WHERE is_anomaly"""

DEVICE_SESSIONS_STREAM = f"""WITH {READINGS},
openings AS (
    SELECT customer_id, reading_ts AS session_start FROM readings
    QUALIFY (lag(reading_ts) OVER (PARTITION BY customer_id ORDER BY reading_ts) > reading_ts - INTERVAL 120 SECOND)
        IS NOT true)
SELECT readings.customer_id, session_start, max(reading_ts) AS session_end, count(*) AS readings,
    {count_where("is_anomaly")} AS anomalies, avg(heart_rate) AS avg_heart_rate
FROM readings ASOF JOIN openings ON readings.customer_id = openings.customer_id AND reading_ts >= session_start
GROUP BY ALL"""

DLQ_ACCUMULATION_STREAM = f"""WITH {ENVELOPES}
SELECT {REASON_CLASS} AS reason_class, window_end, count(*) AS messages_1h,
    {count_where("logged_at > window_end - INTERVAL 10 MINUTE")} AS messages_10m, count(*) > 50 AS accumulating
FROM (SELECT *, {generate_window_ends("logged_at", 3600, 300)} AS window_end FROM envelopes) GROUP BY reason_class, window_end"""

# Assumes the input is processed as a single batch, so no reading is late.
CLOSED_HOURS_STREAM = f"""FROM ({HOURLY_HEART_RATE})
WHERE hour_start + INTERVAL 73 HOUR <= (SELECT max(ingested_at) AT TIME ZONE 'UTC' FROM stored_readings)"""
