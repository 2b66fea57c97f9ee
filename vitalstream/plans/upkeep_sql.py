"""DuckDB SQL for the expected results of compacting and repairing the readings table."""

from vitalstream.plans.common_sql import READINGS, count_where

COMPACT_READINGS_TABLE = f"""WITH {READINGS},
loaded AS (
    SELECT *, coalesce(date_trunc('hour', ingested_at)::VARCHAR, 'unknown') AS load_name,
        (ingested_at::DATE = (SELECT max(ingested_at)::DATE FROM readings)) IS true AS recent
    FROM readings)
SELECT reading_ts::DATE AS reading_day, count(DISTINCT load_name) FILTER (NOT recent) AS loads_merged,
    {count_where("NOT recent")} AS compacted_rows, {count_where("recent")} AS recent_rows, count(DISTINCT customer_id) AS customers,
    {count_where("is_anomaly")} AS anomalies, sum(heart_rate)::BIGINT AS heart_rate_sum,
    min(reading_id) AS first_id, max(reading_id) AS last_id
FROM loaded GROUP BY reading_day"""

REPAIR_STORED_READINGS = f"""WITH {READINGS},
flagged AS (SELECT *, CASE WHEN heart_rate < 50 THEN 'LOW' WHEN heart_rate > 150 THEN 'HIGH' END AS kind FROM readings)
SELECT reading_id, customer_id, heart_rate, reading_ts, kind IS NOT NULL AS is_anomaly, kind AS anomaly_type,
    ingested_at,
    count(*) OVER copies - 1 AS copies_removed,
    flagged.is_anomaly IS DISTINCT FROM (kind IS NOT NULL) OR flagged.anomaly_type IS DISTINCT FROM kind AS reflagged,
    (kind IS NOT NULL)::BIGINT AS log_entries
FROM flagged WINDOW copies AS (PARTITION BY customer_id, reading_ts, heart_rate)
QUALIFY reading_id = min(reading_id) OVER copies"""
