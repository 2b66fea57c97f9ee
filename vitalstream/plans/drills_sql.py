"""DuckDB SQL queries for the expected results of the failure drills."""

from vitalstream.plans.common_sql import (
    MESSAGES,
    ROUTED,
    VALUE_TEXT,
    routed_cte,
    count_where,
)

INGEST_FAIL_OPEN = f"""WITH {MESSAGES}, {routed_cte("messages", VALUE_TEXT, quality_check=False)}
SELECT partition_no, msg_offset, route, if(route = 'validation_error', error, NULL) AS error,
    if(route = 'stored', reading_ts, NULL) AS reading_ts, if(route = 'stored', anomaly_type, NULL) AS anomaly_type
FROM routed"""

INGEST_RESUME_AFTER_STOP = f"""WITH {ROUTED}
SELECT partition_no, received_at::DATE AS received_day, {count_where("route = 'stored'")} AS stored,
    {count_where("route = 'stored' AND is_anomaly")} AS anomalies_logged, {count_where("route <> 'stored'")} AS dead_lettered,
    min(msg_offset) AS first_offset, max(msg_offset) AS last_offset
FROM routed GROUP BY ALL"""
