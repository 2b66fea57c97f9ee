"""DuckDB SQL for the expected final output of the device monitoring stream."""

from vitalstream.plans.devices_sql import EDGE_EVENTS

DEVICE_MONITOR_STREAM = f"""WITH RECURSIVE {EDGE_EVENTS},
candidates AS (
    FROM events QUALIFY arrival_id = min(arrival_id) OVER (PARTITION BY customer_id, event_type, event_at)),
successors AS MATERIALIZED (
    SELECT this.customer_id, this.event_type, this.event_at, later.event_at AS next_at
    FROM candidates this ASOF JOIN candidates later ON this.customer_id = later.customer_id
        AND this.event_type = later.event_type AND this.event_at + INTERVAL 300 SECOND <= later.event_at),
sent AS (
    SELECT customer_id, event_type, min(event_at) AS event_at FROM candidates GROUP BY ALL
    UNION ALL
    SELECT customer_id, event_type, next_at FROM sent JOIN successors USING (customer_id, event_type, event_at))
SELECT customer_id, event_type, event_at, arrival_id, amount, severity, severity = 'critical' AS by_email
FROM sent JOIN candidates USING (customer_id, event_type, event_at)"""

# Alert header fields only; message bodies and payloads are excluded.
ALERT_HEADERS = f"""
SELECT customer_id, event_type, event_at, severity,
    CASE event_type WHEN 'spike' THEN 'Sudden Spike Detected' WHEN 'sustained' THEN 'Sustained Anomalies'
        WHEN 'delay' THEN 'Device Delay' ELSE 'Device Failure' END || ' – ' || customer_id AS title,
    if(severity = 'critical', '#ff0000', '#ffaa00') AS color
FROM ({DEVICE_MONITOR_STREAM})"""
