"""DuckDB SQL equivalents of the plans that publish to and audit the readings topic."""

from vitalstream.plans.common_sql import (
    ARRIVALS,
    MESSAGES,
    ROUTED,
    VALUE_TEXT,
    decoded,
    routed_cte,
    count_where,
)

_DECODED = f"{MESSAGES}, {decoded('messages', VALUE_TEXT)}"

DECODE_MESSAGES = f"""WITH {_DECODED}
SELECT partition_no, msg_offset, decoded, customer_id, heart_rate, reading_time, is_anomaly, anomaly_type
FROM decoded"""

# Dead-letter records for undecodable messages, excluding the error text and envelope.
UNDECODABLE_MESSAGES = f"""WITH {_DECODED}
SELECT partition_no AS original_partition, msg_offset AS original_offset, lower(hex(msg_key)) AS key_hex,
    coalesce({VALUE_TEXT}, lower(hex(msg_value))) AS original_value, received_at AS failed_at, 0 AS retry_count
FROM decoded WHERE NOT decoded"""

REJECTIONS_BY_REASON = f"""WITH {ROUTED}
SELECT route, CASE route WHEN 'deserialization_error' THEN 'undecodable'
        WHEN 'dq_validation' THEN array_to_string(critical_rules, ', ')
        ELSE if(heart_rate = 300, 'heart_rate_check', 'unknown_customer') END AS reason,
    count(*) AS messages, 100 * count(*) / (SELECT count(*) FROM messages) AS percent_of_all,
    min(received_at) AS first_seen, max(received_at) AS last_seen
FROM routed WHERE route <> 'stored' GROUP BY route, reason"""

STAGE_COUNTS = f"""WITH {ROUTED},
by_key AS (SELECT coalesce(try(decode(msg_key)), '') AS id, count(*) AS produced FROM messages GROUP BY id),
by_value AS (
    SELECT coalesce(customer_id, '') AS id, count(*) AS consumed, {count_where("route = 'stored'")} AS persisted
    FROM routed WHERE decoded GROUP BY id)
SELECT id AS customer_id, coalesce(produced, 0) AS produced, coalesce(consumed, 0) AS consumed,
    coalesce(persisted, 0) AS persisted
FROM by_key FULL JOIN by_value USING (id)"""

# Expected result of reading the published messages back, excluding the partition and raw JSON payload.
PUBLISHED_FIELDS = """
SELECT arrival_id, customer_id AS msg_key, if(isfinite(heart_rate), heart_rate, NULL) AS heart_rate,
    reading_time, is_anomaly, anomaly_type
FROM incoming_readings WHERE customer_id IS NOT NULL"""

PUBLISH_AND_INGEST_RUN = f"""WITH {ARRIVALS},
topic AS (
    SELECT received_at, json_object('customer_id', customer_id,
        'heart_rate', if(isfinite(heart_rate), heart_rate, NULL),
        'timestamp', reading_time, 'is_anomaly', is_anomaly, 'anomaly_type', anomaly_type)::VARCHAR AS message
    FROM arrivals WHERE customer_id IS NOT NULL),
{routed_cte("topic", "message")}
SELECT (SELECT count(*) FROM arrivals) AS offered, count(*) AS published, {count_where("decoded")} AS consumed,
    {count_where("NOT decoded")} AS undecodable, {count_where("route = 'dq_validation'")} AS quality_failed,
    {count_where("route = 'db_persist_error'")} AS persist_failed, {count_where("route = 'stored'")} AS stored,
    {count_where("route = 'stored' AND is_anomaly")} AS anomalies
FROM routed"""
