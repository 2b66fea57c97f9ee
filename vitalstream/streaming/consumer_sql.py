"""DuckDB reference queries for the consumer's expected output over the whole topic."""

from vitalstream.plans.common_sql import ROUTED, VALUE_TEXT, decoded
from vitalstream.streaming.monitor_sql import DEVICE_MONITOR_STREAM

INGEST_READINGS_STREAM = f"""WITH {ROUTED}
SELECT partition_no, msg_offset, route, customer_id, heart_rate::INT AS heart_rate, reading_ts, is_anomaly, anomaly_type
FROM routed WHERE route = 'stored'
UNION ALL
SELECT partition_no, msg_offset, route, NULL, NULL, NULL, NULL, NULL FROM routed WHERE route <> 'stored'"""

# Shadow the monitor's input table with the decoded messages, deriving each id from the partition and offset.
MONITORED_INGEST_STREAM = f"""WITH {decoded("(SELECT DISTINCT * FROM reading_messages)", VALUE_TEXT)},
incoming_readings AS (
    SELECT (1::BIGINT << 61) + (partition_no::BIGINT << 48) + msg_offset AS arrival_id, customer_id,
        heart_rate::DOUBLE AS heart_rate, is_anomaly, received_at
    FROM decoded WHERE decoded)
FROM ({DEVICE_MONITOR_STREAM})"""
