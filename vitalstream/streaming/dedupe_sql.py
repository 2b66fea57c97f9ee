"""DuckDB reference query for the deduplicated readings."""

from vitalstream.plans.common_sql import ARRIVALS

DEDUPE_READINGS_STREAM = f"""WITH {ARRIVALS}
SELECT arrival_id, customer_id, heart_rate, reading_time, received_at FROM arrivals
QUALIFY (lag(received_at) OVER (PARTITION BY customer_id, heart_rate, reading_time ORDER BY received_at, arrival_id)
    >= received_at - INTERVAL 300 SECOND) IS NOT true"""
