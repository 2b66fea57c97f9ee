"""DuckDB SQL for the expected final contents of the device status table."""

from vitalstream.plans.common_sql import ARRIVALS, seconds, count_where

DEVICE_STATUS_STREAM = f"""WITH {ARRIVALS},
heard AS (
    SELECT *, heart_rate - lag(heart_rate IGNORE NULLS) OVER in_order AS change,
        {seconds("received_at", "coalesce(lead(received_at) OVER in_order, now)")} AS silence
    FROM (SELECT *, max(received_at) OVER () AS now FROM arrivals) WHERE customer_id <> ''
    WINDOW in_order AS (PARTITION BY customer_id ORDER BY received_at, arrival_id))
SELECT customer_id, max(received_at) AS last_seen,
    CASE WHEN now >= last_seen + INTERVAL 120 SECOND THEN 'FAILED'
        WHEN now >= last_seen + INTERVAL 30 SECOND THEN 'DELAYED' ELSE 'ACTIVE' END AS status,
    {count_where("silence >= 120")} AS failures,
    last(heart_rate ORDER BY received_at, arrival_id) FILTER (heart_rate IS NOT NULL) AS last_heart_rate,
    {count_where("change >= 40 AND NOT isnan(change)")} AS spikes_up, {count_where("change <= -40")} AS spikes_down
FROM heard GROUP BY customer_id, now"""
