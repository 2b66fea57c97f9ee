"""DuckDB SQL equivalents of the device health and heart-rate event jobs."""

from vitalstream.plans.common_sql import (
    ARRIVALS,
    READINGS,
    seconds,
    generate_ticks,
    generate_window_ends,
)

_READING_GAPS = f"""{READINGS},
silences AS (
    SELECT customer_id, reading_ts AS last_seen, max(reading_ts) OVER () AS now,
        lead(reading_ts) OVER (PARTITION BY customer_id ORDER BY reading_ts) AS next_seen
    FROM (SELECT DISTINCT customer_id, reading_ts FROM readings)),
phases AS (
    SELECT customer_id, status, last_seen + to_seconds(from_sec) AS from_ts,
        least(last_seen + to_seconds(until_sec), next_seen) AS until_ts, now
    FROM (
        SELECT *, unnest(['ACTIVE', 'DELAYED', 'FAILED']) AS status, unnest([0, 30, 120]) AS from_sec,
            unnest([30, 120, NULL]) AS until_sec
        FROM silences))"""

_SPIKES = f"""{READINGS},
spikes AS (
    SELECT reading_id, customer_id, reading_ts,
        lag(heart_rate) OVER (PARTITION BY customer_id ORDER BY reading_ts, reading_id) AS previous_rate,
        heart_rate, heart_rate - previous_rate AS delta, if(delta > 0, 'up', 'down') AS direction
    FROM readings QUALIFY abs(delta) >= 40)"""

DEVICE_STATUS = f"""WITH {READINGS}
SELECT *, CASE WHEN silent_sec >= 120 THEN 'FAILED' WHEN silent_sec >= 30 THEN 'DELAYED' ELSE 'ACTIVE' END AS status
FROM (
    SELECT customer_id, max(reading_ts) AS last_seen,
        {seconds("max(reading_ts)", "max(max(reading_ts)) OVER ()")} AS silent_sec
    FROM readings GROUP BY customer_id)"""

DEVICE_FAILURE_EPISODES = f"""WITH {_READING_GAPS}
SELECT customer_id, last_seen, row_number() OVER (PARTITION BY customer_id ORDER BY last_seen) AS failure_no,
    last_seen + INTERVAL 120 SECOND AS failed_at, next_seen AS recovered_at,
    {seconds("last_seen", "coalesce(next_seen, now)")} AS silent_sec
FROM silences WHERE silent_sec >= 120"""

DEVICE_DELAY_CHECKS = f"""WITH {_READING_GAPS},
counted AS (
    SELECT customer_id, status, greatest(0, date_diff('second',
        time_bucket(INTERVAL 15 SECOND, from_ts - INTERVAL 1 MICROSECOND),
        time_bucket(INTERVAL 15 SECOND, least(until_ts - INTERVAL 1 MICROSECOND, now))) // 15) AS found
    FROM phases)
SELECT customer_id, sum(found)::BIGINT AS checks,
    (sum(found) FILTER (status = 'DELAYED'))::BIGINT AS delayed_checks,
    (sum(found) FILTER (status = 'FAILED'))::BIGINT AS failed_checks
FROM counted GROUP BY customer_id"""

DEVICE_STATUS_TIMELINE = f"""WITH {_READING_GAPS},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY from_ts)
        - row_number() OVER (PARTITION BY customer_id, status ORDER BY from_ts) AS island
    FROM phases WHERE from_ts < least(until_ts, now))
SELECT customer_id, min(from_ts) AS from_ts, max(least(until_ts, now)) AS to_ts, status
FROM numbered GROUP BY customer_id, status, island"""

HEART_RATE_SPIKES = f"WITH {_SPIKES} SELECT * FROM spikes"

SPIKE_STORMS = f"""WITH {_SPIKES}
SELECT customer_id, direction, window_end, count(*) AS spikes, count(*) / 5 AS per_minute, count(*) > 3 AS is_storm
FROM (SELECT *, {generate_window_ends("reading_ts")} AS window_end FROM spikes) GROUP BY ALL"""

SUSTAINED_ANOMALIES = f"""WITH {READINGS}, anomalies AS (FROM readings WHERE is_anomaly)
SELECT this.reading_id, this.customer_id, this.reading_ts, count(*) AS anomaly_count,
    min(other.reading_ts) AS first_anomaly_ts
FROM anomalies this JOIN anomalies other ON other.customer_id = this.customer_id
    AND other.reading_ts > this.reading_ts - INTERVAL 600 SECOND
    AND (other.reading_ts, other.reading_id) <= (this.reading_ts, this.reading_id)
GROUP BY ALL HAVING count(*) >= 5"""

EDGE_EVENTS = f"""{ARRIVALS},
heard AS (
    SELECT *, lag(heart_rate IGNORE NULLS) OVER in_order AS previous_rate, lead(received_at) OVER in_order AS next_at
    FROM arrivals WHERE customer_id <> ''
    WINDOW in_order AS (PARTITION BY customer_id ORDER BY received_at, arrival_id)),
checks AS (
    SELECT *, {seconds("received_at", "check_at")} AS silence
    FROM (SELECT *, {generate_ticks("received_at", "received_at + INTERVAL 135 SECOND", 15)} AS check_at FROM heard)
    WHERE (next_at IS NULL OR check_at < next_at) AND check_at <= (SELECT max(received_at) FROM arrivals)),
events AS (
    SELECT *, if(event_type IN ('sustained', 'failure'), 'critical', 'warning') AS severity
    FROM (
        SELECT arrival_id, 'spike' AS event_type, received_at AS event_at, customer_id,
            heart_rate - previous_rate AS amount
        FROM heard WHERE abs(amount) >= 40 AND NOT isnan(amount)
        UNION ALL
        SELECT this.arrival_id, 'sustained', this.received_at, this.customer_id, count(*)
        FROM heard this JOIN heard other ON other.customer_id = this.customer_id
            AND other.received_at > this.received_at - INTERVAL 600 SECOND
            AND (other.received_at, other.arrival_id) <= (this.received_at, this.arrival_id)
        WHERE this.is_anomaly AND other.is_anomaly GROUP BY ALL HAVING count(*) >= 5
        UNION ALL
        SELECT arrival_id, 'delay', check_at, customer_id, silence FROM checks WHERE silence >= 30 AND silence < 120
        UNION ALL
        SELECT arrival_id, 'failure', min(check_at), customer_id, min(silence) FROM checks WHERE silence >= 120
        GROUP BY ALL))"""

EDGE_EVENT_LOG = f"WITH {EDGE_EVENTS} SELECT * FROM events"
