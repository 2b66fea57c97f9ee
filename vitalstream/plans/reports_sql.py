"""DuckDB SQL equivalents of the processing reports."""

from vitalstream.plans.common_sql import (
    DEAD_LETTER_RECORDS,
    READINGS,
    seconds,
    count_where,
)
from vitalstream.plans.devices_sql import DEVICE_FAILURE_EPISODES


def _report(group_keys_sql: str) -> str:
    return f"""WITH {READINGS}, {DEAD_LETTER_RECORDS},
counted AS (
    SELECT 'reading' AS kind, coalesce(ingested_at, reading_ts) AS counted_at, is_anomaly,
        1000 * {seconds("reading_ts", "ingested_at")} AS latency
    FROM readings
    UNION ALL SELECT 'letter', logged_at, NULL, NULL FROM records
    UNION ALL SELECT 'failure', failed_at, NULL, NULL FROM ({DEVICE_FAILURE_EPISODES}))
SELECT {group_keys_sql}, {count_where("kind = 'reading'")} AS readings, {count_where("is_anomaly")} AS anomalies,
    {count_where("kind = 'letter'")} AS dead_letter_count, coalesce(avg(latency), 0) AS avg_latency_ms,
    coalesce(100 * {count_where("kind = 'reading'")} / nullif({count_where("kind <> 'failure'")}, 0), 100) AS quality_score,
    {count_where("kind = 'failure'")} AS device_failures
FROM counted GROUP BY ALL"""


DAILY_REPORT = _report("(counted_at + INTERVAL 1 HOUR)::DATE AS report_day")

WEEKLY_REPORT = _report(
    "isoyear(counted_at + INTERVAL 1 HOUR)::INT AS iso_year, week(counted_at + INTERVAL 1 HOUR)::INT AS iso_week"
)

MONTHLY_REPORT = f"""
SELECT month_start, strftime(month_start, '%B %Y') AS month_label, * EXCLUDE (month_start),
    coalesce(100 * anomalies / nullif(readings, 0), 0) AS anomaly_rate,
    CASE WHEN quality_score >= 95 THEN 'green' WHEN quality_score >= 80 THEN 'amber' ELSE 'red' END AS quality_band
FROM ({_report("date_trunc('month', counted_at - INTERVAL 23 HOUR)::DATE AS month_start")})"""
