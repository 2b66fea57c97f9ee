"""DuckDB reference query for the quality history of the whole topic."""

from vitalstream.plans.common_sql import VALUE_TEXT, decoded
from vitalstream.plans.quality_sql import SCORED

# Shadow the quality gate's input table with the decoded messages, in batches of 50.
LIVE_QUALITY_HISTORY_STREAM = f"""WITH {decoded("(SELECT DISTINCT * FROM reading_messages)", VALUE_TEXT)},
incoming_readings AS (
    SELECT row_number() OVER (ORDER BY received_at, partition_no, msg_offset) AS arrival_id,
        (arrival_id + 49) // 50 AS batch_id, customer_id, heart_rate::DOUBLE AS heart_rate, reading_time,
        is_anomaly, anomaly_type, received_at
    FROM decoded WHERE decoded),
{SCORED},
per_rule AS (
    SELECT batch_id, list({{'rule_name': rule_name, 'failures': failed}} ORDER BY rule_name) AS rules
    FROM failures GROUP BY batch_id),
per_customer AS (
    SELECT batch_id,
        list({{'customer_id': customer_id, 'failures': failed}} ORDER BY customer_id NULLS FIRST) AS customers
    FROM (SELECT batch_id, customer_id, count(*) AS failed FROM critical WHERE len(critical_rules) > 0 GROUP BY ALL)
    GROUP BY batch_id)
SELECT batch_id AS batch_no, scored.* EXCLUDE (batch_id), coalesce(rules, []) AS rule_failures,
    coalesce(customers, []) AS customer_failures
FROM scored LEFT JOIN per_rule USING (batch_id) LEFT JOIN per_customer USING (batch_id)"""
