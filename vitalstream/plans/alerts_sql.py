"""DuckDB SQL equivalents of the alert evaluation and incident jobs."""

from vitalstream.plans.common_sql import FIRINGS, generate_window_ends
from vitalstream.plans.metrics_sql import COUNTER_DELTAS, build_quantiles_query

_NOW = "(SELECT max(sampled_at) FROM samples)"
_SERIES_KEY = "alert_name, instance_name, customer_id, label_value"

# Materialize the joins because DuckDB 2.0 raises an internal error when their result is unnested directly.
_RULE_VALUES = f"""{COUNTER_DELTAS},
own_steps AS MATERIALIZED (FROM steps JOIN alert_rules USING (metric_name)),
other_steps AS MATERIALIZED (
    SELECT alert_name, instance_name, sampled_at, step, window_sec
    FROM steps JOIN alert_rules ON steps.metric_name = other_metric),
seen AS (SELECT *, {generate_window_ends("sampled_at", "window_sec", 15)} AS tick_at FROM own_steps),
pooled AS (SELECT alert_name, instance_name, tick_at, rule_kind, sum(step) / window_sec AS rate FROM seen
    GROUP BY alert_name, instance_name, tick_at, rule_kind, window_sec),
others AS (
    SELECT alert_name, instance_name, tick_at, sum(step) / window_sec AS other_rate
    FROM (SELECT *, {generate_window_ends("sampled_at", "window_sec", 15)} AS tick_at FROM other_steps)
    GROUP BY alert_name, instance_name, tick_at, window_sec),
rule_values AS (
    FROM (
        SELECT {_SERIES_KEY}, tick_at, CASE rule_kind WHEN 'gauge' THEN arg_max(metric_value, sampled_at)
            WHEN 'increase' THEN sum(step) ELSE sum(step) / window_sec END AS rule_value
        FROM seen WHERE rule_kind IN ('gauge', 'increase', 'rate') GROUP BY {_SERIES_KEY}, tick_at, rule_kind, window_sec
        UNION ALL
        SELECT alert_name, instance_name, '', '', tick_at, rate FROM pooled WHERE rule_kind = 'total_rate'
        UNION ALL
        SELECT alert_name, instance_name, '', '', tick_at, 100 * rate / (rate + coalesce(other_rate, 0) + 0.001)
        FROM pooled LEFT JOIN others USING (alert_name, instance_name, tick_at) WHERE rule_kind = 'ratio'
        UNION ALL
        SELECT alert_name, instance_name, '', '', tick_at, p95
        FROM ({build_quantiles_query("(FROM seen WHERE rule_kind = 'p95')", "alert_name, instance_name, tick_at")}))
    WHERE tick_at <= {_NOW})"""

ALERT_RULE_VALUES = f"WITH {_RULE_VALUES} SELECT * FROM rule_values"

EVALUATE_ALERT_RULES = f"""WITH {_RULE_VALUES},
breaches AS (
    SELECT *, tick_at - to_seconds(15 * row_number() OVER (PARTITION BY {_SERIES_KEY} ORDER BY tick_at)) AS run
    FROM rule_values JOIN alert_rules USING (alert_name)
    WHERE comparator = '>' AND rule_value > threshold OR comparator = '<' AND rule_value < threshold
        OR comparator = '==' AND rule_value = threshold),
runs AS (SELECT *, min(tick_at) OVER (PARTITION BY {_SERIES_KEY}, run) AS pending_at FROM breaches)
SELECT {_SERIES_KEY}, pending_at, min(tick_at) AS fired_at,
    if(max(tick_at) + INTERVAL 15 SECOND > {_NOW}, NULL, max(tick_at) + INTERVAL 15 SECOND) AS resolved_at,
    arg_min(rule_value, tick_at) AS fired_value, severity
FROM runs WHERE tick_at >= pending_at + to_seconds(hold_sec) GROUP BY {_SERIES_KEY}, pending_at, severity"""

ALERT_INCIDENTS = f"""WITH {FIRINGS},
lasting AS (FROM firings WHERE ends_at IS NULL OR ends_at > starts_at),
openings AS (
    SELECT DISTINCT alert_name, customer_id, starts_at AS started_at FROM lasting this
    WHERE NOT EXISTS (
        FROM lasting other WHERE other.alert_name = this.alert_name AND other.customer_id = this.customer_id
            AND other.starts_at < this.starts_at AND (other.ends_at IS NULL OR other.ends_at >= this.starts_at)))
SELECT lasting.alert_name, lasting.customer_id, started_at,
    if(count(ends_at) = count(*), max(ends_at), NULL) AS ended_at,
    count(*) AS firings, count(DISTINCT instance_name) AS instances,
    if(bool_or(severity = 'critical'), 'email_and_chat', 'chat') AS receiver
FROM lasting ASOF JOIN openings ON lasting.alert_name = openings.alert_name
    AND lasting.customer_id = openings.customer_id AND starts_at >= started_at
GROUP BY ALL"""
