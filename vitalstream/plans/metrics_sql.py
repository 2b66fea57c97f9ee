"""DuckDB SQL equivalents of the queries over scraped metrics."""

from vitalstream.plans.common_sql import (
    ARRIVALS,
    SAMPLES,
    seconds,
    count_where,
    generate_ticks,
    generate_window_ends,
)
from vitalstream.plans.quality_sql import RULE_CATALOGUE

# DuckDB drops a filter on isnan() when the Parquet statistics, which ignore NaN, show only numbers.
_IS_NOT_STALE = "metric_value::VARCHAR NOT LIKE '%nan'"

COUNTER_DELTAS = f"""{SAMPLES},
steps AS (
    SELECT *, CASE WHEN before IS NULL THEN 0 WHEN metric_value < before THEN metric_value
        ELSE metric_value - before END AS step
    FROM (
        SELECT *, lag(metric_value) OVER (
            PARTITION BY instance_name, metric_name, customer_id, label_value ORDER BY sampled_at) AS before
        FROM samples WHERE {_IS_NOT_STALE}))"""
_WINDOWED_DELTAS = f"{COUNTER_DELTAS}, windowed AS (SELECT *, {generate_window_ends('sampled_at')} AS window_end FROM steps)"


def build_quantiles_query(source: str, group_keys: str) -> str:
    """Build a query for the p50, p95 and p99 of the histograms in ``source``, whose rows are windowed counter deltas."""

    def quantile_sql(percentile: int) -> str:
        interpolated_expr = f"edge_below + (edge - edge_below) * (observations * {percentile} / 100 - below) / (reached - below)"
        quantile_expr = (
            f"first(if(isinf(edge), edge_below, {interpolated_expr}) ORDER BY edge)"
        )
        return f"{quantile_expr} FILTER (100 * reached >= {percentile} * observations) AS p{percentile}"

    return rf"""WITH
edges AS (
    SELECT {group_keys}, if(label_value = '+Inf', 'inf'::DOUBLE, try_cast(label_value AS DOUBLE)) AS edge, sum(step) AS seen
    FROM {source} WHERE suffix(metric_name, '_bucket') AND regexp_full_match(label_value, '[0-9.eE+-]+|\+Inf')
    GROUP BY ALL HAVING edge IS NOT NULL),
raised AS (SELECT *, max(seen) OVER (PARTITION BY {group_keys} ORDER BY edge) AS reached FROM edges),
paired AS (
    SELECT *, lag(reached, 1, 0) OVER rising AS below, lag(edge, 1, 0) OVER rising AS edge_below,
        max(reached) FILTER (isinf(edge)) OVER (PARTITION BY {group_keys}) AS observations
    FROM raised WINDOW rising AS (PARTITION BY {group_keys} ORDER BY edge))
SELECT {group_keys}, observations, {quantile_sql(50)}, {quantile_sql(95)}, {quantile_sql(99)}
FROM paired WHERE observations > 0 GROUP BY {group_keys}, observations HAVING bool_or(isfinite(edge))"""


COUNTER_RATES = f"""WITH {_WINDOWED_DELTAS}
SELECT instance_name, metric_name, customer_id, label_value, window_end, sum(step) AS increase,
    sum(step) / 300 AS per_second
FROM windowed WHERE suffix(metric_name, '_total') GROUP BY ALL"""

COUNTER_TOTALS = f"""WITH {COUNTER_DELTAS}
SELECT metric_name, label_value, {count_where("is_newest")} AS series_count,
    sum(metric_value) FILTER (is_newest) AS current_total,
    {count_where("metric_value < before")} AS restarts, sum(step) AS total_increase
FROM (
    SELECT *, sampled_at = max(sampled_at) OVER (PARTITION BY instance_name, metric_name, customer_id, label_value)
        AS is_newest
    FROM steps WHERE suffix(metric_name, '_total'))
GROUP BY ALL"""

TOP_RULE_FAILURE_RATES = f"""WITH {_WINDOWED_DELTAS}, {RULE_CATALOGUE},
rates AS (
    SELECT window_end, label_value AS rule_name, coalesce(dimension, 'unknown') AS dimension,
        sum(step) / 300 AS per_second
    FROM windowed LEFT JOIN catalogue ON rule_name = label_value WHERE metric_name = 'rule_failures_total'
    GROUP BY 1, 2, 3)
SELECT window_end, rule_name,
    (row_number() OVER (PARTITION BY window_end ORDER BY per_second DESC, rule_name))::INT AS rate_rank,
    per_second, dimension, sum(per_second) OVER (PARTITION BY window_end, dimension) AS dimension_per_second
FROM rates QUALIFY rate_rank <= 10"""

LATENCY_QUANTILES = f"""WITH {_WINDOWED_DELTAS}
SELECT * FROM ({build_quantiles_query('windowed', 'instance_name, metric_name, window_end')})"""

LATENCY_BANDS = f"""
SELECT instance_name, metric_name,
    CASE WHEN metric_name = 'processing_seconds_bucket' THEN if(p95 < 5 - 1e-10, 'green', 'red')
        WHEN p95 < 0.5 - 1e-10 THEN 'green' WHEN p95 < 2 - 1e-10 THEN 'yellow' ELSE 'red' END AS band,
    count(*) AS minutes, max(p95) AS worst_p95, max(window_end) AS last_window_end,
    rank() OVER (PARTITION BY instance_name, metric_name ORDER BY max(window_end) DESC) = 1 AS is_current
FROM ({LATENCY_QUANTILES}) WHERE metric_name IN ('insert_seconds_bucket', 'processing_seconds_bucket')
GROUP BY instance_name, metric_name, band"""

MEAN_LATENCY = f"""WITH {_WINDOWED_DELTAS},
increases AS (SELECT instance_name, metric_name, window_end, sum(step) AS increase FROM windowed GROUP BY ALL)
SELECT instance_name, sums.metric_name[:-5] AS timer_name, window_end, counts.increase AS observations,
    sums.increase / nullif(counts.increase, 0) AS mean_sec
FROM increases sums JOIN increases counts USING (instance_name, window_end)
WHERE suffix(sums.metric_name, '_sum') AND counts.metric_name = timer_name || '_count'"""

GAUGE_BANDS = f"""WITH {SAMPLES},
banded AS (
    SELECT *, CASE
        WHEN metric_name = 'anomaly_percent'
            THEN CASE WHEN metric_value < 5 THEN 'green' WHEN metric_value < 15 THEN 'yellow' ELSE 'red' END
        WHEN metric_value < 80 THEN 'red'
        WHEN metric_value >= 95 THEN 'green'
        WHEN metric_name = 'valid_percent' OR metric_name = 'overall_score' AND metric_value >= 90 THEN 'yellow'
        ELSE 'orange' END AS band
    FROM samples
    WHERE {_IS_NOT_STALE} AND metric_name IN ('overall_score', 'completeness_score', 'validity_score',
        'consistency_score', 'timeliness_score', 'valid_percent', 'anomaly_percent'))
SELECT instance_name, metric_name, band, count(*) AS samples, max(sampled_at) AS last_sampled_at,
    rank() OVER (PARTITION BY instance_name, metric_name ORDER BY max(sampled_at) DESC) = 1 AS is_current
FROM banded GROUP BY instance_name, metric_name, band"""


def _gauge_value_sql(metric_name: str) -> str:
    return f"any_value(metric_value) FILTER (metric_name = '{metric_name}' AND customer_id || label_value = '')"


SYSTEM_HEALTH_REPORT = f"""WITH {SAMPLES},
newest AS (
    SELECT DISTINCT ON (instance_name, metric_name, customer_id, label_value) *
    FROM samples WHERE {_IS_NOT_STALE} ORDER BY sampled_at DESC)
SELECT *, if(producer_up AND consumer_up AND database_up, 'info', 'critical') AS severity
FROM (
    SELECT instance_name, max(sampled_at) AS as_of, coalesce({_gauge_value_sql("producer_connected")}, 0) <> 0 AS producer_up,
        coalesce({_gauge_value_sql("consumer_connected")}, 0) <> 0 AS consumer_up,
        coalesce({_gauge_value_sql("database_connected")}, 0) <> 0 AS database_up,
        {_gauge_value_sql("uptime_seconds")} / 3600 AS uptime_hours, {_gauge_value_sql("consumer_lag")} AS consumer_lag,
        {count_where("metric_name = 'device_status' AND metric_value = 1")} AS active_devices
    FROM newest GROUP BY instance_name)"""


def _format_label_sql(name_expr: str, value_expr: str) -> str:
    escaped_expr = rf"""replace(replace(replace(nullif({value_expr}, ''), '\', '\\'), '"', '\"'), chr(10), '\n')"""
    return f"""{name_expr} || '="' || {escaped_expr} || '"'"""


_LABEL_NAME = """CASE WHEN suffix(metric_name, '_bucket') THEN 'le' ELSE coalesce(MAP {
    'anomalies_total': 'anomaly_type', 'dead_letters_total': 'reason', 'invalid_total': 'error',
    'quality_checks_total': 'result', 'quality_rows_failed_total': 'dimension', 'rejected_total': 'reason',
    'rule_failures_total': 'rule_name', 'spikes_total': 'direction'}[metric_name], 'label') END"""

EXPOSE_METRICS = f"""WITH {SAMPLES}, {RULE_CATALOGUE},
newest AS MATERIALIZED (
    SELECT DISTINCT ON (instance_name, metric_name, customer_id, label_value) * FROM samples ORDER BY sampled_at DESC)
SELECT instance_name, metric_name, customer_id, label_value, sampled_at AS last_sampled_at,
    metric_name || '{{' || concat_ws(',', {_format_label_sql("'instance'", "instance_name")},
        {_format_label_sql("'customer_id'", "customer_id")},
        {_format_label_sql(_LABEL_NAME, "label_value")}, {_format_label_sql("'dimension'", "dimension")}) || '}}' AS series,
    metric_value
FROM newest LEFT JOIN catalogue ON metric_name = 'rule_failures_total' AND label_value = rule_name WHERE {_IS_NOT_STALE}"""

# Only health checks within 135 seconds of an arrival can report a device as active or newly failed.
DEVICE_GAUGE_SERIES = f"""WITH {ARRIVALS},
heard AS (FROM arrivals WHERE customer_id <> ''),
checks AS (
    SELECT customer_id, sampled_at, max(received_at) AS last_seen
    FROM (SELECT *, {generate_ticks("received_at", "received_at + to_microseconds(134999999)", 15)} AS sampled_at FROM heard)
    WHERE sampled_at <= (SELECT max(received_at) FROM arrivals) GROUP BY ALL),
rates AS (
    SELECT customer_id, received_at, arg_max(heart_rate, arrival_id) AS rate
    FROM heard WHERE heart_rate IS NOT NULL GROUP BY ALL)
SELECT checks.customer_id, sampled_at, last_seen, {seconds("last_seen", "sampled_at")} AS device_delay_seconds,
    (device_delay_seconds < 120)::INT AS device_status, rate AS last_heart_rate
FROM checks ASOF LEFT JOIN rates ON checks.customer_id = rates.customer_id AND sampled_at >= received_at"""
