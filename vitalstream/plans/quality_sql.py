"""DuckDB SQL equivalents of the data quality plans."""

from vitalstream.plans.common_sql import ARRIVALS, critical, count_where, generate_ticks

RULE_CATALOGUE = """catalogue(rule_name, dimension, severity, row_level) AS (VALUES
    ('customer_id_not_null', 'completeness', 'critical', true),
    ('heart_rate_not_null', 'completeness', 'critical', true),
    ('timestamp_not_null', 'completeness', 'critical', true),
    ('required_columns_exist', 'completeness', 'critical', false),
    ('customer_id_format', 'validity', 'critical', true),
    ('heart_rate_in_range', 'validity', 'critical', true),
    ('heart_rate_is_integer', 'validity', 'critical', true),
    ('anomaly_type_valid_set', 'validity', 'warning', true),
    ('is_anomaly_is_boolean', 'validity', 'warning', true),
    ('timestamp_parseable', 'validity', 'critical', true),
    ('anomaly_flag_type_agreement', 'consistency', 'warning', true),
    ('normal_flag_type_agreement', 'consistency', 'warning', true),
    ('anomaly_type_threshold_consistency', 'consistency', 'warning', true),
    ('timestamp_not_future', 'timeliness', 'critical', true),
    ('timestamp_not_stale', 'timeliness', 'warning', true),
    ('no_exact_duplicates', 'uniqueness', 'warning', true),
    ('heart_rate_mean_in_range', 'statistical', 'warning', false),
    ('heart_rate_stdev_bounded', 'statistical', 'warning', false),
    ('anomaly_rate_bounded', 'statistical', 'warning', false),
    ('heart_rate_no_excessive_nulls', 'statistical', 'warning', false))"""

_CHECKED = f"""{ARRIVALS}, {critical("arrivals")}, {RULE_CATALOGUE},
warned AS (
    SELECT *, [
        if(anomaly_type NOT IN ('HIGH', 'LOW'), 'anomaly_type_valid_set', NULL),
        if(is_anomaly IS NULL, 'is_anomaly_is_boolean', NULL),
        if(is_anomaly AND anomaly_type IS NULL, 'anomaly_flag_type_agreement', NULL),
        if(NOT is_anomaly AND anomaly_type IS NOT NULL, 'normal_flag_type_agreement', NULL),
        if(is_anomaly AND coalesce(anomaly_type, '') <> CASE WHEN heart_rate < 50 THEN 'LOW'
            WHEN heart_rate > 150 THEN 'HIGH' END, 'anomaly_type_threshold_consistency', NULL),
        if(measured_at < received_at - INTERVAL 300 SECOND, 'timestamp_not_stale', NULL),
        if(arrival_id > min(arrival_id) OVER (PARTITION BY batch_id, customer_id, reading_time, heart_rate),
            'no_exact_duplicates', NULL)] AS warnings
    FROM critical),
checked AS (SELECT *, [name FOR name IN warnings IF name IS NOT NULL] AS warning_rules FROM warned),
row_verdicts AS (SELECT arrival_id, batch_id, unnest(critical_rules || warning_rules) AS rule_name FROM checked),
row_failures AS (
    SELECT arrival_id, list(rule_name ORDER BY rule_name) AS failed_rules,
        list(DISTINCT dimension ORDER BY dimension) AS failed_dimensions, min(severity) AS severity,
        bool_and(dimension = 'consistency') AS retryable
    FROM row_verdicts JOIN catalogue USING (rule_name) GROUP BY arrival_id),
batches AS (
    SELECT batch_id, max(received_at) AS taken_at, count(*) AS batch_size,
        {count_where("len(critical_rules) > 0")} AS rows_failed, avg(heart_rate) AS mean, stddev_samp(heart_rate) AS spread,
        100 * {count_where("is_anomaly")} / count(*) AS flagged, 100 * count(heart_rate) / count(*) AS rated
    FROM critical GROUP BY batch_id),
batch_verdicts AS (
    SELECT batch_id, batch_size,
        unnest(['required_columns_exist', 'heart_rate_mean_in_range', 'heart_rate_stdev_bounded',
            'anomaly_rate_bounded', 'heart_rate_no_excessive_nulls']) AS rule_name,
        unnest([0, mean, spread, flagged, rated]) AS observed,
        unnest([true, mean BETWEEN 40 AND 160, spread <= 60 + 1e-10, flagged <= 30, rated >= 95]) IS NOT false AS passed
    FROM batches),
failures AS (
    SELECT batch_id, rule_name, count(*) AS failed FROM row_verdicts GROUP BY ALL
    UNION ALL SELECT batch_id, rule_name, batch_size FROM batch_verdicts WHERE NOT passed)"""

QUALITY_CRITICAL_ROWS = f"""WITH {_CHECKED}
SELECT arrival_id, batch_id, critical_rules AS failed_rules FROM critical WHERE len(critical_rules) > 0"""

QUALITY_WARNING_ROWS = f"""WITH {_CHECKED}
SELECT arrival_id, batch_id, warning_rules AS failed_rules FROM checked WHERE len(warning_rules) > 0"""

QUALITY_BATCH_CHECKS = (
    f"WITH {_CHECKED} SELECT batch_id, rule_name, observed, passed FROM batch_verdicts"
)

# Row-level failures, excluding the failure reason text.
FAILURES_PER_ROW = f"WITH {_CHECKED} SELECT * FROM row_failures"

# Dead-letter records for data quality failures, excluding the message envelope.
REJECTED_READINGS = f"""WITH {_CHECKED}
SELECT arrival_id, 'dq_validation: ' || array_to_string(failed_rules, ', ') AS failure_reason, failed_dimensions,
    received_at AS failed_at
FROM row_failures JOIN arrivals USING (arrival_id) WHERE severity = 'critical'"""

QUALITY_RULE_RESULTS = f"""WITH {_CHECKED},
counted AS (
    SELECT catalogue.*, (SELECT count(*) FROM arrivals) AS total_rows,
        coalesce(sum(failed), 0)::BIGINT AS fail_count, count(batch_id) AS batches_failed
    FROM catalogue LEFT JOIN failures USING (rule_name) GROUP BY rule_name, dimension, severity, row_level)
SELECT rule_name, dimension, severity, row_level, dimension = 'consistency' AS retryable, total_rows,
    total_rows - fail_count AS pass_count, fail_count, batches_failed, fail_count = 0 AS passed
FROM counted"""

QUALITY_CIRCUIT_BREAKER = f"""WITH {_CHECKED}, tripped AS (FROM batches WHERE 2 * rows_failed >= batch_size)
SELECT batch_id, taken_at AS tripped_at, batch_size, rows_failed, rows_failed / batch_size AS fail_share,
    (SELECT count(*) FROM tripped other
     WHERE other.taken_at <= this.taken_at AND other.taken_at > this.taken_at - INTERVAL 1 HOUR) AS trips_last_hour
FROM tripped this"""


def _count_critical_failures_sql(dimension: str) -> str:
    return (
        count_where(f"severity = 'critical' AND '{dimension}' IN failed_dimensions")
        + f" AS failed_{dimension}"
    )


QUALITY_QUARANTINE_TOTALS = f"""WITH {_CHECKED}
SELECT count(*) AS total_validated, {count_where("severity IS DISTINCT FROM 'critical'")} AS total_passed,
    {count_where("severity = 'critical'")} AS total_failed,
    coalesce(100 * total_passed / nullif(total_validated, 0), 100) AS pass_rate,
    {count_where("NOT retryable")} AS quarantined, {_count_critical_failures_sql("completeness")}, {_count_critical_failures_sql("validity")},
    {_count_critical_failures_sql("consistency")}, {_count_critical_failures_sql("timeliness")}, {_count_critical_failures_sql("uniqueness")}
FROM arrivals LEFT JOIN row_failures USING (arrival_id)"""


def _score(dimension: str, rule_count: int) -> str:
    fail_count_sql = f"coalesce(sum(failed) FILTER (dimension = '{dimension}'), 0)"
    return f"100 * (1 - {fail_count_sql} / ({rule_count} * batch_size)) AS {dimension}"


SCORED = f"""{_CHECKED},
scored AS (
    SELECT *, 0.25 * (completeness + validity) + 0.15 * (consistency + timeliness) + 0.1 * (uniqueness + statistical)
        AS overall_score
    FROM (
        SELECT batch_id, taken_at, batch_size, batch_size - rows_failed AS rows_passed, rows_failed,
            2 * rows_failed >= batch_size AS breaker_tripped, {_score("completeness", 4)}, {_score("validity", 6)},
            {_score("consistency", 3)}, {_score("timeliness", 2)}, {_score("uniqueness", 1)}, {_score("statistical", 4)}
        FROM batches LEFT JOIN (FROM failures JOIN catalogue USING (rule_name)) USING (batch_id)
        GROUP BY batch_id, taken_at, batch_size, rows_failed))"""

QUALITY_GATE = f"WITH {SCORED} SELECT * FROM scored"

QUALITY_METRIC_SERIES = f"""WITH {SCORED},
scrapes AS (SELECT *, {generate_ticks("taken_at", "taken_at + to_microseconds(14999999)", 15)} AS sampled_at FROM scored),
gains(batch_id, metric_name, rule_name, dimension, gain) AS (
    SELECT batch_id, 'rows_passed_total', '', '', rows_passed FROM scored
    UNION ALL SELECT batch_id, 'breaker_trips_total', '', '', breaker_tripped::INT FROM scored
    UNION ALL SELECT batch_id, 'quarantined_total', '', '', (retryable IS false)::INT
        FROM arrivals LEFT JOIN row_failures USING (arrival_id)
    UNION ALL SELECT batch_id, 'rows_failed_total', '', unnest(failed_dimensions), 1
        FROM arrivals JOIN row_failures USING (arrival_id) WHERE severity = 'critical'
    UNION ALL SELECT batch_id, 'rule_failures_total', rule_name, dimension, failed
        FROM failures JOIN catalogue USING (rule_name)),
gained AS (
    SELECT metric_name, rule_name, dimension, sampled_at, sum(gain) AS gain
    FROM gains JOIN scrapes USING (batch_id) GROUP BY ALL)
SELECT metric_name, rule_name, dimension, sampled_at,
    (sum(gain) OVER (PARTITION BY metric_name, rule_name, dimension ORDER BY sampled_at))::DOUBLE AS metric_value
FROM (SELECT DISTINCT metric_name, rule_name, dimension FROM gained)
    CROSS JOIN (SELECT DISTINCT sampled_at FROM scrapes)
    LEFT JOIN gained USING (metric_name, rule_name, dimension, sampled_at)
QUALIFY metric_value IS NOT NULL
UNION ALL
SELECT unnest(['overall', 'completeness', 'validity', 'consistency', 'timeliness']) || '_score', '', '', sampled_at,
    unnest([overall_score, completeness, validity, consistency, timeliness])
FROM (SELECT DISTINCT ON (sampled_at) * FROM scrapes ORDER BY taken_at DESC, batch_id DESC)"""

CUSTOM_RULE_RESULTS = f"""WITH {ARRIVALS},
usable AS MATERIALIZED (
    FROM custom_rules WHERE CASE
        WHEN check_kind = 'not_null' THEN target_field IN ('arrival_id', 'batch_id', 'customer_id', 'heart_rate',
            'reading_time', 'is_anomaly', 'anomaly_type', 'received_at')
        WHEN check_kind IN ('between', 'mean_between', 'stdev_between') THEN target_field = 'heart_rate'
        WHEN target_field IN ('customer_id', 'reading_time', 'anomaly_type')
        THEN check_kind = 'in_set' AND allowed_values IS NOT NULL
            OR check_kind = 'regex' AND try(regexp_matches('', regex_text)) IS NOT NULL END),
cells AS (
    FROM (SELECT batch_id AS batch, heart_rate AS rate, COLUMNS(*)::VARCHAR FROM arrivals)
    UNPIVOT INCLUDE NULLS (cell FOR target_field IN (COLUMNS(* EXCLUDE (batch, rate))))),
measured AS (
    SELECT rule_name, check_kind, min_value, max_value, mostly_percent, batch,
        if(check_kind = 'not_null', count(*), count(cell)) AS checked,
        count(*) FILTER (CASE check_kind WHEN 'not_null' THEN cell IS NULL
            WHEN 'between' THEN rate < min_value OR rate > max_value
            WHEN 'in_set' THEN NOT list_contains(allowed_values, cell)
            WHEN 'regex' THEN NOT regexp_matches(cell, regex_text) END) AS failed,
        CASE check_kind WHEN 'mean_between' THEN avg(rate) WHEN 'stdev_between' THEN stddev_samp(rate) END AS statistic
    FROM usable JOIN cells USING (target_field)
    GROUP BY rule_name, check_kind, min_value, max_value, mostly_percent, batch),
judged AS (
    SELECT *, coalesce(statistic < min_value - 1e-10 OR statistic > max_value + 1e-10, false) AS out_of_bounds
    FROM measured),
totals AS (
    SELECT rule_name, coalesce(sum(checked), 0)::BIGINT AS rows_checked,
        coalesce(sum(if(out_of_bounds, checked, failed)), 0)::BIGINT AS rows_failed,
        {count_where("out_of_bounds OR 100 * (checked - failed) < coalesce(judged.mostly_percent, 100) * checked")}
            AS batches_failed
    FROM usable LEFT JOIN judged USING (rule_name) GROUP BY rule_name)
SELECT rule_name, rule_dimension, severity, rows_checked, rows_failed, batches_failed
FROM custom_rules LEFT JOIN totals USING (rule_name) WHERE is_enabled"""
