"""DuckDB SQL equivalents of the quality history reports."""

from vitalstream.plans.common_sql import (
    SNAPSHOTS,
    seconds,
    count_where,
    generate_window_ends,
)
from vitalstream.plans.quality_sql import RULE_CATALOGUE

_FAILURES = f"""{SNAPSHOTS},
failures AS (
    SELECT taken_at, 'rule' AS kind, entry.rule_name AS name, coalesce(entry.failures, 0) AS failed
    FROM (SELECT taken_at, unnest(rule_failures) AS entry FROM snapshots)
    UNION ALL
    SELECT taken_at, 'customer', entry.customer_id, coalesce(entry.failures, 0)
    FROM (SELECT taken_at, unnest(customer_failures) AS entry FROM snapshots))"""
_TREND_LABEL = "CASE WHEN trend_delta > 1 THEN 'improving' WHEN trend_delta < -1 THEN 'degrading' ELSE 'stable' END"
_VOLUME_AGGREGATES = """count(*) AS batches, coalesce(sum(batch_size), 0)::BIGINT AS total_rows,
    coalesce(sum(rows_passed), 0)::BIGINT AS rows_passed, coalesce(sum(rows_failed), 0)::BIGINT AS rows_failed"""


def _top_failures_sql(kind: str, limit: int) -> str:
    sorted_failures_expr = "list({'name': name, 'failures': failures} ORDER BY failures DESC, name NULLS FIRST)"
    return f"coalesce(({sorted_failures_expr} FILTER (kind = '{kind}'))[:{limit}], [])"


def _build_period_report_query(
    unit: str, period_hours: int, limit: int, key_columns: str
) -> str:
    period_expr = f"date_trunc('{unit}', taken_at + INTERVAL 1 HOUR)"
    is_second_half = f"taken_at + INTERVAL 1 HOUR >= {period_expr} + INTERVAL {period_hours // 2} HOUR"
    return f"""WITH {_FAILURES},
figures AS (
    SELECT {period_expr} AS period, {_VOLUME_AGGREGATES}, avg(overall_score) AS avg_score,
        coalesce(coalesce(avg(overall_score) FILTER ({is_second_half}), 100) - avg(overall_score) FILTER (NOT {is_second_half}), 0)
            AS trend_delta
    FROM snapshots GROUP BY period),
worst AS (
    SELECT period, {_top_failures_sql("rule", limit)} AS rules, {_top_failures_sql("customer", limit)} AS customers
    FROM (SELECT {period_expr} AS period, kind, name, sum(failed)::BIGINT AS failures FROM failures GROUP BY ALL)
    GROUP BY period)
SELECT {key_columns}, batches, total_rows, rows_passed, rows_failed, avg_score, coalesce(rules, []) AS top_rules,
    coalesce(customers, []) AS top_customers, trend_delta, {_TREND_LABEL} AS trend,
    CASE WHEN avg_score < 80 THEN 'critical' WHEN avg_score < 90 THEN 'warning' ELSE 'info' END AS severity
FROM figures LEFT JOIN worst USING (period)"""


QUALITY_REPORT_DAILY = _build_period_report_query(
    "day", 24, 5, "period::DATE AS report_day"
)
QUALITY_REPORT_WEEKLY = _build_period_report_query(
    "week", 168, 10, "isoyear(period)::INT AS iso_year, week(period)::INT AS iso_week"
)

QUALITY_TREND = f"""WITH {SNAPSHOTS},
aged AS (SELECT *, {seconds("taken_at", "max(taken_at) OVER ()")} AS age FROM snapshots),
halves AS (
    SELECT window_minutes, coalesce(avg(overall_score) FILTER (age < window_minutes * 30), 100) AS current_score,
        coalesce(avg(overall_score) FILTER (age >= window_minutes * 30), current_score) AS previous_score,
        current_score - previous_score AS trend_delta, {count_where("breaker_tripped")} AS breaker_trips
    FROM (VALUES (60), (1440), (10080)) AS windows(window_minutes) LEFT JOIN aged ON age < window_minutes * 60
    GROUP BY window_minutes)
SELECT window_minutes, current_score, previous_score, trend_delta, {_TREND_LABEL} AS trend, breaker_trips FROM halves"""

TOP_QUALITY_FAILURES = f"""WITH {_FAILURES}
SELECT kind, (row_number() OVER (PARTITION BY kind ORDER BY sum(failed) DESC, name NULLS FIRST))::INT AS failure_rank,
    name, sum(failed)::BIGINT AS failures
FROM failures GROUP BY kind, name QUALIFY failure_rank <= 10"""

RULE_FAILURES_BY_DIMENSION = f"""WITH {_FAILURES}, {RULE_CATALOGUE},
per_rule AS (SELECT name, sum(failed) AS total FROM failures WHERE kind = 'rule' GROUP BY name)
SELECT coalesce(dimension, 'unknown') AS dimension, coalesce(severity, 'unknown') AS severity,
    sum(total)::BIGINT AS rule_failures, first(name ORDER BY total DESC, name NULLS FIRST) AS worst_rule,
    coalesce(100 * sum(total) / nullif((SELECT sum(total) FROM per_rule), 0), 0) AS percent_of_all
FROM per_rule LEFT JOIN catalogue ON name = rule_name GROUP BY 1, 2"""

QUALITY_PASS_FAIL_RATES = f"""WITH {SNAPSHOTS}
SELECT window_end, sum(rows_passed) / 300 AS passed_per_second, sum(rows_failed) / 300 AS failed_per_second,
    coalesce(100 * sum(rows_passed) / nullif(sum(rows_passed + rows_failed), 0), 100) AS pass_rate
FROM (SELECT *, {generate_window_ends("taken_at")} AS window_end FROM snapshots) GROUP BY window_end"""

QUALITY_SCORE_SERIES = f"""WITH {SNAPSHOTS},
scores AS (
    UNPIVOT (SELECT snapshot_id, taken_at, overall_score AS overall, dimension_scores.* FROM snapshots)
    ON COLUMNS(* EXCLUDE (snapshot_id, taken_at)) INTO NAME score_name VALUE score)
SELECT *, CASE WHEN last_score < 80 THEN 'red' WHEN last_score >= 95 THEN 'green'
    WHEN last_score >= 90 AND score_name = 'overall' THEN 'yellow' ELSE 'orange' END AS band
FROM (
    SELECT score_name, date_trunc('hour', taken_at) AS hour_start, avg(score) AS avg_score, min(score) AS min_score,
        last(score ORDER BY taken_at, snapshot_id) AS last_score
    FROM scores GROUP BY ALL)"""

_DIMENSION_MEANS = ", ".join(
    f"coalesce(avg(dimension_scores.{dimension}), 100) AS {dimension}"
    for dimension in (
        "completeness",
        "validity",
        "consistency",
        "timeliness",
        "uniqueness",
        "statistical",
    )
)

QUALITY_STATUS_REPORT = f"""WITH {_FAILURES}
SELECT * FROM (
    SELECT {_VOLUME_AGGREGATES}, coalesce(100 * sum(rows_passed) / nullif(sum(batch_size), 0), 100) AS pass_rate,
        {_DIMENSION_MEANS}
    FROM snapshots)
POSITIONAL JOIN (
    SELECT {_top_failures_sql("rule", 5)} AS top_rules, {_top_failures_sql("customer", 5)} AS top_customers
    FROM (SELECT kind, name, sum(failed)::BIGINT AS failures FROM failures GROUP BY ALL))
POSITIONAL JOIN (SELECT trend_delta, trend FROM ({QUALITY_TREND}) WHERE window_minutes = 60)"""

QUALITY_HISTORY_RETENTION = f"""WITH {SNAPSHOTS}
SELECT taken_at::DATE AS taken_day, {count_where("recent")} AS kept, {count_where("NOT recent")} AS expired,
    sum(batch_size)::BIGINT AS total_rows, sum(rows_passed)::BIGINT AS rows_passed,
    sum(rows_failed)::BIGINT AS rows_failed
FROM (SELECT *, taken_at > max(taken_at) OVER () - INTERVAL 10080 MINUTE AS recent FROM snapshots)
GROUP BY taken_day"""
