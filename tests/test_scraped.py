"""Verify that alerts derived from readings match rule evaluation over a fully materialized table of scrapes."""

from collections import defaultdict
from datetime import timedelta

from tests import awkward
from tests.support import add_file, assert_same_rows, collect_rows, run_sql
from vitalstream.plans.alerts import alerts_from_readings
from vitalstream.plans.alerts_sql import EVALUATE_ALERT_RULES
from vitalstream.plans.metrics_sql import DEVICE_GAUGE_SERIES
from vitalstream.plans.quality_sql import QUALITY_METRIC_SERIES

FIRING_RULES = [
    ("delayed", "gauge", "device_delay_seconds", None, 300, ">", 30, 60, "warning"),
    (
        "long_gone",
        "gauge",
        "device_delay_seconds",
        None,
        300,
        ">",
        150.5,
        20,
        "warning",
    ),
    ("lately", "gauge", "device_delay_seconds", None, 5, "<", 180, 200, "warning"),
    ("on_the_dot", "gauge", "device_delay_seconds", None, 300, "==", 150, 0, "warning"),
    ("failed", "gauge", "device_status", None, 300, "==", 0, 120, "critical"),
    ("low", "gauge", "overall_score", None, 300, "<", 95, 45, None),
    ("perfect", "gauge", "completeness_score", None, 300, "==", 100, 0, "warning"),
    ("per_rule", "increase", "rule_failures_total", None, 100, ">", 2, 15, "warning"),
    ("idle", "rate", "rows_failed_total", None, 60, "==", 0, 30, "warning"),
    ("pooled", "total_rate", "rule_failures_total", None, 300, ">", 0.1, 60, "warning"),
    (
        "share",
        "ratio",
        "rows_failed_total",
        "rows_passed_total",
        300,
        ">",
        10,
        30,
        "warning",
    ),
]


def simulate_scrapes(data_dir: str) -> list[tuple]:
    values_by_series = defaultdict(dict)
    for row in collect_rows(run_sql(DEVICE_GAUGE_SERIES, data_dir)):
        values_by_series["device_status", row["customer_id"], ""][row["sampled_at"]] = (
            row["device_status"]
        )
        values_by_series["device_delay_seconds", row["customer_id"], ""][
            row["sampled_at"]
        ] = row["last_seen"]
    for row in collect_rows(run_sql(QUALITY_METRIC_SERIES, data_dir)):
        series_key = row["metric_name"], "", row["rule_name"] or row["dimension"]
        values_by_series[series_key][row["sampled_at"]] = round(row["metric_value"], 10)

    samples = []
    now = max(row["received_at"] for row in awkward.TABLES["incoming_readings"])
    for series_key, values in values_by_series.items():
        scrape_at, value = min(values), None
        while scrape_at <= now:
            value = values.get(scrape_at, value)
            is_delay = series_key[0] == "device_delay_seconds"
            samples.append(
                (
                    "only",
                    *series_key,
                    scrape_at,
                    (scrape_at - value).total_seconds() if is_delay else value,
                )
            )
            scrape_at += timedelta(seconds=15)
    return samples


def test_alerts_from_readings_match_materialized_scrapes(spark, data_dir):
    add_file(data_dir, "incoming_readings", awkward.TABLES["incoming_readings"])
    add_file(data_dir, "alert_rules", FIRING_RULES)
    add_file(data_dir, "metric_samples", simulate_scrapes(data_dir))
    expected = run_sql(EVALUATE_ALERT_RULES, data_dir).drop_columns("instance_name")
    assert set(expected["alert_name"].to_pylist()) == {rule[0] for rule in FIRING_RULES}

    unsupported_device_rule = (
        "no_gauge",
        "increase",
        "device_delay_seconds",
        None,
        300,
        ">",
        0,
        0,
        "warning",
    )
    add_file(data_dir, "alert_rules", [unsupported_device_rule])
    assert_same_rows(alerts_from_readings(spark, data_dir), expected)
