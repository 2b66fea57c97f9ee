"""Tests for the physical plan properties that determine job performance at scale."""

import re

import pytest

from tests.support import get_physical_plan
from vitalstream.catalog import JOBS
from vitalstream.plans.dead_letters import dry_run
from vitalstream.plans.ingestion import routed_topic

pytestmark = pytest.mark.usefixtures("without_broadcasts")

JIT_LIMIT_BYTES = 8000


def get_plan_operators(df) -> list[str]:
    """Return the physical plan's operator names from the scan upwards, excluding subqueries."""
    return re.findall(
        r"^\(\d+\) (\w+)",
        get_physical_plan(df).partition("===== Subqueries")[0],
        re.MULTILINE,
    )


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("last_hour_overview", "GreaterThanOrEqual(reading_ts"),
        ("customer_recent_readings", "GreaterThanOrEqual(reading_ts"),
        ("ingestion_delay", "GreaterThanOrEqual(ingested_at"),
        ("quality_trend", "GreaterThanOrEqual(taken_at"),
        ("recent_anomalies", "EqualTo(is_anomaly,true)"),
        ("gauge_bands", "In(metric_name"),
        ("alert_rule_values", "In(metric_name"),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, tiny_tables, name, pushed):
    assert pushed in get_physical_plan(JOBS[name](spark, tiny_tables))


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("heart_rate_histogram", {"heart_rate"}),
        ("device_status_timeline", {"customer_id", "reading_ts"}),
        ("quality_batch_checks", {"batch_id", "heart_rate", "is_anomaly"}),
    ],
)
def test_unused_columns_are_pruned(spark, tiny_tables, name, columns):
    schemas = re.findall(
        r"ReadSchema: struct<(.*)>", get_physical_plan(JOBS[name](spark, tiny_tables))
    )
    assert set(re.findall(r"(\w+):", ",".join(schemas))) == columns


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("quality_critical_rows", 0),
        ("decode_messages", 1),
        ("hourly_heart_rate", 1),
        ("latest_reading_per_customer", 1),
        ("anomaly_rate_series", 1),
        ("customer_chart_stats", 1),
        ("quality_row_failures", 1),
    ],
)
def test_plan_has_no_extra_shuffles(spark, tiny_tables, name, shuffles):
    assert (
        get_plan_operators(JOBS[name](spark, tiny_tables)).count("Exchange") == shuffles
    )


@pytest.mark.parametrize(
    "name", ["customer_recent_readings", "customer_chart_stats", "recent_anomalies"]
)
def test_window_group_limit_is_applied_before_shuffle(spark, tiny_tables, name):
    operators = get_plan_operators(JOBS[name](spark, tiny_tables))
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


@pytest.mark.parametrize(
    "name",
    ["stage_counts", "constraint_violations", "anomalies_last_hour", "dlq_depth"],
)
def test_large_customer_table_is_not_broadcast(spark, tiny_tables, name):
    assert "BroadcastExchange" not in get_plan_operators(JOBS[name](spark, tiny_tables))


@pytest.mark.parametrize("build", [routed_topic, dry_run, JOBS["quality_row_failures"]])
def test_codegen_method_size_stays_below_jit_limit(
    spark, configure, capsys, tiny_tables, build
):
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "10MB")
    build(spark, tiny_tables).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < JIT_LIMIT_BYTES
    )
