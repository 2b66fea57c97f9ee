"""Test that alert rules limit shuffles and stay correct with duplicate samples, skew and window chunking."""

import re
from math import nan

import pytest

from tests import awkward
from tests.support import (
    add_file,
    assert_same_rows,
    at,
    frame,
    get_physical_plan,
    run_sql,
    values_of,
)
from vitalstream.operators import alert_rules, windows
from vitalstream.plans import alerts, alerts_sql
from vitalstream.sources.inputs import read_table

METRIC_SAMPLES = awkward.TABLES["metric_samples"]
STRESS_CASES = {
    "every sample twice": METRIC_SAMPLES,
    "a flood of copies": [
        ("north", name, "", "", at(3), 50.0)
        for name in ("overall_score", "valid_total")
    ]
    * 2000,
    "dense series": [
        ("north", name, "", "", at(i / 10), float(i * 7 % 100))
        for name in ("overall_score", "valid_total")
        for i in range(4000)
    ],
}


def test_plan_limits_shuffles_and_never_shuffles_on_value_or_window(
    spark, sample_tables
):
    samples_df, rules_df = (
        read_table(spark, sample_tables, name)
        for name in ("metric_samples", "alert_rules")
    )
    shuffles = re.findall(
        r"Arguments: hashpartitioning\((.*)\)",
        get_physical_plan(alert_rules.fired_alerts(samples_df, rules_df)),
    )
    assert not [
        keys for keys in shuffles if "metric_value" in keys or "window_end" in keys
    ]
    assert len(shuffles) == 9


@pytest.mark.parametrize("crowd", STRESS_CASES)
def test_rule_values_match_sql_with_duplicates_and_skewed_series(
    spark, data_dir, crowd
):
    add_file(data_dir, "alert_rules", awkward.TABLES["alert_rules"])
    add_file(data_dir, "metric_samples", METRIC_SAMPLES + STRESS_CASES[crowd])
    assert_same_rows(
        alerts.alert_rule_values(spark, data_dir),
        run_sql(alerts_sql.ALERT_RULE_VALUES, data_dir),
    )


def test_windows_span_chunk_boundaries(spark, awkward_tables, monkeypatch):
    monkeypatch.setattr(windows, "BLOCKS_PER_STRETCH", 2)
    expected = run_sql(alerts_sql.ALERT_RULE_VALUES, awkward_tables)
    assert_same_rows(alerts.alert_rule_values(spark, awkward_tables), expected)


def test_null_labels_form_a_series_and_null_timestamps_are_ignored(spark):
    rules = [
        (rule_type, rule_type, "load", None, 30, ">", 0, 0, "warning")
        for rule_type in ("gauge", "increase")
    ]
    data_points = [
        (None, 1.0),
        (at(0), 1.0),
        (at(10), 4.0),
        (at(10), 4.0),
        (at(12), nan),
        (at(20), None),
    ]
    samples_df = frame(
        spark,
        "metric_samples",
        [(None, "load", None, None, *point) for point in data_points],
    )
    values_df = alert_rules.rule_values(samples_df, frame(spark, "alert_rules", rules))
    assert values_of(
        values_df, "alert_name", "instance_name", "tick_at", "rule_value"
    ) == [
        ("gauge", None, at(0), 1.0),
        ("gauge", None, at(15), 4.0),
        ("increase", None, at(0), 0.0),
        ("increase", None, at(15), 3.0),
    ]
