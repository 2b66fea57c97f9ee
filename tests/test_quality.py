"""Tests for data quality rules, scoring and the quality gate."""

import json
from datetime import UTC, datetime
from math import nan

import pytest

from tests import awkward
from tests.support import (
    add_file,
    arrow_table,
    assert_same_rows,
    at,
    frame,
    read_output,
    collect_rows,
    values_of,
)
from vitalstream.operators import quality
from vitalstream.operators.custom_rules import RULES_PER_SCAN, evaluate_custom_rules
from vitalstream.operators.quality_rules import BatchRule, RowRule, build_standard_suite
from vitalstream.plans import quality as jobs
from vitalstream.plans.quality_history import quality_status_report
from vitalstream.schemas import DIMENSIONS

SUITE = build_standard_suite()


def batch(overrides) -> list[dict]:
    """Build one reading per dict of overrides, each based on a valid reading for a distinct customer."""
    defaults = {
        "batch_id": 0,
        "heart_rate": 72,
        "reading_time": "2026-01-05T12:00:00Z",
        "is_anomaly": False,
    }
    return [
        defaults
        | {"arrival_id": n, "customer_id": f"CUST-{n:03d}", "received_at": at(0)}
        | override
        for n, override in enumerate(overrides)
    ]


def run_quality_checks(spark, overrides, suite=SUITE):
    return quality.check_batches(
        frame(spark, "incoming_readings", batch(overrides)), suite
    )


def test_standard_suite_has_twenty_rules_in_six_dimensions():
    assert [len(SUITE.only(dimension=name).rules) for name in DIMENSIONS] == [
        4,
        6,
        3,
        2,
        1,
        4,
    ]
    assert (len(SUITE.row_rules), len(SUITE.only(severity="critical").row_rules)) == (
        15,
        8,
    )


def test_invalid_suite_and_rule_definitions_are_rejected():
    with pytest.raises(ValueError, match="same name"):
        SUITE.plus(SUITE.rules[0])
    with pytest.raises(ValueError, match="no such rules"):
        SUITE.without("heart_rate_in_rage")
    with pytest.raises(ValueError, match="unknown dimension"):
        RowRule("tidy", "beauty", "info", "false", "")
    with pytest.raises(ValueError, match="no limit"):
        BatchRule("calm", "statistical", "info", "avg(rate)")


def test_row_rules_flag_expected_rows(spark):
    cases = [
        ({}, []),
        (
            {
                "customer_id": "CUST-12345",
                "heart_rate": 300,
                "reading_time": "2026-01-05 12:00:30",
            },
            [],
        ),
        ({"heart_rate": 20, "reading_time": "2026-01-05T11:55:00Z"}, []),
        ({"customer_id": None}, ["customer_id_not_null"]),
        ({"customer_id": ""}, ["customer_id_not_null", "customer_id_format"]),
        ({"customer_id": "CUST-001\n"}, ["customer_id_format"]),
        ({"heart_rate": nan}, ["heart_rate_not_null"]),
        ({"heart_rate": 19.5}, ["heart_rate_in_range", "heart_rate_is_integer"]),
        ({"reading_time": None}, ["timestamp_not_null"]),
        ({"reading_time": "2026-01-05"}, ["timestamp_parseable"]),
        ({"reading_time": "2026-01-05T12:00:30.000001Z"}, ["timestamp_not_future"]),
        ({"reading_time": "2026-01-05T11:54:59.999999Z"}, ["timestamp_not_stale"]),
        (
            {"anomaly_type": ""},
            ["anomaly_type_valid_set", "normal_flag_type_agreement"],
        ),
        ({"is_anomaly": None, "anomaly_type": "LOW"}, ["is_anomaly_is_boolean"]),
        ({"is_anomaly": True}, ["anomaly_flag_type_agreement"]),
        (
            {"is_anomaly": True, "heart_rate": 151, "anomaly_type": "LOW"},
            ["anomaly_type_threshold_consistency"],
        ),
        ({"customer_id": "CUST-000"}, ["no_exact_duplicates"]),
        ({"customer_id": "CUST-000", "batch_id": 1}, []),
        (
            {"customer_id": "CUST-006", "heart_rate": None},
            ["heart_rate_not_null", "no_exact_duplicates"],
        ),
    ]
    failing_df = quality.get_failing_rows(
        run_quality_checks(spark, [override for override, _ in cases]), SUITE
    )
    expected = [(n, rules) for n, (_, rules) in enumerate(cases) if rules]
    assert values_of(failing_df, "arrival_id", "failed_rules") == expected


def test_row_is_retryable_only_if_all_failures_are_retryable(spark):
    flagged_df = run_quality_checks(
        spark, [{"is_anomaly": True}, {"is_anomaly": True, "heart_rate": None}]
    )
    failures_df = quality.row_failures(flagged_df, SUITE)
    assert values_of(
        failures_df, "arrival_id", "failed_dimensions", "severity", "retryable"
    ) == [
        (0, ["consistency"], "warning", True),
        (1, ["completeness", "consistency"], "critical", False),
    ]
    for row in collect_rows(failures_df):
        assert [reason.partition(": ")[0] for reason in row["failure_reasons"]] == row[
            "failed_rules"
        ]


def test_batch_rule_thresholds_are_inclusive(spark):
    stddev_60 = [{"heart_rate": rate} for rate in (100, 160, 220)]
    anomaly_rate_30_pct = [
        {"batch_id": 1, "is_anomaly": n < 6, "heart_rate": 40 if n else None}
        for n in range(20)
    ]
    checks_df = quality.evaluate_batch_rules(
        frame(spark, "incoming_readings", batch(stddev_60 + anomaly_rate_30_pct)), SUITE
    )
    assert values_of(checks_df, "passed") == [(True,)] * 10


def test_scores_count_failed_batch_rule_against_every_row(spark):
    flagged_df = run_quality_checks(
        spark, [{}, {}, {"heart_rate": None}, {"customer_id": "nobody"}]
    )
    (scores,) = collect_rows(
        quality.with_scores(quality.aggregate_batch_failures(flagged_df, SUITE), SUITE)
    )
    expected = [100 * 15 / 16, 100 * 23 / 24, 100, 100, 100, 75]
    assert [scores[name] for name in DIMENSIONS] == pytest.approx(expected)
    assert scores["overall_score"] == pytest.approx(
        0.25 * (expected[0] + expected[1]) + 30 + 10 + 7.5
    )
    assert (scores["rows_failed"], scores["breaker_tripped"]) == (2, True)


def test_quality_gate_accepts_custom_suite(spark, data_dir):
    suite = SUITE.without("customer_id_format").plus(
        RowRule(
            "not_saturated",
            "validity",
            "critical",
            "rate = 255",
            "the sensor is saturated",
        ),
        BatchRule(
            "one_device", "uniqueness", "info", "count(DISTINCT customer_id)", highest=1
        ),
    )
    add_file(
        data_dir,
        "incoming_readings",
        batch([{"customer_id": "ward 7"}, {"heart_rate": 255}, {}]),
    )
    assert values_of(
        jobs.quality_gate(spark, data_dir, suite=suite), "rows_failed", "uniqueness"
    ) == [(1, 50.0)]


def test_missing_column_fails_rule_without_failing_job(spark, data_dir):
    add_file(
        data_dir,
        "incoming_readings",
        arrow_table("incoming_readings", batch([{}])).drop_columns("anomaly_type"),
    )
    failed_df = jobs.quality_batch_checks(spark, data_dir).where("NOT passed")
    assert values_of(failed_df, "rule_name", "observed") == [
        ("required_columns_exist", 1.0)
    ]
    assert values_of(
        jobs.quality_gate(spark, data_dir), "rows_passed", "completeness"
    ) == [(1, 75.0)]


def test_quality_gate_writes_each_row_exactly_once_across_reruns(
    spark, awkward_tables, data_dir, out_dir, monkeypatch
):
    monkeypatch.setattr(quality, "MAX_LISTED_FAILURES", 3)
    arrivals = awkward.TABLES["incoming_readings"]
    for partial_batches in (arrivals[:300:2], arrivals[300:], arrivals[1:300:2]):
        add_file(data_dir, "incoming_readings", partial_batches)
        jobs.quality_gate(spark, data_dir, out_dir)
    scores = collect_rows(jobs.quality_gate(spark, data_dir, out_dir))
    assert_same_rows(scores, jobs.quality_gate(spark, awkward_tables))

    failed_count = sum(row["rows_failed"] for row in scores)
    assert (
        read_output(spark, out_dir, "checked_readings")
        .where("verdict = 'passed'")
        .count()
        == len(arrivals) - failed_count
    )
    assert read_output(spark, out_dir, "dead_letters").count() == failed_count
    inline_df = read_output(spark, out_dir, "quality_history").selectExpr(
        "inline(customer_failures)"
    )
    overflow_df = read_output(spark, out_dir, "quality_customer_failures")
    counts = [
        df.groupBy().sum("failures").first()[0] for df in (inline_df, overflow_df)
    ]
    assert all(counts) and sum(counts) == failed_count
    (report,) = collect_rows(quality_status_report(spark, out_dir))
    assert (report["rows_failed"], report["top_customers"][0]["name"]) == (
        failed_count,
        awkward.HOT_CUSTOMER_ID,
    )


def test_dead_letter_contains_original_reading_and_failures(spark, data_dir):
    add_file(
        data_dir,
        "incoming_readings",
        batch([{}, {"customer_id": None, "is_anomaly": True}]),
    )
    (dead_letter,) = collect_rows(jobs.quality_dead_letters(spark, data_dir))
    envelope = json.loads(dead_letter["envelope"])
    rules = ["anomaly_flag_type_agreement", "customer_id_not_null"]
    assert list(json.loads(envelope.pop("original_value")).values()) == [
        None,
        72,
        "2026-01-05T12:00:00Z",
        True,
        None,
    ]
    assert datetime.fromisoformat(envelope.pop("failed_at")) == at(0).replace(
        tzinfo=UTC
    )
    assert [
        reason.partition(": ")[0]
        for reason in envelope["metadata"].pop("failure_reasons")
    ] == rules
    assert envelope == {
        "failure_reason": "dq_validation: " + ", ".join(rules),
        "original_topic": "readings",
        "original_partition": None,
        "original_offset": None,
        "retry_count": 0,
        "metadata": {
            "failed_rules": rules,
            "failed_dimensions": ["completeness", "consistency"],
            "retryable": False,
            "dq_severity": "critical",
        },
    }


def test_all_custom_rules_run_when_count_exceeds_per_scan_limit(spark):
    base_rule = {
        "rule_dimension": "validity",
        "severity": "info",
        "check_kind": "between",
        "target_field": "heart_rate",
    }
    limits = range(50, 51 + RULES_PER_SCAN)
    rules = [
        base_rule
        | {"rule_name": f"up to {limit}", "max_value": limit, "is_enabled": True}
        for limit in limits
    ]
    results_df = evaluate_custom_rules(
        frame(spark, "incoming_readings", batch([{}])),
        frame(spark, "custom_rules", rules),
    )
    assert values_of(results_df, "rule_name", "rows_failed") == [
        (f"up to {limit}", int(limit < 72)) for limit in limits
    ]
