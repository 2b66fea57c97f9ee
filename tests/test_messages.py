"""Tests for alert and report message rendering and for metric export."""

import json
from collections import Counter, defaultdict
from datetime import datetime
from math import inf, nan
from pathlib import Path
from xml.etree import ElementTree

import pytest

from tests import awkward
from tests.support import (
    add_file,
    assert_same_rows,
    at,
    get_expected_sql,
    frame,
    collect_rows,
    run_sql,
)
from vitalstream.catalog import JOBS
from vitalstream.operators.messages import build_alert_drafts, render_drafts
from vitalstream.plans import reports


@pytest.fixture(scope="module")
def stated(awkward_tables):
    """Return a function that runs a job's reference SQL on the edge-case tables."""
    return lambda job_name: collect_rows(
        run_sql(get_expected_sql(JOBS[job_name]), awkward_tables)
    )


@pytest.fixture(scope="module")
def outbox(spark, awkward_tables) -> list[dict]:
    return collect_rows(reports.report_messages(spark, awkward_tables))


@pytest.fixture(scope="module")
def series(spark, awkward_tables) -> dict[tuple, list[dict]]:
    """Return the exported samples in time order, grouped by metric, customer and label."""
    samples_by_series = defaultdict(list)
    for sample in collect_rows(
        reports.export_all_metrics(spark, awkward_tables), "sampled_at"
    ):
        samples_by_series[
            sample["metric_name"], sample["customer_id"], sample["label_value"]
        ].append(sample)
    return samples_by_series


def test_renders_message_for_each_alert_type(spark):
    expected_by_alert = {
        (
            "spike",
            -40.5,
            100.5,
            60,
        ): "Sudden decrease of 40.5 bpm: the rate went from 100.5 to 60 bpm.",
        ("sustained", 10, None, None): "10 anomalies in a 10-minute window.",
        (
            "delay",
            30.25,
            None,
            None,
        ): "Silent for 30.25 seconds, against a 30-second threshold.",
        (
            "failure",
            120,
            None,
            None,
        ): "Silent for 120 seconds; the device was last seen at 2026-01-05 11:58:00 UTC.",
    }
    schema = """event_type string, amount double, previous_rate double, heart_rate double,
        customer_id string, event_at timestamp, severity string, by_email boolean"""
    alerts_df = frame(
        spark,
        schema,
        [(*alert, '<"&>', at(0), "warning", False) for alert in expected_by_alert],
    )
    messages = collect_rows(render_drafts(build_alert_drafts(alerts_df)))
    assert [message["message"] for message in messages] == list(
        expected_by_alert.values()
    )
    for message in messages:
        payload = json.loads(message["payload"])
        assert all(
            payload[key] == message[key]
            for key in ("title", "message", "color", "customer_id")
        )
        assert (
            ElementTree.fromstring(message["mail_body"]).findtext("body/h2")
            == message["title"]
        )


def test_every_report_has_one_message(outbox, stated):
    daily_reports = stated("quality_report_daily")
    weekly_reports = stated("quality_report_weekly")
    backlogged_hours = [hour for hour in stated("dlq_depth") if hour["over_threshold"]]
    expected_counts = {
        **{
            name: len(stated(name))
            for name in ("daily_report", "weekly_report", "monthly_report")
        },
        "daily_quality_report": len(daily_reports),
        "weekly_quality_report": len(weekly_reports),
        "daily_quality_degradation": sum(
            row["severity"] == "critical" for row in daily_reports
        ),
        "weekly_quality_degradation": sum(
            row["severity"] == "critical" for row in weekly_reports
        ),
        "system_health": len(stated("system_health_report")),
        "dead_letter_backlog": sum(
            row["written"] > row["recovered"] + row["exhausted"]
            for row in backlogged_hours
        ),
    }
    assert all(expected_counts.values())
    assert Counter(message["kind"] for message in outbox) == expected_counts
    assert len({(message["kind"], message["about"]) for message in outbox}) == len(
        outbox
    )


def test_messages_are_well_formed_and_have_a_channel(outbox):
    for message in outbox:
        assert json.loads(message["payload"])["title"] == message["title"]
        assert (
            ElementTree.fromstring(message["mail_body"]).findtext("body/p")
            == message["message"]
        )
        assert message["by_chat"] or message["by_email"]


def test_report_is_issued_at_cutoff_and_includes_totals(outbox, stated):
    by_subject = {(message["kind"], message["about"]): message for message in outbox}
    assert by_subject["daily_report", "2026-01-05"]["issued_at"] == datetime(
        2026, 1, 5, 23
    )
    assert by_subject["weekly_report", "2026-W02"]["issued_at"] == datetime(
        2026, 1, 11, 23
    )
    assert by_subject["monthly_report", "January 2026"]["issued_at"] == datetime(
        2026, 2, 1, 23
    )
    for report in stated("daily_report"):
        (attachment,) = json.loads(
            by_subject["daily_report", str(report["report_day"])]["payload"]
        )["attachments"]
        fields = {field["title"]: field["value"] for field in attachment["fields"]}
        assert fields["Readings stored"] == f"{report['readings']:,}"
        assert fields["Dead letters"] == f"{report['dead_letter_count']:,}"


def test_series_have_unique_timestamps_and_monotonic_counters(series):
    for (name, _, _), samples in series.items():
        assert len({sample["sampled_at"] for sample in samples}) == len(samples)
        values = [sample["metric_value"] for sample in samples]
        # Clock skew makes some latencies negative, so their sum can decrease.
        if samples[0]["metric_type"] == "counter" and name != "processing_seconds_sum":
            assert values == sorted(values)


@pytest.mark.parametrize(
    ("metric", "job", "column"),
    [
        ("readings_produced_total", "stage_counts", "produced"),
        ("readings_consumed_total", "stage_counts", "consumed"),
        ("readings_persisted_total", "stage_counts", "persisted"),
        ("rejected_total", "rejections_by_reason", "messages"),
        ("valid_total", "validator_stats", "validated"),
        ("valid_percent", "validator_stats", "validity_score"),
        ("quarantined_total", "quality_quarantine_totals", "quarantined"),
        ("device_consecutive_errors", "consecutive_errors", "current_streak"),
        ("heart_rate_bpm", "latest_reading_per_customer", "heart_rate"),
        ("heart_rate_bucket", "heart_rate_buckets", "cumulative_count"),
        ("anomalies_total", "anomalies_by_type", "anomalies"),
        ("device_delays_total", "device_delay_checks", "delayed_checks"),
        ("device_delay_seconds", "device_status", "silent_sec"),
        ("dead_letters_total", "dlq_depth", "written"),
        ("dead_letter_recoveries_total", "dlq_depth", "recovered"),
        ("rule_failures_total", "rule_failures_by_dimension", "rule_failures"),
    ],
)
def test_final_metric_value_matches_corresponding_job_total(
    series, stated, metric, job, column
):
    final_total = sum(
        samples[-1]["metric_value"]
        for (name, _, _), samples in series.items()
        if name == metric
    )
    assert final_total == pytest.approx(sum(row[column] for row in stated(job)))


def test_spikes_are_counted_per_customer_and_direction(series, stated):
    spike_counts = Counter(
        (row["customer_id"], row["direction"]) for row in stated("heart_rate_spikes")
    )
    assert (
        series["spikes_total", awkward.HOT_CUSTOMER_ID, "up"][-1]["metric_value"]
        == spike_counts[awkward.HOT_CUSTOMER_ID, "up"]
    )


def test_alert_rules_can_run_on_the_exported_metrics(spark, awkward_tables, out_dir):
    reports.export_all_metrics(spark, awkward_tables, out_dir)
    rules_with_duration = [
        ("silent", "gauge", "device_status", None, 300, "==", 0, 120, "critical"),
        ("lasting", "gauge", "valid_percent", None, 300, "<", 99, 300, "warning"),
    ]
    add_file(
        out_dir, "alert_rules", awkward.TABLES["alert_rules"] + rules_with_duration
    )
    fired_alerts = {
        row["alert_name"]
        for row in collect_rows(JOBS["evaluate_alert_rules"](spark, out_dir))
    }
    assert fired_alerts >= {
        "score_low",
        "spike_storm",
        "rejections",
        "rules_surge",
        "silent",
        "lasting",
    }


def test_exposed_metrics_escape_labels_and_omit_stale_series(spark, data_dir, out_dir):
    samples = [
        ("east", "rejected_total", "", 'a"b\\c\nd', at(0), 1),
        ("east", "rejected_total", "", 'a"b\\c\nd', at(10), 2.5),
        ("east", "wait_bucket", "CUST-001", "+Inf", at(0), inf),
        ("east", "rule_failures_total", "", "timestamp_not_stale", at(0), 4),
        ("west", "consumer_lag", "", "", at(0), 7),
        ("west", "consumer_lag", "", "", at(10), nan),
    ]
    add_file(data_dir, "metric_samples", samples)
    exposed_df = JOBS["expose_metrics"](spark, data_dir, out_dir)
    assert_same_rows(
        exposed_df, run_sql(get_expected_sql(JOBS["expose_metrics"]), data_dir)
    )
    exposition_text = "".join(
        file.read_text() for file in Path(out_dir).glob("exposed_metrics/*/part-*")
    )
    assert sorted(exposition_text.splitlines()) == [
        "# TYPE rejected_total counter",
        "# TYPE rule_failures_total counter",
        "# TYPE wait histogram",
        r'rejected_total{instance="east",reason="a\"b\\c\nd"} 2.5',
        'rule_failures_total{instance="east",rule_name="timestamp_not_stale",dimension="timeliness"} 4.0',
        'wait_bucket{instance="east",customer_id="CUST-001",le="+Inf"} +Inf',
    ]
