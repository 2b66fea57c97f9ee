"""Boundary tests with hand-computed results for the metrics, quality history and dead-letter jobs."""

import json
from datetime import date
from math import nan

import pytest

from tests.support import add_file, at, values_of
from vitalstream.catalog import JOBS
from vitalstream.schemas import DIMENSIONS


@pytest.fixture
def result(spark, data_dir):
    """Return a function that runs a job by name on the test's input tables and collects the given columns."""
    return lambda job_name, *columns: values_of(
        JOBS[job_name](spark, data_dir), *columns
    )


def make_series(
    metric_name: str, samples: dict[float, float], label: str = ""
) -> list[tuple]:
    return [
        ("east", metric_name, "", label, at(offset_sec), value)
        for offset_sec, value in samples.items()
    ]


def make_snapshot(
    offset_sec: float, score: float, breaker_tripped: bool = False
) -> tuple:
    failures = [{"rule_name": "timestamp_not_stale", "failures": 2}]
    scores = dict.fromkeys(DIMENSIONS, score)
    return (
        int(offset_sec * 1e6),
        at(offset_sec),
        10,
        9,
        1,
        score,
        scores,
        failures,
        [],
        "spark",
        breaker_tripped,
    )


def make_dead_letter(
    offset: int, customer_id: str, heart_rate: int, retry_count: int
) -> tuple:
    payload = json.dumps(
        {
            "customer_id": customer_id,
            "heart_rate": heart_rate,
            "timestamp": at(0).isoformat(),
        }
    )
    return (
        offset,
        0,
        None,
        json.dumps({"original_value": payload, "retry_count": retry_count}).encode(),
        at(0),
    )


def test_counter_metrics_handle_resets(data_dir, result):
    samples = make_series(
        "rule_failures_total", {0: 100, 30: nan, 60: 130, 61: 6}, "timestamp_not_stale"
    )
    add_file(data_dir, "metric_samples", samples * 2)
    increases = [0, 30, 36, 36, 36, 36, 6]
    assert result("counter_rates", "window_end", "increase") == [
        (at(60 * i), increase) for i, increase in enumerate(increases)
    ]
    assert result("counter_totals", "current_total", "restarts", "total_increase") == [
        (6, 1, 36)
    ]
    assert result("top_rule_failure_rates", "window_end", "per_second", "dimension")[
        1
    ] == (at(60), 0.1, "timeliness")


def test_latency_quantiles_are_capped_at_last_finite_bucket(data_dir, result):
    bucket_counts = {"1": 40, "3": 96, "+Inf": 100}
    buckets = [
        row
        for upper_bound, count in bucket_counts.items()
        for row in make_series("wait_bucket", {1: 0, 60: count}, upper_bound)
    ]
    totals = make_series("wait_sum", {0: 5, 60: 155}) + make_series(
        "wait_count", {0: 9, 60: 109}
    )
    add_file(data_dir, "metric_samples", buckets + totals)
    (quantiles,) = set(result("latency_quantiles", "observations", "p50", "p95", "p99"))
    assert quantiles == pytest.approx((100, 1 + 2 * 10 / 56, 1 + 2 * 55 / 56, 3))
    assert result("mean_latency", "window_end", "mean_sec")[:2] == [
        (at(0), None),
        (at(60), 1.5),
    ]


def test_gauge_bands_at_exact_thresholds(data_dir, result):
    add_file(
        data_dir,
        "metric_samples",
        make_series("overall_score", {0: 79.9, 1: 80, 2: 90, 3: 95, 4: 94.9, 5: nan}),
    )
    expected_bands = [
        ("green", 1, False),
        ("orange", 1, False),
        ("red", 1, False),
        ("yellow", 2, True),
    ]
    assert result("gauge_bands", "band", "samples", "is_current") == expected_bands


def test_alert_fires_at_exact_hold_duration_but_not_one_tick_short(data_dir, result):
    add_file(
        data_dir,
        "alert_rules",
        [("low", "gauge", "overall_score", None, 300, "<", 90, 60, "warning")],
    )
    scores = {0: 80, 60: 85, 61: 90, 150: 70, 210: 90, 300: 1, 360: 2}
    add_file(data_dir, "metric_samples", make_series("overall_score", scores))
    fired_alerts = result(
        "evaluate_alert_rules", "pending_at", "fired_at", "resolved_at", "fired_value"
    )
    assert fired_alerts == [(at(0), at(60), at(75), 85), (at(300), at(360), None, 2)]


def test_sample_expires_from_rule_window_after_exact_window_length(data_dir, result):
    add_file(
        data_dir,
        "alert_rules",
        [("surge", "increase", "spikes_total", None, 30, ">", 3, 0, "warning")],
    )
    add_file(
        data_dir, "metric_samples", make_series("spikes_total", {0: 1, 15: 5, 60: 6})
    )
    assert result("alert_rule_values", "tick_at", "rule_value") == [
        (at(0), 0),
        (at(15), 4),
        (at(30), 4),
        (at(60), 1),
    ]


def test_quality_trend_compares_window_halves(data_dir, result):
    add_file(
        data_dir,
        "quality_history",
        [
            make_snapshot(0, 10, True),
            make_snapshot(1800, 90, True),
            make_snapshot(3600, 91),
        ],
    )
    hour_trend, day_trend, _ = result(
        "quality_trend", "window_minutes", "trend_delta", "trend", "breaker_trips"
    )
    assert (hour_trend, day_trend) == ((60, 1, "stable", 1), (1440, 0, "stable", 2))


def test_quality_reports_cut_off_at_hour_23(data_dir, result):
    sunday_cutoff = -13 * 3600
    add_file(
        data_dir,
        "quality_history",
        [
            make_snapshot(sunday_cutoff - 1e-6, 80),
            make_snapshot(sunday_cutoff, 70),
            make_snapshot(0, 89),
        ],
    )
    daily_reports = result(
        "quality_report_daily",
        "report_day",
        "batches",
        "avg_score",
        "trend_delta",
        "severity",
    )
    assert daily_reports == [
        (date(2026, 1, 4), 1, 80, 0, "warning"),
        (date(2026, 1, 5), 2, 79.5, 19, "critical"),
    ]
    assert result("quality_report_weekly", "iso_week", "batches", "trend_delta") == [
        (1, 1, 0),
        (2, 2, 20.5),
    ]


def test_dlq_drain_and_recovery_after_customer_registration(data_dir, result):
    add_file(data_dir, "customer_profiles", [("CUST-001", "Ada", 36, None)])
    add_file(data_dir, "customer_signups", [(1, "CUST-002", "Bo", 40, at(0))])
    dead_letters = [
        make_dead_letter(0, "CUST-001", 70, 9),
        make_dead_letter(1, "CUST-002", 170, 0),
        make_dead_letter(2, "CUST-002", 170, 1),
    ]
    add_file(
        data_dir,
        "dead_letters",
        [*dead_letters, make_dead_letter(3, "CUST-001", 300, 2)],
    )
    retry_passes = result(
        "dlq_drain",
        "pass_no",
        "attempted",
        "success",
        "failed",
        "exhausted",
        "backoff_sec",
    )
    assert retry_passes == [
        (1, 4, 1, 2, 1, 30 + 0 + 2 + 4),
        (2, 2, 0, 1, 1, 2 + 4),
        (3, 1, 0, 0, 1, 4),
    ]
    columns = (
        "customer_name",
        "newly_registered",
        "recovered",
        "distinct_readings",
        "anomalies",
    )
    recovered = result("register_then_recover", *columns)
    assert recovered == [("Ada", False, 1, 1, 0), ("Bo", True, 2, 1, 2)]


def test_consumer_raises_alerts_for_rejected_readings(data_dir, result):
    add_file(data_dir, "customer_profiles", [])
    heart_rates = {0: 70, 10: 110, 20: 70, 151: 70}
    for offset_sec, heart_rate in heart_rates.items():
        payload = json.dumps(
            {"customer_id": "x", "heart_rate": heart_rate, "timestamp": ""}
        )
        add_file(
            data_dir,
            "reading_messages",
            [(offset_sec, 0, None, payload.encode(), at(offset_sec))],
        )
    alerts = result("monitored_ingest_stream", "event_at", "event_type", "amount")
    assert alerts == [
        (at(10), "spike", 40),
        (at(60), "delay", 40),
        (at(150), "failure", 130),
    ]
