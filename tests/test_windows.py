"""Tests for trailing and sliding time windows, report periods, and jobs that accept an as-of timestamp."""

from collections import Counter
from datetime import datetime, timedelta
from random import Random

import pytest

from tests.support import add_file, at, frame, values_of
from vitalstream import Settings
from vitalstream.functions.sql import named_columns
from vitalstream.operators import periods
from vitalstream.operators.windows import (
    aggregate_sliding_windows,
    filter_trailing_window,
)
from vitalstream.plans import devices, readings


@pytest.mark.parametrize(
    ("window_sec", "step_sec"),
    [(300, 60), (3600, 15), (20, 15), (7, 15), (0, 15), (-40, 15)],
)
def test_sliding_windows_exclude_start_and_include_end(spark, window_sec, step_sec):
    rng = Random(4)
    rows = [
        (rng.choice("ab"), rng.randrange(-400, 400) * 2.5, rng.randrange(9))
        for _ in range(200)
    ]
    expected = Counter()
    for key, offset_sec, value in rows:
        for window_end in range(-1200, 6000, step_sec):
            if window_end - window_sec < offset_sec <= window_end:
                expected[key, at(window_end)] += value
    df = frame(
        spark,
        "key string, at timestamp, value int",
        [(row[0], at(row[1]), row[2]) for row in rows],
    )
    actual_df = aggregate_sliding_windows(
        df, ["key"], "at", window_sec, step_sec, total="sum(value)"
    )
    assert values_of(actual_df, "key", "window_end", "total") == sorted(
        (*window, expected[window]) for window in expected
    )


def test_trailing_window_ends_at_latest_row_or_as_of_timestamp(spark):
    df = frame(
        spark, "at timestamp", [(at(offset_sec),) for offset_sec in (0, 10, 60, 70)]
    )
    assert values_of(filter_trailing_window(df, "at", 60), "at") == [
        (at(10),),
        (at(60),),
        (at(70),),
    ]
    assert values_of(filter_trailing_window(df, "at", 55, as_of=at(60)), "at") == [
        (at(10),),
        (at(60),),
    ]


@pytest.fixture
def two_devices(data_dir) -> str:
    reading_times = [
        ("CUST-001", 0),
        ("CUST-001", 30),
        ("CUST-001", 200),
        ("CUST-002", 100),
        ("CUST-002", 4000),
    ]
    rows = [
        (i, customer_id, 60 + i, at(offset_sec), False)
        for i, (customer_id, offset_sec) in enumerate(reading_times)
    ]
    add_file(data_dir, "stored_readings", rows)
    return data_dir


def test_device_status_ignores_readings_after_as_of(spark, two_devices):
    status_df = devices.device_status(spark, two_devices, as_of=at(150))
    assert values_of(status_df, "silent_sec", "status") == [
        (50, "DELAYED"),
        (120, "FAILED"),
    ]
    lenient_status_df = devices.device_status(
        spark, two_devices, Settings(delay_sec=60, failure_sec=600), at(150)
    )
    assert values_of(lenient_status_df, "silent_sec", "status") == [
        (50, "ACTIVE"),
        (120, "DELAYED"),
    ]


def test_status_timeline_is_contiguous_up_to_as_of(spark, two_devices):
    timeline_df = devices.device_status_timeline(
        spark, two_devices, as_of=at(240)
    ).where("customer_id = 'CUST-001'")
    assert values_of(timeline_df, "from_ts", "to_ts", "status") == [
        (at(0), at(60), "ACTIVE"),
        (at(60), at(150), "DELAYED"),
        (at(150), at(200), "FAILED"),
        (at(200), at(230), "ACTIVE"),
        (at(230), at(240), "DELAYED"),
    ]


def test_queries_filter_by_customer(spark, two_devices):
    recent_df = readings.customer_recent_readings(
        spark, two_devices, "CUST-001", since=at(30)
    )
    assert values_of(recent_df, "recency_rank", "heart_rate") == [(1, 62), (2, 61)]
    assert values_of(
        readings.customer_chart_stats(spark, two_devices, "CUST-001", 2), "heart_rates"
    ) == [([61, 62],)]
    assert values_of(
        readings.hourly_heart_rate(spark, two_devices, "CUST-002", 1), "hour_start"
    ) == [(at(3600),)]


@pytest.mark.parametrize(
    "settings",
    [Settings(), Settings(report_cut_hour=6, report_weekday=2, report_month_day=28)],
)
def test_report_period_ends_at_next_scheduled_cutoff(spark, settings):
    timestamps = [
        datetime(2026, 12, 20) + timedelta(hours=hours) for hours in range(75 * 24)
    ]
    cutoffs = [
        datetime(2026, 12, 20, settings.report_cut_hour) + timedelta(days=days)
        for days in range(120)
    ]
    expected_by_period = {
        periods.daily: (cutoffs, "%Y-%m-%d"),
        periods.weekly: (
            [
                cutoff
                for cutoff in cutoffs
                if cutoff.weekday() == settings.report_weekday
            ],
            "%G-W%V",
        ),
        periods.monthly: (
            [cutoff for cutoff in cutoffs if cutoff.day == settings.report_month_day],
            None,
        ),
    }
    for period_factory, (period_ends, label_format) in expected_by_period.items():
        period = period_factory(settings)
        actual_df = (
            frame(spark, "at timestamp", zip(timestamps))
            .select("at", *named_columns(period=period.holding("at")))
            .select("at", *named_columns(**period.keys))
            .select("at", *named_columns(end=period.closes_at, label=period.label))
        )
        for timestamp, end, label in values_of(actual_df, "at", "end", "label"):
            assert end == next(cutoff for cutoff in period_ends if cutoff > timestamp)
            assert label == (
                end.strftime(label_format)
                if label_format
                else f"{end - timedelta(days=end.day):%B %Y}"
            )
