"""Tests for the aggregation of exported metric series and the efficiency of its query plans."""

import re

import pytest

from tests.support import at, frame, get_physical_plan, values_of
from vitalstream.operators.metric_export import (
    MetricFamilies,
    union_samples,
    build_stage_histograms,
)

READINGS = [
    {
        "reading_id": reading_id,
        "customer_id": customer_id,
        "heart_rate": heart_rate,
        "reading_ts": at(seconds),
    }
    for reading_id, (customer_id, heart_rate, seconds) in enumerate(
        [
            ("CUST-001", 60, 0),
            ("CUST-001", 80, 59),
            ("CUST-002", 65, 60),
            ("CUST-001", 70, 180),
        ]
    )
]


@pytest.fixture(scope="module")
def vitals(spark):
    return union_samples(
        MetricFamilies().vitals(frame(spark, "stored_readings", READINGS))
    )


@pytest.fixture(scope="module")
def timings(spark):
    schema = "finished_at timestamp, validation_seconds double, insert_seconds double"
    return union_samples(
        build_stage_histograms(frame(spark, schema, [(at(0), 0.2, 3.0)]))
    )


@pytest.mark.parametrize("family", ["vitals", "timings"])
def test_samples_are_exploded_only_after_last_shuffle_and_sort(request, family):
    plan = get_physical_plan(request.getfixturevalue(family))
    shuffle_and_sort_inputs = re.findall(
        r"^\(\d+\) (?:Exchange|Sort)\b.*\nInput \[\d+\]: (.*)", plan, re.MULTILINE
    )
    assert shuffle_and_sort_inputs
    assert not [
        columns for columns in shuffle_and_sort_inputs if "metric_name" in columns
    ]


def test_counters_accumulate_per_customer_and_gauges_do_not(vitals):
    samples_df = vitals.where(
        "metric_name IN ('heart_rate_bpm', 'heart_rate_sum') OR label_value = '70'"
    )
    assert values_of(
        samples_df, "metric_name", "customer_id", "sampled_at", "metric_value"
    ) == [
        ("heart_rate_bpm", "CUST-001", at(60), 80),
        ("heart_rate_bpm", "CUST-001", at(240), 70),
        ("heart_rate_bpm", "CUST-002", at(120), 65),
        ("heart_rate_bucket", "CUST-001", at(60), 1),
        ("heart_rate_bucket", "CUST-001", at(240), 2),
        ("heart_rate_bucket", "CUST-002", at(120), 1),
        ("heart_rate_sum", "CUST-001", at(60), 140),
        ("heart_rate_sum", "CUST-001", at(240), 210),
        ("heart_rate_sum", "CUST-002", at(120), 65),
    ]


def test_null_and_empty_ids_share_a_series_sampled_only_on_change(spark):
    routed_messages = [
        (at(0), None, None, "deserialization_error"),
        (at(1), b"", "", "dq_validation"),
        (at(2), b"CUST-001", "CUST-001", "stored"),
        (at(60), None, "CUST-001", "dq_validation"),
        (at(120), b"CUST-001", "CUST-001", "stored"),
    ]
    schema = "received_at timestamp, msg_key binary, customer_id string, route string"
    samples_df = union_samples(
        MetricFamilies().throughput(frame(spark, schema, routed_messages))
    )
    assert values_of(
        samples_df,
        "metric_name",
        "customer_id",
        "label_value",
        "sampled_at",
        "metric_value",
    ) == [
        ("readings_consumed_total", "", "", at(60), 1),
        ("readings_consumed_total", "CUST-001", "", at(60), 1),
        ("readings_consumed_total", "CUST-001", "", at(120), 2),
        ("readings_consumed_total", "CUST-001", "", at(180), 3),
        ("readings_persisted_total", "CUST-001", "", at(60), 1),
        ("readings_persisted_total", "CUST-001", "", at(180), 2),
        ("readings_produced_total", "", "", at(60), 2),
        ("readings_produced_total", "", "", at(120), 3),
        ("readings_produced_total", "CUST-001", "", at(60), 1),
        ("readings_produced_total", "CUST-001", "", at(180), 2),
        ("rejected_total", "", "deserialization_error", at(60), 1),
        ("rejected_total", "", "dq_validation", at(60), 1),
        ("rejected_total", "", "dq_validation", at(120), 2),
    ]
