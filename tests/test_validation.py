"""Tests for structural validation, anomaly flags and table constraints."""

from math import inf, nan

from tests.support import at, frame, collect_rows, values_of
from vitalstream import Settings
from vitalstream.operators import customers, validation

VALID_READING = {
    "customer_id": "CUST-001",
    "heart_rate": 72,
    "reading_time": "2026-01-05T12:00:00+00:00",
    "is_anomaly": False,
}


def arrivals(spark, overrides):
    """Build incoming readings one second apart, applying each dict of overrides to a valid reading."""
    rows = [
        VALID_READING
        | {"arrival_id": i, "batch_id": 0, "received_at": at(i)}
        | override
        for i, override in enumerate(overrides)
    ]
    return frame(spark, "incoming_readings", rows)


def column(result, column_name: str) -> list:
    return [row[column_name] for row in collect_rows(result, "arrival_id")]


def test_reports_first_error_and_offending_value(spark):
    cases = [
        ({}, None, None),
        ({"heart_rate": 20}, None, None),
        (
            {"heart_rate": 300, "customer_id": "CUST-", "reading_time": "2026-01-05"},
            None,
            None,
        ),
        ({"customer_id": None}, "Missing customer_id", None),
        ({"customer_id": "", "heart_rate": 0}, "Missing customer_id", ""),
        (
            {"customer_id": "cust-001", "reading_time": ""},
            "Invalid customer_id format",
            "cust-001",
        ),
        ({"heart_rate": None}, "heart_rate must be integer", None),
        ({"heart_rate": nan}, "heart_rate must be integer", "NaN"),
        ({"heart_rate": 10.5}, "heart_rate must be integer", "10.5"),
        (
            {"heart_rate": 19, "reading_time": None},
            "heart_rate below absolute minimum",
            "19.0",
        ),
        ({"heart_rate": 301}, "heart_rate above absolute maximum", "301.0"),
        ({"heart_rate": inf}, "heart_rate above absolute maximum", "Infinity"),
        ({"reading_time": ""}, "Missing timestamp", ""),
        ({"reading_time": "yesterday"}, "Invalid timestamp format", "yesterday"),
    ]
    overrides, expected_errors, expected_values = map(list, zip(*cases))
    validated = validation.validate(arrivals(spark, overrides)).toArrow()
    assert column(validated, "error") == expected_errors
    assert column(validated, "offending_value") == expected_values


def test_anomaly_flags_are_recomputed_from_heart_rate(spark):
    sender_flags = {"is_anomaly": True, "anomaly_type": "HIGH"}
    validated_df = validation.validate(
        arrivals(
            spark,
            [sender_flags | {"heart_rate": rate} for rate in (49, 50, 150, 151, 5)],
        )
    )
    assert column(validated_df, "anomaly_type") == ["LOW", None, None, "HIGH", None]
    assert column(validated_df, "is_anomaly") == [True, False, False, True, None]


def test_thresholds_are_configurable(spark):
    readings_df = arrivals(spark, [{"heart_rate": rate} for rate in (5, 49, 101)])
    validated_df = validation.validate(
        readings_df, Settings(min_rate=0, low_rate=0, high_rate=100)
    )
    assert values_of(validated_df, "arrival_id", "is_anomaly") == [
        (0, False),
        (1, False),
        (2, True),
    ]


def test_anomaly_rate_is_computed_over_valid_readings(spark):
    readings_df = arrivals(
        spark, [{}, {"customer_id": "", "is_anomaly": True}, {"heart_rate": 160}]
    )
    totals_df = validation.compute_validation_totals(validation.validate(readings_df))
    assert values_of(
        totals_df, "validated", "rejected", "rejection_rate", "anomaly_rate"
    ) == [(2, 1, 33.33, 50.0)]


def test_table_constraints_are_stricter_than_validation(spark):
    profiles_df = frame(spark, "customer_profiles", [("CUST-001", "Ada", 36, None)])
    readings_df = arrivals(
        spark,
        [{}, {"heart_rate": 300}, {"customer_id": "CUST-002"}, {"heart_rate": 301}],
    )
    violations = column(
        validation.with_constraint_violation(
            validation.validate(readings_df), profiles_df
        ),
        "refusal",
    )
    assert violations == [None, "heart_rate_check", "unknown_customer", None]


def test_valid_reading_resets_error_streak(spark):
    readings_df = arrivals(
        spark, [{"heart_rate": rate} for rate in (0, 0, 0, 72, 0, 72, 0, 0)]
    )
    streaks_df = validation.compute_error_streaks(readings_df)
    assert values_of(
        streaks_df, "readings", "errors", "longest_streak", "current_streak"
    ) == [(8, 6, 3, 2)]


def test_keeps_first_valid_signup_per_new_customer(spark):
    profiles_df = frame(spark, "customer_profiles", [("CUST-001", "Ada", 36, None)])
    signups = [
        (1, "CUST-002", "Too old", 150),
        (2, "CUST-002", "Bo", None),
        (3, "CUST-002", "Cy", 9),
    ]
    signups.append((0, "CUST-001", "Not Ada", 20))
    validated_df = customers.validate_signups(
        frame(spark, "customer_signups", [(*row, at(row[0])) for row in signups])
    )
    new_profiles_df = customers.build_new_profiles(validated_df, profiles_df)
    assert values_of(new_profiles_df, "customer_id", "customer_name", "created_at") == [
        ("CUST-002", "Bo", at(2))
    ]
