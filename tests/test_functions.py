"""Tests for the scalar SQL expression helpers."""

import json
from datetime import datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal
from statistics import stdev

import pytest

from tests.support import at, evaluate_expression, get_physical_plan
from vitalstream.functions.instants import (
    ceil_to_interval,
    floor_to_interval,
    timestamp_literal,
    parse_iso_timestamp,
    tick_count,
    tick_sequence,
    utc_date,
    format_utc,
)
from vitalstream.functions.json_text import json_object, decode_utf8_or_hex
from vitalstream.functions.numbers import (
    OVERALL_SCORE_BANDS,
    percent,
    rounded_ratio,
    sample_stddev,
)
from vitalstream.functions.planning import filter_without_pushdown
from vitalstream.functions.sql import all_matching_labels, quoted
from vitalstream.sources.inputs import read_table

VALID_TIMESTAMPS = {
    "2026-01-05": at(-12 * 3600),
    "2026-01-05T12:00:00": at(0),
    "2026-01-05 12:00:00Z": at(0),
    "2026-01-05T12:00:00.5+00:00": at(0.5),
    "2026-01-05T12:00:00.0000019999": at(0.000001),
    "2026-01-05T17:45:00+05:45": at(0),
    "2026-01-04T12:30:00-23:30": at(0),
    "2024-02-29T00:00:00Z": datetime(2024, 2, 29),
    "1969-12-31T23:59:59.999999": datetime(1969, 12, 31, 23, 59, 59, 999999),
}
INVALID_TIMESTAMPS = [
    None,
    "",
    "2026",
    "2026-1-5",
    "12:00:00",
    "now",
    " 2026-01-05",
    "2026-01-05\n",
    "2026-01-05T12:00",
    "2026-01-05t12:00:00",
    "2026-01-05T12:00:00.",
    "2026-01-05T12:00:00+0100",
    "2026-01-05T12:00:00+24:00",
    "2026-01-05T12:00:00 UTC",
    "2026-02-29T12:00:00",
    "2026-01-05T24:00:00",
    "2026-01-05T23:59:60",
    "0000-01-01",
    "２０２６-01-05",
]


def test_parses_iso_timestamps_to_utc_with_microsecond_precision(spark):
    assert evaluate_expression(
        spark, parse_iso_timestamp("text"), "text string", zip(VALID_TIMESTAMPS)
    ) == list(VALID_TIMESTAMPS.values())


def test_invalid_timestamps_parse_to_null(spark):
    assert evaluate_expression(
        spark, parse_iso_timestamp("text"), "text string", zip(INVALID_TIMESTAMPS)
    ) == [None] * len(INVALID_TIMESTAMPS)


def test_interval_rounding_is_consistent_before_and_after_epoch(spark):
    timestamps = [at(0), at(0.000001), datetime(1969, 12, 31, 23, 59, 59)]
    rounded = evaluate_expression(
        spark,
        f"array({floor_to_interval('t', 60)}, {ceil_to_interval('t', 60)})",
        "t timestamp",
        zip(timestamps),
    )
    assert rounded == [
        [at(0), at(0)],
        [at(0), at(60)],
        [datetime(1969, 12, 31, 23, 59), datetime(1970, 1, 1)],
    ]


def test_utc_date_and_format_ignore_session_time_zone(spark):
    expression = f"array(string({utc_date('t')}), {format_utc('t')})"
    near_midnight = datetime(2026, 1, 5, 23, 30)
    assert evaluate_expression(
        spark, expression, "t timestamp", [(near_midnight,)]
    ) == [["2026-01-05", "2026-01-05 23:30:00 UTC"]]


def test_timestamp_literal_treats_naive_datetime_as_utc(spark):
    tokyo_time = at(9 * 3600).replace(tzinfo=timezone(timedelta(hours=9)))
    assert evaluate_expression(
        spark,
        f"array({timestamp_literal(at(0))}, {timestamp_literal(tokyo_time)})",
        "n int",
        [(1,)],
    ) == [[at(0), at(0)]]


def test_tick_count_matches_tick_sequence_length(spark):
    intervals = [
        (at(start), at(end)) for start in (0, 1, 15) for end in (-20, 0, 15, 15.5, 61)
    ]
    expression = f"array({tick_count('a', 'b', 15)}, coalesce(array_size({tick_sequence('a', 'b', 15)}), 0))"
    expected = [
        sum(start <= at(tick) < end for tick in range(-30, 90, 15))
        for start, end in intervals
    ]
    assert evaluate_expression(
        spark, expression, "a timestamp, b timestamp", intervals
    ) == [[count, count] for count in expected]


def test_rounded_ratio_rounds_half_away_from_zero(spark):
    pairs = [
        (numerator, denominator)
        for numerator in range(-210, 211)
        for denominator in (1, 3, 8, 40, 200)
    ]
    expected = [
        float(
            (Decimal(numerator) / denominator).quantize(Decimal("0.01"), ROUND_HALF_UP)
        )
        for numerator, denominator in pairs
    ]
    assert evaluate_expression(
        spark, rounded_ratio("a", "b", 2), "a bigint, b bigint", [*pairs, (1, 0)]
    ) == [*expected, None]


def test_percent_returns_default_for_zero_denominator(spark):
    assert evaluate_expression(
        spark, percent("a", "b", if_empty=100), "a int, b int", [(1, 8), (0, 0)]
    ) == [12.5, 100]


def test_sample_stddev_does_not_overflow_on_large_counts(spark):
    large_count = 10**12
    sums = [
        (3, 60 + 70 + 95, 60**2 + 70**2 + 95**2),
        (1, 72, 72**2),
        (large_count, large_count * 299, large_count * 299**2),
    ]
    stddevs = evaluate_expression(
        spark,
        sample_stddev("n", "total", "squares"),
        "n bigint, total bigint, squares bigint",
        sums,
    )
    assert stddevs == [pytest.approx(stdev([60, 70, 95])), None, 0]


def test_band_lower_bounds_are_inclusive(spark):
    colors = evaluate_expression(
        spark, OVERALL_SCORE_BANDS.of("score"), "score double", zip([79.9, 80, 90, 95])
    )
    assert colors == ["red", "orange", "yellow", "green"]


def test_quoted_strings_round_trip(spark):
    strings = [
        "",
        "it's",
        "back\\slash",
        "\\'",
        "${spark.app.name}",
        "100%\\_",
        "line\nbreak",
        "é–😀",
        "') OR true --",
    ]
    assert evaluate_expression(
        spark, f"array({', '.join(map(quoted, strings))})", "n int", [(1,)]
    ) == [strings]


def test_matching_labels_preserve_order_and_skip_null_conditions(spark):
    labels = all_matching_labels({"small": "n < 5", "odd": "n % 2 = 1"})
    assert evaluate_expression(spark, labels, "n int", zip([1, 7, 8, None])) == [
        ["small", "odd"],
        ["odd"],
        [],
        [],
    ]


def test_invalid_utf8_falls_back_to_hex(spark):
    payloads = ["é".encode(), b"\xff\x0a", b"", None]
    assert evaluate_expression(
        spark, decode_utf8_or_hex("raw"), "raw binary", zip(payloads)
    ) == ["é", "ff0a", "", None]


def test_json_object_includes_nulls_and_utc_offset(spark):
    (json_string,) = evaluate_expression(
        spark, json_object(at="t", note="string(NULL)"), "t timestamp", [(at(0.25),)]
    )
    assert json.loads(json_string) == {
        "at": "2026-01-05T12:00:00.250000+00:00",
        "note": None,
    }


def test_filter_without_pushdown_evaluates_expensive_column_once(spark, tiny_tables):
    hashed_df = read_table(spark, tiny_tables, "incoming_readings").selectExpr(
        "md5(reading_time) AS costly"
    )
    condition = "costly < '1' OR costly > 'e'"
    filtered_df = filter_without_pushdown(hashed_df, condition)
    assert filtered_df.count() == hashed_df.where(condition).count()
    assert get_physical_plan(filtered_df).count("md5(") == 1
