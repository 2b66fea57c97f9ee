"""Test JSON encoding and decoding of readings. All malformed messages here are synthetic."""

import json
import re
from decimal import Decimal
from math import inf, nan
from random import Random

from tests import awkward
from tests.support import at, frame, collect_rows, values_of
from vitalstream.operators import codec
from vitalstream.schemas import READING_FIELDS

VALID_PAYLOAD = '{"customer_id": "CUST-001", "heart_rate": 72, "timestamp": "t", "is_anomaly": true, "anomaly_type": "LOW"}'


def decode(spark, payloads) -> list[tuple | None]:
    """Decode each payload to a reading tuple, or None if decoding fails."""
    rows = collect_rows(
        codec.decode_payloads(
            frame(spark, "n int, text string", enumerate(payloads)), "text"
        ),
        "n",
    )
    readings = [tuple(row[name] for name in READING_FIELDS) for row in rows]
    assert all(
        row["decoded"] or set(reading) == {None} for row, reading in zip(rows, readings)
    )
    return [reading if row["decoded"] else None for row, reading in zip(rows, readings)]


def decode_in_python(payload: str) -> tuple | None:
    def reject_constant(constant: str):
        raise ValueError(constant)

    def to_string(value) -> str | None:
        is_string_or_null = value is None or isinstance(value, str)
        return (
            value
            if is_string_or_null
            else json.dumps(
                value, separators=(",", ":"), ensure_ascii=False, default=float
            )
        )

    try:
        fields = json.loads(
            payload, parse_constant=reject_constant, parse_float=Decimal
        )
        customer_id, rate, timestamp = (
            fields["customer_id"],
            fields["heart_rate"],
            fields["timestamp"],
        )
        if isinstance(rate, str) and not re.fullmatch(
            r"\s*[+-]?[0-9]+\s*", rate, re.ASCII
        ):
            return None
        rate = int(rate)
    except (ValueError, KeyError, TypeError):
        return None
    is_anomaly = fields.get("is_anomaly", False)
    is_anomaly = is_anomaly if isinstance(is_anomaly, bool) else None
    reading = (
        to_string(customer_id),
        rate,
        to_string(timestamp),
        is_anomaly,
        to_string(fields.get("anomaly_type")),
    )
    return reading if -(2**63) <= rate < 2**63 else None


def test_heart_rate_is_cast_to_integer_or_rejected(spark):
    expected_rates = {
        "72": 72,
        "-0": 0,
        "72.9": 72,
        "-72.9": -72,
        "7.2e1": 72,
        "true": 1,
        "false": 0,
        '"72"': 72,
        '" +072\\n"': 72,
        "9223372036854775807": 2**63 - 1,
        **dict.fromkeys(
            [
                "9223372036854775808",
                "1e19",
                "1e400",
                '"72.0"',
                '"7 2"',
                '"1e2"',
                '"٧٢"',
                '""',
                '"72L"',
            ]
        ),
        "9223372036854775808.0e0": None,
        **dict.fromkeys(["null", "[72]", "{}", "NaN", "072", "+72", '"\\u000172"']),
    }
    readings = decode(
        spark, [VALID_PAYLOAD.replace("72", rate) for rate in expected_rates]
    )
    assert (
        dict(zip(expected_rates, (reading and reading[1] for reading in readings)))
        == expected_rates
    )


def test_rejects_payloads_that_are_not_a_single_valid_object(spark):
    malformed = [
        None,
        "",
        " ",
        "null",
        "[]",
        f"[{VALID_PAYLOAD}]",
        VALID_PAYLOAD[:-1],
        VALID_PAYLOAD * 2,
        f"{VALID_PAYLOAD},{VALID_PAYLOAD}",
        f"{VALID_PAYLOAD}]",
    ]
    malformed += [
        VALID_PAYLOAD.replace('"', "'"),
        VALID_PAYLOAD.replace("heart", "Heart"),
        '{"customer_id": "CUST-001"}',
    ]
    assert decode(spark, malformed) == [None] * len(malformed)


def test_decodes_optional_and_mistyped_fields(spark):
    cases = {
        VALID_PAYLOAD.replace("true", '{"a": 1, "a": 2}'): (
            "CUST-001",
            72,
            "t",
            None,
            "LOW",
        ),
        f" {VALID_PAYLOAD}\n": ("CUST-001", 72, "t", True, "LOW"),
        '{"timestamp": null, "heart_rate": 1, "customer_id": null}': (
            None,
            1,
            None,
            False,
            None,
        ),
        '{"customer_id": 7, "heart_rate": 1, "timestamp": [1, {"a": 2}]}': (
            "7",
            1,
            '[1,{"a":2}]',
            False,
            None,
        ),
        VALID_PAYLOAD.replace("true", '"true"').replace("CUST", "\\u00e9\\t"): (
            "é\t-001",
            72,
            "t",
            None,
            "LOW",
        ),
        VALID_PAYLOAD.replace(
            "}", ', "heart_rate": 80, "is_anomaly": null, "x": {}}'
        ): ("CUST-001", 80, "t", None, "LOW"),
    }
    assert decode(spark, cases) == list(cases.values())


def test_fuzzed_payloads_match_strict_json_parser(spark):
    """Mutate the standard payload format to exercise the boundary between the fast path and the full parser."""
    rng = Random(1)
    base_payloads = [
        VALID_PAYLOAD,
        VALID_PAYLOAD.replace(" ", ""),
        VALID_PAYLOAD.replace("true", "null").replace('"LOW"', "null"),
    ]
    payloads = []
    for _ in range(6000):
        payload = rng.choice(base_payloads)
        for _ in range(rng.choice([1, 1, 2])):
            position = rng.randrange(len(payload) + 1)
            payload = (
                payload[:position]
                + rng.choice(["", *'"\\ ,:{}[]0-.e\n\té'])
                + payload[position + rng.randrange(2) :]
            )
        payloads.append(payload)
    actual = dict(zip(payloads, decode(spark, payloads)))
    assert actual == {payload: decode_in_python(payload) for payload in payloads}
    assert 500 < sum(map(bool, actual.values())) < len(actual) - 500


def test_deduplicates_redelivered_records(spark):
    record = (2**40, 1, b"key", VALID_PAYLOAD.encode(), at(0))
    messages_df = frame(
        spark, "reading_messages", [record, record, (2**40, 2, None, b"\xff", at(1))]
    )
    assert values_of(codec.decode_messages(messages_df), "partition_no", "decoded") == [
        (1, True),
        (2, False),
    ]


def test_encoded_messages_contain_all_fields_in_order(spark):
    readings = awkward.TABLES["incoming_readings"]
    messages = collect_rows(
        codec.encode_messages(frame(spark, "incoming_readings", readings))
    )
    readings_by_id = {
        row["arrival_id"]: row for row in readings if row["customer_id"] is not None
    }
    assert len(messages) == len(readings_by_id)
    for record in messages:
        row = readings_by_id[record["msg_offset"]]
        rate = None if row["heart_rate"] in (nan, inf) else row["heart_rate"]
        fields = json.loads(record["msg_value"])
        assert list(fields) == [
            "customer_id",
            "heart_rate",
            "timestamp",
            "is_anomaly",
            "anomaly_type",
        ]
        assert list(fields.values()) == [
            (row | {"heart_rate": rate})[name] for name in READING_FIELDS
        ]
        assert isinstance(fields["heart_rate"], float) == (rate == 72.5)
        assert record["msg_key"].decode() == row["customer_id"]


def test_messages_are_partitioned_by_customer_and_ordered_by_offset(spark):
    messages = collect_rows(
        codec.encode_messages(
            frame(spark, "incoming_readings", awkward.TABLES["incoming_readings"])
        )
    )
    partition_offsets = [
        (record["partition_no"], record["msg_offset"]) for record in messages
    ]
    assert partition_offsets == sorted(partition_offsets)
    assert {partition for partition, _ in partition_offsets} == {0, 1, 2}
    assert len(
        {(record["msg_key"], record["partition_no"]) for record in messages}
    ) == len({r["msg_key"] for r in messages})
