"""Small test tables covering edge cases: ties, boundary values, nulls, malformed text and a hot key.

All data, including the corrupted messages, is synthetic and deterministic.
"""

import json
from datetime import datetime, timedelta
from math import inf, nan
from random import Random

from tests.support import at
from vitalstream.schemas import DIMENSIONS

HOT_CUSTOMER_ID = "CUST-107"
REGISTERED_CUSTOMER_IDS = [
    HOT_CUSTOMER_ID,
    "CUST-001",
    "CUST-002",
    "CUST-1234",
    "CUST-é<b>",
    "CUST-900",
]
SECONDS_PER_DAY = 86400

_CUSTOMER_IDS = (
    [HOT_CUSTOMER_ID] * 12
    + REGISTERED_CUSTOMER_IDS[1:5] * 2
    + ["CUST-555", "cust-001", " CUST-001", "CUST-001\n", "C" * 51, "", None]
)
_GAP_SECONDS = [
    0,
    0,
    0,
    1e-6,
    0.25,
    1,
    1,
    2,
    5,
    15,
    15,
    29.999999,
    30,
    45,
    120,
    300,
    600,
]
_HEART_RATES = [72, 72, 73, 112, 32, 49, 50, 59, 60, 100, 101, 150, 151, 190, 20, 299]
_INVALID_HEART_RATES = [None, nan, inf, 72.5, -0.0, 0, 19, 300, 301, -5, 1e20]
_INVALID_TIMESTAMPS = [
    None,
    "",
    "soon",
    "2026-01-05",
    "2026-02-30T10:00:00",
    "2026-01-05T24:00:00",
    "1970-01-01T00:00:00Z",
]
_ANOMALY_TYPES = [None, None, None, "HIGH", "LOW", "", "high", "T" * 21]
_MALFORMED_PAYLOADS = [
    None,
    b"",
    b"null",
    b"[]",
    b"7",
    b'"text"',
    b"{",
    b"{}",
    b"\xff\xfe{}",
    b"{'customer_id': 1}",
]


def _generate_timestamps(random: Random, count: int, jumps: int = 0) -> list[datetime]:
    """Generate non-decreasing timestamps with frequent ties, exact-threshold gaps and about ``jumps`` gaps of hours or days."""
    current_time, timestamps = at(0), []
    for _ in range(count):
        jump_seconds = (
            random.choice([SECONDS_PER_DAY / 2, 11 * 3600, 4 * SECONDS_PER_DAY])
            if random.random() < jumps / count
            else 0
        )
        current_time += timedelta(seconds=random.choice(_GAP_SECONDS) + jump_seconds)
        if random.random() < 0.2:
            current_time += (at(0) - current_time) % timedelta(seconds=15)
        timestamps.append(current_time)
    return timestamps


def _reading(random: Random, received_at: datetime) -> dict:
    measured_at = received_at + timedelta(
        seconds=random.choice([0, 0, -1, -300, -301, 30, 31, -2 * SECONDS_PER_DAY])
    )
    timestamp_strings = [
        measured_at.isoformat() + "+00:00",
        measured_at.isoformat(timespec="microseconds") + "999Z",
        measured_at.isoformat(" "),
        (measured_at + timedelta(hours=5, minutes=45)).isoformat() + "+05:45",
    ]
    return {
        "customer_id": random.choice(_CUSTOMER_IDS),
        "heart_rate": random.choice(
            _INVALID_HEART_RATES if random.random() < 0.15 else _HEART_RATES
        ),
        "reading_time": random.choice(
            _INVALID_TIMESTAMPS if random.random() < 0.1 else timestamp_strings
        ),
        "is_anomaly": random.choice([True, True, False, None]),
        "anomaly_type": random.choice(_ANOMALY_TYPES),
    }


def _generate_payload(random: Random, received_at: datetime) -> bytes | None:
    fields = {
        key.replace("reading_time", "timestamp"): value
        for key, value in _reading(random, received_at).items()
    }
    if fields["heart_rate"] in (nan, inf) or random.random() < 0.1:
        fields["heart_rate"] = random.choice(["72", " +72 ", "72.0", True, 2**63, [72]])
    if random.random() < 0.1:
        fields[
            random.choice(["customer_id", "is_anomaly", "anomaly_type", "extra"])
        ] = random.choice([7, "true", [1]])
    if random.random() < 0.1:
        del fields[random.choice(list(fields))]
    payload = json.dumps(fields, ensure_ascii=random.random() < 0.5).encode()
    return (
        random.choice([*_MALFORMED_PAYLOADS, payload[:-1], payload + payload])
        if random.random() < 0.08
        else payload
    )


def _add_duplicates(random: Random, rows: list) -> list:
    return rows + random.sample(rows, len(rows) // 10)


def _generate_incoming_readings(random: Random) -> list[dict]:
    rows, batch_id = [], 0
    for arrival_id, received_at in zip(
        random.sample(range(5000), 900), _generate_timestamps(random, 900, jumps=2)
    ):
        reading = (
            random.choice(rows[-9:])
            if rows and random.random() < 0.2
            else _reading(random, received_at)
        )
        batch_id += random.random() < 0.1
        rows.append(
            reading
            | {
                "arrival_id": arrival_id,
                "batch_id": batch_id,
                "received_at": received_at,
            }
        )
    repeated_readings = [
        rows[400] | {"arrival_id": 6000 + n, "received_at": rows[n]["received_at"]}
        for n in range(400, 700)
    ]
    return sorted(
        rows + repeated_readings,
        key=lambda row: (row["received_at"], row["arrival_id"]),
    )


def _generate_stored_readings(random: Random) -> list[tuple]:
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 500),
        *_generate_timestamps(random, 1200, jumps=20),
    ]
    return [
        (
            reading_id,
            random.choice(
                [HOT_CUSTOMER_ID] * 5 + REGISTERED_CUSTOMER_IDS[1:5] + ["CUST-555"]
            ),
            random.choice([*_HEART_RATES, 1]),
            measured_at,
            random.choice([True, True, False, None]),
            random.choice(_ANOMALY_TYPES),
            random.choice(
                [
                    None,
                    *(
                        measured_at + timedelta(seconds=lag)
                        for lag in (0.0005, 5, 5.000001, -2, 700)
                    ),
                ]
            ),
        )
        for reading_id, measured_at in zip(
            random.sample(range(5000), len(timestamps)), timestamps
        )
    ]


def _generate_messages(random: Random) -> list[tuple]:
    keys = [HOT_CUSTOMER_ID.encode(), b"CUST-001", b"", b"\xff", None]
    rows = [
        (
            2**33 + index // 3,
            index % 3,
            random.choice(keys),
            _generate_payload(random, received_at),
            received_at,
        )
        for index, received_at in enumerate(_generate_timestamps(random, 600, jumps=3))
    ]
    return _add_duplicates(random, rows)


def _generate_envelope(random: Random, logged_at: datetime) -> bytes | None:
    payload = _generate_payload(random, logged_at)
    rule_metadata = {
        "failed_rules": random.choice([["a", "b"], [], ["a", 1], "a"]),
        "retryable": random.choice([False, "no"]),
    }
    fields = {
        "original_value": payload and payload.decode(errors="replace") or None,
        "failure_reason": random.choice(
            ["db_persist_error: down"] * 4
            + ["dq_validation: a:\nb", "odd", "", None, 5]
        ),
        "failed_at": random.choice(
            [logged_at.isoformat() + "+00:00", *_INVALID_TIMESTAMPS]
        ),
        "original_topic": "readings",
        "original_partition": random.choice([None, 1, "1", 2**40]),
        "original_offset": random.choice([None, 2**40, 1.5]),
        "retry_count": random.choice([0, 0, 0, 1, 2, 3, 5, 4000, -1, "2", None]),
        "metadata": random.choice([{}, None, [], rule_metadata]),
    }
    if random.random() < 0.1:
        del fields[random.choice(list(fields))]
    return (
        random.choice(_MALFORMED_PAYLOADS)
        if random.random() < 0.08
        else json.dumps(fields).encode()
    )


def _generate_dead_letters(random: Random) -> list[tuple]:
    rows = [
        (
            index // 2,
            index % 2,
            random.choice([None, b"CUST-001"]),
            _generate_envelope(random, logged_at),
            logged_at,
        )
        for index, logged_at in enumerate(_generate_timestamps(random, 400, jumps=2))
    ]
    return _add_duplicates(random, rows)


def _generate_quality_history(random: Random) -> list[tuple]:
    def generate_failure_counts(names: list) -> list[tuple]:
        return [
            (random.choice(names), random.choice([1, 1, 2, 0, None]))
            for _ in range(random.randrange(4))
        ]

    rule_names = [
        "heart_rate_in_range",
        "timestamp_not_stale",
        "anomaly_rate_bounded",
        "Retired",
        "é",
        None,
    ]
    scores = [100, 95, 90, 80, 79.5, 40]
    return [
        (
            snapshot_id,
            snapshot_time,
            record_count := random.choice([0, 1, 50]),
            record_count - record_count // 3,
            record_count // 3,
            random.choice(scores),
            {name: random.choice([*scores, None]) for name in DIMENSIONS},
            generate_failure_counts(rule_names),
            generate_failure_counts(_CUSTOMER_IDS),
            "spark",
            random.random() < 0.2,
        )
        for snapshot_id, snapshot_time in zip(
            random.sample(range(900), 300), _generate_timestamps(random, 300, jumps=16)
        )
    ]


def _generate_metric_samples(random: Random) -> list[tuple]:
    gauges = {
        ("overall_score", "", ""): [95, 90, 85, 85, 85, 80, 70],
        ("validity_score", "", ""): [95, 80, 79],
        ("anomaly_percent", "", ""): [0, 5, 15],
        ("producer_connected", "", ""): [0, 1],
        ("consumer_connected", "", ""): [1],
        ("database_connected", "", ""): [1],
        ("uptime_seconds", "", ""): [5400],
        ("device_status", HOT_CUSTOMER_ID, ""): [0, 0, 0, 1],
    }
    counters = [
        ("valid_total", "", ""),
        ("spikes_total", HOT_CUSTOMER_ID, "up"),
        ("insert_seconds_sum", "", ""),
        ("insert_seconds_count", "", ""),
        *(("rejected_total", "", reason) for reason in ("a", "b")),
        *(
            ("rule_failures_total", "", rule)
            for rule in ("heart_rate_in_range", "timestamp_parseable", "other")
        ),
        *(
            ("insert_seconds_bucket", "", upper_bound)
            for upper_bound in ("0.25", "1.0", "10", "+Inf", "junk")
        ),
    ]
    rows = []
    for instance in ("east", "west"):
        for series in [*gauges, *counters]:
            total = 0
            for sampled_at in _generate_timestamps(
                random, 400 if (instance, series[0]) == ("east", "valid_total") else 50
            ):
                total = (
                    random.choice([0, 2])
                    if random.random() < 0.05
                    else total + random.choice([0, 0, 1, 7])
                )
                value = random.choice(gauges.get(series, [total]))
                rows.append(
                    (
                        instance,
                        *series,
                        sampled_at,
                        nan if random.random() < 0.05 else value,
                    )
                )
    return _add_duplicates(random, list({row[:-1]: row for row in rows}.values()))


def _generate_alert_firings(random: Random) -> list[tuple]:
    durations = [0, -5, 5, 10, 30, 45, 120, 300, 310, 330, 600]
    rows = [
        (
            random.choice(["down", "down", "down", "slow"]),
            random.choice(["east", "west", "north"]),
            random.choice(["", "", "", HOT_CUSTOMER_ID]),
            random.choice(["critical", "critical", "warning", "Critical", None]),
            starts_at,
            starts_at + timedelta(seconds=random.choice(durations)),
        )
        for starts_at in _generate_timestamps(random, 500, jumps=2)
    ]
    long_running_alerts = [
        ("full", "east", "", "critical", at(7), None),
        ("full", "west", "", "warning", at(0), at(9 * 3600)),
    ]
    return _add_duplicates(random, rows + long_running_alerts)


def _generate_signups(random: Random) -> list[tuple]:
    names = ["Ada", "Bo", "", None, "é" * 100, "n" * 101]
    ages = [None, 0, 1, 149, 150]
    return [
        (
            signup_id,
            random.choice(_CUSTOMER_IDS),
            random.choice(names),
            random.choice(ages),
            at(-signup_id),
        )
        for signup_id in random.sample(range(900), 200)
    ]


_TABLE_GENERATORS = {
    "customer_signups": _generate_signups,
    "incoming_readings": _generate_incoming_readings,
    "stored_readings": _generate_stored_readings,
    "reading_messages": _generate_messages,
    "dead_letters": _generate_dead_letters,
    "quality_history": _generate_quality_history,
    "metric_samples": _generate_metric_samples,
    "alert_firings": _generate_alert_firings,
}

TABLES = {
    name: generate(Random(name)) for name, generate in _TABLE_GENERATORS.items()
} | {
    "customer_profiles": [
        (customer_id, f" O'Näme {age} ", age, age and at(-SECONDS_PER_DAY))
        for customer_id, age in zip(REGISTERED_CUSTOMER_IDS, [30, 45, None, 60, 30, 80])
    ],
    "alert_rules": [
        ("score_low", "gauge", "overall_score", None, 300, "<", 90, 60, "warning"),
        ("score_brief", "gauge", "overall_score", None, 20, "<", 90, 0, None),
        ("device_failed", "gauge", "device_status", None, 300, "==", 0, 20, "critical"),
        ("spike_storm", "increase", "spikes_total", None, 3600, ">", 3, 30, "warning"),
        ("busy", "rate", "valid_total", None, 100, ">", 0.01, 15, "warning"),
        (
            "rules_surge",
            "total_rate",
            "rule_failures_total",
            None,
            300,
            ">",
            0,
            180,
            "critical",
        ),
        (
            "rejections",
            "ratio",
            "rejected_total",
            "valid_total",
            300,
            ">",
            10,
            45,
            "warning",
        ),
        ("lone_ratio", "ratio", "rejected_total", None, 60, ">=", 10, 0, "warning"),
        (
            "slow_inserts",
            "p95",
            "insert_seconds_bucket",
            None,
            300,
            ">",
            0.6,
            30,
            "warning",
        ),
        ("blind", "increase", "valid_total", None, 0, ">", 0, 0, "warning"),
        ("unheard_of", "median", "valid_total", None, 300, ">", 0, 0, "warning"),
    ],
    "custom_rules": [
        (
            "flag_present",
            "completeness",
            "warning",
            "not_null",
            "is_anomaly",
            None,
            None,
            None,
            None,
            None,
            True,
        ),
        (
            "rate_present",
            "completeness",
            "critical",
            "not_null",
            "heart_rate",
            None,
            None,
            None,
            None,
            90,
            True,
        ),
        (
            "switched_off",
            "validity",
            "info",
            "not_null",
            "heart_rate",
            None,
            None,
            None,
            None,
            None,
            False,
        ),
        (
            "it's ${odd}",
            "validity",
            "info",
            "between",
            "heart_rate",
            50,
            None,
            None,
            None,
            50,
            True,
        ),
        (
            "known_type",
            "validity",
            "info",
            "in_set",
            "anomaly_type",
            None,
            None,
            ["HIGH", "", "l'ow"],
            None,
            75,
            True,
        ),
        (
            "nothing_fits",
            "validity",
            "info",
            "in_set",
            "anomaly_type",
            None,
            None,
            [],
            None,
            None,
            True,
        ),
        (
            "no_list",
            "validity",
            "info",
            "in_set",
            "anomaly_type",
            None,
            None,
            None,
            None,
            None,
            True,
        ),
        (
            "has_digits",
            "validity",
            "info",
            "regex",
            "customer_id",
            None,
            None,
            None,
            r"\d{3}",
            None,
            True,
        ),
        (
            "bad_pattern",
            "validity",
            "info",
            "regex",
            "customer_id",
            None,
            None,
            None,
            "(",
            None,
            True,
        ),
        (
            "unfit_field",
            "validity",
            "info",
            "between",
            "customer_id",
            1,
            2,
            None,
            None,
            None,
            True,
        ),
        (
            "no_such_field",
            "validity",
            "info",
            "not_null",
            "pulse",
            None,
            None,
            None,
            None,
            None,
            True,
        ),
        (
            "no_such_kind",
            "validity",
            "info",
            "unique",
            "heart_rate",
            None,
            None,
            None,
            None,
            None,
            True,
        ),
        (
            "calm",
            "statistical",
            "info",
            "mean_between",
            "heart_rate",
            60,
            110,
            None,
            None,
            None,
            True,
        ),
        (
            "not_flat",
            "statistical",
            "info",
            "stdev_between",
            "heart_rate",
            4.3,
            90,
            None,
            None,
            None,
            True,
        ),
    ],
}
