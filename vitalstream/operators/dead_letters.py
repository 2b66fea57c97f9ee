"""Dead-letter queue (DLQ) operators: build, parse and retry envelopes for records that cannot be stored."""

from datetime import datetime

from pyspark.sql import Column, DataFrame

from vitalstream.functions.instants import (
    HOUR,
    SECONDS_PER_MINUTE,
    floor_to_interval,
    timestamp_literal,
    parse_iso_timestamp,
    add_seconds,
)
from vitalstream.functions.json_text import (
    strict_cast,
    json_object,
    strict_string_array,
    decode_utf8_or_hex,
    try_decode_utf8,
    parse_json_object,
)
from vitalstream.functions.numbers import percent
from vitalstream.functions.sql import (
    first_matching_label,
    named_columns,
    quoted,
    record,
)
from vitalstream.operators.codec import (
    MESSAGE_KEY,
    decode_payloads,
    deduplicate_records,
    reading_to_json,
)
from vitalstream.operators.quality import failure_details
from vitalstream.operators.quality_rules import RuleSuite
from vitalstream.operators.validation import validate, with_constraint_violation
from vitalstream.operators.windows import aggregate_sliding_windows
from vitalstream.settings import DEFAULTS, Settings
from vitalstream.sources.folders import materialize

ENVELOPE_COLUMNS = [
    *MESSAGE_KEY,
    "logged_at",
    "original_value",
    "failure_reason",
    "failed_at",
    "original_topic",
    "original_partition",
    "original_offset",
    "retry_count",
    "failed_rules",
    "retryable",
]
REASON_CLASS = "substring_index(coalesce(failure_reason, 'unknown'), ':', 1)"
# A dead letter reuses the original message's partition and offset, so writes are idempotent.
ORIGINAL_KEY_COLUMNS = {
    "partition_no": "original_partition",
    "msg_offset": "original_offset",
}
OUTCOMES = ("success", "failed", "exhausted")

# Envelope keys, in serialization order.
_ENVELOPE_KEYS = (
    "original_value",
    "failure_reason",
    "failed_at",
    "original_topic",
    "original_partition",
    "original_offset",
    "retry_count",
    "metadata",
)


def envelope(**overrides: str) -> str:
    """Return a SQL expression that builds a dead letter's JSON envelope.

    Each key uses the SQL expression in ``overrides``, falling back to the column of the same name.
    ``retry_count`` defaults to 0 and ``metadata`` to an empty map.
    """
    columns = {key: key for key in _ENVELOPE_KEYS}
    return json_object(
        **columns
        | {"retry_count": "0", "metadata": "CAST(map() AS map<string, string>)"}
        | overrides
    )


def build_topic_columns(**overrides: str) -> list[Column]:
    """Build the columns of a DLQ topic record from ``envelope`` and the original message's columns."""
    defaults = {
        "msg_offset": "msg_offset",
        "partition_no": "partition_no",
        "msg_key": "msg_key",
        "msg_value": "binary(envelope)",
        "logged_at": "failed_at",
    }
    return named_columns(**defaults | overrides)


def quality_failure_reason(suite: RuleSuite) -> str:
    """Return a SQL expression for a flagged row's failure reason, listing all failed rules including warnings."""
    return f"concat('dq_validation: ', array_join({failure_details(suite)['failed_rules']}, ', '))"


def quality_failure_metadata(suite: RuleSuite) -> str:
    """Return a SQL expression for a flagged row's envelope metadata."""
    details = failure_details(suite)
    details["dq_severity"] = details.pop("severity")
    return record(**details)


def undecodable_letters(
    messages: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build a dead letter for each message that failed to decode, preserving its payload, key and source."""
    return (
        messages.where("NOT decoded")
        .select(
            *named_columns(
                original_partition="partition_no",
                original_offset="msg_offset",
                key_hex="lower(hex(msg_key))",
                original_value=decode_utf8_or_hex("msg_value"),
                failure_reason="concat('deserialization_error: ', decode_error)",
                failed_at="received_at",
                retry_count="0",
            )
        )
        .select(
            "*",
            *named_columns(envelope=envelope(original_topic=quoted(settings.topic))),
        )
    )


def build_quality_dead_letters(
    rejected: DataFrame, suite: RuleSuite, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build a dead letter for each row rejected by a critical rule, with the failure details as metadata."""
    envelope_expr = envelope(
        original_value=reading_to_json(),
        failed_at="received_at",
        original_topic=quoted(settings.topic),
        original_partition="int(NULL)",
        original_offset="bigint(NULL)",
        metadata=quality_failure_metadata(suite),
    )
    return rejected.select(
        "*", *named_columns(failure_reason=quality_failure_reason(suite))
    ).select(
        "arrival_id",
        "failure_reason",
        *named_columns(
            failed_dimensions=failure_details(suite)["failed_dimensions"],
            failed_at="received_at",
            envelope=envelope_expr,
        ),
    )


def parse_envelopes(records: DataFrame) -> DataFrame:
    """Deduplicate DLQ topic records and parse them into typed columns with a ``readable`` flag.

    A missing or wrongly typed field becomes null, except ``retry_count``, which defaults to 0.
    """
    decoded = deduplicate_records(records, "logged_at").select(
        "*", *named_columns(_text=try_decode_utf8("msg_value"))
    )
    parsed = parse_json_object(
        decoded,
        "_text",
        ", ".join(f"{key}: variant" for key in _ENVELOPE_KEYS),
        "_keys",
    )
    return parsed.select(
        *MESSAGE_KEY,
        "msg_key",
        "logged_at",
        *named_columns(
            readable="_keys IS NOT NULL",
            original_value=strict_cast("_keys.original_value", "string"),
            failure_reason=strict_cast("_keys.failure_reason", "string"),
            _failed_at=strict_cast("_keys.failed_at", "string"),
            failed_at=parse_iso_timestamp("_failed_at"),
            original_topic=strict_cast("_keys.original_topic", "string"),
            original_partition=f"try_cast({strict_cast('_keys.original_partition', 'bigint')} AS int)",
            original_offset=strict_cast("_keys.original_offset", "bigint"),
            retry_count=f"coalesce({strict_cast('_keys.retry_count', 'bigint')}, 0)",
            failed_rules=strict_string_array(
                "try_variant_get(_keys.metadata, '$.failed_rules')"
            ),
            retryable=strict_cast(
                "try_variant_get(_keys.metadata, '$.retryable')", "boolean"
            ),
            metadata="_keys.metadata",
        ),
    ).drop("_failed_at")


def get_readable_dead_letters(records: DataFrame) -> DataFrame:
    """Return the parsed DLQ envelopes, skipping malformed records."""
    return parse_envelopes(records).where("readable")


def count_by_reason(dead_letters: DataFrame) -> DataFrame:
    """Count dead letters per failure reason, alongside the total for each reason class.

    Reasons include the offending value and can have high cardinality within a class, so class totals
    are joined back rather than computed with a window function.
    """
    reason_counts = materialize(
        dead_letters.groupBy(
            *named_columns(
                failure_reason="coalesce(failure_reason, 'unknown')",
                reason_class=REASON_CLASS,
            )
        ).agg(
            *named_columns(
                messages="count(*)",
                requeued="count_if(retry_count > 0)",
                first_logged="min(logged_at)",
                last_logged="max(logged_at)",
            )
        )
    )
    class_totals = reason_counts.groupBy("reason_class").agg(
        *named_columns(class_messages="sum(messages)")
    )
    return reason_counts.join(class_totals, "reason_class").select(
        *reason_counts.columns, "class_messages"
    )


def with_backoff(dead_letters: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add ``backoff_sec`` and ``next_attempt_at`` using capped exponential backoff."""
    backoff = f"if(retry_count > 0, int(least(power(2, retry_count), {settings.backoff_cap_sec})), 0)"
    return dead_letters.select(
        "*",
        *named_columns(
            backoff_sec=backoff,
            next_attempt_at=add_seconds("coalesce(failed_at, logged_at)", backoff),
        ),
    )


def retry(
    dead_letters: DataFrame,
    customers: DataFrame,
    settings: Settings = DEFAULTS,
    due_by: datetime | None = None,
) -> DataFrame:
    """Reprocess each dead letter's payload and add its ``outcome``.

    A retry succeeds if the payload decodes, validates and meets the table constraints; the row then holds
    the recovered reading. Otherwise it is marked failed and gets a ``next_envelope``, or exhausted if this
    was the final attempt; ``problem`` holds the error. A dead letter whose backoff ends after ``due_by``
    is deferred: it is requeued without incrementing its retry count.
    """
    validated = with_constraint_violation(
        validate(
            decode_payloads(with_backoff(dead_letters, settings), "original_value"),
            settings,
        ),
        customers,
    )
    outcome_conditions = {
        "unreadable": "NOT readable",
        "deferred": (
            f"next_attempt_at > {timestamp_literal(due_by)}" if due_by else "false"
        ),
        "success": "problem IS NULL",
        "exhausted": f"retry_count >= {settings.max_retries - 1}",
    }
    requeue_envelope = envelope(
        retry_count="retry_count + int(outcome = 'failed')",
        metadata="coalesce(metadata, parse_json('{}'))",
    )
    recovered_columns = {
        name: f"if(outcome = 'success', {value}, NULL)"
        for name, value in {
            "customer_id": "customer_id",
            "heart_rate": "int(heart_rate)",
            "reading_ts": "reading_ts",
            "is_anomaly": "is_anomaly",
            "anomaly_type": "anomaly_type",
        }.items()
    }
    return (
        validated.select(
            "*", *named_columns(problem="coalesce(decode_error, error, refusal)")
        )
        .select(
            "*",
            *named_columns(outcome=first_matching_label(outcome_conditions, "failed")),
        )
        .select(
            *MESSAGE_KEY,
            "msg_key",
            "logged_at",
            "failure_reason",
            "retry_count",
            "backoff_sec",
            "next_attempt_at",
            "outcome",
            "problem",
            *named_columns(
                original_value="if(outcome = 'exhausted', original_value, NULL)",
                next_retry_count="if(outcome = 'failed', retry_count + 1, NULL)",
                next_envelope=f"if(outcome IN ('failed', 'deferred'), {requeue_envelope}, NULL)",
                **recovered_columns,
            ),
        )
    )


def outcome_counts() -> dict[str, str]:
    """Return aggregate expressions that count :func:`retry` results, in total and per outcome."""
    return {"attempted": "count(*)"} | {
        name: f"count_if(outcome = '{name}')" for name in OUTCOMES
    }


def compute_retry_statistics(retry_results: DataFrame) -> DataFrame:
    """Compute :func:`retry` outcome counts and the success rate per reason class."""
    return (
        retry_results.groupBy(*named_columns(reason_class=REASON_CLASS))
        .agg(*named_columns(**outcome_counts()))
        .select("*", *named_columns(success_percent=percent("success", "attempted")))
    )


def depth(retry_results: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Count written, recovered and exhausted dead letters per hour, with the resulting queue depth.

    The running sum operates on one row per hour, so an unpartitioned window is safe.
    """
    return (
        retry_results.groupBy(
            *named_columns(hour_start=floor_to_interval("logged_at", HOUR))
        )
        .agg(
            *named_columns(
                written="count(*)",
                recovered="count_if(outcome = 'success')",
                exhausted="count_if(outcome = 'exhausted')",
            )
        )
        .select(
            "*",
            *named_columns(
                depth="sum(written - recovered - exhausted) OVER (ORDER BY hour_start)"
            ),
        )
        .select(
            "*", *named_columns(over_threshold=f"depth > {settings.dlq_depth_limit}")
        )
    )


def compute_dead_letter_accumulation(dead_letters: DataFrame) -> DataFrame:
    """Count dead letters per ``reason_class`` in 1-hour and 10-minute windows that slide every 5 minutes."""
    exploded = dead_letters.select(
        "reason_class",
        "logged_at",
        *named_columns(span=f"explode(array({HOUR}, {10 * SECONDS_PER_MINUTE}))"),
    )
    return aggregate_sliding_windows(
        exploded,
        ["reason_class"],
        "logged_at",
        window_sec="span",
        step_sec=5 * SECONDS_PER_MINUTE,
        messages_1h=f"sum(int(span = {HOUR}))",
        messages_10m=f"sum(int(span < {HOUR}))",
    )
