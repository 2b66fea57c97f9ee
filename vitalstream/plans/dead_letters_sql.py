"""DuckDB SQL equivalents of the dead-letter inspection and retry jobs."""

from vitalstream.plans.common_sql import (
    IS_REGISTERED,
    DEAD_LETTER_RECORDS,
    ROUTED,
    VALUE_TEXT,
    decoded,
    parse_iso_timestamp,
    parse_json_object,
    count_where,
    validated,
)
from vitalstream.plans.customers_sql import REGISTER_CUSTOMERS


def _key(path: str, *json_types: str) -> str:
    return f"if(json_type(letter, '$.{path}') IN {list(json_types)}, letter ->> '$.{path}', NULL)"


def _extract_integer(path: str, sql_type: str) -> str:
    return f"try_cast({_key(path, 'BIGINT', 'UBIGINT')} AS {sql_type})"


ENVELOPES = f"""{DEAD_LETTER_RECORDS},
opened AS (
    SELECT *, {_key("failed_at", "VARCHAR")} AS failed_text
    FROM (SELECT *, {parse_json_object("text")} AS letter FROM (SELECT *, {VALUE_TEXT} AS text FROM records))
    WHERE letter IS NOT NULL),
envelopes AS (
    SELECT partition_no, msg_offset, logged_at, {_key("original_value", "VARCHAR")} AS original_value,
        {_key("failure_reason", "VARCHAR")} AS failure_reason, {parse_iso_timestamp("failed_text")} AS failed_at,
        {_key("original_topic", "VARCHAR")} AS original_topic,
        {_extract_integer("original_partition", "INT")} AS original_partition,
        {_extract_integer("original_offset", "BIGINT")} AS original_offset,
        coalesce({_extract_integer("retry_count", "BIGINT")}, 0) AS retry_count,
        if(json_type(letter, '$.metadata.failed_rules') = 'ARRAY'
                AND list_has_all(['VARCHAR'], json_type(letter, '$.metadata.failed_rules[*]')),
            letter ->> '$.metadata.failed_rules[*]', NULL) AS failed_rules,
        {_key("metadata.retryable", "BOOLEAN")}::BOOLEAN AS retryable
    FROM opened)"""


def _backoff_seconds(retry_count: str) -> str:
    return f"CASE WHEN {retry_count} <= 0 THEN 0 WHEN {retry_count} < 5 THEN (2 ** {retry_count})::INT ELSE 30 END"


def _retry_cte(customers_table: str = "customer_profiles") -> str:
    return f"""{ENVELOPES}, {decoded("envelopes", "original_value")}, {validated("decoded")},
tried AS (
    SELECT *, CASE
        WHEN decoded AND error IS NULL AND heart_rate < 300 AND customer_id IN (SELECT customer_id FROM {customers_table})
            THEN 'success'
        WHEN retry_count >= 2 THEN 'exhausted' ELSE 'failed' END AS outcome
    FROM validated)"""


REASON_CLASS = "split_part(coalesce(failure_reason, 'unknown'), ':', 1)"
_OUTCOME_COUNTS = f"""count(*) AS attempted, {count_where("outcome = 'success'")} AS success,
    {count_where("outcome = 'failed'")} AS failed, {count_where("outcome = 'exhausted'")} AS exhausted"""

DLQ_INSPECT = f"WITH {ENVELOPES} SELECT * FROM envelopes"

DLQ_BY_REASON = f"""WITH {ENVELOPES}
SELECT *, (sum(messages) OVER (PARTITION BY reason_class))::BIGINT AS class_messages
FROM (
    SELECT coalesce(failure_reason, 'unknown') AS failure_reason, {REASON_CLASS} AS reason_class, count(*) AS messages,
        {count_where("retry_count > 0")} AS requeued, min(logged_at) AS first_logged, max(logged_at) AS last_logged
    FROM envelopes GROUP BY 1, 2)"""

DLQ_BACKOFF_SCHEDULE = f"""WITH {ENVELOPES}
SELECT partition_no, msg_offset, retry_count, {_backoff_seconds("retry_count")} AS backoff_sec,
    coalesce(failed_at, logged_at) + to_seconds(backoff_sec) AS next_attempt_at,
    next_attempt_at <= (SELECT max(logged_at) FROM records) AS is_due
FROM envelopes"""

DLQ_DEPTH = f"""WITH {_retry_cte()}
SELECT hour_start, attempted AS written, success AS recovered, exhausted,
    (sum(failed) OVER (ORDER BY hour_start))::BIGINT AS depth, depth > 100 AS over_threshold
FROM (SELECT date_trunc('hour', logged_at) AS hour_start, {_OUTCOME_COUNTS} FROM tried GROUP BY hour_start)"""

DLQ_RETRY_SUCCESS_RATES = f"""WITH {_retry_cte()}
SELECT {REASON_CLASS} AS reason_class, {_OUTCOME_COUNTS}, 100 * success / attempted AS success_percent
FROM tried GROUP BY reason_class"""

DLQ_RETRY = f"""WITH {_retry_cte()}
SELECT partition_no, msg_offset, outcome, NULL::BIGINT AS next_retry_count,
    customer_id, heart_rate::INT AS heart_rate, reading_ts, anomaly_type
FROM tried WHERE outcome = 'success'
UNION ALL
SELECT partition_no, msg_offset, outcome, if(outcome = 'failed', retry_count + 1, NULL), NULL, NULL, NULL, NULL
FROM tried WHERE outcome <> 'success'"""

DLQ_DRAIN = f"""WITH RECURSIVE {_retry_cte()},
attempts AS (
    SELECT 1 AS pass_no, retry_count, outcome FROM tried
    UNION ALL
    SELECT pass_no + 1, retry_count + 1, if(retry_count + 1 >= 2, 'exhausted', 'failed')
    FROM attempts WHERE outcome = 'failed')
SELECT pass_no, {_OUTCOME_COUNTS}, sum({_backoff_seconds("retry_count")})::BIGINT AS backoff_sec FROM attempts GROUP BY pass_no"""

REGISTER_THEN_RECOVER = f"""WITH merged AS ({REGISTER_CUSTOMERS}), {_retry_cte("merged")}
SELECT customer_id, customer_name, inserted AS newly_registered, count(*) AS recovered,
    count(DISTINCT (reading_ts, heart_rate)) AS distinct_readings, {count_where("is_anomaly")} AS anomalies
FROM tried JOIN merged USING (customer_id) WHERE outcome = 'success' GROUP BY ALL"""

# Inputs do not change between retries, so a record either succeeds on the first attempt or fails all three.
DEAD_LETTER_ROUND_TRIP = f"""WITH {ROUTED},
diverted AS (
    SELECT route, customer_id, (decoded AND error IS NULL AND heart_rate < 300 AND {IS_REGISTERED}) IS true AS recovers
    FROM routed WHERE route <> 'stored')
SELECT route AS reason_class, coalesce(customer_id, '') AS customer_id, retry_count, count(*) AS letters,
    {count_where("recovers")} AS success, {count_where("NOT recovers AND retry_count < 2")} AS failed,
    {count_where("retry_count = 2")} AS exhausted
FROM diverted, range(3) AS tries(retry_count) WHERE retry_count = 0 OR NOT recovers GROUP BY 1, 2, 3"""
