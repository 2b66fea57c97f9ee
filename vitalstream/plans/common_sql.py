"""DuckDB SQL fragments shared by the job queries. All timestamps are timezone-naive UTC."""


def _utc_cte(cte_name: str, table: str, *columns: str, distinct: str = "") -> str:
    utc_columns = ", ".join(
        f"{column} AT TIME ZONE 'UTC' AS {column}" for column in columns
    )
    return f"{cte_name} AS (SELECT {distinct} * REPLACE ({utc_columns}) FROM {table})"


READINGS = _utc_cte("readings", "stored_readings", "reading_ts", "ingested_at")
MESSAGES = _utc_cte("messages", "reading_messages", "received_at", distinct="DISTINCT")
DEAD_LETTER_RECORDS = _utc_cte(
    "records", "dead_letters", "logged_at", distinct="DISTINCT"
)
SNAPSHOTS = _utc_cte("snapshots", "quality_history", "taken_at")
SAMPLES = _utc_cte("samples", "metric_samples", "sampled_at", distinct="DISTINCT")
FIRINGS = _utc_cte(
    "firings", "alert_firings", "starts_at", "ends_at", distinct="DISTINCT"
)
ARRIVALS = """arrivals AS (
    SELECT * REPLACE (received_at AT TIME ZONE 'UTC' AS received_at,
        if(isnan(heart_rate), NULL, heart_rate) AS heart_rate)
    FROM incoming_readings)"""

IS_REGISTERED = (
    "coalesce(customer_id IN (SELECT customer_id FROM customer_profiles), false)"
)


def rounded_ratio_sql(numerator: str, denominator: str, digits: int) -> str:
    """Return SQL that divides two integers exactly and rounds half away from zero to ``digits`` decimal places."""
    scaled_numerator = f"abs({numerator})::HUGEINT * {10**digits}"
    rounded_quotient = f"{scaled_numerator} // ({denominator}) + (2 * ({scaled_numerator} % ({denominator})) >= ({denominator}))::INT"
    return f"CASE WHEN {denominator} > 0 THEN (sign({numerator}) * ({rounded_quotient}))::DOUBLE / {10**digits} END"


def count_where(condition: str) -> str:
    """Return SQL that counts the rows matching ``condition``."""
    return f"count(*) FILTER ({condition})"


def seconds(start: str, end: str) -> str:
    """Return SQL for ``end`` minus ``start`` in seconds."""
    return f"((epoch_us({end}) - epoch_us({start})) / 1e6)"


def generate_ticks(start: str, end: str, step_sec: int) -> str:
    """Return SQL that generates one row per multiple of ``step_sec`` from ``start`` to ``end``, inclusive."""
    step = f"INTERVAL {step_sec} SECOND"
    previous_tick = (
        f"time_bucket({step}, {start} - INTERVAL 1 MICROSECOND, TIMESTAMP '1970-01-01')"
    )
    return f"unnest(generate_series({previous_tick} + {step}, {end}, {step}))"


def generate_window_ends(
    timestamp: str, window_sec: int | str = 300, step_sec: int = 60
) -> str:
    """Return SQL that generates the end time of each sliding window containing ``timestamp``, one per row."""
    return generate_ticks(
        timestamp,
        f"{timestamp} + to_seconds({window_sec}) - INTERVAL 1 MICROSECOND",
        step_sec,
    )


def parse_iso_timestamp(text: str) -> str:
    """Return SQL that parses an ISO 8601 date or datetime to a timestamp, or null for any other input."""
    hh_mm_pattern = r"([01]\d|2[0-3]):[0-5]\d"
    return rf"""CASE WHEN regexp_full_match({text}, '\d{{4}}-\d\d-\d\d([T ]{hh_mm_pattern}:[0-5]\d(\.\d+)?(Z|[+-]{hh_mm_pattern})?)?')
        AND {text} NOT LIKE '0000%'
        THEN try_cast(regexp_extract({text}, '^.{{10}}(.{{9}}(\.\d{{1,6}})?)?') AS TIMESTAMP)
            - coalesce(try_cast(regexp_extract({text}, '\+?(-?{hh_mm_pattern})$', 1) || ':00' AS INTERVAL), INTERVAL 0 HOUR)
              * regexp_matches({text}, '[+-]{hh_mm_pattern}$')::INT END"""


def validated(source: str) -> str:
    """Build the ``validated`` CTE: ``source`` readings with their first error and recomputed anomaly flags."""
    return f"""validated AS (
    SELECT * RENAME (is_anomaly AS claimed_anomaly, anomaly_type AS claimed_type),
        if(error IS NULL, parsed, NULL) AS reading_ts,
        if(error IS NULL, heart_rate NOT BETWEEN 50 AND 150, NULL) AS is_anomaly,
        if(error IS NULL, CASE WHEN heart_rate < 50 THEN 'LOW' WHEN heart_rate > 150 THEN 'HIGH' END, NULL)
            AS anomaly_type
    FROM (
        SELECT *, CASE
            WHEN customer_id IS NULL OR customer_id = '' THEN 'Missing customer_id'
            WHEN customer_id NOT LIKE 'CUST-%' THEN 'Invalid customer_id format'
            WHEN heart_rate IS NULL OR heart_rate <> floor(heart_rate) THEN 'heart_rate must be integer'
            WHEN heart_rate < 20 THEN 'heart_rate below absolute minimum'
            WHEN heart_rate > 300 THEN 'heart_rate above absolute maximum'
            WHEN reading_time IS NULL OR reading_time = '' THEN 'Missing timestamp'
            WHEN parsed IS NULL THEN 'Invalid timestamp format' END AS error
        FROM (SELECT *, {parse_iso_timestamp("reading_time")} AS parsed FROM {source})))"""


def critical(source: str) -> str:
    """Build the ``critical`` CTE: ``source`` readings with their failed critical rules in ``critical_rules``."""
    return f"""critical AS (
    SELECT *, [name FOR name IN [
        if(customer_id IS NULL OR customer_id = '', 'customer_id_not_null', NULL),
        if(heart_rate IS NULL, 'heart_rate_not_null', NULL),
        if(reading_time IS NULL OR reading_time = '', 'timestamp_not_null', NULL),
        if(NOT regexp_full_match(customer_id, 'CUST-[0-9]{{3,}}'), 'customer_id_format', NULL),
        if(heart_rate < 20 OR heart_rate > 300, 'heart_rate_in_range', NULL),
        if(heart_rate <> floor(heart_rate), 'heart_rate_is_integer', NULL),
        if(reading_time IS NOT NULL AND measured_at IS NULL, 'timestamp_parseable', NULL),
        if(measured_at > received_at + INTERVAL 30 SECOND, 'timestamp_not_future', NULL)
    ] IF name IS NOT NULL] AS critical_rules
    FROM (SELECT *, if(reading_time LIKE '%:%', {parse_iso_timestamp("reading_time")}, NULL) AS measured_at FROM {source}))"""


def parse_json_object(text: str) -> str:
    """Return SQL that parses ``text`` as JSON, or null if it is not a single JSON object."""
    return f"CASE WHEN json_valid({text}) THEN if(json_type({text}) = 'OBJECT', {text}::JSON, NULL) END"


def decoded(source: str, payload_expr: str) -> str:
    """Build the ``decoded`` CTE: ``source`` rows with the reading fields parsed from the JSON in ``payload_expr``."""
    return rf"""decoded AS (
    SELECT * EXCLUDE (payload, document, whole_rate),
        if(decoded, document ->> 'customer_id', NULL) AS customer_id,
        if(decoded, whole_rate, NULL) AS heart_rate,
        if(decoded, document ->> 'timestamp', NULL) AS reading_time,
        CASE WHEN NOT decoded THEN NULL
            WHEN json_type(document, 'is_anomaly') IS NULL THEN false
            WHEN json_type(document, 'is_anomaly') = 'BOOLEAN' THEN (document ->> 'is_anomaly') = 'true'
            END AS is_anomaly,
        if(decoded, document ->> 'anomaly_type', NULL) AS anomaly_type
    FROM (
        SELECT *, whole_rate IS NOT NULL AND json_exists(document, '$.customer_id')
            AND json_exists(document, '$.timestamp') AS decoded
        FROM (
            SELECT *, CASE json_type(document, 'heart_rate')
                WHEN 'BOOLEAN' THEN ((document ->> 'heart_rate') = 'true')::BIGINT
                WHEN 'DOUBLE' THEN try_cast(trunc(try_cast(document ->> 'heart_rate' AS DOUBLE)) AS BIGINT)
                ELSE try_cast(regexp_extract(document ->> 'heart_rate', '^\s*([+-]?\d+)\s*$', 1) AS BIGINT)
                END AS whole_rate
            FROM (SELECT *, {parse_json_object("payload")} AS document
                FROM (SELECT *, {payload_expr} AS payload FROM {source})))))"""


def routed_cte(source: str, payload_expr: str, quality_check: bool = True) -> str:
    """Build the ``routed`` CTE: ``source`` messages with the ``route`` that the consumer assigns to each."""
    return f"""{decoded(source, payload_expr)}, {critical("decoded")}, {validated("critical")},
routed AS (
    SELECT *, CASE
        WHEN NOT decoded THEN 'deserialization_error'
        WHEN {quality_check} AND len(critical_rules) > 0 THEN 'dq_validation'
        WHEN error IS NOT NULL THEN 'validation_error'
        WHEN heart_rate = 300 OR NOT {IS_REGISTERED} THEN 'db_persist_error'
        ELSE 'stored' END AS route
    FROM validated)"""


VALUE_TEXT = "try(decode(msg_value))"
ROUTED = f"{MESSAGES}, {routed_cte('messages', VALUE_TEXT)}"
