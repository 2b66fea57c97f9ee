"""Serialize readings to JSON messages and deserialize them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalstream.functions.json_text import (
    strict_cast,
    json_object,
    try_decode_utf8,
    parse_json_object,
)
from vitalstream.functions.planning import prevent_inlining
from vitalstream.functions.sql import first_matching_label, named_columns, record
from vitalstream.schemas import READING_FIELDS
from vitalstream.settings import DEFAULTS, Settings

MESSAGE_KEY = ["partition_no", "msg_offset"]

# Fast path for the standard producer format with no escape sequences. Nearly all messages match it, and splitting
# on double quotes is several times faster than the JSON parser.
_SIMPLE_STRING_PATTERN = r'"[^"\\\x00-\x1f]*+"'
_SIMPLE_MESSAGE_PATTERN = (
    rf'\A\{{"customer_id": ?{_SIMPLE_STRING_PATTERN}, ?"heart_rate": ?-?(?:0|[1-9][0-9]{{0,17}}), ?"timestamp": ?{_SIMPLE_STRING_PATTERN},'
    rf' ?"is_anomaly": ?(?:false|true|null), ?"anomaly_type": ?(?:null|{_SIMPLE_STRING_PATTERN})\}}\z'
)

# String fields accept any JSON value as its compact text; variant fields preserve the JSON type.
_PAYLOAD_SCHEMA = "customer_id: string, heart_rate: variant, timestamp: string, is_anomaly: variant, anomaly_type: string"

# Spark would trim these as whitespace when casting from a string.
_CONTROL_CHARACTERS = r"[\x00-\x08\x0e-\x1f\x7f]"

_SERIALIZED_RATE = """CASE
    WHEN isnan(heart_rate) OR abs(double(heart_rate)) = double('inf') THEN NULL
    WHEN heart_rate % 1 <> 0 OR abs(double(heart_rate)) >= 1e38 THEN CAST(heart_rate AS variant)
    WHEN abs(double(heart_rate)) < 1e18 THEN CAST(bigint(heart_rate) AS variant)
    ELSE CAST(CAST(heart_rate AS decimal(38, 0)) AS variant) END"""


def reading_to_json() -> str:
    """Return a SQL expression that serializes a reading to JSON.

    NaN and infinity become null because JSON cannot represent them. Integral rates are written without ``.0``.
    """
    return json_object(
        customer_id="customer_id",
        heart_rate=_SERIALIZED_RATE,
        timestamp="reading_time",
        is_anomaly="is_anomaly",
        anomaly_type="anomaly_type",
    )


def encode_messages(arrivals: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Encode each reading with a non-null ``customer_id`` as a topic record, sorted by partition and offset.

    Records are hash-partitioned by customer. Using the arrival ID as the offset preserves their order
    without a single task having to number an entire partition.
    """
    partition_expr = f"int(crc32(binary(customer_id)) % {settings.topic_partitions})"
    return (
        arrivals.where("customer_id IS NOT NULL")
        .withColumns(
            {"msg_offset": F.col("arrival_id"), "partition_no": F.expr(partition_expr)}
        )
        .repartitionByRange(*MESSAGE_KEY)
        .sortWithinPartitions(MESSAGE_KEY)
        .select(
            "msg_offset",
            "partition_no",
            *named_columns(
                msg_key="binary(customer_id)", msg_value=f"binary({reading_to_json()})"
            ),
            "received_at",
        )
    )


def _extract_simple_reading(tokens_col: str) -> str:
    """Build the reading struct expression for a fast-path message, split on double quotes into ``tokens_col``."""
    anomaly_token = f"get({tokens_col}, 12)"
    return record(
        decode_error="string(NULL)",
        customer_id=f"get({tokens_col}, 3)",
        heart_rate=f"bigint(btrim(get({tokens_col}, 6), ':, '))",
        reading_time=f"get({tokens_col}, 9)",
        is_anomaly=f"if(contains({anomaly_token}, 'null'), NULL, contains({anomaly_token}, 'true'))",
        anomaly_type=f"get({tokens_col}, 15)",
    )


def _extract_parsed_reading(json_col: str, parsed_col: str) -> str:
    """Build the reading struct expression, including any decode error, from the parser output in ``parsed_col``."""

    def is_missing(key: str) -> str:
        return f"{parsed_col}.{key} IS NULL AND NOT array_contains(json_object_keys({json_col}), '{key}')"

    rate_expr = f"try_variant_get({parsed_col}.heart_rate, '$', 'bigint')"
    # The double 2^63 exceeds the bigint range by one, but Spark casts it to the maximum bigint.
    is_overflow = f"{rate_expr} = {2**63 - 1} AND schema_of_variant({parsed_col}.heart_rate) = 'DOUBLE'"
    error_conditions = {
        "no text": f"{json_col} IS NULL",
        "not one JSON object": f"{parsed_col} IS NULL",
        "customer_id is missing": is_missing("customer_id"),
        "timestamp is missing": is_missing("timestamp"),
        "heart_rate is missing": f"{parsed_col}.heart_rate IS NULL",
        "heart_rate is not an integer": f"{rate_expr} IS NULL OR string({parsed_col}.heart_rate) RLIKE r'{_CONTROL_CHARACTERS}'",
        "heart_rate is too large": is_overflow,
    }
    return record(
        decode_error=first_matching_label(error_conditions),
        customer_id=f"{parsed_col}.customer_id",
        heart_rate=rate_expr,
        reading_time=f"{parsed_col}.timestamp",
        is_anomaly=f"if({is_missing('is_anomaly')}, false, {strict_cast(f'{parsed_col}.is_anomaly', 'boolean')})",
        anomaly_type=f"{parsed_col}.anomaly_type",
    )


def decode_payloads(df: DataFrame, json_col: str) -> DataFrame:
    """Parse ``json_col`` and add ``decoded``, ``decode_error`` and the five reading columns.

    A payload must be a single JSON object with a customer ID, a timestamp and a heart rate that can be cast to an
    integer: numbers are truncated toward zero, booleans become 1 or 0, and strings must contain an integer. The
    values themselves are validated downstream. All five reading columns are null for rows that fail to decode.
    """
    classified = df.select(
        "*",
        *named_columns(
            _is_plain=f"{json_col} RLIKE r'{_SIMPLE_MESSAGE_PATTERN}'",
            _unusual=f"if(_is_plain, NULL, {json_col})",
        ),
    )
    reading_expr = f"if(_is_plain, {_extract_simple_reading('_pieces')}, {_extract_parsed_reading('_unusual', '_fields')})"
    is_decoded = "_reading.decode_error IS NULL"
    field_exprs = {
        name: f"if({is_decoded}, _reading.{name}, NULL)" for name in READING_FIELDS
    }
    return (
        parse_json_object(classified, "_unusual", _PAYLOAD_SCHEMA, "_fields")
        .select(
            "*",
            *named_columns(_pieces=f"""if(_is_plain, split({json_col}, '"'), NULL)"""),
        )
        .select("*", *named_columns(_reading=prevent_inlining(reading_expr)))
        .select(
            "*",
            *named_columns(
                decode_error="_reading.decode_error", decoded=is_decoded, **field_exprs
            ),
        )
        .drop("_is_plain", "_pieces", "_unusual", "_fields", "_reading")
    )


def deduplicate_records(records: DataFrame, timestamp_col: str) -> DataFrame:
    """Drop redelivered topic records. Duplicates are identical, so a hash aggregate removes them early."""
    return records.select(
        *MESSAGE_KEY, "msg_key", "msg_value", timestamp_col
    ).distinct()


def decode_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate records from the readings topic and decode them with :func:`decode_payloads`."""
    payloads = deduplicate_records(messages, "received_at").select(
        "*", *named_columns(_text=try_decode_utf8("msg_value"))
    )
    return decode_payloads(payloads, "_text").drop("_text")
