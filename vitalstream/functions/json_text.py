"""Strict JSON parsing and lossless JSON serialization."""

from pyspark.sql import DataFrame

from vitalstream.functions.planning import prevent_inlining
from vitalstream.functions.sql import named_columns, record

_STRICT_READ_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'flawed')"
_LOSSLESS_WRITE_OPTIONS = (
    "map('ignoreNullFields', 'false', 'timeZone', 'UTC',"
    r" 'timestampFormat', 'yyyy-MM-dd\'T\'HH:mm:ss.SSSSSSxxx')"
)


def try_decode_utf8(raw: str) -> str:
    """Decode bytes as UTF-8, returning null if they are invalid."""
    return f"try_validate_utf8(string({raw}))"


def decode_utf8_or_hex(raw: str) -> str:
    """Decode bytes as UTF-8, falling back to lowercase hex so that no payload is lost."""
    return f"coalesce({try_decode_utf8(raw)}, lower(hex({raw})))"


def json_object(**fields: object) -> str:
    """Serialize ``fields`` as a JSON object, preserving key order and nulls and writing timestamps in UTC."""
    return f"to_json({record(**fields)}, {_LOSSLESS_WRITE_OPTIONS})"


def strict_cast(variant: str, sql_type: str) -> str:
    """Cast a variant to string, bigint or boolean without type coercion, returning null on a type mismatch."""
    return f"if(schema_of_variant({variant}) = '{sql_type.upper()}', CAST({variant} AS {sql_type}), NULL)"


def strict_string_array(variant: str) -> str:
    """Cast a variant to a string array, returning null unless it is an array containing only strings."""
    items = f"try_cast({variant} AS array<string>)"
    schema_matches = f"schema_of_variant({variant}) IN ('ARRAY<STRING>', 'ARRAY<VOID>')"
    return f"if({schema_matches} AND forall({items}, item -> item IS NOT NULL), {items}, NULL)"


def parse_json_object(
    df: DataFrame, json_col: str, fields: str, output_col: str
) -> DataFrame:
    """Parse ``fields`` from ``json_col`` into the struct ``output_col``, or null if it is not exactly one JSON object.

    This works around two ways in which Spark's parser is lenient. First, it ignores anything after the first
    value, so the input is wrapped in an array and followed by a sentinel containing its hash. The sentinel is the
    second element only if the input was exactly one value. Second, it continues after an error within a field,
    so records flagged as corrupt are parsed again without ``fields``, which can fail only on a syntax error.
    """
    wrapped_json = f"""concat('{{"items":[', {json_col}, ',{{"_seal":"', xxhash64({json_col}), '"}}]}}')"""

    def build_parse_expr(*field_schemas: str) -> str:
        item_schema = ", ".join([*field_schemas, "_seal: string"])
        return f"from_json({wrapped_json}, 'items array<struct<{item_schema}>>, flawed string', {_STRICT_READ_OPTIONS})"

    is_valid = f"""size(_parsed.items) = 2 AND get(_parsed.items, 1)._seal = string(xxhash64({json_col}))
        AND (_parsed.flawed IS NULL OR {build_parse_expr()}.flawed IS NULL)"""
    return (
        df.select(
            "*", *named_columns(_parsed=build_parse_expr(fields), _intact=is_valid)
        )
        .select(
            "*",
            *named_columns(
                **{
                    output_col: prevent_inlining(
                        "if(_intact, get(_parsed.items, 0), NULL)"
                    )
                }
            ),
        )
        .drop("_parsed", "_intact")
    )
