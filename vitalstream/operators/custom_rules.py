"""Evaluate user-defined data quality rules stored in a table."""

from collections.abc import Sequence
from functools import reduce
from itertools import batched

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row, SparkSession

from vitalstream.functions.numbers import (
    round_float_error,
    nan_as_null,
    is_out_of_range,
)
from vitalstream.functions.sql import (
    explode_structs,
    named_columns,
    is_in,
    quoted,
    record,
)

RULES_PER_SCAN = 30
RESULT_SCHEMA = """rule_name string, rule_dimension string, severity string,
    rows_checked bigint, rows_failed bigint, batches_failed bigint"""

_COUNT_COLUMNS = ("rows_checked", "rows_failed", "batches_failed")
_STATISTICS = {"mean_between": "avg", "stdev_between": "stddev_samp"}


def _is_valid_regex(spark: SparkSession, pattern: str | None) -> bool:
    """Validate ``pattern`` on the JVM, since Spark uses Java regex syntax. This does not trigger a Spark job."""
    if pattern is None:
        return False
    try:
        spark.sql(
            "SELECT probe RLIKE :pattern FROM VALUES ('') AS given(probe)",
            {"pattern": pattern},
        ).collect()
    except PySparkException:
        return False
    return True


def _compile_rule(rule: Row, readings: DataFrame) -> tuple[str, str, str] | None:
    """Return SQL aggregates for a batch's checked rows, failed rows and failure flag, or None for an invalid rule."""
    field_type = dict(readings.dtypes).get(rule.target_field)
    if field_type is None:
        return None
    value_expr = (
        nan_as_null(f"`{rule.target_field}`")
        if field_type == "double"
        else f"`{rule.target_field}`"
    )
    kind = rule.check_kind
    is_heart_rate = rule.target_field == "heart_rate"
    is_string = field_type == "string"

    checked_count = f"count({value_expr})"
    if kind in _STATISTICS and is_heart_rate:
        batch_fails = is_out_of_range(
            round_float_error(f"{_STATISTICS[kind]}({value_expr})"),
            rule.min_value,
            rule.max_value,
        )
        return (
            checked_count,
            f"if({batch_fails}, {checked_count}, 0)",
            f"int({batch_fails})",
        )
    if kind == "not_null":
        checked_count = "count(*)"
        row_fails = f"{value_expr} IS NULL"
    elif kind == "between" and is_heart_rate:
        row_fails = is_out_of_range(value_expr, rule.min_value, rule.max_value)
    elif kind == "in_set" and is_string and rule.allowed_values is not None:
        allowed_values = (value for value in rule.allowed_values if value is not None)
        row_fails = (
            f"{value_expr} IS NOT NULL AND NOT {is_in(value_expr, allowed_values)}"
        )
    elif (
        kind == "regex"
        and is_string
        and _is_valid_regex(readings.sparkSession, rule.regex_text)
    ):
        row_fails = f"{value_expr} NOT RLIKE {quoted(rule.regex_text)}"
    else:
        return None
    failed_count = f"count_if({row_fails})"
    min_pass_percent = 100 if rule.mostly_percent is None else rule.mostly_percent
    return (
        checked_count,
        failed_count,
        f"int(100 * ({checked_count} - {failed_count}) < {min_pass_percent} * {checked_count})",
    )


def evaluate_custom_rules(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the number of checked rows, failed rows and failed batches for each enabled rule.

    Rules are handwritten and determine the query plan: they are compiled into aggregations of up to
    ``RULES_PER_SCAN`` rules each. Counts are null for a rule with an unknown check kind, a missing or incompatible
    target field, or an invalid value list or regex.
    """
    enabled_rules = rules.where("is_enabled").toLocalIterator()
    results = [
        _evaluate_rule_group(group, readings)
        for group in batched(enabled_rules, RULES_PER_SCAN)
    ]
    return (
        reduce(DataFrame.union, results)
        if results
        else readings.sparkSession.createDataFrame([], RESULT_SCHEMA)
    )


def _evaluate_rule_group(rules: Sequence[Row], readings: DataFrame) -> DataFrame:
    batch_aggregates = {"batch_size": "count(*)"}
    result_structs = []
    for index, rule in enumerate(rules):
        count_exprs = dict.fromkeys(_COUNT_COLUMNS, "bigint(NULL)")
        for count_col, aggregate in zip(
            _COUNT_COLUMNS, _compile_rule(rule, readings) or ()
        ):
            count_exprs[count_col] = f"{count_col}_{index}"
            batch_aggregates[count_exprs[count_col]] = aggregate
        label_exprs = {
            name: quoted(rule[name])
            for name in ("rule_name", "rule_dimension", "severity")
        }
        result_structs.append(record(**label_exprs, **count_exprs))
    return (
        readings.groupBy("batch_id")
        .agg(*named_columns(**batch_aggregates))
        .agg(
            *named_columns(
                **{name: f"coalesce(sum({name}), 0)" for name in batch_aggregates}
            )
        )
        .select(explode_structs(result_structs))
    )
