"""Route each consumed message to storage, or to the dead-letter topic with a failure reason."""

from pyspark.sql import DataFrame

from vitalstream.functions.json_text import decode_utf8_or_hex, try_decode_utf8
from vitalstream.functions.numbers import percent
from vitalstream.functions.planning import add_codegen_barrier
from vitalstream.functions.sql import (
    explode_structs,
    first_matching_label,
    named_columns,
    quoted,
    record,
    string_array_literal,
)
from vitalstream.operators.codec import decode_messages
from vitalstream.operators.dead_letters import (
    ORIGINAL_KEY_COLUMNS,
    envelope,
    quality_failure_metadata,
    quality_failure_reason,
    build_topic_columns,
)
from vitalstream.operators.quality import (
    failed_rule_names,
    flag_rows,
    fails_critical_rule,
)
from vitalstream.operators.quality_rules import RuleSuite, build_standard_suite
from vitalstream.operators.validation import validate, with_constraint_violation
from vitalstream.settings import DEFAULTS, Settings

EMPTY_SUITE = RuleSuite(())


def get_active_suite(settings: Settings, suite: RuleSuite | None = None) -> RuleSuite:
    """Return ``suite`` (by default the standard suite), or an empty suite if quality checks are disabled."""
    return (
        (suite or build_standard_suite(settings))
        if settings.quality_enabled
        else EMPTY_SUITE
    )


def route_messages(
    messages: DataFrame,
    customers: DataFrame,
    suite: RuleSuite,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return each distinct message with its ``route``, plus ``reason`` and ``failed_rules`` if rejected.

    The stages are decoding, quality rules, structural validation and table constraints; the first
    failure determines the route. Each message is evaluated independently of its batch, so the result
    does not depend on micro-batch boundaries.
    """
    flagged_df = add_codegen_barrier(
        flag_rows(add_codegen_barrier(decode_messages(messages)), suite)
    )
    route_conditions = {
        "deserialization_error": "NOT decoded",
        "dq_validation": fails_critical_rule(suite),
        "validation_error": "error IS NOT NULL",
        "db_persist_error": "refusal IS NOT NULL",
    }
    critical_rules = string_array_literal(
        rule.name for rule in suite.only(severity="critical").row_rules
    )
    return with_constraint_violation(validate(flagged_df, settings), customers).select(
        "*",
        *named_columns(
            route=first_matching_label(route_conditions, "stored"),
            failed_rules=f"if(route = 'dq_validation', {failed_rule_names(suite)}, NULL)",
            reason=f"""coalesce(
                decode_error, array_join(array_intersect(failed_rules, {critical_rules}), ', '), error, refusal)""",
        ),
    )


def build_dead_letters(
    routed_df: DataFrame, suite: RuleSuite, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build a dead-letter topic record for each rejected message, preserving the original payload."""
    rule_flags = {
        rule.name: f"array_contains(failed_rules, {quoted(rule.name)})"
        for rule in suite.row_rules
    }
    dead_letters = (
        routed_df.where("route <> 'stored'")
        .select("*", *named_columns(**rule_flags))
        .select(
            "route",
            "msg_key",
            *named_columns(
                original_value=decode_utf8_or_hex("msg_value"),
                failure_reason=f"if(route = 'dq_validation', {quality_failure_reason(suite)}, concat(route, ': ', reason))",
                failed_at="received_at",
                original_topic=quoted(settings.topic),
                original_partition="partition_no",
                original_offset="msg_offset",
                metadata=quality_failure_metadata(suite),
            ),
        )
    )
    envelope_expr = (
        f"if(route = 'dq_validation', {envelope(metadata='metadata')}, {envelope()})"
    )
    return add_codegen_barrier(dead_letters).select(
        build_topic_columns(
            **ORIGINAL_KEY_COLUMNS, msg_value=f"binary({envelope_expr})"
        )
    )


def rejections_by_reason(routed_df: DataFrame) -> DataFrame:
    """Count rejected messages per route and reason, with their percentage of all messages.

    Reasons are combinations of rule names and contain no data values, so the unpartitioned window
    that computes the total runs over only a few rows.
    """
    return (
        routed_df.groupBy(
            "route", *named_columns(reason="if(decoded, reason, 'undecodable')")
        )
        .agg(
            *named_columns(
                messages="count(*)",
                first_seen="min(received_at)",
                last_seen="max(received_at)",
            )
        )
        .select(
            "route",
            "reason",
            "messages",
            *named_columns(percent_of_all=percent("messages", "sum(messages) OVER ()")),
            "first_seen",
            "last_seen",
        )
        .where("route <> 'stored'")
    )


def stage_counts(routed_df: DataFrame) -> DataFrame:
    """Count each customer's messages produced (by message key), and consumed and persisted (by customer ID)."""
    stage_structs = [
        record(
            customer_id=f"coalesce({try_decode_utf8('msg_key')}, '')",
            produced=1,
            consumed=0,
            persisted=0,
        ),
        record(
            customer_id="coalesce(customer_id, '')",
            produced=0,
            consumed="int(decoded)",
            persisted="int(route = 'stored')",
        ),
    ]
    return (
        routed_df.select(explode_structs(stage_structs))
        .where("produced + consumed > 0")
        .groupBy("customer_id")
        .agg(
            *named_columns(
                produced="sum(produced)",
                consumed="sum(consumed)",
                persisted="sum(persisted)",
            )
        )
    )
