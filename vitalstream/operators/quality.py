"""Evaluate a data quality rule suite to produce row-level failures and batch-level results and scores."""

from pyspark.sql import DataFrame

from vitalstream.functions.instants import HOUR
from vitalstream.functions.numbers import (
    round_float_error,
    nan_as_null,
    is_out_of_range,
    percent,
)
from vitalstream.functions.planning import filter_without_pushdown
from vitalstream.functions.sql import (
    all_matching_labels,
    any_of,
    explode_structs,
    first_matching_label,
    named_columns,
    quoted,
    record,
)
from vitalstream.operators.quality_rules import (
    DIMENSION_WEIGHTS,
    SEVERITIES,
    RowRule,
    RuleSuite,
)
from vitalstream.operators.sequences import Sequences, with_trailing_count
from vitalstream.operators.validation import with_parsed_time
from vitalstream.schemas import DIMENSIONS, READING_FIELDS
from vitalstream.settings import DEFAULTS, MAX_LISTED_FAILURES, Settings
from vitalstream.sources.folders import materialize

# Deduplication key: readings are duplicates if these columns match, with nulls treated as equal.
READING_IDENTITY = ["customer_id", "reading_time", "rate"]
RATE = nan_as_null("heart_rate")


def add_missing_columns(readings: DataFrame) -> DataFrame:
    """Add missing reading columns as nulls, so an incomplete schema fails rules instead of the job."""
    if "missing_columns" in readings.columns:
        return readings
    null_columns = {
        name: f"CAST(NULL AS {data_type})"
        for name, data_type in READING_FIELDS.items()
        if name not in readings.columns
    }
    return readings.select(
        "*", *named_columns(**null_columns, missing_columns=len(null_columns))
    )


def flag_duplicates(arrivals: DataFrame) -> DataFrame:
    """Add ``is_repeat``, which is true if the same batch contains a duplicate with a lower ``arrival_id``."""
    readings = add_missing_columns(arrivals).select("*", *named_columns(rate=RATE))
    return (
        Sequences(readings, ["batch_id", *READING_IDENTITY], ["arrival_id"])
        .previous(readings, "arrival_id", "_earlier")
        .select("*", *named_columns(is_repeat="_earlier IS NOT NULL"))
        .drop("rate", "_earlier")
    )


def flag_rows(readings: DataFrame, suite: RuleSuite) -> DataFrame:
    """Add one boolean column per row rule, named after the rule and true where the reading fails it.

    No shuffle is required. Duplicates are only detected if :func:`flag_duplicates` was applied first.
    """
    rule_inputs = {
        "rate": RATE,
        "measured_at": "if(length(reading_time) > 10, parsed_time, NULL)",
    }
    if "is_repeat" not in readings.columns:
        rule_inputs["is_repeat"] = "false"
    flags = {rule.name: f"({rule.fails}) IS TRUE" for rule in suite.row_rules}
    return (
        with_parsed_time(add_missing_columns(readings))
        .select("*", *named_columns(**rule_inputs))
        .select("*", *named_columns(**flags))
    )


def check_batches(arrivals: DataFrame, suite: RuleSuite) -> DataFrame:
    """Flag duplicates, then apply :func:`flag_rows`. Requires ``batch_id`` and ``arrival_id`` columns."""
    return flag_rows(flag_duplicates(arrivals), suite)


def check_bounded_batches(arrivals: DataFrame, suite: RuleSuite) -> DataFrame:
    """Variant of :func:`check_batches` for fixed-size batches. With no skew, one shuffle serves all later grouping."""
    dedup_window = (
        f"PARTITION BY batch_id, customer_id, reading_time, {RATE} ORDER BY arrival_id"
    )
    readings = arrivals.repartition("batch_id").select(
        "*", *named_columns(is_repeat=f"row_number() OVER ({dedup_window}) > 1")
    )
    return flag_rows(readings, suite)


def fails_any_rule(suite: RuleSuite) -> str:
    """Return a SQL predicate that is true if a flagged row fails any row rule in ``suite``."""
    return any_of(rule.name for rule in suite.row_rules)


def fails_critical_rule(suite: RuleSuite) -> str:
    """Return a SQL predicate that is true if a flagged row fails a critical rule and must be rejected."""
    return fails_any_rule(suite.only(severity="critical"))


def failed_rule_names(suite: RuleSuite) -> str:
    """Return a SQL expression listing the rules a flagged row fails, in suite order."""
    return all_matching_labels({rule.name: rule.name for rule in suite.row_rules})


def failure_details(suite: RuleSuite) -> dict[str, str]:
    """Return SQL expressions that summarize a flagged row's failures, keyed by output column."""
    rules = sorted(suite.row_rules, key=lambda rule: rule.name)
    return {
        "failed_rules": failed_rule_names(RuleSuite(tuple(rules))),
        "failed_dimensions": all_matching_labels(
            {
                name: fails_any_rule(suite.only(dimension=name))
                for name in sorted(DIMENSIONS)
            }
        ),
        "failure_reasons": all_matching_labels(
            {f"{rule.name}: {rule.explanation}": rule.name for rule in rules}
        ),
        "severity": first_matching_label(
            {name: fails_any_rule(suite.only(severity=name)) for name in SEVERITIES}
        ),
        "retryable": f"NOT {any_of(rule.name for rule in rules if not rule.retryable)}",
    }


def get_failing_rows(flagged: DataFrame, suite: RuleSuite) -> DataFrame:
    """Return the rows that fail any rule in ``suite``, with the names of all failed rules."""
    return filter_without_pushdown(flagged, fails_any_rule(suite)).select(
        "arrival_id", "batch_id", *named_columns(failed_rules=failed_rule_names(suite))
    )


def row_failures(flagged: DataFrame, suite: RuleSuite) -> DataFrame:
    """Return one record per failing row with its failed rules, dimensions, reasons, severity and retryable flag."""
    return filter_without_pushdown(flagged, fails_any_rule(suite)).select(
        "arrival_id", *named_columns(**failure_details(suite))
    )


def quarantine_counts(suite: RuleSuite) -> dict[str, str]:
    """Return aggregate expressions that count non-retryable rows, and rejected rows per dimension."""
    dimensions = [name for name in DIMENSIONS if suite.only(dimension=name).row_rules]
    return {
        "quarantined": f"count_if({any_of(rule.name for rule in suite.row_rules if not rule.retryable)})",
        **{
            f"failed_{name}": f"count_if({fails_critical_rule(suite)} AND {fails_any_rule(suite.only(dimension=name))})"
            for name in dimensions
        },
    }


def lifetime_totals(flagged: DataFrame, suite: RuleSuite) -> DataFrame:
    """Return a single row with the passed, failed and quarantined row counts, and failed rows per dimension."""
    failed_count = f"count_if({fails_critical_rule(suite)})"
    return flagged.agg(
        *named_columns(
            total_validated="count(*)",
            total_passed=f"count(*) - {failed_count}",
            total_failed=failed_count,
            pass_rate=percent(f"count(*) - {failed_count}", "count(*)", if_empty=100),
            **quarantine_counts(suite),
        )
    )


def evaluate_batch_rules(arrivals: DataFrame, suite: RuleSuite) -> DataFrame:
    """Return the observed value and pass/fail result for each batch and batch rule."""
    batch_metrics = (
        flag_rows(arrivals, suite)
        .groupBy("batch_id")
        .agg(
            *named_columns(
                **{rule.name: f"double({rule.observed})" for rule in suite.batch_rules}
            )
        )
    )
    result_structs = (
        record(
            rule_name=quoted(rule.name),
            observed=rule.name,
            passed=f"NOT {is_out_of_range(round_float_error(rule.name), rule.lowest, rule.highest)}",
        )
        for rule in suite.batch_rules
    )
    return batch_metrics.select("batch_id", explode_structs(result_structs))


def aggregate_batch_failures(
    flagged: DataFrame,
    suite: RuleSuite,
    settings: Settings = DEFAULTS,
    **extra_aggregates: str,
) -> DataFrame:
    """Return one row per batch with its size, rejected row count, circuit breaker status and failures per rule.

    A failed batch rule counts every row in the batch. All rules and ``extra_aggregates`` share a single aggregation.
    """
    rule_failure_counts = {
        rule.name: f"count_if({rule.name})" for rule in suite.row_rules
    } | {
        rule.name: f"if({is_out_of_range(round_float_error(rule.observed), rule.lowest, rule.highest)}, count(*), 0)"
        for rule in suite.batch_rules
    }
    failed_count = f"count_if({fails_critical_rule(suite)})"
    return flagged.groupBy("batch_id").agg(
        *named_columns(
            taken_at="max(received_at)",
            batch_size="count(*)",
            rows_passed=f"count(*) - {failed_count}",
            rows_failed=failed_count,
            breaker_tripped=f"{failed_count} / count(*) >= {settings.breaker_share}D",
            **rule_failure_counts,
            **extra_aggregates,
        )
    )


def _dimension_scores(suite: RuleSuite) -> dict[str, str]:
    """Return a SQL expression per dimension for the percentage of checks passed, or 100 if it has no rules."""
    scores = {}
    for dimension in DIMENSIONS:
        rule_names = [rule.name for rule in suite.only(dimension=dimension).rules]
        total_checks = f"{len(rule_names)} * batch_size"
        scores[dimension] = percent(
            " - ".join([total_checks, *rule_names]), total_checks, if_empty=100
        )
    return scores


def with_scores(batches: DataFrame, suite: RuleSuite) -> DataFrame:
    """Add the six dimension scores and their weighted mean to the output of :func:`aggregate_batch_failures`."""
    weighted_score = " + ".join(
        f"{weight}D * {dimension}" for dimension, weight in DIMENSION_WEIGHTS.items()
    )
    return batches.select("*", *named_columns(**_dimension_scores(suite))).select(
        "*", *named_columns(overall_score=weighted_score)
    )


def summarize_rule_results(batches: DataFrame, suite: RuleSuite) -> DataFrame:
    """Return each rule's metadata and total pass/fail counts, given the output of :func:`aggregate_batch_failures`."""
    totals = batches.agg(
        *named_columns(
            total_rows="coalesce(sum(batch_size), 0)",
            **{
                rule.name: record(
                    rows=f"coalesce(sum({rule.name}), 0)",
                    batches=f"count_if({rule.name} > 0)",
                )
                for rule in suite.rules
            },
        )
    )
    rule_structs = (
        record(
            rule_name=quoted(rule.name),
            dimension=quoted(rule.dimension),
            severity=quoted(rule.severity),
            row_level=isinstance(rule, RowRule),
            retryable=rule.retryable,
            total_rows="total_rows",
            failures=rule.name,
        )
        for rule in suite.rules
    )
    return (
        totals.select(explode_structs(rule_structs))
        .select(
            "*",
            *named_columns(
                pass_count="total_rows - failures.rows",
                fail_count="failures.rows",
                batches_failed="failures.batches",
                passed="failures.rows = 0",
            ),
        )
        .drop("failures")
    )


def breaker_trips(batches: DataFrame) -> DataFrame:
    """Return the batches that tripped the circuit breaker, each with the trip count for the trailing hour."""
    tripped_batches = materialize(
        batches.where("breaker_tripped").selectExpr(
            "batch_id",
            "taken_at AS tripped_at",
            "batch_size",
            "rows_failed",
            "rows_failed / batch_size AS fail_share",
        )
    )
    return with_trailing_count(tripped_batches, [], ["tripped_at"], HOUR).select(
        *tripped_batches.columns, *named_columns(trips_last_hour="trailing_count")
    )


def snapshots(
    flagged: DataFrame,
    suite: RuleSuite,
    settings: Settings = DEFAULTS,
    bounded: bool = False,
) -> DataFrame:
    """Build one quality history snapshot per batch.

    Both failure arrays are sorted. A batch with more than ``MAX_LISTED_FAILURES`` rejected rows gets an empty
    ``customer_failures`` array; its counts come from :func:`count_unlisted_customer_failures` instead. Set
    ``bounded`` if the batch size can never exceed that limit, to skip the extra pass that detects such batches.
    """
    rule_names = sorted(rule.name for rule in suite.rules)
    rule_structs = ", ".join(
        record(rule_name=quoted(name), failures=name) for name in rule_names
    )
    batches = with_scores(aggregate_batch_failures(flagged, suite, settings), suite)
    customer_failures = (
        _count_customer_failures(
            flagged, suite, None if bounded else f"rows_failed <= {MAX_LISTED_FAILURES}"
        )
        .groupBy("batch_id")
        .agg(
            *named_columns(
                customer_failures="sort_array(collect_list(struct(customer_id, failures)))"
            )
        )
    )
    return batches.join(customer_failures, "batch_id", "left").select(
        *named_columns(
            snapshot_id="bigint(batch_id)",
            taken_at="taken_at",
            batch_size="batch_size",
            rows_passed="rows_passed",
            rows_failed="rows_failed",
            overall_score="overall_score",
            dimension_scores=f"struct({', '.join(DIMENSIONS)})",
            rule_failures=f"filter(array({rule_structs}), rule -> rule.failures > 0)",
            customer_failures="coalesce(customer_failures, array())",
            engine_used="'spark'",
            breaker_tripped="breaker_tripped",
        )
    )


def extract_snapshot_scores(
    snapshots: DataFrame, id_alias: str, *extra_columns: str
) -> DataFrame:
    """Flatten snapshots to one column per dimension, aliasing the ID as ``id_alias`` and keeping ``extra_columns``."""
    metric_columns = (
        "taken_at",
        "batch_size",
        "rows_passed",
        "rows_failed",
        "breaker_tripped",
        "dimension_scores.*",
    )
    return snapshots.selectExpr(
        f"snapshot_id AS {id_alias}", *metric_columns, "overall_score", *extra_columns
    )


def count_unlisted_customer_failures(flagged: DataFrame, suite: RuleSuite) -> DataFrame:
    """Count rejected rows per customer for batches above ``MAX_LISTED_FAILURES``, with the snapshot's ID and timestamp."""
    counts = _count_customer_failures(
        flagged, suite, f"rows_failed > {MAX_LISTED_FAILURES}"
    )
    return counts.selectExpr(
        "bigint(batch_id) AS snapshot_id", "taken_at", "customer_id", "failures"
    )


def _count_customer_failures(
    flagged: DataFrame, suite: RuleSuite, batch_filter: str | None
) -> DataFrame:
    counts = (
        flagged.where(fails_critical_rule(suite))
        .groupBy("batch_id", "customer_id")
        .agg(*named_columns(failures="count(*)"))
    )
    if batch_filter is None:
        return counts
    batch_aggregates = named_columns(
        taken_at="max(received_at)",
        rows_failed=f"count_if({fails_critical_rule(suite)})",
    )
    return counts.join(
        flagged.groupBy("batch_id").agg(*batch_aggregates).where(batch_filter),
        "batch_id",
    )
