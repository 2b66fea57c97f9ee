"""Data quality checks for incoming readings."""

from pyspark.sql import DataFrame, SparkSession

from vitalstream.functions.planning import filter_without_pushdown
from vitalstream.operators import custom_rules, dead_letters, quality, scraped
from vitalstream.operators.quality_rules import RuleSuite, build_standard_suite
from vitalstream.schemas import READING_FIELDS
from vitalstream.settings import DEFAULTS, Settings
from vitalstream.sources.inputs import read_table, get_file_columns
from vitalstream.sources.journal import ProcessedRecordLog, LoadId
from vitalstream.sources.outputs import PartitionSpec
from vitalstream.sources.quality_store import QualityStore
from vitalstream.sources.workspace import Workspace

# These dead letters have no source topic, so they use a sentinel partition and the arrival id as the offset.
_DEAD_LETTER_POSITION_EXPRS = {
    "partition_no": "-1",
    "msg_offset": "arrival_id",
    "msg_key": "binary(NULL)",
}
_ARRIVAL_COLUMNS = [
    "arrival_id",
    "batch_id",
    "received_at",
    "missing_columns",
    *READING_FIELDS,
]


def _read_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "incoming_readings")


def _read_raw_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the arrivals, dropping any reading fields that are absent from the source files.

    The declared schema fills missing columns with nulls, which would hide them from the required-columns check.
    """
    arrivals_df = _read_arrivals(spark, data_dir)
    file_columns = get_file_columns(spark, data_dir, "incoming_readings")
    return arrivals_df.drop(
        *(column for column in READING_FIELDS if column not in file_columns)
    )


def quality_critical_rows(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the readings that fail a critical rule and must not be stored."""
    suite = build_standard_suite(settings).only(severity="critical")
    return quality.get_failing_rows(
        quality.flag_rows(_read_arrivals(spark, data_dir), suite), suite
    )


def quality_warning_rows(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the readings with warnings: inconsistent flags, stale timestamps or duplicates within a batch."""
    suite = build_standard_suite(settings).only(severity="warning")
    return quality.get_failing_rows(
        quality.check_batches(_read_arrivals(spark, data_dir), suite), suite
    )


def quality_batch_checks(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Evaluate the batch-level rules: required columns, mean, spread, anomaly rate and missing heart rates."""
    return quality.evaluate_batch_rules(
        _read_raw_arrivals(spark, data_dir), build_standard_suite(settings)
    )


def quality_row_failures(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each failing reading's failed rules, dimensions and severity, and whether it is retryable."""
    suite = build_standard_suite(settings)
    return quality.row_failures(
        quality.check_batches(_read_arrivals(spark, data_dir), suite), suite
    )


def quality_rule_results(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the catalogue of all quality rules, with each rule's pass and fail counts."""
    suite = build_standard_suite(settings)
    flagged_df = quality.check_batches(_read_raw_arrivals(spark, data_dir), suite)
    return quality.summarize_rule_results(
        quality.aggregate_batch_failures(flagged_df, suite, settings), suite
    )


def quality_circuit_breaker(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the batches whose failure rate trips the circuit breaker, with the cumulative trip count."""
    suite = build_standard_suite(settings).only(severity="critical")
    flagged_df = quality.flag_rows(_read_arrivals(spark, data_dir), suite)
    return quality.breaker_trips(
        quality.aggregate_batch_failures(flagged_df, suite, settings)
    )


def quality_quarantine_totals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the quality gate's lifetime totals: passed, failed and quarantined rows, and failed rows per dimension."""
    suite = build_standard_suite(settings)
    return quality.lifetime_totals(
        quality.check_batches(_read_arrivals(spark, data_dir), suite), suite
    )


def quality_dead_letters(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write a dead-letter record for each reading that fails a critical rule, with the failed rules as metadata."""
    suite = build_standard_suite(settings)
    rejected_df = filter_without_pushdown(
        quality.check_batches(_read_arrivals(spark, data_dir), suite),
        quality.fails_critical_rule(suite),
    )
    dead_letters_df = dead_letters.build_quality_dead_letters(
        rejected_df, suite, settings
    )
    records_df = dead_letters_df.select(
        *dead_letters.build_topic_columns(**_DEAD_LETTER_POSITION_EXPRS),
        "failure_reason",
        "failed_dimensions",
    )
    return (
        Workspace(spark, out_dir)
        .save("quality_dead_letters", records_df)
        .selectExpr(
            "msg_offset AS arrival_id",
            "failure_reason",
            "failed_dimensions",
            "logged_at AS failed_at",
            "string(msg_value) AS envelope",
        )
    )


def quality_gate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    suite: RuleSuite | None = None,
) -> DataFrame:
    """Validate every new batch, pass or dead-letter its rows, and record and return its quality scores.

    The checked rows are written once, partitioned into ``verdict=passed`` and ``verdict=failed``; the dead
    letters and the snapshots are derived from them. A batch that receives more rows in a later run is
    rescored in full, and its previous snapshot is superseded.
    """
    suite = suite or build_standard_suite(settings)
    workspace = Workspace(spark, out_dir)
    partition_spec = PartitionSpec(
        "verdict", f"if({quality.fails_critical_rule(suite)}, 'failed', 'passed')"
    )
    record_log = ProcessedRecordLog(
        workspace.appended("checked_readings", split=partition_spec),
        "gate",
        ["arrival_id"],
        "received_at",
    )
    quality_store = QualityStore(workspace)

    def read_previous_batch_rows(df: DataFrame, loads: list[LoadId]) -> DataFrame:
        return record_log.read(*loads).join(
            df.select("batch_id").distinct(), "batch_id", "left_semi"
        )

    def write_derived_tables(load: LoadId) -> None:
        dead_letters_df = dead_letters.build_quality_dead_letters(
            record_log.table.read_partition(load.name, "failed"), suite, settings
        )
        records_df = dead_letters_df.select(
            dead_letters.build_topic_columns(**_DEAD_LETTER_POSITION_EXPRS)
        )
        flagged_df, previous_loads = record_log.read(load), record_log.loads[:-1]
        superseded_loads = quality_store.loads_with(
            flagged_df.select("batch_id").distinct(),
            [previous.name for previous in previous_loads],
        )
        if superseded_loads:
            full_batches_df = flagged_df.unionByName(
                read_previous_batch_rows(flagged_df, previous_loads),
                allowMissingColumns=True,
            )
            flagged_df = quality.check_batches(
                full_batches_df.select(*_ARRIVAL_COLUMNS), suite
            )
        workspace.together(
            lambda: quality_store.record(
                flagged_df, suite, settings, load.name, superseded_loads
            ),
            lambda: workspace.appended("dead_letters").append(records_df, load.name),
        )

    arrivals_df = _read_raw_arrivals(spark, data_dir)
    record_log.process(
        arrivals_df,
        lambda new_df: quality.check_batches(new_df, suite),
        write_derived_tables,
    )
    gate_load_names = {load.name for load in record_log.loads} & set(
        quality_store.snapshots.loads()
    )
    return quality.extract_snapshot_scores(
        quality_store.snapshots.read(*gate_load_names), "batch_id"
    )


def quality_metric_series(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the quality gate's latest scores and cumulative counters, with named labels, at each scrape after a batch."""
    series_df = scraped.build_quality_series(
        _read_raw_arrivals(spark, data_dir), settings
    )
    return Workspace(spark, out_dir).save("quality_metrics", series_df)


def custom_rule_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the user-defined rules in ``custom_rules``, honouring each rule's enabled flag and tolerance."""
    return custom_rules.evaluate_custom_rules(
        _read_arrivals(spark, data_dir), read_table(spark, data_dir, "custom_rules")
    )
