"""Validate the structure of incoming readings and load them into the readings table."""

from pyspark.sql import DataFrame, SparkSession

from vitalstream.functions.sql import named_columns
from vitalstream.operators import validation
from vitalstream.settings import DEFAULTS, Settings
from vitalstream.sources.inputs import read_table, seed_table
from vitalstream.sources.journal import ProcessedRecordLog, LoadId
from vitalstream.sources.outputs import PartitionSpec
from vitalstream.sources.reading_store import STORED_COLUMNS, ReadingStore
from vitalstream.sources.workspace import Workspace


def _read_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "incoming_readings")


def validate_readings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Validate and flag each reading, writing valid and rejected rows to separate partitions in a single pass."""
    partition_spec = PartitionSpec("verdict", "if(error IS NULL, 'valid', 'rejected')")
    table = Workspace(spark, out_dir).versioned(
        "validated_readings", split=partition_spec
    )
    validated_df = validation.validate(_read_arrivals(spark, data_dir), settings).drop(
        "parsed_time"
    )
    table.replace(validated_df, partitions=("valid", "rejected"))
    return table.read().select(
        "arrival_id", "error", "reading_ts", "is_anomaly", "anomaly_type"
    )


def validator_stats(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute counts and rates of accepted, rejected and flagged readings."""
    return validation.compute_validation_totals(
        validation.validate(_read_arrivals(spark, data_dir), settings)
    )


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incoming readings that violate the readings table's constraints, listing every violation."""
    customers_df = read_table(spark, data_dir, "customer_profiles")
    return validation.constraint_violations(
        _read_arrivals(spark, data_dir), customers_df
    ).select("arrival_id", "customer_id", "violations")


def consecutive_errors(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each device's longest and current streak of rejected readings."""
    return validation.compute_error_streaks(_read_arrivals(spark, data_dir), settings)


def record_run_metrics(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Upsert the validation stage's hourly metrics into the ``run_metrics`` table."""
    metrics_df = validation.run_metrics(_read_arrivals(spark, data_dir), settings)
    return Workspace(spark, out_dir).save(
        "run_metrics", metrics_df, keys=["metric_name", "recorded_at"]
    )


def load_readings(
    workspace: Workspace,
    incoming_df: DataFrame,
    customers_df: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Append unprocessed incoming readings to the workspace's readings table, quarantining rejected rows.

    Returns all readings loaded by this function, including in earlier runs, each with its ``log_entries`` count.
    """
    store = ReadingStore(workspace)
    quarantine = workspace.appended("refused_readings")
    journal = ProcessedRecordLog(
        workspace.appended("bulk_journal"), "bulk", ["arrival_id"], "received_at"
    )

    def validate_and_assign_ids(unprocessed_df: DataFrame) -> DataFrame:
        # These IDs are unique but non-deterministic across retries, so they are persisted in the journal first.
        reading_id_expr = (
            f"{store.last_serial_id() + 1}L + monotonically_increasing_id()"
        )
        return (
            validation.with_constraint_violation(
                validation.validate(unprocessed_df, settings), customers_df
            )
            .select(
                "*",
                *named_columns(
                    reason="coalesce(error, refusal)", reading_id=reading_id_expr
                ),
            )
            .drop("parsed_time", "error", "refusal", "registered")
        )

    def write_outputs(load: LoadId) -> None:
        validated_df = journal.read(load)
        accepted_df = validated_df.where("reason IS NULL").withColumnRenamed(
            "received_at", "ingested_at"
        )
        rejected_df = validated_df.where("reason IS NOT NULL").drop(
            "reading_id", "reading_ts", "is_anomaly", "anomaly_type"
        )
        workspace.together(
            *store.appends(accepted_df, load.name),
            lambda: quarantine.append(rejected_df, load.name),
        )

    journal.process(incoming_df, validate_and_assign_ids, write_outputs)
    load_names = [load.name for load in journal.loads]
    log_counts_df = (
        store.anomalies.read(*load_names)
        .groupBy("reading_id")
        .agg(*named_columns(log_entries="count(*)"))
    )
    return (
        store.readings.read(*load_names)
        .join(log_counts_df, "reading_id", "left")
        .fillna({"log_entries": 0})
    )


def store_readings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load the incoming readings into a copy of the readings table, flagging and logging anomalies.

    Returns the appended readings as stored in the table, each with its anomaly log entry count.
    """
    workspace = Workspace(spark, out_dir)
    store = ReadingStore(workspace)
    seed_table(store.readings, data_dir, "stored_readings")
    customers_df = read_table(spark, data_dir, "customer_profiles")
    appended_df = load_readings(
        workspace, _read_arrivals(spark, data_dir), customers_df, settings
    )
    return appended_df.select("arrival_id", *STORED_COLUMNS, "log_entries")
