"""Maintenance jobs for the readings table: small-file compaction and data repair."""

import logging

from pyspark.sql import DataFrame, SparkSession

from vitalstream.functions.instants import HOUR, floor_to_interval, utc_date
from vitalstream.functions.sql import named_columns
from vitalstream.operators import readings
from vitalstream.settings import DEFAULTS, Settings
from vitalstream.sources.compaction import compact_loads, get_expired_loads
from vitalstream.sources.inputs import read_table
from vitalstream.sources.outputs import AppendTable
from vitalstream.sources.reading_store import STORED_COLUMNS, ReadingStore
from vitalstream.sources.workspace import Workspace

log = logging.getLogger(__name__)

_HOURLY_LOAD_NAME = f"concat('hour_', coalesce(string(unix_seconds({floor_to_interval('ingested_at', HOUR)})), 'unknown'))"


def get_compactable_loads(table: AppendTable) -> list[str]:
    """Return the names of the loads that have no rows from the latest ingestion date."""
    load_dates_df = (
        table.read_with_source(table.loads())
        .groupBy("source_load")
        .agg(*named_columns(day=utc_date("max(ingested_at)")))
    )
    latest_date = table.read().selectExpr(utc_date("max(ingested_at)")).scalar()
    compactable_df = load_dates_df.withColumn("today", latest_date).where(
        "(day = today) IS NOT TRUE"
    )
    return [
        load_name for (load_name,) in compactable_df.select("source_load").collect()
    ]


def compact_readings_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compact the readings table's eligible loads into daily partitions and return row counts per day.

    Pass a consumer's output directory as ``out_dir`` to compact its table in place. If the directory has no readings
    table, it is first seeded from ``data_dir`` with one load per ingestion hour. Superseded loads are deleted only if
    this run wrote them; the others are no longer read and must be removed manually.
    """
    table = ReadingStore(Workspace(spark, out_dir)).readings
    seeded_loads = []
    if not table.folder.exists():
        readings_df = read_table(spark, data_dir, "stored_readings").select(
            STORED_COLUMNS
        )
        seeded_loads = table.create_in_loads(readings_df, _HOURLY_LOAD_NAME)
    compact_loads(table, get_compactable_loads(table))
    for load_name in set(seeded_loads) & set(get_expired_loads(table)):
        (table.folder / f"load={load_name}").delete()
    log.info(
        "%d expired loads are left in %s",
        len(get_expired_loads(table)),
        table.folder.path,
    )

    compacted_df = table.parts.read()
    recent_df = table.read_with_source(table.loads()).drop("source_load")
    return (
        compacted_df.unionByName(recent_df, allowMissingColumns=True)
        .groupBy(*named_columns(reading_day=utc_date("reading_ts")))
        .agg(
            *named_columns(
                loads_merged="count(DISTINCT source_load)",
                compacted_rows="count(source_load)",
                recent_rows="count(*) - count(source_load)",
                customers="count(DISTINCT customer_id)",
                anomalies="count_if(is_anomaly)",
                heart_rate_sum="sum(heart_rate)",
                first_id="min(reading_id)",
                last_id="max(reading_id)",
            )
        )
    )


def repair_stored_readings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Deduplicate replayed readings, reflag them with the current thresholds and write them with a new anomaly log.

    The input is not modified. Returns each retained reading with the repairs applied and its anomaly log entry count.
    """
    workspace = Workspace(spark, out_dir)
    if ReadingStore(workspace).readings.folder.exists():
        raise FileExistsError(
            f"{workspace.folder.path} has a readings table already; choose another output folder"
        )
    readings_df = read_table(spark, data_dir, "stored_readings")
    repaired_df = workspace.save(
        "stored_readings", readings.deduplicate_and_reflag(readings_df, settings)
    )
    anomaly_log_df = workspace.save("anomaly_log", readings.anomaly_log(repaired_df))
    log_counts_df = anomaly_log_df.groupBy("reading_id").agg(
        *named_columns(log_entries="count(*)")
    )
    return repaired_df.join(log_counts_df, "reading_id", "left").fillna(
        {"log_entries": 0}
    )
