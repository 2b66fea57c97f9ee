"""Register the tables and standard views as temporary views for use from Spark SQL."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from vitalstream.operators import readings
from vitalstream.schemas import TABLE_SCHEMAS
from vitalstream.sources.inputs import read_table
from vitalstream.sources.workspace import Workspace
from vitalstream.streaming.status import status_table
from vitalstream.streaming.views import (
    hourly_table,
    latest_table,
    open_hours_table,
    sessions_table,
)

_MERGE_ON_READ_TABLES = {
    "device_sessions": sessions_table,
    "device_status": status_table,
    "hourly_heart_rate": hourly_table,
    "latest_readings": latest_table,
    "open_hours": open_hours_table,
}


def _open(workspace: Workspace, entry: str) -> DataFrame | None:
    """Read a directory entry as a table. Return None if it is not a table or has no data to infer a schema from."""
    name = entry.partition(".")[0]
    if name in TABLE_SCHEMAS:
        return read_table(workspace.spark, workspace.folder.path, name)
    if entry in _MERGE_ON_READ_TABLES:
        return _MERGE_ON_READ_TABLES[entry](workspace).read()
    try:
        return (
            workspace.appended(name)
            if entry.endswith(".parquet")
            else workspace.versioned(name)
        ).read()
    except (FileNotFoundError, AnalysisException):
        return None


def register_views(spark: SparkSession, data_dir: str) -> list[str]:
    """Register a temporary view for each table in a data or output directory, plus views derived from the readings.

    Returns the names of the views.
    """
    workspace = Workspace(spark, data_dir)
    tables = {
        entry.partition(".")[0]: _open(workspace, entry)
        for entry in workspace.folder.entries()
    }
    views = {
        name: df
        for name, df in tables.items()
        if df is not None and name.isidentifier()
    }
    if "stored_readings" in views:
        readings_df = views["stored_readings"]
        views["latest_readings"] = readings.latest_per_customer(readings_df)
        views["hourly_avg_heart_rate"] = readings.compute_hourly_statistics(
            readings.compute_hourly_totals(readings_df)
        )
        views.setdefault("anomaly_log", readings.anomaly_log(readings_df))
        if "customer_profiles" in views:
            views["customer_summary"] = readings.customer_summary(
                readings_df, views["customer_profiles"]
            )
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)
