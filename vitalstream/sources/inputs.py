"""Batch and streaming readers for input tables.

Within a data directory, a table resolves to ``<name>.parquet`` or ``<name>.json`` (JSON Lines), each either a
single file or a directory of files. Otherwise it resolves to the latest version of a table ``<name>`` saved by a job.
"""

from pyspark.sql import DataFrame, SparkSession

from vitalstream.schemas import TABLE_SCHEMAS
from vitalstream.sources.folders import HadoopPath
from vitalstream.sources.outputs import AppendTable

BATCH_BYTES_PER_TASK = 256 * 2**20

# A malformed JSON line fails the read; a malformed message payload does not. Timestamps without a zone are UTC.
_OPTIONS = {"parquet": {}, "json": {"mode": "FAILFAST", "timeZone": "UTC"}}


def get_table_path(spark: SparkSession, data_dir: str, name: str) -> HadoopPath:
    """Resolve a table's path in ``data_dir``, defaulting to ``<name>.parquet`` if the table does not exist."""
    data_path = HadoopPath(spark, data_dir)
    for file_format in _OPTIONS:
        if (table_path := data_path / f"{name}.{file_format}").exists():
            return table_path
    versions = (data_path / name).values_of("version")
    return data_path / (
        f"{name}/version={max(versions, key=int)}" if versions else f"{name}.parquet"
    )


def _get_format_options(table: HadoopPath) -> dict[str, str]:
    file_format = "json" if table.path.endswith(".json") else "parquet"
    return {"format": file_format, **_OPTIONS[file_format]}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a batch DataFrame with its declared schema."""
    table_path = get_table_path(spark, data_dir, name)
    if (append_table := AppendTable(table_path, TABLE_SCHEMAS[name])).parts.versions():
        return append_table.read()
    return spark.read.load(
        table_path.path, schema=TABLE_SCHEMAS[name], **_get_format_options(table_path)
    )


def seed_table(table: AppendTable, data_dir: str, name: str) -> None:
    """Copy an input table into ``table`` as its initial load, unless they share a path or it is already seeded."""
    spark = table.folder.spark
    if get_table_path(spark, data_dir, name).uri != table.folder.uri:
        table.append(read_table(spark, data_dir, name).drop("load", "day"), "initial")


def get_file_columns(spark: SparkSession, data_dir: str, name: str) -> list[str]:
    """Return the columns present in a table's files. The declared schema would fill missing ones with nulls."""
    table_path = get_table_path(spark, data_dir, name)
    return spark.read.load(table_path.path, **_get_format_options(table_path)).columns


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int | None = None,
    whole_backlog: bool = False,
) -> DataFrame:
    """Read a table as a file stream, oldest files first.

    Unless ``files_per_batch`` is set, each micro-batch is limited to ``BATCH_BYTES_PER_TASK`` per shuffle
    partition, or includes all pending files if ``whole_backlog`` is true.
    """
    reader = spark.readStream.option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    elif not whole_backlog:
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        reader = reader.option(
            "maxBytesPerTrigger", num_partitions * BATCH_BYTES_PER_TASK
        )
    table_path = get_table_path(spark, data_dir, name)
    # The file source rejects a path to a single file but accepts a glob that matches only that file.
    parent, _, file_name = table_path.path.rpartition("/")
    source_path = (
        f"{parent}/{{{file_name}}}" if table_path.is_file() else table_path.path
    )
    return reader.load(
        source_path, schema=TABLE_SCHEMAS[name], **_get_format_options(table_path)
    )
