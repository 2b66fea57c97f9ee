"""The output directory that holds a job's tables and checkpoints."""

import logging
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from vitalstream.schemas import TABLE_SCHEMAS
from vitalstream.sources.folders import HadoopPath, get_shared_dir
from vitalstream.sources.outputs import AppendTable, PartitionSpec, VersionedTable

log = logging.getLogger(__name__)


class Workspace:
    """A job's output directory. Without ``out_dir``, a new subdirectory of the shared directory is used."""

    def __init__(self, spark: SparkSession, out_dir: str | None = None):
        self.spark = spark
        if out_dir:
            self.folder = HadoopPath(spark, out_dir)
        else:
            self.folder = get_shared_dir(spark) / f"vitalstream-{uuid.uuid4().hex}"
            log.info("writing to %s", self.folder.path)

    def appended(
        self, name: str, schema: str | None = None, split: PartitionSpec | None = None
    ) -> AppendTable:
        """Return an append-only table. It uses the input layout, so downstream jobs can read it directly."""
        return AppendTable(
            self.folder / f"{name}.parquet", schema or TABLE_SCHEMAS.get(name), split
        )

    def versioned(
        self, name: str, schema: str | None = None, split: PartitionSpec | None = None
    ) -> VersionedTable:
        """Return a versioned table that supports overwrites and upserts."""
        return VersionedTable(self.folder / name, schema, split)

    def save(self, name: str, df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
        """Write ``df`` to a versioned table and return the table's contents.

        Upserts on ``keys`` if given; otherwise overwrites the table.
        """
        table = self.versioned(name)
        if keys:
            table.upsert(df, keys)
        else:
            table.replace(df)
        return table.read()

    def issue_text(self, name: str, lines_df: DataFrame) -> None:
        """Write a single-column DataFrame as text files to a new timestamped subdirectory of ``name``."""
        export_id = f"{datetime.now(UTC):%Y%m%dT%H%M%SZ}-{uuid.uuid4().hex[:8]}"
        lines_df.write.text((self.folder / name / export_id).path)

    def progress(self, stream_name: str) -> str:
        """Return the checkpoint location of a stream."""
        return (self.folder / "_progress" / stream_name).path

    def together(self, *tasks: Callable[[], object]) -> list:
        """Run independent writes concurrently, so that small ones do not leave the cluster idle."""
        with ThreadPoolExecutor(max(len(tasks), 1)) as pool:
            futures = [
                pool.submit(inheritable_thread_target(self.spark)(task))
                for task in tasks
            ]
            return [future.result() for future in futures]
