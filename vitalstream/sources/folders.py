"""Path utilities for Hadoop-compatible file systems, and the shared directory for intermediate data."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable
from contextlib import closing
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession


class HadoopPath:
    """A path on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.path}/{name}")

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _fs(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The normalized, fully qualified URI of this path."""
        return self._fs.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._hadoop_path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._hadoop_path)

    def entries(self) -> list[str]:
        """Return the sorted names of the directory's entries."""
        statuses = self._fs.listStatus(self._hadoop_path) if self.exists() else []
        return sorted(status.getPath().getName() for status in statuses)

    def matching(self, pattern: str) -> list[str]:
        """Return the names that match a glob pattern. Much cheaper than :meth:`entries` for large directories."""
        return [
            status.getPath().getName()
            for status in self._fs.globStatus((self / pattern)._hadoop_path) or []
        ]

    def values_of(self, key: str) -> list[str]:
        """Return the sorted partition values of the subdirectories named ``key=value``."""
        return [
            name.partition("=")[2]
            for name in self.entries()
            if name.startswith(f"{key}=")
        ]

    def create(self) -> None:
        self._fs.mkdirs(self._hadoop_path)

    def read_lines(self) -> list[str]:
        """Read the lines of a small text file at this path."""
        with closing(self._fs.open(self._hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode().splitlines()

    def write_lines(self, lines: Iterable[str]) -> None:
        """Atomically write a small text file to this path."""
        parent, _, name = self.path.rpartition("/")
        staging_file = HadoopPath(
            self.spark, f"{parent}/_staging-{name}-{uuid.uuid4().hex}"
        )
        with closing(self._fs.create(staging_file._hadoop_path)) as stream:
            stream.write("\n".join(lines).encode())
        staging_file.rename_to(self)

    def rename_to(self, target: HadoopPath) -> None:
        if target.exists() or not self._fs.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise FileExistsError(
                f"cannot publish {target.path}; is another job writing the same table?"
            )

    def delete(self) -> None:
        self._fs.delete(self._hadoop_path, True)


def get_shared_dir(spark: SparkSession) -> HadoopPath:
    """Return the directory for intermediate data, which must be accessible to every executor.

    This is the cluster's ``spark.checkpoint.dir``. If that is unset, only local-mode sessions fall back
    to a temporary directory.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if not sc.getCheckpointDir():
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="vitalstream-"))
    return HadoopPath(spark, configured_dir or sc.getCheckpointDir())


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory, so they are computed once and survive executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()
