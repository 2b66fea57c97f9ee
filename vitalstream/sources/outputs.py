"""Output tables on plain Parquet with atomic, idempotent writes.

Nothing is overwritten. Each write goes to a hidden staging directory that is then renamed into place, so readers
never see partial output. A write whose name already exists is skipped, so replays are safe.
"""

import uuid
from collections.abc import Callable, Collection, Sequence
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalstream.functions.instants import utc_date
from vitalstream.sources.folders import HadoopPath, materialize

KEPT_VERSIONS = 10

_PROVISIONAL = "_provisional"

# SQL expression that extracts a row's load name from its file path.
_LOAD_OF_ROW = "regexp_extract(_metadata.file_path, '.*/load=([^/]*)/')"

# Sentinel partition value for an unpartitioned table.
_WHOLE_TABLE = ""


class PartitionSpec(NamedTuple):
    """A table's partitioning, as directories named ``name=<value of expression>``.

    Set ``many_values`` to shuffle rows before writing. Otherwise every task would write a small file
    to every partition.
    """

    name: str
    expression: str
    many_values: bool = False


def partition_by_day(timestamp_col: str) -> PartitionSpec:
    """Return a spec that partitions by the UTC date of a timestamp column."""
    return PartitionSpec("day", utc_date(timestamp_col), many_values=True)


class _Table:
    def __init__(
        self,
        folder: HadoopPath,
        schema: str | None = None,
        split: PartitionSpec | None = None,
    ):
        self.folder = folder
        self.schema = schema
        self.split = split

    def _publish(
        self, rows: DataFrame, target: HadoopPath, even_if_empty: Collection[str] = ()
    ) -> None:
        self.schema = self.schema or rows.schema
        staging_dir = self.folder / f"_staging-{uuid.uuid4().hex}"
        try:
            self._write(rows, staging_dir, even_if_empty)
        except Exception:
            staging_dir.delete()
            raise
        staging_dir.rename_to(target)

    def _write(
        self, rows: DataFrame, output_dir: HadoopPath, even_if_empty: Collection[str]
    ) -> None:
        if self.split is None:
            rows.write.parquet(output_dir.path)
            return
        partition_col, partition_expr, should_rebalance = self.split
        rows = rows.selectExpr("*", f"{partition_expr} AS {partition_col}")
        if should_rebalance:
            # Rebalancing writes a small partition as one file and spreads a large one across many tasks.
            rows = rows.hint("rebalance", partition_col)
        rows.write.partitionBy(partition_col).parquet(output_dir.path)
        for value in even_if_empty:
            (output_dir / f"{partition_col}={value}").create()

    def _scan(self, paths: Sequence[HadoopPath]) -> DataFrame:
        spark = self.folder.spark
        if not paths and not self.schema:
            raise FileNotFoundError(f"nothing has been written to {self.folder.path}")
        if not paths:
            return spark.createDataFrame([], self.schema).limit(0)
        reader = spark.read.schema(self.schema) if self.schema else spark.read
        return reader.parquet(*(path.path for path in paths), recursiveFileLookup=True)


class AppendTable(_Table):
    """An append-only table stored as ``<table>/load=<name>/``. Any Parquet reader can open the directory.

    Compacted loads (:mod:`vitalstream.sources.compaction`) are read from the compacted table, ``parts``, instead.
    """

    def __init__(
        self,
        folder: HadoopPath,
        schema: str | None = None,
        split: PartitionSpec | None = None,
    ):
        super().__init__(folder, schema, split)
        self.parts = VersionedTable(
            folder / "_compacted", schema and f"{schema}, source_load string", split
        )
        self._replaced: dict[int, set[str]] = {}

    def loads(self) -> list[str]:
        """Return the sorted names of the committed loads that have not been compacted."""
        return self._not_compacted(self.folder.values_of("load"))

    def loads_ever(self) -> list[str]:
        """Return the names of all loads in the table, including compacted ones."""
        return sorted({*self.loads()}.union(*self._replaced.values()))

    def has(self, load: str) -> bool:
        """Return whether a load was ever committed, even if it has since been compacted or superseded."""
        dir_exists = any(
            (self.folder / f"{prefix}={load}").exists()
            for prefix in ("load", "_superseded/load")
        )
        return dir_exists or not self._not_compacted([load])

    def append(self, rows: DataFrame, load: str) -> None:
        """Append ``rows`` under the name ``load``, unless that load has already been committed."""
        if not self._holds_only_loads:
            raise FileExistsError(
                f"{self.folder.path} was not written by this library; choose another output folder"
            )
        if not self.has(load):
            self._publish(rows, self.folder / f"load={load}")

    def create_in_loads(self, rows: DataFrame, load: str) -> list[str]:
        """Atomically create a partitioned table and return its load names.

        ``load`` is a SQL expression that assigns each row to a load.
        """
        parent, _, name = self.folder.path.rpartition("/")
        staging_dir = HadoopPath(
            self.folder.spark, f"{parent}/_staging-{name}-{uuid.uuid4().hex}"
        )
        output_df = rows.selectExpr(
            "*", f"{load} AS load", f"{self.split.expression} AS {self.split.name}"
        )
        output_df.hint("rebalance", "load").write.partitionBy(
            "load", self.split.name
        ).parquet(staging_dir.path)
        staging_dir.rename_to(self.folder)
        return self.loads()

    def supersede(self, load: str) -> None:
        """Soft-delete a load that a later one replaces, by moving its files under ``_superseded``."""
        (self.folder / "_superseded").create()
        (self.folder / f"load={load}").rename_to(
            self.folder / f"_superseded/load={load}"
        )

    def append_provisional(self, rows: DataFrame, load: str) -> None:
        """Append the provisional rows of ``load``, which later input may still change."""
        self.append(rows, load + _PROVISIONAL)

    def supersede_provisional(self, before: str) -> None:
        """Supersede all provisional loads whose names sort earlier than ``before``."""
        for name in self.folder.matching(f"load=*{_PROVISIONAL}"):
            if (load := name.removeprefix("load=")) < before:
                self.supersede(load)

    def replaced_list(self, version: int) -> HadoopPath:
        """Return the path of the manifest listing the loads that a compacted version replaces."""
        return self.parts.folder / f"replaces={version}"

    def read_partition(self, load: str, value: str) -> DataFrame:
        """Read one partition of a load."""
        partition_dir = self.folder / f"load={load}/{self.split.name}={value}"
        return (
            self._scan([partition_dir])
            if partition_dir.exists()
            else self.read(load).limit(0)
        )

    def read(self, *loads: str) -> DataFrame:
        """Read the given loads, or the whole table if none are given."""
        if not self.parts.versions():
            root_paths = [self.folder] if self.folder.exists() else []
            return self._scan(
                [self.folder / f"load={load}" for load in loads] or root_paths
            )
        parts_df = (
            self.parts.read()
            .where(F.col("source_load").isin(*loads) if loads else "true")
            .drop("source_load")
        )
        load_dirs = [
            self.folder / f"load={load}"
            for load in (self._not_compacted(loads) if loads else self.loads())
        ]
        return (
            parts_df.unionByName(self._scan(load_dirs), allowMissingColumns=True)
            if load_dirs
            else parts_df
        )

    def read_with_source(self, loads: Sequence[str]) -> DataFrame:
        """Read the given uncompacted loads, adding each row's load name as ``source_load``."""
        df = self._scan([self.folder / f"load={load}" for load in loads])
        return df.selectExpr(
            "*", f"{_LOAD_OF_ROW if loads else 'string(NULL)'} AS source_load"
        )

    def _not_compacted(self, loads: Sequence[str]) -> list[str]:
        for version in set(self.parts.versions()) - self._replaced.keys():
            self._replaced[version] = set(self.replaced_list(version).read_lines())
        return [
            load
            for load in loads
            if not any(load in compacted for compacted in self._replaced.values())
        ]

    @cached_property
    def _holds_only_loads(self) -> bool:
        """Whether the directory contains only loads and hidden entries.

        Once load directories exist, Spark's reader ignores any data files alongside them.
        """
        return all(
            name.startswith(("load=", "_", ".")) for name in self.folder.entries()
        )


class VersionedTable(_Table):
    """A mutable table stored as ``<table>/version=<n>/``, where the highest version is current.

    Partitioned tables are versioned per partition, so an update rewrites only the affected partitions.
    A job deletes a version it wrote once ``KEPT_VERSIONS`` newer ones exist, which gives in-flight
    readers time to finish. Versions written by earlier runs are never deleted.
    """

    def __init__(
        self,
        folder: HadoopPath,
        schema: str | None = None,
        split: PartitionSpec | None = None,
    ):
        super().__init__(folder, schema, split)
        self._listed: dict[int, dict[str, HadoopPath]] = {}
        self._own_versions: dict[str, list[int]] = {}

    def versions(self) -> list[int]:
        return sorted(map(int, self.folder.values_of("version")))

    def read(
        self, before: int | None = None, partitions: Callable[[str], bool] | None = None
    ) -> DataFrame:
        """Read the latest snapshot, or the one ``before`` a version, optionally pruned by ``partitions``."""
        paths, seen = [], set()
        for version in reversed(self.versions()):
            if before is not None and version >= before:
                continue
            dirs = self._partitions(version)
            selected_dirs = [
                dirs[value]
                for value in dirs.keys() - seen
                if partitions is None or partitions(value)
            ]
            paths += (
                [self.folder / f"version={version}"]
                if len(selected_dirs) == len(dirs)
                else selected_dirs
            )
            seen.update(dirs)
            if _WHOLE_TABLE in dirs:
                break
        return self._scan(paths)

    def replace(
        self,
        rows: DataFrame,
        version: int | None = None,
        partitions: Collection[str] = (),
    ) -> None:
        """Publish ``rows`` as a new version of the table, unless that version already exists.

        In a partitioned table, only the partitions present in ``rows`` or listed in ``partitions`` are replaced.
        """
        latest_version = max(self.versions(), default=-1)
        if version is None:
            version = latest_version + 1
        if version < latest_version:
            raise RuntimeError(
                f"{self.folder.path} is ahead of the recorded progress of its stream"
            )
        if version > latest_version:
            self._publish(
                rows, self.folder / f"version={version}", even_if_empty=partitions
            )
            self._retire_own_copies(version)

    def upsert(self, rows: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``rows`` into an unpartitioned table, matching on ``keys``."""
        if self.versions():
            rows = materialize(rows)
            rows = (
                self.read()
                .join(rows, list(keys), "left_anti")
                .unionByName(rows)
                .select(rows.columns)
            )
        self.replace(rows)

    def merge(
        self,
        changes_df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        version: int,
    ) -> None:
        """Rewrite the affected partitions by applying ``combine`` to their existing rows plus ``changes_df``."""
        partition_filter = None
        if self.split and self.versions():
            changes_df = materialize(changes_df)
            partition_filter = self.partitions_of(changes_df).__contains__
        self.replace(
            combine(self.read(version, partition_filter).unionByName(changes_df)),
            version,
        )

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Collect the distinct partition values of ``rows``. The result is bounded by the table's partition count."""
        return {
            value
            for (value,) in rows.selectExpr(f"string({self.split.expression})")
            .distinct()
            .collect()
        }

    def _partitions(self, version: int) -> dict[str, HadoopPath]:
        """Map a version's partition values to their directories. Versions are immutable, so the listing is cached."""
        if version not in self._listed:
            version_dir = self.folder / f"version={version}"
            names = version_dir.entries()
            self._listed[version] = {
                name.partition("=")[2]: version_dir / name
                for name in names
                if "=" in name
            }
            if any(name.endswith(".parquet") for name in names):
                self._listed[version] = {_WHOLE_TABLE: version_dir}
        return self._listed[version]

    def _retire_own_copies(self, version: int) -> None:
        for value in self._partitions(version):
            written_versions = self._own_versions.setdefault(value, [])
            written_versions.append(version)
            if len(written_versions) > KEPT_VERSIONS:
                expired_version = written_versions.pop(0)
                expired_dir = self._partitions(expired_version).pop(value)
                (
                    expired_dir
                    if self._partitions(expired_version)
                    else self.folder / f"version={expired_version}"
                ).delete()
