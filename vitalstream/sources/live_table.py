"""A merge-on-read table of per-customer state, where each batch writes only its changes."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from vitalstream.sources.folders import materialize
from vitalstream.sources.outputs import AppendTable, VersionedTable

MAX_UNFOLDED_BATCHES = 50


class MergeOnReadTable:
    """A versioned ``base`` table plus a change log that is periodically compacted into it.

    ``combine`` computes a customer's current rows from any mix of their existing rows and changes. If the base is
    partitioned, compaction rewrites only the changed partitions, or those returned by
    ``reach(base, changes, version)``.
    """

    def __init__(
        self,
        base: VersionedTable,
        combine: Callable[[DataFrame], DataFrame],
        reach: Callable[[VersionedTable, DataFrame, int], set[str]] | None = None,
    ):
        self.base = base
        self.changes = AppendTable(base.folder / "_changes", base.schema)
        self.combine = combine
        self.reach = reach
        self._own_changes: list[int] = []

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current state, or the state ``before`` a batch. Only changed customers' rows are shuffled."""
        base_df = self.base.read(before)
        loads = self._unfolded(before)
        if not loads:
            return base_df
        changes_df = self.changes.read(*loads)
        changed_df, unchanged_df = (
            base_df.join(changes_df, "customer_id", how)
            for how in ("left_semi", "left_anti")
        )
        return unchanged_df.unionByName(
            self.combine(changed_df.unionByName(changes_df))
        )

    def read_uncombined(self, before: int) -> DataFrame:
        """Read the unmerged base rows and changes ``before`` a batch, for callers that filter before merging."""
        base_df = self.base.read(before)
        loads = self._unfolded(before)
        return base_df.unionByName(self.changes.read(*loads)) if loads else base_df

    def add(self, changes_df: DataFrame, batch_id: int) -> None:
        """Write a batch's changes, unless they have already been committed."""
        if self.changes.has(str(batch_id)):
            return
        base_versions = self.base.versions()
        if (
            base_versions
            and base_versions[-1] < batch_id
            and len(self._unfolded(batch_id)) < MAX_UNFOLDED_BATCHES
        ):
            self.changes.append(self.combine(changes_df), str(batch_id))
            self._own_changes.append(batch_id)
        else:
            self.fold(changes_df, batch_id)

    def fold(self, changes_df: DataFrame, batch_id: int, keep: str = "true") -> None:
        """Compact all changes up to this batch into a new base version, filtering the rewritten rows by ``keep``."""
        previous_version = max(
            (version for version in self.base.versions() if version < batch_id),
            default=-1,
        )
        if loads := self._unfolded(batch_id):
            changes_df = self.changes.read(*loads).unionByName(changes_df)
        if self.reach and previous_version >= 0:
            changes_df = materialize(changes_df)
            affected_partitions = self.reach(self.base, changes_df, batch_id)
            base_df = self.base.read(batch_id, affected_partitions.__contains__)
            self.base.replace(
                self.combine(base_df.unionByName(changes_df)).where(keep),
                batch_id,
                affected_partitions,
            )
        else:
            self.base.merge(
                changes_df, lambda df: self.combine(df).where(keep), batch_id
            )
        # Delete the changes this run wrote before the previous compaction; even slow readers no longer need them.
        while self._own_changes and self._own_changes[0] < previous_version:
            (self.changes.folder / f"load={self._own_changes.pop(0)}").delete()

    def _unfolded(self, before: int | None) -> list[str]:
        end = float("inf") if before is None else before
        start = max(
            (version for version in self.base.versions() if version < end), default=-1
        )
        return [load for load in self.changes.loads() if start < int(load) < end]
