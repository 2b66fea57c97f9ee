"""Exactly-once processing for jobs that write to multiple tables.

A job first commits its result for every new record to a write-ahead log, as one atomic load. All its other
tables are then derived from that load under the same load name. After a crash, the job writes any outputs
still missing for its last load, so the tables stay consistent even if the inputs have since changed.
Records already in the log are never reprocessed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from vitalstream.sources.outputs import AppendTable

# The min and max timestamps of a set of records, in epoch seconds; None if there are no timestamps.
TimeRange = tuple[int | None, int | None]


class LoadId(NamedTuple):
    """A load identifier, which includes the time range of the load's records in epoch seconds."""

    job: str
    number: int
    first: int
    last: int

    @property
    def name(self) -> str:
        return f"{self.job}_{self.number:010d}_{self.first}_{self.last}"

    @classmethod
    def parse(cls, name: str) -> LoadId:
        job, *numeric_parts = name.rsplit("_", 3)
        return cls(job, *map(int, numeric_parts))


class ProcessedRecordLog:
    """A log of the records a job has processed. Duplicates share the same ``keys`` and the same timestamp ``at``."""

    def __init__(self, table: AppendTable, job: str, keys: Sequence[str], at: str):
        self.table = table
        self.job = job
        self.keys = list(keys)
        self.at = at
        self.span_figures = (f"unix_seconds(min({at}))", f"unix_seconds(max({at}))")
        self.loads = [LoadId.parse(name) for name in self.table.loads()]

    def process(
        self,
        df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        write_outputs: Callable[[LoadId], object] = lambda load: None,
        span: TimeRange | None = None,
    ) -> None:
        """Apply ``transform`` to the unprocessed records, commit the results, then call ``write_outputs``."""
        self.settle(write_outputs)
        if pending := self.unseen(df, span):
            unprocessed_df, load = pending
            self.record(transform(unprocessed_df), load)
            self.settle(write_outputs)

    def unseen(
        self, df: DataFrame, span: TimeRange | None = None
    ) -> tuple[DataFrame, LoadId] | None:
        """Return the unprocessed records and the ID of their load, or None if there are none.

        Only loads that overlap the time range of ``df`` are read, so deduplication cost scales with the batch
        rather than the full history. Passing that range as ``span`` saves one scan of ``df``. If either endpoint
        is outside every load, the record at that endpoint must be new, so the emptiness check is skipped too.
        """
        min_ts, max_ts = span or df.selectExpr(*self.span_figures).first()
        if min_ts is None:
            # An empty first load initializes the schemas of the job's tables.
            return None if self.loads else (df, self.next_load())
        overlapping_loads = [
            load.name
            for load in self.loads
            if load.first <= max_ts and min_ts <= load.last
        ]
        if overlapping_loads:
            processed_df = self.table.read(*overlapping_loads).where(
                f"{self.at} >= timestamp_seconds({min_ts}) AND {self.at} < timestamp_seconds({max_ts + 1})"
            )
            df = df.join(processed_df.select(self.keys), self.keys, "left_anti")
            has_new = any(
                not any(load.first <= bound <= load.last for load in self.loads)
                for bound in span or ()
            )
            if not has_new and df.isEmpty():
                return None
        return df, self.next_load(min_ts, max_ts)

    def next_load(self, min_ts: int = 0, max_ts: int = 0) -> LoadId:
        """Return the next load ID for records from ``min_ts`` to ``max_ts``. Omit both if there are no new records."""
        return LoadId(
            self.job, self.loads[-1].number + 1 if self.loads else 1, min_ts, max_ts
        )

    def record(self, results_df: DataFrame, load: LoadId) -> None:
        """Commit a load's results to the log."""
        self.table.append(results_df, load.name)
        self.loads.append(load)

    def settle(self, write_outputs: Callable[[LoadId], object]) -> None:
        """Write the derived tables for the last load, unless its completion marker exists.

        Jobs call this after committing a load, and once at startup to recover from a crash in the previous run.
        """
        if self.loads:
            completion_marker = (
                self.table.folder / f"load={self.loads[-1].name}/_settled"
            )
            if not completion_marker.exists():
                write_outputs(self.loads[-1])
                completion_marker.create()

    def read(self, *loads: LoadId) -> DataFrame:
        """Read the results of the given loads, or of all loads if none are given."""
        return self.table.read(*(load.name for load in loads))
