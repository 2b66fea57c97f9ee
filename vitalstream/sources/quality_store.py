"""Storage for the quality history: one snapshot per checked batch, plus aggregates of expired snapshots."""

from pyspark.sql import DataFrame, SparkSession

from vitalstream.functions.instants import instant_at
from vitalstream.operators import quality
from vitalstream.operators.quality_history import (
    SNAPSHOT_KEY,
    QualityHistory,
    compute_daily_totals,
    sum_failures,
)
from vitalstream.operators.quality_rules import RuleSuite
from vitalstream.settings import Settings
from vitalstream.sources.inputs import read_table, get_table_path
from vitalstream.sources.journal import ProcessedRecordLog, LoadId
from vitalstream.sources.outputs import AppendTable
from vitalstream.sources.workspace import Workspace

_SNAPSHOTS_TABLE = "quality_history"
_CUSTOMER_FAILURES_TABLE = "quality_customer_failures"
_EXPIRED_KEYS_TABLE = "quality_expired_snapshots"
_EXPIRED_TOTALS_TABLE = "quality_expired_totals"
_EXPIRED_FAILURES_TABLE = "quality_expired_failures"
_KEY_SCHEMA = "snapshot_id bigint, taken_at timestamp"


class QualityStore:
    """Reads and writes the quality history tables of a workspace."""

    def __init__(self, workspace: Workspace):
        self.workspace = workspace
        self.snapshots = workspace.appended(_SNAPSHOTS_TABLE)
        self.customer_failures = workspace.appended(_CUSTOMER_FAILURES_TABLE)

    def loads_with(
        self, batches_df: DataFrame, candidate_loads: list[str]
    ) -> list[str]:
        """Return the candidate loads that contain a snapshot of any ``batch_id`` in ``batches_df``."""
        snapshots_df = self.snapshots.read_with_source(
            sorted(set(candidate_loads) & set(self.snapshots.loads()))
        )
        matched_df = snapshots_df.join(
            batches_df.selectExpr("batch_id AS snapshot_id"), "snapshot_id", "left_semi"
        )
        return [
            load for (load,) in matched_df.select("source_load").distinct().collect()
        ]

    def record(
        self,
        flagged_df: DataFrame,
        suite: RuleSuite,
        settings: Settings,
        load: str,
        superseded_loads: list[str],
    ) -> None:
        """Write one snapshot per batch in ``flagged_df``. The write is idempotent.

        The new load replaces ``superseded_loads`` and carries over their snapshots of any other batches.
        """
        snapshot_ids_df = flagged_df.selectExpr("batch_id AS snapshot_id").distinct()

        def write_load(table: AppendTable, df: DataFrame) -> None:
            if superseded_loads and not table.has(load):
                df = df.unionByName(
                    table.read(*superseded_loads).join(
                        snapshot_ids_df, "snapshot_id", "left_anti"
                    )
                )
            table.append(df, load)

        self.workspace.together(
            lambda: write_load(
                self.snapshots, quality.snapshots(flagged_df, suite, settings)
            ),
            lambda: write_load(
                self.customer_failures,
                quality.count_unlisted_customer_failures(flagged_df, suite),
            ),
        )
        for table in (self.customer_failures, self.snapshots):
            for old_load in set(superseded_loads) & set(table.loads()):
                table.supersede(old_load)


def read_history(spark: SparkSession, data_dir: str) -> QualityHistory:
    """Read the quality history in ``data_dir``, excluding snapshots already counted in the expired totals."""
    workspace = Workspace(spark, data_dir)
    has_customer_failures = get_table_path(
        spark, data_dir, _CUSTOMER_FAILURES_TABLE
    ).exists()
    history = QualityHistory(
        read_table(spark, data_dir, _SNAPSHOTS_TABLE).drop("load"),
        (
            read_table(spark, data_dir, _CUSTOMER_FAILURES_TABLE).drop("load")
            if has_customer_failures
            else None
        ),
    )
    # The totals are written last, so any load found there is complete in the other two tables.
    totals_table = workspace.appended(_EXPIRED_TOTALS_TABLE)
    if not (loads := totals_table.loads()):
        return history
    return history.joined(
        workspace.appended(_EXPIRED_KEYS_TABLE, _KEY_SCHEMA).read(*loads), "left_anti"
    )._replace(
        expired_totals=totals_table.read(*loads),
        expired_failures=workspace.appended(_EXPIRED_FAILURES_TABLE).read(*loads),
    )


def apply_retention(workspace: Workspace, data_dir: str, cutoff: int) -> QualityHistory:
    """Roll up the snapshots in ``data_dir`` taken up to ``cutoff`` into totals, then write and return the history.

    A journal tracks which snapshots have been rolled up. Late backfills are therefore still counted, no snapshot
    is counted twice, and a run with no new data writes nothing.
    """
    history = read_history(workspace.spark, data_dir)
    source = Workspace(workspace.spark, data_dir)
    failures_table = workspace.appended(_EXPIRED_FAILURES_TABLE)
    totals_table = workspace.appended(_EXPIRED_TOTALS_TABLE)
    for load in source.appended(_EXPIRED_TOTALS_TABLE).loads():
        for name in (
            _EXPIRED_FAILURES_TABLE,
            _EXPIRED_KEYS_TABLE,
            _EXPIRED_TOTALS_TABLE,
        ):
            workspace.appended(name).append(source.appended(name).read(load), load)
    journal = ProcessedRecordLog(
        workspace.appended(_EXPIRED_KEYS_TABLE, _KEY_SCHEMA),
        "retention",
        SNAPSHOT_KEY,
        "taken_at",
    )

    def roll_up_expired(load: LoadId) -> None:
        expired_history = history.joined(journal.read(load), "left_semi")
        failures_table.append(sum_failures(expired_history.failures()), load.name)
        totals_table.append(compute_daily_totals(expired_history.snapshots), load.name)

    def overwrite_if_changed(name: str, df: DataFrame | None) -> DataFrame | None:
        if df is None:
            return None
        table = workspace.versioned(name)
        if not table.versions() or _compute_fingerprint(
            table.read()
        ) != _compute_fingerprint(df):
            table.replace(df)
        return table.read()

    expired_df = history.snapshots.where(f"taken_at <= {instant_at(cutoff)}")
    journal.process(
        expired_df, lambda new_df: new_df.select(SNAPSHOT_KEY), roll_up_expired
    )
    retained = history.joined(journal.read(), "left_anti")
    retained_dfs = workspace.together(
        lambda: overwrite_if_changed(_SNAPSHOTS_TABLE, retained.snapshots),
        lambda: overwrite_if_changed(
            _CUSTOMER_FAILURES_TABLE, retained.customer_failures
        ),
    )
    return QualityHistory(*retained_dfs, totals_table.read(), failures_table.read())


def _compute_fingerprint(df: DataFrame) -> tuple:
    return tuple(
        df.selectExpr("count(*)", "sum(CAST(xxhash64(*) AS decimal(19, 0)))").first()
    )
