"""Streaming job that maintains the current status of each device."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from vitalstream.functions.instants import seconds_between
from vitalstream.functions.sql import named_columns
from vitalstream.operators import events
from vitalstream.operators.devices import find_gaps, status_for_gap
from vitalstream.operators.events import ARRIVAL_ORDER, HAS_DEVICE, HAS_RATE
from vitalstream.settings import DEFAULTS, Settings
from vitalstream.sources.folders import materialize
from vitalstream.sources.live_table import MergeOnReadTable
from vitalstream.sources.workspace import Workspace
from vitalstream.streaming.arrivals import (
    BEFORE_ANY_ARRIVAL,
    get_clock_bounds,
    read_device_stream,
    run_in_arrival_order,
)
from vitalstream.streaming.runner import AVAILABLE_NOW, Pace

_STATUS_SCHEMA = """customer_id string, last_seen timestamp, status string, failures bigint,
    last_heart_rate double, spikes_up bigint, spikes_down bigint, as_of timestamp, batch_id bigint"""


def status_table(workspace: Workspace) -> MergeOnReadTable:
    """Return the status table, with one row per device. A failed device's row is not updated until it reports again."""

    def get_latest_records(df: DataFrame) -> DataFrame:
        latest_row_expr = f"max_by(struct({', '.join(df.columns)}), batch_id)"
        return (
            df.groupBy("customer_id")
            .agg(*named_columns(row=latest_row_expr))
            .select("row.*")
        )

    return MergeOnReadTable(
        workspace.versioned("device_status", _STATUS_SCHEMA), get_latest_records
    )


def update_device_status(
    status_df: DataFrame,
    batch_df: DataFrame,
    now_expr: str,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Apply a batch to the status rows. Each device's previous row summarizes all of its earlier readings."""
    last_arrivals_df = status_df.select(
        "customer_id",
        *named_columns(
            received_at="last_seen",
            arrival_id=BEFORE_ANY_ARRIVAL,
            heart_rate="last_heart_rate",
        ),
    )
    arrivals_df = (
        batch_df.where(HAS_DEVICE)
        .select(last_arrivals_df.columns)
        .unionByName(last_arrivals_df)
    )
    last_rate_expr = (
        f"max(struct(received_at, arrival_id, heart_rate)) FILTER (WHERE {HAS_RATE})"
    )
    metric_dfs = [
        status_df.selectExpr(
            "customer_id",
            "spikes_up",
            "spikes_down",
            "failures - int(status = 'FAILED') AS recoveries",
        ),
        arrivals_df.groupBy("customer_id").agg(
            *named_columns(last_heart_rate=f"({last_rate_expr}).heart_rate")
        ),
        events.spikes(arrivals_df, settings, ARRIVAL_ORDER).select(
            "customer_id",
            *named_columns(spikes_up="int(delta > 0)", spikes_down="int(delta < 0)"),
        ),
        find_gaps(arrivals_df, "received_at", settings.failure_sec).select(
            "customer_id",
            "last_seen",
            *named_columns(recoveries="int(next_seen IS NOT NULL)"),
        ),
    ]
    sum_exprs = {
        name: f"coalesce(sum({name}), 0)"
        for name in ("recoveries", "spikes_up", "spikes_down")
    }
    status_expr = status_for_gap(seconds_between("last_seen", now_expr), settings)
    return (
        reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            metric_dfs,
        )
        .groupBy("customer_id")
        .agg(
            *named_columns(
                last_seen="max(last_seen)",
                last_heart_rate="max(last_heart_rate)",
                **sum_exprs,
            )
        )
        .select(
            "customer_id",
            "last_seen",
            *named_columns(
                status=status_expr,
                failures=f"recoveries + int({status_expr} = 'FAILED')",
            ),
            "last_heart_rate",
            "spikes_up",
            "spikes_down",
            *named_columns(as_of=now_expr),
        )
    )


def device_status_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain a table of each device's latest heart rate and status, with running counts of failures and spikes."""
    workspace = Workspace(spark, out_dir)
    table = status_table(workspace)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        unmerged_df = table.read_uncombined(batch_id)
        previous_time_expr, now_expr = get_clock_bounds(
            unmerged_df.select("as_of"), batch_df
        )
        non_failed_df = unmerged_df.where(
            f"status <> 'FAILED' AND as_of = {previous_time_expr}"
        )
        affected_keys_df = (
            batch_df.select("customer_id")
            .union(non_failed_df.select("customer_id"))
            .distinct()
        )
        status_df = materialize(
            table.combine(
                unmerged_df.join(affected_keys_df, "customer_id", "left_semi")
            )
        )
        table.add(
            update_device_status(status_df, batch_df, now_expr, settings).select(
                "*", *named_columns(batch_id=f"{batch_id}L")
            ),
            batch_id,
        )

    arrivals_df = read_device_stream(spark, data_dir, settings, pace)
    run_in_arrival_order(
        arrivals_df, process_batch, workspace.progress("device_status"), pace
    )
    return table.read().drop("as_of", "batch_id")
