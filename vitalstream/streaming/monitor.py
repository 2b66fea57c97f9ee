"""Streaming device monitor that raises alerts on incoming readings and on device inactivity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalstream.functions.instants import add_seconds
from vitalstream.functions.sql import named_columns
from vitalstream.operators import events
from vitalstream.operators.cooldown import apply_cooldown
from vitalstream.operators.events import EVENT_SEVERITY, HAS_DEVICE, HAS_RATE
from vitalstream.operators.messages import build_alert_drafts, render_drafts
from vitalstream.operators.windows import latest
from vitalstream.settings import DEFAULTS, Settings
from vitalstream.sources.folders import materialize
from vitalstream.sources.live_table import MergeOnReadTable
from vitalstream.sources.workspace import Workspace
from vitalstream.streaming.arrivals import (
    ARRIVAL,
    get_clock_bounds,
    read_device_stream,
    load_name,
    run_in_arrival_order,
)
from vitalstream.streaming.runner import AVAILABLE_NOW, Pace

_RECENT_ARRIVALS_SCHEMA = "customer_id string, received_at timestamp, arrival_id bigint, heart_rate double, is_anomaly boolean"
_ALERT_COLUMNS = [
    "customer_id",
    "event_type",
    "event_at",
    "arrival_id",
    "amount",
    "previous_rate",
    "heart_rate",
]
_ALERT_SCHEMA = """customer_id string, event_type string, event_at timestamp, arrival_id bigint,
    amount double, previous_rate double, heart_rate double"""
_MESSAGE_SCHEMA = """customer_id string, event_type string, event_at timestamp, by_email boolean, severity string,
    title string, color string, message string, payload string, mail_body string"""


class DeviceMonitor:
    """Raises alerts on spikes, sustained anomalies, delays and failures, with a cooldown per device and event type.

    State is kept in two tables: ``tail`` holds the arrivals that later batches still need and is added to by each
    batch, and ``recent`` holds the alerts that are still in cooldown.
    """

    def __init__(self, workspace: Workspace, settings: Settings = DEFAULTS):
        self.workspace = workspace
        self.settings = settings
        self.tail = MergeOnReadTable(
            workspace.versioned("monitor_tail", _RECENT_ARRIVALS_SCHEMA),
            self._next_tail,
        )
        self.recent = workspace.versioned(
            "monitor_recent_alerts", f"{_ALERT_SCHEMA}, stage string"
        )
        self.outbox = workspace.appended(
            "alert_outbox", f"{_ALERT_SCHEMA}, severity string, by_email boolean"
        )

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        """Raise alerts for the next batch of arrivals. Replaying the latest batch is idempotent."""
        unmerged_state_df = self.tail.read_uncombined(batch_id)
        prev_clock, now = get_clock_bounds(
            unmerged_state_df.select("received_at"), batch_df
        )
        state_df = self._tail_in_play(unmerged_state_df, batch_df, prev_clock)
        batch_df = batch_df.select(state_df.columns).to(state_df.schema)

        def write_alerts() -> None:
            self.recent.replace(
                self._recent_alerts(
                    batch_df.unionByName(state_df), state_df, prev_clock, now, batch_id
                ),
                batch_id,
            )
            self.outbox.supersede_provisional(before=load_name(batch_id))
            self.outbox.append(
                self._addressed(self.recent.read().where("stage = 'due'")),
                load_name(batch_id),
            )

        self.workspace.together(write_alerts, lambda: self.tail.add(batch_df, batch_id))

    def close(self) -> None:
        """End a run by flushing the alerts from any check that falls exactly on the stream clock.

        They are written as a provisional load, which the next batch supersedes when it re-evaluates that check.
        """
        for batch_id in self.recent.versions()[-1:]:
            open_alerts_df = self._addressed(self.recent.read().where("stage = 'open'"))
            self.outbox.append_provisional(open_alerts_df, load_name(batch_id))

    def alerts(self) -> DataFrame:
        """Return all alerts in the outbox."""
        return self.outbox.read().drop("previous_rate", "heart_rate")

    def _tail_in_play(
        self, state_df: DataFrame, batch_df: DataFrame, prev_clock: str
    ) -> DataFrame:
        """Filter the state to devices that are in the batch or have not yet been reported as failed."""
        failure_cutoff = add_seconds(
            prev_clock, -self.settings.failure_sec - self.settings.check_interval_sec
        )
        devices_df = batch_df.select("customer_id").union(
            state_df.where(f"received_at >= {failure_cutoff}").select("customer_id")
        )
        return materialize(
            state_df.join(devices_df.distinct(), "customer_id", "left_semi")
        )

    def _recent_alerts(
        self,
        arrivals_df: DataFrame,
        state_df: DataFrame,
        prev_clock: str,
        now: str,
        batch_id: int,
    ) -> DataFrame:
        """Return this batch's new alerts (stage ``due``) and earlier alerts still in cooldown (stage ``sent``).

        Alerts from a check at exactly ``now`` stay ``open``: the next batch may contain a reading with the
        same timestamp, so the check is re-evaluated then.
        """
        device_arrivals_df = arrivals_df.where(HAS_DEVICE)
        sent_df = self.recent.read(before=batch_id).where("stage <> 'open'")
        reading_events_df = events.detect_reading_events(
            device_arrivals_df, self.settings
        ).join(state_df, "arrival_id", "left_anti")
        silence_events_df = events.detect_silence_events(
            device_arrivals_df, F.expr(now), self.settings
        ).where(f"(event_at < {prev_clock}) IS NOT TRUE")
        candidates_df = (
            sent_df.select(*_ALERT_COLUMNS, *named_columns(stage="'sent'"))
            .unionByName(reading_events_df.select("*", *named_columns(stage="'due'")))
            .unionByName(
                silence_events_df.select(
                    "*", *named_columns(stage=f"if(event_at < {now}, 'due', 'open')")
                )
            )
        )
        cooldown_sec = self.settings.cooldown_sec
        return apply_cooldown(
            candidates_df,
            ["customer_id", "event_type"],
            ["event_at", "arrival_id"],
            cooldown_sec,
        ).where(f"stage <> 'sent' OR event_at > {add_seconds(now, -cooldown_sec)}")

    def _next_tail(self, arrivals_df: DataFrame) -> DataFrame:
        """Compact the state to each device's latest row, latest row with a heart rate, and anomalies in the window."""
        now = latest(arrivals_df, "received_at")
        is_recent_anomaly = f"(is_anomaly AND received_at > {add_seconds(now, -self.settings.sustained_window_sec)}) IS TRUE"
        latest_row_expr = f"max(struct({', '.join(ARRIVAL)}))"
        return (
            arrivals_df.groupBy("customer_id")
            .agg(
                *named_columns(
                    rows=f"array({latest_row_expr}, {latest_row_expr} FILTER (WHERE {HAS_RATE}))"
                )
            )
            .selectExpr("customer_id", "inline(array_distinct(array_compact(rows)))")
            .where(f"NOT ({is_recent_anomaly})")
            .unionByName(arrivals_df.where(is_recent_anomaly))
        )

    @staticmethod
    def _addressed(alerts_df: DataFrame) -> DataFrame:
        return alerts_df.select(
            *_ALERT_COLUMNS,
            *named_columns(
                severity=EVENT_SEVERITY, by_email=f"{EVENT_SEVERITY} = 'critical'"
            ),
        )


def device_monitor_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Monitor incoming readings and append alerts to an outbox, suppressing repeats during the cooldown."""
    monitor = DeviceMonitor(Workspace(spark, out_dir), settings)
    arrivals_df = read_device_stream(spark, data_dir, settings, pace)
    run_in_arrival_order(
        arrivals_df, monitor.handle, monitor.workspace.progress("device_monitor"), pace
    )
    monitor.close()
    return monitor.alerts()


def alert_messages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Run the monitor and append its alerts to an outbox as messages with title, text, colour and payload."""
    monitor = DeviceMonitor(Workspace(spark, out_dir), settings)
    outbox = monitor.workspace.appended("alert_messages", _MESSAGE_SCHEMA)

    def write_messages(load: str) -> None:
        messages_df = render_drafts(
            build_alert_drafts(monitor.outbox.read(load), settings)
        ).drop("kind", "about", "issued_at")
        outbox.supersede_provisional(before=load)
        outbox.append(messages_df, load)

    def write_pending_messages() -> None:
        for pending_load in sorted(set(monitor.outbox.loads()) - set(outbox.loads())):
            write_messages(pending_load)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        monitor.handle(batch_df, batch_id)
        write_messages(load_name(batch_id))

    write_pending_messages()
    arrivals_df = read_device_stream(spark, data_dir, settings, pace)
    run_in_arrival_order(
        arrivals_df, process_batch, monitor.workspace.progress("device_monitor"), pace
    )
    monitor.close()
    write_pending_messages()
    return outbox.read().drop("by_email", "mail_body")
