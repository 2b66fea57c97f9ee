"""Jobs that evaluate alert rules and route the resulting alerts."""

from pyspark.sql import DataFrame, SparkSession

from vitalstream.operators import alert_rules, messages, notifications, scraped
from vitalstream.settings import DEFAULTS, Settings
from vitalstream.sources.inputs import read_table
from vitalstream.sources.outputs import PartitionSpec
from vitalstream.sources.workspace import Workspace


def _read_samples_and_rules(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "metric_samples"), read_table(
        spark, data_dir, "alert_rules"
    )


def alert_rule_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the value of every alert rule at each evaluation tick, for threshold tuning and backtesting."""
    return alert_rules.rule_values(*_read_samples_and_rules(spark, data_dir))


def evaluate_alert_rules(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Evaluate all threshold rules and write an alert when a condition stays true for the rule's hold duration."""
    alerts_df = alert_rules.fired_alerts(*_read_samples_and_rules(spark, data_dir))
    return Workspace(spark, out_dir).save("fired_alerts", alerts_df)


def alerts_from_readings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Evaluate the rules on the device gauges and quality metrics of incoming readings, and write the alerts."""
    readings_df, rules_df = (
        read_table(spark, data_dir, name)
        for name in ("incoming_readings", "alert_rules")
    )
    return Workspace(spark, out_dir).save(
        "alerts_from_readings",
        scraped.evaluate_alerts_on_arrivals(readings_df, rules_df, settings),
    )


def alert_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge overlapping firings of the same alert and customer into incidents, and route each by severity."""
    return notifications.merge_firings_into_incidents(
        read_table(spark, data_dir, "alert_firings")
    )


def _send_notifications(workspace: Workspace, firings_df: DataFrame) -> DataFrame:
    outbox_table = workspace.versioned(
        "notices", split=PartitionSpec("outbox", "receiver")
    )
    receivers = [
        notifications.CRITICAL_ROUTE.receiver,
        notifications.DEFAULT_ROUTE.receiver,
    ]
    notifications_df = notifications.notices(firings_df)
    outbox_table.replace(
        messages.render_drafts(messages.build_notification_drafts(notifications_df)),
        partitions=receivers,
    )
    return outbox_table.read().select(notifications_df.columns)


def route_alert_notifications(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Group and route firing alerts, and write the rendered notifications to one outbox per receiver."""
    return _send_notifications(
        Workspace(spark, out_dir), read_table(spark, data_dir, "alert_firings")
    )


def alert_rule_noise(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Evaluate the rules, route the alerts, and count the notifications each rule would have sent.

    Runs the pipeline end to end, from metrics to outboxes, so a rule table can be tested before it is deployed.
    """
    workspace = Workspace(spark, out_dir)
    alerts_df = evaluate_alert_rules(spark, data_dir, workspace.folder.path)
    firings_df = alerts_df.withColumnsRenamed(
        {"fired_at": "starts_at", "resolved_at": "ends_at"}
    )
    return notifications.summarize_alert_noise(
        read_table(spark, data_dir, "alert_rules"),
        firings_df,
        _send_notifications(workspace, firings_df),
    )
