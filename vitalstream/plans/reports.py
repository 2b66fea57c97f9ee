"""Periodic service-wide reports, published as tables, messages and metrics.

Each run upserts the periods it covers. That is all periods by default; with ``since``, it starts at the
period containing that time, so an incremental nightly run does not need to scan the full history.
"""

from datetime import datetime
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from vitalstream.functions.instants import timestamp_literal
from vitalstream.operators import messages, metric_export, quality_history, reports
from vitalstream.operators.periods import Period, daily, monthly, weekly
from vitalstream.plans.dead_letters import dlq_depth, dry_run
from vitalstream.plans.ingestion import routed_topic
from vitalstream.plans.metrics import system_health_report
from vitalstream.plans.quality_history import TOP_FAILURES_LIMITS
from vitalstream.settings import DEFAULTS, Settings
from vitalstream.sources.folders import materialize
from vitalstream.sources.inputs import read_table
from vitalstream.sources.quality_store import read_history
from vitalstream.sources.workspace import Workspace


def _compute_daily_counts(
    spark: SparkSession,
    data_dir: str,
    settings: Settings,
    start_expr: str | None = None,
) -> DataFrame:
    readings_df, dead_letters_df = (
        read_table(spark, data_dir, name)
        for name in ("stored_readings", "dead_letters")
    )
    return reports.compute_daily_counts(
        readings_df, dead_letters_df, settings, start_expr
    )


def _publish(
    workspace: Workspace,
    data_dir: str,
    period: Period,
    settings: Settings,
    since: datetime | None,
) -> DataFrame:
    start_expr = period.opening(timestamp_literal(since)) if since else None
    report_df = reports.period_report(
        _compute_daily_counts(workspace.spark, data_dir, settings, start_expr), period
    )
    return workspace.save(f"{period.name}_report", report_df, keys=list(period.keys))


def daily_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    since: datetime | None = None,
) -> DataFrame:
    """Write the daily processing report: readings, anomalies, dead letters, latency, quality and device failures."""
    return _publish(
        Workspace(spark, out_dir), data_dir, daily(settings), settings, since
    )


def weekly_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    since: datetime | None = None,
) -> DataFrame:
    """Write the processing report by ISO week. By default, each week ends at Sunday's cutoff time."""
    return _publish(
        Workspace(spark, out_dir), data_dir, weekly(settings), settings, since
    )


def monthly_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    since: datetime | None = None,
) -> DataFrame:
    """Write the processing report by month, with the anomaly rate and a quality band."""
    return _publish(
        Workspace(spark, out_dir), data_dir, monthly(settings), settings, since
    )


def report_messages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the processing, quality, health and backlog reports to an outbox as chat payloads and emails."""
    workspace = Workspace(spark, out_dir)
    daily_period = daily(settings)
    weekly_period = weekly(settings)
    monthly_period = monthly(settings)

    def draft_processing_messages() -> list[DataFrame]:
        daily_counts_df = materialize(_compute_daily_counts(spark, data_dir, settings))
        return [
            messages.build_processing_drafts(
                reports.period_report(daily_counts_df, period), period
            )
            for period in (daily_period, weekly_period, monthly_period)
        ]

    def draft_quality_messages(period: Period) -> list[DataFrame]:
        history = read_history(spark, data_dir)
        report_df = materialize(
            quality_history.build_period_report(
                history, period, TOP_FAILURES_LIMITS[period.name], settings
            )
        )
        return [
            messages.build_quality_drafts(report_df, period, settings),
            messages.build_degradation_drafts(report_df, period, settings),
        ]

    def draft_ops_messages() -> list[DataFrame]:
        health_df = messages.build_health_drafts(system_health_report(spark, data_dir))
        backlog_df = messages.build_backlog_drafts(
            dlq_depth(spark, data_dir, settings), settings
        )
        return [materialize(health_df.unionByName(backlog_df))]

    drafts = workspace.together(
        draft_processing_messages,
        lambda: draft_quality_messages(daily_period),
        lambda: draft_quality_messages(weekly_period),
        draft_ops_messages,
    )
    return workspace.save(
        "report_outbox", messages.report_outbox(*chain(*drafts)), keys=["kind", "about"]
    )


def export_all_metrics(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Export all throughput, device, anomaly, quality, dead-letter and report metrics as labelled time series.

    The series are written to ``metric_samples`` in the output directory, with one sample per ``metrics_step_sec``.
    """
    workspace = Workspace(spark, out_dir)
    readings_df, incoming_df = (
        read_table(spark, data_dir, name)
        for name in ("stored_readings", "incoming_readings")
    )
    metric_families = metric_export.MetricFamilies(settings)
    samples = workspace.together(
        lambda: metric_families.throughput(routed_topic(spark, data_dir, settings)),
        lambda: metric_families.checking(incoming_df),
        lambda: metric_families.senders(incoming_df),
        lambda: metric_families.vitals(readings_df),
        lambda: metric_families.device_health(readings_df),
        lambda: metric_families.processing(readings_df),
        lambda: metric_families.dead_letter_queue(dry_run(spark, data_dir, settings)),
        lambda: metric_families.quality_scores(read_history(spark, data_dir)),
    )
    return workspace.save(
        "metric_samples", metric_export.union_samples(chain(*samples))
    )
