"""Reporting and retention for the data quality history."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from vitalstream.functions.instants import MICROS_PER_SECOND, timestamp_literal
from vitalstream.operators import messages, quality_history
from vitalstream.operators.periods import Period, daily, weekly
from vitalstream.operators.quality_rules import build_standard_suite
from vitalstream.settings import DEFAULTS, Settings
from vitalstream.sources.folders import materialize
from vitalstream.sources.inputs import read_table
from vitalstream.sources.quality_store import read_history, apply_retention
from vitalstream.sources.workspace import Workspace

TOP_FAILURES_LIMITS = {"daily": 5, "weekly": 10}


def quality_trend(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return the quality score trend and circuit breaker trip count for the last hour, day and week."""
    return quality_history.compute_trends(
        read_table(spark, data_dir, "quality_history"), as_of=as_of
    )


def top_quality_failures(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the rules and devices with the highest lifetime quality failure counts."""
    return quality_history.get_top_failures(
        read_history(spark, data_dir).lifetime_failures(), count
    )


def rule_failures_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lifetime rule failures by quality dimension and severity."""
    return quality_history.count_failures_by_dimension(
        read_history(spark, data_dir).lifetime_failures(), build_standard_suite()
    )


def quality_pass_fail_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quality gate's passed and failed rows per second over a five-minute sliding window."""
    return quality_history.compute_pass_fail_rates(
        read_table(spark, data_dir, "quality_history")
    )


def quality_score_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly series of the overall and per-dimension scores, with their colour bands."""
    return quality_history.compute_hourly_scores(
        read_table(spark, data_dir, "quality_history")
    )


def _write_report(
    workspace: Workspace,
    data_dir: str,
    period: Period,
    settings: Settings,
    since: datetime | None,
) -> DataFrame:
    """Overwrite the report rows for all periods or, if ``since`` is given, from the period containing it onwards."""
    history = read_history(workspace.spark, data_dir)
    if since:
        history = history.where(
            f"taken_at >= {period.opening(timestamp_literal(since))}"
        )
    report_df = quality_history.build_period_report(
        history, period, TOP_FAILURES_LIMITS[period.name], settings
    )
    saved_df = workspace.save(
        f"quality_report_{period.name}", report_df, keys=list(period.keys)
    )
    notifications_df = messages.report_outbox(
        messages.build_degradation_drafts(saved_df, period, settings)
    )
    workspace.save(f"degradation_notices_{period.name}", notifications_df)
    return saved_df


def quality_report_daily(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    since: datetime | None = None,
) -> DataFrame:
    """Write the daily quality report, and a degradation notification for each day with critical severity."""
    return _write_report(
        Workspace(spark, out_dir), data_dir, daily(settings), settings, since
    )


def quality_report_weekly(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    since: datetime | None = None,
) -> DataFrame:
    """Write the weekly quality report, and a degradation notification for each week with critical severity."""
    return _write_report(
        Workspace(spark, out_dir), data_dir, weekly(settings), settings, since
    )


def quality_status_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Return the on-demand quality report and write it to a text file named with the run timestamp."""
    report_df = materialize(
        quality_history.build_status_report(read_history(spark, data_dir), as_of=as_of)
    )
    Workspace(spark, out_dir).issue_text(
        "quality_status", messages.status_text(report_df)
    )
    return report_df


def quality_history_retention(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the history without its expired snapshots, rolling those up into totals to preserve lifetime metrics.

    The input is not modified. The output directory is a self-contained history whose lifetime reports
    match those of the input. Returns the counts of retained and expired snapshots per day.
    """
    history = read_history(spark, data_dir)
    (latest_micros,) = history.snapshots.selectExpr(
        "coalesce(unix_micros(max(taken_at)), 0)"
    ).first()
    retained_history = apply_retention(
        Workspace(spark, out_dir),
        data_dir,
        latest_micros - settings.history_retention_sec * MICROS_PER_SECOND,
    )
    return quality_history.summarize_retention(
        retained_history.snapshots, retained_history.expired_totals
    )
