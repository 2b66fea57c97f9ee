"""Queries over the metrics scraped from the consumer processes."""

from pyspark.sql import DataFrame, SparkSession

from vitalstream.operators import metrics, scraped
from vitalstream.settings import DEFAULTS, Settings
from vitalstream.sources.folders import materialize
from vitalstream.sources.inputs import read_table
from vitalstream.sources.workspace import Workspace


def _read_metric_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "metric_samples")


def counter_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five-minute increase and rate of every counter series, adjusted for counter resets."""
    return metrics.counter_rates(_read_metric_samples(spark, data_dir))


def counter_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each counter's current and reset-adjusted totals by label across all instances."""
    return metrics.counter_totals(_read_metric_samples(spark, data_dir))


def top_rule_failure_rates(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the quality rules with the highest failure rates across all instances for each minute."""
    return metrics.top_rule_failure_rates(_read_metric_samples(spark, data_dir), count)


def latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median and tail latency per instance and timer, interpolated from histogram buckets."""
    return metrics.latency_quantiles(_read_metric_samples(spark, data_dir))


def mean_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean processing, insert and validation time per instance over a five-minute sliding window."""
    return metrics.mean_latency(_read_metric_samples(spark, data_dir))


def latency_bands(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify p95 processing and insert latency into colour bands per instance to identify slow instances."""
    return metrics.compute_latency_bands(
        _read_metric_samples(spark, data_dir), settings
    )


def gauge_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each instance's quality and anomaly gauges into colour bands using the dashboard thresholds."""
    return metrics.gauge_bands(_read_metric_samples(spark, data_dir))


def system_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest health status of each consumer instance: connections, uptime, lag and active devices."""
    return metrics.system_health(_read_metric_samples(spark, data_dir))


def device_gauge_series(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write each device's last-seen time, delay, status and heart rate as of every health check."""
    gauges_df = scraped.device_gauges(
        read_table(spark, data_dir, "incoming_readings"), settings
    )
    return Workspace(spark, out_dir).save("device_gauges", gauges_df)


def expose_metrics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the current value of every series to text exposition files for a metrics collector."""
    lines_df = materialize(
        metrics.format_exposition_lines(_read_metric_samples(spark, data_dir))
    )
    Workspace(spark, out_dir).issue_text(
        "exposed_metrics", metrics.format_exposition_files(lines_df)
    )
    return lines_df.drop("line")
