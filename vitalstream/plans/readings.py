"""Analytical queries over the stored readings. ``as_of`` defaults to the latest reading's timestamp."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalstream.functions.instants import SECONDS_PER_DAY, HOUR, timestamp_literal
from vitalstream.operators import baselines, distributions, readings
from vitalstream.operators.windows import filter_older_than, filter_trailing_window
from vitalstream.settings import DEFAULTS, Settings
from vitalstream.sources.folders import materialize
from vitalstream.sources.inputs import read_table
from vitalstream.sources.workspace import Workspace

CHART_POINTS = 200


def _read_readings(
    spark: SparkSession, data_dir: str, customer_id: str | None = None
) -> DataFrame:
    readings_df = read_table(spark, data_dir, "stored_readings")
    return (
        readings_df
        if customer_id is None
        else readings_df.where(F.col("customer_id") == customer_id)
    )


def _read_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "customer_profiles")


def latest_reading_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading for each customer by event time."""
    return readings.latest_per_customer(_read_readings(spark, data_dir))


def hourly_heart_rate(
    spark: SparkSession,
    data_dir: str,
    customer_id: str | None = None,
    count: int | None = None,
) -> DataFrame:
    """Compute the mean, min and max heart rate per customer and hour, with reading and anomaly counts.

    If ``count`` is set, return only the latest ``count`` rows.
    """
    hourly_df = readings.compute_hourly_statistics(
        readings.compute_hourly_totals(_read_readings(spark, data_dir, customer_id))
    )
    return (
        hourly_df
        if count is None
        else hourly_df.orderBy(F.desc("hour_start"), "customer_id").limit(count)
    )


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lifetime heart-rate statistics per customer, including those without readings, ranked by anomaly count."""
    summary_df = readings.customer_summary(
        _read_readings(spark, data_dir), _read_customers(spark, data_dir)
    )
    return readings.with_anomaly_rank(summary_df)


def rolling_average(
    spark: SparkSession, data_dir: str, customer_id: str | None = None
) -> DataFrame:
    """Compute each customer's rolling average heart rate over a five-reading window."""
    return readings.with_rolling_average(_read_readings(spark, data_dir, customer_id))


def ingestion_delay(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Compute the mean, min and max delay from measurement to ingestion over the last hour."""
    return readings.ingestion_delay(_read_readings(spark, data_dir), HOUR, as_of)


def data_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and time range of the stored readings."""
    return readings.data_span(_read_readings(spark, data_dir))


def newest_readings(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the latest ``count`` readings across all customers."""
    return readings.newest(_read_readings(spark, data_dir), count)


def customer_recent_readings(
    spark: SparkSession,
    data_dir: str,
    customer_id: str | None = None,
    count: int = 100,
    since: datetime | None = None,
) -> DataFrame:
    """Return each customer's latest ``count`` readings from ``since`` onward (default: the last seven days)."""
    readings_df = _read_readings(spark, data_dir, customer_id)
    recent_df = (
        readings_df.where(f"reading_ts >= {timestamp_literal(since)}")
        if since
        else filter_trailing_window(readings_df, "reading_ts", 7 * SECONDS_PER_DAY)
    )
    return readings.get_latest_per_customer(recent_df, count)


def customer_chart_stats(
    spark: SparkSession,
    data_dir: str,
    customer_id: str | None = None,
    count: int = CHART_POINTS,
) -> DataFrame:
    """Return chart data per customer: the latest heart rates in time order, with their min, max and mean."""
    return readings.compute_chart_stats(
        _read_readings(spark, data_dir, customer_id), count
    )


def recent_anomalies(spark: SparkSession, data_dir: str, count: int = 50) -> DataFrame:
    """Return the latest ``count`` anomalies, enriched with customer names."""
    return readings.newest_anomalies(
        _read_readings(spark, data_dir), _read_customers(spark, data_dir), count
    )


def anomalies_last_hour(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return all anomalies from the last hour, enriched with customer names."""
    recent_df = filter_trailing_window(
        _read_readings(spark, data_dir), "reading_ts", HOUR, as_of
    )
    return readings.enrich_anomalies(
        recent_df, _read_customers(spark, data_dir)
    ).select(
        "reading_id",
        "customer_id",
        "customer_name",
        "heart_rate",
        "anomaly_type",
        "reading_ts",
    )


def readings_last_hour(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return the last hour's readings across all customers as one series, numbered in time order."""
    return readings.number_readings_by_time(
        filter_trailing_window(
            _read_readings(spark, data_dir), "reading_ts", HOUR, as_of
        )
    )


def last_hour_overview(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Compute the last hour's dashboard KPIs: reading, active customer and anomaly counts, and mean heart rate."""
    return readings.compute_overview(
        filter_trailing_window(
            _read_readings(spark, data_dir), "reading_ts", HOUR, as_of
        )
    )


def anomalies_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count anomalies per customer and type, with their share of the customer's readings and the fleet-wide rate."""
    return readings.anomalies_by_type(_read_readings(spark, data_dir))


def anomaly_rate_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute anomalies per minute over a five-minute sliding window, by customer and type."""
    return readings.compute_anomaly_rates(_read_readings(spark, data_dir))


def dashboard_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the data for every dashboard panel and return the headline KPIs."""
    readings_df = _read_readings(spark, data_dir)
    customers_df = _read_customers(spark, data_dir)
    workspace = Workspace(spark, out_dir)

    def write_charts_and_kpis() -> DataFrame:
        # The latest readings overall are a subset of the latest per customer, so reusing those saves two scans.
        charts_df = workspace.save(
            "panel_customer_charts",
            readings.get_latest_per_customer(readings_df, CHART_POINTS),
        )
        candidates_df = charts_df.drop("recency_rank")
        workspace.save("panel_newest_readings", readings.newest(candidates_df, 50))
        return workspace.save(
            "panel_headline",
            readings.compute_dashboard_kpis(readings_df, customers_df, candidates_df),
        )

    kpis_df, *_ = workspace.together(
        write_charts_and_kpis,
        lambda: workspace.save(
            "panel_newest_anomalies",
            readings.newest_anomalies(readings_df, customers_df, 30),
        ),
        lambda: workspace.save(
            "panel_customer_summary", customer_summary(spark, data_dir)
        ),
    )
    return kpis_df


def heart_rate_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of readings in each of five heart-rate ranges."""
    return distributions.compute_range_shares(_read_readings(spark, data_dir))


def heart_rate_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's cumulative heart-rate histogram over fixed bucket boundaries."""
    return distributions.compute_rate_buckets(
        _read_readings(spark, data_dir), "customer_id"
    ).drop("bucket_count")


def heart_rate_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fleet-wide heart-rate distribution in ten-minute tumbling windows."""
    return distributions.build_heatmap(_read_readings(spark, data_dir))


def heart_rate_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's p05, p50 and p95 heart rate."""
    return distributions.compute_rate_percentiles(_read_readings(spark, data_dir))


def ingestion_delay_percentiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the daily median and tail ingestion latency, compared with the latency threshold."""
    return distributions.compute_delay_percentiles(
        _read_readings(spark, data_dir), settings
    )


def active_customers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate distinct count of active customers per hour, day and week."""
    return distributions.active_customers(_read_readings(spark, data_dir))


def personal_baseline_outliers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    as_of: datetime | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Fit and write per-customer heart-rate baselines, then return the outliers from the last seven days.

    Training uses only readings before the scoring window, so an abnormal episode cannot skew the baseline and go
    undetected. If ``model_dir`` (an earlier run's output directory) is set, load its baselines and skip training.
    """
    readings_df = _read_readings(spark, data_dir)
    if model_dir:
        baselines_df = Workspace(spark, model_dir).versioned("baselines").read()
    else:
        fitted_df = baselines.fit_baselines(
            filter_older_than(readings_df, "reading_ts", 7 * SECONDS_PER_DAY, as_of),
            settings,
        )
        baselines_df = Workspace(spark, out_dir).save("baselines", fitted_df)
    return baselines.find_outliers(
        filter_trailing_window(readings_df, "reading_ts", 7 * SECONDS_PER_DAY, as_of),
        baselines_df,
    )


def resting_rate_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and write a regression on age, and use it to impute resting rates for customers with too few readings."""
    observed_df = materialize(
        baselines.compute_observed_resting_rates(
            _read_readings(spark, data_dir), _read_customers(spark, data_dir)
        )
    )
    trend_df = Workspace(spark, out_dir).save(
        "resting_rate_trend", baselines.fit_age_trend(observed_df)
    )
    return baselines.estimate_resting_rates(observed_df, trend_df)
