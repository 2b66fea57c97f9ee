"""Queries over stored readings: latest records, summaries, rolling averages and anomalies."""

from datetime import datetime

from pyspark.sql import DataFrame

from vitalstream.functions.instants import (
    HOUR,
    MICROS_PER_SECOND,
    SECONDS_PER_MINUTE,
    floor_to_interval,
    micros_between,
    seconds_between,
)
from vitalstream.functions.numbers import percent, rounded_ratio, sample_stddev
from vitalstream.functions.sql import named_columns
from vitalstream.operators.sequences import RunningAggregate, Sequences
from vitalstream.operators.validation import classify_anomaly
from vitalstream.operators.windows import (
    RATE_WINDOW_SEC,
    aggregate_sliding_windows,
    filter_trailing_window,
)
from vitalstream.settings import DEFAULTS, Settings
from vitalstream.sources.folders import materialize

READING_COLUMNS = [
    "reading_id",
    "customer_id",
    "heart_rate",
    "reading_ts",
    "is_anomaly",
    "anomaly_type",
]
ANOMALY_LABEL = "coalesce(nullif(anomaly_type, ''), 'UNKNOWN')"
MEAN_RATE = rounded_ratio("sum(heart_rate)", "count(*)", 1)
HOURLY_AGGREGATES = {
    "rate_sum": "sum(heart_rate)",
    "min_heart_rate": "min(heart_rate)",
    "max_heart_rate": "max(heart_rate)",
    "reading_count": "count(*)",
    "anomaly_count": "count_if(is_anomaly)",
}

_LATEST_FIRST = "ORDER BY reading_ts DESC, reading_id DESC"
_RANKED_READING_COLUMNS = ["reading_id", "recency_rank", *READING_COLUMNS[1:]]


def _rank_latest(readings: DataFrame, limit: int) -> DataFrame:
    latest = readings.orderBy("reading_ts", "reading_id", ascending=False).limit(limit)
    return latest.select(
        "*", *named_columns(recency_rank=f"row_number() OVER ({_LATEST_FIRST})")
    )


def _rank_latest_per_customer(readings: DataFrame, limit: int) -> DataFrame:
    """Rank each customer's latest ``limit`` readings. Spark applies the rank limit before the shuffle, so each
    task emits at most ``limit`` rows per customer, even for a hot key."""
    rank = f"row_number() OVER (PARTITION BY customer_id {_LATEST_FIRST})"
    return readings.select("*", *named_columns(recency_rank=rank)).where(
        f"recency_rank <= {limit}"
    )


def newest(readings: DataFrame, limit: int) -> DataFrame:
    """Return the latest ``limit`` readings across all customers, ranked by recency. Ties go to the higher ID."""
    return _rank_latest(readings, limit).select(_RANKED_READING_COLUMNS)


def get_latest_per_customer(readings: DataFrame, limit: int) -> DataFrame:
    """Return the latest ``limit`` readings for each customer, ranked by recency."""
    return _rank_latest_per_customer(readings, limit).select(_RANKED_READING_COLUMNS)


def latest_per_customer(readings: DataFrame) -> DataFrame:
    """Return each customer's latest reading. To update incrementally, reapply to the previous result plus new rows."""
    return (
        readings.groupBy("customer_id")
        .agg(
            *named_columns(
                latest="max(struct(reading_ts, reading_id, heart_rate, is_anomaly, anomaly_type))"
            )
        )
        .select(
            "customer_id",
            *(
                f"latest.{column}"
                for column in READING_COLUMNS
                if column != "customer_id"
            ),
        )
    )


def compute_chart_stats(readings: DataFrame, max_points: int) -> DataFrame:
    """Return each customer's latest ``max_points`` heart rates in time order, with their min, max and mean."""
    return (
        _rank_latest_per_customer(readings, max_points)
        .groupBy("customer_id")
        .agg(
            *named_columns(
                points="int(count(*))",
                first_ts="min(reading_ts)",
                last_ts="max(reading_ts)",
                heart_rates="sort_array(collect_list(struct(recency_rank, heart_rate)), false).heart_rate",
                min_heart_rate="min(heart_rate)",
                max_heart_rate="max(heart_rate)",
                avg_heart_rate=MEAN_RATE,
            )
        )
    )


def compute_hourly_totals(readings: DataFrame) -> DataFrame:
    """Compute partial aggregates per customer and hour that can be merged with late-arriving data."""
    return readings.groupBy(
        "customer_id", *named_columns(hour_start=floor_to_interval("reading_ts", HOUR))
    ).agg(*named_columns(**HOURLY_AGGREGATES))


def merge_hourly_totals(totals: DataFrame) -> DataFrame:
    """Merge partial aggregates for the same customer and hour."""
    return totals.groupBy("customer_id", "hour_start").agg(
        *named_columns(
            rate_sum="sum(rate_sum)",
            min_heart_rate="min(min_heart_rate)",
            max_heart_rate="max(max_heart_rate)",
            reading_count="sum(reading_count)",
            anomaly_count="sum(anomaly_count)",
        )
    )


def compute_hourly_statistics(totals: DataFrame) -> DataFrame:
    """Finalize hourly totals by replacing the heart rate sum with the mean."""
    return totals.select(
        "customer_id",
        "hour_start",
        *named_columns(avg_heart_rate=rounded_ratio("rate_sum", "reading_count", 1)),
        "min_heart_rate",
        "max_heart_rate",
        "reading_count",
        "anomaly_count",
    )


def customer_summary(readings: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute lifetime statistics per customer, including those with no readings. Aggregation precedes the join."""
    totals = readings.groupBy("customer_id").agg(
        *named_columns(
            total_readings="count(*)",
            avg_heart_rate=MEAN_RATE,
            min_heart_rate="min(heart_rate)",
            max_heart_rate="max(heart_rate)",
            stddev_heart_rate="round({}, 2)".format(
                sample_stddev(
                    "count(*)",
                    "sum(heart_rate)",
                    "sum(bigint(heart_rate) * heart_rate)",
                )
            ),
            anomaly_count="count_if(is_anomaly)",
            first_reading="min(reading_ts)",
            last_reading="max(reading_ts)",
        )
    )
    return (
        customers.select("customer_id", "customer_name", "age")
        .join(totals, "customer_id", "left")
        .fillna(0, ["total_readings", "anomaly_count"])
    )


def with_anomaly_rank(summary: DataFrame) -> DataFrame:
    """Add ``anomaly_rank`` to the output of :func:`customer_summary`. Ties share a rank.

    Ranks are derived from the number of customers with each anomaly count. With n anomalies there are at most
    sqrt(2n) distinct counts, so only that small set is sorted in a single partition.
    """
    summary = materialize(summary)
    ranks = (
        summary.groupBy("anomaly_count")
        .agg(*named_columns(tied="count(*)"))
        .select(
            "anomaly_count",
            *named_columns(
                anomaly_rank="sum(tied) OVER (ORDER BY anomaly_count DESC) - tied + 1"
            ),
        )
    )
    return summary.join(ranks, "anomaly_count").select(*summary.columns, "anomaly_rank")


def with_rolling_average(readings: DataFrame, window_size: int = 5) -> DataFrame:
    """Add the mean heart rate over each reading and the customer's preceding ``window_size - 1`` readings."""
    series = readings.select("reading_id", "customer_id", "reading_ts", "heart_rate")
    lag_columns = [f"rate_{offset}_back" for offset in range(1, window_size)]
    sum_expr = " + ".join(
        ["bigint(heart_rate)", *(f"coalesce({column}, 0)" for column in lag_columns)]
    )
    count_expr = " + ".join(
        ["1", *(f"int({column} IS NOT NULL)" for column in lag_columns)]
    )
    return (
        Sequences(series, ["customer_id"], ["reading_ts", "reading_id"])
        .previous(series, "heart_rate", *lag_columns)
        .select(
            *series.columns,
            *named_columns(
                **{f"rolling_avg_{window_size}": rounded_ratio(sum_expr, count_expr, 1)}
            ),
        )
    )


def number_readings_by_time(readings: DataFrame) -> DataFrame:
    """Assign global 1-based row numbers in time order, without a single-partition sort."""
    series = materialize(
        readings.select("reading_id", "customer_id", "reading_ts", "heart_rate")
    )
    return (
        Sequences(series, [], ["reading_ts", "reading_id"])
        .running(series, series_position=RunningAggregate("sum", "1"))
        .select(
            "reading_id", "series_position", "customer_id", "reading_ts", "heart_rate"
        )
    )


def data_span(readings: DataFrame) -> DataFrame:
    """Return a single row with the reading count and the time range covered."""
    return readings.agg(
        *named_columns(
            total_records="count(*)",
            earliest_reading="min(reading_ts)",
            latest_reading="max(reading_ts)",
            span_sec=seconds_between("min(reading_ts)", "max(reading_ts)"),
        )
    )


def compute_overview(readings: DataFrame) -> DataFrame:
    """Return a single row with the reading, distinct customer and anomaly counts, and the mean heart rate."""
    return readings.agg(
        *named_columns(
            readings="count(*)",
            active_customers="count(DISTINCT customer_id)",
            anomalies="count_if(is_anomaly)",
            avg_heart_rate=MEAN_RATE,
        )
    )


def ingestion_delay(
    readings: DataFrame, window_sec: int = HOUR, as_of: datetime | None = None
) -> DataFrame:
    """Return a single row of measurement-to-ingestion latency statistics for readings ingested in the trailing window."""
    delays = filter_trailing_window(readings, "ingested_at", window_sec, as_of).select(
        *named_columns(delay=micros_between("reading_ts", "ingested_at"))
    )
    return delays.agg(
        *named_columns(
            avg_delay_sec=rounded_ratio(
                "sum(CAST(delay AS decimal(20, 0)))",
                f"CAST(count(*) AS decimal(19, 0)) * {MICROS_PER_SECOND}",
                3,
            ),
            min_delay_sec=rounded_ratio(
                "CAST(min(delay) AS decimal(20, 0))", str(MICROS_PER_SECOND), 3
            ),
            max_delay_sec=rounded_ratio(
                "CAST(max(delay) AS decimal(20, 0))", str(MICROS_PER_SECOND), 3
            ),
            total_readings="count(*)",
        )
    )


def compute_dashboard_kpis(
    readings: DataFrame,
    customers: DataFrame,
    candidates: DataFrame,
    recent_limit: int = 100,
) -> DataFrame:
    """Compute the dashboard KPIs. The anomaly count is the length of a list capped at ``recent_limit`` anomalies.

    ``candidates`` can be any subset of ``readings`` that contains the latest ``recent_limit`` rows.
    """
    recent_mean = _rank_latest(candidates, recent_limit).selectExpr(
        f"coalesce({MEAN_RATE}, 0D)"
    )
    return readings.agg(
        *named_columns(
            total_readings="count(*)",
            recent_anomalies=f"least(count_if(is_anomaly), {recent_limit})",
        )
    ).select(
        "total_readings",
        recent_mean.scalar().alias("recent_avg_heart_rate"),
        "recent_anomalies",
        customers.selectExpr("count(*)").scalar().alias("customers"),
    )


def enrich_anomalies(readings: DataFrame, customers: DataFrame) -> DataFrame:
    """Return anomalies of registered customers, joined with their name and age. ``readings`` may be a stream.

    There is no broadcast hint because the customer table grows with the fleet. Spark broadcasts it while
    it is small, and otherwise uses a shuffle join and splits skewed partitions.
    """
    profiles = customers.select("customer_id", "customer_name", "age")
    return readings.where("is_anomaly").join(profiles, "customer_id")


def newest_anomalies(
    readings: DataFrame, customers: DataFrame, limit: int
) -> DataFrame:
    """Return the latest ``limit`` anomalies of registered customers, applying a per-customer limit before the join."""
    candidates = _rank_latest_per_customer(readings.where("is_anomaly"), limit).drop(
        "recency_rank"
    )
    return _rank_latest(enrich_anomalies(candidates, customers), limit).selectExpr(
        "reading_id",
        "recency_rank",
        "customer_id",
        "customer_name",
        "heart_rate",
        "anomaly_type",
        "reading_ts",
        "ingested_at AS detected_at",
    )


def anomaly_log(readings: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one log entry per anomaly, with its reading ID and any ``extra_columns`` from the reading."""
    return readings.where("is_anomaly").select(
        "reading_id",
        "customer_id",
        "heart_rate",
        *named_columns(
            anomaly_type=ANOMALY_LABEL,
            reading_ts="reading_ts",
            detected_at="ingested_at",
        ),
        *extra_columns,
    )


def deduplicate_and_reflag(
    readings: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Deduplicate on customer, timestamp and heart rate, keeping the lowest ID, and recompute the anomaly flags.

    ``copies_removed`` counts the dropped duplicates, and ``reflagged`` is true if either anomaly column changed.
    """
    return (
        readings.groupBy("customer_id", "reading_ts", "heart_rate")
        .agg(
            *named_columns(
                old="min(struct(reading_id, is_anomaly, anomaly_type, ingested_at))",
                copies="count(*)",
            )
        )
        .select(
            "*",
            *named_columns(
                anomaly_type=classify_anomaly("heart_rate", settings),
                is_anomaly="isnotnull(anomaly_type)",
            ),
        )
        .selectExpr(
            "old.reading_id",
            "customer_id",
            "heart_rate",
            "reading_ts",
            "is_anomaly",
            "anomaly_type",
            "old.ingested_at",
            "copies - 1 AS copies_removed",
            "NOT (is_anomaly <=> old.is_anomaly AND anomaly_type <=> old.anomaly_type) AS reflagged",
        )
    )


def anomalies_by_type(readings: DataFrame) -> DataFrame:
    """Count anomalies per customer and type, with their percentage of the customer's readings and the fleet-wide rate."""
    counts = (
        readings.select(
            "customer_id",
            *named_columns(anomaly_type=f"if(is_anomaly, {ANOMALY_LABEL}, NULL)"),
        )
        .groupBy("customer_id", "anomaly_type")
        .agg(*named_columns(rows="count(*)"))
    )
    fleet_anomaly_rate = counts.selectExpr(
        percent("sum(rows) FILTER (WHERE anomaly_type IS NOT NULL)", "sum(rows)")
    )
    return counts.select(
        "customer_id",
        "anomaly_type",
        *named_columns(
            anomalies="rows",
            customer_percent=percent(
                "rows", "sum(rows) OVER (PARTITION BY customer_id)"
            ),
        ),
        fleet_anomaly_rate.scalar().alias("fleet_percent"),
    ).where("anomaly_type IS NOT NULL")


def compute_anomaly_rates(readings: DataFrame) -> DataFrame:
    """Compute anomaly counts and rates per customer and type over a five-minute window that slides every minute."""
    anomalies = readings.where("is_anomaly").select(
        "customer_id", "reading_ts", *named_columns(anomaly_type=ANOMALY_LABEL)
    )
    return aggregate_sliding_windows(
        anomalies, ["customer_id", "anomaly_type"], "reading_ts", anomalies="sum(1)"
    ).select(
        "*",
        *named_columns(
            per_minute=f"anomalies / {RATE_WINDOW_SEC // SECONDS_PER_MINUTE}"
        ),
    )
