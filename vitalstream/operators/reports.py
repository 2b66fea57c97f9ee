"""Processing reports: stored readings, rejected messages and device failures."""

from functools import reduce

from pyspark.sql import DataFrame

from vitalstream.functions.instants import micros_between, add_seconds
from vitalstream.functions.numbers import REPORT_SCORE_BANDS, percent
from vitalstream.functions.sql import named_columns
from vitalstream.operators.codec import MESSAGE_KEY
from vitalstream.operators.devices import find_failure_episodes
from vitalstream.operators.periods import Period, daily
from vitalstream.settings import DEFAULTS, Settings


def compute_daily_counts(
    readings: DataFrame,
    dead_letters: DataFrame,
    settings: Settings = DEFAULTS,
    start: str | None = None,
) -> DataFrame:
    """Compute additive metrics, up to three rows per report day, that roll up to any longer period.

    If the timestamp expression ``start`` is given, read only the rows needed for the counts from then on.
    """
    stored_df = activity_df = readings
    if start:
        stored_df = readings.where(
            f"ingested_at >= {start} OR ingested_at IS NULL AND reading_ts >= {start}"
        )
        activity_df = readings.where(
            f"reading_ts >= {add_seconds(start, -settings.failure_sec)}"
        )
        dead_letters = dead_letters.where(f"logged_at >= {start}")

    def aggregate_by_day(
        df: DataFrame, timestamp_expr: str, **aggregates: str
    ) -> DataFrame:
        return df.groupBy(
            *named_columns(report_day=daily(settings).holding(timestamp_expr))
        ).agg(*named_columns(**aggregates))

    daily_dfs = [
        aggregate_by_day(
            stored_df,
            "coalesce(ingested_at, reading_ts)",
            readings="count(*)",
            anomalies="count_if(is_anomaly)",
            latency_micros=f"sum(double({micros_between('reading_ts', 'ingested_at')}))",
            latencies="count(ingested_at)",
        ),
        aggregate_by_day(
            dead_letters.select(*MESSAGE_KEY, "logged_at").distinct(),
            "logged_at",
            letters="count(*)",
        ),
        aggregate_by_day(
            find_failure_episodes(activity_df, settings),
            "failed_at",
            failures="count(*)",
        ),
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), daily_dfs
    ).fillna(0)


def period_report(daily_counts: DataFrame, period: Period) -> DataFrame:
    """Roll up the output of :func:`compute_daily_counts` to one row per period that has data.

    Monthly reports also include the month label, anomaly rate and quality band.
    """
    quality_score = percent(
        "sum(readings)", "sum(readings) + sum(letters)", if_empty=100
    )
    period_columns = dict(period.keys)
    metrics = {
        "readings": "sum(readings)",
        "anomalies": "sum(anomalies)",
        "dead_letter_count": "sum(letters)",
        "avg_latency_ms": "coalesce(try_divide(sum(latency_micros), sum(latencies)) / 1000, 0D)",
        "quality_score": quality_score,
        "device_failures": "sum(failures)",
    }
    if period.name == "monthly":
        period_columns["month_label"] = period.label
        metrics["anomaly_rate"] = percent("sum(anomalies)", "sum(readings)", if_empty=0)
        metrics["quality_band"] = REPORT_SCORE_BANDS.of(quality_score)
    return (
        daily_counts.groupBy(*named_columns(period=period.first_day("report_day")))
        .agg(*named_columns(**metrics))
        .select(*named_columns(**period_columns), *metrics)
    )
