"""Derive the service's operational metrics from its tables as a long-format table of labelled time series.

A series is identified by a ``metric_name``, an optional ``customer_id`` and at most one additional label; missing
values are empty strings. It has a sample at the end of every step (one minute by default) in which it had
activity. The table shares the schema of ``metric_samples``, so rates and alert rules can run on it.
"""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame

from vitalstream.functions.instants import interval_end, seconds_between, add_seconds
from vitalstream.functions.json_text import try_decode_utf8
from vitalstream.functions.numbers import percent
from vitalstream.functions.sql import (
    any_of,
    explode_structs,
    named_columns,
    quoted,
    record,
    string_array_literal,
)
from vitalstream.operators import (
    dead_letters,
    devices,
    events,
    periods,
    quality,
    scraped,
    validation,
)
from vitalstream.operators.distributions import RATE_EDGES
from vitalstream.operators.quality_history import QualityHistory
from vitalstream.operators.quality_rules import build_standard_suite
from vitalstream.operators.readings import ANOMALY_LABEL
from vitalstream.schemas import DIMENSIONS
from vitalstream.settings import DEFAULTS, Settings
from vitalstream.sources.folders import materialize

# Upper bucket edges of the processing-latency histogram, in seconds.
LATENCY_EDGES = (0.01, 0.05, 0.1, 0.25, 0.5, 1, 2.5, 5, 10)

# Upper bucket edges of the batch validation and insert duration histograms, in seconds.
STAGE_EDGES = (0.01, 0.05, 0.1, 0.25, 0.5, 1, 2.5, 5)
TIMED_STAGES = ("validation_seconds", "insert_seconds")

INSTANCE_NAME = "vitalstream"
SERIES_COLUMNS = [
    "metric_name",
    "metric_type",
    "customer_id",
    "label_name",
    "label_value",
]

# Unpartitioned window for fleet-wide aggregates, which have only one row per step.
_CUMULATIVE_WINDOW = "OVER (ORDER BY sampled_at)"

# Spark sizes tasks by shuffle bytes, so rows that explode into this many samples would get too few write tasks.
_MANY_SAMPLES = 8


class _Metric(NamedTuple):
    """A gauge value or counter increment, defined as a SQL expression over a per-step row.

    ``customer_id`` and ``label_by`` are also SQL expressions and group the metric into series. If
    ``label_by`` is not set, the label value is the constant ``label_text``.
    """

    metric_type: str
    name: str
    value: str
    customer_id: str | None = None
    label_name: str = ""
    label_by: str | None = None
    label_text: str = ""

    def labelled(self, name: str, value: str) -> "_Metric":
        return self._replace(label_name=name, label_text=value)


def _counter(
    name: str, increment: str, customer_id: str | None = None, **label: str
) -> _Metric:
    ((label_name, label_by),) = label.items() or [("", None)]
    return _Metric("counter", name, increment, customer_id, label_name, label_by)


def _gauge(name: str, value: str, customer_id: str | None = None) -> _Metric:
    return _Metric("gauge", name, value, customer_id)


def _bucket_counts(value: str, edges: Iterable[float]) -> str:
    """Build cumulative bucket counts. Avoids ``count_if``, which makes Spark add a column per edge before sorting."""
    return f"array({', '.join(f'count(if({value} <= {edge}, 1, NULL))' for edge in edges)}, count({value}))"


def _histogram(
    name: str, edges: Iterable[float], sum_expr: str, customer_id: str | None = None
) -> list[_Metric]:
    """Define the bucket, sum and count counters of a histogram whose counts are in the ``buckets`` column."""
    labels = enumerate([*map(str, edges), "+Inf"])
    return [
        *(
            _counter(f"{name}_bucket", f"buckets[{i}]", customer_id).labelled(
                "le", edge
            )
            for i, edge in labels
        ),
        _counter(f"{name}_sum", sum_expr, customer_id),
        _counter(f"{name}_count", "element_at(buckets, -1)", customer_id),
    ]


def _build_samples(wide_df: DataFrame, *metrics: _Metric) -> DataFrame:
    """Return one sample per series and step with a non-null value, with counters as running totals.

    Metrics with the same grouping keys are shuffled, sorted and summed together as columns of one row.
    Such a row can hold twenty samples, so it is exploded only after the last shuffle.
    """
    metric_groups = defaultdict(list)
    for metric in metrics:
        metric_groups[metric.customer_id, metric.label_by].append(metric)
    return reduce(
        DataFrame.unionByName,
        (
            _listed(_accumulate_metrics(wide_df, group), group)
            for group in metric_groups.values()
        ),
    )


def _accumulate_metrics(wide_df: DataFrame, metrics: Sequence[_Metric]) -> DataFrame:
    """Return one row per customer, label and step, with the metric values in the ``levels`` array.

    Rows are pre-aggregated per step, so window size is bounded by the time range rather than customer volume.
    The window partitions by a hash first, which sorts faster than IDs with a common prefix.
    """
    key_exprs = {
        "customer_id": metrics[0].customer_id,
        "label_value": metrics[0].label_by,
    }
    keys = {name: f"coalesce({expr}, '')" for name, expr in key_exprs.items() if expr}
    partition = (
        f"PARTITION BY xxhash64({', '.join(keys)}), {', '.join(keys)}" if keys else ""
    )
    running_window = f"OVER ({partition} ORDER BY sampled_at ROWS UNBOUNDED PRECEDING)"
    columns = {f"value_{i}": metric for i, metric in enumerate(metrics)}
    totals = {
        f"{name}_total": f"sum({name}) {running_window}"
        for name in columns
        if columns[name].metric_type == "counter"
    }
    value_exprs = (
        f"if({name} IS NULL, NULL, {name}_total)" if f"{name}_total" in totals else name
        for name in columns
    )
    steps_df = (
        wide_df.where(any_of(f"({metric.value}) IS NOT NULL" for metric in metrics))
        .groupBy(*named_columns(**keys), "sampled_at")
        .agg(
            *named_columns(
                **{
                    name: f"sum(double({metric.value}))"
                    for name, metric in columns.items()
                }
            )
        )
    )
    if keys and len(metrics) >= _MANY_SAMPLES:
        steps_df = steps_df.repartition(
            int(wide_df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
        )
    return steps_df.select("*", *named_columns(**totals)).select(
        *keys, "sampled_at", *named_columns(levels=f"array({', '.join(value_exprs)})")
    )


def _listed(steps_df: DataFrame, metrics: Sequence[_Metric]) -> DataFrame:
    """Explode the ``levels`` array from :func:`_accumulate_metrics` into one row per sample with its series columns."""

    def lookup_field(field: str) -> str:
        return f"{string_array_literal(getattr(metric, field) for metric in metrics)}[position]"

    return (
        steps_df.selectExpr("*", "posexplode(levels) AS (position, metric_value)")
        .where("metric_value IS NOT NULL")
        .select(
            *named_columns(
                metric_name=lookup_field("name"),
                metric_type=lookup_field("metric_type"),
                customer_id="customer_id" if metrics[0].customer_id else "''",
                label_name=lookup_field("label_name"),
                label_value=(
                    "label_value" if metrics[0].label_by else lookup_field("label_text")
                ),
            ),
            "sampled_at",
            "metric_value",
        )
    )


class MetricFamilies:
    """Builds samples for :func:`union_samples`, with one method per metric family.

    Each source is first aggregated to wide per-step rows, and only those rows are unpivoted into samples.
    """

    def __init__(self, settings: Settings = DEFAULTS):
        self.settings = settings

    def throughput(self, routed_df: DataFrame) -> list[DataFrame]:
        """Build counters for messages produced, consumed, persisted and rejected."""
        with_sender_df = routed_df.select(
            "*", *named_columns(sender=try_decode_utf8("msg_key"))
        )
        return [
            _build_samples(
                self._per_step(
                    with_sender_df, "received_at", "sender", "customer_id", "route"
                ),
                _counter("readings_produced_total", "rows", "sender"),
                _counter(
                    "readings_consumed_total",
                    "if(route = 'deserialization_error', NULL, rows)",
                    "customer_id",
                ),
                _counter(
                    "readings_persisted_total",
                    "if(route = 'stored', rows, NULL)",
                    "customer_id",
                ),
                _counter(
                    "rejected_total", "if(route = 'stored', NULL, rows)", reason="route"
                ),
            )
        ]

    def checking(self, arrivals_df: DataFrame) -> list[DataFrame]:
        """Build metrics for the validation and quality rule results of incoming readings."""
        suite = build_standard_suite(self.settings)
        quarantine_aggs = quality.quarantine_counts(suite)
        validated_df = validation.validate(
            quality.check_batches(arrivals_df, suite), self.settings
        )
        failed_count = f"count_if({quality.fails_critical_rule(suite)})"
        results_df = self._per_step(
            validated_df, "received_at", "error", failed=failed_count, **quarantine_aggs
        )
        valid_percent_df = (
            results_df.groupBy("sampled_at")
            .agg(
                *named_columns(
                    valid="sum(if(error IS NULL, rows, 0))", rows="sum(rows)"
                )
            )
            .select(
                "sampled_at",
                *named_columns(
                    share=percent(
                        f"sum(valid) {_CUMULATIVE_WINDOW}",
                        f"sum(rows) {_CUMULATIVE_WINDOW}",
                    )
                ),
            )
        )
        return [
            _build_samples(
                results_df,
                _counter("valid_total", "if(error IS NULL, rows, NULL)"),
                _counter(
                    "invalid_total", "if(error IS NULL, NULL, rows)", error="error"
                ),
                _counter("quality_checks_total", "rows - failed").labelled(
                    "result", "pass"
                ),
                _counter("quality_checks_total", "failed").labelled("result", "fail"),
                _counter("quarantined_total", "quarantined"),
                *(
                    _counter("quality_rows_failed_total", f"failed_{name}").labelled(
                        "dimension", name
                    )
                    for name in DIMENSIONS
                    if f"failed_{name}" in quarantine_aggs
                ),
            ),
            _build_samples(valid_percent_df, _gauge("valid_percent", "share")),
        ]

    def senders(self, arrivals_df: DataFrame) -> list[DataFrame]:
        """Build metrics for the readings each device submitted and its current consecutive error count."""
        as_of = arrivals_df.selectExpr(self._step_end("max(received_at)")).scalar()
        streaks_df = materialize(
            validation.compute_error_streaks(arrivals_df, self.settings).withColumn(
                "sampled_at", as_of
            )
        )
        return [
            _build_samples(
                self._per_step(arrivals_df, "received_at", "customer_id"),
                _counter("readings_offered_total", "rows", "customer_id"),
                _counter("publish_failed_total", "if(customer_id IS NULL, rows, NULL)"),
            ),
            _build_samples(
                streaks_df,
                _gauge("device_consecutive_errors", "current_streak", "customer_id"),
            ),
        ]

    def vitals(self, readings_df: DataFrame) -> list[DataFrame]:
        """Build heart rate, anomaly and spike metrics for each customer."""
        heart_rates_df = self._per_step(
            readings_df,
            "reading_ts",
            "customer_id",
            last="max(struct(reading_ts, reading_id, heart_rate))",
            total="sum(heart_rate)",
            buckets=_bucket_counts("heart_rate", RATE_EDGES),
        )
        return [
            _build_samples(
                heart_rates_df,
                _gauge("heart_rate_bpm", "last.heart_rate", "customer_id"),
                _gauge(
                    "device_last_seen_seconds",
                    "unix_micros(last.reading_ts) / 1e6",
                    "customer_id",
                ),
                *_histogram("heart_rate", RATE_EDGES, "total", "customer_id"),
            ),
            _build_samples(
                self._per_step(
                    readings_df.where("is_anomaly"),
                    "reading_ts",
                    "customer_id",
                    "anomaly_type",
                ),
                _counter(
                    "anomalies_total", "rows", "customer_id", anomaly_type=ANOMALY_LABEL
                ),
            ),
            _build_samples(
                self._per_step(
                    events.spikes(readings_df, self.settings),
                    "reading_ts",
                    "customer_id",
                    "direction",
                ),
                _counter("spikes_total", "rows", "customer_id", direction="direction"),
            ),
        ]

    def device_health(self, readings_df: DataFrame) -> list[DataFrame]:
        """Build counters for health check delays and failures, and gauges for each device's delay and status."""
        as_of = readings_df.selectExpr("max(reading_ts)").scalar()
        arrivals_df = readings_df.withColumnsRenamed(
            {"reading_ts": "received_at", "reading_id": "arrival_id"}
        )
        silence_events_df = events.detect_silence_events(
            arrivals_df, as_of, self.settings
        )
        current_df = (
            devices.get_current_status(readings_df, self.settings)
            .withColumn("now", as_of)
            .select(
                "customer_id",
                *named_columns(
                    sampled_at=self._step_end("now"),
                    device_delay_seconds="silent_sec",
                    device_status="int(status <> 'FAILED')",
                ),
            )
        )
        history_df = scraped.device_gauges(
            arrivals_df, self.settings, self.settings.metrics_step_sec
        ).select(current_df.columns)
        return [
            _build_samples(
                self._per_step(
                    silence_events_df, "event_at", "customer_id", "event_type"
                ),
                _counter(
                    "device_delays_total",
                    "if(event_type = 'delay', rows, NULL)",
                    "customer_id",
                ),
                _counter(
                    "device_failures_total",
                    "if(event_type = 'failure', rows, NULL)",
                    "customer_id",
                ),
            ),
            _build_samples(
                materialize(history_df.union(current_df)),
                _gauge("device_delay_seconds", "device_delay_seconds", "customer_id"),
                _gauge("device_status", "device_status", "customer_id"),
            ),
        ]

    def processing(self, readings_df: DataFrame) -> list[DataFrame]:
        """Build metrics for processing latency, the fleet-wide anomaly rate and period-to-date report counts."""
        latency = seconds_between("reading_ts", "ingested_at")
        steps_df = self._per_step(
            readings_df,
            "coalesce(ingested_at, reading_ts)",
            anomalies="count_if(is_anomaly)",
            total=f"sum({latency})",
            buckets=_bucket_counts(latency, LATENCY_EDGES),
        )
        gauges = {
            "anomaly_percent": percent(
                f"sum(anomalies) {_CUMULATIVE_WINDOW}",
                f"sum(rows) {_CUMULATIVE_WINDOW}",
            )
        }
        for period in (
            make_period(self.settings)
            for make_period in (periods.daily, periods.weekly, periods.monthly)
        ):
            period_window = f"OVER (PARTITION BY {period.holding(add_seconds('sampled_at', -1))} ORDER BY sampled_at)"
            gauges[f"report_readings_{period.name}"] = f"sum(rows) {period_window}"
            gauges[f"report_anomalies_{period.name}"] = (
                f"sum(anomalies) {period_window}"
            )
        return [
            _build_samples(
                steps_df.select("*", *named_columns(**gauges)),
                *(_gauge(name, name) for name in gauges),
                *_histogram("processing_seconds", LATENCY_EDGES, "total"),
            )
        ]

    def dead_letter_queue(self, retry_results_df: DataFrame) -> list[DataFrame]:
        """Build metrics for dead letters by reason class, and the retries, recoveries and backlog of one retry pass."""
        classified_df = retry_results_df.select(
            "*", *named_columns(reason_class=dead_letters.REASON_CLASS)
        )
        class_counts_df = self._per_step(
            classified_df, "logged_at", "reason_class", **dead_letters.outcome_counts()
        )
        backlog_df = (
            class_counts_df.groupBy("sampled_at")
            .agg(*named_columns(failed="sum(failed)"))
            .select("*", *named_columns(depth=f"sum(failed) {_CUMULATIVE_WINDOW}"))
        )
        return [
            _build_samples(
                class_counts_df,
                _counter("dead_letters_total", "rows", reason="reason_class"),
                _counter("dead_letter_retries_total", "attempted"),
                _counter("dead_letter_recoveries_total", "success"),
            ),
            _build_samples(backlog_df, _gauge("dead_letter_depth", "depth")),
        ]

    def quality_scores(self, history: QualityHistory) -> list[DataFrame]:
        """Build metrics for quality scores, circuit breaker trips and rule failures from the quality history."""
        steps_df = self._per_step(
            history.snapshots,
            "taken_at",
            last="max_by(struct(overall_score, dimension_scores), struct(taken_at, snapshot_id))",
            trips="count_if(breaker_tripped)",
            passed="sum(rows_passed)",
        )
        rule_failures_df = history.failures().where("kind = 'rule'")
        return [
            _build_samples(
                steps_df,
                _gauge("overall_score", "last.overall_score"),
                *(
                    _gauge(f"{name}_score", f"last.dimension_scores.{name}")
                    for name in DIMENSIONS
                ),
                _counter("breaker_trips_total", "trips"),
                _counter("quality_rows_passed_total", "passed"),
            ),
            _build_samples(
                self._per_step(
                    rule_failures_df, "taken_at", "name", failures="sum(failures)"
                ),
                _counter("rule_failures_total", "failures", rule_name="name"),
            ),
        ]

    def _step_end(self, timestamp: str) -> str:
        return interval_end(timestamp, self.settings.metrics_step_sec)

    def _per_step(
        self, rows: DataFrame, at: str, *keys: str, **aggregates: str
    ) -> DataFrame:
        """Aggregate by step and ``keys``. Materializes the result to avoid one query plan with dozens of scans."""
        grouped = rows.groupBy(*named_columns(sampled_at=self._step_end(at)), *keys)
        return materialize(grouped.agg(*named_columns(rows="count(*)", **aggregates)))


def build_stage_histograms(timings_df: DataFrame) -> list[DataFrame]:
    """Convert the consumer's batch timings into histogram samples for :func:`union_samples`.

    Each batch also gets a baseline sample one second earlier, so even the first batch registers as an increase.
    """
    baseline = record(sampled_at=add_seconds("finished_at", -1), done="false")
    sample_points = [baseline, record(sampled_at="finished_at", done="true")]
    histograms = []
    for stage in TIMED_STAGES:
        duration = f"if(done, {stage}, NULL)"
        aggregates = named_columns(
            total=f"coalesce(sum({duration}), 0)",
            buckets=_bucket_counts(duration, STAGE_EDGES),
        )
        wide_df = (
            timings_df.select(stage, explode_structs(sample_points))
            .groupBy("sampled_at")
            .agg(*aggregates)
        )
        histograms.append(
            _build_samples(wide_df, *_histogram(stage, STAGE_EDGES, "total"))
        )
    return histograms


def union_samples(sample_dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the samples from :class:`MetricFamilies` into one table. No series may appear in more than one input."""
    instance_cols = named_columns(instance_name=quoted(INSTANCE_NAME))
    return reduce(DataFrame.unionByName, sample_dfs).select(
        *instance_cols, *SERIES_COLUMNS, "sampled_at", "metric_value"
    )
