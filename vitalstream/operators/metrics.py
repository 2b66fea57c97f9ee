"""Compute rates, totals, quantiles and health status from metrics scraped from the consumer processes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from vitalstream.functions.instants import HOUR
from vitalstream.functions.numbers import (
    ANOMALY_SHARE_BANDS,
    DIMENSION_SCORE_BANDS,
    INSERT_LATENCY_BANDS,
    OVERALL_SCORE_BANDS,
    VALID_SHARE_BANDS,
    ThresholdBands,
    round_float_error,
)
from vitalstream.functions.sql import (
    case_by_value,
    first_matching_label,
    named_columns,
    is_in,
    map_values_to_labels,
)
from vitalstream.operators.quality_rules import build_standard_suite
from vitalstream.operators.sequences import Sequences
from vitalstream.operators.windows import RATE_WINDOW_SEC, aggregate_sliding_windows
from vitalstream.settings import DEFAULTS, Settings

SERIES_KEY = ["instance_name", "metric_name", "customer_id", "label_value"]
IS_COUNTER = "endswith(metric_name, '_total')"
IS_BUCKET = (
    "endswith(metric_name, '_bucket')"
    r" AND label_value RLIKE r'\A(?:[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|\+Inf)\z'"
)
BUCKET_EDGE = "try_cast(label_value AS double)"

GAUGE_BANDS = {
    "overall_score": OVERALL_SCORE_BANDS,
    "completeness_score": DIMENSION_SCORE_BANDS,
    "validity_score": DIMENSION_SCORE_BANDS,
    "consistency_score": DIMENSION_SCORE_BANDS,
    "timeliness_score": DIMENSION_SCORE_BANDS,
    "valid_percent": VALID_SHARE_BANDS,
    "anomaly_percent": ANOMALY_SHARE_BANDS,
}
# Name of each metric's additional label. Histogram buckets use "le".
LABEL_NAMES = {
    "anomalies_total": "anomaly_type",
    "dead_letters_total": "reason",
    "invalid_total": "error",
    "quality_checks_total": "result",
    "quality_rows_failed_total": "dimension",
    "rejected_total": "reason",
    "rule_failures_total": "rule_name",
    "spikes_total": "direction",
}
CONNECTIONS = ("producer", "consumer", "database")


def drop_stale_samples(samples_df: DataFrame) -> DataFrame:
    """Filter out the NaN samples that mark a series as stale."""
    return samples_df.where("NOT isnan(metric_value)").select(
        *SERIES_KEY, "sampled_at", "metric_value"
    )


def get_latest_samples(samples_df: DataFrame) -> DataFrame:
    """Return the latest value (``newest``) and its timestamp for each series."""
    return samples_df.groupBy(SERIES_KEY).agg(
        *named_columns(
            newest="max_by(metric_value, sampled_at)", last_sampled_at="max(sampled_at)"
        )
    )


def compute_counter_deltas(
    samples_df: DataFrame, sequences: Sequences | None = None
) -> DataFrame:
    """Add a ``step`` column with each counter's increase since its previous sample.

    A decrease is a counter reset (``restarted``), so the delta is the full value. The first sample has a delta of 0.
    Samples are deduplicated first, because duplicates cannot be split across slices. Callers that pass their own
    ``sequences`` must deduplicate the input themselves; any remaining duplicates have a delta of 0.
    """
    non_stale_df = drop_stale_samples(samples_df)
    if sequences is None:
        sequences = Sequences(non_stale_df, SERIES_KEY, ["sampled_at"])
        non_stale_df = non_stale_df.distinct()
    return sequences.previous(non_stale_df, "metric_value", "previous_value").select(
        "*",
        *named_columns(
            restarted="(metric_value < previous_value) IS TRUE",
            step="""CASE
                    WHEN metric_value > previous_value THEN metric_value - previous_value
                    WHEN metric_value < previous_value THEN metric_value
                    ELSE 0 END""",
        ),
    )


def counter_rates(samples_df: DataFrame) -> DataFrame:
    """Compute each counter series' increase and per-second rate over a five-minute window sliding every minute."""
    deltas_df = compute_counter_deltas(samples_df.where(IS_COUNTER))
    return aggregate_sliding_windows(
        deltas_df, SERIES_KEY, "sampled_at", increase="sum(step)"
    ).select("*", *named_columns(per_second=f"increase / {RATE_WINDOW_SEC}"))


def counter_totals(samples_df: DataFrame) -> DataFrame:
    """Sum each counter across the fleet by label, returning its current total and reset-adjusted increase."""
    return (
        compute_counter_deltas(samples_df.where(IS_COUNTER))
        .groupBy(SERIES_KEY)
        .agg(
            *named_columns(
                newest="max_by(metric_value, sampled_at)",
                restarts="count_if(restarted)",
                grown="sum(step)",
            )
        )
        .groupBy("metric_name", "label_value")
        .agg(
            *named_columns(
                series_count="count(*)",
                current_total="sum(newest)",
                restarts="sum(restarts)",
                total_increase="sum(grown)",
            )
        )
    )


def top_rule_failure_rates(samples_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` quality rules by failure rate for each minute, along with their dimension's rate."""
    deltas_df = compute_counter_deltas(
        samples_df.where("metric_name = 'rule_failures_total'")
    )
    dimension_by_rule = {
        rule.name: rule.dimension for rule in build_standard_suite().rules
    }
    return (
        aggregate_sliding_windows(
            deltas_df, ["label_value"], "sampled_at", grown="sum(step)"
        )
        .withColumnRenamed("label_value", "rule_name")
        .select(
            "*",
            *named_columns(
                dimension=map_values_to_labels(
                    "rule_name", dimension_by_rule, "unknown"
                )
            ),
        )
        .select(
            "window_end",
            "rule_name",
            *named_columns(
                rate_rank="row_number() OVER (PARTITION BY window_end ORDER BY grown DESC, rule_name)",
                per_second=f"grown / {RATE_WINDOW_SEC}",
                dimension="dimension",
                dimension_per_second=f"sum(grown) OVER (PARTITION BY window_end, dimension) / {RATE_WINDOW_SEC}",
            ),
        )
        .where(f"rate_rank <= {top_n}")
    )


def compute_histogram_quantiles(
    buckets_df: DataFrame, keys: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Compute ``observations`` and ``p<percentile>`` columns from the cumulative count (``seen``) per ``edge``.

    Each quantile is linearly interpolated within the first bucket that reaches it, capped at the last finite edge.
    Buckets are scraped individually, so counts are forced to be monotonic in case one lags behind a lower bucket.
    Histograms with no finite edge or no observations are dropped.
    """
    window_spec = f"PARTITION BY {', '.join(keys)} ORDER BY edge"
    is_inf_bucket = "edge = double('inf')"
    full_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    cumulative_df = buckets_df.select(
        *keys,
        "edge",
        *named_columns(
            reached=f"max(seen) OVER ({window_spec})",
            reached_below=f"coalesce(max(seen) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)",
            edge_below=f"lag(edge, 1, 0) OVER ({window_spec})",
            total=f"max(seen) OVER ({window_spec} {full_frame})",
        ),
    )

    def quantile_expr(percentile: int) -> str:
        fraction = f"try_divide(total * {percentile} / 100 - reached_below, reached - reached_below)"
        value = f"if({is_inf_bucket}, edge_below, edge_below + (edge - edge_below) * {fraction})"
        return f"min_by({value}, edge) FILTER (WHERE reached * 100 >= total * {percentile})"

    return (
        cumulative_df.groupBy(*keys)
        .agg(
            *named_columns(
                complete=f"bool_or({is_inf_bucket}) AND count(*) > 1",
                observations="max(total)",
                **{
                    f"p{percentile}": quantile_expr(percentile)
                    for percentile in percentiles
                },
            )
        )
        .where("complete AND observations > 0")
        .drop("complete")
    )


def latency_quantiles(samples_df: DataFrame) -> DataFrame:
    """Compute p50, p95 and p99 of each instance's timers over a five-minute sliding window."""
    deltas_df = compute_counter_deltas(samples_df.where(IS_BUCKET)).select(
        "*", *named_columns(edge=BUCKET_EDGE)
    )
    buckets_df = aggregate_sliding_windows(
        deltas_df,
        ["instance_name", "metric_name", "edge"],
        "sampled_at",
        seen="sum(step)",
    )
    quantiles_df = compute_histogram_quantiles(
        buckets_df, ["window_end", "instance_name", "metric_name"], (50, 95, 99)
    )
    return quantiles_df.select(
        "instance_name",
        "metric_name",
        "window_end",
        "observations",
        "p50",
        "p95",
        "p99",
    )


def mean_latency(samples_df: DataFrame) -> DataFrame:
    """Compute the mean of each instance's timers over a five-minute sliding window from their sums and counts."""
    is_sum = "endswith(metric_name, '_sum')"
    timer_name = f"left(metric_name, length(metric_name) - length(if({is_sum}, '_sum', '_count')))"
    deltas_df = compute_counter_deltas(
        samples_df.where(f"{is_sum} OR endswith(metric_name, '_count')")
    ).select("*", *named_columns(timer_name=timer_name))
    windowed_df = aggregate_sliding_windows(
        deltas_df,
        ["instance_name", "timer_name"],
        "sampled_at",
        observations=f"sum(if({is_sum}, NULL, step))",
        seconds=f"sum(if({is_sum}, step, NULL))",
    )
    return (
        windowed_df.where("observations IS NOT NULL AND seconds IS NOT NULL")
        .select("*", *named_columns(mean_sec="try_divide(seconds, observations)"))
        .drop("seconds")
    )


def gauge_bands(samples_df: DataFrame) -> DataFrame:
    """Count each quality and anomaly gauge's samples per threshold band and flag its current band."""
    band = case_by_value(
        "metric_name",
        {name: bands.of("metric_value") for name, bands in GAUGE_BANDS.items()},
    )
    latest_sampled_at = (
        "max(last_sampled_at) OVER (PARTITION BY instance_name, metric_name)"
    )
    gauges_df = drop_stale_samples(samples_df.where(is_in("metric_name", GAUGE_BANDS)))
    return (
        gauges_df.distinct()
        .groupBy("instance_name", "metric_name", *named_columns(band=band))
        .agg(*named_columns(samples="count(*)", last_sampled_at="max(sampled_at)"))
        .select(
            "*", *named_columns(is_current=f"last_sampled_at = {latest_sampled_at}")
        )
    )


def system_health(samples_df: DataFrame) -> DataFrame:
    """Summarize each instance's connections, uptime, lag and active devices from the latest value of each series."""

    def latest_gauge(name: str) -> str:
        return f"max(newest) FILTER (WHERE metric_name = '{name}' AND customer_id = '' AND label_value = '')"

    connection_flags = {
        f"{name}_up": f"({latest_gauge(f'{name}_connected')} <> 0) IS TRUE"
        for name in CONNECTIONS
    }
    return (
        get_latest_samples(drop_stale_samples(samples_df))
        .groupBy("instance_name")
        .agg(
            *named_columns(
                as_of="max(last_sampled_at)",
                **connection_flags,
                uptime_hours=f"{latest_gauge('uptime_seconds')} / {HOUR}",
                consumer_lag=latest_gauge("consumer_lag"),
                active_devices="count_if(metric_name = 'device_status' AND newest = 1)",
            )
        )
        .select(
            "*",
            *named_columns(
                severity=f"if({' AND '.join(connection_flags)}, 'info', 'critical')"
            ),
        )
    )


def compute_latency_bands(
    samples_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the minutes that the p95 of each instance's timers spent in each threshold band."""
    timer_bands = {
        "insert_seconds_bucket": INSERT_LATENCY_BANDS,
        "processing_seconds_bucket": ThresholdBands(
            {"green": settings.latency_limit_sec}, "red"
        ),
    }
    band = case_by_value(
        "metric_name",
        {
            name: bands.of(round_float_error("p95"))
            for name, bands in timer_bands.items()
        },
    )
    latest_window_end = (
        "max(last_window_end) OVER (PARTITION BY instance_name, metric_name)"
    )
    return (
        latency_quantiles(samples_df.where(is_in("metric_name", timer_bands)))
        .groupBy("instance_name", "metric_name", *named_columns(band=band))
        .agg(
            *named_columns(
                minutes="count(*)",
                worst_p95="max(p95)",
                last_window_end="max(window_end)",
            )
        )
        .select(
            "*", *named_columns(is_current=f"last_window_end = {latest_window_end}")
        )
    )


def format_exposition_lines(samples_df: DataFrame) -> DataFrame:
    """Format each non-stale series as a ``line`` in the Prometheus text exposition format.

    Each line consists of the ``series`` (the metric name with its labels) and the latest ``metric_value``.
    """

    def format_label(name: str, value: str) -> str:
        escaped = (
            rf"""replace(regexp_replace({value}, r'["\\]', r'\\$0'), '\n', r'\n')"""
        )
        return f"""if({value} = '', NULL, concat({name}, '="', {escaped}, '"'))"""

    dimension_by_rule = {
        rule.name: rule.dimension for rule in build_standard_suite().rules
    }
    label_name = map_values_to_labels("metric_name", LABEL_NAMES, "label")
    labels = [
        format_label("'instance'", "instance_name"),
        format_label("'customer_id'", "customer_id"),
        format_label(
            f"if(endswith(metric_name, '_bucket'), 'le', {label_name})", "label_value"
        ),
        format_label(
            "'dimension'",
            f"if(metric_name = 'rule_failures_total', {map_values_to_labels('label_value', dimension_by_rule)}, NULL)",
        ),
    ]
    value = "CASE newest WHEN double('inf') THEN '+Inf' WHEN double('-inf') THEN '-Inf' ELSE string(newest) END"
    series = f"concat(metric_name, '{{', concat_ws(',', {', '.join(labels)}), '}}')"
    return (
        get_latest_samples(samples_df)
        .where("NOT isnan(newest)")
        .select(
            "*",
            *named_columns(
                series=series,
                metric_value="newest",
                line=f"concat(series, ' ', {value})",
            ),
        )
        .drop("newest")
    )


def format_exposition_files(lines_df: DataFrame) -> DataFrame:
    """Arrange :func:`format_exposition_lines` output as one partition per file, with a TYPE line before each family."""
    type_conditions = {
        "histogram": "metric_name RLIKE '_(bucket|sum|count)$'",
        "counter": IS_COUNTER,
    }
    num_files = int(lines_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    samples_df = lines_df.select(
        "line",
        *named_columns(
            file=f"pmod(hash(instance_name, customer_id), {num_files})",
            family="regexp_replace(metric_name, '_(bucket|sum|count)$', '')",
            kind=first_matching_label(type_conditions, "gauge"),
        ),
    )
    headers_df = samples_df.groupBy("file", "family").agg(
        *named_columns(line="concat_ws(' ', '# TYPE', family, max(kind))")
    )
    partitioned_df = samples_df.unionByName(
        headers_df, allowMissingColumns=True
    ).repartitionById(num_files, "file")
    return partitioned_df.sortWithinPartitions("family", "kind", "line").select("line")
