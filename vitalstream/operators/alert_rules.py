"""Evaluate threshold alert rules on scraped metrics. Rules are stored in a table and joined to the samples."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalstream.functions.instants import (
    MICROS_PER_SECOND,
    micros_between,
    add_seconds,
    tick_sequence,
)
from vitalstream.functions.sql import explode_structs, named_columns, is_in, record
from vitalstream.operators.metrics import (
    BUCKET_EDGE,
    IS_BUCKET,
    SERIES_KEY,
    compute_counter_deltas,
    compute_histogram_quantiles,
    drop_stale_samples,
)
from vitalstream.operators.sequences import Sequences
from vitalstream.operators.windows import latest, aggregate_long_sliding_windows

EVALUATION_SEC = 15
ALERT_SERIES_KEY = ["alert_name", "instance_name", "customer_id", "label_value"]

_POOLED_KINDS = ("total_rate", "ratio")
_COUNTER_KINDS = ("increase", "rate", *_POOLED_KINDS)
# Epsilon added to the denominator so the ratio is 0 rather than undefined when both counters are idle.
_RATIO_GUARD = 0.001

BREACH_CONDITION = """CASE comparator
    WHEN '>' THEN rule_value > threshold
    WHEN '<' THEN rule_value < threshold
    WHEN '==' THEN rule_value = threshold END"""

# ``own`` and ``other`` are the increases of the rule's primary and secondary (ratio only) counters over its window.
COUNTER_RULE_VALUE = f"""CASE rule_kind
    WHEN 'increase' THEN own
    WHEN 'ratio' THEN try_divide(100 * (own / window_sec), own / window_sec + other / window_sec + {_RATIO_GUARD})
    ELSE own / window_sec END"""

_SERIES_TICK_WINDOW = (
    f"OVER (PARTITION BY {', '.join(ALERT_SERIES_KEY)} ORDER BY tick_at)"
)


def _aggregate_per_tick(df: DataFrame, keys: list[str], **aggregates: str) -> DataFrame:
    keys = [*keys, "window_sec"]
    windows = aggregate_long_sliding_windows(
        df, keys, "sampled_at", "window_sec", EVALUATION_SEC, **aggregates
    )
    return windows.withColumnRenamed("window_end", "tick_at")


def _evaluate_gauge_rules(
    samples: DataFrame, rules: DataFrame, series: Sequences
) -> DataFrame:
    """Forward-fill each sample across evaluation ticks until it leaves the window or a newer sample replaces it."""
    valid_until = f"least({add_seconds('sampled_at', 'window_sec')}, replaced_at)"
    return (
        series.following(samples, "sampled_at", "replaced_at")
        .join(rules.where("rule_kind = 'gauge'"), "metric_name")
        .select(
            "*",
            *named_columns(
                tick=f"explode({tick_sequence('sampled_at', valid_until, EVALUATION_SEC)})"
            ),
        )
        .select(
            *ALERT_SERIES_KEY,
            *named_columns(tick_at="timestamp_micros(tick)", rule_value="metric_value"),
        )
    )


def compute_counter_increases(deltas: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each counter delta to the rules that use it, as an increase of the rule's ``own`` or ``other`` metric."""
    metric_structs = [
        record(metric_name="metric_name", is_own="true"),
        record(
            metric_name="if(rule_kind = 'ratio', other_metric, NULL)", is_own="false"
        ),
    ]
    rule_metrics = rules.where(is_in("rule_kind", _COUNTER_KINDS)).select(
        "alert_name", "rule_kind", "window_sec", explode_structs(metric_structs)
    )
    is_pooled = is_in("rule_kind", _POOLED_KINDS)
    label_exprs = {
        label: f"if({is_pooled}, '', {label})"
        for label in ("customer_id", "label_value")
    }
    increase_exprs = {"own": "if(is_own, step, NULL)", "other": "if(is_own, 0, step)"}
    columns = {
        name: F.expr(expr) for name, expr in (label_exprs | increase_exprs).items()
    }
    return deltas.join(rule_metrics, "metric_name").withColumns(columns)


def _evaluate_counter_rules(
    samples: DataFrame, rules: DataFrame, series: Sequences
) -> DataFrame:
    """Evaluate counter rules, computing deltas once per series regardless of how many rules use it."""
    increases = compute_counter_increases(
        compute_counter_deltas(samples, series), rules
    )
    windows = _aggregate_per_tick(
        increases, [*ALERT_SERIES_KEY, "rule_kind"], own="sum(own)", other="sum(other)"
    )
    return windows.where("own IS NOT NULL").select(
        *ALERT_SERIES_KEY, "tick_at", *named_columns(rule_value=COUNTER_RULE_VALUE)
    )


def _evaluate_quantile_rules(
    samples: DataFrame, rules: DataFrame, series: Sequences
) -> DataFrame:
    deltas = (
        compute_counter_deltas(samples.where(IS_BUCKET), series)
        .join(rules.where("rule_kind = 'p95'"), "metric_name")
        .select("*", *named_columns(edge=BUCKET_EDGE, seen="step"))
    )
    buckets = _aggregate_per_tick(
        deltas, ["alert_name", "instance_name", "edge"], seen="sum(seen)"
    )
    return compute_histogram_quantiles(
        buckets, ["tick_at", "alert_name", "instance_name"], [95]
    ).select(
        "alert_name",
        "instance_name",
        "tick_at",
        *named_columns(customer_id="''", label_value="''", rule_value="p95"),
    )


def _rule_values_with_now(samples: DataFrame, rules: DataFrame) -> DataFrame:
    """Compute :func:`rule_values` with an extra ``now`` column holding the latest sample timestamp."""
    metric_names_expr = "explode(array_compact(array(metric_name, other_metric)))"
    rule_metrics = rules.selectExpr("rule_kind", metric_names_expr).distinct().collect()

    def metric_filter(*kinds: str) -> str:
        return is_in(
            "metric_name",
            sorted({name for kind, name in rule_metrics if kind in kinds}),
        )

    active_samples = drop_stale_samples(samples).where(
        metric_filter("gauge", *_COUNTER_KINDS, "p95")
    )
    series = Sequences(active_samples, SERIES_KEY, ["sampled_at"], unmerged=True)
    # Duplicates don't affect rule values, so deduplication is only worth a shuffle if the skew would overload a task.
    if series.has_hot_ties(active_samples):
        active_samples = active_samples.distinct()
    values = (
        _evaluate_gauge_rules(
            active_samples.where(metric_filter("gauge")), rules, series
        )
        .unionByName(
            _evaluate_counter_rules(
                active_samples.where(metric_filter(*_COUNTER_KINDS)), rules, series
            )
        )
        .unionByName(
            _evaluate_quantile_rules(
                active_samples.where(metric_filter("p95")), rules, series
            )
        )
    )
    return values.select("*", *named_columns(now=latest(samples, "sampled_at"))).where(
        "tick_at <= now"
    )


def rule_values(samples: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each rule's value per series and evaluation tick, up to the latest sample.

    A filter on the metric names referenced by the rules is pushed down to the scan.
    """
    return _rule_values_with_now(samples, rules).drop("now")


def fired_alerts(samples: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one row per continuous threshold breach that lasted at least the rule's hold duration.

    Window functions run over each series' ticks, so partition size depends on the time range, not the sample count.
    """
    thresholds = rules.select(
        "alert_name", "comparator", "threshold", "hold_sec", "severity"
    )
    breaches = (
        _rule_values_with_now(samples, rules)
        .join(thresholds, "alert_name")
        .where(BREACH_CONDITION)
    )
    is_consecutive = f"{micros_between(f'lag(tick_at) {_SERIES_TICK_WINDOW}', 'tick_at')} = {EVALUATION_SEC * MICROS_PER_SECOND}"
    return (
        breaches.select(
            "*", *named_columns(run_opens_at=f"if({is_consecutive}, NULL, tick_at)")
        )
        .select(
            "*", *named_columns(pending_at=f"max(run_opens_at) {_SERIES_TICK_WINDOW}")
        )
        .where(f"tick_at >= {add_seconds('pending_at', 'hold_sec')}")
        .groupBy(*ALERT_SERIES_KEY, "pending_at", "severity", "now")
        .agg(
            *named_columns(
                fired_at="min(tick_at)",
                clear_at=add_seconds("max(tick_at)", EVALUATION_SEC),
                fired_value="min_by(rule_value, tick_at)",
            )
        )
        .select(
            *ALERT_SERIES_KEY,
            "pending_at",
            "fired_at",
            *named_columns(resolved_at="if(clear_at <= now, clear_at, NULL)"),
            "fired_value",
            "severity",
        )
    )
