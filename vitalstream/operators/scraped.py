"""Derive scraped metric series from incoming readings and evaluate alert rules against them.

A failed device has a sample at every scrape while it is inactive, and a score repeats until the next batch.
Those samples are never materialized. A series is stored as intervals of scrapes, in which its value is
constant or increases linearly. Internally, times are scrape indexes counted from the epoch.
"""

from pyspark.sql import DataFrame

from vitalstream.functions.instants import (
    MICROS_PER_SECOND,
    ceil_to_interval,
    next_microsecond,
    seconds_between,
    add_seconds,
    tick_sequence,
)
from vitalstream.functions.numbers import round_float_error
from vitalstream.functions.sql import explode_structs, named_columns, quoted, record
from vitalstream.operators import quality
from vitalstream.operators.alert_rules import (
    BREACH_CONDITION,
    COUNTER_RULE_VALUE,
    EVALUATION_SEC,
    compute_counter_increases,
)
from vitalstream.operators.events import HAS_DEVICE, HAS_RATE
from vitalstream.operators.metrics import compute_counter_deltas
from vitalstream.operators.quality_rules import build_standard_suite
from vitalstream.operators.windows import latest
from vitalstream.settings import DEFAULTS, Settings
from vitalstream.sources.folders import materialize

_SCORED_DIMENSIONS = ("completeness", "validity", "consistency", "timeliness")
_SERIES_KEY = ["alert_name", "customer_id", "label_value"]
_SCRAPE_INTERVAL_MICROS = f"{EVALUATION_SEC * MICROS_PER_SECOND}L"


def device_gauges(
    arrivals: DataFrame, settings: Settings = DEFAULTS, interval_sec: int | None = None
) -> DataFrame:
    """Sample each device's last arrival, delay, status and heart rate at every health check, or every ``interval_sec``.

    An inactive device has rows up to the first check that marks it failed, since only its delay changes after that.
    Arrivals are pre-aggregated to one row per device and check, so the time range bounds the row count of a hot key.
    """
    step_sec = interval_sec or settings.check_interval_sec
    device_window = "OVER (PARTITION BY customer_id ORDER BY last_seen)"
    last_rate = f"(max(struct(received_at, arrival_id, heart_rate)) FILTER (WHERE {HAS_RATE})).heart_rate"
    failed_at = ceil_to_interval(
        add_seconds("last_seen", settings.failure_sec), step_sec
    )
    end = f"least(next_seen, {next_microsecond(f'least({latest(arrivals, 'received_at')}, {failed_at})')})"
    return (
        arrivals.where(HAS_DEVICE)
        .groupBy(
            "customer_id",
            *named_columns(check=ceil_to_interval("received_at", step_sec)),
        )
        .agg(*named_columns(last_seen="max(received_at)", rate=last_rate))
        .select(
            "*",
            *named_columns(
                next_seen=f"lead(check) {device_window}",
                last_heart_rate=f"last(rate, true) {device_window}",
            ),
        )
        .select(
            "*",
            *named_columns(
                tick=f"explode({tick_sequence('last_seen', end, step_sec)})"
            ),
        )
        .select(
            "customer_id",
            *named_columns(
                sampled_at="timestamp_micros(tick)",
                last_seen="last_seen",
                device_delay_seconds=seconds_between(
                    "last_seen", "timestamp_micros(tick)"
                ),
                device_status=f"int(device_delay_seconds < {settings.failure_sec})",
            ),
            "last_heart_rate",
        )
    )


def build_quality_series(
    arrivals: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the latest data quality scores and cumulative counters at each scrape that follows a batch.

    Failure counters are labelled by ``rule_name`` and ``dimension``, and appear once they are above zero.
    The running sums process one row per scrape, so the time range bounds their input size.
    """
    suite = build_standard_suite(settings)
    quarantine_aggs = quality.quarantine_counts(suite)
    batches = quality.aggregate_batch_failures(
        quality.check_batches(arrivals, suite), suite, settings, **quarantine_aggs
    )
    counter_columns = [
        "rows_passed",
        "breaker_tripped",
        *quarantine_aggs,
        *(rule.name for rule in suite.rules),
    ]
    latest_scores = f"max_by(struct(overall_score, {', '.join(_SCORED_DIMENSIONS)}), struct(taken_at, batch_id))"
    totals = (
        quality.with_scores(batches, suite)
        .groupBy(
            *named_columns(sampled_at=ceil_to_interval("taken_at", EVALUATION_SEC))
        )
        .agg(
            *named_columns(
                scores=latest_scores,
                **{name: f"sum(bigint({name}))" for name in counter_columns},
            )
        )
        .selectExpr(
            "sampled_at",
            "scores.*",
            *(
                f"sum({name}) OVER (ORDER BY sampled_at) {name}"
                for name in counter_columns
            ),
        )
    )

    def build_metric(
        name: str, value: str, dimension: str = "", rule_name: str = ""
    ) -> str:
        labels = {"metric_name": name, "rule_name": rule_name, "dimension": dimension}
        return record(
            **{label: quoted(text) for label, text in labels.items()},
            metric_value=f"double({value})",
        )

    failure_dimensions = [
        name.removeprefix("failed_")
        for name in quarantine_aggs
        if name.startswith("failed_")
    ]
    metric_structs = [
        build_metric("overall_score", "overall_score"),
        *(build_metric(f"{name}_score", name) for name in _SCORED_DIMENSIONS),
        build_metric("rows_passed_total", "rows_passed"),
        build_metric("breaker_trips_total", "breaker_tripped"),
        build_metric("quarantined_total", "quarantined"),
        *(
            build_metric("rows_failed_total", f"failed_{name}", name)
            for name in failure_dimensions
        ),
        *(
            build_metric("rule_failures_total", rule.name, rule.dimension, rule.name)
            for rule in suite.rules
        ),
    ]
    return (
        totals.select("sampled_at", explode_structs(metric_structs))
        .where("dimension = '' OR metric_value > 0")
        .select("metric_name", "rule_name", "dimension", "sampled_at", "metric_value")
    )


def evaluate_alerts_on_arrivals(
    arrivals: DataFrame, rules: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per continuous rule breach, in the device gauges or quality series, that lasted for ``hold_sec``."""
    (last_scrape,) = arrivals.selectExpr(
        f"coalesce({_to_scrape_index('max(received_at)')}, 0)"
    ).first()
    label = "if(rule_name = '', dimension, rule_name)"
    series = build_quality_series(arrivals, settings).where(
        f"{_to_scrape_index('sampled_at')} <= {last_scrape}"
    )
    samples = materialize(
        series.select(
            "*", *named_columns(instance_name="''", customer_id="''", label_value=label)
        )
    )
    gauges = _build_device_intervals(arrivals, settings, last_scrape).unionByName(
        _build_score_intervals(samples, last_scrape)
    )
    intervals = (
        gauges.join(
            rules.where("rule_kind = 'gauge'").select("alert_name", "metric_name"),
            "metric_name",
        )
        .drop("metric_name")
        .unionByName(_build_counter_intervals(samples, rules, last_scrape))
        .join(
            rules.select(
                "alert_name", "comparator", "threshold", "hold_sec", "severity"
            ),
            "alert_name",
        )
    )

    series_window = f"OVER (PARTITION BY {', '.join(_SERIES_KEY)} ORDER BY first)"
    firing_scrape = f"pending + greatest(ceil(hold_sec / {EVALUATION_SEC}), 0)"
    return (
        _find_breach_intervals(intervals)
        .select(
            "*",
            *named_columns(
                opens=f"if(lag(last) {series_window} = first - 1, NULL, first)"
            ),
        )
        .select("*", *named_columns(pending=f"max(opens) {series_window}"))
        .groupBy(
            *_SERIES_KEY, "pending", "severity", *named_columns(fired=firing_scrape)
        )
        .agg(
            *named_columns(
                last="max(last)",
                fired_value=f"max({_value_at(firing_scrape)}) FILTER (WHERE {firing_scrape} BETWEEN first AND last)",
            )
        )
        .where("fired <= last")
        .select(
            *_SERIES_KEY,
            *named_columns(
                pending_at=_scrape_to_timestamp("pending"),
                fired_at=_scrape_to_timestamp("fired"),
                resolved_at=f"if(last < {last_scrape}, {_scrape_to_timestamp('last + 1')}, NULL)",
            ),
            "fired_value",
            "severity",
        )
    )


def _to_scrape_index(timestamp: str) -> str:
    """Return SQL for the index of the last scrape at or before ``timestamp``."""
    return f"((unix_micros({timestamp}) - pmod(unix_micros({timestamp}), {_SCRAPE_INTERVAL_MICROS})) DIV {_SCRAPE_INTERVAL_MICROS})"


def _scrape_to_timestamp(scrape_index: str) -> str:
    return f"timestamp_micros(({scrape_index}) * {_SCRAPE_INTERVAL_MICROS})"


def _value_at(scrape_index: str) -> str:
    """Return SQL for an interval's value at a scrape: its ``level`` if set, else the seconds elapsed from ``since``."""
    return f"coalesce(level, {seconds_between('since', _scrape_to_timestamp(scrape_index))})"


def _interval_end(partition_keys: str, last_scrape: int) -> str:
    return f"coalesce(lead(first) OVER (PARTITION BY {partition_keys} ORDER BY first) - 1, {last_scrape}L)"


def _build_device_intervals(
    arrivals: DataFrame, settings: Settings, last_scrape: int
) -> DataFrame:
    gauge_structs = [
        record(
            metric_name="'device_delay_seconds'",
            level="double(NULL)",
            since="last_seen",
        ),
        record(
            metric_name="'device_status'",
            level="double(device_status)",
            since="timestamp(NULL)",
        ),
    ]
    return (
        device_gauges(arrivals, settings, EVALUATION_SEC)
        .select(
            "*", *named_columns(first=_to_scrape_index("sampled_at"), label_value="''")
        )
        .select("*", *named_columns(last=_interval_end("customer_id", last_scrape)))
        .select(
            "customer_id",
            "label_value",
            "first",
            "last",
            explode_structs(gauge_structs),
        )
    )


def _build_score_intervals(samples: DataFrame, last_scrape: int) -> DataFrame:
    interval_columns = named_columns(
        first=_to_scrape_index("sampled_at"),
        level=round_float_error("metric_value"),
        since="timestamp(NULL)",
    )
    intervals = samples.select(
        "metric_name", "customer_id", "label_value", *interval_columns
    )
    return intervals.select(
        "*", *named_columns(last=_interval_end("metric_name, label_value", last_scrape))
    )


def _build_counter_intervals(
    samples: DataFrame, rules: DataFrame, last_scrape: int
) -> DataFrame:
    """Add each counter increase to a running sum at its scrape and subtract it a window later, using decimals to stay exact."""
    keys = [*_SERIES_KEY, "rule_kind", "window_sec"]
    entry_scrape = _to_scrape_index("sampled_at")
    boundary_events = [
        record(first=entry_scrape, sign=1),
        record(first=f"{entry_scrape} + ceil(window_sec / {EVALUATION_SEC})", sign=-1),
    ]
    running_window = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY first)"
    return (
        compute_counter_increases(
            compute_counter_deltas(samples), rules.where("window_sec > 0")
        )
        .select("*", explode_structs(boundary_events))
        .where(f"first <= {last_scrape}")
        .groupBy(*keys, "first")
        .agg(
            *named_columns(
                **{
                    name: f"sum(CAST(sign * {name} AS decimal(28, 12)))"
                    for name in ("own", "other")
                }
            )
        )
        .select(
            *keys,
            "first",
            *named_columns(
                **{
                    name: f"double(sum({name}) {running_window})"
                    for name in ("own", "other")
                }
            ),
            *named_columns(last=_interval_end(", ".join(keys), last_scrape)),
        )
        .where("own IS NOT NULL")
        .select(
            *_SERIES_KEY,
            "first",
            "last",
            *named_columns(level=COUNTER_RULE_VALUE, since="timestamp(NULL)"),
        )
    )


def _find_breach_intervals(intervals: DataFrame) -> DataFrame:
    """Return the sub-intervals that breach their rule, splitting increasing intervals around the threshold crossing."""
    crossing_offset = f"floor(least(greatest((threshold - {_value_at('first')}) / {EVALUATION_SEC}, -2), last - first + 1))"
    bounds = [
        ("first", "cut - 1"),
        ("cut", "cut"),
        ("cut + 1", "cut + 1"),
        ("cut + 2", "last"),
    ]
    sub_intervals = (
        record(first=f"greatest(first, {start})", last=f"least(last, {end})")
        for start, end in bounds
    )
    return (
        intervals.select(
            "*",
            *named_columns(
                cut=f"if(level IS NULL, first + {crossing_offset}, last + 1)"
            ),
        )
        .select(
            *(name for name in intervals.columns if name not in ("first", "last")),
            explode_structs(sub_intervals),
        )
        .select("*", *named_columns(rule_value=_value_at("first")))
        .where(f"first <= last AND {BREACH_CONDITION}")
    )
