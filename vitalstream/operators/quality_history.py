"""Trends, rankings and reports computed from data quality snapshots."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame

from vitalstream.functions.instants import (
    SECONDS_PER_DAY,
    HOUR,
    SECONDS_PER_MINUTE,
    floor_to_interval,
    add_seconds,
    utc_date,
)
from vitalstream.functions.numbers import (
    DIMENSION_SCORE_BANDS,
    OVERALL_SCORE_BANDS,
    ThresholdBands,
    percent,
)
from vitalstream.functions.sql import (
    explode_structs,
    first_matching_label,
    named_columns,
    quoted,
    record,
    map_values_to_labels,
)
from vitalstream.operators.periods import Period
from vitalstream.operators.quality_rules import RuleSuite
from vitalstream.operators.windows import (
    RATE_WINDOW_SEC,
    reference_time,
    aggregate_sliding_windows,
    filter_trailing_window,
)
from vitalstream.schemas import DIMENSIONS
from vitalstream.settings import DEFAULTS, Settings

SNAPSHOT_KEY = ["snapshot_id", "taken_at"]
TREND_WINDOWS_MIN = (60, 1440, 10080)
TREND = first_matching_label(
    {"improving": "trend_delta > 1", "degrading": "trend_delta < -1"}, "stable"
)

VOLUME_AGGREGATES = {
    "batches": "count(*)",
    "total_rows": "coalesce(sum(batch_size), 0)",
    "rows_passed": "coalesce(sum(rows_passed), 0)",
    "rows_failed": "coalesce(sum(rows_failed), 0)",
}
_TOP_LISTS = {"top_rules": "rule", "top_customers": "customer"}


class QualityHistory(NamedTuple):
    """Retained data quality snapshots, plus rollups of the expired ones.

    ``customer_failures`` holds overflow entries from the snapshots' customer arrays as separate rows.
    """

    snapshots: DataFrame
    customer_failures: DataFrame | None = None
    expired_totals: DataFrame | None = None
    expired_failures: DataFrame | None = None

    def where(self, condition: str) -> QualityHistory:
        """Return the history with its snapshots filtered by a condition on ``taken_at``."""
        customer_failures = (
            None
            if self.customer_failures is None
            else self.customer_failures.where(condition)
        )
        return self._replace(
            snapshots=self.snapshots.where(condition),
            customer_failures=customer_failures,
        )

    def joined(self, keys: DataFrame, how: str) -> QualityHistory:
        """Return the history with the snapshots matching ``keys`` kept (``left_semi``) or removed (``left_anti``)."""
        customer_failures = (
            None
            if self.customer_failures is None
            else self.customer_failures.join(keys, SNAPSHOT_KEY, how)
        )
        return self._replace(
            snapshots=self.snapshots.join(keys, SNAPSHOT_KEY, how),
            customer_failures=customer_failures,
        )

    def failures(self) -> DataFrame:
        """Explode the snapshots' failures into rows of ``taken_at``, ``kind``, ``name`` and ``failures``."""

        def normalize_failures(kind: str, df: DataFrame, name_column: str) -> DataFrame:
            return df.select(
                "taken_at",
                *named_columns(
                    kind=quoted(kind), name=name_column, failures="bigint(failures)"
                ),
            )

        per_rule = self.snapshots.selectExpr("taken_at", "inline(rule_failures)")
        per_customer = _union_optional(
            self.snapshots.selectExpr("taken_at", "inline(customer_failures)"),
            self.customer_failures,
        )
        return normalize_failures("rule", per_rule, "rule_name").unionByName(
            normalize_failures("customer", per_customer, "customer_id")
        )

    def lifetime_failures(self) -> DataFrame:
        """Return the failures of both retained and expired snapshots, without timestamps."""
        return _union_optional(self.failures().drop("taken_at"), self.expired_failures)

    def lifetime_totals(self) -> DataFrame:
        """Return additive rows that sum to the totals of both retained and expired snapshots."""
        return _union_optional(_to_additive_totals(self.snapshots), self.expired_totals)


def _union_optional(df: DataFrame, other: DataFrame | None) -> DataFrame:
    return df if other is None else df.union(other.selectExpr(*df.columns))


def _to_additive_totals(snapshots: DataFrame) -> DataFrame:
    """Convert each snapshot to additive measures from which all lifetime metrics can be derived."""
    score_columns = {}
    for name in DIMENSIONS:
        score_columns[f"{name}_sum"] = f"dimension_scores.{name}"
        score_columns[f"{name}_count"] = f"bigint(dimension_scores.{name} IS NOT NULL)"
    return snapshots.select(
        *named_columns(
            taken_day=utc_date("taken_at"), batches="1L", total_rows="batch_size"
        ),
        "rows_passed",
        "rows_failed",
        *named_columns(
            breaker_trips="bigint(breaker_tripped)",
            overall_sum="overall_score",
            **score_columns,
        ),
    )


def sum_failures(failures: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Sum the failures per rule and per customer."""
    return failures.groupBy(*group_by, "kind", "name").agg(
        *named_columns(failures="coalesce(sum(failures), 0)")
    )


def get_top_failures(
    failures: DataFrame, limit: int, group_by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``limit`` rules and customers ranked by failure count, breaking ties by name.

    Spark applies the rank limit before the shuffle, so each task emits at most ``limit`` rows per kind.
    """
    partition_columns = [*group_by, "kind"]
    rank = f"row_number() OVER (PARTITION BY {', '.join(partition_columns)} ORDER BY failures DESC, name NULLS FIRST)"
    return (
        sum_failures(failures, group_by)
        .select(
            *partition_columns, *named_columns(failure_rank=rank), "name", "failures"
        )
        .where(f"failure_rank <= {limit}")
    )


def _collect_top_lists(
    failures: DataFrame, limit: int, group_by: Sequence[str] = ()
) -> DataFrame:
    def collect_ranked(kind: str) -> str:
        entries = f"collect_list(struct(failure_rank, struct(name, failures) AS entry)) FILTER (WHERE kind = '{kind}')"
        return f"sort_array({entries}).entry"

    aggregates = {name: collect_ranked(kind) for name, kind in _TOP_LISTS.items()}
    return (
        get_top_failures(failures, limit, group_by)
        .groupBy(*group_by)
        .agg(*named_columns(**aggregates))
    )


def _half_window_scores(recent_filter: str, older_filter: str) -> tuple[str, str]:
    """Return SQL expressions for the mean scores of a window's recent and older halves. An empty recent half
    defaults to 100; an empty older half defaults to the recent score."""
    current = f"coalesce(avg(overall_score) FILTER (WHERE {recent_filter}), 100D)"
    return (
        current,
        f"coalesce(avg(overall_score) FILTER (WHERE {older_filter}), {current})",
    )


def compute_trends(
    snapshots: DataFrame,
    windows_min: Sequence[int] = TREND_WINDOWS_MIN,
    as_of: datetime | None = None,
) -> DataFrame:
    """Compare the scores of each trailing window's recent and older halves, and count its circuit breaker trips."""
    max_window_sec = max(windows_min) * SECONDS_PER_MINUTE

    def within_last(seconds: int) -> str:
        return f"taken_at > {add_seconds('earliest', max_window_sec - seconds)}"

    def summarize_window(minutes: int) -> str:
        in_window = within_last(minutes * SECONDS_PER_MINUTE)
        in_recent_half = within_last(minutes * SECONDS_PER_MINUTE // 2)
        current, previous = _half_window_scores(
            in_recent_half, f"{in_window} AND NOT {in_recent_half}"
        )
        return record(
            window_minutes=minutes,
            current_score=current,
            previous_score=previous,
            trend_delta=f"{current} - {previous}",
            breaker_trips=f"count_if(breaker_tripped AND {in_window})",
        )

    return (
        filter_trailing_window(snapshots, "taken_at", max_window_sec, as_of)
        .withColumn(
            "earliest", reference_time(snapshots, "taken_at", as_of, max_window_sec)
        )
        .agg(
            *named_columns(
                windows=f"array({', '.join(map(summarize_window, windows_min))})"
            )
        )
        .selectExpr("inline(windows)")
        .select(
            "window_minutes",
            "current_score",
            "previous_score",
            "trend_delta",
            *named_columns(trend=TREND),
            "breaker_trips",
        )
    )


def compute_hourly_scores(snapshots: DataFrame) -> DataFrame:
    """Aggregate the overall and dimension scores by hour, with the colour band of each hour's last score."""
    scores = {"overall": "overall_score"} | {
        name: f"dimension_scores.{name}" for name in DIMENSIONS
    }
    overall_band = OVERALL_SCORE_BANDS.of("last_score")
    dimension_band = DIMENSION_SCORE_BANDS.of("last_score")
    return (
        snapshots.select(
            "taken_at",
            "snapshot_id",
            explode_structs(
                record(score_name=quoted(name), score=score)
                for name, score in scores.items()
            ),
        )
        .where("score IS NOT NULL")
        .groupBy(
            "score_name", *named_columns(hour_start=floor_to_interval("taken_at", HOUR))
        )
        .agg(
            *named_columns(
                avg_score="avg(score)",
                min_score="min(score)",
                last_score="max_by(score, struct(taken_at, snapshot_id))",
            )
        )
        .select(
            "*",
            *named_columns(
                band=f"if(score_name = 'overall', {overall_band}, {dimension_band})"
            ),
        )
    )


def build_period_report(
    history: QualityHistory, period: Period, top_n: int, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each period's row counts, mean score, ``top_n`` failing rules and customers, trend and severity."""
    period_columns = named_columns(period=period.holding("taken_at"))
    midpoint = add_seconds(
        period.opening("taken_at"), f"{period.days} * {SECONDS_PER_DAY // 2}"
    )
    current, previous = _half_window_scores(
        f"taken_at >= {midpoint}", f"taken_at < {midpoint}"
    )
    period_metrics = (
        history.snapshots.select("*", *period_columns)
        .groupBy("period")
        .agg(
            *named_columns(
                **VOLUME_AGGREGATES,
                avg_score="avg(overall_score)",
                trend_delta=f"{current} - {previous}",
            )
        )
    )
    top_failures = _collect_top_lists(
        history.failures().select("*", *period_columns), top_n, ["period"]
    )
    severity_bands = ThresholdBands(
        {"critical": settings.degraded_score, "warning": settings.warning_score}, "info"
    )
    return period_metrics.join(top_failures, "period", "left").select(
        *named_columns(**period.keys),
        *VOLUME_AGGREGATES,
        "avg_score",
        *named_columns(**{name: f"coalesce({name}, array())" for name in _TOP_LISTS}),
        "trend_delta",
        *named_columns(trend=TREND, severity=severity_bands.of("avg_score")),
    )


def build_status_report(
    history: QualityHistory, top_n: int = 5, as_of: datetime | None = None
) -> DataFrame:
    """Return a single row with lifetime counts and dimension scores, top failing rules and customers, and the one-hour trend."""
    lifetime_metrics = history.lifetime_totals().agg(
        *named_columns(
            **{name: f"coalesce(sum({name}), 0)" for name in VOLUME_AGGREGATES},
            pass_rate=percent("sum(rows_passed)", "sum(total_rows)", if_empty=100),
            **{
                name: f"coalesce(try_divide(sum({name}_sum), sum({name}_count)), 100D)"
                for name in DIMENSIONS
            },
        )
    )
    top_failures = _collect_top_lists(history.lifetime_failures(), top_n).selectExpr(
        "struct(*)"
    )
    recent_trend = compute_trends(
        history.snapshots, TREND_WINDOWS_MIN[:1], as_of
    ).selectExpr("struct(trend_delta, trend)")
    return lifetime_metrics.select(
        "*", top_failures.scalar().alias("worst"), recent_trend.scalar().alias("lately")
    ).select(*lifetime_metrics.columns, "worst.*", "lately.*")


def count_failures_by_dimension(failures: DataFrame, suite: RuleSuite) -> DataFrame:
    """Count rule failures by quality dimension and severity, with their percentage of the total and top failing rule."""
    dimension_by_rule = {rule.name: rule.dimension for rule in suite.rules}
    severity_by_rule = {rule.name: rule.severity for rule in suite.rules}
    return (
        sum_failures(failures.where("kind = 'rule'"))
        .groupBy(
            *named_columns(
                dimension=map_values_to_labels("name", dimension_by_rule, "unknown"),
                severity=map_values_to_labels("name", severity_by_rule, "unknown"),
            )
        )
        .agg(
            *named_columns(
                rule_failures="sum(failures)",
                worst_rule="min_by(name, struct(-failures, name))",
            )
        )
        .select(
            "*",
            *named_columns(
                percent_of_all=percent(
                    "rule_failures", "sum(rule_failures) OVER ()", if_empty=0
                )
            ),
        )
    )


def compute_pass_fail_rates(snapshots: DataFrame) -> DataFrame:
    """Compute rows passed and failed per second over a five-minute window that slides every minute."""
    windows = aggregate_sliding_windows(
        snapshots, [], "taken_at", passed="sum(rows_passed)", failed="sum(rows_failed)"
    )
    return windows.select(
        "window_end",
        *named_columns(
            passed_per_second=f"passed / {RATE_WINDOW_SEC}",
            failed_per_second=f"failed / {RATE_WINDOW_SEC}",
            pass_rate=percent("passed", "passed + failed", if_empty=100),
        ),
    )


def compute_daily_totals(snapshots: DataFrame) -> DataFrame:
    """Roll up snapshots into sums per UTC day, from which all lifetime metrics can still be derived."""
    totals = _to_additive_totals(snapshots)
    return totals.groupBy("taken_day").agg(
        *named_columns(**{name: f"sum({name})" for name in totals.columns[1:]})
    )


def summarize_retention(
    retained_snapshots: DataFrame, expired_totals: DataFrame
) -> DataFrame:
    """Count retained and expired snapshots per day, with their combined row counts."""
    sum_columns = ["kept", "expired", "total_rows", "rows_passed", "rows_failed"]
    return (
        _to_additive_totals(retained_snapshots)
        .select("*", *named_columns(kept="batches", expired="0L"))
        .unionByName(
            expired_totals.select("*", *named_columns(kept="0L", expired="batches"))
        )
        .groupBy("taken_day")
        .agg(*named_columns(**{name: f"sum({name})" for name in sum_columns}))
    )
