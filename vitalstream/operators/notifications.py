"""Merge alert firings into incidents and compute the notifications sent to each receiver."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from vitalstream.functions.instants import HOUR, MICROS_PER_SECOND, SECONDS_PER_MINUTE
from vitalstream.functions.sql import named_columns
from vitalstream.operators.cooldown import mark_reachable, scan_in_order
from vitalstream.operators.sequences import with_span_start
from vitalstream.sources.folders import materialize


class Route(NamedTuple):
    """A notification route: its receiver, the initial wait to batch a new group's alerts, and the repeat interval."""

    receiver: str
    wait_sec: int
    repeat_sec: int


CRITICAL_ROUTE = Route("email_and_chat", wait_sec=10, repeat_sec=HOUR)
DEFAULT_ROUTE = Route("chat", wait_sec=30, repeat_sec=4 * HOUR)
CHECK_INTERVAL_SEC = 5 * SECONDS_PER_MINUTE

ALERT_KEY = ["alert_name", "customer_id"]
GROUP_KEY = [*ALERT_KEY, "receiver"]

_CHECK_INTERVAL_MICROS = CHECK_INTERVAL_SEC * MICROS_PER_SECOND
_NEVER = 2**62
_IS_CRITICAL = "severity <=> 'critical'"


def _receiver(is_critical: str) -> str:
    return f"if({is_critical}, '{CRITICAL_ROUTE.receiver}', '{DEFAULT_ROUTE.receiver}')"


def _route_micros(field: str) -> str:
    critical, default = (
        getattr(route, field) * MICROS_PER_SECOND
        for route in (CRITICAL_ROUTE, DEFAULT_ROUTE)
    )
    return f"if(receiver = '{CRITICAL_ROUTE.receiver}', {critical}L, {default}L)"


def merge_firings_into_incidents(firings_df: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent firings of the same alert and customer into incidents, across instances."""
    intervals_df = (
        firings_df.where("ends_at IS NULL OR ends_at > starts_at")
        .select(*ALERT_KEY, "instance_name", "severity", "starts_at", "ends_at")
        .distinct()
        .select(
            "*",
            *named_columns(open_end=f"coalesce(ends_at, timestamp_micros({_NEVER}))"),
        )
    )
    return (
        with_span_start(materialize(intervals_df), ALERT_KEY, "starts_at", "open_end")
        .groupBy(*ALERT_KEY, *named_columns(started_at="span_start"))
        .agg(
            *named_columns(
                ended_at="if(bool_or(ends_at IS NULL), NULL, max(ends_at))",
                firings="count(*)",
                instances="count(DISTINCT instance_name)",
                receiver=_receiver(f"bool_or({_IS_CRITICAL})"),
            )
        )
    )


def _find_first_checks(spans_df: DataFrame) -> DataFrame:
    """Find each group's first check at or after the start of each of its active spans.

    A group keeps its check schedule as long as every check finds an active alert, and starts a new schedule when
    it fires again after going idle. This is the only sequential part of routing. It needs one row per merged span,
    and each group is split into independent sessions at gaps long enough to guarantee that it went idle.
    """

    def resolve_schedules(
        batch: pa.RecordBatch, next_check: int | None
    ) -> tuple[np.ndarray, int]:
        """Simulate the schedule each span would start in one vectorized loop, then chain those that actually occur."""
        starts, ends, waits, is_key_start = (
            np.asarray(batch[name]) for name in ("starts", "ends", "wait", "_opens_key")
        )
        initial_checks = starts + waits
        indices = np.arange(len(batch))
        if not is_key_start[0] and next_check >= starts[0]:
            initial_checks[0] = next_check

        def first_check_from(check: np.ndarray, timestamp: np.ndarray) -> np.ndarray:
            return np.maximum(
                check, timestamp + (check - timestamp) % _CHECK_INTERVAL_MICROS
            )

        next_starts = np.append(
            np.where(is_key_start, np.iinfo(np.int64).max, starts)[1:],
            np.iinfo(np.int64).max,
        )
        checks = initial_checks.copy()
        last_spans = indices.copy()
        active = indices
        while len(active):
            checks[active] = first_check_from(checks[active], ends[last_spans[active]])
            active = active[next_starts[last_spans[active]] <= checks[active]]
            last_spans[active] += 1
        is_schedule_start = mark_reachable(0, np.append(last_spans + 1, len(batch)))[
            :-1
        ]
        schedule_indices = np.maximum.accumulate(indices * is_schedule_start)
        return (
            first_check_from(initial_checks[schedule_indices], starts),
            checks[schedule_indices[-1]],
        )

    merged_spans_df = materialize(
        spans_df.groupBy(*GROUP_KEY, *named_columns(starts="span_start"))
        .agg(*named_columns(ends="max(ends)"))
        .select(
            "*",
            *named_columns(
                wait=_route_micros("wait_sec"),
                idle_by=f"ends + wait + {_CHECK_INTERVAL_MICROS}",
            ),
        )
    )
    sessions_df = with_span_start(merged_spans_df, GROUP_KEY, "starts", "idle_by")
    first_checks_df = scan_in_order(
        sessions_df,
        [*GROUP_KEY, "span_start"],
        "starts",
        resolve_schedules,
        "first_check",
    )
    return first_checks_df.selectExpr(*GROUP_KEY, "starts AS span_start", "first_check")


def _find_instance_changes(firings_df: DataFrame) -> DataFrame:
    """Find the checks at which an instance becomes active (+1) or inactive (-1)."""
    intervals_df = firings_df.select(
        *ALERT_KEY,
        "instance_name",
        *named_columns(
            receiver=_receiver(_IS_CRITICAL),
            starts="unix_micros(starts_at)",
            ends=f"greatest(unix_micros(starts_at), coalesce(unix_micros(ends_at), {_NEVER}))",
        ),
    ).distinct()
    spans_df = materialize(
        with_span_start(materialize(intervals_df), GROUP_KEY, "starts", "ends")
    )
    check_at = f"if(edge <= first_check, first_check, edge + pmod(first_check - edge, {_CHECK_INTERVAL_MICROS}))"
    # An instance's firings can overlap, so it stays active as long as any of them covers the check.
    active_count = f"sum(change) OVER (PARTITION BY {', '.join(GROUP_KEY)}, instance_name ORDER BY check_at)"
    return (
        spans_df.join(_find_first_checks(spans_df), [*GROUP_KEY, "span_start"])
        .selectExpr("*", "stack(2, starts, 1, ends, -1) AS (edge, change)")
        .groupBy(*GROUP_KEY, "instance_name", *named_columns(check_at=check_at))
        .agg(*named_columns(change="sum(change)"))
        .select(
            *GROUP_KEY,
            "check_at",
            *named_columns(
                change=f"int({active_count} > 0) - int({active_count} - change > 0)"
            ),
        )
        .where("change <> 0")
    )


def notices(firings_df: DataFrame) -> DataFrame:
    """Compute each alert group's notifications: one at every check where the set of active instances has
    changed since the previous check, and one per repeat interval while it stays the same.

    Checks are never enumerated. Each firing is mapped to the checks at which it appears and disappears, and
    repeat notifications are generated between a group's changes.
    """
    group_window = f"OVER (PARTITION BY {', '.join(GROUP_KEY)} ORDER BY check_at)"
    # Repeats are only sent at checks, so round the repeat interval up to a multiple of the check interval.
    repeat_interval = f"{_route_micros('repeat_sec')} + pmod(-{_route_micros('repeat_sec')}, {_CHECK_INTERVAL_MICROS})"
    as_of = firings_df.selectExpr(
        "unix_micros(max(greatest(starts_at, ends_at)))"
    ).scalar()
    return (
        _find_instance_changes(firings_df)
        .groupBy(*GROUP_KEY, "check_at")
        .agg(*named_columns(change="sum(change)", gone="count_if(change < 0)"))
        .withColumn("now", as_of)
        .where("check_at <= now")
        .select(
            "*",
            *named_columns(
                firing=f"sum(change) {group_window}",
                until=f"least(lead(check_at) {group_window} - 1, now)",
            ),
        )
        .select(
            "*",
            *named_columns(
                notice=f"explode(sequence(check_at, if(firing > 0, until, check_at), {repeat_interval}))"
            ),
        )
        .select(
            *GROUP_KEY,
            *named_columns(
                notified_at="timestamp_micros(notice)",
                firing="firing",
                resolved="if(notice = check_at, gone, 0)",
            ),
        )
    )


def summarize_alert_noise(
    rules_df: DataFrame, firings_df: DataFrame, notifications_df: DataFrame
) -> DataFrame:
    """Count firings, notifications and emails per rule, including rules that never fired."""
    is_email = f"receiver = '{CRITICAL_ROUTE.receiver}'"
    firing_counts_df = firings_df.groupBy("alert_name").agg(
        *named_columns(firings="count(*)", still_firing="count(*) - count(ends_at)")
    )
    notification_counts_df = notifications_df.groupBy("alert_name").agg(
        *named_columns(notices="count(*)", mails=f"count_if({is_email})")
    )
    return (
        rules_df.select("alert_name")
        .join(firing_counts_df, "alert_name", "left")
        .join(notification_counts_df, "alert_name", "left")
        .fillna(0)
    )
