"""Format alerts and reports as outbound messages.

A draft has a ``kind``, an ``about`` key that identifies it within that kind, an ``issued_at``, a
``severity``, a ``title``, a ``message`` and a list of ``fields``. Rendering adds a chat payload and an email
body. Delivery is handled by downstream consumers of the outbox.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame

from vitalstream.functions.instants import (
    HOUR,
    MICROS_PER_SECOND,
    SECONDS_PER_MINUTE,
    add_seconds,
    format_utc,
)
from vitalstream.functions.json_text import json_object
from vitalstream.functions.sql import (
    all_matching_labels,
    case_by_value,
    first_matching_label,
    named_columns,
    quoted,
    record,
    map_values_to_labels,
)
from vitalstream.operators.metrics import CONNECTIONS
from vitalstream.operators.notifications import CRITICAL_ROUTE
from vitalstream.operators.periods import Period
from vitalstream.schemas import DIMENSIONS
from vitalstream.settings import DEFAULTS, Settings

SEVERITY_COLORS = {"info": "#36a64f", "warning": "#ffaa00", "critical": "#ff0000"}
ALERT_HEADINGS = {
    "spike": "Sudden Spike Detected",
    "sustained": "Sustained Anomalies",
    "delay": "Device Delay",
    "failure": "Device Failure",
}


def _text(template: str, *values: object) -> str:
    return f"format_string({', '.join([quoted(template), *map(str, values)])})"


def _escape_html(text: str) -> str:
    """Return a SQL expression that HTML-escapes ``text``, since IDs and names are untrusted input."""
    for character, entity in {
        "&": "&amp;",
        "<": "&lt;",
        ">": "&gt;",
        '"': "&quot;",
    }.items():
        text = f"replace({text}, '{character}', '{entity}')"
    return text


def _format_ranking(entries: str) -> str:
    name = "CASE WHEN entry.name IS NULL THEN '(none)' WHEN entry.name = '' THEN '(empty)' ELSE entry.name END"
    formatted_entries = (
        f"transform({entries}, entry -> {_text('%s: %,d', name, 'entry.failures')})"
    )
    return f"if(size({entries}) = 0, 'none', array_join({formatted_entries}, ', '))"


def _build_draft_columns(
    kind: str,
    about: str,
    issued_at: str,
    severity: str,
    title: str,
    message: str,
    fields: Mapping[str, str],
) -> list[Column]:
    field_structs = ", ".join(
        record(title=quoted(name), value=f"string({value})")
        for name, value in fields.items()
    )
    return named_columns(
        kind=kind,
        about=about,
        issued_at=issued_at,
        severity=severity,
        title=title,
        message=message,
        fields=f"array({field_structs})",
    )


def render_drafts(drafts: DataFrame) -> DataFrame:
    """Replace ``fields`` with a JSON chat webhook ``payload``, an HTML ``mail_body`` and a severity ``color``."""
    attachment = record(
        color="color", text="message", fields="fields", ts="unix_seconds(issued_at)"
    )
    payload = {"title": "title", "message": "message", "color": "color"}
    if "customer_id" in drafts.columns:
        payload["customer_id"] = "customer_id"
    html_row = _text(
        '<tr><th align="left">%s</th><td>%s</td></tr>',
        _escape_html("field.title"),
        _escape_html("field.value"),
    )
    mail_body = _text(
        '<html><body><h2 style="color:%s">%s</h2><p>%s</p><table>%s</table></body></html>',
        "color",
        _escape_html("title"),
        _escape_html("message"),
        f"array_join(transform(fields, field -> {html_row}), '')",
    )
    rendered_cols = named_columns(
        color=map_values_to_labels("severity", SEVERITY_COLORS),
        payload=json_object(
            **payload, text="title", attachments=f"array({attachment})"
        ),
        mail_body=mail_body,
    )
    return drafts.select("*", *rendered_cols).drop("fields")


def build_alert_drafts(alerts: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Build a draft for each device monitor alert."""

    def format_number(value: str) -> str:
        return rf"regexp_replace({_text('%.6f', value)}, r'\.?0+\z', '')"

    gap_sec = format_number("amount")
    last_seen = format_utc(
        f"timestamp_micros(unix_micros(event_at) - bigint(rint(amount * {MICROS_PER_SECOND})))"
    )
    messages_by_type = {
        "spike": _text(
            "Sudden %s of %s bpm: the rate went from %s to %s bpm.",
            "if(amount > 0, 'increase', 'decrease')",
            format_number("abs(amount)"),
            format_number("previous_rate"),
            format_number("heart_rate"),
        ),
        "sustained": _text(
            f"%s anomalies in a {settings.sustained_window_sec / SECONDS_PER_MINUTE:g}-minute window.",
            format_number("amount"),
        ),
        "delay": _text(
            f"Silent for %s seconds, against a {settings.delay_sec}-second threshold.",
            gap_sec,
        ),
        "failure": _text(
            "Silent for %s seconds; the device was last seen at %s.", gap_sec, last_seen
        ),
    }
    return alerts.select(
        "customer_id",
        "event_type",
        "event_at",
        "by_email",
        *_build_draft_columns(
            kind="concat(event_type, '_alert')",
            about="customer_id",
            issued_at="event_at",
            severity="severity",
            title=f"concat({map_values_to_labels('event_type', ALERT_HEADINGS)}, ' – ', customer_id)",
            message=case_by_value("event_type", messages_by_type),
            fields={
                "Customer": "customer_id",
                "Raised at": format_utc("event_at"),
                "Severity": "severity",
            },
        ),
    )


def build_notification_drafts(notifications: DataFrame) -> DataFrame:
    """Build a draft for each alert router notification, keeping the input columns."""
    subject = "concat_ws(' – ', alert_name, nullif(customer_id, ''))"
    severity_conditions = {
        "info": "firing = 0",
        "critical": f"receiver = '{CRITICAL_ROUTE.receiver}'",
    }
    return notifications.select(
        "*",
        *_build_draft_columns(
            kind="'alert_notice'",
            about=subject,
            issued_at="notified_at",
            severity=first_matching_label(severity_conditions, "warning"),
            title=f"concat(if(firing > 0, 'Firing: ', 'Resolved: '), {subject})",
            message="concat('Instances firing: ', firing, '. Resolved since the last notice: ', resolved, '.')",
            fields={"Checked at": format_utc("notified_at")},
        ),
    )


def build_processing_drafts(report: DataFrame, period: Period) -> DataFrame:
    """Build a draft for each row of a processing report."""
    fields = {
        "Readings stored": _text("%,d", "readings"),
        "Anomalies": _text("%,d", "anomalies"),
        "Dead letters": _text("%,d", "dead_letter_count"),
        "Mean latency": _text("%,.0f ms", "avg_latency_ms"),
        "Quality score": _text("%.1f%%", "quality_score"),
        "Device failures": _text("%,d", "device_failures"),
    }
    if "quality_band" in report.columns:
        fields |= {
            "Anomaly rate": _text("%.1f%%", "anomaly_rate"),
            "Quality band": "quality_band",
        }
    return report.select(
        _build_draft_columns(
            kind=quoted(f"{period.name}_report"),
            about=period.label,
            issued_at=period.closes_at,
            severity="'info'",
            title=_text(f"{period.name.title()} report, %s", period.label),
            message=_text(
                "%,d readings were stored and %,d messages turned away.",
                "readings",
                "dead_letter_count",
            ),
            fields=fields,
        )
    )


def build_quality_drafts(
    report: DataFrame,
    period: Period,
    settings: Settings = DEFAULTS,
    kind: str = "quality_report",
) -> DataFrame:
    """Build a draft for each row of a quality report."""
    return report.select(
        _build_draft_columns(
            kind=quoted(f"{period.name}_{kind}"),
            about=period.label,
            issued_at=period.closes_at,
            severity="severity",
            title=_text(
                f"{period.name.title()} {kind.replace('_', ' ')}, %s", period.label
            ),
            message=_text(
                f"Batches scored %.1f on average; under {settings.degraded_score:g} counts as degraded.",
                "avg_score",
            ),
            fields={
                "Batches": _text("%,d", "batches"),
                "Rows checked": _text("%,d", "total_rows"),
                "Passed": _text("%,d", "rows_passed"),
                "Dead-lettered": _text("%,d", "rows_failed"),
                "Trend": _text("%s (%+.1f)", "trend", "trend_delta"),
                "Worst rules": _format_ranking("top_rules"),
                "Worst devices": _format_ranking("top_customers"),
            },
        )
    )


def build_degradation_drafts(
    report: DataFrame, period: Period, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build a draft for each period whose data quality severity is critical."""
    return build_quality_drafts(
        report.where("severity = 'critical'"), period, settings, "quality_degradation"
    )


def build_health_drafts(health: DataFrame) -> DataFrame:
    """Build a health draft for each consumer instance, listing any connections that are down."""
    down_connections = f"array_join({all_matching_labels({name: f'NOT {name}_up' for name in CONNECTIONS})}, ', ')"
    return health.select(
        _build_draft_columns(
            kind="'system_health'",
            about="instance_name",
            issued_at="as_of",
            severity="severity",
            title=_text("System health, %s", "instance_name"),
            message=f"if(severity = 'info', 'All connections are up.', {_text('Down: %s.', down_connections)})",
            fields={
                name.title(): f"if({name}_up, 'up', 'down')" for name in CONNECTIONS
            }
            | {
                "Uptime": f"nvl2(uptime_hours, {_text('%.1f hours', 'uptime_hours')}, 'unknown')",
                "Consumer lag": f"nvl2(consumer_lag, {_text('%,.0f', 'consumer_lag')}, 'unknown')",
                "Active devices": _text("%,d", "active_devices"),
            },
        )
    )


def build_backlog_drafts(
    dlq_depth: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build a draft for each hour in which the dead-letter backlog grew and ended above its limit."""
    return dlq_depth.where("over_threshold AND written > recovered + exhausted").select(
        _build_draft_columns(
            kind="'dead_letter_backlog'",
            about=format_utc("hour_start"),
            issued_at=add_seconds("hour_start", HOUR),
            severity="'warning'",
            title=_text("Dead-letter backlog at %,d", "depth"),
            message=quoted(
                f"More than {settings.dlq_depth_limit} letters are waiting. Retry or discard them."
            ),
            fields={
                "Written": "written",
                "Recovered": "recovered",
                "Given up": "exhausted",
            },
        )
    )


def report_outbox(*drafts: DataFrame) -> DataFrame:
    """Union and render report drafts, then assign their delivery channels.

    Monthly, backlog and degradation reports go to email only. All others go to chat, and critical
    system health reports go to both.
    """
    email_only = "(kind IN ('monthly_report', 'dead_letter_backlog') OR endswith(kind, '_degradation'))"
    by_email = f"{email_only} OR kind = 'system_health' AND severity = 'critical'"
    return render_drafts(reduce(DataFrame.unionByName, drafts)).select(
        "*", *named_columns(by_chat=f"NOT {email_only}", by_email=by_email)
    )


def status_text(report: DataFrame) -> DataFrame:
    """Render the quality status report as plain text in a ``text`` column."""
    fields = {
        "Batches": _text("%,d", "batches"),
        "Rows checked": _text("%,d", "total_rows"),
        "Passed": _text("%,d (%.1f%%)", "rows_passed", "pass_rate"),
        "Dead-lettered": _text("%,d", "rows_failed"),
        **{name.title(): _text("%.1f", name) for name in DIMENSIONS},
        "Worst rules": _format_ranking("top_rules"),
        "Worst devices": _format_ranking("top_customers"),
        "Last hour": _text("%s (%+.1f)", "trend", "trend_delta"),
    }
    lines = (
        f"concat({quoted(f'{name:<16}')}, {value})" for name, value in fields.items()
    )
    return report.select(
        *named_columns(
            text=rf"concat_ws('\n', 'Data quality status', '', {', '.join(lines)})"
        )
    )
