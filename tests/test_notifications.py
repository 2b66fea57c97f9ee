"""Compare alert notifications with a reference simulation that evaluates every check interval."""

import json
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from tests import awkward
from tests.support import (
    add_file,
    assert_same_rows,
    at,
    frame,
    collect_rows,
    run_sql,
    values_of,
)
from vitalstream.operators.notifications import notices
from vitalstream.plans import alerts, alerts_sql
from vitalstream.sources.inputs import read_table

FIRING_COLUMNS = (
    "alert_name",
    "instance_name",
    "customer_id",
    "severity",
    "starts_at",
    "ends_at",
)
NOTIFICATION_COLUMNS = (
    "alert_name",
    "customer_id",
    "receiver",
    "notified_at",
    "firing",
    "resolved",
)


def simulate_notifications(firings: list[tuple]) -> list[tuple]:
    now = max(ts for firing in firings for ts in firing[4:] if ts)
    groups = defaultdict(list)
    for alert, instance, customer, severity, starts_at, ends_at in firings:
        groups[
            alert, customer, "email_and_chat" if severity == "critical" else "chat"
        ].append((instance, starts_at, ends_at))

    notifications = []
    for group_key, members in groups.items():
        wait_sec, repeat_hours = (30, 4) if group_key[2] == "chat" else (10, 1)
        notified, notified_at, check_at = set(), None, None
        while pending_starts := [
            start for _, start, _ in members if check_at is None or start > check_at
        ]:
            check_at = min(pending_starts) + timedelta(seconds=wait_sec)
            while check_at <= now:
                active = {
                    name
                    for name, start, end in members
                    if start <= check_at and (end is None or check_at < end)
                }
                if (
                    active != notified
                    or active
                    and check_at - notified_at >= timedelta(hours=repeat_hours)
                ):
                    notifications.append(
                        (*group_key, check_at, len(active), len(notified - active))
                    )
                    notified, notified_at = active, check_at
                if not active:
                    break
                check_at += timedelta(seconds=300)
    return sorted(notifications)


def test_long_running_alert_sends_initial_repeat_and_resolved_notifications(spark):
    firings = [
        ("down", "east", "", "critical", at(0), at(4000)),
        ("blip", "east", "", "warning", at(9000), at(9020)),
    ]
    sent_df = notices(frame(spark, "alert_firings", firings))
    assert values_of(sent_df, "notified_at", "firing", "resolved") == [
        (at(10), 1, 0),
        (at(3610), 1, 0),
        (at(4210), 0, 1),
    ]


@pytest.mark.parametrize("batch_rows", [2, 10_000])
def test_flapping_and_overlapping_firings(spark, configure, batch_rows):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch_rows))
    firings = awkward.TABLES["alert_firings"]
    assert values_of(
        notices(frame(spark, "alert_firings", firings)), *NOTIFICATION_COLUMNS
    ) == simulate_notifications(firings)


def test_notifications_are_partitioned_by_receiver(spark, sample_tables, out_dir):
    expected = simulate_notifications(
        values_of(read_table(spark, sample_tables, "alert_firings"), *FIRING_COLUMNS)
    )
    assert (
        values_of(
            alerts.route_alert_notifications(spark, sample_tables, out_dir),
            *NOTIFICATION_COLUMNS,
        )
        == expected
    )
    chat_df = spark.read.parquet(f"{out_dir}/notices/version=0/outbox=chat")
    assert values_of(chat_df, *NOTIFICATION_COLUMNS) == [
        row for row in expected if row[2] == "chat"
    ]
    for row in collect_rows(chat_df):
        assert json.loads(row["payload"])["title"] == row["title"]
        assert row["title"].startswith(
            f"{'Firing' if row['firing'] else 'Resolved'}: {row['alert_name']}"
        )


def test_rule_noise_counts_firings_and_notifications_per_rule(spark, awkward_tables):
    fired_alerts = run_sql(alerts_sql.EVALUATE_ALERT_RULES, awkward_tables)
    firings = values_of(fired_alerts, *FIRING_COLUMNS[:4], "fired_at", "resolved_at")
    notifications = simulate_notifications(firings)
    counts = {
        "firings": Counter(firing[0] for firing in firings),
        "still_firing": Counter(firing[0] for firing in firings if firing[5] is None),
        "notices": Counter(notification[0] for notification in notifications),
        "mails": Counter(
            notification[0]
            for notification in notifications
            if notification[2] != "chat"
        ),
    }
    expected = [
        {"alert_name": name}
        | {column: per_rule[name] for column, per_rule in counts.items()}
        for name, *_ in sorted(awkward.TABLES["alert_rules"])
    ]
    assert counts["mails"]
    assert (
        collect_rows(alerts.alert_rule_noise(spark, awkward_tables), "alert_name")
        == expected
    )


@pytest.mark.parametrize("window_sec", [7, 100, 86_400])
def test_rules_support_arbitrary_lookback_windows(spark, data_dir, window_sec):
    add_file(
        data_dir,
        "alert_rules",
        [(*rule[:4], window_sec, *rule[5:]) for rule in awkward.TABLES["alert_rules"]],
    )
    add_file(data_dir, "metric_samples", awkward.TABLES["metric_samples"][::7])
    assert_same_rows(
        alerts.alert_rule_values(spark, data_dir),
        run_sql(alerts_sql.ALERT_RULE_VALUES, data_dir),
    )
