"""Streams end with the same tables however their input is cut, and across restarts and replayed batches."""

import threading
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime, timedelta
from itertools import pairwise
from random import Random

import pytest

from tests import awkward
from tests.support import (
    add_file,
    assert_same_rows,
    at,
    get_expected_sql,
    remove_last_commit,
    read_output,
    run_sql,
    values_of,
)
from vitalstream import Settings
from vitalstream.sources import inputs, live_table
from vitalstream.sources.workspace import Workspace
from vitalstream.streaming import dedupe, monitor, status, views
from vitalstream.streaming.runner import STEPS_PER_BATCH, Pace

INPUT_TABLES = {
    monitor.device_monitor_stream: "incoming_readings",
    monitor.alert_messages: "incoming_readings",
    status.device_status_stream: "incoming_readings",
    dedupe.dedupe_readings_stream: "incoming_readings",
    views.hourly_heart_rate_stream: "stored_readings",
    views.latest_reading_upsert_stream: "stored_readings",
    views.anomaly_feed_stream: "stored_readings",
    views.device_sessions_stream: "stored_readings",
    views.dlq_accumulation_stream: "dead_letters",
}


def split_input_batches(job) -> list[list]:
    """A job's input in pieces, one of them empty. Arrivals are also cut between two that tie on a check."""
    rows = awkward.TABLES[INPUT_TABLES[job]]
    if INPUT_TABLES[job] != "incoming_readings":
        shuffled = Random(8).sample(rows, len(rows))
        return [shuffled[:200], [], shuffled[200:203], shuffled[203:]]
    times = [row["received_at"] for row in rows]
    on_checks = (
        n for n in range(100, 400) if not (times[n] - at(0)) % timedelta(seconds=15)
    )
    tie = next(n for n in on_checks if times[n - 1] == times[n])
    return [
        rows[start:end] for start, end in pairwise([0, tie, 600, 600, 603, len(rows)])
    ]


@pytest.fixture(scope="module")
def piecewise_runs(spark, tmp_path_factory):
    """Each stream is started anew for every piece, and each start has to replay the batch before."""

    def run(job, folder):
        data_dir = str(folder / "data")
        out_dir = str(folder / "out")
        add_file(data_dir, "customer_profiles", awkward.TABLES["customer_profiles"])
        for piece in split_input_batches(job):
            remove_last_commit(out_dir)
            add_file(data_dir, INPUT_TABLES[job], piece)
            result = job(spark.newSession(), data_dir, out_dir)
        return result.toArrow()

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(
        len(INPUT_TABLES)
    ) as pool:
        patch.setattr(live_table, "MAX_UNFOLDED_BATCHES", 2)
        return {
            job: pool.submit(run, job, tmp_path_factory.mktemp(job.__name__))
            for job in INPUT_TABLES
        }


@pytest.mark.parametrize("job", INPUT_TABLES, ids=lambda job: job.__name__)
def test_cuts_restarts_and_replays_change_nothing(piecewise_runs, awkward_tables, job):
    assert_same_rows(
        piecewise_runs[job].result(), run_sql(get_expected_sql(job), awkward_tables)
    )


def make_arrival(arrival_id: int, customer_id: str | None, second: float) -> dict:
    return {
        "arrival_id": arrival_id,
        "customer_id": customer_id,
        "heart_rate": 70,
        "received_at": at(second),
    }


def make_reading(
    reading_id: int,
    second: float,
    stored_at: float | None = None,
    customer_id: str = "CUST-001",
) -> tuple:
    return reading_id, customer_id, 70, at(second), False, None, at(stored_at or second)


def test_a_silent_device_is_reported_without_its_next_reading(spark, data_dir, out_dir):
    for row in (make_arrival(1, "CUST-001", 0), make_arrival(2, None, 121)):
        add_file(data_dir, "incoming_readings", [row])
        monitor.device_monitor_stream(spark, data_dir, out_dir)
        devices = status.device_status_stream(spark, data_dir, out_dir)
    outbox = read_output(spark, out_dir, "alert_outbox")
    sent = values_of(outbox, "event_at", "event_type", "by_email")
    assert sent == [(at(30), "delay", False), (at(120), "failure", True)]
    assert values_of(devices, "status", "failures") == [("FAILED", 1)]


def test_a_check_on_the_streams_clock_is_written_out_until_a_reading_of_that_instant_comes(
    spark, data_dir, out_dir
):
    def alerts_after(*rows: dict) -> list[tuple]:
        add_file(data_dir, "incoming_readings", rows)
        returned = values_of(
            monitor.alert_messages(spark, data_dir, out_dir),
            "customer_id",
            "event_type",
        )
        for outbox in ("alert_outbox", "alert_messages"):
            assert (
                values_of(
                    read_output(spark, out_dir, outbox), "customer_id", "event_type"
                )
                == returned
            )
        return returned

    both = [("CUST-001", "delay"), ("CUST-002", "delay")]
    assert (
        alerts_after(
            make_arrival(0, "CUST-002", 0),
            make_arrival(1, "CUST-001", 0),
            make_arrival(2, None, 30),
        )
        == both
    )
    assert alerts_after(make_arrival(3, "CUST-001", 30)) == both[1:]


def test_a_backlog_is_worked_off_in_time_order_whatever_the_order_of_its_files(
    spark, data_dir, out_dir, caplog
):
    for second in (500, 200, 0):
        add_file(
            data_dir, "incoming_readings", [make_arrival(second, "CUST-001", second)]
        )
    devices = status.device_status_stream(
        spark, data_dir, out_dir, pace=Pace(files_per_batch=1, rows_per_step=1)
    )
    assert values_of(devices, "status", "failures") == [("ACTIVE", 2)]
    assert len(status.status_table(Workspace(spark, out_dir)).changes.loads()) == 2
    assert "out of order" not in caplog.text


def test_a_small_batch_writes_only_the_devices_that_it_changes(
    spark, data_dir, out_dir
):
    fleet = [f"CUST-{number:03d}" for number in range(300)]
    for customers, second in ((fleet, 0), (fleet[:1], 1000)):
        add_file(
            data_dir,
            "incoming_readings",
            [
                make_arrival(second + n, name, second)
                for n, name in enumerate(customers)
            ],
        )
        add_file(
            data_dir,
            "incoming_readings",
            [make_arrival(second + 500, None, second + 500)],
        )
        add_file(
            data_dir,
            "stored_readings",
            [make_reading(second, second, customer_id=name) for name in customers],
        )
        for job in (
            status.device_status_stream,
            monitor.device_monitor_stream,
            views.hourly_heart_rate_stream,
        ):
            job(spark, data_dir, out_dir)
    for table in ("device_status", "monitor_tail", "hourly_heart_rate"):
        assert len(Workspace(spark, out_dir).versioned(table).versions()) == 1
        changes = spark.read.parquet(f"{out_dir}/{table}/_changes/load=*").where(
            "customer_id IS NOT NULL"
        )
        assert values_of(changes, "customer_id") == [("CUST-000",)]


def test_an_arrival_older_than_a_finished_run_is_counted_with_a_warning(
    spark, data_dir, out_dir, caplog
):
    for row in (make_arrival(1, "CUST-001", 50), make_arrival(2, "CUST-002", 10)):
        assert "out of order" not in caplog.text
        add_file(data_dir, "incoming_readings", [row])
        devices = status.device_status_stream(spark, data_dir, out_dir)
    assert "out of order by up to 40 seconds" in caplog.text
    assert values_of(devices, "customer_id", "status") == [
        ("CUST-001", "ACTIVE"),
        ("CUST-002", "DELAYED"),
    ]


def test_a_large_backlog_is_worked_off_in_several_batches(
    spark, data_dir, out_dir, monkeypatch
):
    monkeypatch.setattr(inputs, "BATCH_BYTES_PER_TASK", 1)
    for second in (0, 10):
        add_file(data_dir, "stored_readings", [make_reading(second, second)])
    assert values_of(
        views.hourly_heart_rate_stream(spark, data_dir, out_dir), "reading_count"
    ) == [(2,)]
    table = views.hourly_table(Workspace(spark, out_dir))
    assert (table.base.versions(), table.changes.loads()) == ([0], ["1"])


def test_a_late_reading_merges_two_sessions_across_midnight(spark, data_dir, out_dir):
    midnight = 12 * 3600
    add_file(
        data_dir,
        "stored_readings",
        [make_reading(1, midnight - 100), make_reading(2, midnight + 100)],
    )
    assert views.device_sessions_stream(spark, data_dir, out_dir).count() == 2
    add_file(data_dir, "stored_readings", [make_reading(3, midnight + 10)])
    merged = views.device_sessions_stream(spark, data_dir, out_dir)
    sessions = values_of(merged, "session_start", "session_end", "readings")
    assert sessions == [(at(midnight - 100), at(midnight + 100), 3)]


def test_hours_close_by_the_services_clock_and_no_reading_is_lost(
    spark, data_dir, out_dir
):
    def closed_after(*rows: tuple) -> list[tuple]:
        remove_last_commit(out_dir)
        add_file(data_dir, "stored_readings", rows)
        closed = views.closed_hours_stream(
            spark, data_dir, out_dir, Settings(max_upload_sec=600)
        )
        return values_of(closed, "hour_start", "reading_count")

    ten_years = 3650 * 86400
    assert (
        closed_after(
            make_reading(1, 10),
            make_reading(2, ten_years, stored_at=20),
            make_reading(3, 4199),
        )
        == []
    )
    assert closed_after(make_reading(4, 15, stored_at=4199)) == []
    assert closed_after(make_reading(5, 20, stored_at=4199), make_reading(6, 4200)) == [
        (at(0), 3)
    ]
    assert closed_after(make_reading(7, 30, stored_at=7000), make_reading(8, 7800)) == [
        (at(0), 3),
        (at(3600), 2),
    ]
    still_open = views.open_hours_table(Workspace(spark, out_dir)).read()
    assert values_of(still_open, "hour_start", "reading_count") == [
        (at(7200), 1),
        (at(ten_years), 1),
    ]
    assert values_of(read_output(spark, out_dir, "late_readings"), "reading_id") == [
        (7,)
    ]


def test_the_watchdog_notices_when_the_whole_fleet_falls_silent(
    spark, data_dir, out_dir, monkeypatch
):
    stop = threading.Event()
    handle = monitor.DeviceMonitor.handle

    def handle_until_alarm(self, batch, batch_id):
        handle(self, batch, batch_id)
        if batch_id == 3 * STEPS_PER_BATCH or not self.alerts().isEmpty():
            stop.set()

    monkeypatch.setattr(monitor.DeviceMonitor, "handle", handle_until_alarm)
    an_hour_ago = datetime.now(UTC) - timedelta(hours=1)
    add_file(
        data_dir,
        "incoming_readings",
        [make_arrival(1, "CUST-001", 0) | {"received_at": an_hour_ago}],
    )
    pace = Pace(interval_sec=1, stop=stop)
    alerts = monitor.device_monitor_stream(
        spark, data_dir, out_dir, Settings(watchdog_sec=60), pace
    )
    assert values_of(alerts, "event_type") == [("delay",), ("failure",)]
