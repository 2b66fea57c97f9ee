"""Verify that jobs which write output can be rerun safely on the same or additional data."""

from pathlib import Path

import pytest

from tests import awkward
from tests.support import (
    add_file,
    assert_same_rows,
    at,
    get_expected_sql,
    read_output,
    collect_rows,
    run_sql,
    values_of,
)
from vitalstream.catalog import JOBS
from vitalstream.plans import (
    customers,
    quality_history,
    quality_history_sql,
    readings,
    reports,
    validation,
)
from vitalstream.sources.inputs import read_table
from vitalstream.sources.workspace import Workspace


@pytest.mark.parametrize(
    "name",
    [
        "daily_report",
        "record_run_metrics",
        "validate_readings",
        "publish_and_ingest_run",
    ],
)
def test_rerun_is_idempotent(spark, awkward_tables, out_dir, name):
    first_run = collect_rows(JOBS[name](spark, awkward_tables, out_dir))
    assert_same_rows(JOBS[name](spark, awkward_tables, out_dir), first_run)


def test_dead_letter_replay_recovers_quality_only_rejects_and_is_idempotent(
    spark, awkward_tables, out_dir
):
    first_run = collect_rows(
        JOBS["dead_letter_round_trip"](spark, awkward_tables, out_dir)
    )
    written_files = set(Path(out_dir).rglob("*.parquet"))
    assert_same_rows(
        JOBS["dead_letter_round_trip"](spark, awkward_tables, out_dir), first_run
    )
    assert set(Path(out_dir).rglob("*.parquet")) == written_files
    routed_rows = collect_rows(
        run_sql(get_expected_sql(JOBS["ingest_fail_open"]), awkward_tables)
    )
    fail_open_rows = [row for row in routed_rows if row["route"] == "stored"]
    stored_df = read_output(spark, out_dir, "stored_readings")
    assert values_of(stored_df, "reading_ts", "anomaly_type") == values_of(
        fail_open_rows, "reading_ts", "anomaly_type"
    )


def test_daily_report_overwrites_day_when_new_data_arrives(spark, data_dir, out_dir):
    cutoff_sec = 11 * 3600
    add_file(data_dir, "dead_letters", [])
    for seconds in [(0,), (cutoff_sec - 0.000001, cutoff_sec)]:
        stored_rows = [
            (0, "CUST-001", 70, at(0), False, None, at(second)) for second in seconds
        ]
        add_file(data_dir, "stored_readings", stored_rows)
        report_df = reports.daily_report(spark, data_dir, out_dir)
    assert [
        (day.day, count)
        for day, count in values_of(report_df, "report_day", "readings")
    ] == [(5, 2), (6, 1)]


@pytest.mark.parametrize(
    ("name", "key"),
    [("daily_report", "report_day"), ("quality_report_weekly", "iso_week")],
)
def test_report_since_includes_full_first_period_and_excludes_earlier_ones(
    spark, awkward_tables, name, key
):
    since = at(8 * 86400)
    first_period = {"report_day": since.date(), "iso_week": since.isocalendar().week}[
        key
    ]
    all_rows = collect_rows(run_sql(get_expected_sql(JOBS[name]), awkward_tables))
    expected = [row for row in all_rows if row[key] >= first_period]
    assert 0 < len(expected) < len(all_rows)
    assert_same_rows(JOBS[name](spark, awkward_tables, since=since), expected)


def test_device_failure_spanning_cutoff_counts_in_later_day(spark, data_dir):
    cutoff_sec = 11 * 3600
    add_file(data_dir, "dead_letters", [])
    add_file(
        data_dir,
        "stored_readings",
        [
            (1, "CUST-001", 70, at(cutoff_sec - 120)),
            (2, "CUST-001", 70, at(cutoff_sec + 60)),
        ],
    )
    report_df = reports.daily_report(spark, data_dir, since=at(cutoff_sec + 7200))
    assert values_of(report_df, "readings", "device_failures") == [(1, 1)]


def test_incremental_load_preserves_existing_rows_and_unique_ids(
    spark, data_dir, out_dir
):
    arrivals = awkward.TABLES["incoming_readings"]
    for name in ("stored_readings", "customer_profiles"):
        add_file(data_dir, name, awkward.TABLES[name])
    for chunk in (arrivals[::2], arrivals[1::2], []):
        add_file(data_dir, "incoming_readings", chunk)
        appended_df = validation.store_readings(spark, data_dir, out_dir)

    stored_df = read_output(spark, out_dir, "stored_readings")
    initial_df = read_table(spark, data_dir, "stored_readings")
    assert_same_rows(stored_df.where("load = 'initial'"), initial_df)
    assert (
        stored_df.select("reading_id").distinct().count()
        == stored_df.count()
        == initial_df.count() + appended_df.count()
    )
    assert appended_df.count() + read_output(
        spark, out_dir, "refused_readings"
    ).count() == len(arrivals)


def test_reprocessing_signups_inserts_no_customers(spark, awkward_tables, out_dir):
    first_run = collect_rows(
        customers.register_customers(spark, awkward_tables, out_dir)
    )
    assert any(row["inserted"] for row in first_run)
    rerun_df = customers.register_customers(spark, awkward_tables, out_dir)
    assert_same_rows(rerun_df, [row | {"inserted": False} for row in first_run])
    rejected_ids = values_of(
        Workspace(spark, out_dir).versioned("refused_signups").read(), "signup_id"
    )
    assert len(rejected_ids) == len(set(rejected_ids)) > 0


@pytest.mark.parametrize("in_place", [False, True])
def test_retention_preserves_lifetime_totals(
    spark, awkward_tables, data_dir, out_dir, in_place
):
    snapshots = awkward.TABLES["quality_history"]
    backfilled = snapshots[:50]
    retention_dir = data_dir if in_place else out_dir
    for chunk in (snapshots[50:200], snapshots[200:] + backfilled, []):
        add_file(data_dir, "quality_history", chunk)
        summary = collect_rows(
            quality_history.quality_history_retention(spark, data_dir, retention_dir)
        )
    assert any(day["expired"] for day in summary)
    assert Workspace(spark, retention_dir).versioned("quality_history").versions() == [
        0,
        1,
    ]
    assert_same_rows(
        summary, run_sql(quality_history_sql.QUALITY_HISTORY_RETENTION, awkward_tables)
    )
    report_df = quality_history.quality_status_report(spark, retention_dir, out_dir)
    assert_same_rows(
        report_df, run_sql(quality_history_sql.QUALITY_STATUS_REPORT, awkward_tables)
    )
    (report_file,) = Path(out_dir).glob("quality_status/*/part-*")
    assert f"Batches         {len(snapshots)}\n" in report_file.read_text()


def test_later_run_scores_with_saved_baselines(
    spark, awkward_tables, data_dir, out_dir
):
    readings.personal_baseline_outliers(spark, awkward_tables, out_dir)
    customer_rates = [
        (awkward.HOT_CUSTOMER_ID, 90),
        (awkward.HOT_CUSTOMER_ID, 299),
        ("CUST-404", 299),
    ]
    add_file(
        data_dir,
        "stored_readings",
        [(n, *customer_rate, at(0)) for n, customer_rate in enumerate(customer_rates)],
    )
    outliers_df = readings.personal_baseline_outliers(
        spark, data_dir, model_dir=out_dir
    )
    assert values_of(outliers_df, "reading_id", "personal") == [(1, True), (2, False)]


def test_dashboard_refresh_writes_every_panel(spark, awkward_tables, out_dir):
    readings.dashboard_refresh(spark, awkward_tables, out_dir)

    def read_panel(name: str):
        return Workspace(spark, out_dir).versioned(f"panel_{name}").read()

    assert_same_rows(
        read_panel("newest_readings"),
        readings.newest_readings(spark, awkward_tables, 50),
    )
    assert_same_rows(
        read_panel("newest_anomalies"),
        readings.recent_anomalies(spark, awkward_tables, 30),
    )
    assert_same_rows(
        read_panel("customer_summary"), readings.customer_summary(spark, awkward_tables)
    )
    assert (
        read_panel("customer_charts")
        .where(f"customer_id = '{awkward.HOT_CUSTOMER_ID}'")
        .count()
        == 200
    )
