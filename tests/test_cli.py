"""Test the CLI, settings overrides and SQL views."""

import os
import re
import signal
import threading
import time
from pathlib import Path

import pytest

from tests import awkward
from tests.support import read_output, values_of
from vitalstream import DEFAULTS, Settings
from vitalstream.catalog import JOBS
from vitalstream.cli import MODES, build_parser, main

pytestmark = pytest.mark.usefixtures("spark", "session_zone_restored")


@pytest.fixture
def session_zone_restored(configure):
    """Restore the time zone after each test, since the CLI reuses the test SparkSession and sets it."""
    configure("spark.sql.session.timeZone", "UTC")


def test_every_mode_and_job_has_a_subcommand():
    parser = build_parser()
    help_text = parser.format_help()
    for name in [*MODES, *JOBS]:
        assert name in help_text
        assert parser.parse_args([name, "--data", "tables"]).data == "tables"


def test_every_job_is_documented():
    jobs_doc = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    assert sorted(re.findall(r"^\| `(\w+)` \|", jobs_doc, re.MULTILINE)) == sorted(JOBS)


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["data_span", "--out", "tables"], "unrecognized arguments"),
        (["consumer", "--set", "low_rate"], "is not NAME=VALUE"),
        (["consumer", "--set", "pulse=1"], "unknown setting"),
        (["consumer", "--set", "quality_enabled=maybe"], "takes a value of type bool"),
        (["consumer", "--set", "low_rate=200"], "exceeds its upper limit"),
    ],
)
def test_rejects_invalid_arguments_before_running(capsys, arguments, complaint):
    with pytest.raises(SystemExit):
        main([*arguments, "--data", "tables"])
    assert complaint in capsys.readouterr().err


def test_reports_missing_table_without_traceback(capsys, data_dir):
    with pytest.raises(SystemExit):
        main(["data_span", "--data", data_dir])
    assert "stored_readings.parquet" in capsys.readouterr().err


def test_settings_are_parsed_to_declared_types():
    overrides = Settings.named_in(
        {
            "VITALSTREAM_LOW_RATE": "0",
            "VITALSTREAM_QUALITY_ENABLED": "False",
            "HIGH_RATE": "1",
        }
    )
    assert DEFAULTS.overridden(overrides) == Settings(low_rate=0, quality_enabled=False)


def test_cli_option_overrides_environment_variable(
    spark, awkward_tables, out_dir, monkeypatch
):
    monkeypatch.setenv("VITALSTREAM_LOW_RATE", "0")
    monkeypatch.setenv("VITALSTREAM_HIGH_RATE", "100")
    main(
        [
            "validator_stats",
            "--data",
            awkward_tables,
            "--set",
            "high_rate=300",
            "--save",
            out_dir,
            "--format",
            "json",
        ]
    )
    assert values_of(spark.read.json(out_dir), "anomalies_detected") == [(0,)]


def test_modes_run_end_to_end_in_shared_directory(
    spark, awkward_tables, out_dir, capsys
):
    for mode in ("register_customers", "producer"):
        main([mode, "--data", awkward_tables, "--out", out_dir])
    for mode in ("consumer", "dlq-retry", "quality-report"):
        main([mode, "--data", out_dir, "--out", out_dir])
    output = capsys.readouterr().out
    assert all(
        text in output for text in ("dq_validation", "success", "Data quality status")
    )
    publishable_count = sum(
        row["customer_id"] is not None for row in awkward.TABLES["incoming_readings"]
    )
    stored_count, requeued_count = (
        read_output(spark, out_dir, name).count()
        for name in ("stored_readings", "requeued_letters")
    )
    assert stored_count + requeued_count == publishable_count


def test_sigterm_stops_follow_mode_and_prints_summary(awkward_tables, out_dir, capsys):
    stop_event = threading.Event()

    def send_sigterm_during_first_batch() -> None:
        while not stop_event.is_set():
            if Path(out_dir, "consumer_journal.parquet").exists():
                return os.kill(os.getpid(), signal.SIGTERM)
            time.sleep(0.05)

    threading.Thread(target=send_sigterm_during_first_batch).start()
    try:
        main(["full", "--data", awkward_tables, "--out", out_dir, "--follow", "0.2"])
    finally:
        stop_event.set()
    header, values = (
        line.strip("|").split("|")
        for line in capsys.readouterr().out.splitlines()
        if "|" in line
    )
    summary = {name.strip(): int(value) for name, value in zip(header, values)}
    assert summary["published"] == summary["consumed"] + summary["undecodable"] > 0


def test_sql_command_queries_tables_and_views(awkward_tables, capsys):
    query = """SELECT concat('readings: ', sum(total_readings)) AS text
        FROM customer_summary JOIN latest_readings USING (customer_id) JOIN customer_profiles USING (customer_id)"""
    main(["sql", query, "--data", awkward_tables])
    expected_count = sum(
        row[1] in awkward.REGISTERED_CUSTOMER_IDS
        for row in awkward.TABLES["stored_readings"]
    )
    assert capsys.readouterr().out == f"readings: {expected_count}\n"


def test_sql_command_reads_latest_version_of_saved_table(
    awkward_tables, out_dir, capsys
):
    for high_rate in (150, 300):
        main(
            [
                "validate_readings",
                "--data",
                awkward_tables,
                "--out",
                out_dir,
                "--set",
                f"high_rate={high_rate}",
            ]
        )
    capsys.readouterr()
    main(
        [
            "sql",
            "SELECT DISTINCT anomaly_type AS text FROM validated_readings WHERE is_anomaly",
            "--data",
            out_dir,
        ]
    )
    assert capsys.readouterr().out == "LOW\n"
