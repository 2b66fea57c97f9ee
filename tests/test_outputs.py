"""Tests for output tables, the processed record log and the shared checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from tests.support import add_file, at, frame, values_of
from vitalstream.sources import outputs
from vitalstream.sources.folders import materialize, get_shared_dir
from vitalstream.sources.inputs import read_table, stream_table
from vitalstream.sources.journal import ProcessedRecordLog
from vitalstream.sources.outputs import PartitionSpec
from vitalstream.sources.workspace import Workspace
from vitalstream.streaming.runner import write_append_stream

SCHEMA = "key string, n int"


@pytest.fixture
def workspace(spark, out_dir) -> Workspace:
    return Workspace(spark, out_dir)


def test_append_is_idempotent_per_load(spark, workspace):
    table = workspace.appended("things", SCHEMA)
    assert table.read().count() == 0
    for load_name, n in [("first", 1), ("first", 2), ("second", 3)]:
        table.append(frame(spark, SCHEMA, [("a", n)]), load_name)
    assert values_of(table.read(), "n") == [(1,), (3,)]


def test_append_rejects_table_of_unpartitioned_files(spark, workspace, out_dir):
    add_file(out_dir, "customer_profiles", [("CUST-001", "Ada", 36, None)])
    with pytest.raises(FileExistsError, match="another output folder"):
        workspace.appended("customer_profiles").append(
            frame(spark, "customer_profiles", []), "load"
        )


def test_failed_write_leaves_no_partial_data(spark, workspace):
    table = workspace.appended("things", "id bigint")
    with pytest.raises(PySparkException):
        table.append(
            spark.range(0, 80, 1, 8).where("assert_true(id < 79) IS NULL"), "load"
        )
    assert (table.loads(), table.read().count()) == ([], 0)
    table.append(spark.range(3), "load")
    assert spark.read.parquet(table.folder.path).count() == 3


def test_save_with_keys_upserts_rows(spark, workspace):
    workspace.save("report", frame(spark, SCHEMA, [("a", 1), ("b", 1)]), keys=["key"])
    saved_df = workspace.save(
        "report", frame(spark, SCHEMA, [("b", 2), ("c", 2)]), keys=["key"]
    )
    assert values_of(saved_df, "key", "n") == [("a", 1), ("b", 2), ("c", 2)]


def test_new_version_overwrites_only_affected_partitions(spark, workspace):
    table = workspace.versioned("things", SCHEMA, PartitionSpec("part", "key"))
    table.replace(frame(spark, SCHEMA, [("a", 1), ("b", 1), ("c", 1)]))
    table.replace(frame(spark, SCHEMA, [("b", 2)]), partitions=["c"])
    assert values_of(table.read(), "key", "n") == [("a", 1), ("b", 2)]
    assert values_of(
        table.read(before=1, partitions="bc".__contains__), "key", "n"
    ) == [("b", 1), ("c", 1)]
    with pytest.raises(RuntimeError, match="ahead of the recorded progress"):
        table.replace(frame(spark, SCHEMA, []), version=0)


def test_cleanup_deletes_only_superseded_partitions_from_current_run(
    spark, workspace, out_dir, monkeypatch
):
    monkeypatch.setattr(outputs, "KEPT_VERSIONS", 2)
    workspace.versioned("things", SCHEMA, PartitionSpec("part", "key")).replace(
        frame(spark, SCHEMA, [("a", 0)])
    )
    table = workspace.versioned("things", SCHEMA, PartitionSpec("part", "key"))
    for rows in ([("a", 1), ("b", 1)], [("a", 2)], [("a", 3)], [("a", 4)]):
        table.replace(frame(spark, SCHEMA, rows))
    remaining = sorted(
        f"{path.parent.name[-1]}{path.name[-1]}"
        for path in Path(out_dir).glob("things/version=*/part=*")
    )
    assert remaining == ["0a", "1b", "3a", "4a"]
    assert values_of(
        workspace.versioned("things", SCHEMA, table.split).read(), "key", "n"
    ) == [("a", 4), ("b", 1)]


def test_record_log_deduplicates_against_overlapping_loads_only(spark, workspace):
    def make_records(*seconds: int):
        return frame(
            spark,
            "id int, at timestamp",
            [(second, at(second + 0.5)) for second in seconds],
        )

    def open_log() -> ProcessedRecordLog:
        return ProcessedRecordLog(workspace.appended("journal"), "job", ["id"], "at")

    for seconds in [(0, 10), (500, 510)]:
        record_log = open_log()
        record_log.record(*record_log.unseen(make_records(*seconds)))
    assert open_log().unseen(make_records(10, 500)) is None
    new_df, load = open_log().unseen(make_records(510, 511))
    assert (values_of(new_df, "id"), load.number) == ([(511,)], 3)
    assert {Path(file).parent.name for file in new_df.inputFiles()} == {
        f"load={record_log.loads[1].name}"
    }


def test_batch_and_stream_readers_support_json_lines(spark, workspace, data_dir):
    Path(data_dir).mkdir()
    line = '{"customer_id": "CUST-001", "customer_name": "Ada", "created_at": "2026-01-05T12:00:00", "hat": 1}\n'
    Path(data_dir, "customer_profiles.json").write_text(line)
    streamed_df = write_append_stream(
        stream_table(spark, data_dir, "customer_profiles"), workspace, "copy"
    )
    for df in (read_table(spark, data_dir, "customer_profiles"), streamed_df):
        assert values_of(df, *df.columns) == [("CUST-001", "Ada", None, at(0))]


def test_intermediate_data_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    df = materialize(spark.range(3))
    assert set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
    assert df.count() == 3
    assert Path(Workspace(spark).folder.path).parent == checkpoint_dir


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
