"""Compaction preserves all rows and replay protection, and table repair is idempotent."""

import pytest

from tests import awkward
from tests.support import assert_same_rows, at, frame, read_output, values_of
from vitalstream.plans.upkeep import compact_readings_table, repair_stored_readings
from vitalstream.sources.compaction import get_expired_loads
from vitalstream.sources.inputs import read_table
from vitalstream.sources.outputs import VersionedTable
from vitalstream.sources.reading_store import ReadingStore
from vitalstream.sources.workspace import Workspace

SECONDS_PER_DAY = 86400


def test_in_place_compaction_preserves_rows_and_replay_protection(
    spark, out_dir, monkeypatch
):
    def get_table():
        return ReadingStore(Workspace(spark, out_dir)).readings

    def append_load(load_number: int, measured_sec: int, stored_sec: int) -> None:
        row = (
            load_number,
            "CUST-001",
            70,
            at(measured_sec),
            None,
            None,
            at(stored_sec),
        )
        get_table().append(
            frame(spark, "stored_readings", [row, row]), f"consumer_{load_number}"
        )

    def compact_and_get_counts() -> list[tuple]:
        result_df = compact_readings_table(spark, out_dir, out_dir)
        return [
            row[1:]
            for row in values_of(
                result_df,
                "reading_day",
                "loads_merged",
                "compacted_rows",
                "recent_rows",
            )
        ]

    def raise_storage_error(*_):
        raise OSError("the storage is away")

    for load_number, offsets_sec in enumerate([(0, 0), (5, 10), (20, SECONDS_PER_DAY)]):
        append_load(load_number, *offsets_sec)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(VersionedTable, "replace", raise_storage_error)
        compact_and_get_counts()
    assert read_table(spark, out_dir, "stored_readings").count() == 6

    assert compact_and_get_counts() == compact_and_get_counts() == [(2, 4, 2)]
    assert get_table().parts.versions() == [0]
    append_load(3, 2 * SECONDS_PER_DAY, 2 * SECONDS_PER_DAY)
    assert compact_and_get_counts() == [(3, 6, 0), (0, 0, 2)]
    assert_same_rows(
        read_output(spark, out_dir, "stored_readings"),
        read_table(spark, out_dir, "stored_readings"),
    )

    assert get_expired_loads(get_table()) == ["consumer_0", "consumer_1", "consumer_2"]
    (get_table().folder / "load=consumer_1").delete()
    append_load(1, 5, 10)
    assert values_of(read_table(spark, out_dir, "stored_readings"), "reading_id") == [
        (i // 2,) for i in range(8)
    ]


def test_repair_is_idempotent(spark, awkward_tables, out_dir):
    first_run_df = repair_stored_readings(spark, awkward_tables, out_dir)
    assert first_run_df.selectExpr("sum(copies_removed + 1)").first()[0] == len(
        awkward.TABLES["stored_readings"]
    )
    second_run_df = repair_stored_readings(spark, out_dir)
    expected_df = first_run_df.selectExpr(
        "* EXCEPT (copies_removed, reflagged)",
        "0L AS copies_removed",
        "false AS reflagged",
    )
    assert_same_rows(second_run_df, expected_df)
