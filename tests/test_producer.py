"""Verify that the end-to-end run reports offered and published counts without rescanning the readings."""

import pytest

from tests import awkward
from tests.support import (
    add_file,
    at,
    with_row_counter,
    frame,
    get_physical_plan,
    values_of,
)
from vitalstream.plans.ingestion import publish_arrivals, publish_and_ingest_run
from vitalstream.sources.journal import LoadId
from vitalstream.sources.workspace import Workspace


def make_arrival(
    arrival_id: int,
    customer_id: str | None = awkward.HOT_CUSTOMER_ID,
    rate: float | None = 70.0,
) -> tuple:
    """Build a synthetic reading received ``arrival_id`` seconds after noon."""
    return (
        arrival_id,
        1,
        customer_id,
        rate,
        at(arrival_id).isoformat(),
        False,
        None,
        at(arrival_id),
    )


def test_counts_and_time_range_of_publishable_readings_use_single_pass(spark, out_dir):
    rows = [
        make_arrival(0, None),
        make_arrival(1),
        make_arrival(3),
        make_arrival(9, None),
    ]
    workspace = Workspace(spark, out_dir)
    rows_read = spark.sparkContext.accumulator(0)
    publish_arrivals(
        workspace, with_row_counter(frame(spark, "incoming_readings", rows), rows_read)
    )
    # The other two passes sample and shuffle the readings to sort them into topic order.
    assert rows_read.value == 3 * len(rows)
    (load,) = map(LoadId.parse, workspace.appended("reading_messages").loads())
    assert load.last - load.first == 2


@pytest.mark.parametrize(
    ("rows", "messages"),
    [
        ([], 0),
        ([make_arrival(1, None)], 0),
        (
            [
                make_arrival(1),
                make_arrival(1),
                make_arrival(2, ""),
                make_arrival(3, None),
                make_arrival(4, rate=None),
            ],
            4,
        ),
        ([(None, None, awkward.HOT_CUSTOMER_ID)], 1),
    ],
    ids=["empty", "unsendable", "repeated and odd", "no id or time"],
)
def test_published_count_matches_topic_message_count(spark, out_dir, rows, messages):
    result = publish_arrivals(
        Workspace(spark, out_dir), frame(spark, "incoming_readings", rows)
    )
    assert tuple(spark.range(1).select(result.offered, result.published).first()) == (
        len(rows),
        messages,
    )
    assert result.topic.count() == messages


def test_summary_scans_topic_only_if_previous_runs_wrote_to_it(
    spark, data_dir, out_dir
):
    count_columns = ("offered", "published", "undecodable", "stored")
    add_file(data_dir, "customer_profiles", awkward.TABLES["customer_profiles"])
    add_file(
        data_dir,
        "incoming_readings",
        [make_arrival(1), make_arrival(2, None), make_arrival(3, rate=None)],
    )
    summary_df = publish_and_ingest_run(spark, data_dir, out_dir)
    assert "Subqueries" not in get_physical_plan(summary_df)
    assert values_of(summary_df, *count_columns) == [(3, 2, 1, 1)]
    add_file(data_dir, "incoming_readings", [make_arrival(1), make_arrival(4)])
    assert values_of(
        publish_and_ingest_run(spark, data_dir, out_dir), *count_columns
    ) == [(5, 3, 1, 2)]
