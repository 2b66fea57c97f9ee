"""Run every job on three datasets and compare its output with its reference SQL, where defined."""

from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_same_rows, get_expected_sql, run_sql
from vitalstream.catalog import JOBS

# Disable auto-broadcast for the edge-case tables so they use the same join strategies as large tables.
BROADCAST_LIMITS = {
    "sample_tables": "10MB",
    "awkward_tables": "-1",
    "empty_tables": "10MB",
}
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
    "MapInArrow",
)

# In these jobs each decision depends on earlier ones, so they run NumPy over Arrow batches.
SEQUENTIAL_JOBS = {
    "alert_messages",
    "alert_rule_noise",
    "device_monitor_stream",
    "monitored_ingest_stream",
    "route_alert_notifications",
}


@pytest.fixture(scope="module")
def runs(request, spark):
    """Run the selected jobs concurrently, since on tables this small each spends most of its time waiting."""
    plans = defaultdict(str)

    def record_plan(df) -> None:
        plans[df.sparkSession.conf.get("test.run", None)] += (
            df._jdf.queryExecution().executedPlan().toString()
        )

    def run_job(name: str, data_dir: str, broadcast_threshold: str):
        """Return a job's result and the physical plans of that result and of every write and checkpoint."""
        session = spark.newSession()
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_threshold)
        session.conf.set("test.run", name + data_dir)
        result_df = JOBS[name](session, data_dir)
        record_plan(result_df)
        return result_df.toArrow(), plans.pop(name + data_dir)

    patch = pytest.MonkeyPatch()
    dataframe_cls = type(spark.range(0))
    original_write = dataframe_cls.write.fget
    original_checkpoint = dataframe_cls.checkpoint
    patch.setattr(
        dataframe_cls,
        "write",
        property(lambda df: record_plan(df) or original_write(df)),
    )
    patch.setattr(
        dataframe_cls,
        "checkpoint",
        lambda df: record_plan(df) or original_checkpoint(df),
    )
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["tables"], case["name"]): pool.submit(
            run_job,
            case["name"],
            request.getfixturevalue(case["tables"]),
            BROADCAST_LIMITS[case["tables"]],
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)
    patch.undo()


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("tables", BROADCAST_LIMITS)
def test_job(request, runs, tables, name):
    actual, plan = runs[tables, name].result()
    allowed_operators = {"MapInArrow"} if name in SEQUENTIAL_JOBS else set()
    assert {
        operator for operator in UNSCALABLE_OPERATORS if operator in plan
    } <= allowed_operators
    if sql := get_expected_sql(JOBS[name]):
        assert_same_rows(actual, run_sql(sql, request.getfixturevalue(tables)))
