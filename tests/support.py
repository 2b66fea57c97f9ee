"""Helpers for building small tables and comparing results."""

import importlib
import importlib.util
import math
from contextlib import redirect_stdout
from datetime import UTC, datetime, timedelta
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vitalstream.plans import ingestion_sql, quality_sql, validation_sql
from vitalstream.schemas import TABLE_SCHEMAS
from vitalstream.streaming import monitor_sql

# Noon on a Monday, aligned to every interval of up to an hour that the jobs use.
NOON = datetime(2026, 1, 5, 12)

# The reference SQL for these jobs covers every column except free text, JSON formatting and generated IDs.
PARTIAL_REFERENCE_SQL = {
    "alert_messages": monitor_sql.ALERT_HEADERS,
    "dead_letter_envelopes": ingestion_sql.UNDECODABLE_MESSAGES,
    "publish_readings": ingestion_sql.PUBLISHED_FIELDS,
    "quality_dead_letters": quality_sql.REJECTED_READINGS,
    "quality_row_failures": quality_sql.FAILURES_PER_ROW,
    "store_readings": validation_sql.APPENDED_READINGS,
}


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after NOON. All test timestamps are timezone-naive UTC."""
    return NOON + timedelta(seconds=seconds)


def get_expected_sql(job) -> str | None:
    """Return the reference SQL constant named after the job in its ``_sql`` module, or its partial SQL, if any."""
    module_name = f"{job.__module__}_sql"
    reference_sql = importlib.util.find_spec(module_name) and getattr(
        importlib.import_module(module_name), job.__name__.upper(), None
    )
    return reference_sql or PARTIAL_REFERENCE_SQL.get(job.__name__)


def run_sql(sql: str, data_dir) -> pa.Table:
    """Run a DuckDB query with each table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                file_pattern = path / "**" / "*.parquet" if path.is_dir() else path
                connection.sql(
                    f"CREATE VIEW {name} AS FROM read_parquet('{file_pattern}', hive_partitioning = false)"
                )
        return connection.sql(sql).to_arrow_table()


def arrow_table(schema: str, rows) -> pa.Table:
    """Build an Arrow table from dicts or tuples. ``schema`` is a DDL string or a table name."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(TABLE_SCHEMAS.get(schema, schema))
    )
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def frame(spark, schema: str, rows) -> DataFrame:
    """Build a DataFrame from the same schema and row formats as :func:`arrow_table`."""
    return spark.createDataFrame(arrow_table(schema, rows))


def add_file(data_dir, table_name: str, rows) -> None:
    """Append a Parquet file to a table so that a streaming query picks it up as new input."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    table = rows if isinstance(rows, pa.Table) else arrow_table(table_name, rows)
    temp_path = table_dir / ".incomplete"
    pq.write_table(table, temp_path)
    temp_path.rename(
        table_dir / f"part-{len(list(table_dir.glob('part-*'))):04d}.parquet"
    )


def evaluate_expression(spark, expression: str, schema: str, rows) -> list:
    """Evaluate a SQL expression for each row and return the results in input order."""
    return [
        row["result"]
        for row in collect_rows(
            frame(spark, schema, rows).selectExpr(f"{expression} AS result")
        )
    ]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain("formatted")``."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def with_row_counter(df: DataFrame, accumulator) -> DataFrame:
    """Return the same rows, adding the row count to ``accumulator`` each time they are read."""

    def count_rows(batches):
        for batch in batches:
            accumulator.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema)


def read_output(spark, out_dir, table_name: str) -> DataFrame:
    """Read an append-only output table as plain Parquet, as an external reader would."""
    return spark.read.parquet(f"{out_dir}/{table_name}.parquet")


def remove_last_commit(out_dir) -> None:
    """Delete each stream's latest checkpoint commit to simulate a crash just before it was written."""
    for commits_dir in Path(out_dir).glob("_progress/*/commits"):
        last_batch_id = max(
            (path.name for path in commits_dir.iterdir() if path.name.isdigit()),
            key=int,
        )
        (commits_dir / last_batch_id).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    if isinstance(value, dict):
        return {key: _normalize_value(item) for key, item in value.items()}
    return (
        [_normalize_value(item) for item in value] if isinstance(value, list) else value
    )


def collect_rows(result, *sort_columns: str) -> list[dict]:
    """Convert a DataFrame, Arrow table or list of dicts to plain dicts sorted by ``sort_columns``."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    rows = _normalize_value(result if isinstance(result, list) else result.to_pylist())
    return sorted(
        rows,
        key=lambda row: [(row[name] is not None, row[name]) for name in sort_columns],
    )


def values_of(result, *columns: str) -> list[tuple]:
    """Return the values of the given columns as a sorted list of tuples."""
    if isinstance(result, DataFrame):
        result = result.selectExpr(*columns)
    return [
        tuple(row[name] for name in columns) for row in collect_rows(result, *columns)
    ]


def _sort_key(row: dict):
    non_float_values = [
        repr(value) for value in row.values() if not isinstance(value, float)
    ]
    return non_float_values, [
        f"{value:.6e}" for value in row.values() if isinstance(value, float)
    ]


def _same(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return (
            math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
            or math.isnan(left)
            and math.isnan(right)
        )
    return type(left) is type(right) and left == right


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match on the expected columns, ignoring row order and floating-point rounding error."""
    expected_rows = sorted(collect_rows(expected), key=_sort_key)
    actual_rows = collect_rows(actual)
    if expected_rows:
        actual_rows = sorted(
            ({name: row[name] for name in expected_rows[0]} for row in actual_rows),
            key=_sort_key,
        )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_same, actual_row.values(), expected_row.values())
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"
