"""Run streaming queries in micro-batches until all available data is processed or a stop is requested."""

import logging
import math
import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from vitalstream.sources.folders import HadoopPath
from vitalstream.sources.outputs import AppendTable, PartitionSpec
from vitalstream.sources.workspace import Workspace

log = logging.getLogger(__name__)

ROWS_PER_TASK = 2_000_000
STEPS_PER_BATCH = 10_000

_POLL_INTERVAL_SEC = 1

BatchHandler = Callable[[DataFrame, int], None]


class StopStream(Exception):
    """Raised by a batch handler to stop the query without committing the batch, so it is replayed on restart."""


@dataclass(frozen=True)
class Pace:
    """Trigger and batch size options. By default, a stream processes all available files and then terminates.

    With ``interval_sec``, it polls for new files until ``stop`` is set. Order-sensitive streams process a backlog in
    chunks of ``rows_per_step`` rows, which defaults to ``ROWS_PER_TASK`` times the number of shuffle partitions.
    """

    files_per_batch: int | None = None
    interval_sec: float | None = None
    stop: threading.Event | None = None
    rows_per_step: int | None = None

    @property
    def stopping(self) -> bool:
        return self.stop is not None and self.stop.is_set()


AVAILABLE_NOW = Pace()


def _start_query(
    writer: DataStreamWriter, checkpoint_dir: str, options: Pace
) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint_dir)
    if options.interval_sec is None:
        return writer.trigger(availableNow=True).start()
    return writer.trigger(
        processingTime=f"{int(options.interval_sec * 1000)} milliseconds"
    ).start()


def _await_termination(query: StreamingQuery, options: Pace) -> None:
    while not options.stopping and not query.awaitTermination(_POLL_INTERVAL_SEC):
        pass


def write_append_stream(
    stream_df: DataFrame,
    workspace: Workspace,
    table_name: str,
    options: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Write a stream to Spark's built-in exactly-once Parquet sink and return the resulting table."""
    table_dir = workspace.folder / table_name
    query = _start_query(
        stream_df.writeStream.format("parquet").option("path", table_dir.path),
        workspace.progress(table_name),
        options,
    )
    try:
        _await_termination(query, options)
    finally:
        query.stop()
    return workspace.spark.read.schema(stream_df.schema).parquet(table_dir.path)


def make_chunked_handler(
    handler: BatchHandler,
    order_expr: str,
    checkpoint_dir: str,
    options: Pace = AVAILABLE_NOW,
    agg_exprs: Sequence[str] = (),
) -> BatchHandler:
    """Wrap ``handler`` to process large batches in chunks, in ascending order of the integer expression ``order_expr``.

    File order may differ from row order, so batches are range-partitioned by row value, with ties in the same chunk.
    Chunk IDs increase monotonically, and a restart resumes after the last completed chunk.

    ``agg_exprs`` are evaluated in the same pass as the batch's row count. If the batch fits in a single chunk, their
    values are passed to ``handler`` as extra positional arguments.
    """

    def process_in_chunks(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        first_chunk_id = batch_id * STEPS_PER_BATCH
        staging_dir = HadoopPath(spark, checkpoint_dir) / f"steps/batch={batch_id}"
        staging_table = AppendTable(staging_dir, batch_df.schema)
        if (staging_dir / "done=all").exists():
            return
        if owns_staged_data := not staging_table.has("rows"):
            rows_per_chunk = options.rows_per_step or ROWS_PER_TASK * int(
                spark.conf.get("spark.sql.shuffle.partitions")
            )
            row_count, *agg_values = batch_df.selectExpr("count(*)", *agg_exprs).first()
            num_chunks = min(math.ceil(row_count / rows_per_chunk), STEPS_PER_BATCH)
            if num_chunks <= 1:
                handler(batch_df, first_chunk_id, *agg_values)
                return
            staging_table.split = PartitionSpec(
                "step",
                _build_chunk_index_expr(batch_df, order_expr, num_chunks),
                many_values=True,
            )
            staging_table.append(batch_df, "rows")
        for chunk_index in sorted(
            map(int, (staging_dir / "load=rows").values_of("step"))
        ):
            if not (staging_dir / f"done={chunk_index}").exists():
                if options.stopping:
                    raise StopStream("asked to stop")
                handler(
                    spark.read.schema(batch_df.schema).parquet(
                        f"{staging_dir.path}/load=rows/step={chunk_index}"
                    ),
                    first_chunk_id + chunk_index,
                )
                (staging_dir / f"done={chunk_index}").create()
        (staging_dir / "done=all").create()
        if owns_staged_data:
            (staging_dir / "load=rows").delete()

    return process_in_chunks


def _build_chunk_index_expr(df: DataFrame, order_expr: str, num_chunks: int) -> str:
    quantiles = ", ".join(f"{i / num_chunks}D" for i in range(1, num_chunks))
    (boundaries,) = df.selectExpr(
        f"percentile_approx({order_expr}, array({quantiles}), {100 * num_chunks})"
    ).first()
    return f"size(filter(array({', '.join(f'{boundary}L' for boundary in boundaries)}), cut -> cut < {order_expr}))"


def run_batches(
    stream_df: DataFrame,
    handler: BatchHandler,
    checkpoint_dir: str,
    options: Pace = AVAILABLE_NOW,
) -> None:
    """Call ``handler(batch_df, batch_id)`` for each micro-batch, committing the batch only after the call returns.

    Shutdown is graceful: a stop request waits for the in-flight batch to finish its writes.
    """
    batch_lock = threading.Lock()
    stopped = threading.Event()

    def run_handler(batch_df: DataFrame, batch_id: int) -> None:
        with batch_lock:
            try:
                if options.stopping:
                    raise StopStream("asked to stop")
                handler(batch_df, batch_id)
            except StopStream as reason:
                log.info(
                    "stopping: %s; Spark may log batch %d as failed; the next run resumes it",
                    reason,
                    batch_id,
                )
                stopped.set()
                raise

    query = _start_query(
        stream_df.writeStream.foreachBatch(run_handler), checkpoint_dir, options
    )
    try:
        _await_termination(query, options)
    except StreamingQueryException:
        if not stopped.is_set():
            raise
    finally:
        with batch_lock:
            stopped.set()
        query.stop()
