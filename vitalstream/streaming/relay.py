"""Incrementally forward an append-only table to Kafka or a database for downstream consumers."""

from pyspark.sql import DataFrame, SparkSession

from vitalstream.sources.connectors import Database, KafkaConnector
from vitalstream.sources.inputs import stream_table
from vitalstream.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    make_chunked_handler,
    run_batches,
)


def forward_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    sink: KafkaConnector | Database,
    target: str,
    checkpoint_dir: str,
    options: Pace = AVAILABLE_NOW,
) -> None:
    """Write the rows added to ``table_name`` since the last checkpoint to the topic or table ``target``.

    Delivery is at least once: a batch interrupted by a crash is replayed. Kafka records are sent in offset order,
    regardless of their order in the source files.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        sink.write(batch_df, target)

    if isinstance(sink, KafkaConnector):
        stream_df = stream_table(spark, data_dir, table_name, whole_backlog=True)
        run_batches(
            stream_df,
            make_chunked_handler(write_batch, "msg_offset", checkpoint_dir, options),
            checkpoint_dir,
            options,
        )
    else:
        run_batches(
            stream_table(spark, data_dir, table_name, options.files_per_batch),
            write_batch,
            checkpoint_dir,
            options,
        )
