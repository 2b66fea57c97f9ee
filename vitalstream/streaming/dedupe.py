"""Streaming deduplication of resent readings across micro-batches."""

from pyspark.sql import DataFrame, SparkSession

from vitalstream.functions.instants import (
    MICROS_PER_SECOND,
    micros_between,
    add_seconds,
)
from vitalstream.functions.sql import named_columns
from vitalstream.operators.events import ARRIVAL_ORDER
from vitalstream.operators.quality import RATE, READING_IDENTITY
from vitalstream.operators.sequences import Sequences
from vitalstream.settings import DEFAULTS, Settings
from vitalstream.sources.workspace import Workspace
from vitalstream.streaming.arrivals import (
    BEFORE_ANY_ARRIVAL,
    read_arrival_stream,
    get_clock_bounds,
    load_name,
    run_in_arrival_order,
)
from vitalstream.streaming.runner import AVAILABLE_NOW, Pace

_DEDUPLICATED_SCHEMA = "arrival_id bigint, customer_id string, heart_rate double, reading_time string, received_at timestamp"


def deduplicate_arrivals(arrivals_df: DataFrame, window_sec: int) -> DataFrame:
    """Drop arrivals that follow a duplicate by at most ``window_sec``, even if that duplicate was itself dropped."""
    df = arrivals_df.select(
        "arrival_id",
        "received_at",
        "customer_id",
        "reading_time",
        *named_columns(rate=RATE),
    )
    return (
        Sequences(df, READING_IDENTITY, ARRIVAL_ORDER)
        .previous(df, "received_at", "copy_at")
        .where(
            f"copy_at IS NULL OR {micros_between('copy_at', 'received_at')} > {window_sec * MICROS_PER_SECOND}"
        )
        .selectExpr(
            "arrival_id",
            "customer_id",
            "rate AS heart_rate",
            "reading_time",
            "received_at",
        )
    )


def dedupe_readings_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Append incoming readings to a table, dropping duplicates received within ``settings.max_age_sec``.

    Each duplicate extends the window, which Spark's watermark deduplication cannot do. The state holds the latest
    arrival of each reading within the window.
    """
    workspace = Workspace(spark, out_dir)
    state_table = workspace.versioned("dedupe_recent", _DEDUPLICATED_SCHEMA)
    output_table = workspace.appended("deduped_readings", _DEDUPLICATED_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        state_df = state_table.read(before=batch_id)
        arrivals_df = batch_df.select(state_df.columns).unionByName(state_df)
        _, now = get_clock_bounds(state_df.select("received_at"), batch_df)
        next_state_df = (
            arrivals_df.where(
                f"received_at >= {add_seconds(now, -settings.max_age_sec)}"
            )
            .groupBy("customer_id", "heart_rate", "reading_time")
            .agg(
                *named_columns(
                    arrival_id=BEFORE_ANY_ARRIVAL, received_at="max(received_at)"
                )
            )
        )
        deduped_df = deduplicate_arrivals(arrivals_df, settings.max_age_sec).where(
            f"arrival_id > {BEFORE_ANY_ARRIVAL}"
        )
        workspace.together(
            lambda: output_table.append(deduped_df, load_name(batch_id)),
            lambda: state_table.replace(next_state_df, batch_id),
        )

    stream_df = read_arrival_stream(spark, data_dir).drop(
        "batch_id", "is_anomaly", "anomaly_type"
    )
    run_in_arrival_order(stream_df, process_batch, workspace.progress("dedupe"), pace)
    return output_table.read()
