"""Quality history of the readings topic, batched by message count independently of micro-batch boundaries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from vitalstream.operators import quality
from vitalstream.operators.codec import MESSAGE_KEY, decode_messages
from vitalstream.operators.quality_rules import RuleSuite, build_standard_suite
from vitalstream.operators.sequences import assign_row_numbers
from vitalstream.schemas import READING_FIELDS
from vitalstream.settings import DEFAULTS, Settings
from vitalstream.sources.folders import materialize
from vitalstream.sources.inputs import stream_table
from vitalstream.sources.journal import ProcessedRecordLog, LoadId
from vitalstream.sources.quality_store import QualityStore
from vitalstream.sources.workspace import Workspace
from vitalstream.streaming.arrivals import run_in_arrival_order
from vitalstream.streaming.runner import AVAILABLE_NOW, Pace

_TOPIC_ORDER = ["received_at", *MESSAGE_KEY]
_READING = ", ".join(
    f"{name} {data_type}" for name, data_type in READING_FIELDS.items()
)
_NUMBERED_SCHEMA = f"arrival_id bigint, received_at timestamp, {_READING}"


class StreamingQualityHistory:
    """Assigns sequential ids to decoded messages and writes one snapshot per ``quality_batch_size`` messages.

    The snapshot of a trailing partial batch is provisional and is superseded when more messages arrive.
    """

    def __init__(self, workspace: Workspace, settings: Settings = DEFAULTS):
        self.workspace = workspace
        self.settings = settings
        self.snapshots = QualityStore(workspace).snapshots
        self.last_batch = workspace.versioned("quality_last_batch", _NUMBERED_SCHEMA)

    def record(self, readings: DataFrame, suite: RuleSuite, load: LoadId) -> None:
        """Add the next load of decoded messages to the history. Replaying the latest load is idempotent."""
        batch_size = self.settings.quality_batch_size
        state_df = self.last_batch.read(before=load.number)
        (prev_count,) = state_df.selectExpr("coalesce(max(arrival_id) + 1, 0)").first()
        new_df, total_count = assign_row_numbers(
            readings.select(*_TOPIC_ORDER, *READING_FIELDS),
            _TOPIC_ORDER,
            "arrival_id",
            prev_count,
        )
        combined_df = state_df.unionByName(
            new_df.to(StructType.fromDDL(_NUMBERED_SCHEMA))
        )
        batches_df = combined_df.selectExpr(
            "*", f"arrival_id DIV {batch_size} + 1 AS batch_id"
        ).where(f"batch_id > {prev_count // batch_size}")
        flagged_df = quality.check_bounded_batches(batches_df, suite)
        snapshots_df = materialize(
            quality.snapshots(flagged_df, suite, self.settings, bounded=True)
        )

        self.snapshots.supersede_provisional(before=load.name)
        self.workspace.together(
            lambda: self.snapshots.append(
                snapshots_df.where(f"batch_size = {batch_size}"), load.name
            ),
            lambda: self.snapshots.append_provisional(
                snapshots_df.where(f"batch_size < {batch_size}"), load.name
            ),
            lambda: self.last_batch.replace(
                combined_df.where(
                    f"arrival_id >= {total_count - batch_size}"
                ).repartition(1),
                load.number,
            ),
        )


def live_quality_history_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Score decoded messages in batches (50 by default), as the consumer does, without writing the readings table.

    A burst of bad data therefore shows in the history and trips the circuit breaker even within a large backlog.
    """
    workspace = Workspace(spark, out_dir)
    history = StreamingQualityHistory(workspace, settings)
    suite = build_standard_suite(settings)
    journal = ProcessedRecordLog(
        workspace.appended("decoded_messages"), "history", MESSAGE_KEY, "received_at"
    )

    def process_batch(messages_df: DataFrame, batch_id: int) -> None:
        journal.process(
            messages_df,
            lambda new_df: decode_messages(new_df).select(
                *_TOPIC_ORDER, "decoded", *READING_FIELDS
            ),
            lambda load: history.record(
                journal.read(load).where("decoded"), suite, load
            ),
        )

    stream_df = stream_table(spark, data_dir, "reading_messages", whole_backlog=True)
    run_in_arrival_order(
        stream_df, process_batch, workspace.progress("live_quality_history"), pace
    )
    return quality.extract_snapshot_scores(
        history.snapshots.read(), "batch_no", "rule_failures", "customer_failures"
    )
