"""The readings table and its anomaly log, which several jobs append to."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from vitalstream.operators.readings import anomaly_log
from vitalstream.schemas import TABLE_SCHEMAS
from vitalstream.sources.outputs import partition_by_day
from vitalstream.sources.workspace import Workspace

# Ids below 2^61 are sequential ids assigned by bulk loads. Each topic has its own range above that, where
# the id encodes the record's partition and offset, so concurrent jobs need no shared counter.
_TOPIC_SHIFT = 61
_OFFSET_BITS = 48
READINGS_TOPIC = 1
DEAD_LETTER_TOPIC = 2
_HASHED_ID_PREFIX = 3
MAX_PARTITION_NO = (1 << _TOPIC_SHIFT - _OFFSET_BITS) - 1

# Name prefixes of loads that contain only topic-derived ids.
_TOPIC_LOAD_PREFIXES = ("consumer_", "retry_")

STORED_COLUMNS = [
    "reading_id",
    "customer_id",
    "heart_rate",
    "reading_ts",
    "is_anomaly",
    "anomaly_type",
    "ingested_at",
]
_LINEAGE_FIELDS = {
    "partition_no": "int",
    "msg_offset": "bigint",
    "arrival_id": "bigint",
}


def build_reading_id_expr(topic: int) -> str:
    """Build the SQL expression that derives a reading id from a topic record.

    Partition and offset are bit-packed into the id for up to 8,192 partitions of 2^48 records each. Values outside
    those bounds do not fit and are hashed to 61 bits, in a separate id range.
    """
    in_range = f"partition_no BETWEEN 0 AND {MAX_PARTITION_NO} AND msg_offset BETWEEN 0 AND {(1 << _OFFSET_BITS) - 1}"
    packed = f"{topic << _TOPIC_SHIFT} | shiftleft(bigint(partition_no), {_OFFSET_BITS}) | msg_offset"
    hashed = f"shiftrightunsigned(xxhash64({topic}, partition_no, msg_offset), {64 - _TOPIC_SHIFT})"
    return f"if({in_range}, {packed}, {_HASHED_ID_PREFIX << _TOPIC_SHIFT} | {hashed})"


class ReadingStore:
    """Stores readings partitioned by measurement date, with lineage columns that identify the source record."""

    def __init__(self, workspace: Workspace):
        lineage_schema = ", ".join(
            f"{name} {data_type}" for name, data_type in _LINEAGE_FIELDS.items()
        )
        schema = f"{TABLE_SCHEMAS['stored_readings']}, {lineage_schema}"
        self.readings = workspace.appended(
            "stored_readings", schema, partition_by_day("reading_ts")
        )
        self.anomalies = workspace.appended(
            "anomaly_log", f"{TABLE_SCHEMAS['anomaly_log']}, {lineage_schema}"
        )

    def last_serial_id(self) -> int:
        """Return the high-water mark for bulk load ids. Each load is scanned once and the result is cached."""
        cache_dir = self.readings.folder / "_highest_ids"
        cache_entries = cache_dir.values_of("id")
        scanned_loads = {
            load
            for entry in cache_entries
            for load in (cache_dir / f"id={entry}").read_lines()
        }
        max_id = max(
            (int(entry.partition("_")[0]) for entry in cache_entries), default=0
        )
        bulk_loads = [
            load
            for load in self.readings.loads_ever()
            if not load.startswith(_TOPIC_LOAD_PREFIXES)
        ]
        if unscanned_loads := sorted(set(bulk_loads) - scanned_loads):
            serial_ids_df = self.readings.read(*unscanned_loads).where(
                f"reading_id < {1 << _TOPIC_SHIFT}"
            )
            (max_id,) = serial_ids_df.selectExpr(
                f"greatest(max(reading_id), {max_id}L)"
            ).first()
            (cache_dir / f"id={max_id}_{len(cache_entries)}").write_lines(
                unscanned_loads
            )
        return max_id

    def appends(self, readings_df: DataFrame, load: str) -> list[Callable[[], None]]:
        """Return two idempotent write tasks: one appends the readings, the other logs their anomalies."""
        lineage_cols = [name for name in _LINEAGE_FIELDS if name in readings_df.columns]
        output_df = readings_df.withColumn(
            "heart_rate", readings_df.heart_rate.cast("int")
        ).select(*STORED_COLUMNS, *lineage_cols)
        anomalies_df = anomaly_log(output_df, *lineage_cols)
        return [
            lambda: self.readings.append(output_df, load),
            lambda: self.anomalies.append(anomalies_df, load),
        ]
