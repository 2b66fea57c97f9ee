"""Kafka and JDBC connectors. Each requires its connector or driver JAR on Spark's classpath."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vitalstream.schemas import TABLE_SCHEMAS


@dataclass(frozen=True)
class KafkaConnector:
    """A Kafka source and sink. ``options``, such as ``maxOffsetsPerTrigger``, are passed to Spark's connector."""

    servers: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connector: str = "kafka"

    def read(
        self, spark: SparkSession, topic: str, timestamp_col: str = "received_at"
    ) -> DataFrame:
        """Read a topic as a batch, with the broker timestamp in ``timestamp_col``."""
        return self._records(spark.read, topic, timestamp_col)

    def stream(
        self, spark: SparkSession, topic: str, timestamp_col: str = "received_at"
    ) -> DataFrame:
        """Read a topic as a stream, starting from the earliest offset or resuming from the checkpoint."""
        return self._records(spark.readStream, topic, timestamp_col)

    def write(self, df: DataFrame, topic: str) -> None:
        """Write keyed records to a topic, so that each customer's records land in one Kafka partition.

        Order is only preserved within a producer, so each key's records are sent from one task, sorted by offset.
        """
        options = {
            "topic": topic,
            "kafka.acks": "all",
            "kafka.compression.type": "gzip",
            **self._connection(),
        }
        by_key_df = df.repartition(
            F.expr("coalesce(msg_key, binary(string(msg_offset)))")
        )
        kafka_df = by_key_df.sortWithinPartitions("msg_offset").selectExpr(
            "msg_key AS key", "msg_value AS value"
        )
        kafka_df.write.format(self.connector).mode("append").options(**options).save()

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}

    def _records(self, reader, topic: str, timestamp_col: str) -> DataFrame:
        options = {
            "subscribe": topic,
            "startingOffsets": "earliest",
            **self._connection(),
        }
        return reader.load(format=self.connector, **options).selectExpr(
            "offset AS msg_offset",
            "partition AS partition_no",
            "key AS msg_key",
            "value AS msg_value",
            f"timestamp AS {timestamp_col}",
        )


@dataclass(frozen=True)
class Database:
    """A JDBC source and sink that uses at most ``connections`` concurrent connections."""

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 10
    connector: str = "jdbc"

    def read(
        self,
        spark: SparkSession,
        source: str,
        schema_name: str,
        split_by: str | None = None,
    ) -> DataFrame:
        """Read a database table or an aliased subquery, cast to the schema ``TABLE_SCHEMAS[schema_name]``.

        If ``split_by`` names an integer column, the read is range-partitioned on it and runs in parallel.
        """
        options = {"dbtable": source}
        if split_by:
            bounds_query = f"(SELECT min({split_by}) AS lowest, max({split_by}) AS highest FROM {source}) limits"
            lower_bound, upper_bound = self._load(spark, dbtable=bounds_query).first()
            if lower_bound is not None:
                options |= {
                    "partitionColumn": split_by,
                    "lowerBound": lower_bound,
                    "upperBound": upper_bound,
                }
        return self._load(spark, **options).to(
            StructType.fromDDL(TABLE_SCHEMAS[schema_name])
        )

    def write(self, df: DataFrame, target: str) -> None:
        """Append rows to a database table, one transaction per task."""
        df.write.format(self.connector).mode("append").options(
            dbtable=target, **self._connection()
        ).save()

    def _connection(self) -> dict[str, object]:
        return {"url": self.url, "numPartitions": self.connections, **self.options}

    def _load(self, spark: SparkSession, **options: object) -> DataFrame:
        # Without a fetch size, the PostgreSQL driver loads a task's entire result set at once.
        return spark.read.load(
            format=self.connector,
            **{"fetchsize": 10_000, **self._connection(), **options},
        )
