"""Topics of unkeyed messages, backed by Kafka or by a folder of Parquet files.

Consumers receive ``message_id``, ``received_at`` and ``payload``; producers supply ``payload``.
"""

from dataclasses import dataclass
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, current_timestamp, shiftleft, xxhash64

from flatcast.schemas import MESSAGE_SCHEMA, to_ddl
from flatcast.sources import files
from flatcast.sources.state import ExactlyOnceAppender
from flatcast.streaming.running import read_parquet_stream

# Process a Kafka backlog in batches of this many messages.
MAX_MESSAGES_PER_BATCH = 200_000_000

# A Kafka message id packs the offset into this many low bits and the partition into the high bits.
_OFFSET_BITS = 48


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's ``spark-sql-kafka-0-10`` package."""

    spark: SparkSession
    servers: str
    name: str

    def subscribe(self) -> DataFrame:
        """Stream the messages, starting from the earliest offsets on the first run."""
        reader = self.spark.readStream.format("kafka").options(
            **self._connection(), subscribe=self.name
        )
        return from_kafka_records(
            reader.load(
                startingOffsets="earliest", maxOffsetsPerTrigger=MAX_MESSAGES_PER_BATCH
            )
        )

    def publish(self, payloads: DataFrame) -> None:
        """Publish a batch of messages. Delivery is at-least-once, because a retried task resends its messages."""
        to_kafka_records(payloads).write.format("kafka").options(
            **self._connection(), topic=self.name
        ).save()

    def publish_once(
        self, payloads: DataFrame, batch_name: str, record_path: str
    ) -> None:
        """Publish a batch unless ``batch_name`` matches the last one recorded at ``record_path``.

        If the job stops between publishing and recording, a retry publishes the batch again.
        """
        if files.read_text(self.spark, f"{record_path}/last_sent.txt") != batch_name:
            self.publish(payloads)
            files.write_text(self.spark, f"{record_path}/last_sent.txt", batch_name)

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers}


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a folder of Parquet files or by a single Parquet file."""

    spark: SparkSession
    path: str

    def subscribe(self) -> DataFrame:
        """Stream the messages, starting from the earliest on the first run."""
        return _with_message_ids(
            read_parquet_stream(self.spark, self.path, MESSAGE_SCHEMA)
        )

    def read(self) -> DataFrame:
        """Read all messages published so far."""
        return _with_message_ids(
            self.spark.read.schema(to_ddl(MESSAGE_SCHEMA)).parquet(self.path)
        )

    def publish(self, payloads: DataFrame) -> None:
        """Append a batch of messages. Extra columns are stored alongside ``payload`` but not exposed to consumers."""
        _with_received_at(payloads).write.parquet(self.path, mode="append")

    def publish_once(
        self, payloads: DataFrame, batch_name: str, record_path: str
    ) -> None:
        """Append a batch unless ``batch_name`` matches the last one recorded at ``record_path``.

        Messages are never duplicated, even if the job is interrupted.
        """
        ExactlyOnceAppender(self.spark, record_path, self.path).append(
            batch_name, _with_received_at(payloads)
        )


def open_topic(spark: SparkSession, uri: str) -> KafkaTopic | FolderTopic:
    """Return a ``KafkaTopic`` for ``kafka://host:port[,host:port]/name``, or a ``FolderTopic`` for any other URI."""
    parsed_uri = urlsplit(uri)
    if parsed_uri.scheme != "kafka":
        return FolderTopic(spark, uri)
    if not parsed_uri.netloc or not parsed_uri.path.strip("/"):
        raise ValueError(f"A Kafka address reads kafka://host:port/name, not {uri}.")
    return KafkaTopic(spark, parsed_uri.netloc, parsed_uri.path.strip("/"))


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. Invalid UTF-8 doesn't fail the stream."""
    return records.select(
        (
            shiftleft(col("partition").cast("bigint"), _OFFSET_BITS) + col("offset")
        ).alias("message_id"),
        col("timestamp").alias("received_at"),
        col("value").cast("string").alias("payload"),
    )


def to_kafka_records(payloads: DataFrame) -> DataFrame:
    """Convert payloads to unkeyed, UTF-8 encoded Kafka records."""
    return payloads.select(col("payload").cast("binary").alias("value"))


def _with_received_at(payloads: DataFrame) -> DataFrame:
    return payloads.withColumn("received_at", current_timestamp())


def _with_message_ids(messages: DataFrame) -> DataFrame:
    """Fill in missing message ids with a hash of the file name and row index."""
    fallback_id = xxhash64("_metadata.file_name", "_metadata.row_index")
    return messages.select(
        coalesce("message_id", fallback_id).alias("message_id"),
        "received_at",
        "payload",
    )
