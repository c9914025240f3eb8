"""Message topics. Consumers read ``schemas.RIDE_MESSAGES``; producers supply ``msg_key`` and ``payload``."""

from abc import ABC, abstractmethod
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    greatest,
    lit,
    xxhash64,
)

from hailgrid.schemas import RIDE_MESSAGES
from hailgrid.sources.tables import file_stream, write_batch
from hailgrid.workspace import Folder

CLEANSED_RIDES = "cleansedRides"

Shards = tuple[int, ...]

_RATE_LIMIT_OPTION = "maxOffsetsPerTrigger"


def message_shard() -> Column:
    """Return the shard within which a message is ordered. All files in an unsharded folder map to shard -1."""
    return greatest("shard", lit(-1))


class Topic(ABC):
    @abstractmethod
    def subscribe(
        self, spark: SparkSession, max_files: int | None, max_messages: int | None
    ) -> DataFrame:
        """Stream from the earliest offset. Folders limit micro-batches by file count, brokers by message count."""

    @abstractmethod
    def publish(self, messages: DataFrame, batch_id: int) -> None:
        """Publish a micro-batch of messages. A repeated ``batch_id`` indicates a replay."""

    def create(self, spark: SparkSession) -> None:
        """Create the topic so consumers can subscribe while it is empty. Broker topics must be created by an admin."""

    @staticmethod
    def at(address: str) -> "Topic":
        """Build a topic from a ``kafka://broker:port[,broker:port][/topic]`` URI or a folder path."""
        if not address.startswith("kafka://"):
            return FolderTopic(address)
        brokers, _, name = address.removeprefix("kafka://").partition("/")
        return KafkaTopic(brokers, name or CLEANSED_RIDES)


@dataclass(frozen=True)
class KafkaTopic(Topic):
    """A Kafka topic with at-least-once delivery. Requires Spark's Kafka connector.

    ``options``, such as security settings, are passed through to the connector. They must not set the
    micro-batch size, because the job needs to know that value.
    """

    brokers: str
    name: str = CLEANSED_RIDES
    options: dict[str, str] = field(default_factory=dict)

    def subscribe(
        self, spark: SparkSession, max_files: int | None, max_messages: int | None
    ) -> DataFrame:
        # minPartitions lets Spark split a skewed Kafka partition across several tasks.
        reader = spark.readStream.format("kafka").option(
            "minPartitions", spark.sparkContext.defaultParallelism
        )
        return self.from_records(
            reader.options(**self.reader_options(max_messages)).load()
        )

    def reader_options(self, max_messages: int | None) -> dict[str, str]:
        if _RATE_LIMIT_OPTION in self.options:
            raise ValueError(
                f"give max_messages in the job's schedule instead of {_RATE_LIMIT_OPTION}"
            )
        defaults = {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
        }
        return (
            defaults
            | ({_RATE_LIMIT_OPTION: str(max_messages)} if max_messages else {})
            | self.options
        )

    def publish(self, messages: DataFrame, batch_id: int) -> None:
        writer = (
            self.to_records(messages).write.format("kafka").option("topic", self.name)
        )
        writer.option("kafka.bootstrap.servers", self.brokers).options(
            **self.options
        ).save()

    @staticmethod
    def from_records(records: DataFrame) -> DataFrame:
        selected = records.select(
            col("partition").cast("long"), "offset", "timestamp", "key", "value"
        )
        return selected.toDF(*RIDE_MESSAGES.names)

    @staticmethod
    def to_records(messages: DataFrame) -> DataFrame:
        return messages.select("msg_key", "payload").toDF("key", "value")


@dataclass(frozen=True)
class FolderTopic(Topic):
    """A topic backed by a folder of Parquet files, such as a topic archive, with exactly-once delivery.

    If a file has no shard or offset values, it is assigned a negative shard ID and its row indexes serve as offsets.
    """

    path: str

    def subscribe(
        self, spark: SparkSession, max_files: int | None, max_messages: int | None
    ) -> DataFrame:
        messages = (
            file_stream(spark, max_files)
            .schema(RIDE_MESSAGES)
            .parquet(self.path, recursiveFileLookup=True)
        )
        shard = coalesce("shard", xxhash64("_metadata.file_name").bitwiseOR(-(2**63)))
        return messages.withColumns(
            {
                "shard": shard,
                "msg_offset": coalesce("msg_offset", "_metadata.row_index"),
            }
        )

    def publish(self, messages: DataFrame, batch_id: int) -> None:
        timestamped = messages.select(
            current_timestamp().alias("published_at"), "msg_key", "payload"
        )
        # Batch IDs are only unique within a query, so partition by the query ID, which persists in the checkpoint.
        query_id = messages.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        write_batch(timestamped, f"{self.path}/publisher={query_id}", batch_id)

    def create(self, spark: SparkSession) -> None:
        Folder(spark, self.path).create()
