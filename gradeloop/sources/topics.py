"""Topic backends that stages read from and publish to: Kafka, or a folder with no broker."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from functools import reduce
from urllib.parse import parse_qsl

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, when

from gradeloop.functions.sql import with_columns, literal, create_empty_df
from gradeloop.paths import SharedPath
from gradeloop.settings import RESULTS_TOPIC, TOPICS
from gradeloop.sources.journal import write_atomically
from gradeloop.sources.messages import MESSAGE_SCHEMA, filter_by_topics, question_key

_MESSAGE_COLUMNS = ("seq", "topic", "sent_at", "payload")


class TopicBackend(ABC):
    """Interface for publishing and consuming messages (`seq`, `topic`, `sent_at`, `payload`)."""

    # Whether `seq` follows arrival order, so that an old value identifies a redelivered message.
    sequenced: bool

    @abstractmethod
    def publish(self, messages: DataFrame, label: str) -> None:
        """Publish each message to its topic. A replayed batch has the same `label`."""

    @abstractmethod
    def read(self, *topics: str) -> DataFrame:
        """Return the messages currently on the topics, with `partition_no` and `offset_no`."""

    @abstractmethod
    def stream(self, *topics: str) -> DataFrame:
        """Return the messages on the topics as a streaming DataFrame."""


class FolderTopicBackend(TopicBackend):
    """Topics stored as Parquet under `batch=<label>/topic=<name>`.

    A batch is written to all its topics atomically and idempotently, so delivery is exactly-once.
    A message keeps the `seq` it is published with, inherited from the message that triggered it.
    """

    sequenced = False

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def publish(self, messages: DataFrame, label: str) -> None:
        batch_dir = f"batch={label}"
        if not SharedPath(self.spark, f"{self.folder}/{batch_dir}").exists():
            write_atomically(
                messages.selectExpr(*_MESSAGE_COLUMNS), self.folder, batch_dir, "topic"
            )

    def read(self, *topics: str) -> DataFrame:
        if SharedPath(self.spark, self.folder).exists():
            messages = self.spark.read.schema(MESSAGE_SCHEMA).parquet(self.folder)
        else:
            messages = create_empty_df(self.spark, MESSAGE_SCHEMA)
        position_exprs = ("0 AS partition_no", "seq AS offset_no")
        return filter_by_topics(messages, *topics).selectExpr(
            *_MESSAGE_COLUMNS, *position_exprs
        )

    def stream(self, *topics: str) -> DataFrame:
        def stream_topic(topic: str) -> DataFrame:
            reader = self.spark.readStream.schema(
                "seq bigint, sent_at timestamp, payload string"
            )
            topic_df = reader.parquet(f"{self.folder}/batch=*/topic={topic}")
            return with_columns(topic_df, topic=literal(topic)).selectExpr(
                *_MESSAGE_COLUMNS
            )

        return reduce(DataFrame.unionByName, map(stream_topic, topics))


class KafkaTopicBackend(TopicBackend):
    """Topics on a Kafka cluster. Requires Spark's Kafka connector; delivery is at-least-once.

    `options` are passed to the connector, for example security settings, `maxOffsetsPerTrigger`, or
    `startingOffsets=latest` for a new stream that should not start from the earliest offset.
    """

    sequenced = True

    def __init__(
        self,
        spark: SparkSession,
        servers: str,
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.options = {"kafka.bootstrap.servers": servers, **(options or {})}

    def publish(self, messages: DataFrame, label: str) -> None:
        to_kafka_records(messages).write.save(
            format="kafka", mode="append", **self.options
        )

    def read(self, *topics: str) -> DataFrame:
        options = self._subscription(topics) | {"startingOffsets": "earliest"}
        return from_kafka_records(self.spark.read.load(format="kafka", **options))

    def stream(self, *topics: str) -> DataFrame:
        options = self._subscription(topics)
        return from_kafka_records(self.spark.readStream.load(format="kafka", **options))

    def _subscription(self, topics: Sequence[str]) -> dict[str, str]:
        defaults = {
            "subscribe": ",".join(topics),
            "startingOffsets": "earliest",
            # All results for a hot question share a Kafka partition, so split it across tasks.
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
        }
        return defaults | self.options


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to the Kafka sink's schema.

    Only results are keyed by question, because only their order matters. Keying the other topics
    would cause partition skew for popular questions.
    """
    keyed_df = with_columns(
        messages, key=when(expr(f"topic = '{RESULTS_TOPIC}'"), question_key())
    )
    return keyed_df.selectExpr("topic", "key", "payload AS value")


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages.

    `seq` encodes offset, topic and partition (up to 4,096). It is unique across the five topics and
    preserves the order within each partition.
    """
    topic_index = f"array_position(array({', '.join(map(literal, TOPICS))}), topic)"
    return records.selectExpr(
        f"(offset * 8 + {topic_index}) * 4096 + partition AS seq",
        "topic",
        "partition AS partition_no",
        "offset AS offset_no",
        "timestamp AS sent_at",
        "CAST(value AS STRING) AS payload",
    )


def open_topics(spark: SparkSession, location: str) -> TopicBackend:
    """Return the backend for a folder or `kafka://host:port[,host:port][?option=value&...]`."""
    if location.startswith("kafka://"):
        servers, _, query_string = location.removeprefix("kafka://").partition("?")
        return KafkaTopicBackend(spark, servers, dict(parse_qsl(query_string)))
    return FolderTopicBackend(spark, location.rstrip("/"))
