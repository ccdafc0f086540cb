"""Base classes for streaming stages, each a checkpointed query with exactly-once output.

A stage first writes its decisions for a micro-batch to a journal, and then derives messages and
table changes from the journaled rows. Writes are idempotent: each carries the batch's label and is
skipped if that label already exists. A batch replayed after a crash therefore completes the missing
writes with the same decisions, without calling the model again. No stage uses a watermark, so late
rows are never dropped.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gradeloop.functions.sql import with_columns, create_empty_df
from gradeloop.scaling.partitions import rebalance_scan
from gradeloop.sources.journal import Journal
from gradeloop.sources.messages import (
    MESSAGE_SCHEMA,
    get_malformed_messages,
    decode,
    filter_by_topics,
    filter_valid_messages,
)
from gradeloop.workspace import cached, scratch_scope

# Trigger interval for long-running streams, and therefore also their checkpoint interval.
TRIGGER_SECONDS = 10


class Stage(ABC):
    """A stream consumer that stores its checkpoint and journals in `folder/<name>`."""

    name: str

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = f"{folder}/{self.name}"
        self.batches_done = 0

    def select(self, source: DataFrame) -> DataFrame:
        """Select the stage's input before `foreachBatch`, while filters can be pushed down."""
        return source

    @abstractmethod
    def process(self, batch: DataFrame, label: str) -> None:
        """Process one micro-batch. `label` is an idempotency key that is stable across replays."""

    def wake(self) -> None:
        """Check for scheduled work that has become due. No-op by default."""

    def journal(self, name: str, schema: str) -> Journal:
        return Journal(self.spark, f"{self.folder}/{name}", schema)

    def start(
        self, source: DataFrame, trigger_seconds: float | None = None
    ) -> StreamingQuery:
        """Start from the checkpoint. Without `trigger_seconds`, stop once the source is drained."""
        writer = (
            self.select(source)
            .writeStream.foreachBatch(self._run_batch)
            .outputMode("update")
            .option("checkpointLocation", f"{self.folder}/checkpoint")
        )
        if trigger_seconds is None:
            return writer.trigger(availableNow=True).start()
        return writer.trigger(
            processingTime=f"{round(trigger_seconds * 1000)} milliseconds"
        ).start()

    def run(self, source: DataFrame, *, follow: bool = False) -> None:
        """Process all currently available input or, with `follow`, keep running."""
        self.wake()
        query = self.start(source, TRIGGER_SECONDS if follow else None)
        try:
            while not query.awaitTermination(TRIGGER_SECONDS):
                if follow:
                    self.wake()
        finally:
            query.stop()

    def _run_batch(self, batch: DataFrame, batch_id: int) -> None:
        # The query ID is stored in the checkpoint. Including it keeps labels unique when a stage
        # starts from a new checkpoint on the same topics and tables.
        query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        # A stateful query disables adaptive query execution, including skew handling, in its own
        # session. A union uses its left side's session, so this rebinds the batch to `self.spark`.
        adaptive_batch = create_empty_df(self.spark, batch.schema.toDDL()).union(batch)
        with scratch_scope():
            self.process(adaptive_batch, f"{self.name}-{query_id[:8]}-{batch_id}")
        self.batches_done += 1


class SubscriberStage(Stage):
    """A stage that reads messages from the topics listed in `consumes`."""

    consumes: tuple[str, ...]

    def select(self, source: DataFrame) -> DataFrame:
        return filter_by_topics(source, *self.consumes).selectExpr(
            "seq", "topic", "sent_at", "payload"
        )


class TopicStage(SubscriberStage):
    """A subscriber that decodes messages, quarantines malformed ones and processes the rest."""

    fields: tuple[str, ...] = ()

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.quarantine = self.journal("quarantine", f"{MESSAGE_SCHEMA}, reason string")

    def decode(self, messages: DataFrame) -> DataFrame:
        """Decode the stage's `fields`, retaining the raw payload only for malformed messages."""
        return with_columns(
            decode(messages, *self.fields), payload="IF(defect IS NULL, NULL, payload)"
        )

    @abstractmethod
    def handle(self, messages: DataFrame, label: str) -> None:
        """Handle the valid messages of one micro-batch."""

    def process(self, batch: DataFrame, label: str) -> None:
        with cached(
            self.decode(rebalance_scan(filter_by_topics(batch, *self.consumes)))
        ) as decoded_df:
            self.quarantine.write_once(
                label, lambda: get_malformed_messages(decoded_df)
            )
            self.handle(filter_valid_messages(decoded_df), label)
