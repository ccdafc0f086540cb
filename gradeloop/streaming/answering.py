"""Stages that call the model and retry its transient failures."""

from collections.abc import Iterable
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros, when

from gradeloop.clock import Clock, SystemClock
from gradeloop.functions.sql import column_names, with_columns, literal
from gradeloop.functions.times import MIN_EPOCH_SECONDS, from_micros, to_micros
from gradeloop.models import Model
from gradeloop.operators.generation import generate, route
from gradeloop.operators.retries import plan_error_retries
from gradeloop.settings import (
    ANSWERS_TOPIC,
    MAX_ERROR_ATTEMPTS,
    ERROR_TOPICS,
    REQUESTS_TOPIC,
)
from gradeloop.sources.journal import generate_label
from gradeloop.sources.messages import ANSWER_KEYS, ERROR_KEYS, REQUEST_KEYS, encode
from gradeloop.sources.topics import FolderTopicBackend, TopicBackend
from gradeloop.streaming.stage import TopicStage

_REQUEST_SCHEMA = "seq bigint, request_id bigint, question string, reference_answer string, attempt int"
# Times are in microseconds. Batches marked `opened` release retries due between `since` and `now`.
_SCHEDULE_SCHEMA = (
    "batch string, opened boolean, next_due bigint, since bigint, now bigint"
)
_MIN_WATERMARK_MICROS = MIN_EPOCH_SECONDS * 1_000_000 - 1


class GenerationStage(TopicStage):
    """Calls the model once per request and publishes the answer or the transient error.

    `calls` records every call with its `outcome`. Calls with a null `topic` were discarded.
    """

    name = "generation"
    consumes = (REQUESTS_TOPIC,)
    fields = ("request_id", "reference_answer")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        topics: TopicBackend,
        model: Model,
        clock: Clock | None = None,
    ):
        super().__init__(spark, folder)
        self.topics = topics
        self.model = model
        self.clock = clock or SystemClock()
        self.calls = self.journal(
            "calls",
            f"{_REQUEST_SCHEMA}, outcome string, topic string, generated_answer string,"
            " error_message string, sent_at timestamp",
        )

    def handle(self, messages: DataFrame, label: str) -> None:
        def call_model() -> DataFrame:
            return with_columns(
                route(generate(messages, self.model)), sent_at=lit(self.clock.now())
            )

        keys_by_topic = {ANSWERS_TOPIC: ANSWER_KEYS} | dict.fromkeys(
            ERROR_TOPICS, ERROR_KEYS
        )
        self.topics.publish(
            encode(self.calls.write_once(label, call_model), keys_by_topic), label
        )


class RetryStage(TopicStage):
    """Republishes each failed request once its retry delay has elapsed.

    The current time comes from `clock` or, without one, the latest `sent_at` of the errors so far.
    Each error is written once, with its batch, sorted by due time. A small schedule table has one
    row per batch with pending retries, so only earlier batches with a due retry are read again.
    """

    name = "retry"
    consumes = ERROR_TOPICS
    fields = ("request_id", "reference_answer", "retry_delay_s", "error_type")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        topics: TopicBackend,
        clock: Clock | None = None,
        max_attempts: int = MAX_ERROR_ATTEMPTS,
        backoff: float = 1.0,
    ):
        super().__init__(spark, folder)
        self.topics = topics
        self.clock = clock
        self.max_attempts = max_attempts
        self.backoff = backoff
        self._alarms = FolderTopicBackend(spark, f"{self.folder}/alarms")
        self._errors = self.journal(
            "errors",
            f"{_REQUEST_SCHEMA}, error_type string, state string, next_attempt int,"
            " due_at timestamp, batch string",
        )
        self._agenda = self.journal("agenda", _SCHEDULE_SCHEMA)

    def select(self, source: DataFrame) -> DataFrame:
        return super().select(source).unionByName(self._alarms.stream("alarm"))

    def handle(self, messages: DataFrame, label: str) -> None:
        def plan_retries() -> DataFrame:
            retries_df = plan_error_retries(messages, self.max_attempts, self.backoff)
            return with_columns(retries_df, batch=literal(label)).sortWithinPartitions(
                "due_at"
            )

        self._errors.write_once(label, plan_retries)
        schedule = self._agenda.write_once(
            label, lambda: self._plan(messages, label)
        ).collect()
        since, now = (
            f"timestamp_micros({schedule[0][column]}L)" for column in ("since", "now")
        )
        candidates_df = self._errors_of(row.batch for row in schedule if row.opened)
        due_df = candidates_df.filter(
            f"due_at <= {now} AND (due_at > {since} OR batch = '{label}')"
        )
        requests_df = with_columns(
            due_df, topic=f"'{REQUESTS_TOPIC}'", attempt="next_attempt", sent_at=now
        )
        self.topics.publish(encode(requests_df, {REQUESTS_TOPIC: REQUEST_KEYS}), label)

    def wake(self) -> None:
        """Publish an alarm if a retry is due, to trigger a micro-batch even without new errors."""
        if self.clock and (due_at := self.next_due()) and due_at <= self.clock.now():
            alarm_sql = (
                "SELECT 0L AS seq, 'alarm' AS topic, now() AS sent_at, '' AS payload"
            )
            self._alarms.publish(self.spark.sql(alarm_sql), generate_label())

    def next_due(self) -> datetime | None:
        """Return the due time of the next pending retry, or None if there is none."""
        return from_micros(self._agenda.latest().selectExpr("min(next_due)").first()[0])

    def states(self) -> DataFrame:
        """Return every error with its state: `released`, `pending`, `discarded` or `rejected`."""
        now = self._agenda.latest().selectExpr("timestamp_micros(max(now))").scalar()
        state = when(col("due_at") <= now, "released").otherwise(col("state"))
        return with_columns(self._errors.read(), state=state)

    def _errors_of(self, batches: Iterable[str]) -> DataFrame:
        return self._errors.read([self._errors.part(batch) for batch in batches])

    def _plan(self, errors: DataFrame, label: str) -> DataFrame:
        """Return the retry schedule after this batch. Its watermark (`now`) never decreases."""
        previous_schedule = self._agenda.latest().collect()
        since = previous_schedule[0].now if previous_schedule else _MIN_WATERMARK_MICROS
        if self.clock:
            now = max(since, to_micros(self.clock.now()))
        else:
            now = errors.selectExpr(
                f"greatest(unix_micros(max(sent_at)), {since}L)"
            ).first()[0]
        pending_batches = {
            row.batch: row.next_due
            for row in previous_schedule
            if row.next_due is not None
        }
        batches_to_read = [
            label,
            *(batch for batch, due_at in pending_batches.items() if due_at <= now),
        ]
        pending_df = self._errors_of(batches_to_read).filter(
            f"due_at > timestamp_micros({now}L)"
        )
        next_due_by_batch = dict(
            pending_df.groupBy("batch").agg(unix_micros(F.min("due_at"))).collect()
        )
        rows = [
            (batch, True, next_due_by_batch.get(batch), since, now)
            for batch in batches_to_read
        ]
        rows += [
            (batch, False, due_at, since, now)
            for batch, due_at in pending_batches.items()
            if due_at > now
        ]
        schedule = pa.table(list(map(list, zip(*rows))), column_names(_SCHEDULE_SCHEMA))
        return self.spark.createDataFrame(schedule, _SCHEDULE_SCHEMA).coalesce(1)
