"""Stages that score answers, forward those that pass and retry low-scoring ones."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, when

from gradeloop.clock import Clock, SystemClock
from gradeloop.functions.sql import with_columns
from gradeloop.models import Encoder
from gradeloop.operators.retries import decide_quality
from gradeloop.operators.scoring import add_service_score, add_stream_score
from gradeloop.settings import (
    ANSWERS_TOPIC,
    REQUESTS_TOPIC,
    RESULTS_TOPIC,
    MAX_SCORE_ATTEMPTS,
    SCORE_THRESHOLD,
)
from gradeloop.sources import messages as wire
from gradeloop.sources.topics import TopicBackend
from gradeloop.streaming.stage import TopicStage


class JudgingStage(TopicStage):
    """Scores each answer once. The `verdicts` journal records all answers, even discarded ones."""

    consumes = (ANSWERS_TOPIC,)
    fields = ("request_id", "reference_answer", "generated_answer")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        topics: TopicBackend,
        encoder: Encoder,
        threshold: float = SCORE_THRESHOLD,
        max_attempts: int = MAX_SCORE_ATTEMPTS,
        clock: Clock | None = None,
    ):
        super().__init__(spark, folder)
        self.topics = topics
        self.encoder = encoder
        self.threshold = threshold
        self.max_attempts = max_attempts
        self.clock = clock or SystemClock()
        self.verdicts = self.journal(
            "verdicts",
            "seq bigint, request_id bigint, question string, reference_answer string,"
            " generated_answer string, attempt int, score double, score_error string,"
            " decision string, topic string, next_attempt int, retry_reason string,"
            " sent_at timestamp, payload string",
        )

    @abstractmethod
    def judge(self, answers: DataFrame) -> DataFrame:
        """Score each answer and decide whether to validate, retry or discard it."""

    @abstractmethod
    def encode(self, verdicts: DataFrame) -> DataFrame:
        """Serialize validated answers and retries as topic messages."""

    def handle(self, messages: DataFrame, label: str) -> None:
        verdicts = self.verdicts.write_once(
            label,
            lambda: with_columns(self.judge(messages), sent_at=lit(self.clock.now())),
        )
        outgoing_df = with_columns(verdicts, attempt="coalesce(next_attempt, attempt)")
        self.topics.publish(self.encode(outgoing_df), label)


class QualityStage(JudgingStage):
    """Computes unclamped scores, and forwards the full message with score and timestamps added."""

    name = "quality"

    def decode(self, messages: DataFrame) -> DataFrame:
        remaining_payload = when(
            isnull("defect"), wire.payload_without_texts()
        ).otherwise(col("payload"))
        return with_columns(
            wire.decode(messages, *self.fields), payload=remaining_payload
        )

    def judge(self, answers: DataFrame) -> DataFrame:
        scored_df = add_stream_score(answers, self.encoder)
        return decide_quality(scored_df, self.threshold, self.max_attempts)

    def encode(self, verdicts: DataFrame) -> DataFrame:
        keys_by_topic = {
            RESULTS_TOPIC: wire.SCORED_KEYS,
            REQUESTS_TOPIC: wire.SCORED_RETRY_KEYS,
        }
        return wire.encode(verdicts, keys_by_topic, forward=True)


class ScoringStage(JudgingStage):
    """Computes clamped scores; publishes compact results, or retries with the score as reason."""

    name = "scoring"

    def judge(self, answers: DataFrame) -> DataFrame:
        scored_df = add_service_score(answers, self.encoder)
        return decide_quality(
            scored_df, self.threshold, self.max_attempts, name_score=True
        )

    def encode(self, verdicts: DataFrame) -> DataFrame:
        return wire.encode(
            verdicts,
            {RESULTS_TOPIC: wire.RESULT_KEYS, REQUESTS_TOPIC: wire.LOW_SCORE_KEYS},
        )
