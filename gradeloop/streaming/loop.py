"""The feedback loop as five streaming queries, linked by topics since a query cannot be cyclic."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gradeloop.clock import Clock
from gradeloop.functions.sql import with_columns, alias_expressions
from gradeloop.models import Encoder, Model
from gradeloop.settings import (
    MAX_ERROR_ATTEMPTS,
    LOW_SCORE,
    MAX_SCORE_ATTEMPTS,
    SCORE_THRESHOLD,
)
from gradeloop.sources.database import ValidatedDatabase
from gradeloop.sources.journal import Journal
from gradeloop.sources.topics import TopicBackend
from gradeloop.stores import ValidatedStore
from gradeloop.streaming.answering import GenerationStage, RetryStage
from gradeloop.streaming.intake import AdmissionStage, KnownQuestionLookup
from gradeloop.streaming.judging import QualityStage, ScoringStage
from gradeloop.streaming.stage import TRIGGER_SECONDS, Stage, TopicStage
from gradeloop.streaming.storage import DatabaseStage, UpsertStage


class FeedbackLoop:
    """Runs the admission, generation, scoring, retry and storage stages, checkpointed in `folder`.

    `known` looks up which questions in a batch should not be admitted. Retry delays use `clock`.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        *,
        topics: TopicBackend,
        store: ValidatedStore | ValidatedDatabase,
        known: KnownQuestionLookup,
        model: Model,
        encoder: Encoder,
        clock: Clock,
        threshold: float = SCORE_THRESHOLD,
        score_attempts: int = MAX_SCORE_ATTEMPTS,
        error_attempts: int = MAX_ERROR_ATTEMPTS,
    ):
        self.topics = topics
        self.clock = clock
        self.admission = AdmissionStage(spark, folder, topics, known)
        self.generation = GenerationStage(spark, folder, topics, model, clock)
        self.quality = QualityStage(
            spark, folder, topics, encoder, threshold, score_attempts, clock
        )
        self.retry = RetryStage(spark, folder, topics, clock, error_attempts)
        storage_cls = (
            UpsertStage if isinstance(store, ValidatedStore) else DatabaseStage
        )
        self.upsert = storage_cls(spark, folder, store, topics.sequenced)

    def start(
        self, requests: DataFrame, trigger_seconds: float
    ) -> list[StreamingQuery]:
        """Start all stages concurrently. The caller must call `retry.wake` periodically."""
        stages = (self.generation, self.quality, self.retry, self.upsert)
        return [
            self.admission.start(requests, trigger_seconds),
            *(stage.start(self._input(stage), trigger_seconds) for stage in stages),
        ]

    def follow(self, requests: DataFrame) -> None:
        """Run all stages until one of them fails or is stopped."""
        queries = self.start(requests, TRIGGER_SECONDS)
        try:
            while not any(
                q.awaitTermination(TRIGGER_SECONDS / len(queries)) for q in queries
            ):
                self.retry.wake()
        finally:
            for query in queries:
                query.stop()

    def drain(self, requests: DataFrame) -> None:
        """Run the stages until every available request is validated or discarded."""
        self.admission.run(requests)
        self._run(self.generation)
        while True:
            self._settle_responses()
            if not self._run(self.generation):
                break
        self._run(self.upsert)

    def outcomes(self) -> DataFrame:
        """Return each finished request with its `state`, `attempts`, last `score` and `reason`."""
        not_admitted_df = self.admission.decisions.read().filter("decision != 'sent'")
        unanswered_df = self.generation.calls.read().filter("topic IS NULL")
        not_retried_df = self.retry.states().filter(
            "state IN ('discarded', 'rejected')"
        )
        final_verdicts_df = self.quality.verdicts.read().filter("decision != 'retry'")
        reason_expr = f"IF(decision = 'discarded', '{LOW_SCORE}', NULL)"
        unscored_exprs = ("request_id", "'discarded'", "attempt", "NULL")
        return (
            final_verdicts_df.selectExpr(
                "request_id", "decision", "attempt", "score", reason_expr
            )
            .union(
                not_admitted_df.selectExpr(
                    "request_id", "decision", "0", "NULL", "NULL"
                )
            )
            .union(unanswered_df.selectExpr(*unscored_exprs, "outcome"))
            .union(not_retried_df.selectExpr(*unscored_exprs, "error_type"))
            .toDF("request_id", "state", "attempts", "score", "reason")
        )

    def _input(self, stage: TopicStage) -> DataFrame:
        return self.topics.stream(*stage.consumes)

    def _run(self, stage: TopicStage) -> bool:
        """Drain the stage's topics, and return whether any new micro-batch was processed."""
        batches_before = stage.batches_done
        stage.run(self._input(stage))
        return stage.batches_done > batches_before

    def _settle_responses(self) -> None:
        """Score all available answers while concurrently processing retries as they become due."""
        quality_query = self.quality.start(self._input(self.quality))
        try:
            self._run(self.retry)
            while due_at := self.retry.next_due():
                self.clock.wait_until(due_at)
                self._run(self.retry)
            quality_query.awaitTermination()
        finally:
            quality_query.stop()


def read_stage_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Compute cumulative counters for the stages with output in `folder`, from their journals only.

    Returns `stage`, `counter`, the `messages` count and its percentage `pct` of the stage's total.
    """

    def read_events(
        stage: str, stage_cls: type[Stage], journal: str, schema: str, *exprs: str
    ):
        journal_df = Journal(
            spark, f"{folder}/{stage_cls.name}/{journal}", schema
        ).read()
        return journal_df.selectExpr(f"'{stage}'", *exprs).toDF(
            "stage", "counter", "messages"
        )

    verdict_expr = "IF(decision = 'retry', 'retried', decision)"
    retry_state_expr = "IF(state = 'pending', 'retried', state)"
    event_dfs = [
        read_events(
            "admission",
            AdmissionStage,
            "decisions",
            "decision string",
            "decision",
            "1L",
        ),
        read_events(
            "generation", GenerationStage, "calls", "outcome string", "outcome", "1L"
        ),
        read_events(
            "retry", RetryStage, "errors", "state string", retry_state_expr, "1L"
        ),
    ]
    for scoring_cls in (QualityStage, ScoringStage):
        event_dfs.append(
            read_events(
                "scoring",
                scoring_cls,
                "verdicts",
                "decision string",
                verdict_expr,
                "1L",
            )
        )
    for storage_cls in (UpsertStage, DatabaseStage):
        event_dfs.append(
            read_events(
                "storage",
                storage_cls,
                "saved",
                "messages bigint",
                "'saved'",
                "messages",
            )
        )
        event_dfs.append(
            read_events(
                "storage", storage_cls, "failed", "seq bigint", "'failed'", "1L"
            )
        )
    by_counter = reduce(DataFrame.union, event_dfs).groupBy("stage", "counter")
    counts_df = by_counter.agg(*alias_expressions(messages="sum(messages)")).filter(
        "messages > 0"
    )
    return with_columns(
        counts_df, pct="100D * messages / sum(messages) OVER (PARTITION BY stage)"
    )
