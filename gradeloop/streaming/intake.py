"""Stages that ingest questions and publish the ones the model should answer."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gradeloop.functions.sql import with_columns, alias_expressions
from gradeloop.operators import admission
from gradeloop.settings import REQUESTS_TOPIC
from gradeloop.sources.keyed_table import KeyedTable
from gradeloop.sources.messages import REQUEST_KEYS, encode
from gradeloop.sources.tables import Table
from gradeloop.sources.topics import TopicBackend
from gradeloop.streaming.stage import Stage
from gradeloop.workspace import materialize

# Returns the stored rows whose question appears in the input. It may also return other rows.
KnownQuestionLookup = Callable[[DataFrame], DataFrame]

_REQUEST_SCHEMA = "question string, request_id bigint, reference_answer string, requested_at timestamp"


def _publish_requests(requests: DataFrame, topics: TopicBackend, label: str) -> None:
    topics.publish(
        encode(admission.as_first_attempts(requests), {REQUESTS_TOPIC: REQUEST_KEYS}),
        label,
    )


class AdmissionStage(Stage):
    """Publishes every request whose question is not found by the `known` lookup for its batch.

    `decisions` records each request with its decision. Request IDs are kept in Spark's state
    store, so duplicates are dropped no matter how late they arrive.
    """

    name = "admission"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        topics: TopicBackend,
        known: KnownQuestionLookup,
    ):
        super().__init__(spark, folder)
        self.topics = topics
        self.known = known
        self.decisions = self.journal(
            "decisions", f"{_REQUEST_SCHEMA}, decision string"
        )

    def select(self, source: DataFrame) -> DataFrame:
        return source.dropDuplicates(["request_id"])

    def process(self, batch: DataFrame, label: str) -> None:
        # The state store is updated only when the batch is evaluated, so materialize it exactly
        # once, even on a replay.
        requests_df = materialize(batch)
        stored_df = self.known(requests_df)

        def build_decisions() -> DataFrame:
            reference_answer_sql = "IF(decision = 'known', NULL, reference_answer)"
            return with_columns(
                admission.admit(requests_df, stored_df),
                reference_answer=reference_answer_sql,
            )

        decisions_df = self.decisions.write_once(label, build_decisions)
        _publish_requests(decisions_df.filter("decision = 'sent'"), self.topics, label)
        self.count(decisions_df.filter("decision = 'known'"), stored_df, label)

    def count(self, accesses_df: DataFrame, stored_df: DataFrame, label: str) -> None:
        """Record the requests for questions in `stored_df`. A no-op unless overridden."""


class CountingAdmissionStage(AdmissionStage):
    """Looks up known questions in `counters` and increments their access counts in that table.

    The table is read once per batch and reused for both the decisions and the updated counts.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        topics: TopicBackend,
        counters: KeyedTable,
    ):
        super().__init__(
            spark,
            folder,
            topics,
            lambda requests_df: materialize(counters.matching(requests_df)),
        )
        self.counters = counters

    def count(self, accesses_df: DataFrame, stored_df: DataFrame, label: str) -> None:
        counts_df = admission.count_accesses(accesses_df)
        self.counters.merge(
            label, lambda: admission.bump_access_counts(stored_df, counts_df)
        )


class DeduplicationStage(Stage):
    """Publishes only the first request for each question that is not in `known`.

    `seen` stores a digest of every known or forwarded question, not its text. Each batch is reduced
    to the first request per question, so a hot key is partially aggregated before the shuffle.
    """

    name = "ask_once"
    _DIGEST = "unhex(sha2(question, 256))"

    def __init__(
        self, spark: SparkSession, folder: str, topics: TopicBackend, known: DataFrame
    ):
        super().__init__(spark, folder)
        self.topics = topics
        self.forwarded = self.journal("forwarded", _REQUEST_SCHEMA)
        self.seen = KeyedTable(
            spark, self.folder, Table("seen", "digest binary"), ["digest"]
        )
        self.seen.create(with_columns(known, digest=self._DIGEST))

    def select(self, source: DataFrame) -> DataFrame:
        return source.filter("question IS NOT NULL AND broker_down IS NOT TRUE")

    def process(self, batch: DataFrame, label: str) -> None:
        def get_unseen_requests() -> DataFrame:
            first_request_sql = (
                "min_by(struct(request_id, reference_answer, requested_at), request_id)"
            )
            first_requests_df = batch.groupBy("question").agg(
                *alias_expressions(first=first_request_sql, digest=self._DIGEST)
            )
            candidates_df = materialize(
                first_requests_df.select("question", "digest", "first.*")
            )
            return candidates_df.join(
                self.seen.read(near=candidates_df), "digest", "left_anti"
            )

        forwarded_df = self.forwarded.write_once(label, get_unseen_requests)
        _publish_requests(forwarded_df, self.topics, label)
        self.seen.merge(label, lambda: with_columns(forwarded_df, digest=self._DIGEST))
