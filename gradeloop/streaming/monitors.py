"""Stages that monitor topics and update a report after every micro-batch.

Monitors never publish. Quarantining malformed messages is left to the processing stages.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from gradeloop.functions.scores import score_band
from gradeloop.functions.sql import with_columns, literal, alias_expressions
from gradeloop.functions.times import time_bucket, utc_date
from gradeloop.models import Encoder, Model
from gradeloop.operators import metrics
from gradeloop.operators.quality_reports import compute_band_shares, count_by_score_band
from gradeloop.operators.results import storable
from gradeloop.operators.topic_reports import (
    IS_REQUEST,
    IS_RESPONSE,
    flag_answered,
    bucket_responses,
)
from gradeloop.scaling.ordering import top_n_per_group
from gradeloop.scaling.partitions import rebalance_scan
from gradeloop.settings import (
    DAILY_QUOTA,
    QUOTA_ERRORS_TOPIC,
    REQUESTS_TOPIC,
    RESPONSE_TIMEOUT_S,
    RESPONSE_TOPICS,
    RESULTS_TOPIC,
    TOPICS,
)
from gradeloop.sources.keyed_table import KeyedTable
from gradeloop.sources.messages import decode, filter_valid_messages
from gradeloop.sources.tables import Table
from gradeloop.streaming.stage import SubscriberStage
from gradeloop.workspace import cached, materialize


class MetricsMonitor(SubscriberStage):
    """Counts message outcomes per stage. The latest entry in `totals` holds the running totals."""

    name = "metrics"
    consumes = TOPICS

    def __init__(
        self, spark: SparkSession, folder: str, model: Model, encoder: Encoder
    ):
        super().__init__(spark, folder)
        self.model = model
        self.encoder = encoder
        self.totals = self.journal(
            "totals", "stage string, counter string, messages bigint"
        )

    def process(self, batch: DataFrame, label: str) -> None:
        with cached(rebalance_scan(batch)) as messages:
            self.totals.write_once(label, lambda: self._add(messages))

    def _add(self, messages: DataFrame) -> DataFrame:
        counters_by_stage = {
            "generation": metrics.generation_counters(messages, self.model),
            "scoring": metrics.scoring_counters(messages, self.encoder),
            "retry": metrics.retry_counters(messages),
            "storage": metrics.storage_counters(messages),
        }
        increment_dfs = (
            df.selectExpr(f"{literal(stage)} AS stage", "counter", "1L AS messages")
            for stage, df in counters_by_stage.items()
        )
        combined_df = reduce(DataFrame.unionByName, increment_dfs, self.totals.latest())
        return combined_df.groupBy("stage", "counter").agg(
            *alias_expressions(messages="sum(messages)")
        )


class QuotaMonitor(SubscriberStage):
    """Counts model calls per day, and records when the `quota` was exhausted.

    A late-arriving call can move that time earlier, so each day retains its `quota` earliest
    call timestamps.
    """

    name = "quota"
    consumes = (REQUESTS_TOPIC, QUOTA_ERRORS_TOPIC)

    def __init__(self, spark: SparkSession, folder: str, quota: int = DAILY_QUOTA):
        super().__init__(spark, folder)
        self.quota = quota
        self.days = self.journal(
            "days",
            "utc_day date, calls bigint, quota_errors bigint, over_quota bigint,"
            " exhausted_at timestamp, earliest array<timestamp>",
        )

    def process(self, batch: DataFrame, label: str) -> None:
        self.days.write_once(label, lambda: self._add(batch))

    def usage(self) -> DataFrame:
        return self.days.latest().drop("earliest")

    def _add(self, batch: DataFrame) -> DataFrame:
        messages = decode(rebalance_scan(batch)).filter(
            f"defect IS NULL OR NOT {IS_REQUEST}"
        )
        dated_df = with_columns(
            messages, utc_day=utc_date("sent_at"), is_call=IS_REQUEST
        )
        events_df = materialize(dated_df.select("utc_day", "is_call", "sent_at"))
        counts_df = events_df.selectExpr(
            "utc_day",
            "IF(is_call, 1L, 0L) AS calls",
            "IF(is_call, 0L, 1L) AS quota_errors",
        )
        earliest_calls_df = top_n_per_group(
            events_df.filter("is_call"), ["utc_day"], ["sent_at"], self.quota
        )
        daily_usage_df = (
            self.days.latest()
            .unionByName(counts_df, allowMissingColumns=True)
            .unionByName(
                earliest_calls_df.selectExpr("utc_day", "array(sent_at) AS earliest"),
                allowMissingColumns=True,
            )
            .groupBy("utc_day")
            .agg(
                *alias_expressions(
                    calls="sum(calls)",
                    quota_errors="sum(quota_errors)",
                    earliest="sort_array(flatten(collect_list(earliest)))",
                )
            )
        )
        return with_columns(
            daily_usage_df,
            earliest=f"slice(earliest, 1, {self.quota:d})",
            over_quota=f"greatest(calls - {self.quota:d}, 0)",
            exhausted_at=f"get(earliest, {self.quota - 1:d})",
        )


class TimeoutMonitor(SubscriberStage):
    """Tracks requests with no response within `timeout_s` seconds in the `flagged` table.

    A response can arrive any time before or after its request, so new requests are checked
    against all responses so far, and flagged requests against new responses. Both tables are looked
    up by question and time bucket (`slot`), so a batch reads only its own and adjacent buckets.
    """

    name = "timeouts"
    consumes = (REQUESTS_TOPIC, *RESPONSE_TOPICS)
    _SLOT = ("question", "slot")

    def __init__(
        self, spark: SparkSession, folder: str, timeout_s: int = RESPONSE_TIMEOUT_S
    ):
        super().__init__(spark, folder)
        self.timeout_s = timeout_s
        slots_table = Table(
            "slots",
            "question string, slot bigint, first_at timestamp, last_at timestamp",
        )
        self.responses = KeyedTable(spark, self.folder, slots_table, self._SLOT)
        flagged_table = Table(
            "flagged",
            "seq bigint, question string, attempt int, sent_at timestamp, slot bigint,"
            " answered boolean",
        )
        self.flagged = KeyedTable(
            spark,
            self.folder,
            flagged_table,
            ["seq", "attempt"],
            found_by=self._SLOT,
            keep="NOT answered",
        )

    def process(self, batch: DataFrame, label: str) -> None:
        messages = materialize(
            filter_valid_messages(decode(rebalance_scan(batch))).drop("payload")
        )
        new_slots_df = materialize(
            bucket_responses(messages.filter(IS_RESPONSE), self.timeout_s)
        )

        def merge_slot_bounds() -> DataFrame:
            by_slot = new_slots_df.unionByName(
                self.responses.matching(new_slots_df)
            ).groupBy(*self._SLOT)
            return by_slot.agg(
                *alias_expressions(first_at="min(first_at)", last_at="max(last_at)")
            )

        def compute_flag_updates() -> DataFrame:
            request_slot = time_bucket("sent_at", self.timeout_s)
            requests = with_columns(
                messages.filter(IS_REQUEST).drop("topic"), slot=request_slot
            )
            slots_df = self.responses.read(
                with_columns(requests, slot="explode(array(slot, slot + 1))")
            )
            unanswered_df = flag_answered(requests, slots_df, self.timeout_s).filter(
                "NOT answered"
            )
            flagged_df = self.flagged.read(
                with_columns(new_slots_df, slot="explode(array(slot, slot - 1))")
            )
            resolved_df = flag_answered(
                flagged_df, new_slots_df, self.timeout_s
            ).filter("answered")
            return with_columns(
                unanswered_df.unionByName(resolved_df), slot=request_slot
            )

        self.responses.merge(label, merge_slot_bounds)
        self.flagged.merge(label, compute_flag_updates)


class ScoreBandsMonitor(SubscriberStage):
    """Maintains the validated table's score band counts in `bands`, seeded from `validated_df`.

    `scores` holds each question's current score. Counts are updated incrementally: each changed
    question decrements its old band and increments its new one, which avoids a full recount.
    """

    name = "bands"
    consumes = (RESULTS_TOPIC,)

    def __init__(self, spark: SparkSession, folder: str, validated_df: DataFrame):
        super().__init__(spark, folder)
        scores_table = Table(
            "scores", "question string, seq bigint, score double, old_score double"
        )
        self.scores = KeyedTable(spark, self.folder, scores_table, ["question"])
        self.scores.create(
            with_columns(validated_df, seq="bigint(NULL)", old_score="double(NULL)")
        )
        self.bands = self.journal("bands", "band string, questions bigint, pct double")
        self.bands.write_once(
            "initial", lambda: count_by_score_band(self.scores.read(), "questions")
        )

    def process(self, batch: DataFrame, label: str) -> None:
        changed_df = self.scores.merge(label, lambda: self._changed_scores(batch))

        def apply_band_deltas() -> DataFrame:
            deltas_df = with_columns(
                changed_df, entered=score_band("score"), vacated=score_band("old_score")
            ).selectExpr("stack(2, entered, 1L, vacated, -1L) AS (band, questions)")
            return compute_band_shares(
                deltas_df.unionByName(self.bands.latest().drop("pct")), "questions"
            )

        self.bands.write_once(label, apply_band_deltas)

    def _changed_scores(self, batch: DataFrame) -> DataFrame:
        decoded_df = decode(
            rebalance_scan(batch), "reference_answer", "generated_answer", "score"
        )
        latest_df = materialize(
            storable(filter_valid_messages(decoded_df))
            .groupBy("question")
            .agg(*alias_expressions(seq="max(seq)", score="max_by(score, seq)"))
        )
        existing_df = self.scores.read(near=latest_df).selectExpr(
            "question", "seq AS old_seq", "score AS old_score"
        )
        return latest_df.join(existing_df, "question", "left").filter(
            "old_seq IS NULL OR seq > old_seq"
        )
