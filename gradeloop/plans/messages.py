"""Jobs that decode, inspect and publish messages, and schedule retries."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from gradeloop.clock import DEFAULT_STAMP
from gradeloop.dataset import Dataset
from gradeloop.functions.sql import with_columns, literal
from gradeloop.operators import retries, topic_reports
from gradeloop.operators.admission import as_first_attempts, distinct_requests
from gradeloop.settings import (
    MAX_ERROR_ATTEMPTS,
    ERROR_TOPICS,
    LOW_SCORE,
    REQUESTS_TOPIC,
    MAX_SCORE_ATTEMPTS,
    SCORE_THRESHOLD,
)
from gradeloop.sources import messages as wire
from gradeloop.sources.journal import generate_label
from gradeloop.sources.tables import QA_PAIRS, QA_RESULTS, STORED_QUESTIONS
from gradeloop.sources.topics import open_topics
from gradeloop.workspace import (
    materialize,
    resolve_output_folder,
    write_report,
    save,
    new_run_partition,
)


def decode_messages(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Decode the messages of all topics and payload formats into one typed table.

    Malformed messages are written to `out_dir/quarantine`.
    """
    fields = [name for name in wire.FIELDS if name != "request_id"]
    decoded_df = wire.decode(Dataset(spark, data_dir).messages(), *fields)
    decoded_df = materialize(
        with_columns(decoded_df, payload="IF(defect IS NULL, NULL, payload)")
    )
    out = resolve_output_folder(spark, out_dir, "decode_messages")
    save(
        wire.get_malformed_messages(decoded_df), new_run_partition(f"{out}/quarantine")
    )
    return wire.filter_valid_messages(decoded_df).selectExpr("seq", "topic", *fields)


def quarantine_messages(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write malformed messages to `out_dir/quarantine` with the rejection reason."""
    malformed_df = wire.get_malformed_messages(
        wire.decode(Dataset(spark, data_dir).messages())
    )
    out = resolve_output_folder(spark, out_dir, "quarantine_messages")
    return save(malformed_df, new_run_partition(f"{out}/quarantine")).drop("sent_at")


def publish_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = DEFAULT_STAMP,
    topics: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish the question file as first-attempt requests and return the decoded request topic.

    `topics` is `kafka://host:port` or a folder, and defaults to `out_dir/topics`.
    """
    topics = (
        topics or f"{resolve_output_folder(spark, out_dir, 'publish_requests')}/topics"
    )
    destination = open_topics(spark, topics)
    pairs_df = QA_PAIRS.read(spark, data_dir, spread=True).filter(
        "question IS NOT NULL"
    )
    requests_df = as_first_attempts(
        with_columns(pairs_df, request_id="pair_id", requested_at=lit(now))
    )
    destination.publish(
        wire.encode(requests_df, {REQUESTS_TOPIC: wire.REQUEST_KEYS}), generate_label()
    )
    decoded_df = wire.decode(
        destination.read(REQUESTS_TOPIC), "request_id", "reference_answer", "event_time"
    )
    return with_columns(decoded_df, seq="request_id").selectExpr(
        "seq",
        "topic",
        "payload",
        "question",
        "reference_answer",
        "attempt",
        "event_time",
    )


def peek_topics(
    spark: SparkSession,
    data_dir: str,
    *,
    names: Sequence[str] = (),
    count: int = 5,
    topics: str | None = None,
) -> DataFrame:
    """Return the first raw messages of the topics in `names`, or of all topics if it is empty."""
    log_df = Dataset(spark, data_dir).log(topics)
    return topic_reports.get_first_messages(
        wire.filter_by_topics(log_df, *names) if names else log_df, count
    )


def topic_end_offsets(
    spark: SparkSession, data_dir: str, *, topics: str | None = None
) -> DataFrame:
    """Report end offsets and message counts for every topic and partition."""
    return topic_reports.summarize_offsets(Dataset(spark, data_dir).log(topics))


def message_shape_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the payload key sets in each topic to detect schema mismatches between stages."""
    return topic_reports.summarize_payload_keys(
        wire.with_key_names(Dataset(spark, data_dir).messages())
    )


def merge_request_feeds(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = SCORE_THRESHOLD,
    max_attempts: int = MAX_ERROR_ATTEMPTS,
) -> DataFrame:
    """Union first attempts, error retries and low-score retries into one request feed."""
    dataset = Dataset(spark, data_dir)
    text_cols = ("question", "reference_answer")
    first_attempts_df = distinct_requests(dataset.asked(), *text_cols, "requested_at")
    errors_df = dataset.sound_messages(ERROR_TOPICS, "reference_answer")
    low_scores_df = dataset.read(QA_RESULTS).filter(f"score < {literal(threshold)}")
    merged_df = retries.union_feeds(
        first=first_attempts_df.selectExpr(
            "request_id AS source_id",
            *text_cols,
            "1 AS attempt",
            "requested_at AS event_time",
        ),
        error=errors_df.filter(f"attempt < {max_attempts:d}").selectExpr(
            "seq AS source_id",
            *text_cols,
            "attempt + 1 AS attempt",
            "sent_at AS event_time",
        ),
        low_score=low_scores_df.selectExpr(
            "id AS source_id",
            *text_cols,
            "2 AS attempt",
            f"'{LOW_SCORE}' AS retry_reason",
        ),
    )
    return merged_df.selectExpr(
        "feed", "source_id", *text_cols, "attempt", "event_time", "retry_reason"
    )


def plan_backoff_retries(
    spark: SparkSession,
    data_dir: str,
    *,
    max_attempts: int = MAX_ERROR_ATTEMPTS,
    backoff: float = 2.0,
    out_dir: str | None = None,
) -> DataFrame:
    """Schedule retries for a backlog of errors using exponential backoff.

    Errors that are not retried are written to `out_dir/not_retried` with the reason.
    """
    errors_df = wire.filter_by_topics(
        Dataset(spark, data_dir).messages(), *ERROR_TOPICS
    )
    decoded_df = wire.decode(errors_df, "reference_answer", "retry_delay_s")
    decisions_df = with_columns(
        retries.plan_error_retries(decoded_df, max_attempts, backoff),
        reason="""CASE
            WHEN defect IS NOT NULL THEN defect
            WHEN state = 'discarded' THEN 'no_attempt_left'
            WHEN state = 'rejected' THEN 'bad_delay'
        END""",
    )
    retry_plan_df = materialize(
        with_columns(decisions_df, payload="IF(reason IS NULL, NULL, payload)")
    )
    not_retried_df = retry_plan_df.filter("reason IS NOT NULL").select(
        "seq", "topic", "payload", "reason"
    )
    out = resolve_output_folder(spark, out_dir, "plan_backoff_retries")
    save(not_retried_df, new_run_partition(f"{out}/not_retried"))
    return retry_plan_df.filter("reason IS NULL").selectExpr(
        "seq", "question", "reference_answer", "next_attempt", "wait_s", "due_at"
    )


def _publish_retry_requests(
    decisions_df: DataFrame, now: datetime, topics: str
) -> DataFrame:
    """Publish a request for each stored answer marked for retry, and return those rows."""
    retries_df = with_columns(
        decisions_df.filter("decision = 'retry'"),
        seq="id",
        request_id="id",
        attempt="next_attempt",
        sent_at=lit(now),
    )
    requests_df = wire.encode(
        retries_df, {REQUESTS_TOPIC: wire.REQUEST_KEYS | wire.LOW_SCORE_KEYS}
    )
    open_topics(decisions_df.sparkSession, topics).publish(
        requests_df, generate_label()
    )
    return retries_df


def requeue_low_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = SCORE_THRESHOLD,
    max_attempts: int = MAX_SCORE_ATTEMPTS,
    now: datetime = DEFAULT_STAMP,
    store: str | None = None,
    topics: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Requeue stored answers that score below the threshold after it has been raised.

    `topics` is `kafka://host:port` or a folder, and defaults to `out_dir/topics`. Low-scoring
    answers that have exhausted their attempts are written to `out_dir/no_attempt_left`. `store`
    specifies a live validated table to use instead of the dataset's.
    """
    out = resolve_output_folder(spark, out_dir, "requeue_low_scores")
    low_scores_df = (
        Dataset(spark, data_dir)
        .validated(store)
        .filter(f"score < {literal(threshold)}")
    )
    decisions_df = retries.decide_quality(
        low_scores_df, threshold, max_attempts, name_score=True
    )
    retries_df = _publish_retry_requests(decisions_df, now, topics or f"{out}/topics")
    exhausted_df = decisions_df.filter("decision = 'discarded'").selectExpr(
        "id", "question", "score", "attempt"
    )
    write_report(
        spark,
        out,
        no_attempt_left=save(
            exhausted_df, new_run_partition(f"{out}/no_attempt_left")
        ).count(),
    )
    return retries_df.selectExpr(
        "id",
        "question",
        "reference_answer",
        "attempt",
        "retry_reason",
        "sent_at AS event_time",
    )


def review_tables(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str,
    counters: str | None = None,
    threshold: float = SCORE_THRESHOLD,
    max_attempts: int = MAX_SCORE_ATTEMPTS,
    now: datetime = DEFAULT_STAMP,
    topics: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Join the live access counts with the validated scores, and requeue low-scoring answers.

    `store` is the location of the validated table, and `counters` is the admission stream's output
    folder if it differs from `store`. Neither is modified. Each question's `action` is `keep`,
    `requeue`, `exhausted` or `unvalidated`; requeued questions are published as in
    `requeue_low_scores`. The result is also written to `out_dir/review`.
    """
    dataset = Dataset(spark, data_dir)
    out = resolve_output_folder(spark, out_dir, "review_tables")
    stored_df = dataset.live(STORED_QUESTIONS, counters or store)
    validated_df = dataset.validated(store)
    access_counts_df = stored_df.selectExpr(
        "question", "coalesce(access_count, 1) AS access_count"
    )
    decisions_df = retries.decide_quality(
        validated_df, threshold, max_attempts, name_score=True
    )
    _publish_retry_requests(decisions_df, now, topics or f"{out}/topics")
    review_df = access_counts_df.join(decisions_df, "question", "full").selectExpr(
        "question",
        "access_count",
        "score",
        "attempt",
        """CASE decision
            WHEN 'validated' THEN 'keep'
            WHEN 'retry' THEN 'requeue'
            WHEN 'discarded' THEN 'exhausted'
            ELSE 'unvalidated'
        END AS action""",
    )
    return save(review_df, new_run_partition(f"{out}/review"))
