"""Streaming job entry points. Each runs a stage and returns its cumulative output.

`options` are passed to `StreamRun`: `out_dir`, `topics`, `follow` and `files_per_batch`.
"""

from pyspark.sql import DataFrame, SparkSession

from gradeloop.clock import Clock, ManualClock, SystemClock
from gradeloop.functions.sql import with_columns
from gradeloop.models import Encoder, Model
from gradeloop.paths import SharedPath
from gradeloop.plans import messages
from gradeloop.settings import (
    DAILY_QUOTA,
    MAX_ERROR_ATTEMPTS,
    REQUESTS_TOPIC,
    RESPONSE_TIMEOUT_S,
    MAX_SCORE_ATTEMPTS,
    SCORE_THRESHOLD,
)
from gradeloop.sources.database import VALIDATED_TABLE, ValidatedDatabase
from gradeloop.sources.keyed_table import KeyedTable
from gradeloop.sources.tables import (
    CACHE_CALLS,
    QUESTION_REQUESTS,
    STORED_QUESTIONS,
    VALIDATED_RESULTS,
    Table,
)
from gradeloop.stores import ValidatedStore, open_database, read_if_present
from gradeloop.streaming.answering import GenerationStage, RetryStage
from gradeloop.streaming.intake import (
    DeduplicationStage,
    CountingAdmissionStage,
    KnownQuestionLookup,
)
from gradeloop.streaming.judging import QualityStage, ScoringStage
from gradeloop.streaming.loop import FeedbackLoop, read_stage_counters
from gradeloop.streaming.monitors import (
    ScoreBandsMonitor,
    MetricsMonitor,
    QuotaMonitor,
    TimeoutMonitor,
)
from gradeloop.streaming.run import StreamRun
from gradeloop.streaming.storage import CacheStage, DatabaseStage, UpsertStage
from gradeloop.workspace import resolve_output_folder, write_report


def admission_stream(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Increment the access count for each request of a stored question, and publish the rest."""
    run = StreamRun(spark, data_dir, "admission_stream", **options)
    counters = KeyedTable(spark, run.out, STORED_QUESTIONS, ["question"])
    counters.create(run.data.read(STORED_QUESTIONS))
    stage = CountingAdmissionStage(spark, run.out, run.topics, counters)
    stage.run(run.stream(QUESTION_REQUESTS), follow=run.follow)
    sent_columns = {
        "topic": f"'{REQUESTS_TOPIC}'",
        "attempt": "1",
        "reference_answer": "reference_answer",
        "event_time": "requested_at",
    }
    return stage.decisions.read().selectExpr(
        "request_id",
        "question",
        "decision",
        *(
            f"IF(decision = 'sent', {expr}, NULL) AS {name}"
            for name, expr in sent_columns.items()
        ),
    )


def ask_once_stream(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Publish only the first request for each unstored question, to avoid duplicate model calls."""
    run = StreamRun(spark, data_dir, "ask_once_stream", **options)
    stage = DeduplicationStage(
        spark, run.out, run.topics, run.data.read(STORED_QUESTIONS)
    )
    stage.run(run.stream(QUESTION_REQUESTS), follow=run.follow)
    return stage.forwarded.read()


def generation_stream(
    spark: SparkSession, data_dir: str, *, model: Model | None = None, **options
) -> DataFrame:
    """Call the model for every request, and route each answer or transient error to its topic."""
    run = StreamRun(spark, data_dir, "generation_stream", **options)
    stage = GenerationStage(
        spark, run.out, run.topics, model or run.data.recorded_model()
    )
    run.consume(stage)
    return stage.calls.read().drop("request_id", "sent_at")


def quality_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    encoder: Encoder | None = None,
    threshold: float = SCORE_THRESHOLD,
    max_attempts: int = MAX_SCORE_ATTEMPTS,
    **options,
) -> DataFrame:
    """Score answers with the stream encoder, forward those that pass and retry low-scoring ones."""
    run = StreamRun(spark, data_dir, "quality_stream", **options)
    encoder = encoder or run.data.stream_encoder()
    stage = QualityStage(spark, run.out, run.topics, encoder, threshold, max_attempts)
    run.consume(stage)
    return stage.verdicts.read().selectExpr(
        "seq",
        "score",
        "score_error",
        "decision",
        "topic",
        "next_attempt",
        "retry_reason",
    )


def scoring_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    encoder: Encoder | None = None,
    threshold: float = SCORE_THRESHOLD,
    max_attempts: int = MAX_SCORE_ATTEMPTS,
    **options,
) -> DataFrame:
    """Score answers with the service encoder; return the published compact results and retries."""
    run = StreamRun(spark, data_dir, "scoring_stream", **options)
    encoder = encoder or run.data.service_encoder()
    stage = ScoringStage(spark, run.out, run.topics, encoder, threshold, max_attempts)
    run.consume(stage)
    published_df = stage.verdicts.read().filter("topic IS NOT NULL")
    return published_df.selectExpr(
        "seq",
        "topic",
        "question",
        "reference_answer",
        "IF(decision = 'validated', generated_answer, NULL) AS generated_answer",
        "IF(decision = 'validated', score, NULL) AS score",
        "coalesce(next_attempt, attempt) AS attempt",
        "retry_reason",
    )


def retry_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    clock: Clock | None = None,
    max_attempts: int = MAX_ERROR_ATTEMPTS,
    backoff: float = 1.0,
    **options,
) -> DataFrame:
    """Retry requests that failed with a quota or overload error, after their backoff delay.

    Without a `clock`, the job uses system time if `follow` is set and event time otherwise.
    """
    run = StreamRun(spark, data_dir, "retry_stream", **options)
    clock = clock or (SystemClock() if run.follow else None)
    stage = RetryStage(spark, run.out, run.topics, clock, max_attempts, backoff)
    run.consume(stage)
    return stage.states().selectExpr(
        "seq", "question", "state", "next_attempt", "due_at"
    )


def upsert_stream(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Upsert validated results by question into a copy of the validated table."""
    run = StreamRun(spark, data_dir, "upsert_stream", **options)
    store = ValidatedStore(spark, run.out, copy_of=data_dir)
    stage = UpsertStage(spark, run.out, store, run.sequenced)
    run.consume(stage)
    write_report(spark, run.out, **stage.rejects())
    return stage.store.read().selectExpr(
        "question",
        "id",
        "reference_answer",
        "generated_answer",
        "score",
        "attempt",
        "created_at",
    )


def upsert_to_database(
    spark: SparkSession,
    data_dir: str,
    *,
    url: str | None = None,
    table: str = VALIDATED_TABLE,
    **options,
) -> DataFrame:
    """Upsert validated results by question into the SQL database at the JDBC `url`.

    A new table is seeded with the dataset's validated rows. Credentials come from the
    environment variables GRADELOOP_DB_USER and GRADELOOP_DB_PASSWORD. Without a `url` the job
    uses an embedded database under `out_dir`, which works on a single machine only.
    """
    run = StreamRun(spark, data_dir, "upsert_to_database", **options)
    database = open_database(
        ValidatedDatabase, spark, run.out, url, table, copy_of=data_dir
    )
    stage = DatabaseStage(spark, run.out, database, run.sequenced)
    run.consume(stage)
    write_report(spark, run.out, **stage.rejects())
    return database.read()


def answer_cache_stream(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Apply put, lookup and clear operations to the answer cache, and return the lookup results."""
    run = StreamRun(spark, data_dir, "answer_cache_stream", **options)
    stage = CacheStage(spark, run.out)
    stage.run(run.stream(CACHE_CALLS), follow=run.follow)
    return stage.lookups.read()


def _build_known_question_lookup(
    run: StreamRun, store: ValidatedStore | ValidatedDatabase, track_store: bool
) -> KnownQuestionLookup:
    if track_store:
        return (
            store.read if isinstance(store, ValidatedStore) else lambda _: store.read()
        )
    snapshot = KeyedTable(
        run.data.spark, run.out, Table("known", "question string"), ["question"]
    )
    snapshot.create(store.read())
    return snapshot.read


def feedback_loop_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    model: Model | None = None,
    encoder: Encoder | None = None,
    clock: Clock | None = None,
    threshold: float = SCORE_THRESHOLD,
    score_attempts: int = MAX_SCORE_ATTEMPTS,
    error_attempts: int = MAX_ERROR_ATTEMPTS,
    track_store: bool = False,
    url: str | None = None,
    table: str = VALIDATED_TABLE,
    **options,
) -> DataFrame:
    """Run the feedback loop as streams linked by topics, and return each request's final state.

    Answers are stored in `out_dir` or, given a JDBC `url`, in that database's `table`. Questions
    already stored when the job first starts count as known. With `track_store`, so do those that
    the loop has stored since, which saves model calls but makes the outcome depend on timing.

    Without a `clock`, retries wait in real time if a custom `model` is given or `follow` is set.
    Otherwise, recorded calls are replayed with a manual clock that skips the delays.
    """
    run = StreamRun(spark, data_dir, "feedback_loop_stream", **options)
    if clock is None:
        clock = (
            SystemClock() if model or run.follow else ManualClock(SystemClock().now())
        )
    if url:
        store = open_database(
            ValidatedDatabase, spark, run.out, url, table, copy_of=data_dir
        )
    else:
        store = ValidatedStore(spark, run.out, copy_of=data_dir)
    loop = FeedbackLoop(
        spark,
        run.out,
        topics=run.topics,
        store=store,
        known=_build_known_question_lookup(run, store, track_store),
        model=model or run.data.recorded_model(),
        encoder=encoder or run.data.stream_encoder(),
        clock=clock,
        threshold=threshold,
        score_attempts=score_attempts,
        error_attempts=error_attempts,
    )
    # The loop publishes to its own topics, so recorded broker outages do not apply.
    requests = with_columns(run.stream(QUESTION_REQUESTS), broker_down="false")
    if run.follow:
        loop.follow(requests)
    else:
        loop.drain(requests)
    return loop.outcomes().drop("reason")


def live_run_counters(
    spark: SparkSession,
    data_dir: str,
    *,
    model: Model | None = None,
    encoder: Encoder | None = None,
    clock: Clock | None = None,
    **options,
) -> DataFrame:
    """Run the streaming loop until no retry is pending, and return the observed stage counters."""
    options["out_dir"] = resolve_output_folder(
        spark, options.get("out_dir"), "live_run_counters"
    )
    feedback_loop_stream(
        spark, data_dir, model=model, encoder=encoder, clock=clock, **options
    )
    return read_stage_counters(spark, options["out_dir"])


def run_counters(spark: SparkSession, data_dir: str, *, run_dir: str) -> DataFrame:
    """Return the stage counters of the running or finished streams with output in `run_dir`.

    Only the stage journals are read, so no model, encoder or dataset is needed.
    """
    if not SharedPath(spark, run_dir).exists():
        raise FileNotFoundError(run_dir)
    return read_stage_counters(spark, run_dir)


def review_live_tables(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Update the access counters and the validated table, then run `review_tables`."""
    if options.get("follow"):
        raise ValueError(
            "a review needs streams that end; use review_tables beside live ones"
        )
    out_dir = options["out_dir"] = resolve_output_folder(
        spark, options.get("out_dir"), "review_live_tables"
    )
    admission_stream(spark, data_dir, **options)
    upsert_stream(spark, data_dir, **options)
    topics = options.get("topics")
    return messages.review_tables(
        spark, data_dir, store=out_dir, topics=topics, out_dir=out_dir
    )


def metrics_stream(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Maintain cumulative counters for the generation, scoring, retry and storage stages."""
    run = StreamRun(spark, data_dir, "metrics_stream", **options)
    stage = MetricsMonitor(
        spark, run.out, run.data.recorded_model(), run.data.service_encoder()
    )
    run.consume(stage)
    return stage.totals.latest()


def quota_usage_stream(
    spark: SparkSession, data_dir: str, *, quota: int = DAILY_QUOTA, **options
) -> DataFrame:
    """Track daily model calls against the quota, and record when it was exhausted."""
    run = StreamRun(spark, data_dir, "quota_usage_stream", **options)
    stage = QuotaMonitor(spark, run.out, quota)
    run.consume(stage)
    return stage.usage()


def unanswered_requests_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    timeout_s: int = RESPONSE_TIMEOUT_S,
    **options,
) -> DataFrame:
    """Flag requests that received neither an answer nor an error within the timeout."""
    run = StreamRun(spark, data_dir, "unanswered_requests_stream", **options)
    stage = TimeoutMonitor(spark, run.out, timeout_s)
    run.consume(stage)
    return stage.flagged.read().drop("slot", "answered")


def score_bands_stream(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Maintain the validated table's score band counts as new results overwrite old ones."""
    run = StreamRun(spark, data_dir, "score_bands_stream", **options)
    stage = ScoreBandsMonitor(
        spark, run.out, read_if_present(spark, VALIDATED_RESULTS, data_dir)
    )
    run.consume(stage)
    return stage.bands.latest()
