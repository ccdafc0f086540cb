"""Jobs that monitor the pipeline stages: counters, backlog, outages and latency."""

from pyspark.sql import DataFrame, SparkSession

from gradeloop.dataset import Dataset
from gradeloop.functions.scores import percent
from gradeloop.functions.sql import with_columns
from gradeloop.operators import metrics, topic_reports
from gradeloop.operators.admission import admit, distinct_requests
from gradeloop.settings import (
    MAX_ERROR_ATTEMPTS,
    REQUESTS_TOPIC,
    RESPONSE_TOPICS,
    TOPICS,
)
from gradeloop.sources.tables import (
    QUESTION_REQUESTS,
    STORED_QUESTIONS,
    TOPIC_MESSAGES,
    VALIDATED_RESULTS,
)


def _admission_counters(dataset: Dataset, *columns: str) -> DataFrame:
    decisions_df = admit(
        dataset.read(QUESTION_REQUESTS), dataset.read(STORED_QUESTIONS)
    )
    return distinct_requests(decisions_df, "decision AS counter", *columns)


def admission_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise admission: known, new and failed requests, their percentages, and throughput."""
    return metrics.admission_summary(
        _admission_counters(Dataset(spark, data_dir), "requested_at")
    )


def admission_progress(
    spark: SparkSession, data_dir: str, *, every: int = 50
) -> DataFrame:
    """Return the admission stage's running totals at intervals of `every` requests."""
    counters_df = _admission_counters(Dataset(spark, data_dir))
    totals_df = metrics.compute_running_totals(
        counters_df, "request_id", metrics.ADMISSION_TOTALS, every
    )
    return with_columns(totals_df, known_pct=percent("known_requests", "processed"))


def generation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the generation stage: successes, errors by type, and the success rate."""
    dataset = Dataset(spark, data_dir)
    counters_df = metrics.generation_counters(
        dataset.messages(), dataset.recorded_model()
    )
    return metrics.generation_summary(counters_df)


def generation_progress(
    spark: SparkSession, data_dir: str, *, every: int = 10
) -> DataFrame:
    """Return the generation stage's running totals at intervals of `every` messages."""
    dataset = Dataset(spark, data_dir)
    counters_df = metrics.generation_counters(
        dataset.messages(), dataset.recorded_model()
    )
    totals_df = metrics.compute_running_totals(
        counters_df, "seq", metrics.GENERATION_TOTALS, every
    )
    return with_columns(totals_df, success_pct=percent("succeeded", "processed"))


def validation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the scoring stage: validated, retried and discarded answers."""
    dataset = Dataset(spark, data_dir)
    counters_df = metrics.scoring_counters(
        dataset.messages(), dataset.service_encoder()
    )
    return metrics.scoring_summary(counters_df)


def validation_progress(
    spark: SparkSession, data_dir: str, *, every: int = 10
) -> DataFrame:
    """Return the scoring stage's running totals at intervals of `every` messages."""
    dataset = Dataset(spark, data_dir)
    counters_df = metrics.scoring_counters(
        dataset.messages(), dataset.service_encoder()
    )
    totals_df = metrics.compute_running_totals(
        counters_df, "seq", metrics.SCORING_TOTALS, every
    )
    return with_columns(totals_df, validation_pct=percent("validated", "processed"))


def retry_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the retry stage: errors processed, retried and discarded."""
    return metrics.retry_summary(
        metrics.retry_counters(Dataset(spark, data_dir).messages())
    )


def retry_progress(spark: SparkSession, data_dir: str, *, every: int = 10) -> DataFrame:
    """Return the retry stage's running totals at intervals of `every` messages."""
    counters_df = metrics.retry_counters(Dataset(spark, data_dir).messages())
    return metrics.compute_running_totals(
        counters_df, "seq", metrics.RETRY_TOTALS, every
    )


def write_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the storage stage: inserts, updates and failed writes."""
    dataset = Dataset(spark, data_dir)
    counters_df = metrics.storage_counters(dataset.messages())
    return metrics.storage_summary(counters_df, dataset.read(VALIDATED_RESULTS))


def write_progress(spark: SparkSession, data_dir: str, *, every: int = 10) -> DataFrame:
    """Return the storage stage's running totals at intervals of `every` messages."""
    counters_df = metrics.storage_counters(Dataset(spark, data_dir).messages())
    return metrics.compute_running_totals(
        counters_df, "seq", metrics.STORAGE_TOTALS, every
    )


def stage_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly traffic per stage and the running backlog of requests without a response."""
    return topic_reports.compute_hourly_backlog(TOPIC_MESSAGES.read(spark, data_dir))


def outage_periods(
    spark: SparkSession, data_dir: str, *, slot_seconds: int = 600
) -> DataFrame:
    """Find the periods in which the model was mostly overloaded or out of quota."""
    return topic_reports.detect_outages(
        TOPIC_MESSAGES.read(spark, data_dir), slot_seconds
    )


def generation_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the latency of each answer or error from the latest request for its question."""
    messages_df = Dataset(spark, data_dir).sound_messages(
        [REQUESTS_TOPIC, *RESPONSE_TOPICS]
    )
    return topic_reports.compute_latencies(messages_df)


def question_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each question's lifecycle across topics: cost, status and validation time."""
    return topic_reports.summarize_lifecycles(
        Dataset(spark, data_dir).sound_messages(TOPICS)
    )


def runaway_retries(
    spark: SparkSession, data_dir: str, *, max_attempts: int = MAX_ERROR_ATTEMPTS
) -> DataFrame:
    """Find requests that exceeded the retry limit, e.g. when a stage drops the attempt counter."""
    requests_df = Dataset(spark, data_dir).sound_messages([REQUESTS_TOPIC])
    return topic_reports.find_excessive_retries(requests_df, max_attempts)
