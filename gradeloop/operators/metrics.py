"""Per-stage metrics: overall totals, and running totals at every n-th message.

Each message is assigned one `counter` that records its outcome in that stage. Totals, progress
reports and the live stream all aggregate this column.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from gradeloop.functions.scores import percent
from gradeloop.functions.sql import with_columns, is_in, alias_expressions
from gradeloop.models import Encoder, Model
from gradeloop.operators.generation import generate
from gradeloop.operators.results import HAS_REQUIRED_FIELDS
from gradeloop.operators.retries import decide_quality, plan_error_retries
from gradeloop.operators.scoring import add_service_score
from gradeloop.scaling.joins import add_question_exists_flag
from gradeloop.scaling.ordering import add_running_totals
from gradeloop.settings import (
    ANSWERS_TOPIC,
    ERROR_TOPICS,
    EMPTY_RESPONSE,
    OK,
    QUOTA_EXCEEDED,
    OVERLOADED,
    REQUESTS_TOPIC,
    RESULTS_TOPIC,
    UNKNOWN_ERROR,
)
from gradeloop.sources.messages import decode, filter_by_topics
from gradeloop.workspace import materialize

CounterGroups = Mapping[str, tuple[str, ...]]

# Maps each reported total to the counters it sums. A failed send also counts as a new request.
ADMISSION_TOTALS: CounterGroups = {
    "known_requests": ("known",),
    "new_requests": ("sent", "failed"),
    "failed_requests": ("rejected", "failed"),
}
GENERATION_TOTALS: CounterGroups = {
    "succeeded": (OK,),
    "quota_errors": (QUOTA_EXCEEDED,),
    "overload_errors": (OVERLOADED,),
    "other_errors": (EMPTY_RESPONSE, UNKNOWN_ERROR),
}
SCORING_TOTALS: CounterGroups = {
    name: (name,) for name in ("validated", "retried", "discarded")
}
RETRY_TOTALS: CounterGroups = {
    "retried": ("retried",),
    "discarded": ("discarded",),
    "failed": ("failed", "broken"),
}
STORAGE_TOTALS: CounterGroups = {"saved": ("saved",), "failed": ("failed", "broken")}


def _assign_counter(df: DataFrame, counter_expr: str, *extra_cols: str) -> DataFrame:
    return df.selectExpr(
        "seq", f"IF(defect IS NULL, {counter_expr}, 'broken') AS counter", *extra_cols
    )


def _build_count_exprs(totals: CounterGroups) -> list[str]:
    return [
        f"count_if({is_in('counter', counters)}) AS {name}"
        for name, counters in totals.items()
    ]


def generation_counters(messages: DataFrame, model: Model) -> DataFrame:
    """Label each request message with the outcome of its model call, or `broken` if malformed."""
    requests = decode(filter_by_topics(messages, REQUESTS_TOPIC)).selectExpr(
        "seq", "defect", "IF(defect IS NULL, question, NULL) AS question", "attempt"
    )
    return _assign_counter(generate(materialize(requests), model), "outcome")


def scoring_counters(messages: DataFrame, encoder: Encoder) -> DataFrame:
    """Label each answer message as `validated`, `retried`, `discarded` or `broken`."""
    answers = decode(
        filter_by_topics(messages, ANSWERS_TOPIC),
        "reference_answer",
        "generated_answer",
    )
    decisions = decide_quality(add_service_score(answers.drop("payload"), encoder))
    return _assign_counter(decisions, "IF(decision = 'retry', 'retried', decision)")


def retry_counters(messages: DataFrame) -> DataFrame:
    """Label each error message as `retried`, `discarded`, `failed` or `broken`."""
    planned_retries = plan_error_retries(
        decode(filter_by_topics(messages, *ERROR_TOPICS), "retry_delay_s")
    )
    return _assign_counter(
        planned_retries,
        "CASE state WHEN 'pending' THEN 'retried' WHEN 'rejected' THEN 'failed' ELSE state END",
    )


def storage_counters(messages: DataFrame) -> DataFrame:
    """Label each result message as `saved`, `failed` or `broken`, keeping its `question`."""
    results = decode(
        filter_by_topics(messages, RESULTS_TOPIC),
        "reference_answer",
        "generated_answer",
        "score",
    )
    return _assign_counter(
        results, f"IF({HAS_REQUIRED_FIELDS}, 'saved', 'failed')", "question"
    )


def admission_summary(requests: DataFrame) -> DataFrame:
    """Summarize deduplicated requests that have `requested_at` and their decision in `counter`."""
    counts = requests.selectExpr(
        "count(*) AS total",
        *_build_count_exprs(ADMISSION_TOTALS),
        "(unix_micros(max(requested_at)) - unix_micros(min(requested_at))) / 1e6 AS seconds",
    )
    return with_columns(
        counts,
        known_pct=percent("known_requests", "total"),
        new_pct=percent("new_requests", "total"),
        success_pct=percent("total - failed_requests", "total"),
        per_second="try_divide(total, seconds)",
    ).drop("seconds")


def generation_summary(counters: DataFrame) -> DataFrame:
    """Summarize `generation_counters` in one row."""
    totals = {**GENERATION_TOTALS, "broken": ("broken",)}
    counts = counters.selectExpr("count(*) AS processed", *_build_count_exprs(totals))
    return with_columns(counts, success_pct=percent("succeeded", "processed"))


def scoring_summary(counters: DataFrame) -> DataFrame:
    """Summarize `scoring_counters` in one row. The rate is per message, not per question."""
    totals = {**SCORING_TOTALS, "broken": ("broken",)}
    counts = counters.selectExpr("count(*) AS processed", *_build_count_exprs(totals))
    return with_columns(counts, validation_pct=percent("validated", "processed"))


def retry_summary(counters: DataFrame) -> DataFrame:
    """Summarize `retry_counters` in one row."""
    return counters.selectExpr(
        "count(*) AS processed", *_build_count_exprs(RETRY_TOTALS)
    )


def storage_summary(counters: DataFrame, validated: DataFrame) -> DataFrame:
    """Summarize `storage_counters` in one row, given the `validated` table before the upserts."""
    question_counts = counters.groupBy("question").agg(
        *alias_expressions(
            saves="count_if(counter = 'saved')", failures="count_if(counter != 'saved')"
        )
    )
    counts = add_question_exists_flag(question_counts, validated, "stored").selectExpr(
        "coalesce(sum(saves), 0) AS saved",
        "coalesce(sum(failures), 0) AS failed",
        "count_if(saves > 0 AND NOT stored) AS inserted",
    )
    return with_columns(counts, updated="saved - inserted")


def compute_running_totals(
    counters: DataFrame, order_col: str, totals: CounterGroups, interval: int
) -> DataFrame:
    """Return `processed` and the running `totals` every `interval` rows, in `order_col` order."""
    if interval < 1:
        raise ValueError("every must be at least 1")
    sums = {
        name: f"sum(IF({is_in('counter', counters)}, 1, 0))"
        for name, counters in totals.items()
    }
    cumulative = add_running_totals(
        counters.select(order_col, "counter"),
        [order_col],
        {"processed": "sum(1)", **sums},
    )
    return cumulative.filter(f"processed % {interval:d} = 0").selectExpr(
        "processed", order_col, *totals
    )
