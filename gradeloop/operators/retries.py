"""Quality decisions for scored answers, and retry logic for low scores and transient errors."""

from functools import reduce

from pyspark.sql import DataFrame

from gradeloop.functions.scores import low_score_reason, zero_if_missing
from gradeloop.functions.sql import with_columns, literal
from gradeloop.functions.times import add_seconds
from gradeloop.settings import (
    MAX_ERROR_ATTEMPTS,
    LOW_SCORE,
    REQUESTS_TOPIC,
    RESULTS_TOPIC,
    MAX_SCORE_ATTEMPTS,
    SCORE_THRESHOLD,
)


def assign_quality_branch(
    df: DataFrame, threshold: float = SCORE_THRESHOLD
) -> DataFrame:
    """Add `branch`, which is `high` or `low`. A null or NaN `score` becomes 0."""
    scored = with_columns(df, score=zero_if_missing("score"))
    return with_columns(
        scored, branch=f"IF(score >= {literal(threshold)}, 'high', 'low')"
    )


def decide_quality(
    scored: DataFrame,
    threshold: float = SCORE_THRESHOLD,
    max_attempts: int = MAX_SCORE_ATTEMPTS,
    *,
    name_score: bool = False,
) -> DataFrame:
    """Add `decision` (`validated`, `retry` or `discarded`) and the destination `topic`.

    Retries also get `next_attempt` and `retry_reason`. The reason includes the score if
    `name_score` is set.
    """
    decisions = with_columns(
        assign_quality_branch(scored, threshold),
        decision=f"""CASE
            WHEN branch = 'high' THEN 'validated'
            WHEN attempt < {max_attempts:d} THEN 'retry'
            ELSE 'discarded'
        END""",
        retry_reason=low_score_reason("score") if name_score else literal(LOW_SCORE),
    )
    return with_columns(
        decisions,
        topic=f"CASE decision WHEN 'validated' THEN '{RESULTS_TOPIC}' WHEN 'retry' THEN '{REQUESTS_TOPIC}' END",
        next_attempt="IF(decision = 'retry', attempt + 1, NULL)",
        retry_reason="IF(decision = 'retry', retry_reason, NULL)",
    ).drop("branch")


def plan_error_retries(
    errors: DataFrame, max_attempts: int = MAX_ERROR_ATTEMPTS, backoff: float = 1.0
) -> DataFrame:
    """Compute each decoded error's retry schedule as columns, so that no error blocks another.

    `state` is `discarded` once the attempts are exhausted, `rejected` for a null or negative delay,
    and otherwise `pending`. A pending retry has `next_attempt`, `wait_s` and `due_at`. The wait
    is the error's delay, multiplied by `backoff` for every attempt after the first.
    """
    classified = with_columns(
        errors,
        state=f"""CASE
            WHEN attempt >= {max_attempts:d} THEN 'discarded'
            WHEN retry_delay_s >= 0 THEN 'pending'
            ELSE 'rejected'
        END""",
    )
    backoff_factor = f"pow({literal(backoff)}, attempt - 1D)"
    scheduled = with_columns(
        classified,
        next_attempt="IF(state = 'pending', attempt + 1, NULL)",
        wait_s=f"IF(state = 'pending', retry_delay_s * {backoff_factor}, NULL)",
    )
    return with_columns(scheduled, due_at=add_seconds("sent_at", "wait_s"))


def union_feeds(**feeds: DataFrame) -> DataFrame:
    """Union request feeds by column name, labelling each in `feed`. Missing columns are null."""
    labelled = (with_columns(df, feed=literal(name)) for name, df in feeds.items())
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), labelled)
