"""Score a `generated_answer` against its human-written `reference_answer`."""

from pyspark.sql import DataFrame

from gradeloop.functions.scores import clamp_score, quality_level
from gradeloop.functions.sql import with_columns, alias_expressions
from gradeloop.models import Encoder, Model
from gradeloop.operators.generation import ANSWERED, generate
from gradeloop.settings import DIRECT_INSTRUCTION, EMPTY_ANSWERS, MAX_ERROR_ATTEMPTS


def add_similarity_score(df: DataFrame, encoder: Encoder) -> DataFrame:
    """Add the answers' raw cosine similarity as `score`, and any failure as `score_error`."""
    compared = encoder.compare(df, "reference_answer", "generated_answer")
    return with_columns(compared, score="similarity", score_error="encoder_error").drop(
        "similarity", "encoder_error"
    )


def add_stream_score(df: DataFrame, encoder: Encoder) -> DataFrame:
    """Add the streaming score: unclamped, to 4 decimals, and 0 with an error for empty text."""
    both_non_empty = "reference_answer != '' AND generated_answer != ''"
    return with_columns(
        add_similarity_score(df, encoder),
        score=f"IF({both_non_empty}, round(score, 4), 0D)",
        score_error=f"IF({both_non_empty}, score_error, '{EMPTY_ANSWERS}')",
    )


def add_service_score(
    df: DataFrame, encoder: Encoder, digits: int | None = 4
) -> DataFrame:
    """Add the service score: clamped to [0, 1], rounded to `digits`, and 0 for null text."""
    score_or_null = (
        "IF(reference_answer IS NULL OR generated_answer IS NULL, NULL, score)"
    )
    scored = with_columns(
        add_similarity_score(df, encoder), score=clamp_score(score_or_null)
    )
    return (
        scored
        if digits is None
        else with_columns(scored, score=f"round(score, {digits:d})")
    )


def score_vectors(
    df: DataFrame, key_col: str, left_col: str, right_col: str
) -> DataFrame:
    """Return the `cosine` similarity, clamped `score` and `failed` flag for each vector pair.

    `key_col` must be unique. Vectors fail, and score 0, if they are null, empty or of unequal
    length, or contain a null or non-finite value. Summing exploded values uses codegen and partial
    aggregation, which takes a tenth of the time of Spark's interpreted array functions.
    """
    exploded = df.selectExpr(
        key_col,
        right_col,
        f"IF(size({left_col}) = size({right_col}), size({left_col}), NULL) AS length",
        f"posexplode_outer({left_col}) AS (place, x)",
    ).selectExpr(
        key_col, "length", "double(x) AS x", f"double(get({right_col}, place)) AS y"
    )
    sums = exploded.groupBy(key_col).agg(
        *alias_expressions(
            dot="sum(x * y)",
            norms="sqrt(sum(x * x) * sum(y * y))",
            complete="count(x * y) = max(length)",
        )
    )
    flagged = with_columns(
        sums, failed="(complete AND norms < double('inf')) IS NOT TRUE"
    )
    similarities = with_columns(
        flagged, cosine="IF(failed OR norms = 0, 0D, try_divide(dot, norms))"
    )
    return with_columns(similarities, score=clamp_score("cosine")).select(
        key_col, "cosine", "score", "failed"
    )


def answer_and_score(requests: DataFrame, model: Model, encoder: Encoder) -> DataFrame:
    """Run and score each row's `attempt` on the streaming path. `score` is null if unanswered."""
    scored = add_stream_score(generate(requests, model), encoder)
    return with_columns(
        scored,
        score=f"IF({ANSWERED}, score, NULL)",
        score_error=f"IF({ANSWERED}, score_error, NULL)",
    )


def evaluate(
    pairs: DataFrame, model: Model, encoder: Encoder, tries: int = MAX_ERROR_ATTEMPTS
) -> DataFrame:
    """Answer and score each pair on the direct path, which retries only failed calls.

    Adds `tries`, `generated_answer`, its unrounded service `score` and its `level`. The last
    three are null if every attempt failed. Null text is treated as an empty string.
    """
    if tries < 1:
        raise ValueError("tries must be at least 1")
    filled = pairs.fillna("", ["question", "reference_answer"])
    scored = add_service_score(
        model.first_answer(filled, DIRECT_INSTRUCTION, tries), encoder, None
    )
    scored = with_columns(scored, score="IF(generated_answer IS NULL, NULL, score)")
    return with_columns(scored, level=quality_level("score"))
