"""Reports on answer quality and on the effect of thresholds, encoders and retries."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from gradeloop.functions.arrays import squared_norm
from gradeloop.functions.scores import QUALITY_LEVELS, score_band, percent
from gradeloop.functions.sql import with_columns, is_in, literal, alias_expressions
from gradeloop.functions.times import utc_date
from gradeloop.models import Encoder, Model
from gradeloop.operators.corpus import group_by_class
from gradeloop.operators.scoring import (
    answer_and_score,
    add_service_score,
    add_similarity_score,
    add_stream_score,
)
from gradeloop.scaling.ordering import top_n_rows
from gradeloop.scaling.partitions import group_by_merge_bucket
from gradeloop.settings import CLASSES, SCORE_THRESHOLD
from gradeloop.workspace import materialize


def score_summary(df: DataFrame, digits: int = 4) -> DataFrame:
    """Return one row with the `count` and the rounded `mean`, `min` and `max` of the scores."""
    stat_exprs = (
        f"round({name}(score), {digits:d}) AS {name}" for name in ("mean", "min", "max")
    )
    return df.selectExpr("count(*) AS count", *stat_exprs)


def compute_band_shares(counts: DataFrame, count_col: str) -> DataFrame:
    """Sum `count_col` per band, drop empty bands and add each band's share as `pct`."""
    band_totals = counts.groupBy("band").agg(
        *alias_expressions(**{count_col: f"sum({count_col})"})
    )
    bands = band_totals.filter(f"band IS NOT NULL AND {count_col} > 0")
    return with_columns(bands, pct=percent(count_col, f"sum({count_col}) OVER ()", 2))


def count_by_score_band(df: DataFrame, count_col: str = "answers") -> DataFrame:
    """Return the number of scored rows per score band as `count_col`, and its share as `pct`."""
    return compute_band_shares(
        with_columns(df, band=score_band("score"), **{count_col: "1"}), count_col
    )


def get_latest_results(
    validated: DataFrame, limit: int = 5, width: int = 70
) -> DataFrame:
    """Return the latest results for display, with their 1-based rank in `place`."""
    latest = top_n_rows(validated, ["created_at", "id"], limit, ascending=False)
    return latest.selectExpr(
        "row_number() OVER (ORDER BY created_at DESC, id DESC) AS place",
        f"left(question, {width:d}) AS question",
        "round(score, 4) AS score",
        "created_at",
    )


def daily_trend(history: DataFrame, threshold: float = SCORE_THRESHOLD) -> DataFrame:
    """Return score statistics per UTC day, with a trailing 7-day mean."""
    daily_stats = (
        with_columns(history, utc_day=utc_date("created_at"))
        .groupBy("utc_day")
        .agg(
            *alias_expressions(
                evaluations="count(*)",
                mean_score="avg(score)",
                min_score="min(score)",
                max_score="max(score)",
                pass_pct=f"100D * count_if(score >= {literal(threshold)}) / count(*)",
                total="sum(score)",
            )
        )
    )
    window = "(ORDER BY unix_date(utc_day) RANGE 6 PRECEDING)"
    with_week_mean = with_columns(
        daily_stats,
        week_mean=f"sum(total) OVER {window} / sum(evaluations) OVER {window}",
    )
    return with_week_mean.drop("total")


def threshold_sweep(history: DataFrame, step_pct: int = 5) -> DataFrame:
    """Return how many answers and questions would pass at each threshold from 0 to 100 percent."""
    thresholds = range(0, 101, step_pct)
    question_counts = history.groupBy("question").agg(
        *alias_expressions(n="count(*)"),
        *alias_expressions(
            **{
                f"n{pct}": f"count_if(score >= {literal(pct / 100)})"
                for pct in thresholds
            }
        ),
    )
    pass_count_structs = ", ".join(
        f"""struct({pct} AS threshold_pct, coalesce(sum(n{pct}), 0) AS answers,
            count_if(n{pct} > 0) AS questions)""" for pct in thresholds
    )
    threshold_counts = question_counts.selectExpr(
        f"array({pass_count_structs}) AS passing",
        "sum(n) AS all_answers",
        "count(*) AS all_questions",
    ).selectExpr("inline(passing)", "all_answers", "all_questions")
    return with_columns(
        threshold_counts,
        answer_pct=percent("answers", "all_answers"),
        question_pct=percent("questions", "all_questions"),
    ).drop("all_answers", "all_questions")


def score_quantiles(
    df: DataFrame, percentiles: Sequence[int], accuracy: int = 1000
) -> DataFrame:
    """Return the approximate score at each percentile, with a rank error of at most 1 / `accuracy`.

    Each merge bucket is summarized by evenly spaced quantiles, each representing an equal share
    of its rows.
    """
    probabilities = ", ".join(
        literal((step + 0.5) / accuracy) for step in range(accuracy)
    )
    sketch_expr = f"approx_percentile(score, array({probabilities}), {2 * accuracy:d})"
    bucket_sketches = group_by_merge_bucket(df).agg(
        *alias_expressions(scores=sketch_expr, weight="count(score)")
    )
    cdf = bucket_sketches.selectExpr("explode(scores) AS score", "weight").selectExpr(
        "score",
        "100D * sum(weight) OVER (ORDER BY score) / sum(weight) OVER () AS reached",
    )
    candidates = with_columns(
        cdf, pct=f"explode(array({', '.join(map(literal, percentiles))}))"
    )
    return (
        candidates.filter("reached >= pct")
        .groupBy("pct")
        .agg(*alias_expressions(score="min(score)"))
    )


def quality_by_class(
    corpus: DataFrame,
    history: DataFrame,
    threshold: float = SCORE_THRESHOLD,
    classes: Sequence[int] = CLASSES,
) -> DataFrame:
    """Return coverage and scores per class. Questions missing from the corpus go to class 0.

    A question listed under several classes is assigned the class of its first corpus row.
    """
    question_classes = (
        corpus.filter(
            f"{is_in('class_id', classes)} AND title IS NOT NULL AND body IS NOT NULL"
        )
        .groupBy(*alias_expressions(question="title || ' ' || body"))
        .agg(*alias_expressions(listed_as="min_by(class_id, row_id)"))
    )
    question_stats = history.groupBy("question").agg(
        *alias_expressions(
            n="count(*)",
            total="sum(score)",
            passes=f"count_if(score >= {literal(threshold)})",
        )
    )
    joined = with_columns(
        question_classes.join(question_stats, "question", "full"),
        class_id="coalesce(listed_as, 0)",
    )
    return group_by_class(joined, (0, *classes)).agg(
        *alias_expressions(
            corpus_questions="count(listed_as)",
            evaluated_questions="count(n)",
            evaluations="coalesce(sum(n), 0)",
            mean_score="sum(total) / sum(n)",
            pass_pct="100D * sum(passes) / sum(n)",
        )
    )


def count_levels_by_class(
    evaluated: DataFrame, classes: Sequence[int] = CLASSES
) -> DataFrame:
    """Count the evaluated pairs per class: in total, without an answer and at each quality level."""
    return group_by_class(evaluated, classes).agg(
        *alias_expressions(
            selected="count(tries)",
            failed="count(tries) - count(score)",
            **{name: f"count_if(level = '{name}')" for name in QUALITY_LEVELS},
            mean_score="avg(score)",
        )
    )


def encoder_agreement(
    answers: DataFrame,
    stream_encoder: Encoder,
    service_encoder: Encoder,
    threshold: float = SCORE_THRESHOLD,
) -> DataFrame:
    """Count answers by pass/fail outcome under both scorers, with the absolute score difference."""
    stream_scored = add_stream_score(
        answers.select("reference_answer", "generated_answer"), stream_encoder
    )
    both_scored = add_service_score(
        stream_scored.withColumnRenamed("score", "stream_score"), service_encoder
    )
    abs_diff = "abs(stream_score - score)"
    return both_scored.groupBy(
        *alias_expressions(
            stream_passes=f"stream_score >= {literal(threshold)}",
            service_passes=f"score >= {literal(threshold)}",
        )
    ).agg(
        *alias_expressions(
            answers="count(*)", mean_gap=f"avg({abs_diff})", max_gap=f"max({abs_diff})"
        )
    )


def calibrate_encoders(
    history: DataFrame,
    encoders: Mapping[str, Encoder],
    threshold: float = SCORE_THRESHOLD,
) -> DataFrame:
    """Fit a least-squares linear regression of the stored score on each encoder's similarity.

    The `threshold` column is the similarity at which the fitted score equals the given threshold.
    """
    examples = history.selectExpr("reference_answer", "generated_answer", "score AS y")
    fit_exprs = []
    for i, (name, encoder) in enumerate(encoders.items()):
        x_col = f"x{i}"
        examples = add_similarity_score(examples, encoder).withColumnRenamed(
            "score", x_col
        )
        fit_exprs.append(f"""struct({literal(name)} AS encoder, count(*) AS examples,
                IF(min({x_col}) < max({x_col}), regr_slope(y, {x_col}), NULL) AS slope,
                avg({x_col}) AS mean_x, covar_pop(y, {x_col}) AS covariance)""")
    fits = examples.selectExpr(
        f"array({', '.join(fit_exprs)}) AS fits",
        "avg(y) AS mean_y",
        "var_pop(y) AS variance",
    ).selectExpr("inline(fits)", "mean_y", "variance")
    return with_columns(fits, intercept="mean_y - slope * mean_x").selectExpr(
        "encoder",
        "examples",
        "slope",
        "intercept",
        "IF(slope IS NULL, NULL, sqrt(greatest(variance - slope * covariance, 0))) AS rmse",
        f"try_divide({literal(threshold)} - intercept, slope) AS threshold",
    )


def compute_retry_gain(
    pairs: DataFrame, model: Model, encoder: Encoder, threshold: float = SCORE_THRESHOLD
) -> DataFrame:
    """Retry answers scoring below `threshold` and report the gain per 0.1-wide first-score bin."""
    first_attempts = answer_and_score(with_columns(pairs, attempt="1"), model, encoder)
    below_threshold = first_attempts.filter(f"score < {literal(threshold)}").selectExpr(
        *pairs.columns, "score AS first_score"
    )
    # Scores have 4 decimals. Integer division stops float error from putting 0.3 in the bin below.
    bin_expr = (
        "CAST(greatest(CAST(round(first_score * 10000) AS INT), 0) DIV 1000 AS INT)"
    )
    return (
        answer_and_score(
            with_columns(materialize(below_threshold), attempt="2"), model, encoder
        )
        .groupBy(*alias_expressions(tenth=bin_expr))
        .agg(
            *alias_expressions(
                retried="count(*)",
                answered="count(score)",
                rescued=f"count_if(score >= {literal(threshold)})",
                mean_gain="avg(score - first_score)",
            )
        )
    )


def answer_consistency(history: DataFrame, encoder: Encoder) -> DataFrame:
    """Return the mean pairwise cosine similarity of answers for each question with more than one.

    No self-join is needed. For unit vectors u, the similarities of all ordered pairs add up to
    |sum of u|^2 - sum of |u|^2, and both sums are partially aggregated before the shuffle.
    """
    answers = history.select("question", "score", "generated_answer")
    embedded = with_columns(
        encoder.embed(answers, "generated_answer"), square=squared_norm("embedding")
    )
    component_sums = ", ".join(
        f"sum(embedding[{i}] * scale)" for i in range(encoder.dimensions)
    )
    question_stats = (
        with_columns(embedded, scale="IF(square > 0, 1 / sqrt(square), NULL)")
        .groupBy("question")
        .agg(
            *alias_expressions(
                answers="count(*)",
                units="count(scale)",
                summed=f"array({component_sums})",
                score_range="max(score) - min(score)",
            )
        )
    )
    return with_columns(
        question_stats.filter("answers > 1"), square=squared_norm("summed")
    ).selectExpr(
        "question",
        "answers",
        "IF(units > 1, (square - units) / answers / (answers - 1), 0D) AS consistency",
        "score_range",
    )
