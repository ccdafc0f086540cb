"""Jobs that report on the stored scores."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gradeloop.dataset import Dataset
from gradeloop.operators import quality_reports
from gradeloop.operators.retries import assign_quality_branch
from gradeloop.operators.topic_reports import count_by_topic
from gradeloop.settings import SCORE_THRESHOLD
from gradeloop.sources.tables import CORPUS_ROWS, STORED_QUESTIONS
from gradeloop.workspace import resolve_output_folder, save


def metrics_report(
    spark: SparkSession,
    data_dir: str,
    *,
    newest: int = 5,
    topics: str | None = None,
    store: str | None = None,
) -> DataFrame:
    """Report message counts per topic, a score summary, the score bands and the latest results."""
    dataset = Dataset(spark, data_dir)
    validated_df = dataset.validated(store)
    report_df = count_by_topic(dataset.log(topics)).selectExpr(
        "'topics' AS section", "topic AS item", "messages AS n"
    )
    summary_df = quality_reports.score_summary(validated_df).selectExpr(
        "'summary' AS section",
        """stack(4, 'count', count, NULL, 'mean', NULL, mean, 'min', NULL, min, 'max', NULL, max)
            AS (item, n, figure)""",
    )
    bands_df = quality_reports.count_by_score_band(validated_df, "n").selectExpr(
        "'bands' AS section", "band AS item", "n", "pct AS figure"
    )
    latest_df = quality_reports.get_latest_results(validated_df, newest).selectExpr(
        "'latest' AS section",
        "string(place) AS item",
        "score AS figure",
        "question",
        "created_at",
    )
    for section_df in (summary_df, bands_df, latest_df):
        report_df = report_df.unionByName(section_df, allowMissingColumns=True)
    return report_df


def quality_filter(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = SCORE_THRESHOLD,
    out_dir: str | None = None,
) -> DataFrame:
    """Partition the stored questions by the score threshold. Null scores never pass.

    Writes the `branch=high` and `branch=low` partitions under `out_dir/questions`.
    """
    questions_df = STORED_QUESTIONS.read(spark, data_dir).select(
        "id", "question", "score"
    )
    out = resolve_output_folder(spark, out_dir, "quality_filter")
    return save(
        assign_quality_branch(questions_df, threshold),
        f"{out}/questions",
        partition_by=["branch"],
    )


def score_trend(
    spark: SparkSession, data_dir: str, *, threshold: float = SCORE_THRESHOLD
) -> DataFrame:
    """Report daily answer quality, with a seven-day moving average to detect model drift."""
    return quality_reports.daily_trend(
        Dataset(spark, data_dir).evaluations(), threshold
    )


def threshold_sweep(
    spark: SparkSession, data_dir: str, *, step_pct: int = 5
) -> DataFrame:
    """Count the answers and questions that would pass each candidate threshold."""
    return quality_reports.threshold_sweep(
        Dataset(spark, data_dir).evaluations(), step_pct
    )


def approx_score_quantiles(
    spark: SparkSession,
    data_dir: str,
    *,
    percents: Sequence[int] = (1, 5, 25, 50, 60, 70, 75, 95, 99),
) -> DataFrame:
    """Estimate score percentiles. As thresholds, p60 and p70 give pass rates of 40% and 30%."""
    return quality_reports.score_quantiles(
        Dataset(spark, data_dir).evaluations(), percents
    )


def quality_by_class(
    spark: SparkSession, data_dir: str, *, threshold: float = SCORE_THRESHOLD
) -> DataFrame:
    """Report evaluation coverage of the corpus and answer quality per subject class."""
    dataset = Dataset(spark, data_dir)
    return quality_reports.quality_by_class(
        dataset.read(CORPUS_ROWS), dataset.evaluations(), threshold
    )
