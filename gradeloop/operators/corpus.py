"""Validation and cleaning of a question-and-answer corpus, with counts of the removed rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData

from gradeloop.functions.sql import with_columns, is_in, alias_expressions
from gradeloop.functions.text import null_if_missing
from gradeloop.settings import CLASS_CAP, CLASSES, MAX_LENGTH, MIN_LENGTH


def validate_corpus(
    corpus: DataFrame,
    min_length: int = MIN_LENGTH,
    max_length: int = MAX_LENGTH,
    classes: Sequence[int] = CLASSES,
) -> DataFrame:
    """Add `question`, `reference_answer` and `flaw` to rows of class, title, body and answer.

    The question is the title and body joined by a space, untrimmed. `flaw` is the first failed
    check: `missing` (a field), `length` (of the question) or `class`. It is null for valid rows.
    """
    normalized_fields = {
        name: null_if_missing(name) for name in ("title", "body", "best_answer")
    }
    with_question = with_columns(
        with_columns(corpus, **normalized_fields),
        question="title || ' ' || body",
        reference_answer="best_answer",
    )
    return with_columns(
        with_question,
        flaw=f"""CASE
            WHEN class_id IS NULL OR question IS NULL OR reference_answer IS NULL THEN 'missing'
            WHEN length(question) NOT BETWEEN {min_length:d} AND {max_length:d} THEN 'length'
            WHEN NOT {is_in("class_id", classes)} THEN 'class'
        END""",
    ).drop(*normalized_fields)


def filter_valid_rows(validated_corpus: DataFrame) -> DataFrame:
    """Keep the complete rows with a valid question length, regardless of class."""
    return validated_corpus.filter("coalesce(flaw, 'class') = 'class'").drop("flaw")


def group_by_class(df: DataFrame, classes: Sequence[int]) -> GroupedData:
    """Group by `class_id`, adding a row of nulls per class so that empty classes still appear."""
    class_ids_sql = ", ".join(f"{class_id:d}" for class_id in classes)
    all_classes = df.sparkSession.sql(
        f"SELECT explode(array({class_ids_sql})) AS class_id"
    )
    return df.unionByName(all_classes, allowMissingColumns=True).groupBy("class_id")


def count_by_flaw_and_class(validated_corpus: DataFrame) -> DataFrame:
    """Return the row count `n` per `flaw`, with the valid rows broken down by `class_id`."""
    class_if_valid = alias_expressions(class_id="IF(flaw IS NULL, class_id, NULL)")
    return validated_corpus.groupBy("flaw", *class_if_valid).agg(
        *alias_expressions(n="count(*)")
    )


def compute_class_counts(
    flaw_counts: DataFrame, cap: int = CLASS_CAP, classes: Sequence[int] = CLASSES
) -> DataFrame:
    """Return the valid row count and balanced sample size per class, including empty classes."""
    valid_by_class = group_by_class(flaw_counts.filter("flaw IS NULL"), classes)
    counts = valid_by_class.agg(*alias_expressions(available="coalesce(sum(n), 0)"))
    return with_columns(counts, selected=f"least(available, {cap:d})")


def compute_funnel(flaw_counts: DataFrame, cap: int = CLASS_CAP) -> DataFrame:
    """Return one row with the number of rows loaded, removed at each stage and kept."""
    stage_exprs = {
        "loaded": "n",
        "removed_missing": "IF(flaw = 'missing', n, 0)",
        "removed_length": "IF(flaw = 'length', n, 0)",
        "removed_class": "IF(flaw = 'class', n, 0)",
        "removed_cap": f"IF(flaw IS NULL, greatest(n - {cap:d}, 0), 0)",
        "kept": f"IF(flaw IS NULL, least(n, {cap:d}), 0)",
    }
    return flaw_counts.selectExpr(
        *(f"coalesce(sum({expr}), 0) AS {name}" for name, expr in stage_exprs.items())
    )
