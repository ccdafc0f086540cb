"""Upsert results into the one-row-per-question table and reconcile that table against them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gradeloop.functions.sql import with_columns, is_in, literal, alias_expressions
from gradeloop.scaling.ordering import get_block_count, top_n_rows, add_running_totals
from gradeloop.settings import FAILURE_PREFIX

HAS_REQUIRED_FIELDS = "reference_answer IS NOT NULL AND generated_answer IS NOT NULL AND score IS NOT NULL"
IS_FAILURE_TEXT = f"startswith(generated_answer, {literal(FAILURE_PREFIX)})"


def storable(results: DataFrame) -> DataFrame:
    """Keep the results whose required fields are all non-null."""
    return results.filter(HAS_REQUIRED_FIELDS)


def drop_failures(history: DataFrame) -> DataFrame:
    """Drop the evaluations that contain an error message instead of an answer."""
    return history.filter(f"NOT {IS_FAILURE_TEXT}")


def collapse_updates(updates: DataFrame) -> DataFrame:
    """Collapse each question's updates, in `seq` order, into a single equivalent update.

    It has the first update's `reference_answer` and the last update's other fields and `seq`.
    """
    latest_update = (
        "max_by(struct(generated_answer, score, attempt, created_at, seq), seq)"
    )
    return (
        updates.groupBy("question")
        .agg(
            *alias_expressions(
                reference_answer="min_by(reference_answer, seq)", last=latest_update
            )
        )
        .selectExpr("question", "reference_answer", "last.*")
    )


def compute_upserts(
    current: DataFrame, updates: DataFrame, last_id: int, *, sequenced: bool = False
) -> DataFrame:
    """Return the rows to upsert when applying `updates` to the validated table `current`.

    An existing question keeps its `id` and `reference_answer`. Everything else comes from its
    latest update, even if the score is lower. New questions are hashed into buckets that assign
    interleaved ids above `last_id`, which keeps the ids unique and compact without a global sort.

    Set `sequenced` when `seq` increases across batches. Each row then stores the latest applied
    `seq` as `last_seq` and ignores earlier updates, so redelivering a message is idempotent.
    """
    existing = current.selectExpr(
        "question", "id", "reference_answer AS old_reference", "last_seq"
    )
    upserts = collapse_updates(updates).join(existing, "question", "left")
    if sequenced:
        upserts = with_columns(
            upserts.filter("last_seq IS NULL OR seq > last_seq"), last_seq="seq"
        )
    num_buckets = get_block_count(updates)
    upserts = with_columns(upserts, lane=f"pmod(xxhash64(question), {num_buckets})")
    row_number = (
        "row_number() OVER (PARTITION BY lane ORDER BY id NULLS FIRST, question)"
    )
    return with_columns(
        upserts,
        id=f"coalesce(id, {last_id:d}L + ({row_number} - 1L) * {num_buckets} + lane + 1)",
        reference_answer="coalesce(old_reference, reference_answer)",
    ).selectExpr(*current.columns)


def filter_by_ids(history: DataFrame, ids: Sequence[int]) -> DataFrame:
    """Keep the rows with the given ids, using a predicate that is pushed down to the scan."""
    return history.filter(is_in("id", sorted(set(ids))))


def paginate(history: DataFrame, limit: int, offset: int) -> DataFrame:
    """Return `limit` rows after skipping `offset`, in descending id order."""
    return top_n_rows(history, ["id"], offset + limit, ascending=False).offset(offset)


def reconcile(validated: DataFrame, results: DataFrame) -> DataFrame:
    """Compare each question's latest result message with its stored row.

    `state` is `missing` (never saved), `table_only`, `same` or `differs`.
    """
    latest_results = results.groupBy("question").agg(
        *alias_expressions(
            last_seq="max(seq)", sent="max_by(struct(generated_answer, score), seq)"
        )
    )
    stored = validated.selectExpr(
        "question", "struct(generated_answer, score) AS stored"
    )
    return latest_results.join(stored, "question", "full").selectExpr(
        "question",
        """CASE
            WHEN stored IS NULL THEN 'missing'
            WHEN sent IS NULL THEN 'table_only'
            WHEN sent = stored THEN 'same'
            ELSE 'differs'
        END AS state""",
        "last_seq",
        "sent.score AS message_score",
        "stored.score AS stored_score",
    )


def find_score_regressions(validated: DataFrame, results: DataFrame) -> DataFrame:
    """Return the results that overwrite a higher-scoring version of the same question."""
    stored = validated.selectExpr("0 AS sent", "0L AS seq", "question", "score")
    versions = add_running_totals(
        stored.union(results.selectExpr("1", "seq", "question", "score")),
        ["sent", "seq"],
        {"previous": "max(struct(sent, seq, score))", "best_score": "max(score)"},
        keys=["question"],
        include_own=False,
    )
    return versions.filter("score < previous.score").selectExpr(
        "seq",
        "question",
        "score AS new_score",
        "previous.score AS old_score",
        "best_score",
    )
