"""Jobs that write, query and reconcile the result tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gradeloop.dataset import RESULT_FIELDS, Dataset
from gradeloop.functions.sql import with_columns, literal
from gradeloop.operators import admission, results
from gradeloop.scaling.joins import add_question_exists_flag
from gradeloop.scaling.ordering import add_row_numbers
from gradeloop.settings import RESULTS_TOPIC, SCORE_THRESHOLD
from gradeloop.sources.database import HistoryDatabase
from gradeloop.sources.messages import decode, filter_by_topics, filter_valid_messages
from gradeloop.sources.tables import QA_RESULTS, STORED_QUESTIONS, VALIDATED_RESULTS
from gradeloop.stores import History, ValidatedStore, open_database
from gradeloop.workspace import materialize, resolve_output_folder, write_report, save


def append_results(
    spark: SparkSession,
    data_dir: str,
    *,
    url: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Append result messages to the history table with sequential ids, and return the new rows.

    The table is stored in `out_dir`, or in the database at the JDBC `url`, and is initialised from
    the dataset's history. Questions are not deduplicated.
    """
    out = resolve_output_folder(spark, out_dir, "append_results")
    if url:
        history = open_database(HistoryDatabase, spark, out, url, copy_of=data_dir)
    else:
        history = History(spark, out, copy_of=data_dir)
    last_id = history.last_id()
    messages_df = filter_by_topics(Dataset(spark, data_dir).messages(), RESULTS_TOPIC)
    decoded_df = with_columns(
        filter_valid_messages(decode(messages_df, *RESULT_FIELDS)).drop("payload"),
        created_at="sent_at",
    )
    valid_df = materialize(results.storable(decoded_df).filter(history.storable))
    history.append(
        add_row_numbers(valid_df, ["seq"], "id", first=last_id + 1, stored=True)
    )
    saved_count = valid_df.count()
    write_report(
        spark, out, saved=saved_count, failed=messages_df.count() - saved_count
    )
    return history.read().filter(f"id > {last_id}")


def backfill_validated(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = SCORE_THRESHOLD,
    out_dir: str | None = None,
) -> DataFrame:
    """Upsert the history's passing answers into the validated table, and return the merged table.

    The table in `out_dir` is initialised from the dataset's. `action` indicates whether a row was
    `kept`, `updated` or `inserted`.
    """
    passing_df = (
        Dataset(spark, data_dir).evaluations().filter(f"score >= {literal(threshold)}")
    )
    out = resolve_output_folder(spark, out_dir, "backfill_validated")
    store = ValidatedStore(spark, out, copy_of=data_dir)
    last_id = store.last_id()
    upserted_df = store.upsert(with_columns(passing_df, seq="id", attempt="1"))
    return add_question_exists_flag(store.read(), upserted_df, "touched").selectExpr(
        "question",
        "id",
        "reference_answer",
        "generated_answer",
        "score",
        "attempt",
        "created_at",
        f"IF(touched, IF(id > {last_id}, 'inserted', 'updated'), 'kept') AS action",
    )


def export_validated(spark: SparkSession, data_dir: str, *, store: str) -> DataFrame:
    """Copy the live validated table in `store` into a dataset folder that has none yet."""
    validated_df = VALIDATED_RESULTS.to_stored(
        Dataset(spark, data_dir).validated(store)
    )
    return VALIDATED_RESULTS.from_stored(
        save(validated_df, VALIDATED_RESULTS.path(data_dir))
    )


def lookup_results(
    spark: SparkSession,
    data_dir: str,
    *,
    ids: Sequence[int] = (7, 101, 707, 707, 2020, 5050),
) -> DataFrame:
    """Fetch stored evaluations by id. Unknown ids are ignored."""
    return results.filter_by_ids(QA_RESULTS.read(spark, data_dir), ids)


def page_results(
    spark: SparkSession, data_dir: str, *, limit: int = 20, offset: int = 20
) -> DataFrame:
    """Return one page of stored evaluations, ordered by descending id."""
    return results.paginate(QA_RESULTS.read(spark, data_dir), limit, offset)


def bump_access_counts(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Increment stored questions' access counts per request, and write the table to `out_dir`."""
    dataset = Dataset(spark, data_dir)
    requests_df = admission.distinct_requests(
        dataset.asked(), "question", "requested_at"
    )
    access_counts_df = admission.count_accesses(requests_df)
    updated_df = materialize(
        admission.bump_access_counts(dataset.read(STORED_QUESTIONS), access_counts_df)
    )
    out = resolve_output_folder(spark, out_dir, "bump_access_counts")
    save(STORED_QUESTIONS.to_stored(updated_df), STORED_QUESTIONS.path(out))
    return updated_df.selectExpr(
        "id", "question", "new_accesses", "access_count", "updated_at"
    )


def reconcile_store(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    topics: str | None = None,
) -> DataFrame:
    """Reconcile the validated table against its topic to find missing or stale results.

    `store` and `topics` specify a live table and live topics to check instead of the dataset's.
    """
    dataset = Dataset(spark, data_dir)
    return results.reconcile(dataset.validated(store), dataset.storable_results(topics))


def score_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the writes that overwrite a stored answer with a lower-scoring one."""
    dataset = Dataset(spark, data_dir)
    return results.find_score_regressions(
        dataset.read(VALIDATED_RESULTS), dataset.storable_results()
    )
