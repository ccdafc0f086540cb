"""Jobs that build, use and measure the answer cache."""

from pyspark.sql import DataFrame, SparkSession

from gradeloop.dataset import Dataset
from gradeloop.functions.sql import with_columns
from gradeloop.models import Encoder, Model
from gradeloop.operators import cache
from gradeloop.paths import SharedPath
from gradeloop.sources.journal import generate_label
from gradeloop.sources.keyed_table import KeyedTable
from gradeloop.sources.tables import ANSWER_CACHE, CACHE_CALLS, STORED_QUESTIONS
from gradeloop.stores import read_if_present
from gradeloop.workspace import materialize, resolve_output_folder, save

_IS_CACHED = "access_count IS NOT NULL"


def _read_calls_with_epochs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, int]:
    return cache.assign_epochs(CACHE_CALLS.read(spark, data_dir))


def memo_snapshot(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the answer cache from its call log, overwriting the cache table in `out_dir`."""
    entries = cache.compute_final_entries(*_read_calls_with_epochs(spark, data_dir))
    output_path = resolve_output_folder(spark, out_dir, "memo_snapshot")
    return save(entries, ANSWER_CACHE.path(output_path), replace=True)


def memo_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the answer cache's size and its hit rate over the whole call log."""
    return cache.compute_cache_stats(*_read_calls_with_epochs(spark, data_dir))


def memo_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve the requests from a cache of the stored answers, counting every access."""
    dataset = Dataset(spark, data_dir)
    entries = cache.build_entries_from_answers(dataset.read(STORED_QUESTIONS))
    return cache.serve_from_cache(cache.build_accesses(dataset.asked()), entries)


def answer_through_cache(
    spark: SparkSession,
    data_dir: str,
    *,
    model: Model | None = None,
    encoder: Encoder | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Serve the requests from an initially empty read-through cache, calling the model on a miss.

    With a custom `model`, a failed call is retried on the question's next request. The recorded
    model simulates one whose first response to a question never changes. The resulting cache
    overwrites the cache table in `out_dir`.
    """
    dataset = Dataset(spark, data_dir)
    accesses = cache.build_accesses(dataset.asked())
    entries = materialize(
        cache.fill_on_miss(
            dataset.asked(),
            accesses,
            model or dataset.recorded_model(),
            encoder or dataset.service_encoder(),
            ask_again=model is not None,
        )
    )
    output_path = resolve_output_folder(spark, out_dir, "answer_through_cache")
    save(
        ANSWER_CACHE.to_stored(entries.filter(_IS_CACHED)),
        ANSWER_CACHE.path(output_path),
        replace=True,
    )
    return cache.replay_read_through_accesses(accesses, entries)


def resume_answer_cache(
    spark: SparkSession,
    data_dir: str,
    *,
    model: Model | None = None,
    encoder: Encoder | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Serve the requests from the cache saved in `out_dir`, and update it for the next run.

    The model is called only for uncached questions, on each of their requests until a call
    succeeds. The first run is initialized from a table written to `out_dir` by another cache job,
    falling back to the dataset's call log and then to an empty cache. Returns every saved or served
    question with its `hits`, `misses` and final entry.
    """
    dataset = Dataset(spark, data_dir)
    output_path = resolve_output_folder(spark, out_dir, "resume_answer_cache")
    table = KeyedTable(spark, output_path, ANSWER_CACHE, ["question_hash"])
    if SharedPath(spark, ANSWER_CACHE.path(output_path)).exists():
        table.create(ANSWER_CACHE.read(spark, output_path))
    elif not table.exists():
        calls = read_if_present(spark, CACHE_CALLS, data_dir)
        table.create(cache.compute_final_entries(*cache.assign_epochs(calls)))
    saved_entries = table.read()
    entries = materialize(
        cache.fill_on_miss(
            dataset.asked(),
            cache.build_accesses(dataset.asked()),
            model or dataset.recorded_model(),
            encoder or dataset.service_encoder(),
            saved=saved_entries,
        )
    )
    table.merge(generate_label(), lambda: entries.filter(_IS_CACHED))
    unused_entries = with_columns(
        saved_entries.join(entries, "question_hash", "left_anti"),
        hits="0L",
        misses="0L",
    )
    return entries.unionByName(unused_entries)
