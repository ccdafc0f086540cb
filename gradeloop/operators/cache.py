"""The answer cache as tables: entries keyed by the question's MD5, each with an access counter.

A put stores an answer and sets its counter to 1, a hit increments it, and a clear removes all
entries. Calls are not replayed sequentially. A lookup's result is derived from the latest
preceding put, and its counter from the number of lookups between the two.
"""

from pyspark.sql import DataFrame

from gradeloop.functions.arrays import marks_reached
from gradeloop.functions.scores import percent
from gradeloop.functions.sql import with_columns, alias_expressions
from gradeloop.models import Encoder, Model
from gradeloop.operators.admission import distinct_requests
from gradeloop.operators.scoring import add_service_score
from gradeloop.scaling.joins import lookup_join
from gradeloop.scaling.ordering import add_running_totals
from gradeloop.settings import DIRECT_INSTRUCTION
from gradeloop.workspace import materialize

# Maximum number of clears to collect to the driver. Above this, epochs come from a running sum.
MAX_COLLECTED_CLEARS = 4096

# Predicates for the cache endpoints and the fields that each one requires.
_IS_LOOKUP = "endpoint = 'verificar'"
_IS_PUT = "endpoint = 'almacenar'"
_IS_CLEAR = "endpoint = 'limpiar'"
_HAS_REQUIRED_FIELDS = f"""question IS NOT NULL
    AND ({_IS_LOOKUP} OR {_IS_PUT} AND generated_answer IS NOT NULL AND score IS NOT NULL)"""

_INITIAL_ENTRY_SEQ = -(2**63)


def find_invalid_calls(calls: DataFrame) -> DataFrame:
    """Return the calls with an unknown endpoint or a missing required field."""
    return calls.filter(f"({_IS_CLEAR} OR {_HAS_REQUIRED_FIELDS}) IS NOT TRUE")


def assign_epochs(
    calls: DataFrame, max_collected_clears: int = MAX_COLLECTED_CLEARS
) -> tuple[DataFrame, int]:
    """Return the valid lookups and puts with `question_hash` and `epoch`, and the last epoch.

    A call's epoch is the number of clears before it. Calls in different epochs are independent.
    """
    clears = calls.filter(_IS_CLEAR).select("call_id")
    boundaries = sorted(
        map(tuple, clears.orderBy("call_id").take(max_collected_clears + 1))
    )
    if len(boundaries) <= max_collected_clears:
        with_epoch = with_columns(calls, epoch=marks_reached(boundaries, ["call_id"]))
        last_epoch = len(boundaries)
    else:
        with_epoch = add_running_totals(
            calls, ["call_id"], {"epoch": f"sum(IF({_IS_CLEAR}, 1, 0))"}
        )
        last_epoch = clears.count()
    valid_calls = with_columns(
        with_epoch.filter(_HAS_REQUIRED_FIELDS), question_hash="md5(question)"
    ).selectExpr(
        "call_id", "question_hash", "epoch", "endpoint", "generated_answer", "score"
    )
    return valid_calls, last_epoch


def _prepend_initial_entries(calls: DataFrame, entries: DataFrame | None) -> DataFrame:
    """Set `access_count` to 1 on the calls and prepend a synthetic put for each existing entry."""
    calls = with_columns(calls, access_count="1L")
    if entries is None:
        return calls
    return calls.unionByName(
        with_columns(
            entries, call_id=f"{_INITIAL_ENTRY_SEQ}L", epoch="0", endpoint="'almacenar'"
        )
    )


def resolve_lookups(calls: DataFrame, entries: DataFrame | None = None) -> DataFrame:
    """Return the result of each lookup, given calls with epochs and the initial `entries`."""
    with_latest_put = materialize(
        add_running_totals(
            _prepend_initial_entries(calls, entries),
            ["call_id"],
            {"put_id": f"max(IF({_IS_PUT}, call_id, NULL))", "calls": "sum(1)"},
            keys=["question_hash", "epoch"],
        )
    )
    puts = with_latest_put.filter(_IS_PUT).selectExpr(
        "question_hash",
        "put_id",
        "generated_answer",
        "score",
        "access_count - calls AS base",
    )
    lookups = with_latest_put.filter(_IS_LOOKUP).select(
        "call_id", "question_hash", "put_id", "calls"
    )
    return lookup_join(lookups, puts, ["question_hash", "put_id"]).selectExpr(
        "call_id",
        "question_hash",
        "put_id IS NOT NULL AS hit",
        "generated_answer",
        "score",
        "base + calls AS access_count",
    )


def compute_final_entries(
    calls: DataFrame, last_epoch: int, entries: DataFrame | None = None
) -> DataFrame:
    """Return the final cache entries, given calls with epochs and the initial `entries`."""
    last_epoch_calls = _prepend_initial_entries(calls, entries).filter(
        f"epoch = {last_epoch:d}"
    )
    latest_put_expr = (
        "max(struct(call_id AS put_id, generated_answer, score, access_count))"
    )
    by_question = last_epoch_calls.filter(_IS_PUT).groupBy("question_hash")
    puts = materialize(
        by_question.agg(*alias_expressions(put=latest_put_expr)).select(
            "question_hash", "put.*"
        )
    )
    lookups = last_epoch_calls.filter(_IS_LOOKUP).select("question_hash", "call_id")
    hits = (
        lookup_join(
            lookups, puts.select("question_hash", "put_id"), ["question_hash"], "inner"
        )
        .filter("call_id > put_id")
        .groupBy("question_hash")
        .agg(*alias_expressions(hits="count(*)"))
    )
    with_hits = puts.join(hits, "question_hash", "left")
    return with_columns(
        with_hits, access_count="access_count + coalesce(hits, 0)"
    ).drop("put_id", "hits")


def compute_cache_stats(calls: DataFrame, last_epoch: int) -> DataFrame:
    """Return one row with the final cache size and the hit rate, given calls with epochs."""
    keys = ["question_hash", "epoch"]
    first_puts = materialize(
        calls.filter(_IS_PUT)
        .groupBy(*keys)
        .agg(*alias_expressions(since="min(call_id)"))
    )
    lookups = lookup_join(calls.filter(_IS_LOOKUP), first_puts, keys)
    events = lookups.selectExpr(
        "IF(call_id > since, 'hit', 'miss') AS event"
    ).unionByName(
        first_puts.filter(f"epoch = {last_epoch:d}").selectExpr("'entry' AS event")
    )
    counts = events.selectExpr(
        "count_if(event = 'entry') AS entries",
        "count_if(event = 'hit') AS hits",
        "count_if(event = 'miss') AS misses",
        "count_if(event != 'entry') AS lookups",
    )
    return with_columns(counts, hit_pct=percent("hits", "greatest(lookups, 1)", 2))


def build_entries_from_answers(answers: DataFrame) -> DataFrame:
    """Build a new cache entry for each row with an answer and a score. Questions must be unique."""
    valid_answers = answers.filter(
        "generated_answer IS NOT NULL AND nanvl(score, NULL) IS NOT NULL"
    )
    return valid_answers.selectExpr(
        "md5(question) AS question_hash",
        "generated_answer",
        "score",
        "1L AS access_count",
    )


def build_accesses(requests: DataFrame) -> DataFrame:
    """Deduplicate the requests and materialize their `request_id` and `question_hash`."""
    return materialize(distinct_requests(requests, "md5(question) AS question_hash"))


def _number_accesses(accesses: DataFrame, entries: DataFrame) -> DataFrame:
    """Join each access to its entry and add `visit`, a 1-based row number per question."""
    keys = ["question_hash"]
    numbered = add_running_totals(
        accesses, ["request_id"], {"visit": "sum(1)"}, keys=keys, stored=True
    )
    return lookup_join(numbered, entries, keys, like=accesses)


def serve_from_cache(accesses: DataFrame, entries: DataFrame) -> DataFrame:
    """Look up accesses in `request_id` order. A hit's `access_count` includes that access."""
    return _number_accesses(accesses, entries).selectExpr(
        "request_id",
        "question_hash",
        "access_count IS NOT NULL AS hit",
        "generated_answer",
        "score",
        "access_count + visit AS access_count",
    )


def _attach_request_reference(
    answered: DataFrame, requests: DataFrame, accesses: DataFrame
) -> DataFrame:
    """For answers that took several misses, use the successful request's `reference_answer`."""
    keys = ["question_hash"]
    retried = materialize(answered.filter("misses > 1").select(*keys, "misses"))
    retried_accesses = lookup_join(accesses, retried, keys, "inner")
    numbered = add_running_totals(
        retried_accesses, ["request_id"], {"visit": "sum(1)"}, keys=keys
    )
    successful_requests = materialize(
        numbered.filter("visit = misses").select(*keys, "request_id")
    )
    references = requests.join(successful_requests, "request_id").selectExpr(
        *keys, "reference_answer AS own"
    )
    return with_columns(
        answered.join(references.distinct(), keys, "left"),
        reference_answer="IF(misses > 1, own, reference_answer)",
    ).drop("own")


def fill_on_miss(
    requests: DataFrame,
    accesses: DataFrame,
    model: Model,
    encoder: Encoder,
    *,
    saved: DataFrame | None = None,
    ask_again: bool = True,
) -> DataFrame:
    """Serve `requests` from a read-through cache seeded with `saved`, calling the model on a miss.

    Returns each requested question's `hits`, `misses` and final entry (null if it has none). A
    failed call is retried on the question's next request, unless `ask_again` is False. Hits do
    not call the model or the encoder.
    """
    keys = ["question_hash"]
    request_counts = accesses.groupBy(*keys).agg(*alias_expressions(served="count(*)"))
    uncached = (
        request_counts
        if saved is None
        else request_counts.join(saved, keys, "left_anti")
    )
    first_reference = alias_expressions(
        reference_answer="min_by(reference_answer, request_id)"
    )
    questions = with_columns(
        requests.groupBy("question").agg(*first_reference),
        question_hash="md5(question)",
    )
    max_attempts_expr = "served" if ask_again else "1"
    missed = materialize(
        with_columns(questions.join(uncached, keys), chances=max_attempts_expr)
    )

    responses = model.first_reply(missed, DIRECT_INSTRUCTION).withColumnRenamed(
        "tries", "misses"
    )
    answered = responses.filter("generated_answer IS NOT NULL")
    if ask_again:
        answered = _attach_request_reference(materialize(answered), requests, accesses)
    entries = add_service_score(answered, encoder, None).selectExpr(
        *keys, "generated_answer", "score", "1L AS access_count", "misses"
    )
    if saved is not None:
        entries = entries.unionByName(with_columns(saved, misses="0"))
    return with_columns(
        request_counts.join(entries, keys, "left"), misses="coalesce(misses, served)"
    ).selectExpr(
        *keys,
        "served - misses AS hits",
        "misses",
        "generated_answer",
        "score",
        "access_count + served - misses AS access_count",
    )


def replay_read_through_accesses(
    accesses: DataFrame, fill_results: DataFrame
) -> DataFrame:
    """Reconstruct the result of each access from the materialized output of `fill_on_miss`."""
    cached = fill_results.filter("access_count IS NOT NULL")
    return _number_accesses(accesses, cached).selectExpr(
        "request_id",
        "(visit > misses) IS TRUE AS hit",
        "IF(visit >= misses, generated_answer, NULL) AS generated_answer",
        "IF(visit >= misses, score, NULL) AS score",
        "IF(visit >= misses, visit - misses + 1, NULL) AS access_count",
    )
