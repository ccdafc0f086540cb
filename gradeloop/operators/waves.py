"""Answering a large table in waves, each saved before the next one starts."""

import math
from datetime import timedelta

from pyspark.sql import DataFrame

from gradeloop.clock import Clock
from gradeloop.functions.sql import with_columns, is_in
from gradeloop.models import Model
from gradeloop.operators.generation import ANSWERED, with_outcome
from gradeloop.scaling.ordering import add_row_numbers
from gradeloop.settings import QUOTA_EXCEEDED, STREAM_INSTRUCTION
from gradeloop.sources.journal import generate_label
from gradeloop.sources.keyed_table import KeyedTable
from gradeloop.sources.tables import Table
from gradeloop.workspace import materialize, scratch_scope

ANSWER_LOG = Table(
    "answers",
    "pair_id bigint, attempt int, outcome string, generated_answer string, error_message string,"
    " http_status int",
)
DEFAULT_BATCH_SIZE = 100_000
QUOTA_WAIT_S = 3600.0

# Statuses that concern the prompt itself, so that asking again would only cost again: a reply
# without text, a bad or too large request, and content that the host will not process.
_FINAL_STATUSES = (200, 400, 413, 422, 451)


class QuotaExhausted(RuntimeError):
    """A whole wave was refused for lack of quota. All calls up to then are saved."""


def add_answer_state(pairs: DataFrame, log: KeyedTable) -> DataFrame:
    """Add to every pair its last call and its `state`: `answered`, `refused` or `pending`.

    Only an answer, a refusal of that very prompt or a missing question finishes a pair. Any other
    failure, such as a timeout or an expired key, leaves it pending, like one never asked.
    """
    return with_columns(
        pairs.join(log.read(), "pair_id", "left"),
        attempt="coalesce(attempt, 0)",
        state=f"""CASE
            WHEN {ANSWERED} THEN 'answered'
            WHEN question IS NULL OR {is_in("http_status", _FINAL_STATUSES)} THEN 'refused'
            ELSE 'pending'
        END""",
    )


def _ask(wave: DataFrame, model: Model, log: KeyedTable) -> DataFrame:
    def replies() -> DataFrame:
        # As a table of its own the wave is planned at its true size, not that of the whole queue.
        return with_outcome(model.reply(materialize(wave), STREAM_INSTRUCTION))

    with scratch_scope():
        return log.merge(generate_label(), replies)


def answer_in_batches(
    pairs: DataFrame,
    model: Model,
    log: KeyedTable,
    *,
    wave_size: int = DEFAULT_BATCH_SIZE,
    max_calls: int | None = None,
    clock: Clock | None = None,
    quota_wait_s: float = QUOTA_WAIT_S,
) -> None:
    """Ask once for each pending pair, or for `max_calls` of them, and record it in `log`.

    Pairs with fewer attempts go first, and a crash loses at most one wave of `wave_size` calls.
    Calls slow down while the host reports a lack of quota. If it refuses a whole wave for that,
    the run waits `quota_wait_s` on `clock` and goes on or, without a clock, raises.
    """
    with scratch_scope():
        pending = add_answer_state(pairs, log).filter("state = 'pending'")
        waiting = materialize(
            pending.selectExpr("pair_id", "question", "attempt + 1 AS attempt")
        )
        calls = (
            waiting.count() if max_calls is None else min(waiting.count(), max_calls)
        )
        queue = add_row_numbers(
            waiting, ["attempt", "pair_id"], "turn", first=0, stored=True
        )
        planned = with_columns(
            queue.filter(f"turn < {calls:d}"), wave=f"turn DIV {wave_size:d}"
        )
        waves = materialize(planned, partition_by=["wave"])
        exhausted = False
        for wave in range(math.ceil(calls / wave_size)):
            if exhausted:
                clock.wait_until(clock.now() + timedelta(seconds=quota_wait_s))
            saved = _ask(waves.filter(f"wave = {wave}"), model.backing_off(), log)
            exhausted = saved.filter(f"outcome != '{QUOTA_EXCEEDED}'").isEmpty()
            if exhausted and clock is None:
                raise QuotaExhausted(
                    "the model's quota is used up; run the job again to resume"
                )
