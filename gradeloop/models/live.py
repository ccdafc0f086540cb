"""A rate-limited language model that is called from the executors."""

import threading
import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, nullif

from gradeloop.functions.sql import with_columns
from gradeloop.functions.text import WHITE_SPACE, build_prompt, strip_whitespace
from gradeloop.models.language import Model
from gradeloop.models.shipping import register_module_by_value
from gradeloop.workspace import materialize

register_module_by_value(__name__)

CompletionFn = Callable[[str], str | None]

# HTTP statuses that warrant a backoff before retrying. None means a transport-level failure.
TRANSIENT_STATUSES = (None, 429, 500, 502, 503, 504)

_RESPONSE_SCHEMA = (
    "http_status int, generated_answer string, error_message string, tries int"
)
_RESPONSE_ARROW_TYPE = pa.struct(
    {
        "http_status": pa.int32(),
        "generated_answer": pa.string(),
        "error_message": pa.string(),
        "tries": pa.int32(),
    }
)


def _get_http_status(error: Exception) -> int | None:
    """Extract the HTTP status from an exception, checking the attributes common clients use."""
    for source in (error, getattr(error, "response", None)):
        for attr in ("status_code", "status", "code"):
            status = getattr(source, attr, None)
            if isinstance(status, int) and 300 <= status < 600:
                return int(status)
    return None


def _replace_lone_surrogates(text: str) -> str:
    """Replace lone surrogates, which are valid in JSON but cannot be encoded as UTF-8."""
    return text.encode(errors="replace").decode()


class _RateLimitedClient:
    """A per-task model client with one rate limit shared by all of the task's threads."""

    def __init__(
        self,
        complete: CompletionFn,
        interval_s: float,
        sleep: Callable[[float], None],
        max_backoff_s: float,
    ):
        self._complete = complete
        self._interval = interval_s
        self._sleep = sleep
        self._max_pause = max_backoff_s
        self._pause = 0.0
        self._turn = threading.Lock()

    def ask(self, prompt: str | None, max_attempts: int, *, patient: bool) -> dict:
        """Call the model until it returns a non-empty answer, at most `max_attempts` times.

        With `patient`, also retry whitespace-only answers and back off after transient errors.
        """
        if prompt is None or max_attempts < 1:
            return {"tries": 0}
        for attempt in range(1, max_attempts + 1):
            response = self._call(prompt)
            if (response.get("generated_answer") or "").strip(
                WHITE_SPACE if patient else ""
            ):
                break
            if (
                patient
                and attempt < max_attempts
                and response["http_status"] in TRANSIENT_STATUSES
            ):
                self._sleep(min(5 * attempt, 20))
        return response | {"tries": attempt}

    def _call(self, prompt: str) -> dict:
        with self._turn:
            if delay_s := self._interval + self._pause:
                self._sleep(delay_s)
        try:
            answer = self._complete(prompt)
            response = {
                "http_status": 200,
                "generated_answer": (
                    _replace_lone_surrogates(answer) if answer else None
                ),
            }
        except Exception as error:
            response = {
                "http_status": _get_http_status(error),
                "error_message": _replace_lone_surrogates(str(error)),
            }
        is_throttled = response["http_status"] == 429
        self._pause = (
            min(max(2 * self._pause, 1.0), self._max_pause) if is_throttled else 0.0
        )
        return response


@dataclass(frozen=True)
class LiveModel(Model):
    """A model backed by a completion function that maps a prompt to text.

    `connect` runs once per task and returns that function, which is shared by `threads` threads.
    The function reports a failure by raising, with the HTTP status in the exception's
    `status_code`, `status` or `code`.

    Rows are repartitioned across `tasks` tasks (one per core by default), each limited to its
    share of `calls_per_second`. Responses are materialized before use, so calls are repeated only
    if a task fails midway. Keep speculative execution disabled, as it would also duplicate calls.

    On consecutive quota errors, a task backs off exponentially, up to `max_quota_pause_s`.
    """

    connect: Callable[[], CompletionFn]
    tasks: int | None = None
    threads: int = 4
    calls_per_second: float | None = None
    sleep: Callable[[float], None] = time.sleep
    max_quota_pause_s: float = 0.0

    def reply(self, requests: DataFrame, instruction: str) -> DataFrame:
        responses = self._ask(requests, instruction, lit(1))
        return responses.selectExpr(
            *requests.columns,
            "_reply.http_status",
            "_reply.generated_answer",
            "_reply.error_message",
        )

    def first_answer(
        self, requests: DataFrame, instruction: str, max_attempts: int
    ) -> DataFrame:
        return with_columns(
            self._ask(requests, instruction, lit(max_attempts), patient=True),
            tries="_reply.tries",
            generated_answer=nullif(
                strip_whitespace("_reply.generated_answer"), lit("")
            ),
        ).drop("_reply")

    def first_reply(self, requests: DataFrame, instruction: str) -> DataFrame:
        responses = self._ask(requests, instruction, col("chances"))
        return responses.selectExpr(
            *requests.columns, "_reply.tries", "_reply.generated_answer"
        )

    def backing_off(self) -> Model:
        return replace(self, max_quota_pause_s=self.max_quota_pause_s or 60.0)

    def _ask(
        self,
        requests: DataFrame,
        instruction: str,
        max_attempts: Column,
        *,
        patient: bool = False,
    ) -> DataFrame:
        connect = self.connect
        num_threads = self.threads
        sleep = self.sleep
        num_tasks = self.tasks or requests.sparkSession.sparkContext.defaultParallelism
        interval_s = num_tasks / self.calls_per_second if self.calls_per_second else 0.0
        max_backoff_s = self.max_quota_pause_s

        @arrow_udf(_RESPONSE_SCHEMA)
        def call_model(
            batches: Iterator[tuple[pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            send_prompt = partial(
                _RateLimitedClient(connect(), interval_s, sleep, max_backoff_s).ask,
                patient=patient,
            )
            with ThreadPoolExecutor(num_threads) as pool:
                for prompts, attempt_limits in batches:
                    responses = pool.map(
                        send_prompt, prompts.to_pylist(), attempt_limits.to_pylist()
                    )
                    yield pa.array(list(responses), _RESPONSE_ARROW_TYPE)

        response_col = call_model.asNondeterministic()(
            build_prompt(instruction), max_attempts
        )
        return materialize(
            with_columns(requests.repartition(num_tasks), _reply=response_col)
        )
