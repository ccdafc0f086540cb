"""The language model interface and an implementation that replays recorded calls."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame

from gradeloop.functions.sql import with_columns, alias_expressions
from gradeloop.functions.text import strip_whitespace
from gradeloop.scaling.joins import lookup_join, prefilter_by_keys


class Model(ABC):
    """Generates a response for each row of a DataFrame.

    Failures are returned as data rather than raised, and a null `question` is never sent to the
    model. `requests` may be evaluated more than once, so materialize it if it is expensive to
    compute. The result can be reused without calling the model again.
    """

    @abstractmethod
    def reply(self, requests: DataFrame, instruction: str) -> DataFrame:
        """Call the model once for each row's `question` and `attempt`.

        Adds `http_status`, `generated_answer` and `error_message`.
        """

    @abstractmethod
    def first_answer(
        self, requests: DataFrame, instruction: str, tries: int
    ) -> DataFrame:
        """Call the model up to `tries` times per `question`, until a response is non-blank.

        Adds `tries` (the number of calls) and `generated_answer` (the stripped response, or null).
        """

    @abstractmethod
    def first_reply(self, requests: DataFrame, instruction: str) -> DataFrame:
        """Call the model until a response is non-empty, up to each row's `chances` limit.

        Adds `tries` (the number of calls) and `generated_answer` (the raw response, or null).
        """

    def backing_off(self) -> "Model":
        """Return a variant of the model that backs off when rate limited."""
        return self


class RecordedModel(Model):
    """Replays responses by joining requests with a table of recorded calls.

    The table has `reply_id`, `question`, `attempt` and the columns that `reply` adds. Duplicate
    recordings of a call are resolved by keeping the one with the smallest `reply_id`.
    """

    def __init__(self, recordings: DataFrame):
        self.recordings = recordings

    def reply(self, requests: DataFrame, instruction: str) -> DataFrame:
        join_keys = ["question", "attempt"]
        return lookup_join(requests, self._replies(requests, join_keys), join_keys)

    def first_answer(
        self, requests: DataFrame, instruction: str, tries: int
    ) -> DataFrame:
        replies = self._replies(requests, ["question"])
        answers = (
            with_columns(replies, generated_answer=strip_whitespace("generated_answer"))
            .filter(f"attempt BETWEEN 1 AND {tries:d}")
            .filter("http_status = 200 AND generated_answer != ''")
            .groupBy("question")
            .agg(
                *alias_expressions(
                    tries="min(attempt)",
                    generated_answer="min_by(generated_answer, attempt)",
                )
            )
        )
        return with_columns(
            lookup_join(requests, answers, ["question"]),
            tries=f"coalesce(tries, {tries:d})",
        )

    def first_reply(self, requests: DataFrame, instruction: str) -> DataFrame:
        answers = (
            self._replies(requests, ["question"])
            .filter("attempt >= 1 AND http_status = 200 AND generated_answer != ''")
            .groupBy("question")
            .agg(
                *alias_expressions(
                    tries="min(attempt)",
                    generated_answer="min_by(generated_answer, attempt)",
                )
            )
        )
        return with_columns(
            lookup_join(requests, answers, ["question"]),
            tries="least(tries, chances)",
            generated_answer="IF(tries <= chances, generated_answer, NULL)",
        )

    def _replies(self, requests: DataFrame, join_keys: list[str]) -> DataFrame:
        first_reply_expr = (
            "min_by(struct(http_status, generated_answer, error_message), reply_id)"
        )
        return (
            prefilter_by_keys(self.recordings, requests, join_keys)
            .groupBy("question", "attempt")
            .agg(*alias_expressions(reply=first_reply_expr))
            .selectExpr("question", "attempt", "reply.*")
        )
