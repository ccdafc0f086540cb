"""Reports on the message log: volumes, backlog, outages and question lifecycles.

The unpartitioned windows here run over hourly or ten-minute buckets, so their size depends on
the time range rather than the number of messages.
"""

from pyspark.sql import DataFrame

from gradeloop.functions.scores import percent
from gradeloop.functions.sql import with_columns, is_in, alias_expressions
from gradeloop.functions.times import time_bucket
from gradeloop.scaling.joins import lookup_join
from gradeloop.scaling.ordering import add_running_totals, top_n_per_group
from gradeloop.settings import (
    ANSWERS_TOPIC,
    MAX_ERROR_ATTEMPTS,
    ERROR_TOPICS,
    OVERLOAD_ERRORS_TOPIC,
    QUOTA_ERRORS_TOPIC,
    REQUESTS_TOPIC,
    RESPONSE_TIMEOUT_S,
    RESPONSE_TOPICS,
    RESULTS_TOPIC,
)
from gradeloop.workspace import materialize

IS_REQUEST = f"topic = '{REQUESTS_TOPIC}'"
IS_RESPONSE = is_in("topic", RESPONSE_TOPICS)

_COUNT_BY_KIND = {
    "requests": f"count_if({IS_REQUEST})",
    "answers": f"count_if(topic = '{ANSWERS_TOPIC}')",
    "errors": f"count_if({is_in('topic', ERROR_TOPICS)})",
    "results": f"count_if(topic = '{RESULTS_TOPIC}')",
}


def count_by_topic(messages: DataFrame) -> DataFrame:
    """Return the number of `messages` per topic."""
    return messages.groupBy("topic").agg(*alias_expressions(messages="count(*)"))


def get_first_messages(messages: DataFrame, count: int) -> DataFrame:
    """Return each topic's first `count` messages with their rank in `place`.

    Messages are ranked without their payloads, which are then read only from the start of the log.
    """
    ranked = materialize(
        top_n_per_group(messages.select("topic", "seq"), ["topic"], ["seq"], count)
    )
    max_seq = ranked.selectExpr("coalesce(max(seq), 0)").first()[0]
    return ranked.join(
        messages.filter(f"seq <= {max_seq}L"), ["topic", "seq"]
    ).selectExpr("topic", "place", "seq", "sent_at", "payload")


def summarize_offsets(messages: DataFrame) -> DataFrame:
    """Return message counts and offset ranges per topic and partition."""
    partitions = messages.groupBy("topic", "partition_no").agg(
        *alias_expressions(
            messages="count(*)",
            first_offset="min(offset_no)",
            end_offset="max(offset_no) + 1",
        )
    )
    return with_columns(
        partitions, topic_total="sum(messages) OVER (PARTITION BY topic)"
    )


def summarize_payload_keys(messages: DataFrame) -> DataFrame:
    """Return the message count, percentage and time range per topic and set of `key_names`."""
    counts = messages.groupBy("topic", "key_names").agg(
        *alias_expressions(
            messages="count(*)", first_at="min(sent_at)", last_at="max(sent_at)"
        )
    )
    # Producers can send any number of distinct key sets, so join the totals instead of windowing.
    counts = materialize(counts)
    totals = counts.groupBy("topic").agg(*alias_expressions(total="sum(messages)"))
    percentages = with_columns(
        lookup_join(counts, totals, ["topic"]), pct=percent("messages", "total")
    )
    return percentages.selectExpr(
        "topic", "key_names", "messages", "pct", "first_at", "last_at"
    )


def compute_hourly_backlog(messages: DataFrame) -> DataFrame:
    """Return hourly message counts and the cumulative request backlog, including empty hours."""
    bucketed = with_columns(messages, hour=time_bucket("sent_at", 3600))
    hourly_counts = bucketed.groupBy("hour").agg(*alias_expressions(**_COUNT_BY_KIND))
    with_backlog = with_columns(
        hourly_counts,
        backlog="sum(requests - answers - errors) OVER (ORDER BY hour)",
        quiet_hours="coalesce(lead(hour) OVER (ORDER BY hour) - hour - 1, 0)",
    )
    return with_backlog.selectExpr(
        "*", "explode(sequence(0, quiet_hours)) AS later"
    ).selectExpr(
        "timestamp_seconds((hour + later) * 3600) AS hour_start",
        *(f"IF(later = 0, {kind}, 0) AS {kind}" for kind in _COUNT_BY_KIND),
        "backlog",
    )


def detect_outages(messages: DataFrame, bucket_seconds: int = 600) -> DataFrame:
    """Return the runs of consecutive time buckets in which at least half the responses failed."""
    count_exprs = {
        "responses": "count(*)",
        "quota_errors": f"count_if(topic = '{QUOTA_ERRORS_TOPIC}')",
        "overload_errors": f"count_if(topic = '{OVERLOAD_ERRORS_TOPIC}')",
    }
    outage_buckets = (
        with_columns(
            messages.filter(IS_RESPONSE), slot=time_bucket("sent_at", bucket_seconds)
        )
        .groupBy("slot")
        .agg(*alias_expressions(**count_exprs))
        .filter("2 * (quota_errors + overload_errors) >= responses")
    )
    return (
        with_columns(outage_buckets, run="slot - row_number() OVER (ORDER BY slot)")
        .groupBy("run")
        .agg(
            *alias_expressions(
                started_at=f"timestamp_seconds(min(slot) * {bucket_seconds:d})",
                ended_at=f"timestamp_seconds((max(slot) + 1) * {bucket_seconds:d})",
                **{name: f"sum({name})" for name in count_exprs},
            )
        )
        .drop("run")
    )


def compute_latencies(decoded: DataFrame) -> DataFrame:
    """Return each response's latency from the latest request for its question at or before it.

    This as-of join is a running maximum over a combined timeline of requests and responses, in
    which a request sorts before a response with the same timestamp.
    """
    timeline = decoded.filter(f"{IS_REQUEST} OR {IS_RESPONSE}").selectExpr(
        "seq", "topic", "question", "unix_micros(sent_at) AS micros"
    )
    matched = add_running_totals(
        timeline,
        ["micros", f"IF({IS_REQUEST}, 0, 1)", "seq"],
        {"request": f"max(IF({IS_REQUEST}, struct(micros, seq), NULL))"},
        keys=["question"],
    )
    return matched.filter(IS_RESPONSE).selectExpr(
        "seq",
        "topic",
        "request.seq AS request_seq",
        "micros - request.micros AS latency_us",
    )


def summarize_lifecycles(decoded: DataFrame) -> DataFrame:
    """Return each question's message counts by kind, latest status and validation time."""
    events = materialize(
        decoded.select("question", "seq", "topic", "sent_at", "attempt")
    )
    first_request_expr = f"min(IF({IS_REQUEST}, sent_at, NULL))"
    questions = events.groupBy("question").agg(
        *alias_expressions(
            **_COUNT_BY_KIND,
            max_attempt="max(attempt)",
            last_topic="max_by(topic, struct(sent_at, seq))",
            first_request_at=first_request_expr,
        )
    )
    first_requests = (
        events.filter(IS_REQUEST)
        .groupBy("question")
        .agg(*alias_expressions(asked_at="min(sent_at)"))
    )
    validated = (
        lookup_join(
            events.filter(f"topic = '{RESULTS_TOPIC}'"),
            first_requests,
            ["question"],
            "inner",
        )
        .filter("sent_at >= asked_at")
        .groupBy("question")
        .agg(*alias_expressions(validated_at="min(sent_at)"))
    )
    return questions.join(validated, "question", "left")


def find_excessive_retries(
    requests: DataFrame, max_attempts: int = MAX_ERROR_ATTEMPTS
) -> DataFrame:
    """Return the retry sequences that contain more than `max_attempts` requests.

    Each first attempt starts a new sequence. Requests that precede a question's earliest first
    attempt form a sequence of their own.
    """
    sessionized = add_running_totals(
        requests.select("question", "seq", "sent_at", "attempt"),
        ["unix_micros(sent_at)", "seq"],
        {"run": "sum(IF(attempt <= 1, 1, 0))"},
        keys=["question"],
    )
    return (
        sessionized.groupBy("question", "run")
        .agg(
            *alias_expressions(
                first_seq="min_by(seq, struct(sent_at, seq))",
                requests="count(*)",
                max_attempt="max(attempt)",
                started_at="min(sent_at)",
                ended_at="max(sent_at)",
            )
        )
        .filter(f"requests > {max_attempts:d}")
        .selectExpr(
            "first_seq", "question", "requests", "max_attempt", "started_at", "ended_at"
        )
    )


def bucket_responses(
    responses: DataFrame, timeout_s: int = RESPONSE_TIMEOUT_S
) -> DataFrame:
    """Return the first and last response timestamps per question and `timeout_s`-second bucket."""
    bucketed = with_columns(responses, slot=time_bucket("sent_at", timeout_s))
    return bucketed.groupBy("question", "slot").agg(
        *alias_expressions(first_at="min(sent_at)", last_at="max(sent_at)")
    )


def flag_answered(
    requests: DataFrame,
    response_buckets: DataFrame,
    timeout_s: int = RESPONSE_TIMEOUT_S,
) -> DataFrame:
    """Add `answered`: whether a response arrived within the request's timeout.

    `response_buckets` is the output of `bucket_responses`. The timeout expires in the bucket after
    the request's, so only the last response in the request's bucket and the first in the next one
    are needed. This avoids joining requests to individual responses.
    """
    response_bounds = (
        response_buckets.selectExpr(
            "question",
            """inline(array(
                struct(slot, last_at AS last_here, CAST(NULL AS TIMESTAMP) AS first_next),
                struct(slot - 1 AS slot, NULL AS last_here, first_at AS first_next)))""",
        )
        .groupBy("question", "slot")
        .agg(
            *alias_expressions(last_here="max(last_here)", first_next="min(first_next)")
        )
    )
    bucketed = with_columns(requests, slot=time_bucket("sent_at", timeout_s))
    within_timeout = (
        f"unix_micros(first_next) - unix_micros(sent_at) <= {timeout_s * 1_000_000:d}"
    )
    return with_columns(
        lookup_join(bucketed, response_bounds, ["question", "slot"]),
        answered=f"coalesce(last_here >= sent_at OR {within_timeout}, false)",
    ).drop("slot", "last_here", "first_next")
