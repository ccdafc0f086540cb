"""Decode and encode the JSON messages exchanged on the topics.

A message table has the columns `seq`, `topic`, `sent_at` and `payload`. Producers use different key
names, so each field is read from the first of its keys that is present. A missing key yields the
field's default; a JSON null or a value of the wrong type yields null.
"""

import re
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, from_json

from gradeloop.functions.sql import with_columns, is_in, literal
from gradeloop.functions.times import MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS
from gradeloop.settings import ERROR_TOPICS, REQUESTS_TOPIC, RETRY_DELAY_S

MESSAGE_SCHEMA = "seq bigint, topic string, sent_at timestamp, payload string"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_NUMBER_PATTERN = literal(r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*\z")
_NON_STRING_JSON_PATTERN = literal(
    r"""^([\[{]|(true|false|-?\d[\d.E-]*|"-?Infinity")\z)"""
)
_DATE_PATTERN = r"^\d{4}-\d\d-\d\d"
_DATETIME_PATTERN = _DATE_PATTERN + r"[T ]\d\d:\d\d:\d\d(\.\d+)?"
_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_OBJECT_BODY_PATTERN = literal(r"(?s)\{(.*)\}")
# Match a flat array as a whole, so that a long vector is a single fragment.
_JSON_FRAGMENT_PATTERN = literal(
    rf'(?:{_JSON_STRING_PATTERN}|\[(?:{_JSON_STRING_PATTERN}|[^"\[\]]++)*+\]|[^",\[]++|\[)++'
)
_BRACKET_PATTERN = literal(r"[\[\]{}]")

# Every value is parsed into `body` as a string, which is fastest but cannot distinguish 5 from "5"
# or a null from a missing key. The parsers below re-parse the payload to tell them apart, but only
# for the rare rows where the string is ambiguous.


def _json_type(key: str) -> str:
    return f"schema_of_variant(from_json(payload, '{key} variant').{key})"


def _has_key(key: str) -> str:
    return f"body.{key} IS NOT NULL OR array_contains(keys_if_null, '{key}')"


def _text(key: str) -> str:
    is_wrong_type = f"body.{key} RLIKE {_NON_STRING_JSON_PATTERN} AND NOT {_json_type(key)} <=> 'STRING'"
    return f"IF({is_wrong_type}, NULL, body.{key})"


def _parse_integer(key: str) -> str:
    return f"try_cast(body.{key} AS INT)"


def _parse_count_plus_one(key: str) -> str:
    return f"try_add({_parse_integer(key)}, 1)"


def _parse_finite_double(text: str) -> str:
    number = f"try_cast({text} AS DOUBLE)"
    return f"IF({text} RLIKE {_NUMBER_PATTERN} AND abs({number}) < double('inf'), {number}, NULL)"


def _parse_number(key: str) -> str:
    return _parse_finite_double(f"body.{key}")


def _parse_delay(key: str) -> str:
    seconds = _parse_finite_double(f"get_json_object(body.{key}, '$.seconds')")
    has_seconds = f"array_contains(json_object_keys(body.{key}), 'seconds')"
    is_object = f"startswith(body.{key}, '{{') AND NOT {_json_type(key)} <=> 'STRING'"
    return f"IF({is_object}, IF({has_seconds}, {seconds}, {RETRY_DELAY_S}D), {_parse_number(key)})"


def _parse_timestamp(key: str) -> str:
    """Parse epoch seconds or an ISO string to the nearest microsecond, defaulting to UTC."""
    text = f"body.{key}"
    zoned_pattern = _DATETIME_PATTERN + r"(Z|[+-]\d\d:?\d\d)"
    suffixes = {
        _DATETIME_PATTERN: "Z",
        zoned_pattern: "",
        _DATE_PATTERN + r"[T ]\d\d:\d\d": ":00Z",
        _DATE_PATTERN: "T00:00:00Z",
    }
    suffix_cases = " ".join(
        f"WHEN {text} RLIKE {literal(pattern + '$')} THEN '{suffix}'"
        for pattern, suffix in suffixes.items()
    )
    round_up_pattern = literal(r"\.\d{6}[5-9]")
    return f"""CASE
        WHEN {text} RLIKE {literal(_DATE_PATTERN)} THEN timestamp_micros(
            unix_micros(try_cast({text} || CASE {suffix_cases} END AS TIMESTAMP))
            + CAST({text} RLIKE {round_up_pattern} AS INT))
        WHEN try_cast({text} AS DOUBLE) BETWEEN {MIN_EPOCH_SECONDS} AND {MAX_EPOCH_SECONDS}
            THEN timestamp_seconds(try_cast({text} AS DECIMAL(18, 6)))
    END"""


def _parse_first_present(default: str, **parsers: Callable[[str], str]) -> str:
    cases = " ".join(
        f"WHEN {_has_key(key)} THEN {parse(key)}" for key, parse in parsers.items()
    )
    return f"CASE {cases} ELSE {default} END"


# SQL expression for each field, with its default and its keys in order of precedence. On the
# request topic, `reintentos` and `intentos` count the previous attempts.
FIELDS = {
    "question": _parse_first_present("''", pregunta=_text),
    "reference_answer": _parse_first_present(
        "''", respuesta_original=_text, respuesta_yahoo=_text
    ),
    "generated_answer": _parse_first_present("''", respuesta_llm=_text),
    "attempt": "CASE WHEN topic = '{}' THEN {} WHEN {} THEN {} ELSE {} END".format(
        REQUESTS_TOPIC,
        _parse_first_present(
            "1",
            intento=_parse_integer,
            reintentos=_parse_count_plus_one,
            intentos=_parse_count_plus_one,
        ),
        is_in("topic", ERROR_TOPICS),
        _parse_first_present("1", intento=_parse_integer, intentos=_parse_integer),
        _parse_first_present(
            "1", intento=_parse_integer, intentos_realizados=_parse_integer
        ),
    ),
    "score": _parse_first_present("0D", score=_parse_number),
    "retry_delay_s": _parse_first_present(
        f"{RETRY_DELAY_S}D", retry_delay=_parse_delay
    ),
    "event_time": _parse_timestamp("timestamp"),
    "error_type": _text("error_tipo"),
    "error_message": _text("error_mensaje"),
    "retry_reason": _text("motivo_reintento"),
    # This library's stages propagate the request ID. Any other message starts a new request.
    "request_id": "coalesce(try_cast(body.seq AS BIGINT), seq)",
}

# Output payload for each topic, as a mapping from JSON key to SQL expression.
_COMMON_KEYS = {"pregunta": "question", "respuesta_original": "reference_answer"}
_TIMESTAMP_KEYS = {
    "timestamp": "CAST(unix_micros(sent_at) * 0.000001 AS DECIMAL(18, 6))"
}
_TRACE_KEYS = {"intento": "attempt", "seq": "request_id"}
REQUEST_KEYS = (
    _COMMON_KEYS | _TIMESTAMP_KEYS | {"intentos": "attempt - 1L"} | _TRACE_KEYS
)
LOW_SCORE_KEYS = _COMMON_KEYS | {"motivo_reintento": "retry_reason"} | _TRACE_KEYS
_ANSWER_DETAIL_KEYS = {
    "respuesta_llm": "generated_answer",
    "intentos_realizados": "attempt",
}
ANSWER_KEYS = _COMMON_KEYS | _ANSWER_DETAIL_KEYS | _TIMESTAMP_KEYS | _TRACE_KEYS
_ERROR_DETAIL_KEYS = {
    "intentos": "attempt",
    "error_tipo": "outcome",
    "error_mensaje": "error_message",
}
ERROR_KEYS = _COMMON_KEYS | _TIMESTAMP_KEYS | _ERROR_DETAIL_KEYS | _TRACE_KEYS
RESULT_KEYS = _COMMON_KEYS | _ANSWER_DETAIL_KEYS | {"score": "score"} | _TRACE_KEYS
_SENT_AT_ISO_SQL = "replace(CAST(convert_timezone('UTC', sent_at) AS STRING), ' ', 'T')"
SCORED_KEYS = RESULT_KEYS | {
    "error": "score_error",
    "timestamp_score": f"IF(score_error IS NULL, {_SENT_AT_ISO_SQL}, NULL)",
}
SCORED_RETRY_KEYS = (
    SCORED_KEYS
    | LOW_SCORE_KEYS
    | {
        "intentos_realizados": "attempt - 1L",
        "reintentos": "attempt - 1L",
        "timestamp_reintento": _SENT_AT_ISO_SQL,
    }
)


def _with_parsed_body(messages: DataFrame, schema: str) -> DataFrame:
    """Add `body`: the payload parsed with `schema`, or null unless it is exactly one JSON object.

    `from_json` ignores trailing content after the first value. To detect it, the payload is wrapped
    in an array with an `_end` sentinel, and is valid only if that sentinel is the second element.
    """
    wrapped_payload = expr(
        """concat('[', payload, ',{"_end":"', hash(payload), '"}]')"""
    )
    parsed_df = with_columns(
        messages,
        body=from_json(wrapped_payload, f"array<{schema}>", _STRICT_JSON_OPTIONS),
    )
    return with_columns(
        parsed_df,
        body="IF(get(body, 1)['_end'] = string(hash(payload)), body[0], NULL)",
    )


def filter_by_topics(messages: DataFrame, *topics: str) -> DataFrame:
    """Return the messages on the given topics."""
    return messages.filter(is_in("topic", topics))


def decode(messages: DataFrame, *fields: str) -> DataFrame:
    """Add `question`, `attempt`, the other requested `FIELDS` and `defect` to every message.

    `defect` is the reason no stage can process the message, or null if it is valid. Only the
    JSON keys needed for the requested fields are parsed.
    """
    field_exprs = {name: FIELDS[name] for name in ("question", "attempt", *fields)}
    keys = dict.fromkeys(re.findall(r"body\.(\w+)", " ".join(field_exprs.values())))
    schema = ", ".join(f"{key}: string" for key in (*keys, "_end"))
    parsed_df = with_columns(
        _with_parsed_body(messages, f"struct<{schema}>"),
        keys_if_null="IF(contains(payload, 'null'), json_object_keys(payload), NULL)",
    )
    # `inline` blocks predicate pushdown, which would make each field filter re-parse the payload.
    decoded_df = with_columns(
        parsed_df, **field_exprs, defect="body IS NULL"
    ).selectExpr(
        *messages.columns, f"inline(array(struct({', '.join(field_exprs)}, defect)))"
    )
    return with_columns(
        decoded_df,
        defect="""CASE
            WHEN defect THEN IF(payload != '', 'not_json_object', 'no_payload')
            WHEN question IS NULL THEN 'bad_question'
            WHEN attempt IS NULL THEN 'bad_attempt'
        END""",
    )


def filter_valid_messages(decoded_df: DataFrame) -> DataFrame:
    """Return the decoded messages that can be processed."""
    return decoded_df.filter("defect IS NULL").drop("defect")


def get_malformed_messages(decoded_df: DataFrame) -> DataFrame:
    """Return the messages that cannot be processed, in their raw form, with a `reason`."""
    return decoded_df.filter("defect IS NOT NULL").selectExpr(
        "seq", "topic", "sent_at", "payload", "defect AS reason"
    )


def with_key_names(messages: DataFrame) -> DataFrame:
    """Keep the messages that are JSON objects and add their sorted keys as `key_names`."""
    key_names_sql = "array_join(array_sort(array_distinct(map_keys(body))), ',')"
    key_names_df = _with_parsed_body(messages, "map<string, string>").selectExpr(
        *messages.columns, f"explode(array({key_names_sql})) AS key_names"
    )
    return key_names_df.filter("key_names IS NOT NULL")


def _drop_payload_keys(keys: Iterable[str]) -> str:
    """Build SQL that drops the given keys from a valid payload, keeping other members verbatim.

    The payload is split on commas outside strings. Each top-level fragment starts a member, and
    its key determines whether the nested fragments that follow are kept.
    """
    members = f"regexp_extract(payload, {_OBJECT_BODY_PATTERN})"
    key = f"json_object_keys('{{' || regexp_extract(text, {literal(_JSON_STRING_PATTERN)}, 0) || ':0}}')[0]"
    without_strings = f"regexp_replace(text, {literal(_JSON_STRING_PATTERN)}, '')"
    depth_delta = f"length(translate({without_strings}, ']}}', '')) - length(translate({without_strings}, '[{{', ''))"
    fragments = f"""transform(regexp_extract_all({members}, {_JSON_FRAGMENT_PATTERN}, 0), text -> struct(
        text AS text,
        ({is_in(key, keys)}) IS FALSE AS wanted,
        IF(text RLIKE {_BRACKET_PATTERN}, {depth_delta}, 0) AS deeper))"""
    should_keep = "IF(done.depth = 0, piece.wanted, done.keeping)"
    return f"""aggregate({fragments}, struct(0 AS depth, false AS keeping, '' AS text),
        (done, piece) -> struct(
            done.depth + piece.deeper AS depth,
            {should_keep} AS keeping,
            IF({should_keep}, done.text || ',' || piece.text, done.text) AS text),
        done -> '{{' || substr(done.text, 2) || '}}')"""


def payload_without_texts() -> Column:
    """Return the payload without its question and answers, which `encode` need not forward."""
    return expr(_drop_payload_keys([*_COMMON_KEYS, "respuesta_llm"]))


def _build_payload_sql(keys: Mapping[str, str], forward: bool) -> str:
    pairs = ", ".join(f"'{key}', {value}" for key, value in keys.items())
    new_json = f"to_json(named_struct({pairs}), map('ignoreNullFields', 'false'))"
    if not forward:
        return new_json
    forwarded_json = f"nullif({_drop_payload_keys(keys)}, '{{}}')"
    prefix = f"coalesce(regexp_replace({forwarded_json}, '[}}]$', ','), '{{')"
    return f"{prefix} || substr({new_json}, 2)"


def encode(
    df: DataFrame,
    keys_by_topic: Mapping[str, Mapping[str, str]],
    *,
    forward: bool = False,
) -> DataFrame:
    """Serialize the rows whose `topic` is in `keys_by_topic` as messages with that topic's keys.

    With `forward`, keys in the row's existing `payload` are preserved unless overwritten.
    """
    cases = " ".join(
        f"WHEN '{topic}' THEN {_build_payload_sql(keys, forward)}"
        for topic, keys in keys_by_topic.items()
    )
    return filter_by_topics(df, *keys_by_topic).selectExpr(
        "seq", "topic", "sent_at", f"CASE topic {cases} END AS payload"
    )


def question_key() -> Column:
    """Return a short message key that routes all messages for a question to the same partition."""
    return expr("md5(get_json_object(payload, '$.pregunta'))")
