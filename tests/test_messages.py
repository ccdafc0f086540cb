"""Tests for message decoding, encoding and transport. All payloads, valid or not, are synthetic."""

import json
from datetime import UTC, datetime

import pytest

from gradeloop.functions.sql import create_empty_df
from gradeloop.plans import messages as jobs
from gradeloop.settings import (
    ANSWERS_TOPIC,
    OVERLOAD_ERRORS_TOPIC,
    QUOTA_ERRORS_TOPIC,
    REQUESTS_TOPIC,
    RESULTS_TOPIC,
)
from gradeloop.sources import messages, topics
from gradeloop.sources.tables import QA_PAIRS, TOPIC_MESSAGES, VALIDATED_RESULTS
from tests.comparing import assert_same_rows, collect_rows
from tests.datasets import START, make_message, read_rows, write_dataset


def decoded(spark, field: str, payloads: list, topic: str = ANSWERS_TOPIC) -> list:
    rows = [(seq, topic, START, payload) for seq, payload in enumerate(payloads)]
    df = messages.decode(
        spark.createDataFrame(rows, messages.MESSAGE_SCHEMA), *messages.FIELDS
    )
    return [value for _, value in sorted(collect_rows(df, "seq", field))]


def assert_field_decodes(
    spark, field: str, json_key: str, cases: dict[str, object]
) -> None:
    actual = decoded(spark, field, [f'{{"{json_key}": {value}}}' for value in cases])
    assert dict(zip(cases, actual)) == cases


def test_payload_must_be_a_single_json_object(spark):
    invalid_payloads = [
        " ",
        "{bad",
        "{'a': 1}",
        '{"a": 1,}',
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        "[{}]",
    ]
    invalid_payloads += [
        "1",
        "null",
        '{"a": 01}',
        '{"a": "tab\there"}',
        "{},null] x",
        '{"other": [1,}',
    ]
    cases = dict.fromkeys(invalid_payloads, "not_json_object") | {
        None: "no_payload",
        "": "no_payload",
        " {}\n": None,
        '{"other": {"a": 1, "a": 2}}': None,
        '{"pregunta": null, "intento": null}': "bad_question",
        '{"pregunta": 5}': "bad_question",
        '{"intento": null, "intentos_realizados": 1}': "bad_attempt",
    }
    assert dict(zip(cases, decoded(spark, "defect", list(cases)))) == cases


def test_strings_are_preserved_and_keys_are_case_sensitive(spark):
    payloads = ['{"pregunta": " \\u00f1\\ud83d\\ude42\\n"}', '{"Pregunta": "x"}']
    payloads += ['{"pregunta": "5"}']
    payloads += ['{"pregunta": "a", "pregunta": "b"}', '{"pr\\u0065gunta": "null"}']
    assert decoded(spark, "question", payloads) == [" ñ🙂\n", "", "5", "b", "null"]


@pytest.mark.parametrize(
    ("topic", "expected"),
    [
        (REQUESTS_TOPIC, [1, 5, 3, 2, 1, None]),
        (QUOTA_ERRORS_TOPIC, [1, 5, 1, 1, 1, 2**31 - 1]),
    ],
)
def test_attempt_is_derived_from_topic_specific_counters(spark, topic, expected):
    counters = [{}, {"intento": 5, "reintentos": 2}, {"reintentos": 2, "intentos": 1}]
    counters += [{"intentos": "1"}, {"intentos_realizados": 3}, {"intentos": 2**31 - 1}]
    assert decoded(spark, "attempt", list(map(json.dumps, counters)), topic) == expected


def test_numbers_may_be_quoted_but_must_be_finite(spark):
    valid_numbers = {"0.6": 0.6, '"0.6"': 0.6, "-1e-3": -0.001, "1": 1.0}
    valid_numbers["0.30000000000000004"] = 0.1 + 0.2
    invalid_values = [
        "null",
        "true",
        '"NaN"',
        '"Infinity"',
        "1e999",
        '"1d"',
        '"0x1p3"',
        '""',
        "[1]",
    ]
    assert_field_decodes(
        spark, "score", "score", valid_numbers | dict.fromkeys(invalid_values)
    )


def test_retry_delay_accepts_number_or_object(spark):
    cases = {
        "5": 5,
        '{"seconds": "7"}': 7,
        "{}": 60,
        '{"seconds": null}': None,
        '"{}"': None,
    }
    assert_field_decodes(spark, "retry_delay_s", "retry_delay", cases)


def test_parses_epoch_seconds_and_iso_timestamps_as_utc(spark):
    expected_time = datetime(2023, 11, 14, 22, 13, 20, 250_000, UTC)
    equivalent_values = [
        "1700000000.25",
        '"1700000000.25"',
        "1700000000.2499996",
        '"2023-11-14T22:13:20.25"',
    ]
    equivalent_values += [
        '"2023-11-14 22:13:20.2499996"',
        '"2023-11-14T23:13:20.25+01:00"',
    ]
    invalid_values = [
        '"now"',
        '"2023-13-14T22:13:20"',
        '"2023-11-14 soon"',
        "1e30",
        "true",
    ]
    date_only = {'"2023-11-14"': datetime(2023, 11, 14, tzinfo=UTC)}
    cases = (
        dict.fromkeys(equivalent_values, expected_time)
        | dict.fromkeys(invalid_values)
        | date_only
    )
    assert_field_decodes(spark, "event_time", "timestamp", cases)


def test_every_message_is_either_decoded_or_quarantined(spark, odd_dir, out):
    valid_rows = collect_rows(jobs.decode_messages(spark, odd_dir, out_dir=out), "seq")
    quarantined_rows = collect_rows(spark.read.parquet(f"{out}/quarantine"), "seq")
    assert sorted(valid_rows + quarantined_rows) == [
        row[:1] for row in read_rows(odd_dir, TOPIC_MESSAGES)
    ]


def test_published_requests_round_trip(spark, odd_dir):
    expected = []
    for seq, question, answer in read_rows(odd_dir, QA_PAIRS):
        payload = {
            "pregunta": question,
            "respuesta_original": answer,
            "timestamp": 1741564800,
        }
        payload |= {"intentos": 0, "intento": 1, "seq": seq}
        if question is not None:
            expected.append(
                (seq, REQUESTS_TOPIC, payload, question, answer, 1, jobs.DEFAULT_STAMP)
            )
    actual = sorted(collect_rows(jobs.publish_requests(spark, odd_dir)))
    assert [(*row[:2], json.loads(row[2]), *row[3:]) for row in actual] == expected


def test_requeues_low_scores_within_retry_limit(spark, tmp_path, out):
    stored_rows = [
        (1, "a", "r", "g", 0.42, 1, START),
        (2, "b", "r", "g", 0.42, 2, START),
    ]
    data_dir = write_dataset(tmp_path, {VALIDATED_RESULTS: stored_rows})
    jobs.requeue_low_scores(spark, data_dir, out_dir=out)
    requests_df = topics.open_topics(spark, f"{out}/topics").read(REQUESTS_TOPIC)
    requeued_df = messages.decode(requests_df, "retry_reason")
    assert collect_rows(requeued_df, "question", "attempt", "retry_reason") == [
        ("a", 2, "score_bajo_0.4200")
    ]
    assert collect_rows(spark.read.parquet(f"{out}/no_attempt_left"), "id") == [(2,)]


def test_backoff_doubles_delay_and_records_unretried_messages(spark, tmp_path, out):
    payloads = [{"intentos": n} for n in (1, 2, 3, None)] + [
        {"retry_delay": d} for d in (-1, 1e300)
    ]
    error_messages = [
        make_message(seq, QUOTA_ERRORS_TOPIC, **payload)
        for seq, payload in enumerate(payloads)
    ]
    data_dir = write_dataset(tmp_path, {TOPIC_MESSAGES: error_messages})
    retries = sorted(
        collect_rows(jobs.plan_backoff_retries(spark, data_dir, out_dir=out))
    )
    assert [(row[-2], row[-1].year) for row in retries] == [
        (60, 2025),
        (120, 2025),
        (1e300, 9999),
    ]
    assert_same_rows(
        collect_rows(spark.read.parquet(f"{out}/not_retried"), "seq", "reason"),
        [(2, "no_attempt_left"), (3, "bad_attempt"), (4, "bad_delay")],
    )


def test_folder_backend_publish_is_idempotent_per_label(spark, out):
    backend = topics.FolderTopicBackend(spark, out)
    batch = [(1, REQUESTS_TOPIC, START, "{}"), (2, ANSWERS_TOPIC, START, None)]
    df = spark.createDataFrame(batch, messages.MESSAGE_SCHEMA)
    assert collect_rows(backend.read(REQUESTS_TOPIC)) == []
    backend.publish(df.limit(0), "empty")
    assert collect_rows(backend.read(REQUESTS_TOPIC)) == []
    for label in ("first", "first", "second"):
        backend.publish(df, label)
    assert collect_rows(backend.read(REQUESTS_TOPIC), *df.columns) == [batch[0]] * 2


def test_kafka_records_preserve_offset_order_and_results_share_partition_key(spark):
    records_df = spark.createDataFrame(
        [
            (topic, partition, offset, START, "ñ".encode())
            for topic in (QUOTA_ERRORS_TOPIC, OVERLOAD_ERRORS_TOPIC)
            for partition in (0, 4095)
            for offset in (0, 1, 2**40)
        ],
        "topic string, partition int, offset bigint, timestamp timestamp, value binary",
    )
    consumed = sorted(
        collect_rows(
            topics.from_kafka_records(records_df), "seq", "offset_no", "payload"
        )
    )
    assert len({seq for seq, _, _ in consumed}) == 12 and {
        payload for _, _, payload in consumed
    } == {"ñ"}
    assert [offset for _, offset, _ in consumed] == sorted(
        offset for _, offset, _ in consumed
    )

    topic_names = [RESULTS_TOPIC, RESULTS_TOPIC, ANSWERS_TOPIC]
    produced = [
        make_message(n, topic, pregunta="q", score=n)
        for n, topic in enumerate(topic_names)
    ]
    df = spark.createDataFrame(produced, TOPIC_MESSAGES.schema)
    first_key, second_key, answer_key = collect_rows(topics.to_kafka_records(df), "key")
    assert first_key == second_key != answer_key == (None,)


def test_kafka_connector_receives_servers_topics_and_options(spark, monkeypatch):
    calls = []
    records_df = create_empty_df(
        spark,
        "topic string, partition int, offset bigint, timestamp timestamp, value binary",
    )

    def fake_connector(self, **options):
        calls.append(options)
        return records_df

    monkeypatch.setattr(type(spark.read), "load", fake_connector)
    monkeypatch.setattr(type(spark.readStream), "load", fake_connector)
    monkeypatch.setattr(type(records_df.write), "save", fake_connector)
    kafka = topics.open_topics(spark, "kafka://a:1,b:2?startingOffsets=latest")
    kafka.stream(REQUESTS_TOPIC, ANSWERS_TOPIC)
    kafka.publish(kafka.read(RESULTS_TOPIC), "label")

    assert {(c["format"], c["kafka.bootstrap.servers"]) for c in calls} == {
        ("kafka", "a:1,b:2")
    }
    assert [(call["subscribe"], call["startingOffsets"]) for call in calls[:2]] == [
        (f"{REQUESTS_TOPIC},{ANSWERS_TOPIC}", "latest"),
        (RESULTS_TOPIC, "earliest"),
    ]
