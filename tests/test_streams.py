"""Test that streaming results are unaffected by batch boundaries, restarts and crashes."""

import json
import os
import time
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from gradeloop.operators import cache
from gradeloop.plans.messages import requeue_low_scores
from gradeloop.plans.storage import reconcile_store
from gradeloop.settings import (
    ANSWERS_TOPIC,
    QUOTA_ERRORS_TOPIC,
    REQUESTS_TOPIC,
    RESULTS_TOPIC,
    TOPICS,
)
from gradeloop.sources.keyed_table import KeyedTable
from gradeloop.sources.messages import decode
from gradeloop.sources.tables import (
    CACHE_CALLS,
    MODEL_REPLIES,
    QUESTION_REQUESTS,
    STORED_QUESTIONS,
    TOPIC_MESSAGES,
)
from gradeloop.sources.topics import FolderTopicBackend
from gradeloop.statements import expand_ctes, get_statements
from gradeloop.streaming import jobs
from gradeloop.streaming.answering import GenerationStage
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    fetch_sql_rows,
)
from tests.datasets import (
    START,
    append_rows,
    at,
    make_message,
    make_edge_case_tables,
    write_dataset,
)
from tests.fake_models import ScriptedModel
from tests.settings import configured
from tests.upserts import assert_upserted


def delete_last_commit(out_dir: str) -> None:
    """Delete each checkpoint's last commit to simulate a crash just before the batch commits."""
    for commits_dir in Path(out_dir).glob("*/checkpoint/commits"):
        last_batch_id = max(
            (int(file.name) for file in commits_dir.glob("[0-9]*")), default=None
        )
        for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


def run_in_batches(
    spark, job, table, base_dir: Path, out_dir: str, num_batches: int = 3
):
    """Run `job` on the edge-case rows of `table` in ordered batches.

    The job is restarted for each batch, and the first batch is replayed.
    """
    tables = make_edge_case_tables()
    input_rows = sorted(tables.pop(table), key=lambda row: row[0])
    batch_size = -(-len(input_rows) // num_batches)
    data_dir = write_dataset(
        base_dir / "data", tables | {table: input_rows[:batch_size]}
    )
    job(spark, data_dir, out_dir=out_dir)
    delete_last_commit(out_dir)
    for start in range(batch_size, len(input_rows), batch_size):
        duplicates = input_rows[:start:10] if table is QUESTION_REQUESTS else []
        append_rows(
            data_dir, table, input_rows[start : start + batch_size] + duplicates
        )
        # Broadcast only the smallest tables so that join pre-filtering and salting are exercised.
        with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "3k"}):
            result_df = job(spark, data_dir, out_dir=out_dir)
    return result_df, data_dir


def read_published(spark, out_dir: str, *columns: str) -> list[tuple]:
    messages_df = FolderTopicBackend(spark, f"{out_dir}/topics").read(*TOPICS)
    fields = (
        "request_id",
        "reference_answer",
        "generated_answer",
        "score",
        "retry_reason",
    )
    return collect_rows(
        decode(messages_df, *fields, "event_time", "error_message"), *columns
    )


def run_and_verify_job(
    spark, job_name: str, table, base_dir: Path, out_dir: str, num_batches: int = 3
):
    result_df, data_dir = run_in_batches(
        spark, getattr(jobs, job_name), table, base_dir, out_dir, num_batches
    )
    assert_matches_sql(result_df, get_statements()[job_name], data_dir)
    return result_df, data_dir


def assert_quarantined(
    spark, out_dir: str, stage: str, kind: str, data_dir: str
) -> None:
    malformed_sql = expand_ctes(
        f"WITH @messages SELECT seq FROM messages WHERE kind = '{kind}' AND NOT sound"
    )
    quarantined_rows = collect_rows(
        spark.read.parquet(f"{out_dir}/{stage}/quarantine"), "seq"
    )
    assert_same_rows(quarantined_rows, fetch_sql_rows(malformed_sql, data_dir))


@pytest.mark.parametrize("job", [jobs.upsert_stream, jobs.upsert_to_database])
def test_batched_upserts_match_sequential_upserts(spark, tmp_path, out, job):
    result_df, data_dir = run_in_batches(spark, job, TOPIC_MESSAGES, tmp_path, out)
    results_sql = expand_ctes("""WITH @messages
        SELECT question, reference_answer, generated_answer, score, attempt, sent_at,
            sound, storable
        FROM messages WHERE kind = 'result' ORDER BY seq""")
    messages = fetch_sql_rows(results_sql, data_dir)
    assert_upserted(result_df, data_dir, [row[:6] for row in messages if row[7]])
    reject_counts = Counter(
        "failed" if row[6] else "broken" for row in messages if not row[7]
    )
    assert json.loads(Path(out, "report.json").read_text()) == reject_counts


def test_epoch_strategies_for_few_and_many_cache_clears_match(spark, odd_dir):
    calls_df = CACHE_CALLS.read(spark, odd_dir)
    (list_df, list_clears), (cumsum_df, cumsum_clears) = cache.assign_epochs(
        calls_df
    ), cache.assign_epochs(calls_df, 1)
    assert list_clears == cumsum_clears > 1
    assert_same_rows(collect_rows(cumsum_df), collect_rows(list_df))


def test_feedback_loop_with_track_store_skips_validated_questions(spark, tmp_path, out):
    tables = {
        QUESTION_REQUESTS: [(1, START, "q", "sol", False)],
        MODEL_REPLIES: [(1, "q", 1, 200, "sol", None)],
    }
    data_dir = write_dataset(tmp_path, tables)
    jobs.feedback_loop_stream(spark, data_dir, out_dir=out, track_store=True)
    append_rows(data_dir, QUESTION_REQUESTS, [(2, START, "q", "sol", False)])
    outcomes_df = jobs.feedback_loop_stream(
        spark, data_dir, out_dir=out, track_store=True
    )
    assert sorted(collect_rows(outcomes_df)) == [
        (1, "validated", 1, 1.0),
        (2, "known", 0, None),
    ]


def test_crash_before_publish_does_not_repeat_model_calls(spark, tmp_path, out):
    class UnreachableBackend(FolderTopicBackend):
        def publish(self, messages, label):
            raise OSError("broker is down")

    requests = [
        make_message(seq, REQUESTS_TOPIC, pregunta=question)
        for seq, question in enumerate("ab")
    ]
    source_df = TOPIC_MESSAGES.stream(
        spark, write_dataset(tmp_path, {TOPIC_MESSAGES: requests})
    )
    model = ScriptedModel(
        tmp_path,
        lambda question, call_number: 429 if question == "b" else f"no. {call_number}",
    )
    with pytest.raises(StreamingQueryException, match="broker is down"):
        GenerationStage(spark, out, UnreachableBackend(spark, out), model.live()).run(
            source_df
        )
    GenerationStage(
        spark, out, FolderTopicBackend(spark, f"{out}/topics"), model.live()
    ).run(source_df)
    assert model.calls() == {"a": 1, "b": 1}
    published = read_published(spark, out, "topic", "generated_answer")
    assert_same_rows(published, [(ANSWERS_TOPIC, "no. 1"), (QUOTA_ERRORS_TOPIC, "")])


def test_quality_stream_forwards_unknown_fields_and_adds_timestamps(
    spark, tmp_path, out
):
    extra_fields = {
        "trace": {"hops": [1, None, "x"]},
        "note": None,
        "timestamp": 1700000000.25,
    }
    messages = [
        make_message(
            seq,
            ANSWERS_TOPIC,
            respuesta_yahoo="sol",
            respuesta_llm=answer,
            score="old",
            **extra_fields,
        )
        for seq, answer in enumerate(["sol", "mar"])
    ]
    messages.append(make_message(2, ANSWERS_TOPIC))
    start_time = time.time()
    jobs.quality_stream(
        spark, write_dataset(tmp_path, {TOPIC_MESSAGES: messages}), out_dir=out
    )
    published = sorted(read_published(spark, out, "seq", "payload"))
    passed, retried, empty = (json.loads(payload) for _, payload in published)
    assert passed.items() >= (extra_fields | {"score": 1.0, "intento": 1}).items()
    retry_fields = {"intento": 2, "reintentos": 1, "motivo_reintento": "score_bajo"}
    assert retried.items() >= (extra_fields | retry_fields).items()
    assert empty["error"] == "respuestas_vacias" and empty["timestamp_score"] is None
    for timestamp in (passed["timestamp_score"], retried["timestamp_reintento"]):
        assert (
            start_time
            <= START.fromisoformat(timestamp + "Z").timestamp()
            <= time.time()
        )


def test_forwarded_json_fields_are_preserved_verbatim(spark, tmp_path, out):
    raw_fields = r""""x":{"a":1,"a":2,"score":[{},[3]]}, "big" : 1e999,"s":"}\",[,\\","score ":1.50"""
    payload = (
        f' {{"pregunta":"q",{raw_fields},"\\u0073core":[1,2],"respuesta_llm":"sol"}}\n'
    )
    messages = [(1, ANSWERS_TOPIC, 0, 1, START, payload)]
    jobs.quality_stream(
        spark, write_dataset(tmp_path, {TOPIC_MESSAGES: messages}), out_dir=out
    )
    [(output_payload,)] = read_published(spark, out, "payload")
    assert (
        output_payload.startswith(f'{{{raw_fields},"pregunta":"q"')
        and json.loads(output_payload)["score"] == 0
    )


@pytest.mark.parametrize("job", [jobs.upsert_stream, jobs.upsert_to_database])
def test_upsert_ignores_redelivered_stale_result(spark, tmp_path, out, job):
    old, new, newest = (
        make_message(
            seq, RESULTS_TOPIC, pregunta="q", respuesta_llm=answer, score=score
        )
        for seq, answer, score in [
            (1, "old", 0.61),
            (2, "new", 0.9),
            (3, "newest", 0.1),
        ]
    )
    data_dir = write_dataset(tmp_path, {})
    for batch, expected_answer in (
        ([old, new], "new"),
        ([old], "new"),
        ([new, newest], "newest"),
    ):
        append_rows(data_dir, TOPIC_MESSAGES, batch)
        assert collect_rows(job(spark, data_dir, out_dir=out), "generated_answer") == [
            (expected_answer,)
        ]


def test_pending_retry_backlog_is_written_once(spark, tmp_path, out):
    backlog = [
        make_message(seq, QUOTA_ERRORS_TOPIC, retry_delay=1000 + seq)
        for seq in range(50)
    ]
    data_dir = write_dataset(tmp_path, {TOPIC_MESSAGES: backlog})
    for seq, seconds, expected_released in (
        (50, 1, 1),
        (51, 1009, 12),
        (52, 5, 13),
        (53, 1019, 24),
    ):
        append_rows(
            data_dir,
            TOPIC_MESSAGES,
            [make_message(seq, QUOTA_ERRORS_TOPIC, seconds, retry_delay=0)],
        )
        states_df = jobs.retry_stream(spark, data_dir, out_dir=out)
        published = read_published(spark, out, "seq")
        assert len(published) == len(set(published)) == expected_released
    assert Counter(collect_rows(states_df, "state")) == {
        ("released",): 24,
        ("pending",): 30,
    }
    assert spark.read.parquet(f"{out}/retry/errors").count() == 54


def test_admission_stream_reads_store_once_per_batch(spark, tiny_dir, monkeypatch):
    read_calls, original_read = [], KeyedTable.read
    monkeypatch.setattr(
        KeyedTable,
        "read",
        lambda *args, **kwargs: read_calls.append(kwargs)
        or original_read(*args, **kwargs),
    )
    jobs.admission_stream(spark, tiny_dir)
    assert [list(call_kwargs) for call_kwargs in read_calls] == [["near"]]
