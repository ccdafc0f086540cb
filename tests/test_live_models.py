"""Tests for live-model jobs: prompts, call counts, rate limiting and error handling."""

import hashlib
import io
import json
import urllib.request
from pathlib import Path

import pytest
from gradeloop.models import chat_endpoint
from gradeloop.operators.waves import QuotaExhausted
from gradeloop.plans import answers, cache
from gradeloop.settings import DIRECT_INSTRUCTION, STREAM_INSTRUCTION
from gradeloop.sources.tables import (
    ANSWER_CACHE,
    CORPUS_ROWS,
    QA_PAIRS,
    QA_RESULTS,
    QUESTION_REQUESTS,
    VALIDATED_RESULTS,
)
from tests.comparing import assert_same_rows, collect_rows
from tests.datasets import START, append_rows, at, read_rows, write_dataset
from tests.fake_models import ScriptedModel


def question_file(folder: Path, questions: list) -> str:
    return write_dataset(
        folder, {QA_PAIRS: [(n, q, "sol") for n, q in enumerate(questions)]}
    )


def make_requests(questions: list[str]) -> list[tuple]:
    return [(n, START, question, "sol", False) for n, question in enumerate(questions)]


def test_calls_model_once_per_row_and_records_failures(spark, tmp_path):
    responses = {
        "a": " sí\ud83d",
        "b": "",
        "c": 429,
        "d": 503,
        "e": 400,
        "f": OSError("down"),
    }
    model = ScriptedModel(tmp_path, lambda question, _: responses[question])
    data_dir = question_file(tmp_path, [*responses, None])
    answers_df = answers.generate_answers(spark, data_dir, model=model.live())
    assert answers_df.count() == 7
    assert [row[1:] for row in sorted(collect_rows(answers_df))] == [
        ("ok", " sí?", None),
        ("sin_respuesta", None, None),
        ("cuota", None, "HTTP 429"),
        ("sobrecarga", None, "HTTP 503"),
        ("desconocido", None, "HTTP 400"),
        ("desconocido", None, "down"),
        ("desconocido", None, None),
    ]
    prompts = [
        f"{STREAM_INSTRUCTION}\n\nPregunta: {question}\n\nRespuesta:"
        for question in responses
    ]
    assert sorted(model.noted("prompt")) == prompts


def test_tasks_share_the_rate_limit(spark, tmp_path):
    model = ScriptedModel(tmp_path, lambda *_: "sol")
    live_model = model.live(tasks=2, calls_per_second=0.5)
    answers.generate_answers(
        spark, question_file(tmp_path, list("abcdef")), model=live_model
    )
    assert model.noted("sleep") == [4.0] * 6


def test_bulk_evaluation_backs_off_only_after_transient_failures(spark, tmp_path, out):
    responses = {
        "skipped": [],
        "late": [429, 502, " sol\n"],
        "blank": [400, " ", "mar"],
    }
    responses["never"] = [503] * 3
    model = ScriptedModel(
        tmp_path, lambda question, attempt: responses[question][attempt - 1]
    )
    csv_path = tmp_path / "questions.csv"
    csv_path.write_text(
        "pregunta,mejor_respuesta\n"
        + "".join(f"{q},sol\n" for q in [*responses, "cut"])
    )
    data_dir = write_dataset(
        tmp_path, {QA_RESULTS: [(40, "old", "r", "g", 0.1, "baja", START)]}
    )

    result_df = answers.bulk_evaluate(
        spark,
        data_dir,
        csv=str(csv_path),
        start=1,
        limit=3,
        model=model.live(),
        out_dir=out,
    )
    assert sorted(
        collect_rows(result_df, "pair_id", "tries", "id", "generated_answer", "level")
    ) == [
        (2, 3, 41, "sol", "alta"),
        (3, 3, 42, "mar", "baja"),
        (4, 3, None, None, None),
    ]
    assert model.calls() == {"late": 3, "blank": 3, "never": 3}
    assert sorted(model.noted("sleep")) == [5, 5, 10, 10]
    assert all(
        prompt.startswith(DIRECT_INSTRUCTION) for prompt in model.noted("prompt")
    )
    history = read_rows(out, QA_RESULTS)
    assert [row[:2] for row in history] == [(40, "old"), (41, "late"), (42, "blank")]
    assert json.loads(Path(out, "report.json").read_text()) == {"saved": 2, "failed": 1}


def read_report(out_dir: str) -> dict:
    return json.loads(Path(out_dir, "report.json").read_text())


def test_resumed_run_processes_only_pending_questions(spark, tmp_path, out):
    first_responses = {"b": 429, "c": 400}
    model = ScriptedModel(
        tmp_path, lambda q, attempt: first_responses.get(q, q) if attempt == 1 else q
    )
    data_dir = question_file(tmp_path, list("abcdefg"))
    options = {"model": model.live(tasks=1), "out_dir": out, "wave_size": 3}
    partial_df = answers.hosted_model_answers(spark, data_dir, max_calls=4, **options)
    assert [
        row[1:]
        for row in sorted(collect_rows(partial_df, "pair_id", "attempt", "state"))
    ] == [
        (1, "answered"),
        (1, "pending"),
        (1, "refused"),
        (1, "answered"),
        *[(0, "pending")] * 3,
    ]
    assert read_report(out) == {
        "answered": 2,
        "refused": 1,
        "pending": 4,
        "quota_exhausted": False,
    }
    resumed_df = answers.hosted_model_answers(spark, data_dir, **options)
    assert model.calls() == dict.fromkeys("acdefg", 1) | {"b": 2}
    assert [row[3] for row in sorted(collect_rows(resumed_df))] == [
        "a",
        "b",
        None,
        "d",
        "e",
        "f",
        "g",
    ]


def test_retries_network_and_auth_failures(spark, tmp_path, out):
    failures = {
        "a": TimeoutError("timed out"),
        "b": 502,
        "c": 504,
        "d": 401,
        "blank": "",
    }
    model = ScriptedModel(
        tmp_path, lambda q, attempt: failures.get(q, q) if attempt == 1 else q
    )
    data_dir = question_file(tmp_path, [*failures, "fine", None])
    for _ in range(2):
        answers.hosted_model_answers(
            spark, data_dir, model=model.live(tasks=1), out_dir=out
        )
    assert model.calls() == dict.fromkeys("abcd", 2) | {"blank": 1, "fine": 1}
    assert read_report(out) == {
        "answered": 5,
        "refused": 2,
        "pending": 0,
        "quota_exhausted": False,
    }


def test_backs_off_then_raises_quota_exhausted(spark, tmp_path, out):
    model = ScriptedModel(tmp_path, lambda *_: 429)
    data_dir = question_file(tmp_path, list("abcdefg"))
    live_model = model.live(tasks=1, threads=1)
    with pytest.raises(QuotaExhausted):
        answers.hosted_model_answers(
            spark, data_dir, model=live_model, wave_size=4, out_dir=out
        )
    assert model.calls() == dict.fromkeys("abcd", 1) and sorted(
        model.noted("sleep")
    ) == [1, 2, 4]
    assert read_report(out) == {
        "answered": 0,
        "refused": 0,
        "pending": 7,
        "quota_exhausted": True,
    }


def test_failed_call_is_retried_on_next_request(spark, tmp_path):
    model = ScriptedModel(
        tmp_path, lambda q, attempt: "sol" if (q, attempt) == ("hot", 2) else 503
    )
    requests = [
        (1, START, "hot", "mar", False),
        *make_requests(["x", "x", "hot", "hot", "x"])[2:],
    ]
    data_dir = write_dataset(tmp_path, {QUESTION_REQUESTS: requests * 2})
    assert_same_rows(
        collect_rows(cache.answer_through_cache(spark, data_dir, model=model.live())),
        [
            (1, False, None, None, None),
            (2, False, "sol", 1.0, 1),
            (3, True, "sol", 1.0, 2),
            (4, False, None, None, None),
        ],
    )
    assert model.calls() == {"hot": 2, "x": 1}


def test_second_run_calls_model_only_for_cache_misses(spark, tmp_path, out):
    model = ScriptedModel(
        tmp_path, lambda q, attempt: 503 if (q, attempt) == ("late", 1) else "sol"
    )
    data_dir = write_dataset(
        tmp_path, {QUESTION_REQUESTS: make_requests(["a", "a", "late", "old"])}
    )
    append_rows(out, ANSWER_CACHE, [(hashlib.md5(b"old").hexdigest(), "kept", 0.5, 10)])
    for _ in range(2):
        result_df = cache.resume_answer_cache(
            spark, data_dir, model=model.live(), out_dir=out
        )
    assert model.calls() == {"a": 1, "late": 2}
    assert_same_rows(
        [row[1:] for row in collect_rows(result_df)],
        [(2, 0, "sol", 1.0, 4), (0, 1, "sol", 1.0, 1), (1, 0, "kept", 0.5, 12)],
    )


def test_repair_retries_and_updates_only_error_answers(spark, tmp_path, out):
    history = [
        (1, "fine", "sol", "mar", 0.2, "baja", START),
        (2, "mended", "sol", "[ERROR: 429]", 0.0, "baja", START),
        (3, "hopeless", "sol", "[ERROR: 400]", 0.0, "baja", START),
    ]
    model = ScriptedModel(
        tmp_path, lambda question, _: "sol" if question == "mended" else 400
    )
    data_dir = write_dataset(tmp_path, {QA_RESULTS: history})
    answers.repair_error_answers(spark, data_dir, model=model.live(), out_dir=out)
    assert model.calls() == {"mended": 1, "hopeless": 3}
    history[1] = (2, "mended", "sol", "sol", 1.0, "alta", START)
    assert_same_rows(collect_rows(QA_RESULTS.read(spark, out)), history)


def test_calls_model_only_for_sampled_rows(spark, tmp_path, out):
    model = ScriptedModel(tmp_path, lambda *_: "sol")
    rows_by_table = {
        QA_PAIRS: [(n, f"q{n}", "sol") for n in range(30)],
        CORPUS_ROWS: [
            (n, 1 + n % 2, f"title {n}", "with a longer body", "sol") for n in range(30)
        ],
    }
    data_dir = write_dataset(tmp_path, rows_by_table)
    pass_rate_df = answers.sampled_pass_rate(
        spark, data_dir, size=5, model=model.live()
    )
    assert collect_rows(pass_rate_df) == [(30, 5, 1.0)] and model.calls().total() == 5
    answers.evaluate_corpus(
        spark, data_dir, cap=2, model=model.live(), out_dir=out
    ).collect()
    assert model.calls().total() == 5 + 4
    assert [row[0] for row in read_rows(out, QA_RESULTS)] == [1, 2, 3, 4]
    assert spark.read.csv(f"{out}/questions", header=True).count() == 4


def test_cache_hit_skips_model_call(spark, tmp_path, out):
    model = ScriptedModel(tmp_path, lambda *_: "sol")
    data_dir = write_dataset(
        tmp_path, {QUESTION_REQUESTS: make_requests(["What is AI?"] * 3)}
    )
    result_df = cache.answer_through_cache(
        spark, data_dir, model=model.live(), out_dir=out
    )
    assert sorted(collect_rows(result_df, "hit", "access_count")) == [
        (False, 1),
        (True, 2),
        (True, 3),
    ]
    assert model.calls() == {"What is AI?": 1}
    assert read_rows(out, ANSWER_CACHE) == [
        ("e099a3055f89480d795557ed28705a8d", "sol", 1.0, 3)
    ]


def test_chat_client_posts_prompt_with_api_key_from_environment(monkeypatch):
    sent_requests = []

    def fake_urlopen(request, timeout):
        sent_requests.append(request)
        return io.BytesIO(
            json.dumps({"choices": [{"message": {"content": "hola"}}]}).encode()
        )

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    connect = chat_endpoint(
        "https://model.invalid/chat", "small", key_variable="MODEL_KEY"
    )
    with pytest.raises(KeyError):
        connect()
    # The API key, prompt and response are dummy test values.
    monkeypatch.setenv("MODEL_KEY", "not-a-key")
    assert connect()("¿qué?") == "hola"
    assert sent_requests[0].get_header("Authorization") == "Bearer not-a-key"
    assert json.loads(sent_requests[0].data)["messages"] == [
        {"role": "user", "content": "¿qué?"}
    ]
