"""Tests for report jobs on small inputs, checked against hand-computed results."""

import math

import pytest

from gradeloop.cli import discover_jobs
from gradeloop.settings import (
    ANSWERS_TOPIC,
    OVERLOAD_ERRORS_TOPIC,
    QUOTA_ERRORS_TOPIC,
    REQUESTS_TOPIC,
    RESULTS_TOPIC,
)
from gradeloop.sources import tables
from tests.comparing import assert_same_rows, collect_rows
from tests.datasets import START, at, make_message, write_dataset

# Cosine similarities to "east", in order: 1, 0, -1, 0.6 and 0.28.
TOKEN_VECTORS = {
    "east": (1, 0),
    "north": (0, 1),
    "west": (-1, 0),
    "pass": (3, 4),
    "low": (7, 24),
}


@pytest.fixture
def check(spark, tmp_path):
    """Return a function that writes the input tables and asserts each named job's output."""

    def assert_job_outputs(
        rows_by_table: dict, options: dict | None = None, **expected: list[tuple]
    ) -> None:
        weights = [(token, vector, vector) for token, vector in TOKEN_VECTORS.items()]
        folder = tmp_path / "-".join(expected)
        data_dir = write_dataset(
            folder, {tables.ENCODER_WEIGHTS: weights, **rows_by_table}
        )
        for job_name, expected_rows in expected.items():
            assert_same_rows(
                collect_rows(
                    discover_jobs()[job_name](spark, data_dir, **options or {})
                ),
                expected_rows,
            )

    return assert_job_outputs


def log(*messages: tuple) -> dict:
    """Build a message log from (topic, seconds, payload) tuples, with `seq` starting at 1."""
    numbered = enumerate(messages, 1)
    return {
        tables.TOPIC_MESSAGES: [
            make_message(n, t, s, **payload) for n, (t, s, payload) in numbered
        ]
    }


def make_validated_results(**scores: float) -> dict:
    rows = [
        (n, q, "r", "g", score, 1, START) for n, (q, score) in enumerate(scores.items())
    ]
    return {tables.VALIDATED_RESULTS: rows}


def make_result_message(question: str, score: float | None, answer: str = "g") -> tuple:
    return (
        RESULTS_TOPIC,
        0,
        {"pregunta": question, "respuesta_llm": answer, "score": score},
    )


def evaluations(*rows: tuple) -> dict:
    result_rows = [
        (n, q, "east", answer, score, "alta", START)
        for n, (q, answer, score) in enumerate(rows)
    ]
    return {tables.QA_RESULTS: result_rows}


def test_outage_starts_at_50_percent_errors_and_ends_at_empty_window(check):
    times = {
        QUOTA_ERRORS_TOPIC: [599, 1800, 2400],
        OVERLOAD_ERRORS_TOPIC: [600],
        ANSWERS_TOPIC: [0, 2400, 2999],
    }
    messages = [(topic, seconds, {}) for topic in times for seconds in times[topic]]
    check(
        log(*messages, (REQUESTS_TOPIC, 1300, {})),
        outage_periods=[(at(0), at(1200), 3, 1, 1), (at(1800), at(2400), 1, 1, 0)],
    )


def test_backlog_includes_empty_hours_and_may_be_negative(check):
    times = {
        REQUESTS_TOPIC: [0, 1799],
        ANSWERS_TOPIC: [1800, 9000],
        QUOTA_ERRORS_TOPIC: [9000],
        RESULTS_TOPIC: [9001],
    }
    check(
        log(*((topic, seconds, {}) for topic in times for seconds in times[topic])),
        stage_backlog=[
            (at(-1800), 2, 0, 0, 0, 2),
            (at(1800), 0, 1, 0, 0, 1),
            (at(5400), 0, 0, 0, 0, 1),
            (at(9000), 0, 1, 1, 1, -1),
        ],
    )


def test_flags_only_retry_chains_longer_than_three_requests(check):
    attempts = [(0, 2), (1, 2), (2, 3), (5, 2), (5, 1), (6, 2), (7, 3)]
    check(
        log(
            *(
                (REQUESTS_TOPIC, s, {"pregunta": "q", "intento": attempt})
                for s, attempt in attempts
            )
        ),
        runaway_retries=[(1, "q", 4, 3, at(0), at(5))],
    )


def test_validation_time_is_first_result_at_or_after_request(check):
    events = [(RESULTS_TOPIC, 0, 1), (REQUESTS_TOPIC, 5, 1), (RESULTS_TOPIC, 5, 1)]
    events += [(ANSWERS_TOPIC, 9, 3), (QUOTA_ERRORS_TOPIC, 9, 2)]
    messages = [
        (topic, s, {"pregunta": "q", "intento": attempt})
        for topic, s, attempt in events
    ]
    check(
        log(*messages, make_result_message("orphan", 0.9)),
        question_lifecycle=[
            ("q", 1, 1, 1, 2, 3, QUOTA_ERRORS_TOPIC, at(5), at(5)),
            ("orphan", 0, 0, 0, 1, 1, RESULTS_TOPIC, None, None),
        ],
    )


def test_only_strictly_lower_scores_count_as_overwrites(check):
    writes = [make_result_message("q", score) for score in (0.7, 0.7, None, 0.9, 0.8)]
    check(
        log(*writes, make_result_message("first", 0.1)) | make_validated_results(q=0.8),
        score_overwrites=[(1, "q", 0.7, 0.8, 0.8), (5, "q", 0.8, 0.9, 0.9)],
    )


def test_reconciliation_and_write_metrics_use_valid_results(check):
    writes = [
        make_result_message("a", 0.1),
        make_result_message("a", 0.8),
        make_result_message("a", None),
        make_result_message("b", 0.8, "other"),
    ]
    rows_by_table = log(
        *writes, make_result_message("new", 0.5), make_result_message("new", 0.6)
    ) | make_validated_results(a=0.8, b=0.8, c=0.7)
    check(
        rows_by_table,
        reconcile_store=[
            ("a", "same", 2, 0.8, 0.8),
            ("b", "differs", 4, 0.8, 0.8),
            ("c", "table_only", None, None, 0.7),
            ("new", "missing", 6, 0.6, None),
        ],
        write_metrics=[(5, 1, 1, 4)],
    )
    check(rows_by_table, {"every": 4}, write_progress=[(4, 4, 3, 1)])


def test_calibration_fits_the_least_squares_line(check):
    points = [
        ("q", "north", 0.1),
        ("q", "north", 0.3),
        ("q", "east", 0.6),
        ("q", "east", 0.8),
    ]
    check(
        evaluations(*points, ("q", "[ERROR: x]", 1.0)),
        calibrate_scores=[
            (name, 4, 0.5, 0.2, 0.1, 0.8) for name in ("stream", "service")
        ],
    )


def test_pairwise_consistency_includes_duplicate_and_out_of_vocabulary_answers(check):
    repeated_rows = [
        ("q", "east", 0.9),
        ("q", "east", 0.5),
        ("q", "pass", 0.6),
        ("q", "unknown", 0.7),
    ]
    check(
        evaluations(*repeated_rows, ("once", "east", 0.5), ("once", "[ERROR: x]", 0.0)),
        answer_consistency=[("q", 4, 2.2 / 6, 0.4)],
    )


def test_retry_counts_as_recovered_at_or_above_threshold(check):
    responses = {
        "a": ["west", "pass"],
        "b": ["north", "low"],
        "c": ["low"],
        "d": ["pass", "east"],
    }
    calls = [
        (q, n, 200, text, None)
        for q in responses
        for n, text in enumerate(responses[q], 1)
    ]
    check(
        {
            tables.QA_PAIRS: [
                (n, question, "east") for n, question in enumerate(responses)
            ],
            tables.MODEL_REPLIES: [(n, *call) for n, call in enumerate(calls)],
        },
        retry_gain=[(0, 2, 2, 1, 0.94), (2, 1, 0, 0, None)],
    )


def test_schedule_breaks_ties_by_first_request_and_cache_expires_after_idle_timeout(
    check,
):
    events = [(0, "z"), (10, "hot"), (20, "hot"), (31, "hot"), (35, "a"), (40, "done")]
    requests = [
        (n, at(seconds), question, "r", None)
        for n, (seconds, question) in enumerate(events)
    ]
    rows_by_table = {
        tables.QUESTION_REQUESTS: requests + requests[4:]
    } | make_validated_results(done=0.9)
    check(
        rows_by_table,
        {"quota": 2},
        quota_schedule=[("hot", 3, 1, 1), ("z", 1, 2, 1), ("a", 1, 3, 2)],
    )
    check(
        rows_by_table,
        {"idle_seconds": [9, 10]},
        cache_expiry_sweep=[(9, 6, 0, 0.0, 41 / 40), (10, 6, 1, 100 / 6, 44 / 40)],
    )


def test_scores_by_cosine_similarity_and_flags_invalid_vectors(check):
    vectors = [[6, 8], [-2, 0], [0, 0], [1], [], None, [1, None], [1, math.nan]]
    check(
        {
            tables.VECTOR_PAIRS: [
                (n, [5, 0], vector) for n, vector in enumerate(vectors)
            ]
        },
        score_vectors=[
            (0, 0.6, 0.6, False),
            (1, -1.0, 0.0, False),
            (2, 0.0, 0.0, False),
            *((n, 0.0, 0.0, True) for n in range(3, 8)),
        ],
    )


def test_failed_send_also_counts_as_new_request(check):
    events = [
        ("known", True),
        ("Known", None),
        (None, False),
        ("new", True),
        ("known", False),
    ]
    requests = [
        (n, at(n / 2), question, "r", broker_down)
        for n, (question, broker_down) in enumerate(events)
    ]
    rows_by_table = {
        tables.QUESTION_REQUESTS: requests * 2,
        tables.STORED_QUESTIONS: [(1, "known", "r", None, None, None, None, None)],
    }
    check(rows_by_table, admission_metrics=[(5, 2, 2, 2, 40.0, 40.0, 60.0, 2.5)])
    check(
        rows_by_table,
        {"every": 2},
        admission_progress=[(2, 1, 1, 1, 0, 50.0), (4, 3, 1, 2, 2, 25.0)],
    )


def test_generation_metrics_count_all_outcomes_and_malformed_requests(check):
    responses = {
        "a": (200, "x"),
        "b": (429, None),
        "c": (500, None),
        "d": (200, ""),
        "e": (502, "x"),
    }
    rows_by_table = log(
        *(
            (REQUESTS_TOPIC, 0, {"pregunta": question})
            for question in [*"aabcde", None, "never"]
        )
    )
    rows_by_table[tables.MODEL_REPLIES] = [
        (n, q, 1, *responses[q], None) for n, q in enumerate(responses)
    ]
    check(rows_by_table, generation_metrics=[(8, 2, 1, 1, 3, 1, 25.0)])
    expected_progress = [(4, 4, 2, 1, 1, 0, 50.0), (8, 8, 2, 1, 1, 3, 25.0)]
    check(rows_by_table, {"every": 4}, generation_progress=expected_progress)


def test_validation_threshold_is_inclusive_and_only_first_attempts_are_retried(check):
    answers = [("pass", 2), ("low", 1), ("low", 2), (None, 1), ("east", None)]
    payloads = [
        {"respuesta_original": "east", "respuesta_llm": a, "intento": n}
        for a, n in answers
    ]
    rows_by_table = log(*((ANSWERS_TOPIC, 0, payload) for payload in payloads))
    check(rows_by_table, validation_metrics=[(5, 1, 2, 1, 1, 20.0)])
    check(
        rows_by_table,
        {"every": 2},
        validation_progress=[(2, 2, 1, 1, 0, 50.0), (4, 4, 1, 2, 1, 25.0)],
    )


def test_retries_errors_before_third_attempt_even_with_zero_delay(check):
    errors = [(2, 0), (3, -1), (1, -1), (1, None), ("x", 5)]
    rows_by_table = log(
        *(
            (QUOTA_ERRORS_TOPIC, 0, {"intento": n, "retry_delay": delay})
            for n, delay in errors
        )
    )
    check(rows_by_table, retry_metrics=[(5, 1, 1, 3)])
    check(
        rows_by_table, {"every": 2}, retry_progress=[(2, 2, 1, 1, 0), (4, 4, 1, 1, 2)]
    )
