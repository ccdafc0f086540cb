"""Boundary tests with hand-computed results for thresholds, lengths, retry limits and timeouts."""

from gradeloop.functions.scores import score_band, quality_level
from gradeloop.functions.sql import with_columns
from gradeloop.functions.text import truncate_text
from gradeloop.operators import cache, corpus, retries, topic_reports
from gradeloop.sources.tables import CACHE_CALLS
from tests.comparing import collect_rows
from tests.datasets import at


def test_score_bands_and_quality_levels_include_lower_bounds(spark):
    scores_df = spark.createDataFrame(
        [(s,) for s in (0.4999, 0.5, 0.6, 0.7, 0.75)], "score double"
    )
    graded_df = with_columns(
        scores_df, band=score_band("score"), level=quality_level("score")
    )
    assert collect_rows(graded_df, "band", "level") == [
        ("<0.5 (Malo)", "baja"),
        ("0.5-0.6 (Regular)", "media"),
        ("0.6-0.7 (Bueno)", "media"),
        ("0.7-1.0 (Excelente)", "media"),
        ("0.7-1.0 (Excelente)", "alta"),
    ]


def test_low_or_missing_score_is_retried_once(spark):
    cases = [(0.6, 2), (0.5999, 1), (0.42, 2), (None, 1), (float("nan"), 1)]
    scored_df = spark.createDataFrame(cases, "score double, attempt int")
    decisions_df = retries.decide_quality(scored_df, name_score=True)
    assert collect_rows(decisions_df, "decision", "next_attempt", "retry_reason") == [
        ("validated", None, None),
        ("retry", 2, "score_bajo_0.5999"),
        ("discarded", None, None),
        ("retry", 2, "score_bajo_0.0000"),
        ("retry", 2, "score_bajo_0.0000"),
    ]


def test_question_length_counts_code_points_and_separator(spark):
    rows = [(1, "🙂", "x" * (length - 2), " ") for length in (19, 20, 2000, 2001)]
    validated_df = corpus.validate_corpus(
        spark.createDataFrame(
            rows, "class_id int, title string, body string, best_answer string"
        )
    )
    assert collect_rows(validated_df, "flaw") == [
        ("length",),
        (None,),
        (None,),
        ("length",),
    ]
    truncated = collect_rows(validated_df.select(truncate_text("question", 20)))
    assert truncated[1:3] == [("🙂 " + "x" * 18,), ("🙂 " + "x" * 18 + "...",)]


def test_put_resets_access_count_and_clear_empties_cache(spark):
    endpoints = {"get": "verificar", "put": "almacenar", "clear": "limpiar"}
    operations = ["get", "put", "get", "get", "put", "get", "clear", "get"]
    calls = [
        (n, endpoints[op], "q", f"answer {n}", 0.5) for n, op in enumerate(operations)
    ]
    calls_df = CACHE_CALLS.from_stored(spark.createDataFrame(calls, CACHE_CALLS.schema))
    lookups_df = cache.resolve_lookups(cache.assign_epochs(calls_df)[0])
    assert sorted(
        collect_rows(lookups_df, "call_id", "generated_answer", "access_count")
    ) == [
        (0, None, None),
        (2, "answer 1", 2),
        (3, "answer 1", 3),
        (5, "answer 4", 2),
        (7, None, None),
    ]


def test_response_window_includes_request_time_and_timeout(spark):
    schema = "question string, sent_at timestamp"
    response_buckets_df = topic_reports.bucket_responses(
        spark.createDataFrame([("q", at(100))], schema)
    )
    requests = [("q", at(seconds)) for seconds in (39.999999, 40, 100, 100.000001)]
    flagged_df = topic_reports.flag_answered(
        spark.createDataFrame(requests, schema), response_buckets_df
    )
    answered = [
        row[1] for row in sorted(collect_rows(flagged_df, "sent_at", "answered"))
    ]
    assert answered == [False, True, True, False]
