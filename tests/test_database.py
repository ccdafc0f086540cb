"""Tests for storing pipeline results and history in an embedded SQL database (no server needed)."""

import json
from dataclasses import replace
from pathlib import Path

import pytest
from gradeloop.plans.storage import append_results
from gradeloop.settings import RESULTS_TOPIC
from gradeloop.sources.database import DIALECTS
from gradeloop.sources.tables import (
    QA_PAIRS,
    QA_RESULTS,
    QUESTION_REQUESTS,
    TOPIC_MESSAGES,
    VALIDATED_RESULTS,
)
from gradeloop.streaming import jobs
from tests.comparing import collect_rows
from tests.datasets import make_message, write_dataset


@pytest.fixture
def without_nul(monkeypatch):
    """Patch the Derby dialect to reject NUL characters, as PostgreSQL does."""
    strict_dialect = replace(
        DIALECTS["derby"], stores_nul=DIALECTS["postgresql"].stores_nul
    )
    monkeypatch.setitem(DIALECTS, "derby", strict_dialect)


def read_report(out_dir: str) -> dict:
    return json.loads(Path(out_dir, "report.json").read_text())


def test_upsert_counts_result_with_nul_character_as_failed(
    spark, tmp_path, out, without_nul
):
    messages = [
        make_message(n, RESULTS_TOPIC, pregunta=question)
        for n, question in enumerate(["a\0b", "fine"])
    ]
    data_dir = write_dataset(tmp_path, {TOPIC_MESSAGES: messages})
    assert collect_rows(
        jobs.upsert_to_database(spark, data_dir, out_dir=out), "question"
    ) == [("fine",)]
    assert read_report(out) == {"broken": 0, "failed": 1}
