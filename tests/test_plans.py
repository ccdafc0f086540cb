"""Tests for physical plan properties that determine job performance on large tables."""

import re

import pytest

from gradeloop.cli import discover_jobs
from gradeloop.scaling.ordering import PositionIndex
from gradeloop.sources.tables import QA_PAIRS
from tests.settings import configured


@pytest.fixture
def plan_of(spark, tiny_dir, capsys):
    def explain(job_name: str) -> str:
        with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            discover_jobs()[job_name](spark, tiny_dir).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("lookup_results", "In(id"),
        ("retry_metrics", "In(topic"),
        ("reconcile_store", "EqualTo(topic"),
        ("memo_stats", "EqualTo(endpoint"),
    ],
)
def test_filters_are_pushed_down(plan_of, name, pushed):
    assert pushed in " ".join(re.findall(r"PushedFilters: .*", plan_of(name)))


@pytest.mark.parametrize(
    ("name", "column"),
    [
        ("stage_backlog", "payload"),
        ("metrics_report", "payload"),
        ("memo_stats", "respuesta_llm"),
        ("stratified_sample", "contenido"),
    ],
)
def test_unused_text_columns_are_pruned(plan_of, name, column):
    assert column not in " ".join(re.findall(r"ReadSchema: .*", plan_of(name)))


@pytest.mark.parametrize(
    "name", ["validation_metrics", "reconcile_store", "merge_request_feeds"]
)
def test_payloads_are_parsed_once(plan_of, name):
    assert plan_of(name).count("from_json(ArrayType") == 1


@pytest.mark.parametrize("name", ["score_text_pairs", "embed_texts", "clean_corpus"])
def test_row_wise_jobs_do_not_shuffle(plan_of, name):
    assert "Exchange" not in plan_of(name)


def test_bulk_evaluation_does_not_recompute_row_numbers(plan_of):
    assert not re.search("Window|Exchange", plan_of("bulk_evaluate"))


@pytest.mark.parametrize("name", ["approx_score_quantiles"])
def test_sketches_scan_at_full_parallelism_and_merge_in_two_stages(plan_of, name):
    plan = plan_of(name)
    assert "Coalesce" not in plan and re.search(r"hashpartitioning\(.*_lane", plan)


def test_position_lookup_avoids_window_and_shuffle_and_pushes_down_range(
    spark, small_dir, capsys
):
    position_index = PositionIndex(QA_PAIRS.read(spark, small_dir), "pair_id")
    position_index.at(spark.range(3).toDF("row_no"), "row_no").explain()
    assert not re.search("Window|hashpartitioning", capsys.readouterr().out)
    position_index.between(200, 210, "row_no").explain()
    data_filters = re.search(r"DataFilters: .*", capsys.readouterr().out)[0]
    assert re.search(r"pair_id#\w+ >= \d+", data_filters) and re.search(
        r"pair_id#\w+ < \d+", data_filters
    )
