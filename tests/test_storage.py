"""Tests for journals, keyed tables, result tables and the SQL database."""

import json
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pytest

from gradeloop import workspace
from gradeloop.plans import cache, quality, storage
from gradeloop.sources.database import DIALECTS, ValidatedDatabase, get_embedded_url
from gradeloop.sources.journal import Journal
from gradeloop.sources.keyed_table import KeyedTable
from gradeloop.sources.tables import (
    ANSWER_CACHE,
    QA_RESULTS,
    STORED_QUESTIONS,
    VALIDATED_RESULTS,
    Table,
)
from tests.comparing import assert_same_rows, collect_rows
from tests.datasets import at, read_rows
from tests.upserts import assert_upserted

UPDATE_SCHEMA = (
    "seq bigint, question string, reference_answer string, generated_answer string, score double,"
    " attempt int, created_at timestamp"
)


def test_journal_write_is_idempotent_per_label(spark, out):
    journal = Journal(spark, out, "id bigint")
    assert collect_rows(journal.read()) == collect_rows(journal.latest()) == []
    journal.write_once("stage-11", lambda: spark.range(1))
    journal.write_once("stage-1", lambda: spark.range(5, 6))
    assert collect_rows(journal.write_once("stage-11", pytest.fail)) == [(0,)]
    assert collect_rows(journal.latest()) == [(5,)]
    assert sorted(collect_rows(spark.read.parquet(out), "id")) == [(0,), (5,)]


def test_keyed_table_matches_reference_dict_across_compactions(spark, out):
    table_spec = Table("values", "key bigint, value bigint")
    table = KeyedTable(
        spark, out, table_spec, ["key"], keep="value % 4 != 0", compact_every=3
    )
    expected = {}
    for step in range(7):
        updates_df = spark.range(step, step + 3).selectExpr(
            "id % 6 AS key", f"id + {step} AS value"
        )
        for _ in range(2):
            table.merge(f"step-{step}", lambda df=updates_df: df)
        expected |= {n % 6: n + step for n in range(step, step + 3)}
        assert dict(collect_rows(table.read())) == {
            k: v for k, v in expected.items() if v % 4
        }
    assert sum(part.endswith("snapshot") for part in table.journal.parts()) == 2
    assert collect_rows(table.matching(spark.sql("SELECT 1L AS key"))) == [
        (1, expected[1])
    ]


@pytest.mark.parametrize("size", ["small_dir", "odd_dir"])
def test_backfill_matches_sequential_upserts_and_is_idempotent(
    spark, request, out, size
):
    data_dir = request.getfixturevalue(size)
    updates = [
        (question, reference, answer, score, 1, created_at)
        for _, question, reference, answer, score, _, created_at in read_rows(
            data_dir, QA_RESULTS
        )
        if score >= 0.6 and not answer.startswith("[ERROR:")
    ]
    merged_df = storage.backfill_validated(spark, data_dir, out_dir=out)
    assert_upserted(merged_df, data_dir, updates)
    existing_questions = {row[1] for row in read_rows(data_dir, VALIDATED_RESULTS)}
    expected_actions = dict.fromkeys(existing_questions, "kept")
    expected_actions |= {
        row[0]: "updated" if row[0] in existing_questions else "inserted"
        for row in updates
    }
    assert dict(collect_rows(merged_df, "question", "action")) == expected_actions
    rerun_df = storage.backfill_validated(spark, data_dir, out_dir=out)
    assert_same_rows(
        collect_rows(rerun_df.drop("action")), collect_rows(merged_df.drop("action"))
    )


def test_repeated_appends_continue_id_sequence_and_preserve_existing_rows(
    spark, odd_dir, out
):
    existing_rows = read_rows(odd_dir, QA_RESULTS)
    num_appended = sum(
        storage.append_results(spark, odd_dir, out_dir=out).count() for _ in range(2)
    )
    history = sorted(collect_rows(QA_RESULTS.read(spark, out)))
    assert history[: len(existing_rows)] == existing_rows
    assert [
        row[0] - existing_rows[-1][0] for row in history[len(existing_rows) :]
    ] == list(range(1, num_appended + 1))
    report = json.loads(Path(out, "report.json").read_text())
    assert report["saved"] == num_appended / 2 and report["failed"] > 0


def test_pagination_has_no_overlaps_or_gaps(spark, tiny_dir):
    pages = [
        storage.page_results(spark, tiny_dir, limit=25, offset=n)
        for n in range(0, 100, 25)
    ]
    assert [row for page in pages for row in collect_rows(page)] == read_rows(
        tiny_dir, QA_RESULTS
    )[::-1]


def test_incrementing_access_counts_preserves_other_columns(spark, odd_dir, out):
    updated_df = storage.bump_access_counts(spark, odd_dir, out_dir=out)
    before_df, after_df = (
        STORED_QUESTIONS.read(spark, folder) for folder in (odd_dir, out)
    )
    updated_cols = ("access_count", "updated_at")
    assert_same_rows(
        collect_rows(after_df.drop(*updated_cols)),
        collect_rows(before_df.drop(*updated_cols)),
    )
    assert_same_rows(
        collect_rows(after_df, "id", *updated_cols),
        collect_rows(updated_df, "id", *updated_cols),
    )


def test_quality_filter_output_is_partitioned_by_branch(spark, odd_dir, out):
    result_df = quality.quality_filter(spark, odd_dir, out_dir=out)
    for branch in ("high", "low"):
        written_rows = collect_rows(
            spark.read.parquet(f"{out}/questions/branch={branch}"), "id"
        )
        assert_same_rows(
            written_rows, collect_rows(result_df.filter(f"branch = '{branch}'"), "id")
        )


def test_cache_snapshot_overwrites_previous_snapshot(spark, tiny_dir, odd_dir, out):
    cache.memo_snapshot(spark, tiny_dir, out_dir=out)
    cache.memo_snapshot(spark, odd_dir, out_dir=out)
    assert_same_rows(
        read_rows(out, ANSWER_CACHE), collect_rows(cache.memo_snapshot(spark, odd_dir))
    )


def test_postgresql_upsert_handles_duplicate_staging_rows():
    dialect = DIALECTS["postgresql"]
    with duckdb.connect() as conn:
        for table in ("answers", "staged"):
            conn.execute(f"CREATE TABLE {table} (id BIGINT, {dialect.definitions()})")
        conn.execute(
            "INSERT INTO answers VALUES (4, 'q', 'r1', 'g1', 0.9, 1, '2025-01-01')"
        )
        for question in ("q", "q", "new", "new"):
            row = f"(NULL, '{question}', 'r2', 'g2', 0.7, 2, '2025-01-02')"
            conn.execute(f"INSERT INTO staged VALUES {row}")
        for _ in range(2):
            conn.execute(dialect.update_known("answers", "staged"))
            conn.execute(dialect.insert_new("answers", "staged"))
        actual = [row[:4] for row in conn.sql("FROM answers").fetchall()]
    assert_same_rows(actual, [(4, "q", "r1", "g2"), (None, "new", "r2", "g2")])


def test_rejects_unsupported_databases_and_unsafe_table_names(spark):
    with pytest.raises(ValueError, match="postgresql"):
        ValidatedDatabase(spark, "jdbc:other://host/db")
    with pytest.raises(ValueError, match="plain table name"):
        ValidatedDatabase(spark, "jdbc:derby:memory:db", "answers; --")


def test_scratch_tables_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    with workspace.scratch_scope():
        file_path = (
            workspace.materialize(spark.range(3))
            .inputFiles()[0]
            .removeprefix("file://")
        )
        assert Path(file_path).is_relative_to(
            workspace.get_shared_folder(spark).removeprefix("file:")
        )
        assert Path(file_path).exists()
    assert not Path(file_path).exists()


def test_cluster_requires_checkpoint_dir_and_rejects_embedded_database():
    fake_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    cluster_session = SimpleNamespace(sparkContext=fake_context, conf={})
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(cluster_session)
    with pytest.raises(ValueError, match="JDBC URL"):
        get_embedded_url(cluster_session, "/shared")
    cluster_session.conf["spark.checkpoint.dir"] = "hdfs:///shared/"
    assert workspace.get_shared_folder(cluster_session) == "hdfs:///shared"
