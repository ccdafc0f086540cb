"""Integration tests for the jobs and the corpus pipeline on the sample tables."""

import hashlib
import os
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import expr, lit

import corpus_pipeline
from gradeloop import cli
from gradeloop.llm import jobs
from gradeloop.llm.__main__ import COMMANDS
from gradeloop.llm.words import read_ranks, resolve_tokenizer_path
from tests.llm.test_byte_pairs import encode_with_tiktoken
from tests.llm.test_quality_rules import expected_counts
from tests.llm.test_simhash import fingerprint
from tests.llm.texts import collect_sorted, sample_texts, split_words

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LEAKED_TOKEN_PATTERN = re.compile(r'token = "[0-9a-f]{40}"', re.IGNORECASE)


@pytest.fixture(scope="module")
def docs(spark, small_dir) -> list:
    return collect_sorted(jobs.read_table(spark, small_dir, "documents"))


@pytest.fixture(scope="module")
def labels(spark, small_dir) -> dict:
    return {
        row.doc_id: row for row in jobs.read_table(spark, small_dir, "labels").collect()
    }


@pytest.mark.parametrize(
    "job, label", [(jobs.quality_scores, "quality"), (jobs.toxicity_scores, "toxic")]
)
def test_predicts_held_out_labels_without_leakage(
    spark, small_dir, tmp_path, labels, job, label
):
    actual = collect_sorted(job(spark, small_dir))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in actual
    )
    held_out = [row for row in actual if row.held_out and row.doc_id in labels]
    assert sum(
        row.predicted == labels[row.doc_id][label] for row in held_out
    ) >= 0.97 * len(held_out)

    flipped_label = expr(f"IF({jobs.IS_HELD_OUT}, 1 - {label}, {label})")
    relabeled_df = jobs.read_table(spark, small_dir, "labels").withColumn(
        label, flipped_label
    )
    relabeled_df.write.parquet(f"{tmp_path}/labels.parquet")
    text_df = (
        jobs.read_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .repartition(3)
    )
    text_df.write.parquet(f"{tmp_path}/documents.parquet")
    rerun_scores = [row.score for row in collect_sorted(job(spark, str(tmp_path)))]
    assert rerun_scores == pytest.approx([row.score for row in actual], abs=1e-5)


def test_rule_verdicts_match_quality_labels(spark, small_dir, docs, labels):
    actual = collect_sorted(jobs.rule_verdicts(spark, small_dir))
    assert [row[1:7] for row in actual] == [expected_counts(doc.text) for doc in docs]
    evaluated = [row for row in actual if row.doc_id in labels and not row.base_failed]
    assert all(row.kept == labels[row.doc_id].quality for row in evaluated)


def test_digests_match_tiktoken_ids_and_original_text(spark, small_dir, docs):
    ranks = read_ranks(resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    expected = zip(docs, encode_with_tiktoken(ranks, [doc.text for doc in docs]))
    actual = collect_sorted(jobs.byte_pair_digests(spark, small_dir))
    for row, (doc, ids) in zip(actual, expected, strict=True):
        texts = (",".join(map(str, ids)), doc.text)
        assert row[1:] == (
            len(ids),
            *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
        )


def test_fingerprints_are_16_hex_digits_and_duplicates_share_a_group(
    spark, small_dir, docs
):
    actual = collect_sorted(jobs.simhash_groups(spark, small_dir))
    assert [row.fingerprint for row in actual] == [
        f"{fingerprint(doc.text):016x}" for doc in docs
    ]
    groups = {(doc.text, row.component_id) for doc, row in zip(docs, actual)}
    assert len(groups) == len({doc.text for doc in docs}) < len(docs)


def test_secret_counts_match_leaked_tokens(spark, small_dir, docs):
    actual = [
        row.n_secrets for row in collect_sorted(jobs.secret_findings(spark, small_dir))
    ]
    assert actual == [
        len(LEAKED_TOKEN_PATTERN.findall(doc.text)) for doc in docs
    ] and any(actual)


def test_each_stage_processes_previous_stage_output(
    spark, small_dir, out, docs, labels
):
    tokenized = corpus_pipeline.run(spark, small_dir, out_dir=out).collect()
    filtered, deduplicated, redacted, mixed, _ = (
        collect_sorted(spark.read.parquet(f"{out}/{name}"))
        for name, _ in corpus_pipeline.STAGES
    )
    kept_ids = {doc.doc_id for doc in filtered}
    assert set(deduplicated) < set(filtered) < set(docs)
    assert all(
        (doc_id in kept_ids) == label.quality for doc_id, label in labels.items()
    )
    assert len({fingerprint(doc.text) for doc in deduplicated}) == len(deduplicated)
    for before, after in zip(deduplicated, redacted, strict=True):
        text = LEAKED_TOKEN_PATTERN.sub('token = "[SECRET]"', before.text)
        assert after == (before.doc_id, text, before.lang, before.source, len(text))
    assert (
        redacted != deduplicated
        and set(mixed) < set(redacted)
        and set(Counter(mixed).values()) == {1, 2}
    )
    word_counts = [
        sum(len(split_words(doc.text)) for doc in rows) for rows in (redacted, mixed)
    ]
    assert word_counts[1] == pytest.approx(1.5 * word_counts[0], rel=0.01)
    assert sorted(row.doc_id for row in tokenized if row.round_trip) == [
        doc.doc_id for doc in mixed
    ]


def test_pipeline_resumes_after_last_completed_stage(spark, tiny_dir, out, monkeypatch):
    input_counts = []

    def flaky_stage(spark, docs, sf_dir):
        input_counts.append(docs.count())
        if len(input_counts) == 2:
            raise OSError("lost")
        return docs.filter(f"doc_id >= {len(input_counts)}")

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", flaky_stage), ("second", flaky_stage)]
    )
    with pytest.raises(OSError, match="lost"):
        corpus_pipeline.run(spark, tiny_dir, out_dir=out)
    assert corpus_pipeline.run(spark, tiny_dir, out_dir=out).count() == 197
    assert input_counts == [200, 199, 199]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_handle_edge_cases_extra_columns_and_empty_input(
    spark, tiny_dir, name, stage
):
    rows = [
        (n, text, None, "a" if n % 2 else None, None)
        for n, text in enumerate(sample_texts())
    ]
    extra_columns = [
        "doc",
        "score",
        "features",
        "size",
        "copies",
        "copy",
        "redacted",
        "ids",
        "_values",
    ]
    input_df = spark.createDataFrame(
        [*rows, rows[12], (None,) * 5], DOCUMENT_SCHEMA
    ).coalesce(2)
    input_df = input_df.withColumns(dict.fromkeys(extra_columns, lit("extra")))
    result_df = stage(spark, input_df, tiny_dir)
    empty_df = stage(spark, input_df.limit(0), tiny_dir)
    actual = result_df.collect()
    assert actual and empty_df.collect() == []
    if stage is corpus_pipeline.tokenize:
        assert len(actual) == len(rows) + 2 and all(row.round_trip for row in actual)
    else:
        assert result_df.dtypes == empty_df.dtypes == input_df.dtypes and set(
            actual
        ) <= set(input_df.collect())


def test_jobs_run_from_the_command_line(spark, tiny_dir, out):
    parser = cli.build_parser({job.__name__: job for job in COMMANDS})
    tokenizer_dir = os.path.dirname(resolve_tokenizer_path("piece_bpe_32k.model"))
    argv = [
        "word_piece_counts",
        "--data-dir",
        tiny_dir,
        "--tokenizer-dir",
        tokenizer_dir,
        "--save",
        out,
    ]
    cli.run(spark, parser.parse_args(argv))
    assert spark.read.parquet(out).filter("n_tokens >= n_words").count() == 200
