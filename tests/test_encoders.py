import re
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer
from tokenizers.models import WordLevel
from tokenizers.pre_tokenizers import Whitespace
from tokenizers.processors import TemplateProcessing

from gradeloop.models import (
    JoinedTokenEncoder,
    TaskEncoder,
    onnx_encoder,
    token_vector_encoder,
)
from gradeloop.operators import retries, scoring
from gradeloop.plans import scoring as jobs
from gradeloop.sources.tables import ENCODER_WEIGHTS, QA_RESULTS, VALIDATED_RESULTS
from tests.comparing import assert_same_rows, collect_rows
from tests.datasets import START, write_dataset
from tests.networks import write_one_hot_network


def make_fake_encoder() -> TaskEncoder:
    """Return a fake encoder that has fixed embeddings for a few texts and raises on any other."""
    embeddings = {
        "east": [1, 0],
        "west": [-1, 0],
        "slant": [3, 4],
        "": [1, 0],
        " ": [1, 0],
    }
    embeddings["nan"] = [float("nan"), 1]
    return TaskEncoder(
        lambda: lambda texts: np.array([embeddings[text] for text in texts]), 2
    )


def make_answers_df(spark, *texts: str | None):
    rows = [("east", text, 1) for text in texts]
    schema = "reference_answer string, generated_answer string, attempt int"
    return spark.createDataFrame(rows, schema).coalesce(1)


def test_stream_and_service_scores_differ_on_negative_similarity_and_empty_answers(
    spark,
):
    answers_df = make_answers_df(spark, "west", "slant", "", " ", None)
    stream_scores_df = scoring.add_stream_score(answers_df, make_fake_encoder())
    empty_result = (0.0, "respuestas_vacias")
    expected = [(-1, None), (0.6, None), empty_result, (1, None), empty_result]
    assert collect_rows(stream_scores_df, "score", "score_error") == expected
    service_scores_df = scoring.add_service_score(answers_df, make_fake_encoder())
    assert collect_rows(service_scores_df, "score") == [(0,), (0.6,), (1,), (1,), (0,)]


def test_encoder_failure_scores_zero_without_affecting_other_rows(spark):
    answers_df = make_answers_df(spark, "slant", "unknown", "nan", "east")
    decisions_df = retries.decide_quality(
        scoring.add_service_score(answers_df, make_fake_encoder())
    )
    actual = collect_rows(decisions_df, "score", "score_error IS NOT NULL", "decision")
    failed_row = (0, True, "retry")
    assert actual == [
        (0.6, False, "validated"),
        failed_row,
        failed_row,
        (1, False, "validated"),
    ]
    embeddings_df = make_fake_encoder().embed(answers_df, "generated_answer")
    assert collect_rows(embeddings_df, "embedding") == [
        ([3, 4],),
        (None,),
        (None,),
        ([1, 0],),
    ]


def test_encoder_load_error_fails_job(spark):
    encoder = TaskEncoder(lambda: Path("/no/such/model").read_bytes(), 2)
    with pytest.raises(PythonException, match="no/such/model"):
        scoring.add_service_score(make_answers_df(spark, "east"), encoder).collect()


def test_score_filter_does_not_evaluate_encoder_udf_twice(spark, capsys):
    scoring.add_stream_score(
        make_answers_df(spark, "east"), make_fake_encoder()
    ).filter("score > 0").explain()
    assert len(re.findall("ArrowEvalPython", capsys.readouterr().out)) == 1


def test_broadcast_and_join_encoders_tokenize_recent_unicode_letters_identically(spark):
    weights_df = spark.createDataFrame(
        [("sol", [1.0, 0.0])], "token string, vector array<float>"
    )
    text_pairs = [("sol", f"sol{letter}") for letter in "\ua7c0\ua7cb\U00031350"]
    pairs_df = spark.createDataFrame(text_pairs, "left string, right string")
    broadcast_encoder, join_encoder = (
        token_vector_encoder(weights_df, broadcast_bytes=size) for size in (99, 1)
    )
    assert isinstance(join_encoder, JoinedTokenEncoder) and not isinstance(
        broadcast_encoder, JoinedTokenEncoder
    )
    assert_same_rows(
        *(
            collect_rows(encoder.compare(pairs_df, "left", "right"))
            for encoder in (broadcast_encoder, join_encoder)
        )
    )


def test_job_runs_onnx_model_without_tasks_reading_model_file(spark, tmp_path):
    history = [
        (1, "q", "a", "a b", 0.2, "baja", START),
        (2, "q", "a", "b", 0.9, "alta", START),
    ]
    data_dir = write_dataset(tmp_path, {QA_RESULTS: history})
    model_dir = tmp_path / "model"
    write_one_hot_network(model_dir, ["a", "b"])
    scored_df = jobs.pretrained_encoder_scores(
        spark, data_dir, model_dir=model_dir.as_uri()
    )
    (model_dir / "model.onnx").write_bytes(b"")
    assert sorted(collect_rows(scored_df)) == [
        (1, 0.2, 0.7071, True, None),
        (2, 0.9, 0.0, False, None),
    ]


def test_onnx_encoder_checks_model_size_and_loads_once(spark, tmp_path):
    write_one_hot_network(tmp_path / "model", ["a"])
    encoder = onnx_encoder(str(tmp_path / "model"))
    assert encoder.load() is encoder.load()
    with pytest.raises(ValueError, match="more than 10"):
        onnx_encoder(str(tmp_path / "model"), max_bytes=10)


class FakeOneHotSession:
    """Fake ONNX inference session that returns one-hot encodings of the token IDs."""

    def __init__(self, path, options):
        self.path = path

    def get_inputs(self):
        return [
            SimpleNamespace(name="input_ids"),
            SimpleNamespace(name="attention_mask"),
        ]

    def run(self, output_names, input_feed):
        assert (
            input_feed.keys() == {"input_ids", "attention_mask"}
            and input_feed["input_ids"].shape[1] <= 4
        )
        return [np.eye(4)[input_feed["input_ids"]]]


def test_onnx_encoder_encodes_long_texts_in_windows_without_truncation(
    spark, tmp_path, monkeypatch
):
    tokenizer = Tokenizer(WordLevel({"[PAD]": 0, "[CLS]": 1, "a": 2, "b": 3}, "[PAD]"))
    tokenizer.pre_tokenizer = Whitespace()
    tokenizer.post_processor = TemplateProcessing(
        "[CLS] $A", special_tokens=[("[CLS]", 1)]
    )
    tokenizer.enable_truncation(2)
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    (tmp_path / "model.onnx").touch()
    monkeypatch.setattr("onnxruntime.InferenceSession", FakeOneHotSession)

    encoder = onnx_encoder(str(tmp_path), window=4, batch_size=2)
    embeddings = encoder.load()(["a a a a a a b", "", "b"])
    assert encoder.dimensions == 4
    assert embeddings.tolist() == [[0, 0.3, 0.6, 0.1], [0, 1, 0, 0], [0, 0.5, 0, 0.5]]


def test_rescoring_splits_rows_by_threshold_and_preserves_ids(spark, tiny_dir, out):
    scores = collect_rows(
        jobs.rescore_validated(spark, tiny_dir, out_dir=out), "id", "new_score"
    )
    valid_rows = collect_rows(VALIDATED_RESULTS.read(spark, out), "id", "score")
    rejected_rows = collect_rows(spark.read.parquet(f"{out}/set_aside"), "id", "score")
    assert_same_rows(valid_rows, [row for row in scores if row[1] >= 0.6])
    assert_same_rows(rejected_rows, [row for row in scores if row[1] < 0.6])
