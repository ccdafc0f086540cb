"""Validate sketches and fitted estimates against exact counts, and classifiers on held-out rows."""

import json
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from gradeloop.operators import learning
from gradeloop.plans import learning as learning_jobs
from gradeloop.plans import quality
from gradeloop.sources.tables import CORPUS_ROWS, QA_RESULTS, QUESTION_REQUESTS
from tests.comparing import collect_rows
from tests.datasets import START, read_rows, write_dataset


def asked(data_dir: str) -> list[tuple]:
    return [row for row in read_rows(data_dir, QUESTION_REQUESTS) if row[2] is not None]


def fit_exponent_mle(counts: list[int]) -> float:
    """Estimate the Zipf exponent by maximum likelihood over all ranks, using Newton's method."""
    log_ranks = np.log(np.arange(1, len(counts) + 1))
    observed_mean = np.average(log_ranks, weights=sorted(counts, reverse=True))
    exponent = 1.0
    for _ in range(30):
        weights = np.exp(-exponent * log_ranks)
        mean = np.average(log_ranks, weights=weights)
        exponent += (mean - observed_mean) / np.average(
            (log_ranks - mean) ** 2, weights=weights
        )
    return exponent


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir):
    scores = [
        row[4]
        for row in read_rows(data_dir, QA_RESULTS)
        if not row[3].startswith("[ERROR:")
    ]
    quantiles = sorted(collect_rows(quality.approx_score_quantiles(spark, data_dir)))
    assert len(quantiles) == 9 and [score for _, score in quantiles] == sorted(
        s for _, s in quantiles
    )
    for pct, score in quantiles:
        assert score in scores
        assert sum(s < score for s in scores) <= (pct / 100 + 0.001) * len(scores) + 1
        assert sum(s <= score for s in scores) >= (pct / 100 - 0.001) * len(scores) - 1


def test_pass_model_meets_held_out_auc_and_can_be_reloaded(spark, medium_dir, out):
    predictions_df = learning_jobs.predict_pass(spark, medium_dir, out_dir=out)
    rows = sorted(collect_rows(predictions_df))
    positive_probs, negative_probs = (
        np.array([r[2] for r in rows if r[1] is label]) for label in (True, False)
    )
    auc = (np.sign(positive_probs[:, None] - negative_probs).mean() + 1) / 2
    assert auc > 0.75
    reported_auc = json.loads(Path(out, "report.json").read_text())[
        "held_out_area_under_roc"
    ]
    assert reported_auc == pytest.approx(auc, abs=0.005)
    reloaded_predictions_df = learning.predict_pass(
        predictions_df.drop("probability"), PipelineModel.load(f"{out}/model")
    )
    assert sorted(collect_rows(reloaded_predictions_df)) == rows


def test_pass_model_is_deterministic_and_applies_to_new_questions(spark, odd_dir, out):
    first_run = dict(
        collect_rows(
            learning_jobs.predict_pass(spark, odd_dir), "question", "probability"
        )
    )
    learning_jobs.predict_pass(spark, odd_dir, out_dir=out)
    labelled_df = learning_jobs.label_questions(
        spark, odd_dir, pass_model=f"{out}/model"
    )
    second_run = dict(collect_rows(labelled_df, "question", "probability"))
    common_questions = first_run.keys() & second_run.keys()
    assert len(common_questions) > 3 and all(
        first_run[question] == second_run[question] for question in common_questions
    )


@pytest.mark.parametrize(("size", "least"), [("small_dir", 0.55), ("medium_dir", 0.75)])
def test_class_model_meets_held_out_accuracy(spark, request, odd_dir, out, size, least):
    data_dir = request.getfixturevalue(size)
    predictions = sorted(
        collect_rows(learning_jobs.classify_questions(spark, data_dir, out_dir=out))
    )
    corpus = read_rows(data_dir, CORPUS_ROWS)
    labels = [(row[0], row[1] if row[1] in range(1, 11) else None) for row in corpus]
    assert [row[:2] for row in predictions] == [
        (i, c) for i, c in labels if c is None or i % 5 == 0
    ]
    accuracy = np.mean(
        [label == predicted for _, label, predicted in predictions if label]
    )
    assert accuracy > least and {predicted for _, _, predicted in predictions} <= set(
        range(1, 11)
    )
    reported_accuracy = json.loads(Path(out, "report.json").read_text())[
        "held_out_accuracy"
    ]
    assert reported_accuracy == pytest.approx(accuracy)
    labelled_df = learning_jobs.label_questions(
        spark, odd_dir, class_model=f"{out}/model"
    )
    new_predictions = set(collect_rows(labelled_df, "question", "predicted_class"))
    assert len(new_predictions) == len(dict(new_predictions)) and dict(new_predictions)[
        ""
    ] in range(1, 11)


def test_classifiers_handle_single_label_and_empty_vocabulary(spark, tmp_path):
    rows_by_table = {
        CORPUS_ROWS: [(1, 7, None, "?", "a"), (5, 2, "some", "words", "a")],
        QA_RESULTS: [(n, "?" * n, "r", "g", 0.1, "baja", START) for n in range(12)],
    }
    data_dir = write_dataset(tmp_path, rows_by_table)
    assert collect_rows(learning_jobs.classify_questions(spark, data_dir)) == [
        (5, 2, 7)
    ]
    assert set(
        collect_rows(learning_jobs.predict_pass(spark, data_dir), "probability")
    ) == {(0.0,)}


def test_class_model_features_include_unseen_words(spark):
    train_df = spark.createDataFrame(
        [("sol", 1), ("mar", 2)], "question string, class_id int"
    )
    unseen_df = spark.createDataFrame([("never seen before",)], "question string")
    model = learning.train_class_model(train_df)
    assert model.transform(unseen_df).first().features.numNonzeros() == 3
