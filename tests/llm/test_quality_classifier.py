import random

import pytest

from gradeloop.functions.sql import with_columns
from gradeloop.llm.quality_classifier import (
    add_features,
    fit_quality_model,
    score_quality,
)
from tests.llm.texts import collect_sorted, make_documents, generate_prose, sample_texts

# Synthetic corruptions used to generate low-quality documents.
TEXT_CORRUPTIONS = [
    lambda words: " | ".join(words),
    lambda words: "!! ".join(words).upper(),
    lambda words: "$$$ ".join(words),
    lambda words: " ".join(word for word in words[:5] for _ in range(20)),
]


@pytest.fixture(scope="module")
def featured(spark):
    """Return 700 clean documents followed by 300 corrupted ones, with features added."""
    rng = random.Random(0)
    texts = [generate_prose(rng, rng.randint(40, 300)) for _ in range(1000)]
    texts[700:] = [rng.choice(TEXT_CORRUPTIONS)(text.split()) for text in texts[700:]]
    return add_features(make_documents(spark, texts))


@pytest.fixture(scope="module")
def model(spark, featured):
    trusted_ids = [(n,) for n in [*range(250), 0, None, 99_999]]
    return fit_quality_model(
        featured, spark.createDataFrame(trusted_ids, "doc_id long")
    )


def test_detects_low_quality_documents_without_negative_labels(featured, model):
    predicted = [
        row.predicted for row in collect_sorted(score_quality(featured, model))
    ]
    assert sum(predicted[250:700]) >= 448 and sum(predicted[700:]) <= 3
    assert model.prior == pytest.approx(0.7, abs=0.05)


def test_fit_is_insensitive_to_warm_up_sample(spark, featured, model):
    trusted_df = spark.range(250).toDF("doc_id")
    refit_model = fit_quality_model(
        featured.repartition(5), trusted_df, warm_up_rows=40
    )
    assert refit_model.prior == pytest.approx(model.prior, abs=0.02)
    expected, actual = (
        collect_sorted(score_quality(featured, fitted))
        for fitted in (model, refit_model)
    )
    assert [row.predicted for row in expected] == [row.predicted for row in actual]


def test_duplicate_unlabeled_documents_do_not_affect_fit(spark, featured, model):
    duplicates_df = with_columns(
        featured.filter("doc_id = 300"), doc_id="explode(sequence(-500, -1))"
    )
    refit_model = fit_quality_model(
        featured.union(duplicates_df), spark.range(250).toDF("doc_id")
    )
    assert refit_model.prior == model.prior
    assert refit_model.weights == pytest.approx(model.weights, abs=1e-4)


def test_keeps_all_documents_in_clean_corpus(spark, featured):
    clean_df = featured.filter("doc_id < 700")
    model = fit_quality_model(clean_df, spark.range(200).toDF("doc_id"))
    assert score_quality(clean_df, model).filter("predicted = 0").isEmpty()


def test_scores_edge_case_texts(spark, model):
    actual = collect_sorted(
        score_quality(add_features(make_documents(spark, sample_texts())), model)
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in actual
    )
    assert actual[0].score == actual[1].score


def test_keeps_all_documents_when_trusted_set_is_empty(spark, featured):
    model = fit_quality_model(featured, spark.createDataFrame([], "doc_id long"))
    assert {row[-2:] for row in score_quality(featured, model).collect()} == {(0.5, 1)}
