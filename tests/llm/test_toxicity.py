import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from gradeloop.llm.toxicity import (
    fit_toxicity_model,
    find_maximal_segments,
    score_toxicity,
)
from tests.llm.texts import collect_sorted, make_documents, generate_prose, sample_texts

# Synthetic insults. The last four share a stem.
INSULTS = ["grelk", "snorv", "plaxo", "drubbi", "drubbo", "drubbu", "drubbek"]


def make_toxic_text(rng: random.Random, num_words: int = 80, insults=INSULTS) -> str:
    return " ".join(
        f"{generate_prose(rng, num_words // 4)} {rng.choice(insults)}" for _ in range(4)
    )


def expected_segments(scores: list[int], start: int, end: int) -> list[tuple]:
    """Find maximal scoring segments by brute force.

    Select the highest-scoring segment, breaking ties by shortest and then leftmost, and
    recurse on both sides.
    """
    spans = [
        (a, b)
        for a in range(start, end)
        for b in range(a, end)
        if sum(scores[a : b + 1]) > 0
    ]
    if not spans:
        return []
    a, b = min(
        spans, key=lambda span: (-sum(scores[span[0] : span[1] + 1]), span[1] - span[0])
    )
    left, right = (
        expected_segments(scores, *bounds) for bounds in ((start, a), (b + 1, end))
    )
    return [*left, (a, b, sum(scores[a : b + 1])), *right]


@given(st.lists(st.integers(-5, 5), max_size=18))
def test_maximal_segments_match_brute_force(scores):
    expected = expected_segments(scores, 0, len(scores))
    assert find_maximal_segments(np.array(scores, float)) == expected


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    texts = [
        make_toxic_text(rng) if n % 6 == 0 else generate_prose(rng, 80)
        for n in range(900)
    ]
    texts += [texts[0] + " bystander"] * 300 + [None, ""]
    labels = [(n, int(n % 6 == 0 or 900 <= n < 1200)) for n in range(len(texts))]
    labels += [(None, 1), (1, None), (2, 0), (99_999, 1)]
    labels_df = spark.createDataFrame(labels, "doc_id long, toxic int")
    return fit_toxicity_model(make_documents(spark, texts), labels_df)


def test_classifies_unseen_documents(spark, model):
    rng = random.Random(1)
    texts = [make_toxic_text(rng) for _ in range(50)] + [
        generate_prose(rng, 80) for _ in range(200)
    ]
    predictions = [
        row.predicted
        for row in collect_sorted(score_toxicity(make_documents(spark, texts), model))
    ]
    assert predictions == [1] * 50 + [0] * 200


def test_duplicates_count_once_and_unseen_words_are_scored_by_stem(model):
    assert model.lexicon.log_odds("bystander") < 0 < model.lexicon.log_odds("Drubbalot")


def test_locates_all_toxic_passages_in_long_text(spark, model):
    rng = random.Random(2)
    passages = ["GRELK, snorv and plaxo", "plaxo plaxo grelk snorv"]
    text = "İ🙂 " + " ".join(
        f"{generate_prose(rng, 20_000)} {passage}" for passage in passages
    )
    row = score_toxicity(make_documents(spark, [text]), model).first()
    assert [text[passage.start : passage.end] for passage in row.passages] == passages
    assert row.predicted == 1
    assert row.evidence > max(-np.log(passage.p_value) for passage in row.passages)


def test_scores_edge_case_texts(spark, model):
    *benign_rows, toxic_row = collect_sorted(
        score_toxicity(make_documents(spark, [*sample_texts(), "grelk " * 9999]), model)
    )
    assert all(0 < row.score < 0.5 and not row.passages for row in benign_rows)
    assert (toxic_row.score, toxic_row.passages[0].p_value) == (1, 0)


@pytest.mark.parametrize("labels", [[], [(3, 0)], [(0, 1), (3, 1)]])
def test_model_fit_on_empty_or_single_class_labels_finds_no_passages(spark, labels):
    docs_df = make_documents(spark, sample_texts(3)[:-1])
    model = fit_toxicity_model(
        docs_df, spark.createDataFrame(labels, "doc_id long, toxic int")
    )
    scored_rows = score_toxicity(docs_df, model).collect()
    assert all(0 <= row.score <= 1 and not row.passages for row in scored_rows)
