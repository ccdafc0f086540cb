"""A quality classifier trained by positive-unlabelled learning, so it needs no negative examples.

A linear model over text statistics minimises the non-negative risk of Kiryo et al. (2017),

    prior * E_P[loss as good] + max(0, E_U[loss as bad] - prior * E_P[loss as bad]),

with the sigmoid loss, where P is the trusted documents and U the whole corpus. The class prior (the
fraction of good text in U) is estimated from the scores of both sets (best-bin estimation, Garg et
al., 2021).
"""

import math
import operator
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exp, expr, lit

from gradeloop.llm.frames import (
    add_computed_columns,
    bounded_sample,
    quoted_col,
    sanitize_text,
)
from gradeloop.llm.words import LANGUAGES, load_stop_words
from gradeloop.workspace import log, materialize, scratch_scope

_BYTE_CLASSES = {
    "lower_case": b"abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256)),
    "upper_case": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "line_breaks": b"\n",
    "punctuation": b".,;:'\"()-",
    "exclamations": b"!?",
    "symbols": b"#$%&*+=@^_~",
    "layout": b"/<>[\\]{|}\t",
}
FEATURES = (
    *_BYTE_CLASSES,
    "stop_words",
    "repeated_words",
    "doubled_words",
    "repeated_pairs",
)

# The ridge penalty decreases with the number of trusted examples, down to a minimum.
_RIDGE, _LEAST_RIDGE = 5e-3, 1e-6
# Margins above the last edge share a bin, as their order only reflects the fit to the trusted rows.
_SCORE_BINS = np.linspace(-12, 2, 281)
_TOLERANCE = 1e-6
_PRIOR_TOLERANCE = 2e-3
_MOST_TURNS = 5

# Sums a function of the P and U design matrices over all batches of a dataset.
_Aggregator = Callable[[Callable[[np.ndarray, np.ndarray], np.ndarray]], np.ndarray]


@dataclass(frozen=True)
class QualityModel:
    """The intercept, one weight per entry of `FEATURES`, and the class prior used in training."""

    weights: tuple[float, ...]
    prior: float


def add_features(
    docs: DataFrame, *, text_column: str = "text", languages: Sequence[str] = LANGUAGES
) -> DataFrame:
    """Add `features`: the square roots of the ratios in `FEATURES`, all 0 for an empty text."""
    stop_words = frozenset(word.encode() for word in load_stop_words(languages))
    class_masks = np.array(
        [
            [byte in byte_class for byte in range(256)]
            for byte_class in _BYTE_CLASSES.values()
        ]
    )

    def compute_features(text: bytes) -> tuple[np.ndarray]:
        byte_counts = class_masks @ np.bincount(
            np.frombuffer(text, np.uint8), minlength=256
        )
        words = text.lower().split()
        next_words = words[1:]
        word_counts = [
            sum(map(stop_words.__contains__, words)),
            len(words) - len(set(words)),
            sum(map(operator.eq, words, next_words)),
            len(next_words) - len(set(zip(words, next_words))),
        ]
        ratios = np.append(
            byte_counts / max(len(text), 1), np.divide(word_counts, len(words) or 1)
        )
        return (np.sqrt(ratios).astype(np.float32),)

    text = sanitize_text(text_column).cast("binary")
    return add_computed_columns(
        docs, [text], "features array<float>", lambda: compute_features
    )


def _build_design_matrices(
    rows: pa.RecordBatch | pa.Table,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the design matrices for trusted rows (P) and all rows (U), intercept column first."""
    values = pc.list_flatten(rows["features"]).to_numpy().reshape(-1, len(FEATURES))
    design_matrix = np.hstack([np.ones((len(values), 1)), values])
    return design_matrix[np.asarray(rows["trusted"], bool)], design_matrix


def _aggregate_on_spark(rows: DataFrame, function: Callable) -> np.ndarray:
    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = function(*_build_design_matrices(batch))
            yield pa.record_batch({"place": np.arange(len(values)), "value": values})

    sums = (
        rows.mapInArrow(compute_partial_sums, "place long, value double")
        .groupBy("place")
        .sum("value")
    )
    return np.array([value for _, value in sorted(sums.collect())])


def _compute_moments(
    weights: np.ndarray, good: np.ndarray, web: np.ndarray
) -> np.ndarray:
    """Return the row count and summed score, gradient and curvature for P (`good`), then U (`web`)."""
    moments = []
    for rows in (good, web):
        score = (1 + np.tanh(rows @ weights / 2)) / 2
        gradients = rows * (score * (1 - score))[:, None]
        moments += [
            [len(rows), score.sum()],
            gradients.sum(axis=0),
            (gradients.T @ rows).ravel(),
        ]
    return np.concatenate(moments)


def _compute_risk_and_step(
    aggregate: _Aggregator, weights: np.ndarray, prior: float
) -> tuple[float, np.ndarray]:
    """Return the regularised non-negative risk and a Newton step that handles its non-smooth max."""
    num_weights = len(weights)
    positive, unlabelled = aggregate(partial(_compute_moments, weights)).reshape(2, -1)
    ridge = max(_RIDGE / positive[0], _LEAST_RIDGE) * np.append(
        1e-3, np.ones(num_weights - 1)
    )
    positive = prior * positive[1:] / positive[0]
    unlabelled = unlabelled[1:] / unlabelled[0]
    # Estimate the negative class as U minus the prior-weighted positives.
    negative = unlabelled - positive
    risk = prior - positive[0] + max(0.0, negative[0]) + ridge @ weights**2 / 2

    gradient = ridge * weights - positive[1 : num_weights + 1]
    negative_gradient = negative[1 : num_weights + 1]
    inverse_hessian = np.linalg.inv(
        unlabelled[num_weights + 1 :].reshape(num_weights, num_weights) + np.diag(ridge)
    )
    sensitivity = negative_gradient @ inverse_hessian @ negative_gradient
    # The negative-class term contributes only as far as the step keeps it above zero.
    multiplier = np.clip(
        (negative[0] - negative_gradient @ inverse_hessian @ gradient)
        / max(sensitivity, 1e-12),
        0,
        1,
    )
    return risk, -inverse_hessian @ (gradient + multiplier * negative_gradient)


def _minimise_risk(
    aggregate: _Aggregator, weights: np.ndarray, prior: float, max_passes: int
) -> np.ndarray:
    risk, step = _compute_risk_and_step(aggregate, weights, prior)
    for _ in range(max_passes - 1):
        new_risk, new_step = _compute_risk_and_step(aggregate, weights + step, prior)
        improvement = risk - new_risk
        if improvement > 0:
            weights = weights + step
            risk = new_risk
            step = new_step
        else:
            step = step / 2
        if abs(improvement) < _TOLERANCE:
            break
    return weights


def _compute_score_histograms(
    weights: np.ndarray, good: np.ndarray, web: np.ndarray
) -> np.ndarray:
    margins = (
        np.clip(rows @ weights, _SCORE_BINS[0], _SCORE_BINS[-1]) for rows in (good, web)
    )
    return np.concatenate(
        [np.histogram(values, _SCORE_BINS)[0] for values in margins]
    ).astype(float)


def _estimate_prior(aggregate: _Aggregator, weights: np.ndarray) -> float:
    """Estimate the class prior as the ratio of U's to P's tail mass above a score threshold.

    The threshold minimises the upper confidence bound on that ratio. Overestimating the prior
    admits bad text, whereas underestimating it does little harm, so the estimate is lowered by one
    standard error.
    """
    tail_counts = (
        aggregate(partial(_compute_score_histograms, weights))
        .reshape(2, -1)[:, ::-1]
        .cumsum(axis=1)
    )
    num_positive, num_unlabelled = tail_counts[:, -1]
    positive_tail, unlabelled_tail = (
        tail_counts[:, tail_counts[0] > 0] / tail_counts[:, -1:]
    )
    confidence_radius = sum(
        math.sqrt(math.log(40) / (2 * count))
        for count in (num_positive, num_unlabelled)
    )
    best_bin = np.argmin((unlabelled_tail + confidence_radius) / positive_tail)
    relative_error = math.sqrt(
        (1 - positive_tail[best_bin] + 1 / num_positive)
        / (positive_tail[best_bin] * num_positive)
    )
    return float(
        np.clip(
            unlabelled_tail[best_bin] / positive_tail[best_bin] / (1 + relative_error),
            0.01,
            0.999,
        )
    )


def _fit_with_prior(
    aggregate: _Aggregator, weights: np.ndarray, prior: float | None, max_passes: int
) -> tuple[np.ndarray, float]:
    """Alternate between estimating the prior and minimising the risk until the prior converges."""
    current_prior = math.inf
    for _ in range(_MOST_TURNS):
        estimate = prior or _estimate_prior(aggregate, weights)
        if abs(estimate - current_prior) < _PRIOR_TOLERANCE:
            break
        current_prior = estimate
        weights = _minimise_risk(aggregate, weights, current_prior, max_passes)
    return weights, current_prior


def _init_least_squares_weights(good: np.ndarray, web: np.ndarray) -> np.ndarray:
    """Return initial weights pointing from the mean of U to that of P, with zero-centred margins."""
    mean = web.mean(axis=0)
    covariance = (web - mean).T @ (web - mean) / len(web)
    weights = np.linalg.solve(
        covariance + 0.01 * np.eye(len(mean)), good.mean(axis=0) - mean
    )
    weights /= max(math.sqrt(weights @ covariance @ weights), 1e-9)
    weights[0] -= mean @ weights
    return weights


def fit_quality_model(
    features_df: DataFrame,
    trusted_ids: DataFrame,
    *,
    id_column: str = "doc_id",
    prior: float | None = None,
    warm_up_rows: int = 50_000,
    max_passes: int = 30,
) -> QualityModel:
    """Fit a model to the `add_features` output, using the rows in `trusted_ids` as positives.

    `prior` is the fraction of good documents, if known. The prior and the risk are aggregated over
    all rows on Spark, in up to `max_passes` passes per estimate. A sample of `warm_up_rows`
    documents and as many trusted ones is used only as a warm start.

    Rows are deduplicated by feature vector, for the prior too; otherwise a heavily duplicated
    unlabelled text would be learned as low quality. Null ids are never trusted. If there are no
    trusted documents, the model scores every text 0.5.
    """
    trusted_labels = trusted_ids.select(
        quoted_col(id_column).alias("id"), lit(True).alias("trusted")
    )
    rows = features_df.select(quoted_col(id_column).alias("id"), "features")
    with scratch_scope():
        by_features = rows.join(trusted_labels.distinct(), "id", "left").groupBy(
            "features"
        )
        rows = materialize(by_features.agg(expr("count(trusted) > 0 AS trusted")))
        sample_key = col("features")
        positive_sample, _ = _build_design_matrices(
            bounded_sample(rows.filter("trusted"), sample_key, warm_up_rows).toArrow()
        )
        if not len(positive_sample):
            return QualityModel((0.0,) * (len(FEATURES) + 1), prior or 0.5)
        _, unlabelled_sample = _build_design_matrices(
            bounded_sample(rows, sample_key, warm_up_rows).toArrow()
        )

        def aggregate_on_sample(function: Callable) -> np.ndarray:
            return function(positive_sample, unlabelled_sample)

        weights = _init_least_squares_weights(positive_sample, unlabelled_sample)
        for aggregate in (aggregate_on_sample, partial(_aggregate_on_spark, rows)):
            weights, fitted_prior = _fit_with_prior(
                aggregate, weights, prior, max_passes
            )
    log.info(
        "quality classifier: an estimated %.1f%% of the corpus is good",
        100 * fitted_prior,
    )
    # Round away floating-point noise from Spark's non-deterministic summation order.
    return QualityModel(tuple(np.round(weights, 6).tolist()), fitted_prior)


def score_quality(
    features_df: DataFrame, model: QualityModel, threshold: float = 0.3
) -> DataFrame:
    """Add `score` (0 to 1) and `predicted` (1 if `score >= threshold`) to the `add_features` output.

    Null and empty texts are scored by the intercept alone. Each row is scored independently,
    including duplicates. Existing columns with the same names are overwritten.
    """
    intercept, *coefficients = model.weights
    terms = (
        col("features")[index].cast("double") * coefficient
        for index, coefficient in enumerate(coefficients)
    )
    scored = features_df.withColumn("score", 1 / (1 + exp(-sum(terms, lit(intercept)))))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
