"""Toxic passage detection using maximal-scoring segments of word log-odds.

Each word is scored by its log-odds of coming from a toxic rather than a clean document. A linear
scan finds all maximal segments (Ruzzo and Tompa, 1999). In clean text the top segment score follows
an extreme value distribution, which yields a p-value per segment and a combined one per document
(Karlin and Altschul, 1993), so a short toxic passage is not diluted by long surrounding text.
"""

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    broadcast,
    coalesce,
    col,
    exp,
    explode,
    expm1,
    expr,
    greatest,
    lit,
    ln,
    row_number,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from gradeloop.functions.sql import with_columns
from gradeloop.llm.frames import (
    add_computed_columns,
    bounded_sample,
    quoted_col,
    sanitize_text,
)
from gradeloop.llm.words import WordCache, shingle_hashes
from gradeloop.workspace import materialize, scratch_scope

_WORD = re.compile(r"\w+")
_NUM_FOLDS = 4
_STEM_LENGTH = 5
# Dirichlet prior pseudo-count. Stems are smoothed toward the corpus mean, words toward their stem.
_PRIOR_STRENGTH = 1.0
# Minimum log-likelihood ratio for a stem or word to get its own estimate instead of its prior.
_MIN_EVIDENCE = 8.0
# Stems and words below this frequency keep their prior, capping a lexicon at two million of each.
_MIN_SHARE = 1e-6


@dataclass(frozen=True)
class Lexicon:
    """Log-odds by lowercase word. Unknown words fall back to their stem, then to `background`."""

    words: dict[str, float] = field(default_factory=dict)
    stems: dict[str, float] = field(default_factory=dict)
    background: float = -1.0

    def log_odds(self, word: str) -> float:
        word = word.lower()
        return self.words.get(
            word, self.stems.get(word[:_STEM_LENGTH], self.background)
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and its calibration parameters.

    A clean text of n words is expected to contain `rate * n * exp(-decay * s)` segments that score
    at least s. A document's log-odds of being toxic are `intercept + slope * evidence`.
    """

    lexicon: Lexicon
    rate: float = 1.0
    decay: float = 1.0
    intercept: float = 0.0
    slope: float = 0.0


class _Segment(NamedTuple):
    """A segment with the cumulative scores before (`low`) and after (`high`) it.

    `lower` indexes the nearest preceding segment with a smaller `low`; it keeps the scan linear.
    """

    first: int
    last: int
    low: float
    high: float
    lower: int


def find_maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Return the first index, last index and score of every maximal-scoring segment, in order."""
    positive_indices = np.flatnonzero(scores > 0)
    prefix_sums = np.append(0, np.cumsum(scores))
    lows = prefix_sums[positive_indices].tolist()
    highs = prefix_sums[positive_indices + 1].tolist()
    segments: list[_Segment] = []
    for last, low, high in zip(positive_indices.tolist(), lows, highs):
        first, lower = last, len(segments) - 1
        while True:
            while lower >= 0 and segments[lower].low >= low:
                lower = segments[lower].lower
            if lower < 0 or segments[lower].high >= high:
                break
            merged = segments[lower]
            del segments[lower:]
            first, low, lower = merged.first, merged.low, merged.lower
        segments.append(_Segment(first, last, low, high, lower))
    return [(first, last, high - low) for first, last, low, high, _ in segments]


def _add_segments(
    docs: DataFrame, text: Column, lexicons: Sequence[Lexicon], lexicon_index: Column
) -> DataFrame:
    """Add `n_words` and `passages`, the maximal segments under the lexicon at `lexicon_index`."""

    def create_scanner():
        caches = [
            WordCache(lexicon.log_odds, 400_000 // len(lexicons))
            for lexicon in lexicons
        ]

        def scan(text: str, index: int) -> tuple[int, list]:
            scores = np.fromiter(
                map(caches[index].__getitem__, _WORD.findall(text)), float
            )
            segments = find_maximal_segments(scores)
            words = list(_WORD.finditer(text)) if segments else []
            return len(scores), [
                (words[a].start(), words[b].end(), s) for a, b, s in segments
            ]

        return scan

    schema = (
        "n_words long, passages array<struct<start: long, end: long, score: double>>"
    )
    return add_computed_columns(docs, [text, lexicon_index], schema, create_scanner)


def _add_significance(
    segmented_df: DataFrame, model: ToxicityModel, significance: float
) -> DataFrame:
    """Keep significant passages with their p-values and add `evidence`, -ln(combined p-value)."""

    def normalize_score(passage: Column) -> Column:
        return model.decay * passage["score"] - ln(model.rate * col("n_words"))

    def p_value(passage: Column) -> Column:
        return -expm1(-exp(-normalize_score(passage)))

    def accumulate(acc: Column, score: Column) -> Column:
        # The top r normalized scores sum to at least t with probability t^(r-1) / (e^t r! (r-1)!).
        count = acc["count"] + 1
        total = acc["total"] + score
        log_factorials = acc["orders"] + ln(greatest(count * (count - 1), lit(1.0)))
        best = greatest(acc["best"], total - (count - 1) * ln(total) + log_factorials)
        values = {
            "count": count,
            "total": total,
            "orders": log_factorials,
            "best": best,
        }
        return struct(*(value.alias(name) for name, value in values.items()))

    significant = F.filter("passages", lambda passage: p_value(passage) <= significance)
    initial = struct(
        *(lit(0.0).alias(name) for name in ("count", "total", "orders", "best"))
    )
    combined = aggregate(
        sort_array(transform(significant, normalize_score), False), initial, accumulate
    )
    max_single_evidence = -ln(array_min(transform("passages", p_value)))
    return segmented_df.withColumns(
        {
            "evidence": greatest(combined["best"], max_single_evidence),
            "passages": transform(
                significant, lambda p: p.withField("p_value", p_value(p))
            ),
        }
    )


def _filter_deviations_from_prior(
    counts: DataFrame, totals: Sequence[tuple[int, int]]
) -> DataFrame:
    """Keep rows whose counts deviate significantly from `prior` and add the posterior `share`."""
    toxic_total, clean_total = (f"array{sums}[lexicon]" for sums in zip(*totals))
    evidence = """IF(toxic = 0, 0, toxic * ln(toxic / (toxic + clean) / prior))
        + IF(clean = 0, 0, clean * ln(clean / (toxic + clean) / (1 - prior)))"""
    is_frequent = (
        f"greatest(toxic / {toxic_total}, clean / {clean_total}) >= {_MIN_SHARE}"
    )
    share = f"(toxic + {_PRIOR_STRENGTH} * prior) / (toxic + clean + {_PRIOR_STRENGTH})"
    return with_columns(
        counts.filter(f"{is_frequent} AND {evidence} >= {_MIN_EVIDENCE}"), share=share
    )


def _fit_lexicons(examples: DataFrame) -> list[Lexicon]:
    """Return one lexicon per held-out fold, followed by one fitted on all examples."""

    def get_distinct_words(text: str) -> tuple[list[str]]:
        return (list({word.lower() for word in set(_WORD.findall(text))}),)

    words = add_computed_columns(
        examples, [col("text")], "words array<string>", lambda: get_distinct_words
    )
    count_exprs = ", ".join(
        f"struct({fold} AS lexicon, count_if(toxic AND fold != {fold}) AS toxic, "
        f"count_if(NOT toxic AND fold != {fold}) AS clean)"
        for fold in range(_NUM_FOLDS + 1)
    )
    by_word = words.select("fold", "toxic", explode("words").alias("word")).groupBy(
        "word"
    )
    counts = materialize(
        by_word.agg(expr(f"array({count_exprs}) AS tallies"))
    ).selectExpr("word", f"left(word, {_STEM_LENGTH}) AS stem", "inline(tallies)")
    sums = [F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")]
    totals = [(1, 1)] * (_NUM_FOLDS + 1)
    for lexicon, toxic, clean in counts.groupBy("lexicon").agg(*sums).collect():
        totals[lexicon] = (toxic + 1, clean + 1)
    corpus_mean = lit([toxic / (toxic + clean) for toxic, clean in totals])[
        col("lexicon")
    ]

    stems = (
        counts.groupBy("lexicon", "stem").agg(*sums).withColumn("prior", corpus_mean)
    )
    stems = materialize(_filter_deviations_from_prior(stems, totals))
    priors = stems.selectExpr("lexicon", "stem", "share AS prior")
    counts = counts.join(priors, ["lexicon", "stem"], "left")
    selected_words = _filter_deviations_from_prior(
        counts.withColumn("prior", coalesce("prior", corpus_mean)), totals
    )

    lexicons = [Lexicon() for _ in totals]
    excess_counts = [0.0] * len(totals)
    for row in (
        selected_words.unionByName(stems, allowMissingColumns=True)
        .toArrow()
        .to_pylist()
    ):
        lexicon, (toxic, clean) = lexicons[row["lexicon"]], totals[row["lexicon"]]
        table = lexicon.stems if row["word"] is None else lexicon.words
        odds = row["share"] / max(1 - row["share"], 1e-12)
        table[row["word"] or row["stem"]] = math.log(odds * clean / toxic)
        expected = row["prior"] * (row["toxic"] + row["clean"])
        excess_counts[row["lexicon"]] += max(0, row["toxic"] - expected)
    # The probability mass that lexicon entries gain in toxic text is taken from all other words.
    return [
        replace(
            lexicon,
            background=round(math.log1p(-min(max(excess / toxic, 1e-3), 0.5)), 9),
        )
        for lexicon, excess, (toxic, _) in zip(lexicons, excess_counts, totals)
    ]


def _fit_logistic_regression(evidence: np.ndarray, labels: np.ndarray) -> list[float]:
    """Return intercept and slope, weakly regularized toward classifying zero evidence as clean."""
    design = np.column_stack([np.ones(len(evidence)), evidence])
    prior_mean = np.array([-5.0, 1.0])
    weights, ridge = np.zeros(2), np.diag([0.02, 0.5])
    for _ in range(50):
        probs = (1 + np.tanh(design @ weights / 2)) / 2
        hessian = design.T @ (design * (probs * (1 - probs))[:, None]) + ridge
        step = np.linalg.solve(
            hessian, design.T @ (labels - probs) - ridge @ (weights - prior_mean)
        )
        weights += step / max(1.0, np.abs(step).max())
    return np.round(weights, 6).tolist()


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return labelled texts with assigned folds, dropping near-duplicates that would bias counts."""
    doc_labels = labels.dropna().groupBy("id").agg(F.max("toxic").alias("toxic"))
    labelled_df = docs.join(
        broadcast(bounded_sample(doc_labels, col("id"), max_examples)), "id"
    )

    def min_hash(text: bytes) -> tuple[int]:
        return (
            shingle_hashes(text, 5)
            .view(np.int64)
            .min(initial=np.iinfo(np.int64).max)
            .item(),
        )

    hashed_df = add_computed_columns(
        labelled_df, [col("text").cast("binary")], "min_hash long", lambda: min_hash
    )
    dedup_window = Window.partitionBy("min_hash", "toxic").orderBy(xxhash64("text"))
    deduplicated_df = hashed_df.withColumn(
        "place", row_number().over(dedup_window)
    ).filter("place = 1")
    return deduplicated_df.selectExpr(
        "text", "toxic", f"int(pmod(min_hash, {_NUM_FOLDS})) AS fold"
    )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    max_labelled: int = 200_000,
    significance: float = 0.01,
) -> ToxicityModel:
    """Fit and calibrate a lexicon on documents labelled 1 (toxic) or 0 (clean).

    At most `max_labelled` documents are sampled by id hash, which also bounds the broadcast join
    that fetches their texts. Calibration uses out-of-fold scores. Null ids and labels are ignored,
    and an id with conflicting labels is treated as toxic. Without toxic examples the model flags
    nothing.
    """
    docs = docs.select(
        quoted_col(id_column).alias("id"), sanitize_text(text_column).alias("text")
    )
    is_toxic = quoted_col(label_column).cast("boolean")
    labels = labels.select(quoted_col(id_column).alias("id"), is_toxic.alias("toxic"))
    with scratch_scope():
        examples = materialize(_build_training_examples(docs, labels, max_labelled))
        *fold_lexicons, lexicon = _fit_lexicons(examples)
        segmented_df = _add_segments(examples, col("text"), fold_lexicons, col("fold"))
        segmented_df = materialize(segmented_df.drop("text"))
        # Peaks-over-threshold estimate, smoothed with one pseudo-segment in case clean text has none.
        num_words, num_segments, total_score = (
            segmented_df.filter("NOT toxic")
            .selectExpr(
                "1000 + coalesce(sum(n_words), 0)",
                "1 + coalesce(sum(size(passages)), 0)",
                "1 + coalesce(sum(aggregate(passages.score, 0D, (total, s) -> total + s)), 0)",
            )
            .first()
        )
        model = ToxicityModel(
            lexicon,
            rate=num_segments / num_words,
            decay=round(num_segments / total_score, 9),
        )
        calibration_data = (
            _add_significance(segmented_df, model, significance)
            .select("evidence", "toxic")
            .toArrow()
        )
    intercept, slope = _fit_logistic_regression(
        *(np.asarray(values, float) for values in calibration_data.columns)
    )
    return replace(model, intercept=intercept, slope=slope)


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    text_column: str = "text",
    threshold: float = 0.5,
    significance: float = 0.01,
) -> DataFrame:
    """Add `n_words`, `passages`, `evidence`, `score` (0 to 1) and `predicted` (score >= threshold).

    `passages` lists every maximal segment with a p-value of at most `significance`, as code point
    offsets from `start` (inclusive) to `end` (exclusive). Ties favour shorter segments. Null and
    empty texts have no passages and get the zero-evidence score. Each text is scanned in full,
    without deduplication or a shuffle. Existing columns with the same names are overwritten.
    """
    segmented_df = _add_segments(
        docs, sanitize_text(text_column), [model.lexicon], lit(0)
    )
    log_odds = model.intercept + model.slope * col("evidence")
    evidence_df = _add_significance(segmented_df, model, significance)
    scored_df = evidence_df.withColumn("score", 1 / (1 + exp(-log_odds)))
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))
