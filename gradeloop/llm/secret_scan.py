"""Detects credentials: broad regexes find candidates, and a random forest drops false positives."""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct

from gradeloop.functions.sql import unique_column_name
from gradeloop.llm.frames import (
    add_computed_columns,
    bounded_sample,
    quoted_col,
    sanitize_text,
)
from gradeloop.llm.secret_candidates import (
    CONTEXT_CHARS,
    find_candidate_spans,
    extract_features,
)
from gradeloop.workspace import cached

_FINDING_COLUMNS = ("value", "before", "after", "path")
_TREE_LINE = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")

# A leaf prediction, or a split (feature index, threshold, left, right); values <= threshold go left.
_Tree = float | tuple


@dataclass(frozen=True)
class SecretModel:
    """A trained random forest stored as plain data, so one pass can detect, score and redact."""

    trees: tuple[_Tree, ...]
    dictionary: frozenset[str]

    def votes(self, features: Sequence[float]) -> float:
        """Return the fraction of trees that classify a candidate as a secret."""
        total = 0.0
        for node in self.trees:
            while isinstance(node, tuple):
                feature_index, threshold, left, right = node
                node = left if features[feature_index] <= threshold else right
            total += node
        return total / len(self.trees)


def _parse_tree(lines: Iterator[tuple[str, str, str]]) -> _Tree:
    feature_index, threshold, prediction = next(lines)
    if prediction:
        return float(prediction)
    return int(feature_index), float(threshold), _parse_tree(lines), _parse_tree(lines)


def fit_secret_model(
    findings: DataFrame,
    dictionary: frozenset[str],
    *,
    max_findings: int = 100_000,
    num_trees: int = 40,
    max_depth: int = 10,
) -> SecretModel:
    """Train on at most `max_findings` rows of `value`, `before`, `after`, `path` and `is_secret`.

    Findings without a value or a label are ignored, and null context is treated as empty. If no
    findings remain, nothing is known to be harmless, so the model flags every candidate.
    """
    valid_findings = findings.select(
        *(sanitize_text(name).alias(name) for name in _FINDING_COLUMNS), "is_secret"
    )
    valid_findings = valid_findings.filter("value != '' AND is_secret IS NOT NULL")
    # Coalesce the bounded sample to one partition so training is reproducible on any cluster.
    features_df = add_computed_columns(
        bounded_sample(
            valid_findings, struct(*valid_findings.columns), max_findings
        ).coalesce(1),
        [col(name) for name in _FINDING_COLUMNS],
        "features array<double>",
        lambda: lambda *finding: (extract_features(*finding, dictionary),),
    )
    label = col("is_secret").cast("double").alias("label")
    with cached(
        features_df.select(array_to_vector("features").alias("features"), label)
    ) as training_df:
        if training_df.isEmpty():
            return SecretModel((1.0,), dictionary)
        forest = RandomForestClassifier(
            numTrees=num_trees, maxDepth=max_depth, seed=0
        ).fit(training_df)
    lines = iter(_TREE_LINE.findall(forest.toDebugString))
    return SecretModel(tuple(_parse_tree(lines) for _ in range(num_trees)), dictionary)


def scan_secrets(
    docs: DataFrame,
    model: SecretModel,
    *,
    text_column: str = "text",
    path_column: str | None = None,
    threshold: float = 0.5,
    mask: str = "[SECRET]",
) -> DataFrame:
    """Add `candidates`, `n_secrets`, and `redacted`: the text with each secret replaced by `mask`.

    Each candidate has `start` and `end` offsets in code points and the model's `score`; it is a
    secret if `score >= threshold`. Null and empty texts have no candidates and are left unchanged,
    and a null path is treated as empty. Each text is scanned in full and independently, including
    duplicates, without a shuffle. Existing columns with the same names are overwritten.
    """

    def scan_text(text: str, path: str) -> tuple[list, int, str | None]:
        candidates, segments, last_end = [], [], 0
        for start, end in sorted(find_candidate_spans(text)):
            before = text[max(0, start - CONTEXT_CHARS) : start]
            after = text[end : end + CONTEXT_CHARS]
            score = model.votes(
                extract_features(text[start:end], before, after, path, model.dictionary)
            )
            candidates.append((start, end, score))
            if score >= threshold:
                segments.append(text[last_end:start])
                last_end = end
        # Return None for a text without secrets to avoid serializing it back from the Python worker.
        return (
            candidates,
            len(segments),
            mask.join([*segments, text[last_end:]]) if segments else None,
        )

    masked_column = unique_column_name(docs, "changed")
    scanned = add_computed_columns(
        docs,
        [
            sanitize_text(text_column),
            sanitize_text(path_column) if path_column else lit(""),
        ],
        f"candidates array<struct<start: long, end: long, score: double>>, n_secrets long, "
        f"{masked_column} string",
        lambda: scan_text,
    )
    return scanned.withColumn(
        "redacted", coalesce(masked_column, quoted_col(text_column))
    ).drop(masked_column)
