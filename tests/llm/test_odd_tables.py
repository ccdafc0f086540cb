"""Test every operator on empty tables, duplicate and null rows, and conflicting column names."""

import re

import pytest
from pyspark.sql.functions import lit

from gradeloop.llm import byte_pairs, toxicity
from gradeloop.llm.embedding_duplicates import cluster_by_embedding
from gradeloop.llm.main_text import extract_main_text
from gradeloop.llm.mixing import mix_sources
from gradeloop.llm.quality_classifier import (
    FEATURES,
    QualityModel,
    add_features,
    score_quality,
)
from gradeloop.llm.quality_rules import apply_rules
from gradeloop.llm.secret_scan import SecretModel, scan_secrets
from gradeloop.llm.simhash import drop_near_duplicates
from gradeloop.llm.token_counts import count_tokens

SCHEMA = "doc_id long, text string, source string, size long, embedding array<float>"
ROWS = [(1, "a bad key=abcdef12", "s", 3, [1.0, 0.0])] * 2 + [
    (None,) * 5,
    (2, "", "s", 0, []),
]
CONFLICTING_COLUMNS = (
    "score predicted features ids decoded n_words n_tokens kept copies target passages evidence "
    "candidates redacted fingerprint component_id Base_Failed id doc words lines p h s level rank "
    "weight node root input_0 _values _VALUES_ _text _key _place _plan _source _salt _changed a.b`c"
).split()
BYTE_LEVEL_MODEL = byte_pairs.serialize_model(
    {bytes([byte]): byte for byte in range(256)}
)
QUALITY_MODEL = QualityModel((0.5,) * (len(FEATURES) + 1), 0.5)
SECRET_MODEL = SecretModel((1.0,), frozenset())
TOXICITY_MODEL = toxicity.ToxicityModel(
    toxicity.Lexicon({"bad": 9.0}), intercept=-1.0, slope=1.0
)


def mixed(docs):
    return mix_sources(
        docs, docs.sparkSession.sql("SELECT 's' AS source, 1 AS weight"), share=1.7
    )


ROW_WISE_OPERATORS = {
    "quality": lambda docs: score_quality(add_features(docs), QUALITY_MODEL),
    "token counts": lambda docs: count_tokens(docs, ["a", "##a"]),
    "main text": lambda docs: extract_main_text(docs, html_column="text"),
    "byte pairs": lambda docs: byte_pairs.encode_and_decode(docs, BYTE_LEVEL_MODEL),
    "secrets": lambda docs: scan_secrets(docs, SECRET_MODEL, path_column="source"),
    "toxicity": lambda docs: toxicity.score_toxicity(docs, TOXICITY_MODEL),
    "rules": apply_rules,
}
OPERATORS = ROW_WISE_OPERATORS | {
    "mixing": mixed,
    "simhash": drop_near_duplicates,
    "embeddings": lambda docs: cluster_by_embedding(docs, id_column="doc_id"),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_extra_columns_do_not_affect_results_and_pass_through_unless_overwritten(
    spark, name
):
    docs = spark.createDataFrame(ROWS, SCHEMA).coalesce(1)
    baseline_df = OPERATORS[name](docs)
    wide_df = OPERATORS[name](
        docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))
    )
    rows = [row.asDict() for row in wide_df.collect()]
    results = [tuple(row.pop(column) for column in baseline_df.columns) for row in rows]
    assert sorted(results, key=str) == sorted(
        map(tuple, baseline_df.collect()), key=str
    )
    assert len(rows) == (2 if name == "simhash" else len(ROWS))
    passthrough_columns = [
        c
        for c in CONFLICTING_COLUMNS
        if c.lower() not in baseline_df.columns and name != "embeddings"
    ]
    assert all(row == dict.fromkeys(passthrough_columns, "extra") for row in rows)


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_empty_result(spark, name):
    assert (
        OPERATORS[name](spark.createDataFrame([], SCHEMA).coalesce(1)).collect() == []
    )


@pytest.mark.parametrize("name", ROW_WISE_OPERATORS)
def test_row_wise_operators_handle_invalid_utf8_and_do_not_shuffle(spark, name, capsys):
    # Synthetic text containing invalid UTF-8.
    docs = spark.range(1).selectExpr(
        "id AS doc_id", "string(X'61FF2062') AS text", "'s' AS source"
    )
    result_df = OPERATORS[name](docs)
    assert len(result_df.collect()) == 1
    result_df.explain()
    assert not re.search("Exchange|BatchEvalPython", capsys.readouterr().out)
