"""Jobs that run each operator on a dataset directory with its production settings.

The directory contains `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality,
toxic) for a subset of the documents, `pages` (page_id, url, html) and `embeddings` (vec_id,
embedding), each stored as `<name>.parquet`. A job requires only the tables that it reads.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import asc_nulls_last, col, lit, row_number

from gradeloop.functions.sql import with_columns
from gradeloop.llm import (
    byte_pairs,
    quality_classifier,
    quality_rules,
    secret_scan,
    toxicity,
)
from gradeloop.llm.embedding_duplicates import cluster_by_embedding
from gradeloop.llm.main_text import extract_main_text
from gradeloop.llm.mixing import mix_sources
from gradeloop.llm.secret_candidates import read_dictionary
from gradeloop.llm.simhash import cluster_near_duplicates
from gradeloop.llm.starter_findings import generate_starter_findings
from gradeloop.llm.token_counts import count_tokens, read_word_pieces
from gradeloop.llm.words import read_ranks, resolve_tokenizer_path, word_count
from gradeloop.workspace import materialize

# Holdout split: the 20% of documents whose labels are never used for training.
IS_HELD_OUT = "crc32(CAST(doc_id AS STRING)) % 5 = 0"
SOURCE_WEIGHTS = (5, 2, 1)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the dataset directory."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(f"NOT ({IS_HELD_OUT})")


def train_quality_model(
    features_df: DataFrame, data_dir: str
) -> quality_classifier.QualityModel:
    """Fit the quality classifier, using high-quality documents outside the holdout as positives."""
    positives_df = _read_training_labels(features_df.sparkSession, data_dir).filter(
        "quality = 1"
    )
    return quality_classifier.fit_quality_model(features_df, positives_df)


def train_secret_model(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> secret_scan.SecretModel:
    """Fit the secret scanner on the generated starter findings."""
    dictionary = read_dictionary(
        resolve_tokenizer_path("byte_bpe_50k.tiktoken", tokenizer_dir)
    )
    return secret_scan.fit_secret_model(
        generate_starter_findings(spark, dictionary), dictionary
    )


def load_bpe_model(tokenizer_dir: str | None = None) -> bytes:
    """Return the serialized BPE model for the multilingual byte-level vocabulary."""
    path = resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    return byte_pairs.serialize_model(read_ranks(path))


def build_training_mix(df: DataFrame, size_column: str = "size") -> DataFrame:
    """Build a training mix targeting 150% of the word count, using each document at most twice.

    `SOURCE_WEIGHTS` are assigned round-robin to the sources in code-point order, with nulls last.
    """
    source_idx = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    weight = lit(list(SOURCE_WEIGHTS))[source_idx % len(SOURCE_WEIGHTS)]
    weights_df = df.select("source").distinct().withColumn("weight", weight)
    return mix_sources(df, weights_df, share=1.5, max_copies=2, size_column=size_column)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, training on positive and unlabelled documents only."""
    docs_df = read_table(spark, data_dir, "documents")
    features_df = materialize(
        quality_classifier.add_features(docs_df).select("doc_id", "features")
    )
    scored_df = quality_classifier.score_quality(
        features_df, train_quality_model(features_df, data_dir)
    )
    return with_columns(scored_df, held_out=IS_HELD_OUT).select(
        "doc_id", "held_out", "score", "predicted"
    )


def word_piece_counts(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count every document's words, word pieces and unknown words."""
    pieces = read_word_pieces(
        resolve_tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    )
    counts_df = count_tokens(read_table(spark, data_dir, "documents"), pieces)
    return counts_df.select("doc_id", "n_words", "n_tokens", "n_unknown")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to the training mix."""
    docs_df = read_table(spark, data_dir, "documents")
    sizes_df = materialize(
        docs_df.select("doc_id", "source", word_count(col("text")).alias("size"))
    )
    mix_df = build_training_mix(sizes_df)
    return mix_df.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    texts_df = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts_df.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def byte_pair_digests(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return its token count and digests of both results."""
    docs_df = read_table(spark, data_dir, "documents")
    return byte_pairs.encode_and_decode(
        docs_df, load_bpe_model(tokenizer_dir)
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(concat_ws(',', CAST(ids AS ARRAY<STRING>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def secret_findings(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Find and redact the credentials in every document, using `source` as its file path."""
    docs_df = read_table(spark, data_dir, "documents")
    model = train_secret_model(spark, tokenizer_dir)
    scanned_df = secret_scan.scan_secrets(docs_df, model, path_column="source")
    return scanned_df.select("doc_id", "n_secrets", "candidates", "redacted")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity, and list its toxic passages."""
    docs_df = read_table(spark, data_dir, "documents")
    model = toxicity.fit_toxicity_model(docs_df, _read_training_labels(spark, data_dir))
    scored_df = with_columns(
        toxicity.score_toxicity(docs_df, model), held_out=IS_HELD_OUT
    )
    return scored_df.select("doc_id", "held_out", "score", "predicted", "passages")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by SimHash of 3-word shingles, linking at a Hamming distance of 2 or less."""
    docs_df = read_table(spark, data_dir, "documents")
    clusters_df = cluster_near_duplicates(docs_df, shingle_words=3, max_distance=2)
    return with_columns(
        clusters_df, fingerprint="lower(lpad(hex(fingerprint), 16, '0'))"
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings at a cosine similarity of 0.9 or more, and mark one per cluster as kept."""
    return cluster_by_embedding(
        read_table(spark, data_dir, "embeddings"), threshold=0.9
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every document's quality metrics and whether it passes the quality rules."""
    results_df = quality_rules.apply_rules(read_table(spark, data_dir, "documents"))
    return results_df.select(
        "doc_id", *quality_rules.COUNT_COLUMNS, "base_failed", "kept"
    )
