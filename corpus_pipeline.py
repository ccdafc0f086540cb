"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage takes the Spark session, the previous stage's output, and the dataset directory. All but
the last preserve the input schema, including extra columns. Null text is treated as empty but stays
null in the output, and every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, size, struct

from gradeloop.cli import main
from gradeloop.llm import jobs
from gradeloop.llm.byte_pairs import encode_and_decode
from gradeloop.llm.frames import sanitize_text
from gradeloop.llm.mixing import explode_copies
from gradeloop.llm.quality_classifier import add_features, score_quality
from gradeloop.llm.secret_scan import scan_secrets
from gradeloop.llm.simhash import drop_near_duplicates
from gradeloop.llm.words import word_count
from gradeloop.paths import SharedPath
from gradeloop.sources.journal import write_atomically
from gradeloop.workspace import resolve_output_folder, scratch_scope


def _select_inputs_with_doc(docs: DataFrame, *input_cols: str) -> DataFrame:
    """Select `input_cols` and the full row as a `doc` struct, so outputs cannot overwrite it."""
    return docs.select(struct("*").alias("doc"), *input_cols)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents the quality classifier rejects. Keep all if there are no trusted documents."""
    features_df = add_features(_select_inputs_with_doc(docs, "doc_id", "text"))
    scored_df = score_quality(
        features_df, jobs.train_quality_model(features_df, sf_dir)
    )
    return scored_df.filter("predicted = 1").select("doc.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest ID in each group (nulls last)."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and update `n_chars` for the affected rows. No rows are dropped."""
    model = jobs.train_secret_model(spark)
    scanned_df = scan_secrets(
        _select_inputs_with_doc(docs, "text", "source"), model, path_column="source"
    )
    n_chars = expr("IF(n_secrets > 0, length(redacted), doc.n_chars)")
    redacted_doc = (
        col("doc").withField("text", col("redacted")).withField("n_chars", n_chars)
    )
    return scanned_df.select(redacted_doc.alias("doc")).select("doc.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the training mix, emitting zero, one or two copies of each."""
    sized_df = _select_inputs_with_doc(docs, "doc_id", "source").withColumn(
        "size", word_count(col("doc.text"))
    )
    return explode_copies(jobs.build_training_mix(sized_df)).select("doc.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token IDs, token count, and whether the IDs decode back to its text."""
    encoded_df = encode_and_decode(docs, jobs.load_bpe_model())
    return encoded_df.select(
        "doc_id",
        "lang",
        "source",
        "ids",
        size("ids").cast("long").alias("n_tokens"),
        (col("decoded") == sanitize_text("text").cast("binary")).alias("round_trip"),
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_to_weights),
    ("byte_pair_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, *, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table, each reading the previous stage's output.

    Each stage's output is written atomically to `out_dir`. Rerunning with the same directory
    resumes after the last completed stage.
    """
    output_dir = resolve_output_folder(spark, out_dir, "corpus_pipeline")
    docs = jobs.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not SharedPath(spark, f"{output_dir}/{name}").exists():
            with scratch_scope():
                write_atomically(stage(spark, docs, sf_dir), output_dir, name)
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    main(commands={"run": run})
