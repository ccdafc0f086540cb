"""Jobs that embed and score texts, and that compare and calibrate encoders."""

from pyspark.sql import DataFrame, SparkSession

from gradeloop.dataset import Dataset
from gradeloop.functions.sql import with_columns, literal
from gradeloop.functions.text import truncate_text
from gradeloop.models import Encoder, hashed_word_encoder, onnx_encoder
from gradeloop.operators import quality_reports, scoring
from gradeloop.settings import ANSWERS_TOPIC, SCORE_THRESHOLD
from gradeloop.sources.tables import (
    QA_PAIRS,
    QA_RESULTS,
    VALIDATED_RESULTS,
    VECTOR_PAIRS,
)
from gradeloop.workspace import materialize, resolve_output_folder, save


def embed_texts(
    spark: SparkSession, data_dir: str, *, encoder: Encoder | None = None
) -> DataFrame:
    """Embed every reference answer in the question file."""
    dataset = Dataset(spark, data_dir)
    answers_df = dataset.read(QA_PAIRS, spread=True).select(
        "pair_id", "reference_answer"
    )
    embeddings_df = (encoder or dataset.service_encoder()).embed(
        answers_df, "reference_answer"
    )
    return embeddings_df.selectExpr(
        "pair_id",
        "tokens",
        "known_tokens",
        "CAST(embedding AS ARRAY<FLOAT>) AS embedding",
    )


def score_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score precomputed embedding pairs by cosine similarity. Invalid vectors never pass."""
    pairs_df = VECTOR_PAIRS.read(spark, data_dir)
    return scoring.score_vectors(
        pairs_df, "vector_id", "reference_vector", "answer_vector"
    )


def score_text_pairs(
    spark: SparkSession,
    data_dir: str,
    *,
    encoder: Encoder | None = None,
    width: int = 120,
) -> DataFrame:
    """Score the answer pair of every stored evaluation, then truncate the texts for display."""
    dataset = Dataset(spark, data_dir)
    history_df = dataset.read(QA_RESULTS, spread=True)
    return with_columns(
        scoring.add_service_score(history_df, encoder or dataset.service_encoder()),
        text1=truncate_text("reference_answer", width),
        text2=truncate_text("generated_answer", width),
    ).selectExpr("id", "text1", "text2", "score AS similarity")


def score_word_overlap(
    spark: SparkSession, data_dir: str, *, buckets: int = 384
) -> DataFrame:
    """Score every stored evaluation by word overlap, which needs no model."""
    history_df = QA_RESULTS.read(spark, data_dir, spread=True)
    return scoring.add_similarity_score(
        history_df, hashed_word_encoder(buckets)
    ).select("id", "score")


def pretrained_encoder_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str,
    window: int = 256,
    threshold: float = SCORE_THRESHOLD,
) -> DataFrame:
    """Score every stored evaluation with the ONNX sentence encoder in `model_dir`."""
    history_df = with_columns(
        QA_RESULTS.read(spark, data_dir, spread=True), stored_score="score"
    )
    scored_df = scoring.add_service_score(
        history_df, onnx_encoder(model_dir, window=window)
    )
    return scored_df.selectExpr(
        "id",
        "stored_score",
        "score",
        f"score >= {literal(threshold)} AS passes",
        "score_error",
    )


def rescore_validated(
    spark: SparkSession,
    data_dir: str,
    *,
    encoder: Encoder | None = None,
    threshold: float = SCORE_THRESHOLD,
    out_dir: str | None = None,
) -> DataFrame:
    """Rescore the validated table with a new encoder and report changes in pass/fail status.

    Passing rows are written to the validated table in `out_dir` with their new scores, and failing
    rows to `out_dir/set_aside`.
    """
    dataset = Dataset(spark, data_dir)
    out = resolve_output_folder(spark, out_dir, "rescore_validated")
    validated_df = with_columns(
        dataset.read(VALIDATED_RESULTS, spread=True), old_score="score"
    )
    rescored_df = materialize(
        scoring.add_stream_score(validated_df, encoder or dataset.stream_encoder())
    )
    old_passes, new_passes = (
        f"{score_col} >= {literal(threshold)}" for score_col in ("old_score", "score")
    )
    save(
        VALIDATED_RESULTS.to_stored(rescored_df.filter(new_passes)),
        VALIDATED_RESULTS.path(out),
    )
    save(rescored_df.filter(f"NOT {new_passes}"), f"{out}/set_aside")
    return rescored_df.selectExpr(
        "id",
        "old_score",
        "score AS new_score",
        f"""IF(({old_passes}) = ({new_passes}), 'still_', 'now_')
            || IF({new_passes}, 'passes', 'fails') AS verdict""",
    )


def compare_encoders(
    spark: SparkSession, data_dir: str, *, threshold: float = SCORE_THRESHOLD
) -> DataFrame:
    """Report how often the stream scorer and the service scorer disagree on an answer."""
    dataset = Dataset(spark, data_dir)
    answers_df = dataset.sound_messages(
        [ANSWERS_TOPIC], "reference_answer", "generated_answer"
    )
    return quality_reports.encoder_agreement(
        answers_df, dataset.stream_encoder(), dataset.service_encoder(), threshold
    )


def calibrate_scores(
    spark: SparkSession, data_dir: str, *, threshold: float = SCORE_THRESHOLD
) -> DataFrame:
    """Calibrate each encoder against the stored scores and derive its equivalent threshold."""
    dataset = Dataset(spark, data_dir)
    encoders = {
        "stream": dataset.stream_encoder(),
        "service": dataset.service_encoder(),
    }
    return quality_reports.calibrate_encoders(
        dataset.evaluations(spread=True), encoders, threshold
    )


def answer_consistency(
    spark: SparkSession, data_dir: str, *, encoder: Encoder | None = None
) -> DataFrame:
    """Measure similarity among each question's answers to check whether one is representative."""
    dataset = Dataset(spark, data_dir)
    return quality_reports.answer_consistency(
        dataset.evaluations(spread=True), encoder or dataset.service_encoder()
    )
