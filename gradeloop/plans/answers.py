"""Jobs that generate, score and store model answers."""

from pyspark.sql import DataFrame, SparkSession

from gradeloop.clock import DEFAULT_STAMP, Clock, ManualClock
from gradeloop.dataset import Dataset
from gradeloop.functions.sql import with_columns, literal
from gradeloop.functions.text import build_prompt
from gradeloop.models import Encoder, Model
from gradeloop.operators import corpus, quality_reports, sampling, waves
from gradeloop.operators.admission import unknown_requests
from gradeloop.operators.evaluations import evaluate_into
from gradeloop.operators.feedback import run_attempts
from gradeloop.operators.generation import generate
from gradeloop.operators.results import IS_FAILURE_TEXT
from gradeloop.operators.scoring import answer_and_score, evaluate
from gradeloop.paths import SharedPath
from gradeloop.settings import (
    CLASS_CAP,
    DIRECT_INSTRUCTION,
    MAX_ERROR_ATTEMPTS,
    MAX_SCORE_ATTEMPTS,
    SEED,
    STREAM_INSTRUCTION,
    SCORE_THRESHOLD,
)
from gradeloop.sources.csv_files import write_question_files
from gradeloop.sources.keyed_table import KeyedTable
from gradeloop.sources.tables import CORPUS_ROWS, QA_PAIRS, QA_RESULTS
from gradeloop.stores import History, ValidatedStore
from gradeloop.workspace import (
    materialize,
    resolve_output_folder,
    write_report,
    save,
    new_run_partition,
)


def build_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the streaming-path and direct-path prompts for every question."""
    prompts = with_columns(
        QA_PAIRS.read(spark, data_dir),
        stream_prompt=build_prompt(STREAM_INSTRUCTION),
        direct_prompt=build_prompt(DIRECT_INSTRUCTION),
    )
    return prompts.select("pair_id", "stream_prompt", "direct_prompt")


def generate_answers(
    spark: SparkSession, data_dir: str, *, model: Model | None = None
) -> DataFrame:
    """Call the model once per row of the question file, recording failures in the output."""
    dataset = Dataset(spark, data_dir)
    requests = dataset.read(QA_PAIRS).selectExpr("pair_id", "question", "1 AS attempt")
    generated = generate(requests, model or dataset.recorded_model())
    return generated.select("pair_id", "outcome", "generated_answer", "error_message")


def generate_and_score(
    spark: SparkSession,
    data_dir: str,
    *,
    csv: str | None = None,
    model: Model | None = None,
    encoder: Encoder | None = None,
) -> DataFrame:
    """Answer and score every pair once on the direct path, without retrying or storing anything."""
    dataset = Dataset(spark, data_dir)
    model = model or dataset.recorded_model()
    encoder = encoder or dataset.service_encoder()
    evaluated = evaluate(dataset.question_file(csv), model, encoder, tries=1)
    return evaluated.select("pair_id", "reference_answer", "generated_answer", "score")


def hosted_model_answers(
    spark: SparkSession,
    data_dir: str,
    *,
    model: Model | None = None,
    csv: str | None = None,
    out_dir: str | None = None,
    wave_size: int = waves.DEFAULT_BATCH_SIZE,
    max_calls: int | None = None,
    clock: Clock | None = None,
    quota_wait_s: float = waves.QUOTA_WAIT_S,
) -> DataFrame:
    """Answer a large question file in checkpointed batches, so that an interrupted run can resume.

    Intended for a `LiveModel`, which respects the provider's rate limit. Returns every pair with
    its latest call and its `state`: `answered`, `refused` (permanently) or `pending`. The report
    has a count per state. Rerun with the same `out_dir` to process only the pending pairs.
    `max_calls` limits the calls in a single run.

    When the quota is exhausted, the job waits on `clock` and continues. Without a clock it saves
    its progress and raises `QuotaExhausted`; recorded calls are replayed without waiting.
    """
    dataset = Dataset(spark, data_dir)
    output_path = resolve_output_folder(spark, out_dir, "hosted_model_answers")
    log = KeyedTable(spark, output_path, waves.ANSWER_LOG, ["pair_id"])
    pairs = dataset.question_file(csv)

    def report_states(quota_exhausted: bool) -> DataFrame:
        states = waves.add_answer_state(pairs, log).selectExpr(
            *waves.ANSWER_LOG.columns, "state"
        )
        counts = dict.fromkeys(("answered", "refused", "pending"), 0)
        counts.update(states.groupBy("state").count().collect())
        write_report(spark, output_path, **counts, quota_exhausted=quota_exhausted)
        return states

    try:
        waves.answer_in_batches(
            pairs,
            model or dataset.recorded_model(),
            log,
            wave_size=wave_size,
            max_calls=max_calls,
            clock=clock or (None if model else ManualClock(DEFAULT_STAMP)),
            quota_wait_s=quota_wait_s,
        )
    except waves.QuotaExhausted:
        report_states(quota_exhausted=True)
        raise
    return report_states(quota_exhausted=False)


def bulk_evaluate(
    spark: SparkSession,
    data_dir: str,
    *,
    csv: str | None = None,
    start: int = 0,
    limit: int | None = None,
    tries: int = MAX_ERROR_ATTEMPTS,
    model: Model | None = None,
    encoder: Encoder | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Answer, score and grade a whole question file, and append the answers to the history.

    Reads `csv` if given, otherwise the dataset's file. `start` and `limit` select rows by
    position. The history in `out_dir` starts as a copy of the dataset's. If a run stops after
    the model has answered, a rerun with the same rows and `out_dir` only stores the answers.
    """
    dataset = Dataset(spark, data_dir)
    pairs = dataset.question_file(csv)
    if start or limit is not None:
        pairs = sampling.slice_rows(pairs, "pair_id", start, limit)
    output_path = resolve_output_folder(spark, out_dir, "bulk_evaluate")
    model = model or dataset.recorded_model()
    encoder = encoder or dataset.service_encoder()
    history = History(spark, output_path, copy_of=data_dir)
    return evaluate_into(
        history, pairs, model, encoder, output_path, tries=tries
    ).selectExpr("pair_id", "tries", "id", "generated_answer", "score", "level")


def evaluate_corpus(
    spark: SparkSession,
    data_dir: str,
    *,
    cap: int = CLASS_CAP,
    seed: int = SEED,
    model: Model | None = None,
    encoder: Encoder | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Clean and sample the corpus, evaluate the sample, and count the quality levels per class.

    Writes the sample as CSV to `out_dir/questions` and its answers to the history in `out_dir`.
    """
    dataset = Dataset(spark, data_dir)
    output_path = resolve_output_folder(spark, out_dir, "evaluate_corpus")
    valid_rows = corpus.validate_corpus(dataset.read(CORPUS_ROWS)).filter(
        "flaw IS NULL"
    )
    sample = sampling.stratified_sample(valid_rows, "row_id", cap=cap, seed=seed)
    pairs = materialize(
        sample.selectExpr(
            "row_id AS pair_id", "class_id", "question", "reference_answer"
        )
    )
    write_question_files(pairs, f"{output_path}/questions")
    model = model or dataset.recorded_model()
    encoder = encoder or dataset.service_encoder()
    evaluated = evaluate_into(
        History(spark, output_path), pairs, model, encoder, output_path
    )
    return quality_reports.count_levels_by_class(evaluated)


def repair_error_answers(
    spark: SparkSession,
    data_dir: str,
    *,
    tries: int = MAX_ERROR_ATTEMPTS,
    model: Model | None = None,
    encoder: Encoder | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Regenerate the answers that were stored as error messages, and write the repaired history."""
    dataset = Dataset(spark, data_dir)
    target_path = QA_RESULTS.path(
        resolve_output_folder(spark, out_dir, "repair_error_answers")
    )
    if SharedPath(spark, target_path).exists():
        raise FileExistsError(target_path)
    history = dataset.read(QA_RESULTS)
    failed_rows = history.filter(IS_FAILURE_TEXT).select(
        "id", "question", "reference_answer"
    )
    encoder = encoder or dataset.service_encoder()
    evaluated = evaluate(failed_rows, model or dataset.recorded_model(), encoder, tries)
    fields = ("generated_answer", "score", "level")
    repairs = materialize(
        evaluated.selectExpr("id", "score IS NOT NULL AS repaired", *fields)
    )

    patches = repairs.filter("repaired").selectExpr(
        "id", f"struct({', '.join(fields)}) AS patch"
    )
    repaired_history = with_columns(
        history.join(patches, "id", "left"),
        **{field: f"coalesce(patch.{field}, {field})" for field in fields},
    )
    save(QA_RESULTS.to_stored(repaired_history), target_path)
    return repairs


def feedback_loop(
    spark: SparkSession,
    data_dir: str,
    *,
    model: Model | None = None,
    encoder: Encoder | None = None,
    threshold: float = SCORE_THRESHOLD,
    score_attempts: int = MAX_SCORE_ATTEMPTS,
    error_attempts: int = MAX_ERROR_ATTEMPTS,
    pause_s: float = 0.0,
    out_dir: str | None = None,
) -> DataFrame:
    """Answer, score and retry until every new request is validated or discarded.

    Returns a row per request and attempt. `out_dir/attempts` holds that log with the answers and
    the reason for each retry and discard. Validated answers are upserted into the validated table
    in `out_dir`, which starts as a copy of the dataset's. `pause_s` gives a live model time to
    recover from quota and overload errors before the next attempt.
    """
    dataset = Dataset(spark, data_dir)
    output_path = resolve_output_folder(spark, out_dir, "feedback_loop")
    store = ValidatedStore(spark, output_path, copy_of=data_dir)
    attempt_log = run_attempts(
        unknown_requests(dataset.asked(), store.read()),
        model or dataset.recorded_model(),
        encoder or dataset.stream_encoder(),
        new_run_partition(f"{output_path}/attempts"),
        threshold=threshold,
        score_attempts=score_attempts,
        error_attempts=error_attempts,
        pause_s=pause_s,
    )
    validated = attempt_log.filter("decision = 'validated'")
    store.upsert(
        with_columns(validated, seq="request_id", created_at="current_timestamp()")
    )
    return attempt_log.selectExpr(
        "request_id", "attempt", "outcome", "score", "decision"
    )


def answer_quality_bands(
    spark: SparkSession,
    data_dir: str,
    *,
    model: Model | None = None,
    encoder: Encoder | None = None,
) -> DataFrame:
    """Count the model's first-attempt answers to the question file by score band."""
    dataset = Dataset(spark, data_dir)
    requests = with_columns(dataset.read(QA_PAIRS, spread=True), attempt="1")
    encoder = encoder or dataset.stream_encoder()
    return quality_reports.count_by_score_band(
        answer_and_score(requests, model or dataset.recorded_model(), encoder)
    )


def sampled_pass_rate(
    spark: SparkSession,
    data_dir: str,
    *,
    size: int = 1000,
    seed: int = SEED,
    threshold: float = SCORE_THRESHOLD,
    model: Model | None = None,
    encoder: Encoder | None = None,
) -> DataFrame:
    """Estimate the first-attempt pass rate, calling the model only for a sample."""
    dataset = Dataset(spark, data_dir)
    pairs = dataset.read(QA_PAIRS)
    sample = with_columns(
        sampling.uniform_sample(pairs, "pair_id", size, seed), attempt="1"
    )
    encoder = encoder or dataset.stream_encoder()
    return answer_and_score(
        sample, model or dataset.recorded_model(), encoder
    ).selectExpr(
        f"{pairs.count()}L AS population",
        "count(*) AS sampled",
        f"try_divide(count_if(score >= {literal(threshold)}), count(*)) AS pass_rate",
    )


def retry_gain(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = SCORE_THRESHOLD,
    model: Model | None = None,
    encoder: Encoder | None = None,
) -> DataFrame:
    """Report how often a retry turns a low score into a pass, grouped by the initial score."""
    dataset = Dataset(spark, data_dir)
    return quality_reports.compute_retry_gain(
        dataset.read(QA_PAIRS, spread=True),
        model or dataset.recorded_model(),
        encoder or dataset.stream_encoder(),
        threshold,
    )
