"""Jobs that read, clean, sample and export question files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gradeloop.dataset import Dataset
from gradeloop.functions.sql import with_columns
from gradeloop.operators import corpus, sampling
from gradeloop.settings import CLASS_CAP, CLASSES, MAX_LENGTH, MIN_LENGTH, SEED
from gradeloop.sources import csv_files
from gradeloop.sources.tables import (
    CORPUS_FILES,
    CORPUS_ROWS,
    QA_PAIRS,
    QUESTION_REQUESTS,
)
from gradeloop.workspace import (
    cached,
    materialize,
    resolve_output_folder,
    write_report,
    save,
    new_run_partition,
)


def _read_corpus_files(spark: SparkSession, data_dir: str, layout: str) -> DataFrame:
    return CORPUS_FILES.read(spark, data_dir, spread=True).filter(
        f"layout = '{layout}'"
    )


def _load_raw_records(
    spark: SparkSession, data_dir: str, csv: str | None, out: str
) -> tuple[DataFrame, DataFrame]:
    """Parse the raw files once and return the well-formed and the quarantined records."""
    if csv:
        parsed_df = csv_files.read_raw_files(spark, csv)
    else:
        parsed_df = csv_files.parse_raw_files(
            _read_corpus_files(spark, data_dir, "raw")
        )
    records_df = materialize(parsed_df)
    malformed_df = records_df.filter("overlong_record IS NOT NULL").select(
        "file_name", "overlong_record"
    )
    valid_df = records_df.filter("overlong_record IS NULL").drop(
        "file_name", "overlong_record"
    )
    return valid_df, save(malformed_df, new_run_partition(f"{out}/quarantine"))


def read_raw_corpus(
    spark: SparkSession,
    data_dir: str,
    *,
    csv: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Load headerless corpus files into a typed table, parsing missing-value markers as null.

    Reads the files under `csv` if given, otherwise the dataset's. Records with too many fields are
    written to `out_dir/quarantine`.
    """
    return _load_raw_records(
        spark, data_dir, csv, resolve_output_folder(spark, out_dir, "read_raw_corpus")
    )[0]


def prepare_corpus(
    spark: SparkSession,
    data_dir: str,
    *,
    csv: str | None = None,
    out_dir: str | None = None,
    min_length: int = MIN_LENGTH,
    max_length: int = MAX_LENGTH,
    cap: int = CLASS_CAP,
    seed: int = SEED,
) -> DataFrame:
    """Clean and sample raw corpus files into a question file with at most `cap` rows per class.

    Reads the files under `csv` if given, otherwise the dataset's, and overwrites the CSV folder
    `out_dir/questions`. Sampling depends only on record content, not on row order. Raises
    `ValueError` if no record is valid, leaving any existing question file in place.
    """
    out = resolve_output_folder(spark, out_dir, "prepare_corpus")
    records_df, quarantined_df = _load_raw_records(spark, data_dir, csv, out)
    flagged_df = corpus.validate_corpus(records_df, min_length, max_length)
    with cached(corpus.count_by_flaw_and_class(flagged_df)) as counts_df:
        funnel = corpus.compute_funnel(counts_df, cap).first().asDict()
        class_stats = [
            row.asDict()
            for row in sorted(corpus.compute_class_counts(counts_df, cap).collect())
        ]
    write_report(
        spark, out, quarantined=quarantined_df.count(), **funnel, classes=class_stats
    )
    if not funnel["kept"]:
        raise ValueError("no record is left after cleaning")

    sample_key_sql = r"question || '\n' || reference_answer"
    sample_df = sampling.stratified_sample(
        flagged_df.filter("flaw IS NULL"),
        sample_key_sql,
        cap=cap,
        seed=seed,
        tie_break="question",
    )
    prepared_df = materialize(
        sample_df.select("class_id", "question", "reference_answer")
    )
    csv_files.write_question_files(prepared_df, f"{out}/questions")
    return prepared_df


def read_qa_csv(
    spark: SparkSession,
    data_dir: str,
    *,
    csv: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Load question files using each file's header, accepting either answer column name.

    Reads the files under `csv` if given, otherwise the dataset's. Files missing the question or
    answer column are listed in `out_dir/set_aside`.
    """
    out = resolve_output_folder(spark, out_dir, "read_qa_csv")
    if csv:
        files = csv_files.read_question_files(spark, csv)
    else:
        files = csv_files.parse_question_files(
            _read_corpus_files(spark, data_dir, "qa")
        )
    rejected_files_df = save(files.set_aside, new_run_partition(f"{out}/set_aside"))
    write_report(spark, out, files_set_aside=rejected_files_df.count())
    return files.pairs.select("question", "reference_answer")


def import_questions(
    spark: SparkSession, data_dir: str, *, csv: str, as_requests: bool = False
) -> DataFrame:
    """Import the CSV files under `csv` as the question file of a dataset that has none yet.

    With `as_requests`, import them as the request table instead, with one request per pair.
    """
    pairs_df = Dataset(spark, data_dir).question_file(csv)
    import_df = with_columns(
        pairs_df, request_id="pair_id", requested_at="now()", broker_down="false"
    )
    table = QUESTION_REQUESTS if as_requests else QA_PAIRS
    return table.from_stored(save(table.to_stored(import_df), table.path(data_dir)))


def write_qa_csv(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Export the question file to the CSV folder `out_dir/questions` and read it back."""
    out = resolve_output_folder(spark, out_dir, "write_qa_csv")
    pairs_df = QA_PAIRS.read(spark, data_dir, spread=True)
    return csv_files.write_question_files(pairs_df, f"{out}/questions")


def clean_corpus(
    spark: SparkSession,
    data_dir: str,
    *,
    min_length: int = MIN_LENGTH,
    max_length: int = MAX_LENGTH,
) -> DataFrame:
    """Return the complete corpus rows whose question length is within bounds."""
    flagged_df = corpus.validate_corpus(
        CORPUS_ROWS.read(spark, data_dir), min_length, max_length
    )
    return corpus.filter_valid_rows(flagged_df)


def prep_funnel(
    spark: SparkSession, data_dir: str, *, cap: int = CLASS_CAP
) -> DataFrame:
    """Count the corpus rows dropped at each preparation stage."""
    return corpus.compute_funnel(
        corpus.count_by_flaw_and_class(
            corpus.validate_corpus(CORPUS_ROWS.read(spark, data_dir))
        ),
        cap,
    )


def class_counts(
    spark: SparkSession, data_dir: str, *, cap: int = CLASS_CAP
) -> DataFrame:
    """Return the valid row count and the balanced sample size for each corpus class."""
    return corpus.compute_class_counts(
        corpus.count_by_flaw_and_class(
            corpus.validate_corpus(CORPUS_ROWS.read(spark, data_dir))
        ),
        cap,
    )


def stratified_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    classes: Sequence[int] = CLASSES,
    cap: int = 20,
    seed: int = SEED,
) -> DataFrame:
    """Return a deterministic stratified sample of corpus rows with an exact size per class."""
    corpus_df = CORPUS_ROWS.read(spark, data_dir).select("class_id", "row_id")
    sample_df = sampling.stratified_sample(
        corpus_df, "row_id", classes=classes, cap=cap, seed=seed
    )
    return sample_df.select("class_id", "draw_no", "row_id")


def zipf_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    draws: int = 500,
    exponent: float = 1.5,
    seed: int = SEED,
) -> DataFrame:
    """Sample questions with replacement from a Zipf distribution that favours earlier rows."""
    pairs_df = QA_PAIRS.read(spark, data_dir).select("pair_id", "question")
    sample_df = sampling.zipf_sample(pairs_df, "pair_id", draws, exponent, seed)
    return sample_df.select("draw_no", "row_no", "pair_id", "question")


def slice_rows(
    spark: SparkSession, data_dir: str, *, start: int = 10, limit: int | None = None
) -> DataFrame:
    """Number the question file's rows from 0 and return those from `start`, to resume a load."""
    sliced_df = sampling.slice_rows(
        QA_PAIRS.read(spark, data_dir), "pair_id", start, limit
    )
    return sliced_df.select("pair_id", "row_no", "question", "reference_answer")


def preview_texts(
    spark: SparkSession, data_dir: str, *, count: int = 3, width: int = 200
) -> DataFrame:
    """Return the first question-answer pairs with long texts truncated."""
    return sampling.preview(QA_PAIRS.read(spark, data_dir), "pair_id", count, width)
