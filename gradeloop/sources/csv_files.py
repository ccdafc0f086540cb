"""Corpus and question CSV files, read from storage or parsed from a DataFrame of file contents.

Fields are comma-delimited. A double-quoted field may contain commas, line breaks and doubled
quotes; backslash is not an escape character. Raw corpus files have four fields and no header,
while question files have a header row.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from gradeloop.functions.sql import with_columns, literal, alias_expressions
from gradeloop.functions.text import WHITE_SPACE, null_if_missing
from gradeloop.workspace import materialize

# Header names for the question and answer columns, in order of preference.
QUESTION_HEADER = "pregunta"
ANSWER_HEADERS = ("respuesta", "mejor_respuesta")

_RAW_FIELDS = ("class_id", "title", "body", "best_answer")
# By default, Spark escapes with a backslash, drops a NUL next to a quote, and infers the line
# separator from a file's first line break, even a quoted one.
_CSV_OPTIONS = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "encoding": "UTF-8",
}

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
# A record starts at the beginning of a non-blank line.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+")?+[^,\n]*+'
_RECORD_PATTERN = literal(
    rf"(?<![^\n])(?![{WHITE_SPACE}&&[^\n]]*+(?:\n|\z)){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
)
_FIELD_CAPTURE_PATTERN = literal(rf",({_FIELD_PATTERN})")
_BLANK_PATTERN = literal(rf"^[{WHITE_SPACE}]*\z")
_STRIP_BOM_SQL = r"trim(LEADING '\ufeff' FROM csv_text)"


def _split_fields(record: str) -> str:
    """Return SQL that splits a record into fields, preserving their quotes."""
    return f"regexp_extract_all(',' || {record}, {_FIELD_CAPTURE_PATTERN})"


def _unquote(field: str) -> str:
    unescaped = f"""replace(substr({field}, 2, length({field}) - 2), '""', '"')"""
    return f"""nullif(IF({field} LIKE '"%"', {unescaped}, {field}), '')"""


def _strip_carriage_return(text: str) -> str:
    return f"IF(endswith({text}, '\\r'), left({text}, length({text}) - 1), {text})"


def _scan(spark: SparkSession, path: str, fields: Sequence[str]) -> DataFrame:
    """Scan the files and return each record's `file_name`, `fields` and field count (`width`).

    Malformed records, which have too many or too few fields, keep their raw text in `misfit`.
    """
    schema = ", ".join(f"{name} string" for name in (*fields, "misfit"))
    records_df = (
        spark.read.options(**_CSV_OPTIONS)
        .csv(path, schema, multiLine=True, columnNameOfCorruptRecord="misfit")
        .selectExpr(
            "_metadata.file_path AS file_name",
            "*",
            f"IF(misfit IS NULL, {len(fields)}, size({_split_fields('misfit')})) AS width",
        )
        .filter(f"misfit IS NULL OR misfit NOT RLIKE {_BLANK_PATTERN}")
    )
    cleaned_fields = {
        name: f"nullif(IF(width = {position}, {_strip_carriage_return(name)}, {name}), '')"
        for position, name in enumerate(fields, 1)
    }
    return with_columns(records_df, **cleaned_fields)


def _split_records(files_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode `csv_text` into a zero-based `record_no` and a `record` without its line ending."""
    records_expr = f"regexp_extract_all({_STRIP_BOM_SQL}, {_RECORD_PATTERN}, 0)"
    exploded_df = files_df.selectExpr(
        "file_name",
        *passthrough_cols,
        f"posexplode({records_expr}) AS (record_no, record)",
    )
    return with_columns(exploded_df, record=_strip_carriage_return("record"))


def _cast_corpus_columns(records_df: DataFrame) -> DataFrame:
    integer_pattern = literal(r"^-?[0-9]+\z")
    return with_columns(
        records_df,
        class_id=f"IF(class_id RLIKE {integer_pattern}, try_cast(class_id AS INT), NULL)",
        title=null_if_missing("title"),
        body=null_if_missing("body"),
        best_answer=null_if_missing("best_answer"),
        overlong_record=f"IF(width > {len(_RAW_FIELDS)}, misfit, NULL)",
    ).selectExpr("file_name", *_RAW_FIELDS, "overlong_record")


def parse_raw_files(files_df: DataFrame) -> DataFrame:
    """Parse raw corpus records from a DataFrame of `file_name` and `csv_text`.

    Each record has `file_name`, `class_id`, `title`, `body` and `best_answer`, null where missing.
    Records with too many fields also keep their raw text in `overlong_record`.
    """
    records_df = with_columns(_split_records(files_df), fields=_split_fields("record"))
    field_exprs = {
        name: _unquote(f"get(fields, {index})")
        for index, name in enumerate(_RAW_FIELDS)
    }
    return _cast_corpus_columns(
        with_columns(records_df, **field_exprs, width="size(fields)", misfit="record")
    )


def read_raw_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw corpus files under `path`, which must exist. See `parse_raw_files`."""
    return _cast_corpus_columns(_scan(spark, path, _RAW_FIELDS))


@dataclass(frozen=True)
class QuestionFiles:
    """The parsed contents of a set of question files.

    `pairs` has `file_name`, `record_no` (increasing per file), `question` and `reference_answer`.
    `set_aside` has `file_name` and `header` of files rejected for lacking a question or answer
    column.
    """

    pairs: DataFrame
    set_aside: DataFrame


def _locate_columns(files_df: DataFrame) -> DataFrame:
    """Add the zero-based question and answer indexes in `header`, and whether both exist."""

    def column_index_sql(name: str) -> str:
        return f"CAST(nullif(array_position(header, '{name}'), 0) AS INT) - 1"

    indexed_df = with_columns(
        files_df,
        question_at=column_index_sql(QUESTION_HEADER),
        answer_at=f"coalesce({', '.join(map(column_index_sql, ANSWER_HEADERS))})",
    )
    return with_columns(indexed_df, usable="question_at + answer_at IS NOT NULL")


def parse_question_files(files_df: DataFrame) -> QuestionFiles:
    """Parse a DataFrame of `file_name` and `csv_text`, using each file's own header."""
    first_line = f"regexp_extract({_STRIP_BOM_SQL}, {_RECORD_PATTERN}, 0)"
    header_fields = _split_fields(f"trim(TRAILING '\\r' FROM {first_line})")
    header_expr = f"transform({header_fields}, name -> {_unquote('name')})"
    indexed_df = _locate_columns(with_columns(files_df, header=header_expr))
    records_df = _split_records(indexed_df.filter("usable"), "question_at", "answer_at")
    pairs_df = with_columns(
        records_df.filter("record_no > 0"), fields=_split_fields("record")
    ).selectExpr(
        "file_name",
        "record_no",
        f"{_unquote('get(fields, question_at)')} AS question",
        f"{_unquote('get(fields, answer_at)')} AS reference_answer",
    )
    return QuestionFiles(
        pairs_df, indexed_df.filter("NOT usable").select("file_name", "header")
    )


def read_question_files(spark: SparkSession, path: str) -> QuestionFiles:
    """Read the question files under `path`, which must exist. See `parse_question_files`.

    Spark's header handling assumes that all files share one header, so fields are read by
    position and matched against their file's first record. If a header has more columns than
    expected, the files are read again with a wider schema.
    """
    num_columns = 8
    while True:
        columns = [f"field_{index}" for index in range(num_columns)]
        records_df = materialize(
            _scan(spark, path, columns).selectExpr(
                "file_name",
                "monotonically_increasing_id() AS record_no",
                f"array({', '.join(columns)}) AS fields",
                "width",
            )
        )
        first_record = "min(named_struct('header_no', record_no, 'header', fields, 'needed', width))"
        headers_df = materialize(
            records_df.groupBy("file_name")
            .agg(*alias_expressions(first=first_record))
            .select("file_name", "first.*")
        )
        required_columns = headers_df.selectExpr("max(needed)").first()[0] or 0
        if required_columns <= num_columns:
            break
        num_columns = required_columns

    indexed_df = _locate_columns(headers_df)
    pairs_df = (
        records_df.join(indexed_df.filter("usable"), "file_name")
        .filter("record_no > header_no")
        .selectExpr(
            "file_name",
            "record_no",
            "get(fields, question_at) AS question",
            "get(fields, answer_at) AS reference_answer",
        )
    )
    return QuestionFiles(
        pairs_df, indexed_df.filter("NOT usable").select("file_name", "header")
    )


def write_question_files(pairs_df: DataFrame, path: str) -> DataFrame:
    """Overwrite the CSV directory at `path` with the pairs and return a scan of the new files.

    Every file includes the header. Nulls and empty strings are both written as empty fields.
    """
    output_df = pairs_df.selectExpr(
        f"nullif(question, '') AS {QUESTION_HEADER}",
        f"nullif(reference_answer, '') AS {ANSWER_HEADERS[0]}",
    )
    writer = output_df.write.options(
        **_CSV_OPTIONS, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    )
    writer.csv(path, mode="overwrite", header=True)
    reader = pairs_df.sparkSession.read.options(
        **_CSV_OPTIONS, header=True, multiLine=True
    )
    return reader.csv(path, output_df.schema).toDF("question", "reference_answer")
