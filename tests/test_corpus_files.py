"""Tests for CSV reading, writing and corpus preparation, using Python's csv module as the reference."""

import csv
import hashlib
import io
import itertools
import json
import re
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from gradeloop.functions.text import NA_VALUES
from gradeloop.plans import corpus
from gradeloop.sources import csv_files
from gradeloop.sources.tables import CORPUS_FILES
from tests.comparing import assert_same_rows, collect_rows
from tests.datasets import read_rows, write_dataset


def records(text: str) -> list[list[str]]:
    return [record for record in csv.reader(io.StringIO(text, newline="")) if record]


def read_corpus_files(data_dir: str, layout: str) -> dict[str, str]:
    return {
        name: text
        for name, file_layout, text in read_rows(data_dir, CORPUS_FILES)
        if file_layout == layout
    }


def write_files(directory: Path, files: dict[str, str]) -> str:
    directory.mkdir()
    for name, text in files.items():
        (directory / name).write_bytes(text.encode())
    return str(directory)


def expected_corpus(files: dict[str, str]) -> list[tuple]:
    rows = []
    for record in (r for text in files.values() for r in records(text) if len(r) <= 4):
        label, *texts = [
            None if f in NA_VALUES else f for f in [*record, "", "", ""][:4]
        ]
        is_int32 = (
            re.fullmatch(r"-?[0-9]+", label or "") and -(2**31) <= int(label) < 2**31
        )
        rows.append((int(label) if is_int32 else None, *texts))
    return rows


def find_column_indexes(header: list[str]) -> tuple[int, int] | None:
    answer_col = next(
        (name for name in ("respuesta", "mejor_respuesta") if name in header), None
    )
    if answer_col and "pregunta" in header:
        return header.index("pregunta"), header.index(answer_col)
    return None


def expected_pairs(files: dict[str, str]) -> list[tuple]:
    pairs = []
    for header, *rows in filter(None, map(records, files.values())):
        if indexes := find_column_indexes(header):
            pairs += [
                tuple((r[i : i + 1] or [""])[0] or None for i in indexes) for r in rows
            ]
    return pairs


@pytest.fixture(params=["small_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("on_disk", [False, True])
def test_read_raw_corpus_matches_python_csv_reader(
    spark, data_dir, tmp_path, out, on_disk
):
    files = read_corpus_files(data_dir, "raw")
    csv_dir = write_files(tmp_path / "raw", files) if on_disk else None
    corpus_df = corpus.read_raw_corpus(spark, data_dir, csv=csv_dir, out_dir=out)
    assert_same_rows(collect_rows(corpus_df), expected_corpus(files))
    overlong_records = [
        r for text in files.values() for r in records(text) if len(r) > 4
    ]
    quarantined = collect_rows(
        spark.read.parquet(f"{out}/quarantine"), "overlong_record"
    )
    assert overlong_records and sorted(
        records(text)[0] for (text,) in quarantined
    ) == sorted(overlong_records)


@pytest.mark.parametrize("on_disk", [False, True])
def test_read_qa_csv_resolves_columns_from_each_file_header(
    spark, data_dir, tmp_path, out, on_disk
):
    files = read_corpus_files(data_dir, "qa")
    csv_dir = write_files(tmp_path / "qa", files) if on_disk else None
    pairs_df = corpus.read_qa_csv(spark, data_dir, csv=csv_dir, out_dir=out)
    assert_same_rows(collect_rows(pairs_df), expected_pairs(files))
    invalid_files = {
        name
        for name, text in files.items()
        if text and not find_column_indexes(records(text)[0])
    }
    rejected_rows = collect_rows(spark.read.parquet(f"{out}/set_aside"), "file_name")
    rejected_files = {Path(name).name for (name,) in rejected_rows}
    assert (
        invalid_files
        and {name for name in rejected_files if files[name]} == invalid_files
    )


def test_prepare_corpus_returns_seeded_stratified_sample(spark, data_dir, out):
    valid_rows = [
        (label, f"{title} {body}", answer)
        for label, title, body, answer in expected_corpus(
            read_corpus_files(data_dir, "raw")
        )
        if None not in (title, body, answer) and 20 <= len(f"{title} {body}") <= 2000
    ]
    valid_rows.sort(
        key=lambda row: hashlib.md5(f"42:{row[1]}\n{row[2]}".encode()).hexdigest()
    )
    expected = [
        row for n in range(1, 11) for row in [r for r in valid_rows if r[0] == n][:4]
    ]

    assert_same_rows(
        collect_rows(corpus.prepare_corpus(spark, data_dir, cap=4, out_dir=out)),
        expected,
    )
    output_files = {
        file.name: file.read_bytes().decode()
        for file in Path(out).glob("questions/*.csv")
    }
    assert all(
        text.startswith("pregunta,respuesta\n") for text in output_files.values()
    )
    assert_same_rows(expected_pairs(output_files), [row[1:] for row in expected])
    report = json.loads(Path(out, "report.json").read_text())
    assert (
        report["kept"]
        == len(expected)
        == sum(row["selected"] for row in report["classes"])
    )


def test_prepare_corpus_raises_without_input_or_valid_records(spark, tmp_path, out):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        corpus.prepare_corpus(spark, "", csv=str(tmp_path / "absent.csv"))
    data_dir = write_dataset(
        tmp_path, {CORPUS_FILES: [("a.csv", "raw", "1,too,short,answer\n")]}
    )
    with pytest.raises(ValueError, match="no record is left"):
        corpus.prepare_corpus(spark, data_dir, out_dir=out)
    assert not Path(out, "questions").exists()


def test_parses_mixed_line_endings_unescaped_quotes_and_large_fields(spark):
    large_field = 'say "no",\n' * 50_000
    escaped = large_field.replace('"', '""')
    text = f'\ufeff1,a,b,c\r\n\r\n2,5" disk,"x\r\ny",d\n\n  \n3,"{escaped}",b,"c"\r\n'
    files_df = spark.createDataFrame(
        [("a.csv", text)], "file_name string, csv_text string"
    )
    actual = collect_rows(
        csv_files.parse_raw_files(files_df), "class_id", "title", "body", "best_answer"
    )
    assert actual == [
        (1, "a", "b", "c"),
        (2, '5" disk', "x\r\ny", "d"),
        (3, large_field, "b", "c"),
    ]


def test_import_questions_assigns_ids_in_file_order(spark, tmp_path):
    files = {
        "b.csv": "mejor_respuesta,pregunta\n" + "".join(f"r,b{n}\n" for n in range(30)),
        "a.csv": "\ufeffpregunta,respuesta\n" + "".join(f"a{n},r\n" for n in range(3)),
    }
    csv_dir = write_files(tmp_path / "qa", files)
    pairs_df = corpus.import_questions(spark, str(tmp_path), csv=csv_dir)
    requests_df = corpus.import_questions(
        spark, str(tmp_path), csv=csv_dir, as_requests=True
    )
    questions = [f"a{n}" for n in range(3)] + [f"b{n}" for n in range(30)]
    assert sorted(collect_rows(pairs_df, "pair_id", "question")) == list(
        enumerate(questions, 1)
    )
    assert sorted(collect_rows(requests_df, "request_id", "question")) == list(
        enumerate(questions, 1)
    )


CSV_EDGE_CASE_TEXTS = [
    "".join(characters)
    for length in range(5)
    for characters in itertools.product(
        '\0a ,"\\\n\r\t#🙂\ufeff\uffff\x85', repeat=length
    )
]


def test_parses_edge_case_fields_losslessly(spark):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(
        [1, field, field, field] for field in CSV_EDGE_CASE_TEXTS
    )
    files_df = spark.createDataFrame(
        [("a.csv", buffer.getvalue())], "file_name string, csv_text string"
    )
    actual = collect_rows(
        csv_files.parse_raw_files(files_df), "title", "body", "best_answer"
    )
    assert actual == [(field or None,) * 3 for field in CSV_EDGE_CASE_TEXTS]


def test_write_question_files_overwrites_and_round_trips(spark, tmp_path):
    pairs = [(text, text) for text in CSV_EDGE_CASE_TEXTS] + [
        ("pregunta", "respuesta"),
        (None, "NA"),
    ]
    output_dir = tmp_path / "questions"
    pairs_df = spark.createDataFrame(pairs, "question string, reference_answer string")
    csv_files.write_question_files(pairs_df.limit(5), str(output_dir))
    expected = [(question or None, answer or None) for question, answer in pairs]
    assert_same_rows(
        collect_rows(csv_files.write_question_files(pairs_df, str(output_dir))),
        expected,
    )
    output_files = {
        file.name: file.read_bytes().decode() for file in output_dir.glob("*.csv")
    }
    assert_same_rows(expected_pairs(output_files), expected)


def test_skips_unicode_whitespace_only_lines(spark, tmp_path):
    blank_lines = "\u00a0\n \t\u3000\r\n\x85\n"
    texts = {"raw": "1,a,b,c", "qa": "pregunta,respuesta\nq,a"}
    files = {
        name: f"{blank_lines}{text}\n{blank_lines}\u2003"
        for name, text in texts.items()
    }
    raw_df, qa_df = (
        spark.createDataFrame([file], ["file_name", "csv_text"])
        for file in files.items()
    )
    raw_path, qa_path = (
        write_files(tmp_path / name, {"a.csv": files[name]}) for name in files
    )
    for parsed_df in (
        csv_files.parse_raw_files(raw_df),
        csv_files.read_raw_files(spark, raw_path),
    ):
        assert collect_rows(parsed_df, "class_id", "best_answer") == [(1, "c")]
    for result in (
        csv_files.parse_question_files(qa_df),
        csv_files.read_question_files(spark, qa_path),
    ):
        assert collect_rows(result.pairs, "question", "reference_answer") == [
            ("q", "a")
        ]
