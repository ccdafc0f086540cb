from datetime import UTC, datetime

import pytest

from gradeloop import cli
from gradeloop.sources.tables import QA_PAIRS, VALIDATED_RESULTS
from tests.comparing import collect_rows
from tests.datasets import read_rows


def run(spark, *argv: str) -> None:
    cli.run(spark, cli.build_parser().parse_args(argv))


def test_every_job_prints_help(capsys):
    parser = cli.build_parser()
    for argv in [[], *([name] for name in cli.discover_jobs())]:
        with pytest.raises(SystemExit) as exc_info:
            parser.parse_args([*argv, "--help"])
        assert (
            exc_info.value.code == 0 and "usage: gradeloop" in capsys.readouterr().out
        )


def test_options_are_parsed_as_job_parameter_types():
    parse_args = cli.build_parser().parse_args
    args = parse_args(
        ["requeue_low_scores", "--threshold", "0.5", "--now", "2025-01-02T03:04"]
    )
    assert (args.threshold, args.now) == (0.5, datetime(2025, 1, 2, 3, 4, tzinfo=UTC))
    assert parse_args(["lookup_results", "--ids", "3", "4"]).ids == [3, 4]
    stream_args = parse_args(["retry_stream", "--follow", "--clock", "2025-01-02"])
    assert stream_args.follow and stream_args.clock.now() == datetime(
        2025, 1, 2, tzinfo=UTC
    )
    with pytest.raises(SystemExit):
        parse_args(["pretrained_encoder_scores"])


def test_metrics_report_prints_sections_with_bands_in_descending_label_order(
    spark, small_dir, capsys
):
    run(spark, "metrics_report", "--data-dir", small_dir)
    output = capsys.readouterr().out
    expected_order = [
        "Messages per topic",
        "preguntas-nuevas",
        "Validated scores",
        "mean",
    ]
    expected_order += [
        "Score bands",
        "(Malo)",
        "(Excelente)",
        "(Bueno)",
        "(Regular)",
        "Newest results",
    ]
    assert sorted(expected_order, key=output.index) == expected_order
    assert len(output.partition("Newest results\n")[2].splitlines()) == 5


def test_uses_specified_encoder_and_saves_result(spark, tiny_dir, out):
    encoder = "gradeloop.models:hashed_word_encoder"
    run(
        spark,
        "embed_texts",
        "--data-dir",
        tiny_dir,
        "--encoder",
        encoder,
        "--save",
        out,
    )
    assert set(collect_rows(spark.read.parquet(out), "size(embedding)")) == {(384,)}


def test_chained_jobs_run_end_to_end(spark, tiny_dir, out, capsys):
    common_args = (
        "--data-dir",
        tiny_dir,
        "--out-dir",
        out,
        "--topics",
        f"{out}/topics",
    )
    for job in (
        "publish_requests",
        "generation_stream",
        "scoring_stream",
        "upsert_stream",
    ):
        run(spark, job, *common_args)
    run(spark, "export_validated", "--store", out, "--data-dir", f"{out}/exported")
    capsys.readouterr()
    run(spark, "metrics_report", "--topics", f"{out}/topics", "--store", out)
    metrics = dict(line.split()[:2] for line in capsys.readouterr().out.splitlines())
    question_rows = [row for row in read_rows(tiny_dir, QA_PAIRS) if row[1] is not None]
    assert (
        int(metrics["preguntas-nuevas"])
        > len(question_rows)
        > int(metrics["resultados-validados"])
    )
    exported_rows = read_rows(f"{out}/exported", VALIDATED_RESULTS)
    assert (
        int(metrics["count"])
        == len(exported_rows)
        > len(read_rows(tiny_dir, VALIDATED_RESULTS))
    )
