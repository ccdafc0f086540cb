"""Command-line interface: each job is a subcommand with its keyword-only parameters as options."""

import argparse
import inspect
import logging
import pkgutil
import types
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from gradeloop.clock import Clock, ManualClock, SystemClock
from gradeloop.models import Encoder, Model
from gradeloop.plans import (
    answers,
    cache,
    corpus,
    database,
    learning,
    messages,
    monitoring,
    quality,
    scoring,
    storage,
    traffic,
)
from gradeloop.session import build_session
from gradeloop.streaming import jobs as streams
from gradeloop.streaming.run import StreamRun

_JOB_MODULES = (
    corpus,
    answers,
    scoring,
    quality,
    messages,
    storage,
    database,
    cache,
    monitoring,
    traffic,
    learning,
    streams,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def _moment(text: str) -> datetime:
    timestamp = SystemClock().now() if text == "now" else datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _clock(text: str) -> Clock:
    return SystemClock() if text == "system" else ManualClock(_moment(text))


_FACTORY_ARGUMENT_KWARGS = {"type": pkgutil.resolve_name, "metavar": "MODULE:FUNCTION"}
_ARGUMENT_KWARGS_BY_TYPE = {
    bool: {"action": "store_true"},
    datetime: {"type": _moment, "metavar": "ISO_TIME|now"},
    Clock: {"type": _clock, "metavar": "ISO_TIME|system"},
    Model: _FACTORY_ARGUMENT_KWARGS,
    Encoder: _FACTORY_ARGUMENT_KWARGS,
}


def _get_argument_kwargs(annotation: object) -> dict:
    if isinstance(annotation, types.UnionType):
        return _get_argument_kwargs(typing.get_args(annotation)[0])
    if typing.get_origin(annotation) is Sequence:
        return _get_argument_kwargs(typing.get_args(annotation)[0]) | {"nargs": "+"}
    return _ARGUMENT_KWARGS_BY_TYPE.get(annotation, {"type": annotation})


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    """Return the job's keyword-only parameters, expanding `**kwargs` to those of `StreamRun`."""
    parameters = list(inspect.signature(job).parameters.values())
    if parameters[-1].kind is inspect.Parameter.VAR_KEYWORD:
        parameters += inspect.signature(StreamRun).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    ]


def build_parser(
    commands: Mapping[str, Callable] | None = None,
) -> argparse.ArgumentParser:
    """Build an argument parser for `commands`, defaulting to the jobs from `discover_jobs`."""
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--data-dir", default=".", help="dataset folder (default: %(default)s)"
    )
    common_parser.add_argument(
        "--master", help="Spark master, unless spark-submit names one"
    )
    common_parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    common_parser.add_argument(
        "--save", metavar="PATH", help="write the result as a new Parquet table"
    )
    common_parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="result rows to print"
    )

    parser = argparse.ArgumentParser(prog="gradeloop", description="Run one job.")
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in (commands or discover_jobs()).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            parents=[common_parser],
            help=description.splitlines()[0],
            description=description,
        )
        subparser.set_defaults(function=job)
        for option in _get_job_parameters(job):
            required = option.default is option.empty
            subparser.add_argument(
                f"--{option.name.replace('_', '-')}",
                required=required,
                default=option.default,
                help=None if required or not option.default else "default: %(default)s",
                **_get_argument_kwargs(option.annotation),
            )
    return parser


def format_metrics_report(report_df: DataFrame) -> str:
    """Collect the small `metrics_report` result and format it as text, with bands by label desc."""
    rows = report_df.selectExpr(
        "*", "string(convert_timezone('UTC', created_at)) AS time"
    ).collect()

    def get_section(name: str) -> dict:
        return {row.item: row for row in rows if row.section == name}

    topics, summary, bands, latest = map(
        get_section, ("topics", "summary", "bands", "latest")
    )
    lines = [
        "Messages per topic",
        *(f"  {name:<24}{topics[name].n:>12}" for name in sorted(topics)),
        "Validated scores",
        f"  {'count':<24}{summary['count'].n:>12}",
        *(
            f"  {name:<24}{summary[name].figure!s:>12}"
            for name in ("mean", "min", "max")
        ),
        "Score bands",
        *(
            f"  {name:<24}{bands[name].n:>12}{bands[name].figure:>8.2f}%"
            for name in sorted(bands, reverse=True)
        ),
        "Newest results",
        *(
            f"  {latest[rank].time:<28}{latest[rank].figure:.4f}  {latest[rank].question!r}"
            for rank in sorted(latest, key=int)
        ),
    ]
    return "\n".join(lines)


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the job selected by the parsed arguments, and print or save its result."""
    job = args.function
    raw_options = {
        option.name: getattr(args, option.name) for option in _get_job_parameters(job)
    }
    # Models and encoders are passed as factories, called here because they may need the session.
    options = {
        name: value() if callable(value) else value
        for name, value in raw_options.items()
    }
    result_df = job(spark, args.data_dir, **options)
    if args.save:
        result_df.write.parquet(args.save)
    elif job is quality.metrics_report:
        print(format_metrics_report(result_df))
    else:
        result_df.show(args.show, truncate=60)


def main(
    argv: Sequence[str] | None = None, commands: Mapping[str, Callable] | None = None
) -> None:
    args = build_parser(commands).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("gradeloop").setLevel(logging.INFO)
    spark_conf = dict(entry.split("=", 1) for entry in args.conf)
    with build_session(args.master, spark_conf) as spark:
        run(spark, args)
