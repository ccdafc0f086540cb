"""Helpers for output and scratch tables on shared storage, and for caching on executors."""

import json
import logging
import re
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from gradeloop.paths import SharedPath

log = logging.getLogger("gradeloop")

_scoped_folders: ContextVar[list[SharedPath] | None] = ContextVar(
    "scoped_folders", default=None
)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, with all tasks in the driver process."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder that the cluster names in `spark.checkpoint.dir`.

    Only a session that runs on one machine may leave it unset and get a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="gradeloop-"))
    return sc.getCheckpointDir()


def resolve_output_folder(
    spark: SparkSession, out_dir: str | None, job_name: str
) -> str:
    """Return `out_dir`, or a unique folder for this run of `job_name` if none was given."""
    folder = (
        out_dir or f"{get_shared_folder(spark)}/gradeloop/{job_name}-{uuid.uuid4().hex}"
    )
    log.info("%s writes to %s", job_name, folder)
    return folder.rstrip("/")


def new_run_partition(folder: str) -> str:
    """Return a unique partition path under `folder`, for output that accumulates across runs."""
    return f"{folder}/run={datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


def save(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    *,
    replace: bool = False,
) -> DataFrame:
    """Write `rows` as a Parquet table and return a DataFrame that reads it back.

    Fails if `path` exists, unless `replace` is set.
    """
    rows.write.parquet(
        path, "overwrite" if replace else "error", list(partition_by) or None
    )
    saved_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return saved_df.selectExpr(*rows.columns) if partition_by else saved_df


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Compute `rows` once into a scratch table that survives executor loss.

    The table is written to a unique folder, which is removed when the enclosing
    `scratch_scope` exits or, if there is none, when the application exits.
    """
    spark = rows.sparkSession
    folder = SharedPath(
        spark, f"{get_shared_folder(spark)}/gradeloop/scratch-{uuid.uuid4().hex}"
    )
    saved_df = save(rows, str(folder), partition_by)
    if (scratch_folders := _scoped_folders.get()) is None:
        folder.remove_on_exit()
    else:
        scratch_folders.append(folder)
    return saved_df


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Remove the block's scratch tables on exit, so that a stream does not accumulate them."""
    scratch_folders: list[SharedPath] = []
    token = _scoped_folders.set(scratch_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in scratch_folders:
            folder.remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` on the executors within the block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def write_report(spark: SparkSession, folder: str, **metrics: object) -> None:
    """Log a run's summary metrics and write them to `report.json` in its output folder."""
    report_json = json.dumps(metrics, ensure_ascii=False)
    log.info("report: %s", report_json)
    SharedPath(spark, f"{folder}/report.json").write_bytes(f"{report_json}\n".encode())
