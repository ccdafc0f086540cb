"""Parquet directories with exactly-once batch writes, even when a batch is replayed.

Each batch is written to a hidden staging directory and committed by a rename, so readers never see
a partial batch. Like Spark's streaming checkpoints, this requires a file system with atomic
renames and a single writer per directory. Committed parts are immutable.
"""

import re
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from gradeloop.functions.sql import column_names, create_empty_df
from gradeloop.paths import SharedPath

DataFrameBuilder = Callable[[], DataFrame]


def write_atomically(
    rows: DataFrame,
    directory: str,
    name: str,
    partition_by: str | None = None,
    **options: object,
) -> None:
    """Atomically write `rows` as Parquet to `directory/name`."""
    spark = rows.sparkSession
    staging_path = SharedPath(spark, f"{directory}/_staging/{uuid.uuid4().hex}")
    try:
        rows.write.options(**options).parquet(
            str(staging_path), partitionBy=partition_by
        )
    except Exception:
        staging_path.remove()
        raise
    staging_path.rename(SharedPath(spark, f"{directory}/{name}"))


def generate_label() -> str:
    """Return a unique label for a write that is not a replay of an earlier one."""
    return f"run-{uuid.uuid4().hex}"


def parse_part_number(part: str) -> int:
    """Return the sequence number from a part's directory name."""
    return int(part.removeprefix("part=").partition("-")[0])


class Journal:
    """A table of labelled parts, appended as `part=<number>-<label>` and numbered in write order.

    Any Parquet reader can load the directory as one table partitioned by `part`. An instance that
    writes to it lists the directory only once, then caches the listing and updates it in memory.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._kept_listing: dict[str, str] | None = None
        self._made: set[str] = set()

    def parts(self) -> list[str]:
        """Return the directory names of the parts, oldest first."""
        return list(self._listing().values())

    def part(self, label: str) -> str | None:
        """Return the directory name of the part for `label`, or None if it does not exist."""
        return self._listing().get(label)

    def size(self, parts: Sequence[str]) -> int:
        """Return the total size of the given parts in bytes."""
        return sum(
            SharedPath(self.spark, f"{self.path}/{part}").size() for part in parts
        )

    def write_once(
        self,
        label: str,
        build_df: DataFrameBuilder,
        partition_by: str | None = None,
        **options: object,
    ) -> DataFrame:
        """Return the part for `label`, building and writing it only if it does not exist yet."""
        if not re.fullmatch(r"[\w-]+", label):
            raise ValueError(
                f"a label may only hold word characters and dashes, not {label!r}"
            )
        self._kept_listing = parts = self._listing()
        if label not in parts:
            part_number = (
                parse_part_number(next(reversed(parts.values()))) + 1 if parts else 0
            )
            name = f"part={part_number:010d}-{label}"
            rows = build_df().selectExpr(*column_names(self.schema))
            write_atomically(rows, self.path, name, partition_by, **options)
            parts[label] = name
            self._made.add(name)
        return self.read([parts[label]])

    def retire(self, part: str) -> None:
        """Delete a part that is no longer being read, but only if this instance wrote it."""
        if part in self._made:
            del self._kept_listing[part.partition("-")[2]]
            self._made.remove(part)
            SharedPath(self.spark, f"{self.path}/{part}").remove()

    def read(self, parts: Sequence[str] | None = None) -> DataFrame:
        """Read the given parts, or all parts by default."""
        parts = self.parts() if parts is None else parts
        if not parts:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *(f"{self.path}/{p}" for p in parts)
        )

    def latest(self) -> DataFrame:
        """Read the most recent part."""
        return self.read(self.parts()[-1:])

    def _listing(self) -> dict[str, str]:
        if self._kept_listing is not None:
            return self._kept_listing
        names = SharedPath(self.spark, self.path).names("part=")
        return {name.partition("-")[2]: name for name in names}
