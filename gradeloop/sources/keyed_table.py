"""A Parquet table with one row per key, where a micro-batch's cost scales with its key count."""

import math
import time
from collections.abc import Sequence
from functools import reduce
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from gradeloop.functions.sql import with_columns, is_in, alias_expressions
from gradeloop.paths import SharedPath
from gradeloop.scaling.joins import (
    estimate_size_bytes,
    is_broadcastable,
    key_hash_sql,
    prefilter_by_keys,
)
from gradeloop.sources.journal import (
    DataFrameBuilder,
    Journal,
    generate_label,
    parse_part_number,
)
from gradeloop.sources.tables import Table

_SNAPSHOT, _FOLDED = "-snapshot", "-folds-from-"
# Part numbers are zero-padded, so file paths sort in write order.
_FILE_PATH_EXPR = "_metadata.file_path AS written"
# Approximate costs of opening a part and of looking up one key, in equivalent bytes read.
_OPEN_COST, _KEY_COST = 4 << 20, 32 << 10
_SMALL_PAGE_OPTIONS = {
    "parquet.page.row.count.limit": 64,
    "parquet.enable.dictionary": False,
}
# Parquet checks individual values against its page index only for IN lists of up to ten values.
_KEYS_PER_LIST = 10
_KEYS_PER_SCAN = 250
_MOST_LISTED_KEYS = 10_000


def _chunk(values: Sequence, size: int) -> list[Sequence]:
    return [values[start : start + size] for start in range(0, len(values), size)]


def _bucket_sql(num_buckets: int) -> str:
    """Return SQL for the bucket name of `key_hash`, given `num_buckets` equal hash ranges."""
    bucket_index = f"shiftright(shiftrightunsigned(key_hash, 32) * {num_buckets:d}, 32)"
    return f"concat({bucket_index}, '-of-{num_buckets:d}')"


class KeyedTable:
    """A merge-on-read table, stored as a journal of full snapshots and deltas of changed rows.

    Every part is sorted by a hash of the key, or of its `found_by` subset, and snapshots are also
    partitioned into buckets by that hash. Lookups push bucket and hash predicates down to the
    scan, so only the matching files and pages are read.

    Every `compact_every` writes, recent deltas are compacted into one part or, once they are large
    relative to the table, into a new snapshot. Superseded parts written by this instance are
    deleted after `retain_s` seconds, giving active readers time to finish. Rows whose latest
    version fails the `keep` predicate are treated as deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        directory: str,
        table: Table,
        keys: Sequence[str],
        *,
        found_by: Sequence[str] | None = None,
        keep: str = "true",
        compact_every: int = 24,
        bucket_bytes: int = 32 << 20,
        retain_s: float = 3600.0,
    ):
        self.spark = spark
        self.table = table
        self.keys = list(keys)
        self.found_by = list(found_by or keys)
        self.keep = keep
        self.compact_every = compact_every
        self.bucket_bytes = bucket_bytes
        self.retain_s = retain_s
        schema = f"{table.schema}, key_hash bigint, bucket string"
        self.journal = Journal(spark, f"{directory}/{table.name}", schema)
        self._opened: tuple[list[str], DataFrame, int] | None = None
        self._replaced_at: dict[str, float] = {}

    def exists(self) -> bool:
        return bool(self.journal.parts())

    def create(self, df: DataFrame) -> None:
        """Initialize the table from `df` if it does not exist."""
        if not self.exists():
            self.replace("initial", lambda: df)

    def replace(self, label: str, build_df: DataFrameBuilder) -> DataFrame:
        """Overwrite the table with the rows from `build_df`, once per label, and return them."""

        def build_snapshot() -> DataFrame:
            df = self._with_hash(build_df())
            max_buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            num_buckets = min(
                estimate_size_bytes(df) // self.bucket_bytes + 1, max_buckets
            )
            bucketed_df = with_columns(df, bucket=_bucket_sql(num_buckets)).repartition(
                num_buckets, "bucket"
            )
            return bucketed_df.sortWithinPartitions("bucket", "key_hash")

        self._retire_replaced()
        snapshot_df = self.journal.write_once(
            label + _SNAPSHOT, build_snapshot, "bucket", **_SMALL_PAGE_OPTIONS
        )
        return self.table.from_stored(snapshot_df)

    def merge(self, label: str, build_df: DataFrameBuilder) -> DataFrame:
        """Upsert the rows from `build_df` by key, once per label, and return them."""
        delta_df = self._write_changes(label, build_df)
        snapshot, deltas = self._current_parts()
        if sum(_FOLDED not in part for part in deltas) >= self.compact_every:
            self._retire_replaced()
            self._compact(snapshot, deltas)
        return delta_df

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Return all current rows, or a superset of those matching `near` on `found_by`."""
        snapshot, deltas = self._current_parts()
        df = self._fetch(*self._open(snapshot), near)
        if deltas:
            delta_df = self._fetch(self.journal.read(deltas), 0, near, _FILE_PATH_EXPR)
            latest_df = (
                self._newest(delta_df) if len(deltas) > 1 else delta_df.drop("written")
            )
            df = df.join(latest_df, self.keys, "left_anti").unionByName(latest_df)
        return df.filter(self.keep).selectExpr(*self.table.columns)

    def matching(self, df: DataFrame) -> DataFrame:
        """Return only the current rows that match `df` on the `found_by` columns."""
        lookup_keys_df = df.selectExpr(*self.found_by).distinct()
        return self.read(near=df).join(lookup_keys_df, self.found_by, "left_semi")

    def versions(self) -> DataFrame:
        """Return current and recently superseded rows, skipping deduplication to avoid a shuffle."""
        snapshot, deltas = self._current_parts()
        return self.table.from_stored(
            self._open(snapshot)[0].union(self.journal.read(deltas))
        )

    def _with_hash(self, df: DataFrame) -> DataFrame:
        return self.table.to_stored(df, f"{key_hash_sql(self.found_by)} AS key_hash")

    def _write_changes(self, label: str, build_df: DataFrameBuilder) -> DataFrame:
        def build_delta() -> DataFrame:
            df = with_columns(self._with_hash(build_df()), bucket="string(NULL)")
            return df.sortWithinPartitions("key_hash")

        return self.table.from_stored(
            self.journal.write_once(label, build_delta, **_SMALL_PAGE_OPTIONS)
        )

    def _open(self, snapshot: list[str]) -> tuple[DataFrame, int]:
        """Return a snapshot's DataFrame and bucket count, cached so files are listed only once."""
        cached = self._opened
        if cached is None or cached[0] != snapshot:
            paths = (
                SharedPath(self.spark, f"{self.journal.path}/{part}")
                for part in snapshot
            )
            bucket_dirs = [name for path in paths for name in path.names("bucket=")]
            num_buckets = int(bucket_dirs[0].rpartition("-")[2]) if bucket_dirs else 0
            self._opened = cached = snapshot, self.journal.read(snapshot), num_buckets
        return cached[1:]

    def _fetch(
        self,
        stored_df: DataFrame,
        num_buckets: int,
        near: DataFrame | None,
        *extra_exprs: str,
    ) -> DataFrame:
        """Return stored rows, pruning files and pages to the keys in `near` if that is cheaper."""
        if near is None or is_broadcastable(stored_df):
            return self.table.from_stored(stored_df, *extra_exprs)
        hashes_df = near.selectExpr(
            f"{key_hash_sql(self.found_by)} AS key_hash"
        ).distinct()
        max_keys = min(estimate_size_bytes(stored_df) // _KEY_COST, _MOST_LISTED_KEYS)
        locations = sorted(
            hashes_df.selectExpr(_bucket_sql(num_buckets or 1), "key_hash").take(
                max_keys + 1
            )
        )
        if len(locations) > max_keys:
            return prefilter_by_keys(
                self.table.from_stored(stored_df, *extra_exprs), near, self.found_by
            )

        def scan_locations(batch: Sequence[tuple[str, int]]) -> DataFrame:
            hash_chunks = _chunk([location[1] for location in batch], _KEYS_PER_LIST)
            hash_filter = " OR ".join(is_in("key_hash", chunk) for chunk in hash_chunks)
            bucket_filter = (
                is_in("bucket", {location[0] for location in batch})
                if num_buckets
                else "true"
            )
            return stored_df.filter(bucket_filter).filter(hash_filter)

        # Rows written without a hash could match any key, so they are always included.
        scans = [stored_df.filter("bucket IS NULL AND key_hash IS NULL")]
        scans += map(scan_locations, _chunk(locations, _KEYS_PER_SCAN))
        return reduce(
            DataFrame.union, (self.table.from_stored(df, *extra_exprs) for df in scans)
        )

    def _current_parts(self) -> tuple[list[str], list[str]]:
        """Return the latest snapshot, if any, and the later deltas that are not superseded."""
        deltas, compacted_from = [], math.inf
        for part in reversed(self.journal.parts()):
            if part.endswith(_SNAPSHOT):
                return [part], deltas[::-1]
            if parse_part_number(part) < compacted_from:
                deltas.append(part)
                compacted_from = (
                    int(part.rpartition(_FOLDED)[2])
                    if _FOLDED in part
                    else compacted_from
                )
        return [], deltas[::-1]

    def _compact(self, snapshot: list[str], deltas: list[str]) -> None:
        sizes = [self.journal.size([part]) for part in deltas]
        if 4 * (sum(sizes) + _OPEN_COST) >= self.journal.size(snapshot):
            self.replace(generate_label(), self.read)
            return
        # Include compacted parts up to twice the newer data's size, for O(log n) rewrites per row.
        start_index = sum(_FOLDED in part for part in deltas)
        while start_index and sizes[start_index - 1] <= 2 * sum(sizes[start_index:]):
            start_index -= 1
        recent_df = self.table.from_stored(
            self.journal.read(deltas[start_index:]), _FILE_PATH_EXPR
        )
        compacted_from = parse_part_number([*snapshot, *deltas[:start_index]][-1]) + 1
        self._write_changes(
            f"{generate_label()}{_FOLDED}{compacted_from}",
            lambda: self._newest(recent_df),
        )

    def _retire_replaced(self) -> None:
        now = time.monotonic()
        active_parts = set(chain(*self._current_parts()))
        superseded_parts = (
            part for part in self.journal.parts() if part not in active_parts
        )
        self._replaced_at = {
            part: self._replaced_at.get(part, now) for part in superseded_parts
        }
        for part, replaced_at in self._replaced_at.items():
            if now - replaced_at >= self.retain_s:
                self.journal.retire(part)

    def _newest(self, delta_df: DataFrame) -> DataFrame:
        latest_version = f"max_by(struct({', '.join(self.table.columns)}), written)"
        return (
            delta_df.groupBy(*self.keys)
            .agg(*alias_expressions(version=latest_version))
            .select("version.*")
        )
