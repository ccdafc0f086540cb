"""Tests for the I/O cost of small batches on a large keyed table, compaction and part retention."""

import re
from pathlib import Path

import pytest

from gradeloop.sources.keyed_table import KeyedTable
from gradeloop.sources.tables import Table
from tests.comparing import collect_rows
from tests.settings import configured

TEST_TABLE = Table("values", "key string, value string")
ROWS = 60_000
NO_BROADCAST_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


def create_keyed_table(spark, out_dir: str, **options) -> KeyedTable:
    table = KeyedTable(
        spark, out_dir, TEST_TABLE, ["key"], bucket_bytes=1 << 16, **options
    )
    payload_expr = " || ".join(f"sha2(string(id + {n}e9), 512)" for n in range(3))
    table.create(
        spark.range(ROWS).selectExpr("string(id) AS key", f"{payload_expr} AS value")
    )
    return table


def make_changes_df(spark, keys, value: str = "new"):
    return spark.sql(
        f"SELECT explode(array{(*map(str, keys), '-')}) AS key, '{value}' AS value"
    )


def count_scanned_rows(df) -> int:
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [leaves.apply(n) for n in range(leaves.size())]
    return sum(
        s.metrics().apply("numOutputRows").value()
        for s in scans
        if "parq" in s.nodeName()
    )


def test_lookup_prunes_buckets_and_parquet_pages_by_key(spark, out, capsys):
    table = create_keyed_table(spark, out)
    with configured(spark, NO_BROADCAST_SETTINGS):
        table.read(near=make_changes_df(spark, [7, 8, 9])).explain()
        assert re.search(
            r"PartitionFilters: \[bucket#\d+ IN \(\d-of-8", capsys.readouterr().out
        )
        assert (
            99
            <= count_scanned_rows(table.read(near=make_changes_df(spark, range(99))))
            <= 100 * 64
        )
        for count in (300, 2000):
            actual = collect_rows(
                table.matching(make_changes_df(spark, range(0, count * 7, 7))),
                "int(key)",
            )
            assert sorted(actual) == [(key,) for key in range(0, count * 7, 7)]
        assert table.matching(make_changes_df(spark, [1]).limit(0)).isEmpty()


@pytest.mark.parametrize("retain_s, most_parts", [(0, 7), (3600, 17)])
def test_compacts_changes_without_rewriting_snapshot(spark, out, retain_s, most_parts):
    create_keyed_table(spark, out)
    table = create_keyed_table(spark, out, compact_every=2, retain_s=retain_s)
    expected = {}
    for step in range(11):
        keys = [step, step + 1, 0, ROWS + step % 3][step < 1 :]
        table.merge(
            f"step-{step}",
            lambda keys=keys, step=step: make_changes_df(spark, keys, f"v{step}"),
        )
        expected |= dict.fromkeys([*map(str, keys), "-"], f"v{step}")
    with configured(spark, NO_BROADCAST_SETTINGS):
        for reader in (table, create_keyed_table(spark, out)):
            assert (
                dict(collect_rows(reader.matching(make_changes_df(spark, expected))))
                == expected
            )
    assert table.read().count() == ROWS + 4
    parts = [part.name for part in Path(out, TEST_TABLE.name).glob("part=*")]
    assert sum(part.endswith("snapshot") for part in parts) == 1
    assert len(parts) <= most_parts and (len(parts) == most_parts or not retain_s)


def test_lookup_finds_rows_written_without_key_hash(spark, out):
    make_changes_df(spark, [1, 2]).write.parquet(
        f"{out}/values/part=0000000000-initial-snapshot"
    )
    table = KeyedTable(spark, out, TEST_TABLE, ["key"])
    with configured(
        spark,
        NO_BROADCAST_SETTINGS | {"spark.sql.sources.fileCompressionFactor": "1000"},
    ):
        assert sorted(
            collect_rows(table.matching(make_changes_df(spark, [2])), "key")
        ) == [("-",), ("2",)]


def test_cleanup_deletes_only_superseded_snapshots_from_current_run(spark, out):
    KeyedTable(spark, out, TEST_TABLE, ["key"]).create(make_changes_df(spark, [0]))
    table = KeyedTable(spark, out, TEST_TABLE, ["key"], retain_s=0)
    for label in "abc":
        table.replace(label, lambda: make_changes_df(spark, [1]))
    parts = sorted(Path(out, TEST_TABLE.name).glob("part=*"))
    assert [part.name.split("-")[1] for part in parts] == ["initial", "b", "c"]
