"""Running totals, row numbers and top-N queries that avoid single-task sorts of a table or group.

A plain window function sorts each window partition in a single task. That does not scale to a
global ordering, or to a skewed key such as a question that holds a large share of all rows.
"""

from bisect import bisect_right
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, when

from gradeloop.functions.arrays import marks_reached
from gradeloop.functions.sql import with_columns, is_in, alias_expressions
from gradeloop.workspace import materialize

# SQL templates that combine the total of preceding blocks with the running total within a block.
_COMBINE_TEMPLATES = {
    "sum": "coalesce({}, 0) + coalesce({}, 0)",
    "max": "greatest({}, {})",
    "min": "least({}, {})",
}
_SAMPLES_PER_BLOCK = 24
_TOP_N_BUCKETS = 256


def get_block_count(rows: DataFrame) -> int:
    """Return the number of blocks needed to fill the shuffle partitions evenly."""
    return 4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _sample_block_boundaries(
    rows: DataFrame, sort_exprs: Sequence[str]
) -> list[tuple[int, ...]]:
    """Return sorted boundaries that range-partition `rows` into blocks of roughly equal size.

    The boundaries come from a fixed-size sample. They affect load balancing, never the result.
    """
    sample_size = _SAMPLES_PER_BLOCK * get_block_count(rows)
    fraction = min(1.0, sample_size / max(rows.count(), 1))
    sample = sorted(
        map(tuple, rows.sample(fraction, seed=0).selectExpr(*sort_exprs).collect())
    )
    step = max(1, len(sample) * _SAMPLES_PER_BLOCK // sample_size)
    return sorted(set(sample[step::step]))


def _window_spec_sql(
    partition_cols: Sequence[str], order: Sequence[str], frame_end: str
) -> str:
    partition_clause = (
        f"PARTITION BY {', '.join(partition_cols)}" if partition_cols else ""
    )
    return f"({partition_clause} ORDER BY {', '.join(order)} ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end})"


def add_running_totals(
    rows: DataFrame,
    order: Sequence[str],
    aggregations: Mapping[str, str],
    *,
    keys: Sequence[str] = (),
    include_own: bool = True,
    stored: bool = False,
) -> DataFrame:
    """Add running totals partitioned by `keys` and sorted by `order`.

    `aggregations` maps new column names to a `sum(...)`, `max(...)` or `min(...)`. A total covers
    the preceding rows and, with `include_own`, the current row; an empty sum is 0. `order` lists
    integer expressions that uniquely identify a row within a key. Keys and order must not be null.

    Rows are range-partitioned by key and order into blocks of roughly equal size, so a hot key
    spans many blocks. Each block runs its own window. Only keys on a block boundary need totals
    carried over from preceding blocks, which limits the broadcast to two rows per block.

    `rows` is read several times, so it is materialized first unless `stored` indicates that it is
    already a plain scan.
    """
    if not stored:
        rows = materialize(rows)
    key_hash = [f"xxhash64({', '.join(keys)})"] if keys else []
    sort_exprs = [*key_hash, *order]
    boundaries = _sample_block_boundaries(rows, sort_exprs)
    is_boundary_key = (
        is_in(key_hash[0], {boundary[0] for boundary in boundaries}) if keys else "true"
    )
    block_id = when(
        F.expr(is_boundary_key), marks_reached(boundaries, sort_exprs)
    ).otherwise(0)
    blocks_df = with_columns(rows, _block=block_id)
    block_keys = [*keys, "_block"]
    agg_funcs = {name: expr.partition("(")[0] for name, expr in aggregations.items()}

    carryover_window = _window_spec_sql(keys, ["_block"], "1 PRECEDING")
    carryover_df = (
        blocks_df.filter(is_boundary_key)
        .groupBy(*block_keys)
        .agg(*alias_expressions(**aggregations))
        .selectExpr(
            *block_keys,
            *(
                f"{agg_funcs[n]}({n}) OVER {carryover_window} AS _{n}"
                for n in aggregations
            ),
        )
    )

    block_window = _window_spec_sql(
        block_keys, order, "CURRENT ROW" if include_own else "1 PRECEDING"
    )
    return (
        blocks_df.selectExpr(
            "*",
            *(f"{expr} OVER {block_window} AS {n}" for n, expr in aggregations.items()),
        )
        .join(broadcast(carryover_df), block_keys, "left")
        .selectExpr(
            *rows.columns,
            *(
                f"{_COMBINE_TEMPLATES[agg_funcs[n]].format(f'_{n}', n)} AS {n}"
                for n in aggregations
            ),
        )
    )


def add_row_numbers(
    rows: DataFrame,
    order: Sequence[str],
    output_col: str,
    *,
    first: int = 1,
    stored: bool = False,
) -> DataFrame:
    """Add consecutive global row numbers as `output_col`, sorted by `order`, starting at `first`."""
    numbered_df = add_running_totals(rows, order, {output_col: "sum(1)"}, stored=stored)
    return with_columns(numbered_df, **{output_col: f"{output_col} + {first - 1:d}L"})


class PositionIndex:
    """Looks up materialized rows by zero-based position, ordered by a unique integer column.

    Per-block row counts are computed from that column alone. Row numbers are then assigned only
    in blocks that contain a requested position.
    """

    def __init__(self, rows: DataFrame, order: str):
        self._rows = rows
        self._order = order
        self._cuts = _sample_block_boundaries(rows, [order])
        self._block = marks_reached(self._cuts, [order]).alias("_block")
        counts = dict(rows.groupBy(self._block).count().collect())
        block_sizes = (
            counts.get(block_id, 0) for block_id in range(len(self._cuts) + 1)
        )
        *self._starts, self.total = accumulate(block_sizes, initial=0)

    def between(self, start: int, end: int, position_col: str) -> DataFrame:
        """Return the rows at positions in [`start`, `end`), with the position in `position_col`."""
        first_block, last_block = (
            bisect_right(self._starts, pos) - 1 for pos in (start, max(start, end - 1))
        )
        pruned_df = self._rows
        if first_block > 0:
            pruned_df = pruned_df.filter(
                col(self._order) >= self._cuts[first_block - 1][0]
            )
        if last_block < len(self._cuts):
            pruned_df = pruned_df.filter(col(self._order) < self._cuts[last_block][0])
        return self._numbered(pruned_df, position_col).filter(
            f"{position_col} >= {start:d} AND {position_col} < {end:d}"
        )

    def at(self, positions_df: DataFrame, position_col: str) -> DataFrame:
        """Return the rows at the distinct positions listed in `position_col` of `positions_df`."""
        block_expr = marks_reached(
            [(start,) for start in self._starts[1:]], [position_col]
        )
        block_ids = [
            block_id
            for (block_id,) in positions_df.select(block_expr).distinct().collect()
        ]
        ids_df = self._numbered(
            self._rows.select(self._order).filter(self._block.isin(block_ids)),
            position_col,
        )
        return self._rows.join(
            materialize(ids_df.join(positions_df, position_col, "left_semi")),
            self._order,
        )

    def _numbered(self, rows: DataFrame, position_col: str) -> DataFrame:
        block_offsets = f"from_json('{self._starts}', 'array<bigint>')"
        row_number = f"row_number() OVER (PARTITION BY _block ORDER BY {self._order})"
        position_expr = f"{block_offsets}[_block] + {row_number} - 1 AS {position_col}"
        return rows.select("*", self._block).selectExpr(*rows.columns, position_expr)


def top_n_rows(
    rows: DataFrame, order: Sequence[str], n: int, *, ascending: bool
) -> DataFrame:
    """Return the first `n` rows of a materialized table, sorted by the `order` columns.

    The cutoff is computed from the first sort column alone. Filtering on it lets the scan skip
    row groups beyond the cutoff instead of reading every text value to return a few rows.
    """
    sort_col = order[0]
    top_values_df = (
        rows.select(sort_col).orderBy(sort_col, ascending=ascending).limit(n)
    )
    if ascending:
        within_cutoff = col(sort_col) <= top_values_df.agg(F.max(sort_col)).scalar()
    else:
        within_cutoff = col(sort_col) >= top_values_df.agg(F.min(sort_col)).scalar()
    return rows.filter(within_cutoff).orderBy(*order, ascending=ascending).limit(n)


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    n: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first `n` rows per group by `order`, with a one-based rank in `rank_col`.

    Input partitions are assigned to buckets that are ranked separately first, so the final ranking
    task for a group receives a bounded number of rows regardless of the input partition count.
    """

    def filter_top_n(
        candidates_df: DataFrame, partition_cols: Sequence[str]
    ) -> DataFrame:
        window = f"PARTITION BY {', '.join(partition_cols)} ORDER BY {', '.join(order)}"
        ranked_df = with_columns(
            candidates_df, **{rank_col: f"row_number() OVER ({window})"}
        )
        return ranked_df.filter(f"{rank_col} <= {n:d}")

    bucketed_df = with_columns(
        rows, _shortlist=f"spark_partition_id() % {_TOP_N_BUCKETS}"
    )
    return filter_top_n(
        filter_top_n(bucketed_df, [*keys, "_shortlist"]).drop("_shortlist"), keys
    )
