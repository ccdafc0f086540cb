"""Row slicing and deterministic sampling.

Sampling uses hashes of the seed and the row instead of a random number generator, so a seed gives
the same sample however the input is ordered, partitioned or recomputed.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gradeloop.functions.sql import with_columns, is_in, literal
from gradeloop.functions.text import truncate_text
from gradeloop.scaling.joins import lookup_join
from gradeloop.scaling.ordering import PositionIndex, top_n_rows, top_n_per_group
from gradeloop.settings import CLASS_CAP, CLASSES, SEED
from gradeloop.workspace import materialize

# Each candidate is accepted with probability above ln 2, so P(all are rejected) is below 1e-32.
_ZIPF_CANDIDATES = 64


def _random_sort_key(id_expr: str, seed: int) -> str:
    """Return a SQL expression for a seeded pseudorandom sort key."""
    return f"md5(concat('{seed:d}:', {id_expr}))"


def stratified_sample(
    df: DataFrame,
    id_expr: str,
    *,
    classes: Sequence[int] = CLASSES,
    cap: int = CLASS_CAP,
    seed: int = SEED,
    tie_break: str | None = None,
) -> DataFrame:
    """Sample exactly min(n, `cap`) of the n rows of each class, numbered from 1 in `draw_no`.

    Selects the rows with the smallest MD5 of the seed and `id_expr`.
    """
    order_by = ["_draw", tie_break or id_expr]
    candidates = with_columns(
        df.filter(is_in("class_id", classes)), _draw=_random_sort_key(id_expr, seed)
    )
    return top_n_per_group(candidates, ["class_id"], order_by, cap, "draw_no").drop(
        "_draw"
    )


def uniform_sample(
    df: DataFrame, id_expr: str, size: int, seed: int = SEED
) -> DataFrame:
    """Sample `size` rows of a materialized DataFrame without replacement, or all if it has fewer.

    Selects the rows with the smallest MD5 of the seed and `id_expr`, which must be unique. Only
    hashes below a cutoff are sorted, and the cutoff is raised if it leaves too few rows.
    """
    hashed = with_columns(df, _draw=_random_sort_key(id_expr, seed))
    fraction = 2 * max(size, 1) / max(df.count(), 1)
    while True:
        candidates = (
            hashed
            if fraction >= 1
            else hashed.filter(f"_draw < '{int(fraction * 2**64):016x}'")
        )
        sample = materialize(
            candidates.orderBy("_draw", id_expr).limit(size).drop("_draw")
        )
        if fraction >= 1 or sample.count() == size:
            return sample
        fraction *= 4


def zipf_sample(
    df: DataFrame, order_by: str, size: int, exponent: float, seed: int = SEED
) -> DataFrame:
    """Sample materialized rows with replacement, weighting the k-th row by k ** -`exponent`.

    Rows are ranked by `order_by`, and ranks beyond the row count are clamped to the last row.
    Adds a 1-based `draw_no` and a 0-based `row_no`.
    Ranks come from the rejection method in Devroye, Non-Uniform Random Variate Generation (1986),
    chapter X.6, which needs no table of weights.
    """
    if exponent <= 1:
        raise ValueError("the exponent must be above 1")
    shape = literal(float(exponent) - 1)

    def uniform_expr(stream_id: int) -> str:
        bits = f"shiftrightunsigned(xxhash64({seed:d}L, id, try_no, {stream_id}), 11)"
        return f"(({bits} + 1) / pow(2, 53))"

    def weight_expr(rank: str) -> str:
        return f"({rank} * -expm1(-{shape} * log1p(1 / {rank})))"

    proposal = f"least(pow({uniform_expr(0)}, -1 / {shape}), 1e18)"
    rank = f"""filter(
        transform(sequence(0, {_ZIPF_CANDIDATES - 1}), try_no -> floor({proposal})),
        (rank, try_no) -> {uniform_expr(1)} * {weight_expr("rank")} <= {weight_expr("1")})[0]"""
    index = PositionIndex(df, order_by)
    draws = df.sparkSession.range(1, size + 1).selectExpr(
        "CAST(id AS INT) AS draw_no", f"least({rank}, {index.total}) - 1 AS row_no"
    )
    return lookup_join(
        draws, materialize(index.at(draws, "row_no")), ["row_no"], "inner"
    )


def slice_rows(
    df: DataFrame, order_by: str, start: int = 0, limit: int | None = None
) -> DataFrame:
    """Add a 0-based `row_no` to materialized rows, skip `start` of them and keep up to `limit`."""
    if start < 0 or (limit or 0) < 0:
        raise ValueError("start and limit must not be negative")
    index = PositionIndex(df, order_by)
    return index.between(
        start, index.total if limit is None else start + limit, "row_no"
    )


def preview(
    pairs: DataFrame, order_by: str, count: int = 3, width: int = 200
) -> DataFrame:
    """Return the first `count` pairs with question and answer truncated to `width`."""
    return with_columns(
        top_n_rows(pairs, [order_by], count, ascending=True),
        question=truncate_text("question", width),
        reference_answer=truncate_text("reference_answer", width),
    )
