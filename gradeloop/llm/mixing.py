"""Mixes sources to target weights by Pareto order sampling (Rosén, 1997).

Every document is first repeated once for each whole copy of its source that fits in the target.
The remainder is sampled without replacement, with inclusion probabilities that grow with document
size. Documents are ranked by the ratio of random odds to inclusion odds and selected in that order.
The sample size is fixed in advance, in the unit of the target (words or tokens).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    greatest,
    lit,
    ln,
    log1p,
    log2,
    nanvl,
    sequence,
    struct,
    try_divide,
    when,
)

from gradeloop.functions.sql import unique_column_name
from gradeloop.llm.frames import quoted_col, hash_uniform
from gradeloop.scaling.joins import lookup_join
from gradeloop.scaling.ordering import add_running_totals
from gradeloop.workspace import materialize

_RANK_RESOLUTION = float(1 << 52)
# Size buckets per doubling; bucketing limits each source to a few hundred distinct sizes.
_SIZE_STEPS = 8
_CERTAIN_INCLUSION_RANK = -(1 << 62)


def _add_water_filling_level(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the `level` at which `least(cap, level * weight)` sums to `budget` within each key.

    Rows saturate in order of `cap / weight`. Each row yields a candidate level by assuming that all
    preceding rows are saturated. A wrong assumption underestimates the level, so the maximum
    candidate is the solution.
    """
    key_window = Window.partitionBy(*keys)
    ordered_window = key_window.orderBy(try_divide("cap", "weight").asc_nulls_last())
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    saturated_cap, saturated_weight = (
        coalesce(F.sum(name).over(preceding_window), lit(0))
        for name in ("cap", "weight")
    )
    level = try_divide(
        col("budget") - saturated_cap,
        F.sum("weight").over(key_window) - saturated_weight,
    )
    candidates = df.withColumn("level", when(col("weight") > 0, level))
    return candidates.withColumn(
        "level", coalesce(F.max("level").over(key_window), lit(0.0))
    )


def _pareto_rank(draw: Column, inclusion_prob: Column) -> Column:
    """Return log(random odds / inclusion odds) as a long; rows with probability >= 1 rank first."""
    log_odds = ln(draw) - log1p(-draw) - ln(inclusion_prob) + log1p(-inclusion_prob)
    return when(inclusion_prob >= 1, _CERTAIN_INCLUSION_RANK).otherwise(
        floor(log_odds * _RANK_RESOLUTION)
    )


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, share: float, max_copies: float
) -> DataFrame:
    """Return each source's size and target, with the target split into whole copies and a remainder."""
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    source_limits = source_sizes.join(weights, "source", "left").select(
        "source",
        "source_size",
        greatest(nanvl("weight", lit(0.0)), lit(0.0)).alias("weight"),
        (col("source_size") * float(max_copies)).alias("cap"),
        (F.sum("source_size").over(Window.partitionBy()) * float(share)).alias(
            "budget"
        ),
    )
    return _add_water_filling_level(source_limits, []).selectExpr(
        "source",
        "source_size",
        "least(cap, level * weight) AS target",
        "coalesce(floor(try_divide(target, source_size)), 0) AS whole_copies",
        "target - whole_copies * source_size AS budget",
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    *,
    share: float = 1.0,
    max_copies: int = 2,
    size_power: float = 1.0,
    seed: int = 0,
    id_column: str = "doc_id",
    source_column: str = "source",
    size_column: str = "size",
) -> DataFrame:
    """Add each row's `copies`, their total size `taken`, and its `source_size` and `target`.

    A budget of `share` times the corpus size is split across sources by the `weight` column of
    `weights`. Each target is capped at `max_copies` times the source size, and the excess is
    redistributed. Each source ends up within half a document of its target. Inclusion probabilities
    scale with size to the power `size_power`, so 0 samples short and long documents equally.

    Null is treated as a regular source. A source with a missing or negative weight is not sampled,
    and duplicate weights are summed. Null or negative sizes count as 0; such rows get only the
    whole copies. Random draws depend only on seed, id and size, so results are deterministic, and
    rows that match on those are selected or skipped together. Existing columns with the same names
    are overwritten.

    Only id, source and size are shuffled, in blocks that split up large sources. This yields one
    cutoff rank per source, which is joined back to the rows in a second scan.
    """
    join_key = unique_column_name(docs, "source")
    plan_column = unique_column_name(docs, "plan")
    # Wrap the source in a struct to make joins null-safe.
    source = struct(quoted_col(source_column).alias("name"))
    size = greatest(quoted_col(size_column).cast("long"), lit(0))
    draw = hash_uniform(lit(seed), quoted_col(id_column), size)
    size_measure = F.pow(
        2.0, F.round(log2(size) * _SIZE_STEPS) * (size_power / _SIZE_STEPS)
    )

    projection = {"source": source, "size": size, "draw": draw, "measure": size_measure}
    doc_sizes = materialize(
        docs.select(*(value.alias(name) for name, value in projection.items()))
    )
    total_weight = F.sum(col("weight").cast("double")).alias("weight")
    weights = weights.groupBy(source.alias("source")).agg(total_weight)
    targets = _compute_source_targets(doc_sizes, weights, share, max_copies)

    doc_sizes = doc_sizes.filter("size > 0")
    size_buckets = doc_sizes.groupBy("source", "measure").agg(
        F.sum("size").alias("cap"), (F.sum("size") * col("measure")).alias("weight")
    )
    levels = _add_water_filling_level(
        targets.join(size_buckets, "source", "left"), ["source"]
    )
    targets = materialize(levels.select(*targets.columns, "level").distinct())

    rank = _pareto_rank(col("draw"), col("level") * col("measure")).alias("rank")
    ranked = lookup_join(doc_sizes, targets.filter("budget > 0"), ["source"], "inner")
    ranked = ranked.groupBy("source", "budget", rank).agg(F.sum("size").alias("size"))
    ranked = add_running_totals(
        ranked, ["rank"], {"so_far": "sum(size)"}, keys=["source"]
    )
    selected = ranked.filter("so_far - size / 2 <= budget")
    cutoffs = selected.groupBy("source").agg(F.max("rank").alias("last_rank"))
    plans = targets.join(cutoffs, "source", "left")
    plans = materialize(
        plans.select(col("source").alias(join_key), struct("*").alias(plan_column))
    )

    plan = col(plan_column)
    is_sampled = (size > 0) & (
        _pareto_rank(draw, plan["level"] * size_measure) <= plan["last_rank"]
    )
    copies = plan["whole_copies"] + when(is_sampled, 1).otherwise(0)
    output_columns = {
        "source_size": plan["source_size"],
        "target": plan["target"],
        "copies": copies,
        "taken": copies * size,
    }
    return (
        lookup_join(docs.withColumn(join_key, source), plans, [join_key])
        .withColumns(output_columns)
        .drop(join_key, plan_column)
    )


def explode_copies(mixed_docs: DataFrame) -> DataFrame:
    """Repeat each row of the `mix_sources` output `copies` times, with a zero-based `copy` index."""
    selected = mixed_docs.filter("copies > 0")
    return selected.withColumn("copy", explode(sequence(lit(0), col("copies") - 1)))
