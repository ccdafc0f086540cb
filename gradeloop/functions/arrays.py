"""Column expressions for vectors and sorted arrays."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit, sqrt, try_divide


def dot(left: str, right: str) -> Column:
    """Return the dot product of two arrays of doubles."""
    products = f"zip_with({left}, {right}, (x, y) -> x * y)"
    return expr(f"aggregate({products}, 0D, (total, product) -> total + product)")


def squared_norm(vector: str) -> Column:
    """Return the squared L2 norm of an array of doubles."""
    return expr(f"aggregate({vector}, 0D, (total, x) -> total + x * x)")


def cosine_similarity(left: str, right: str) -> Column:
    """Return the cosine similarity of two arrays of doubles, or 0 if either is the zero vector."""
    norm_product = sqrt(squared_norm(left) * squared_norm(right))
    return coalesce(try_divide(dot(left, right), norm_product), lit(0.0))


def marks_reached(
    boundaries: Sequence[Sequence[int]], sort_key: Sequence[str]
) -> Column:
    """Count the sorted `boundaries` less than or equal to a row's `sort_key`, using binary search.

    Boundaries and the sort key are integer tuples, compared lexicographically.
    """
    if not boundaries:
        return lit(0)
    boundaries_sql = f"from_json('{json.dumps(boundaries)}', 'array<array<bigint>>')"
    key_sql = ", ".join(f"CAST({column} AS BIGINT)" for column in sort_key)
    steps = ", ".join(
        str(1 << bit) for bit in reversed(range(len(boundaries).bit_length()))
    )
    search_sql = f"""aggregate(array({steps}), 0, (reached, step) ->
        IF(get({boundaries_sql}, reached + step - 1) <= here, reached + step, reached))"""
    # The outer lambda evaluates the sort key once per row instead of at every search step.
    return expr(f"transform(array(array({key_sql})), here -> {search_sql})[0]")
