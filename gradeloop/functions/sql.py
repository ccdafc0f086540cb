"""Helpers for defining columns as Spark SQL expressions.

A SQL expression of any size is sent to the JVM in a single call, whereas each `Column` operator
needs several. That overhead matters for plans that are rebuilt for each micro-batch.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def literal(value: str | float) -> str:
    """Return the SQL literal for a string, integer or double."""
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return f"{value}D" if isinstance(value, float) else str(int(value))


def quote_identifier(name: str) -> str:
    """Quote a column name for use in SQL, even if it contains dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def unique_column_name(rows: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in `rows`."""
    existing_names = {name.lower() for name in rows.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def is_in(column: str, values: Iterable[str | int]) -> str:
    """Return a SQL `IN` predicate for `column`, or `false` if `values` is empty."""
    values_sql = ", ".join(map(literal, values))
    return f"{column} IN ({values_sql})" if values_sql else "false"


def alias_expressions(**expressions: str) -> list[Column]:
    """Convert `name="expression"` pairs to aliased columns for `select` or `agg`."""
    return [
        F.expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def with_columns(rows: DataFrame, /, **columns: str | Column) -> DataFrame:
    """Add or replace columns, each given as a SQL expression or a `Column` over `rows`."""
    return rows.withColumns(
        {
            name: F.expr(expr) if isinstance(expr, str) else expr
            for name, expr in columns.items()
        }
    )


def column_names(schema: str) -> list[str]:
    """Return the column names in a flat DDL schema such as `id bigint, text string`."""
    return [column.split()[0] for column in schema.split(",")]


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return spark.sql(f"SELECT inline(CAST(NULL AS ARRAY<STRUCT<{schema}>>)) LIMIT 0")
