"""DataFrame helpers shared by the operators."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from gradeloop.functions.sql import quote_identifier, unique_column_name

_SLICE_BYTES = 1 << 20


def quoted_col(name: str) -> Column:
    """Return the column with exactly this name, even if it contains dots or backticks."""
    return col(quote_identifier(name))


def sanitize_text(name: str) -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(quoted_col(name).cast("string"), lit("")))


def expand_struct(
    df: DataFrame, struct_col: Column, field_names: Sequence[str]
) -> DataFrame:
    """Add the named fields of `struct_col` as columns, evaluating the struct only once."""
    temp_name = unique_column_name(df, "values")
    fields = {name: col(temp_name)[name] for name in field_names}
    return df.withColumn(temp_name, struct_col).withColumns(fields).drop(temp_name)


def add_computed_columns(
    df: DataFrame,
    inputs: Sequence[Column],
    schema: str,
    make_row_fn: Callable[[], Callable],
) -> DataFrame:
    """Add the columns of `schema`, computed from `inputs` in one Arrow pass without a shuffle.

    Each task calls `make_row_fn` once to get a function that maps a row's inputs to a tuple of
    outputs. Only about a megabyte of a batch is converted to Python objects at a time.
    """
    output_schema = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(output_schema)

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        row_fn = make_row_fn()
        for batch in batches:
            slice_rows = max(1, len(batch) * _SLICE_BYTES // max(batch.nbytes, 1))
            for offset in range(0, len(batch), slice_rows):
                values = [
                    field.to_pylist()
                    for field in batch.slice(offset, slice_rows).flatten()
                ]
                yield pa.array(list(map(row_fn, *values)), arrow_type)

    # Mark the UDF nondeterministic so the optimizer does not copy it into every filter on its result.
    compute_udf = arrow_udf(compute, output_schema).asNondeterministic()
    input_struct = struct(
        *(column.alias(f"input_{i}") for i, column in enumerate(inputs))
    )
    return expand_struct(df, compute_udf(input_struct), output_schema.names)


def hash_uniform(*columns: Column) -> Column:
    """Hash `columns` to a deterministic pseudo-random number in the open interval (0, 1)."""
    return (shiftrightunsigned(xxhash64(*columns), 12) + 0.5) / float(1 << 52)


def bounded_sample(
    df: DataFrame, key: Column, max_rows: int, row_count: int | None = None
) -> DataFrame:
    """Sample at most `max_rows` of the `row_count` rows, selected and ordered by a hash of `key`.

    Rows are prefiltered so that the task applying the limit sees about `max_rows` rows regardless
    of the number of partitions.
    """
    row_count = df.count() if row_count is None else row_count
    key_hash = hash_uniform(key)
    return (
        df.where(key_hash <= (1.2 * max_rows + 50) / max(row_count, 1))
        .orderBy(key_hash)
        .limit(max_rows)
    )
