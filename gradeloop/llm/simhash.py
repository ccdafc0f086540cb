"""Near-duplicate document detection using SimHash (Charikar, 2002) over word shingles."""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, to_json, xxhash64

from gradeloop.functions.sql import unique_column_name
from gradeloop.llm.components import assign_component_ids
from gradeloop.llm.frames import add_computed_columns, quoted_col, sanitize_text
from gradeloop.llm.gray_index import link_similar_fingerprints
from gradeloop.llm.words import shingle_hashes
from gradeloop.scaling.joins import lookup_join
from gradeloop.workspace import materialize

_SHINGLE_BATCH_SIZE = (1 << 16) - 1


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    hashes = shingle_hashes(text, shingle_words)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def add_fingerprints(
    docs: DataFrame, *, text_column: str = "text", shingle_words: int = 3
) -> DataFrame:
    """Add `fingerprint`, a long with the bits that are set in over half of the XXH64 shingle hashes.

    ASCII letters are lower-cased, words are split on ASCII whitespace, and every occurrence of a
    shingle counts. A text with fewer than `shingle_words` words is a single shingle; a null text or
    one without words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    return add_computed_columns(
        docs,
        [sanitize_text(text_column).cast("binary")],
        "fingerprint long",
        lambda: lambda text: (_compute_simhash(text, shingle_words),),
    )


def cluster_near_duplicates(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 3,
    max_distance: int = 2,
    block_rows: int = 500_000,
) -> DataFrame:
    """Return each row's id, its `fingerprint`, and `component_id`, the smallest id in its cluster.

    Fingerprints within Hamming distance `max_distance` are linked, and each connected component is
    a cluster. The search is exact. Texts are read once and never shuffled, and fingerprints are
    deduplicated before the search, so exact copies do not slow it down. `block_rows` sets the index
    block size.

    Null and empty texts share fingerprint 0 and are linked like any other. Duplicate rows each get
    a result. Rows with a null id are also linked but never supply the cluster's id: `component_id`
    is null if all ids in the cluster are null. Other columns are ignored.
    """
    texts = docs.select(
        quoted_col(id_column).alias("id"), quoted_col(text_column).alias("text")
    )
    fingerprints = materialize(
        add_fingerprints(texts, shingle_words=shingle_words).drop("text")
    )
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    )
    edges = link_similar_fingerprints(
        distinct_fingerprints.select("fingerprint"), max_distance, block_rows
    )
    components = assign_component_ids(distinct_fingerprints, "fingerprint", edges)
    with_id_hash = fingerprints.withColumn("id_hash", xxhash64("id"))
    return lookup_join(with_id_hash, components, ["fingerprint"]).select(
        col("id").alias(id_column), "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 3,
    max_distance: int = 2,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per cluster from `cluster_near_duplicates`.

    The row with the smallest id is kept, with null ids sorted last. Ties are broken by a hash of
    the text and then a hash of the other columns, so exact duplicate rows are also reduced to one.
    """
    key_column = unique_column_name(docs, "key")
    row_number_column = unique_column_name(docs, "place")
    doc_id = quoted_col(id_column)
    row_key = struct(doc_id.isNull(), doc_id, xxhash64(sanitize_text(text_column)))
    # Match the schema read back from storage, or the join would cast the key and reshuffle the texts.
    key_schema = (
        f"unnamed: boolean, id: {docs.select(doc_id).dtypes[0][1]}, text_hash: bigint"
    )
    keyed_docs = docs.withColumn(key_column, row_key.cast(f"struct<{key_schema}>"))
    clusters = cluster_near_duplicates(
        keyed_docs,
        id_column=key_column,
        text_column=text_column,
        shingle_words=shingle_words,
        max_distance=max_distance,
    )
    representative_keys = (
        clusters.filter(col(key_column) == col("component_id"))
        .select(key_column)
        .distinct()
    )
    other_columns_json = to_json(
        struct(*(quoted_col(name) for name in docs.columns if name != text_column))
    )
    # Spark limits each key to its first row before the shuffle, and the join reuses that shuffle.
    row_number = F.row_number().over(
        Window.partitionBy(key_column).orderBy(xxhash64(other_columns_json))
    )
    deduplicated = keyed_docs.withColumn(row_number_column, row_number).filter(
        col(row_number_column) == 1
    )
    return deduplicated.join(representative_keys, key_column, "left_semi").drop(
        key_column, row_number_column
    )
