"""Text encoders that compute embeddings and compare texts by cosine similarity."""

import hashlib
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, posexplode_outer

from gradeloop.functions.arrays import cosine_similarity
from gradeloop.functions.sql import with_columns, alias_expressions
from gradeloop.functions.text import TOKEN_SEPARATOR_PATTERN
from gradeloop.models.shipping import register_module_by_value
from gradeloop.scaling.joins import lookup_join
from gradeloop.workspace import materialize

register_module_by_value(__name__)

EncodeFn = Callable[[list[str]], np.ndarray]

# Token vector tables up to this size are broadcast to the executors. Larger ones are joined.
MAX_BROADCAST_BYTES = 64 << 20


class Encoder(ABC):
    """Embeds each text as a vector of length `dimensions`. Nulls are treated as empty strings."""

    dimensions: int

    @abstractmethod
    def embed(self, df: DataFrame, text_column: str) -> DataFrame:
        """Add `embedding`, an array of doubles that is null if encoding failed.

        Also adds `tokens` and `known_tokens`, which are null if the encoder does not count them.
        """

    @abstractmethod
    def compare(self, df: DataFrame, left: str, right: str) -> DataFrame:
        """Add `similarity`, the cosine similarity of the two text columns, and `encoder_error`.

        The similarity is 0 if either vector is zero or encoding failed.
        """


def _encode_isolating_errors(
    encode: EncodeFn, texts: list[str], dimensions: int
) -> tuple[np.ndarray, list]:
    """Return a vector and an error per text, bisecting failed batches to isolate the bad texts."""
    try:
        vectors = np.asarray(encode(texts), dtype=np.float64)
        if vectors.shape != (len(texts), dimensions) or not np.isfinite(vectors).all():
            raise ValueError(
                f"the encoder must return {dimensions} finite values per text"
            )
        return vectors, [None] * len(texts)
    except Exception as error:
        if len(texts) <= 1:
            return np.zeros((len(texts), dimensions)), [
                str(error) or repr(error)
            ] * len(texts)
    middle = len(texts) // 2
    head, tail = (
        _encode_isolating_errors(encode, half, dimensions)
        for half in (texts[:middle], texts[middle:])
    )
    return np.vstack([head[0], tail[0]]), head[1] + tail[1]


def _deduplicate_texts(*columns: pa.Array) -> tuple[list[str], np.ndarray]:
    """Return a batch's distinct texts and, for each column, every row's index into them."""
    encoded = pa.concat_arrays(columns).fill_null("").dictionary_encode()
    return encoded.dictionary.to_pylist(), encoded.indices.to_numpy().reshape(
        len(columns), -1
    )


def _to_list_array(vectors: np.ndarray, null_mask: pa.Array | None = None) -> pa.Array:
    offsets = np.arange(len(vectors) + 1, dtype=np.int32) * vectors.shape[1]
    return pa.ListArray.from_arrays(offsets, vectors.ravel(), mask=null_mask)


class TaskEncoder(Encoder):
    """An encoder that processes Arrow batches inside Spark tasks, without a shuffle.

    `load` runs once per task and returns a function that maps a list of texts to one vector per
    text. Duplicate texts within a batch are encoded once. An encoding failure only affects the
    rows with that text, whereas a failure in `load` fails the job.
    """

    def __init__(self, load: Callable[[], EncodeFn], dimensions: int):
        self.load = load
        self.dimensions = dimensions

    def embed(self, df: DataFrame, text_column: str) -> DataFrame:
        load, dimensions = self.load, self.dimensions

        @arrow_udf("array<double>")
        def embed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encode = load()
            for batch in batches:
                texts, (indices,) = _deduplicate_texts(batch)
                vectors, errors = _encode_isolating_errors(encode, texts, dimensions)
                yield _to_list_array(
                    vectors[indices],
                    pa.array(errors, pa.string()).is_valid().take(indices),
                )

        return with_columns(
            df,
            tokens="CAST(NULL AS INT)",
            known_tokens="CAST(NULL AS INT)",
            embedding=embed.asNondeterministic()(text_column),
        )

    def compare(self, df: DataFrame, left: str, right: str) -> DataFrame:
        load, dimensions = self.load, self.dimensions

        @arrow_udf("similarity double, encoder_error string")
        def compare(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
            encode = load()
            for batch in batches:
                texts, (left_idx, right_idx) = _deduplicate_texts(*batch)
                vectors, errors = _encode_isolating_errors(encode, texts, dimensions)
                squared_norms = np.einsum("ij,ij->i", vectors, vectors)
                dots = np.einsum("ij,ij->i", vectors[left_idx], vectors[right_idx])
                norms = np.sqrt(squared_norms[left_idx] * squared_norms[right_idx])
                cosines = np.divide(
                    dots, norms, out=np.zeros_like(dots), where=norms > 0
                )
                error_array = pa.array(errors, pa.string())
                yield pa.StructArray.from_arrays(
                    [
                        cosines,
                        pc.coalesce(
                            error_array.take(left_idx), error_array.take(right_idx)
                        ),
                    ],
                    ["similarity", "encoder_error"],
                )

        # Mark the UDF nondeterministic so Spark does not re-evaluate it for each filter on its result.
        compared_df = with_columns(
            df, _compared=compare.asNondeterministic()(left, right)
        )
        return compared_df.selectExpr(*df.columns, "_compared.*")


def _tokenize(texts: Sequence[str]) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of the tokens of all texts, and the index of each token's source text."""
    lowercased = pa.array([text.lower() for text in texts], pa.string())
    token_lists = pc.split_pattern_regex(lowercased, TOKEN_SEPARATOR_PATTERN)
    tokens = token_lists.flatten()
    non_empty = pc.not_equal(tokens, "")
    return (
        tokens.filter(non_empty),
        pc.list_parent_indices(token_lists).filter(non_empty).to_numpy(),
    )


def _tokenize_to_lists(texts: pa.Array) -> pa.Array:
    """Return each text's tokens. Runs in Python because the JVM uses a different Unicode version."""
    tokens, text_indices = _tokenize(texts.fill_null("").to_pylist())
    return pa.ListArray.from_arrays(
        np.searchsorted(text_indices, np.arange(len(texts) + 1)), tokens
    )


def hashed_word_encoder(buckets: int = 384) -> Encoder:
    """Return a feature-hashing encoder that counts tokens in MD5 buckets and needs no model.

    It measures word overlap, not meaning, so thresholds do not carry over from other encoders.
    """

    def encode(texts: list[str]) -> np.ndarray:
        tokens, text_indices = _tokenize(texts)
        distinct_tokens, (token_ids,) = _deduplicate_texts(tokens)
        digests = b"".join(
            hashlib.md5(token.encode()).digest()[:4] for token in distinct_tokens
        )
        flat_indices = (
            text_indices * buckets
            + (np.frombuffer(digests, ">u4") % buckets)[token_ids]
        )
        return np.bincount(flat_indices, minlength=len(texts) * buckets).reshape(
            -1, buckets
        )

    return TaskEncoder(lambda: encode, buckets)


def _mean_pool_vectors(
    vocabulary: pa.Array, weights: np.ndarray, texts: list[str]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's mean token vector, token count and in-vocabulary token count.

    `weights` has one row per dimension. Summing one dimension at a time keeps memory usage
    proportional to the number of tokens, even for very long texts.
    """
    tokens, text_indices = _tokenize(texts)
    token_ids = pc.index_in(tokens, vocabulary).fill_null(-1).to_numpy().astype(np.intp)
    known_counts = np.bincount(text_indices[token_ids >= 0], minlength=len(texts))
    token_ids, has_known = token_ids[token_ids >= 0], known_counts > 0
    offsets = (np.cumsum(known_counts) - known_counts)[has_known]
    sums = np.array(
        [np.add.reduceat(dimension.take(token_ids), offsets) for dimension in weights]
    )
    means = np.zeros((len(texts), len(weights)))
    means[has_known] = (sums / known_counts[has_known]).T
    return means, np.bincount(text_indices, minlength=len(texts)), known_counts


class _BroadcastTokenEncoder(TaskEncoder):
    """Averages token vectors from a table known to be small enough to broadcast."""

    def __init__(self, vectors: DataFrame, dimensions: int):
        table = vectors.toArrow()
        weights = (
            table["vector"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, dimensions)
        )
        self._shared = broadcast_vectors = vectors.sparkSession.sparkContext.broadcast(
            (
                table["token"].combine_chunks(),
                np.ascontiguousarray(weights.T, dtype=np.float64),
            )
        )

        def encode(texts: list[str]) -> np.ndarray:
            return _mean_pool_vectors(*broadcast_vectors.value, texts)[0]

        super().__init__(lambda: encode, dimensions)

    def embed(self, df: DataFrame, text_column: str) -> DataFrame:
        broadcast_vectors = self._shared

        @arrow_udf("tokens int, known_tokens int, embedding array<double>")
        def embed(batch: pa.Array) -> pa.Array:
            texts, (indices,) = _deduplicate_texts(batch)
            means, counts, known_counts = _mean_pool_vectors(
                *broadcast_vectors.value, texts
            )
            return pa.StructArray.from_arrays(
                [
                    counts[indices].astype(np.int32),
                    known_counts[indices].astype(np.int32),
                    _to_list_array(means[indices]),
                ],
                ["tokens", "known_tokens", "embedding"],
            )

        embedded_df = with_columns(
            df, _embedded=embed.asNondeterministic()(text_column)
        )
        return embedded_df.selectExpr(*df.columns, "_embedded.*")


class JoinedTokenEncoder(Encoder):
    """Averages token vectors by joining with a (`token`, `vector`) table of any size."""

    def __init__(self, vectors: DataFrame, dimensions: int):
        self.vectors = vectors
        self.dimensions = dimensions

    def embed(self, df: DataFrame, text_column: str) -> DataFrame:
        keyed_df = materialize(
            with_columns(df, _text=f"unhex(sha2(coalesce({text_column}, ''), 256))")
        )
        tokenize_udf = arrow_udf(_tokenize_to_lists, "array<string>")
        exploded_tokens = posexplode_outer(tokenize_udf(text_column)).alias(
            "place", "token"
        )
        tokens_df = materialize(
            keyed_df.dropDuplicates(["_text"]).select("_text", exploded_tokens)
        )
        mean_exprs = ", ".join(
            f"coalesce(avg(vector[{i}]), 0)" for i in range(self.dimensions)
        )
        embedded_df = (
            lookup_join(tokens_df, self.vectors, ["token"])
            .groupBy("_text")
            .agg(
                *alias_expressions(
                    tokens="CAST(count(token) AS INT)",
                    known_tokens="CAST(count(vector) AS INT)",
                    embedding=f"array({mean_exprs})",
                )
            )
        )
        return lookup_join(keyed_df, embedded_df, ["_text"]).drop("_text")

    def compare(self, df: DataFrame, left: str, right: str) -> DataFrame:
        left_df = self.embed(df, left).selectExpr(*df.columns, "embedding AS _left")
        compared_df = with_columns(
            self.embed(left_df, right),
            similarity=cosine_similarity("_left", "embedding"),
        )
        return compared_df.selectExpr(
            *df.columns,
            "nanvl(similarity, 0D) AS similarity",
            "IF(isnan(similarity), 'token vectors are not finite', NULL) AS encoder_error",
        )


def token_vector_encoder(
    weights: DataFrame,
    vector_column: str = "vector",
    broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> Encoder:
    """Return an encoder that embeds a text as the mean vector of its in-vocabulary tokens.

    `weights` has one row per `token`, with its vector in `vector_column`. The table size is
    computed eagerly: it is broadcast if at most `broadcast_bytes`, and joined otherwise.
    """
    vectors = weights.selectExpr("token", f"{vector_column} AS vector")
    size_bytes, min_length, max_length = vectors.selectExpr(
        "sum(octet_length(token) + 8L * size(vector))",
        "min(size(vector))",
        "max(size(vector))",
    ).first()
    if not max_length or min_length != max_length:
        raise ValueError(
            f"{vector_column} must hold vectors of one length, found {min_length} to {max_length}"
        )
    encoder_cls = (
        _BroadcastTokenEncoder if size_bytes <= broadcast_bytes else JoinedTokenEncoder
    )
    return encoder_cls(vectors, max_length)
