"""Utilities for word counts, shingles, stop words and vocabulary files."""

import base64
import os
from collections.abc import Callable, Sequence
from itertools import islice, repeat
from pathlib import Path

import numpy as np
import xxhash
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_count

# A word is a run of characters other than ASCII whitespace, consistent with `bytes.split`.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
LANGUAGES = ("english", "french", "german", "spanish")
HASH_SEED = 42


def word_count(text: Column) -> Column:
    """Return the number of words in a text, or 0 if it is null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def shingle_hashes(text: bytes, shingle_size: int) -> np.ndarray:
    """Return the XXH64 hash of each shingle of `shingle_size` space-joined, ASCII-lowercased words.

    A text with fewer words yields a single shingle, and a text with no words yields none.
    """
    words = text.lower().split()
    offsets = range(min(shingle_size, len(words)))
    shingles = map(b" ".join, zip(*(islice(words, offset, None) for offset in offsets)))
    return np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )


def load_stop_words(languages: Sequence[str] = LANGUAGES) -> frozenset[str]:
    """Return Spark's default lowercase stop words for the given languages."""
    return frozenset().union(*map(StopWordsRemover.loadDefaultStopWords, languages))


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to `TOKENIZER_DIR`.

    The file is only read on the driver; the data that executors need is sent with the tasks.
    """
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file with one Base64-encoded token and its rank per line."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(line[0]): int(line[1]) for line in lines if line}


class WordCache(dict):
    """A size-bounded cache that memoizes a function for short words. Access it as `cache[word]`."""

    def __init__(
        self, function: Callable, most_words: int = 400_000, longest_word: int = 48
    ):
        super().__init__()
        self._function = function
        self._most_words = most_words
        self._longest_word = longest_word

    def __missing__(self, word):
        value = self._function(word)
        if len(word) <= self._longest_word:
            if len(self) >= self._most_words:
                self.clear()
            self[word] = value
        return value
