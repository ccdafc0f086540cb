"""Finds candidate credentials in text and extracts classifier features for each."""

import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise

from gradeloop.llm.words import read_ranks

# Match a private key up to its END line or, if it is truncated, through its last Base64 line.
_KEY_BLOCK = (
    r"(-{5}BEGIN [A-Z ]{0,20}PRIVATE KEY[A-Z ]*-{5}"
    r"(?:(?:[^-]++|-(?!-))*+-{5}END [A-Z ]+-{5}|(?:\s++[A-Za-z0-9+/=]{16,}+)++))"
)
_URL_PASSWORD = r"://[^\s:/@]++:([^\s/@]{4,}+)@"
# Inside quotes, punctuation is part of the value.
_QUOTED_VALUE = r"""[:=]>?[ \t]*+["'`]([^\s"'`:=]{6,}+)["'`]"""
# A URL with a query string is not a single value: each parameter is scored under its own name.
_URL_WITH_QUERY = r"(?:\w{1,16}+:/|\d{1,5}+)/[^\s?]{0,256}+\?"
_ASSIGNED_VALUE = (
    rf"""[:=]>?[ \t]*+["'`]?(?!//|=|{_URL_WITH_QUERY})([^\s"'`,;&<>()]{{6,}})"""
)
# Sixteen or more token characters, unless they are just a lower-case or capitalised word.
_LONG_TOKEN = (
    r"(?a)(?<![\w+/-])(?=[\w+/-]{16})(?![A-Za-z][a-z]++(?![\w+/-]))"
    r"([\w+/-]++(?:\.[\w-]{16,}+)*+={0,2})"
)
# In order of precedence. Each pattern runs only if the text contains one of its marker substrings.
_CANDIDATE_PATTERNS = (
    (re.compile(_KEY_BLOCK), ["PRIVATE KEY"]),
    (re.compile(_URL_PASSWORD), ["://"]),
    (re.compile(_QUOTED_VALUE), [":", "="]),
    (re.compile(_ASSIGNED_VALUE), [":", "="]),
    (re.compile(_LONG_TOKEN), [""]),
)
# Key prefixes used by well-known services.
_KEY_PREFIX = re.compile(
    r"A[KS]IA[A-Z0-9]{16}|AIza|gh[opsru]_|github_pat_|glpat-|xox[abps]-|[sr]k_live_|sk-|eyJ|-----"
)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_ASSIGNMENT = re.compile(r"""[:=]>?\s*["'`]?$""")

# Context keywords that indicate a secret, followed by those that indicate a harmless value.
_NAME_HINTS = (
    frozenset(
        "apikey auth authorization bearer credential credentials key pass passphrase passwd "
        "password pwd secret token".split()
    ),
    frozenset(
        "build checksum commit digest etag file hash id md name order path revision sha url uuid "
        "version".split()
    ),
)
# Path keywords for sample files, config files and generated files, respectively.
_PATH_HINTS = (
    frozenset("doc docs example examples fixtures readme sample test tests".split()),
    frozenset("config credentials env ini properties settings yaml yml".split()),
    frozenset("changelog lock log manifest sum".split()),
)

CONTEXT_CHARS = 48
FEATURES = (
    "length",
    "entropy",
    "digits",
    "upper_case",
    "lower_case",
    "hexadecimal",
    "key_prefix",
    "kind_changes",
    "letter_digit_changes",
    "runs",
    "dictionary_coverage",
    "sample_path",
    "settings_path",
    "generated_path",
    "assigned",
    "in_url",
    "named_secret",
    "named_harmless",
    "secret_words",
    "harmless_words",
)


def read_dictionary(ranks_path: str) -> frozenset[str]:
    """Return the whole words of 4 to 12 letters in a tokenizer's rank file."""
    words = filter(re.compile(rb" [A-Za-z]{4,12}").fullmatch, read_ranks(ranks_path))
    return frozenset(word.decode().strip().lower() for word in words)


def find_candidate_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield the start and end offsets of every candidate; candidates do not overlap."""
    matched_mask = bytearray(len(text))
    for pattern, markers in _CANDIDATE_PATTERNS:
        if any(marker in text for marker in markers):
            for start, end in (match.span(1) for match in pattern.finditer(text)):
                if 1 not in matched_mask[start:end]:
                    matched_mask[start:end] = b"\1" * (end - start)
                    yield start, end


def _dictionary_coverage(value: str, dictionary: frozenset[str]) -> float:
    """Return the fraction of characters in dictionary words, by greedy left-to-right longest match."""
    covered = position = 0
    while position < len(value):
        ends = range(min(position + 12, len(value)), position + 3, -1)
        length = next(
            (end - position for end in ends if value[position:end] in dictionary), 0
        )
        covered, position = covered + length, position + max(length, 1)
    return covered / len(value)


def _char_class(letter: str) -> str:
    if letter.isdigit():
        return "9"
    return "A" if letter.isupper() else "a" if letter.islower() else "-"


def extract_features(
    value: str, before: str, after: str, path: str, dictionary: frozenset[str]
) -> list[float]:
    """Return the `FEATURES` of a candidate, given its surrounding text and its document's path."""
    before = before[-CONTEXT_CHARS:].rpartition("\n")[2]
    after = after[:CONTEXT_CHARS].partition("\n")[0]
    before_tokens, after_tokens, path_tokens = (
        [token.lower() for token in _NAME_PART.findall(text)]
        for text in (before, after, path)
    )
    char_classes = "".join(map(_char_class, value))
    length = len(value)
    features = [
        length,
        -sum(
            count / length * math.log2(count / length)
            for count in Counter(value).values()
        ),
        *(char_classes.count(char_class) / length for char_class in "9Aa"),
        sum(char in "0123456789abcdefABCDEF" for char in value) / length,
        _KEY_PREFIX.match(value) is not None,
        sum(a != b for a, b in pairwise(char_classes)) / length,
        (char_classes.lower().count("a9") + char_classes.lower().count("9a")) / length,
        sum(0 <= ord(b) - ord(a) <= 1 for a, b in pairwise(value)) / length,
        _dictionary_coverage(value.lower(), dictionary),
        *(not hints.isdisjoint(path_tokens) for hints in _PATH_HINTS),
        _ASSIGNMENT.search(before) is not None,
        "://" in before and after.startswith("@"),
        *(not hints.isdisjoint(before_tokens[-1:]) for hints in _NAME_HINTS),
        *(
            len(hints.intersection(before_tokens[-3:] + after_tokens[:2]))
            for hints in _NAME_HINTS
        ),
    ]
    return [float(feature) for feature in features]
