"""WordPiece token counts in linear time (Song et al., "Fast WordPiece Tokenization", 2021)."""

from collections import deque
from collections.abc import Iterable
from pathlib import Path

import regex
import sentencepiece
from pyspark.sql import DataFrame

from gradeloop.llm.frames import add_computed_columns, sanitize_text
from gradeloop.llm.words import WordCache

CONTINUATION_PREFIX = "##"
_WORD = regex.compile(r"[^\p{P}\p{S}]+|.")
_WORD_ROOT = 0
_CONTINUATION_ROOT = 1
_NO_NODE = -1
# The three counts are packed into one integer so that a single sum aggregates all of them.
_PACKED_FIELD_BASE = 1 << 32


def read_word_pieces(path: str) -> list[str]:
    """Read a vocabulary from a text file with one piece per line or a SentencePiece `.model`.

    In a SentencePiece model, pieces with the word boundary marker become word-initial pieces and
    all others become continuation pieces. Single characters are added in both forms.
    """
    if not path.endswith(".model"):
        return Path(path).read_text(encoding="utf-8").split()
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = set()
    for piece_id in range(len(model)):
        if (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_byte(piece_id)
        ):
            continue
        piece = model.id_to_piece(piece_id)
        chars = piece.lstrip("▁")
        if len(chars) == 1:
            pieces |= {chars, CONTINUATION_PREFIX + chars}
        elif chars:
            pieces.add(CONTINUATION_PREFIX + chars if chars == piece else chars)
    return sorted(pieces)


class LongestMatchAutomaton:
    """A vocabulary trie that counts a word's greedy longest-match pieces without backtracking.

    When a node has no edge for the next character, its failure link points to the node for the
    suffix that remains after the longest matching pieces are popped. `pops` holds their count.
    """

    def __init__(self, pieces: Iterable[str]):
        self.edges: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._insert(piece) for piece in pieces if piece}
        self.failure = [_NO_NODE] * len(self.edges)
        self.pops = [0] * len(self.edges)
        queue = deque([_WORD_ROOT, _CONTINUATION_ROOT])
        while queue:
            parent = queue.popleft()
            for char, node in self.edges[parent].items():
                queue.append(node)
                if node in terminal_nodes:
                    self.failure[node], self.pops[node] = _CONTINUATION_ROOT, 1
                elif self.failure[parent] != _NO_NODE:
                    self.failure[node], num_pops = self._read(
                        self.failure[parent], char
                    )
                    self.pops[node] = self.pops[parent] + num_pops

    def _insert(self, piece: str) -> int:
        chars = piece.removeprefix(CONTINUATION_PREFIX) or piece
        node = _WORD_ROOT if chars == piece else _CONTINUATION_ROOT
        for char in chars:
            node = self.edges[node].setdefault(char, len(self.edges))
            if node == len(self.edges):
                self.edges.append({})
        return node

    def _read(self, node: int, chars: str) -> tuple[int, int]:
        """Consume `chars` from `node` and return the final node and the number of pieces popped."""
        edges, num_pops = self.edges, 0
        for char in chars:
            while char not in edges[node]:
                num_pops += self.pops[node]
                node = self.failure[node]
                if node == _NO_NODE:
                    return node, num_pops
            node = edges[node][char]
        return node, num_pops

    def count(self, word: str) -> int | None:
        """Return the number of pieces in a word, or None if greedy matching cannot tokenize it."""
        node, num_pops = self._read(_WORD_ROOT, word)
        while node > _CONTINUATION_ROOT:
            num_pops += self.pops[node]
            node = self.failure[node]
        return None if node == _NO_NODE else num_pops


def count_tokens(
    docs: DataFrame,
    pieces: Iterable[str],
    *,
    text_column: str = "text",
    lower_case: bool = False
) -> DataFrame:
    """Add `n_words`, `n_tokens` and `n_unknown` using greedy longest-match WordPiece tokenization.

    Words are split on whitespace, and each punctuation mark or symbol is a separate word. A word
    that cannot be tokenized counts as one unknown token; there is no maximum word length. Null
    and empty texts have counts of 0. Rows are processed independently, without deduplication or
    a shuffle. Existing columns with the same names are overwritten.
    """
    automaton = LongestMatchAutomaton(pieces)

    def compute_packed_counts(chunk: str) -> int:
        packed = 0
        for word in [chunk] if chunk.isalpha() else _WORD.findall(chunk):
            num_tokens = automaton.count(word)
            packed += _PACKED_FIELD_BASE + (
                _PACKED_FIELD_BASE**2 + 1 if num_tokens is None else num_tokens
            )
        return packed

    def create_counter():
        cache = WordCache(compute_packed_counts)

        def compute_counts(text: str) -> tuple[int, int, int]:
            packed = sum(
                map(cache.__getitem__, (text.lower() if lower_case else text).split())
            )
            return (
                packed // _PACKED_FIELD_BASE % _PACKED_FIELD_BASE,
                packed % _PACKED_FIELD_BASE,
                packed // _PACKED_FIELD_BASE**2,
            )

        return compute_counts

    schema = "n_words long, n_tokens long, n_unknown long"
    return add_computed_columns(
        docs, [sanitize_text(text_column)], schema, create_counter
    )
