"""Byte-level BPE, run by sentencepiece on a model written straight from a table of ranks.

Sentencepiece merges the neighbouring pair with the highest score first, the leftmost among equals.
With one letter standing for each byte and the negative rank as score, that is byte-level BPE.
"""

import re
import struct
from array import array
from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark.sql import DataFrame

from gradeloop.llm.frames import add_computed_columns, quoted_col, sanitize_text
from gradeloop.llm.words import WordCache

# How the public 50k rank files split a text into pre-tokens, which are encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Byte b is written as the letter U+0100 + b, none of which is white space or a control character.
_BYTE_TO_CHAR = {byte: 0x100 + byte for byte in range(256)}
_CHAR_TO_BYTE = {letter: byte for byte, letter in _BYTE_TO_CHAR.items()}

# Field numbers and enum values of sentencepiece's model format.
_PIECES, _TRAINER_SPEC, _NORMALIZER_SPEC = 1, 2, 3
_PIECE, _SCORE, _KIND = 1, 2, 3
_NORMAL, _UNKNOWN, _CONTROL = 1, 2, 3
_MODEL_TYPE, _BPE = 3, 2
_NAME = 1
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_WHITESPACES = 4
_ESCAPE_WHITESPACES = 5


def _encode_varint(number: int) -> bytes:
    return (
        bytes([number])
        if number < 128
        else bytes([number & 127 | 128]) + _encode_varint(number >> 7)
    )


def _encode_field(number: int, value: int | float | bytes) -> bytes:
    """Return one field in the wire format of protocol buffers."""
    if isinstance(value, bytes):
        return _encode_varint(number << 3 | 2) + _encode_varint(len(value)) + value
    if isinstance(value, float):
        return _encode_varint(number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(number << 3) + _encode_varint(value)


def _bytes_to_chars(token: bytes) -> str:
    return token.decode("latin-1").translate(_BYTE_TO_CHAR)


def _chars_to_bytes(letters: str) -> bytes:
    return letters.translate(_CHAR_TO_BYTE).encode("latin-1")


def _encode_piece(letters: str, rank: int, kind: int) -> bytes:
    fields = (
        _encode_field(_PIECE, letters.encode())
        + _encode_field(_SCORE, float(-rank))
        + _encode_field(_KIND, kind)
    )
    return _encode_field(_PIECES, fields)


def serialize_model(ranks: Mapping[bytes, int]) -> bytes:
    """Return a sentencepiece BPE model whose ids are the ranks and which leaves text as it is.

    Ranks may have gaps. All 256 single bytes must be tokens, so that any text can be encoded.
    """
    tokens = {rank: token for token, rank in ranks.items() if token}
    if sum(len(token) == 1 for token in tokens.values()) < 256:
        raise ValueError("every single byte needs a rank of its own")
    if not 0 <= min(tokens) <= max(tokens) < 1 << 24:
        raise ValueError(
            "ranks must lie between 0 and 2^24, to be exact as 32-bit scores"
        )
    pieces = [
        (
            _encode_piece(_bytes_to_chars(tokens[rank]), rank, _NORMAL)
            if rank in tokens
            else _encode_piece(f"<free {rank}>", rank, _CONTROL)
        )
        for rank in range(max(tokens) + 1)
    ]
    switches = (_ADD_DUMMY_PREFIX, _REMOVE_EXTRA_WHITESPACES, _ESCAPE_WHITESPACES)
    identity = _encode_field(_NAME, b"identity") + b"".join(
        _encode_field(switch, 0) for switch in switches
    )
    return b"".join(
        [
            *pieces,
            _encode_piece("<unk>", len(pieces), _UNKNOWN),
            _encode_field(_TRAINER_SPEC, _encode_field(_MODEL_TYPE, _BPE)),
            _encode_field(_NORMALIZER_SPEC, identity),
        ]
    )


def _build_pre_tokenizer(pattern: str) -> Callable[[str], list[str]]:
    """Return a function from a text to its pre-tokens.

    The `regex` package learns of new letters and digits years before tokenizer libraries do, whose
    tables are of the age of Arrow's. What Arrow does not know yet is split as a symbol, as there.
    """
    compiled = regex.compile(pattern)
    letters = pa.array(
        regex.findall(r"[\p{L}\p{N}]", "".join(map(chr, range(0x40000))))
    )
    newer = letters.filter(pc.invert(pc.utf8_is_printable(letters))).to_pylist()
    as_symbols = dict.fromkeys(map(ord, newer), "\ue000")
    basic = "".join(letter for letter in newer if letter < "\U00010000")
    may_be_newer = re.compile(f"[{basic}\U00010000-\U0003ffff]")

    def split(text: str) -> list[str]:
        if text.isascii() or not may_be_newer.search(text):
            return compiled.findall(text, concurrent=False)
        return [
            text[slice(*at.span())]
            for at in compiled.finditer(text.translate(as_symbols))
        ]

    return split


class _BpeTokenizer:
    """One task's loaded model."""

    def __init__(self, model: bytes):
        self._processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._memo = WordCache(self._encode_pre_token)
        pieces = self._processor.id_to_piece(list(range(len(self._processor))))
        tokens = [
            None if piece.isascii() else _chars_to_bytes(piece) for piece in pieces
        ]
        self._ranks = {token: rank for rank, token in enumerate(tokens)}
        self._tokens = pa.array(tokens, pa.binary())

    def _encode_pre_token(self, pre_token: str) -> bytes:
        token = pre_token.encode()
        # A pre-token that is in the vocabulary is one token, even if no merges lead to it.
        if token in self._ranks:
            return array("i", [self._ranks[token]]).tobytes()
        return array("i", self._processor.encode(_bytes_to_chars(token))).tobytes()

    def encode(self, pre_tokens: Sequence[str]) -> np.ndarray:
        return np.frombuffer(
            b"".join(map(self._memo.__getitem__, pre_tokens)), np.int32
        )

    def knows(self, ids: Sequence[int | None]) -> bool:
        return all(one is not None and 0 <= one < len(self._tokens) for one in set(ids))

    def decode(self, ids: Sequence[int]) -> bytes | None:
        tokens = self._tokens.take(pa.array(ids, pa.int32()))
        return pc.binary_join(pa.ListArray.from_arrays([0, len(ids)], tokens), b"")[
            0
        ].as_py()


def encode_texts(
    docs: DataFrame,
    model: bytes,
    *,
    text_column: str = "text",
    pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Add `ids`, the tokens of the whole text under a model from `serialize_model`.

    There are no special tokens: their spelling in a text is ordinary text. Null and empty texts
    have no ids. Rows are encoded one by one, repeats too, without a shuffle, and `ids` replaces a
    column of that name.
    """
    split = _build_pre_tokenizer(pattern)

    def start():
        codec = _BpeTokenizer(model)
        return lambda text: (codec.encode(split(text)),)

    return add_computed_columns(
        docs, [sanitize_text(text_column)], "ids array<int>", start
    )


def decode_ids(rows: DataFrame, model: bytes, *, ids_column: str = "ids") -> DataFrame:
    """Add `decoded`, the bytes that the ids stand for; they may end inside a character.

    It is null if the list is null or holds a null or an id that the model lacks.
    """

    def start():
        codec = _BpeTokenizer(model)

        def decode(ids: list[int] | None) -> tuple[bytes | None]:
            return (
                codec.decode(ids) if ids is not None and codec.knows(ids) else None,
            )

        return decode

    return add_computed_columns(rows, [quoted_col(ids_column)], "decoded binary", start)


def encode_and_decode(
    docs: DataFrame,
    model: bytes,
    *,
    text_column: str = "text",
    pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Add `ids` and `decoded` as `encode_texts` and `decode_ids` would, but in a single pass."""
    split = _build_pre_tokenizer(pattern)

    def start():
        codec = _BpeTokenizer(model)

        def there_and_back(text: str) -> tuple[np.ndarray, bytes]:
            ids = codec.encode(split(text))
            return ids, codec.decode(ids)

        return there_and_back

    return add_computed_columns(
        docs, [sanitize_text(text_column)], "ids array<int>, decoded binary", start
    )
