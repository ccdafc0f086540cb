"""A minimal ONNX sentence encoder whose hidden states are one-hot encodings of the token IDs."""

from pathlib import Path

import numpy as np
from tokenizers import Tokenizer
from tokenizers.models import WordLevel
from tokenizers.pre_tokenizers import Whitespace


def _encode_protobuf(*fields: tuple[int, int | bytes]) -> bytes:
    """Encode protobuf fields. Supports only single-byte tags and varints, and payloads under 16 KB."""
    return b"".join(
        (
            bytes([field_number << 3, value])
            if isinstance(value, int)
            else bytes([field_number << 3 | 2, len(value) & 127 | 128, len(value) >> 7])
            + value
        )
        for field_number, value in fields
    )


def write_one_hot_network(model_dir: Path, vocab: list[str]) -> None:
    vocab_size = len(vocab)
    weights = np.eye(len(vocab), dtype="<f4").tobytes()
    embedding_table = _encode_protobuf(
        (1, vocab_size), (1, vocab_size), (2, 1), (8, b"t"), (9, weights)
    )
    input_info, output_info = (
        _encode_protobuf(
            (1, name), (2, _encode_protobuf((1, _encode_protobuf((1, elem_type)))))
        )
        for name, elem_type in ((b"input_ids", 7), (b"states", 1))
    )
    gather_node = _encode_protobuf(
        (1, b"t"), (1, b"input_ids"), (2, b"states"), (4, b"Gather")
    )
    graph = _encode_protobuf(
        (1, gather_node),
        (2, b"one_hot"),
        (5, embedding_table),
        (11, input_info),
        (12, output_info),
    )
    model_dir.mkdir()
    (model_dir / "model.onnx").write_bytes(
        _encode_protobuf((1, 8), (7, graph), (8, _encode_protobuf((2, 13))))
    )
    tokenizer = Tokenizer(
        WordLevel({word: token_id for token_id, word in enumerate(vocab)}, vocab[0])
    )
    tokenizer.pre_tokenizer = Whitespace()
    tokenizer.save(str(model_dir / "tokenizer.json"))
