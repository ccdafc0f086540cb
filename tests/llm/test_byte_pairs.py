import random

import pytest
import tiktoken

from gradeloop.llm import byte_pairs
from gradeloop.llm.words import read_ranks, resolve_tokenizer_path
from tests.llm.texts import collect_sorted, make_documents, sample_texts

SINGLE_BYTES = {bytes([byte]): byte for byte in range(256)}


def encode_with_tiktoken(ranks, texts) -> list[list[int]]:
    encoding = tiktoken.Encoding(
        "own",
        pat_str=byte_pairs.SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )
    return [encoding.encode_ordinary(text or "") for text in texts]


@pytest.mark.parametrize(
    "name", ["byte_bpe_multi_50k.tiktoken", "byte_bpe_50k.tiktoken"]
)
def test_token_ids_match_tiktoken_and_round_trip(spark, name):
    rng = random.Random(1)
    noise = [
        "".join(rng.choices("aab  \n\t'sé1.=漢🙂\u0301", k=80)) for _ in range(200)
    ]
    texts = sample_texts() + noise
    ranks = read_ranks(resolve_tokenizer_path(name))
    model = byte_pairs.serialize_model(ranks)
    actual = collect_sorted(
        byte_pairs.encode_and_decode(make_documents(spark, texts), model)
    )
    assert [row.ids for row in actual] == encode_with_tiktoken(ranks, texts)
    assert [row.decoded for row in actual] == [(text or "").encode() for text in texts]


def test_pretokenization_matches_tiktoken_across_code_points(spark):
    chars = [
        chr(code_point)
        for code_point in range(0x40000)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        "".join(f"{char}'s  {char}1" for char in chars[start : start + 512])
        for start in range(0, len(chars), 512)
    ]
    ranks = read_ranks(resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    encoded_df = byte_pairs.encode_texts(
        make_documents(spark, texts), byte_pairs.serialize_model(ranks)
    )
    actual = encoded_df.toArrow().sort_by("doc_id")["ids"].to_pylist()
    expected = encode_with_tiktoken(ranks, texts)
    assert [hex(ord(t[0])) for t, a, b in zip(texts, actual, expected) if a != b] == []


def test_handles_rank_gaps_and_tokens_unreachable_by_merges(spark):
    ranks = SINGLE_BYTES | {b"aa": 300, b"xyz": 302}
    texts = ["xyz", "xyzz", "aaa"]
    model = byte_pairs.serialize_model(ranks)
    actual = collect_sorted(
        byte_pairs.encode_texts(make_documents(spark, texts), model)
    )
    assert [row.ids for row in actual] == encode_with_tiktoken(ranks, texts)
    assert (actual[0].ids, actual[2].ids) == ([302], [300, 97])


def test_decode_returns_null_for_invalid_token_ids(spark):
    model = byte_pairs.serialize_model(SINGLE_BYTES | {b"aa": 300})
    id_lists = [[300, 195], [], None, [None], [-1], [299], [301]]
    ids_df = spark.createDataFrame(
        list(enumerate(id_lists)), "doc_id long, ids array<int>"
    )
    decoded = [
        row.decoded for row in collect_sorted(byte_pairs.decode_ids(ids_df, model))
    ]
    assert decoded == [b"aa\xc3", b"", None, None, None, None, None]


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError, match="single byte"):
        byte_pairs.serialize_model({b"a": 0})
