import regex
from hypothesis import given
from hypothesis import strategies as st
from tokenizers.models import WordPiece

from gradeloop.llm.token_counts import (
    LongestMatchAutomaton,
    count_tokens,
    read_word_pieces,
)
from gradeloop.llm.words import WordCache, resolve_tokenizer_path
from tests.llm.texts import collect_sorted, make_documents, sample_texts


def count_tokens_greedily(word: str, pieces: set[str]) -> int | None:
    count = start = 0
    while start < len(word):
        prefix = "##" if start else ""
        ends = range(min(len(word), start + 20), start, -1)
        start = next((end for end in ends if prefix + word[start:end] in pieces), None)
        if start is None:
            return None
        count += 1
    return count


@given(
    st.sets(st.from_regex("(##)?[abc]{1,4}", fullmatch=True), min_size=8),
    st.text("abc", min_size=1, max_size=14),
)
def test_automaton_count_matches_greedy_tokenization(pieces, word):
    assert LongestMatchAutomaton(pieces).count(word) == count_tokens_greedily(
        word, pieces
    )


def test_failure_links_pop_multiple_pieces():
    pieces = ["a", "abcdx", "##b", "##c", "##cdy", "##dz"]
    reference_model = WordPiece(
        {piece: n for n, piece in enumerate([*pieces, "?"])}, unk_token="?"
    )
    automaton = LongestMatchAutomaton(pieces)
    assert automaton.count("abcdz") == len(reference_model.tokenize("abcdz")) == 4
    assert [automaton.count(word) for word in ("abcdx", "abcd", "##b")] == [
        1,
        None,
        None,
    ]


def test_counts_document_tokens_with_public_vocabulary(spark):
    pieces = set(read_word_pieces(resolve_tokenizer_path("piece_bpe_32k.model")))
    texts = [*sample_texts(), "an unknown \U00013000 sign"]
    expected = []
    for text in texts:
        words = regex.sub(r"([\p{P}\p{S}])", r" \1 ", text or "").split()
        counts = [count_tokens_greedily(word, pieces) for word in words]
        expected.append(
            (len(words), sum(count or 1 for count in counts), counts.count(None))
        )
    actual = collect_sorted(count_tokens(make_documents(spark, texts), pieces))
    assert [(row.n_words, row.n_tokens, row.n_unknown) for row in actual] == expected
    assert expected[-1][2] == 1


def test_supports_plain_text_vocabulary_and_lowercasing(spark, tmp_path):
    (tmp_path / "vocab.txt").write_text("un\n##able\n!\n")
    pieces = read_word_pieces(str(tmp_path / "vocab.txt"))
    docs_df = make_documents(spark, ["Unable! able"])
    assert count_tokens(docs_df, pieces).first()[2:] == (3, 3, 2)
    assert count_tokens(docs_df, pieces, lower_case=True).first()[2:] == (3, 4, 1)


def test_word_cache_size_is_bounded():
    cache = WordCache(len, most_words=3, longest_word=4)
    assert [cache[word] for word in ("a", "bb", "ccc", "dddd", "eeeee")] == [
        1,
        2,
        3,
        4,
        5,
    ]
    assert list(cache) == ["dddd"]
