"""Small synthetic corpora, including edge cases that every operator must handle."""

import random
import re

STOP_WORDS = (
    "the of and to in is that it was for with as on by at from this are be".split()
)
SYLLABLES = "an ble er ing on re sh st th ti tion wh ou ly nd ha".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Two Words",
    "MIXED case ÄÖÜ äöü İstanbul ß",
    "no\u00a0break\u2003space\x1cand\x85controls\x00here",
    "emoji 🙂🙂 and 漢字 かな 한글",
    "it's they'll we've   three  spaces \n\n\n and 1234567 <|endoftext|> <unk> ▁",
    "x" * 30_000,
    "same line\nsame line\n \n \nsame line\r\nother #*$%&|<> line",
]


def generate_prose(rng: random.Random, num_words: int) -> str:
    """Generate synthetic prose with stop words and sentence punctuation."""

    def generate_word() -> str:
        if rng.random() < 0.35:
            return rng.choice(STOP_WORDS)
        pseudoword = "".join(rng.choices(SYLLABLES, k=rng.randint(2, 3)))
        return pseudoword + rng.choice(["", "", "", "", "", ",", "."])

    return " ".join(generate_word() for _ in range(num_words))


def sample_texts(count: int = 30, seed: int = 0) -> list[str | None]:
    """Return the edge cases, ``count`` regular texts, one duplicate and one very long text."""
    rng = random.Random(seed)
    regular_texts = [generate_prose(rng, rng.randint(3, 200)) for _ in range(count)]
    return [
        *EDGE_CASE_TEXTS,
        *regular_texts,
        regular_texts[0],
        generate_prose(rng, 70_000),
    ]


def make_documents(spark, texts):
    """Create a documents DataFrame, using each text's index as its ``doc_id``."""
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def collect_sorted(df, key: str = "doc_id") -> list:
    return sorted(df.collect(), key=lambda row: row[key])


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t\n\v\f\r]+", text or "")


def expected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components[left] |= components[right]
            components.update(dict.fromkeys(components[right], components[left]))
    return {node: min(members) for node, members in components.items()}
