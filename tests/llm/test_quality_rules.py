import random
import re
from collections import Counter

import pytest

from gradeloop.llm.quality_rules import (
    COUNT_COLUMNS,
    RULES,
    apply_rules,
    estimate_rules,
)
from tests.llm.texts import (
    collect_sorted,
    make_documents,
    generate_prose,
    sample_texts,
    split_words,
)


def expected_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        n + k
        for n, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def test_counts_match_reference_implementation(spark):
    rng = random.Random(4)
    unique_words = [f"w{n}" for n in range(100)]
    boundary_cases = [
        unique_words[:49],
        unique_words[:50],
        unique_words[:75] + unique_words[:25],
        unique_words[:74] + unique_words[:25],
    ]
    texts = [
        *sample_texts(),
        *("".join(rng.choices("ab  \n", k=rng.randint(1, 90))) for _ in range(150)),
        *map(" ".join, boundary_cases),
        "a a a",
        "word " * 60_000,
    ]
    actual = collect_sorted(apply_rules(make_documents(spark, texts)))
    actual_counts = [
        tuple(row[name] for name in (*COUNT_COLUMNS, "base_failed")) for row in actual
    ]
    assert actual_counts == [expected_counts(text) for text in texts]
    assert not any(row.kept and row.base_failed for row in actual)


def test_trigram_hash_collisions_are_not_counted_as_repeats(spark):
    hashes_df = spark.range(300_000).selectExpr(
        "'w' || id AS word", "hash('a', 'b', word) AS h"
    )
    buckets_df = hashes_df.groupBy("h").agg({"word": "collect_list"}).toDF("h", "words")
    first, second = buckets_df.filter("size(words) = 2").first().words
    docs = make_documents(spark, [f"a b {first} a b {second}"])
    assert apply_rules(docs, order=list(RULES)).first().n_repeat_words == 0


def test_each_rule_rejects_violations_regardless_of_rule_order(spark):
    words = generate_prose(random.Random(6), 120).split()
    # Synthetic texts, keyed by the rule each should fail.
    texts = {
        None: " ".join(words),
        "odd_word_length": " ".join(word * 4 for word in words),
        "many_symbols": "### ".join(words),
        "repeated_lines": " ".join(words) + "\nagain" * 20,
        "bullet_lines": "".join(f"- {' '.join(words[n::10])}\n" for n in range(10)),
        "cut_off_lines": "...\n".join(" ".join(words[n::10]) for n in range(10)),
        "many_exclamations": "!! ".join(words),
        "shouting": " ".join(words).upper(),
        "words_without_letters": " ".join(
            f"{word} {n}" for n, word in enumerate(words)
        ),
        "placeholder_text": "Lorem ipsum " + " ".join(words),
    }
    docs = make_documents(spark, texts.values())
    for order in (list(RULES), list(RULES)[::-1]):
        actual = collect_sorted(apply_rules(docs, order=order))
        assert [(row.failed_rule, row.kept) for row in actual] == [
            (n, n is None) for n in texts
        ]


def test_rules_are_ordered_by_rejection_rate_per_cost(spark):
    rng = random.Random(7)
    docs = make_documents(spark, [generate_prose(rng, 60 + n) for n in range(100)])
    rules = {
        "idle": "doc.n_words < 0 OR sha2(repeat(doc.text, 3000), 512) = ''",
        "costly": "sha2(repeat(doc.text, 3000), 512) != '' AND doc.n_words % 2 = 0",
        "cheap": "doc.n_words % 4 = 0",
    }
    estimates = estimate_rules(docs, rules)
    assert [rule[:2] for rule in estimates] == [
        ("cheap", 0.25),
        ("costly", 0.5),
        ("idle", 0.005),
    ]


def test_rules_short_circuit_on_first_rejection(spark):
    docs = make_documents(spark, ["too short", generate_prose(random.Random(8), 80)])
    rules = {
        "null": "boolean(NULL)",
        "all": "doc.n_words > 0",
        "late": "raise_error(doc.text) = 1",
    }
    actual = collect_sorted(apply_rules(docs, rules, order=list(rules)))
    assert [row.failed_rule for row in actual] == ["base", "all"]
    with pytest.raises(ValueError, match="every rule"):
        apply_rules(docs, rules, order=["all"])


def test_filter_plan_computes_metrics_once_without_python_udfs_or_shuffle(
    spark, tiny_dir, capsys
):
    apply_rules(spark.read.parquet(f"{tiny_dir}/documents.parquet")).filter(
        "kept"
    ).explain()
    plan = capsys.readouterr().out
    assert (
        not re.search("Python|Arrow|Exchange", plan) and plan.count("array_remove") == 1
    )
