"""Heuristic quality rules as a short-circuit cascade, in pure Spark SQL.

A text is kept if no rule rejects it, so rule order affects only the cost. Rules run in descending
order of rejection rate per unit of time, both measured on a sample, and stop at the first rejection.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, posexplode

from gradeloop.functions.sql import literal, unique_column_name
from gradeloop.llm.frames import expand_struct, sanitize_text
from gradeloop.llm.words import WORD_PATTERN
from gradeloop.workspace import log

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
BASE_REJECT_CONDITION = (
    "doc.n_words < 50 OR 100 * doc.n_repeat_words > 50 * doc.n_words"
)


def _match_count_sql(pattern: str) -> str:
    return f"regexp_count(doc.text, {literal(pattern)})"


# Reject condition for each rule, over a `doc` struct of `text`, `n_lines` and the `COUNT_COLUMNS`.
RULES = {
    "odd_word_length": "doc.word_chars NOT BETWEEN 2 * doc.n_words AND 12 * doc.n_words",
    "many_symbols": "doc.n_symbols > 0.25 * doc.n_words",
    "repeated_lines": "doc.n_dup_lines > 0.8 * doc.n_lines",
    "bullet_lines": _match_count_sql(r"(?m)^[ \t]*[-*•·] ")
    + " > 0.9 * doc.n_lines AND doc.n_lines > 2",
    "cut_off_lines": _match_count_sql(r"(?m)(?:\.\.\.|…)$")
    + " > 0.3 * doc.n_lines AND doc.n_lines > 2",
    "many_exclamations": _match_count_sql("!+") + " > 0.3 * doc.n_words",
    "shouting": _match_count_sql(r"\p{Lu}{2,}") + " > 0.6 * doc.n_words",
    "words_without_letters": _match_count_sql(r"\s[^\s\p{L}]++(?!\S)")
    + " > 0.3 * doc.n_words",
    "placeholder_text": "contains(doc.text, 'orem ipsum')",
}


class RuleEstimate(NamedTuple):
    """A rule's rejection rate and mean evaluation time per text."""

    name: str
    rejection: float
    nanoseconds: float


def _let_binding_sql(name: str, value: str, body: str) -> str:
    """Return SQL for `body` with `value` bound to `name` and evaluated once, even inside lambdas."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _repeated_word_count_sql(words: str) -> str:
    """Return SQL for the number of words covered by word trigrams that occur more than once.

    Each trigram's hash and position are packed into a long and sorted to find candidate duplicates
    cheaply. Only those candidates are then sorted by text, to rule out hash collisions.
    """
    trigram = f"{words}[p], {words}[p + 1], {words}[p + 2]"
    packed_hash = f"shiftleft(bigint(hash({trigram})), 32) | p"
    hashes = f"transform(sequence(0, size({words}) - 3), p -> {packed_hash})"
    is_duplicate = " OR ".join(
        f"shiftright(h ^ get(hashes, i {sign} 1), 32) = 0" for sign in "-+"
    )
    candidates = _let_binding_sql(
        "hashes", f"sort_array({hashes})", f"filter(hashes, (h, i) -> {is_duplicate})"
    )
    positions = f"transform({candidates}, h -> int(h & 2147483647))"
    candidate_trigrams = f"transform({positions}, p -> struct(concat_ws(' ', {trigram}) AS text, p AS place))"
    is_duplicate = (
        "s.text = get(spelled, i - 1).text OR s.text = get(spelled, i + 1).text"
    )
    duplicates = _let_binding_sql(
        "spelled",
        f"sort_array({candidate_trigrams})",
        f"filter(spelled, (s, i) -> {is_duplicate})",
    )
    covered_positions = f"flatten(transform({duplicates}, s -> array(s.place, s.place + 1, s.place + 2)))"
    return f"IF(size({words}) < 4, 0, size(array_distinct({covered_positions})))"


def _doc_stats_sql(text: str) -> str:
    """Return SQL for the `doc` struct that rule conditions reference."""
    normalized_text = text
    for whitespace in "\t\n\v\f\r":
        normalized_text = f"replace({normalized_text}, {literal(whitespace)}, ' ')"
    lines = f"filter(split({text}, '\\n'), line -> line RLIKE {literal(WORD_PATTERN)})"
    stats = f"""struct(
        {text} AS text,
        bigint(size(lines)) AS n_lines,
        bigint(size(words)) AS n_words,
        bigint(length({text}) - size(pieces) + 1) AS word_chars,
        bigint(regexp_count({text}, '[#*$%&|<>]')) AS n_symbols,
        bigint(size(lines) - size(array_distinct(lines))) AS n_dup_lines,
        bigint({_repeated_word_count_sql("words")}) AS n_repeat_words)"""
    with_words = _let_binding_sql(
        "words", "array_remove(pieces, '')", _let_binding_sql("lines", lines, stats)
    )
    return _let_binding_sql("pieces", f"split({normalized_text}, ' ')", with_words)


def _profile_rule(rule: str) -> Column:
    nano_time = "bigint(reflect('java.lang.System', 'nanoTime'))"
    return expr(
        f"struct({nano_time} AS began, ({rule}) IS TRUE AS rejects, {nano_time} AS ended)"
    )


def estimate_rules(
    docs: DataFrame,
    rules: Mapping[str, str] = RULES,
    *,
    text_column: str = "text",
    sample_rows: int = 2000,
) -> list[RuleEstimate]:
    """Profile each rule on about `sample_rows` texts, and sort by descending rejection rate per cost.

    Only texts that pass the base check are profiled, since only they reach the cascade. A rule with
    no rejections is counted as having 0.5, so that the cheaper of two such rules sorts first.
    """
    texts = docs.select(sanitize_text(text_column).alias("text"))
    sample = texts.sample(min(1.0, sample_rows / max(texts.count(), 1)), seed=0)
    sample = sample.repartition(docs.sparkSession.sparkContext.defaultParallelism)
    doc_stats = sample.selectExpr(f"explode(array({_doc_stats_sql('text')})) AS doc")
    trials = doc_stats.filter(f"NOT ({BASE_REJECT_CONDITION})").select(
        posexplode(array(*map(_profile_rule, ["false", *rules.values()]))).alias(
            "place", "trial"
        )
    )
    # Skip the first trial, a no-op that absorbs the timer's warm-up cost.
    metrics = (
        trials.filter("place > 0")
        .groupBy("place")
        .agg(
            expr("greatest(count_if(trial.rejects), 0.5D) / count(*)"),
            expr("greatest(avg(trial.ended - trial.began), 1)"),
        )
    )
    metrics_by_index = {index: values for index, *values in metrics.collect()}
    estimates = [
        RuleEstimate(name, *metrics_by_index.get(index, (0, 1)))
        for index, name in enumerate(rules, 1)
    ]
    return sorted(estimates, key=lambda rule: -rule.rejection / rule.nanoseconds)


def apply_rules(
    docs: DataFrame,
    rules: Mapping[str, str] = RULES,
    *,
    order: Sequence[str] | None = None,
    text_column: str = "text",
    sample_rows: int = 2000,
) -> DataFrame:
    """Add the `COUNT_COLUMNS` for the full text, plus `base_failed`, `failed_rule` and `kept`.

    Words are split on ASCII whitespace. `n_dup_lines` counts non-blank lines that duplicate an
    earlier line, and `n_repeat_words` counts the words in trigrams that occur more than once. The
    base check fails if a text has fewer than 50 words (including null and empty texts) or if over
    half of its words are repeated. `failed_rule` is `base` or the first rule that rejects the text;
    a rule that evaluates to null passes.

    `order` must name every rule; if omitted, it is estimated on `sample_rows` texts. Timing may
    then change `failed_rule` between runs, but never `kept`. Each row is evaluated independently,
    including duplicates, without a shuffle or Python UDF. Existing columns with the same names are
    overwritten.
    """
    if order is None:
        estimates = estimate_rules(
            docs, rules, text_column=text_column, sample_rows=sample_rows
        )
        log.info("quality rules: %s", estimates)
        order = [estimate.name for estimate in estimates]
    if sorted(order) != sorted(rules):
        raise ValueError("the order must name every rule once")
    when_clauses = "".join(
        f" WHEN {rules[name]} THEN {literal(name)}" for name in order
    )
    result_sql = f"""struct(
        {", ".join(f"doc.{name} AS {name}" for name in COUNT_COLUMNS)},
        {BASE_REJECT_CONDITION} AS base_failed,
        CASE WHEN {BASE_REJECT_CONDITION} THEN 'base'{when_clauses} END AS failed_rule)"""
    sanitized_column = unique_column_name(docs, "text")
    # Use a generator to evaluate once; a projection would be inlined into downstream filters.
    result_expr = expr(
        f"explode(transform(array({_doc_stats_sql(sanitized_column)}), doc -> {result_sql}))"
    )
    texts = docs.withColumn(sanitized_column, sanitize_text(text_column))
    evaluated = expand_struct(
        texts, result_expr, [*COUNT_COLUMNS, "base_failed", "failed_rule"]
    ).drop(sanitized_column)
    return evaluated.withColumn("kept", col("failed_rule").isNull())
