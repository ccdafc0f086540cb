import random
from collections import Counter

import pytest

from gradeloop.llm import jobs
from gradeloop.llm.mixing import mix_sources, explode_copies
from tests.llm.texts import collect_sorted
from tests.settings import LARGE_SCALE_SETTINGS, configured

SIZED_DOCUMENT_SCHEMA = "doc_id long, source string, size long"


def expected_allocation(sizes: dict, weights: dict) -> dict:
    """Allocate 150% of the total size by weight.

    Each source is capped at twice its size, and the excess is redistributed iteratively.
    """
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        budget = 1.5 * sum(sizes.values()) - sum(capped.values())
        shares = {
            source: budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            source: 2 * sizes[source]
            for source in uncapped
            if shares[source] > 2 * sizes[source]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def test_mix_is_deterministic_and_within_half_a_document_of_targets(spark):
    rng = random.Random(0)
    names = ["B", "a", "b", "c", "é", "\uffff", "🙂", None]
    sources = rng.choices(names, [1, 30, 8, 12, 3, 20, 9, 25], k=3000)
    rows = [
        (n, source, int(rng.lognormvariate(4, 1.3))) for n, source in enumerate(sources)
    ]
    docs = spark.createDataFrame(rows, SIZED_DOCUMENT_SCHEMA)
    actual = collect_sorted(jobs.build_training_mix(docs))
    sizes = {
        name: sum(size for _, source, size in rows if source == name) for name in names
    }
    targets = expected_allocation(sizes, dict(zip(names, [5, 2, 1] * 3)))
    for name in names:
        source_rows = [row for row in actual if row.source == name]
        assert {row.source_size for row in source_rows} == {sizes[name]}
        assert source_rows[0].target == pytest.approx(targets[name])
        assert (
            abs(sum(row.taken for row in source_rows) - targets[name])
            <= max(r.size for r in source_rows) / 2
        )
        full_epochs = targets[name] // sizes[name]
        assert {row.copies for row in source_rows} <= {
            full_epochs,
            min(full_epochs + 1, 2),
        }
    with configured(spark, LARGE_SCALE_SETTINGS):
        assert collect_sorted(jobs.build_training_mix(docs.repartition(7))) == actual


@pytest.mark.parametrize("power, chances", [(1, (0.2, 0.6, 1.0)), (0, (0.6, 0.6, 0.6))])
def test_sampling_rates_match_inclusion_probabilities(spark, power, chances):
    counts = {10: 3000, 30: 3000, 100: 300}
    rows = [(n, "s", size) for n, size in enumerate(Counter(counts).elements())]
    docs = spark.createDataFrame(rows, SIZED_DOCUMENT_SCHEMA)
    weights_df = spark.createDataFrame([("s", 1)], "source string, weight int")
    mixed_df = mix_sources(docs, weights_df, share=0.6, size_power=power)
    sampling_rates = dict(mixed_df.groupBy("size").avg("copies").collect())
    assert [sampling_rates[size] for size in counts] == pytest.approx(chances, abs=0.06)


def test_handles_invalid_sizes_invalid_weights_and_duplicates(spark):
    rows = [
        (1, "a", 10),
        (1, "a", 10),
        (2, "a", None),
        (3, "a", -5),
        (None, None, 10),
        (4, "empty", 0),
        (5, "unlisted", 20),
        (6, "negative", 10),
    ]
    weights = [
        ("a", 1.0),
        ("a", 1.0),
        (None, 1.0),
        ("empty", 9.0),
        ("negative", -1.0),
        ("x", 1.0),
    ]
    mixed_df = mix_sources(
        spark.createDataFrame(rows, SIZED_DOCUMENT_SCHEMA),
        spark.createDataFrame(weights, "source string, weight double"),
    )
    actual = Counter(
        (row.doc_id, row.target, row.copies, row.taken) for row in mixed_df.collect()
    )
    assert actual == {
        (1, 40, 2, 20): 2,
        (2, 40, 2, 0): 1,
        (3, 40, 2, 0): 1,
        (None, 20, 2, 20): 1,
        (4, 0, 0, 0): 1,
        (5, 0, 0, 0): 1,
        (6, 0, 0, 0): 1,
    }
    assert Counter(row.copy for row in explode_copies(mixed_df).collect()) == {
        0: 5,
        1: 5,
    }
