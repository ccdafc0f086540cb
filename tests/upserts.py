"""Check the validated results table against an in-memory model of sequential upserts."""

from pyspark.sql import DataFrame

from gradeloop.sources.tables import VALIDATED_RESULTS
from tests.comparing import assert_same_rows, collect_rows
from tests.datasets import read_rows


def assert_upserted(actual_df: DataFrame, data_dir: str, updates: list[tuple]) -> None:
    """Assert that `actual_df` equals the dataset's validated rows with `updates` upserted in order.

    Each update is a tuple of (question, reference answer, generated answer, score, attempt,
    timestamp).
    """
    initial_rows = read_rows(data_dir, VALIDATED_RESULTS)
    expected = {row[1]: row[1:] for row in initial_rows}
    for question, reference_answer, *updated_values in updates:
        original_reference = (
            expected[question][1] if question in expected else reference_answer
        )
        expected[question] = (question, original_reference, *updated_values)

    actual_rows = sorted(collect_rows(actual_df, *VALIDATED_RESULTS.columns))
    assert_same_rows([row[1:] for row in actual_rows], expected.values())
    assert [row[:2] for row in actual_rows[: len(initial_rows)]] == [
        row[:2] for row in initial_rows
    ]
    assert len({row[0] for row in actual_rows}) == len(actual_rows) > len(initial_rows)
