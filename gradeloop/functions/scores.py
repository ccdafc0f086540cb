"""Column expressions for bucketing scores and computing percentages."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, greatest, least, lit

from gradeloop.functions.sql import literal
from gradeloop.settings import LOW_SCORE

# Report bands and stored quality levels, each mapped to its inclusive lower bound.
SCORE_BANDS = {
    "0.7-1.0 (Excelente)": 0.7,
    "0.6-0.7 (Bueno)": 0.6,
    "0.5-0.6 (Regular)": 0.5,
    "<0.5 (Malo)": None,
}
QUALITY_LEVELS = {"alta": 0.75, "media": 0.5, "baja": None}


def _bucket_score(score: str, thresholds: dict[str, float | None]) -> Column:
    *bounded_buckets, (lowest_label, _) = thresholds.items()
    cases = " ".join(
        f"WHEN {score} >= {literal(threshold)} THEN '{label}'"
        for label, threshold in bounded_buckets
    )
    return expr(f"CASE {cases} WHEN {score} IS NOT NULL THEN '{lowest_label}' END")


def score_band(score: str) -> Column:
    """Return the report band for a score."""
    return _bucket_score(score, SCORE_BANDS)


def quality_level(score: str) -> Column:
    """Return the quality level stored with a score, or null if the score is null."""
    return _bucket_score(score, QUALITY_LEVELS)


def zero_if_missing(score: str) -> Column:
    """Replace null and NaN with 0. Spark orders NaN above all numbers, so it passes thresholds."""
    return expr(f"coalesce(nanvl({score}, 0D), 0D)")


def clamp_score(score: str) -> Column:
    """Clamp the score to [0, 1], treating null and NaN as 0."""
    return least(greatest(zero_if_missing(score), lit(0.0)), lit(1.0))


def low_score_reason(score: str) -> Column:
    """The retry reason that names the score, such as `score_bajo_0.4200`."""
    return expr(f"format_string('{LOW_SCORE}_%.4f', round({score}, 4))")


def percent(part: str, total: str, digits: int | None = None) -> Column:
    """Return `part` as a percentage of `total`, rounded to `digits` if set; null if total is 0."""
    percent_sql = f"try_divide(100D * ({part}), {total})"
    return expr(percent_sql if digits is None else f"round({percent_sql}, {digits:d})")
