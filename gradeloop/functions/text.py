"""Column expressions for question and answer text."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, expr, lit

from gradeloop.functions.sql import is_in, literal

# Placeholders that spreadsheets and DataFrame libraries write for missing values.
NA_VALUES = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# The code points with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A token is a run of Unicode letters and numbers.
TOKEN_PATTERN = r"[\p{L}\p{N}]+"
TOKEN_SEPARATOR_PATTERN = r"[^\p{L}\p{N}]+"


def null_if_missing(text: str) -> Column:
    """Replace empty strings and missing-value placeholders with null."""
    return expr(f"IF({is_in(text, NA_VALUES)}, NULL, {text})")


def strip_whitespace(text: str) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return expr(f"btrim({text}, {literal(WHITE_SPACE)})")


def truncate_text(text: str, width: int) -> Column:
    """Truncate text to `width` code points for display, appending '...' if it was longer."""
    return expr(
        f"IF(length({text}) > {width:d}, left({text}, {width:d}) || '...', {text})"
    )


def build_prompt(instruction: str, question: str = "question") -> Column:
    """Build the model prompt for a question, or null if the question is null."""
    return concat(lit(f"{instruction}\n\nPregunta: "), question, lit("\n\nRespuesta:"))
