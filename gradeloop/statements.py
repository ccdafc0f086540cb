"""Reference SQL, in DuckDB's dialect, for each job's output with its default options.

The statements favor simplicity over scalability, and the tests use them to compute expected
results. Each job's statement is in the `sql` folder next to its code. `@name` is a placeholder for
the common table expressions (CTEs) in `name.sql`, which is stored next to the code it describes.
"""

import re
from functools import cache
from importlib.resources import files


@cache
def _read(*packages: str) -> dict[str, str]:
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8").strip()
        for package in packages
        for file in (files(f"gradeloop.{package}") / "sql").iterdir()
    }


def expand_ctes(statement: str) -> str:
    """Recursively replace each `@name` placeholder with the CTEs it refers to."""
    shared_ctes = _read("sources", "models", "operators")
    return re.sub(
        r"@(\w+)", lambda match: expand_ctes(shared_ctes[match[1]]), statement
    )


def get_statements() -> dict[str, str]:
    """Return the statements keyed by job name. They reference the dataset's tables by name."""
    return {
        job: expand_ctes(statement)
        for job, statement in _read("plans", "streaming").items()
    }
