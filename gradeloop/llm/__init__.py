"""Operators that turn raw web text into training data for a language model.

Nothing else in the library imports this package. All operators follow these conventions:

- Text is never truncated, and null text is treated as an empty string.
- Duplicate rows each produce a result, and empty input produces empty output.
- An output column replaces any input column of the same name. No other names are reserved.
- Reused intermediate results are materialized under `spark.checkpoint.dir`, and all randomness is
  derived by hashing the data, so results are deterministic even after executor loss.
"""

from gradeloop.models.shipping import register_module_by_value

register_module_by_value(__name__)
