"""Column expressions built only from Spark's built-in functions, so they stay inside whole-stage codegen."""

from omoplift.functions.columns import (
    asc_last,
    clean_cell,
    decode_sex,
    is_integer_text,
    is_local_concept,
    month_start,
    null_of,
    repair_interval,
    strip_dots,
    unit_spelling_key,
)

__all__ = [
    "asc_last",
    "clean_cell",
    "decode_sex",
    "is_integer_text",
    "is_local_concept",
    "month_start",
    "null_of",
    "repair_interval",
    "strip_dots",
    "unit_spelling_key",
]
