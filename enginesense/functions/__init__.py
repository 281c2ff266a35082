"""Column expressions shared by the jobs; all run inside the JVM."""

from enginesense.functions.columns import (
    decode_label,
    finite_or_null,
    nan_to_null,
    normal_quantile,
    parse_number,
    seeded_hash,
    strip_white_space,
)

__all__ = [
    "decode_label",
    "finite_or_null",
    "nan_to_null",
    "normal_quantile",
    "parse_number",
    "seeded_hash",
    "strip_white_space",
]
