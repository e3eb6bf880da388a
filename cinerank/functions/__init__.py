"""Column expressions used inside the operators."""

from cinerank.functions.parsing import (
    parse_finite_double,
    parse_int32,
    parse_int64,
    split_fields,
    strip_trailing_cr,
    trim_space,
)
from cinerank.functions.vectors import dot, is_usable_vector, scaled

__all__ = [
    "dot",
    "is_usable_vector",
    "parse_finite_double",
    "parse_int32",
    "parse_int64",
    "scaled",
    "split_fields",
    "strip_trailing_cr",
    "trim_space",
]
