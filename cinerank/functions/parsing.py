"""Strict text-to-number parsing as JVM-side column expressions.

Rating files and request text come from users, so every field is checked
against an ASCII pattern before it is cast.  Spark's own casts accept more
than we want (other digit scripts, ``NaN``, ``Infinity``, type suffixes), and
in ANSI mode they raise instead of marking a row as bad.  Each parser here
returns ``NULL`` for a field that does not parse, so a caller can quarantine
the row or reject its file or request instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally signed run of ASCII digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# An optionally signed ASCII decimal: digits with an optional fraction, or a
# bare fraction, then an optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# ASCII white space removed around fields (space, tab, CR, LF, FF, VT).
_EDGE_SPACE = " \t\r\n\f\v"


def trim_space(c: Column) -> Column:
    """Remove ASCII white space at both ends of a string."""
    return F.btrim(c, F.lit(_EDGE_SPACE))


def strip_trailing_cr(c: Column) -> Column:
    """Drop one trailing carriage return, as left by CRLF line ends."""
    return F.when(F.endswith(c, F.lit("\r")), F.left(c, F.length(c) - 1)).otherwise(c)


def parse_int32(field: Column) -> Column:
    """Trimmed ASCII integer within the signed 32-bit range, else NULL."""
    t = trim_space(field)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("int"))


def parse_int64(field: Column) -> Column:
    """Trimmed ASCII integer within the signed 64-bit range, else NULL."""
    t = trim_space(field)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))


def parse_finite_double(field: Column) -> Column:
    """Trimmed ASCII decimal number that is finite as a double, else NULL."""
    t = trim_space(field)
    d = t.try_cast("double")
    return F.when(
        t.rlike(DECIMAL_PATTERN) & (F.abs(d) < F.lit(float("inf"))), d
    )


def split_fields(line: Column, delimiter: str = ",") -> Column:
    """Split a line into its fields, keeping empty ones (limit -1)."""
    return F.split(line, delimiter, -1)


def field(fields: Column, position: int) -> Column:
    """The 1-based field of a split line, NULL when the line is shorter."""
    return F.get(fields, position - 1)
