"""Numeric text as written in the climate files.

Values may be empty, ``M`` (missing), carry surrounding white space, or be a
plain decimal number.  Only decimal numbers are read; anything else is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wheelhouse.functions.spaces import stripped

# A decimal number with optional sign, fraction and exponent.
DECIMAL_PATTERN = r"\A[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"


def _decimal_text(c: Column | str) -> Column:
    s = stripped(F.col(c) if isinstance(c, str) else c)
    return F.when(s.rlike(DECIMAL_PATTERN), s)


def decimal_float(c: Column | str) -> Column:
    """Decimal text to a 32-bit float, NULL when not a number."""
    return _decimal_text(c).try_cast("float")


def decimal_double(c: Column | str) -> Column:
    """Decimal text to a 64-bit float, NULL when not a number."""
    return _decimal_text(c).try_cast("double")


def truncated_int(c: Column | str) -> Column:
    """Decimal text to an integer truncated toward zero (-3.7 gives -3)."""
    return decimal_double(c).try_cast("int")
