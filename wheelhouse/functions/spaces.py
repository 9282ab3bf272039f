"""White space at the ends of a text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every kind of white space, tabs, line breaks and no-break spaces included.
EDGE_SPACE = r"\A[\s\p{Z}]+|[\s\p{Z}]+\z"


def stripped(c: Column) -> Column:
    return F.regexp_replace(c, EDGE_SPACE, "")
