"""Column expressions shared by the operators.  All are built-in Spark
expressions, so they stay inside whole-stage code generation."""
from wheelhouse.functions.numbers import decimal_float, decimal_double, truncated_int
from wheelhouse.functions.timeparse import wall_clock, iso_date

__all__ = [
    "wall_clock",
    "iso_date",
    "decimal_float",
    "decimal_double",
    "truncated_int",
]
