"""Percentage calculation and the two rounding modes used for published metrics.

Spark's ``round`` and ``bround`` operate on a double's shortest decimal representation, so 23 of
160 would round to 14.38. Warehouses and pandas scale the binary value directly and return 14.37.
These helpers match the warehouse and pandas behaviour.
"""

from pyspark.sql import Column
from pyspark.sql.functions import floor, rint, try_divide


def percentage(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null on division by zero."""
    return try_divide(numerator, denominator) * 100


def round_half_up(value: Column, decimals: int) -> Column:
    """Round a non-negative double, with ties rounded up."""
    scale = 10**decimals
    return floor(value * scale + 0.5) / scale


def round_half_even(value: Column, decimals: int) -> Column:
    """Round a double, with ties rounded to even (banker's rounding)."""
    scale = 10**decimals
    return rint(value * scale) / scale
