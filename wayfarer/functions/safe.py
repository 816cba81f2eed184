"""Null-safe arithmetic that works with ANSI mode on."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_div(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double; null for a zero or null divisor."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def flag(condition: Column) -> Column:
    """1 when the condition holds, 0 when it fails, null when it is unknown."""
    return condition.cast("int")
