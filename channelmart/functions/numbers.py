"""Numeric rounding and parsing rules for the warehouse."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_mean(total: Column, count: Column) -> Column:
    """Compute a mean of integers, rounded half up to two decimal places.

    Spark's decimal ``avg`` would round twice.
    """
    return (total.cast("decimal(19,0)") / count.cast("decimal(19,0)")).cast(
        "decimal(12,2)"
    )


def round_double(value: Column, scale: int) -> Column:
    """Round a double's exact binary value half to even, returning a string for the caller to cast.

    ``round`` and ``bround`` use the shortest decimal representation instead, so they treat 0.15
    as a tie even though the stored value is slightly lower.
    """
    return F.replace(F.format_number(value, scale), F.lit(","))


def parse_integer(text: Column, data_type: str) -> Column:
    """Parse an integer literal as the given SQL type, returning null if invalid or out of range."""
    return F.when(text.rlike(r"^\s*[+-]?[0-9]+\s*\z"), text.try_cast(data_type))
