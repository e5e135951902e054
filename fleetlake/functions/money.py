"""Sums and ratios of monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(20,2)"


def sum_or_zero(values: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return F.coalesce(F.sum(values), F.lit(0))


def sum_money(amounts: Column | str) -> Column:
    """Sum the non-null amounts as an exact decimal, returning 0 if there are none."""
    return sum_or_zero(amounts).cast(MONEY)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide ``numerator`` by ``denominator`` as doubles, returning null unless ``denominator`` is positive."""
    return F.when(
        denominator > 0, numerator.cast("double") / denominator.cast("double")
    )
