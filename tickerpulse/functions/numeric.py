"""Numeric helpers: NaN handling, exact means and half-to-even rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickerpulse.functions.text import col_of

# Decimal type used to average scores exactly, independent of row order.
EXACT = "decimal(38,10)"


def clean_score(c: Column | str) -> Column:
    """A score with NaN turned into null, so that it neither poisons means nor passes thresholds."""
    s = col_of(c)
    return F.when(~F.isnan(s), s)


def is_scored(c: Column | str) -> Column:
    s = col_of(c)
    return s.isNotNull() & ~F.isnan(s)


def exact_mean(c: Column | str) -> Column:
    """Aggregate: the mean of a (NaN-free) double column, summed in decimal so it is order-free."""
    return F.avg(col_of(c).cast(EXACT))


def round_even(c: Column, digits: int) -> Column:
    """Round half to even on the decimal value and return a double."""
    return F.bround(c, digits).cast("double")


def mean_rounded(c: Column | str, digits: int = 3) -> Column:
    """Aggregate: exact mean of the non-null values rounded half to even, as a double."""
    return round_even(exact_mean(c), digits)
