"""Trip measures: missing values, per-trip speed and stored rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean(value: Column) -> Column:
    """A measure with NaN turned into null, so that means skip it."""
    return F.when(~F.isnan(value), value)


def speed_kmh(distance_m: Column, duration_s: Column) -> Column:
    """Speed in km/h: distance over duration, times 3.6.

    Null when either input is null or NaN and when the duration is zero
    (so 0/0 is null too); negative inputs follow the formula.
    """
    dist = clean(distance_m)
    dur = clean(duration_s)
    return F.when(dur != 0, dist / dur * 3.6)


def round2_decimal(value: Column) -> Column:
    """Round a double to two places as ``decimal(18,2)``.

    The rounding works on the exact binary value, ties to even, as Python's
    ``round(x, 2)`` does: 2.675 is stored as 2.67499.. and gives 2.67, and
    0.125 gives 0.12.  ``format_number`` rounds that way; a cast to decimal
    would round the shortest decimal text instead.  Non-finite values give null.
    """
    finite = value.isNotNull() & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))
    text = F.translate(F.format_number(value, 2), ",", "")
    return F.when(finite, text.try_cast("decimal(18,2)"))


def exact_avg(value: Column) -> Column:
    """Mean of a measure (NaN already removed) that hardly depends on the order of summation.

    The part of each value that a decimal with six places holds is summed exactly; what is left of
    it, which is nothing for measures as recorded, is summed as a double.  So two runs over the same
    rows give the same mean, and very large, infinite and tiny values count like any other.
    """
    held = value.try_cast("decimal(18,6)")
    rest = F.sum(value - F.coalesce(held.cast("double"), F.lit(0.0)))
    return (F.coalesce(F.sum(held).cast("string").cast("double"), F.lit(0.0)) + rest) \
        / F.nullif(F.count(value), F.lit(0))
