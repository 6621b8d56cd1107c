"""Numeric column expressions that stay defined under ANSI mode.

Spark 4 runs with ANSI semantics: a division by zero or a bad cast throws,
and ``corr`` throws on a constant series. These helpers return NULL instead,
so one odd series never aborts a job over all of them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


NUMBER = r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*"


def parse_double(col: Column) -> Column:
    """Text to double, white space around it aside; NULL for empty or non-numeric text.

    A cast alone would also take ``NaN``, ``Infinity`` and ``1.5d``. It ignores the white space itself,
    which saves replacing it in every value.
    """
    return F.when(col.rlike(f"^{NUMBER}$"), col.try_cast("double"))


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator, NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator, denominator)


def change_rate(now: Column, before: Column) -> Column:
    """Relative change (now - before) / before; NULL on a zero base."""
    return F.try_divide(now - before, before)


def clamp(col: Column, low: float = -1.0, high: float = 1.0) -> Column:
    """Limit to [low, high], keeping NULL."""
    return F.when(col.isNull(), None).otherwise(F.least(F.greatest(col, F.lit(low)), F.lit(high)))


def varies(x: Column, beside: Column | None = None) -> Column:
    """Whether ``x`` has two different values, as an aggregate over rows where ``beside`` is not NULL.

    A computed spread cannot tell: merging partial sums leaves a constant
    series with a tiny spread above zero.
    """
    seen = x if beside is None else F.when(beside.isNotNull(), x)
    return F.coalesce(F.min(seen) < F.max(seen), F.lit(False))


def spread_or_zero(spread: Column, x: Column, beside: Column | None = None) -> Column:
    """The aggregate ``spread`` of ``x`` (a deviation or centred sum), exactly 0 where ``x`` is constant."""
    return F.when(varies(x, beside) | spread.isNull(), spread).otherwise(F.lit(0.0))


def pearson(y: Column, x: Column) -> Column:
    """Pearson correlation as an aggregate, NULL when undefined.

    Built from the centred sums ``regr_sxy / sqrt(regr_sxx * regr_syy)``: one
    pass, numerically stable, and NULL (not an error) for one row or a
    constant variable. Rounding can push |r| a hair past 1, so it is clamped.
    """
    r = clamp(F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x))))
    return F.when(varies(x, y) & varies(y, x), r)


def round_tenth(col: Column) -> Column:
    """Round to one decimal, halves away from zero on the shortest decimal form.

    Spark's ``round`` on a double goes through its shortest decimal string,
    so 0.25 gives 0.3 and -0.25 gives -0.3; adding 0.0 turns -0.0 into 0.0.
    """
    return F.round(col, 1) + F.lit(0.0)


def floor_bin(col: Column, width: int) -> Column:
    """Lower edge of the bin of the given width: floor(x / width) * width, as BIGINT."""
    if width == 1:
        return F.floor(col)
    return F.floor(col / F.lit(width)) * F.lit(width)


EXACT_SUM = "decimal(38,18)"


def exact_sum(col: Column) -> Column:
    """Sum of doubles that does not depend on the order of the rows.

    Each value is held as a DECIMAL(38,18) (18 decimal places, magnitudes
    below 1e20); decimal addition is exact and associative, so partitioning
    and merge order cannot change the result, which is rounded back to
    double once. A series with larger values is summed as doubles.
    """
    exact = F.try_sum(col.try_cast(EXACT_SUM)).cast("double")
    return F.coalesce(F.when(F.max(F.abs(col)) < F.lit(1e20), exact), F.sum(col))
