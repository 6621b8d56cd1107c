"""Text cleanup of names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def production_name(col: Column) -> Column:
    """Names of the production statistics: every comma and parenthesis deleted."""
    return F.translate(col, ",()", "")


def price_name(col: Column) -> Column:
    """Names of the price statistics: ``', '`` becomes one space, double quotes go."""
    return F.replace(F.replace(col, F.lit(", "), F.lit(" ")), F.lit('"'))
