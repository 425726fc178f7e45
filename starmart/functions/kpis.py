"""Advertising KPIs over the columns ``impression``, ``clicks``, ``cost`` and ``revenue``.

A KPI is 0 unless its denominator is positive. With a positive denominator, a null numerator yields
null and a negative numerator (a credit) keeps its sign.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when

from starmart.functions.columns import ColumnOrName, as_column


def rate(
    numerator: ColumnOrName,
    denominator: ColumnOrName,
    per: int = 1,
    places: int | None = None,
) -> Column:
    """Compute ``numerator / denominator * per``, optionally rounding half away from zero."""
    denominator = as_column(denominator)
    value = as_column(numerator).cast("double") / denominator * per
    return when(
        denominator > 0, value if places is None else F.round(value, places)
    ).otherwise(0.0)


def ctr(places: int | None = 4) -> Column:
    """Compute click-through rate as a fraction, not capped at 1."""
    return rate("clicks", "impression", places=places)


def cpc(places: int | None = 2) -> Column:
    """Compute cost per click."""
    return rate("cost", "clicks", places=places)


def rpm(places: int | None = 2) -> Column:
    """Compute revenue per thousand impressions."""
    return rate("revenue", "impression", per=1000, places=places)
