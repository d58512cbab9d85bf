"""Exact decimal arithmetic for money, ratings and percentages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE_TYPE = "decimal(10,2)"
TOTAL_TYPE = "decimal(20,2)"
RATING_TYPE = "decimal(3,2)"


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0, for example after an outer join or an empty sum."""
    return F.coalesce(value, F.lit(0))


def sum_or_zero(amount: Column | str) -> Column:
    """Aggregate the non-null amounts into an exact sum, or 0 if there are none."""
    return coalesce_zero(F.sum(amount)).cast(TOTAL_TYPE)


def rounded_ratio(total: Column | str, count: Column | str, result_type: str) -> Column:
    """Return ``total / count`` rounded half away from zero to two decimals, or null if count is 0.

    Rounds only once. ``avg`` is unsuitable: it keeps six decimal places, which causes double
    rounding, and converts integers to doubles, which can round exact ties the wrong way.
    """
    total = _to_column(total)
    count = F.nullif(_to_column(count).cast("bigint"), F.lit(0))
    rounding_offset = F.when(total < 0, -count).otherwise(count)
    hundredths = F.call_function("div", total * 200 + rounding_offset, count * 2)
    return (hundredths * F.expr("0.01")).cast(result_type)
