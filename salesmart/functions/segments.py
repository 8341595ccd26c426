"""Spend-based customer segments."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Segment thresholds: spend strictly above PREMIUM_ABOVE is Premium, strictly
# above GOLD_ABOVE is Gold, anything else Standard.
PREMIUM_ABOVE = Decimal("1000")
GOLD_ABOVE = Decimal("500")
SEGMENTS = ("Premium", "Gold", "Standard")


def spend_segment(
    spend: Column | str,
    premium_above: Decimal = PREMIUM_ABOVE,
    gold_above: Decimal = GOLD_ABOVE,
) -> Column:
    """'Premium' above ``premium_above``, 'Gold' above ``gold_above``, else 'Standard'.

    Thresholds are strict: exactly 1000.00 is Gold and exactly 500.00 Standard.
    A NULL spend is Standard, like a spend of nothing.
    """
    s = F.col(spend) if isinstance(spend, str) else spend
    return (
        F.when(s > F.lit(Decimal(premium_above)), F.lit("Premium"))
        .when(s > F.lit(Decimal(gold_above)), F.lit("Gold"))
        .otherwise(F.lit("Standard"))
    )
