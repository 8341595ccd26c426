"""Money arithmetic in exact decimals.

Line totals and profit are computed on ``decimal`` columns with ``Decimal``
literals: multiplying a decimal by the Python float ``0.3`` would silently turn
the column into a double and move some cents. Spark's ``round`` rounds half up.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart.sources.schemas import MONEY

# Profit is a flat share of the line total.
PROFIT_RATE = Decimal("0.3")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def zero() -> Column:
    return F.lit(Decimal("0.00")).cast(MONEY)


def line_total(quantity: Column | str = "quantity", unit_price: Column | str = "unit_price") -> Column:
    """quantity x unit_price as decimal(18,2); NULL if either is NULL."""
    return (_col(quantity) * _col(unit_price)).cast(MONEY)


def line_profit(total: Column | str = "line_total", rate: Decimal = PROFIT_RATE) -> Column:
    """A line's profit: its total times ``rate``, rounded half up to cents."""
    return F.round(_col(total) * F.lit(rate), 2).cast(MONEY)


def money_sum(col: Column | str) -> Column:
    """Sum of a money column ignoring NULLs; 0.00 when there is nothing to sum."""
    return F.coalesce(F.sum(_col(col)), zero()).cast(MONEY)


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double; NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def pct_change(current: Column, previous: Column) -> Column:
    """(current - previous) / previous x 100 as a double; NULL without a non-zero previous."""
    return ratio(current - previous, previous) * F.lit(100.0)
