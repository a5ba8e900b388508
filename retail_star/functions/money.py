"""Money expressions: exact decimal arithmetic on order lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def line_total(quantity: Column, price: Column) -> Column:
    """quantity x unit price as decimal(18,2); null when either is null."""
    return (quantity.cast("decimal(10,0)") * price).cast("decimal(18,2)")


def money_sum(c) -> Column:
    """Exact sum of a decimal(18,2) column as decimal(28,2), nulls skipped."""
    return F.sum(c).cast("decimal(28,2)")


def ratio(num: Column, den: Column) -> Column:
    """num / den as an unrounded double; null when den is zero or null."""
    return F.try_divide(num.cast("double"), den.cast("double"))
