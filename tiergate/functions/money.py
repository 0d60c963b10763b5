"""Decimal types for monetary amounts. Sums of doubles would depend on row order."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(10,2)"
TOTAL_TYPE = "decimal(20,2)"
RATE_TYPE = "decimal(12,6)"
USD_TOTAL_TYPE = "decimal(33,8)"

ONE_CENT = Decimal("0.01")


def coalesce_zero(amount: Column, data_type: str) -> Column:
    """Cast an amount to the given decimal type, replacing null with 0."""
    return F.coalesce(amount.cast(data_type), F.lit(0).cast(data_type))
