"""Exact money arithmetic.

Amounts are decimal(23,8) and rates decimal(14,8).  A product of the two is an
exact decimal(38,16), rounded once, half away from zero, back to 8 decimals.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(23,8)"
RATE = "decimal(14,8)"
WIDE = "decimal(38,8)"


def to_money(value: Column | str) -> Column:
    """A double or decimal as decimal(23,8), rounded half away from zero."""
    col = F.col(value) if isinstance(value, str) else value
    return col.cast(MONEY)


def to_rate(value: Column | str) -> Column:
    col = F.col(value) if isinstance(value, str) else value
    return col.cast(RATE)


def to_roubles(amount: Column, rate: Column, kind: str = MONEY) -> Column:
    """amount x rate, both narrowed to their declared types, rounded to 8 decimals, as a value of type ``kind``.

    Most accounts are kept in roubles, at a rate of 1, which needs no product of long decimals.
    """
    amount, rate = amount.cast(MONEY), rate.cast(RATE)
    return F.when(rate == F.lit(1).cast(RATE), amount.cast(kind)).otherwise(F.round(amount * rate, 8).cast(kind))
