"""Account sides and currency classes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Account side codes are Cyrillic letters: asset (U+0410) and liability (U+041F).
ASSET = "А"
LIABILITY = "П"

# Currency codes that both denote the rouble.
DOMESTIC_CODES = ("810", "643")


def is_domestic(code: Column) -> Column:
    """True for rouble codes; null-safe (a null code is foreign)."""
    return F.coalesce(code.isin(*DOMESTIC_CODES), F.lit(False))


def signed(side: Column, debit_minus_credit: Column) -> Column:
    """Balance effect of a debit-minus-credit movement on an account side.

    Asset accounts grow with debits, liability accounts with credits; any
    other side (Latin 'A', null) gives null.
    """
    return F.when(side == ASSET, debit_minus_credit).when(side == LIABILITY, -debit_minus_credit)
