"""Daily turnover per account: the turnover mart.

Each posting has a credit leg and a debit leg.  ``inline`` turns one scan of
the postings into two leg rows, and one grouped aggregation sums both sides
per day and account: a full outer join of credit and debit totals in a single
shuffle.  Partial aggregation on the map side absorbs hot accounts.  The
rouble columns multiply the day's sum by a rate looked up afterwards, on at
most one row per account and day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.functions.money import MONEY, WIDE, to_roubles
from saldo.operators.rates import daily_rate_any_currency, rate_calendar
from saldo.operators.validity import attach_version

TURNOVER_COLUMNS = [
    "on_date",
    "account_rk",
    "credit_amount",
    "credit_amount_rub",
    "debet_amount",
    "debet_amount_rub",
]


def posting_legs(postings: DataFrame, *keep: str) -> DataFrame:
    """Loaded postings as leg rows: on_date, account_rk, credit_amount, debet_amount.

    A credit leg carries only ``credit_amount`` and a debit leg only
    ``debet_amount``, so sums per account keep a side null when it had no
    postings.
    """
    none = F.lit(None).cast(MONEY)
    return postings.select(
        *keep,
        F.inline(
            F.array(
                F.struct(
                    F.col("oper_date").alias("on_date"),
                    F.col("credit_account_rk").alias("account_rk"),
                    F.col("credit_amount").alias("credit_amount"),
                    none.alias("debet_amount"),
                ),
                F.struct(
                    F.col("oper_date").alias("on_date"),
                    F.col("debet_account_rk").alias("account_rk"),
                    none.alias("credit_amount"),
                    F.col("debet_amount").alias("debet_amount"),
                ),
            )
        )
    )


def leg_sums(postings: DataFrame, *by: str) -> DataFrame:
    """Credit and debit sums per day and account, and per value of the columns ``by``; a side without amounts is null."""
    return (
        posting_legs(postings, *by)
        .groupBy("on_date", "account_rk", *by)
        .agg(
            F.sum("credit_amount").cast(MONEY).alias("credit_amount"),
            F.sum("debet_amount").cast(MONEY).alias("debet_amount"),
        )
    )


def daily_sums(
    postings: DataFrame, start: dt.date, end: dt.date, days: list[dt.date] | None = None
) -> DataFrame:
    """Credit and debit sums per day and account in account currency.

    A side with no postings, or only null amounts, is null.  The date filter
    sits on the scan (pushed down when the table is partitioned by day);
    ``days`` narrows the range to the listed days.
    """
    in_range = postings.filter(F.col("oper_date").between(F.lit(start), F.lit(end)))
    if days is not None:
        in_range = in_range.filter(F.col("oper_date").isin(list(days)))
    return leg_sums(in_range)


def account_turnover(
    postings: DataFrame,
    accounts: DataFrame,
    rates: DataFrame,
    start: dt.date,
    end: dt.date,
    days: list[dt.date] | None = None,
) -> DataFrame:
    """Turnover mart rows for [start, end], converted at the account currency's rate.

    The rate is that of the currency of the account's version valid on the
    day (latest start winning), taken from the rate valid that day (latest
    start, null end open); it is 1 when the account has no version, the
    currency has no rate, or the rate is null.  ``days`` limits the result to
    the listed days of the range, for refreshing only days that changed.
    """
    return in_roubles(daily_sums(postings, start, end, days), accounts, rates, start, end)


def in_roubles(sums: DataFrame, accounts: DataFrame, rates: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Turnover mart rows from sums per day and account, converted as `account_turnover` says."""
    with_currency = attach_version(
        sums,
        accounts,
        key="account_rk",
        day="on_date",
       
        columns=["currency_rk"],
    )
    calendar = (
        rate_calendar(rates, start, end).select("currency_rk", "on_date", "rate")
    )
    # One row per currency and day, however large the ledger is.
    joined = with_currency.join(F.broadcast(calendar), ["currency_rk", "on_date"], "left")
    rate = F.coalesce(F.col("rate"), F.lit(1))
    return joined.select(
        "on_date",
        "account_rk",
        "credit_amount",
        to_roubles(F.col("credit_amount"), rate).alias("credit_amount_rub"),
        "debet_amount",
        to_roubles(F.col("debet_amount"), rate).alias("debet_amount_rub"),
    )


def account_turnover_as_written(postings: DataFrame, rates: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Turnover as the source procedure computes it: one rate per day for all accounts.

    Rouble accounts are multiplied by a foreign rate as well, so rouble amounts of busy accounts need more digits.
    """
    sums = daily_sums(postings, start, end)
    daily = daily_rate_any_currency(rates, start, end).select("on_date", "rate")
    joined = sums.join(daily, "on_date", "left")
    rate = F.coalesce(F.col("rate"), F.lit(1))
    return joined.select(
        "on_date",
        "account_rk",
        "credit_amount",
        to_roubles(F.col("credit_amount"), rate, WIDE).alias("credit_amount_rub"),
        "debet_amount",
        to_roubles(F.col("debet_amount"), rate, WIDE).alias("debet_amount_rub"),
    )
