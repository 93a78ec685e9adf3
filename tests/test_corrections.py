"""Days closed one by one, full redeliveries and corrected rates, on made-up rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from saldo.plans import ledger as J
from saldo.sources.store import fresh_store

DAY = dt.timedelta(days=1)
EVE = dt.date(2023, 12, 31)
DAYS = [EVE + i * DAY for i in range(1, 7)]
MONEY = "decimal(23,8)"
POSTINGS = f"oper_date date, credit_account_rk long, debet_account_rk long, credit_amount {MONEY}, debet_amount {MONEY}"


def posting(day, credited, debited, amount):
    value = None if amount is None else Decimal(amount)
    return day, credited, debited, value, value


ROWS = [posting(d, 1 + i % 3, 1 + (i + 1) % 3, 10 + i) for i, d in enumerate(DAYS)] + [posting(DAYS[4], 2, 3, 5)] * 2


def make_store(spark, label):
    """Account 1 is closed on the third day, account 2 changes sides on the fourth; currency 9 has a rate of 2."""
    store = fresh_store(spark, label)
    spans = [(1, 0, 1, "А", 9), (1, 3, 5, "А", 9), (2, 0, 2, "А", 7), (2, 3, 5, "П", 7), (3, 0, 5, "П", 9)]
    accounts = [(DAYS[a], DAYS[b], rk, f"{rk:020d}", side, currency, "840") for rk, a, b, side, currency in spans]
    store.replace_table(spark.createDataFrame(accounts, store.table("md_account_d").schema), "md_account_d")
    store.replace_table(rates(spark, (EVE, 2)), "md_exchange_rate_d")
    snapshot = [(EVE, 1, 9, Decimal(100)), (EVE, 3, 9, Decimal(40))]
    store.replace_table(spark.createDataFrame(snapshot, store.table("ft_balance_f").schema), "ft_balance_f")
    J.seed_opening(store, J.StoreSources(store), EVE)
    return store


def rates(spark, *starts):
    return spark.createDataFrame(
        [(d, None, 9, Decimal(rate), "840") for d, rate in starts],
        "data_actual_date date, data_actual_end_date date, currency_rk long, reduced_cource decimal(14,8), code_iso_num string",
    )


def marts(store):
    return [sorted(map(tuple, store.table(t).collect()), key=str) for t in (J.TURNOVER, J.BALANCE)]


def from_scratch(spark, rows, rate_rows=None):
    store = make_store(spark, "whole")
    if rate_rows is not None:
        store.replace_table(rate_rows, "md_exchange_rate_d")
        J.seed_opening(store, J.StoreSources(store), EVE)
    store.replace_table(spark.createDataFrame(rows, POSTINGS), "ft_posting_f")
    J.backfill(store, J.StoreSources(store), DAYS[0], DAYS[-1])
    return marts(store)


def test_a_late_posting_outdates_the_stored_states(spark):
    store = make_store(spark, "outdated")
    store.replace_table(spark.createDataFrame(ROWS[1:], POSTINGS), "ft_posting_f")
    for start, end in ((DAYS[0], DAYS[2]), (DAYS[3], DAYS[4]), (DAYS[5], DAYS[5])):
        J.backfill(store, J.StoreSources(store), start, end)
    assert store.slices(J.STATE) == [DAYS[2], DAYS[4]]
    store.append(spark.createDataFrame(ROWS[:1], POSTINGS), "ft_posting_f")
    J.refresh_turnover(store, J.StoreSources(store), DAYS[0], DAYS[0])
    assert store.slices(J.STATE) == []
    J.refresh_balances(store, J.StoreSources(store), DAYS[0], DAYS[1])
    J.refresh_balances(store, J.StoreSources(store), DAYS[2], DAYS[5])
    assert marts(store) == from_scratch(spark, ROWS)
