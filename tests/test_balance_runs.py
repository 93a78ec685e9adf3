"""Daily balances move between tasks as runs of days, not as a row for every day."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from saldo.functions.sides import ASSET, LIABILITY
from saldo.operators import balance as B

START, END = dt.date(2024, 1, 1), dt.date(2024, 6, 30)


@pytest.fixture(scope="module")
def tables(spark):
    def day(month: int, number: int) -> dt.date:
        return dt.date(2024, month, number)

    accounts = spark.createDataFrame(
        [(1, dt.date(2020, 1, 1), END, ASSET, 10), (2, day(2, 5), day(2, 11), LIABILITY, 20), (3, day(6, 30), END, ASSET, None)],
        "account_rk bigint, data_actual_date date, data_actual_end_date date, char_type string, currency_rk bigint",
    )
    opening = spark.createDataFrame([(1, Decimal(100))], "account_rk bigint, balance_out decimal(23,8)")
    turnover = spark.createDataFrame(
        [(day(1, 7), 1, Decimal(5), None), (day(1, 8), 1, None, Decimal(1)), (day(2, 6), 2, None, Decimal(7))],
        "on_date date, account_rk bigint, debet_amount decimal(23,8), credit_amount decimal(23,8)",
    )
    rates = spark.createDataFrame(
        [(START, day(1, 7), 10, Decimal(2)), (day(1, 9), None, 10, Decimal(3)), (day(2, 7), None, 20, None)],
        "data_actual_date date, data_actual_end_date date, currency_rk bigint, reduced_cource decimal(14,8)",
    )
    return accounts, opening, turnover, rates


def test_few_rows_move(tables):
    accounts, opening, turnover, _ = tables
    pieces = B.grouped_by_day(B.balance_runs(accounts, opening, turnover, START, END), START).collect()
    assert len(pieces) < 35  # for 190 rows of the mart
    for p in pieces:
        assert p["on_date"] <= p["last"]
        assert (p["on_date"] - START).days // B.DAYS_TOGETHER == (p["last"] - START).days // B.DAYS_TOGETHER


@pytest.mark.parametrize("by_day", [False, True])
def test_every_day_has_its_balance_and_rate(tables, by_day):
    accounts, opening, turnover, rates = tables
    rows = B.account_balance(accounts, opening, turnover, rates, START, END, by_day=by_day).collect()
    found = {(r["account_rk"], r["on_date"]): (r["balance_out"], r["balance_out_rub"]) for r in rows}
    assert len(rows) == len(found) == 182 + 7 + 1
    expected = {
        (1, dt.date(2024, 1, 6)): (100, 200), (1, dt.date(2024, 1, 7)): (105, 210), (1, dt.date(2024, 1, 8)): (104, 104),
        (1, dt.date(2024, 1, 9)): (104, 312), (1, END): (104, 312), (2, dt.date(2024, 2, 5)): (0, 0),
        (2, dt.date(2024, 2, 11)): (7, 7), (3, END): (0, 0),
    }
    assert {k: found[k] for k in expected} == expected
