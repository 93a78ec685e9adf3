"""Checks on postings, with expected rows worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from saldo.operators import loading as L
from saldo.operators import quality

D1, D2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
POSTING = "oper_date date, credit_account_rk long, debet_account_rk long, credit_amount decimal(23,8), debet_amount decimal(23,8)"


@pytest.fixture(scope="module")
def postings(spark):
    rows = [
        (D1, 1, 2, 10, 10),
        (D1, 1, 2, 10, 10),  # repeated
        (D1, 1, 2, 10, 12),  # legs differ
        (D2, 2, 1, None, 5),  # one leg has no amount
        (D2, 3, 3, 7, 7),  # one account on both legs, and unknown
        (D2, 1, 2, None, None),
    ]
    return spark.createDataFrame([(d, c, b, *[None if v is None else Decimal(v) for v in vs]) for d, c, b, *vs in rows], POSTING)


def test_leg_mismatch(postings):
    got = [(r.oper_date, r.credit_amount, r.debet_amount, r.difference) for r in quality.posting_leg_mismatch(postings).collect()]
    assert sorted(got, key=str) == sorted([(D1, Decimal(10), Decimal(12), Decimal(2)), (D2, None, Decimal(5), None)], key=str)


def test_repeated_postings(postings):
    assert [(r.oper_date, r.credit_account_rk, r.occurrences) for r in quality.duplicate_postings(postings).collect()] == [(D1, 1, 2)]


def test_self_postings(postings):
    assert [tuple(r) for r in quality.self_postings(postings).collect()] == [(3, 1, Decimal(7), Decimal(7), D2, D2)]


def test_legs_on_unknown_accounts(spark, postings):
    accounts = spark.createDataFrame([(1,), (2,), (2,)], "account_rk long")
    got = {(r.account_rk, r.leg, r.postings, r.amount) for r in quality.orphan_posting_legs(postings, accounts).collect()}
    assert got == {(3, "debit", 1, Decimal(7)), (3, "credit", 1, Decimal(7))}


def test_rule_counts_and_overridden_lines(spark):
    # Made-up snapshots: a bad date, a null key and one key delivered three times.
    raw = spark.createDataFrame(
        [("1.1.2024", 1, 35, 1.0, 1), ("30.2.2024", 1, 35, 1.0, 2), (None, 2, 35, 1.0, 3), ("1.1.2024", None, 35, 1.0, 4),
         ("01.01.2024", 1, 35, 2.0, 5), ("1.1.2024", 1, 35, 2.0, 6)],
        "on_date string, account_rk long, currency_rk long, balance_out double, line_no long",
    )
    counts = {(r.column_name, r.rule): r.rows for r in L.validation_counts(raw, L.BALANCE_RULES).collect()}
    assert counts == {("on_date", "date"): 1, ("on_date", "null"): 1, ("account_rk", "null"): 1}
    lines = {tuple(r) for r in L.superseded_lines(raw, L.BALANCE_RULES).collect()}
    assert lines == {(1, 6, False), (5, 6, True)}


def test_days_outside_validity_are_not_repeated_for_each_version(spark):
    day = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(10)]
    # Ten versions, all of them over by the fifth day.
    accounts = spark.createDataFrame([(1, d, day[4]) for d in day[:5]] * 2, "account_rk long, data_actual_date date, data_actual_end_date date")
    money = "decimal(23,8)"
    postings = spark.createDataFrame([(d, 1, 2) for d in day], "oper_date date, credit_account_rk long, debet_account_rk long").select(
        "*", F.lit(1).cast(money).alias("credit_amount"), F.lit(1).cast(money).alias("debet_amount")
    )
    found = quality.postings_outside_validity(postings, accounts)
    assert [(r.account_rk, r.postings, r.first_date, r.last_date) for r in found.collect()] == [(1, 5, day[5], day[9])]
    join = found._jdf.queryExecution().optimizedPlan().toString().partition("Join Inner")[2]
    assert "collect_list" in join
