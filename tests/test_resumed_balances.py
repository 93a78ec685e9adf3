"""Balances of a resumed range equal those of an unbroken run, and later months keep computed balances."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from saldo.functions.codes import normalize_currency_code
from saldo.operators import balance as B
from saldo.plans import ledger as J
from saldo.sources.store import fresh_store

DAY = dt.timedelta(days=1)
START = dt.date(2024, 1, 1)


@pytest.mark.parametrize("resumed", [3, 5, 8])
def test_gap_and_change_of_side_survive_a_resume(spark, resumed):
    day = [START + i * DAY for i in range(12)]
    accounts = spark.createDataFrame(
        [
            (1, day[0], day[2], "А", 61), (1, day[6], day[11], "А", 61),  # closed for three days
            (2, day[0], day[4], "А", 61), (2, day[5], day[11], "П", 61),  # changes sides
            (3, day[0], day[3], None, 61), (3, day[4], day[11], "П", 61),  # first on no known side
        ],
        "account_rk long, data_actual_date date, data_actual_end_date date, char_type string, currency_rk long",
    )
    turnover = spark.createDataFrame(
        [(d, a, 10.0 * a + i, 3.0) for i, d in enumerate(day) for a in (1, 2, 3)],
        "on_date date, account_rk long, debet_amount double, credit_amount double",
    ).withColumns({c: F.col(c).cast("decimal(23,8)") for c in ("debet_amount", "credit_amount")})
    opening = spark.createDataFrame([(1, 100.0), (2, 50.0)], "account_rk long, balance_out double").withColumn(
        "balance_out", F.col("balance_out").cast("decimal(23,8)")
    )
    rates = spark.createDataFrame(
        [], "currency_rk long, data_actual_date date, data_actual_end_date date, reduced_cource decimal(23,8), code_iso_num string"
    )
    whole = B.account_balance(accounts, opening, turnover, rates, day[0], day[11])
    earlier = B.valid_movement(turnover, accounts, day[0], day[resumed] - DAY)
    rest = B.account_balance(accounts, opening, turnover, rates, day[resumed], day[11], earlier)
    want = {tuple(r) for r in whole.filter(F.col("on_date") >= F.lit(day[resumed])).collect()}
    assert {tuple(r) for r in rest.collect()} == want and want


def test_long_codes_are_cut_not_rounded(spark):
    codes = {"36": "036", "36.99999999999": "036", "840.0": "840", "-5": "-05", "1" * 30: "1" * 30, "1.2.3": "1.2", "": None, "-0.5": "000", "EURO": "EUR"}
    rows = spark.createDataFrame([(c,) for c in codes], "code string").select("code", normalize_currency_code("code").alias("to"))
    assert {r.code: r.to for r in rows.collect()} == codes


def _one_account(spark):
    """One open account, its opening balance and a single movement."""
    accounts = spark.createDataFrame(
        [(1, START, START + 99 * DAY, "А", 61)],
        "account_rk long, data_actual_date date, data_actual_end_date date, char_type string, currency_rk long",
    )
    money = "decimal(23,8)"
    opening = spark.range(1).select(F.lit(1).cast("long").alias("account_rk"), F.lit(100).cast(money).alias("balance_out"))
    turnover = opening.select(
        F.lit(START + 50 * DAY).alias("on_date"), "account_rk", F.lit(7).cast(money).alias("debet_amount"), F.lit(2).cast(money).alias("credit_amount")
    )
    rates = spark.createDataFrame(
        [], "currency_rk long, data_actual_date date, data_actual_end_date date, reduced_cource decimal(14,8), code_iso_num string"
    )
    return accounts, opening, turnover, rates


def test_days_without_movement_are_filled_in_after_the_shuffle(spark):
    accounts, opening, turnover, rates = _one_account(spark)
    rows = B.account_balance(accounts, opening, turnover, rates, START, START + 99 * DAY)
    assert [r.balance_out for r in rows.orderBy("on_date").collect()] == [100] * 50 + [105] * 50
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert 0 < plan.index("explode(sequence(on_date") < plan.index("RepartitionByExpression")


def test_balances_are_written_without_a_copy_of_the_mart(spark, monkeypatch):
    accounts, opening, turnover, rates = _one_account(spark)
    store = fresh_store(spark, "direct")
    sources = J.FrameSources(None, None, accounts, None, rates, None)
    store.replace_slices(opening.select(F.lit(START - DAY).alias("on_date"), "*", F.col("balance_out").alias("balance_out_rub")), J.BALANCE, [START - DAY])
    store.replace_slices(turnover.select("*", *[F.lit(0).alias(f"{c}_rub") for c in ("debet_amount", "credit_amount")]), J.TURNOVER, [START + 50 * DAY])
    monkeypatch.delattr(type(accounts), "checkpoint")
    for _ in range(2):
        J.refresh_balances(store, sources, START, START + 99 * DAY)
    assert store.table(J.BALANCE).groupBy("balance_out").count().orderBy("balance_out").collect() == [(100, 51), (105, 50)]
