"""Amounts that need more digits than a money column has."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from saldo.plans import ledger as J
from saldo.sources.store import fresh_store

DAY = dt.date(2024, 1, 1)


def test_as_written_marts_hold_large_rouble_amounts(spark):
    money = "decimal(23,8)"
    amount = F.lit("90000000000000").cast(money)
    postings = spark.range(1).select(
        F.lit(DAY).alias("oper_date"), F.lit(1).cast("long").alias("credit_account_rk"), F.lit(2).cast("long").alias("debet_account_rk"),
        amount.alias("credit_amount"), amount.alias("debet_amount"),
    )
    accounts = spark.createDataFrame(
        [(2, DAY, DAY, "А", 61)], "account_rk long, data_actual_date date, data_actual_end_date date, char_type string, currency_rk long"
    )
    balances = spark.createDataFrame([], f"on_date date, account_rk long, currency_rk long, balance_out {money}")
    rates = spark.createDataFrame(
        [(DAY, DAY, 63, Decimal("90.5"), "840")],
        "data_actual_date date, data_actual_end_date date, currency_rk long, reduced_cource decimal(14,8), code_iso_num string",
    )
    store = fresh_store(spark, "large")
    rows = J.backfill(store, J.FrameSources(postings, balances, accounts, None, rates, None), DAY, DAY, as_written=True)
    large = Decimal("8145000000000000")
    assert [tuple(r) for r in rows.collect()] == [(DAY, 2, Decimal("90000000000000"), large)]
    turnover = store.table(J.TURNOVER_AS_WRITTEN).select("account_rk", "credit_amount_rub", "debet_amount_rub")
    assert sorted(map(tuple, turnover.collect())) == [(1, large, None), (2, None, large)]
