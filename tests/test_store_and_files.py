"""Table store behaviours and delimited files, on small rows built here."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from saldo.sources.store import LedgerStore, fresh_store

D1, D2, D3 = dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 3)
TURNOVER = "on_date date, account_rk bigint, credit_amount decimal(23,8), credit_amount_rub decimal(23,8), debet_amount decimal(23,8), debet_amount_rub decimal(23,8)"
BALANCE = "on_date date, account_rk bigint, currency_rk bigint, balance_out decimal(23,8)"


def _store(spark, label):
    return LedgerStore(spark, tempfile.mkdtemp(prefix=f"store-{label}-"), namespace=f"t_{label}_")


def _turnover(spark, rows):
    return spark.createDataFrame([(d, a, Decimal(v), Decimal(v), None, None) for d, a, v in rows], TURNOVER)


def test_replace_slices_replaces_requested_days_and_clears_empty_ones(spark):
    store = _store(spark, "slices")
    store.replace_slices(_turnover(spark, [(D1, 1, "1"), (D2, 1, "2"), (D3, 1, "3")]), "dm_account_turnover_f", [D1, D2, D3])
    # Day 2 lost its rows, day 1 changed, day 3 was not requested.
    store.replace_slices(_turnover(spark, [(D1, 1, "10")]), "dm_account_turnover_f", [D1, D2])
    got = sorted((r.on_date, r.credit_amount) for r in store.table("dm_account_turnover_f").collect())
    assert got == [(D1, Decimal("10.00000000")), (D3, Decimal("3.00000000"))]
    store.replace_slices(_turnover(spark, [(D1, 1, "10")]), "dm_account_turnover_f", [D1, D2])
    assert store.table("dm_account_turnover_f").count() == 2


def test_replace_slices_refuses_rows_outside_the_slices(spark):
    store = _store(spark, "stray")
    with pytest.raises(ValueError):
        store.replace_slices(_turnover(spark, [(D1, 1, "1"), (D3, 1, "3")]), "dm_account_turnover_f", [D1])
    assert store.table("dm_account_turnover_f").filter(F.col("on_date") == F.lit(D3)).count() == 0


def test_upsert_updates_carried_columns_only(spark):
    store = _store(spark, "upsert")
    target = spark.createDataFrame(
        [(D1, 1, 643, Decimal("1")), (D1, 2, 840, Decimal("2")), (D2, 1, 643, Decimal("3"))], BALANCE
    )
    store.replace_table(target, "ft_balance_f")
    incoming = spark.createDataFrame(
        [(D1, 2, None), (D3, 9, Decimal("9"))], "on_date date, account_rk bigint, balance_out decimal(23,8)"
    )
    store.upsert(incoming, "ft_balance_f", ["on_date", "account_rk"])
    got = {(r.on_date, r.account_rk): (r.currency_rk, r.balance_out) for r in store.table("ft_balance_f").collect()}
    assert got == {
        (D1, 1): (643, Decimal("1.00000000")),
        (D1, 2): (840, None),  # an incoming null overwrites; the missing column is kept
        (D2, 1): (643, Decimal("3.00000000")),
        (D3, 9): (None, Decimal("9.00000000")),
    }


def test_audit_records_failures_and_reraises(spark):
    store = _store(spark, "audit")
    with store.audited("ft_posting_f"):
        pass
    with pytest.raises(RuntimeError):
        with store.audited("md_account_d"):
            raise RuntimeError("extract unreadable")
    rows = {r.affected_table_name: r for r in store.table("logs").collect()}
    assert rows["ft_posting_f"].status == "SUCCESS" and rows["ft_posting_f"].error_message is None
    assert rows["md_account_d"].status == "FAILED" and "extract unreadable" in rows["md_account_d"].error_message
    assert all(r.end_timestamp >= r.start_timestamp for r in rows.values())


def _failing(rows, column):
    """The same rows, but one of them raises an error while it is written."""
    return rows.withColumn(column, F.when(F.col("account_rk") == 2, F.raise_error(F.lit("made to fail"))).otherwise(F.col(column)))


def test_a_failed_write_leaves_the_old_rows(spark):
    store = fresh_store(spark, "failing")
    balances = spark.createDataFrame([("2024-01-01", a, 1, 5) for a in (1, 2)], "on_date string, account_rk long, currency_rk long, balance_out int")
    balances = balances.withColumn("on_date", F.col("on_date").cast("date"))
    quarantine = balances.select("account_rk", "currency_rk", F.lit("x").alias("reason"))
    quarantine = quarantine.select(*[F.col(c) if c in quarantine.columns else F.lit(None).alias(c) for c in store.spec("ft_balance_f", "qr").column_names])
    for layer, rows in ((None, balances), ("qr", quarantine)):
        store.replace_table(rows, "ft_balance_f", layer)
        with pytest.raises(Exception, match="made to fail"):
            store.replace_table(_failing(rows, "currency_rk"), "ft_balance_f", layer)
        assert store.table("ft_balance_f", layer).count() == 2
    with pytest.raises(Exception, match="made to fail"):
        store.upsert(_failing(balances, "currency_rk"), "ft_balance_f", ["on_date", "account_rk"])
    assert store.table("ft_balance_f").count() == 2
    store.replace_table(store.table("ft_balance_f").filter("account_rk = 1"), "ft_balance_f")
    again = LedgerStore(spark, store.root, namespace=f"again_{store.namespace}")
    assert [r.account_rk for r in again.table("ft_balance_f").collect()] == [1]


def test_a_merge_leaves_other_days_alone(spark):
    store = fresh_store(spark, "merge")
    days = spark.sql("select date'2024-01-01' + cast(id % 3 as int) on_date, id account_rk, 1L currency_rk, id balance_out from range(9)")
    store.replace_table(days, "ft_balance_f")
    before = {f for f in store.table("ft_balance_f").inputFiles() if "2024-01-02" not in f}
    incoming = spark.sql("select date'2024-01-02' on_date, explode(array(1L, 50L)) account_rk, 100L balance_out")
    store.upsert(incoming, "ft_balance_f", ["on_date", "account_rk"])
    assert before == {f for f in store.table("ft_balance_f").inputFiles() if "2024-01-02" not in f}
    rows = {(r.account_rk, r.currency_rk, int(r.balance_out)) for r in store.table("ft_balance_f").filter("on_date = '2024-01-02'").collect()}
    assert rows == {(1, 1, 100), (4, 1, 4), (7, 1, 7), (50, None, 100)}
