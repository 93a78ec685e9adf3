"""Loading delivered text files, and refusing values that don't fit, on small files made up here."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from saldo.plans import ledger as J
from saldo.sources import extracts as X
from saldo.sources.store import LedgerStore

MEASURES = [f"{family}_{part}" for family in ("balance_in", "turn_deb", "turn_cre", "balance_out") for part in ("rub", "val", "total")]


def _store(spark, label):
    return LedgerStore(spark, tempfile.mkdtemp(prefix=f"loads-{label}-"), namespace=f"l_{label}_")


def _file(text: str, encoding: str = "utf-8") -> str:
    path = f"{tempfile.mkdtemp(prefix='delivered-')}/extract.csv"
    with open(path, "w", encoding=encoding, newline="") as out:
        out.write(text)
    return path


def test_balance_file_keeps_later_lines_and_quarantines_bad_values(spark):
    store = _store(spark, "balances")
    path = _file(
        "ACCOUNT_RK;ON_DATE;CURRENCY_RK;BALANCE_OUT\n"
        "1;31.12.2023;35;10.5\n"
        "2;31.12.2023;35;7\n"
        "1;31.12.2023;35;11.25\n"  # overrides the first line
        "3;31.12.2023;35;10000000000000000\n"  # too large for an amount
        "x4;31.12.2023;35;1\n"
        "5;31.12.2023;;\n"
        ";31.12.2023;35;1\n"
    )
    assert J.load_delimited_into(store, path, X.BALANCES) == {
        "rows_read": 7, "rows_rejected": 3, "rows_superseded": 1, "rows_loaded": 3,
    }
    rows = {r.account_rk: (r.on_date, r.currency_rk, r.balance_out) for r in store.table(X.BALANCES).collect()}
    day = dt.date(2023, 12, 31)
    assert rows == {1: (day, 35, Decimal("11.25")), 2: (day, 35, Decimal(7)), 5: (day, None, None)}
    bad = {(r.reason, r.rejected_text) for r in store.table(X.BALANCES, layer="qr").collect()}
    assert bad == {("balance_out", "10000000000000000"), ("account_rk", "x4"), ("account_rk", None)}
    # A second delivery counts its own lines only, and keeps the other keys.
    again = J.load_delimited_into(store, _file("ON_DATE;ACCOUNT_RK;CURRENCY_RK;BALANCE_OUT\n31.12.2023;2;35;8\n"), X.BALANCES)
    assert again == {"rows_read": 1, "rows_rejected": 0, "rows_superseded": 0, "rows_loaded": 1}
    assert store.table(X.BALANCES).count() == 3


def test_chart_file_with_a_line_break_inside_quotes(spark):
    store = _store(spark, "chart")
    path = _file('LEDGER_ACCOUNT;START_DATE;LEDGER_ACCOUNT_NAME\r\n30204;2018-01-01;"two\nlines; one field"\r\n30109;2018-01-01;café\r\n', "latin-1")
    J.load_delimited_into(store, path, X.CHART)
    names = {r.ledger_account: r.ledger_account_name for r in store.table(X.CHART).collect()}
    assert names == {30204: "two\nlines; one field", 30109: "café"}


def test_oversized_amount_is_quarantined_and_the_rest_loads(spark):
    store = _store(spark, "postings")
    raw = spark.createDataFrame(
        [("01-02-2024", 1, 2, 1e16, 1.0), ("01-02-2024", 1, 2, 5.0, 5.0), ("01-02-2024", 1, 2, float("nan"), None)],
        "oper_date string, credit_account_rk long, debet_account_rk long, credit_amount double, debet_amount double",
    )
    assert J.load_extract_into(store, raw, X.POSTINGS)["rows_rejected"] == 1
    assert {r.credit_amount for r in store.table(X.POSTINGS).collect()} == {Decimal(5), None}
    assert [(r.reason, r.credit_amount) for r in store.table(X.POSTINGS, layer="qr").collect()] == [("credit_amount", 1e16)]


def test_damaged_report_file_leaves_the_copy_unchanged(spark):
    store = _store(spark, "report")
    header = "from_date;to_date;chapter;ledger_account;characteristic;" + ";".join(MEASURES)
    row = "2024-01-01;2024-01-31;A;30204;A;" + ";".join(["1.00000000"] * len(MEASURES))
    J.import_report(store, _file(f"{header}\n{row}\n"))
    with pytest.raises(ValueError, match="balance_in_rub"):
        J.import_report(store, _file(f"{header}\n{row.replace('1.00000000', '12x', 1)}\n"))
    assert [r.balance_in_rub for r in store.table(J.REPORT_COPY).collect()] == [Decimal(1)]
    statuses = [r.status for r in store.table("logs").orderBy("start_timestamp").collect()]
    assert statuses == ["SUCCESS", "FAILED"]


def test_reports_with_the_same_first_day_both_stay(spark):
    store = _store(spark, "periods")
    day = dt.date(2024, 2, 28)
    accounts = spark.createDataFrame(
        [(dt.date(2020, 1, 1), dt.date(2050, 1, 1), 1, "30204810000000000001", "А", 35, "810")],
        "data_actual_date date, data_actual_end_date date, account_rk long, account_number string, char_type string, currency_rk long, currency_code string",
    )
    chart = store.table(X.CHART)
    balance = spark.createDataFrame([(day, 1, 5)], "on_date date, account_rk long, balance_out int").select(
        "on_date", "account_rk", *[F.col("balance_out").cast("decimal(23,8)").alias(c) for c in ("balance_out", "balance_out_rub")]
    )
    src = J.FrameSources(None, None, accounts, None, None, chart)
    marts = (balance, store.table(J.TURNOVER))
    for report_date in (dt.date(2024, 3, 30), dt.date(2024, 3, 31), dt.date(2024, 3, 31)):
        assert J.build_reports(store, src, [report_date], marts=marts).count() == 1
    last_days = sorted(r.to_date for r in store.table(J.REPORT).collect())
    assert last_days == [dt.date(2024, 3, 29), dt.date(2024, 3, 30)]
