"""The named queries over a small ledger whose results were worked out by hand.

Accounts 1 to 4 live in January.  Account 5 opens in March, is paid once by the
unknown account 101 and then stays below zero.  All rows are made up.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from saldo.plans import ledger as J
from saldo.plans import queries as Q
from saldo.sources.extracts import extract_path, read_extract
from saldo.sources.store import fresh_store


def day(month: int, number: int) -> dt.date:
    return dt.date(2024, month, number)


def days(first: dt.date, last: dt.date) -> list[dt.date]:
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


SEED, JAN, JAN_END, YEAR_END = dt.date(2023, 12, 31), day(1, 1), day(1, 31), day(12, 31)
OPENED, PAID, SPAN_END = day(3, 15), day(4, 1), day(6, 30)
NUMBERS = {1: "30102", 2: "30102", 3: "30109", 4: "99999", 5: "30109"}
NUMBERS = {k: prefix + f"{k:015d}" for k, prefix in NUMBERS.items()}

TABLES = {
    "ft_posting_f": (
        "oper_date string, credit_account_rk long, debet_account_rk long, credit_amount double, debet_amount double",
        [
            ("01-01-2024", 3, 1, 100.0, 100.0), ("1-1-2024", 1, 2, 120.0, 2.0), ("31-01-2024", 4, 1, 30.0, 30.0),
            ("10-02-2024", 3, 101, 9.0, 9.0), ("01-04-2024", 101, 5, 7.0, 7.0), ("31-02-2024", 1, 2, 5.0, 5.0),
        ],
    ),
    "ft_balance_f": (
        "on_date string, account_rk long, currency_rk long, balance_out double, line_no long",
        [
            ("31.12.2023", 2, 35, 99.0, 1), ("31.12.2023", 1, 34, 1000.0, 2), ("31.12.2023", 3, 34, 500.0, 3),
            ("31.12.2023", 2, 35, 10.0, 4), ("31.01.2024", 1, 35, 1000.0, 5),
        ],
    ),
    "md_account_d": (
        "data_actual_date string, data_actual_end_date string, account_rk long, account_number string, char_type string, "
        "currency_rk long, currency_code string, line_no long",
        [
            ("2024-01-01", "2024-01-31", 1, NUMBERS[1], "А", 34, "643", 1), ("2024-01-01", "2024-01-31", 2, NUMBERS[2], "А", 35, "840.0", 2),
            ("2024-01-01", "2024-01-31", 3, NUMBERS[3], "П", 34, "810", 3), ("2024-01-01", "2024-01-31", 4, NUMBERS[4], "П", 34, "643", 4),
            ("2024-03-15", "2024-12-31", 5, NUMBERS[5], "П", 34, "643", 5),
        ],
    ),
    "md_currency_d": (
        "currency_rk long, data_actual_date string, data_actual_end_date string, currency_code string, code_iso_char string, line_no long",
        [(34, "1998-01-01", None, "643", "RUB", 1), (35, "1998-01-01", "no day", "840", "USD", 2), (36, "1998-01-01", None, "1234", "WID", 3)],
    ),
    "md_exchange_rate_d": (
        "data_actual_date string, data_actual_end_date string, currency_rk long, reduced_cource double, code_iso_num string, line_no long",
        [
            ("2023-12-31", "2023-12-31", 35, 50.0, "840", 1), ("2024-01-01", "2024-01-31", 35, 60.0, "840", 2),
            ("2023-10-01", "2023-11-30", 36, 5.0, "36", 3), ("2023-11-15", "2023-11-20", 36, 6.0, "36", 4),
        ],
    ),
    "md_ledger_account_s": (
        "chapter string, chapter_name string, section_number int, section_name string, subsection_name string, ledger1_account int, "
        "ledger1_account_name string, ledger_account long, ledger_account_name string, characteristic string, start_date string, "
        "end_date string, line_no long",
        [
            ("А", "Chapter", 3, "Section", "Part", 301, "Group", 30102, "Own ", "А", "2008-01-01", "2050-12-31", 1),
            ("А", "Chapter", 3, "Section", "Part", 301, "Group", 30109, "Others", "П", "2008-01-01", "2050-12-31", 2),
        ],
    ),
}

TURNOVER = [
    (JAN, 1, 120, 120, 100, 100), (JAN, 2, None, None, 2, 120), (JAN, 3, 100, 100, None, None),
    (JAN_END, 1, None, None, 30, 30), (JAN_END, 4, 30, 30, None, None),
    (day(2, 10), 3, 9, 9, None, None), (day(2, 10), 101, None, None, 9, 9),
    (PAID, 5, None, None, 7, 7), (PAID, 101, 7, 7, None, None),
]
#: One rate a day for all accounts: 60 in January, 1 later.
TURNOVER_AS_WRITTEN = [
    (d, a, c, c and c * (60 if d <= JAN_END else 1), b, b and b * (60 if d <= JAN_END else 1)) for d, a, c, _, b, _ in TURNOVER
]
BALANCES = [
    *[(d, *row) for d in days(JAN, day(1, 30)) for row in ((1, 980, 980), (2, 12, 720), (3, 600, 600), (4, 0, 0))],
    (JAN_END, 1, 1010, 1010), (JAN_END, 2, 12, 720), (JAN_END, 3, 600, 600), (JAN_END, 4, 30, 30),
    *[(d, 5, 0, 0) for d in days(OPENED, day(3, 31))], *[(d, 5, -7, -7) for d in days(PAID, SPAN_END)],
]
JANUARY_SHEET = [
    (JAN, JAN_END, "А", "30102", "А", 1000, 500, 1500, 130, 120, 250, 120, 0, 120, 1010, 720, 1730),
    (JAN, JAN_END, "А", "30109", "П", 500, 0, 500, 0, 0, 0, 100, 0, 100, 600, 0, 600),
    (JAN, JAN_END, None, None, "П", 0, 0, 0, 0, 0, 0, 30, 0, 30, 30, 0, 30),
]
JANUARY_SHEET_AS_WRITTEN = [
    (JAN, JAN_END, "А", "30102", "А", 4000, 1000, 5000, 15600, 240, 15840, 14400, 0, 14400, 7200, 3600, 10800),
    (JAN, JAN_END, "А", "30109", "П", 1000, 0, 1000, 0, 0, 0, 12000, 0, 12000, 3600, 0, 3600),
    (JAN, JAN_END, None, None, "П", 0, 0, 0, 0, 0, 0, 1800, 0, 1800, 0, 0, 0),
]


def later_sheet(month: int, last: int, opening: int, debit: int, closing: int) -> tuple:
    return (day(month, 1), day(month, last), "А", "30109", "П", opening, 0, opening, debit, 0, debit, 0, 0, 0, closing, 0, closing)


MEASURES = [f"{family}_{part}" for family in ("balance_in", "turn_deb", "turn_cre", "balance_out") for part in ("rub", "val", "total")]


@pytest.fixture(scope="module")
def ledger(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("ledger"))
    for name, (schema, rows) in TABLES.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(extract_path(folder, name))
    return folder


def in_order(rows) -> list[tuple]:
    plain = [tuple(Decimal(v).normalize() + 0 if isinstance(v, Decimal | int) and not isinstance(v, bool) else v for v in row) for row in rows]
    return sorted(plain, key=str)


def test_one_audit_row_for_each_load(spark, ledger):
    runs = Q.audit_job_runs(spark, ledger).collect()
    assert sorted(r.affected_table_name for r in runs) == sorted(TABLES)
    assert all(r.status == "SUCCESS" and r.error_message is None and r.end_timestamp >= r.start_timestamp for r in runs)


def test_created_tables_keep_their_rows(spark, ledger):
    found = {(r.layer, r.table_name): r.rows for r in Q.create_ledger_tables(spark, ledger).collect()}
    assert found["ds", "ft_posting_f"] == 5 and found["qr", "ft_posting_f"] == 1 and found["dm", "dm_f101_round_f"] == 0


def test_dates_of_each_extract_have_their_own_format(spark, ledger):
    parsed = {(r.table_name, r.raw_text): r.parsed for r in Q.parse_extract_dates(spark, ledger).collect()}
    assert parsed["ft_posting_f", "1-1-2024"] == JAN and parsed["ft_balance_f", "31.12.2023"] == SEED
    assert parsed["ft_posting_f", "31-02-2024"] is None and parsed["md_currency_d", "no day"] is None


def test_sampled_postings_are_loaded_ones_and_repeat(spark, ledger):
    sample = Q.sampled_posting_audit(spark, ledger)
    assert in_order(sample.collect()) == in_order(Q.sampled_posting_audit(spark, ledger).collect())
    assert sample.exceptAll(Q.load_posting_extract(spark, ledger)).count() == 0


def test_a_retried_delivery_counts_once(spark, ledger):
    store, postings = fresh_store(spark, "retry"), read_extract(spark, ledger, "ft_posting_f")
    february = F.col("oper_date") == "10-02-2024"
    J.load_extract_into(store, postings.filter(~february), "ft_posting_f")
    for name in ("md_account_d", "md_exchange_rate_d"):
        J.load_extract_into(store, read_extract(spark, ledger, name), name)
    J.refresh_turnover(store, J.StoreSources(store), JAN, SPAN_END)
    late = postings.filter(february | (F.col("oper_date") == "31-02-2024"))
    for _ in range(2):
        assert J.apply_posting_delivery(store, late, JAN, SPAN_END, "late") == [day(2, 10)]
    assert store.table("ft_posting_f").count() == 5 and store.table("ft_posting_f", layer="qr").count() == 2
    assert in_order(store.table(J.TURNOVER).collect()) == in_order(TURNOVER)
