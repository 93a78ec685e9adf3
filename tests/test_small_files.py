"""Merging the small files of a daily table keeps its rows and still knows its deliveries."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from saldo.plans import ledger as J
from saldo.sources.store import LedgerStore, fresh_store

DAYS = [dt.date(2024, 1, d) for d in (1, 2, 3)]
SCHEMA = "oper_date date, credit_account_rk long, debet_account_rk long, credit_amount decimal(23,8), debet_amount decimal(23,8)"
POSTINGS = "ft_posting_f"


def rows_of(spark, *rows):
    return spark.createDataFrame([(DAYS[d], a, b, Decimal(v), None) for d, a, b, v in rows], SCHEMA)


def stored(store):
    return sorted(map(tuple, store.table(POSTINGS).collect()), key=str)


def files(store):
    return {r["oper_date"]: r["file_count"] for r in J.posting_days(store).collect()}


@pytest.fixture
def filled(spark):
    """A whole load without a delivery, three deliveries with a repeated row, and a day with one file only."""
    store = fresh_store(spark, "small")
    store.replace_table(rows_of(spark, (0, 1, 2, 5), (0, 1, 2, 5)), POSTINGS)
    deliveries = {"a": rows_of(spark, (0, 1, 2, 5), (1, 2, 3, 7)), "it's b": rows_of(spark, (1, 4, 4, 1)), "c": rows_of(spark, (2, 9, 9, 9))}
    for name, rows in deliveries.items():
        store.replace_delivery(rows, POSTINGS, name)
    return store, deliveries


def test_merged_days_hold_the_same_rows_in_one_file(filled):
    store, deliveries = filled
    before = stored(store)
    assert files(store) == {DAYS[0]: 2, DAYS[1]: 2, DAYS[2]: 1}
    paths = {r.file_path for r in store.data_files(POSTINGS).collect() if r.oper_date == DAYS[2]}
    assert store.merge_small_files(POSTINGS) == 2
    assert files(store) == dict.fromkeys(DAYS, 1)
    assert stored(store) == before
    assert paths == {r.file_path for r in store.data_files(POSTINGS).collect() if r.oper_date == DAYS[2]}
    assert store.merge_small_files(POSTINGS) == 0


def test_a_merged_delivery_counts_once_and_new_ones_merge_again(spark, filled):
    store, deliveries = filled
    store.merge_small_files(POSTINGS)
    before = stored(store)
    for name, rows in deliveries.items():
        store.replace_delivery(rows, POSTINGS, name)
    assert stored(store) == before
    store.replace_delivery(rows_of(spark, (1, 8, 8, 8)), POSTINGS, "d")
    assert store.merge_small_files(POSTINGS) == 1
    store.replace_delivery(deliveries["a"], POSTINGS, "a")
    assert len(stored(store)) == len(before) + 1


def test_large_files_stay_apart(filled):
    store, _ = filled
    assert store.merge_small_files(POSTINGS, smallest=1) == 0


def test_another_catalog_finds_the_merged_rows_only(spark, filled):
    store, _ = filled
    store.merge_small_files(POSTINGS)
    again = LedgerStore(spark, store.root, namespace=f"again_{store.namespace}")
    assert stored(again) == stored(store)


def test_a_merge_that_stopped_before_its_record_leaves_the_former_rows(spark, filled, monkeypatch):
    store, _ = filled
    before = stored(store)
    frame = type(store.table(POSTINGS))
    coalesce = frame.coalesce

    def stop(rows, parts):
        if "former" in rows.columns:
            raise OSError("stopped")
        return coalesce(rows, parts)

    monkeypatch.setattr(frame, "coalesce", stop)
    with pytest.raises(OSError):
        store.merge_small_files(POSTINGS)
    monkeypatch.undo()
    assert stored(store) == before
    again = LedgerStore(spark, store.root, namespace=f"after_{store.namespace}")
    assert stored(again) == before
    assert again.merge_small_files(POSTINGS) == 2 and stored(again) == before


def test_a_replaced_table_takes_its_deliveries_anew(spark, filled):
    store, deliveries = filled
    store.merge_small_files(POSTINGS)
    store.replace_table(rows_of(spark, (0, 1, 1, 1)), POSTINGS)
    store.replace_delivery(deliveries["a"], POSTINGS, "a")
    assert len(stored(store)) == 3
