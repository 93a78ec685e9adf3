"""Two-stage top-k and counterparty concentration against brute force, with one hot group."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from saldo.operators import analytics as A


def test_top_k_per_group_with_a_hot_group(spark):
    rnd = random.Random(3)
    # Group "hot" holds about a third of the rows; values repeat to exercise ties.
    rows = [("hot" if rnd.random() < 0.34 else f"g{rnd.randrange(20)}", i, rnd.randrange(50)) for i in range(3000)]
    df = spark.createDataFrame(rows, "grp string, id bigint, value bigint")
    got = {(r.grp, r.rank): r.id for r in A.top_k_per_group(df, "grp", [F.col("value").desc(), F.col("id").asc()], 10, "id", slices=8).collect()}
    want = {}
    by = defaultdict(list)
    for g, i, v in rows:
        by[g].append((-v, i))
    for g, items in by.items():
        for rank, (_, i) in enumerate(sorted(items)[:10], start=1):
            want[(g, rank)] = i
    assert got == want


def test_counterparty_concentration(spark):
    rnd = random.Random(9)
    rows = []
    for _ in range(2000):
        c = 101 if rnd.random() < 0.3 else rnd.randrange(200, 260)
        d = c if rnd.random() < 0.03 else rnd.randrange(200, 260)
        rows.append((dt.date(2024, 1, 1), c, d, Decimal(1), Decimal(1)))
    df = spark.createDataFrame(rows, "oper_date date, credit_account_rk bigint, debet_account_rk bigint, credit_amount decimal(23,8), debet_amount decimal(23,8)")
    got = {r.account_rk: (r.postings, r.counterparties, r.top_counterparty, round(r.top_share, 12)) for r in A.counterparty_concentration(df).collect()}
    legs = defaultdict(Counter)
    for _, c, d, _, _ in rows:
        legs[c][d] += 1
        legs[d][c] += 1
    want = {}
    for a, cnt in legs.items():
        n = sum(cnt.values())
        top = min(cnt, key=lambda p: (-cnt[p], p))
        want[a] = (n, len(cnt), top, round(cnt[top] / n, 12))
    assert got == want
