"""Circles of three payments against all triples of accounts."""

from __future__ import annotations

import itertools
import random
from collections import Counter

from saldo.operators.analytics import circular_fund_flows


def test_circles_equal_brute_force(spark):
    chosen = random.Random(9)
    rows = [(f"2024-0{chosen.randint(1, 2)}-15", chosen.randint(1, 14), chosen.choice([1, chosen.randint(1, 14)])) for _ in range(160)]
    want = Counter()
    for month in (1, 2):
        pays = {(a, b) for d, a, b in rows if d[6] == str(month) and a != b}
        for a, b, c in itertools.permutations(range(1, 15), 3):
            if a < b and a < c and {(a, b), (b, c), (c, a)} <= pays:
                want.update((month, account) for account in (a, b, c))
    postings = spark.createDataFrame(rows, "oper_date string, credit_account_rk long, debet_account_rk long")
    postings = postings.withColumn("oper_date", postings.oper_date.cast("date"))
    assert {(r.month.month, r.account_rk): r.circles for r in circular_fund_flows(postings).collect()} == want
    assert circular_fund_flows(postings.limit(0)).count() == 0
