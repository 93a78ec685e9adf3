"""Daily posting activity against brute force: zero days, repeats and the range edges."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from saldo.operators import analytics as A
from saldo.operators import sketches


def test_daily_activity_and_its_estimate(spark):
    rnd = random.Random(21)
    start, end = dt.date(2024, 1, 1), dt.date(2024, 1, 20)
    rows = []
    for _ in range(1500):
        # Days 5 and 6 stay empty; some rows fall just outside the range.
        day = start + dt.timedelta(days=rnd.choice([d for d in range(-2, 23) if d not in (4, 5)]))
        rows.append((day, rnd.randrange(100), rnd.randrange(100), Decimal(1), Decimal(1)))
    rows += rows[:40]  # repeated postings count again
    df = spark.createDataFrame(rows, "oper_date date, credit_account_rk bigint, debet_account_rk bigint, credit_amount decimal(23,8), debet_amount decimal(23,8)")
    got = {r.on_date: (r.postings, r.debit_accounts, r.credit_accounts, r.accounts) for r in A.daily_posting_activity(df, start, end).collect()}
    want = {}
    day = start
    while day <= end:
        todays = [r for r in rows if r[0] == day]
        debit = {r[2] for r in todays}
        credit = {r[1] for r in todays}
        want[day] = (len(todays), len(debit), len(credit), len(debit | credit))
        day += dt.timedelta(days=1)
    assert got == want
    assert want[dt.date(2024, 1, 5)] == (0, 0, 0, 0)
    est = {r.on_date: (r.postings, r.estimate) for r in sketches.approx_daily_distinct_accounts(df, start, end).collect()}
    assert set(est) == {d for d, w in want.items() if w[0] > 0}
    for d, (n, e) in est.items():
        assert n == want[d][0] and abs(e - want[d][3]) <= 0.06 * want[d][3]
