"""Interval checks on versioned rows against brute-force day-by-day versions."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from saldo.functions.money import to_roubles
from saldo.operators import quality as Qy
from saldo.operators.analytics import open_currency_position, trial_balance_daily

D = dt.date
ACCOUNTS = "account_rk bigint, data_actual_date date, data_actual_end_date date"
RATES = "data_actual_date date, data_actual_end_date date, currency_rk bigint, reduced_cource decimal(14,8)"

# Versions with the odd cases: contiguous, overlapping, nested, an end before
# its start, and a single version.
VERSIONS = [
    (1, D(2024, 1, 1), D(2024, 1, 31)),
    (1, D(2024, 2, 1), D(2999, 12, 31)),
    (2, D(2024, 1, 1), D(2024, 3, 31)),
    (2, D(2024, 2, 15), D(2024, 2, 20)),
    (2, D(2024, 3, 1), D(2024, 6, 30)),
    (3, D(2024, 5, 1), D(2024, 4, 1)),
    (3, D(2024, 6, 1), D(2024, 6, 30)),
    (4, D(2023, 1, 1), D(2999, 12, 31)),
]


def test_close_account_versions(spark):
    got = {(r.account_rk, r.data_actual_date): (r.effective_end, r.overlapped) for r in Qy.close_account_versions(spark.createDataFrame(VERSIONS, ACCOUNTS)).collect()}
    want = {}
    for k in {v[0] for v in VERSIONS}:
        vs = sorted(v for v in VERSIONS if v[0] == k)
        for i, (_, start, end) in enumerate(vs):
            nxt = vs[i + 1][1] if i + 1 < len(vs) else None
            eff = end if nxt is None else min(end, nxt - dt.timedelta(days=1))
            want[(k, start)] = (eff, nxt is not None and end >= nxt)
    assert got == want


def test_overlapping_account_versions(spark):
    got = {(r.account_rk, r.first_start, r.second_start): (r.overlap_end, r.overlap_days) for r in Qy.overlapping_account_versions(spark.createDataFrame(VERSIONS, ACCOUNTS)).collect()}
    want = {}
    for a in VERSIONS:
        for b in VERSIONS:
            if a[0] == b[0] and a[1] < b[1] <= a[2]:
                end = min(a[2], b[2])
                want[(a[0], a[1], b[1])] = (end, (end - b[1]).days + 1)
    assert got == want


def test_rate_gaps(spark):
    start, end = D(2024, 1, 1), D(2024, 2, 29)
    rates = [
        (D(2023, 12, 1), D(2024, 1, 9), 7, Decimal("90")),
        (D(2024, 1, 15), D(2024, 1, 20), 7, None),  # a null rate still covers its days
        (D(2024, 1, 18), None, 7, Decimal("91")),  # open end
        (D(2024, 1, 5), D(2024, 1, 5), 8, Decimal("1")),
        (D(2024, 2, 1), D(2024, 2, 10), 8, Decimal("1")),
    ]
    got = sorted((r.currency_rk, r.gap_start, r.gap_end, r.days) for r in Qy.rate_gaps(spark.createDataFrame(rates, RATES), start, end).collect())
    want = []
    for cur in (7, 8):
        day, run = start, None
        while day <= end:
            covered = any(r[2] == cur and r[0] <= day and (r[1] is None or r[1] >= day) for r in rates)
            if not covered and run is None:
                run = day
            if covered and run is not None:
                want.append((cur, run, day - dt.timedelta(days=1), (day - run).days))
                run = None
            day += dt.timedelta(days=1)
        if run is not None:
            want.append((cur, run, end, (end - run).days + 1))
    assert got == sorted(want)


def test_dense_balances_meet_their_versions_unsorted(spark):
    # One asset in dollars, one liability in dollars and one rouble account, with a balance on each of 20 days.
    accounts = spark.createDataFrame(
        [(1, "А", 34, "840"), (2, "П", 34, "840"), (3, "А", 35, "810")], "account_rk long, char_type string, currency_rk long, currency_code string"
    ).selectExpr("*", "date'2020-01-01' data_actual_date", "date'2050-01-01' data_actual_end_date", "'30204' account_number")
    balances = accounts.select("account_rk").repartition("account_rk").selectExpr(
        "account_rk", "explode(sequence(date'2024-01-01', date'2024-01-20')) on_date",
        "cast(10 * account_rk as decimal(23,8)) balance_out", "cast(900 * account_rk as decimal(23,8)) balance_out_rub",
    )
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        for report in (open_currency_position, trial_balance_daily):
            plan = report(balances, accounts)._jdf.queryExecution().executedPlan().toString()
            assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
        rows = open_currency_position(balances, accounts).collect()
    finally:
        spark.conf.set(threshold, before)
    assert len(rows) == 20 and {(r.currency_rk, r.assets, r.liabilities, r.position_rub) for r in rows} == {(34, 10, 20, -900)}


def test_roubles_at_a_rate_of_one_are_the_amount_itself(spark):
    rows = spark.sql("select * from values (1.000000005, 1.0), (-7.5, 2.5), (3.0, null), (null, 1.0), (0.00000001, 0.5) as t(amount, rate)")
    got = rows.select(to_roubles(F.col("amount"), F.col("rate")).alias("v")).collect()
    assert [r.v for r in got] == [Decimal("1.00000001"), Decimal("-18.75"), None, None, Decimal("0.00000001")]
