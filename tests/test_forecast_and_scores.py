"""Forecast recovers a known trend and weekly pattern; anomaly flags fire on the rows built for them."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from saldo.operators import forecast, scoring

START, END = dt.date(2024, 1, 1), dt.date(2024, 3, 31)
WEEKLY = {1: -40.0, 2: 10.0, 3: 10.0, 4: 10.0, 5: 10.0, 6: 10.0, 7: -10.0}


def _series_value(day):
    t = (day - START).days
    return 1000.0 + 5.0 * t + WEEKLY[(day.isoweekday() % 7) + 1]


def test_forecast_recovers_trend_and_weekday_effect(spark):
    rows, day = [], START
    while day <= END:
        # One account carries the whole series of its prefix, split into debit and credit.
        v = Decimal(str(_series_value(day)))
        rows.append((day, 1, v / 2, v / 2))
        day += dt.timedelta(days=1)
    turnover = spark.createDataFrame(rows, "on_date date, account_rk bigint, debet_amount_rub decimal(23,8), credit_amount_rub decimal(23,8)")
    accounts = spark.createDataFrame([(dt.date(2020, 1, 1), 1, "45201810000000000001")], "data_actual_date date, account_rk bigint, account_number string")
    out = forecast.turnover_forecast(turnover, accounts, START, END, dt.date(2024, 4, 1), dt.date(2024, 4, 14)).collect()
    assert len(out) == 14
    for r in out:
        assert r.ledger_prefix == "45201"
        assert abs(r.forecast_rub - _series_value(r.on_date)) < 1.0


def test_anomaly_flags_and_ordering(spark):
    base = [(dt.date(2024, 1, 2 + i % 3), 1, 2, Decimal("100.00"), Decimal("100.00")) for i in range(30)]
    odd = [
        (dt.date(2024, 1, 3), 1, 2, Decimal("100000.00"), Decimal("100000.00")),  # huge amount
        (dt.date(2024, 1, 6), 1, 2, Decimal("100.00"), Decimal("100.00")),  # a Saturday
        (dt.date(2024, 1, 3), 1, 2, Decimal("100.00"), Decimal("90.00")),  # legs disagree
        (dt.date(2024, 1, 3), 3, 3, Decimal("100.00"), Decimal("100.00")),  # self-posting, unknown account
    ]
    postings = spark.createDataFrame(base + odd, "oper_date date, credit_account_rk bigint, debet_account_rk bigint, credit_amount decimal(23,8), debet_amount decimal(23,8)")
    accounts = spark.createDataFrame([(1,), (2,)], "account_rk bigint")
    scored = scoring.posting_anomaly_scores(postings, accounts).collect()
    assert len(scored) == len(base) + len(odd)
    by = {(r.oper_date, r.credit_account_rk, r.debet_account_rk, r.debet_amount): r for r in scored}
    normal = by[(dt.date(2024, 1, 2), 1, 2, Decimal("100.00000000"))]
    assert normal.score < 1.0
    assert by[(dt.date(2024, 1, 3), 1, 2, Decimal("100000.00000000"))].amount_score > 100
    assert by[(dt.date(2024, 1, 6), 1, 2, Decimal("100.00000000"))].weekend
    assert by[(dt.date(2024, 1, 3), 1, 2, Decimal("90.00000000"))].leg_mismatch
    selfp = by[(dt.date(2024, 1, 3), 3, 3, Decimal("100.00000000"))]
    assert selfp.self_posting and selfp.unknown_account
