"""Graph, sketch and sampling operators against brute-force versions on built rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict, deque
from decimal import Decimal

from pyspark.sql import functions as F

from saldo.operators import graph, sketches

POSTING_SCHEMA = (
    "oper_date date, credit_account_rk bigint, debet_account_rk bigint, "
    "credit_amount decimal(23,8), debet_amount decimal(23,8)"
)


def _random_postings(n=3000, accounts=400, seed=11):
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        day = dt.date(2024, 1, 1) + dt.timedelta(days=rnd.randrange(60))
        # A hot account on about a third of the rows, and some self-postings.
        c = 101 if rnd.random() < 0.33 else rnd.randrange(1000, 1000 + accounts)
        d = c if rnd.random() < 0.02 else rnd.randrange(1000, 1000 + accounts)
        amt = Decimal(rnd.randrange(-500, 100000)) / 100
        rows.append((day, c, d, amt, amt if rnd.random() > 0.1 else None))
    rows += rows[:50]  # exact repeats count again
    return rows


def _union_find_components(rows):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for _, c, d, _, _ in rows:
        a, b = find(c), find(d)
        if a != b:
            parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for x in list(parent):
        members[find(x)].append(x)
    return {x: (min(ms), len(ms)) for ms in members.values() for x in ms}


def test_components_match_union_find(spark):
    # Chains give components many hops wide, besides the random part.
    rows = _random_postings(600, 2000) + [(dt.date(2024, 1, 1), 5000 + i, 5001 + i, Decimal(1), Decimal(1)) for i in range(40)]
    got = graph.counterparty_components(spark.createDataFrame(rows, POSTING_SCHEMA))
    want = _union_find_components(rows)
    assert {r.account_rk: (r.component, r.size) for r in got.collect()} == want


def test_reach_matches_breadth_first_search(spark):
    rows = _random_postings(800, 3000)
    adj = defaultdict(set)
    for _, c, d, _, _ in rows:
        if c != d:
            adj[c].add(d)
    hops, queue = {101: 0}, deque([101])
    while queue:
        x = queue.popleft()
        if hops[x] == 3:
            continue
        for y in adj[x]:
            if y not in hops:
                hops[y] = hops[x] + 1
                queue.append(y)
    del hops[101]
    edges = graph.directed_edges(spark.createDataFrame(rows, POSTING_SCHEMA))
    got = {r.account_rk: r.hops for r in graph.reach_within(edges, 101, 3).collect()}
    assert got == hops


def test_distinct_estimates_and_shares(spark):
    rows = _random_postings()
    df = spark.createDataFrame(rows, POSTING_SCHEMA)
    partners = defaultdict(set)
    legs = Counter()
    for _, c, d, _, _ in rows:
        partners[c].add(d)
        partners[d].add(c)
        legs[c] += 1
        legs[d] += 1
    est = {r.account_rk: (r.postings, r.estimate) for r in sketches.approx_distinct_counterparties(df).collect()}
    assert set(est) == set(partners)
    bad = [a for a, (n, e) in est.items() if n != legs[a] or abs(e - len(partners[a])) > 0.06 * len(partners[a])]
    assert len(bad) <= 0.01 * len(est)
    shares = {r.account_rk: r.share for r in sketches.heavy_hitter_accounts(df, 0.01).collect()}
    touched = Counter(a for _, c, d, _, _ in rows for a in {c, d})
    exact = {a: n / len(rows) for a, n in touched.items() if n / len(rows) >= 0.01}
    assert shares.keys() == exact.keys()
    assert all(abs(shares[a] - exact[a]) <= 1e-12 for a in exact)


def test_quantiles_within_rank_error(spark):
    rows = _random_postings()
    df = spark.createDataFrame(rows, POSTING_SCHEMA)
    accounts = spark.createDataFrame(
        [(dt.date(2024, 1, 1), 101, "40702810000000000101")], "data_actual_date date, account_rk bigint, account_number string"
    )
    out = {r.ledger_prefix: r for r in sketches.approx_amount_quantiles(df, accounts).collect()}
    groups = defaultdict(list)
    for _, _, d, _, amt in rows:
        if amt is not None:
            groups["40702" if d == 101 else None].append(amt)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        assert out[key].n == n
        for q, got in ((0.5, out[key].p50), (0.9, out[key].p90), (0.99, out[key].p99)):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_sample_is_reproducible_and_proportional(spark):
    rows = _random_postings(20000)
    placed = [(i, *r) for i, r in enumerate(rows)]
    df = spark.createDataFrame(placed, f"place long, {POSTING_SCHEMA}").repartition(4)
    a = sketches.sample_postings(df, ["place"], 0.01, seed=5)
    b = sketches.sample_postings(df.repartition(7), ["place"], 0.01, seed=5)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    kept = a.count()
    n = len(rows)
    assert abs(kept - n * 0.01) <= 4 * (n * 0.01 * 0.99) ** 0.5 + 1
    assert a.exceptAll(df).count() == 0
    assert a.select(F.col("oper_date")).filter(F.col("oper_date").isNull()).count() == 0
