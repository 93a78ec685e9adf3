"""Bounded-memory summaries of the postings: distinct counts, quantiles, heavy hitters, samples.

Every summary is a mergeable aggregate (HyperLogLog for distinct counts, the
Greenwald-Khanna summary behind ``percentile_approx`` for quantiles), so each
task folds its rows into a fixed-size sketch and the shuffle moves sketches,
not rows.  A hot account or ledger prefix costs one sketch per task.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.functions.money import MONEY
from saldo.operators.analytics import counterparty_legs
from saldo.operators.quality import legs
from saldo.operators.validity import latest_version

# Relative standard error asked of the distinct counts per day.
DISTINCT_RSD = 0.01
# Log2 of the most registers in an account's sketch: a standard error of 0.8 %.
# A sketch starts as a short list, so accounts with few partners stay small.
ACCOUNT_SKETCH_SIZE = 14
# percentile_approx accuracy: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000
# Accounts that the frequent-items sketch tracks; its counts are off by less than
# a ten-thousandth of all legs.
TRACKED_ACCOUNTS = 100_000


def approx_distinct_counterparties(postings: DataFrame, size: int = ACCOUNT_SKETCH_SIZE) -> DataFrame:
    """Per account on any leg: its legs (exact) and an estimate of its distinct counterparties."""
    return (
        counterparty_legs(postings)
        .groupBy("account_rk")
        .agg(
            F.count(F.lit(1)).alias("postings"),
            F.hll_sketch_estimate(F.hll_sketch_agg("counterparty", F.lit(size))).cast("double").alias("estimate"),
        )
    )


def approx_daily_distinct_accounts(
    postings: DataFrame, start: dt.date, end: dt.date, rsd: float = DISTINCT_RSD
) -> DataFrame:
    """Per day of [start, end] with postings: postings (exact) and estimated distinct accounts."""
    in_range = postings.filter(F.col("oper_date").between(F.lit(start), F.lit(end)))
    return (
        legs(in_range)
        .groupBy("on_date")
        .agg(
            F.count_if(F.col("leg") == "credit").alias("postings"),
            F.approx_count_distinct("account_rk", rsd).cast("double").alias("estimate"),
        )
    )


def debit_ledger_prefix(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Postings with the five-character prefix of the debit account's latest version.

    Accounts without any version get a null prefix.  The per-account prefix
    table is joined on the account key; a hot debit account is split by the
    adaptive skew-join handling.
    """
    prefix = latest_version(
        accounts.select("account_rk", "data_actual_date", "account_number"), key="account_rk"
    ).select(F.col("account_rk").alias("debet_account_rk"), F.substring("account_number", 1, 5).alias("ledger_prefix"))
    return postings.join(prefix, "debet_account_rk", "left")


def approx_amount_quantiles(
    postings: DataFrame, accounts: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Per ledger prefix of the debit account: n (exact) and approximate p50, p90, p99 of debit amounts."""
    rows = debit_ledger_prefix(postings.filter(F.col("debet_amount").isNotNull()), accounts)
    q = F.percentile_approx("debet_amount", [0.5, 0.9, 0.99], accuracy)
    return (
        rows.groupBy("ledger_prefix")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select(
            "ledger_prefix",
            "n",
            *[F.col("q")[i].cast(MONEY).alias(name) for i, name in enumerate(("p50", "p90", "p99"))],
        )
    )


def heavy_hitter_accounts(postings: DataFrame, min_share: float = 0.01, tracked: int = TRACKED_ACCOUNTS) -> DataFrame:
    """Accounts on at least ``min_share`` of all postings, with their estimated share.

    A posting counts once for an account on both legs.  One pass folds each
    task's rows into a frequent-items sketch of at most ``tracked`` accounts.
    A posting has two accounts, so at most 2 / ``min_share`` can qualify.
    """
    touched = postings.select(F.posexplode(F.array_distinct(F.array("credit_account_rk", "debet_account_rk"))).alias("place", "account_rk"))
    most = math.ceil(2 / min_share)
    found = touched.agg(
        F.count_if(F.col("place") == 0).alias("total"),
        F.call_function("approx_top_k", F.col("account_rk"), F.lit(most), F.lit(tracked)).alias("top"),
    )
    share = (F.col("count") / F.col("total")).cast("double")
    return (
        found.select("total", F.inline("top").alias("account_rk", "count"))
        .select("account_rk", share.alias("share"))
        .filter(F.col("share") >= F.lit(min_share))
    )


def sample_postings(postings: DataFrame, place: list[str], fraction: float = 0.01, seed: int = 20240101) -> DataFrame:
    """Keep each posting independently with probability ``fraction``; the seed fixes the draw.

    A hash of the columns ``place``, which say where the row was delivered,
    decides.  So the draw doesn't depend on how the rows are dealt over tasks,
    a repeated row is a separate candidate each time, and nothing is shuffled.
    """
    steps = 1_000_000
    return postings.filter(F.pmod(F.xxhash64(F.lit(seed), *place), F.lit(steps)) < round(fraction * steps))
