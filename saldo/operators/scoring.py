"""How unusual each posting is, to direct manual review.

A posting scores high when its amount is far from what its accounts usually
move, when its legs disagree, when it moves money within one account, when
it is a reversal (negative amount), when it is dated on a weekend, or when a
leg is on an account the dimension does not know.  Amount typicality is
robust: the distance from the account's median in units of the distance
between its quartiles, so a few huge postings do not hide each other.

Per-account quartiles come from ``percentile_approx``, a mergeable sketch, so
a hot account is summarised per task before the shuffle; the per-account
statistics are then joined back on the account key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldo.operators.quality import legs

# Distance between the quartiles of a normal distribution, in standard deviations.
QUARTILES_IN_SIGMA = 1.349
QUANTILE_ACCURACY = 1_000
# Weights of the rule flags, in units of robust standard deviations.
WEIGHTS = {
    "leg_mismatch": 3.0,
    "self_posting": 2.0,
    "reversal": 2.0,
    "weekend": 1.0,
    "unknown_account": 2.0,
}


def account_amount_profile(postings: DataFrame) -> DataFrame:
    """Per account: the median absolute amount and the distance between the quartiles."""
    size = F.abs(F.col("amount")).cast("double")
    quartiles = F.percentile_approx(size, [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return (
        legs(postings)
        .filter(F.col("amount").isNotNull())
        .groupBy("account_rk")
        .agg(quartiles.alias("q"))
        .select("account_rk", F.col("q")[1].alias("median_size"), (F.col("q")[2] - F.col("q")[0]).alias("spread"))
    )


def _robust_z(amount: Column, median: Column, spread: Column) -> Column:
    scale = F.greatest(spread / F.lit(QUARTILES_IN_SIGMA), F.lit(0.01) * F.greatest(median, F.lit(1.0)))
    return F.coalesce(F.abs(F.abs(amount.cast("double")) - median) / scale, F.lit(0.0))


def posting_anomaly_scores(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Every loaded posting with its flags, its amount score and a total score (higher is odder)."""
    profile = account_amount_profile(postings)
    known = accounts.select("account_rk").distinct().withColumn("_known", F.lit(True))

    def side(prefix: str, account: str) -> DataFrame:
        return profile.select(
            F.col("account_rk").alias(account),
            F.col("median_size").alias(f"{prefix}_median"),
            F.col("spread").alias(f"{prefix}_spread"),
        ).join(known.select(F.col("account_rk").alias(account), F.col("_known").alias(f"{prefix}_known")), account, "left")

    rows = postings.join(side("d", "debet_account_rk"), "debet_account_rk", "left").join(
        side("c", "credit_account_rk"), "credit_account_rk", "left"
    )
    d, c = F.col("debet_amount"), F.col("credit_amount")
    flags = {
        "leg_mismatch": (d.isNull() != c.isNull()) | (d.isNotNull() & c.isNotNull() & (d != c)),
        "self_posting": F.col("credit_account_rk") == F.col("debet_account_rk"),
        "reversal": (F.coalesce(d, F.lit(0)) < 0) | (F.coalesce(c, F.lit(0)) < 0),
        "weekend": F.dayofweek("oper_date").isin(1, 7),
        "unknown_account": F.col("d_known").isNull() | F.col("c_known").isNull(),
    }
    amount_score = F.greatest(
        _robust_z(d, F.col("d_median"), F.col("d_spread")), _robust_z(c, F.col("c_median"), F.col("c_spread"))
    )
    scored = rows.select(
        "oper_date",
        "credit_account_rk",
        "debet_account_rk",
        "credit_amount",
        "debet_amount",
        amount_score.alias("amount_score"),
        *[F.coalesce(cond, F.lit(False)).alias(name) for name, cond in flags.items()],
    )
    total = F.col("amount_score")
    for name, weight in WEIGHTS.items():
        total = total + F.when(F.col(name), F.lit(weight)).otherwise(F.lit(0.0))
    return scored.withColumn("score", total)
