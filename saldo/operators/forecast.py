"""Daily rouble turnover forecast per ledger prefix, for liquidity planning.

The model per prefix is a straight-line trend over the day index plus a
day-of-week level, fitted jointly by least squares in closed form from five
sums per prefix and weekday.  History is dense (days without turnover count as 0), so a quiet weekend
pulls its weekday down rather than being skipped.  Everything is grouped
aggregation over a grid whose size is prefixes x days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.operators.validity import latest_version


def daily_prefix_turnover(turnover: DataFrame, accounts: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Dense daily rouble turnover (debit + credit) per ledger prefix of the account's latest version."""
    prefix = latest_version(
        accounts.select("account_rk", "data_actual_date", "account_number"), key="account_rk"
    ).select("account_rk", F.substring("account_number", 1, 5).alias("ledger_prefix"))
    amount = F.coalesce(F.col("debet_amount_rub"), F.lit(0)) + F.coalesce(F.col("credit_amount_rub"), F.lit(0))
    per_day = (
        turnover.filter(F.col("on_date").between(F.lit(start), F.lit(end)))
        .groupBy("account_rk", "on_date")
        .agg(F.sum(amount).alias("amount"))
        .join(prefix, "account_rk")
        .groupBy("ledger_prefix", "on_date")
        .agg(F.sum("amount").cast("double").alias("turnover_rub"))
    )
    grid = per_day.select("ledger_prefix").distinct().select(
        "ledger_prefix", F.explode(F.sequence(F.lit(start), F.lit(end))).alias("on_date")
    )
    return grid.join(per_day, ["ledger_prefix", "on_date"], "left").select(
        "ledger_prefix", "on_date", F.coalesce("turnover_rub", F.lit(0.0)).alias("turnover_rub")
    )


def fit_trend_weekly(series: DataFrame, origin: dt.date) -> DataFrame:
    """Per prefix and weekday: the weekday's mean day index and level, and the prefix's common slope.

    This is the least-squares fit of ``y = level(weekday) + slope * t``: the
    slope pools the within-weekday covariances, so a weekly pattern does not
    bend the trend.  Five sums per (prefix, weekday) are all it needs.
    """
    t = F.datediff(F.col("on_date"), F.lit(origin)).cast("double")
    y = F.col("turnover_rub")
    per_weekday = series.groupBy("ledger_prefix", F.dayofweek("on_date").alias("weekday")).agg(
        F.count(F.lit(1)).cast("double").alias("n"),
        F.sum(t).alias("st"),
        F.sum(y).alias("sy"),
        F.sum(t * y).alias("sty"),
        F.sum(t * t).alias("stt"),
    )
    moments = per_weekday.select(
        "ledger_prefix",
        "weekday",
        (F.col("st") / F.col("n")).alias("mean_t"),
        (F.col("sy") / F.col("n")).alias("mean_y"),
        (F.col("sty") - F.col("st") * F.col("sy") / F.col("n")).alias("sxy"),
        (F.col("stt") - F.col("st") * F.col("st") / F.col("n")).alias("sxx"),
    )
    slopes = moments.groupBy("ledger_prefix").agg(
        F.when(F.sum("sxx") > 0, F.sum("sxy") / F.sum("sxx")).otherwise(F.lit(0.0)).alias("slope")
    )
    return moments.join(slopes, "ledger_prefix").select("ledger_prefix", "weekday", "mean_t", "mean_y", "slope")


def turnover_forecast(
    turnover: DataFrame,
    accounts: DataFrame,
    history_start: dt.date,
    history_end: dt.date,
    horizon_start: dt.date,
    horizon_end: dt.date,
) -> DataFrame:
    """Forecast daily rouble turnover per ledger prefix for [horizon_start, horizon_end].

    Columns: ledger_prefix, on_date, forecast_rub (never negative) and
    trend_per_day (the fitted daily change).
    """
    series = daily_prefix_turnover(turnover, accounts, history_start, history_end)
    model = fit_trend_weekly(series, history_start)
    horizon = model.select(
        "*", F.explode(F.sequence(F.lit(horizon_start), F.lit(horizon_end))).alias("on_date")
    ).filter(F.dayofweek("on_date") == F.col("weekday"))
    t = F.datediff(F.col("on_date"), F.lit(history_start)).cast("double")
    level = F.col("mean_y") + F.col("slope") * (t - F.col("mean_t"))
    return horizon.select(
        "ledger_prefix",
        "on_date",
        F.greatest(level, F.lit(0.0)).alias("forecast_rub"),
        F.col("slope").alias("trend_per_day"),
    )
