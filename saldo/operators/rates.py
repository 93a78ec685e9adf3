"""Exchange-rate lookups: the dense daily calendar and the source's one-rate-per-day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saldo.functions.money import RATE


def days_frame(spark: SparkSession, start: dt.date, end: dt.date, name: str = "on_date") -> DataFrame:
    """One row per day of [start, end]; its size is fixed by the range."""
    return spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias(name))


def rate_calendar(rates: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Per currency present and day of [start, end]: the valid rate, latest start winning.

    A rate row is valid from its start through its end; a null end is open.
    Columns: currency_rk, on_date, rate_start, rate (null when no row is valid
    or its value is null).  Size: currencies x days of the range, however
    many rows the rate extract has.
    """
    lo = F.greatest(F.col("data_actual_date"), F.lit(start))
    hi = F.least(F.coalesce(F.col("data_actual_end_date"), F.lit(end)), F.lit(end))
    covered = (
        rates.filter(lo <= hi)
        .select(
            "currency_rk",
            F.explode(F.sequence(lo, hi)).alias("on_date"),
            F.col("data_actual_date").alias("rate_start"),
            F.col("reduced_cource").alias("rate"),
        )
        .groupBy("currency_rk", "on_date")
        .agg(F.max_by(F.struct("rate_start", "rate"), F.col("rate_start")).alias("_r"))
        .select("currency_rk", "on_date", "_r.rate_start", "_r.rate")
    )
    grid = (
        rates.select("currency_rk")
        .distinct()
        .select("currency_rk", F.explode(F.sequence(F.lit(start), F.lit(end))).alias("on_date"))
    )
    return grid.join(covered, ["currency_rk", "on_date"], "left").select(
        "currency_rk", "on_date", "rate_start", F.col("rate").cast(RATE).alias("rate")
    )


def rates_on_day(rates: DataFrame, day: dt.date) -> DataFrame:
    """Per currency: the rate valid on ``day`` (null end open), latest start winning."""
    valid = (F.col("data_actual_date") <= F.lit(day)) & (
        F.col("data_actual_end_date").isNull() | (F.col("data_actual_end_date") >= F.lit(day))
    )
    return (
        rates.filter(valid)
        .groupBy("currency_rk")
        .agg(F.max_by(F.struct("data_actual_date", "reduced_cource"), F.col("data_actual_date")).alias("_r"))
        .select("currency_rk", F.col("_r.data_actual_date").alias("rate_start"), F.col("_r.reduced_cource").alias("rate"))
    )


def daily_rate_any_currency(rates: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """The single rate per day that the source procedures apply to every account.

    Candidates are rows of any currency with start <= day <= end, where a null
    end never matches; the row with the smallest (start, currency_rk) stands
    in for the source's unordered pick.  Columns: on_date, currency_rk (null
    without candidates), rate (1 without candidates or for a null value).
    """
    spark = rates.sparkSession
    lo = F.greatest(F.col("data_actual_date"), F.lit(start))
    hi = F.least(F.col("data_actual_end_date"), F.lit(end))
    chosen = (
        rates.filter(F.col("data_actual_end_date").isNotNull() & (lo <= hi))
        .select(
            F.explode(F.sequence(lo, hi)).alias("on_date"),
            F.struct("data_actual_date", "currency_rk").alias("_order"),
            F.struct("currency_rk", "reduced_cource").alias("_value"),
        )
        .groupBy("on_date")
        .agg(F.min_by("_value", "_order").alias("_v"))
    )
    return days_frame(spark, start, end).join(chosen, "on_date", "left").select(
        "on_date",
        F.col("_v.currency_rk").alias("currency_rk"),
        F.coalesce(F.col("_v.reduced_cource"), F.lit(1)).cast(RATE).alias("rate"),
    )
