"""Data-quality checks on the loaded extracts: postings and versioned dimensions.

Checks on postings aggregate legs per account (with map-side partial
aggregation) before any join with the account dimension, so a hot account
is a handful of rows by the time it meets the join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saldo.functions.money import WIDE
from saldo.operators.rates import rate_calendar
from saldo.operators.validity import attach_version


def legs(postings: DataFrame) -> DataFrame:
    """Posting legs: on_date, account_rk, leg ('debit'/'credit'), amount."""
    return postings.select(
        F.inline(
            F.array(
                F.struct(
                    F.col("oper_date").alias("on_date"),
                    F.col("debet_account_rk").alias("account_rk"),
                    F.lit("debit").alias("leg"),
                    F.col("debet_amount").alias("amount"),
                ),
                F.struct(
                    F.col("oper_date").alias("on_date"),
                    F.col("credit_account_rk").alias("account_rk"),
                    F.lit("credit").alias("leg"),
                    F.col("credit_amount").alias("amount"),
                ),
            )
        )
    )


def posting_leg_mismatch(postings: DataFrame) -> DataFrame:
    """Postings whose legs disagree in amount, or with exactly one amount null."""
    d, c = F.col("debet_amount"), F.col("credit_amount")
    differ = (d.isNotNull() & c.isNotNull() & (d != c)) | (d.isNull() != c.isNull())
    return postings.filter(differ).select(
        "oper_date", "credit_account_rk", "debet_account_rk", "credit_amount", "debet_amount",
        (d - c).alias("difference"),
    )


def duplicate_postings(raw_postings: DataFrame) -> DataFrame:
    """Raw posting rows occurring more than once, all five columns equal (nulls equal)."""
    cols = ["oper_date", "credit_account_rk", "debet_account_rk", "credit_amount", "debet_amount"]
    return (
        raw_postings.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") >= 2)
    )


def self_postings(postings: DataFrame) -> DataFrame:
    """Postings debiting and crediting the same account, summarised per account."""
    return (
        postings.filter(F.col("credit_account_rk") == F.col("debet_account_rk"))
        .groupBy(F.col("debet_account_rk").alias("account_rk"))
        .agg(
            F.count(F.lit(1)).alias("postings"),
            F.sum("debet_amount").cast(WIDE).alias("debet_total"),
            F.sum("credit_amount").cast(WIDE).alias("credit_total"),
            F.min("oper_date").alias("first_date"),
            F.max("oper_date").alias("last_date"),
        )
    )


def orphan_posting_legs(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Legs on accounts with no loaded version at any date, per account and leg."""
    per_leg = legs(postings).groupBy("account_rk", "leg").agg(
        F.count(F.lit(1)).alias("postings"),
        F.sum("amount").cast(WIDE).alias("amount"),
        F.min("on_date").alias("first_date"),
        F.max("on_date").alias("last_date"),
    )
    known = accounts.select("account_rk").distinct()
    return per_leg.join(known, "account_rk", "left_anti")


def postings_outside_validity(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Legs on known accounts dated when no version of the account is valid."""
    daily = legs(postings).groupBy("account_rk", "leg", "on_date").agg(F.count(F.lit(1)).alias("n"))
    versions = accounts.groupBy("account_rk").agg(
        F.collect_list(F.struct(F.col("data_actual_date").alias("first"), F.col("data_actual_end_date").alias("last"))).alias("versions")
    )
    covered = F.exists("versions", lambda v: F.col("on_date").between(v["first"], v["last"]))
    checked = daily.join(versions, "account_rk").filter(~covered)
    return checked.groupBy("account_rk", "leg").agg(
        F.sum("n").alias("postings"), F.min("on_date").alias("first_date"), F.max("on_date").alias("last_date")
    )


def accounts_without_chart(accounts: DataFrame, chart: DataFrame) -> DataFrame:
    """Account versions whose number prefix names no ledger account of any chart version."""
    ledgers = chart.select(F.col("ledger_account").cast("string").alias("prefix")).distinct()
    versions = accounts.select("account_rk", "data_actual_date", F.substring("account_number", 1, 5).alias("prefix"))
    return versions.join(ledgers, "prefix", "left_anti").select("account_rk", "data_actual_date", "prefix")


def account_ledger_mapping(accounts: DataFrame, chart: DataFrame) -> DataFrame:
    """Every account version with each chart version its prefix names (none: nulls)."""
    entries = (
        chart.select(
            F.col("ledger_account").cast("string").alias("prefix"),
            "ledger_account",
            F.col("start_date").alias("chart_start_date"),
            "chapter",
        )
    )
    versions = accounts.select("account_rk", "data_actual_date", F.substring("account_number", 1, 5).alias("prefix"))
    return versions.join(entries, "prefix", "left").select(
        "account_rk", "data_actual_date", "prefix", "ledger_account", "chart_start_date", "chapter"
    )


def close_account_versions(accounts: DataFrame) -> DataFrame:
    """Non-overlapping validity: each version ends the day before its successor starts.

    ``lead`` over an account's versions ordered by start; an account's window
    holds only its own versions, and the window spills if one is large.
    """
    w = Window.partitionBy("account_rk").orderBy("data_actual_date")
    nxt = F.lead("data_actual_date").over(w)
    v = accounts.select("account_rk", "data_actual_date", "data_actual_end_date").withColumn("_next", nxt)
    effective = F.when(
        F.col("_next").isNull(), F.col("data_actual_end_date")
    ).otherwise(F.least(F.col("data_actual_end_date"), F.date_sub(F.col("_next"), 1)))
    return v.select(
        "account_rk",
        "data_actual_date",
        "data_actual_end_date",
        effective.alias("effective_end"),
        F.coalesce(F.col("data_actual_end_date") >= F.col("_next"), F.lit(False)).alias("overlapped"),
    )


def overlapping_account_versions(accounts: DataFrame) -> DataFrame:
    """Pairs of versions of one account whose inclusive intervals overlap."""
    a = accounts.select(
        F.col("account_rk"), F.col("data_actual_date").alias("first_start"), F.col("data_actual_end_date").alias("first_end")
    )
    b = accounts.select(
        F.col("account_rk").alias("_k"), F.col("data_actual_date").alias("second_start"), F.col("data_actual_end_date").alias("second_end")
    )
    pairs = a.join(
        b,
        (a["account_rk"] == b["_k"])
        & (b["second_start"] > a["first_start"])
        & (b["second_start"] <= a["first_end"]),
        "inner",
    )
    overlap_end = F.least("first_end", "second_end")
    return pairs.select(
        "account_rk",
        "first_start",
        "second_start",
        F.col("second_start").alias("overlap_start"),
        overlap_end.alias("overlap_end"),
        (F.datediff(overlap_end, F.col("second_start")) + 1).cast("int").alias("overlap_days"),
    )


def overlapping_rate_intervals(rates: DataFrame) -> DataFrame:
    """Pairs of rate rows of one currency whose intervals overlap (null end open)."""
    a = rates.select(
        "currency_rk",
        F.col("data_actual_date").alias("first_start"),
        F.col("data_actual_end_date").alias("first_end"),
        F.col("reduced_cource").alias("first_rate"),
    )
    b = rates.select(
        F.col("currency_rk").alias("_k"),
        F.col("data_actual_date").alias("second_start"),
        F.col("data_actual_end_date").alias("second_end"),
        F.col("reduced_cource").alias("second_rate"),
    )
    pairs = a.join(
        b,
        (a["currency_rk"] == b["_k"])
        & (b["second_start"] > a["first_start"])
        & (a["first_end"].isNull() | (b["second_start"] <= a["first_end"])),
        "inner",
    )
    overlap_end = (
        F.when(F.col("first_end").isNull(), F.col("second_end"))
        .when(F.col("second_end").isNull(), F.col("first_end"))
        .otherwise(F.least("first_end", "second_end"))
    )
    return pairs.select(
        "currency_rk", "first_start", "second_start", overlap_end.alias("overlap_end"), "first_rate", "second_rate"
    )


def rate_gaps(rates: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Maximal runs of days in [start, end] on which a currency has no valid rate row.

    Gaps and islands over the dense calendar: consecutive uncovered days share
    ``day - row_number``.  Each window holds one currency's days of the range.
    """
    cal = rate_calendar(rates, start, end).filter(F.col("rate_start").isNull())
    w = Window.partitionBy("currency_rk").orderBy("on_date")
    grouped = cal.withColumn("_island", F.date_sub(F.col("on_date"), F.row_number().over(w)))
    return grouped.groupBy("currency_rk", "_island").agg(
        F.min("on_date").alias("gap_start"),
        F.max("on_date").alias("gap_end"),
        F.count(F.lit(1)).cast("int").alias("days"),
    ).drop("_island")


def balance_currency_mismatch(balances: DataFrame, accounts: DataFrame) -> DataFrame:
    """Snapshots whose currency is null or differs from the valid account version's."""
    with_version = attach_version(
        balances.select("on_date", "account_rk", "currency_rk"),
        accounts,
        key="account_rk",
        day="on_date",
        columns=["currency_rk", "data_actual_date"],
        prefix="account_",
    )
    return with_version.filter(
        F.col("account_data_actual_date").isNotNull()
        & (F.col("currency_rk").isNull() | (F.col("currency_rk") != F.col("account_currency_rk")))
    ).select(
        "on_date",
        "account_rk",
        F.col("currency_rk").alias("balance_currency_rk"),
        F.col("account_currency_rk"),
    )
