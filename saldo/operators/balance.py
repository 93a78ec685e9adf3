"""Opening seed and daily closing balances: the balance mart.

The dense balance is a carry-forward: opening balance plus the running sum of
signed daily movement.  It changes only on days with a movement or a change of
version, so only those days are shuffled, once, on ``account_rk``, and the days
in between are filled in afterwards.  A window partition holds one account's days,
so its size is bounded by the length of the range, however hot the account is in the
postings.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saldo.functions.money import MONEY, WIDE, to_roubles
from saldo.functions.sides import signed
from saldo.operators.rates import daily_rate_any_currency, rate_calendar, rates_on_day
from saldo.operators.validity import attach_version, valid_on

BALANCE_COLUMNS = ["on_date", "account_rk", "balance_out", "balance_out_rub"]
#: Days whose balances are written by the same tasks, and the shares of accounts that such days are dealt into.
DAYS_TOGETHER, SHARES = 7, 4


def seed_opening_balances(balances: DataFrame, rates: DataFrame, day: dt.date) -> DataFrame:
    """Balance mart rows for the opening day from the loaded snapshot.

    Each snapshot row dated ``day`` is converted at its currency's rate valid
    that day (null end open, latest start winning); 1 when there is none, the
    value is null or the currency is null.  Accounts are not consulted.
    """
    snap = balances.filter(F.col("on_date") == F.lit(day))
    rate = rates_on_day(rates, day).select("currency_rk", "rate")
    joined = snap.join(rate, "currency_rk", "left")
    return joined.select(
        "on_date",
        "account_rk",
        F.col("balance_out").cast(MONEY).alias("balance_out"),
        to_roubles(F.col("balance_out"), F.coalesce(F.col("rate"), F.lit(1))).alias("balance_out_rub"),
    )


def seed_opening_balances_as_written(balances: DataFrame, rates: DataFrame, day: dt.date) -> DataFrame:
    """The source script's seed: every valid rate row of the currency repeats the balance."""
    snap = balances.filter(F.col("on_date") == F.lit(day))
    valid = (F.col("data_actual_date") <= F.lit(day)) & (
        F.col("data_actual_end_date").isNull() | (F.col("data_actual_end_date") >= F.lit(day))
    )
    matching = rates.filter(valid).select("currency_rk", F.col("reduced_cource").alias("rate"))
    joined = snap.join(matching, "currency_rk", "left")
    return joined.select(
        "on_date",
        "account_rk",
        F.col("balance_out").cast(MONEY).alias("balance_out"),
        to_roubles(F.col("balance_out"), F.coalesce(F.col("rate"), F.lit(1))).alias("balance_out_rub"),
    )


def movement(debit: Column, credit: Column) -> Column:
    """Debit minus credit, nulls as 0."""
    return F.coalesce(debit, F.lit(0)) - F.coalesce(credit, F.lit(0))


def valid_movement(turnover: DataFrame, accounts: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Per account: debit less credit (``carried``) over the days of [start, end] on which it has a version."""
    versions = accounts.select(
        F.col("account_rk").alias("_account"), F.col("data_actual_date").alias("_from"), F.col("data_actual_end_date").alias("_to")
    )
    valid = (F.col("account_rk") == F.col("_account")) & F.col("on_date").between(F.col("_from"), F.col("_to"))
    return (
        turnover.filter(F.col("on_date").between(F.lit(start), F.lit(end)))
        .join(versions, valid, "left_semi")
        .groupBy("account_rk")
        .agg(F.sum(movement(F.col("debet_amount"), F.col("credit_amount"))).alias("carried"))
    )


def carry_forward(state: DataFrame, turnover: DataFrame, accounts: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """The state of the evening of ``end`` from that of the evening before ``start``.

    A state holds, per account, its opening balance (``opening``) and debit less
    credit since then over the days on which it had a version (``moved``).  The
    movement carries no sign, so it holds for accounts that close for a while
    or change sides.  Only the turnover of [start, end] is read.
    """
    moved = valid_movement(turnover, accounts, start, end).select("account_rk", F.col("carried").alias("moved"))
    return (
        state.select("account_rk", "opening", "moved")
        .unionByName(moved, allowMissingColumns=True)
        .groupBy("account_rk")
        .agg(F.sum("opening").cast(MONEY).alias("opening"), F.sum("moved").cast(WIDE).alias("moved"))
    )


def closing_balances(state: DataFrame, accounts: DataFrame, rates: DataFrame, day: dt.date) -> DataFrame:
    """The rows ``account_balance`` holds for ``day``, from the state of that evening."""
    versions = valid_on(accounts, day, key="account_rk").select("account_rk", "char_type", "currency_rk")
    moved = signed(F.col("char_type"), F.coalesce(F.col("moved"), F.lit(0)))
    rate = rates_on_day(rates, day).select("currency_rk", "rate")
    return (
        versions.join(state, "account_rk", "left")
        .withColumn("balance_out", (F.coalesce(F.col("opening"), F.lit(0)) + moved).cast(MONEY))
        .join(rate, "currency_rk", "left")
        .select(
            F.lit(day).alias("on_date"),
            "account_rk",
            "balance_out",
            to_roubles(F.col("balance_out"), F.coalesce(F.col("rate"), F.lit(1))).alias("balance_out_rub"),
        )
    )


def account_balance(
    accounts: DataFrame,
    opening: DataFrame,
    turnover: DataFrame,
    rates: DataFrame,
    start: dt.date,
    end: dt.date,
    earlier: DataFrame | None = None,
    by_day: bool = False,
) -> DataFrame:
    """Dense daily closing balances for [start, end].

    One row per day and account with a valid version that day (latest start
    winning).  balance_out = opening + signed running movement, where the
    movement of a day counts only if the account has a version that day, and
    the sign is that of the current day's side: asset adds debit minus credit,
    liability subtracts it, any other side gives null.  ``opening`` holds
    balance mart rows (account_rk, balance_out) of the day before ``start``;
    a missing or null opening is 0.  If ``opening`` is older, ``earlier`` has
    the `valid_movement` of the days between.  Roubles use the day's rate of the
    version's currency (1 without one).  Rows come grouped by account, or with
    ``by_day`` by day, as tables that are partitioned by day are written.
    """
    runs = balance_runs(accounts, opening, turnover, start, end, earlier)
    return on_each_day(grouped_by_day(runs, start) if by_day else runs, rates, start, end)


def balance_runs(
    accounts: DataFrame, opening: DataFrame, turnover: DataFrame, start: dt.date, end: dt.date, earlier: DataFrame | None = None
) -> DataFrame:
    """The balances of `account_balance` in account currency, one row for each run of days (``on_date`` to ``last``) without a change."""
    eve = F.lit(start - dt.timedelta(days=1))
    first, last = F.greatest("data_actual_date", F.lit(start)), F.least("data_actual_end_date", F.lit(end))
    spans = accounts.filter(first <= last).select(
        "account_rk", F.struct(F.col("data_actual_date").alias("since"), first.alias("first"), last.alias("last"), "char_type", "currency_rk").alias("v")
    )
    moves = turnover.select("account_rk", "on_date", movement(F.col("debet_amount"), F.col("credit_amount")).alias("mv"))
    changes = spans.select("account_rk", F.explode(F.array("v.first", F.date_add("v.last", 1))).alias("on_date"))
    events = (
        moves.unionByName(changes, allowMissingColumns=True)
        .filter(F.col("on_date").between(F.lit(start), F.lit(end)))
        .unionByName(opening.select("account_rk", eve.alias("on_date"), F.col("balance_out").alias("opening")), allowMissingColumns=True)
    )
    if earlier is None:
        events = events.withColumn("carried", F.lit(None).cast(MONEY))
    else:
        events = events.unionByName(earlier.select("account_rk", eve.alias("on_date"), "carried"), allowMissingColumns=True)
    per_day = events.repartition("account_rk").groupBy("account_rk", "on_date").agg(
        F.sum("mv").alias("mv"), F.sum("opening").alias("opening"), F.sum("carried").alias("carried")
    )
    versions = spans.groupBy("account_rk").agg(F.collect_list("v").alias("versions"))
    valid = F.filter("versions", lambda v: F.col("on_date").between(v["first"], v["last"]))
    ordered = Window.partitionBy("account_rk").orderBy("on_date")
    running = per_day.join(versions, "account_rk").withColumn("v", F.array_max(valid)).select(
        "account_rk",
        "on_date",
        "v",
        F.coalesce(F.date_sub(F.lead("on_date").over(ordered), 1), F.lit(end)).alias("until"),
        F.sum(F.when(F.col("v").isNotNull(), F.coalesce("mv", F.lit(0))).otherwise(F.lit(0)) + F.coalesce("carried", F.lit(0)))
        .over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        .alias("cum"),
        F.max("opening").over(ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("opening"),
    ).filter(F.col("v").isNotNull())
    balance = (F.coalesce(F.col("opening"), F.lit(0)) + signed(F.col("v.char_type"), F.col("cum"))).cast(MONEY)
    return running.select(
        "account_rk", F.col("v.currency_rk").alias("currency_rk"), balance.alias("balance_out"),
        "on_date", F.col("until").alias("last"),
    )


def grouped_by_day(runs: DataFrame, start: dt.date) -> DataFrame:
    """The same runs, cut at the ends of weeks counted from ``start``, with those of a week in few tasks.

    Far fewer rows move than there are days and accounts.  Each week is dealt
    into shares of its accounts, so that a short range keeps many tasks busy.
    """
    def week(day: str) -> Column:
        return F.floor(F.date_diff(F.col(day), F.lit(start)) / DAYS_TOGETHER).cast("int")

    cut = runs.withColumn("_week", F.explode(F.sequence(week("on_date"), week("last"))))
    begin = F.date_add(F.lit(start), F.col("_week") * DAYS_TOGETHER)
    pieces = cut.select(
        "account_rk", "currency_rk", "balance_out", "_week", F.pmod(F.xxhash64("account_rk"), F.lit(SHARES)).cast("int").alias("_share"),
        F.greatest("on_date", begin).alias("on_date"), F.least("last", F.date_add(begin, DAYS_TOGETHER - 1)).alias("last"),
    )
    return pieces.hint("rebalance", "_week", "_share")


def on_each_day(runs: DataFrame, rates: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Balance mart rows for every day of the runs, which lie in [start, end]."""
    # The calendar has every day of the range for each currency, so a day's place in the list is its distance from the start.
    listed = rate_calendar(rates, start, end).groupBy("currency_rk").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("on_date", "rate"))), lambda r: r["rate"]).alias("_rates")
    )
    dated = runs.join(F.broadcast(listed), "currency_rk", "left").select(
        "account_rk", "balance_out", "_rates", F.explode(F.sequence("on_date", "last")).alias("on_date")
    )
    rate = F.get("_rates", F.date_diff("on_date", F.lit(start)))
    return dated.select(
        "on_date",
        "account_rk",
        "balance_out",
        to_roubles(F.col("balance_out"), F.coalesce(rate, F.lit(1))).alias("balance_out_rub"),
    )


def balance_as_of(
    accounts: DataFrame,
    opening: DataFrame,
    turnover: DataFrame,
    rates: DataFrame,
    start: dt.date,
    day: dt.date,
) -> DataFrame:
    """The rows ``account_balance`` would hold for ``day``, without the other days.

    Only the movements of [start, day] are checked against the versions;
    no per-day calendar is built.
    """
    moves = turnover.filter(F.col("on_date").between(F.lit(start), F.lit(day))).select(
        "on_date", "account_rk", movement(F.col("debet_amount"), F.col("credit_amount")).alias("mv")
    )
    checked = attach_version(
        moves, accounts, key="account_rk", day="on_date", columns=["data_actual_date"],
        prefix="valid_",
    ).filter(F.col("valid_data_actual_date").isNotNull())
    versions = valid_on(accounts, day, key="account_rk").select("account_rk", "char_type", "currency_rk")
    rows = (
        versions.select("account_rk", "char_type", "currency_rk", F.lit(True).alias("valid"))
        .unionByName(checked.select("account_rk", "mv"), allowMissingColumns=True)
        .unionByName(opening.select("account_rk", F.col("balance_out").alias("opening")), allowMissingColumns=True)
    )
    per_account = (
        rows.groupBy("account_rk")
        .agg(
            F.max("valid").alias("valid"),
            F.first("char_type", ignorenulls=True).alias("char_type"),
            F.first("currency_rk", ignorenulls=True).alias("currency_rk"),
            F.sum("mv").alias("mv"),
            F.sum("opening").alias("opening"),
        )
        .filter(F.col("valid"))
    )
    balance = (
        F.coalesce(F.col("opening"), F.lit(0)) + signed(F.col("char_type"), F.coalesce(F.col("mv"), F.lit(0)))
    ).cast(MONEY)
    rate = rates_on_day(rates, day).select("currency_rk", "rate")
    return (
        per_account.select("account_rk", "currency_rk", balance.alias("balance_out"))
        .join(rate, "currency_rk", "left")
        .select(
            F.lit(day).alias("on_date"),
            "account_rk",
            "balance_out",
            to_roubles(F.col("balance_out"), F.coalesce(F.col("rate"), F.lit(1))).alias("balance_out_rub"),
        )
    )


def account_balance_as_written(
    accounts: DataFrame,
    snapshots: DataFrame,
    turnover: DataFrame,
    rates: DataFrame,
    start: dt.date,
    end: dt.date,
) -> DataFrame:
    """Daily balance as the source procedure computes it, days independent.

    For each day: every account version valid that day (overlapping versions
    each count) that has a turnover row that day; previous balance from the
    loaded source snapshot of the day before (0 if none); the day's single
    any-currency rate.  One row per (version, day).
    """
    moves = turnover.filter(F.col("on_date").between(F.lit(start), F.lit(end))).select(
        "on_date", "account_rk", "debet_amount", "credit_amount"
    )
    v = accounts.select(
        F.col("account_rk").alias("_vk"),
        F.col("data_actual_date").alias("_vs"),
        F.col("data_actual_end_date").alias("_ve"),
        "char_type",
    )
    per_version = moves.join(
        v, (moves["account_rk"] == v["_vk"]) & moves["on_date"].between(v["_vs"], v["_ve"]), "inner"
    ).drop("_vk", "_vs", "_ve")
    previous = snapshots.select(
        "account_rk", F.date_add(F.col("on_date"), 1).alias("on_date"), F.col("balance_out").alias("prev")
    )
    daily = daily_rate_any_currency(rates, start, end).select("on_date", "rate")
    joined = per_version.join(previous, ["account_rk", "on_date"], "left").join(daily, "on_date", "left")
    balance = (
        F.coalesce(F.col("prev"), F.lit(0)) + signed(F.col("char_type"), movement(F.col("debet_amount"), F.col("credit_amount")))
    ).cast(MONEY)
    return joined.select(
        "on_date",
        "account_rk",
        balance.alias("balance_out"),
        to_roubles(balance, F.coalesce(F.col("rate"), F.lit(1)), WIDE).alias("balance_out_rub"),
    )
