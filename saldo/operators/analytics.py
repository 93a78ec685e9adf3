"""Analyses over postings and the marts.

Grouped results aggregate partially on the map side; rankings within a
group use a two-stage top-k (per hash slice, then per group) so that a
group holding a third of all rows never sits in one task whole.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saldo.functions.money import MONEY, WIDE
from saldo.functions.sides import ASSET, LIABILITY, is_domestic, signed
from saldo.operators.quality import legs
from saldo.operators.rates import days_frame
from saldo.operators.validity import attach_version, latest_version, valid_on, versions_for_keys

TOP_K_SLICES = 64


def top_k_per_group(
    df: DataFrame, group: str, order: list[Column], k: int, slice_key: str, slices: int = TOP_K_SLICES
) -> DataFrame:
    """The first ``k`` rows per ``group`` by ``order``, with a ``rank`` column.

    Stage one ranks within (group, hash slice of ``slice_key``) and keeps k
    rows per slice; stage two ranks the at most k x slices survivors of each
    group.  Both windows hold bounded data whatever the group sizes.
    """
    sliced = df.withColumn("_slice", F.pmod(F.xxhash64(F.col(slice_key)), F.lit(slices)))
    first = Window.partitionBy(group, "_slice").orderBy(*order)
    survivors = sliced.withColumn("_r", F.row_number().over(first)).filter(F.col("_r") <= k).drop("_r", "_slice")
    final = Window.partitionBy(group).orderBy(*order)
    return survivors.withColumn("rank", F.row_number().over(final)).filter(F.col("rank") <= k)


def daily_posting_activity(postings: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Per day of [start, end]: postings, distinct debit, credit and all accounts; zero days included."""
    in_range = postings.filter(F.col("oper_date").between(F.lit(start), F.lit(end)))
    per_account = legs(in_range).groupBy("on_date", "account_rk").agg(
        F.count_if(F.col("leg") == "credit").alias("credits"), F.count_if(F.col("leg") == "debit").alias("debits")
    )
    per_day = per_account.groupBy("on_date").agg(
        F.sum("credits").alias("postings"),
        F.count(F.when(F.col("debits") > 0, F.col("account_rk"))).alias("debit_accounts"),
        F.count(F.when(F.col("credits") > 0, F.col("account_rk"))).alias("credit_accounts"),
        F.count("account_rk").alias("accounts"),
    )
    days = days_frame(postings.sparkSession, start, end)
    return days.join(per_day, "on_date", "left").select(
        "on_date",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("postings", "debit_accounts", "credit_accounts", "accounts")],
    )


def counterparty_legs(postings: DataFrame) -> DataFrame:
    """Each leg's account with the other leg's account as counterparty."""
    return postings.select(
        F.inline(
            F.array(
                F.struct(F.col("debet_account_rk").alias("account_rk"), F.col("credit_account_rk").alias("counterparty")),
                F.struct(F.col("credit_account_rk").alias("account_rk"), F.col("debet_account_rk").alias("counterparty")),
            )
        )
    )


def counterparty_concentration(postings: DataFrame) -> DataFrame:
    """Per account: legs, distinct counterparties, the top one and its share."""
    pairs = counterparty_legs(postings).groupBy("account_rk", "counterparty").agg(F.count(F.lit(1)).alias("n"))
    return pairs.groupBy("account_rk").agg(
        F.sum("n").alias("postings"),
        F.count(F.lit(1)).alias("counterparties"),
        F.max_by(F.col("counterparty"), F.struct(F.col("n"), -F.col("counterparty"))).alias("top_counterparty"),
        F.max(F.struct(F.col("n"), -F.col("counterparty"))).getField("n").alias("_top_n"),
    ).select(
        "account_rk", "postings", "counterparties", "top_counterparty",
        (F.col("_top_n") / F.col("postings")).cast("double").alias("top_share"),
    )


def turnover_with_version(turnover: DataFrame, accounts: DataFrame, columns: list[str]) -> DataFrame:
    """Turnover rows with columns of the account's version valid that day (null if none)."""
    return attach_version(
        turnover, accounts, key="account_rk", day="on_date", columns=columns
    )


def domestic_foreign_turnover(turnover: DataFrame, accounts: DataFrame) -> DataFrame:
    """Daily rouble turnover of rouble, foreign-currency and unversioned accounts."""
    t = turnover_with_version(turnover, accounts, ["currency_code", "data_actual_date"])
    cls = (
        F.when(F.col("data_actual_date").isNull(), F.lit("unknown"))
        .when(is_domestic(F.col("currency_code")), F.lit("domestic"))
        .otherwise(F.lit("foreign"))
    )
    return t.groupBy("on_date", cls.alias("currency_class")).agg(
        F.sum(F.coalesce("debet_amount_rub", F.lit(0))).cast(WIDE).alias("debit_rub"),
        F.sum(F.coalesce("credit_amount_rub", F.lit(0))).cast(WIDE).alias("credit_rub"),
        F.count(F.lit(1)).alias("accounts"),
    )


def monthly_turnover_by_currency(turnover: DataFrame, accounts: DataFrame) -> DataFrame:
    """Monthly sums per account currency, in that currency and in roubles."""
    t = turnover_with_version(turnover, accounts, ["currency_rk"])
    zero = F.lit(0)
    return t.groupBy(F.trunc("on_date", "month").alias("month"), "currency_rk").agg(
        F.coalesce(F.sum("debet_amount"), zero).cast(WIDE).alias("debet_amount"),
        F.coalesce(F.sum("credit_amount"), zero).cast(WIDE).alias("credit_amount"),
        F.coalesce(F.sum("debet_amount_rub"), zero).cast(WIDE).alias("debet_amount_rub"),
        F.coalesce(F.sum("credit_amount_rub"), zero).cast(WIDE).alias("credit_amount_rub"),
        F.count(F.lit(1)).alias("account_days"),
    )


def top_accounts_by_turnover(turnover: DataFrame, accounts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` accounts with the largest rouble turnover per ledger prefix."""
    per_account = turnover.groupBy("account_rk").agg(
        F.sum(F.coalesce("debet_amount_rub", F.lit(0)) + F.coalesce("credit_amount_rub", F.lit(0))).cast(WIDE).alias("turnover_rub")
    )
    prefix = latest_version(accounts.select("account_rk", "data_actual_date", "account_number"), key="account_rk").select(
        "account_rk", F.substring("account_number", 1, 5).alias("ledger_prefix")
    )
    ranked = top_k_per_group(
        per_account.join(prefix, "account_rk", "inner"),
        "ledger_prefix",
        [F.col("turnover_rub").desc(), F.col("account_rk").asc()],
        k,
        "account_rk",
    )
    return ranked.select("ledger_prefix", F.col("rank").cast("int").alias("rank"), "account_rk", "turnover_rub")


def dormant_accounts(postings: DataFrame, accounts: DataFrame, day: dt.date, quiet_days: int = 90) -> DataFrame:
    """Accounts valid on ``day`` with no posting in the ``quiet_days`` days ending on it."""
    since = day - dt.timedelta(days=quiet_days - 1)
    activity = legs(postings).groupBy("account_rk").agg(
        F.max("on_date").alias("last_posting_date"),
        F.max(F.col("on_date").between(F.lit(since), F.lit(day))).alias("active"),
    )
    open_accounts = valid_on(accounts, day, key="account_rk").select(
        "account_rk", F.substring("account_number", 1, 5).alias("ledger_prefix")
    )
    return (
        open_accounts.join(activity, "account_rk", "left")
        .filter(~F.coalesce(F.col("active"), F.lit(False)))
        .select("account_rk", "ledger_prefix", "last_posting_date")
    )


def cross_currency_postings(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Postings between accounts of different currencies, per currency pair.

    Postings are first reduced per (day, debit account, credit account); the
    account versions are resolved once per distinct (account, day).
    """
    pairs = postings.groupBy("oper_date", "debet_account_rk", "credit_account_rk").agg(
        F.count(F.lit(1)).alias("n"), F.sum("debet_amount").alias("d"), F.sum("credit_amount").alias("c")
    )
    keys = pairs.select(F.col("debet_account_rk").alias("account_rk"), F.col("oper_date").alias("on_date")).unionByName(
        pairs.select(F.col("credit_account_rk").alias("account_rk"), F.col("oper_date").alias("on_date"))
    )
    resolved = versions_for_keys(keys, accounts, columns=["currency_rk"]).filter(F.col("currency_rk").isNotNull())
    deb = resolved.select(
        F.col("account_rk").alias("debet_account_rk"), F.col("on_date").alias("oper_date"), F.col("currency_rk").alias("debit_currency_rk")
    )
    cre = resolved.select(
        F.col("account_rk").alias("credit_account_rk"), F.col("on_date").alias("oper_date"), F.col("currency_rk").alias("credit_currency_rk")
    )
    joined = pairs.join(deb, ["debet_account_rk", "oper_date"], "inner").join(cre, ["credit_account_rk", "oper_date"], "inner")
    return (
        joined.filter(F.col("debit_currency_rk") != F.col("credit_currency_rk"))
        .groupBy("debit_currency_rk", "credit_currency_rk")
        .agg(
            F.sum("n").alias("postings"),
            F.coalesce(F.sum("d"), F.lit(0)).cast(WIDE).alias("debet_total"),
            F.coalesce(F.sum("c"), F.lit(0)).cast(WIDE).alias("credit_total"),
        )
    )


def signed_daily_movement(turnover: DataFrame, accounts: DataFrame) -> DataFrame:
    """One signed movement per turnover row, by the side of the version valid that day."""
    t = turnover_with_version(turnover, accounts, ["char_type"])
    side = F.col("char_type")
    zero = F.lit(0)

    def mv(debit: str, credit: str) -> Column:
        return signed(side, F.coalesce(F.col(debit), zero) - F.coalesce(F.col(credit), zero)).cast("decimal(24,8)")

    return t.select(
        "on_date",
        "account_rk",
        side.alias("side"),
        mv("debet_amount", "credit_amount").alias("movement"),
        mv("debet_amount_rub", "credit_amount_rub").alias("movement_rub"),
    )


def account_reconciliation(
    accounts: DataFrame, opening: DataFrame, movement: DataFrame, balances: DataFrame, start: dt.date, end: dt.date
) -> DataFrame:
    """Closing = opening + signed movement for accounts valid all of [start, end].

    Accounts qualify when exactly one version covers every day of the range
    and its side is asset or liability.  ``movement`` is signed daily movement.
    """
    covering = (
        accounts.filter((F.col("data_actual_date") <= F.lit(start)) & (F.col("data_actual_end_date") >= F.lit(end)))
        .groupBy("account_rk")
        .agg(F.count(F.lit(1)).alias("n"), F.first("char_type").alias("char_type"))
        .filter((F.col("n") == 1) & F.col("char_type").isin(ASSET, LIABILITY))
        .select("account_rk", F.lit(True).alias("eligible"))
    )
    rows = (
        covering.unionByName(opening.select("account_rk", F.col("balance_out").alias("opening")), allowMissingColumns=True)
        .unionByName(
            movement.filter(F.col("on_date").between(F.lit(start), F.lit(end))).select("account_rk", F.col("movement").alias("mv")),
            allowMissingColumns=True,
        )
        .unionByName(
            balances.filter(F.col("on_date") == F.lit(end)).select("account_rk", F.col("balance_out").alias("closing")),
            allowMissingColumns=True,
        )
    )
    per = rows.groupBy("account_rk").agg(
        F.max("eligible").alias("eligible"),
        F.coalesce(F.sum("opening"), F.lit(0)).cast("decimal(23,8)").alias("opening"),
        F.coalesce(F.sum("mv"), F.lit(0)).cast(WIDE).alias("movement"),
        F.sum("closing").cast("decimal(23,8)").alias("closing"),
    ).filter(F.col("eligible"))
    return per.select(
        "account_rk", "opening", "movement", "closing",
        (F.col("closing") - F.col("opening") - F.col("movement")).cast(WIDE).alias("difference"),
    )


def fx_revaluation_by_account(
    accounts: DataFrame, opening: DataFrame, movement: DataFrame, balances: DataFrame, start: dt.date, end: dt.date
) -> DataFrame:
    """Change in rouble balance of foreign-currency accounts not explained by rouble turnover."""
    foreign = valid_on(accounts, end, key="account_rk").filter(
        ~is_domestic(F.col("currency_code")) & F.col("char_type").isin(ASSET, LIABILITY)
    ).select("account_rk", "currency_rk")
    rows = (
        foreign.select("account_rk", "currency_rk", F.lit(True).alias("eligible"))
        .unionByName(opening.select("account_rk", F.col("balance_out_rub").alias("opening_rub")), allowMissingColumns=True)
        .unionByName(
            movement.filter(F.col("on_date").between(F.lit(start), F.lit(end))).select(
                "account_rk", F.col("movement_rub").alias("mv")
            ),
            allowMissingColumns=True,
        )
        .unionByName(
            balances.filter(F.col("on_date") == F.lit(end)).select(
                "account_rk", F.col("balance_out_rub").alias("closing_rub"), F.lit(True).alias("has_closing")
            ),
            allowMissingColumns=True,
        )
    )
    per = rows.groupBy("account_rk").agg(
        F.max("eligible").alias("eligible"),
        F.max("has_closing").alias("has_closing"),
        F.first("currency_rk", ignorenulls=True).alias("currency_rk"),
        F.coalesce(F.sum("opening_rub"), F.lit(0)).cast("decimal(23,8)").alias("opening_rub"),
        F.coalesce(F.sum("mv"), F.lit(0)).cast(WIDE).alias("turnover_rub"),
        F.sum("closing_rub").cast("decimal(23,8)").alias("closing_rub"),
    ).filter(F.col("eligible") & F.col("has_closing"))
    return per.select(
        "account_rk", "currency_rk", "opening_rub", "turnover_rub", "closing_rub",
        (F.col("closing_rub") - F.col("opening_rub") - F.col("turnover_rub")).cast(WIDE).alias("revaluation"),
    )


def negative_side_balances(balances: DataFrame) -> DataFrame:
    """Accounts whose daily balance drops below zero: how often, since when, how low."""
    return (
        balances.filter(F.col("balance_out") < 0)
        .groupBy("account_rk")
        .agg(
            F.count(F.lit(1)).cast("int").alias("negative_days"),
            F.min("on_date").alias("first_negative"),
            F.max("on_date").alias("last_negative"),
            F.min("balance_out").alias("lowest"),
        )
    )


def balance_break_days(snapshots: DataFrame, balances: DataFrame, days: list[dt.date]) -> DataFrame:
    """Delivered snapshot balances that disagree with the computed balance of the same day."""
    delivered = snapshots.filter(F.col("on_date").isin(days)).select(
        "on_date", "account_rk", F.col("balance_out").alias("delivered")
    )
    computed = balances.filter(F.col("on_date").isin(days)).select(
        "on_date", "account_rk", F.col("balance_out").alias("computed")
    )
    both = delivered.join(computed, ["on_date", "account_rk"], "inner")
    return both.filter(~F.col("delivered").eqNullSafe(F.col("computed"))).select(
        "on_date", "account_rk", "delivered", "computed",
        (F.col("computed") - F.col("delivered")).cast("decimal(24,8)").alias("difference"),
    )


def trial_balance_daily(balances: DataFrame, accounts: DataFrame) -> DataFrame:
    """Daily rouble balance totals and counts per ledger prefix and side."""
    b = attach_version(
        balances, accounts, key="account_rk", day="on_date",
        columns=["account_number", "char_type"], grouped=True,
    )
    return b.groupBy(
        "on_date", F.substring("account_number", 1, 5).alias("ledger_prefix"), F.col("char_type").alias("characteristic")
    ).agg(
        F.coalesce(F.sum("balance_out_rub"), F.lit(0)).cast(WIDE).alias("balance_rub"),
        F.count(F.lit(1)).alias("accounts"),
        F.count_if(F.col("balance_out").isNull()).alias("null_balances"),
    )


def ledger_hierarchy_rollup(balances: DataFrame, accounts: DataFrame, chart: DataFrame, day: dt.date) -> DataFrame:
    """Rouble balances of ``day`` rolled up ledger account, group, chapter and total."""
    on_day = balances.filter(F.col("on_date") == F.lit(day)).select("account_rk", "balance_out_rub")
    versions = valid_on(accounts, day, key="account_rk").select(
        "account_rk", F.substring("account_number", 1, 5).alias("prefix")
    )
    entries = (
        valid_on(chart, day, key="ledger_account", start="start_date", end="end_date", open_ended=True).select(
            F.col("ledger_account").cast("string").alias("prefix"), "ledger_account", "ledger1_account", "chapter"
        )
    )
    placed = on_day.join(versions, "account_rk", "left").join(entries, "prefix", "left")
    rolled = placed.rollup("chapter", "ledger1_account", "ledger_account").agg(
        F.sum(F.coalesce("balance_out_rub", F.lit(0))).cast(WIDE).alias("balance_rub"),
        F.count(F.lit(1)).alias("accounts"),
        F.grouping_id().alias("_g"),
    )
    level = (
        F.when(F.col("_g") == 0, "ledger").when(F.col("_g") == 1, "group").when(F.col("_g") == 3, "chapter").otherwise("total")
    )
    return rolled.select(
        level.alias("level"), "chapter", F.col("ledger1_account").cast("int").alias("ledger1_account"),
        F.col("ledger_account").cast("bigint").alias("ledger_account"), "balance_rub", "accounts",
    )


def turnover_posting_totals_check(postings: DataFrame, turnover: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Per day and leg: posting totals against the turnover mart's totals."""
    posted = legs(postings.filter(F.col("oper_date").between(F.lit(start), F.lit(end)))).select(
        "on_date", "leg", F.col("amount").alias("posted"), F.lit(True).alias("has_posting")
    )
    mart = turnover.filter(F.col("on_date").between(F.lit(start), F.lit(end))).select(
        "on_date",
        F.inline(
            F.array(
                F.struct(F.lit("debit").alias("leg"), F.col("debet_amount").alias("mart")),
                F.struct(F.lit("credit").alias("leg"), F.col("credit_amount").alias("mart")),
            )
        ),
    )
    rows = posted.unionByName(mart, allowMissingColumns=True)
    per = rows.groupBy("on_date", "leg").agg(
        F.max("has_posting").alias("has_posting"),
        F.coalesce(F.sum("posted"), F.lit(0)).cast(WIDE).alias("posted"),
        F.coalesce(F.sum("mart"), F.lit(0)).cast(WIDE).alias("mart"),
    )
    days_with_postings = per.filter(F.col("has_posting")).select("on_date").distinct()
    return per.join(days_with_postings, "on_date", "left_semi").select(
        "on_date", "leg", "posted", "mart", (F.col("mart") - F.col("posted")).cast(WIDE).alias("difference")
    )


def form101_invariant_check(report: DataFrame) -> DataFrame:
    """Per sheet row: family totals = rouble + foreign, and the unexplained closing change."""
    consistent = F.lit(True)
    for fam in ("balance_in", "turn_deb", "turn_cre", "balance_out"):
        consistent = consistent & (F.col(f"{fam}_total") == F.col(f"{fam}_rub") + F.col(f"{fam}_val"))
    side = F.col("characteristic")
    movement = (
        F.when(side == ASSET, F.col("turn_deb_total") - F.col("turn_cre_total"))
        .when(side == LIABILITY, F.col("turn_cre_total") - F.col("turn_deb_total"))
        .cast(WIDE)
    )
    return report.select(
        "from_date", "chapter", "ledger_account", "characteristic",
        consistent.alias("totals_consistent"),
        movement.alias("movement"),
        (F.col("balance_out_total") - F.col("balance_in_total") - movement).cast(WIDE).alias("unexplained"),
    )


def report_mode_differences(corrected: DataFrame, as_written: DataFrame, measures: list[str]) -> DataFrame:
    """Per group and measure: both sheets' values and their difference."""
    keys = ["chapter", "ledger_account", "characteristic"]

    def long(df: DataFrame, value: str) -> DataFrame:
        return df.select(
            *keys,
            F.inline(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast(WIDE).alias(value)) for m in measures])),
        )

    a, b = long(corrected, "corrected").alias("a"), long(as_written, "as_written").alias("b")
    cond = F.col("a.measure") == F.col("b.measure")
    for k in keys:
        cond = cond & F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}"))
    joined = a.join(b, cond, "full")
    return joined.select(
        *[F.coalesce(F.col(f"a.{k}"), F.col(f"b.{k}")).alias(k) for k in keys],
        F.coalesce(F.col("a.measure"), F.col("b.measure")).alias("measure"),
        F.col("a.corrected").alias("corrected"),
        F.col("b.as_written").alias("as_written"),
        (F.col("b.as_written") - F.col("a.corrected")).cast(WIDE).alias("difference"),
    )


def average_daily_balances(balances: DataFrame) -> DataFrame:
    """Average, lowest and highest daily balance of each account and month, over its days in the balance mart.

    Days without a value don't count towards the averages, which are null if no day has one.
    """

    def average(value: str) -> Column:
        return F.round(F.sum(value).cast("decimal(30,8)") / F.count(value), 8).cast(MONEY)

    return balances.groupBy(F.trunc("on_date", "month").alias("month"), "account_rk").agg(
        F.count("*").cast("int").alias("days"),
        average("balance_out").alias("average_balance"),
        average("balance_out_rub").alias("average_balance_rub"),
        F.min("balance_out").alias("lowest_balance"),
        F.max("balance_out").alias("highest_balance"),
    )


def open_currency_position(balances: DataFrame, accounts: DataFrame) -> DataFrame:
    """What the bank holds in each foreign currency less what it owes in it, for each day of the balance mart.

    Rouble accounts and accounts that are neither assets nor liabilities are
    left out.  The position in roubles is taken from the mart's own rouble values.
    """
    versioned = attach_version(
        balances, accounts, key="account_rk", day="on_date",
        columns=["currency_rk", "currency_code", "char_type"], grouped=True,
    ).filter(~is_domestic(F.col("currency_code")) & F.col("char_type").isin(ASSET, LIABILITY))

    def total(side: str, value: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("char_type") == side, F.col(value))), F.lit(0)).cast(WIDE)

    return versioned.groupBy("on_date", "currency_rk").agg(
        total(ASSET, "balance_out").alias("assets"),
        total(LIABILITY, "balance_out").alias("liabilities"),
        (total(ASSET, "balance_out") - total(LIABILITY, "balance_out")).cast(WIDE).alias("position"),
        (total(ASSET, "balance_out_rub") - total(LIABILITY, "balance_out_rub")).cast(WIDE).alias("position_rub"),
    )


def account_statements(postings: DataFrame, accounts: DataFrame, balances: DataFrame) -> DataFrame:
    """Two lines for each posting, one for each leg, with the counterparty and the account's balance at the end of the day.

    Account numbers and balances are looked up once for each account and day
    on which it is named, and then joined to the postings by both.  So a busy
    account is spread over its days.  Accounts without a valid version or a
    balance give null; no line is lost.
    """
    named = postings.select("oper_date", F.explode(F.array("debet_account_rk", "credit_account_rk")).alias("account_rk"))
    days = versions_for_keys(named.withColumnRenamed("oper_date", "on_date"), accounts, columns=["account_number"])
    known = days.join(balances.select("account_rk", "on_date", "balance_out"), ["account_rk", "on_date"], "left").checkpoint()
    found = postings
    for leg in ("debet", "credit"):
        looked_up = known.select(
            F.col("account_rk").alias(f"{leg}_account_rk"), F.col("on_date").alias("oper_date"),
            F.col("account_number").alias(f"{leg}_number"), F.col("balance_out").alias(f"{leg}_balance"),
        )
        found = found.join(looked_up, [f"{leg}_account_rk", "oper_date"], "left")

    def line(side: str, own: str, other: str) -> Column:
        return F.struct(
            F.col(f"{own}_account_rk").alias("account_rk"), F.col(f"{own}_number").alias("account_number"), F.col("oper_date").alias("on_date"),
            F.lit(side).alias("side"), F.col(f"{other}_account_rk").alias("counterparty_rk"), F.col(f"{other}_number").alias("counterparty_number"),
            F.col(f"{own}_amount").alias("amount"), F.col(f"{own}_balance").alias("balance_out"),
        )

    return found.select(F.inline(F.array(line("debit", "debet", "credit"), line("credit", "credit", "debet"))))


def circular_fund_flows(postings: DataFrame) -> DataFrame:
    """How many circles of three payments each account is in, by month: it pays a second account, that one a third, and that one the first.

    Each pair of accounts that pay each other, in either direction, is looked
    at from the one with fewer partners.  Even the busiest account then has
    few pairs of its own to combine, so no account's partners are all paired up.
    """
    flows = (
        postings.filter(F.col("credit_account_rk") != F.col("debet_account_rk"))
        .select(F.trunc("oper_date", "month").alias("month"), F.col("credit_account_rk").alias("payer"), F.col("debet_account_rk").alias("payee"))
        .distinct()
    )
    low, high = F.least("payer", "payee"), F.greatest("payer", "payee")
    forth = F.col("payer") < F.col("payee")
    pairs = flows.groupBy("month", low.alias("a"), high.alias("b")).agg(F.max(forth).alias("forth"), F.max(~forth).alias("back")).checkpoint()
    partners = pairs.select("month", F.explode(F.array("a", "b")).alias("account")).groupBy("month", "account").count()
    ranked = pairs
    for end in ("a", "b"):
        ranked = ranked.join(partners.select("month", F.col("account").alias(end), F.struct("count", "account").alias(f"rank_{end}")), ["month", end])
    # out: the account with fewer partners pays the other one; into: it is paid by it.
    first = F.col("rank_a") < F.col("rank_b")
    edges = ranked.select(
        "month", F.when(first, F.col("rank_a")).otherwise(F.col("rank_b")).alias("x"), F.when(first, F.col("rank_b")).otherwise(F.col("rank_a")).alias("y"),
        F.when(first, F.col("forth")).otherwise(F.col("back")).alias("out"), F.when(first, F.col("back")).otherwise(F.col("forth")).alias("into"),
    ).checkpoint()

    def named(y: str, out: str, into: str) -> DataFrame:
        return edges.select("month", "x", F.col("y").alias(y), F.col("out").alias(out), F.col("into").alias(into))

    # x has fewer partners than y, and y fewer than z.
    across = edges.select("month", F.col("x").alias("y"), F.col("y").alias("z"), F.col("out").alias("yz"), F.col("into").alias("zy"))
    wedges = named("y", "xy", "yx").join(named("z", "xz", "zx"), ["month", "x"]).filter(F.col("y") < F.col("z"))
    circles = (F.col("xy") & F.col("yz") & F.col("zx")).cast("long") + (F.col("xz") & F.col("zy") & F.col("yx")).cast("long")
    return (
        wedges.join(across, ["month", "y", "z"])
        .withColumn("circles", circles)
        .filter("circles > 0")
        .select("month", F.explode(F.array("x", "y", "z")).alias("account"), "circles")
        .groupBy("month", F.col("account.account").alias("account_rk"))
        .agg(F.sum("circles").alias("circles"))
    )
