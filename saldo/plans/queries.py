"""The ledger's named queries, each a function of (spark, extract folder).

Every query reads the raw extracts in the folder it is given and applies the
load rules itself, so its work grows with the extracts.  Jobs that refresh a
table write it into a fresh store under the session's shared checkpoint
folder and return what the table holds afterwards.

Business calendar used by the queries: the span is 2024-01-01 to 2024-06-30,
the opening snapshot is dated 2023-12-31 and the monthly report is run on
2024-02-01 (the January sheet).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saldo.functions.money import MONEY
from saldo.operators import balance as B
from saldo.operators import loading as L
from saldo.operators import rates as RT
from saldo.operators import turnover as TO
from saldo.plans import ledger as J
from saldo.sources import extracts as X
from saldo.sources.store import LedgerStore, fresh_store

SPAN_START = dt.date(2024, 1, 1)
SPAN_END = dt.date(2024, 6, 30)
OPENING_DAY = dt.date(2023, 12, 31)
JANUARY_END = dt.date(2024, 1, 31)
REPORT_DATE = dt.date(2024, 2, 1)
MONTHLY_REPORT_DATES = [dt.date(2024, m, 1) for m in range(2, 8)]
RATE_CALENDAR_START = dt.date(2023, 12, 1)
RATE_CALENDAR_END = dt.date(2024, 7, 31)


def _sources(spark: SparkSession, folder: str) -> J.ExtractSources:
    return J.ExtractSources(spark, folder)


def _in_span(df: DataFrame, col: str = "on_date") -> DataFrame:
    return df.filter(F.col(col).between(F.lit(SPAN_START), F.lit(SPAN_END)))


# -- loads -----------------------------------------------------------------

def _load_query(spark: SparkSession, folder: str, name: str) -> DataFrame:
    store = fresh_store(spark, "load")
    J.load_extract_into(store, X.read_extract(spark, folder, name), name)
    return store.table(name).select(*L.RULES[name].columns)


def load_posting_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Checked postings replace the posting table; failing rows are quarantined."""
    return _load_query(spark, folder, X.POSTINGS)


def load_balance_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Checked snapshots upserted by (on_date, account_rk), the later line winning."""
    return _load_query(spark, folder, X.BALANCES)


def load_account_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Checked account versions upserted by (data_actual_date, account_rk)."""
    return _load_query(spark, folder, X.ACCOUNTS)


def load_currency_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Checked currencies upserted by (currency_rk, data_actual_date)."""
    return _load_query(spark, folder, X.CURRENCIES)


def load_exchange_rate_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Checked rates upserted by (data_actual_date, currency_rk)."""
    return _load_query(spark, folder, X.RATES)


def load_ledger_chart_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Checked chart rows upserted by (ledger_account, start_date)."""
    return _load_query(spark, folder, X.CHART)


def load_source_layer(spark: SparkSession, folder: str) -> DataFrame:
    """All six loads in one job, with read/rejected/superseded/loaded counts."""
    store = fresh_store(spark, "sources")
    return J.load_source_layer(store, X.Extracts(spark, folder))


def audit_job_runs(spark: SparkSession, folder: str) -> DataFrame:
    """The audit table after loading all six extracts once."""
    store = fresh_store(spark, "audit")
    J.load_source_layer(store, X.Extracts(spark, folder))
    return store.table("logs")


def create_ledger_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Create every layer and table twice over; lists the tables and their row counts.

    The second creation finds every table present and changes nothing.
    """
    store = fresh_store(spark, "layout")
    J.load_source_layer(store, X.Extracts(spark, folder))
    store.create_tables()
    rows = []
    for name in store.create_tables():
        db, table = name.split(".", 1)
        layer = db[len(store.namespace):]
        rows.append(
            store.spark.table(name).select(
                F.lit(layer).alias("layer"), F.lit(table).alias("table_name"), F.count(F.lit(1)).alias("rows")
            )
        )
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


# -- marts -----------------------------------------------------------------

def seed_opening_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Opening-day rows of the balance mart; a rerun replaces the day."""
    store = fresh_store(spark, "seed")
    src = _sources(spark, folder)
    J.seed_opening(store, src, OPENING_DAY)
    J.seed_opening(store, src, OPENING_DAY)
    return store.table(J.BALANCE).filter(F.col("on_date") == F.lit(OPENING_DAY))


def seed_opening_balances_as_written(spark: SparkSession, folder: str) -> DataFrame:
    """The source script's seed, appended once to an empty mart."""
    store = fresh_store(spark, "seed")
    J.seed_opening(store, _sources(spark, folder), OPENING_DAY, as_written=True)
    return store.table(J.BALANCE_AS_WRITTEN).withColumn("balance_out_rub", F.col("balance_out_rub").cast(MONEY))


def account_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """The turnover mart for the span, each day replaced, empty days cleared."""
    store = fresh_store(spark, "turnover")
    J.refresh_turnover(store, _sources(spark, folder), SPAN_START, SPAN_END)
    return _in_span(store.table(J.TURNOVER))


def account_turnover_as_written(spark: SparkSession, folder: str) -> DataFrame:
    """The turnover mart as the source procedure fills it (one rate per day)."""
    store = fresh_store(spark, "turnover")
    J.refresh_turnover(store, _sources(spark, folder), SPAN_START, SPAN_END, as_written=True)
    return _in_span(store.table(J.TURNOVER_AS_WRITTEN))


def account_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Dense daily balances for the span after seeding and a full backfill."""
    store = fresh_store(spark, "balance")
    src = _sources(spark, folder)
    J.seed_opening(store, src, OPENING_DAY)
    return J.backfill(store, src, SPAN_START, SPAN_END)


def account_balance_as_written(spark: SparkSession, folder: str) -> DataFrame:
    """Daily balances as the source procedure computes them, days independent."""
    store = fresh_store(spark, "balance")
    src = _sources(spark, folder)
    return J.backfill(store, src, SPAN_START, SPAN_END, as_written=True)


def backfill_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the span, and then once more; the second run changes nothing."""
    store = fresh_store(spark, "backfill")
    src = _sources(spark, folder)
    J.seed_opening(store, src, OPENING_DAY)
    J.backfill(store, src, SPAN_START, SPAN_END)
    return J.backfill(store, src, SPAN_START, SPAN_END)


# -- reports ---------------------------------------------------------------

def _mart_frames(spark: SparkSession, folder: str, as_written: bool = False, end: dt.date = SPAN_END):
    """Loaded sources and the (balance, turnover) marts from the span's start to ``end``, checkpointed, no tables written."""
    src = _sources(spark, folder)
    return src, J.mart_frames(src, OPENING_DAY, SPAN_START, end, as_written)


def form101_report(spark: SparkSession, folder: str) -> DataFrame:
    """The January turnover sheet from the corrected marts, written to the report table."""
    src, marts = _mart_frames(spark, folder, end=JANUARY_END)
    return J.build_reports(fresh_store(spark, "report"), src, [REPORT_DATE], marts=marts)


def form101_all_months(spark: SparkSession, folder: str) -> DataFrame:
    """The turnover sheet of every month of the span, in one pass over the marts."""
    src = _sources(spark, folder)
    marts = J.mart_frames(src, OPENING_DAY, SPAN_START, SPAN_END, days=J.report_days(MONTHLY_REPORT_DATES))
    return J.build_reports(fresh_store(spark, "report"), src, MONTHLY_REPORT_DATES, marts=marts)


def form101_report_as_written(spark: SparkSession, folder: str) -> DataFrame:
    """The January sheet with the source procedure's multiplying joins, in closed form."""
    src, marts = _mart_frames(spark, folder, as_written=True, end=JANUARY_END)
    return J.build_reports(fresh_store(spark, "report"), src, [REPORT_DATE], as_written=True, marts=marts)


# -- rates -----------------------------------------------------------------

def daily_rate_any_currency(spark: SparkSession, folder: str) -> DataFrame:
    """The single any-currency rate per day that the source procedures apply."""
    return RT.daily_rate_any_currency(_sources(spark, folder).rates, SPAN_START, SPAN_END)


def daily_rate_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Dense rate per currency and day, overlaps resolved to the latest start."""
    return RT.rate_calendar(_sources(spark, folder).rates, RATE_CALENDAR_START, RATE_CALENDAR_END)


# -- shared inputs -----------------------------------------------------------

def _turnover(src: J.ExtractSources) -> DataFrame:
    return TO.account_turnover(src.postings, src.accounts, src.rates, SPAN_START, SPAN_END)


def _daily_balances(src: J.ExtractSources) -> DataFrame:
    return J.daily_balances(src, OPENING_DAY, SPAN_START, SPAN_END)


def _built_marts(spark: SparkSession, folder: str, end: dt.date = SPAN_END) -> tuple[DataFrame, DataFrame, J.ExtractSources]:
    """The corrected balance mart (opening day to ``end``), the turnover mart and the loaded sources."""
    src, (balance, turnover) = _mart_frames(spark, folder, end=end)
    return balance, turnover, src


# -- checks on the loads -----------------------------------------------------

def validate_extract_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows breaking each not-null, date or width rule, per extract and column."""
    ex = X.Extracts(spark, folder)
    parts = [L.validation_counts(ex[name], L.RULES[name]) for name in X.EXTRACT_NAMES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quarantine_invalid_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Posting rows that cannot be loaded, unchanged, with the first failing column."""
    store = fresh_store(spark, "quarantine")
    raw = X.read_extract(spark, folder, X.POSTINGS)
    store.replace_table(J.quarantined(store, L.quarantine(raw, L.POSTING_RULES), X.POSTINGS), X.POSTINGS, layer="qr")
    return store.table(X.POSTINGS, layer="qr").drop("rejected_text")


def normalize_currency_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct raw currency code of the account and currency extracts, normalised."""
    from saldo.functions.codes import normalize_currency_code

    ex = X.Extracts(spark, folder)
    raw = (
        ex.accounts.select("currency_code")
        .unionByName(ex.currencies.select("currency_code"))
        .filter(F.col("currency_code").isNotNull())
        .distinct()
    )
    code = normalize_currency_code(F.col("currency_code"))
    return raw.select(
        F.col("currency_code").alias("raw_code"),
        code.alias("code"),
        (code.isNull() | (F.char_length(code) <= 3)).alias("fits"),
    )


def parse_extract_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct date text of every extract, parsed with its column's format."""
    from saldo.functions.dates import parse_date

    ex = X.Extracts(spark, folder)
    columns = [
        (X.POSTINGS, "oper_date", "d-m-yyyy"),
        (X.BALANCES, "on_date", "d.m.yyyy"),
        (X.ACCOUNTS, "data_actual_date", "yyyy-m-d"),
        (X.ACCOUNTS, "data_actual_end_date", "yyyy-m-d"),
        (X.CURRENCIES, "data_actual_date", "yyyy-m-d"),
        (X.CURRENCIES, "data_actual_end_date", "yyyy-m-d"),
        (X.RATES, "data_actual_date", "yyyy-m-d"),
        (X.RATES, "data_actual_end_date", "yyyy-m-d"),
        (X.CHART, "start_date", "yyyy-m-d"),
        (X.CHART, "end_date", "yyyy-m-d"),
    ]
    parts = [
        ex[t].select(F.col(c).alias("raw_text")).filter(F.col("raw_text").isNotNull()).distinct().select(
            F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), "raw_text", parse_date(F.col("raw_text"), fmt).alias("parsed")
        )
        for t, c, fmt in columns
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def superseded_extract_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Valid extract lines that a later line with the same key overrides."""
    ex = X.Extracts(spark, folder)
    parts = [
        L.superseded_lines(ex[name], L.RULES[name]).select(F.lit(name).alias("table_name"), "line_no", "winner_line_no", "identical")
        for name in (X.BALANCES, X.ACCOUNTS, X.CURRENCIES, X.RATES, X.CHART)
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# -- dimensions --------------------------------------------------------------

def valid_accounts_on_day(spark: SparkSession, folder: str) -> DataFrame:
    """The account dimension as of 2024-03-31, overlaps resolved to the latest start."""
    from saldo.operators.validity import valid_on

    v = valid_on(_sources(spark, folder).accounts, dt.date(2024, 3, 31), key="account_rk")
    return v.select(
        "account_rk", "data_actual_date", "data_actual_end_date", "account_number", "char_type", "currency_rk", "currency_code"
    )


def rate_on_balance_day(spark: SparkSession, folder: str) -> DataFrame:
    """Every loaded snapshot with its currency's rate valid on its date and rouble value."""
    from saldo.functions.money import to_roubles
    from saldo.operators.validity import attach_version

    src = _sources(spark, folder)
    b = src.balances
    with_rate = attach_version(
        b, src.rates, key="currency_rk", day="on_date",
        columns=["data_actual_date", "reduced_cource"], open_ended=True, prefix="r_",
    )
    rate = F.coalesce(F.col("r_reduced_cource"), F.lit(1)).cast("decimal(14,8)")
    return with_rate.select(
        "on_date", "account_rk", "currency_rk",
        F.col("r_data_actual_date").alias("rate_start"),
        rate.alias("rate"),
        to_roubles(F.col("balance_out"), rate).alias("balance_out_rub"),
    )


def account_ledger_mapping(spark: SparkSession, folder: str) -> DataFrame:
    """Each account version with the chart entries its number prefix names."""
    from saldo.operators.quality import account_ledger_mapping as mapping

    src = _sources(spark, folder)
    return mapping(src.accounts, src.chart)


def accounts_without_chart(spark: SparkSession, folder: str) -> DataFrame:
    """Account versions whose prefix names no ledger account at all."""
    from saldo.operators.quality import accounts_without_chart as orphans

    src = _sources(spark, folder)
    return orphans(src.accounts, src.chart)


def close_account_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Non-overlapping validity per account version."""
    from saldo.operators.quality import close_account_versions as close

    return close(_sources(spark, folder).accounts)


def overlapping_account_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of overlapping versions of one account."""
    from saldo.operators.quality import overlapping_account_versions as overlaps

    return overlaps(_sources(spark, folder).accounts)


def overlapping_rate_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of overlapping rate rows of one currency."""
    from saldo.operators.quality import overlapping_rate_intervals as overlaps

    return overlaps(_sources(spark, folder).rates)


def rate_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of days in the span without a valid rate, per currency."""
    from saldo.operators.quality import rate_gaps as gaps

    return gaps(_sources(spark, folder).rates, SPAN_START, SPAN_END)


def balance_currency_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshots whose currency differs from the valid account version's."""
    from saldo.operators.quality import balance_currency_mismatch as mismatch

    src = _sources(spark, folder)
    return mismatch(src.balances, src.accounts)


# -- postings ----------------------------------------------------------------

def posting_leg_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Loadable postings whose debit and credit amounts disagree."""
    from saldo.operators.quality import posting_leg_mismatch as mismatch

    return mismatch(_sources(spark, folder).postings)


def duplicate_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Raw posting rows that occur more than once."""
    from saldo.operators.quality import duplicate_postings as dups

    return dups(X.read_extract(spark, folder, X.POSTINGS))


def orphan_posting_legs(spark: SparkSession, folder: str) -> DataFrame:
    """Legs on accounts the account dimension does not know."""
    from saldo.operators.quality import orphan_posting_legs as orphans

    src = _sources(spark, folder)
    return orphans(src.postings, src.accounts)


def postings_outside_validity(spark: SparkSession, folder: str) -> DataFrame:
    """Legs on known accounts dated when no version is valid."""
    from saldo.operators.quality import postings_outside_validity as outside

    src = _sources(spark, folder)
    return outside(src.postings, src.accounts)


def self_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Postings debiting and crediting the same account."""
    from saldo.operators.quality import self_postings as selfp

    return selfp(_sources(spark, folder).postings)


# -- analyses ----------------------------------------------------------------

def daily_posting_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Postings and distinct accounts per day of the span, zero days included."""
    from saldo.operators import analytics as A

    return A.daily_posting_activity(_sources(spark, folder).postings, SPAN_START, SPAN_END)


def counterparty_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct counterparties per account and the top one's share."""
    from saldo.operators import analytics as A

    return A.counterparty_concentration(_sources(spark, folder).postings)


def domestic_foreign_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """Daily rouble turnover of rouble, foreign and unversioned accounts."""
    from saldo.operators import analytics as A

    src = _sources(spark, folder)
    return A.domestic_foreign_turnover(_turnover(src), src.accounts)


def monthly_turnover_by_currency(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly turnover per account currency."""
    from saldo.operators import analytics as A

    src = _sources(spark, folder)
    return A.monthly_turnover_by_currency(_turnover(src), src.accounts)


def top_accounts_by_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """The ten accounts with the largest rouble turnover per ledger prefix."""
    from saldo.operators import analytics as A

    src = _sources(spark, folder)
    return A.top_accounts_by_turnover(_turnover(src), src.accounts)


def dormant_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts open on 2024-06-30 without postings in the last 90 days."""
    from saldo.operators import analytics as A

    src = _sources(spark, folder)
    return A.dormant_accounts(src.postings, src.accounts, SPAN_END)


def cross_currency_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Postings between accounts of different currencies, per currency pair."""
    from saldo.operators import analytics as A

    src = _sources(spark, folder)
    return A.cross_currency_postings(src.postings, src.accounts)


def signed_daily_movement(spark: SparkSession, folder: str) -> DataFrame:
    """Turnover as one signed balance movement per account and day."""
    from saldo.operators import analytics as A

    src = _sources(spark, folder)
    return A.signed_daily_movement(_turnover(src), src.accounts)


def turnover_posting_totals_check(spark: SparkSession, folder: str) -> DataFrame:
    """Turnover mart totals against posting totals per day and leg."""
    from saldo.operators import analytics as A

    src = _sources(spark, folder)
    return A.turnover_posting_totals_check(src.postings, _turnover(src), SPAN_START, SPAN_END)


def balance_as_of_date(spark: SparkSession, folder: str) -> DataFrame:
    """Balances of all accounts valid on 2024-04-15, computed for that day alone."""
    return _balances_on(_sources(spark, folder), dt.date(2024, 4, 15))


def _balances_on(src: J.Sources, day: dt.date) -> DataFrame:
    opening = B.seed_opening_balances(src.balances, src.rates, OPENING_DAY)
    sums = TO.daily_sums(src.postings, SPAN_START, day)
    return B.balance_as_of(src.accounts, opening, sums, src.rates, SPAN_START, day)


def account_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """January closing = opening + signed movement, for accounts valid all month."""
    from saldo.operators import analytics as A

    balance, turnover, src = _built_marts(spark, folder, JANUARY_END)
    movement = A.signed_daily_movement(turnover, src.accounts)
    opening = balance.filter(F.col("on_date") == F.lit(OPENING_DAY))
    return A.account_reconciliation(src.accounts, opening, movement, balance, SPAN_START, JANUARY_END)


def fx_revaluation_by_account(spark: SparkSession, folder: str) -> DataFrame:
    """January rouble revaluation of foreign-currency accounts."""
    from saldo.operators import analytics as A

    balance, turnover, src = _built_marts(spark, folder, JANUARY_END)
    movement = A.signed_daily_movement(turnover, src.accounts)
    opening = balance.filter(F.col("on_date") == F.lit(OPENING_DAY))
    return A.fx_revaluation_by_account(src.accounts, opening, movement, balance, SPAN_START, JANUARY_END)


def negative_side_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts whose balance goes below zero during the span."""
    from saldo.operators import analytics as A

    return A.negative_side_balances(_daily_balances(_sources(spark, folder)))


def balance_break_days(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered month-end snapshots that disagree with computed balances."""
    from saldo.operators import analytics as A

    days = [JANUARY_END, dt.date(2024, 2, 29), dt.date(2024, 3, 31)]
    balance, _, src = _built_marts(spark, folder, max(days))
    return A.balance_break_days(src.balances, balance, days)


def trial_balance_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily rouble balance totals per ledger prefix and side."""
    from saldo.operators import analytics as A

    src = _sources(spark, folder)
    return A.trial_balance_daily(_daily_balances(src), src.accounts)


def ledger_hierarchy_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Balances of 2024-06-30 rolled up the chart hierarchy."""
    from saldo.operators import analytics as A

    src = _sources(spark, folder)
    return A.ledger_hierarchy_rollup(_balances_on(src, SPAN_END), src.accounts, src.chart, SPAN_END)


def form101_invariant_check(spark: SparkSession, folder: str) -> DataFrame:
    """Arithmetic checks on every monthly sheet of the span."""
    from saldo.operators import analytics as A

    return A.form101_invariant_check(form101_all_months(spark, folder))


def average_daily_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Average, lowest and highest daily balance per account and month of the span."""
    from saldo.operators import analytics as A

    return A.average_daily_balances(_daily_balances(_sources(spark, folder)))


def open_currency_position(spark: SparkSession, folder: str) -> DataFrame:
    """Assets less liabilities per foreign currency and day of the span."""
    from saldo.operators import analytics as A

    src = _sources(spark, folder)
    return A.open_currency_position(_daily_balances(src), src.accounts)


def account_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Both legs of every posting of the span, with counterparty and closing balance."""
    from saldo.operators import analytics as A

    src = _sources(spark, folder)
    return A.account_statements(_in_span(src.postings, "oper_date"), src.accounts, _daily_balances(src))


def circular_fund_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts whose money returns to them through two others within a month of the span."""
    from saldo.operators import analytics as A

    return A.circular_fund_flows(_in_span(_sources(spark, folder).postings, "oper_date"))


# -- sketches, samples and the posting graph ---------------------------------

def approx_distinct_counterparties(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct counterparties per account, with exact leg counts."""
    from saldo.operators import sketches

    return sketches.approx_distinct_counterparties(_sources(spark, folder).postings)


def approx_daily_distinct_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct active accounts per posting day of the span."""
    from saldo.operators import sketches

    return sketches.approx_daily_distinct_accounts(_sources(spark, folder).postings, SPAN_START, SPAN_END)


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, p90 and p99 of debit amounts per ledger prefix."""
    from saldo.operators import sketches

    src = _sources(spark, folder)
    return sketches.approx_amount_quantiles(src.postings, src.accounts)


def approx_heavy_hitter_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts on at least one per cent of all postings, with their share."""
    from saldo.operators import sketches

    return sketches.heavy_hitter_accounts(_sources(spark, folder).postings, 0.01)


def sampled_posting_audit(spark: SparkSession, folder: str) -> DataFrame:
    """A reproducible one per cent sample of the loaded postings."""
    from saldo.operators import sketches

    raw = spark.read.parquet(X.extract_path(folder, X.POSTINGS)).select("*", "_metadata.file_name", "_metadata.row_index")
    sampled = sketches.sample_postings(raw, ["file_name", "row_index"], 0.01, seed=20240101)
    return L.load_extract(sampled.drop("file_name", "row_index"), L.RULES[X.POSTINGS])


def counterparty_components(spark: SparkSession, folder: str) -> DataFrame:
    """Clusters of accounts connected by postings, labelled by their smallest account."""
    from saldo.operators import graph

    return graph.counterparty_components(_sources(spark, folder).postings)


FLOW_SOURCE_ACCOUNT = 101


def fund_flow_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts that money from account 101 reaches in one to three postings."""
    from saldo.operators import graph

    edges = graph.directed_edges(_sources(spark, folder).postings)
    return graph.reach_within(edges, FLOW_SOURCE_ACCOUNT, 3)


def posting_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every loaded posting with review flags and an unusualness score."""
    from saldo.operators import scoring

    src = _sources(spark, folder)
    return scoring.posting_anomaly_scores(src.postings, src.accounts)


FORECAST_START = dt.date(2024, 7, 1)
FORECAST_END = dt.date(2024, 7, 31)


def turnover_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """July 2024 daily rouble turnover forecast per ledger prefix from the span's turnover."""
    from saldo.operators import forecast

    src = _sources(spark, folder)
    return forecast.turnover_forecast(_turnover(src), src.accounts, SPAN_START, SPAN_END, FORECAST_START, FORECAST_END)


# -- report files and the month-end run --------------------------------------

RUN_DATE = dt.date(2024, 2, 1)


def _exported(spark: SparkSession, folder: str) -> tuple[LedgerStore, str]:
    store = fresh_store(spark, "export")
    src, marts = _mart_frames(spark, folder, end=JANUARY_END)
    J.build_reports(store, src, [REPORT_DATE], marts=marts)
    path = J.export_report(store, f"{store.root}/export", RUN_DATE, [REPORT_DATE])
    return store, path


def import_form101_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The report copy table after importing the exported January sheet."""
    store, path = _exported(spark, folder)
    return J.import_report(store, path)


def export_round_trip_check(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the sheet or of its re-imported copy without an equal row in the other."""
    store, path = _exported(spark, folder)
    copy = J.import_report(store, path)
    report = store.table(J.REPORT).filter(F.col("from_date") == F.lit(dt.date(2024, 1, 1)))
    keep = ["chapter", "ledger_account", "characteristic", "balance_out_total"]
    only_report = report.exceptAll(copy).select(F.lit("report").alias("side"), *keep)
    only_copy = copy.exceptAll(report).select(F.lit("copy").alias("side"), *keep)
    return only_report.unionByName(only_copy)


def monthly_close_run(spark: SparkSession, folder: str) -> DataFrame:
    """The whole month-end run for January, run twice; the copy table afterwards."""
    store = fresh_store(spark, "close")
    extracts = X.Extracts(spark, folder)
    J.monthly_close(store, extracts, f"{store.root}/export", REPORT_DATE, RUN_DATE)
    return J.monthly_close(store, extracts, f"{store.root}/export", REPORT_DATE, RUN_DATE)
