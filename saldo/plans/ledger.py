"""Loaded ledger tables and the jobs that refresh the marts and the report.

``Sources`` gives the six loaded source tables either straight from a folder
of raw extracts (checked, typed and de-duplicated lazily) or from a store.
The jobs write to a ``LedgerStore`` and record an audit row per attempt.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from saldo.functions.dates import as_date, day_range, report_period
from saldo.operators import balance as B
from saldo.operators import form101 as R
from saldo.operators import loading as L
from saldo.operators import turnover as TO
from saldo.session import saved
from saldo.sources import extracts as X
from saldo.sources.delimited import conform, read_delimited, read_numbered_file, write_delimited
from saldo.sources.store import LedgerStore

TURNOVER = "dm_account_turnover_f"
BALANCE = "dm_account_balance_f"
#: What balances are carried from: see `evening_state`.
STATE = "dm_account_state_f"
REPORT = "dm_f101_round_f"
REPORT_COPY = "dm_f101_round_f_v2"
# The as-written marts apply foreign rates to rouble accounts and the as-written sheet
# multiplies rows, so their rouble columns need decimal(38,8).
TURNOVER_AS_WRITTEN = "dm_account_turnover_f_as_written"
BALANCE_AS_WRITTEN = "dm_account_balance_f_as_written"
REPORT_AS_WRITTEN = "dm_f101_round_f_as_written"


class Sources:
    """The six loaded source tables."""

    postings: DataFrame
    balances: DataFrame
    accounts: DataFrame
    currencies: DataFrame
    rates: DataFrame
    chart: DataFrame

    def __getitem__(self, name: str) -> DataFrame:
        return {
            X.POSTINGS: self.postings,
            X.BALANCES: self.balances,
            X.ACCOUNTS: self.accounts,
            X.CURRENCIES: self.currencies,
            X.RATES: self.rates,
            X.CHART: self.chart,
        }[name]


class ExtractSources(Sources):
    """Loaded tables computed from raw extracts by the load rules, without writing.

    The dimension tables (accounts, currencies, rates, chart) are checked,
    de-duplicated and checkpointed once on first use, since one job reads
    them several times; postings and balances stay lazy and are read where
    they are used, with their filters pushed to the scan.
    """

    def __init__(self, spark: SparkSession, folder: str, materialize_dimensions: bool = True):
        self.spark = spark
        self.extracts = X.Extracts(spark, folder)
        self.materialize_dimensions = materialize_dimensions

    def raw(self, name: str) -> DataFrame:
        return self.extracts[name]

    def _load(self, name: str) -> DataFrame:
        return L.load_extract(self.extracts[name], L.RULES[name])

    def _dimension(self, name: str) -> DataFrame:
        loaded = self._load(name)
        return loaded.checkpoint(eager=True) if self.materialize_dimensions else loaded

    @cached_property
    def postings(self) -> DataFrame:
        return self._load(X.POSTINGS)

    @cached_property
    def balances(self) -> DataFrame:
        return self._load(X.BALANCES)

    @cached_property
    def accounts(self) -> DataFrame:
        return self._dimension(X.ACCOUNTS)

    @cached_property
    def currencies(self) -> DataFrame:
        return self._dimension(X.CURRENCIES)

    @cached_property
    def rates(self) -> DataFrame:
        return self._dimension(X.RATES)

    @cached_property
    def chart(self) -> DataFrame:
        return self._dimension(X.CHART)


@dataclass
class FrameSources(Sources):
    """Loaded tables given as DataFrames, e.g. another source with some tables replaced."""

    postings: DataFrame
    balances: DataFrame
    accounts: DataFrame
    currencies: DataFrame
    rates: DataFrame
    chart: DataFrame

    @classmethod
    def like(cls, other: Sources, **replaced: DataFrame) -> "FrameSources":
        frames = {name: getattr(other, name) for name in ("postings", "balances", "accounts", "currencies", "rates", "chart")}
        frames.update(replaced)
        return cls(**frames)


class StoreSources(Sources):
    """Loaded tables as stored in the source layer of a store."""

    def __init__(self, store: LedgerStore):
        self.store = store

    @property
    def postings(self) -> DataFrame:
        return self.store.table(X.POSTINGS)

    @property
    def balances(self) -> DataFrame:
        return self.store.table(X.BALANCES)

    @property
    def accounts(self) -> DataFrame:
        return self.store.table(X.ACCOUNTS)

    @property
    def currencies(self) -> DataFrame:
        return self.store.table(X.CURRENCIES)

    @property
    def rates(self) -> DataFrame:
        return self.store.table(X.RATES)

    @property
    def chart(self) -> DataFrame:
        return self.store.table(X.CHART).select(*L.CHART_RULES.columns)


# -- loads -----------------------------------------------------------------

def quarantined(store: LedgerStore, bad: DataFrame, name: str) -> DataFrame:
    """Failing rows as the quarantine table of ``name`` holds them.

    ``rejected_text`` is the failing value, which may not fit its own column.
    """
    carried = [c for c in bad.columns if c != "reason"]
    rejected = F.coalesce(*[F.when(F.col("reason") == c, F.col(c).cast("string")) for c in carried])
    rows = bad.withColumn("rejected_text", rejected)
    return rows.select(
        *[
            (F.col(c).try_cast(t) if c in rows.columns else F.lit(None).cast(t)).alias(c)
            for c, t in store.spec(name, layer="qr").columns
        ]
    )


def load_extract_into(store: LedgerStore, raw: DataFrame, name: str) -> dict[str, int]:
    """Load one raw extract into its source table, with quarantine and audit.

    Failing rows replace the table's quarantine.  Postings replace the whole
    posting table; keyed extracts are upserted by key, the latest line
    winning.  Nothing is written if the extract cannot be read.

    Returns rows_read, rows_rejected, rows_superseded and rows_loaded of this
    extract.  The first two are observed while the quarantine is written, so
    counting them costs no extra pass.
    """
    rules = L.RULES[name]
    seen = Observation(f"load_{name}_{uuid.uuid4().hex[:8]}")
    checked = L.with_reason(raw, rules).observe(
        seen,
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(F.col("reason").isNotNull()).alias("rows_rejected"),
    )
    rows = L.load_extract(raw, rules)
    with store.audited(name):
        store.replace_table(quarantined(store, checked.filter(F.col("reason").isNotNull()), name), name, layer="qr")
        if rules.key is None:
            store.replace_table(rows, name)
        else:
            store.upsert(rows, name, rules.key)
            if name == X.ACCOUNTS:
                store.clear_slices(STATE)
    metrics = seen.get
    passing = int(metrics["rows_read"]) - int(metrics["rows_rejected"])
    loaded = passing if rules.key is None else rows.count()
    return {
        "rows_read": int(metrics["rows_read"]),
        "rows_rejected": int(metrics["rows_rejected"]),
        "rows_superseded": passing - loaded,
        "rows_loaded": loaded,
    }


def load_delimited_into(
    store: LedgerStore, path: str, name: str, encoding: str | None = None, quoted_breaks: bool | None = None
) -> dict[str, int]:
    """Load one ';' file with a header into its source table, as `load_extract_into` does.

    Columns are matched by name in any case and order.  Of lines with the same
    key the later one wins.  ``encoding=None`` takes UTF-8, or Latin-1 for a
    file that isn't valid UTF-8.  ``quoted_breaks`` says whether quotes may hold
    line breaks, as in `read_numbered_file`.  Reading has an audit row of its own.
    """
    with store.audited(f"{name}_file"):
        raw = read_numbered_file(store.spark, path, L.RULES[name].columns, encoding, quoted_breaks)
    return load_extract_into(store, raw, name)


def upsert_extract_into(store: LedgerStore, raw: DataFrame, name: str) -> None:
    """Merge an extract that may lack some columns into its table by key.

    The extract is checked by the rules of the columns it carries and reduced
    to its latest line per key.  Keys only in the table keep their row, new
    keys are inserted with nulls for the missing columns, and matched keys
    take the incoming value of every carried column (a null overwrites)
    while keeping the stored value of the others.
    """
    rules = L.RULES[name].only(raw.columns)
    bad = quarantined(store, L.quarantine(raw, rules), name)
    with store.audited(name):
        store.replace_table(bad, name, layer="qr")
        store.upsert(L.load_extract(raw, rules), name, rules.key, columns=rules.columns)
        if name == X.ACCOUNTS:
            store.clear_slices(STATE)


def apply_posting_delivery(store: LedgerStore, raw: DataFrame, start: dt.date, end: dt.date, delivery: str) -> list[dt.date]:
    """Add a new posting delivery and refresh only the turnover days it touches.

    Passing rows are added to the posting table and failing rows to its
    quarantine, both under the id ``delivery``; a retry with the same id
    replaces what the failed attempt wrote.  The touched days of [start, end] (at most one value per
    day) are then recomputed from the whole posting table, whose day
    partitions prune the scan.  Returns the refreshed days.
    """
    rules = L.RULES[X.POSTINGS]
    with store.audited(X.POSTINGS):
        store.replace_delivery(quarantined(store, L.quarantine(raw, rules), X.POSTINGS), X.POSTINGS, delivery, layer="qr")
        store.replace_delivery(L.load_extract(raw, rules), X.POSTINGS, delivery)
    touched = L.load_extract(raw, rules).filter(F.col("oper_date").between(F.lit(start), F.lit(end)))
    days = sorted(r[0] for r in touched.select("oper_date").distinct().collect())
    if days:
        with store.audited(TURNOVER):
            refresh_turnover(store, StoreSources(store), start, end, days=days)
    return days


def refresh_after_delivery(
    store: LedgerStore, raw: DataFrame, start: dt.date, end: dt.date, report_dates: list[dt.date], delivery: str
) -> list[dt.date]:
    """Add a late posting delivery and bring the marts of [start, end] and the closed sheets up to date.

    Turnover is rewritten on the touched days, balances from the first of them
    on, and the sheets whose period ends on that day or later.  Earlier days
    and periods stay as they are.  Returns the report dates of the rewritten sheets.
    """
    days = apply_posting_delivery(store, raw, start, end, delivery)
    if not days:
        return []
    sources = StoreSources(store)
    with store.audited(BALANCE):
        refresh_balances(store, sources, min(days), end)
    touched = [d for d in report_dates if report_period(d)[1] >= min(days)]
    if touched:
        build_reports(store, sources, touched)
    return touched


def posting_days(store: LedgerStore) -> DataFrame:
    """Per day of the posting table its rows, the sums of their amounts and the number of files that hold them."""
    debet, credit = (F.coalesce(F.sum(c), F.lit(0)).cast("decimal(38,8)") for c in ("debet_amount", "credit_amount"))
    rows = store.table(X.POSTINGS).groupBy("oper_date").agg(
        F.count(F.lit(1)).alias("posting_count"), debet.alias("debet_total"), credit.alias("credit_total")
    )
    files = store.data_files(X.POSTINGS).groupBy("oper_date").agg(F.count(F.lit(1)).alias("file_count"))
    return rows.join(files, "oper_date")


#: The amounts that control totals are taken of.
CONTROLLED = {X.POSTINGS: "debet_amount", X.BALANCES: "balance_out", X.RATES: "reduced_cource"}


def load_files(store: LedgerStore, files: dict[str, str]) -> DataFrame:
    """Load all six source tables from delimited files, given by table name.

    Returns one row per table: rows_read, rows_rejected, rows_superseded,
    rows_loaded and control_total, the sum of the table's amounts afterwards.
    A missing file or an unknown column stops the load of its table; the error
    is raised after the audit row is written.
    """
    rows = []
    for name in X.EXTRACT_NAMES:
        counts = load_delimited_into(store, files[name], name)
        amount = F.sum(CONTROLLED[name]) if name in CONTROLLED else None
        total = None if amount is None else store.table(name).agg(F.coalesce(amount, F.lit(0)).cast("decimal(38,8)")).first()[0]
        rows.append((name, *[counts[c] for c in ("rows_read", "rows_rejected", "rows_superseded", "rows_loaded")], total))
    return store.spark.createDataFrame(
        rows,
        "table_name string, rows_read bigint, rows_rejected bigint, rows_superseded bigint, rows_loaded bigint, control_total decimal(38,8)",
    )


def load_source_layer(store: LedgerStore, extracts: X.Extracts) -> DataFrame:
    """Load all six extracts; a failing load does not stop the others.

    Returns one row per extract: rows_read, rows_rejected, rows_superseded,
    rows_loaded (read = rejected + superseded + loaded).  Loads whose attempt
    failed are re-raised after the others ran.
    """
    failures = []
    counts = []
    for name in X.EXTRACT_NAMES:
        try:
            c = load_extract_into(store, extracts[name], name)
            counts.append((name, c["rows_read"], c["rows_rejected"], c["rows_superseded"], c["rows_loaded"]))
        except Exception as exc:  # the audit row is already written
            failures.append((name, exc))
    if failures:
        name, exc = failures[0]
        raise RuntimeError(f"load of {name} failed") from exc
    return store.spark.createDataFrame(
        counts,
        "table_name string, rows_read bigint, rows_rejected bigint, rows_superseded bigint, rows_loaded bigint",
    )


# -- marts -----------------------------------------------------------------

def seed_opening(store: LedgerStore, sources: Sources, day: dt.date, as_written: bool = False) -> None:
    """Seed the balance mart's opening day from the snapshot.

    Corrected: replaces the day.  As written: appends, as the source script did.
    """
    day = as_date(day)
    store.clear_slices(STATE)
    if as_written:
        store.append(B.seed_opening_balances_as_written(sources.balances, sources.rates, day), BALANCE_AS_WRITTEN)
    else:
        store.replace_slices(B.seed_opening_balances(sources.balances, sources.rates, day), BALANCE, [day])


def refresh_turnover(
    store: LedgerStore,
    sources: Sources,
    start: dt.date,
    end: dt.date,
    as_written: bool = False,
    days: list[dt.date] | None = None,
) -> None:
    """Replace each day of [start, end] (or only ``days``) in the turnover mart; empty days are cleared."""
    start, end = as_date(start), as_date(end)
    if as_written:
        rows = TO.account_turnover_as_written(sources.postings, sources.rates, start, end)
    else:
        rows = TO.account_turnover(sources.postings, sources.accounts, sources.rates, start, end, days)
    store.clear_slices(STATE, since=min(days, default=start) if days is not None else start)
    store.replace_slices(rows, TURNOVER_AS_WRITTEN if as_written else TURNOVER, days if days is not None else day_range(start, end))


def evening_state(store: LedgerStore, accounts: DataFrame, day: dt.date) -> DataFrame:
    """Per account its opening balance and movement up to the evening of ``day``, as `balance.carry_forward` has them.

    Carried on from the latest stored state, or from the balance mart's first
    day where there is none, and stored, so the next run reads only the
    turnover since.  New turnover clears the states from its day on; new
    accounts or opening balances clear all.
    """
    since, state = None, None
    for stored in reversed([d for d in store.slices(STATE) if d <= day]):
        rows = store.table(STATE).filter(F.col("on_date") == F.lit(stored))
        if rows.limit(1).count():
            since, state = stored, rows
            break
    if since is None:
        mart = store.table(BALANCE).filter(F.col("on_date") <= F.lit(day))
        since = mart.agg(F.min("on_date")).first()[0]
        first = mart.filter(F.col("on_date") == F.lit(since))
        state = first.select("account_rk", F.col("balance_out").alias("opening"), F.lit(None).cast("decimal(38,8)").alias("moved"))
    if since is None or since == day:
        return state.select("account_rk", "opening", "moved")
    state = B.carry_forward(state, store.table(TURNOVER), accounts, since + dt.timedelta(days=1), day)
    store.replace_slices(state.withColumn("on_date", F.lit(day)), STATE, [day])
    return store.table(STATE).filter(F.col("on_date") == F.lit(day)).select("account_rk", "opening", "moved")


def refresh_balances(store: LedgerStore, sources: Sources, start: dt.date, end: dt.date, as_written: bool = False) -> None:
    """Replace each day of [start, end] in the balance mart from the turnover mart.

    Corrected: carried forward from the state of the evening before, so a resumed range gives what an unbroken run gives, also for
    accounts that were closed for a while or changed sides.  As written: from
    the source snapshot of each previous day.
    The days are written beside the mart and put in place when all are complete, so the mart can be read meanwhile.
    """
    start, end = as_date(start), as_date(end)
    turnover = store.table(TURNOVER_AS_WRITTEN if as_written else TURNOVER)
    if as_written:
        rows = B.account_balance_as_written(sources.accounts, sources.balances, turnover, sources.rates, start, end)
    else:
        state = evening_state(store, sources.accounts, start - dt.timedelta(days=1))
        opening = state.select("account_rk", F.col("opening").alias("balance_out"))
        earlier = state.select("account_rk", F.col("moved").alias("carried"))
        rows = B.account_balance(sources.accounts, opening, turnover, sources.rates, start, end, earlier, by_day=True)
    store.replace_slices(rows, BALANCE_AS_WRITTEN if as_written else BALANCE, day_range(start, end), grouped=not as_written)


def backfill(store: LedgerStore, sources: Sources, start: dt.date, end: dt.date, as_written: bool = False) -> DataFrame:
    """Recompute both marts for [start, end]: all turnover, then all balances.

    Each mart write replaces exactly the days of the range, so a rerun, a
    day-by-day run or a resumed run leaves the same rows.  Returns the balance
    mart for the range.
    """
    start, end = as_date(start), as_date(end)
    turnover, balance = (TURNOVER_AS_WRITTEN, BALANCE_AS_WRITTEN) if as_written else (TURNOVER, BALANCE)
    with store.audited(turnover):
        refresh_turnover(store, sources, start, end, as_written)
    with store.audited(balance):
        refresh_balances(store, sources, start, end, as_written)
    return store.table(balance).filter(F.col("on_date").between(F.lit(start), F.lit(end)))


def daily_balances(sources: Sources, opening_day: dt.date, start: dt.date, end: dt.date) -> DataFrame:
    """The balance mart of [start, end], computed from the postings wherever it is read; nothing is stored.

    For jobs that read it once.  Its rows come grouped by account.
    """
    opening = B.seed_opening_balances(sources.balances, sources.rates, opening_day)
    return B.account_balance(sources.accounts, opening, TO.daily_sums(sources.postings, start, end), sources.rates, start, end)


def mart_frames(
    sources: Sources, opening_day: dt.date, start: dt.date, end: dt.date, as_written: bool = False, days: list[dt.date] | None = None
) -> tuple[DataFrame, DataFrame]:
    """(balance mart, turnover mart) for [start, end] without writing tables.

    The balance mart holds the seeded opening day and every day of the
    range, as the stored mart would after a seed and a backfill; with ``days``
    it keeps only those.  Each mart is saved under the session's checkpoint
    folder, so that the report reads it without recomputing the postings.
    """
    opening_day, start, end = as_date(opening_day), as_date(start), as_date(end)
    if as_written:
        seed = B.seed_opening_balances_as_written(sources.balances, sources.rates, opening_day)
        turnover = saved(TO.account_turnover_as_written(sources.postings, sources.rates, start, end), "turnover")
        balance = B.account_balance_as_written(sources.accounts, sources.balances, turnover, sources.rates, start, end)
    else:
        seed = B.seed_opening_balances(sources.balances, sources.rates, opening_day).checkpoint()
        turnover = saved(TO.account_turnover(sources.postings, sources.accounts, sources.rates, start, end), "turnover")
        balance = B.account_balance(sources.accounts, seed, turnover, sources.rates, start, end)
    mart = seed.select(*B.BALANCE_COLUMNS).unionByName(balance.select(*B.BALANCE_COLUMNS))
    return saved(mart if days is None else mart.filter(F.col("on_date").isin(days)), "balance"), turnover


def report_days(report_dates: list[dt.date]) -> list[dt.date]:
    """The days whose balances the sheets of ``report_dates`` show: before the first and on the last of each period."""
    return sorted({day for d in report_dates for day in report_period(d)[1:]})


def build_reports(
    store: LedgerStore,
    sources: Sources,
    report_dates: list[dt.date],
    as_written: bool = False,
    marts: tuple[DataFrame, DataFrame] | None = None,
) -> DataFrame:
    """Write Form 101 for each report date, replacing its period; returns those periods.

    ``marts`` gives (balance mart, turnover mart) as DataFrames; by default
    they are the store's mart tables.
    """
    dates = [as_date(d) for d in report_dates]
    table = REPORT_AS_WRITTEN if as_written else REPORT
    with store.audited(table):
        if marts is None:
            names = (BALANCE_AS_WRITTEN, TURNOVER_AS_WRITTEN) if as_written else (BALANCE, TURNOVER)
            marts = tuple(map(store.table, names))
        if as_written:
            assert len(dates) == 1
            rows = R.form101_report_as_written(sources.accounts, sources.chart, *marts, dates[0])
        else:
            rows = R.form101_reports(sources.accounts, sources.chart, *marts, dates)
        stored = store.table(table)
        wanted = _in_periods(dates)
        starts = [report_period(d)[0] for d in dates]
        # A partition can hold further periods with the same first day.
        others = stored.filter(F.col("from_date").isin(starts) & ~wanted)
        store.replace_slices(rows.select(*stored.columns).unionByName(others), table, starts, staged=True)
    return store.table(table).filter(wanted)


def _in_periods(report_dates: list[dt.date]) -> Column:
    """Whether a report row belongs to the period of one of the dates."""
    condition = F.lit(False)
    for day in report_dates:
        first, last, _ = report_period(day)
        condition = condition | ((F.col("from_date") == F.lit(first)) & (F.col("to_date") == F.lit(last)))
    return condition


# -- report files ------------------------------------------------------------

def report_path(directory: str, run_date: dt.date) -> str:
    return f"{directory.rstrip('/')}/form101_{run_date.strftime('%Y%m%d')}.csv"


def export_report(store: LedgerStore, directory: str, run_date: dt.date, report_dates: list[dt.date] | None = None) -> str:
    """Write the report table, sorted, to ``directory``/form101_<yyyymmdd>.csv.

    Order: from_date, ledger_account (nulls last), characteristic (nulls
    last).  Decimals keep all eight places in plain notation; nulls are
    empty fields.  Returns the file path.
    """
    path = report_path(directory, run_date)
    with store.audited(f"{REPORT}_export"):
        report = store.table(REPORT)
        if report_dates is not None:
            report = report.filter(_in_periods(report_dates))
        write_delimited(
            report,
            path,
            order=[
                F.col("from_date").asc(),
                F.col("ledger_account").asc_nulls_last(),
                F.col("characteristic").asc_nulls_last(),
                F.col("chapter").asc_nulls_last(),
            ],
        )
    return path


def import_report(store: LedgerStore, path: str) -> DataFrame:
    """Load an exported report file into the report copy table, replacing it.

    Columns are matched by header name; every field is read as text and cast
    to its declared type, so ledger accounts stay text.  A missing file, an
    unknown column or a value that doesn't fit its type fails the attempt
    (audited) and leaves the copy unchanged.
    """
    spec = store.spec(REPORT_COPY)
    with store.audited(REPORT_COPY):
        raw = read_delimited(store.spark, path)
        typed = conform(raw, spec.columns)
        wrong = R.invalid_fields(raw).groupBy("column_name").count().collect()
        if wrong:
            raise ValueError(f"fields that the report can't hold: {dict(map(tuple, wrong))}")
        store.replace_table(typed, REPORT_COPY)
    return store.table(REPORT_COPY)


def monthly_close(store: LedgerStore, extracts: X.Extracts, directory: str, report_date: dt.date, run_date: dt.date) -> DataFrame:
    """The month-end run: load, seed, marts, report, export, import.

    Each step replaces exactly what it owns (tables, days, the period, the
    file, the copy), so a restart from any step, or a rerun of the whole job,
    leaves the same results without duplicated rows.  Returns the copy table.
    """
    load_source_layer(store, extracts)
    sources = StoreSources(store)
    from_date, to_date, opening_day = report_period(report_date)
    # Only the day before the first one is seeded; later opening days hold computed balances.
    if not store.table(BALANCE).filter(F.col("on_date") < F.lit(opening_day)).limit(1).count():
        with store.audited(f"{BALANCE}_seed"):
            seed_opening(store, sources, opening_day)
    backfill(store, sources, from_date, to_date)
    build_reports(store, sources, [report_date])
    path = export_report(store, directory, run_date, [report_date])
    return import_report(store, path)


def close_months(
    store: LedgerStore, files: dict[str, str], directory: str, report_dates: list[dt.date], run_dates: list[dt.date], run: str
) -> DataFrame:
    """Load the delivered files, given by table name, and close the months of ``report_dates`` one after another.

    For each month: its turnover, its balances, its sheet, one export of all
    sheets so far and the import of that file into the report copy.  Each step is
    recorded under the name ``run``; called again with the same name after a
    stop, the run goes on with the step that wasn't finished.  Returns the report copy.
    """
    sources = StoreSources(store)
    steps = [(f"load {name}", partial(load_delimited_into, store, path, name)) for name, path in files.items()]
    opening_day = report_period(report_dates[0])[2]
    if not store.table(BALANCE).filter(F.col("on_date") <= F.lit(opening_day)).limit(1).count():
        steps.append(("seed", partial(seed_opening, store, sources, opening_day)))
    for number, (report_date, run_date) in enumerate(zip(report_dates, run_dates, strict=True), 1):
        first, last, _ = report_period(report_date)
        so_far = sorted({*_reported(store, first), *report_dates[:number]})
        path = report_path(directory, run_date)
        steps += [
            (f"turnover {first}", partial(refresh_turnover, store, sources, first, last)),
            (f"balances {first}", partial(refresh_balances, store, sources, first, last)),
            (f"sheet {first}", partial(build_reports, store, sources, [report_date])),
            (f"export {first}", partial(export_report, store, directory, run_date, so_far)),
            (f"import {first}", partial(import_report, store, path)),
        ]
    store.run_steps(run, steps)
    return store.table(REPORT_COPY)


def _reported(store: LedgerStore, before: dt.date) -> list[dt.date]:
    """Report dates of the sheets of earlier periods, one for each month."""
    ends = store.table(REPORT).filter(F.col("from_date") < F.lit(before)).select(F.date_add("to_date", 1)).distinct()
    return [r[0] for r in ends.collect()]
