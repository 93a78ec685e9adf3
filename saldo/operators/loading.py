"""Checking, cleaning and de-duplicating raw extracts before they are stored.

Each extract has a rule set: required columns, date formats, number types and
text widths counted in characters.  Values may come typed, as from Parquet, or
as text, as from delimited files.  A row that breaks a rule is quarantined with the first
failing column; passing rows are typed and, for keyed extracts, reduced to the
greatest ``line_no`` per key, which is what row-by-row upserts in file order
would leave behind.  The de-duplication is a grouped ``max_by`` with partial
aggregation, so a key repeated many times never lands in one task whole.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldo.functions.codes import normalize_currency_code
from saldo.functions.dates import parse_date
from saldo.functions.money import MONEY, RATE
from saldo.sources import extracts as X

LINE_NO = "line_no"


@dataclass(frozen=True)
class Field:
    """One target column: how to compute it from the raw row and how to check it."""

    name: str
    value: Callable[[], Column]
    required: bool = False
    date_format: str | None = None
    number: str | None = None
    width: int | None = None
    exact_width: bool = False

    def raw(self) -> Column:
        return F.col(self.name)

    def failures(self) -> list[tuple[str, Column]]:
        """(rule, failing condition) pairs in the order they are reported."""
        out: list[tuple[str, Column]] = []
        if self.required:
            parsed = self.date_format or self.number
            out.append(("null", self.raw().isNull() if parsed else self.value().isNull()))
            if self.date_format:
                out.append(("date", self.raw().isNotNull() & self.value().isNull()))
        if self.number:
            # NaN stands for a missing number.
            given = self.raw().isNotNull() & ~self.raw().try_cast("double").eqNullSafe(F.lit(float("nan")))
            out.append(("type", given & self.value().isNull()))
        if self.width is not None:
            length = F.char_length(self.value())
            bad = (length != self.width) if self.exact_width else (length > self.width)
            out.append(("width", self.value().isNotNull() & bad))
        return out


@dataclass(frozen=True)
class ExtractRules:
    table: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] | None = None

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.fields]

    def failure_reason(self) -> Column:
        """Name of the first failing column, or null when the row passes."""
        expr = None
        for f in self.fields:
            for _, cond in f.failures():
                expr = F.when(cond, F.lit(f.name)) if expr is None else expr.when(cond, F.lit(f.name))
        return expr if expr is not None else F.lit(None).cast("string")

    def typed(self) -> list[Column]:
        return [f.value().alias(f.name) for f in self.fields]

    def only(self, columns: list[str]) -> "ExtractRules":
        """The rules of the listed columns, for an extract that carries only some of them.

        Key columns must be present.
        """
        present = {c.lower() for c in columns}
        missing = [k for k in (self.key or ()) if k not in present]
        if missing:
            raise ValueError(f"{self.table}: key columns missing from the extract: {missing}")
        return ExtractRules(self.table, tuple(f for f in self.fields if f.name in present), self.key)


def _text(name: str) -> Callable[[], Column]:
    return lambda: F.col(name)


def _date(name: str, fmt: str) -> Callable[[], Column]:
    return lambda: parse_date(F.col(name), fmt)


def _number(name: str, type_name: str, required: bool = False) -> Field:
    """A number column; what doesn't fit ``type_name`` breaks the rule 'type'."""
    return Field(name, lambda: F.col(name).try_cast(type_name), required=required, number=type_name)


POSTING_RULES = ExtractRules(
    X.POSTINGS,
    (
        Field("oper_date", _date("oper_date", "d-m-yyyy"), required=True, date_format="d-m-yyyy"),
        _number("credit_account_rk", "bigint", required=True),
        _number("debet_account_rk", "bigint", required=True),
        _number("credit_amount", MONEY),
        _number("debet_amount", MONEY),
    ),
)

BALANCE_RULES = ExtractRules(
    X.BALANCES,
    (
        Field("on_date", _date("on_date", "d.m.yyyy"), required=True, date_format="d.m.yyyy"),
        _number("account_rk", "bigint", required=True),
        _number("currency_rk", "bigint"),
        _number("balance_out", MONEY),
    ),
    key=("on_date", "account_rk"),
)

ACCOUNT_RULES = ExtractRules(
    X.ACCOUNTS,
    (
        Field("data_actual_date", _date("data_actual_date", "yyyy-m-d"), required=True, date_format="yyyy-m-d"),
        Field("data_actual_end_date", _date("data_actual_end_date", "yyyy-m-d"), required=True, date_format="yyyy-m-d"),
        _number("account_rk", "bigint", required=True),
        Field("account_number", _text("account_number"), required=True, width=20),
        Field("char_type", _text("char_type"), required=True, width=1, exact_width=True),
        _number("currency_rk", "bigint", required=True),
        Field("currency_code", lambda: normalize_currency_code(F.col("currency_code")), required=True, width=3),
    ),
    key=("data_actual_date", "account_rk"),
)

CURRENCY_RULES = ExtractRules(
    X.CURRENCIES,
    (
        _number("currency_rk", "bigint", required=True),
        Field("data_actual_date", _date("data_actual_date", "yyyy-m-d"), required=True, date_format="yyyy-m-d"),
        Field("data_actual_end_date", _date("data_actual_end_date", "yyyy-m-d")),
        Field("currency_code", lambda: normalize_currency_code(F.col("currency_code")), width=3),
        Field("code_iso_char", _text("code_iso_char"), width=3),
    ),
    key=("currency_rk", "data_actual_date"),
)

RATE_RULES = ExtractRules(
    X.RATES,
    (
        Field("data_actual_date", _date("data_actual_date", "yyyy-m-d"), required=True, date_format="yyyy-m-d"),
        Field("data_actual_end_date", _date("data_actual_end_date", "yyyy-m-d")),
        _number("currency_rk", "bigint", required=True),
        _number("reduced_cource", RATE),
        Field("code_iso_num", _text("code_iso_num"), width=3),
    ),
    key=("data_actual_date", "currency_rk"),
)

CHART_RULES = ExtractRules(
    X.CHART,
    (
        Field("chapter", _text("chapter"), width=1),
        Field("chapter_name", _text("chapter_name"), width=16),
        _number("section_number", "int"),
        Field("section_name", _text("section_name"), width=22),
        Field("subsection_name", _text("subsection_name"), width=21),
        _number("ledger1_account", "int"),
        Field("ledger1_account_name", _text("ledger1_account_name"), width=47),
        _number("ledger_account", "bigint", required=True),
        Field("ledger_account_name", _text("ledger_account_name"), width=153),
        Field("characteristic", _text("characteristic"), width=1),
        Field("start_date", _date("start_date", "yyyy-m-d"), required=True, date_format="yyyy-m-d"),
        Field("end_date", _date("end_date", "yyyy-m-d")),
    ),
    key=("ledger_account", "start_date"),
)

RULES: dict[str, ExtractRules] = {
    r.table: r
    for r in (POSTING_RULES, BALANCE_RULES, ACCOUNT_RULES, CURRENCY_RULES, RATE_RULES, CHART_RULES)
}


def with_reason(raw: DataFrame, rules: ExtractRules) -> DataFrame:
    """The raw rows with a ``reason`` column: null when the row passes."""
    return raw.withColumn("reason", rules.failure_reason())


def quarantine(raw: DataFrame, rules: ExtractRules) -> DataFrame:
    """Failing rows, unchanged, with the first failing column as ``reason``."""
    return with_reason(raw, rules).filter(F.col("reason").isNotNull())


def passing(raw: DataFrame, rules: ExtractRules, keep_line_no: bool = False) -> DataFrame:
    """Passing rows, typed; ``line_no`` kept on request for keyed extracts."""
    checked = with_reason(raw, rules).filter(F.col("reason").isNull())
    cols = rules.typed()
    if keep_line_no and LINE_NO in raw.columns:
        cols.append(F.col(LINE_NO))
    return checked.select(*cols)


def latest_per_key(rows: DataFrame, key: tuple[str, ...], order: str = LINE_NO) -> DataFrame:
    """One row per key: the one with the greatest ``order`` value.

    A grouped ``max_by`` aggregates partially on the map side, so a key that
    repeats on a third of all rows is still reduced in parallel.
    """
    values = [c for c in rows.columns if c not in key]
    return (
        rows.groupBy(*key)
        .agg(F.max_by(F.struct(*[F.col(c) for c in values]), F.col(order)).alias("_row"))
        .select(*key, *[F.col(f"_row.{c}").alias(c) for c in values])
    )


def load_extract(raw: DataFrame, rules: ExtractRules) -> DataFrame:
    """The loaded table: checked, typed and reduced to the latest line per key."""
    if rules.key is None:
        return passing(raw, rules)
    rows = passing(raw, rules, keep_line_no=True)
    latest = latest_per_key(rows, rules.key)
    return latest.select(*rules.columns)


def superseded_lines(raw: DataFrame, rules: ExtractRules) -> DataFrame:
    """Passing lines overridden by a later line with the same key.

    Columns: line_no, winner_line_no, identical (loaded values equal, nulls
    equal).  Winners come from the partially aggregated ``latest_per_key``;
    the lines are joined back to them on the key, so a hot key is split by
    the adaptive skew-join handling rather than gathered in one task.
    """
    assert rules.key is not None
    rows = passing(raw, rules, keep_line_no=True)
    values = [c for c in rules.columns if c not in rules.key]
    winners = latest_per_key(rows, rules.key).select(
        *rules.key, F.col(LINE_NO).alias("winner_line_no"), *[F.col(c).alias(f"w_{c}") for c in values]
    )
    same = F.lit(True)
    for c in values:
        same = same & F.col(c).eqNullSafe(F.col(f"w_{c}"))
    # A line delivered twice appears twice with one line_no; its copies are
    # equal, so ``distinct`` reports the line once.
    return (
        rows.join(winners, list(rules.key), "inner")
        .filter(F.col(LINE_NO) < F.col("winner_line_no"))
        .select(F.col(LINE_NO), "winner_line_no", same.alias("identical"))
        .distinct()
    )


def validation_counts(raw: DataFrame, rules: ExtractRules) -> DataFrame:
    """Rows breaking each (column, rule) of an extract, before anything is written.

    One aggregation pass with a ``count_if`` per rule, then unpivoted; only
    rules with at least one breaking row are returned.
    """
    pairs = [(f.name, rule, cond) for f in rules.fields for rule, cond in f.failures()]
    aggs = [F.count_if(cond).alias(f"c{i}") for i, (_, _, cond) in enumerate(pairs)]
    counted = raw.agg(*aggs)
    stacked = counted.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(name).alias("column_name"), F.lit(rule).alias("rule"), F.col(f"c{i}").alias("rows"))
                    for i, (name, rule, _) in enumerate(pairs)
                ]
            )
        )
    )
    return stacked.filter(F.col("rows") > 0).select(
        F.lit(rules.table).alias("table_name"), "column_name", "rule", F.col("rows").cast("bigint").alias("rows")
    )
