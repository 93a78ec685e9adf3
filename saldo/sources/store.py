"""The ledger's tables: source, mart, report, quarantine and audit layers.

Tables are Parquet datasource tables registered in the session catalog with
an explicit location under a root folder the caller chooses (on a cluster, a
shared folder).  Daily tables are partitioned by day and the report by
period, so a refresh rewrites only the slices it names and reads prune to the
days they filter on.

Writes:
* ``replace_table``: the whole table.  The new rows are written to a folder of
  their own, and only then does the table point to it, so a failed write leaves
  the old rows.
* ``replace_slices``: dynamic partition overwrite of the slices present in the
  result, plus a static overwrite with no rows for each stored slice that was
  requested and came out empty, so a recomputed day that lost all its rows ends up empty.
* ``append``.
* ``replace_delivery``: the partitions of one delivery, so a retry repeats nothing.
* ``upsert``: a keyed merge computed against the current table, or against the
  partitions that the incoming rows fall into where the partition belongs to the key.
* ``merge_small_files``: the many small files that deliveries leave in a day, put together without changing a row.
Slices that are computed from the table they replace are staged with ``checkpoint`` first.
"""

from __future__ import annotations

import datetime as dt
import re
import time
import uuid
from contextlib import contextmanager
from dataclasses import dataclass
from decimal import Decimal
from typing import Callable, Iterable, Iterator
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from saldo.session import ensure_checkpoint_dir

MONEY = "decimal(23,8)"
#: Deliveries of this name hold the rows of others that were merged.
MERGED = "merged-"
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class TableSpec:
    layer: str
    name: str
    columns: tuple[tuple[str, str], ...]
    partition: str | None = None
    #: Column that tells deliveries apart, each in partitions of its own; not part of the table's data.
    delivery: str | None = None

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns if c != self.delivery]

    @property
    def partitions(self) -> list[str]:
        return [c for c in (self.partition, self.delivery) if c]


def _cols(text: str) -> tuple[tuple[str, str], ...]:
    out = []
    for part in re.split(r",(?![^()]*\))", text):
        name, typ = part.strip().split(" ", 1)
        out.append((name, typ.strip()))
    return tuple(out)


REPORT_COLS = (
    "from_date date, to_date date, chapter string, ledger_account string, characteristic string, "
    + ", ".join(
        f"{fam}_{part} {MONEY}"
        for fam in ("balance_in", "turn_deb", "turn_cre", "balance_out")
        for part in ("rub", "val", "total")
    )
)

SPECS: dict[str, TableSpec] = {
    s.name: s
    for s in (
        TableSpec("ds", "ft_posting_f", _cols(
            f"oper_date date, credit_account_rk bigint, debet_account_rk bigint, credit_amount {MONEY}, debet_amount {MONEY}, delivery_id string"
        ), "oper_date", "delivery_id"),
        TableSpec("ds", "ft_balance_f", _cols(
            f"on_date date, account_rk bigint, currency_rk bigint, balance_out {MONEY}"
        ), "on_date"),
        TableSpec("ds", "md_account_d", _cols(
            "data_actual_date date, data_actual_end_date date, account_rk bigint, account_number string, "
            "char_type string, currency_rk bigint, currency_code string"
        )),
        TableSpec("ds", "md_currency_d", _cols(
            "currency_rk bigint, data_actual_date date, data_actual_end_date date, currency_code string, code_iso_char string"
        )),
        TableSpec("ds", "md_exchange_rate_d", _cols(
            "data_actual_date date, data_actual_end_date date, currency_rk bigint, reduced_cource decimal(14,8), code_iso_num string"
        )),
        TableSpec("ds", "md_ledger_account_s", _cols(
            "chapter string, chapter_name string, section_number int, section_name string, subsection_name string, "
            "ledger1_account int, ledger1_account_name string, ledger_account bigint, ledger_account_name string, "
            "characteristic string, start_date date, end_date date, is_resident int, is_reserve int, is_reserved int, "
            "is_loan int, is_reserved_assets int, is_overdue int, is_interest int, pair_account string, min_term string, "
            "min_term_measure string, max_term string, max_term_measure string, ledger_acc_full_name_translit string, "
            "is_revaluation string, is_correct string"
        )),
        TableSpec("dm", "dm_account_turnover_f", _cols(
            f"on_date date, account_rk bigint, credit_amount {MONEY}, credit_amount_rub {MONEY}, "
            f"debet_amount {MONEY}, debet_amount_rub {MONEY}"
        ), "on_date"),
        TableSpec("dm", "dm_account_balance_f", _cols(
            f"on_date date, account_rk bigint, balance_out {MONEY}, balance_out_rub {MONEY}"
        ), "on_date"),
        TableSpec("dm", "dm_account_state_f", _cols(
            f"on_date date, account_rk bigint, opening {MONEY}, moved decimal(38,8)"
        ), "on_date"),
        TableSpec("dm", "dm_f101_round_f", _cols(REPORT_COLS), "from_date"),
        TableSpec("dm", "dm_f101_round_f_v2", _cols(REPORT_COLS), "from_date"),
        TableSpec("logs", "logs", _cols(
            "log_id string, affected_table_name string, start_timestamp timestamp_ntz, end_timestamp timestamp_ntz, "
            "duration decimal(10,2), status string, error_message string"
        )),
        TableSpec("dm", "dm_account_turnover_f_as_written", _cols(
            f"on_date date, account_rk bigint, credit_amount {MONEY}, credit_amount_rub decimal(38,8), "
            f"debet_amount {MONEY}, debet_amount_rub decimal(38,8)"
        ), "on_date"),
        TableSpec("dm", "dm_account_balance_f_as_written", _cols(
            f"on_date date, account_rk bigint, balance_out {MONEY}, balance_out_rub decimal(38,8)"
        ), "on_date"),
        TableSpec("dm", "dm_f101_round_f_as_written", _cols(REPORT_COLS.replace(MONEY, "decimal(38,8)")), "from_date"),
    )
}

# Quarantine tables keep the raw extract columns plus the failing column's name and its value as text.
QUARANTINE_SPECS: dict[str, TableSpec] = {
    "ft_posting_f": TableSpec("qr", "ft_posting_f", _cols(
        "oper_date string, credit_account_rk bigint, debet_account_rk bigint, credit_amount double, debet_amount double, reason string, rejected_text string, delivery_id string"
    ), delivery="delivery_id"),
    "ft_balance_f": TableSpec("qr", "ft_balance_f", _cols(
        "on_date string, account_rk bigint, currency_rk bigint, balance_out double, line_no bigint, reason string, rejected_text string"
    )),
    "md_account_d": TableSpec("qr", "md_account_d", _cols(
        "data_actual_date string, data_actual_end_date string, account_rk bigint, account_number string, char_type string, "
        "currency_rk bigint, currency_code string, line_no bigint, reason string, rejected_text string"
    )),
    "md_currency_d": TableSpec("qr", "md_currency_d", _cols(
        "currency_rk bigint, data_actual_date string, data_actual_end_date string, currency_code string, code_iso_char string, "
        "line_no bigint, reason string, rejected_text string"
    )),
    "md_exchange_rate_d": TableSpec("qr", "md_exchange_rate_d", _cols(
        "data_actual_date string, data_actual_end_date string, currency_rk bigint, reduced_cource double, code_iso_num string, "
        "line_no bigint, reason string, rejected_text string"
    )),
    "md_ledger_account_s": TableSpec("qr", "md_ledger_account_s", _cols(
        "chapter string, chapter_name string, section_number int, section_name string, subsection_name string, "
        "ledger1_account int, ledger1_account_name string, ledger_account bigint, ledger_account_name string, "
        "characteristic string, start_date string, end_date string, line_no bigint, reason string, rejected_text string"
    )),
}

LAYERS = ("ds", "dm", "logs", "qr")


def _literal(text: str | None) -> str:
    """A text value in SQL."""
    return "NULL" if text is None else "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class LedgerStore:
    """The ledger's catalog tables under one root folder.

    ``namespace`` prefixes the catalog database names (``ds``, ``dm``, ``logs``,
    ``qr``) so that several stores can live in one session.
    """

    def __init__(self, spark: SparkSession, root: str, namespace: str = ""):
        if namespace and not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", namespace):
            raise ValueError(f"bad namespace {namespace!r}")
        self.spark = spark
        self.root = root.rstrip("/")
        self.namespace = namespace
        self._known: set[str] = set()
        self._versions: dict[str, list[str]] = {}
        self._layers: set[str] = set()

    # -- naming -----------------------------------------------------------
    def database(self, layer: str) -> str:
        return f"{self.namespace}{layer}"

    def spec(self, name: str, layer: str | None = None) -> TableSpec:
        if layer == "qr":
            return QUARANTINE_SPECS[name]
        return SPECS[name]

    def fqn(self, name: str, layer: str | None = None) -> str:
        """The table's catalog name; the table is created on first use."""
        spec = self.spec(name, layer)
        return self._ensure(spec)

    def location(self, spec: TableSpec) -> str:
        """The folder of the table's latest whole version: the first one, or ``<folder>.<number>`` after replacements."""
        first = f"{self.root}/{spec.layer}/{spec.name}"
        whole = [v for v in self._written_versions(first) if self._exists(f"{v}/_SUCCESS")]
        return whole[-1] if whole else first

    def _written_versions(self, first: str) -> list[str]:
        sc = self.spark.sparkContext
        pattern = sc._jvm.org.apache.hadoop.fs.Path(f"{first}.[0-9]*")
        found = pattern.getFileSystem(sc._jsc.hadoopConfiguration()).globStatus(pattern) or []
        return sorted(status.getPath().toString() for status in found)

    # -- layout -----------------------------------------------------------
    def create_tables(self) -> list[str]:
        """Create the layers and their typed tables; existing ones are left alone.

        Returns the names of the tables that exist afterwards.  Partitions
        already present under a table's folder are registered.
        """
        self._known.clear()
        return [self._ensure(spec) for spec in list(SPECS.values()) + list(QUARANTINE_SPECS.values())]

    def _ensure(self, spec: TableSpec) -> str:
        fqn = f"{self.database(spec.layer)}.{spec.name}"
        if fqn in self._known:
            return fqn
        if spec.layer not in self._layers:
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {self.database(spec.layer)} LOCATION '{self.root}/{spec.layer}'"
            )
            self._layers.add(spec.layer)
        if not self.spark.catalog.tableExists(fqn):
            folder = self.location(spec)
            self._create(fqn, spec, folder)
            if spec.partitions and self._exists(folder):
                self.spark.sql(f"MSCK REPAIR TABLE {fqn}")
                if spec.partition and spec.delivery:
                    self._register_merges(spec, fqn)
        self._known.add(fqn)
        return fqn

    def _create(self, fqn: str, spec: TableSpec, folder: str) -> None:
        cols = ", ".join(f"{c} {t}" for c, t in spec.columns)
        part = f" PARTITIONED BY ({', '.join(spec.partitions)})" if spec.partitions else ""
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {fqn} ({cols}) USING parquet{part} LOCATION '{folder}'")

    def _exists(self, path: str) -> bool:
        """Whether ``path`` exists, asked through the Hadoop file system of the session."""
        sc = self.spark.sparkContext
        hpath = sc._jvm.org.apache.hadoop.fs.Path(path)
        return hpath.getFileSystem(sc._jsc.hadoopConfiguration()).exists(hpath)

    def table(self, name: str, layer: str | None = None) -> DataFrame:
        """The table's rows, columns in their declared order."""
        return self.spark.table(self.fqn(name, layer)).select(*self.spec(name, layer).column_names)

    def _ordered(self, df: DataFrame, spec: TableSpec, grouped: bool = False) -> DataFrame:
        order = [c for c, _ in spec.columns if c not in spec.partitions] + spec.partitions
        types = dict(spec.columns)
        if spec.delivery and spec.delivery not in df.columns:
            df = df.withColumn(spec.delivery, F.lit(None))
        out = df.select(*[F.col(c).cast(types[c]).alias(c) for c in order])
        if spec.partition and not grouped:
            # Group each partition's rows into few tasks; adaptive execution
            # splits a large partition and merges small ones.
            out = out.hint("rebalance", spec.partition)
        return out

    @contextmanager
    def _overwrite_mode(self, mode: str) -> Iterator[None]:
        key = "spark.sql.sources.partitionOverwriteMode"
        old = self.spark.conf.get(key)
        self.spark.conf.set(key, mode)
        try:
            yield
        finally:
            self.spark.conf.set(key, old)

    # -- writes -----------------------------------------------------------
    def replace_table(self, df: DataFrame, name: str, layer: str | None = None) -> None:
        """Replace the whole table with ``df``, which may be computed from the table itself.

        The rows are written as a new version next to the old one, and then the
        table is pointed to it.  If writing fails, the table keeps its rows.  If
        the session ends between the two steps, the next one finds the new version.
        """
        spec = self.spec(name, layer)
        fqn = self.fqn(name, layer)
        first = f"{self.root}/{spec.layer}/{spec.name}"
        number = max([int(v.rpartition(".")[2]) for v in self._written_versions(first)], default=0) + 1
        folder, incoming = f"{first}.{number:06d}", f"{fqn}__incoming"
        self.spark.sql(f"DROP TABLE IF EXISTS {incoming}")
        self._create(incoming, spec, folder)
        try:
            with self._overwrite_mode("static"):
                self._ordered(df, spec).write.insertInto(incoming, overwrite=True)
        except BaseException:
            self.spark.sql(f"DROP TABLE IF EXISTS {incoming}")
            raise
        if spec.partitions:
            # Partitions have places of their own in the catalog, so the whole entry is exchanged.
            self.spark.sql(f"DROP TABLE {fqn}")
            self.spark.sql(f"ALTER TABLE {incoming} RENAME TO {fqn}")
        else:
            self.spark.sql(f"ALTER TABLE {fqn} SET LOCATION '{folder}'")
            self.spark.sql(f"DROP TABLE {incoming}")
        self._drop_old_versions(fqn, folder)

    def _drop_old_versions(self, fqn: str, folder: str) -> None:
        """Remove the versions that this store wrote, but for the latest and the one before, which may still be read."""
        written = self._versions.setdefault(fqn, [])
        written.append(folder)
        while len(written) > 2:
            sc = self.spark.sparkContext
            old = sc._jvm.org.apache.hadoop.fs.Path(written.pop(0))
            old.getFileSystem(sc._jsc.hadoopConfiguration()).delete(old, True)

    def append(self, df: DataFrame, name: str, layer: str | None = None) -> None:
        spec = self.spec(name, layer)
        self._ordered(df, spec).write.insertInto(self.fqn(name, layer), overwrite=False)

    def replace_delivery(self, df: DataFrame, name: str, delivery: str, layer: str | None = None) -> None:
        """Add the rows of one delivery, or put them in place of those that an earlier attempt at it wrote.

        Every attempt must bring the same rows.  Days on which this delivery has been merged with others hold its rows
        already and are left out.
        """
        spec = self.spec(name, layer)
        assert spec.delivery, f"{name} takes no deliveries"
        if spec.partition:
            merged = [day for day, former, _ in self._merges(spec) if former == delivery]
            df = df.filter(~F.coalesce(F.col(spec.partition).isin(merged), F.lit(False))) if merged else df
        with self._overwrite_mode("dynamic"):
            rows = self._ordered(df.withColumn(spec.delivery, F.lit(delivery)), spec)
            rows.write.insertInto(self.fqn(name, layer), overwrite=True)

    def replace_slices(
        self,
        df: DataFrame,
        name: str,
        slices: Iterable[dt.date],
        staged: bool = False,
        grouped: bool = False,
    ) -> None:
        """Replace the requested partitions with the rows of ``df``.

        One pass writes the rows with dynamic partition overwrite and, through
        an ``Observation``, collects the slices that received rows (at most
        one value per requested slice).  Requested slices that received none
        are then cleared, so a recomputed day that lost all its rows ends up
        empty.  A row outside the requested slices raises ``ValueError`` and
        leaves the table as it was.  ``staged`` checkpoints the result first, for results
        computed from this same table.  ``grouped`` says that the rows of each slice are in few tasks already.
        """
        spec = self.spec(name)
        assert spec.partition, f"{name} is not partitioned"
        wanted = sorted(set(slices))
        part = F.col(spec.partition)
        data = self._ordered(df, spec, grouped)
        if staged:
            data = data.checkpoint(eager=True)
        seen = Observation(f"slices_{uuid.uuid4().hex[:8]}")
        stray = f"{name}: a row lies outside the requested slices"
        checked = data.withColumn(spec.partition, F.when(part.isin(wanted), part).otherwise(F.raise_error(F.lit(stray))))
        observed = checked.observe(seen, F.collect_set(part).alias("present"))
        fqn = self.fqn(name)
        with self._overwrite_mode("dynamic"):
            try:
                observed.write.insertInto(fqn, overwrite=True)
            except Exception as failure:
                if stray in str(failure):
                    raise ValueError(stray) from failure
                raise
            empty = set(wanted) - set(seen.get["present"] or [])
            for day in sorted(empty & self._stored_slices(fqn)) if empty else []:
                self._clear_slice(spec, day)

    def _stored_slices(self, fqn: str) -> set[dt.date]:
        """The days that have a partition, one value each."""
        names = (r[0].partition("=")[2] for r in self.spark.sql(f"SHOW PARTITIONS {fqn}").collect())
        return {dt.date.fromisoformat(name) for name in names if name[:1].isdigit()}

    def slices(self, name: str) -> list[dt.date]:
        """The days that have a partition, in order; a partition can be empty."""
        return sorted(self._stored_slices(self.fqn(name)))

    def clear_slices(self, name: str, since: dt.date | None = None) -> None:
        """Empty the partitions of ``since`` and later days, or all of them."""
        spec = self.spec(name)
        for day in self.slices(name):
            if since is None or day >= since:
                self._clear_slice(spec, day)
                self.spark.sql(f"ALTER TABLE {self.fqn(name)} DROP IF EXISTS PARTITION ({spec.partition} = DATE'{day.isoformat()}')")

    def _clear_slice(self, spec: TableSpec, day: dt.date) -> None:
        value_cols = ", ".join(f"CAST(NULL AS {t}) AS {c}" for c, t in spec.columns if c != spec.partition)
        self.spark.sql(
            f"INSERT OVERWRITE TABLE {self._ensure(spec)} "
            f"PARTITION ({spec.partition} = DATE'{day.isoformat()}') SELECT {value_cols} WHERE 1 = 0"
        )

    def upsert(
        self,
        incoming: DataFrame,
        name: str,
        key: Iterable[str],
        columns: Iterable[str] | None = None,
    ) -> None:
        """Merge ``incoming`` into the table by ``key``.

        Keys only in the table keep their row; keys only in ``incoming`` are
        inserted with nulls for columns it lacks; keys in both take the
        incoming value of every column ``incoming`` carries (a null
        overwrites) and keep the stored value of the others.  ``incoming``
        must hold one row per key.  The merge is one full outer join on the
        key.  Where the table's partition belongs to the key, only the
        partitions of incoming rows are read and rewritten.
        """
        spec = self.spec(name)
        key = list(key)
        carried = [c for c in (columns or incoming.columns) if c not in key]
        target = self.table(name)
        if target.limit(1).count() == 0:
            # Nothing to merge with: the incoming rows are the table.
            present = set(key) | set(carried)
            filled = incoming.select(
                *[F.col(c) if c in present else F.lit(None).cast(t).alias(c) for c, t in spec.columns]
            )
            self.replace_table(filled, name)
            return
        slices = None
        if spec.partition in key:
            slices = [r[0] for r in incoming.select(spec.partition).distinct().collect()]
            target = target.filter(F.col(spec.partition).isin(slices))
        inc = incoming.select(*key, *[F.col(c).alias(f"_in_{c}") for c in carried], F.lit(True).alias("_in"))
        merged = target.join(inc, key, "full")
        out = []
        for c in spec.column_names:
            if c in key:
                out.append(F.col(c))
            elif c in carried:
                out.append(F.when(F.col("_in"), F.col(f"_in_{c}")).otherwise(F.col(c)).alias(c))
            else:
                out.append(F.col(c))
        if slices is None:
            self.replace_table(merged.select(*out), name)
        else:
            self.replace_slices(merged.select(*out), name, slices, staged=True)

    # -- small files ------------------------------------------------------
    def data_files(self, name: str) -> DataFrame:
        """One row per data file of a table: its partition, file_path, file_size in bytes and row_count.

        No column of the files is read, only their footers.
        """
        file = [F.col(f"_metadata.{c}").alias(c) for c in ("file_path", "file_size")]
        rows = self.spark.table(self.fqn(name)).select(*self.spec(name).partitions, *file)
        return rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("row_count"))

    def merge_small_files(self, name: str, smallest: int = 128 << 20) -> int:
        """Merge the files of each day that has two files which together are smaller than ``smallest`` bytes.

        Of such a day, the deliveries with a file below ``smallest`` are rewritten as one delivery; other days and
        deliveries stay as they are.  The former files stay in place, so running readers can finish; the catalog goes
        over to the merged ones once these are complete and listed in the table's record of merges.  From that record
        a merge that stopped in between is finished, and `replace_delivery` knows which deliveries are in already.
        No delivery may be written meanwhile.  Returns the number of rewritten days.
        """
        spec = self.spec(name)
        fqn = self.fqn(name)
        day, delivery = spec.partition, spec.delivery
        self._register_merges(spec, fqn)
        files = self.data_files(name)
        sizes = F.array_sort(F.collect_list("file_size"))
        days = files.groupBy(day).agg(F.slice(sizes, 1, 2).alias("least")).filter(
            (F.size("least") == 2) & (F.col("least")[0] + F.col("least")[1] < smallest)
        )
        formers = files.join(days, day).groupBy(day, delivery).agg(F.sum("file_size").alias("bytes"), F.min("file_size").alias("least"))
        # One row per partition to merge, however many rows these hold.
        found = formers.filter(F.col("least") < smallest).select(day, delivery, "bytes").collect()
        if not found:
            return 0
        merged = f"{MERGED}{uuid.uuid4().hex[:12]}"
        folder = self.location(spec)
        formers = self.spark.createDataFrame(found, f"{day} date, _former string, bytes bigint")
        # Merged files may take less room than their parts, so each gets four times the least size.
        parts = F.greatest(F.lit(1), F.floor(F.sum("bytes").over(Window.partitionBy(day)) / (4 * smallest)))
        place = F.xxhash64("_metadata.file_path", "_metadata.row_index")
        stored = self.spark.table(fqn).filter(F.col(day).isin(sorted({r[0] for r in found}))).withColumn("_place", place)
        picked = formers.select(F.col(day).alias("_day"), "_former", parts.alias("_parts"))
        rows = stored.join(picked, (F.col(day) == F.col("_day")) & F.col(delivery).eqNullSafe(F.col("_former")))
        dealt = rows.repartition(F.col(day), F.pmod("_place", "_parts"))
        values = [c for c, _ in spec.columns if c not in spec.partitions]
        dealt.select(*values, day, F.lit(merged).alias(delivery)).write.mode("append").partitionBy(day, delivery).parquet(folder)
        record = formers.select(day, F.col("_former").alias("former"), F.lit(merged).alias("merged"))
        record.coalesce(1).write.mode("append").parquet(self._merge_record(spec))
        self._register_merges(spec, fqn)
        return len({r[0] for r in found})

    def _merge_record(self, spec: TableSpec) -> str:
        """The folder that lists the merges of the table's present version."""
        return f"{self.root}/merges/{self.location(spec).rpartition('/')[2]}"

    def _merges(self, spec: TableSpec) -> list[tuple[dt.date, str | None, str]]:
        """Day, former delivery and merged delivery of each merge; one row per partition that was merged."""
        record = self._merge_record(spec)
        if not self._exists(f"{record}/_SUCCESS"):
            return []
        return [tuple(r) for r in self.spark.read.parquet(record).collect()]

    def _register_merges(self, spec: TableSpec, fqn: str) -> None:
        """Bring the table's partitions in line with its record of merges."""
        merges = self._merges(spec)
        former = {(day, old) for day, old, _ in merges}
        merged = {(day, new) for day, _, new in merges}
        stored = set()
        for (text,) in self.spark.sql(f"SHOW PARTITIONS {fqn}").collect():
            day, delivery = (unquote(part.partition("=")[2]) for part in text.split("/"))
            if day != NO_VALUE:
                stored.add((dt.date.fromisoformat(day), None if delivery == NO_VALUE else delivery))
        unfinished = {p for p in stored if (p[1] or "").startswith(MERGED)} - merged

        def listed(partitions: set, between: str) -> str:
            return between.join(
                f"PARTITION ({spec.partition} = DATE'{day}', {spec.delivery} = {_literal(delivery)})" for day, delivery in partitions
            )

        if gone := stored & (former | unfinished):
            self.spark.sql(f"ALTER TABLE {fqn} DROP IF EXISTS {listed(gone, ', ')}")
        if new := merged - former - stored:
            self.spark.sql(f"ALTER TABLE {fqn} ADD IF NOT EXISTS {listed(new, ' ')}")

    # -- audit ------------------------------------------------------------
    @contextmanager
    def audited(self, table_name: str) -> Iterator[None]:
        """Record one audit row for the enclosed attempt; errors are re-raised."""
        start = dt.datetime.now()
        t0 = time.perf_counter()
        status, error = "SUCCESS", None
        try:
            yield
        except BaseException as exc:
            status, error = "FAILED", f"{type(exc).__name__}: {exc}"
            raise
        finally:
            elapsed = time.perf_counter() - t0
            end = max(dt.datetime.now(), start)
            row = (
                uuid.uuid4().hex,
                table_name,
                start,
                end,
                Decimal(f"{elapsed:.2f}"),
                status,
                error,
            )
            schema = T.StructType(
                [
                    T.StructField("log_id", T.StringType()),
                    T.StructField("affected_table_name", T.StringType()),
                    T.StructField("start_timestamp", T.TimestampNTZType()),
                    T.StructField("end_timestamp", T.TimestampNTZType()),
                    T.StructField("duration", T.DecimalType(10, 2)),
                    T.StructField("status", T.StringType()),
                    T.StructField("error_message", T.StringType()),
                ]
            )
            self.append(self.spark.createDataFrame([row], schema), "logs")


    def run_steps(self, run: str, steps: Iterable[tuple[str, Callable[[], object]]]) -> None:
        """Do the steps of one run in order, leaving out those that the audit table has as done.

        Each step is recorded as ``run/step``, so a run that stopped goes on
        where it was.  A step that stopped halfway is done again from its start.
        """
        ended = self.table("logs").filter(F.col("affected_table_name").startswith(f"{run}/") & (F.col("status") == "SUCCESS"))
        done = {r[0] for r in ended.select("affected_table_name").distinct().collect()}
        for name, step in steps:
            if f"{run}/{name}" not in done:
                with self.audited(f"{run}/{name}"):
                    step()


def fresh_store(spark: SparkSession, label: str = "store") -> LedgerStore:
    """A new, empty store under the session's shared checkpoint folder."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    tag = uuid.uuid4().hex[:10]
    return LedgerStore(spark, f"{base}/saldo-{label}-{tag}", namespace=f"s{tag}_")
