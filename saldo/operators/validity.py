"""Versioned dimensions: which version of a row is valid on a day.

Account, rate and chart rows carry an inclusive validity interval and loads
never close old versions, so several versions of one key may be valid on the
same day.  The rule used throughout is that the version with the latest start
wins.  Lookups bring all versions of a key to its fact rows in one array, so the
join adds no rows and needs no grouping afterwards; the fact side is always aggregated to at most one row
per key and day before it gets here, so no key is hot.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _interval_covers(day: Column, start: Column, end: Column, open_ended: bool) -> Column:
    if open_ended:
        return (start <= day) & (end.isNull() | (end >= day))
    return (start <= day) & (day <= end)


def attach_version(
    facts: DataFrame,
    versions: DataFrame,
    *,
    key: str,
    day: str,
    columns: list[str],
    start: str = "data_actual_date",
    end: str = "data_actual_end_date",
    open_ended: bool = False,
    prefix: str = "",
    grouped: bool = False,
) -> DataFrame:
    """Add the columns of the version valid on ``facts[day]`` (latest start wins).

    Facts without a valid version get nulls; none is lost or repeated.  One shuffle on ``key``.
    ``grouped`` says that the facts are many and already partitioned by ``key``, as the dense balances are: they then
    stay where they are and pass by a hash table of the versions, unsorted.
    """
    listed = versions.groupBy(F.col(key).alias("_vk")).agg(
        F.collect_list(F.struct(F.col(start).alias("s"), F.col(end).alias("e"), *[F.col(c).alias(f"v_{c}") for c in columns])).alias("_versions")
    )
    listed = listed.hint("shuffle_hash") if grouped else listed
    valid = F.filter("_versions", lambda v: _interval_covers(F.col(day), v["s"], v["e"], open_ended))
    joined = facts.join(listed, facts[key] == listed["_vk"], "left").withColumn("_best", F.array_max(valid))
    return joined.select(*facts.columns, *[F.col(f"_best.v_{c}").alias(prefix + c) for c in columns])


def valid_on(
    versions: DataFrame,
    day: dt.date,
    *,
    key: str,
    start: str = "data_actual_date",
    end: str = "data_actual_end_date",
    open_ended: bool = False,
) -> DataFrame:
    """One row per key: its version valid on ``day``, latest start winning."""
    cols = [c for c in versions.columns if c != key]
    return (
        versions.filter(_interval_covers(F.lit(day), F.col(start), F.col(end), open_ended))
        .groupBy(key)
        .agg(F.max_by(F.struct(*cols), F.col(start)).alias("_v"))
        .select(key, *[F.col(f"_v.{c}").alias(c) for c in cols])
    )


def latest_overlapping(
    versions: DataFrame,
    from_date: dt.date,
    to_date: dt.date,
    *,
    key: str,
    start: str = "data_actual_date",
    end: str = "data_actual_end_date",
    open_ended: bool = False,
) -> DataFrame:
    """One row per key: its latest-start version overlapping [from_date, to_date]."""
    cols = [c for c in versions.columns if c != key]
    overlap = (F.col(start) <= F.lit(to_date)) & (
        (F.col(end).isNull() if open_ended else F.lit(False)) | (F.col(end) >= F.lit(from_date))
    )
    return (
        versions.filter(overlap)
        .groupBy(key)
        .agg(F.max_by(F.struct(*cols), F.col(start)).alias("_v"))
        .select(key, *[F.col(f"_v.{c}").alias(c) for c in cols])
    )


def latest_version(versions: DataFrame, *, key: str, start: str = "data_actual_date") -> DataFrame:
    """One row per key: the version with the latest start, whatever its interval."""
    cols = [c for c in versions.columns if c != key]
    return (
        versions.groupBy(key)
        .agg(F.max_by(F.struct(*cols), F.col(start)).alias("_v"))
        .select(key, *[F.col(f"_v.{c}").alias(c) for c in cols])
    )


def versions_for_keys(
    keys: DataFrame,
    versions: DataFrame,
    *,
    key: str = "account_rk",
    day: str = "on_date",
    columns: list[str],
    start: str = "data_actual_date",
    end: str = "data_actual_end_date",
    open_ended: bool = False,
) -> DataFrame:
    """Resolve the valid version once per distinct (key, day) pair.

    Facts that repeat a key many times (a hot account on many postings) are
    reduced to their distinct (key, day) pairs first; the caller then
    equi-joins the facts back on (key, day), a plain join that adaptive
    execution can split when one key is skewed.
    """
    distinct = keys.select(key, day).distinct()
    return attach_version(
        distinct, versions, key=key, day=day, columns=columns, start=start, end=end,
        open_ended=open_ended,
    )
