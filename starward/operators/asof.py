"""As-of rebuild of versioned rows.

Operational tables that arrive as versioned rows (a key, a version time, a void flag) are turned
back into the table as it stood at each load time: per key, the latest version recorded at or
before that time, left out when that version is a void.

Plan shape: each version is tagged with the first load that can see it, and the versions are shuffled
and sorted once, by key and time. A version is in force if the next one of its key is first seen by a
later load. Nothing is combined before the shuffle: most keys have one version, so that would sort
whole input splits in memory for nothing. Versions can be kept as spans of loads (one row per
version) or exploded into one row per load.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _load_times(loads: Sequence[dt.date]) -> list[dt.datetime]:
    return [dt.datetime.combine(d, dt.time()) for d in loads]


def as_of_intervals(
    records: DataFrame,
    key: str,
    version_col: str,
    loads: Sequence[dt.date],
    void_col: str | None = None,
) -> DataFrame:
    """Each live version once, with the loads it is in force for: ``[valid_from, valid_to)``.

    ``valid_from`` is the first load (taken at 00:00:00) that sees the version as the latest of
    its key, ``valid_to`` the first load that sees a later one (null when none does). Versions that
    are never in force at a load, and voids, are left out. Storing spans keeps the size at one row
    per version however many loads there are; the table at load ``d`` is the rows with
    ``valid_from <= d`` and ``valid_to`` null or after ``d``.
    """
    loads = sorted(loads)
    times = _load_times(loads)
    load_dates = F.array(*[F.lit(d) for d in loads])
    load_times = F.array(*[F.lit(t).cast("timestamp_ntz") for t in times])

    # Index (0-based) of the first load whose time is at or after the version time.
    first_load = F.size(F.filter(load_times, lambda t: t < F.col(version_col)))
    seen = records.withColumn("_bucket", first_load).filter(F.col(version_col).isNotNull() & (F.col("_bucket") < len(loads)))
    # A version stays in force until the first load that sees the next one; copies share their load.
    following = F.lead("_bucket").over(Window.partitionBy(key).orderBy(version_col))
    spans = seen.withColumn("_until", following).filter(F.col("_until").isNull() | (F.col("_until") > F.col("_bucket")))
    out = spans.select(
        F.element_at(load_dates, F.col("_bucket") + 1).alias("valid_from"),
        F.when(F.col("_until").isNotNull(), F.element_at(load_dates, F.col("_until") + 1)).alias("valid_to"),
        key,
        *[c for c in records.columns if c != key],
    )
    if void_col:
        out = out.filter(~F.col(void_col)).drop(void_col)
    return out


def spans_cover(load: dt.date) -> Column:
    """Whether a row's span of loads, ``[valid_from, valid_to)``, covers ``load``."""
    d = F.lit(load)
    return (F.col("valid_from") <= d) & (F.col("valid_to").isNull() | (F.col("valid_to") > d))


def in_force(intervals: DataFrame, load: dt.date) -> DataFrame:
    """Rows of an interval table in force at ``load`` (filters Parquet row groups by their stats)."""
    return intervals.filter(spans_cover(load))


def rebuild_as_of(
    records: DataFrame,
    key: str,
    version_col: str,
    loads: Sequence[dt.date],
    void_col: str | None = None,
    load_col: str = "load_date",
) -> DataFrame:
    """Rows in force at each load date (taken at 00:00:00), one per load and key.

    ``records`` holds versions of rows; rows that share ``key`` and ``version_col`` are copies
    and count once. The result has ``load_col`` first, then the columns of ``records`` (the void
    flag dropped, since only live rows remain). Each version's span of loads is exploded, so the
    output is produced row by row from :func:`as_of_intervals`.
    """
    loads = sorted(loads)
    load_dates = F.array(*[F.lit(d) for d in loads])
    spans = as_of_intervals(records, key, version_col, loads, void_col)
    value_cols = [c for c in spans.columns if c not in ("valid_from", "valid_to")]
    covered = F.filter(
        load_dates,
        lambda d: (d >= F.col("valid_from")) & (F.col("valid_to").isNull() | (d < F.col("valid_to"))),
    )
    return spans.select(F.explode(covered).alias(load_col), *value_cols)


def point_in_time_join(
    rows: DataFrame,
    versions: DataFrame,
    key: str,
    at: str,
    since: str,
    out: str = "version",
    split_rows: int = 1_000_000,
) -> DataFrame:
    """Add ``out``: the latest of ``versions`` with the same ``key`` whose ``since`` isn't after ``at``.

    ``out`` is a struct of the other columns of ``versions``, null where none applies. No rows are
    dropped or repeated. Both sides are sorted together by key and time and the last version is
    carried forward, so nothing is compared by ranges. A key with more than ``split_rows`` rows is
    split over several groups, each with all the versions of that key.
    """
    hot = rows.groupBy(F.col(key).alias("_key")).agg(F.ceil(F.count(F.lit(1)) / split_rows).cast("int").alias("_parts")).filter("_parts > 1")
    content = [c for c in versions.columns if c != key]
    facts = rows.select(F.col(key).alias("_key"), F.col(at).alias("_at"), F.struct(*rows.columns).alias("_row"), F.lit(None).cast(versions.select(F.struct(*content)).schema[0].dataType).alias(out))
    known = versions.select(F.col(key).alias("_key"), F.col(since).alias("_at"), F.lit(None).cast(facts.schema["_row"].dataType).alias("_row"), F.struct(*content).alias(out))
    parts = F.coalesce("_parts", F.lit(1))
    facts = facts.join(hot, "_key", "left").withColumn("_part", F.pmod(F.xxhash64("_row"), parts).cast("int")).drop("_parts")
    known = known.join(hot, "_key", "left").withColumn("_part", F.explode(F.sequence(F.lit(0), parts - 1))).drop("_parts")
    order = Window.partitionBy("_key", "_part").orderBy("_at", F.col("_row").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    carried = facts.unionByName(known).withColumn(out, F.last(out, ignorenulls=True).over(order))
    return carried.filter(F.col("_row").isNotNull()).select("_row.*", out)
