"""Merge operators: change classification, Type 1 and Type 2 dimensions, and fact synchronisation.

Every operator is a pure function ``(target snapshot, source snapshot, ...) -> change set``. The
next snapshot is a filter of the change set, so the caller writes it wherever it keeps state and a
rerun of the same inputs yields the same snapshot. Each merge is one full outer join on the match
key, so both sides are shuffled once by that key (or broadcast when the planner finds one side
small from its statistics).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starward.operators.keys import assign_surrogate_keys

INSERT, UPDATE, UNCHANGED, DELETE, KEPT = "insert", "update", "unchanged", "delete", "kept"
CLOSE = "close"


class MergeError(ValueError):
    """A merge input breaks a rule the merge relies on (duplicate source keys, empty source)."""


def any_changed(pairs: Sequence[tuple[Column, Column]]) -> Column:
    """True when any pair differs, comparing null-safe and exactly (null vs value is a change)."""
    if not pairs:
        return F.lit(False)
    return reduce(lambda a, b: a | b, [~a.eqNullSafe(b) for a, b in pairs])


def changed_columns(pairs: Sequence[tuple[str, Column, Column]]) -> Column:
    """Comma-joined names of the differing pairs, in the order given; null when none differ."""
    names = F.concat_ws(",", *[F.when(~a.eqNullSafe(b), F.lit(name)) for name, a, b in pairs])
    return F.nullif(names, F.lit(""))


def changed_ranges(snapshots: DataFrame, date_col: str, nxt: DataFrame, id_range: Column) -> DataFrame:
    """The ranges of ids in which a snapshot differs from the one before it: ``date_col`` and ``_range``.

    ``nxt`` holds each date with the following one as ``_next``. A range's digest is two sums over
    independent hashes of its rows and their number, so only one small row per task and range is
    shuffled. Repeated rows can make a range look changed, never unchanged.
    """
    marked = [part for c in snapshots.columns if c != date_col for part in (F.col(c), F.col(c).isNull())]  # hashes skip nulls
    hashes = [F.sum(F.xxhash64(F.lit(seed), *marked).cast("decimal(20,0)")) for seed in (1, 2)]
    digests = snapshots.groupBy(date_col, id_range.alias("_range")).agg(F.struct(F.count(F.lit(1)), *hashes).alias("_now"))
    before = digests.join(nxt, date_col).filter("_next IS NOT NULL").select(F.col("_next").alias(date_col), "_range", F.col("_now").alias("_then"))
    both = digests.join(before, [date_col, "_range"], "full_outer")
    return both.filter(~F.col("_now").eqNullSafe(F.col("_then"))).select(date_col, "_range")


def check_source(source: DataFrame, keys: Sequence[str], allow_empty: bool, duplicates: bool = True) -> None:
    """Refuse an empty source unless ``allow_empty``, and (with ``duplicates``) one with repeated keys.

    An empty full snapshot would delete every row, which is almost always a broken extract.
    """
    if not allow_empty and source.isEmpty():
        raise MergeError("source snapshot is empty; pass allow_empty=True to delete every row")
    if not duplicates:
        return
    dup = source.groupBy(*keys).count().filter(F.col("count") > 1).limit(1).collect()
    if dup:
        raise MergeError(f"source has repeated keys, e.g. {dup[0].asDict()}")


def _compared(col: Column, data_type: str, collation: str | None) -> Column:
    return F.collate(col, collation) if collation and data_type == "string" else col


def classify(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    tracked: Sequence[str],
    collation: str | None = None,
) -> DataFrame:
    """Full outer join of target and source on ``keys`` with presence markers and a change flag.

    Columns: the keys, ``_t_<c>`` and ``_s_<c>`` for each tracked column, any other target
    columns as ``_t_<c>``, ``_in_t``, ``_in_s`` and ``_changed``.
    """
    t_extra = [c for c in target.columns if c not in keys and c not in tracked]
    t = target.select(
        *keys,
        *[F.col(c).alias(f"_t_{c}") for c in tracked],
        *[F.col(c).alias(f"_t_{c}") for c in t_extra],
        F.lit(True).alias("_in_t"),
    )
    s = source.select(*keys, *[F.col(c).alias(f"_s_{c}") for c in tracked], F.lit(True).alias("_in_s"))
    joined = t.join(s, list(keys), "full_outer")
    types = dict(source.dtypes)
    changed = any_changed(
        [
            (_compared(F.col(f"_s_{c}"), types.get(c, ""), collation), _compared(F.col(f"_t_{c}"), types.get(c, ""), collation))
            for c in tracked
        ]
    )
    return (
        joined.withColumn("_in_t", F.coalesce(F.col("_in_t"), F.lit(False)))
        .withColumn("_in_s", F.coalesce(F.col("_in_s"), F.lit(False)))
        .withColumn("_changed", changed)
    )


def scd1_merge(
    target: DataFrame,
    source: DataFrame,
    *,
    key: str,
    tracked: Sequence[str],
    key_col: str,
    load_date: dt.date,
    high_water: int,
    used: DataFrame | None = None,
    allow_empty: bool = False,
    check: bool = True,
    check_duplicates: bool = True,
    collation: str | None = None,
) -> DataFrame:
    """Type 1 merge: insert new ids, overwrite changed ones in place, delete absent ones.

    ``target`` is the dimension before the load (``key``, tracked columns, ``key_col``);
    ``source`` the extract of the load's snapshot. An absent id that appears in ``used`` (one
    column, ``key``) is not deleted but ``kept`` with its old values: operational records still
    point at it. New ids get keys above ``high_water``. Text is compared exactly unless a
    ``collation`` is given (``"UTF8_LCASE_RTRIM"`` ignores case and trailing spaces).

    Returns the change set: ``load_date``, ``key``, ``action``, the tracked columns after the
    load (null on ``delete``) and ``key_col`` (on ``delete`` the key the row held). The dimension
    after the load is every row whose action is not ``delete``.
    """
    if check:
        check_source(source, [key], allow_empty, check_duplicates)
    joined = classify(target, source, [key], tracked, collation)
    if used is not None:
        marks = used.select(key).distinct().withColumn("_used", F.lit(True))
        joined = joined.join(marks, key, "left")
    else:
        joined = joined.withColumn("_used", F.lit(None).cast("boolean"))
    action = (
        F.when(F.col("_in_s") & ~F.col("_in_t"), F.lit(INSERT))
        .when(F.col("_in_s") & F.col("_changed"), F.lit(UPDATE))
        .when(F.col("_in_s"), F.lit(UNCHANGED))
        .when(F.coalesce(F.col("_used"), F.lit(False)), F.lit(KEPT))
        .otherwise(F.lit(DELETE))
    )
    values = [
        F.when(F.col("_in_s"), F.col(f"_s_{c}")).when(F.col("_action") == KEPT, F.col(f"_t_{c}")).alias(c)
        for c in tracked
    ]
    changes = joined.withColumn("_action", action).select(
        F.lit(load_date).alias("load_date"),
        F.col(key),
        F.col("_action").alias("action"),
        *values,
        F.col(f"_t_{key_col}").cast("bigint").alias(key_col),
    )
    return _key_inserts(changes, [key], key_col, high_water)


def _key_inserts(changes: DataFrame, natural_key: Sequence[str], key_col: str, high_water: int) -> DataFrame:
    """Fill ``key_col`` of insert rows with new keys, in the same plan as the change set."""
    inserts = changes.filter(F.col("action") == INSERT).drop(key_col)
    keyed = assign_surrogate_keys(inserts, natural_key, high_water, key_col)
    return changes.filter(F.col("action") != INSERT).unionByName(keyed)


def scd2_merge(
    target: DataFrame,
    source: DataFrame,
    *,
    key: str,
    tracked: Sequence[str],
    key_col: str,
    load_date: dt.date,
    high_water: int,
    mode: str = "current",
    allow_empty: bool = False,
    check: bool = True,
    check_duplicates: bool = True,
) -> DataFrame:
    """Type 2 merge keeping every version with ``start_date``, ``end_date`` and ``is_current``.

    ``mode="current"`` matches current versions only: a new or returning id opens a version, a
    changed one closes its current version and opens another, an absent one is closed, and closed
    versions never change. ``mode="reference"`` applies the legacy rule: any version,
    closed or not, equal to a source row on the id and every tracked value is left alone (a null
    value never equals), every other version is stamped closed at this load, and a source row
    equal to no version is inserted.

    Returns every version after the load with ``action``: ``insert`` (opened), ``close``
    (closed or restamped now) or ``unchanged``.
    """
    if check:
        check_source(source, [key], allow_empty, check_duplicates)
    d = F.lit(load_date)
    version_cols = ["start_date", "end_date", "is_current", *tracked, key_col]
    if mode == "current":
        current = target.filter(F.col("is_current") == 1)
        history = target.filter(~(F.col("is_current") == 1) | F.col("is_current").isNull())
        joined = classify(current, source, [key], tracked)
        closed_part = F.struct(
            F.col("_t_start_date").alias("start_date"),
            d.alias("end_date"),
            F.lit(0).alias("is_current"),
            *[F.col(f"_t_{c}").alias(c) for c in tracked],
            F.col(f"_t_{key_col}").alias(key_col),
            F.lit(CLOSE).alias("action"),
        )
        kept_part = F.struct(
            F.col("_t_start_date").alias("start_date"),
            F.col("_t_end_date").alias("end_date"),
            F.col("_t_is_current").alias("is_current"),
            *[F.col(f"_t_{c}").alias(c) for c in tracked],
            F.col(f"_t_{key_col}").alias(key_col),
            F.lit(UNCHANGED).alias("action"),
        )
        opened_part = F.struct(
            d.alias("start_date"),
            F.lit(None).cast("date").alias("end_date"),
            F.lit(1).alias("is_current"),
            *[F.col(f"_s_{c}").alias(c) for c in tracked],
            F.lit(None).cast("bigint").alias(key_col),
            F.lit(INSERT).alias("action"),
        )
        t_part = F.when(F.col("_in_t") & F.col("_in_s") & ~F.col("_changed"), kept_part).when(
            F.col("_in_t"), closed_part
        )
        s_part = F.when(F.col("_in_s") & (~F.col("_in_t") | F.col("_changed")), opened_part)
        versions = joined.select(
            F.col(key), F.explode(F.filter(F.array(t_part, s_part), lambda x: x.isNotNull())).alias("_v")
        ).select(F.col(key), *[F.col(f"_v.{c}").alias(c) for c in [*version_cols, "action"]])
        history = history.select(key, *version_cols).withColumn("action", F.lit(UNCHANGED))
        changes = versions.unionByName(history)
    elif mode == "reference":
        t = target.select(
            key,
            *tracked,
            F.col("start_date").alias("_t_start_date"),
            F.col("end_date").alias("_t_end_date"),
            F.col("is_current").alias("_t_is_current"),
            F.col(key_col).alias("_t_key"),
            F.lit(True).alias("_in_t"),
        )
        s = source.select(key, *tracked, F.lit(True).alias("_in_s"))
        match = [t[c] == s[c] for c in [key, *tracked]]
        joined = t.join(s, reduce(lambda a, b: a & b, match), "full_outer")
        in_t = F.coalesce(t["_in_t"], F.lit(False))
        in_s = F.coalesce(s["_in_s"], F.lit(False))
        matched = in_t & in_s
        changes = joined.select(
            F.when(in_t, t[key]).otherwise(s[key]).alias(key),
            F.when(in_t, F.col("_t_start_date")).otherwise(d).alias("start_date"),
            F.when(matched, F.col("_t_end_date")).when(in_t, d).alias("end_date"),
            F.when(matched, F.col("_t_is_current")).when(in_t, F.lit(0)).otherwise(F.lit(1)).alias("is_current"),
            *[F.when(in_t, t[c]).otherwise(s[c]).alias(c) for c in tracked],
            F.when(in_t, F.col("_t_key")).cast("bigint").alias(key_col),
            F.when(matched, F.lit(UNCHANGED)).when(in_t, F.lit(CLOSE)).otherwise(F.lit(INSERT)).alias("action"),
        )
    else:
        raise ValueError(f"unknown Type 2 mode {mode!r}")
    changes = changes.select(F.lit(load_date).alias("load_date"), key, *version_cols, "action")
    return _key_inserts(changes, [key], key_col, high_water)


def splice_snapshot(
    history: DataFrame,
    source: DataFrame,
    *,
    key: str,
    tracked: Sequence[str],
    key_col: str,
    snapshot_date: dt.date,
    next_date: dt.date | None,
    high_water: int,
) -> DataFrame:
    """Work a snapshot that arrived late into a finished Type 2 history.

    ``history`` is what the snapshots loaded so far gave, ``next_date`` the earliest loaded date
    after ``snapshot_date``, none if there is none. Only ids whose version in force on the
    snapshot's date differs from the snapshot change: that version ends there, the snapshot's own
    version opens, and from ``next_date`` on the history holds again. A version opened on that date
    with the same values is merged into the new one. The result is the history of loading all
    snapshots in date order, whatever order they arrive in; one that is already in changes nothing.

    Returns every version with ``action``: ``insert``, ``close`` (ends on another date now),
    ``delete`` or ``unchanged``. Versions that stay keep their keys.
    """
    d, later = F.lit(snapshot_date), F.lit(next_date).cast("date")
    version = ["start_date", "end_date", *tracked, key_col]
    covers = (F.col("start_date") <= d) & (F.col("end_date").isNull() | (F.col("end_date") > d))
    then = history.filter(covers).select(key, F.struct(*version).alias("v"))
    following = history.filter(F.col("start_date") == later).select(key, F.struct(*version).alias("w"))
    arrived = source.select(key, F.struct(*tracked).alias("s"))
    v, w, s = F.col("v"), F.col("w"), F.col("s")

    def same(a: Column, b: Column) -> Column:
        return a.isNotNull() & b.isNotNull() & ~any_changed([(a[c], b[c]) for c in tracked])

    def made(when: Column, values: Column, start: Column, end: Column, action: str, number: Column | None = None) -> Column:
        kept = F.lit(None).cast("bigint") if number is None else number
        parts = [start.alias("start_date"), end.cast("date").alias("end_date"), *[values[c].alias(c) for c in tracked], kept.alias(key_col), F.lit(action).alias("action")]
        return F.when(when, F.struct(*parts))

    goes_on = v.isNotNull() & later.isNotNull() & (v["end_date"].isNull() | (v["end_date"] > later))
    merged = same(s, w)
    changed = then.join(arrived, key, "full_outer").join(following, key, "left").filter((v.isNotNull() | s.isNotNull()) & ~same(v, s))
    pieces = F.array_compact(
        F.array(
            made(v["start_date"] < d, v, v["start_date"], d, CLOSE, v[key_col]),
            made(v["start_date"] == d, v, d, v["end_date"], DELETE, v[key_col]),
            made(s.isNotNull(), s, d, F.when(merged, w["end_date"]).otherwise(later), INSERT),
            made(merged, w, later, w["end_date"], DELETE, w[key_col]),
            made(goes_on, v, later, v["end_date"], INSERT),
        )
    )
    touched = changed.select(key, F.explode(pieces).alias("p")).select(key, "p.*")
    gone = touched.filter(F.col("action") != INSERT).select(key, "start_date")
    rest = history.select(key, *version).join(gone, [key, "start_date"], "left_anti").withColumn("action", F.lit(UNCHANGED))
    versions = rest.unionByName(touched).withColumn("is_current", F.col("end_date").isNull().cast("int"))
    return _key_inserts(versions.select(key, "start_date", "end_date", "is_current", *tracked, key_col, "action"), [key, "start_date"], key_col, high_water)


def fact_merge(
    target: DataFrame,
    source: DataFrame,
    *,
    match_keys: Sequence[str],
    compared: Sequence[str],
    payload: Sequence[str] = (),
    load_date: dt.date,
) -> DataFrame:
    """Synchronise a fact with its source snapshot and return the change set.

    Rows match on ``match_keys`` (the fact id and its dimension keys, so a changed dimension key
    is a delete plus an insert). ``update`` when a ``compared`` column differs, else
    ``unchanged``; ``insert`` and ``delete`` for rows on one side only. Values are the source's,
    the target's for deletes. The fact after the load is every row that is not a delete.
    """
    value_cols = [*compared, *[c for c in payload if c not in compared]]
    t = target.select(*match_keys, *[F.col(c).alias(f"_t_{c}") for c in value_cols], F.lit(True).alias("_in_t"))
    s = source.select(*match_keys, *[F.col(c).alias(f"_s_{c}") for c in value_cols], F.lit(True).alias("_in_s"))
    joined = t.join(s, list(match_keys), "full_outer")
    in_t = F.coalesce(F.col("_in_t"), F.lit(False))
    in_s = F.coalesce(F.col("_in_s"), F.lit(False))
    changed = any_changed([(F.col(f"_s_{c}"), F.col(f"_t_{c}")) for c in compared])
    action = (
        F.when(in_s & ~in_t, F.lit(INSERT))
        .when(in_s & changed, F.lit(UPDATE))
        .when(in_s, F.lit(UNCHANGED))
        .otherwise(F.lit(DELETE))
    )
    return joined.select(
        F.lit(load_date).alias("load_date"),
        *match_keys,
        action.alias("action"),
        *[F.when(in_s, F.col(f"_s_{c}")).otherwise(F.col(f"_t_{c}")).alias(c) for c in value_cols],
    )
