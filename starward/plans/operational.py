"""Operational tables rebuilt as of each load, and the checks run on them before loading.

Visits and doctor shifts arrive as versioned rows; the table a load sees is rebuilt as of that
load's time. Snapshot tables are compared between consecutive snapshot dates.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starward.functions import span_end
from starward.operators import (
    as_of_intervals,
    changed_columns,
    changed_ranges,
    connected_components,
    dependency_profile,
    duplicate_keys,
    null_counts,
    rebuild_as_of,
    reference_orphans,
    star_edges,
)
from starward.operators.intervals import hours_covered, overlapping_pairs
from starward.plans.extracts import extract_shifts
from starward.plans.schedule import LAST_LOAD, LOAD_DATES
from starward.sources import Tables

VISIT_COLUMNS = ["visit_id", "visit_ts", "clinic_id", "patient_id", "doctor_id", "procedure_id", "charge", "recorded_at", "is_void"]
SHIFT_COLUMNS = ["doctors_shift_id", "shift_date", "clinic_id", "shift_id", "doctor_id", "recorded_at", "is_void"]


def visits_as_of(visit_records: DataFrame, loads: Sequence[dt.date] = LOAD_DATES) -> DataFrame:
    """The operational visits table as it stood at each load: corrections applied, voids removed."""
    return rebuild_as_of(visit_records.select(*VISIT_COLUMNS), "visit_id", "recorded_at", loads, void_col="is_void")


def visit_intervals(visit_records: DataFrame, loads: Sequence[dt.date] = LOAD_DATES) -> DataFrame:
    """Each live visit version once, with the span of loads it is in force for."""
    return as_of_intervals(visit_records.select(*VISIT_COLUMNS), "visit_id", "recorded_at", loads, void_col="is_void")


def doctor_shift_intervals(doctor_shift_records: DataFrame, loads: Sequence[dt.date] = LOAD_DATES) -> DataFrame:
    """Each live doctor-shift version once, with the span of loads it is in force for."""
    return as_of_intervals(doctor_shift_records.select(*SHIFT_COLUMNS), "doctors_shift_id", "recorded_at", loads, void_col="is_void")


def doctor_shifts_as_of(doctor_shift_records: DataFrame, loads: Sequence[dt.date] = LOAD_DATES) -> DataFrame:
    """The operational doctor-shift table as it stood at each load."""
    return rebuild_as_of(doctor_shift_records.select(*SHIFT_COLUMNS), "doctors_shift_id", "recorded_at", loads, void_col="is_void")


def _on(df: DataFrame, col: str, value) -> DataFrame:
    return df.filter(F.col(col) == F.lit(value))


def missing_parents(visits: DataFrame, shifts: DataFrame, parents: dict[str, DataFrame]) -> DataFrame:
    """One row per visit or doctor shift and reference whose id isn't in ``parents``, given by reference name."""

    def check(child: str, rows: DataFrame, id_col: str, names: Sequence[str]) -> DataFrame:
        found = reference_orphans(rows, id_col, [(name, f"{name}_id", parents[name], f"{name}_id") for name in names])
        return found.select(F.lit(child).alias("child"), F.col(id_col).alias("child_id"), "reference", "missing_id")

    return check("visit", visits, "visit_id", ["clinic", "patient", "doctor", "procedure"]).unionByName(
        check("shift", shifts, "doctors_shift_id", ["clinic", "shift", "doctor"])
    )


def foreign_key_check(tables: Tables, at: dt.date = LAST_LOAD) -> DataFrame:
    """Visits and doctor shifts in force at ``at`` whose ids have no parent in that day's snapshots."""
    parents = {
        "clinic": _on(tables.clinic_sites, "snapshot_date", at),
        "patient": _on(tables.patient_snapshots, "snapshot_date", at),
        "doctor": _on(tables.doctor_snapshots, "snapshot_date", at),
        "procedure": _on(tables.procedure_catalog, "snapshot_date", at),
        "shift": tables.shift_types,
    }
    return missing_parents(visits_as_of(tables.visit_records, [at]), doctor_shifts_as_of(tables.doctor_shift_records, [at]), parents)


def primary_key_check(tables: Tables) -> DataFrame:
    """Versions stored more than once in the versioned tables (same id and recorded_at)."""
    visits = duplicate_keys(tables.visit_records.select(F.col("visit_id").alias("id"), "recorded_at"), ["id", "recorded_at"])
    shifts = duplicate_keys(
        tables.doctor_shift_records.select(F.col("doctors_shift_id").alias("id"), "recorded_at"), ["id", "recorded_at"]
    )
    return visits.select(F.lit("visit_records").alias("table_name"), "id", "recorded_at", "copies").unionByName(
        shifts.select(F.lit("doctor_shift_records").alias("table_name"), "id", "recorded_at", "copies")
    )


#: Columns each dimension declares not null, per operational snapshot table.
NOT_NULL_COLUMNS = {
    "patient_snapshots": ["fname", "lname", "city", "state", "zip_code"],
    "doctor_snapshots": ["first_name", "last_name", "email_address", "city", "state", "zip"],
    "clinic_sites": ["clinic_name", "city", "state", "zip"],
    "procedure_catalog": ["procedure_name", "procedure_desc", "charge"],
}


def column_constraint_check(tables: Tables) -> DataFrame:
    """Null counts of every not-null dimension column per table and snapshot date."""
    parts = [
        null_counts(getattr(tables, name), ["snapshot_date"], cols).select(
            F.lit(name).alias("table_name"), "snapshot_date", "column_name", "nulls", "rows"
        )
        for name, cols in NOT_NULL_COLUMNS.items()
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)


@dataclass(frozen=True)
class AllowedValues:
    """A rule: the only values that a column of a table may hold, as text."""

    table: str
    column: str
    values: tuple[str, ...]


#: States of the clinics' region, which patients, doctors and clinics live in.
REGION = ("WA", "OR", "ID", "MT", "CA", "NV", "AK")

VALUE_RULES = (
    AllowedValues("dim_patients", "is_current", ("1", "0")),
    AllowedValues("drop_files", "kind", ("Visits", "NewPatients")),
    *[AllowedValues(table, "state", REGION) for table in ("patient_snapshots", "doctor_snapshots", "clinic_sites")],
)


def allowed_value_check(frames: dict[str, DataFrame], rules: Sequence[AllowedValues], out: str) -> DataFrame:
    """Values that a rule doesn't allow, each with the number of rows holding it; 0 and no value for a kept rule.

    The rows themselves are set aside in ``<out>/<table>.<column>``. Values are compared exactly, as
    text; null breaks no rule. ``frames`` holds the tables by name.
    """
    parts = []
    for rule in rules:
        frame, value = frames[rule.table], F.col(rule.column).cast("string")
        path = f"{out}/{rule.table}.{rule.column}"
        frame.filter(value.isNotNull() & ~value.isin(list(rule.values))).write.mode("overwrite").parquet(path)
        broken = frame.sparkSession.read.schema(frame.schema).parquet(path)
        counts = broken.groupBy(value.alias("value")).agg(F.count(F.lit(1)).alias("violations"))
        named = frame.sparkSession.createDataFrame([(rule.table, rule.column)], "table_name string, column_name string")
        parts.append(named.join(counts, F.lit(True), "left").fillna(0, ["violations"]))
    return reduce(DataFrame.unionByName, parts)


def column_dependency_profile(tables: Tables) -> DataFrame:
    """Which columns decide others in each snapshot of the operational tables, and how many rows contradict it."""
    parts = []
    for _, name, id_col in SNAPSHOT_ENTITIES:
        table = getattr(tables, name)
        profile = dependency_profile(table, "snapshot_date", [c for c in table.columns if c not in (id_col, "snapshot_date")])
        parts.append(profile.select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, parts)


def charge_posting_ledger(visit_records: DataFrame) -> DataFrame:
    """Charges posted in the month they were recorded: a new version takes back the one before it.

    So the postings up to any month add up to the visits as they were recorded then, and later
    records never alter an earlier month. The window holds the versions of one visit.
    """
    versions = visit_records.dropDuplicates(["visit_id", "recorded_at"])
    row = F.struct("clinic_id", F.date_format("visit_ts", "yyyyMM").cast("int").alias("visit_month"), "charge", "is_void")
    before = F.lag(row).over(Window.partitionBy("visit_id").orderBy("recorded_at"))
    steps = versions.select(F.date_format("recorded_at", "yyyyMM").cast("int").alias("posted_month"), row.alias("v"), before.alias("b"))
    own = F.when(~F.col("v.is_void"), F.struct("v.clinic_id", "v.visit_month", "v.charge", F.col("b").isNull().alias("new")))
    back = F.when(~F.col("b.is_void"), F.struct("b.clinic_id", "b.visit_month", (-F.col("b.charge")).alias("charge"), F.lit(False).alias("new")))
    postings = steps.select("posted_month", F.explode(F.array_compact(F.array(own, back))).alias("p")).select("posted_month", "p.*")

    def total(which) -> F.Column:
        return F.coalesce(F.sum(F.when(which, F.col("charge"))), F.lit(0)).cast("decimal(38,4)")

    return postings.groupBy("posted_month", "clinic_id", "visit_month").agg(
        F.count(F.lit(1)).alias("postings"), total(F.col("new")).alias("new_charge"), total(~F.col("new")).alias("adjustment")
    )


def visit_corrections_report(visit_records: DataFrame) -> DataFrame:
    """Visits recorded in more than one version: first and last version compared."""
    versions = visit_records.dropDuplicates(["visit_id", "recorded_at"])
    row = F.struct("charge", "patient_id", "procedure_id", "doctor_id", "is_void")
    agg = versions.groupBy("visit_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("recorded_at").alias("first_recorded"),
        F.max("recorded_at").alias("last_recorded"),
        F.min_by(row, F.col("recorded_at")).alias("_f"),
        F.max_by(row, F.col("recorded_at")).alias("_l"),
    )
    return agg.filter(F.col("versions") > 1).select(
        "visit_id",
        "versions",
        "first_recorded",
        "last_recorded",
        F.col("_f.charge").alias("first_charge"),
        F.col("_l.charge").alias("last_charge"),
        (~F.col("_f.patient_id").eqNullSafe(F.col("_l.patient_id"))).alias("patient_changed"),
        (~F.col("_f.procedure_id").eqNullSafe(F.col("_l.procedure_id"))).alias("procedure_changed"),
        (~F.col("_f.doctor_id").eqNullSafe(F.col("_l.doctor_id"))).alias("doctor_changed"),
        F.col("_l.is_void").alias("voided"),
    )


def _bookings(tables: Tables, at: dt.date) -> DataFrame:
    """Bookings in force at ``at`` with a known shift, as second spans of their shift date."""
    shifts = _on(doctor_shifts_as_of(tables.doctor_shift_records, [at]), "load_date", at)
    kinds = extract_shifts(tables.shift_types).select("shift_id", "start_s", "end_s")
    return shifts.join(kinds, "shift_id").withColumn("span_end", span_end("start_s", "end_s"))


def double_booked_shifts(tables: Tables, at: dt.date = LAST_LOAD) -> DataFrame:
    """Pairs of bookings of one doctor on one date whose spans share at least one second."""
    bookings = _bookings(tables, at)
    pairs = overlapping_pairs(bookings, ["doctor_id", "shift_date"], "doctors_shift_id", "start_s", "span_end")
    shift_of = bookings.select("doctors_shift_id", "shift_id")
    return (
        pairs.join(shift_of.withColumnRenamed("doctors_shift_id", "first_id").withColumnRenamed("shift_id", "first_shift"), "first_id")
        .join(shift_of.withColumnRenamed("doctors_shift_id", "second_id").withColumnRenamed("shift_id", "second_shift"), "second_id")
        .select("doctor_id", "shift_date", "first_id", "second_id", "first_shift", "second_shift")
    )


def doctor_shift_coverage(tables: Tables, at: dt.date = LAST_LOAD) -> DataFrame:
    """Distinct doctors on shift per clinic, date and hour; overnight time falls on the next date."""
    bookings = _bookings(tables, at)
    marks = bookings.select("clinic_id", "shift_date", "doctor_id", F.explode(hours_covered(F.col("start_s"), F.col("span_end"))).alias("_h"))
    on_shift = marks.select(
        "clinic_id",
        F.date_add("shift_date", (F.col("_h") / 24).cast("int")).alias("on_date"),
        (F.col("_h") % 24).cast("int").alias("hour"),
        "doctor_id",
    ).distinct()
    return on_shift.groupBy("clinic_id", "on_date", "hour").agg(F.count(F.lit(1)).alias("doctors"))


#: Snapshot tables compared by ``snapshot_diff``: entity name, table, id column.
SNAPSHOT_ENTITIES = (
    ("patient", "patient_snapshots", "patient_id"),
    ("doctor", "doctor_snapshots", "doctor_id"),
    ("clinic", "clinic_sites", "clinic_id"),
    ("procedure", "procedure_catalog", "procedure_id"),
)


def next_dates(dates: DataFrame, col: str, next_col: str) -> DataFrame:
    """Each distinct date with the next one (null for the last).

    The input is the small set of distinct snapshot dates, so a single ordered window over it is
    cheap; it never sees the rows of the snapshots themselves.
    """
    return dates.withColumn(next_col, F.lead(col).over(Window.orderBy(col)))


def with_previous_snapshot(snapshots: DataFrame, id_col: str, nxt: DataFrame | None = None) -> DataFrame:
    """Full outer join of each snapshot with the one before it, on the id.

    Returns ``snapshot_date``, the id, ``_in_cur``, ``_in_prev`` and ``cur_<c>``/``prev_<c>`` for
    every other column. The previous date of each snapshot comes from the small table of
    distinct snapshot dates, so each row is read once as current and once as previous. Pass those
    dates with their next ones as ``nxt`` if ``snapshots`` lacks some.
    """
    nxt = nxt if nxt is not None else next_dates(snapshots.select("snapshot_date").distinct(), "snapshot_date", "_next")
    values = [c for c in snapshots.columns if c not in (id_col, "snapshot_date")]
    cur = snapshots.select("snapshot_date", id_col, *[F.col(c).alias(f"cur_{c}") for c in values], F.lit(True).alias("_in_cur"))
    prev = (
        snapshots.join(nxt, "snapshot_date")
        .filter(F.col("_next").isNotNull())
        .select(F.col("_next").alias("snapshot_date"), id_col, *[F.col(c).alias(f"prev_{c}") for c in values], F.lit(True).alias("_in_prev"))
    )
    joined = cur.join(prev, ["snapshot_date", id_col], "full_outer")
    return joined.withColumn("_in_cur", F.coalesce("_in_cur", F.lit(False))).withColumn(
        "_in_prev", F.coalesce("_in_prev", F.lit(False))
    )


def _classified(entity: str, snaps: DataFrame, id_col: str, nxt: DataFrame | None = None) -> DataFrame:
    """Each id of consecutive snapshots with what happened to it; see ``snapshot_diff``."""
    values = [c for c in snaps.columns if c not in (id_col, "snapshot_date")]
    j = with_previous_snapshot(snaps, id_col, nxt)
    diff = changed_columns([(c, F.col(f"cur_{c}"), F.col(f"prev_{c}")) for c in values])
    action = (
        F.when(F.col("_in_cur") & ~F.col("_in_prev"), F.lit("insert"))
        .when(~F.col("_in_cur"), F.lit("delete"))
        .when(diff.isNotNull(), F.lit("update"))
        .otherwise(F.lit("unchanged"))
    )
    return j.select(
        F.lit(entity).alias("entity"),
        "snapshot_date",
        F.col(id_col).cast("bigint").alias("id"),
        action.alias("action"),
        F.when(F.col("_in_cur") & F.col("_in_prev"), diff).alias("changed_columns"),
    )


def snapshot_diff(tables: Tables) -> DataFrame:
    """Every id of consecutive snapshots classified insert, delete, update or unchanged."""
    parts = [_classified(entity, getattr(tables, name).dropDuplicates(["snapshot_date", id_col]), id_col) for entity, name, id_col in SNAPSHOT_ENTITIES]
    return reduce(lambda a, b: a.unionByName(b), parts)


def snapshot_changes(tables: Tables, width: int = 256) -> DataFrame:
    """The inserted, updated and deleted ids of ``snapshot_diff``, found without joining whole snapshots.

    Ids are cut into ranges of ``width``. Only ranges whose digest differs from that of the snapshot
    before are joined row by row, so the rows that travel are in proportion to the changes.
    """
    parts = []
    for entity, name, id_col in SNAPSHOT_ENTITIES:
        snaps = getattr(tables, name)
        nxt = next_dates(snaps.select("snapshot_date").distinct(), "snapshot_date", "_next")
        id_range = F.floor(F.col(id_col) / width)
        touched = changed_ranges(snaps, "snapshot_date", nxt, id_range).checkpoint()
        before = touched.join(nxt.select(F.col("snapshot_date").alias("_before"), F.col("_next").alias("snapshot_date")), "snapshot_date")
        needed = touched.unionByName(before.select(F.col("_before").alias("snapshot_date"), "_range")).distinct()
        rows = snaps.withColumn("_range", id_range).join(_sized(needed), ["snapshot_date", "_range"], "left_semi")
        found = _classified(entity, rows.drop("_range").dropDuplicates(["snapshot_date", id_col]), id_col, nxt)
        # A range read only as the state before a change was not itself compared with the one before it.
        compared = found.withColumn("_range", F.floor(F.col("id") / width)).join(_sized(touched), ["snapshot_date", "_range"], "left_semi")
        parts.append(compared.filter("action != 'unchanged'").select("entity", "snapshot_date", "id", "action", "changed_columns"))
    return reduce(lambda a, b: a.unionByName(b), parts)


def _sized(ranges: DataFrame, most_rows: int = 500_000) -> DataFrame:
    """``ranges``, to be broadcast if there are few enough."""
    return F.broadcast(ranges) if ranges.count() <= most_rows else ranges


def procedure_price_history(procedure_catalog: DataFrame) -> DataFrame:
    """List-price changes between consecutive catalog snapshots."""
    snaps = procedure_catalog.dropDuplicates(["snapshot_date", "procedure_id"]).select("snapshot_date", "procedure_id", "charge")
    j = with_previous_snapshot(snaps, "procedure_id")
    old, new = F.col("prev_charge"), F.col("cur_charge")
    return j.filter(F.col("_in_cur") & F.col("_in_prev") & ~new.eqNullSafe(old)).select(
        "procedure_id",
        F.col("snapshot_date").alias("changed_on"),
        old.alias("old_charge"),
        new.alias("new_charge"),
        F.when(old != 0, ((new - old) / old * 100).cast("double")).alias("pct_change"),
    )


def duplicate_patient_match(patient_snapshots: DataFrame, on: dt.date = LAST_LOAD) -> DataFrame:
    """Clusters of patient ids linked by a shared email or equal name and zip, transitively."""
    snap = _on(patient_snapshots, "snapshot_date", on).dropDuplicates(["patient_id"])
    email = F.lower(F.trim(F.col("email")))
    by_email = snap.select("patient_id", email.alias("_email")).filter(F.col("_email").isNotNull() & (F.col("_email") != ""))
    by_name = snap.select(
        "patient_id", F.lower("fname").alias("_f"), F.lower("lname").alias("_l"), F.col("zip_code").alias("_z")
    ).filter(F.col("_f").isNotNull() & F.col("_l").isNotNull() & F.col("_z").isNotNull())
    edges = star_edges(by_email, ["_email"], "patient_id").unionByName(star_edges(by_name, ["_f", "_l", "_z"], "patient_id"))
    labels = connected_components(edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "component").filter(F.col("cluster_size") >= 2).select(
        F.col("node").alias("patient_id"), F.col("component").alias("cluster_id"), "cluster_size"
    )


def uncovered_dates(tables: Tables, calendar: DataFrame) -> DataFrame:
    """Per operational table with dates that ``calendar`` lacks: how many, the first and the last."""
    visits = tables.visit_records.select(F.lit("visit_records").alias("table"), F.to_date("visit_ts").alias("day"))
    shifts = tables.doctor_shift_records.select(F.lit("doctor_shift_records").alias("table"), F.col("shift_date").alias("day"))
    days = visits.unionByName(shifts).distinct()
    missing = days.join(calendar.select(F.to_date("full_date").alias("day")), "day", "left_anti")
    return missing.groupBy("table").agg(F.count(F.lit(1)).alias("dates"), F.min("day").alias("first"), F.max("day").alias("last"))


def merge_duplicate_patients(tables: Tables, out: str, on: dt.date = LAST_LOAD) -> DataFrame:
    """Merge the patients of each cluster into the one with the smallest id, and move their visits there.

    Values that are missing or blank come from the next id that has them. Writes ``<out>/merged_ids``
    (old id and kept id), ``<out>/patients`` and ``<out>/visits``, both whole tables with the kept
    ids, and returns one row per cluster. Everything is aggregated by id, so a patient with a third
    of all visits is combined before the shuffle.
    """
    spark = tables.spark

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{out}/{name}")
        return spark.read.schema(df.schema).parquet(f"{out}/{name}")

    clusters = duplicate_patient_match(tables.patient_snapshots, on)
    kept_ids = stored(clusters.select("patient_id", F.col("cluster_id").alias("kept_id")), "merged_ids")
    kept = F.coalesce("kept_id", "patient_id")
    snapshot = _on(tables.patient_snapshots, "snapshot_date", on).dropDuplicates(["patient_id"]).join(kept_ids, "patient_id", "left")
    columns = [c for c in tables.patient_snapshots.columns if c not in ("patient_id", "snapshot_date")]
    alone = F.col("kept_id").isNull()
    filled = [F.min_by(c, F.when(alone | (F.trim(F.col(c).cast("string")) != ""), F.col("patient_id"))).alias(c) for c in columns]
    patients = stored(snapshot.withColumn("_kept", kept).groupBy("_kept").agg(F.count("kept_id").alias("merged_ids"), *filled).withColumnRenamed("_kept", "patient_id"), "patients")

    visits = visits_as_of(tables.visit_records, [on]).drop("load_date", "is_void")
    moved = stored(visits.join(kept_ids, "patient_id", "left").withColumn("patient_id", kept).drop("kept_id"), "visits")
    totals = moved.groupBy("patient_id").agg(F.count(F.lit(1)).alias("visits"), F.sum("charge").cast("decimal(38,4)").alias("total_charge"))
    return patients.filter("merged_ids > 0").join(totals, "patient_id", "left").select(
        F.col("patient_id").alias("cluster_id"), "merged_ids", *columns,
        F.coalesce("visits", F.lit(0)).alias("visits"), F.coalesce("total_charge", F.lit(0)).cast("decimal(38,4)").alias("total_charge"),
    )
