"""The warehouse refresh: calendar, Type 1 and Type 2 dimensions, then both facts, per load.

A :class:`Warehouse` owns one folder. Each step of each load writes its change set to a new folder
``<root>/<step>/load_date=<d>/run=<r>/``; the table after the load is the change set without its
deletes, so every dimension and fact snapshot stays readable per load. The visit fact, the largest
table, only stores what changed: its snapshot is the last complete change set with the later changes
on top. A change set counts once ``<root>/_published/`` names its run, so a half-written one is never read. Key high-water marks are
appended to ``<root>/_keys/`` before that and never decrease, so a key is never given twice even
after the row holding the largest key is deleted. Every step appends one row to ``<root>/etl_log/``.

Loads run in date order and steps run dimensions first, so the facts join dimension keys as
written. A load reads the snapshots taken on its date; one that is missing fails its step, unless
``between_snapshots`` lets loads read the latest one before. A failing step is logged with status -1 and stops the rest of its load: no later step is published. Running a load again on
the same inputs leaves every table as it was (the merges are idempotent); only the log grows.

Every run is published with fingerprints of what it read: source tables and dimensions. They tell
which steps are out of date, so ``repeat_load`` runs just those, and whether the visit fact may be
brought up to date from the visits that changed, or must be compared as a whole.
"""

from __future__ import annotations

import datetime as dt
import logging
import threading
import time
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce
from itertools import takewhile

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starward.functions import date_key, full_date_name, month_id, month_name
from starward.operators import fact_merge, scd1_merge, scd2_merge, splice_snapshot
from starward.operators.merge import CLOSE, DELETE, INSERT, KEPT, UNCHANGED, UPDATE
from starward.plans.extracts import (
    extract_clinics,
    extract_doctors,
    extract_patients,
    extract_procedures,
    extract_shifts,
    snapshot_on,
)
from starward.operators import in_force, spans_cover
from starward.plans.operational import doctor_shift_intervals, visit_intervals
from starward.plans.schedule import CALENDAR_END, CALENDAR_START, LOAD_DATES
from starward.session import has_table
from starward.sources import Tables

#: Steps of one load, in the order they run.
STEPS = (
    "dim_dates",
    "dim_clinics",
    "dim_doctors",
    "dim_shifts",
    "dim_procedures",
    "dim_patients",
    "fact_doctor_shifts",
    "fact_visits",
)

#: Steps grouped into phases: a phase's steps are independent and run together.
PHASES = (
    ("dim_dates", "dim_clinics", "dim_doctors", "dim_shifts", "dim_procedures", "dim_patients"),
    ("fact_doctor_shifts", "fact_visits"),
)

#: Source tables each step reads. Type 1 dimensions keep ids that operational records still name.
STEP_TABLES = {
    "dim_dates": (),
    "dim_clinics": ("clinic_sites", "visit_records", "doctor_shift_records"),
    "dim_doctors": ("doctor_snapshots", "visit_records", "doctor_shift_records"),
    "dim_shifts": ("shift_types", "doctor_shift_records"),
    "dim_procedures": ("procedure_catalog", "visit_records"),
    "dim_patients": ("patient_snapshots",),
    "fact_doctor_shifts": ("doctor_shift_records", "shift_types"),
    "fact_visits": ("visit_records",),
}

#: Dimensions each fact reads, with the id that its records name.
STEP_DIMENSIONS = {
    "fact_doctor_shifts": {"dim_clinics": "clinic_id", "dim_doctors": "doctor_id", "dim_shifts": "shift_id"},
    "fact_visits": {"dim_clinics": "clinic_id", "dim_patients": "patient_id", "dim_doctors": "doctor_id", "dim_procedures": "procedure_id"},
}

#: All source tables of the warehouse.
SOURCE_TABLES = tuple(sorted({table for tables in STEP_TABLES.values() for table in tables}))

#: Change sets a fact snapshot may consist of before the next load writes a complete one.
MOST_PARTS = 30

#: Log message of each step when it succeeds.
SUCCESS_MESSAGES = {
    "dim_dates": "calendar loaded",
    "dim_clinics": "clinics synced",
    "dim_doctors": "doctors synced",
    "dim_shifts": "shifts synced",
    "dim_procedures": "procedures synced",
    "dim_patients": "patients synced",
    "fact_doctor_shifts": "doctor shifts synced",
    "fact_visits": "visits synced",
}

STATUS_SCHEMA = T.StructType(
    [
        T.StructField("load_date", T.DateType()),
        T.StructField("step", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("inserted", T.LongType()),
        T.StructField("updated", T.LongType()),
        T.StructField("deleted", T.LongType()),
        T.StructField("unchanged", T.LongType()),
    ]
)

LOG_SCHEMA = T.StructType(
    [
        T.StructField("log_id", T.LongType()),
        T.StructField("logged_at", T.TimestampNTZType()),
        T.StructField("action", T.StringType()),
        T.StructField("message", T.StringType()),
    ]
)


@dataclass(frozen=True)
class Run:
    """A published change set of a step: how to read the table after it, and what it was made from."""

    name: str
    parts: tuple[str, ...]  # folders: a complete change set, then the changes on top of it
    inputs: dict[str, str]  # fingerprint of each source table, newest folder of each dimension
    rows: int  # rows of the table after it


PUBLISHED = "step string, load_date date, run string, parts array<string>, inputs map<string,string>, rows bigint, published_at bigint"


@dataclass(frozen=True)
class Type1Dimension:
    """A Type 1 dimension: its extract, id, compared columns, key and which records use it."""

    step: str
    entity: str
    table: str
    extract: Callable[[DataFrame], DataFrame]
    id_col: str
    tracked: tuple[str, ...]
    key_col: str
    schema: str
    used_by_visits: bool
    used_by_shifts: bool
    dated: bool = True


TYPE1_DIMENSIONS = {
    "dim_clinics": Type1Dimension(
        "dim_clinics", "clinic", "clinic_sites", extract_clinics, "clinic_id",
        ("clinic_name", "city", "state", "zip"), "clinic_key",
        "clinic_id bigint, clinic_name string, city string, state string, zip string, clinic_key bigint",
        True, True,
    ),
    "dim_doctors": Type1Dimension(
        "dim_doctors", "doctor", "doctor_snapshots", extract_doctors, "doctor_id",
        ("full_name", "email_address", "city", "state", "zip"), "doctor_key",
        "doctor_id bigint, full_name string, email_address string, city string, state string, zip string, doctor_key bigint",
        True, True,
    ),
    "dim_shifts": Type1Dimension(
        "dim_shifts", "shift", "shift_types", extract_shifts, "shift_id",
        ("start_s", "end_s"), "shift_key",
        "shift_id bigint, start_s int, end_s int, shift_key bigint",
        False, True, dated=False,
    ),
    "dim_procedures": Type1Dimension(
        "dim_procedures", "procedure", "procedure_catalog", extract_procedures, "procedure_id",
        ("procedure_name", "procedure_desc", "charge"), "procedure_key",
        "procedure_id bigint, procedure_name string, procedure_desc string, charge decimal(19,4), procedure_key bigint",
        True, False,
    ),
}

PATIENT_TRACKED = ("full_name", "city", "state", "zip_code")
PATIENT_SCHEMA = (
    "patient_id bigint, start_date date, end_date date, is_current int, full_name string, city string, "
    "state string, zip_code int, patient_key bigint"
)
CALENDAR_SCHEMA = (
    "date_key int, full_date timestamp_ntz, full_date_name string, month_id int, month_name string, "
    "year_id int, year_name string"
)
FACT_VISIT_KEYS = ["visit_id", "clinic_key", "patient_key", "doctor_key", "procedure_key"]
FACT_VISIT_PAYLOAD = ["clinic_id", "patient_id", "patient_version_start", "doctor_id", "procedure_id"]
FACT_SHIFT_KEYS = ["doctors_shift_id", "clinic_key", "shift_key", "doctor_key"]
FACT_SHIFT_PAYLOAD = ["clinic_id", "shift_id", "doctor_id"]


def date_dimension(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive, with keys and labels."""
    days = (end - start).days + 1
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    return spark.range(days).select(d.alias("_d")).select(
        date_key("_d").alias("date_key"),
        F.col("_d").cast("timestamp_ntz").alias("full_date"),
        full_date_name("_d").alias("full_date_name"),
        month_id("_d").alias("month_id"),
        month_name("_d").alias("month_name"),
        F.year("_d").alias("year_id"),
        F.year("_d").cast("string").alias("year_name"),
    )


class Warehouse:
    """A star schema maintained load by load under one folder."""

    def __init__(
        self,
        spark: SparkSession,
        tables: Tables,
        root: str,
        loads: Sequence[dt.date] = LOAD_DATES,
        calendar: tuple[dt.date, dt.date] = (CALENDAR_START, CALENDAR_END),
        patient_mode: str = "current",
        resume: bool = False,
        between_snapshots: bool = False,
    ):
        self.spark = spark
        self.tables = tables
        self.root = root.rstrip("/")  # runs name their folders in full, so it can't be moved
        self.loads = sorted(loads)
        self.calendar = calendar
        self.patient_mode = patient_mode
        self.between_snapshots = between_snapshots
        self._runs: dict[str, dict[dt.date, Run]] = {}  # published run of each step and load
        self._operational = f"{self.root}/_operational"
        self._in_force: dict[dt.date, str] = {}  # digest of the visits in force at each load
        self._snapshots: dict[str, list[dt.date]] = {}
        self._ops_ready = False
        self._next_log_id: int | None = None
        self._hw: dict[str, int] = {}  # largest key each dimension ever gave
        self._append_lock = threading.Lock()
        self._ops_lock = threading.Lock()
        if resume:
            self._discover()

    def _discover(self) -> None:
        """Pick up the loads that previous runs of this warehouse folder published.

        Only that small list is read, so a restarted job continues where the last one stopped and never reissues a key. The operational tables are
        rebuilt from their current rows, which may be new since then.
        """
        if has_table(self.spark, f"{self.root}/_published"):
            published = self.spark.read.parquet(f"{self.root}/_published")
            run = F.struct("run", "parts", "inputs", "rows")
            for step, load, newest in published.groupBy("step", "load_date").agg(F.max_by(run, "published_at")).collect():
                self._runs.setdefault(step, {})[load] = Run(newest["run"], tuple(newest["parts"]), newest["inputs"], newest["rows"])
        for step in [*TYPE1_DIMENSIONS, "dim_patients"]:
            if has_table(self.spark, f"{self.root}/_keys/{step}"):
                self._hw[step] = self.spark.read.parquet(f"{self.root}/_keys/{step}").agg(F.max("high_water")).first()[0]
        if has_table(self.spark, f"{self.root}/etl_log"):
            top = self.spark.read.parquet(f"{self.root}/etl_log").agg(F.max("log_id")).first()[0]
            self._next_log_id = int(top) + 1 if top is not None else None

    def branch(self, tables: Tables, root: str) -> "Warehouse":
        """A warehouse that starts as this one is now, but reads ``tables`` and writes to ``root``.

        Nothing is copied and this warehouse never changes, so a load can be tried out on other inputs.
        """
        twin = Warehouse(self.spark, tables, root, self.loads, self.calendar, self.patient_mode, between_snapshots=self.between_snapshots)
        twin._runs = {step: dict(runs) for step, runs in self._runs.items()}
        twin._hw = dict(self._hw)
        if self._ops_ready and all(tables.fingerprint(t) == self.tables.fingerprint(t) for t in ("visit_records", "doctor_shift_records")):
            twin._operational, twin._in_force, twin._ops_ready = self._operational, self._in_force, True
        return twin

    # ----------------------------------------------------------------- storage
    def _path(self, step: str) -> str:
        return f"{self.root}/{step}"

    def _latest(self, step: str, load: dt.date | None = None) -> tuple[dt.date, Run] | None:
        """The latest published load of a step at or before ``load``, with its run."""
        done = [d for d in self._runs.get(step, {}) if load is None or d <= load]
        return (max(done), self._runs[step][max(done)]) if done else None

    def _assemble(self, parts: Sequence[str]) -> DataFrame:
        """The rows left after the change sets in ``parts``, the first of which is complete."""
        first = self.spark.read.parquet(parts[0])
        if "action" in first.columns:
            first = first.filter(F.col("action") != DELETE).drop("action")
        if len(parts) == 1:
            return first.drop("_written")
        # Changes touch few rows: the last one of each visit replaces whatever came before.
        later = self.spark.read.parquet(*parts[1:])
        kept = first.join(later.select("visit_id"), "visit_id", "left_anti")
        # Of deleted rows only the id and time matter, and empty columns cost little to shuffle.
        live = F.col("action") != DELETE
        values = [F.when(live, F.col(c)).alias(c) for c in first.columns if c not in ("visit_id", "_written")]
        newest = F.max("_written").over(Window.partitionBy("visit_id"))
        last = later.select("visit_id", "_written", live.alias("_live"), *values).withColumn("_newest", newest)
        last = last.filter(F.col("_live") & (F.col("_written") == F.col("_newest"))).drop("_live", "_newest")
        return kept.unionByName(last).drop("_written")

    def changes(self, step: str) -> DataFrame:
        """Change sets of a step for every load run so far, with ``load_date``."""
        return reduce(DataFrame.unionByName, [self.changes_at(step, load) for load in sorted(self._runs[step])])

    def changes_at(self, step: str, load: dt.date, unchanged: bool = True) -> DataFrame:
        """The change set of one load; without ``unchanged`` rows a fact's earlier state isn't read."""
        *before, last = self._runs[step][load].parts
        rows = self.spark.read.parquet(last)
        if before and unchanged:
            rest = self._assemble(before).join(rows.select("visit_id"), "visit_id", "left_anti")
            rows = rows.drop("_written").unionByName(rest.withColumn("action", F.lit(UNCHANGED)))
        elif not unchanged:
            rows = rows.filter(~F.col("action").isin(UNCHANGED, KEPT))
        return rows.drop("_written").withColumn("load_date", F.lit(load))

    def has_loaded(self, load: dt.date) -> bool:
        """Whether every step of ``load`` succeeded."""
        return all(load in self._runs.get(step, {}) for step in STEPS)

    def state(self, step: str, load: dt.date | None = None) -> DataFrame:
        """The table after the latest load at or before ``load`` (empty before the first)."""
        latest = self._latest(step, load)
        return self._assemble(latest[1].parts) if latest else self._empty(step)

    def _empty(self, step: str) -> DataFrame:
        if step in TYPE1_DIMENSIONS:
            schema = TYPE1_DIMENSIONS[step].schema
        elif step == "dim_patients":
            schema = PATIENT_SCHEMA
        elif step == "dim_dates":
            schema = CALENDAR_SCHEMA
        elif step == "fact_visits":
            schema = (
                "visit_id bigint, clinic_key bigint, patient_key bigint, doctor_key bigint, procedure_key bigint, "
                "date_key int, charge decimal(19,4), clinic_id bigint, patient_id bigint, patient_version_start date, "
                "doctor_id bigint, procedure_id bigint"
            )
        else:
            schema = (
                "doctors_shift_id bigint, clinic_key bigint, shift_key bigint, doctor_key bigint, shift_date_key int, "
                "hours_worked int, clinic_id bigint, shift_id bigint, doctor_id bigint"
            )
        return self.spark.createDataFrame([], schema).limit(0)  # known to be empty, so nothing is shuffled to join it

    def _publish(self, written: list[tuple[str, dt.date, Run]]) -> None:
        """Make written change sets the current ones of their step and load, all at once."""
        if written:
            at = time.time_ns()
            listed = [(step, load, run.name, list(run.parts), run.inputs, run.rows, at) for step, load, run in written]
            rows = self.spark.createDataFrame(listed, PUBLISHED)
            with self._append_lock:  # facts of one load and dimensions of the next may end together
                rows.coalesce(1).write.mode("append").parquet(f"{self.root}/_published")
        for step, load, run in written:
            self._runs.setdefault(step, {})[load] = run

    def _record_high_water(self, step: str, load: dt.date, top: int | None) -> None:
        """Append a new high-water mark when the load gave keys above the previous one."""
        if top is None or top <= self._hw.get(step, 0):
            return
        row = self.spark.createDataFrame([(load, int(top))], "load_date date, high_water bigint")
        row.write.mode("append").parquet(f"{self.root}/_keys/{step}")
        self._hw[step] = int(top)

    # ------------------------------------------------------------- operational
    def _prepare_operational(self) -> None:
        """Rebuild visits and doctor shifts as of every load once, partitioned by load date."""
        with self._ops_lock:
            if not self._ops_ready:
                self._write_operational()
                self._ops_ready = True

    def _write_operational(self) -> None:
        """Write each live visit and doctor-shift version once with its span of loads.

        The table at any load is a filter of these spans, so the storage is one row per version
        however many loads the warehouse runs.
        """
        loads = sorted({*self.loads, *(d for done in self._runs.values() for d in done)})
        visit_intervals(self.tables.visit_records, loads).drop("recorded_at").write.mode("overwrite").parquet(
            f"{self._operational}/visits"
        )
        doctor_shift_intervals(self.tables.doctor_shift_records, loads).write.mode("overwrite").parquet(
            f"{self._operational}/doctor_shifts"
        )
        self._write_used_ids()
        self._in_force = self._digests(sorted({*self.loads, *(max(done) for done in self._runs.values() if done)}))

    def _digests(self, loads: Sequence[dt.date]) -> dict[dt.date, str]:
        """A digest of the visits in force at each of ``loads``, in one pass without a shuffle."""
        visits = self.spark.read.parquet(f"{self._operational}/visits")
        row = F.xxhash64(*[c for c in visits.columns if c not in ("valid_from", "valid_to")]).cast("decimal(38,0)")
        totals = visits.agg(*[F.struct(F.count_if(spans_cover(d)), F.sum(F.when(spans_cover(d), row))) for d in loads]).first()
        return {load: f"{count} visits {total}" for load, (count, total) in zip(loads, totals)}

    def _write_used_ids(self) -> None:
        """Spans of loads in which operational records name each dimension id, computed once.

        One pass over each interval table unpivots its reference columns to (dimension, id, span)
        and keeps distinct rows (combined map-side), so every Type 1 step reads a small table
        instead of rescanning the visits.
        """
        parts = []
        for source, flag in (("visits", "used_by_visits"), ("doctor_shifts", "used_by_shifts")):
            refs = [(spec.entity, spec.id_col) for spec in TYPE1_DIMENSIONS.values() if getattr(spec, flag)]
            refs += [("patient", "patient_id")] if source == "visits" else []
            table = self.spark.read.parquet(f"{self._operational}/{source}")
            pairs = F.array(*[F.struct(F.lit(e).alias("entity"), F.col(c).cast("bigint").alias("id")) for e, c in refs])
            parts.append(
                table.select("valid_from", "valid_to", F.explode(pairs).alias("_r")).select(
                    "_r.entity", "_r.id", "valid_from", "valid_to"
                )
            )
        used = parts[0].unionByName(parts[1]).filter(F.col("id").isNotNull()).distinct()
        used.write.mode("overwrite").partitionBy("entity").parquet(f"{self._operational}/used_ids")

    def visit_intervals(self) -> DataFrame:
        self._prepare_operational()
        return self.spark.read.parquet(f"{self._operational}/visits")

    def doctor_shift_intervals(self) -> DataFrame:
        self._prepare_operational()
        return self.spark.read.parquet(f"{self._operational}/doctor_shifts")

    def visits_at(self, load: dt.date) -> DataFrame:
        return in_force(self.visit_intervals(), load).drop("valid_from", "valid_to")

    def doctor_shifts_at(self, load: dt.date) -> DataFrame:
        return in_force(self.doctor_shift_intervals(), load).drop("valid_from", "valid_to")

    def used_ids(self, entity: str, load: dt.date) -> DataFrame:
        """``id`` of each clinic, patient or other ``entity`` that operational records in force at ``load`` still name."""
        self._prepare_operational()
        used = self.spark.read.parquet(f"{self._operational}/used_ids").filter(F.col("entity") == entity)
        return in_force(used, load).select("id")

    def unmatched_ids(self, entity: str, load: dt.date) -> DataFrame:
        """``id`` of each ``entity`` that records in force at ``load`` name but its dimension lacks after that load."""
        known = self.state(f"dim_{entity}s", load)
        known = known.filter(F.col("is_current") == 1) if entity == "patient" else known
        return self.used_ids(entity, load).join(known.select(F.col(f"{entity}_id").alias("id")), "id", "left_anti").distinct()

    def visit_fact_changes(self, loads: Sequence[dt.date]) -> tuple[DataFrame, dict[dt.date, Column]]:
        """``visit_id`` of every stored row of the visit fact, and a mark per load to compare a visit's rows by.

        The highest mark of a visit is odd if the fact held it after that load. So one pass over the
        stored changes tells what the fact held after every load.
        """
        parts = {load: latest[1].parts for load in loads if (latest := self._latest("fact_visits", load))}
        folders = sorted({folder for listed in parts.values() for folder in listed})
        live = (F.col("action") != DELETE).cast("int")
        rows = [self.spark.read.parquet(folder).select("visit_id", F.lit(i).alias("_part"), live.alias("_live")) for i, folder in enumerate(folders)]
        marks = {}
        for load, listed in parts.items():
            place = F.array_position(F.array(*[F.lit(folders.index(folder)) for folder in listed]), F.col("_part"))
            marks[load] = F.when(place > 0, place * 2 + F.col("_live"))
        return reduce(DataFrame.unionByName, rows), marks

    def _naming(self, ids: dict[str, DataFrame], path: str) -> Callable[[DataFrame], tuple[DataFrame, Column]]:
        """Store a few ``ids`` per id column under ``path``; returns what marks the rows that name any of them.

        The planner knows the size of stored ids, so it sends them to the rows instead of shuffling all rows.
        """
        listed = [df.select("id", F.lit(column).alias("named_by")) for column, df in ids.items()]
        if listed:
            reduce(DataFrame.unionByName, listed).distinct().write.mode("overwrite").partitionBy("named_by").parquet(path)

        def mark(rows: DataFrame) -> tuple[DataFrame, Column]:
            named = F.lit(False)
            for column in [c for c in ids if c in rows.columns]:
                stored = self.spark.read.schema("id bigint, named_by string").parquet(path).filter(F.col("named_by") == column)
                rows = rows.join(stored.select(F.col("id").alias(column), F.lit(True).alias(f"_{column}")), column, "left")
                named = named | F.col(f"_{column}").isNotNull()
            return rows, named

        return mark

    # ------------------------------------------------------------------- steps
    def _snapshot(self, table: str, load: dt.date, extract: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
        """The table's snapshot that ``load`` reads, through ``extract`` if given."""
        source = getattr(self.tables, table)
        frame = extract(source) if extract else source
        if not self.between_snapshots:
            return snapshot_on(frame, load)
        if table not in self._snapshots:  # one date per snapshot
            self._snapshots[table] = [r[0] for r in source.select("snapshot_date").distinct().collect() if r[0]]
        latest = max((d for d in self._snapshots[table] if d <= load), default=None)
        return snapshot_on(frame, latest)

    def check_references(self, load: dt.date) -> DataFrame:
        """Operational rows in force at ``load`` that name an unknown id, written to ``<root>/orphans`` and read back.

        Unknown ids are found among the used ones, so the rows only have to be searched for those few.
        """
        parents = {
            "clinic": self._snapshot("clinic_sites", load),
            "patient": self._snapshot("patient_snapshots", load),
            "doctor": self._snapshot("doctor_snapshots", load),
            "procedure": self._snapshot("procedure_catalog", load),
            "shift": self.tables.shift_types,
        }
        path = f"{self.root}/orphans/load_date={load.isoformat()}"
        unknown = {f"{name}_id": self.used_ids(name, load).join(known.select(F.col(f"{name}_id").alias("id")), "id", "left_anti") for name, known in parents.items()}
        mark = self._naming(unknown, f"{self.root}/_unknown/load_date={load.isoformat()}")
        found = []
        for child, id_col, rows in (("visit", "visit_id", self.visits_at(load)), ("shift", "doctors_shift_id", self.doctor_shifts_at(load))):
            references = [name for name in parents if f"{name}_id" in rows.columns]
            rows, named = mark(rows)
            lost = [F.when(F.col(f"_{name}_id"), F.struct(F.lit(name).alias("reference"), F.col(f"{name}_id").alias("missing_id"))) for name in references]
            missing = rows.filter(named).select(F.col(id_col).alias("child_id"), F.explode(F.array_compact(F.array(*lost))).alias("_r"))
            found.append(missing.select(F.lit(child).alias("child"), "child_id", "_r.*"))
        reduce(DataFrame.unionByName, found).write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def _step_dates(self, load: dt.date) -> DataFrame:
        existing = self.state("dim_dates", load)
        wanted = date_dimension(self.spark, *self.calendar)
        added = wanted.join(existing.select("date_key"), "date_key", "left_anti").withColumn("action", F.lit(INSERT))
        kept = existing.withColumn("action", F.lit(UNCHANGED))
        return added.unionByName(kept)

    def _step_type1(self, spec: Type1Dimension, load: dt.date) -> DataFrame:
        extract = self._snapshot(spec.table, load, spec.extract) if spec.dated else spec.extract(getattr(self.tables, spec.table))
        # Extracts keep one row per id (same-key rows are copies), so only emptiness is checked:
        # an empty snapshot fails the step instead of deleting the whole dimension.
        return scd1_merge(
            self.state(spec.step, load),
            extract.select(spec.id_col, *spec.tracked),
            key=spec.id_col,
            tracked=list(spec.tracked),
            key_col=spec.key_col,
            load_date=load,
            high_water=self._hw.get(spec.step, 0),
            used=self.used_ids(spec.entity, load).withColumnRenamed("id", spec.id_col),
            check_duplicates=False,
        )

    def _step_patients(self, load: dt.date) -> DataFrame:
        source = self._snapshot("patient_snapshots", load, extract_patients)
        return scd2_merge(
            self.state("dim_patients", load),
            source,
            key="patient_id",
            tracked=list(PATIENT_TRACKED),
            key_col="patient_key",
            load_date=load,
            high_water=self._hw.get("dim_patients", 0),
            mode=self.patient_mode,
            check_duplicates=False,
        )

    def load_late_patients(self, snapshot_date: dt.date) -> DataFrame:
        """Work a patient snapshot that arrived after later ones into the history; returns the versions it changed.

        The corrected history becomes the patient dimension after the latest load, so its facts are
        out of date until ``repeat_load`` binds them to the right versions.
        """
        load, latest = self._latest("dim_patients")
        late = self._runs.setdefault("late_patients", {})
        after = [d for d in (*self._runs["dim_patients"], *late) if d > snapshot_date]
        changes = splice_snapshot(
            self.state("dim_patients"),
            snapshot_on(extract_patients(self.tables.patient_snapshots), snapshot_date),
            key="patient_id",
            tracked=list(PATIENT_TRACKED),
            key_col="patient_key",
            snapshot_date=snapshot_date,
            next_date=min(after, default=None),
            high_water=self._hw.get("dim_patients", 0),
        )
        name = f"r{time.time_ns()}-{uuid.uuid4().hex[:8]}"
        path = f"{self._path('dim_patients')}/load_date={load.isoformat()}/run={name}"
        changes.write.parquet(path)
        written = self.spark.read.parquet(path)
        rows, top = written.agg(F.count_if(F.col("action") != DELETE), F.max("patient_key")).first()
        self._record_high_water("dim_patients", load, top)
        run = Run(name, (path,), latest.inputs, rows)
        self._publish([("dim_patients", load, run), ("late_patients", snapshot_date, run)])
        self._log_many([("dim_patients", f"late snapshot of {snapshot_date} loaded")])
        return written.filter(F.col("action") != UNCHANGED)

    def visit_lookup(self, load: dt.date, visits: DataFrame | None = None, made_from: dict[str, str] | None = None) -> DataFrame:
        """Visits in force at ``load``, all or only the given ``visits``, resolved to the dimension keys after that load.

        Inner joins drop a visit that misses any dimension (a null doctor included). The patient
        is bound to its current version. Dimensions come from written snapshots, so the planner
        knows their sizes and broadcasts the small ones. ``made_from`` names the folders of other
        dimensions to use, such as those that an earlier fact was made from.
        """
        visits = self.visits_at(load) if visits is None else visits
        dimensions = {name: self._assemble([made_from[name]]) if made_from else self.state(name, load) for name in STEP_DIMENSIONS["fact_visits"]}
        clinics = dimensions["dim_clinics"].select("clinic_id", "clinic_key")
        doctors = dimensions["dim_doctors"].select("doctor_id", "doctor_key")
        procedures = dimensions["dim_procedures"].select("procedure_id", "procedure_key")
        patients = (
            dimensions["dim_patients"]
            .filter(F.col("is_current") == 1)
            .select("patient_id", "patient_key", F.col("start_date").alias("patient_version_start"))
        )
        # Patients are many, so visits are shuffled to them: first, with no more columns than the fact needs.
        needed = visits.select("visit_id", date_key("visit_ts").alias("date_key"), "clinic_id", "patient_id", "doctor_id", "procedure_id", "charge")
        return (
            needed.join(patients, "patient_id")
            .join(clinics, "clinic_id")
            .join(doctors, "doctor_id")
            .join(procedures, "procedure_id")
            .select(
                F.lit(load).alias("load_date"),
                "visit_id",
                "date_key",
                "clinic_id",
                "patient_id",
                "patient_version_start",
                "doctor_id",
                "procedure_id",
                F.col("charge").cast("decimal(19,4)").alias("charge"),
                "clinic_key",
                "patient_key",
                "doctor_key",
                "procedure_key",
            )
        )

    def shift_lookup(self, load: dt.date) -> DataFrame:
        """Doctor shifts in force at ``load`` resolved to dimension keys, date key and hours."""
        shifts = self.doctor_shifts_at(load)
        kinds = extract_shifts(self.tables.shift_types).select("shift_id", "hours_worked")
        clinics = self.state("dim_clinics", load).select("clinic_id", "clinic_key")
        doctors = self.state("dim_doctors", load).select("doctor_id", "doctor_key")
        shift_dim = self.state("dim_shifts", load).select("shift_id", "shift_key")
        return (
            shifts.join(kinds, "shift_id")
            .join(clinics, "clinic_id")
            .join(shift_dim, "shift_id")
            .join(doctors, "doctor_id")
            .select(
                F.lit(load).alias("load_date"),
                "doctors_shift_id",
                date_key("shift_date").alias("shift_date_key"),
                "clinic_id",
                "shift_id",
                "doctor_id",
                "hours_worked",
                "clinic_key",
                "shift_key",
                "doctor_key",
            )
        )

    def _keys(self, dimension: str, folder: str | None, load: dt.date) -> DataFrame:
        """``id`` and ``key`` of a dimension's current rows, from one of its folders or after ``load``."""
        rows = self._assemble([folder]) if folder else self.state(dimension, load)
        if dimension == "dim_patients":
            rows = rows.filter(F.col("is_current") == 1)
        id_col = STEP_DIMENSIONS["fact_visits"][dimension]
        return rows.select(F.col(id_col).alias("id"), F.col(id_col.replace("_id", "_key")).alias("key"))

    def _touched_visits(self, since: dt.date, before: Run, load: dt.date, run: str) -> DataFrame:
        """The visits that can differ between the fact after run ``before`` of load ``since`` and after ``load``, with their spans.

        Those in force at only one of the two loads, and those naming an id whose dimension key came,
        went or changed. Both show in the row itself, so the visits are read once and not shuffled.
        """
        moved = {}
        for dimension, id_col in STEP_DIMENSIONS["fact_visits"].items():
            folder = before.inputs[dimension]
            if folder != self._latest(dimension, load)[1].parts[-1]:
                old, new = self._keys(dimension, folder, load), self._keys(dimension, None, load)
                moved[id_col] = old.join(new, ["id", "key"], "left_anti").unionByName(new.join(old, ["id", "key"], "left_anti"))
        spans = self.visit_intervals()
        rows, named = self._naming(moved, f"{self.root}/_moved/load_date={load.isoformat()}/run={run}")(spans)
        return rows.filter((spans_cover(since) != spans_cover(load)) | (spans_cover(load) & named)).select(spans.columns)

    def _step_fact_visits(self, load: dt.date, run: str) -> tuple[DataFrame, tuple[str, ...]]:
        """The visit fact's change set and the parts it goes on top of, none if it is complete.

        As long as the visits behind the stored fact are still the same, only those touched since
        are looked up and compared. What the fact holds of them follows from their earlier versions
        and the dimensions it was made from, so the fact itself, by far the larger, isn't searched for
        them. Otherwise the whole fact is compared, since any of it may be wrong.
        """
        fact, touched, base = self.state("fact_visits", load), None, ()
        latest = self._latest("fact_visits", load)
        self._prepare_operational()
        if latest and len(latest[1].parts) < MOST_PARTS:
            since, before = latest
            base = before.parts
            if before.inputs["visits in force"] == self._in_force.get(since):
                path = f"{self.root}/_touched/load_date={load.isoformat()}/run={run}"
                self._touched_visits(since, before, load, run).write.parquet(path)
                spans = self.spark.read.schema(self.visit_intervals().schema).parquet(path)
                touched = in_force(spans, load).drop("valid_from", "valid_to")
                fact = self.visit_lookup(since, in_force(spans, since), before.inputs)
        changes = fact_merge(
            fact,
            self.visit_lookup(load, touched),
            match_keys=FACT_VISIT_KEYS,
            compared=["date_key", "charge"],
            payload=FACT_VISIT_PAYLOAD,
            load_date=load,
        )
        changes = changes.withColumn("_written", F.lit(time.time_ns()))
        return (changes.filter(F.col("action") != UNCHANGED) if base else changes), base

    def _step_fact_shifts(self, load: dt.date) -> DataFrame:
        return fact_merge(
            self.state("fact_doctor_shifts", load),
            self.shift_lookup(load),
            match_keys=FACT_SHIFT_KEYS,
            compared=["shift_date_key", "hours_worked"],
            payload=FACT_SHIFT_PAYLOAD,
            load_date=load,
        )

    # --------------------------------------------------------------------- log
    def _log_many(self, entries: list[tuple[str, str]]) -> None:
        """Append one audit-log row per (step, message); ids continue after the operational log's largest."""
        with self._append_lock:
            if self._next_log_id is None:
                top = self.tables.etl_log.agg(F.max("log_id")).first()[0]
                self._next_log_id = int(top or 0) + 1
            now = dt.datetime.now()
            rows = [(self._next_log_id + i, now, step, message[:2000]) for i, (step, message) in enumerate(entries)]
            self.spark.createDataFrame(rows, LOG_SCHEMA).write.mode("append").parquet(f"{self.root}/etl_log")
            self._next_log_id += len(rows)

    def log(self) -> DataFrame:
        """The audit log: the operational log's rows followed by this warehouse's appended rows."""
        return self.tables.etl_log.unionByName(self.spark.read.parquet(f"{self.root}/etl_log"))

    # --------------------------------------------------------------------- run
    def _inputs(self, step: str, load: dt.date) -> dict[str, str]:
        """What a step reads now: a fingerprint of each source table and the newest folder of each dimension."""
        read = {table: self.tables.fingerprint(table) for table in STEP_TABLES[step]}
        if step == "dim_dates":
            read["calendar"] = f"{self.calendar[0]} to {self.calendar[1]}"
        for dimension in STEP_DIMENSIONS.get(step, ()):
            latest = self._latest(dimension, load)
            read[dimension] = latest[1].parts[-1] if latest else ""
        return read

    def outdated(self, load: dt.date) -> list[str]:
        """Steps whose source tables or dimensions changed since ``load`` ran, or that never ran for it."""
        runs = {step: self._runs.get(step, {}).get(load) for step in STEPS}
        return [step for step, run in runs.items() if run is None or any(run.inputs.get(k) != v for k, v in self._inputs(step, load).items())]

    def repeat_load(self, load: dt.date) -> list[tuple]:
        """Run the steps of ``load`` that are out of date and return their status rows.

        Facts are looked at once the dimensions are done, so a dimension that ran without a change
        starts none. Every table ends as if all steps had run.
        """
        rows = self._run_phase([step for step in PHASES[0] if step in self.outdated(load)], load)
        if any(row[2] != 1 for row in rows):
            return rows
        return rows + self._run_facts([step for step in PHASES[1] if step in self.outdated(load)], load)

    def repeat_report(self, load: dt.date) -> DataFrame:
        """Repeat a load and return one row per step: whether it ``ran`` and what it changed.

        The steps known to be out of date beforehand are logged as a warning; facts may join them
        when a dimension changes.
        """
        if stale := self.outdated(load):
            logging.getLogger(__name__).warning("the warehouse is out of date until %s is repeated: %s", load, ", ".join(stale))
        ran = {row[1]: row for row in self.repeat_load(load)}
        if failed := [step for step, row in ran.items() if row[2] != 1]:
            raise RuntimeError(f"repeating {load} failed at {', '.join(failed)}; see its log")
        rows = [(step, step in ran, *(ran[step][3:6] if step in ran else (0, 0, 0))) for step in STEPS]
        return self.spark.createDataFrame(rows, "step string, ran boolean, inserted bigint, updated bigint, deleted bigint")

    def _run_step(self, step: str, load: dt.date) -> tuple[tuple, Run]:
        """Write the step's change set; returns its status row and the run that is current from now on."""
        name = f"r{time.time_ns()}-{uuid.uuid4().hex[:8]}"  # sorts by time
        inputs, base = self._inputs(step, load), ()
        if step == "dim_dates":
            changes = self._step_dates(load)
        elif step in TYPE1_DIMENSIONS:
            changes = self._step_type1(TYPE1_DIMENSIONS[step], load)
        elif step == "dim_patients":
            changes = self._step_patients(load)
        elif step == "fact_visits":
            changes, base = self._step_fact_visits(load, name)
            inputs["visits in force"] = self._in_force.get(load, "")
        elif step == "fact_doctor_shifts":
            changes = self._step_fact_shifts(load)
        else:
            raise ValueError(f"unknown step {step!r}")
        key_col = TYPE1_DIMENSIONS[step].key_col if step in TYPE1_DIMENSIONS else "patient_key"
        keyed = step in TYPE1_DIMENSIONS or step == "dim_patients"
        # Counts per action and the largest key are gathered while the change set is written.
        observation = Observation(f"{step}-{load.isoformat()}")
        action = F.col("action")
        changes = changes.observe(
            observation,
            F.count_if(action == INSERT).alias("inserted"),
            F.count_if((action == UPDATE) | (action == CLOSE)).alias("updated"),
            F.count_if(action == DELETE).alias("deleted"),
            F.count_if((action == UNCHANGED) | (action == KEPT)).alias("unchanged"),
            (F.max(key_col) if keyed else F.lit(None).cast("bigint")).alias("top"),
        )
        path = f"{self._path(step)}/load_date={load.isoformat()}/run={name}"
        changes.drop("load_date").write.parquet(path)
        m = observation.get
        if keyed:
            self._record_high_water(step, load, m["top"])
        latest = self._latest(step, load)
        unchanged = latest[1].rows - m["updated"] - m["deleted"] if base else m["unchanged"]
        run = Run(name, (*base, path), inputs, m["inserted"] + m["updated"] + unchanged)
        if latest and latest[0] == load and not (m["inserted"] or m["updated"] or m["deleted"]):
            # Nothing changed, so the earlier change set stays; only what it was checked against is new.
            run = Run(latest[1].name, latest[1].parts, inputs, latest[1].rows)
        return (load, step, 1, m["inserted"], m["updated"], m["deleted"], unchanged), run

    def _run_caught(self, step: str, load: dt.date) -> tuple[tuple, Run | None, str]:
        try:
            return *self._run_step(step, load), SUCCESS_MESSAGES[step]
        except Exception as exc:
            return (load, step, -1, 0, 0, 0, 0), None, f"error: {type(exc).__name__}: {exc}"

    def run_load(self, load: dt.date, steps: Sequence[str] = STEPS) -> list[tuple]:
        """Run one load: the calendar and dimensions together, then both facts together."""
        rows = self._run_phase([s for s in PHASES[0] if s in steps], load)
        facts = [s for s in PHASES[1] if s in steps]
        return rows + self._run_facts(facts, load) if all(r[2] == 1 for r in rows) else rows

    def _run_facts(self, facts: Sequence[str], load: dt.date) -> list[tuple]:
        if facts:
            self.check_references(load)
        return self._run_phase(facts, load)

    def _run_phase(self, phase: Sequence[str], load: dt.date) -> list[tuple]:
        """Run independent steps from parallel threads, so their Spark jobs share the cluster.

        Only the steps before the first failing one are published; that one is logged with status
        -1, and the later ones count as not run.
        """
        if not phase:
            return []
        for table in SOURCE_TABLES:  # once, before the threads ask for them
            self.tables.fingerprint(table)
        with ThreadPoolExecutor(max_workers=len(phase)) as pool:
            outcomes = list(pool.map(lambda step: self._run_caught(step, load), phase))
        good = list(takewhile(lambda outcome: outcome[0][2] == 1, outcomes))
        self._publish([(row[1], load, run) for row, run, _ in good if run])
        reached = outcomes[: len(good) + 1]
        self._log_many([(row[1], message) for row, _, message in reached])
        return [row for row, _, _ in reached]

    def run(self, steps: Sequence[str] = STEPS, loads: Sequence[dt.date] | None = None) -> DataFrame:
        """Run every load in date order; returns one status row per load and step.

        Dimensions run load after load. A load's facts start once its dimensions succeeded and
        overlap the next load's dimensions, which never read facts; facts run one load at a time
        on a single worker, so each fact sync sees the previous load's fact.
        """
        dims = [s for s in PHASES[0] if s in steps]
        facts = [s for s in PHASES[1] if s in steps]
        rows, pending = [], []
        with ThreadPoolExecutor(max_workers=1) as fact_worker:
            for load in sorted(loads or self.loads):
                dim_rows = self._run_phase(dims, load)
                rows.extend(dim_rows)
                if facts and all(r[2] == 1 for r in dim_rows):
                    pending.append(fact_worker.submit(self._run_facts, facts, load))
            for future in pending:
                rows.extend(future.result())
        order = {step: i for i, step in enumerate(STEPS)}
        rows.sort(key=lambda r: (r[0], order[r[1]]))
        return self.spark.createDataFrame(rows, STATUS_SCHEMA)
