"""Named jobs over a folder of operational tables: each takes ``(spark, root)`` and returns a DataFrame.

``root`` holds one Parquet dataset per operational table. Jobs that keep state (the warehouse,
staging, the split patient files, exported reports) write it to a fresh folder under the
session's ``spark.checkpoint.dir`` and return what they computed or read back.
"""

from __future__ import annotations

import datetime as dt
import logging
import secrets
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starward.plans import audit, drops, extracts, load, operational, reports
from starward.plans.schedule import LAST_LOAD, LOAD_DATES, NIGHTS
from starward.plans.warehouse import SOURCE_TABLES, STATUS_SCHEMA, TYPE1_DIMENSIONS, Warehouse
from starward.session import ensure_checkpoint_dir, scratch_path, stored
from starward.sources import Tables


def _tables(spark: SparkSession, root: str) -> Tables:
    ensure_checkpoint_dir(spark)
    return Tables(spark, root)


#: Warehouses refreshed in this application, by (application id, input folder, Type 2 mode).
_REFRESHED: dict[tuple[str, str, str], Warehouse] = {}


def _refuse_failures(status: DataFrame) -> None:
    failed = [f"{r['load_date']} {r['step']}" for r in status.filter("status != 1").collect()]
    if failed:
        raise RuntimeError(f"the warehouse refresh failed at {', '.join(failed)}; see its log")


def _register(wh: Warehouse, status: DataFrame) -> Warehouse:
    """Let later reports read a warehouse, if every step of its refresh succeeded; otherwise fail."""
    _refuse_failures(status)
    _REFRESHED[(wh.spark.sparkContext.applicationId, wh.tables.root.rstrip("/"), wh.patient_mode)] = wh
    return wh


def current_warehouse(spark: SparkSession, root: str, patient_mode: str = "current") -> Warehouse:
    """A warehouse refreshed over every load from the tables under ``root``, as they are now.

    Reports read the warehouse a refresh wrote, so within one application a completed refresh of
    the same input folder is reused, unless a table has changed since. ``warehouse_refresh`` always
    builds a new one.
    """
    tables = _tables(spark, root)
    wh = _REFRESHED.get((spark.sparkContext.applicationId, root.rstrip("/"), patient_mode))
    if wh and all(tables.fingerprint(table) == wh.tables.fingerprint(table) for table in SOURCE_TABLES):
        return wh
    wh = Warehouse(spark, tables, scratch_path(spark, "warehouse"), patient_mode=patient_mode)
    return _register(wh, wh.run())


def use_warehouse(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """Keep a lasting warehouse in ``folder`` and let all reports on ``root`` read it; returns what ran.

    The first call builds it. A later one runs missing loads and repeats those steps of the last
    load whose source tables or dimensions have changed.
    """
    wh = Warehouse(spark, _tables(spark, root), folder, resume=True)
    missing = [load for load in wh.loads if not wh.has_loaded(load)]
    status = wh.run(loads=missing) if missing else spark.createDataFrame(wh.repeat_load(wh.loads[-1]), STATUS_SCHEMA)
    _register(wh, status)
    return status


# --------------------------------------------------------------------------- extracts
def extract_patients(spark, root):
    return extracts.extract_patients(_tables(spark, root).patient_snapshots)


def extract_doctors(spark, root):
    return extracts.extract_doctors(_tables(spark, root).doctor_snapshots)


def extract_clinics(spark, root):
    return extracts.extract_clinics(_tables(spark, root).clinic_sites)


def extract_procedures(spark, root):
    return extracts.extract_procedures(_tables(spark, root).procedure_catalog)


def extract_shifts(spark, root):
    return extracts.extract_shifts(_tables(spark, root).shift_types)


# ----------------------------------------------------------------------- operational
def visit_records_as_of(spark, root):
    return operational.visits_as_of(_tables(spark, root).visit_records, LOAD_DATES).drop("is_void")


def doctor_shifts_as_of(spark, root):
    return operational.doctor_shifts_as_of(_tables(spark, root).doctor_shift_records, LOAD_DATES)


def foreign_key_check(spark, root):
    return operational.foreign_key_check(_tables(spark, root), LAST_LOAD)


def primary_key_check(spark, root):
    return operational.primary_key_check(_tables(spark, root))


def column_constraint_check(spark, root):
    return operational.column_constraint_check(_tables(spark, root))


def allowed_value_check(spark, root, rules: Sequence[operational.AllowedValues] = operational.VALUE_RULES, out: str | None = None):
    """Values that a column's declared list rules out; the rows go to ``out``, by default a new folder."""
    tables = _tables(spark, root)
    frames = {rule.table: None for rule in rules}
    for name in frames:
        stored = name.startswith(("dim_", "fact_"))
        frames[name] = current_warehouse(spark, root).state(name, LAST_LOAD) if stored else getattr(tables, name)
    return operational.allowed_value_check(frames, rules, out or scratch_path(spark, "disallowed"))


def column_dependency_profile(spark, root):
    return operational.column_dependency_profile(_tables(spark, root))


def charge_posting_ledger(spark, root):
    return operational.charge_posting_ledger(_tables(spark, root).visit_records)


def visit_corrections_report(spark, root):
    return operational.visit_corrections_report(_tables(spark, root).visit_records)


def double_booked_shifts(spark, root):
    return operational.double_booked_shifts(_tables(spark, root), LAST_LOAD)


def doctor_shift_coverage(spark, root):
    return operational.doctor_shift_coverage(_tables(spark, root), LAST_LOAD)


def snapshot_diff(spark, root):
    return operational.snapshot_diff(_tables(spark, root))


def snapshot_changes(spark, root):
    return operational.snapshot_changes(_tables(spark, root))


def procedure_price_history(spark, root):
    return operational.procedure_price_history(_tables(spark, root).procedure_catalog)


def duplicate_patient_match(spark, root):
    return operational.duplicate_patient_match(_tables(spark, root).patient_snapshots, LAST_LOAD)


def duplicate_patient_merge(spark, root, out: str | None = None):
    """Merge patients registered under several ids; the merged tables go to ``out``, by default a new folder."""
    return operational.merge_duplicate_patients(_tables(spark, root), out or scratch_path(spark, "merged_patients"))


# ------------------------------------------------------------------------- dimensions
_TYPE1_COLUMNS = {
    "dim_clinics": ["load_date", "clinic_id", "action", "clinic_name", "city", "state", "zip", "clinic_key"],
    "dim_doctors": ["load_date", "doctor_id", "action", "full_name", "email_address", "city", "state", "zip", "doctor_key"],
    "dim_procedures": [
        "load_date", "procedure_id", "action", "procedure_name", "procedure_desc", "charge", "procedure_key",
    ],
    "dim_shifts": ["load_date", "shift_id", "action", "start_s", "end_s", "shift_key"],
}
_PATIENT_COLUMNS = ["patient_id", "start_date", "end_date", "is_current", "full_name", "city", "state", "zip_code", "patient_key"]


def _type1(spark, root, step):
    wh = current_warehouse(spark, root)
    cols = _TYPE1_COLUMNS[step]
    key_col = cols[-1]
    live = F.col("action") != "delete"
    return wh.changes(step).select(*cols[:-1], F.when(live, F.col(key_col)).alias(key_col))


def scd1_clinics(spark, root):
    return _type1(spark, root, "dim_clinics")


def scd1_doctors(spark, root):
    return _type1(spark, root, "dim_doctors")


def scd1_procedures(spark, root):
    return _type1(spark, root, "dim_procedures")


def scd1_shifts(spark, root):
    return _type1(spark, root, "dim_shifts")


def scd2_patients(spark, root):
    wh = current_warehouse(spark, root)
    return wh.state("dim_patients", LAST_LOAD).select(*_PATIENT_COLUMNS)


def scd2_patients_reference_mode(spark, root):
    wh = current_warehouse(spark, root, patient_mode="reference")
    return wh.state("dim_patients", LAST_LOAD).select(*_PATIENT_COLUMNS)


def current_patients(spark, root):
    wh = current_warehouse(spark, root)
    return (
        wh.state("dim_patients", LAST_LOAD)
        .filter(F.col("is_current") == 1)
        .select("patient_id", "start_date", "full_name", "city", "state", "zip_code", "patient_key")
    )


def surrogate_keys(spark, root):
    wh = current_warehouse(spark, root)
    parts = []
    for step, spec in TYPE1_DIMENSIONS.items():
        parts.append(
            wh.changes(step)
            .filter(F.col("action") == "insert")
            .select(
                F.lit(spec.entity).alias("dimension"),
                F.col(spec.id_col).alias("natural_id"),
                F.col("load_date").alias("assigned_on"),
                F.col(spec.key_col).alias("surrogate_key"),
            )
        )
    parts.append(
        wh.changes("dim_patients")
        .filter(F.col("action") == "insert")
        .select(
            F.lit("patient").alias("dimension"),
            F.col("patient_id").alias("natural_id"),
            F.col("load_date").alias("assigned_on"),
            F.col("patient_key").alias("surrogate_key"),
        )
    )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dimension_delete_guard(spark, root):
    steps = ["dim_clinics", "dim_doctors", "dim_procedures"]
    wh = current_warehouse(spark, root)
    out = None
    for step in steps:
        spec = TYPE1_DIMENSIONS[step]
        kept = wh.changes(step).filter(F.col("action") == "kept").select("load_date", F.col(spec.id_col).alias("natural_id"))
        part = kept
        part = part.join(_use_counts(kept, wh.visit_intervals(), spec.id_col, "visit_uses"), ["load_date", "natural_id"], "left")
        if spec.used_by_shifts:
            part = part.join(
                _use_counts(kept, wh.doctor_shift_intervals(), spec.id_col, "shift_uses"), ["load_date", "natural_id"], "left"
            )
        else:
            part = part.withColumn("shift_uses", F.lit(0))
        part = part.select(
            "load_date",
            F.lit(spec.entity).alias("dimension"),
            "natural_id",
            F.coalesce("visit_uses", F.lit(0)).cast("bigint").alias("visit_uses"),
            F.coalesce("shift_uses", F.lit(0)).cast("bigint").alias("shift_uses"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def _use_counts(kept: DataFrame, intervals: DataFrame, id_col: str, name: str) -> DataFrame:
    """Rows in force at each kept row's load that name its id: an equi-join on the id, then the span test."""
    refs = intervals.select(F.col(id_col).alias("natural_id"), "valid_from", "valid_to")
    joined = kept.join(refs, "natural_id").filter(
        (F.col("valid_from") <= F.col("load_date")) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("load_date")))
    )
    return joined.groupBy("load_date", "natural_id").agg(F.count(F.lit(1)).alias(name))


def patient_moves(spark, root):
    wh = current_warehouse(spark, root)
    return reports.patient_moves(wh.state("dim_patients", LAST_LOAD))


# ------------------------------------------------------------------------------ facts
def fact_visits_lookup(spark, root):
    wh = current_warehouse(spark, root)
    return wh.changes("fact_visits").filter(F.col("action") != "delete").select(
        "load_date", "visit_id", "date_key", "clinic_id", "patient_id", "patient_version_start", "doctor_id",
        "procedure_id", "charge", "clinic_key", "patient_key", "doctor_key", "procedure_key",
    )


def fact_doctor_shifts_lookup(spark, root):
    wh = current_warehouse(spark, root)
    return wh.changes("fact_doctor_shifts").filter(F.col("action") != "delete").select(
        "load_date", "doctors_shift_id", "shift_date_key", "clinic_id", "shift_id", "doctor_id", "hours_worked",
        "clinic_key", "shift_key", "doctor_key",
    )


def fact_visits_sync(spark, root):
    wh = current_warehouse(spark, root)
    return wh.changes("fact_visits").select(
        "load_date", "visit_id", "action", "date_key", "clinic_id", "patient_id", "patient_version_start",
        "doctor_id", "procedure_id", "charge",
    )


def fact_doctor_shifts_sync(spark, root):
    wh = current_warehouse(spark, root)
    return wh.changes("fact_doctor_shifts").select(
        "load_date", "doctors_shift_id", "action", "shift_date_key", "clinic_id", "shift_id", "doctor_id", "hours_worked",
    )


def warehouse_refresh(spark, root):
    """Build a new warehouse over all loads; returns one status row per load and step."""
    wh = Warehouse(spark, _tables(spark, root), scratch_path(spark, "warehouse"))
    status = wh.run()
    _register(wh, status)
    return status


def warehouse_rerun(spark, root):
    wh = current_warehouse(spark, root)
    return spark.createDataFrame(wh.run_load(LAST_LOAD), STATUS_SCHEMA)


def nightly_refresh(spark, root, nights: Sequence[dt.date] = NIGHTS):
    """Continue a stored warehouse night by night; returns the rows each night changed."""
    tables, folder = _tables(spark, root), scratch_path(spark, "nightly")
    _refuse_failures(Warehouse(spark, tables, folder, loads=[d for d in LOAD_DATES if d < nights[0]]).run())
    nightly = Warehouse(spark, tables, folder, loads=nights, resume=True, between_snapshots=True)
    _refuse_failures(nightly.run())
    return reports.changed_rows(nightly, nights)


def late_snapshot_load(spark, root, late: dt.date = LOAD_DATES[1]):
    """Load the patient snapshot of ``late`` after all others; returns the versions it changed in the history."""
    wh = Warehouse(spark, _tables(spark, root), scratch_path(spark, "late_snapshot"), loads=[d for d in LOAD_DATES if d != late])
    _refuse_failures(wh.run(steps=["dim_patients"]))
    changes = wh.load_late_patients(late)
    action = F.when(F.col("action") == "close", "update").otherwise(F.col("action"))
    return changes.select("patient_id", "start_date", action.alias("action"), *_PATIENT_COLUMNS[2:-1])


# ---------------------------------------------------------------------------- reports
def warehouse_snapshot_at(spark, root, load_date: dt.date = LOAD_DATES[2]):
    """Every dimension and fact row as it stood after one load."""
    return reports.warehouse_snapshot_at(current_warehouse(spark, root), load_date)


def report_restatement(spark, root):
    """Clinic months that a later load changed after they had been reported."""
    return reports.report_restatement(current_warehouse(spark, root))


def warehouse_reconciliation(spark, root):
    """Operational visits against the visit fact at each load, with the reasons for what is left out."""
    return reports.warehouse_reconciliation(current_warehouse(spark, root))


def date_dimension(spark, root):
    """The warehouse's calendar: one row per day with its labels and month and year ids.

    Dates of visits and shifts that it lacks are reported in the log.
    """
    tables = _tables(spark, root)
    calendar = current_warehouse(spark, root).state("dim_dates", LAST_LOAD)
    for days in operational.uncovered_dates(tables, calendar).collect():  # one row per table
        logging.getLogger(__name__).warning("%s: %d dates outside the calendar, %s to %s", *days)
    return calendar


def rpt_patient_visits(spark, root):
    return reports.rpt_patient_visits(current_warehouse(spark, root), LAST_LOAD)


def rpt_doctor_shifts(spark, root):
    return reports.rpt_doctor_shifts(current_warehouse(spark, root), LAST_LOAD)


def clinic_reports_export(spark, root, out: str | None = None, run_date: dt.date | None = None):
    """Export both reports under ``out`` (by default a new folder), in a folder named by ``run_date`` (today)."""
    wh = current_warehouse(spark, root)
    folder = reports.export_reports(
        {
            "patient_visits": reports.rpt_patient_visits(wh, LAST_LOAD),
            "doctor_shifts": reports.rpt_doctor_shifts(wh, LAST_LOAD),
        },
        out or scratch_path(spark, "reports"),
        run_date or dt.date.today(),
    )
    counts = [
        (name, spark.read.option("header", True).csv(f"{folder}/{name}").count()) for name in ("patient_visits", "doctor_shifts")
    ]
    return spark.createDataFrame(counts, "report string, rows bigint")


def deidentified_visit_export(spark, root, out: str | None = None, secret: str | None = None):
    """Export the visits without identifying patients to ``out``, by default a new folder, and read them back.

    Give the same ``secret`` again to keep patient codes comparable between exports; by default it is
    made up and forgotten.
    """
    visits = reports.deidentified_visits(current_warehouse(spark, root), LAST_LOAD, secret or secrets.token_hex(32))
    out = out or scratch_path(spark, "deidentified")
    visits.write.mode("overwrite").parquet(out)
    return spark.read.schema(visits.schema).parquet(out)


def daily_clinic_revenue(spark, root):
    return reports.daily_clinic_revenue(reports.visit_measures(current_warehouse(spark, root), LAST_LOAD))


def monthly_procedure_mix(spark, root):
    return reports.monthly_procedure_mix(reports.visit_measures(current_warehouse(spark, root), LAST_LOAD))


def doctor_hours_by_month(spark, root):
    return reports.doctor_hours_by_month(rpt_doctor_shifts(spark, root))


def top_procedures_by_charge(spark, root):
    return reports.top_procedures_by_charge(reports.visit_measures(current_warehouse(spark, root), LAST_LOAD))


def patient_visit_history(spark, root):
    return reports.patient_visit_history(reports.visit_measures(current_warehouse(spark, root), LAST_LOAD))


def charge_vs_list_price(spark, root):
    return reports.charge_vs_list_price(current_warehouse(spark, root), LAST_LOAD)


def doctor_utilization(spark, root):
    wh = current_warehouse(spark, root)
    return reports.doctor_utilization(
        reports.visit_measures(wh, LAST_LOAD), reports.doctor_hours_by_month(reports.rpt_doctor_shifts(wh, LAST_LOAD))
    )


def returning_patient_rate(spark, root):
    return reports.returning_patient_rate(reports.visit_measures(current_warehouse(spark, root), LAST_LOAD))


def approx_distinct_patients(spark, root):
    return reports.approx_distinct_patients(reports.visit_measures(current_warehouse(spark, root), LAST_LOAD))


def approx_charge_quantiles(spark, root):
    return reports.approx_charge_quantiles(reports.visit_measures(current_warehouse(spark, root), LAST_LOAD))


def visits_without_shift(spark, root):
    return reports.visits_without_shift(current_warehouse(spark, root), LAST_LOAD)


# ------------------------------------------------------------------------------ audit
def etl_dashboard_log(spark, root):
    return audit.etl_dashboard_log(_tables(spark, root).etl_log)


def run_status(spark, root):
    return audit.run_status(_tables(spark, root).etl_log)


def etl_failure_summary(spark, root):
    return audit.etl_failure_summary(_tables(spark, root).etl_log)


# ------------------------------------------------------------------------------ drops
def _checked_visits(tables: Tables) -> DataFrame:
    return drops.visit_line_check(drops.visit_line_parse(tables.drop_files, tables.visit_lines))


def _validated_patients(tables: Tables) -> DataFrame:
    return drops.patient_drop_validation(drops.patient_line_parse(tables.drop_files, tables.patient_lines))


def drop_file_catalog(spark, root):
    return drops.drop_file_catalog(_tables(spark, root))


def visit_line_parse(spark, root):
    t = _tables(spark, root)
    return drops.visit_line_parse(t.drop_files, t.visit_lines).drop("file_path")


def visit_line_quarantine(spark, root):
    return drops.visit_line_quarantine(_checked_visits(_tables(spark, root)))


def visit_drop_merge(spark, root):
    return drops.visit_drop_merge(_checked_visits(_tables(spark, root)))


def staging_load(spark, root):
    t = _tables(spark, root)
    parsed = drops.visit_line_parse(t.drop_files, t.visit_lines)
    return load.stage_visit_lines(parsed, scratch_path(spark, "staging"))


def visits_sort(spark, root):
    return drops.visits_sort(visit_drop_merge(spark, root))


def visit_drop_orphans(spark, root):
    t = _tables(spark, root)
    return drops.visit_drop_orphans(drops.visit_drop_merge(_checked_visits(t)), t)


def patient_line_parse(spark, root):
    t = _tables(spark, root)
    return drops.patient_line_parse(t.drop_files, t.patient_lines)


def email_validate(spark, root):
    t = _tables(spark, root)
    return drops.email_validate(drops.patient_line_parse(t.drop_files, t.patient_lines))


def patient_drop_validation(spark, root):
    validated = _validated_patients(_tables(spark, root))
    return load.split_patient_files(validated, scratch_path(spark, "patient_files"))


def validation_counts(spark, root):
    return drops.validation_counts(_validated_patients(_tables(spark, root)))


def strict_convert_patients(spark, root):
    return drops.strict_convert_patients(_validated_patients(_tables(spark, root)))


def patients_append(spark, root, out: str | None = None):
    """Append the new patients to the tables under ``out``, by default a new folder."""
    t = _tables(spark, root)
    validated = _validated_patients(t).checkpoint(eager=True)
    dates = validated.select("business_date").distinct()
    out = out or scratch_path(spark, "patients")
    return load.append_patients(validated, drops.strict_convert_patients(validated), t.patient_snapshots, dates, out).drop("business_date")


def visits_append(spark, root, out: str | None = None):
    """Append the drop visits that name known ids to the tables under ``out``, by default a new folder."""
    t = _tables(spark, root)
    dates = drops.drop_layouts(t.drop_files).select("business_date").distinct()
    checked = stored(drops.with_missing(drops.visit_drop_merge(_checked_visits(t)), t), "checked-visits")
    return load.append_checked_visits(checked, t.visit_records, dates, out or scratch_path(spark, "visits"))


def visit_report_at_visit(spark, root, out: str | None = None):
    """The appended drop visits with patient, doctor, clinic and procedure as they were on the day."""
    return drops.visit_report_at_visit(visits_append(spark, root, out), _tables(spark, root))


def orphan_visit_release(spark, root, out: str | None = None):
    """Append visits held back for an unknown id once a load knows all their ids."""
    t = _tables(spark, root)
    return load.release_held_visits(drops.visit_drop_merge(_checked_visits(t)), t, LOAD_DATES, out or scratch_path(spark, "visits"))


def quarantine_recovery(spark, root):
    """Visit lines that were quarantined until a later delivery of their file fixed them."""
    return load.recover_quarantined(_tables(spark, root), scratch_path(spark, "recovery"))


def daily_file_load(spark, root):
    return load.daily_file_load(_tables(spark, root), scratch_path(spark, "daily_load"))


def end_to_end_daily_run(spark, root):
    return load.end_to_end_daily_run(_tables(spark, root), scratch_path(spark, "end_to_end"))


def drop_gap_report(spark, root):
    return drops.drop_gap_report(_tables(spark, root).drop_files)


def redelivery_check(spark, root):
    return drops.redelivery_check(_tables(spark, root))


def reject_reason_summary(spark, root):
    return drops.reject_reason_summary(visit_line_quarantine(spark, root))


def unusual_reject_days(spark, root, out: str | None = None):
    """Days with far more rejected lines than a site's earlier ones; counts are kept under ``out``, by default a new folder."""
    t = _tables(spark, root)
    return load.flag_reject_days(_checked_visits(t), _validated_patients(t), out or scratch_path(spark, "rejects"))


def new_patient_duplicates(spark, root):
    return drops.new_patient_duplicates(_validated_patients(_tables(spark, root)))


def email_domain_quality(spark, root):
    return drops.email_domain_quality(_validated_patients(_tables(spark, root)))
