"""Star-join reports over the warehouse and the analytical reports built on them.

The two published reports join each fact row to its dimensions on surrogate keys. The analytical
reports aggregate them; every aggregation combines map-side first, and windows only ever run over
already-aggregated rows (bounded by procedures per clinic-month, for instance).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starward.functions import date_from_key, month_id, seconds_to_text, wrapped_hours
from starward.operators.merge import CLOSE, DELETE, INSERT, UPDATE
from starward.plans.warehouse import Warehouse
from starward.session import stored


def rpt_patient_visits(wh: Warehouse, load: dt.date) -> DataFrame:
    """Every visit fact row after ``load`` with its date, patient version, doctor, clinic and procedure."""
    fact = wh.state("fact_visits", load)
    patients = wh.state("dim_patients", load).select("patient_key", F.col("full_name").alias("patient_name"))
    doctors = wh.state("dim_doctors", load).select("doctor_key", F.col("full_name").alias("doctor_name"))
    clinics = wh.state("dim_clinics", load).select(
        "clinic_key",
        F.col("clinic_name"),
        F.col("city").alias("clinic_city"),
        F.col("state").alias("clinic_state"),
    )
    procedures = wh.state("dim_procedures", load).select("procedure_key", "procedure_name", "procedure_desc")
    return (
        fact.join(patients, "patient_key")
        .join(doctors, "doctor_key")
        .join(clinics, "clinic_key")
        .join(procedures, "procedure_key")
        .select(
            date_from_key("date_key").alias("visit_date"),
            "patient_id",
            "patient_name",
            "doctor_id",
            "doctor_name",
            "clinic_id",
            "clinic_name",
            "clinic_city",
            "clinic_state",
            "procedure_id",
            "procedure_name",
            "procedure_desc",
            "charge",
        )
    )


def rpt_doctor_shifts(wh: Warehouse, load: dt.date) -> DataFrame:
    """Every doctor-shift fact row after ``load`` with its date, clinic, shift and doctor."""
    fact = wh.state("fact_doctor_shifts", load)
    clinics = wh.state("dim_clinics", load).select(
        "clinic_key", "clinic_name", F.col("city").alias("clinic_city"), F.col("state").alias("clinic_state")
    )
    shifts = wh.state("dim_shifts", load).select(
        "shift_key",
        F.col("shift_id").alias("_dim_shift_id"),
        seconds_to_text("start_s").alias("shift_start"),
        seconds_to_text("end_s").alias("shift_end"),
    )
    doctors = wh.state("dim_doctors", load).select("doctor_key", F.col("full_name").alias("doctor_name"))
    return (
        fact.join(clinics, "clinic_key")
        .join(shifts, "shift_key")
        .join(doctors, "doctor_key")
        .select(
            date_from_key("shift_date_key").alias("shift_date"),
            "clinic_name",
            "clinic_city",
            "clinic_state",
            F.col("_dim_shift_id").alias("shift_id"),
            "shift_start",
            "shift_end",
            "doctor_id",
            "doctor_name",
            "hours_worked",
        )
    )


#: CSV options of exported reports: a header, doubled quotes, no trimming, nulls as ``\N``. Names and
#: descriptions repeat on every row, so the files are compressed.
REPORT_CSV_OPTIONS = {
    "compression": "gzip",
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\\N",
    "emptyValue": '""',
}


def export_reports(reports: dict[str, DataFrame], root: str, run_date: dt.date, name: str = "clinic_reports") -> str:
    """Write each report as its own dataset of gzipped CSV files with a header under ``<root>/<name>_<yyyy-MM-dd>/``.

    Executors write the files in parallel; nothing is collected. A rerun for the same date
    replaces each report's folder.
    """
    folder = f"{root.rstrip('/')}/{name}_{run_date.isoformat()}"
    for report, df in reports.items():
        df.write.mode("overwrite").options(**REPORT_CSV_OPTIONS).csv(f"{folder}/{report}")
    return folder


def patient_moves(versions: DataFrame) -> DataFrame:
    """Each change of city, state or zip between a patient version and the next one.

    The window runs per patient over that patient's versions only, which number at most one per
    load.
    """
    w = Window.partitionBy("patient_id").orderBy("start_date")
    nxt = versions.select(
        "patient_id",
        "city",
        "state",
        "zip_code",
        F.lead("start_date").over(w).alias("_next_start"),
        F.lead("city").over(w).alias("_next_city"),
        F.lead("state").over(w).alias("_next_state"),
        F.lead("zip_code").over(w).alias("_next_zip"),
    ).filter(F.col("_next_start").isNotNull())
    moved = (
        ~F.col("city").eqNullSafe(F.col("_next_city"))
        | ~F.col("state").eqNullSafe(F.col("_next_state"))
        | ~F.col("zip_code").eqNullSafe(F.col("_next_zip"))
    )
    return nxt.filter(moved).select(
        "patient_id",
        F.col("_next_start").alias("moved_on"),
        F.col("city").alias("from_city"),
        F.col("_next_city").alias("to_city"),
        F.col("state").alias("from_state"),
        F.col("_next_state").alias("to_state"),
        F.col("zip_code").alias("from_zip"),
        F.col("_next_zip").alias("to_zip"),
    )


def visit_measures(wh: Warehouse, load: dt.date) -> DataFrame:
    """Visit facts with their source ids, date and charge: what totals need, without any dimension."""
    ids = ["clinic_id", "patient_id", "doctor_id", "procedure_id"]
    return wh.state("fact_visits", load).select("visit_id", date_from_key("date_key").alias("visit_date"), *ids, "charge")


def daily_clinic_revenue(report: DataFrame) -> DataFrame:
    return report.groupBy("clinic_id", "visit_date").agg(
        F.count(F.lit(1)).alias("visits"),
        F.sum("charge").cast("decimal(38,4)").alias("total_charge"),
        F.count_distinct("patient_id").alias("patients"),
    )


def monthly_procedure_mix(report: DataFrame) -> DataFrame:
    per = report.groupBy("clinic_id", month_id("visit_date").alias("month_id"), "procedure_id").agg(
        F.count(F.lit(1)).alias("visits"), F.sum("charge").cast("decimal(38,4)").alias("total_charge")
    )
    total = F.sum("visits").over(Window.partitionBy("clinic_id", "month_id"))
    return per.withColumn("share", (F.col("visits") / total).cast("double"))


def doctor_hours_by_month(report: DataFrame) -> DataFrame:
    return report.groupBy("doctor_id", month_id("shift_date").alias("month_id")).agg(
        F.count(F.lit(1)).alias("shifts"),
        F.sum("hours_worked").cast("bigint").alias("hours"),
        F.sum(wrapped_hours("hours_worked")).cast("bigint").alias("hours_wrapped"),
    )


def top_procedures_by_charge(report: DataFrame, top: int = 5) -> DataFrame:
    per = report.groupBy("clinic_id", F.year("visit_date").alias("year"), "procedure_id").agg(
        F.sum("charge").cast("decimal(38,4)").alias("total_charge"), F.count(F.lit(1)).alias("visits")
    )
    rank = F.row_number().over(Window.partitionBy("clinic_id", "year").orderBy(F.desc("total_charge"), "procedure_id"))
    return per.withColumn("rank", rank.cast("int")).filter(F.col("rank") <= top).select(
        "clinic_id", "year", "rank", "procedure_id", "total_charge", "visits"
    )


def patient_visit_history(report: DataFrame) -> DataFrame:
    return report.groupBy("patient_id").agg(
        F.min("visit_date").alias("first_visit"),
        F.max("visit_date").alias("last_visit"),
        F.count(F.lit(1)).alias("visits"),
        F.sum("charge").cast("decimal(38,4)").alias("total_charge"),
        F.count_distinct("clinic_id").alias("clinics"),
    )


def charge_vs_list_price(wh: Warehouse, load: dt.date) -> DataFrame:
    """Visit charges against the list price of their procedure dimension row."""
    fact = wh.state("fact_visits", load).select("procedure_id", "procedure_key", "charge")
    lists = wh.state("dim_procedures", load).select("procedure_key", F.col("charge").alias("_list"))
    rows = fact.join(lists, "procedure_key")
    ratio = F.when(F.col("_list") != 0, F.col("charge").cast("double") / F.col("_list").cast("double"))
    return rows.groupBy("procedure_id").agg(
        F.count(F.lit(1)).alias("visits"),
        F.count_if(F.col("charge") == F.col("_list")).alias("at_list"),
        F.count_if(F.col("charge") < F.col("_list")).alias("below_list"),
        F.count_if(F.col("charge") > F.col("_list")).alias("above_list"),
        F.avg(ratio).alias("mean_ratio"),
    )


def doctor_utilization(visits_report: DataFrame, hours: DataFrame) -> DataFrame:
    visits = visits_report.groupBy("doctor_id", month_id("visit_date").alias("month_id")).agg(
        F.count(F.lit(1)).alias("visits")
    )
    joined = visits.join(hours.select("doctor_id", "month_id", F.col("hours_wrapped").alias("hours")), ["doctor_id", "month_id"], "full_outer")
    v = F.coalesce(F.col("visits"), F.lit(0)).cast("bigint")
    h = F.coalesce(F.col("hours"), F.lit(0)).cast("bigint")
    return joined.select(
        "doctor_id", "month_id", v.alias("visits"), h.alias("hours"), F.when(h > 0, (v / h).cast("double")).alias("visits_per_hour")
    )


def returning_patient_rate(report: DataFrame, within_days: int = 90) -> DataFrame:
    """Per month of first visit: patients, how many came back within ``within_days``, and the rate."""
    days = report.select("patient_id", "visit_date").distinct()
    firsts = days.groupBy("patient_id").agg(F.min("visit_date").alias("first"))
    back = (
        days.join(firsts, "patient_id")
        .filter((F.col("visit_date") > F.col("first")) & (F.col("visit_date") <= F.date_add("first", within_days)))
        .select("patient_id")
        .distinct()
        .withColumn("_back", F.lit(True))
    )
    per = firsts.join(back, "patient_id", "left")
    return per.groupBy(month_id("first").alias("month_id")).agg(
        F.count(F.lit(1)).alias("patients"), F.count_if(F.col("_back").isNotNull()).alias("returned")
    ).withColumn("rate", (F.col("returned") / F.col("patients")).cast("double"))


def approx_distinct_patients(report: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Distinct patients per clinic and month estimated with mergeable HLL sketches.

    The DataSketches HLL keeps small groups in its list mode (effectively exact) and switches to
    registers as a group grows; at ``lg_config_k`` 16 its relative error is about 0.4%. Sketches
    merge map-side, so no group's patient ids are ever gathered.
    """
    sketch = F.hll_sketch_agg(F.col("patient_id"), lg_config_k)
    return report.groupBy("clinic_id", month_id("visit_date").alias("month_id")).agg(
        F.count(F.lit(1)).alias("visits"), F.hll_sketch_estimate(sketch).cast("double").alias("approx_patients")
    )


def approx_charge_quantiles(report: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of charges per procedure from mergeable quantile summaries."""
    q = F.percentile_approx(F.col("charge").cast("double"), [0.5, 0.9], accuracy)
    return report.groupBy("procedure_id").agg(F.count(F.lit(1)).alias("visits"), q.alias("_q")).select(
        "procedure_id", "visits", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )


def visits_without_shift(wh: Warehouse, load: dt.date) -> DataFrame:
    """Visit facts whose doctor had no booking at that clinic on the visit's day."""
    facts = wh.state("fact_visits", load).select("visit_id", "date_key", "doctor_id", "clinic_id")
    bookings = wh.doctor_shifts_at(load).select("doctor_id", "clinic_id", F.col("shift_date").alias("_day")).distinct()
    keyed = facts.withColumn("_day", date_from_key("date_key"))
    return keyed.join(bookings, ["doctor_id", "clinic_id", "_day"], "left_anti").select("visit_id", "date_key", "doctor_id", "clinic_id")


#: Name of the natural id in each warehouse table.
ROW_IDS = {
    "dim_dates": "date_key",
    "dim_clinics": "clinic_id",
    "dim_doctors": "doctor_id",
    "dim_shifts": "shift_id",
    "dim_procedures": "procedure_id",
    "dim_patients": "patient_id",
    "fact_doctor_shifts": "doctors_shift_id",
    "fact_visits": "visit_id",
}

#: Columns of a warehouse snapshot after the table's name and the row's id.
SNAPSHOT_COLUMNS = """
    start_date end_date is_current date_key full_date full_date_name month_id month_name year_id year_name clinic_id clinic_name
    doctor_id full_name email_address city state zip zip_code shift_id start_s end_s procedure_id procedure_name procedure_desc
    charge patient_id patient_version_start shift_date_key hours_worked
""".split()


def warehouse_snapshot_at(wh: Warehouse, load: dt.date) -> DataFrame:
    """Every row of every table as it stood right after ``load``; fails if that load failed or never ran.

    A patient version that a later load closed is read as it was: each load's rows are stored.
    """
    if not wh.has_loaded(load):
        raise ValueError(f"the warehouse has no complete load of {load}")
    out = None
    for table, id_col in ROW_IDS.items():
        part = wh.state(table, load).withColumn("table_name", F.lit(table)).withColumn("row_id", F.col(id_col).cast("bigint"))
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    return out.select("table_name", "row_id", *SNAPSHOT_COLUMNS)


def report_restatement(wh: Warehouse) -> DataFrame:
    """Clinic months whose visits or charges differ between one load's visit fact and the next one's.

    Each fact row counts as "after" for its own load and as "before" for the next, so one pass and
    one aggregation compare all loads.
    """
    loads = sorted(wh.loads)
    following = F.create_map(*[F.lit(d) for pair in zip(loads, loads[1:]) for d in pair])
    sides = F.array(
        F.struct(F.col("load_date").alias("at"), F.lit(True).alias("after")),
        F.struct(F.try_element_at(following, F.col("load_date")).alias("at"), F.lit(False).alias("after")),
    )
    rows = wh.changes("fact_visits").filter(F.col("action") != "delete").select("clinic_id", "date_key", "charge", F.explode(sides).alias("side"))
    rows = rows.filter(F.col("side.at").isNotNull() & (F.col("side.at") != F.lit(loads[0])))
    after = F.col("side.after")

    def total(side) -> F.Column:
        return F.coalesce(F.sum(F.when(side, F.col("charge"))), F.lit(0)).cast("decimal(38,4)")

    months = rows.groupBy(F.col("side.at").alias("load_date"), "clinic_id", F.floor(F.col("date_key") / 100).cast("int").alias("month_id")).agg(
        F.count_if(~after).alias("visits_before"),
        F.count_if(after).alias("visits_after"),
        total(~after).alias("charge_before"),
        total(after).alias("charge_after"),
    )
    return months.filter((F.col("visits_before") != F.col("visits_after")) | (F.col("charge_before") != F.col("charge_after")))


def warehouse_reconciliation(wh: Warehouse) -> DataFrame:
    """Per load and clinic: operational visits against the visit fact, and which matches the missing ones lack.

    Visit versions meet the changes of the fact in one shuffle, whatever the number of loads. Matches
    are looked up among the few ids that a dimension lacks, not among all that it has.
    """
    loads = sorted(wh.loads)
    names = ("clinic", "patient", "doctor", "procedure")
    every_load = F.array(*[F.lit(d) for d in loads])
    lacking = [wh.unmatched_ids(name, load).select(F.lit(name).alias("name"), "id", F.lit(load).alias("load")) for load in loads for name in names]
    lacking = stored(reduce(DataFrame.unionByName, lacking).groupBy("name", "id").agg(F.collect_set("load").alias("loads")), "unmatched-ids")
    visits = wh.visit_intervals()
    for name in names:
        ids = lacking.filter(F.col("name") == name).select(F.col("id").alias(f"{name}_id"), F.col("loads").alias("_loads"))
        visits = visits.join(ids, f"{name}_id", "left").withColumn(f"_no_{name}", F.when(F.col(f"{name}_id").isNull(), every_load).otherwise(F.col("_loads"))).drop("_loads")
    visits = visits.select("visit_id", "clinic_id", "charge", "valid_from", "valid_to", *[f"_no_{name}" for name in names])
    changes, held_after = wh.visit_fact_changes(loads)
    one_visit = Window.partitionBy("visit_id")
    held = F.array_compact(F.array(*[F.when(F.max(mark).over(one_visit) % 2 == 1, F.lit(load)) for load, mark in held_after.items()]))
    rows = visits.unionByName(changes, allowMissingColumns=True).withColumn("_held", held).filter(F.col("valid_from").isNotNull())
    covered = F.filter(every_load, lambda d: (d >= F.col("valid_from")) & (F.col("valid_to").isNull() | (d < F.col("valid_to"))))
    rows = rows.withColumn("load_date", F.explode(covered))
    in_fact = F.array_contains("_held", F.col("load_date"))
    return rows.groupBy("load_date", "clinic_id").agg(
        F.count(F.lit(1)).alias("source_visits"),
        F.coalesce(F.sum("charge"), F.lit(0)).cast("decimal(38,4)").alias("source_charge"),
        F.count_if(in_fact).alias("loaded_visits"),
        F.coalesce(F.sum(F.when(in_fact, F.col("charge"))), F.lit(0)).cast("decimal(38,4)").alias("loaded_charge"),
        *[F.count_if(F.array_contains(f"_no_{name}", F.col("load_date"))).alias(f"no_{name}") for name in names],
    )


def changed_rows(wh: Warehouse, loads: Sequence[dt.date]) -> DataFrame:
    """Rows that each of ``loads`` inserted, updated or deleted, by step and natural id; visits with their charge."""
    parts = []
    for step, id_col in ROW_IDS.items():
        if step == "dim_dates":
            continue
        action = F.when(F.col("action") == CLOSE, UPDATE).otherwise(F.col("action"))
        changed = [wh.changes_at(step, load, unchanged=False) for load in loads]
        rows = reduce(DataFrame.unionByName, changed).filter(action.isin(INSERT, UPDATE, DELETE))
        charge = F.col("charge") if step == "fact_visits" else F.lit(None)
        parts.append(rows.select(F.col("load_date").alias("run_date"), F.lit(step).alias("step"), F.col(id_col).cast("bigint").alias("id"), action.alias("action"), charge.cast("decimal(19,4)").alias("charge")))
    return reduce(DataFrame.unionByName, parts)


#: Fewest patients who may share an area in an export for use outside the clinics.
LEAST_SHARED = 10


def shared_areas(patients: DataFrame, least: int = LEAST_SHARED) -> DataFrame:
    """Each zip code's ``area``: its longest start that at least ``least`` patients share.

    Patients who find an area at one length no longer count for shorter ones. Whoever never finds
    one has none. Only the table of zip codes, at most 100,000 rows, is looked at more than once.
    """
    zips = patients.filter(F.col("zip_code").between(0, 99999)).groupBy("zip_code").agg(F.count_distinct("patient_id").alias("n"))
    zips = zips.withColumn("area", F.lit(None).cast("string"))
    for length in range(5, 0, -1):
        start = F.substring(F.lpad(F.col("zip_code").cast("string"), 5, "0"), 1, length)
        left = F.sum(F.when(F.col("area").isNull(), F.col("n"))).over(Window.partitionBy("_start"))
        zips = zips.withColumn("_start", start).withColumn("area", F.coalesce("area", F.when(left >= least, F.col("_start"))))
    return zips.select("zip_code", "area")


def deidentified_visits(wh: Warehouse, load: dt.date, secret: str) -> DataFrame:
    """Visit facts without names, ids or days: the month, an area wide enough to hide in, and a code per patient.

    Codes are hashes keyed with ``secret``: one secret gives a patient the same code in every export.
    """
    patients = wh.state("dim_patients", load).select("patient_key", "zip_code")
    visits = wh.state("fact_visits", load).join(patients, "patient_key")
    code = F.sha2(F.concat_ws(":", F.lit(secret), F.sha2(F.concat_ws(":", F.lit(secret), "patient_id"), 256)), 256)
    return visits.join(shared_areas(visits.select("patient_id", "zip_code")), "zip_code", "left").select(
        F.floor(F.col("date_key") / 100).cast("int").alias("visit_month"), "clinic_id", "procedure_id", "charge", "area", code.alias("patient_code")
    )
