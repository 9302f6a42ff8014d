"""Daily drop files: catalogue, parse, validate, merge and load into the operational tables.

Sites deliver CSV files ``<site_code>/<desk>/<yyyyMMdd><Kind>.csv``. Each delivery is one row of
``drop_files`` (with its header line) and its data lines are rows of ``visit_lines`` or
``patient_lines``. Every delivery is read by its own header, so sites that order their columns
differently still land in the right fields. Bad lines are quarantined with a reason instead of
failing the load, and every load replaces the business dates it touches.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starward.functions import (
    email_ok,
    field_named,
    id_value,
    money_value,
    split_plain,
    split_quoted,
    strip_bom,
    visit_charge_ok,
    visit_id_ok,
    visit_time_ok,
    visit_timestamp,
)
from starward.operators import bucket_numbers, point_in_time_join, sequence_numbers
from starward.plans.extracts import extract_clinics, extract_doctors, extract_patients, extract_procedures
from starward.plans.operational import next_dates
from starward.sources import Tables

#: Header names of a visits file; ``clinic`` is optional.
VISIT_FIELDS = ["time", "patient", "doctor", "procedure", "charge"]
#: Header names of a new-patients file.
PATIENT_FIELDS = ["fname", "lname", "email", "address", "city", "state", "zipcode"]
#: Text columns of a parsed visit line.
VISIT_TEXT = ["time_text", "clinic_text", "patient_text", "doctor_text", "procedure_text", "charge_text"]
#: Widths of the Patients table's text columns, in characters, in checking order.
PATIENT_WIDTHS = [("fname", 28), ("lname", 29), ("email", 100), ("address", 97), ("city", 72), ("state", 50)]

MERGED_COLUMNS = ["business_date", "visit_ts", "clinic_id", "patient_id", "doctor_id", "procedure_id", "charge"]


def _layout_ok(kind, names):
    sorted_names = F.array_sort(names)
    visit = F.array_sort(F.array(*[F.lit(n) for n in VISIT_FIELDS]))
    visit_clinic = F.array_sort(F.array(*[F.lit(n) for n in [*VISIT_FIELDS, "clinic"]]))
    patient = F.array_sort(F.array(*[F.lit(n) for n in PATIENT_FIELDS]))
    return (
        F.when(kind == "Visits", (sorted_names == visit) | (sorted_names == visit_clinic))
        .when(kind == "NewPatients", sorted_names == patient)
        .otherwise(F.lit(False))
    )


def drop_layouts(drop_files: DataFrame) -> DataFrame:
    """Per delivery: business date and clinic from the path, header names and whether they fit the kind."""
    file_name = F.element_at(F.split("file_path", "/"), -1)
    names = F.transform(F.split(strip_bom("header"), ",", -1), lambda n: F.lower(F.trim(n)))
    return drop_files.select(
        "delivery_id",
        "file_path",
        "site_code",
        "kind",
        "arrived_at",
        F.try_to_date(F.substring(file_name, 1, 8), "yyyyMMdd").alias("business_date"),
        F.regexp_extract("site_code", "_([^_]*)$", 1).try_cast("bigint").alias("clinic_id"),
        names.alias("names"),
        F.array_join(names, ",").alias("columns_text"),
        _layout_ok(F.col("kind"), names).alias("layout_ok"),
    )


def drop_file_catalog(tables: Tables) -> DataFrame:
    """Every delivery with its business date, clinic, layout, line count, redelivery rank and lateness."""
    lines = tables.visit_lines.select("delivery_id").unionByName(tables.patient_lines.select("delivery_id"))
    counts = lines.groupBy("delivery_id").agg(F.count(F.lit(1)).alias("line_rows"))
    return drop_file_catalog_of(tables.drop_files, counts)


def drop_file_catalog_of(drop_files: DataFrame, line_counts: DataFrame | None) -> DataFrame:
    """The catalogue of the given deliveries; ``line_counts`` (delivery_id, line_rows) may be absent.

    The redelivery rank orders the deliveries of one path by arrival, so it needs every delivery
    of that path in ``drop_files``; the window runs per path over the small delivery table.
    """
    layouts = drop_layouts(drop_files)
    if line_counts is None:
        line_counts = drop_files.select("delivery_id").limit(0).withColumn("line_rows", F.lit(0).cast("bigint"))
    counts = line_counts
    rank = F.row_number().over(Window.partitionBy("file_path").orderBy("arrived_at", "delivery_id"))
    return layouts.join(counts, "delivery_id", "left").select(
        "delivery_id",
        "file_path",
        "kind",
        "business_date",
        "clinic_id",
        "columns_text",
        "layout_ok",
        F.coalesce(F.col("line_rows"), F.lit(0)).cast("bigint").alias("line_rows"),
        rank.cast("int").alias("delivery_rank"),
        F.datediff(F.to_date("arrived_at"), F.col("business_date")).cast("int").alias("days_late"),
    )


def _distinct_lines(lines: DataFrame) -> DataFrame:
    # Rows equal in (delivery_id, line_no) are copies of one physical line.
    return lines.dropDuplicates(["delivery_id", "line_no"])


def _computed_once(rows: DataFrame, keep: Sequence[str], computed: Sequence[Column]) -> DataFrame:
    """The columns ``keep`` and ``computed``. Filters stay behind the explode, so they never repeat what they read."""
    return rows.select(*keep, F.explode(F.array(F.struct(*computed))).alias("_c")).select(*keep, "_c.*")


def visit_line_parse(drop_files: DataFrame, visit_lines: DataFrame) -> DataFrame:
    """Every distinct visit line split at commas and named by its own delivery's header."""
    layouts = drop_layouts(drop_files).select(
        "delivery_id", "file_path", "business_date", F.col("clinic_id").alias("site_clinic_id"), "names", "layout_ok"
    )
    joined = _distinct_lines(visit_lines).join(layouts, "delivery_id").withColumn("_values", split_plain("line"))
    values = F.col("_values")
    status = (
        F.when(~F.col("layout_ok"), F.lit("bad_header"))
        .when(F.size(values) != F.size("names"), F.lit("field_count"))
        .otherwise(F.lit("ok"))
    )
    named = joined.withColumn("status", status)
    ok = F.col("status") == "ok"
    fields = {
        "time_text": "time",
        "clinic_text": "clinic",
        "patient_text": "patient",
        "doctor_text": "doctor",
        "procedure_text": "procedure",
        "charge_text": "charge",
    }
    texts = [F.when(ok, field_named(values, F.col("names"), name)).alias(col) for col, name in fields.items()]
    return _computed_once(named, ["delivery_id", "line_no", "file_path", "business_date", "site_clinic_id"], [*texts, F.col("status")])


def visit_line_check(parsed: DataFrame) -> DataFrame:
    """Parsed lines with the first failing ``reason`` (null when valid) and typed values."""
    has_clinic = F.col("clinic_text").isNotNull()
    reason = (
        F.when(F.col("status") != "ok", F.col("status"))
        .when(~visit_time_ok("time_text"), F.lit("time"))
        .when(has_clinic & ~visit_id_ok("clinic_text"), F.lit("clinic"))
        .when(~visit_id_ok("patient_text"), F.lit("patient"))
        .when(~visit_id_ok("doctor_text"), F.lit("doctor"))
        .when(~visit_id_ok("procedure_text"), F.lit("procedure"))
        .when(~visit_charge_ok("charge_text"), F.lit("charge"))
    )
    checked = parsed.withColumn("reason", reason)
    valid = F.col("reason").isNull()
    return checked.select(
        *parsed.columns,
        "reason",
        F.when(valid, visit_timestamp("business_date", "time_text")).alias("visit_ts"),
        F.when(valid, F.coalesce(id_value("clinic_text"), F.col("site_clinic_id"))).alias("clinic_id"),
        F.when(valid, id_value("patient_text")).alias("patient_id"),
        F.when(valid, id_value("doctor_text")).alias("doctor_id"),
        F.when(valid, id_value("procedure_text")).alias("procedure_id"),
        F.when(valid, money_value("charge_text")).alias("charge"),
    )


def visit_line_quarantine(checked: DataFrame) -> DataFrame:
    """Lines that cannot become typed visits, with their first failing reason."""
    return checked.filter(F.col("reason").isNotNull()).select(
        "delivery_id", "line_no", "business_date", "site_clinic_id", "reason"
    )


def visit_drop_merge(checked: DataFrame) -> DataFrame:
    """Valid lines merged into visits: one row per group of lines that are the same visit.

    Lines are the same visit when date, visit time and clinic are equal and the trimmed patient,
    doctor, procedure and charge texts are equal as text. The typed ids follow from those texts,
    so grouping by them as well changes no group. The aggregation combines map-side, so a site
    that sends a third of all lines does not gather in one task.
    """
    valid = checked.filter(F.col("reason").isNull())
    texts = [F.trim(F.col(c)).alias(f"_{c}") for c in ["patient_text", "doctor_text", "procedure_text", "charge_text"]]
    return (
        valid.select(*MERGED_COLUMNS, *texts)
        .distinct()
        .select(*MERGED_COLUMNS)
    )


def visits_sort(merged: DataFrame) -> DataFrame:
    """Merged visits numbered by visit time, then clinic, with every other column as tie-break."""
    order = ["visit_ts", "clinic_id", "patient_id", "doctor_id", "procedure_id", "charge", "business_date"]
    numbered = sequence_numbers(merged, order, start=1, out_col="position")
    return numbered.select("position", *MERGED_COLUMNS)


def snapshot_in_force(snapshots: DataFrame, id_col: str) -> DataFrame:
    """Ids of each snapshot with the span of business dates it is in force: ``[valid_from, valid_to)``."""
    spans = next_dates(snapshots.select("snapshot_date").distinct(), "snapshot_date", "valid_to")
    return snapshots.select(F.col(id_col).cast("bigint").alias("id"), "snapshot_date").join(
        spans, "snapshot_date"
    ).select("id", F.col("snapshot_date").alias("valid_from"), "valid_to")


#: References of a merged visit: name, column and the snapshot table and id that hold its parents.
VISIT_REFERENCES = (
    ("clinic", "clinic_id", "clinic_sites", "clinic_id"),
    ("patient", "patient_id", "patient_snapshots", "patient_id"),
    ("doctor", "doctor_id", "doctor_snapshots", "doctor_id"),
    ("procedure", "procedure_id", "procedure_catalog", "procedure_id"),
)


def with_missing(merged: DataFrame, tables: Tables) -> DataFrame:
    """Merged visits with ``_missing``, the names of their references that the snapshot in force lacks.

    The visits are read once and joined with each reference table; the small ones are broadcast.
    """
    rows, missing = merged.select(*MERGED_COLUMNS), []
    for name, col, table, id_col in VISIT_REFERENCES:
        known = snapshot_in_force(getattr(tables, table), id_col).distinct()
        known = known.select(F.col("id").alias(f"_{name}"), F.col("valid_from").alias("_from"), F.col("valid_to").alias("_to"))
        on_day = (F.col("business_date") >= F.col("_from")) & (F.col("_to").isNull() | (F.col("business_date") < F.col("_to")))
        rows = rows.join(known, (F.col(col) == F.col(f"_{name}")) & on_day, "left").drop("_from", "_to")
        missing.append(F.when(F.col(f"_{name}").isNull(), F.lit(name)))
    return rows.select(*MERGED_COLUMNS, F.array_compact(F.array(*missing)).alias("_missing"))


def visit_drop_orphans(merged: DataFrame, tables: Tables) -> DataFrame:
    """Merged visits with an id unknown to the snapshot in force on their business date."""
    return orphans_of(with_missing(merged, tables))


def orphans_of(checked: DataFrame) -> DataFrame:
    """One row per visit and reference that it lacks, from visits with ``_missing``."""
    return checked.select(*MERGED_COLUMNS, F.explode("_missing").alias("reference"))


def visit_report_at_visit(visits: DataFrame, tables: Tables) -> DataFrame:
    """Visits with the names, places and list price in force on their business date, one row each.

    Patients are many, so their versions are carried forward over the sorted visits. The other
    tables are small: each visit date is first mapped to the snapshot in force, then joined on
    equal keys, which the planner can broadcast.
    """
    patients = extract_patients(tables.patient_snapshots)
    rows = point_in_time_join(visits, patients, "patient_id", at="business_date", since="snapshot_date", out="patient")
    for name, extract, table, columns in (
        ("doctor", extract_doctors, "doctor_snapshots", {"full_name": "doctor_name"}),
        ("clinic", extract_clinics, "clinic_sites", {"clinic_name": "clinic_name"}),
        ("procedure", extract_procedures, "procedure_catalog", {"procedure_name": "procedure_name", "charge": "list_price"}),
    ):
        shaped = extract(getattr(tables, table))
        dates = next_dates(shaped.select("snapshot_date").distinct(), "snapshot_date", "_until")
        in_force = (F.col("business_date") >= F.col("snapshot_date")) & (F.col("_until").isNull() | (F.col("business_date") < F.col("_until")))
        known = shaped.select(f"{name}_id", F.col("snapshot_date").alias("_on"), *[F.col(c).alias(alias) for c, alias in columns.items()])
        days = visits.select("business_date").distinct().join(dates, in_force)  # few dates on both sides
        rows = rows.join(days.select("business_date", F.col("snapshot_date").alias("_on")), "business_date", "left").join(known, [f"{name}_id", "_on"], "left").drop("_on")
    return rows.select(
        "visit_ts", "patient_id", F.col("patient.full_name").alias("patient_name"), F.col("patient.city").alias("patient_city"),
        F.col("patient.state").alias("patient_state"), F.col("patient.zip_code").alias("patient_zip"), "doctor_id", "doctor_name",
        "clinic_id", "clinic_name", "procedure_id", "procedure_name", "list_price", "charge",
    )


def held_visits(merged: DataFrame, tables: Tables, loads: Sequence[dt.date]) -> DataFrame:
    """Merged visits held back for an unknown id, with the load that can release them.

    ``released_on`` is the first of ``loads`` after the business date whose snapshots know all four
    ids together; null while none does. Loads are few, so each id carries a short list of them.
    """
    held = with_missing(merged, tables).filter(F.size("_missing") > 0).select(*MERGED_COLUMNS)
    dates, known_at = F.array(*[F.lit(d) for d in loads]), None
    for name, col, table, id_col in VISIT_REFERENCES:
        spans = snapshot_in_force(getattr(tables, table), id_col)
        covered = F.filter(dates, lambda d: (d >= F.col("valid_from")) & (F.col("valid_to").isNull() | (d < F.col("valid_to"))))
        known = spans.select(F.col("id").alias(f"_{name}"), F.explode(covered).alias("_load")).groupBy(f"_{name}").agg(F.collect_set("_load").alias(f"_{name}_loads"))
        held = held.join(known, F.col(col) == F.col(f"_{name}"), "left")
        known_at = F.col(f"_{name}_loads") if known_at is None else F.array_intersect(known_at, F.col(f"_{name}_loads"))
    released = F.array_min(F.filter(known_at, lambda d: d > F.col("business_date")))
    return held.select(*MERGED_COLUMNS, released.alias("released_on"))


def _ids_by_date(df: DataFrame, order: list[str], base: int, out_col: str, day_col: str = "business_date") -> DataFrame:
    """Ids ``base + yyyyMMdd * 2^32 + number within the date``.

    The block of a date depends only on that date and its own rows, so reloading a date gives the
    same ids and never touches another date's ids; ``base`` lies above every id the source gave.
    Numbers within a date come from hash buckets of the row, so a date holding a third of all rows
    is still numbered by many tasks.
    """
    numbered = bucket_numbers(df, order, start=0, out_col="_seq", group_by=[day_col])
    day = (F.year(day_col) * 10000 + F.month(day_col) * 100 + F.dayofmonth(day_col)).cast("bigint")
    return numbered.withColumn(out_col, F.lit(base) + F.shiftleft(day, 32) + F.col("_seq")).drop("_seq")


_VISIT_ORDER = ["visit_ts", "clinic_id", "patient_id", "doctor_id", "procedure_id", "charge"]


def visits_append(merged: DataFrame, orphans: DataFrame, base: int) -> DataFrame:
    """Merged visits whose references all exist, with new visit ids stable per business date.

    Ids lie above ``base``. Conversion is all or nothing per business date: a date holding any
    merged row whose typed values did not convert (a charge too large for ``decimal(19,4)``)
    appends nothing.
    """
    bad = orphans.select(*MERGED_COLUMNS).distinct()
    return checked_visits_append(merged, merged.join(bad, MERGED_COLUMNS, "left_anti"), base)


def checked_visits_append(merged: DataFrame, known: DataFrame, base: int) -> DataFrame:
    """``visits_append`` where ``known``, the merged visits whose references all exist, is at hand."""
    failed = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in MERGED_COLUMNS])
    unconverted = merged.filter(failed).select("business_date").distinct()
    clean = known.filter(~failed).join(unconverted, "business_date", "left_anti")
    return _ids_by_date(clean, _VISIT_ORDER, base, "visit_id").select("visit_id", *MERGED_COLUMNS)


def released_visits_append(held: DataFrame, base: int) -> DataFrame:
    """Released visits with new ids: the upper half of their release date's block, which ``visits_append`` leaves free."""
    ready = held.filter(F.col("released_on").isNotNull())
    numbered = _ids_by_date(ready, ["business_date", *_VISIT_ORDER], base + (1 << 31), "visit_id", "released_on")
    return numbered.select("visit_id", *MERGED_COLUMNS, "released_on")


def patient_line_parse(drop_files: DataFrame, patient_lines: DataFrame) -> DataFrame:
    """Every distinct new-patient line split under CSV quoting and named by its delivery's header."""
    layouts = drop_layouts(drop_files).select(
        "delivery_id", "business_date", F.col("clinic_id").alias("site_clinic_id"), "names", "layout_ok"
    )
    joined = _distinct_lines(patient_lines).join(layouts, "delivery_id").withColumn("_values", split_quoted("line"))
    values = F.col("_values")
    status = (
        F.when(~F.col("layout_ok"), F.lit("bad_header"))
        .when(F.size(values) != len(PATIENT_FIELDS), F.lit("field_count"))
        .otherwise(F.lit("ok"))
    )
    ok = F.col("status") == "ok"
    texts = [F.when(ok, field_named(values, F.col("names"), name)).alias(name) for name in PATIENT_FIELDS]
    return _computed_once(joined.withColumn("status", status), ["delivery_id", "line_no", "business_date", "site_clinic_id"], [*texts, F.col("status")])


def email_validate(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("status") == "ok").select("delivery_id", "line_no", "email", email_ok("email").alias("email_ok"))


def patient_drop_validation(parsed: DataFrame) -> DataFrame:
    """Every parsed patient line flagged valid or not, with the first reason it was rejected."""
    is_valid = (F.col("status") == "ok") & email_ok("email")
    return parsed.select(
        "delivery_id",
        "line_no",
        "business_date",
        "site_clinic_id",
        *PATIENT_FIELDS,
        is_valid.alias("is_valid"),
        F.when(is_valid, F.lit(None).cast("string")).when(F.col("status") != "ok", F.col("status")).otherwise(F.lit("email")).alias("reason"),
    )


def validation_counts(validated: DataFrame) -> DataFrame:
    return validated.groupBy("business_date", "site_clinic_id").agg(
        F.count_if(F.col("is_valid")).alias("accepted"),
        F.count_if(~F.col("is_valid")).alias("rejected"),
        F.count_if(F.col("reason") == "email").alias("rejected_email"),
        F.count_if(F.col("reason").isNotNull() & (F.col("reason") != "email")).alias("rejected_format"),
    )


def strict_convert_patients(validated: DataFrame) -> DataFrame:
    """Accepted rows checked against the Patients table's widths and zip type; nothing is cut."""
    rows = validated.filter(F.col("is_valid"))
    reason = None
    for name, width in PATIENT_WIDTHS:
        cond = F.length(F.col(name)) > width
        reason = F.when(cond, F.lit(name)) if reason is None else reason.when(cond, F.lit(name))
    zip_ok = (F.col("zipcode") == "") | F.col("zipcode").rlike(r"^[0-9]{1,9}\z")
    reason = reason.when(~F.coalesce(zip_ok, F.lit(False)), F.lit("zipcode"))
    checked = rows.withColumn("reason", reason)
    ok = F.col("reason").isNull()
    return checked.select(
        "delivery_id",
        "line_no",
        ok.alias("ok"),
        "reason",
        F.when(ok & (F.col("zipcode") != ""), F.col("zipcode").try_cast("int")).alias("zip_code"),
    )


def patients_append(validated: DataFrame, converted: DataFrame, base: int) -> DataFrame:
    """Accepted, convertible new patients with new ids above ``base``, stable per business date."""
    rows = validated.filter(F.col("is_valid")).join(converted.filter(F.col("ok")).select("delivery_id", "line_no", "zip_code"), ["delivery_id", "line_no"])
    return _ids_by_date(rows, ["delivery_id", "line_no"], base, "patient_id").select(
        "delivery_id", "line_no", "patient_id", "fname", "lname", "email", "address", "city", "state", "zip_code", "business_date"
    )


def quarantine_recovery(drop_files: DataFrame, visit_lines: DataFrame) -> DataFrame:
    """Lines quarantined on one delivery of a file that a later delivery of it has right.

    Each line is judged by its own delivery's header. Only files delivered more than once are
    parsed. The window holds one line's deliveries.
    """
    files = drop_files.filter(F.col("kind") == "Visits")
    again = files.groupBy("file_path").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
    files = files.join(again, "file_path", "left_semi")
    arrivals = files.select("delivery_id", F.struct("arrived_at", "delivery_id").alias("_at"))
    judged = visit_line_check(visit_line_parse(files, visit_lines)).join(arrivals, "delivery_id")
    faulty = F.col("reason").isNotNull()
    first_fault = F.min(F.when(faulty, F.struct("_at", "reason", "business_date", "site_clinic_id")))
    typed = ["visit_ts", "clinic_id", "patient_id", "doctor_id", "procedure_id", "charge"]
    seen = judged.withColumn("_bad", first_fault.over(Window.partitionBy("file_path", "line_no")))
    fixed = seen.filter(~faulty & (F.col("_at") > F.col("_bad._at")))
    first = fixed.groupBy("file_path", "line_no").agg(F.min_by(F.struct("_bad", "delivery_id", *typed), "_at").alias("_r"))
    return first.select(
        "file_path",
        "line_no",
        "_r._bad.business_date",
        "_r._bad.site_clinic_id",
        "_r._bad.reason",
        F.col("_r._bad._at.delivery_id").alias("quarantined_in"),
        F.col("_r.delivery_id").alias("recovered_in"),
        *[f"_r.{c}" for c in typed],
    )


def drop_gap_report(drop_files: DataFrame) -> DataFrame:
    """Days between a desk's first and last visit file on which it sent none."""
    layouts = drop_layouts(drop_files).filter(F.col("kind") == "Visits").select(
        "site_code", F.element_at(F.split("file_path", "/"), 2).alias("desk"), "business_date"
    ).filter(F.col("business_date").isNotNull())
    spans = layouts.groupBy("site_code", "desk").agg(F.min("business_date").alias("_a"), F.max("business_date").alias("_b"))
    days = spans.select("site_code", "desk", F.explode(F.sequence("_a", "_b")).alias("missing_date"))
    sent = layouts.select("site_code", "desk", F.col("business_date").alias("missing_date")).distinct()
    return days.join(sent, ["site_code", "desk", "missing_date"], "left_anti")


def redelivery_check(tables: Tables) -> DataFrame:
    """Files delivered more than once, and whether all deliveries carried the same header and lines.

    Deliveries of a file are identical when every distinct (line_no, line) of the file occurs in
    all of them and their headers agree; this is counted with aggregations only, so no delivery's
    lines are ever gathered into one row.
    """
    files = tables.drop_files.select("delivery_id", "file_path", "header", "arrived_at")
    multi = files.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct("header").alias("_headers"),
        F.min_by("delivery_id", F.struct("arrived_at", "delivery_id")).alias("first_delivery_id"),
        F.max_by("delivery_id", F.struct("arrived_at", "delivery_id")).alias("last_delivery_id"),
    ).filter(F.col("deliveries") >= 2)
    lines = tables.visit_lines.select("delivery_id", "line_no", "line").unionByName(
        tables.patient_lines.select("delivery_id", "line_no", "line")
    )
    per_pair = (
        lines.join(files.select("delivery_id", "file_path").join(multi.select("file_path"), "file_path"), "delivery_id")
        .distinct()
        .groupBy("file_path", "line_no", "line")
        .agg(F.count(F.lit(1)).alias("_holders"))
    )
    short = per_pair.join(multi.select("file_path", "deliveries"), "file_path").filter(
        F.col("_holders") < F.col("deliveries")
    ).select("file_path").distinct().withColumn("_short", F.lit(True))
    return multi.join(short, "file_path", "left").select(
        "file_path",
        "deliveries",
        ((F.col("_headers") == 1) & F.col("_short").isNull()).alias("identical"),
        "first_delivery_id",
        "last_delivery_id",
    )


def reject_reason_summary(quarantine: DataFrame) -> DataFrame:
    return quarantine.groupBy("business_date", "site_clinic_id", "reason").agg(F.count(F.lit(1)).alias("lines"))


def new_patient_duplicates(validated: DataFrame) -> DataFrame:
    """Accepted registrations that arrived more than once, compared exactly as written."""
    return (
        validated.filter(F.col("is_valid"))
        .groupBy(*PATIENT_FIELDS)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("site_clinic_id").alias("sites"),
            F.count_distinct("delivery_id").alias("deliveries"),
            F.min("business_date").alias("first_date"),
            F.max("business_date").alias("last_date"),
        )
        .filter(F.col("copies") >= 2)
    )


def email_domain_quality(validated: DataFrame) -> DataFrame:
    """Accepted and rejected rows per email domain (case-folded); rows with a parsed email only."""
    rows = validated.filter(F.col("reason").isNull() | (F.col("reason") == "email"))
    domain = F.when(F.col("email").contains("@"), F.lower(F.trim(F.substring_index("email", "@", -1))))
    return rows.groupBy(domain.alias("domain")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("is_valid")).alias("accepted"),
        F.count_if(~F.col("is_valid")).alias("rejected"),
    )


def reject_counts(checked: DataFrame, validated: DataFrame) -> DataFrame:
    """Lines and rejected lines per kind of file, site and business date."""
    visits = checked.select(F.lit("Visits").alias("kind"), "site_clinic_id", "business_date", F.col("reason").isNotNull().alias("bad"))
    patients = validated.select(F.lit("NewPatients").alias("kind"), "site_clinic_id", "business_date", (~F.col("is_valid")).alias("bad"))
    by = ["kind", "site_clinic_id", "business_date"]
    return visits.unionByName(patients).groupBy(*by).agg(F.count(F.lit(1)).alias("lines"), F.count_if("bad").alias("rejected"))


def unusual_reject_days(counts: DataFrame) -> DataFrame:
    """Days whose rejected lines lie over three standard deviations above what the site's earlier days suggest.

    The test is in exact whole numbers, so it never depends on rounding. The window holds one row per
    day of a site.
    """
    earlier = Window.partitionBy("kind", "site_clinic_id").orderBy("business_date").rowsBetween(Window.unboundedPreceding, -1)
    whole = {name: F.col(name).cast("decimal(18,0)") for name in ("lines", "rejected")}
    days = counts.withColumn("_lines", F.sum("lines").over(earlier)).withColumn("_rejected", F.sum("rejected").over(earlier))
    n, r = whole["lines"], whole["rejected"]
    all_n, all_r = F.col("_lines").cast("decimal(18,0)"), F.col("_rejected").cast("decimal(18,0)")
    above = (r * all_n - n * all_r).cast("decimal(19,0)")
    unusual = (above > 0) & (above * above > 9 * (n * all_r).cast("decimal(19,0)") * (all_n - all_r))
    return days.select(
        "kind", "site_clinic_id", "business_date", "lines", "rejected", (F.col("_rejected") / F.col("_lines")).alias("expected_rate"), F.coalesce(unusual, F.lit(False)).alias("unusual")
    )
