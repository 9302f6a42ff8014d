"""Extracts: shape each operational snapshot for its dimension.

Text is cut to the dimension's widths (first n code points, no trimming or normalisation), names
are combined, and times of day become whole seconds. Rows repeated under the same snapshot date
and id are copies, so each extract keeps one row per (snapshot_date, id).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starward.functions import cut, full_name, hours_worked, seconds_to_text, time_text_to_seconds


def extract_patients(patient_snapshots: DataFrame) -> DataFrame:
    return patient_snapshots.dropDuplicates(["snapshot_date", "patient_id"]).select(
        "snapshot_date",
        "patient_id",
        cut(full_name("fname", "lname"), 100).alias("full_name"),
        cut("city", 100).alias("city"),
        cut("state", 100).alias("state"),
        F.col("zip_code").cast("int").alias("zip_code"),
    )


def extract_doctors(doctor_snapshots: DataFrame) -> DataFrame:
    return doctor_snapshots.dropDuplicates(["snapshot_date", "doctor_id"]).select(
        "snapshot_date",
        "doctor_id",
        cut(full_name("first_name", "last_name"), 100).alias("full_name"),
        cut("email_address", 100).alias("email_address"),
        cut("city", 100).alias("city"),
        cut("state", 100).alias("state"),
        cut("zip", 5).alias("zip"),
    )


def extract_clinics(clinic_sites: DataFrame) -> DataFrame:
    return clinic_sites.dropDuplicates(["snapshot_date", "clinic_id"]).select(
        "snapshot_date",
        "clinic_id",
        cut("clinic_name", 100).alias("clinic_name"),
        cut("city", 100).alias("city"),
        cut("state", 100).alias("state"),
        cut("zip", 5).alias("zip"),
    )


def extract_procedures(procedure_catalog: DataFrame) -> DataFrame:
    return procedure_catalog.dropDuplicates(["snapshot_date", "procedure_id"]).select(
        "snapshot_date",
        "procedure_id",
        cut("procedure_name", 100).alias("procedure_name"),
        cut("procedure_desc", 1000).alias("procedure_desc"),
        F.col("charge").cast("decimal(19,4)").alias("charge"),
    )


def extract_shifts(shift_types: DataFrame) -> DataFrame:
    """Shift start and end as whole seconds of the day, their ``HH:mm:ss`` text and hours counted."""
    secs = shift_types.dropDuplicates(["shift_id"]).select(
        "shift_id",
        time_text_to_seconds("shift_start").alias("start_s"),
        time_text_to_seconds("shift_end").alias("end_s"),
    )
    return secs.select(
        "shift_id",
        "start_s",
        "end_s",
        seconds_to_text("start_s").alias("start_text"),
        seconds_to_text("end_s").alias("end_text"),
        hours_worked("start_s", "end_s").alias("hours_worked"),
    )


def snapshot_on(extract: DataFrame, snapshot_date) -> DataFrame:
    """One snapshot of an extract, without its date column (partition filter on the scan)."""
    return extract.filter(F.col("snapshot_date") == F.lit(snapshot_date)).drop("snapshot_date")
