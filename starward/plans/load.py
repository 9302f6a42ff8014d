"""The daily file load: drops into staging, split patient files and the operational tables.

Every output is partitioned by business date. Loading a set of dates replaces exactly those dates,
also where one of them has no rows any more, so a rerun adds nothing and leaves nothing behind. Patients are loaded
before visits; visit references are checked before any visit is appended.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starward.operators.linkage import link_records
from starward.plans import drops, reports
from starward.plans.schedule import LAST_LOAD, LOAD_DATES
from starward.plans.warehouse import Warehouse
from starward.session import has_table, stored
from starward.sources import Tables, read_drop_folder

STAGING_COLUMNS = [
    "business_date",
    "site_clinic_id",
    "delivery_id",
    "line_no",
    "file_path",
    "time_text",
    "clinic_text",
    "patient_text",
    "doctor_text",
    "procedure_text",
    "charge_text",
]

#: CSV options of the patient files: a header, doubled quotes, no trimming, nulls written as ``\N``
#: and empty text as ``""``, so that an empty field and a missing one stay different when the
#: files are read back (the reader takes all but ``emptyValue``).
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\\N",
    "emptyValue": '""',
}

PATIENT_FILE_SCHEMA = T.StructType(
    [
        T.StructField("delivery_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("site_clinic_id", T.LongType()),
        *[T.StructField(c, T.StringType()) for c in drops.PATIENT_FIELDS],
        T.StructField("is_valid", T.BooleanType()),
        T.StructField("reason", T.StringType()),
        T.StructField("business_date", T.DateType()),
    ]
)


def _replace_dates(df: DataFrame, path: str, dates: DataFrame, partition_by: Sequence[str] = ("business_date",), fmt: str = "parquet", **options) -> None:
    """Replace every partition of ``dates`` with the rows that ``df`` holds for it, which may be none.

    Rows are rebalanced by the partition columns first, so each output folder gets a few files
    instead of one per task; AQE splits a folder that holds a skewed share of the rows. A partition
    that lost all its rows since an earlier run is overwritten with an empty one.
    """
    emptied, kind = [], "text" if fmt == "csv" else fmt
    if has_table(df.sparkSession, path, kind):
        df = df.checkpoint(eager=True)  # a rerun reads the rows twice
        stored = df.sparkSession.read.format(kind).load(path).select(*partition_by).distinct()
        stored = stored.join(dates, dates.columns, "left_semi")
        emptied = stored.join(df.select(*partition_by).distinct(), list(partition_by), "left_anti").collect()
    writer = df.hint("rebalance", *partition_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_by).options(**options).format(fmt).save(path)
    for partition in emptied:
        folder = "/".join([path, *[f"{name}={partition[name]}" for name in partition_by]])
        df.drop(*partition_by).limit(0).write.mode("overwrite").options(**options).format(fmt).save(folder)


def _first_id(path: str, existing: DataFrame, id_col: str) -> int:
    """One more than the largest id ``existing`` had at the first load into ``path``.

    It is stored then, so later loads give the same ids even after the appended rows have joined
    ``existing``.
    """
    spark = existing.sparkSession
    if not has_table(spark, path):
        top = existing.agg(F.max(id_col)).first()[0]
        spark.createDataFrame([(int(top or 0) + 1,)], "first_id bigint").write.parquet(path)
    return spark.read.parquet(path).first()["first_id"]


def _read_back(written: DataFrame, path: str) -> DataFrame:
    """The stored rows of ``path``, which may be none, with the columns of ``written``."""
    spark = written.sparkSession
    if not has_table(spark, path):
        return spark.createDataFrame([], written.schema)
    return spark.read.schema(written.schema).parquet(path).select(*written.columns)


def _in_parallel(*writes) -> None:
    """Run independent writes from parallel threads, so their Spark jobs share the cluster."""
    with ThreadPoolExecutor(max_workers=len(writes)) as pool:
        for future in [pool.submit(w) for w in writes]:
            future.result()


def stage_visit_lines(parsed: DataFrame, path: str) -> DataFrame:
    """Land well-formed visit lines as raw text, partitioned by business date and site clinic.

    Only the dates present in ``parsed`` are replaced, so staging the same dates twice, or
    in any order, leaves the same rows. Returns the staged rows read back.
    """
    ok = parsed.filter(F.col("status") == "ok").select(*STAGING_COLUMNS)
    _replace_dates(ok, path, parsed.select("business_date").distinct(), ["business_date", "site_clinic_id"])
    back = _read_back(ok, path)
    return back.select(
        F.col("business_date").cast("date"),
        F.col("site_clinic_id").cast("bigint"),
        *STAGING_COLUMNS[2:],
    )


def split_patient_files(validated: DataFrame, path: str) -> DataFrame:
    """Write accepted and rejected patient rows as two CSV datasets with headers, untrimmed.

    ``<path>/accepted`` and ``<path>/rejected`` are partitioned by business date and replace only
    the dates written. Returns both read back, which together hold every input row once.
    """
    cols = [f.name for f in PATIENT_FILE_SCHEMA.fields if f.name != "business_date"]
    rows = validated.select(*cols, "business_date")
    dates = rows.select("business_date").distinct()
    _in_parallel(
        lambda: _replace_dates(rows.filter(F.col("is_valid")), f"{path}/accepted", dates, fmt="csv", **CSV_OPTIONS),
        lambda: _replace_dates(rows.filter(~F.col("is_valid")), f"{path}/rejected", dates, fmt="csv", **CSV_OPTIONS),
    )
    spark = validated.sparkSession
    read_options = {k: v for k, v in CSV_OPTIONS.items() if k != "emptyValue"}
    reader = spark.read.schema(PATIENT_FILE_SCHEMA).options(**read_options)
    both = spark.createDataFrame([], PATIENT_FILE_SCHEMA)
    for part in ("accepted", "rejected"):
        if has_table(spark, f"{path}/{part}", "text"):
            both = both.unionByName(reader.csv(f"{path}/{part}"))
    return both.select(
        "delivery_id", "line_no", "business_date", "site_clinic_id", *drops.PATIENT_FIELDS, "is_valid", "reason"
    )


def append_patients(validated: DataFrame, converted: DataFrame, patient_snapshots: DataFrame, dates: DataFrame, out: str) -> DataFrame:
    """Store the new patients of ``dates`` in ``<out>/patients``, replacing those dates, and read them back."""
    base = _first_id(f"{out}/_first_ids/patients", patient_snapshots, "patient_id")
    rows = drops.patients_append(validated, converted, base)
    _replace_dates(rows, f"{out}/patients", dates)
    return _read_back(rows, f"{out}/patients")


def flag_reject_days(checked: DataFrame, validated: DataFrame, out: str) -> DataFrame:
    """Store the reject counts of the given days in ``<out>/reject_counts``, replacing those days, and flag unusual ones of all stored."""
    counts = drops.reject_counts(checked, validated).checkpoint(eager=True)
    _replace_dates(counts, f"{out}/reject_counts", counts.select("business_date").distinct())
    return drops.unusual_reject_days(_read_back(counts, f"{out}/reject_counts"))


#: What new registrations are compared on, and the combinations by which they find known patients.
MATCHED_FIELDS = ("fname", "lname", "email", "address", "city", "state", "zip_code")
MATCHING_KEYS = (("email",), ("address",), ("fname", "lname"), ("lname", "zip_code"))


def recognise_patients(known: DataFrame, registrations: DataFrame, out: str) -> DataFrame:
    """Tell registrations of known patients from new ones before they are appended.

    Recognised ones go to ``<out>/recognised`` with their ``known_id`` and its ``probability``, all
    others to ``<out>/new_patients``. Returns every registration's id, ``known_id`` and ``probability``.
    """
    spark = known.sparkSession
    matches = link_records(known, registrations, "patient_id", MATCHED_FIELDS, MATCHING_KEYS).select("patient_id", "known_id", "probability")
    matches.write.mode("overwrite").parquet(f"{out}/matches")
    matches = spark.read.schema(matches.schema).parquet(f"{out}/matches")
    split = registrations.join(matches, "patient_id")
    split.filter(F.col("known_id").isNotNull()).write.mode("overwrite").parquet(f"{out}/recognised")
    split.filter(F.col("known_id").isNull()).drop("known_id", "probability").write.mode("overwrite").parquet(f"{out}/new_patients")
    return matches


def append_visits(merged: DataFrame, orphans: DataFrame, visit_records: DataFrame, dates: DataFrame, out: str) -> DataFrame:
    """Store the visits of ``dates`` that name known ids in ``<out>/visits``, replacing those dates, and read them back."""
    rows = drops.visits_append(merged, orphans, _first_id(f"{out}/_first_ids/visits", visit_records, "visit_id"))
    _replace_dates(rows, f"{out}/visits", dates)
    return _read_back(rows, f"{out}/visits")


def append_checked_visits(checked: DataFrame, visit_records: DataFrame, dates: DataFrame, out: str) -> DataFrame:
    """``append_visits`` for stored visits that carry the references they lack.

    The numbering reads its rows twice; this way it neither checks references again nor has to find
    the orphans among all visits.
    """
    base = _first_id(f"{out}/_first_ids/visits", visit_records, "visit_id")
    rows = drops.checked_visits_append(checked, checked.filter(F.size("_missing") == 0), base)
    _replace_dates(rows, f"{out}/visits", dates)
    return _read_back(rows, f"{out}/visits")


def release_held_visits(merged: DataFrame, tables: Tables, loads: Sequence[dt.date], out: str) -> DataFrame:
    """Append held-back visits once a load knows all their ids; returns every held visit with its release date.

    Released visits go to ``<out>/released_visits`` by release date, each replaced as a whole, so a
    rerun appends none twice.
    """
    held = drops.held_visits(merged, tables, loads).checkpoint(eager=True)
    base = _first_id(f"{out}/_first_ids/visits", tables.visit_records, "visit_id")
    days = tables.spark.createDataFrame([(d,) for d in loads], "released_on date")
    _replace_dates(drops.released_visits_append(held, base), f"{out}/released_visits", days, ["released_on"])
    return held


def load_drop_folder(spark: SparkSession, folder: str, out: str, expected: DataFrame | None = None) -> DataFrame:
    """Load a folder of raw CSV drop files and return the typed visits with their source file.

    Accepted and rejected patients go to ``<out>/patient_files``, faulty visit lines with their
    reason to ``<out>/visit_quarantine``. Files of ``expected`` (``file_path``) that the folder
    lacks are skipped with a warning.
    """
    drop = read_drop_folder(spark, folder)
    if expected is not None:
        lost = expected.select("file_path").distinct().join(drop.drop_files, "file_path", "left_anti")
        for row in lost.toLocalIterator():
            logging.getLogger(__name__).warning("skipping a listed file that is missing: %s", row["file_path"])
    split_patient_files(drops.patient_drop_validation(drops.patient_line_parse(drop.drop_files, drop.patient_lines)), f"{out}/patient_files")
    checked = stored(drops.visit_line_check(drops.visit_line_parse(drop.drop_files, drop.visit_lines)), "checked-lines")
    _replace_dates(drops.visit_line_quarantine(checked), f"{out}/visit_quarantine", checked.select("business_date").distinct())
    columns = ["visit_ts", "clinic_id", "patient_id", "doctor_id", "procedure_id", "charge"]
    return checked.filter(F.col("reason").isNull()).select("file_path", "business_date", *columns)


def recover_quarantined(tables: Tables, out: str) -> DataFrame:
    """Visit lines that a corrected redelivery fixed; their number per date and site goes to ``<out>/recovered_lines``."""
    files = tables.drop_files.unionByName(tables.resent_files.select(*tables.drop_files.columns))
    lines = tables.visit_lines.select("delivery_id", "line_no", "line").unionByName(tables.resent_lines.select("delivery_id", "line_no", "line"))
    recovered = drops.quarantine_recovery(files, lines).checkpoint(eager=True)
    recovered.groupBy("business_date", "site_clinic_id").agg(F.count(F.lit(1)).alias("lines")).write.parquet(f"{out}/recovered_lines")
    return recovered


def _per_date(df: DataFrame, name: str) -> DataFrame:
    return df.groupBy("business_date").agg(F.count(F.lit(1)).alias(name))


COUNT_COLUMNS = [
    "visit_line_rows",
    "visit_lines_quarantined",
    "visits_merged",
    "visits_orphaned",
    "visits_appended",
    "patient_rows",
    "patients_accepted",
    "patients_rejected",
    "patients_appended",
]


def daily_file_load(tables: Tables, out: str) -> DataFrame:
    """Load all deliveries into ``out`` and return per business date what each stage produced."""
    catalog = drops.drop_file_catalog(tables)
    dates = drops.drop_layouts(tables.drop_files).select("business_date").distinct()

    # Patients first: parse, validate, split into two files, convert, append with new ids.
    # Frames that feed several outputs are persisted, so each line is parsed once; a lost
    # executor's cached blocks are recomputed from the lineage.
    validated = drops.patient_drop_validation(drops.patient_line_parse(tables.drop_files, tables.patient_lines)).persist()
    split = split_patient_files(validated, f"{out}/patient_files")
    converted = drops.strict_convert_patients(split)
    quarantine = converted.filter(~F.col("ok")).join(split.select("delivery_id", "line_no", "business_date"), ["delivery_id", "line_no"])
    _replace_dates(quarantine, f"{out}/patient_quarantine", dates)
    appended_patients = append_patients(split, converted, tables.patient_snapshots, dates, out)

    # Visits: stage raw text, quarantine bad lines, merge, check references, append.
    checked = drops.visit_line_check(drops.visit_line_parse(tables.drop_files, tables.visit_lines)).persist()
    quarantined, merging = drops.visit_line_quarantine(checked), drops.visit_drop_merge(checked)
    _in_parallel(
        lambda: stage_visit_lines(checked, f"{out}/staging"),
        lambda: _replace_dates(quarantined, f"{out}/visit_quarantine", dates),
        lambda: _replace_dates(merging, f"{out}/merged_visits", dates),
    )
    merged = _read_back(merging, f"{out}/merged_visits")
    referring = stored(drops.with_missing(merged, tables), "checked-visits")
    _replace_dates(drops.orphans_of(referring), f"{out}/visit_orphans", dates)
    appended_visits = append_checked_visits(referring, tables.visit_records, dates, out)

    orphaned = referring.filter(F.size("_missing") > 0).dropna(subset=drops.MERGED_COLUMNS)
    counts = [
        catalog.filter(F.col("kind") == "Visits").groupBy("business_date").agg(F.sum("line_rows").alias("visit_line_rows")),
        _per_date(_read_back(quarantined, f"{out}/visit_quarantine"), "visit_lines_quarantined"),
        _per_date(merged, "visits_merged"),
        _per_date(orphaned, "visits_orphaned"),
        _per_date(appended_visits, "visits_appended"),
        _per_date(split, "patient_rows"),
        _per_date(split.filter(F.col("is_valid")), "patients_accepted"),
        _per_date(split.filter(~F.col("is_valid")), "patients_rejected"),
        _per_date(appended_patients, "patients_appended"),
    ]
    result = catalog.select("business_date").distinct()
    for c in counts:
        result = result.join(c, "business_date", "left")
    result = result.select(
        "business_date", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in COUNT_COLUMNS]
    ).checkpoint(eager=True)
    validated.unpersist()
    checked.unpersist()
    return result


def end_to_end_daily_run(tables: Tables, out: str) -> DataFrame:
    """Daily load, then the warehouse refresh over the operational tables it appended to.

    Appended visits become live versions recorded at the start of the day after their business
    date; appended patients join every snapshot dated on or after their business date. Returns
    the rows of each stage's main output.
    """
    spark = tables.spark
    loaded = daily_file_load(tables, f"{out}/daily_load").checkpoint(eager=True)
    new_visits = spark.read.parquet(f"{out}/daily_load/visits").select(
        "visit_id",
        "visit_ts",
        "clinic_id",
        "patient_id",
        "doctor_id",
        "procedure_id",
        "charge",
        F.date_add("business_date", 1).cast("timestamp_ntz").alias("recorded_at"),
        F.lit(False).alias("is_void"),
    )
    new_patients = spark.read.parquet(f"{out}/daily_load/patients")
    later = F.filter(F.array(*[F.lit(d) for d in LOAD_DATES]), lambda d: d >= F.col("business_date"))
    patients_in = new_patients.withColumn("snapshot_date", F.explode(later)).select(*tables.patient_snapshots.columns)
    combined = tables.with_tables(
        visit_records=tables.visit_records.select(*new_visits.columns).unionByName(new_visits),
        patient_snapshots=tables.patient_snapshots.unionByName(patients_in),
    )
    wh = Warehouse(spark, combined, f"{out}/warehouse")
    status = wh.run().checkpoint(eager=True)
    folder = reports.export_reports(
        {
            "patient_visits": reports.rpt_patient_visits(wh, LAST_LOAD),
            "doctor_shifts": reports.rpt_doctor_shifts(wh, LAST_LOAD),
        },
        f"{out}/reports",
        dt.date.today(),
    )
    rows = [
        ("daily_file_load", "visits_appended", loaded.agg(F.sum("visits_appended")).first()[0] or 0),
        ("daily_file_load", "patients_appended", loaded.agg(F.sum("patients_appended")).first()[0] or 0),
        ("warehouse_refresh", "failed_steps", status.filter(F.col("status") != 1).count()),
    ]
    for name in ("patient_visits", "doctor_shifts"):
        rows.append(("reports", name, spark.read.option("header", True).csv(f"{folder}/{name}").count()))
    return spark.createDataFrame(rows, "stage string, item string, rows bigint")
