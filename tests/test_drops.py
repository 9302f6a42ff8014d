"""Drop-file jobs against Python's csv module and pandas on the test tables, odd rows included."""

from __future__ import annotations

import csv
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starward import queries
from starward.plans import drops
from starward.plans.load import split_patient_files, stage_visit_lines
from starward.sources import Tables
from tests.conftest import data_root

DATASETS = ["sf0.01", "odd"]
FIELDS = drops.PATIENT_FIELDS


def _root(dataset):
    root = os.path.join(data_root(), dataset)
    if not os.path.isdir(root):
        pytest.skip(f"{root} missing")
    return root


@pytest.mark.parametrize("dataset", DATASETS)
def test_patient_parse_matches_csv_module(spark, dataset):
    root = _root(dataset)
    t = Tables(spark, root)
    layouts = {r["delivery_id"]: r for r in drops.drop_layouts(t.drop_files).collect()}
    lines = {(r["delivery_id"], r["line_no"]): r["line"] for r in t.patient_lines.collect()}
    got = {(r["delivery_id"], r["line_no"]): r for r in queries.patient_line_parse(spark, root).collect()}
    want_keys = {k for k in lines if k[0] in layouts}
    assert set(got) == want_keys
    for key in want_keys:
        lay, row = layouts[key[0]], got[key]
        fields = next(csv.reader([lines[key]]), [])
        if not lay["layout_ok"]:
            assert row["status"] == "bad_header"
        elif len(fields) != 7:
            assert row["status"] == "field_count", (lines[key], fields)
        else:
            assert row["status"] == "ok"
            named = dict(zip(lay["names"], fields))
            assert tuple(row[f] for f in FIELDS) == tuple(named[f] for f in FIELDS), lines[key]


@pytest.mark.parametrize("dataset", DATASETS)
def test_split_files_round_trip_every_row_once(spark, dataset, scratch):
    root = _root(dataset)
    t = Tables(spark, root)
    validated = drops.patient_drop_validation(drops.patient_line_parse(t.drop_files, t.patient_lines))
    back = split_patient_files(validated, os.path.join(scratch, "split"))
    cols = validated.columns
    assert Counter(tuple(r) for r in back.select(cols).collect()) == Counter(tuple(r) for r in validated.collect())


@pytest.mark.parametrize("dataset", DATASETS)
def test_strict_convert_matches_rules(spark, dataset):
    root = _root(dataset)
    t = Tables(spark, root)
    validated = drops.patient_drop_validation(drops.patient_line_parse(t.drop_files, t.patient_lines))
    widths = dict(drops.PATIENT_WIDTHS)
    rows = {(r["delivery_id"], r["line_no"]): r for r in validated.filter("is_valid").collect()}
    got = {(r["delivery_id"], r["line_no"]): r for r in drops.strict_convert_patients(validated).collect()}
    assert set(got) == set(rows)
    for k, r in rows.items():
        reason = next((c for c, w in drops.PATIENT_WIDTHS if len(r[c]) > w), None)
        z = r["zipcode"]
        if reason is None and not (z == "" or (z.isascii() and z.isdigit() and 1 <= len(z) <= 9)):
            reason = "zipcode"
        assert got[k]["reason"] == reason
        assert got[k]["zip_code"] == (int(z) if reason is None and z != "" else None)


@pytest.mark.parametrize("dataset", DATASETS)
def test_patient_summaries_match_pandas(spark, dataset):
    root = _root(dataset)
    t = Tables(spark, root)
    validated = drops.patient_drop_validation(drops.patient_line_parse(t.drop_files, t.patient_lines))
    pdf = validated.toPandas()
    counts = {(r["business_date"], r["site_clinic_id"]): tuple(r)[2:] for r in drops.validation_counts(validated).collect()}
    for (d, c), g in pdf.groupby(["business_date", "site_clinic_id"], dropna=False):
        want = (
            int(g["is_valid"].sum()),
            int((~g["is_valid"]).sum()),
            int((g["reason"] == "email").sum()),
            int((g["reason"].notna() & (g["reason"] != "email")).sum()),
        )
        assert counts[(d, c)] == want
    dups = {tuple(r[f] for f in FIELDS): r["copies"] for r in drops.new_patient_duplicates(validated).collect()}
    acc = pdf[pdf["is_valid"]]
    want_dups = Counter(tuple(x) for x in acc[FIELDS].itertuples(index=False, name=None))
    assert dups == {k: v for k, v in want_dups.items() if v >= 2}


@pytest.mark.parametrize("dataset", DATASETS)
def test_visit_ids_unique_above_existing_and_stable(spark, dataset):
    root = _root(dataset)
    first = queries.visits_append(spark, root).collect()
    second = queries.visits_append(spark, root).collect()
    top = Tables(spark, root).visit_records.agg(F.max("visit_id")).first()[0]
    ids = [r["visit_id"] for r in first]
    assert len(set(ids)) == len(ids) and min(ids) > top
    assert Counter(tuple(r) for r in first) == Counter(tuple(r) for r in second)


@pytest.mark.parametrize("dataset", DATASETS)
def test_staging_twice_is_staging_once(spark, dataset, scratch):
    root = _root(dataset)
    t = Tables(spark, root)
    parsed = drops.visit_line_parse(t.drop_files, t.visit_lines)
    path = os.path.join(scratch, "staging")
    once = Counter(tuple(r) for r in stage_visit_lines(parsed, path).collect())
    dates = [r[0] for r in parsed.select("business_date").distinct().limit(3).collect()]
    stage_visit_lines(parsed.filter(F.col("business_date").isin(dates)), path)
    twice = Counter(tuple(r) for r in stage_visit_lines(parsed, path).collect())
    assert once == twice
    assert sum(once.values()) == parsed.filter("status = 'ok'").count()


@pytest.mark.parametrize("dataset", DATASETS)
def test_daily_load_counts_add_up(spark, dataset):
    root = _root(dataset)
    rows = queries.daily_file_load(spark, root).collect()
    for r in rows:
        assert r["visits_merged"] == r["visits_orphaned"] + r["visits_appended"]
        assert r["patient_rows"] == r["patients_accepted"] + r["patients_rejected"]
        assert r["patients_appended"] <= r["patients_accepted"]


def test_a_date_with_an_unconvertible_visit_appends_nothing(spark):
    import datetime as dt
    from decimal import Decimal

    schema = "business_date date, visit_ts timestamp_ntz, clinic_id bigint, patient_id bigint, doctor_id bigint, procedure_id bigint, charge decimal(19,4)"
    d1, d2 = dt.date(2024, 1, 2), dt.date(2024, 1, 3)
    t = dt.datetime(2024, 1, 2, 9, 0)
    merged = spark.createDataFrame(
        [(d1, t, 1, 2, 3, 4, Decimal("10")), (d1, t, 1, 2, 3, 5, None), (d2, t, 1, 2, 3, 4, Decimal("11"))], schema
    )
    orphans = spark.createDataFrame([], schema + ", reference string")
    rows = drops.visits_append(merged, orphans, 100).collect()
    assert [(r["business_date"], r["charge"]) for r in rows] == [(d2, Decimal("11.0000"))]
    assert rows[0]["visit_id"] > 99


def test_checked_visits_append_without_looking_for_orphans_again(spark, scratch):
    import datetime as dt
    from decimal import Decimal

    from starward.plans.load import append_checked_visits

    schema = "business_date date, visit_ts timestamp_ntz, clinic_id bigint, patient_id bigint, doctor_id bigint, procedure_id bigint, charge decimal(19,4), _missing array<string>"
    d1, d2, t = dt.date(2024, 1, 2), dt.date(2024, 1, 3), dt.datetime(2024, 1, 2, 9, 0)
    rows = [(d1, t, 1, 2, 3, 4, Decimal(10), []), (d1, t, 1, 9, 3, 4, None, ["patient"]), (d2, t, 1, 2, 3, 4, Decimal(11), []), (d2, t, 1, 9, 3, 4, Decimal(12), ["patient"])]
    checked = spark.createDataFrame(rows, schema)
    records = spark.createDataFrame([(100,)], "visit_id bigint")
    found = append_checked_visits(checked, records, checked.select("business_date").distinct(), scratch).collect()
    assert [(r["business_date"], r["charge"]) for r in found] == [(d2, Decimal(11))]  # the other date holds a visit that didn't convert
    assert found[0]["visit_id"] > 100


def test_the_report_at_visit_shows_the_snapshot_in_force(spark):
    root = os.path.join(data_root(), "sf0.001")
    visits = queries.visits_append(spark, root).toPandas()
    expected = Counter()
    latest = {}
    for name, table in (("patient", "patient_snapshots"), ("doctor", "doctor_snapshots"), ("clinic", "clinic_sites"), ("procedure", "procedure_catalog")):
        shaped = getattr(queries, f"extract_{name}s")(spark, root).collect()
        latest[name] = {(r[f"{name}_id"], r["snapshot_date"]): r for r in shaped}
    dates = {name: sorted({day for _, day in found}) for name, found in latest.items()}
    for v in visits.itertuples():
        p, d, c, m = (latest[n][(getattr(v, f"{n}_id"), max(x for x in dates[n] if x <= v.business_date))] for n in ("patient", "doctor", "clinic", "procedure"))
        row = (v.visit_ts.to_pydatetime(), v.patient_id, p["full_name"], p["city"], p["state"], p["zip_code"], v.doctor_id, d["full_name"])
        expected[(*row, v.clinic_id, c["clinic_name"], v.procedure_id, m["procedure_name"], m["charge"], v.charge)] += 1
    assert Counter(map(tuple, queries.visit_report_at_visit(spark, root).collect())) == expected


def test_merging_and_validating_split_each_line_once(spark):
    files = spark.createDataFrame([], "delivery_id long, file_path string, site_code string, kind string, header string, arrived_at timestamp_ntz")
    lines = spark.createDataFrame([(1, 2, "")], "delivery_id long, line_no int, line string")
    files = files.unionByName(spark.range(1).select(F.col("id").alias("delivery_id"), *[F.lit(None).cast(files.schema[c].dataType).alias(c) for c in files.columns[1:]]))
    merged = drops.visit_drop_merge(drops.visit_line_check(drops.visit_line_parse(files, lines)))
    rejected = drops.patient_drop_validation(drops.patient_line_parse(files, lines)).filter("NOT is_valid")
    for df, splitter in ((merged, "split(line"), (rejected, "regexp_extract_all(")):
        assert df._jdf.queryExecution().optimizedPlan().toString().count(splitter) == 1
