"""The warehouse's dimensions and facts against plain-Python models over the four loads."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from starward import queries
from tests import models
from tests.conftest import data_root

TYPE1 = {
    "scd1_clinics": ("extract_clinics", "clinic_id", ["clinic_name", "city", "state", "zip"], "clinic_key",
                     [("visit_records_as_of", "clinic_id"), ("doctor_shifts_as_of", "clinic_id")], True),
    "scd1_doctors": ("extract_doctors", "doctor_id", ["full_name", "email_address", "city", "state", "zip"], "doctor_key",
                     [("visit_records_as_of", "doctor_id"), ("doctor_shifts_as_of", "doctor_id")], True),
    "scd1_procedures": ("extract_procedures", "procedure_id", ["procedure_name", "procedure_desc", "charge"], "procedure_key",
                        [("visit_records_as_of", "procedure_id")], True),
    "scd1_shifts": ("extract_shifts", "shift_id", ["start_s", "end_s"], "shift_key",
                    [("doctor_shifts_as_of", "shift_id")], False),
}
DATASETS = ["sf0.01", "odd"]


def _root(dataset):
    root = os.path.join(data_root(), dataset)
    if not os.path.isdir(root):
        pytest.skip(f"{root} missing")
    return root


def _norm(v):
    return models._py(v)


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", sorted(TYPE1))
def test_type1_matches_model(spark, name, dataset):
    root = _root(dataset)
    extract, id_col, cols, key_col, used_from, dated = TYPE1[name]
    sources = models.extract(root, extract, id_col, cols)
    want = models.scd1(sources, models.used_ids(root, used_from), dated)
    rows = getattr(queries, name)(spark, root).collect()
    got = [(r["load_date"], r[id_col], r["action"], *[_norm(r[c]) for c in cols]) for r in rows]
    assert Counter(got) == Counter(want)

    # Keys: one per id from insert to delete, unique, growing from load to load, never reused.
    tenure, seen, by_load = {}, set(), {}
    for r in sorted(rows, key=lambda r: r["load_date"]):
        k, i, a = r[key_col], r[id_col], r["action"]
        if a == "insert":
            assert k not in seen
            seen.add(k)
            tenure[i] = k
            by_load.setdefault(r["load_date"], []).append(k)
        elif a == "delete":
            assert k is None
            tenure.pop(i, None)
        else:
            assert k == tenure[i]
    loads = sorted(by_load)
    for a, b in zip(loads, loads[1:]):
        assert min(by_load[b]) > max(k for d in loads if d <= a for k in by_load[d])


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("mode", ["scd2_patients", "scd2_patients_reference_mode"])
def test_type2_matches_model(spark, mode, dataset):
    root = _root(dataset)
    cols = ["full_name", "city", "state", "zip_code"]
    sources = models.extract(root, "extract_patients", "patient_id", cols)
    model = models.scd2_current if mode == "scd2_patients" else models.scd2_reference
    want = model(sources)
    rows = getattr(queries, mode)(spark, root).collect()
    got = [(r["patient_id"], r["start_date"], r["end_date"], r["is_current"], *[_norm(r[c]) for c in cols]) for r in rows]
    assert Counter(got) == Counter(want)
    keys = [r["patient_key"] for r in rows]
    assert len(set(keys)) == len(keys) and None not in keys


@pytest.mark.parametrize("dataset", DATASETS)
def test_fact_sync_is_the_change_between_lookups(spark, dataset):
    root = _root(dataset)
    lookup = queries.fact_visits_lookup(spark, root).collect()
    sync = queries.fact_visits_sync(spark, root).collect()
    by_load = {}
    for r in lookup:
        by_load.setdefault(r["load_date"], {})[r["visit_id"]] = r
    loads = sorted(by_load)
    match = ["clinic_key", "patient_key", "doctor_key", "procedure_key"]
    expected = Counter()
    prev = {}
    for d in loads:
        cur = by_load[d]
        for vid, r in cur.items():
            p = prev.get(vid)
            if p is None or any(p[m] != r[m] for m in match):
                expected[(d, vid, "insert")] += 1
                if p is not None:
                    expected[(d, vid, "delete")] += 1
            elif p["date_key"] != r["date_key"] or p["charge"] != r["charge"]:
                expected[(d, vid, "update")] += 1
            else:
                expected[(d, vid, "unchanged")] += 1
        for vid in prev:
            if vid not in cur:
                expected[(d, vid, "delete")] += 1
        prev = cur
    assert Counter((r["load_date"], r["visit_id"], r["action"]) for r in sync) == expected


@pytest.mark.parametrize("dataset", DATASETS)
def test_refresh_steps_all_succeed_and_rerun_changes_nothing(spark, dataset):
    root = _root(dataset)
    status = queries.warehouse_refresh(spark, root).collect()
    assert len(status) == 32 and all(r["status"] == 1 for r in status)
    rerun = queries.warehouse_rerun(spark, root).collect()
    assert len(rerun) == 8
    for r in rerun:
        assert r["status"] == 1 and r["inserted"] == 0 and r["updated"] == 0 and r["deleted"] == 0
    calendar = [r for r in rerun if r["step"] == "dim_dates"][0]
    assert calendar["unchanged"] == 7670


@pytest.mark.parametrize("dataset", DATASETS)
def test_patient_moves_follow_the_history(spark, dataset):
    root = _root(dataset)
    versions = {}
    for r in queries.scd2_patients(spark, root).collect():
        versions.setdefault(r["patient_id"], []).append(r)
    want = Counter()
    for pid, vs in versions.items():
        vs.sort(key=lambda r: r["start_date"])
        for a, b in zip(vs, vs[1:]):
            if (a["city"], a["state"], a["zip_code"]) != (b["city"], b["state"], b["zip_code"]):
                want[(pid, b["start_date"], a["city"], b["city"], a["state"], b["state"], a["zip_code"], b["zip_code"])] += 1
    got = Counter(tuple(r) for r in queries.patient_moves(spark, root).collect())
    assert got == want


@pytest.mark.parametrize("dataset", DATASETS)
def test_delete_guard_counts_uses_in_force(spark, dataset):
    from tests.oracle import duckdb_rows, reference_sql

    root = _root(dataset)
    visits = duckdb_rows(reference_sql("visit_records_as_of"), root)
    shifts = duckdb_rows(reference_sql("doctor_shifts_as_of"), root)
    cols = {"clinic": "clinic_id", "doctor": "doctor_id", "procedure": "procedure_id"}
    rows = queries.dimension_delete_guard(spark, root).collect()
    kept = Counter()
    for name in ("scd1_clinics", "scd1_doctors", "scd1_procedures"):
        for r in getattr(queries, name)(spark, root).collect():
            if r["action"] == "kept":
                kept[(r["load_date"], name.split("_")[1][:-1])] += 1
    assert Counter((r["load_date"], r["dimension"]) for r in rows) == kept
    for r in rows:
        col = cols[r["dimension"]]
        at = visits[(visits["load_date"].map(models._py) == r["load_date"]) & (visits[col] == r["natural_id"])]
        assert r["visit_uses"] == len(at)
        if r["dimension"] != "procedure":
            at = shifts[(shifts["load_date"].map(models._py) == r["load_date"]) & (shifts[col] == r["natural_id"])]
            assert r["shift_uses"] == len(at)
        else:
            assert r["shift_uses"] == 0


def test_an_empty_snapshot_fails_its_step_and_stops_the_load(spark, scratch):
    import datetime as dt

    from pyspark.sql import functions as F

    from starward.plans.warehouse import Warehouse
    from starward.sources import Tables

    root = _root("sf0.001")
    tables = Tables(spark, root)
    # The clinic snapshot of the second load is withheld, as a broken extract would be.
    broken = tables.with_tables(clinic_sites=tables.clinic_sites.filter(F.col("snapshot_date") != F.lit(dt.date(2024, 3, 1))))
    wh = Warehouse(spark, broken, os.path.join(scratch, "wh"), loads=[dt.date(2024, 1, 1), dt.date(2024, 3, 1)])
    rows = wh.run().collect()
    second = {r["step"]: r["status"] for r in rows if r["load_date"] == dt.date(2024, 3, 1)}
    assert second["dim_clinics"] == -1
    assert "fact_visits" not in second and "fact_doctor_shifts" not in second
    assert all(r["status"] == 1 for r in rows if r["load_date"] == dt.date(2024, 1, 1))
    log = wh.spark.read.parquet(f"{wh.root}/etl_log").collect()
    assert any(r["action"] == "dim_clinics" and r["message"].startswith("error") for r in log)


def test_a_restarted_refresh_resumes_with_the_same_tables_and_keys(spark, scratch):
    from starward.plans.schedule import LOAD_DATES
    from starward.plans.warehouse import Warehouse
    from starward.sources import Tables

    root = _root("sf0.001")
    whole = Warehouse(spark, Tables(spark, root), os.path.join(scratch, "whole"))
    whole.run()
    part = os.path.join(scratch, "part")
    Warehouse(spark, Tables(spark, root), part).run(loads=LOAD_DATES[:2])
    # A new job on the same folder picks up where the first one stopped.
    resumed = Warehouse(spark, Tables(spark, root), part, resume=True)
    resumed.run(loads=LOAD_DATES[2:])
    for step in ("dim_clinics", "dim_doctors", "dim_procedures", "dim_shifts", "dim_patients", "fact_visits", "fact_doctor_shifts"):
        a = Counter(tuple(r) for r in whole.changes(step).collect())
        b = Counter(tuple(r) for r in resumed.changes(step).collect())
        assert a == b, step
