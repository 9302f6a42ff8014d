"""Analytical reports recomputed in DuckDB from the published report rows, and plan checks."""

from __future__ import annotations

import os

import duckdb
import pytest

from starward import queries
from starward.sources import Tables
from tests.conftest import data_root
from tests.oracle import rows_of, spark_rows

DATASETS = ["sf0.01", "odd"]

ANALYSES = {
    "daily_clinic_revenue": (
        "rpt_patient_visits",
        "SELECT clinic_id, visit_date, count(*) AS visits, CAST(sum(charge) AS DECIMAL(38,4)) AS total_charge, "
        "count(DISTINCT patient_id) AS patients FROM r GROUP BY ALL",
    ),
    "monthly_procedure_mix": (
        "rpt_patient_visits",
        "WITH p AS (SELECT clinic_id, CAST(year(visit_date) * 100 + month(visit_date) AS INT) AS month_id, procedure_id, "
        "count(*) AS visits, CAST(sum(charge) AS DECIMAL(38,4)) AS total_charge FROM r GROUP BY ALL) "
        "SELECT *, visits / sum(visits) OVER (PARTITION BY clinic_id, month_id) AS share FROM p",
    ),
    "patient_visit_history": (
        "rpt_patient_visits",
        "SELECT patient_id, min(visit_date) AS first_visit, max(visit_date) AS last_visit, count(*) AS visits, "
        "CAST(sum(charge) AS DECIMAL(38,4)) AS total_charge, count(DISTINCT clinic_id) AS clinics FROM r GROUP BY ALL",
    ),
    "top_procedures_by_charge": (
        "rpt_patient_visits",
        "WITH p AS (SELECT clinic_id, year(visit_date) AS year, procedure_id, CAST(sum(charge) AS DECIMAL(38,4)) AS total_charge, "
        "count(*) AS visits FROM r GROUP BY ALL), k AS (SELECT *, row_number() OVER (PARTITION BY clinic_id, year "
        "ORDER BY total_charge DESC, procedure_id) AS rank FROM p) SELECT * FROM k WHERE rank <= 5",
    ),
    "doctor_hours_by_month": (
        "rpt_doctor_shifts",
        "SELECT doctor_id, CAST(year(shift_date) * 100 + month(shift_date) AS INT) AS month_id, count(*) AS shifts, "
        "sum(hours_worked) AS hours, sum(CASE WHEN hours_worked < 0 THEN hours_worked + 24 ELSE hours_worked END) AS hours_wrapped "
        "FROM r GROUP BY ALL",
    ),
    "returning_patient_rate": (
        "rpt_patient_visits",
        "WITH f AS (SELECT patient_id, min(visit_date) AS first FROM r GROUP BY ALL), "
        "b AS (SELECT f.patient_id, bool_or(r.visit_date > f.first AND r.visit_date <= f.first + 90) AS back "
        "FROM f JOIN r USING (patient_id) GROUP BY ALL) "
        "SELECT CAST(year(first) * 100 + month(first) AS INT) AS month_id, count(*) AS patients, "
        "count(*) FILTER (WHERE back) AS returned, count(*) FILTER (WHERE back) / count(*) AS rate "
        "FROM f JOIN b USING (patient_id) GROUP BY ALL",
    ),
}


def _root(dataset):
    root = os.path.join(data_root(), dataset)
    if not os.path.isdir(root):
        pytest.skip(f"{root} missing")
    return root


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", sorted(ANALYSES))
def test_analysis_matches_sql_over_report(spark, name, dataset):
    root = _root(dataset)
    source, sql = ANALYSES[name]
    r = spark_rows(getattr(queries, source)(spark, root))
    got_df = getattr(queries, name)(spark, root)
    want = duckdb.connect().execute(sql).fetchdf()
    cols = list(got_df.columns)
    assert rows_of(spark_rows(got_df), cols) == rows_of(want, cols)


@pytest.mark.parametrize("dataset", DATASETS)
def test_approximations_within_bounds(spark, dataset):
    root = _root(dataset)
    report = spark_rows(queries.rpt_patient_visits(spark, root))
    exact = report.assign(month_id=report["visit_date"].map(lambda d: d.year * 100 + d.month)).groupby(
        ["clinic_id", "month_id"]
    )["patient_id"].nunique()
    for row in queries.approx_distinct_patients(spark, root).collect():
        e = exact[(row["clinic_id"], row["month_id"])]
        assert abs(row["approx_patients"] - e) <= 0.05 * e
    charges = report.groupby("procedure_id")["charge"].apply(lambda s: sorted(float(x) for x in s))
    for row in queries.approx_charge_quantiles(spark, root).collect():
        cs = charges[row["procedure_id"]]
        n = len(cs)
        assert row["visits"] == n
        for q, v in ((0.5, row["p50"]), (0.9, row["p90"])):
            assert v in cs
            assert sum(c <= v for c in cs) >= (q - 0.01) * n
            assert sum(c < v for c in cs) <= (q + 0.01) * n


@pytest.mark.parametrize("dataset", DATASETS)
def test_duplicate_patient_clusters_match_union_find(spark, dataset):
    root = _root(dataset)
    snap = Tables(spark, root).patient_snapshots.filter("snapshot_date = DATE'2024-07-01'").dropDuplicates(["patient_id"]).collect()
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    groups = {}
    for r in snap:
        if r["email"] is not None and r["email"].strip(" ").lower() != "":
            groups.setdefault(("e", r["email"].strip(" ").lower()), []).append(r["patient_id"])
        if r["fname"] is not None and r["lname"] is not None and r["zip_code"] is not None:
            groups.setdefault(("n", r["fname"].lower(), r["lname"].lower(), r["zip_code"]), []).append(r["patient_id"])
    for ids in groups.values():
        for i in ids[1:]:
            union(ids[0], i)
    members = {}
    for i in parent:
        members.setdefault(find(i), []).append(i)
    want = {i: (min(m), len(m)) for m in members.values() if len(m) >= 2 for i in m}
    got = {r["patient_id"]: (r["cluster_id"], r["cluster_size"]) for r in queries.duplicate_patient_match(spark, root).collect()}
    assert got == want


PLAN_CHECKED = [
    "visit_records_as_of", "visit_drop_merge", "visit_line_quarantine", "foreign_key_check", "double_booked_shifts",
    "doctor_shift_coverage", "snapshot_diff", "rpt_patient_visits", "fact_visits_sync", "daily_clinic_revenue",
    "patient_drop_validation", "redelivery_check", "drop_gap_report", "visit_drop_orphans",
]


@pytest.mark.parametrize("name", PLAN_CHECKED)
def test_plans_stay_in_the_jvm_and_never_pair_everything(spark, name):
    root = _root("sf0.001")
    plan = getattr(queries, name)(spark, root)._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} uses {bad}"


def _scans(df) -> list[str]:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.split("\n") if "FileScan parquet" in line]


def test_snapshot_filters_and_columns_reach_the_scan(spark):
    root = _root("sf0.001")
    scans = _scans(queries.foreign_key_check(spark, root))
    parents = [s for s in scans if "snapshot_date" in s]
    assert parents and all("EqualTo(snapshot_date" in s for s in parents)
    # The parent scans read the id and the date only.
    assert all(len(s.split("FileScan parquet [", 1)[1].split("]", 1)[0].split(",")) == 2 for s in parents)
    scans = _scans(queries.procedure_price_history(spark, root))
    assert scans and all("procedure_name" not in s and "procedure_desc" not in s for s in scans)
