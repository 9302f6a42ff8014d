"""Audit jobs and persistent appends against plain Python over the same tables."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from starward import queries
from starward.plans import drops
from starward.plans.load import append_visits
from starward.plans.schedule import LOAD_DATES, NIGHTS
from starward.plans.warehouse import STEPS, Warehouse
from starward.sources import Tables
from tests.conftest import data_root

VISIT = "business_date date, visit_ts timestamp, clinic_id long, patient_id long, doctor_id long, procedure_id long, charge decimal(19,4)"


@pytest.fixture(scope="module")
def root():
    return os.path.join(data_root(), "sf0.001")


def test_visit_facts_hold_the_visits_with_four_known_ids(spark, root):
    visits = queries.visit_records_as_of(spark, root).collect()
    wh = queries.current_warehouse(spark, root)
    expected, facts = defaultdict(lambda: Counter()), defaultdict(lambda: [0, 0])
    known = {}
    for load in LOAD_DATES:
        for name in ("clinic", "patient", "doctor", "procedure"):
            rows = wh.state(f"dim_{name}s", load)
            rows = rows.filter("is_current = 1") if name == "patient" else rows
            known[load, name] = {r[0] for r in rows.select(f"{name}_id").collect()}
    in_fact = set()
    for v in visits:
        lost = [n for n in ("clinic", "patient", "doctor", "procedure") if v[f"{n}_id"] not in known[v["load_date"], n]]
        row = expected[v["load_date"], v["clinic_id"]]
        row.update(["source_visits", *[f"no_{n}" for n in lost]])
        row["source_charge"] += v["charge"]
        if not lost:
            in_fact.add((v["load_date"], v["visit_id"]))
            row["loaded_visits"] += 1
            row["loaded_charge"] += v["charge"]
            facts[v["load_date"], v["clinic_id"], v["visit_ts"].year * 100 + v["visit_ts"].month][0] += 1
            facts[v["load_date"], v["clinic_id"], v["visit_ts"].year * 100 + v["visit_ts"].month][1] += v["charge"]
    assert in_fact == {(r["load_date"], r["visit_id"]) for r in queries.fact_visits_lookup(spark, root).collect()}
    found = queries.warehouse_reconciliation(spark, root).collect()
    assert len(found) == len(expected)
    for r in found:
        assert all(r[c] == expected[r["load_date"], r["clinic_id"]][c] for c in r.asDict() if c not in ("load_date", "clinic_id"))
    restated = {}
    for before, after in zip(LOAD_DATES, LOAD_DATES[1:]):
        for clinic, month in {k[1:] for k in facts if k[0] in (before, after)}:
            a, b = (facts.get((load, clinic, month), [0, 0]) for load in (before, after))
            if a != b:
                restated[after, clinic, month] = (a[0], b[0], a[1], b[1])
    got = {(r["load_date"], r["clinic_id"], r["month_id"]): (r["visits_before"], r["visits_after"], r["charge_before"], r["charge_after"]) for r in queries.report_restatement(spark, root).collect()}
    assert got == restated and got


def test_reconciliation_compares_all_loads_in_one_pass(spark, root, capsys):
    found = queries.warehouse_reconciliation(spark, root)
    capsys.readouterr()
    found.explain()
    assert capsys.readouterr().out.count("Window [") == 1


def test_exported_reports_are_compressed_and_complete(spark, root, scratch):
    counts = {r["report"]: r["rows"] for r in queries.clinic_reports_export(spark, root, scratch, dt.date(2024, 7, 2)).collect()}
    for report, query in (("patient_visits", queries.rpt_patient_visits), ("doctor_shifts", queries.rpt_doctor_shifts)):
        folder = os.path.join(scratch, "clinic_reports_2024-07-02", report)
        files = [name for name in os.listdir(folder) if name.startswith("part-")]
        assert files and all(name.endswith(".csv.gz") for name in files)
        expected = query(spark, root)
        found = spark.read.option("header", True).option("escape", '"').csv(folder)
        assert found.columns == expected.columns and found.count() == expected.count() == counts[report]


def test_a_snapshot_shows_the_warehouse_of_its_day(spark, root):
    rows = queries.warehouse_snapshot_at(spark, root)
    counts = {r["table_name"]: r["count"] for r in rows.groupBy("table_name").count().collect()}
    wh = queries.current_warehouse(spark, root)
    assert counts == {step: wh.state(step, LOAD_DATES[2]).count() for step in STEPS}
    assert rows.filter(F.col("start_date") > F.lit(LOAD_DATES[2])).isEmpty()
    assert rows.filter("is_current = 1 and end_date is not null").isEmpty()
    with pytest.raises(ValueError):
        queries.warehouse_snapshot_at(spark, root, dt.date(2024, 6, 1))


def test_nightly_runs_end_where_one_run_over_all_dates_does(spark, root, scratch):
    nights = [NIGHTS[0], NIGHTS[3]]
    changed = queries.nightly_refresh(spark, root, nights)
    whole = Warehouse(spark, Tables(spark, root), f"{scratch}/whole", loads=[*LOAD_DATES[:3], *nights], between_snapshots=True)
    whole.run()
    facts = whole.changes("fact_visits").filter(F.col("load_date").isin(nights) & F.col("action").isin("insert", "update", "delete"))
    expected = Counter(tuple(r) for r in facts.select("load_date", "visit_id", "action", "charge").collect())
    assert Counter(tuple(r) for r in changed.filter("step = 'fact_visits'").select("run_date", "id", "action", "charge").collect()) == expected
    opened = changed.filter("step = 'dim_patients' and action = 'insert'").count()
    assert opened == whole.state("dim_patients").filter(F.col("start_date").isin(nights)).count()


def test_held_visits_wait_for_a_load_that_knows_all_ids(spark, root, scratch):
    tables = Tables(spark, root)
    merged = queries.visit_drop_merge(spark, root)
    snapshots = defaultdict(lambda: defaultdict(set))
    for _, col, table, id_col in drops.VISIT_REFERENCES:
        for r in getattr(tables, table).select("snapshot_date", id_col).collect():
            snapshots[col][r[0]].add(r[1])

    def known(col, value, day):
        past = [d for d in snapshots[col] if d <= day]
        return bool(past) and value in snapshots[col][max(past)]

    expected = Counter()
    for v in merged.collect():
        if not all(known(c, v[c], v["business_date"]) for c in snapshots):
            ready = [d for d in LOAD_DATES if d > v["business_date"] and all(known(c, v[c], d) for c in snapshots)]
            expected[(*v, min(ready, default=None))] += 1
    for _ in range(2):
        assert Counter(map(tuple, queries.orphan_visit_release(spark, root, scratch).collect())) == expected
        stored = spark.read.parquet(f"{scratch}/released_visits")
        assert stored.count() == stored.select("visit_id").distinct().count() == sum(n for k, n in expected.items() if k[-1])


def test_recovered_lines_against_a_walk_through_the_deliveries(spark, root):
    t = Tables(spark, root)
    files = t.drop_files.unionByName(t.resent_files).filter("kind = 'Visits'")
    checked = drops.visit_line_check(drops.visit_line_parse(files, t.visit_lines.unionByName(t.resent_lines)))
    arrived = {r["delivery_id"]: r["arrived_at"] for r in files.collect()}
    lines = defaultdict(list)
    for r in checked.collect():
        lines[r["file_path"], r["line_no"]].append((arrived[r["delivery_id"]], r["delivery_id"], r["reason"], r["charge"]))
    expected = {}
    for key, seen in lines.items():
        seen.sort(key=lambda x: x[:2])
        bad = next((i for i, x in enumerate(seen) if x[2]), None)
        good = next((x for x in seen[bad:] if not x[2]), None) if bad is not None else None
        if good:
            expected[key] = (seen[bad][2], seen[bad][1], good[1], good[3])
    got = {(r["file_path"], r["line_no"]): (r["reason"], r["quarantined_in"], r["recovered_in"], r["charge"]) for r in queries.quarantine_recovery(spark, root).collect()}
    assert got == expected and got


def test_a_rerun_empties_dates_without_rows_and_keeps_ids(spark, scratch):
    d1, d2 = dt.date(2024, 1, 2), dt.date(2024, 1, 3)
    rows = [(d, dt.datetime(2024, 1, 2, 9), 1, 2, 3, n, 10) for d, n in ((d1, 4), (d1, 5), (d2, 4))]
    merged = spark.createDataFrame(rows, VISIT.replace("decimal(19,4)", "int")).withColumn("charge", F.col("charge").cast("decimal(19,4)"))
    dates = merged.select("business_date").distinct()
    none = spark.createDataFrame([], VISIT + ", reference string")
    records = spark.createDataFrame([(99,)], "visit_id long")
    first = {tuple(r[1:]): r[0] for r in append_visits(merged, none, records, dates, scratch).collect()}
    assert len(first) == 3 and min(first.values()) > 99
    # The appended visits have joined the table, and one date has lost its visits.
    grown = records.unionByName(spark.createDataFrame([(i,) for i in first.values()], "visit_id long"))
    second = {tuple(r[1:]): r[0] for r in append_visits(merged.filter(F.col("business_date") == F.lit(d1)), none, grown, dates, scratch).collect()}
    assert second == {k: v for k, v in first.items() if k[0] == d1}
