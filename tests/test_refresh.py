"""Repeating loads, changed tables and late snapshots on a stored warehouse."""

from __future__ import annotations

import itertools
import os
import random
import shutil
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starward import queries
from starward.operators import point_in_time_join, splice_snapshot
from starward.plans.operational import foreign_key_check
from starward.plans.schedule import LAST_LOAD, LOAD_DATES
from starward.plans.warehouse import STEPS, Warehouse
from starward.sources import Tables
from tests.conftest import data_root


@pytest.fixture(scope="module")
def root():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="module")
def warehouse(spark, root, tmp_path_factory):
    wh = Warehouse(spark, Tables(spark, root), str(tmp_path_factory.mktemp("warehouse")))
    assert wh.run().filter("status != 1").isEmpty()
    return wh


def rows(df) -> Counter:
    return Counter(map(tuple, df.select(*sorted(df.columns)).collect()))


def test_touched_visits_give_the_changes_of_a_full_comparison(spark, root, warehouse, scratch):
    whole = Warehouse(spark, Tables(spark, root), scratch)
    whole._digests = lambda loads: {}  # nothing stored can be trusted
    whole.run()
    assert rows(warehouse.changes("fact_visits")) == rows(whole.changes("fact_visits"))
    looked_up = spark.read.parquet(f"{warehouse.root}/_touched").groupBy("load_date").count().collect()
    assert len(looked_up) == 3 and not os.path.exists(f"{scratch}/_touched")
    for load, count in looked_up:
        changed = warehouse.changes_at("fact_visits", load, unchanged=False).select("visit_id").distinct().count()
        assert changed <= count < warehouse.visits_at(load).count()


def test_changes_of_the_visit_fact_are_found_without_reading_it(warehouse, scratch):
    twin = warehouse.branch(warehouse.tables, scratch)
    del twin._runs["fact_visits"][LAST_LOAD]
    changes, base = twin._step_fact_visits(LAST_LOAD, "trial")
    assert base and not any("/fact_visits/" in f for f in changes.inputFiles())
    stored = warehouse.changes_at("fact_visits", LAST_LOAD, unchanged=False)
    assert rows(changes.drop("_written")) == rows(stored)


def test_unknown_ids_are_found_without_reading_every_visit(spark, warehouse):
    orphans = spark.read.parquet(f"{warehouse.root}/orphans/load_date={LAST_LOAD}")
    assert rows(orphans) == rows(foreign_key_check(warehouse.tables, LAST_LOAD))
    unknown = spark.read.parquet(f"{warehouse.root}/_unknown/load_date={LAST_LOAD}")
    assert {r["missing_id"] for r in orphans.collect()} == {r["id"] for r in unknown.collect()}


@pytest.mark.parametrize("table", ["patient_snapshots", "visit_records"])
def test_a_repeated_load_runs_only_what_the_change_reaches(spark, warehouse, scratch, table):
    assert warehouse.outdated(LAST_LOAD) == []
    source = getattr(warehouse.tables, table)
    tables = warehouse.tables.with_tables(**{table: source.filter(F.col(source.columns[0]) % 5 != 0)})
    part, whole = (warehouse.branch(tables, f"{scratch}/{name}") for name in ("part", "whole"))
    assert part.outdated(LAST_LOAD)
    ran = {row[1] for row in part.repeat_load(LAST_LOAD)}
    whole.run_load(LAST_LOAD)
    assert part.outdated(LAST_LOAD) == []
    assert {"patient_snapshots": "dim_patients", "visit_records": "fact_visits"}[table] in ran
    assert "dim_dates" not in ran and "dim_shifts" not in ran
    for step in STEPS:
        left = part.state(step).drop(*[c for c in part.state(step).columns if c.endswith("_key") and c != "date_key"])
        assert rows(left) == rows(whole.state(step).select(left.columns)), step
        assert step in ran or part._runs[step] == warehouse._runs[step]
    assert warehouse.outdated(LAST_LOAD) == []


def test_reports_follow_the_tables_and_refuse_a_failed_refresh(spark, root, scratch):
    copy = f"{scratch}/tables"
    shutil.copytree(root, copy)
    os.chmod(copy, 0o755)
    before = queries.rpt_patient_visits(spark, copy).count()
    fewer = spark.read.parquet(f"{root}/visit_records.parquet").filter("visit_id % 4 = 0")
    fewer.write.parquet(f"{copy}/new")
    os.chmod(f"{copy}/visit_records.parquet", 0o644)
    os.replace(f"{copy}/visit_records.parquet", f"{scratch}/old")
    os.replace(f"{copy}/new", f"{copy}/visit_records.parquet")
    assert 0 < queries.rpt_patient_visits(spark, copy).count() < before / 2
    clinics = spark.read.parquet(f"{root}/clinic_sites.parquet").filter(F.col("snapshot_date") != F.lit(LAST_LOAD))
    clinics.write.parquet(f"{copy}/withheld")
    os.replace(f"{copy}/clinic_sites.parquet", f"{scratch}/old-clinics")
    os.replace(f"{copy}/withheld", f"{copy}/clinic_sites.parquet")
    with pytest.raises(RuntimeError, match="dim_clinics"):
        queries.warehouse_refresh(spark, copy)
    with pytest.raises(RuntimeError, match="dim_clinics"):
        queries.rpt_patient_visits(spark, copy)


def history_of(snapshots: dict[int, dict[int, str]]) -> Counter:
    """Versions as (id, start, end, value) when the snapshots are loaded in date order."""
    open_at, out = {}, []
    for day in sorted(snapshots):
        for i in {*open_at, *snapshots[day]}:
            value = snapshots[day].get(i)
            if i in open_at and (value is None or open_at[i][1] != value):
                out.append((i, open_at[i][0], day, open_at.pop(i)[1]))
            if value is not None and i not in open_at:
                open_at[i] = (day, value)
    return Counter(out + [(i, day, None, value) for i, (day, value) in open_at.items()])


def test_snapshots_in_any_order_give_one_history(spark):
    # Made-up snapshots: 60 ids that stay, change, change back, leave and return.
    rng = random.Random(8)
    snapshots = {n: {i: rng.choice("ab") for i in range(60) if rng.random() < 0.8} for n in range(4)}
    for order in [(0, 2, 3, 1), (3, 1, 0, 2)]:
        history = spark.createDataFrame([], "id long, start_date date, end_date date, is_current int, value string, id_key long")
        top = 0
        for n, day in enumerate(order):
            for again in (False, True)[: n or 1]:
                source = spark.createDataFrame(list(snapshots[day].items()), "id long, value string")
                after = [d for d in order[:n] if d > day]
                changes = splice_snapshot(
                    history, source, key="id", tracked=["value"], key_col="id_key", snapshot_date=LOAD_DATES[day],
                    next_date=LOAD_DATES[min(after)] if after else None, high_water=top,
                ).collect()
                assert not again or {r["action"] for r in changes} == {"unchanged"}
                left = [tuple(r)[:-1] for r in changes if r["action"] != "delete"]
                keys = [r[-1] for r in left]
                assert len(set(keys)) == len(keys)
                top, history = max([top, *keys]), spark.createDataFrame(left, history.schema)
        found = Counter((r["id"], LOAD_DATES.index(r["start_date"]), r["end_date"] and LOAD_DATES.index(r["end_date"]), r["value"]) for r in history.collect())
        assert found == history_of(snapshots), order


@pytest.mark.parametrize("split_rows", [5, 1_000_000])
def test_point_in_time_join_equals_a_loop(spark, split_rows):
    rng = random.Random(3)
    facts = [(n, rng.choice([1, 1, 1, 2, 3, None]), rng.randrange(20)) for n in range(200)] + [(7, 1, 5)] * 2
    versions = [(i, t, f"{i}-{t}") for i, t in itertools.product([1, 2, 4], [3, 9, 15])]
    joined = point_in_time_join(
        spark.createDataFrame(facts, "n int, id int, at int"), spark.createDataFrame(versions, "id int, since int, name string"), "id", "at", "since", split_rows=split_rows
    )
    expected = Counter()
    for n, i, at in facts:
        fitting = [v for v in versions if v[0] == i and v[1] <= at]
        expected[(n, i, at, max(fitting)[2] if fitting else None)] += 1
    assert Counter((r["n"], r["id"], r["at"], r["version"] and r["version"]["name"]) for r in joined.collect()) == expected
