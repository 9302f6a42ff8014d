"""Nightly runs: taking in new records, clean days, long quoted fields, and ids that settings don't change."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starward.functions.fields import split_quoted
from starward.operators import bucket_numbers
from starward.plans.load import daily_file_load
from starward.plans.schedule import LOAD_DATES
from starward.plans.warehouse import STEPS, Warehouse
from starward.session import has_table
from starward.sources import Tables
from tests.conftest import data_root


def test_a_resumed_warehouse_takes_in_new_records(spark, scratch):
    root = os.path.join(data_root(), "sf0.001")
    whole = Warehouse(spark, Tables(spark, root), f"{scratch}/whole")
    whole.run()
    Warehouse(spark, Tables(spark, root), f"{scratch}/nightly", loads=LOAD_DATES[:2]).run()
    later = Warehouse(spark, Tables(spark, root), f"{scratch}/nightly", loads=LOAD_DATES[2:], resume=True)
    later.run()
    for step in STEPS:
        a, b = (Counter(map(tuple, wh.state(step, LOAD_DATES[-1]).collect())) for wh in (whole, later))
        assert a == b, step
    before = {step: Counter(map(tuple, later.changes_at(step, LOAD_DATES[-1]).collect())) for step in STEPS}
    later.run(loads=LOAD_DATES[-1:])
    for step in STEPS:
        assert Counter(map(tuple, later.changes_at(step, LOAD_DATES[-1]).collect())) == before[step], step


def test_a_day_without_bad_lines_or_orphans_loads(spark, scratch):
    tables = Tables(spark, os.path.join(data_root(), "sf0.001"))
    nothing = tables.with_tables(visit_lines=tables.visit_lines.limit(0), patient_lines=tables.patient_lines.limit(0))
    assert daily_file_load(nothing, f"{scratch}/out").agg(F.sum("visits_appended")).first()[0] == 0
    daily_file_load(tables, f"{scratch}/all")
    held = f"{scratch}/all/patient_quarantine"
    assert not has_table(spark, held) or spark.read.parquet(held).filter("ok").isEmpty()


@pytest.mark.parametrize("end", ['"', ""])
def test_a_very_long_quoted_field_parses(spark, end):
    text = "a,b" * 30_000
    row = spark.createDataFrame([(f'x,"{text}{end}',)], "line string").select(split_quoted("line").alias("f")).first()
    assert row["f"] == ["x", text]


def test_numbers_do_not_depend_on_shuffle_partitions(spark):
    df = spark.range(500)
    kept = spark.conf.get("spark.sql.shuffle.partitions")
    found = []
    for n in ("3", "8"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        found.append({r["id"]: r["seq"] for r in bucket_numbers(df, ["id"]).collect()})
    spark.conf.set("spark.sql.shuffle.partitions", kept)
    assert found[0] == found[1]
