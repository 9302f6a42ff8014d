"""Changes between snapshots, found through the digests of id ranges."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from starward import queries
from starward.operators import changed_ranges
from tests.conftest import data_root


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_changes_equal_the_full_comparison(spark, dataset):
    root = os.path.join(data_root(), dataset)
    found = queries.snapshot_changes(spark, root).collect()
    want = queries.snapshot_diff(spark, root).filter("action != 'unchanged'").collect()
    assert found and sorted(map(str, found)) == sorted(map(str, want))


def test_only_ranges_that_differ_are_named(spark):
    days = [dt.date(2024, 1, d) for d in (1, 2, 3)]
    rows = [(day, i, "a", None) for day in days for i in range(50)]
    rows.remove((days[1], 7, "a", None))  # gone for a day
    rows.remove((days[2], 33, "a", None))
    rows.append((days[2], 33, None, "a"))  # the value moved to the other column
    snaps = spark.createDataFrame(rows, "day date, id long, x string, y string")
    nxt = spark.createDataFrame(list(zip(days, [*days[1:], None])), "day date, _next date")
    found = {(r["day"], r["_range"]) for r in changed_ranges(snaps, "day", nxt, F.floor(F.col("id") / 10)).collect()}
    assert found == {(days[0], i) for i in range(5)} | {(days[1], 0), (days[2], 0), (days[2], 3)}
