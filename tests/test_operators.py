"""Generic operators against brute force on small rows, odd rows included."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from starward.operators import (
    bucket_numbers,
    connected_components,
    rebuild_as_of,
    scd1_merge,
    scd2_merge,
    sequence_numbers,
)
from starward.operators.intervals import overlapping_pairs
from starward.operators.merge import MergeError


def test_sequence_numbers_are_dense_and_ordered(spark):
    df = spark.createDataFrame([(i % 7, i) for i in range(500)], "g int, v int")
    rows = sequence_numbers(df, ["g", "v"], start=1, out_col="pos").collect()
    by_pos = sorted(rows, key=lambda r: r["pos"])
    assert [r["pos"] for r in by_pos] == list(range(1, 501))
    assert [(r["g"], r["v"]) for r in by_pos] == sorted((r["g"], r["v"]) for r in rows)


def test_bucket_numbers_dense_per_group_and_stable(spark):
    df = spark.createDataFrame([(i % 3, i) for i in range(300)] + [(0, 1000 + i) for i in range(200)], "g int, v int")
    a = {(r["g"], r["v"]): r["n"] for r in bucket_numbers(df, ["v"], start=0, out_col="n", group_by=["g"]).collect()}
    b = {(r["g"], r["v"]): r["n"] for r in bucket_numbers(df, ["v"], start=0, out_col="n", group_by=["g"]).collect()}
    assert a == b
    for g in (0, 1, 2):
        nums = sorted(n for (gg, _), n in a.items() if gg == g)
        assert nums == list(range(len(nums)))


def test_as_of_latest_version_copies_and_voids(spark):
    t = dt.datetime
    rows = [
        (1, t(2023, 12, 1), 10, False),
        (1, t(2023, 12, 1), 10, False),  # an exact copy counts once
        (1, t(2024, 2, 1), 11, False),
        (2, t(2023, 12, 5), 20, False),
        (2, t(2024, 1, 1), 21, True),  # void recorded at the load's midnight: gone at that load
        (3, t(2024, 2, 15), 30, False),
        (3, t(2024, 2, 20), 31, True),
        (4, t(2024, 1, 1, 0, 0, 1), 40, False),
    ]
    df = spark.createDataFrame(rows, "id bigint, rec timestamp_ntz, v int, void boolean")
    loads = [dt.date(2024, 1, 1), dt.date(2024, 3, 1)]
    got = sorted(tuple(r) for r in rebuild_as_of(df, "id", "rec", loads, void_col="void").select("load_date", "id", "v").collect())
    assert got == [(loads[0], 1, 10), (loads[1], 1, 11), (loads[1], 4, 40)]


def test_as_of_shuffles_the_versions_once(spark):
    rows = [(i, dt.datetime(2023, 12, 1), "v", False) for i in range(10)]
    df = spark.createDataFrame(rows, "id bigint, rec timestamp_ntz, v string, void boolean")
    plan = rebuild_as_of(df, "id", "rec", [dt.date(2024, 1, 1)], void_col="void")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Aggregate" not in plan


def _brute_pairs(rows):
    out = set()
    for a in rows:
        for b in rows:
            if a[0] == b[0] and a[1] < b[1] and a[2] < b[3] and b[2] < a[3]:
                out.add((a[0], a[1], b[1]))
    return out


def test_overlapping_pairs_match_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for i in range(400):
        g = rng.choice([1, 1, 1, 2, 3])  # group 1 is hot
        s = rng.randrange(0, 100)
        rows.append((g, i, s, s + rng.randrange(1, 30)))
    rows.append((4, 1000, 5, 10))
    rows.append((4, 1001, 10, 20))  # touching spans do not overlap
    rows.append((4, 1002, 5, 10))  # the same span twice does
    df = spark.createDataFrame(rows, "g int, id int, s int, e int")
    got = {(r["g"], r["first_id"], r["second_id"]) for r in overlapping_pairs(df, ["g"], "id", "s", "e").collect()}
    assert got == _brute_pairs(rows)


def test_connected_components_match_union_find(spark):
    rng = random.Random(3)
    edges = [(rng.randrange(60), rng.randrange(60)) for _ in range(50)] + [(i, i + 1) for i in range(100, 130)]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {n for e in edges for n in e if e[0] != e[1]}
    comp = {}
    for n in nodes:
        comp.setdefault(find(n), []).append(n)
    want = {n: min(members) for members in comp.values() for n in members}
    df = spark.createDataFrame(edges, "src bigint, dst bigint")
    got = {r["node"]: r["component"] for r in connected_components(df).collect()}
    assert got == want


def _dim(spark, rows):
    return spark.createDataFrame(rows, "id bigint, name string, k bigint")


def _src(spark, rows):
    return spark.createDataFrame(rows, "id bigint, name string")


def test_scd1_actions_and_keys(spark):
    target = _dim(spark, [(1, "a", 1), (2, "b", 2), (3, "c", 3), (4, "d", 4)])
    source = _src(spark, [(1, "a"), (2, "B"), (5, "e"), (6, None)])
    used = spark.createDataFrame([(4,)], "id bigint")
    rows = scd1_merge(target, source, key="id", tracked=["name"], key_col="k", load_date=dt.date(2024, 1, 1), high_water=9, used=used).collect()
    got = {r["id"]: (r["action"], r["name"], r["k"]) for r in rows}
    assert got[1] == ("unchanged", "a", 1)
    assert got[2] == ("update", "B", 2)
    assert got[3][0:2] == ("delete", None)
    assert got[4] == ("kept", "d", 4)
    assert got[5][0] == "insert" and got[6][0] == "insert"
    assert sorted([got[5][2], got[6][2]]) == [10, 11]


def test_scd1_refuses_duplicate_and_empty_sources(spark):
    target = _dim(spark, [(1, "a", 1)])
    with pytest.raises(MergeError):
        scd1_merge(target, _src(spark, [(1, "a"), (1, "b")]), key="id", tracked=["name"], key_col="k", load_date=dt.date(2024, 1, 1), high_water=1)
    with pytest.raises(MergeError):
        scd1_merge(target, _src(spark, []), key="id", tracked=["name"], key_col="k", load_date=dt.date(2024, 1, 1), high_water=1)


def _versions(spark, rows):
    return spark.createDataFrame(rows, "id bigint, start_date date, end_date date, is_current int, name string, k bigint")


def _run_type2(spark, loads, mode):
    target = _versions(spark, [])
    hw = 0
    for d, rows in loads:
        changes = scd2_merge(target, _src(spark, rows), key="id", tracked=["name"], key_col="k", load_date=d, high_water=hw, mode=mode)
        changes = changes.checkpoint(eager=True)
        hw = max([hw] + [r["k"] for r in changes.collect()])
        target = changes.drop("load_date", "action")
    return sorted((r["start_date"], r["end_date"], r["is_current"], r["name"]) for r in target.collect())


def test_type2_a_b_a(spark):
    d1, d2, d3 = dt.date(2024, 1, 1), dt.date(2024, 3, 1), dt.date(2024, 5, 1)
    loads = [(d1, [(1, "A")]), (d2, [(1, "B")]), (d3, [(1, "A")])]
    assert _run_type2(spark, loads, "current") == [(d1, d2, 0, "A"), (d2, d3, 0, "B"), (d3, None, 1, "A")]
    assert _run_type2(spark, loads, "reference") == [(d1, d2, 0, "A"), (d2, d3, 0, "B")]


def test_type2_a_b_b(spark):
    d1, d2, d3 = dt.date(2024, 1, 1), dt.date(2024, 3, 1), dt.date(2024, 5, 1)
    loads = [(d1, [(1, "A")]), (d2, [(1, "B")]), (d3, [(1, "B")])]
    assert _run_type2(spark, loads, "current") == [(d1, d2, 0, "A"), (d2, None, 1, "B")]
    assert _run_type2(spark, loads, "reference") == [(d1, d3, 0, "A"), (d2, None, 1, "B")]


def test_scd1_collation_ignores_case_and_trailing_spaces(spark):
    target = _dim(spark, [(1, "Ann", 1), (2, "Bo", 2)])
    source = _src(spark, [(1, "ANN  "), (2, " Bo")])
    rows = scd1_merge(
        target, source, key="id", tracked=["name"], key_col="k", load_date=dt.date(2024, 1, 1), high_water=2,
        collation="UTF8_LCASE_RTRIM",
    ).collect()
    assert {r["id"]: r["action"] for r in rows} == {1: "unchanged", 2: "update"}


def test_overlapping_pairs_split_one_hot_group_across_partitions(spark):
    rng = random.Random(11)
    rows = []
    for i in range(600):
        s = rng.randrange(0, 500)
        rows.append((1, i, s, s + rng.randrange(1, 15)))  # one group holds every row
    df = spark.createDataFrame(rows, "g int, id int, s int, e int")
    keep = (spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled"), spark.conf.get("spark.sql.shuffle.partitions"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        got = {(r["g"], r["first_id"], r["second_id"]) for r in overlapping_pairs(df, ["g"], "id", "s", "e").collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", keep[0])
        spark.conf.set("spark.sql.shuffle.partitions", keep[1])
    assert got == _brute_pairs(rows)
