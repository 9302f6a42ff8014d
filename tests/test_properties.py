"""Generated load sequences: the merges agree with the plain-Python models, and reruns change nothing."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from starward.operators import scd1_merge, scd2_merge
from tests import models

VALUES = st.sampled_from(["a", "A", "a ", "b", None])
SNAPSHOT = st.dictionaries(st.integers(1, 6), VALUES, max_size=6)
LOADS4 = st.lists(SNAPSHOT, min_size=4, max_size=4)
USED = st.lists(st.sets(st.integers(1, 6), max_size=3), min_size=4, max_size=4)
SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _source(spark, snap):
    return spark.createDataFrame([(i, v) for i, v in snap.items()], "id bigint, name string")


@SETTINGS
@given(loads=LOADS4, used=USED)
def test_type1_sequence_matches_model(spark, loads, used):
    sources = {d: {i: (v,) for i, v in snap.items()} for d, snap in zip(models.LOADS, loads)}
    used_by = dict(zip(models.LOADS, used))
    want = models.scd1(sources, used_by)
    target = spark.createDataFrame([], "id bigint, name string, k bigint")
    hw, got, keys = 0, [], {}
    for d, snap in zip(models.LOADS, loads):
        used_df = spark.createDataFrame([(i,) for i in used_by[d]], "id bigint")
        changes = scd1_merge(
            target, _source(spark, snap), key="id", tracked=["name"], key_col="k", load_date=d, high_water=hw,
            used=used_df, allow_empty=True, check=False,
        ).checkpoint(eager=True)
        rows = changes.collect()
        got += [(d, r["id"], r["action"], r["name"]) for r in rows]
        for r in rows:
            if r["action"] == "insert":
                assert r["k"] > hw
            elif r["action"] != "delete":
                assert keys[r["id"]] == r["k"]
        keys = {r["id"]: r["k"] for r in rows if r["action"] != "delete"}
        hw = max([hw] + [r["k"] for r in rows if r["k"] is not None])
        target = changes.filter("action != 'delete'").select("id", "name", "k")
        # Applying the same snapshot again changes nothing.
        again = scd1_merge(
            target, _source(spark, snap), key="id", tracked=["name"], key_col="k", load_date=d, high_water=hw,
            used=used_df, allow_empty=True, check=False,
        ).collect()
        assert {r["action"] for r in again} <= {"unchanged", "kept"}
    assert Counter(got) == Counter(want)


@SETTINGS
@given(loads=LOADS4)
def test_type2_sequences_match_models(spark, loads):
    sources = {d: {i: (v,) for i, v in snap.items()} for d, snap in zip(models.LOADS, loads)}
    for mode, model in (("current", models.scd2_current), ("reference", models.scd2_reference)):
        target = spark.createDataFrame([], "id bigint, start_date date, end_date date, is_current int, name string, k bigint")
        hw = 0
        for d, snap in zip(models.LOADS, loads):
            changes = scd2_merge(
                target, _source(spark, snap), key="id", tracked=["name"], key_col="k", load_date=d, high_water=hw,
                mode=mode, allow_empty=True, check=False,
            ).checkpoint(eager=True)
            rows = changes.collect()
            hw = max([hw] + [r["k"] for r in rows])
            target = changes.drop("load_date", "action")
        final = target.collect()
        got = Counter((r["id"], r["start_date"], r["end_date"], r["is_current"], r["name"]) for r in final)
        assert got == Counter(model(sources)), mode
        assert len({r["k"] for r in final}) == len(final)
        if mode == "current":
            current = Counter(r["id"] for r in final if r["is_current"] == 1)
            assert all(n == 1 for n in current.values())


TIMES = st.lists(
    st.tuples(st.integers(1, 4), st.integers(0, 8), st.integers(0, 5), st.booleans()), min_size=1, max_size=25
)


@SETTINGS
@given(rows=TIMES)
def test_as_of_matches_brute_force(spark, rows):
    import datetime as dt

    from starward.operators import rebuild_as_of

    base = dt.datetime(2023, 12, 31)
    loads = [dt.date(2024, 1, 1), dt.date(2024, 1, 3), dt.date(2024, 1, 6)]
    # Versions: (key, recorded day offset, value, void); rows equal in key and time are made copies.
    table = {}
    for key, day, value, void in rows:
        table.setdefault((key, day), (value, void))
    records = [(k, base + dt.timedelta(days=d), v, void) for (k, d), (v, void) in table.items()]
    records += records[:2]
    df = spark.createDataFrame(records, "k bigint, rec timestamp_ntz, v int, void boolean")
    got = sorted(tuple(r) for r in rebuild_as_of(df, "k", "rec", loads, void_col="void").select("load_date", "k", "v").collect())
    want = []
    for load in loads:
        t = dt.datetime.combine(load, dt.time())
        for k in sorted({r[0] for r in records}):
            seen = [r for r in records if r[0] == k and r[1] <= t]
            if seen:
                last = max(seen, key=lambda r: r[1])
                if not last[3]:
                    want.append((load, k, last[2]))
    assert got == sorted(want)
