"""Recognising known people and flagging unusual days, on small rows made up here."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starward.operators.linkage import link_records
from starward.plans.drops import unusual_reject_days
from starward.plans.load import MATCHED_FIELDS, MATCHING_KEYS, recognise_patients
from starward.plans.operational import AllowedValues, allowed_value_check, merge_duplicate_patients, visits_as_of
from starward.plans.reports import shared_areas
from starward.plans.schedule import LAST_LOAD
from starward.sources import Tables
from tests.conftest import data_root

PERSON = "patient_id long, fname string, lname string, email string, address string, city string, state string, zip_code int"


def made_up_people(count: int) -> list[list]:
    rng = random.Random(11)

    def word() -> str:
        return "".join(rng.choice(["ba", "lor", "mi", "ten", "ra", "gus", "po"]) for _ in range(3)).capitalize()

    people = [[i, word(), word(), None, f"{rng.randint(1, 9999)} {word()} St", word(), rng.choice(["WA", "OR"]), rng.randint(90000, 90400)] for i in range(count)]
    for p in people:  # a sixth share a placeholder address
        p[3] = "none@example.com" if p[0] % 6 == 0 else f"{p[1]}.{p[2]}@example.com".lower()
    return people


def test_known_people_are_recognised_despite_errors(spark, scratch):
    known, new = made_up_people(400), []
    for p in map(list, known[:300]):
        if p[0] % 3 == 0:
            p[2] = p[2][0] + p[2][2] + p[2][1] + p[2][3:]
        elif p[0] % 3 == 1:
            p[1], p[4] = p[1][:-1], p[4][:-1]
        else:
            p[3] = p[5] = p[7] = None
        new.append(p)
    strangers = [[1000 + p[0], *p[1:]] for p in made_up_people(500)[400:]]
    split = recognise_patients(spark.createDataFrame(known, PERSON), spark.createDataFrame(new + strangers, PERSON), scratch)
    rows = split.collect()
    assert len(rows) == 400
    found = [(r["patient_id"], r["known_id"]) for r in rows if r["known_id"] is not None]
    right = sum(a == b for a, b in found)
    assert right >= 0.95 * 300 and right >= 0.95 * len(found)
    assert all((r["known_id"] is None) == (r["probability"] is None) for r in rows)
    assert spark.read.parquet(f"{scratch}/recognised").count() == len(found)
    assert spark.read.parquet(f"{scratch}/new_patients").count() == 400 - len(found)


def test_crowded_keys_and_empty_tables(spark):
    known = spark.createDataFrame(made_up_people(60), PERSON)
    for crowd in (2, 1000):  # the placeholder address is crowded, or not
        matches = link_records(known, known, "patient_id", MATCHED_FIELDS, MATCHING_KEYS, crowd=crowd).collect()
        assert all(r["patient_id"] == r["known_id"] for r in matches) and len(matches) == 60
    assert link_records(known.limit(0), known, "patient_id", MATCHED_FIELDS, MATCHING_KEYS).filter("known_id IS NOT NULL").isEmpty()


@pytest.mark.parametrize("big", [1, 10**7])
def test_unusual_days_by_the_rule(spark, big):
    rng = random.Random(5)
    days = [("Visits", site, dt.date(2024, 1, 1) + dt.timedelta(n), 100 * big, rng.choice([0, 1, 2, 15]) * big) for site in (1, 2) for n in range(20)]
    df = spark.createDataFrame(days, "kind string, site_clinic_id long, business_date date, lines long, rejected long")
    seen: dict[int, tuple[int, int]] = {}
    expected = {}
    for _, site, day, n, r in days:
        all_n, all_r = seen.get(site, (0, 0))
        above = r * all_n - n * all_r
        expected[(site, day)] = (all_r / all_n if all_n else None, above > 0 and above**2 > 9 * n * all_r * (all_n - all_r))
        seen[site] = (all_n + n, all_r + r)
    assert {(r["site_clinic_id"], r["business_date"]): (r["expected_rate"], r["unusual"]) for r in unusual_reject_days(df).collect()} == expected


def test_values_outside_a_list(spark, scratch):
    df = spark.createDataFrame([("WA",), ("WA ",), ("wa",), ("wa",), (None,)], "state string")
    rules = [AllowedValues("t", "state", ("WA",)), AllowedValues("u", "state", ("WA", "wa", "WA "))]
    found = Counter(map(tuple, allowed_value_check({"t": df, "u": df}, rules, scratch).collect()))
    assert found == Counter([("t", "state", "WA ", 1), ("t", "state", "wa", 2), ("u", "state", None, 0)])
    assert spark.read.parquet(f"{scratch}/t.state").count() == 3


def test_areas_are_wide_enough(spark):
    rng = random.Random(6)
    people = [(n, rng.choice([1234, 1235, 1301, 50000, 98101, 98102, 98203, None, -5, 123456])) for n in range(60)]
    people += [(100 + n, 77777) for n in range(10)]
    valid = {n: f"{z:05d}" for n, z in people if z is not None and 0 <= z <= 99999}
    expected: dict[str, str] = {}
    for length in range(5, 0, -1):
        left = Counter(z[:length] for n, z in valid.items() if z not in expected)
        expected |= {z: z[:length] for z in valid.values() if z not in expected and left[z[:length]] >= 10}
    found = shared_areas(spark.createDataFrame(people * 2, "patient_id long, zip_code int")).collect()
    assert {f"{r['zip_code']:05d}": r["area"] for r in found} == {z: expected.get(z) for z in valid.values()}


def test_merged_patients_keep_all_visits(spark, scratch):
    tables = Tables(spark, os.path.join(data_root(), "sf0.01"))
    merged = merge_duplicate_patients(tables, scratch).collect()
    ids = {r["patient_id"]: r["kept_id"] for r in spark.read.parquet(f"{scratch}/merged_ids").collect()}
    people = {r["patient_id"]: r for r in tables.patient_snapshots.filter(F.col("snapshot_date") == F.lit(LAST_LOAD)).collect()}
    visits = visits_as_of(tables.visit_records, [LAST_LOAD]).collect()
    assert spark.read.parquet(f"{scratch}/visits").count() == len(visits)
    assert spark.read.parquet(f"{scratch}/patients").count() == len(people) - len(ids) + len(merged)
    assert {r["cluster_id"] for r in merged} == set(ids.values()) != set()
    for row in merged:
        members = sorted(i for i, kept in ids.items() if kept == row["cluster_id"])
        charges = [v["charge"] for v in visits if v["patient_id"] in members]
        assert (row["merged_ids"], row["visits"], row["total_charge"]) == (len(members), len(charges), sum(charges))
        for column in ("fname", "lname", "email", "address", "city", "state", "zip_code"):
            assert row[column] == next((people[i][column] for i in members if people[i][column] is not None and str(people[i][column]).strip(" ")), None)
