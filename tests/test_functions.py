"""Scalar expressions on hand-written rows, including the odd cases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from starward.functions import (
    date_key,
    email_ok,
    full_date_name,
    full_name,
    hour_minute,
    hours_worked,
    long_date,
    month_id,
    month_name,
    seconds_to_text,
    split_quoted,
    time_text_to_seconds,
    visit_charge_ok,
    visit_time_ok,
    wrapped_hours,
)


def test_full_name_keeps_the_space(spark):
    df = spark.createDataFrame([("Ann", None), (None, "Lee"), (None, None), ("A  B", "C")], "f string, l string")
    assert [r[0] for r in df.select(full_name("f", "l")).collect()] == ["Ann ", " Lee", " ", "A  B C"]


def test_shift_hours_count_boundaries(spark):
    rows = [("09:00:00", "17:00:00"), ("13:00:00", "21:00:00"), ("21:00:00", "05:00:00"), ("08:59:00", "09:01:00")]
    df = spark.createDataFrame(rows, "a string, b string").select(
        time_text_to_seconds("a").alias("s"), time_text_to_seconds("b").alias("e")
    )
    got = [(r[0], r[1]) for r in df.select(hours_worked("s", "e"), wrapped_hours(hours_worked("s", "e"))).collect()]
    assert got == [(8, 8), (8, 8), (-16, 8), (1, 1)]


def test_time_rounds_half_up_to_whole_seconds(spark):
    df = spark.createDataFrame([("11:59:59.6",), ("11:59:59.4",), ("7:05",), ("bad",)], "t string")
    got = [r[0] for r in df.select(time_text_to_seconds("t")).collect()]
    assert got == [43200, 43199, 25500, None]
    assert df.select(seconds_to_text(time_text_to_seconds("t"))).first()[0] == "12:00:00"


def test_calendar_labels(spark):
    df = spark.createDataFrame([(dt.date(2005, 1, 1),)], "d date")
    r = df.select(date_key("d"), full_date_name("d"), month_id("d"), month_name("d")).first()
    assert tuple(r) == (20050101, "Saturday, 01-01-2005", 200501, "January - 2005")


def test_log_labels(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 3, 6, 14, 5, 59),)], "t timestamp_ntz")
    assert tuple(df.select(long_date("t"), hour_minute("t")).first()) == ("Thursday, March 6, 2025", "14:05")


def test_email_pattern(spark):
    # Addresses made up for the test.
    accepted = ["a.b@example.com", "é@example.com", "a@[10.0.0.1]", "a@example.com]", "A_B-c@Sub.Example.ORG", "x@y.123"]
    rejected = [
        "a.example.com", "a@example", "a+b@example.com", "a@example.museum", " a@example.com", "a@example.com ",
        "", None, "a@example.com\n", "é@example.com",
    ]
    df = spark.createDataFrame([(e,) for e in accepted + rejected], "e string")
    got = [r[0] for r in df.select(email_ok("e")).collect()]
    assert got == [True] * len(accepted) + [False] * len(rejected)


def test_visit_field_patterns(spark):
    times = [("7:05", True), ("07:05", True), ("23:59:59", True), ("24:00", False), ("7:5", False), (" 7:05 ", True), ("7:05:6", False)]
    charges = [("348", True), ("348.00", True), ("-$12.5", True), ("$1.23456", False), ("1,000", False), ("", False), ("１２", False)]
    t = spark.createDataFrame(times, "v string, ok boolean")
    c = spark.createDataFrame(charges, "v string, ok boolean")
    assert all(r[0] == r[1] for r in t.select(visit_time_ok("v"), "ok").collect())
    assert all(r[0] == r[1] for r in c.select(visit_charge_ok("v"), "ok").collect())


def test_split_quoted_follows_csv_rules(spark):
    import csv

    # Lines made up for the test: quoted commas, doubled quotes, text after a closing quote,
    # an unclosed quote, empty fields, a quote inside an unquoted field and other line separators.
    lines = [
        'a,b,c',
        '"x, y",z',
        '"say ""hi""",2',
        '"ab"c,d',
        '"open, to end',
        ',,',
        'a"b,c',
        '',
        '"",x',
        '"Ann\u2028Lee",x',
        '"Ann\x85Lee",x',
        '"Ann\rLee",x',
    ]
    df = spark.createDataFrame([(s,) for s in lines], "s string")
    got = [r[0] for r in df.select(split_quoted("s")).collect()]
    for line, fields in zip(lines, got):
        want = next(csv.reader([line]), [])
        if line == "":
            assert len(fields) != 7
            continue
        assert fields == want, line
