"""Reading raw CSV drop files: headers, byte-order marks, CRLF, quoting and line numbers."""

from __future__ import annotations

import os

from starward.plans import drops
from starward.sources import Tables, read_drop_folder

BOM = "﻿"


def _write(root, rel, lines, crlf=True, bom=True):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    text = ("\r\n" if crlf else "\n").join(lines) + ("\r\n" if crlf else "\n")
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write((BOM if bom else "") + text)


def test_drop_folder_reads_deliveries_and_lines(spark, scratch):
    root = os.path.join(scratch, "drops")
    # Drop files made up for the test: three layouts, a header-only file and quoted patient fields.
    _write(root, "north_01/desk1/20240102Visits.csv", ["Time,Patient,Doctor,Procedure,Charge", "9:05,7,1,38,420", "9:10,07,1,38,$12.50"])
    _write(root, "east_02/desk1/20240102Visits.csv", ["Time,Patient,Clinic,Doctor,Procedure,Charge", "10:00,8,2,3,4,100"], crlf=False)
    _write(root, "west_03/desk9/20240102Visits.csv", ["time,clinic,patient,doctor,procedure,charge"], bom=False)
    _write(
        root,
        "north_01/desk1/20240102NewPatients.csv",
        ["FName,LName,Email,Address,City,State,ZipCode", 'Ann,Lee,ann@example.com,"1 Main St, Apt 2",Town,WA,98001', "Bo,,bo@example,,,,"],
    )
    folder = read_drop_folder(spark, root)
    assert not any(f.endswith(".csv") for part in (folder.drop_files, folder.visit_lines) for f in part.inputFiles())  # opened once
    files = {r["file_path"]: r for r in folder.drop_files.collect()}
    assert set(files) == {
        "north_01/desk1/20240102Visits.csv",
        "east_02/desk1/20240102Visits.csv",
        "west_03/desk9/20240102Visits.csv",
        "north_01/desk1/20240102NewPatients.csv",
    }
    assert files["north_01/desk1/20240102Visits.csv"]["site_code"] == "north_01"
    assert files["north_01/desk1/20240102NewPatients.csv"]["kind"] == "NewPatients"
    # The text reader drops a leading byte-order mark; the header is otherwise as written.
    assert files["north_01/desk1/20240102Visits.csv"]["header"] == "Time,Patient,Doctor,Procedure,Charge"
    visits = sorted((r["delivery_id"], r["line_no"], r["line"]) for r in folder.visit_lines.collect())
    by_id = {r["delivery_id"]: r["file_path"] for r in files.values()}
    assert [(by_id[d], n, line) for d, n, line in visits if by_id[d].startswith("north")] == [
        ("north_01/desk1/20240102Visits.csv", 2, "9:05,7,1,38,420"),
        ("north_01/desk1/20240102Visits.csv", 3, "9:10,07,1,38,$12.50"),
    ]

    tables = Tables(spark, root).with_tables(
        drop_files=folder.drop_files, visit_lines=folder.visit_lines, patient_lines=folder.patient_lines
    )
    checked = drops.visit_line_check(drops.visit_line_parse(tables.drop_files, tables.visit_lines))
    merged = sorted(
        (r["clinic_id"], r["patient_id"], str(r["charge"])) for r in drops.visit_drop_merge(checked).collect()
    )
    assert merged == [(1, 7, "12.5000"), (1, 7, "420.0000"), (2, 8, "100.0000")]
    parsed = {r["line_no"]: r for r in drops.patient_line_parse(tables.drop_files, tables.patient_lines).collect()}
    assert parsed[2]["address"] == "1 Main St, Apt 2" and parsed[2]["status"] == "ok"
    assert parsed[3]["lname"] == "" and parsed[3]["zipcode"] == ""
