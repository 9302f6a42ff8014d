"""One micro-batch of the drop ingest, processed twice as after a restart, on deliveries made up for the test."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
import pytest

from starward.streaming import DropIngest, IngestPaths
from starward.streaming.ingest import DELIVERY_SCHEMA, SILENT_FOR, number_deliveries

DAY = dt.datetime(2024, 1, 2, 22)
VISITS, PATIENTS = "Time,Patient,Doctor,Procedure,Charge", "FName,LName,Email,Address,City,State,ZipCode"
DELIVERIES = [(i, f"north_01/desk{i}/20240102Visits.csv", "north_01", "Visits", VISITS, DAY + dt.timedelta(days=i), 1) for i in range(4)]
DELIVERIES += [(i, f"north_01/desk{i}/20240102NewPatients.csv", "north_01", "NewPatients", PATIENTS, DAY, 1) for i in (8, 9)]


@pytest.fixture(scope="module")
def ingest(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("stream"))
    job = DropIngest(spark, IngestPaths(f"{root}/landing", f"{root}/out", f"{root}/checkpoint"))
    schema = "delivery_id long, file_path string, site_code string, kind string, header string, arrived_at timestamp_ntz, delivery_rank int"
    batch = spark.createDataFrame(DELIVERIES, schema)
    lines = {
        "visit_lines": [(i, 2, f"9:0{i},7,1,38,10", (DAY + dt.timedelta(days=i)).date()) for i in range(4)],
        "patient_lines": [(8, 2, "Ann,Lee,ann@example.com,1 Main St,Town,WA,98001", DAY.date()), (9, 2, "Bo,Ray,none,2 Main St,Town,WA,98001", DAY.date())],
    }
    for name, rows in lines.items():
        df = spark.createDataFrame(rows, "delivery_id long, line_no int, line string, arrived_on date")
        df.write.partitionBy("arrived_on").parquet(f"{job.paths.landing}/{name}")
    for _ in range(2):
        job.process(batch, 0)
    return job


def _folders(path: str) -> list[str]:
    return [name for name in os.listdir(path) if "=" in name]


def test_late_alerts_take_one_folder_per_batch(ingest):
    assert sorted((r["delivery_id"], r["days_late"]) for r in ingest.late_alerts().collect()) == [(2, 2), (3, 3)]
    assert _folders(ingest.paths.alerts) == ["batch=0"]


def test_visit_text_is_staged_by_date_and_batch(ingest):
    visits = ingest.merged_visits().collect()
    assert sorted(r["visit_ts"].minute for r in visits) == [0, 1, 2, 3]
    assert [_folders(f"{ingest.paths.staging}/{day}") for day in _folders(ingest.paths.staging)] == [["batch=0"]]


def test_totals_count_each_delivery_once_after_a_replay(ingest):
    assert [(r["clinic_id"], r["visits"], int(r["total_charge"])) for r in ingest.daily_clinic_totals().collect()] == [(1, 4, 40)]
    assert len(_folders(f"{ingest.paths.staging}/business_date=2024-01-02")) == 1


def test_patient_split_takes_one_folder_per_batch(ingest):
    assert sorted((r["delivery_id"], r["is_valid"]) for r in ingest.patient_split().collect()) == [(8, True), (9, False)]
    assert [_folders(path) for path in (ingest.paths.accepted, ingest.paths.rejected)] == [["batch=0"]] * 2


class KeptState:
    """Stands in for the state that a stream keeps for one group of file paths."""

    exists = hasTimedOut = False
    watermark, timer = 0, None

    @property
    def get(self):
        return self.value

    def update(self, value):
        self.value, self.exists = value, True

    def remove(self):
        self.exists = False

    def getCurrentWatermarkMs(self):
        return self.watermark

    def setTimeoutTimestamp(self, at):
        self.timer = at


def test_one_call_numbers_the_deliveries_of_many_paths():
    def announce(*rows, day):
        frame = pd.DataFrame([(i, path, "north_01", "Visits", VISITS, DAY + dt.timedelta(days=i)) for i, path in rows], columns=DELIVERY_SCHEMA.names)
        frame["announced_at"] = pd.Timestamp("2024-01-01") + pd.Timedelta(days=day)
        return [tuple(r) for part in number_deliveries((0,), iter([frame]), state) for r in part[["delivery_id", "delivery_rank"]].to_numpy()]

    state = KeptState()
    assert announce((3, "a"), (1, "a"), (2, "b"), (1, "a"), day=0) == [(1, 1), (2, 1), (3, 2)]
    assert announce((3, "a"), (5, "a"), (4, "c"), day=9) == [(4, 1), (5, 3)]
    state.hasTimedOut, state.watermark = True, state.timer
    assert list(number_deliveries((0,), iter([]), state)) == []
    assert set(state.value[0]) == {"a", "c"} and state.timer == state.watermark + 9 * 24 * 3600 * 1000
    state.watermark += SILENT_FOR
    assert list(number_deliveries((0,), iter([]), state)) == [] and not state.exists
