"""Incremental ingest of drop deliveries with Structured Streaming.

Deliveries land in a folder as they arrive:

* ``<landing>/visit_lines/arrived_on=<date>/`` and ``<landing>/patient_lines/arrived_on=<date>/``
  hold the lines (``delivery_id``, ``line_no``, ``line``) of the deliveries that arrived on that
  day, written before they are announced;
* ``<landing>/deliveries/`` receives manifest files (at any depth), one row per delivery with the
  columns of ``drop_files``; a file's arrival announces its deliveries.

The stream reads the manifests oldest file first. Per file path it keeps a small state: the
deliveries seen so far. It numbers redeliveries and passes each delivery on once, even if it is
announced again; a timer drops the state of paths that have been silent for a year. Each
micro-batch then, in ``foreachBatch``:

1. parses the batch's visit lines by their own headers and stages them per business date;
2. recomputes the merged visits, and the per-date clinic totals, of the business dates the batch
   touched only, reading staging with partition pruning;
3. validates the batch's new-patient lines into an accepted and a rejected sink;
4. raises one late-arrival alert per delivery that came two or more days after its date.

Every write replaces exactly the partitions a batch produces (its own, or those of the business
dates it touches), so when a restart replays the last uncommitted batch it writes the same rows
again: each delivery is counted once however deliveries are grouped into batches. Folders follow
days and batches, never single deliveries, so a batch of many small deliveries writes few files.
The checkpoint records which manifest files were processed, and the state; the outputs are numbered
by its batches, so a new checkpoint needs a new output folder. A batch reads the lines that arrived
on its deliveries' days and the staged lines of the dates it touches, nothing else, so its cost
doesn't grow with the job's history.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from starward.plans import drops
from starward.session import has_table

DELIVERY_SCHEMA = T.StructType(
    [
        T.StructField("delivery_id", T.LongType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("site_code", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("header", T.StringType()),
        T.StructField("arrived_at", T.TimestampNTZType()),
    ]
)

#: How long a file path's state is kept after its last delivery, in milliseconds.
SILENT_FOR = 365 * 24 * 3600 * 1000

#: Groups that share a call and a state when deliveries are numbered: a call costs far more than numbering a path.
PATH_GROUPS = 64

#: Days after its business date from which a delivery raises an alert.
LATE_AFTER_DAYS = 2


@dataclass(frozen=True)
class IngestPaths:
    """Folders of one ingest job: where deliveries land and where its outputs and state live."""

    landing: str
    out: str
    checkpoint: str

    @property
    def staging(self) -> str:
        return f"{self.out}/staging"

    @property
    def merged(self) -> str:
        return f"{self.out}/merged_visits"

    @property
    def totals(self) -> str:
        return f"{self.out}/daily_clinic_totals"

    @property
    def accepted(self) -> str:
        return f"{self.out}/patients_accepted"

    @property
    def rejected(self) -> str:
        return f"{self.out}/patients_rejected"

    @property
    def alerts(self) -> str:
        return f"{self.out}/late_alerts"


def _replace(df: DataFrame, path: str, partition_by: list[str]) -> None:
    (
        df.hint("rebalance", *partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def _partitions(spark: SparkSession, path: str, column: str, values: Sequence, schema: str) -> DataFrame:
    """The rows of ``path`` whose partition ``column`` has one of ``values``; no other partition is opened."""
    folders = f"{path}/{column}={{{','.join(map(str, values))}}}"
    if not values or not has_table(spark, folders, basePath=path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(folders)


def _replace_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write a batch's own rows, in place of those of an earlier attempt at it."""
    df.hint("rebalance").write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


def _lines(spark: SparkSession, path: str, days: list[dt.date]) -> DataFrame:
    """Lines of the deliveries that arrived on the given days."""
    return _partitions(spark, path, "arrived_on", days, "delivery_id bigint, line_no int, line string, arrived_on date").drop("arrived_on")


def number_deliveries(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Pass on the new deliveries of a group of file paths with their ``delivery_rank``, in order of arrival."""
    seen = {(path, delivery): at for path, delivery, at in zip(*state.get)} if state.exists else {}
    if not state.hasTimedOut:
        rows = pd.concat(list(batches), ignore_index=True).sort_values(["arrived_at", "delivery_id"])
        deliveries, ranks = Counter(path for path, _ in seen), []
        announced = [int(at.timestamp() * 1000) for at in rows["announced_at"]]
        for path, delivery, at in zip(rows["file_path"].tolist(), rows["delivery_id"].tolist(), announced):
            is_new = (path, delivery) not in seen
            deliveries[path] += is_new
            ranks.append(deliveries[path] if is_new else 0)
            seen[path, delivery] = at
        rows = rows[DELIVERY_SCHEMA.names].assign(delivery_rank=pd.Series(ranks, index=rows.index, dtype="int32"))
        yield rows[rows["delivery_rank"] > 0]
    last: dict[str, int] = {}
    for (path, _), at in seen.items():
        last[path] = max(at, last.get(path, at))
    watermark = state.getCurrentWatermarkMs()
    kept = [(path, delivery, at) for (path, delivery), at in seen.items() if last[path] + SILENT_FOR > watermark]
    if kept:
        state.update(tuple(map(list, zip(*kept))))
        state.setTimeoutTimestamp(min(last[path] for path, _, _ in kept) + SILENT_FOR)
    elif state.exists:
        state.remove()


class DropIngest:
    """The ``foreachBatch`` body of the drop ingest, and the stream that drives it."""

    def __init__(self, spark: SparkSession, paths: IngestPaths):
        self.spark = spark
        self.paths = paths

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.spark
        batch = batch.persist()
        days = [r[0] for r in batch.select(F.to_date("arrived_at")).distinct().collect()]
        if not days:
            batch.unpersist()
            return
        p = self.paths

        ranks = batch.select("delivery_id", "arrived_at", F.col("delivery_rank").alias("_rank"))
        catalog = drops.drop_file_catalog_of(batch.drop("delivery_rank"), None).join(ranks, "delivery_id")
        late = catalog.filter(F.col("days_late") >= LATE_AFTER_DAYS).withColumn("delivery_rank", F.col("_rank"))
        _replace_batch(
            late.select("delivery_id", "file_path", "kind", "business_date", "arrived_at", "days_late", "delivery_rank"),
            p.alerts,
            batch_id,
        )

        # Visits: stage the batch's lines per business date, then re-merge the business dates touched.
        visit_lines = _lines(spark, f"{p.landing}/visit_lines", days)
        parsed = drops.visit_line_parse(batch, visit_lines).persist()  # staged, and asked for its dates
        staged = parsed.filter(F.col("status") == "ok").select(
            "business_date", "site_clinic_id", "delivery_id", "line_no", "file_path", *drops.VISIT_TEXT, F.lit(batch_id).alias("batch")
        )
        _replace(staged, p.staging, ["business_date", "batch"])
        dates = [r[0] for r in parsed.select("business_date").distinct().collect() if r[0] is not None]
        parsed.unpersist()
        if dates:
            texts = ", ".join(f"{name} string" for name in drops.VISIT_TEXT)
            schema = f"site_clinic_id bigint, delivery_id bigint, line_no int, file_path string, {texts}, business_date date, batch bigint"
            lines = _partitions(spark, p.staging, "business_date", dates, schema).drop("batch").withColumn("status", F.lit("ok"))
            merged = drops.visit_drop_merge(drops.visit_line_check(lines)).persist()
            _replace(merged, p.merged, ["business_date"])
            totals = merged.groupBy("business_date", "clinic_id").agg(
                F.count(F.lit(1)).alias("visits"), F.sum("charge").cast("decimal(38,4)").alias("total_charge")
            )
            _replace(totals, p.totals, ["business_date"])
            merged.unpersist()

        # New patients: validate the batch's lines into the two sinks.
        patient_lines = _lines(spark, f"{p.landing}/patient_lines", days)
        validated = drops.patient_drop_validation(drops.patient_line_parse(batch, patient_lines)).persist()
        _replace_batch(validated.filter(F.col("is_valid")), p.accepted, batch_id)
        _replace_batch(validated.filter(~F.col("is_valid")), p.rejected, batch_id)
        validated.unpersist()
        batch.unpersist()

    def start(self, max_files_per_trigger: int = 1, available_now: bool = True):
        """Start the stream over the manifests; returns the running query."""
        if has_table(self.spark, self.paths.alerts) and not has_table(self.spark, f"{self.paths.checkpoint}/offsets", "text"):
            raise ValueError(f"{self.paths.out} holds the outputs of another checkpoint; a new one needs a new folder")
        stream = (
            self.spark.readStream.schema(DELIVERY_SCHEMA)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .option("recursiveFileLookup", "true")
            .parquet(f"{self.paths.landing}/deliveries")
        )
        # Timers run on the time of announcement, which never lies behind the watermark: no delivery is ever too late.
        timed = stream.withColumn("announced_at", F.current_timestamp()).withWatermark("announced_at", "1 hour")
        grouped = timed.withColumn("path_group", F.pmod(F.xxhash64("file_path"), F.lit(PATH_GROUPS)))
        numbered = grouped.groupBy("path_group").applyInPandasWithState(
            number_deliveries,
            T.StructType([*DELIVERY_SCHEMA.fields, T.StructField("delivery_rank", T.IntegerType())]),
            "file_path array<string>, delivery_id array<bigint>, announced_at array<bigint>",
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
        writer = numbered.writeStream.foreachBatch(self.process).option("checkpointLocation", self.paths.checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
        return writer.start()

    def run_available(self, max_files_per_trigger: int = 1) -> None:
        """Process every manifest present now, then stop."""
        query = self.start(max_files_per_trigger, available_now=True)
        query.awaitTermination()

    # ---------------------------------------------------------------- results
    def merged_visits(self) -> DataFrame:
        return self.spark.read.parquet(self.paths.merged).select(
            F.col("business_date").cast("date"), "visit_ts", "clinic_id", "patient_id", "doctor_id", "procedure_id", "charge"
        )

    def daily_clinic_totals(self) -> DataFrame:
        return self.spark.read.parquet(self.paths.totals).select(
            F.col("business_date").cast("date"), "clinic_id", "visits", "total_charge"
        )

    def patient_split(self) -> DataFrame:
        cols = ["line_no", "business_date", "site_clinic_id", *drops.PATIENT_FIELDS, "is_valid", "reason"]
        parts = []
        for path in (self.paths.accepted, self.paths.rejected):
            if has_table(self.spark, path):
                parts.append(self.spark.read.parquet(path).select(F.col("delivery_id").cast("bigint"), *cols))
        out = parts[0]
        for extra in parts[1:]:
            out = out.unionByName(extra)
        return out

    def late_alerts(self) -> DataFrame:
        schema = (
            "delivery_id bigint, file_path string, kind string, business_date date, arrived_at timestamp_ntz, days_late int, "
            "delivery_rank int"
        )
        return self.spark.read.schema(schema).parquet(self.paths.alerts).select(
            "delivery_id", "file_path", "kind", "business_date", "arrived_at", "days_late", "delivery_rank"
        )
