"""Readers for the operational tables.

Every table is one Parquet dataset ``<root>/<name>.parquet``. Readers return lazy DataFrames, so
Catalyst prunes columns and pushes filters into the scan; callers select only what they use.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Operational tables this engine reads, by name.
OPERATIONAL_TABLES = (
    "drop_files",
    "visit_lines",
    "patient_lines",
    "resent_files",
    "resent_lines",
    "patient_snapshots",
    "doctor_snapshots",
    "procedure_catalog",
    "clinic_sites",
    "shift_types",
    "visit_records",
    "doctor_shift_records",
    "etl_log",
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one operational table from ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def content_digest(df: DataFrame) -> str:
    """A digest of a frame's rows, whatever their order: equal frames have equal digests."""
    row = F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]).cast("decimal(38,0)")
    rows, total = df.agg(F.count(F.lit(1)), F.sum(row)).first()
    return f"{rows} rows {total}"


@dataclass
class Tables:
    """Lazy access to the operational tables under one folder.

    ``tables.visit_records`` reads the table on first use and returns the same DataFrame after
    that, so one job's plans share a single scan node per table.
    """

    spark: SparkSession
    root: str
    _cache: dict = field(default_factory=dict)
    _given: set = field(default_factory=set)
    _marks: dict = field(default_factory=dict)

    def with_tables(self, **frames: DataFrame) -> "Tables":
        """A copy that serves the given frames in place of the named tables (e.g. drops read from CSV files)."""
        copy = Tables(self.spark, self.root)
        copy._cache.update(self._cache)
        copy._cache.update(frames)
        copy._given.update(self._given | set(frames))
        copy._marks.update({name: mark for name, mark in self._marks.items() if name not in frames})
        return copy

    def fingerprint(self, name: str) -> str:
        """What tells one state of a table from another, taken when first asked for.

        For a stored table these are its files' paths, sizes and times, which costs one listing for
        all tables and reads no rows; for a frame served instead, a digest of its rows.
        """
        if name not in self._marks and name in self._given:
            self._marks[name] = content_digest(self._cache[name])
        elif name not in self._marks:
            files = self.spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(self.root)
            table = F.regexp_extract("path", r"/(\w+)\.parquet(?:/|$)", 1)
            mark = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
            found = files.groupBy(table).agg(F.count(F.lit(1)), F.sum(mark)).collect()  # one row per table
            self._marks = {table: f"{count} files {total}" for table, count, total in found} | self._marks
        return self._marks.get(name, "missing")

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in OPERATIONAL_TABLES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]
