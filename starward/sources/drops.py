"""Read a folder of daily CSV drop files into deliveries and their lines.

Sites deliver ``<site_code>/<desk>/<yyyyMMdd><Kind>.csv`` files (UTF-8, often with a byte-order
mark and CRLF line ends). The folder is read once as text: every physical line keeps its file,
and line numbers are recovered per file from the split offset and the position within the split,
so a large file may still be read by many tasks. The first line of a file is its header; the
others become ``visit_lines`` or ``patient_lines`` rows. A file is one delivery: its id is a hash of
its path and modification time, which is also its arrival time, so a redelivery under the same
path is a new delivery.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starward.session import stored


@dataclass
class DropFolder:
    """Deliveries and lines read from a drop folder, in the shape of the operational drop tables."""

    drop_files: DataFrame
    visit_lines: DataFrame
    patient_lines: DataFrame


def read_drop_folder(spark: SparkSession, root: str) -> DropFolder:
    """Read every ``*.csv`` under ``root`` (recursively) as drop deliveries.

    ``file_path`` is the path relative to ``root``; ``site_code`` its first folder; ``kind`` the
    text after the eight date digits of the file name. Lines keep their text exactly, except
    that a trailing carriage return (CRLF files) is dropped. The files are opened once: the numbered
    lines are stored in the checkpoint folder, as a tree of many small files is slow to read.
    """
    base = root.rstrip("/")
    raw = (
        spark.read.option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.csv")
        .text(base)
        .select(
            F.col("_metadata.file_path").alias("_path"),
            F.col("_metadata.file_modification_time").alias("_mtime"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_pos"),
            F.regexp_replace("value", "\r$", "").alias("line"),
        )
    )
    # Lines are numbered within their split and moved on by the lines of the file's earlier splits,
    # so no task holds more than a split of a large file.
    place = F.row_number().over(Window.partitionBy("_path", "_block").orderBy("_pos"))
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = raw.groupBy("_path", "_block").agg(F.count(F.lit(1)).alias("_n"))
    splits = splits.select("_path", "_block", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    numbered = raw.withColumn("_place", place).join(splits, ["_path", "_block"])
    numbered = numbered.withColumn("line_no", (F.col("_place") + F.col("_before")).cast("int")).drop("_block", "_pos", "_place", "_before")
    numbered = numbered.withColumn("file_path", F.substring_index("_path", "/", -3)).withColumn(
        "delivery_id", F.abs(F.xxhash64(F.col("_path"), F.col("_mtime")))
    )
    numbered = stored(numbered.drop("_path"), "drop-lines")
    file_name = F.element_at(F.split("file_path", "/"), -1)
    drop_files = numbered.filter(F.col("line_no") == 1).select(
        "delivery_id",
        "file_path",
        F.element_at(F.split("file_path", "/"), 1).alias("site_code"),
        F.regexp_extract(file_name, r"^[0-9]{8}(.*)\.csv$", 1).alias("kind"),
        F.col("line").alias("header"),
        F.col("_mtime").cast("timestamp_ntz").alias("arrived_at"),
    )
    lines = numbered.filter(F.col("line_no") > 1).join(drop_files.select("delivery_id", "kind"), "delivery_id")
    visit_lines = lines.filter(F.col("kind") == "Visits").select("delivery_id", "line_no", "line")
    patient_lines = lines.filter(F.col("kind") == "NewPatients").select("delivery_id", "line_no", "line")
    return DropFolder(drop_files, visit_lines, patient_lines)
