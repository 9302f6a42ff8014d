"""Removing lines that many sites share.

A line that occurs on many different sites is boilerplate: a licence, a notice, a slogan. Each
line's sites are counted with a HyperLogLog sketch, which merges by aggregation and stays small
however many documents carry the line. Lines whose estimate is near the threshold are counted
exactly, so the sketch's error never decides.

A line above the threshold is removed everywhere but in the row where it occurs first (smallest
id), so nothing is lost to the corpus. How many sites share a line decides alone, however short it is.

Lines end at ``\\n``. White space around a line and runs of it inside don't tell lines apart. Null
and empty texts stay as they are, and so do blank lines. A null site is a site of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starward.llm.common import free_name, stored

_SPACE = r"[\x20\x09-\x0D]+"


def _evenly_spaced(line: Column) -> Column:
    return F.trim(F.regexp_replace(line, _SPACE, " "))


def _line_key(line: Column) -> Column:
    """A line's hash, ignoring how it is spaced."""
    return F.xxhash64(_evenly_spaced(line))


def widespread_lines(lines: DataFrame, min_sites: int, band: float = 0.25) -> DataFrame:
    """Keys of lines on at least ``min_sites`` sites, with their site count and first row.

    ``lines`` has ``key``, ``site`` (a hash), ``id``. Estimates within ``band`` of the threshold are
    replaced by exact distinct counts.
    """
    counted = lines.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.hll_sketch_agg("site", 10).alias("sketch"), F.min("id").alias("first_id"))
    spread = stored(
        counted.filter(F.col("n") >= min_sites)
        .withColumn("n_sites", F.hll_sketch_estimate("sketch"))
        .filter(F.col("n_sites") >= min_sites * (1 - band))
        .select("key", "n_sites", "first_id"),
        "line-spread",
    )
    near = spread.filter(F.col("n_sites") <= min_sites * (1 + band))
    exact = lines.join(near.select("key"), "key", "left_semi").select("key", "site").distinct().groupBy("key").agg(F.count(F.lit(1)).alias("exact_sites"))
    sure = F.coalesce(F.col("exact_sites"), F.col("n_sites"))
    return spread.join(exact, "key", "left").select("key", sure.alias("n_sites"), "first_id").filter(F.col("n_sites") >= min_sites)


def drop_widespread_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    site_col: str = "source",
    min_sites: int = 6,
    counts: bool = False,
) -> DataFrame:
    """``docs`` without the lines that ``min_sites`` sites or more share, but for their first row.

    All rows and columns stay; only ``text_col`` changes. ``counts`` adds ``lines_removed``.
    Rows that repeat an id lose the same lines.
    """
    key_col, gone_col = free_name(docs, "line_key_id"), free_name(docs, "lines_gone")
    text, row_id = F.col(f"`{text_col}`"), F.col(f"`{id_col}`")
    split = docs.select(row_id.alias("id"), F.xxhash64(F.col(f"`{site_col}`")).alias("site"), F.explode(F.split(text, "\n")).alias("line"))
    lines = stored(split.filter(_evenly_spaced(F.col("line")) != "").select("id", "site", _line_key(F.col("line")).alias("key")).distinct(), "lines")
    wide = stored(widespread_lines(lines, min_sites).select("key", "first_id"), "widespread-lines")
    gone = lines.join(wide, "key").filter(F.col("id") != F.col("first_id")).groupBy(F.col("id").alias(key_col)).agg(F.collect_set("key").alias(gone_col))
    joined = docs.join(gone, row_id == F.col(key_col), "left")
    kept = F.filter(F.split(text, "\n"), lambda line: ~F.array_contains(F.col(gone_col), _line_key(line)))
    cleaned = F.when(F.col(gone_col).isNull(), text).otherwise(F.array_join(kept, "\n"))
    removed = F.coalesce(F.size(F.split(text, "\n")) - F.size(kept), F.lit(0))
    columns = [cleaned.alias(c) if c == text_col else F.col(f"`{c}`") for c in docs.columns]
    if counts:
        columns.append(F.when(F.col(gone_col).isNull(), 0).otherwise(removed).cast("int").alias(free_name(docs, "lines_removed")))
    return joined.select(*columns)
