"""Overlapping intervals within groups, without comparing all pairs of a group.

Within a group the intervals are ordered by start. An interval at position p overlaps exactly
the later intervals whose start lies before its end, which are the positions p+1 .. q where q is
the number of starts before that end. Both are running counts of starts over the group's start
and end events in time order. The events are range-sorted globally and materialised, so a group
holding a third of all rows is split over many partitions; each partition counts its own starts
per group, and a small table of per-partition counts gives each group's offset in every
partition. The partners are then found with an equi-join on (group, position), emitting only the
overlapping pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starward.session import ensure_checkpoint_dir


def overlapping_pairs(
    df: DataFrame,
    group_cols: Sequence[str],
    id_col: str,
    start_col: str,
    end_col: str,
) -> DataFrame:
    """Pairs of rows in the same group whose half-open spans ``[start, end)`` share a point.

    ``id_col`` must be unique within a group. Returns the group columns, ``first_id`` and
    ``second_id`` (``first_id < second_id``), one row per overlapping pair.
    """
    ensure_checkpoint_dir(df.sparkSession)
    group_cols = list(group_cols)
    base = df.select(*group_cols, F.col(id_col).alias("_id"), F.col(start_col).alias("_s"), F.col(end_col).alias("_e"))
    # At equal values an end sorts before a start, so starts equal to an end are not counted.
    events = base.select(
        *group_cols,
        "_id",
        F.explode(
            F.array(
                F.struct(F.col("_s").alias("v"), F.lit(1).alias("k"), F.lit(1).alias("is_start")),
                F.struct(F.col("_e").alias("v"), F.lit(0).alias("k"), F.lit(0).alias("is_start")),
            )
        ).alias("_ev"),
    ).select(*group_cols, "_id", "_ev.v", "_ev.k", "_ev.is_start")
    # Range-sorted and materialised: partitions hold consecutive runs of (group, time) order.
    ordered = events.orderBy(*group_cols, "v", "k", "_id").checkpoint(eager=True)
    tagged = ordered.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    cells = tagged.groupBy(*group_cols, "_pid").agg(F.sum("is_start").alias("_n"))
    earlier = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = cells.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    local = Window.partitionBy(*group_cols, "_pid").orderBy("_mid").rowsBetween(Window.unboundedPreceding, 0)
    counted = (
        tagged.withColumn("_local", F.sum("is_start").over(local))
        .join(offsets, [*group_cols, "_pid"])
        .withColumn("_starts", F.col("_offset") + F.col("_local"))
    )
    per_row = counted.groupBy(*group_cols, "_id").agg(
        F.max(F.when(F.col("is_start") == 1, F.col("_starts"))).alias("_p"),
        F.max(F.when(F.col("is_start") == 0, F.col("_starts"))).alias("_q"),
    )
    partners = per_row.filter(F.col("_q") > F.col("_p")).select(
        *group_cols, F.col("_id").alias("_a"), F.explode(F.sequence(F.col("_p") + 1, F.col("_q"))).alias("_pos")
    )
    positions = per_row.select(*group_cols, F.col("_id").alias("_b"), F.col("_p").alias("_pos"))
    pairs = partners.join(positions, [*group_cols, "_pos"])
    return pairs.select(
        *group_cols,
        F.least("_a", "_b").alias("first_id"),
        F.greatest("_a", "_b").alias("second_id"),
    )


def hours_covered(start_s, end_s):
    """Hour marks ``h * 3600`` (h may exceed 23 for spans past midnight) inside ``[start_s, end_s)``."""
    first = F.ceil(start_s / 3600).cast("int")
    last = (F.ceil(end_s / 3600) - 1).cast("int")
    return F.when(last >= first, F.sequence(first, last)).otherwise(F.array().cast("array<int>"))
