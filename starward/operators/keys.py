"""Dense sequence numbers and surrogate keys without a single-task window.

A global ``row_number()`` runs in one task. Instead the rows are range-partitioned and sorted by
the ordering columns, materialised with a reliable checkpoint (range bounds are sampled, so they
could differ between two actions otherwise), counted per partition, and numbered as
``start + rows in earlier partitions + position within the partition``. Only the per-partition
counts - one row per partition - are combined in a tiny window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starward.session import ensure_checkpoint_dir


def sequence_numbers(
    df: DataFrame,
    order_by: Sequence[str | Column],
    start: int | Column = 1,
    out_col: str = "seq",
) -> DataFrame:
    """Add ``out_col``: consecutive integers from ``start`` in the order of ``order_by``.

    Rows equal in every ordering column take consecutive numbers in an unspecified order; give a
    total order where that matters. The numbering is stable for the same input.
    """
    ensure_checkpoint_dir(df.sparkSession)
    order = [F.col(c) if isinstance(c, str) else c for c in order_by]
    ordered = df.orderBy(*order).checkpoint(eager=True)
    tagged = ordered.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_pid", "_offset")
    start_col = start if isinstance(start, Column) else F.lit(start)
    position = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return (
        tagged.join(F.broadcast(offsets), "_pid")
        .withColumn(out_col, (start_col + F.col("_offset") + position).cast("bigint"))
        .drop("_pid", "_mid", "_offset")
    )


def bucket_numbers(
    df: DataFrame,
    keys: Sequence[str],
    start: int = 1,
    out_col: str = "seq",
    group_by: Sequence[str] = (),
    buckets: int = 256,
) -> DataFrame:
    """Add ``out_col``: consecutive integers from ``start`` (per ``group_by`` group), in no promised order.

    Rows are spread over ``buckets`` hash buckets of ``keys``; each bucket is numbered in ``keys``
    order and offset by the sizes of the buckets before it. Hashing and ordering are
    deterministic, so the same input gets the same numbers whatever the session's settings, and everything stays in one plan with
    no materialisation. When ``keys`` are unique the buckets are even, whatever the skew of the
    group columns; rows equal in ``keys`` are interchangeable and number in either order.
    """
    group_by = list(group_by)
    tagged = df.withColumn("_bucket", F.pmod(F.xxhash64(*keys), F.lit(buckets)))
    counts = tagged.groupBy(*group_by, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group_by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    rank = F.row_number().over(Window.partitionBy(*group_by, "_bucket").orderBy(*keys))
    return (
        tagged.withColumn("_rank", rank)
        .join(offsets, [*group_by, "_bucket"])
        .withColumn(out_col, (F.lit(start) + F.col("_offset") + F.col("_rank") - 1).cast("bigint"))
        .drop("_bucket", "_rank", "_offset")
    )


def assign_surrogate_keys(
    df: DataFrame,
    natural_key: Sequence[str],
    high_water: int,
    key_col: str,
) -> DataFrame:
    """Give each row a new key above ``high_water``; ``natural_key`` must be unique in ``df``.

    ``high_water`` is the largest key ever given by the dimension, deleted rows included, so a
    key is never reused and keys given later are always larger. Keys are dense and the same for
    the same input, so rerunning a load gives the same keys.
    """
    return bucket_numbers(df, list(natural_key), start=high_water + 1, out_col=key_col)
