"""Mixing sources to target weights by systematic sampling.

Every source gets a target number of words. A document's expected number of copies is its source's
target over its source's size. Within a source, the expected copies are summed up document by
document, one offset between 0 and 1 is added, and a document is taken once for each whole number
its stretch of the sum crosses. Copies are thus spread evenly, none is drawn at random, and reruns
agree.

Documents are summed in order of size, so long and short ones are taken in the same proportion. Of
a few random offsets, each source uses the one that brings its words closest to the target.

Sizes are counted in words; null and empty texts have none, and a source without words keeps its
documents at their plain rate of one. Null is a source of its own. Ties in size go by id; rows that
repeat an id are documents of their own.
"""

from __future__ import annotations

import random
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starward.llm.common import free_name, join_small, stored, text_bytes
from starward.operators.keys import sequence_numbers


def word_count(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Words of each text, given as bytes."""
    for batch in texts:
        yield pd.Series([len(t.split()) for t in batch], dtype="int64")


def source_targets(sizes: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """Targets of the sources in ``sizes`` (``source``, ``source_size``, ``n_docs``).

    In code-point order, null last, sources take ``weights`` in turn and share the total size by
    them. A target stops at ``most`` times its source's size, and what is cut off is shared again
    by weight among the others, until none is above. That ends where every target is the smaller
    of its limit and its weight times one common level, so the level is read off the limits in
    order. Adds ``target`` and ``docs_before``, the documents of earlier sources. The table has one
    row per source, small enough for one task.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    listed = sizes.withColumn("_n", F.row_number().over(order) - 1).withColumn(
        "docs_before", F.sum("n_docs").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("n_docs")
    )
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("_n") % len(weights) + 1).cast("int"))
    limited = listed.withColumn("_weight", weight).withColumn("_limit", F.col("source_size") * float(most))
    filling = Window.orderBy(F.col("_limit") / F.col("_weight"), "_n")
    everything = Window.partitionBy(F.lit(1))
    full_before = F.coalesce(F.sum("_limit").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("_weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    # The level if all sources up to this one were at their limit; the first level below its own source's limit holds.
    level = (F.sum("source_size").over(everything) - full_before) / weight_left
    return (
        limited.withColumn("_level", level)
        .withColumn("_open", F.when(F.col("_level") * F.col("_weight") <= F.col("_limit"), F.struct(F.col("_limit") / F.col("_weight"), "_n", "_level")))
        .withColumn("_common", F.min("_open").over(everything)["_level"])
        .withColumn("target", F.least(F.col("_limit"), F.coalesce(F.col("_common") * F.col("_weight"), F.col("_limit"))))
        .select("source", "source_size", "target", "docs_before")
    )


def plan_mix(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: Sequence[float] = (1, 2, 3),
    most: float = 3.0,
    seed: int = 42,
    tries: int = 16,
) -> DataFrame:
    """Copies to take of each row: ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``copies``."""
    sized = stored(
        docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{source_col}`").alias("source"), F.pandas_udf(word_count, "long")(text_bytes(text_col)).alias("size")),
        "mix-sizes",
    )
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs"))
    targets = stored(source_targets(totals, weights, most), "mix-targets")
    numbered = sequence_numbers(sized, [F.col("source").isNull(), "source", "size", "doc_id"], start=1, out_col="position")
    joined = join_small(numbered.withColumnRenamed("source", "_source"), targets, F.col("_source").eqNullSafe(F.col("source")))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0)
    ranked = stored(joined.withColumn("_rate", rate).withColumn("_rank", F.col("position") - F.col("docs_before")).drop("_source", "position"), "mix-ranks")
    offsets = [random.Random(f"{seed}/{i}").random() for i in range(tries)]

    def copies(offset: Column) -> Column:
        """Whole numbers that a row's stretch of the sum crosses."""
        return F.floor(F.col("_rank") * F.col("_rate") + offset) - F.floor((F.col("_rank") - 1) * F.col("_rate") + offset)

    misses = [F.struct(F.abs(F.sum(F.col("size") * copies(F.lit(u))) - F.first("target")).alias("miss"), F.lit(u).alias("offset")) for u in offsets]
    chosen = stored(ranked.groupBy(F.col("source").alias("_source")).agg(F.array_min(F.array(*misses))["offset"].alias("_offset")), "mix-offsets")
    return join_small(ranked, chosen, F.col("source").eqNullSafe(F.col("_source"))).select(
        "doc_id", "source", "size", "source_size", "target", copies(F.col("_offset")).alias("copies")
    )


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **options) -> DataFrame:
    """The mixed documents: each row as many times as it is taken, with the columns it came with.

    Rows that share an id are taken as often as the first of them is.
    """
    key, times = free_name(docs, "mix_key"), free_name(docs, "mix_copies")
    plan = plan_mix(docs, id_col, text_col, source_col, **options).filter("copies > 0")
    taken = plan.groupBy(F.col("doc_id").alias(key)).agg(F.max("copies").cast("int").alias(times))
    joined = docs.join(taken, docs[f"`{id_col}`"] == taken[key])
    return joined.withColumn(times, F.explode(F.sequence(F.lit(1), F.col(times)))).select(*[F.col(f"`{c}`") for c in docs.columns])
