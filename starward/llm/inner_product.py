"""Exact top-k search by inner product.

Vectors are sorted by length, longest first, so that the best matches tend to come early. A
rotation by the singular vectors of the whole table moves most of every vector's length into its
first coordinates. A product is then computed in two parts: the partial sum over the first
coordinates plus, by Cauchy-Schwarz, at most the product of the two remaining lengths. Where that
bound is below what a query already has in its k-th place, the rest is never computed. What
survives is scored exactly, in whole numbers.

Components are turned into whole numbers, ``floor(scale * x)``, first. Vectors that are null, or
hold null or non-finite components, take no part. Ties go to the smaller id; rows that repeat an id
are candidates of their own, except to a query with that id; repeated queries are answered once. Vectors of other lengths than the
most common one can't be compared with the rest and take no part either.

Vectors and queries travel in blocks of bounded size, and each query block meets each vector block
once. The longest vectors are searched first, and their k-th scores prune all other blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starward.llm.common import stored
from starward.operators.keys import sequence_numbers

HITS = "query_id long, vec_id long, score long"


def whole_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 256) -> DataFrame:
    """``vec_id``, ``v`` (whole numbers as longs) and ``norm`` of the vectors that can take part."""
    x = F.col(f"`{vector_col}`")
    finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c.cast("double")) < 1e300))
    whole = F.transform(x, lambda c: F.floor(c.cast("double") * scale).cast("long"))
    rows = vectors.filter(F.col(f"`{id_col}`").isNotNull() & finite & (F.size(x) > 0)).select(F.col(f"`{id_col}`").alias("vec_id"), whole.alias("v"))
    return rows.withColumn("norm", F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, c: s + c.cast("double") * c)))


def rotation(vectors: DataFrame, dims: int) -> np.ndarray:
    """Right singular vectors of the table, largest singular value first.

    They are the eigenvectors of the sum of all outer products, a table of ``dims ** 2`` numbers.
    """

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((dims, dims))
        for batch in batches:
            x = np.array(batch["v"].tolist(), dtype=float).reshape(-1, dims)
            total += x.T @ x
        yield pd.DataFrame({"i": np.arange(dims), "row": list(total)})

    sums = F.array(*[F.sum(F.col("row")[j]) for j in range(dims)]).alias("row")
    rows = vectors.select("v").mapInPandas(products, "i int, row array<double>").groupBy("i").agg(sums).collect()
    gram = np.zeros((dims, dims))
    for r in rows:
        gram[r["i"]] = r["row"]
    return np.linalg.eigh(gram)[1][:, ::-1]


def search_block(
    vec_ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, floor: np.ndarray, k: int, turn: np.ndarray, head: int, step: int = 512
) -> list[tuple[int, int, int]]:
    """Each query's ``k`` best of one block of vectors, longest first, as (query, vector, score).

    ``floor`` is a score each query reaches ``k`` times elsewhere; only scores of at least that are
    of use. ``head`` coordinates make up the partial sums.
    """
    v, q = vectors @ turn, queries @ turn
    v_norm, q_norm = np.linalg.norm(v, axis=1), np.linalg.norm(q, axis=1)
    v_rest, q_rest = np.linalg.norm(v[:, head:], axis=1), np.linalg.norm(q[:, head:], axis=1)
    slack = 1e-6 * (1 + q_norm * (v_norm[0] if len(v) else 0))  # rotation rounds; bounds must not
    floor = floor.astype(float).copy()
    best: list[list[tuple[int, int]]] = [[] for _ in query_ids]
    for at in range(0, len(vec_ids), step):
        part = slice(at, at + step)
        live = np.flatnonzero(q_norm * v_norm[at] + slack >= floor)
        if not len(live):
            break
        bound = q[live, :head] @ v[part, :head].T + np.outer(q_rest[live], v_rest[part]) + slack[live, None]
        some, found = np.nonzero(bound >= floor[live, None])
        if not len(some):
            continue
        rows, cols = live[some], found + at
        scores = np.empty(len(rows), dtype=np.int64)
        for i in range(0, len(rows), 100_000):
            piece = slice(i, i + 100_000)
            scores[piece] = np.einsum("ij,ij->i", queries[rows[piece]], vectors[cols[piece]])
        keep = (scores >= floor[rows]) & (vec_ids[cols] != query_ids[rows])
        rows, cols, scores = rows[keep], cols[keep], scores[keep]
        ends = np.searchsorted(rows, np.arange(len(query_ids) + 1))
        for r in np.unique(rows):
            hits = slice(ends[r], ends[r + 1])
            order = np.lexsort((vec_ids[cols[hits]], -scores[hits]))[:k]
            new = [(-int(s), int(i)) for s, i in zip(scores[hits][order], vec_ids[cols[hits]][order])]
            best[r] = sorted(best[r] + new)[:k]
            if len(best[r]) == k:
                floor[r] = max(floor[r], -best[r][-1][0])
    return [(int(query_ids[r]), i, -s) for r, hits in enumerate(best) for s, i in hits]


def _blocks(rows: DataFrame, size: int, label: str) -> DataFrame:
    """Rows numbered by ``place`` gathered into blocks of ``size``: ``block`` and ``members``."""
    block = F.floor((F.col("place") - 1) / size).cast("long")
    return rows.groupBy(block.alias("block")).agg(F.sort_array(F.collect_list(F.struct("place", "vec_id", "v"))).alias("members")).withColumnRenamed("members", label)


def top_inner_products(
    vectors: DataFrame,
    is_query: Column,
    k: int = 5,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    scale: int = 256,
    block_rows: int = 4096,
    query_rows: int = 1024,
) -> DataFrame:
    """The ``k`` best other vectors of each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``is_query`` picks the queries by the column ``vec_id``. Every vector is a candidate.
    """
    spark = vectors.sparkSession
    whole = stored(whole_vectors(vectors, id_col, vector_col, scale), "whole-vectors")
    common = whole.groupBy(F.size("v").alias("dims")).count().orderBy(F.desc("count"), "dims").first()
    if common is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    dims = common["dims"]
    whole = whole.filter(F.size("v") == dims)
    turn, head = rotation(whole, dims), max(1, dims // 4)

    placed = sequence_numbers(whole, [F.desc("norm"), "vec_id"], out_col="place")
    data = stored(_blocks(placed, block_rows, "vectors"), "vector-blocks")
    asked = sequence_numbers(whole.filter(is_query).dropDuplicates(["vec_id", "v"]), ["vec_id"], out_col="place")
    queries = stored(_blocks(asked, query_rows, "queries"), "query-blocks").withColumnRenamed("block", "query_block")
    query_blocks = queries.count()

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, row in batch.iterrows():
                v, q = row["vectors"], row["queries"]
                hits = search_block(
                    np.array([m["vec_id"] for m in v]), np.array([m["v"] for m in v], dtype=np.int64).reshape(-1, dims),
                    np.array([m["vec_id"] for m in q]), np.array([m["v"] for m in q], dtype=np.int64).reshape(-1, dims),
                    np.array(row["floors"], dtype=float) if row["floors"] is not None else np.full(len(q), -np.inf), k, turn, head,
                )
                yield pd.DataFrame(hits, columns=["query_id", "vec_id", "score"], dtype="int64")

    def against(blocks: DataFrame, asked: DataFrame) -> DataFrame:
        """Every query block meets every one of ``blocks``."""
        dealt = blocks.withColumn("query_block", F.explode(F.expr(f"sequence(0L, {query_blocks - 1}L)")))
        return dealt.join(asked, "query_block").repartition(F.xxhash64("block", "query_block")).select("vectors", "queries", "floors").mapInPandas(search, HITS)

    if not query_blocks:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    first = stored(against(data.filter("block = 0"), queries.withColumn("floors", F.lit(None).cast("array<double>"))), "first-hits")
    reached = first.groupBy("query_id").agg(F.when(F.count(F.lit(1)) >= k, F.min("score")).cast("double").alias("floor"))
    listed = queries.select("query_block", F.posexplode("queries").alias("n", "m")).join(reached, F.col("m.vec_id") == F.col("query_id"), "left")
    floors = listed.groupBy("query_block").agg(F.sort_array(F.collect_list(F.struct("n", F.coalesce("floor", F.lit(float("-inf"))).alias("f")))).alias("fs"))
    rest = against(data.filter("block > 0"), queries.join(floors.select("query_block", F.col("fs.f").alias("floors")), "query_block"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = first.unionByName(rest).withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
