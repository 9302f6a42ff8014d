"""Hard negatives for contrastive training: rows of another label that score close to a positive.

An anchor's positives are the rows of its label with the largest inner products. Its hard negatives
are rows of other labels whose scores lie in a window below a positive's score. Both searches scan
the vectors vertically. Vectors lie in blocks, one column per dimension; an anchor reads the columns
in falling order of its own entries' size, adding up partial scores. What the unread columns can
still add lies between bounds known from each column's smallest and largest value. Candidates whose
possible scores are all out of reach leave the candidate set, so later columns are read for few rows.

Scores are exact whole numbers, from entries turned into ``floor(scale * x)``. Rows with a null label
or id, or an unusable vector (see ``whole_vectors``), take no part. Ties go to the smaller id. Rows
that repeat an id are candidates of their own, except to anchors with that id, and each repeated
anchor gets its own results. No rows, or no anchors, give no results. Further columns aren't used.

Blocks of vectors stay as they are; blocks of anchors, far fewer, are sent to each group of them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starward.llm.common import stored, whole_vectors

BLOCK = "block long, ids array<long>, labels array<long>, width int, entries binary"
FOUND = "anchor long, positive int, vec_id long, score long"


class ColumnBlock:
    """Vectors of one block by dimension, with what each dimension can contribute."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, columns: np.ndarray) -> None:
        self.ids, self.labels = np.asarray(ids), np.asarray(labels)
        self.columns, self.least, self.most = columns, columns.min(axis=1), columns.max(axis=1)

    def scan(self, anchor: np.ndarray, live: np.ndarray, prune: Callable[[np.ndarray, np.ndarray], np.ndarray], step: int = 8) -> tuple[np.ndarray, np.ndarray]:
        """Rows left of ``live`` and their scores. ``prune`` gets the least and largest possible scores."""
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.stack([anchor * self.least, anchor * self.most])[:, order]
        # What the columns from each place on can still add, at least and at most.
        low = np.append(np.cumsum(ends.min(axis=0)[::-1])[::-1], 0)
        high = np.append(np.cumsum(ends.max(axis=0)[::-1])[::-1], 0)
        scores = np.zeros(len(live), dtype=self.columns.dtype)
        for at in range(0, len(order), step):
            if not len(live):
                break
            read = order[at : at + step]
            scores = scores + anchor[read] @ self.columns[np.ix_(read, live)]
            end = min(at + step, len(order))
            keep = prune(scores + low[end], scores + high[end])
            live, scores = live[keep], scores[keep]
        return live, scores

    def best(self, rows: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
        """Places of the ``k`` largest scores; ties go to the smaller id."""
        return np.lexsort((self.ids[rows], -scores))[:k]

    def positives(self, anchor: np.ndarray, anchor_id: int, label: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best other rows of the anchor's label, and their scores."""

        def reachable(low: np.ndarray, high: np.ndarray) -> np.ndarray:
            return high >= np.partition(low, len(low) - k)[len(low) - k] if len(low) > k else np.full(len(low), True)

        live, scores = self.scan(anchor, np.flatnonzero((self.labels == label) & (self.ids != anchor_id)), reachable)
        top = self.best(live, scores, k)
        return live[top], scores[top]

    def negatives(self, anchor: np.ndarray, label: int, windows: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window of scores, the ``k`` best rows of other labels inside it, and their scores."""

        def reachable(low: np.ndarray, high: np.ndarray) -> np.ndarray:
            keep = np.full(len(low), False)
            for bottom, top in windows:
                sure = low[(low >= bottom) & (high <= top)]
                if len(sure) > k:
                    bottom = np.partition(sure, len(sure) - k)[len(sure) - k]
                keep |= (high >= bottom) & (low <= top)
            return keep

        live, scores = self.scan(anchor, np.flatnonzero(self.labels != label), reachable)
        out = []
        for bottom, top in windows:
            inside = np.flatnonzero((scores >= bottom) & (scores <= top))
            chosen = inside[self.best(live[inside], scores[inside], k)]
            out.append((live[chosen], scores[chosen]))
        return out


def column_blocks(rows: DataFrame, block_rows: int) -> DataFrame:
    """``vec_id``, ``label`` and ``v`` as blocks by dimension, built where the rows are."""

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first, waiting, count = TaskContext.get().partitionId() << 32, [], 0

        def block(part: pd.DataFrame, number: int) -> pd.DataFrame:
            columns = np.stack(part["v"].to_numpy()).T
            width = next((w for w in (2, 4) if np.abs(columns).max() < 1 << (8 * w - 1)), 8)
            entries = np.ascontiguousarray(columns, dtype=f"<i{width}").tobytes()
            return pd.DataFrame([(first + number, part["vec_id"].to_numpy(), part["label"].to_numpy(), width, entries)], columns=["block", "ids", "labels", "width", "entries"])

        for batch in batches:
            waiting.append(batch)
            if sum(map(len, waiting)) >= block_rows:
                rest = pd.concat(waiting, ignore_index=True)
                while len(rest) >= block_rows:
                    yield block(rest[:block_rows], count)
                    rest, count = rest[block_rows:], count + 1
                waiting = [rest]
        rest = pd.concat(waiting, ignore_index=True) if waiting else []
        if len(rest):
            yield block(rest, count)

    return rows.select("vec_id", "label", "v").mapInPandas(build, BLOCK)


def _open_block(row: pd.Series, largest: int) -> ColumnBlock:
    """A stored block; floating point where it holds every score exactly, as it multiplies faster."""
    columns = np.frombuffer(row["entries"], dtype=f"<i{row['width']}").reshape(-1, len(row["ids"]))
    bound = int(np.abs(columns.astype(np.int64)).max()) * largest * len(columns)
    return ColumnBlock(row["ids"], row["labels"], columns.astype(float if bound < 2**53 else np.int64))


def _search(blocks: DataFrame, anchors: DataFrame, groups: int, anchor_rows: int, look: Callable) -> DataFrame:
    """``look(block, anchor vector, anchor)`` for every block of vectors and every anchor.

    Anchors are gathered into lists of about ``anchor_rows`` and sent once to each of ``groups`` groups of blocks.
    They travel by a shuffle: their copies for all groups together would be too large to broadcast.
    """
    lists = max(1, -(-anchors.count() // anchor_rows))
    gathered = anchors.groupBy(F.pmod(F.xxhash64("anchor"), F.lit(lists)).alias("list")).agg(F.collect_list(F.struct(*anchors.columns)).alias("anchors"))
    sent = gathered.select("anchors", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"))
    dealt = blocks.withColumn("group", F.pmod(F.xxhash64("block"), F.lit(groups)).cast("int"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, row in batch.iterrows():
                vectors = np.array([a["v"] for a in row["anchors"]], dtype=np.int64)
                block = _open_block(row, int(np.abs(vectors).max()))
                found = [hit for a, v in zip(row["anchors"], vectors.astype(block.columns.dtype)) for hit in look(block, v, a)]
                yield pd.DataFrame(found, columns=["anchor", "positive", "vec_id", "score"]).astype("int64").astype({"positive": "int32"})

    return dealt.repartition(groups, "group").join(sent.repartition(groups, "group").hint("merge"), "group").drop("group", "block").mapInPandas(run, FOUND)


def _first(found: DataFrame, by: list[str], k: int) -> DataFrame:
    """The ``k`` best hits of each group with their ``rank``."""
    order = Window.partitionBy(*by).orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: str,
    positives: int = 5,
    negatives: int = 3,
    window: tuple[int, int] = (50, 95),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    scale: int = 256,
    block_rows: int = 8192,
    anchor_rows: int = 512,
) -> DataFrame:
    """The best negatives for each anchor and positive: ``anchor_id``, ``positive_id``, ``rank``, ``negative_id`` and both scores.

    ``is_anchor`` is a condition on ``vec_id``. A negative's score lies within ``window`` percent of the positive's.
    """
    spark = vectors.sparkSession
    picked = vectors.select(F.col(f"`{id_col}`").cast("long").alias("vec_id"), F.col(f"`{label_col}`").cast("long").alias("label"), F.col(f"`{vector_col}`").alias("c"))
    rows = whole_vectors(picked.dropna(subset=["vec_id", "label"]), "c", scale).drop("c")
    blocks = stored(column_blocks(rows, block_rows), "column-blocks")
    anchors = stored(rows.filter(is_anchor).withColumn("anchor", F.monotonically_increasing_id()), "anchors")
    count = blocks.count()
    if not count or anchors.isEmpty():
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    groups = max(min(count, 256), count // 16)

    def near(block: ColumnBlock, v: np.ndarray, a: dict) -> Iterator[tuple]:
        for row, score in zip(*block.positives(v, a["vec_id"], a["label"], positives)):
            yield a["anchor"], 0, block.ids[row], score

    best = stored(_first(_search(blocks, anchors, groups, anchor_rows, near), ["anchor"], positives), "positives")
    chosen = best.groupBy("anchor").agg(F.sort_array(F.collect_list(F.struct("rank", "vec_id", "score"))).alias("positives"))

    def hard(block: ColumnBlock, v: np.ndarray, a: dict) -> Iterator[tuple]:
        scores = [int(p["score"]) for p in a["positives"]]
        limits = np.array([(-(-window[0] * s // 100), window[1] * s // 100) for s in scores])
        for p, hits in zip(a["positives"], block.negatives(v, a["label"], limits, negatives)):
            for row, score in zip(*hits):
                yield a["anchor"], p["rank"], block.ids[row], score

    found = _first(_search(blocks, anchors.join(chosen, "anchor"), groups, anchor_rows, hard), ["anchor", "positive"], negatives)
    ends = best.select("anchor", F.col("rank").alias("positive"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    names = anchors.select("anchor", F.col("vec_id").alias("anchor_id"))
    return found.join(ends, ["anchor", "positive"]).join(names, "anchor").select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
